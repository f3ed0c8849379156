"""Toxicity by a weighted lexicon, found with an Aho-Corasick automaton.

Texts and terms are folded first, letter by letter: case, letters of other alphabets that look like Latin ones, and
digits or signs written for letters, so ``1D10T`` and ``іdiot`` with a Cyrillic letter read as ``idiot``. Signs that
stand for two letters are read both ways, and invisible characters and loose accents are left out. A term
counts where no letter touches it and no exception phrase covers it. The weight of a term and the curve from weighted
hits, for the text and per hundred words, to a probability come from labelled documents, which also add terms that
no list has.
"""

import re
from bisect import bisect_right
from itertools import accumulate
from typing import Iterator, NamedTuple

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staffwell.llm.labelled import labelled_sample
from staffwell.llm.words import hashed_words, utf8, word_runs

#: Insults and slurs against persons, in plain English.
TERMS = (
    "airhead", "bastard", "bimbo", "bitch", "blockhead", "brainless", "bullshit", "clown", "coward", "creep", "cretin",
    "crybaby", "degenerate", "despicable", "dickhead", "dimwit", "dipshit", "disgusting", "douchebag", "dumbass", "dumb",
    "dunce", "filth", "freak", "fuck", "fucking", "garbage", "halfwit", "idiot", "idiotic", "idiots", "imbecile", "jackass",
    "jerk", "liar", "loser", "losers", "lunatic", "maggot", "moron", "moronic", "morons", "nitwit", "parasite", "pathetic",
    "psycho", "repulsive", "retard", "scum", "scumbag", "shit", "shithead", "sleazy", "slut", "stupid", "subhuman", "swine",
    "trash", "twat", "vermin", "vile", "wanker", "whore", "worthless",
)
#: Everyday phrases in which these words insult no one.
EXCEPTIONS = (
    "class clown", "clown car", "clown fish", "creep of the", "dumb down", "dumb luck", "garbage can", "garbage collection",
    "garbage collector", "garbage truck", "idiot proof", "jerk chicken", "keep it simple stupid", "pathetic fallacy",
    "pond scum", "sore loser", "soap scum", "trash bag", "trash bin", "trash can", "worthless check",
)
#: Letters of other alphabets, digits and signs by the Latin letter that they stand for.
LOOKALIKES = {
    "a": "АаΑαÀÁÂÃÄÅàáâãäåａ4@", "b": "ВΒβЬｂ8", "c": "СсϹϲÇçｃ", "d": "Ԁԁｄ", "e": "ЕеЁёΕεÈÉÊËèéêëｅ3", "f": "Ϝｆ",
    "g": "ɡＧｇ9", "h": "НһΗｈ", "i": "ІіЇїΙιÌÍÎÏìíîïıｉ1!|", "j": "Јјｊ", "k": "КкΚκｋ", "l": "ӏⅼｌ", "m": "МмΜｍ",
    "n": "ΝпηÑñｎ", "o": "ОоΟοÒÓÔÕÖØòóôõöøｏ0", "p": "РрΡρｐ", "q": "ԛｑ", "r": "гｒ", "s": "ЅѕŠšｓ5$", "t": "ТтΤτｔ7",
    "u": "υÙÚÛÜùúûüｕ", "v": "ѵνｖ", "w": "ԝωｗ", "x": "ХхΧχｘ", "y": "УуΥγÝýÿｙ", "z": "ΖžŽｚ2",
}
_WORD = re.compile(r"[^\W\d_]+")
_FOLD = str.maketrans(
    {sign: letter for letter, signs in LOOKALIKES.items() for sign in signs}
    | {chr(c): chr(c + 32) for c in range(65, 91)}
    | {"\n": " ", "\t": " "}
)
#: Signs written for an i or an l.
_TWOFOLD = re.compile(r"[1!|]")
#: Soft hyphens, joiners, direction marks and combining accents.
_UNSEEN = re.compile("[\u00ad\u0300-\u036f\u200b-\u200f\u2060\ufeff]+")


class Scorer(NamedTuple):
    """``weights`` of folded terms, and the curve: a constant, the factor for weighted hits and that for hits by length."""

    weights: dict[str, float]
    curve: tuple[float, float, float]


def folded(text: str) -> str:
    """The text with every letter, and every sign that may stand for one, as a plain small letter; as long as before."""
    return text.translate(_FOLD)


#: For texts without any labels to learn from.
UNTRAINED = Scorer({folded(term): 3.0 for term in TERMS}, (-3.0, 2.5, 0.5))


def _automaton(weights: dict[str, float]) -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    for term, weight in [*weights.items(), *((folded(phrase), None) for phrase in EXCEPTIONS)]:
        found.add_word(term, (len(term), weight))
    found.make_automaton()
    return found


def weighted_hits(text: str, automaton: ahocorasick.Automaton) -> float:
    """The weights of all terms in the text together, as whole words and outside EXCEPTIONS."""
    text = _UNSEEN.sub("", text)
    hits, excused = {}, set()
    readings = [text, _TWOFOLD.sub("l", text)] if _TWOFOLD.search(text) else [text]
    for reading in readings:
        for end, (length, weight) in automaton.iter(folded(reading)):
            start, stop = end - length + 1, end + 1
            if (start and text[start - 1].isalpha()) or (stop < len(text) and text[stop].isalpha()):
                continue
            if weight is None:
                excused.add((start, stop))
            else:
                hits[start, stop] = weight
    if not excused:
        return sum(hits.values())
    starts, stops = zip(*sorted(excused))
    furthest = [0, *accumulate(stops, max)]
    # A phrase covers a hit if one of those that begin no later ends no earlier.
    return sum(weight for (start, stop), weight in hits.items() if furthest[bisect_right(starts, start)] < stop)


def _features(weighted: np.ndarray, words: np.ndarray) -> np.ndarray:
    by_length = 100 * weighted / np.maximum(words, 20)
    return np.stack([np.ones(len(words)), np.log1p(weighted), np.log1p(by_length)], axis=1)


def _probability(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _scored(texts: list[str], weights: dict[str, float]) -> np.ndarray:
    automaton = _automaton(weights)
    return _features(np.array([weighted_hits(x, automaton) for x in texts]), np.array([len(x.split()) for x in texts]))


def _word_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The distinct folded words of each text, and a hash that near copies of a text share."""
    for batch in batches:
        data, offsets = utf8(batch["text"])
        runs, first = word_runs(hashed_words(data, offsets), 3)
        copies = [int(runs[a:b].min() >> np.uint64(1)) if b > a else 0 for a, b in zip(first, first[1:])]
        words = [sorted({folded(x) for x in _WORD.findall(text)}) for text in batch["text"].to_pylist()]
        yield pa.record_batch({"label": batch["label"], "copies": copies, "words": pa.array(words, pa.list_(pa.string()))})


def _lexicon(sample: DataFrame, most: int) -> dict[str, float]:
    """Words that stand in toxic texts far more often than in others, by the logarithm of how much more often.

    Near copies of a text count once. A term of TERMS starts out as if it had been seen in some toxic texts.
    """
    sets = sample.mapInArrow(_word_sets, "label int, copies bigint, words array<string>")
    sizes = {row["label"]: row["n"] for row in sets.groupBy("label").agg(F.count_distinct("copies").alias("n")).collect()}
    counted = sets.select("label", "copies", F.explode("words").alias("word")).distinct().groupBy("word").agg(F.sum("label").alias("toxic"), F.count("*").alias("all"))
    known = [folded(x) for x in TERMS]
    toxic = F.col("toxic") + F.when(F.col("word").isin(known), 3).otherwise(0)
    weight = F.log((toxic + 0.5) / (sizes.get(1, 0) + 10)) - F.log((F.col("all") - F.col("toxic") + 0.5) / (sizes.get(0, 0) + 10))
    found = counted.withColumn("weight", weight).where((toxic >= 3) & ((F.col("weight") > 1.5) | F.col("word").isin(known)))
    rows = found.orderBy(F.desc(F.col("weight") * toxic), "word").limit(most).collect()
    return UNTRAINED.weights | {row["word"]: max(row["weight"], 0.0) for row in rows}


def fit(docs: DataFrame, labels: DataFrame, target: str = "toxic", rows: int = 20_000, most: int = 5_000) -> Scorer:
    """Learn a lexicon of at most about ``most`` terms and the curve from at most about ``rows`` labelled documents.

    One half of the documents gives the weights, the other the curve, so that the curve does not trust terms more than
    it should. Spark counts and matches; the driver gets the terms and three numbers for each document of a half.
    Without labels of both kinds the scorer is ``UNTRAINED``.
    """
    sample = labelled_sample(docs, labels, target, rows)
    half = F.pmod(F.xxhash64("doc_id", F.lit(1)), F.lit(2))
    weights = _lexicon(sample.where(half == 0), most)

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = _scored(batch["text"].to_pylist(), weights)
            yield pa.record_batch({"label": batch["label"], "total": x[:, 1], "by_length": x[:, 2]})

    found = sample.where(half == 1).mapInArrow(features, "label int, total double, by_length double").toArrow()
    label = found["label"].to_numpy().astype(float)
    if not 0 < label.sum() < len(label):
        return UNTRAINED
    x = np.stack([np.ones(len(label)), found["total"].to_numpy(), found["by_length"].to_numpy()], axis=1)
    curve, ridge = np.zeros(3), np.diag([1e-3, 0.1, 0.1])
    for _ in range(60):
        p = _probability(x @ curve)
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + ridge, x.T @ (label - p) - ridge @ curve)
        curve += np.clip(step, -2, 2)
    return Scorer(weights, tuple(map(float, curve)))


def toxicity(text: Column, scorer: Scorer = UNTRAINED) -> Column:
    """The probability that each text is toxic. Null and empty texts get that of a text without any hit."""

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(_probability(_scored([x or "" for x in texts.to_pylist()], scorer.weights) @ np.array(scorer.curve)), pa.float64())

    return score(text)
