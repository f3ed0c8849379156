"""Score texts with a hashed maximum-entropy language model.

Frequent words are dealt into classes by frequency; all other words make up the last class. The model gives the class
of a word by the word before, the one before that, and both together, each hashed to a row of weights, and then the word
within its class in the same way. Within the last class, words have the shares of their counts in the training texts.

That is where a word's probability starts. What follows each word and each pair of words, frequent or not, is counted
over all training texts, and its share there is mixed in, first after one word, then after two. How much these shares
weigh depends on how often the words before were seen, and is fitted to training texts without their own counts. The
counts are kept in parts that grow in number with the texts; no machine holds them all.
All probabilities, with that of a word never seen, add up to one.

Words are counted exactly over all training texts. The weights start from the counts. In each round, every task takes
gradient steps over its part of the training texts, and the results are averaged, row by row, by how often a row was used.
"""

from typing import Iterator, NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staffwell.llm.storage import in_blocks, stored, text_bytes
from staffwell.llm.words import hashed_words, mix, pieces, utf8

WIDTH = 32
HEAD = WIDTH * (WIDTH - 1)
_IDS = HEAD + 1 + 1024
_PAIRS, _SLOTS = 1 << 12, 1 << 13
#: Rows of weights: for classes a constant, one by each word before, one by pair; for words within a class the same but pairs.
_CLASS_ROWS = 1 + 2 * _IDS + _PAIRS
_ROWS = _CLASS_ROWS + WIDTH + 2 * _SLOTS
_U = np.uint64
END = _U(0x2545F4914F6CDD1D)

_TOTALS = "block int, bucket int, counts binary, tokens bigint, words bigint, top array<struct<word: bigint, times: bigint>>"
#: Words, pairs and triples of words are counted; buckets of each level for one of words, as texts repeat fewer pairs.
_BUCKETS = (1, 4, 4)
#: Shares that counts after one or two words can weigh.
_MIXES = np.array([0, 0.001, 0.003, 0.01, 0.02, 0.05, 0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9, 0.97])
_SEEN = 48
_SCORES = "doc_id bigint, held_out boolean, n_tokens bigint, n_known bigint, counts double, score double"


class Model(NamedTuple):
    """``words``: hashes of the frequent words, sorted, and ``ranks`` by frequency; ``rest``: tokens of the last class."""

    words: np.ndarray
    ranks: np.ndarray
    rest: float
    weights: np.ndarray


def _tokens(texts: pa.ChunkedArray | pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The words of each text and its end, as hashes, and where those of each text begin."""
    data, offsets = utf8(texts)
    hashes, sizes = [], []
    for a, b in pieces(offsets):
        words = hashed_words(data[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a])
        hashes.append(np.insert(words.hashes, words.first[1:], END))
        sizes.append(np.diff(words.first) + 1)
    if not hashes:
        return np.empty(0, np.uint64), np.zeros(1, np.int64)
    return np.concatenate(hashes), np.concatenate([[0], np.cumsum(np.concatenate(sizes))])


def _levels(tokens: np.ndarray, first: np.ndarray) -> list[np.ndarray]:
    """Each token alone, with the one before, and with the two before; an end stands before each text.

    Pairs and triples are told apart by 48 bits.
    """
    before = np.concatenate([[END], tokens[:-1]])
    before[first[:-1]] = END
    pairs = mix(before * _U(3) + mix(tokens))
    triples = mix(np.concatenate([[END], pairs[:-1]]) * _U(5) + mix(tokens))
    triples[first[:-1]] = END
    return [tokens, pairs >> _U(16) << _U(16), triples >> _U(16) << _U(16)]


def _packed(values: np.ndarray) -> bytes:
    """Bytes of the same weight side by side, as they compress better."""
    return np.ascontiguousarray(values).view(np.uint8).reshape(len(values), -1).T.tobytes()


def _unpacked(raw: np.ndarray, kind: type) -> np.ndarray:
    return np.ascontiguousarray(raw.reshape(np.dtype(kind).itemsize, -1).T).view(kind).ravel()


def _counted(buckets: int):
    def run(key: tuple, table: pa.Table) -> pa.Table:
        tokens, first = _tokens(table["text"])
        learned = np.repeat(~table["held_out"].to_numpy(), np.diff(first))
        packer = zstandard.ZstdCompressor(1)
        numbers, packed, begin = [], [], 0
        for values, more in zip(_levels(tokens, first), _BUCKETS):
            words, place = np.unique(values, return_inverse=True)
            times = np.bincount(place, weights=learned, minlength=len(words)).astype(np.uint32)
            dealt = ((words >> _U(32)) * _U(buckets * more)) >> _U(32)
            borders = np.flatnonzero(np.concatenate([[True], dealt[1:] != dealt[:-1]]))
            numbers.append(dealt[borders].astype(np.int32) + begin)
            packed += [packer.compress(_packed(np.diff(words[a:b], prepend=_U(0))) + _packed(times[a:b])) for a, b in zip(borders, [*borders[1:], len(words)])]
            begin += buckets * more
        return pa.table({"bucket": pa.array(np.concatenate(numbers)), "block": pa.array([key[0].as_py()] * len(packed), pa.int32()), "words": pa.array(packed, pa.binary())})

    return run


def _totals(buckets: int):
    """For each block the counts of its words over all blocks; in a last row what a bucket of single words holds."""

    def run(key: tuple, table: pa.Table) -> pa.Table:
        words, times, sizes = [], [], []
        for packed in table["words"]:
            raw = np.frombuffer(zstandard.ZstdDecompressor().decompress(packed.as_py()), np.uint8)
            n = len(raw) // 12
            words.append(np.cumsum(_unpacked(raw[: 8 * n], np.uint64), dtype=np.uint64))
            times.append(_unpacked(raw[8 * n :], np.uint32))
            sizes.append(n)
        distinct, place = np.unique(np.concatenate(words), return_inverse=True)
        total = np.bincount(place, weights=np.concatenate(times)).astype(np.int64)
        packer = zstandard.ZstdCompressor(1)
        counts = [packer.compress(_packed(x)) for x in np.split(total[place], np.cumsum(sizes)[:-1])]
        blocks, tokens, known, top = table["block"].to_pylist(), [None] * len(sizes), [None] * len(sizes), [None] * len(sizes)
        if key[0].as_py() < buckets:
            best = np.lexsort((distinct, -total))[:HEAD]
            best = best[total[best] > 0]
            blocks, counts = [*blocks, None], [*counts, None]
            tokens, known = [*tokens, int(total.sum())], [*known, int((total > 0).sum())]
            top = [*top, [{"word": int(w), "times": int(n)} for w, n in zip(distinct[best].view(np.int64), total[best])]]
        return pa.table({
            "block": pa.array(blocks, pa.int32()),
            "bucket": pa.array([key[0].as_py()] * len(blocks), pa.int32()),
            "counts": pa.array(counts, pa.binary()),
            "tokens": pa.array(tokens, pa.int64()),
            "words": pa.array(known, pa.int64()),
            "top": pa.array(top, pa.list_(pa.struct({"word": pa.int64(), "times": pa.int64()}))),
        })

    return run


def _first_model(top: list[tuple[int, int]], tokens: int, words: int) -> Model:
    """The model that knows counts only; it gives every word the share (count + 1) / (tokens + words + 1)."""
    hashes = np.array([w for w, _ in top], np.int64).view(np.uint64)
    times = np.array([n for _, n in top], float) + 1
    order = np.argsort(hashes)
    rest = tokens + words + 1 - times.sum()
    weights = np.zeros((_ROWS, WIDTH), np.float32)
    slots = np.full(WIDTH * WIDTH, 1e-9)
    slots[: len(times)] = times
    slots = slots.reshape(WIDTH, WIDTH)
    weights[_CLASS_ROWS : _CLASS_ROWS + WIDTH] = np.log(slots)
    weights[0] = np.log(np.append(slots[:-1].sum(axis=1), rest))
    return Model(hashes[order], order, rest, weights)


def _ranks(model: Model, tokens: np.ndarray) -> np.ndarray:
    """The rank of each frequent word; HEAD for others."""
    if not len(model.words):
        return np.full(len(tokens), HEAD)
    at = np.minimum(np.searchsorted(model.words, tokens), len(model.words) - 1)
    return np.where(model.words[at] == tokens, model.ranks[at], HEAD)


def _rows(tokens: np.ndarray, ranks: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The rows of weights for the class of each token, and for its place within the class."""
    ids = np.where(ranks < HEAD, ranks + 1, HEAD + 1 + (tokens % _U(1024)).astype(np.int64))
    before, skipped = np.zeros(len(ids), np.int64), np.zeros(len(ids), np.int64)
    before[1:], skipped[2:] = ids[:-1], ids[:-2]
    before[first[:-1]] = skipped[first[:-1]] = 0
    second = first[:-1][np.diff(first) > 1] + 1
    skipped[second] = 0
    both = (before * _IDS + skipped).astype(np.uint64)
    of_class = np.stack([np.zeros_like(before), 1 + before, 1 + _IDS + skipped, 1 + 2 * _IDS + (mix(both) % _U(_PAIRS)).astype(np.int64)])
    kind = ranks // WIDTH
    hashed = lambda x, k: _CLASS_ROWS + WIDTH + k * _SLOTS + (mix((x * WIDTH + kind).astype(np.uint64)) % _U(_SLOTS)).astype(np.int64)
    return of_class, np.stack([_CLASS_ROWS + kind, hashed(before, 0), hashed(skipped, 1)])


def _exponents(weights: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each token the scores of all choices, their exponentials, and the sum of these."""
    scores = weights.take(rows[0], axis=0)
    for row in rows[1:]:
        scores += weights.take(row, axis=0)
    with np.errstate(over="ignore"):
        powers = np.exp(scores)
    sums = np.einsum("ij->i", powers)
    if len(sums) and not 1e-30 < sums.min() <= sums.max() < np.inf:
        scores -= scores.max(axis=1, keepdims=True)
        powers = np.exp(scores)
        sums = np.einsum("ij->i", powers)
    return scores, powers, sums


def _log_share(weights: np.ndarray, rows: np.ndarray, chosen: np.ndarray) -> np.ndarray:
    scores, _, sums = _exponents(weights, rows)
    return scores[np.arange(len(chosen)), chosen] - np.log(sums)


def _step(weights: np.ndarray, used: np.ndarray, rows: np.ndarray, chosen: np.ndarray) -> None:
    """One gradient step; each row moves by the mean error over its uses."""
    _, wrong, sums = _exponents(weights, rows)
    wrong /= -sums[:, None]
    wrong[np.arange(len(chosen)), chosen] += 1
    for row in rows.astype(np.uint16):
        order = np.argsort(row, kind="stable")
        borders = np.flatnonzero(np.diff(row[order].astype(np.int32), prepend=-1))
        at, times = row[order[borders]], np.diff(np.append(borders, len(row)))
        # Complex numbers are added two floats at a time.
        total = np.add.reduceat(wrong.take(order, axis=0).view(np.complex64), borders, axis=0).view(np.float32)
        weights[at] += total / (times[:, None] + 10)
        used[at] += times


def _trained(model, step: int = 1 << 14):
    """Gradient steps over the texts of a task; returns the rows that it used."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = model.value
        weights, used = known.weights.copy(), np.zeros(_ROWS, np.int64)
        for batch in batches:
            tokens, first = _tokens(batch["text"])
            ranks = _ranks(known, tokens)
            of_class, of_word = _rows(tokens, ranks, first)
            for a in range(0, len(tokens), step):
                part = slice(a, a + step)
                _step(weights, used, of_class[:, part], ranks[part] // WIDTH)
                frequent = np.flatnonzero(ranks[part] < HEAD) + a
                if len(frequent):
                    _step(weights, used, of_word[:, frequent], ranks[frequent] % WIDTH)
        rows = np.flatnonzero(used)
        for a in range(0, len(rows), 10_000):
            some = rows[a : a + 10_000]
            values = pa.ListArray.from_arrays(pa.array(np.arange(len(some) + 1) * WIDTH, pa.int32()), pa.array(weights[some].ravel()))
            yield pa.record_batch({"row": pa.array(some, pa.int32()), "used": used[some].astype(float), "weights": values})

    return run


def _averaged(model: Model, found: DataFrame) -> Model:
    sums = [F.sum(F.col("used") * F.col("weights")[k]).alias(f"w{k}") for k in range(WIDTH)]
    table = found.groupBy("row").agg(F.sum("used").alias("used"), *sums).toArrow()
    weights = model.weights.copy()
    if table.num_rows:
        weights[table["row"].to_numpy()] = np.stack([table[f"w{k}"].to_numpy() for k in range(WIDTH)], axis=1) / table["used"].to_numpy()[:, None]
    return model._replace(weights=weights)


def _logs(known: Model, tokens: np.ndarray, first: np.ndarray, counts: np.ndarray, at_once: int = 1 << 16) -> np.ndarray:
    """The logarithm of each token's probability by the weights."""
    ranks = _ranks(known, tokens)
    of_class, of_word = _rows(tokens, ranks, first)
    logs = np.empty(len(tokens))
    for a in range(0, len(tokens), at_once):
        part = slice(a, a + at_once)
        kind = ranks[part] // WIDTH
        found = _log_share(known.weights, of_class[:, part], kind).astype(float)
        frequent = np.flatnonzero(kind < WIDTH - 1)
        inside = np.log((counts[part] + 1) / known.rest)
        if len(frequent):
            inside[frequent] = _log_share(known.weights, of_word[:, frequent + a], ranks[frequent + a] % WIDTH)
        logs[part] = found + inside
    return logs


def _looked_up(levels: list[np.ndarray], totals: pa.Table) -> list[np.ndarray]:
    """The counts over all training texts of each token, pair and triple of a block."""
    totals = totals.take(pc.sort_indices(totals, [("bucket", "ascending")]))
    counts = [_unpacked(np.frombuffer(zstandard.ZstdDecompressor().decompress(x.as_py()), np.uint8), np.int64) for x in totals["counts"]]
    counts, found, begin = np.concatenate([*counts, np.empty(0, np.int64)]), [], 0
    for values in levels:
        distinct, place = np.unique(values, return_inverse=True)
        found.append(counts[begin + place])
        begin += len(distinct)
    return found


def _shares(counts: list[np.ndarray], first: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    """After one word and after two: the token's share of what followed them, and how often they were seen, by powers of two."""
    found = []
    for k in (1, 2):
        seen = np.concatenate([[0], counts[k - 1][:-1]])
        seen[first[:-1]] = counts[0][first[1:] - 1] if k == 1 else 0
        found.append((np.where(seen > 0, counts[k] / np.maximum(seen, 1), 0), np.frexp(seen.astype(float))[1]))
    return found


def _fitted(model):
    """By level and how often the words before were seen: what each of ``_MIXES`` adds to the texts' log-probability."""

    def run(table: pa.Table, totals: pa.Table) -> pa.Table:
        tokens, first = _tokens(table["text"])
        levels = _levels(tokens, first)
        counts = _looked_up(levels, totals)
        # Held-out texts teach nothing, so only the others go on.
        texts = ~table["held_out"].to_numpy()
        if not texts.any():
            return pa.table({"place": np.empty(0, np.int64), "gain": np.empty(0)})
        sizes = np.diff(first)
        learned, sizes = np.repeat(texts, sizes), sizes[texts]
        tokens, levels, counts = tokens[learned], [x[learned] for x in levels], [x[learned] for x in counts]
        first, text = np.concatenate([[0], np.cumsum(sizes)]), np.repeat(np.arange(len(sizes)), sizes)
        chance = np.exp(_logs(model.value, tokens, first, counts[0]))
        others = []
        for values, count in zip(levels, counts):
            _, place, own = np.unique(mix(values + mix(text.astype(np.uint64) + _U(1))), return_inverse=True, return_counts=True)
            others.append(np.maximum(count - own[place], 0))
        gains = np.zeros((2, _SEEN, len(_MIXES)))
        for k, (share, seen) in enumerate(_shares(others, first)):
            # All tokens without a share gain the same, the logarithm of what is left to the model.
            some = share > 0
            ratio, none = share[some] / chance[some], np.bincount(seen[~some], minlength=_SEEN)[:_SEEN]
            for j, much in enumerate(_MIXES):
                gains[k, :, j] = np.bincount(seen[some], np.log(1 - much + much * ratio), _SEEN)[:_SEEN] + none * np.log(1 - much)
            much = _MIXES[gains[k].argmax(axis=1)][seen]
            chance = (1 - much) * chance + much * share
        return pa.table({"place": np.arange(gains.size), "gain": gains.ravel()})

    return run


def _scored(model):
    def run(table: pa.Table, totals: pa.Table) -> pa.Table:
        gains = next((g for g in totals["gains"].to_pylist() if g), [0.0] * (2 * _SEEN * len(_MIXES)))
        mixes = _MIXES[np.reshape(gains, (2, _SEEN, -1)).argmax(axis=2)]
        tokens, first = _tokens(table["text"])
        counts = _looked_up(_levels(tokens, first), totals)
        logs = _logs(model.value, tokens, first, counts[0])
        for k, (share, seen) in enumerate(_shares(counts, first)):
            much = mixes[k][seen]
            logs += np.log(1 - much + much * share * np.exp(-logs))
        sums = lambda x: np.add.reduceat(x, first[:-1]) if len(first) > 1 else np.empty(0)
        return pa.table({
            "doc_id": table["doc_id"],
            "held_out": table["held_out"],
            "n_tokens": np.diff(first),
            "n_known": sums((counts[0] > 0).astype(np.int64)).astype(np.int64),
            "counts": sums(np.log10(counts[0] + 1.0)),
            "score": sums(logs) / np.log(10),
        })

    return run


def language_scores(docs: DataFrame, rounds: int = 3, block_bytes: int = 4 << 20, bucket_bytes: int = 32 << 20) -> DataFrame:
    """The base-10 logarithm of each text's probability by a model of the texts that are not ``held_out``.

    ``docs`` has ``doc_id``, ``text`` and the boolean ``held_out``. Returns one row for each: ``doc_id``, ``held_out``,
    ``n_tokens`` (words and one end), ``n_known`` (of them in training texts), ``train_tokens``, ``base_score`` by the
    counts of single words alone, and ``score`` by the model. A null text counts as empty: it has its end only. Words
    are told apart by 64-bit hashes. Each of the ``rounds`` learns from another part of the training texts.
    """
    docs = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text", F.coalesce("held_out", F.lit(False)).alias("held_out"))
    total = text_bytes(docs)
    blocks = in_blocks(docs, total, block_bytes)
    buckets = max(1, total // bucket_bytes)
    counted = blocks.groupBy("block").applyInArrow(_counted(buckets), "bucket int, block int, words binary")
    totals = stored(counted.groupBy("bucket").applyInArrow(_totals(buckets), _TOTALS))
    held = totals.where("block is null")
    tokens, words = held.agg(F.coalesce(F.sum("tokens"), F.lit(0)), F.coalesce(F.sum("words"), F.lit(0))).first()
    top = held.select(F.explode("top").alias("x")).select("x.*").orderBy(F.desc("times"), "word").limit(HEAD).collect()
    context = docs.sparkSession.sparkContext
    model = _first_model([tuple(row) for row in top], tokens, words)
    for k in range(rounds):
        share = docs.where(~F.col("held_out") & (F.pmod(F.xxhash64("text"), F.lit(rounds)) == k)).select("text")
        model = _averaged(model, share.mapInArrow(_trained(context.broadcast(model)), "row int, used double, weights array<float>"))
    counts = totals.where("block is not null").select("block", "bucket", "counts")
    known = context.broadcast(model)
    fitted = blocks.groupBy("block").cogroup(counts.groupBy("block")).applyInArrow(_fitted(known), "place bigint, gain double")
    gains = fitted.groupBy("place").agg(F.sum("gain").alias("gain")).agg(F.sort_array(F.collect_list(F.struct("place", "gain")))["gain"].alias("gains"))
    # Every block holds ends, so the gains reach it with their bucket. As one query, both steps share the shuffled texts.
    with_ends = F.col("bucket") == (int(END) >> 32) * buckets >> 32
    counts = counts.crossJoin(F.broadcast(gains)).withColumn("gains", F.when(with_ends, F.col("gains")))
    found = blocks.groupBy("block").cogroup(counts.groupBy("block")).applyInArrow(_scored(known), _SCORES)
    base = F.col("counts") - F.col("n_tokens") * F.log10(F.lit(float(tokens + words + 1)))
    return found.select("doc_id", "held_out", "n_tokens", "n_known", F.lit(tokens).cast("bigint").alias("train_tokens"), base.alias("base_score"), "score")
