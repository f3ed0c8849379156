"""Where the tokens of two tokenizers meet in each text.

Each tokenizer gives the byte offsets at which its tokens end. A galloping search finds the ends that both share: for each
end of the shorter list, steps that double lead to its place in the longer one, and a binary search settles it. Shared ends
cut the tokens into groups with the same bytes on both sides, and the ranks of two shared ends differ by a group's size.

The last tokens of a group end together, which links them. How often two tokens are linked in the whole corpus says which
token of one vocabulary best stands for one of the other. These counts are sent to each block of texts for its own links
only, so that no machine holds them all.
"""

import json
import re
from array import array
from functools import lru_cache
from itertools import chain, count
from typing import Callable, Iterator, NamedTuple

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
import tokenizers
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staffwell.llm.storage import stored
from staffwell.llm.words import pieces, utf8

#: Bytes of text encoded at once, and in one block.
_PIECE, _BLOCK = 1 << 20, 1 << 25
#: One in how many ends is looked for first; the others start from there.
_STRIDE = 8
#: How GPT-2 and its descendants part a text before they merge bytes; byte-level JSON files name it, but do not hold it.
_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: A space between words, and how many words' tokens a task keeps.
_SPACE, _KNOWN = re.compile(r"(?<=\S) (?=\S)"), 250_000
#: So much white space in a row overflows the stack of the faster library.
_BLANK = re.compile(r"\s{5000}")
_ALIGNED = "doc_id bigint, block bigint, n_a bigint, n_b bigint, n_groups bigint, groups string, links binary"


class Tokenizer(NamedTuple):
    """``tokens``: the bytes of every id. ``encode`` takes texts and puts a space before each; one that it would change has no tokens.

    ``by_word``: no token reaches over a space between two words, so the words of a text can be encoded one by one.
    """

    encode: Callable[[list[str]], list[list[int]]]
    tokens: list[bytes]
    by_word: bool


def _byte_level(file: bytes) -> Tokenizer:
    content = json.loads(file)
    kinds = (content.get("pre_tokenizer") or {}).get("type"), content["model"].get("type", "BPE"), content.get("normalizer")
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    byte = {chr(b): b for b in shown} | {chr(256 + k): b for k, b in enumerate(sorted({*range(256)} - {*shown}))}
    special = {x["id"] for x in content.get("added_tokens", ())}
    ranks = {bytes(byte[c] for c in token): number for token, number in content["model"]["vocab"].items() if number not in special}
    merged = [ranks[bytes(byte[c] for c in "".join(x.split(" ") if isinstance(x, str) else x))] for x in content["model"]["merges"]]
    if kinds != ("ByteLevel", "BPE", None) or merged != sorted(merged):
        raise ValueError("not a byte-level BPE whose ids follow the order of merges")
    tokens = [b""] * (max(ranks.values()) + 1)
    for token, number in ranks.items():
        tokens[number] = token
    coder = tiktoken.Encoding("file", pat_str=_SPLIT, mergeable_ranks=ranks, special_tokens={})

    @lru_cache(1)
    def slow() -> tokenizers.Tokenizer:
        found = tokenizers.Tokenizer.from_buffer(file)
        found.encode_special_tokens = True
        return found

    def encode(text: str) -> list[int]:
        return slow().encode(text, add_special_tokens=False).ids if _BLANK.search(text) else coder.encode_ordinary(text)

    return Tokenizer(lambda texts: [encode(" " + text) for text in texts], tokens, True)


def _pieces(file: bytes) -> Tokenizer:
    model = sentencepiece.SentencePieceProcessor(model_proto=file)
    shown = [model.id_to_piece(k) for k in range(model.get_piece_size())]
    tokens = [bytes([int(x[3:5], 16)]) if model.is_byte(k) else x.replace("▁", " ").encode() for k, x in enumerate(shown)]

    def encode(texts: list[str]) -> list[list[int]]:
        found = model.encode(texts, num_threads=1)
        return [ids if b"".join([tokens[k] for k in ids]) == b" " + text.encode() else [] for text, ids in zip(texts, found)]

    return Tokenizer(encode, tokens, not any(b" " in token.lstrip(b" ") for token in tokens))


@lru_cache(4)
def tokenizer(file: bytes) -> Tokenizer:
    """A byte-level BPE from the content of its JSON file, or a SentencePiece model from that of its model file."""
    return _byte_level(file) if file.lstrip()[:1] == b"{" else _pieces(file)


def _gallop(values: np.ndarray, into: np.ndarray, start: np.ndarray) -> np.ndarray:
    """The first place in ``into``, not before ``start``, that is not below each of ``values``; all step side by side."""
    low, high, step, last = start.copy(), start.copy(), 1, len(into) - 1
    ahead = np.flatnonzero(into[high] < values)
    while len(ahead):
        low[ahead] = high[ahead] + 1
        high[ahead] = np.minimum(high[ahead] + step, last)
        ahead, step = ahead[into[high[ahead]] < values[ahead]], 2 * step
    apart = np.flatnonzero(low < high)
    while len(apart):
        middle = (low[apart] + high[apart]) >> 1
        below = into[middle] < values[apart]
        low[apart[below]], high[apart[~below]] = middle[below] + 1, middle[~below]
        apart = apart[low[apart] < high[apart]]
    return low


def _places(values: np.ndarray, into: np.ndarray) -> np.ndarray:
    if len(values) <= _STRIDE:
        return _gallop(values, into, np.zeros(len(values), np.int64))
    return _gallop(values, into, np.repeat(_places(values[::_STRIDE], into), _STRIDE)[: len(values)])


def shared_ends(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places in ``a`` and in ``b`` of the values that both hold; both ascend and have the same last value."""
    if len(a) > len(b):
        return shared_ends(b, a)[::-1]
    found = _places(a, b)
    same = np.flatnonzero(b[found] == a)
    return same, found[same]


def _packed(links: np.ndarray) -> bytes:
    return zstandard.ZstdCompressor(1).compress(links.tobytes())


def _unpacked(packed: pa.ChunkedArray | pa.Array) -> list[np.ndarray]:
    unpack = zstandard.ZstdDecompressor().decompress
    return [np.frombuffer(unpack(x.as_py()), np.int64) for x in packed]


def _starts(sizes: list[int] | np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(sizes)]).astype(np.int64)


class _Encoder:
    """Encodes texts with two tokenizers. What it found for a word is kept as bytes, since most words come again."""

    def __init__(self, coders: tuple[Tokenizer, Tokenizer]) -> None:
        self.coders, self.known, self.changed = coders, ({}, {}), set()
        self.split = _SPACE.split if all(x.by_word for x in coders) else lambda text: [text]

    def _learn(self, words: list[str]) -> None:
        if len(self.known[0]) > _KNOWN:
            self.known, self.changed = ({}, {}), set()
        words = list(set(words).difference(self.known[0]))
        for coder, known in zip(self.coders, self.known):
            found = coder.encode(words)
            known.update(zip(words, [array("i", ids).tobytes() for ids in found]))
            self.changed.update(word for word, ids in zip(words, found) if not ids)

    def __call__(self, texts: list[str]) -> tuple[list[np.ndarray], list[np.ndarray]]:
        """The ids of all texts in a row by each tokenizer, and where those of each text begin."""
        parts = [self.split(text) if text else [] for text in texts]
        self._learn(list(chain.from_iterable(parts)))
        if self.changed:
            parts = [words if self.changed.isdisjoint(words) else [] for words in parts]
        both = [[b"".join([known[word] for word in words]) for words in parts] for known in self.known]
        return [np.frombuffer(b"".join(x), np.int32) for x in both], [_starts([len(ids) // 4 for ids in x]) for x in both]


@lru_cache(2)
def _encoder(*files: bytes) -> _Encoder:
    return _Encoder(tuple(map(tokenizer, files)))


def aligned(docs: DataFrame, first: str, second: str) -> DataFrame:
    """How the tokens of each text by the tokenizers in the files ``first`` and ``second`` meet.

    ``groups`` lists the ids of each group, as in ``a1,a2|b1;a3|b2,b3``; ``n_a``, ``n_b`` and ``n_groups`` count them.
    ``links`` packs the pairs of tokens that end together, for ``with_link_counts``. Null and empty texts, and texts that a
    tokenizer changes, have no tokens. Repeated rows stay.
    """
    files = [open(path, "rb").read() for path in (first, second)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = _encoder(*files)
        lengths = [np.array([len(x) for x in coder.tokens]) for coder in encode.coders]
        blocks, filled = count(TaskContext.get().partitionId() << 32), _BLOCK
        for batch in batches:
            _, offsets = utf8(batch["text"])
            for start, stop in pieces(offsets, _PIECE):
                if filled >= _BLOCK:
                    block, filled = next(blocks), 0
                filled += int(offsets[stop] - offsets[start])
                part = batch.slice(start, stop - start)
                ids, begins = encode([text or "" for text in part["text"].to_pylist()])
                places = shared_ends(*(np.cumsum(sizes[x]) for sizes, x in zip(lengths, ids)))
                groups = np.searchsorted(places[0], begins[0])
                links = ids[0][places[0]].astype(np.int64) << 32 | ids[1][places[1]]
                packed = [_packed(links[i:j]) for i, j in zip(groups, groups[1:])]
                columns = [part["doc_id"], pa.array(np.full(len(part), block)), *(pa.array(np.diff(x)) for x in (*begins, groups))]
                yield pa.RecordBatch.from_arrays([*columns, _written(ids, begins, places), pa.array(packed, pa.binary())], names)

    names = ["doc_id", "block", "n_a", "n_b", "n_groups", "groups", "links"]
    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(run, _ALIGNED)


def _distinct(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The links of each block with how often they occur in it; rows of a block follow each other."""
    for batch in batches:
        blocks = batch["block"].to_numpy()
        borders = np.flatnonzero(np.diff(blocks, prepend=-1))
        for start, stop in zip(borders, [*borders[1:], len(blocks)]):
            links, times = np.unique(np.concatenate(_unpacked(batch["links"].slice(start, stop - start))), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(links), blocks[start])), pa.array(links), pa.array(times)], ["block", "link", "times"])


def _looked_up(key: tuple, docs: pa.Table, counts: pa.Table) -> pa.Table:
    counts = counts.sort_by("link")
    known, totals, best = (counts[name].to_numpy() for name in ("link", "total", "best"))
    places = [np.searchsorted(known, links) for links in _unpacked(docs["links"])]
    found = [pa.array([int(values[x].sum()) for x in places], pa.int64()) for values in (best, totals)]
    return docs.drop_columns(["links", "block"]).append_column("n_best", found[0]).append_column("count_sum", found[1])


def with_link_counts(table: DataFrame) -> DataFrame:
    """Replace the ``block`` and ``links`` of aligned texts by what the whole corpus says on them.

    ``n_best`` is how many of a text's links are the most frequent ones of their ``b`` token, ties included; ``count_sum``
    adds up how often each of its links occurs in all texts. ``table`` is read twice and should be stored.
    """
    links = table.select("block", "links").mapInArrow(_distinct, "block bigint, link bigint, times bigint")
    links = stored(links.groupBy("block", "link").agg(F.sum("times").alias("times")))
    second = F.col("link").bitwiseAND(F.lit(0xFFFFFFFF)).alias("second")
    totals = links.groupBy("link").agg(F.sum("times").alias("total")).select("link", "total", second)
    most = totals.groupBy("second").agg(F.max("total").alias("most"))
    counts = totals.join(most, "second").select("link", "total", (F.col("total") == F.col("most")).alias("best"))
    needed = links.select("block", "link").join(counts, "link")
    kept = [f for f in table.schema.fields if f.name not in ("block", "links")]
    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in kept), "n_best bigint, count_sum bigint"])
    return table.groupBy("block").cogroup(needed.groupBy("block")).applyInArrow(_looked_up, schema)


@lru_cache(1)
def _numerals(size: int) -> np.ndarray:
    """``numerals[end, id]``: the bytes of an id and of what stands after it, filled up with zeros."""
    shown = np.array([[f"{k}{end}" for k in range(size)] for end in (",", "|", ";", "")], "S")
    return shown.view(np.uint8).reshape(4, size, -1)


def _written(ids: list[np.ndarray], begins: list[np.ndarray], places: tuple[np.ndarray, np.ndarray]) -> pa.Array:
    """The groups of each text. Tokens are put in order, and each id is looked up with the sign that follows it."""
    stops = [x + 1 for x in places]
    sizes = [np.diff(x, prepend=0) for x in stops]
    order, ends = np.zeros(len(ids[0]) + len(ids[1]), np.int32), np.zeros(len(ids[0]) + len(ids[1]), np.int8)
    order[np.arange(len(ids[0])) + np.repeat(stops[1] - sizes[1], sizes[0])] = ids[0]
    order[np.arange(len(ids[1])) + np.repeat(stops[0], sizes[1])] = ids[1]
    ends[stops[0] + stops[1] - sizes[1] - 1], ends[stops[0] + stops[1] - 1] = 1, 2
    first = begins[0] + begins[1]
    ends[first[1:][np.diff(first) > 0] - 1] = 3
    text = _numerals(1 << int(order.max(initial=1)).bit_length())[ends, order]
    offsets = _starts(np.count_nonzero(text, axis=1))[first].astype(np.int32)
    return pa.StringArray.from_buffers(len(first) - 1, pa.py_buffer(offsets), pa.py_buffer(text[text != 0]))
