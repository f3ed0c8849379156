"""Words of many texts at once, as 64-bit hashes worked out on the UTF-8 bytes with numpy.

A word is a run of bytes that the given table does not map to zero. ``WORDS`` splits at ASCII white space and
lower-cases A-Z; ``PLAIN_WORDS`` also splits at ASCII punctuation, so quotes and commas do not matter.
"""

from typing import Iterator, NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text worked on at once; the arrays made on the way take about 40 times as much memory.
PIECE_BYTES = 1 << 20

_U = np.uint64
_MIX = (_U(0xFF51AFD7ED558CCD), _U(0xC4CEB9FE1A85EC53))
_BASE = _U(0x9E3779B97F4A7C15)
_BASE_INVERSE = _U(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_powers: dict[str, np.ndarray] = {}


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all bits; equal values stay equal, different ones different."""
    values = (values ^ (values >> _U(33))) * _MIX[0]
    values = (values ^ (values >> _U(29))) * _MIX[1]
    return values ^ (values >> _U(32))


def _byte_values(separators: bytes) -> np.ndarray:
    folded = np.frombuffer(bytes(range(256)).lower(), np.uint8).astype(np.uint64)
    values = mix(folded + _BASE) | _U(1)
    values[list(separators)] = 0
    return values


_WHITE_SPACE = b" \t\n\x0b\x0c\r"
WORDS = _byte_values(_WHITE_SPACE)
PLAIN_WORDS = _byte_values(bytes(b for b in range(128) if not chr(b).isalnum()))


class Words(NamedTuple):
    """``hashes``: of all words in order; those of text i are ``hashes[first[i]:first[i + 1]]``."""

    hashes: np.ndarray
    first: np.ndarray


def utf8(texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts in a row, and where each begins, with the end of the last; null counts as empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks() if texts.num_chunks != 1 else texts.chunk(0)
    if texts.null_count:
        texts = pc.fill_null(texts, "")
    if not len(texts):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    wide = pa.types.is_large_string(texts.type) or pa.types.is_large_binary(texts.type)
    _, offsets, data = texts.buffers()
    kind = np.int64 if wide else np.int32
    offsets = np.frombuffer(offsets, kind)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.empty(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def pieces(offsets: np.ndarray, size: int = PIECE_BYTES) -> Iterator[tuple[int, int]]:
    """Cut texts that begin at ``offsets`` into ranges of whole texts of about ``size`` bytes, or one longer text."""
    start, rows = 0, len(offsets) - 1
    while start < rows:
        stop = max(start + 1, int(np.searchsorted(offsets, offsets[start] + size, side="right")) - 1)
        yield start, min(stop, rows)
        start = stop


def _power(kind: str, base: np.uint64, size: int) -> np.ndarray:
    if len(_powers.get(kind, ())) < size:
        _powers[kind] = np.cumprod(np.concatenate([[_U(1)], np.full(max(size, PIECE_BYTES), base)]), dtype=np.uint64)
    return _powers[kind]


def hashed_words(data: np.ndarray, offsets: np.ndarray, values: np.ndarray = WORDS) -> Words:
    """The words of the texts in ``data``. Words never reach over the border of a text."""
    size = len(data)
    if not size:
        return Words(np.empty(0, np.uint64), np.zeros(len(offsets), np.int64))
    weights = values[data]
    inside = weights != 0
    edge = np.zeros(size + 1, bool)
    edge[offsets] = True
    begins, ends = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1] | edge[1:-1]
    ends[:-1] &= ~inside[1:] | edge[1:-1]
    starts, stops = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    sums = np.zeros(size + 1, np.uint64)
    np.cumsum(weights * _power("up", _BASE, size)[:size], out=sums[1:])
    hashes = mix((sums[stops] - sums[starts]) * _power("down", _BASE_INVERSE, size)[starts])
    return Words(hashes, np.searchsorted(starts, offsets))


def word_runs(words: Words, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``length`` words, and for each text where its runs begin, as in ``Words.first``."""
    hashes, first = words
    count = max(len(hashes) - length + 1, 0)
    runs = np.zeros(count, np.uint64)
    for k in range(length):
        runs = runs * _BASE + hashes[k : k + count]
    inside = np.maximum(np.diff(first) - length + 1, 0)
    starts = np.repeat(first[:-1] - np.concatenate([[0], np.cumsum(inside)[:-1]]), inside) + np.arange(inside.sum())
    return mix(runs[starts]), np.concatenate([[0], np.cumsum(inside)])
