"""Remove passages that an earlier document holds already, byte for byte, by prefix-free parsing.

A rolling hash picks triggers: of all 16-byte strings in a window of ``length`` bytes the one with the smallest
hash. Equal windows have equal triggers, wherever they stand. The windows with one trigger make a phrase; phrases
are what lies between triggers, with as many following bytes as an order of depth ``length`` can see, so the parse
has nothing more to add. Repetitive text has few distinct phrases, and only these, the dictionary, are compared.

1. Each block of documents is parsed. Fingerprints of its triggers show which of them the corpus repeats.
2. Phrases with such a trigger are dealt by it, each distinct one of a block once.
3. For each trigger, the suffixes of its phrases are sorted; neighbours that agree in ``length`` bytes are the same
   string, and the smallest doc_id among them is where it first occurs.
4. Each block is parsed again and marks the strings that first occur in an earlier document.

A phrase that stands in many documents goes to its trigger's task once per block, with the smallest doc_id only.
Phrases of one block are told apart by 64-bit hashes; all other comparisons are of the bytes.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staffwell.llm.storage import in_blocks, text_bytes
from staffwell.llm.words import mix, utf8

TRIGGER = 16
_U = np.uint64
_HIGH, _LOW = _U(0xFFFFFFFF00000000), _U(0xFFFFFFFF)
_SPREAD = _U(0x9E3779B97F4A7C15)
_NO_ID = np.iinfo(np.int64).max

_TRIGGERS = "bucket int, block int, n int, triggers binary"
_PHRASES = "bucket int, block int, phrases binary"
_SEEN = "block int, bucket int, bits binary, seen binary"
_RESULT = "doc_id bigint, n_bytes bigint, spans array<struct<start: bigint, stop: bigint>>, kept binary"


class Cuts(NamedTuple):
    """Phrase i covers ``counts[i]`` windows from ``starts[i]`` on, its trigger stands ``triggers[i]`` bytes in.

    ``keys`` hold the bucket of the trigger in the high half and its fingerprint in the low half.
    """

    starts: np.ndarray
    counts: np.ndarray
    triggers: np.ndarray
    keys: np.ndarray


class Phrases(NamedTuple):
    """As ``Cuts``; ``rows`` hold the text of each phrase.

    ``order`` sorts phrases by bucket and content; ``groups`` are the borders of equal ones in that order.
    """

    starts: np.ndarray
    counts: np.ndarray
    triggers: np.ndarray
    rows: np.ndarray
    order: np.ndarray
    groups: np.ndarray
    buckets: np.ndarray


def _words_at(data: np.ndarray) -> np.ndarray:
    """The 8 bytes from each position on as one number; ``data`` ends in 8 spare bytes."""
    return np.ndarray(len(data) - 8, "<u8", data, strides=(1,))


def _padded(starts: np.ndarray, lengths: np.ndarray, data: np.ndarray, width: int) -> np.ndarray:
    """One row of ``width`` bytes for each stretch, filled up with zeros."""
    rows = np.lib.stride_tricks.as_strided(data, (len(data) - width, width), (1, 1))[starts]
    rows[np.arange(width) >= lengths[:, None]] = 0
    return rows


def _content(rows: np.ndarray, lengths: np.ndarray, triggers: np.ndarray) -> np.ndarray:
    numbers = np.ascontiguousarray(rows).view(np.uint64)
    hashes = mix((lengths.astype(np.uint64) << _U(8)) + triggers.astype(np.uint64) + _SPREAD)
    for k in range(numbers.shape[1]):
        hashes = mix(hashes ^ numbers[:, k]) + _SPREAD
    return hashes


def _trigger_positions(data: np.ndarray, starts: int, length: int) -> np.ndarray:
    """For each window, where its trigger stands."""
    found, span, step = np.empty(starts, np.uint32), length - TRIGGER + 1, 1 << 17
    words = _words_at(data)
    for a in range(0, starts, step):
        b = min(a + step, starts)
        m = b - a + span - 1
        low, high = words[a : a + m].copy(), words[a + 8 : a + 8 + m].copy()
        hashes = (low ^ (low >> _U(31))) * _SPREAD + high
        hashes = (hashes ^ (hashes >> _U(32))) * _U(0xD6E8FEB86659FD93)
        least, width = (hashes & _HIGH) | np.arange(a, a + m, dtype=np.uint64), 1
        while width * 2 <= span:
            least, width = np.minimum(least[:-width], least[width:]), width * 2
        if span > width:
            least = np.minimum(least[: width - span], least[span - width :])
        found[a:b] = least & _LOW
    return found


def _cut(data: np.ndarray, offsets: np.ndarray, length: int, buckets: int) -> Cuts:
    """``data`` ends in ``_width(length)`` spare bytes that belong to no document."""
    size = int(offsets[-1])
    windows = max(size - length + 1, 0)
    positions = np.full(windows + 2, _LOW, np.uint32)
    if windows:
        positions[1:-1] = _trigger_positions(data, windows, length)
        inside = np.zeros(size + 2, np.int8)
        lasts = offsets[1:] - length + 1
        long = lasts > offsets[:-1]
        inside[offsets[:-1][long]] = 1
        inside[lasts[long]] -= 1
        positions[1:-1][np.cumsum(inside[:windows], dtype=np.int8) == 0] = _LOW
    borders = np.flatnonzero(positions[1:] != positions[:-1])
    starts, stops, at = borders[:-1], borders[1:], positions[1:][borders[:-1]].astype(np.int64)
    real = at != int(_LOW)
    starts, counts, at = starts[real], (stops - starts)[real], at[real]
    words = _words_at(data)
    hashes = mix(mix(words[at]) + words[at + 8])
    keys = (((hashes >> _U(32)) * _U(buckets)) & _HIGH) | (hashes & _LOW)
    return Cuts(starts, counts, at - starts, keys)


def _phrases(cuts: Cuts, data: np.ndarray, length: int, shared: pa.Table) -> Phrases:
    """The phrases whose triggers stand in other documents too, by the bits that each bucket sent back."""
    distinct, place = np.unique(cuts.keys, return_inverse=True)
    wanted = np.zeros(len(distinct), bool)
    for bucket, bits in zip(shared["bucket"].to_pylist(), shared["bits"]):
        a, b = np.searchsorted(distinct, np.array([bucket, bucket + 1], np.uint64) << _U(32))
        wanted[a:b] = np.unpackbits(np.frombuffer(bits.as_py(), np.uint8), count=b - a)
    some = wanted[place]
    starts, counts, triggers = cuts.starts[some], cuts.counts[some], cuts.triggers[some]
    lengths = counts + length - 1
    rows = _padded(starts, lengths, data, _width(length))
    dealt = (cuts.keys[some] >> _U(32)).astype(np.int64)
    hashes = _content(rows, lengths, triggers)
    order = np.lexsort((hashes, dealt))
    ordered = hashes[order]
    groups = np.flatnonzero(np.concatenate([[True], ordered[1:] != ordered[:-1]])) if len(order) else np.empty(0, int)
    return Phrases(starts, counts, triggers, rows, order, groups, dealt)


def _triggers(length: int, buckets: int):
    """Of each block, the distinct triggers by bucket, as 32-bit fingerprints, and which stand there more than once."""

    def run(key: tuple, table: pa.Table) -> pa.Table:
        _, data, offsets = _read(table, length)
        distinct, times = np.unique(_cut(data, offsets, length, buckets).keys, return_counts=True)
        dealt = (distinct >> _U(32)).astype(np.int64)
        borders = np.flatnonzero(np.concatenate([[True], dealt[1:] != dealt[:-1]])) if len(dealt) else np.empty(0, int)
        packer, packed = zstandard.ZstdCompressor(1), []
        for a, b in zip(borders, [*borders[1:], len(dealt)]):
            steps = np.diff(distinct[a:b] & _LOW, prepend=_U(0)).astype(np.uint32)
            packed.append(packer.compress(np.packbits(times[a:b] > 1).tobytes() + steps.view(np.uint8).reshape(-1, 4).T.tobytes()))
        return pa.table({
            "bucket": pa.array(dealt[borders], pa.int32()),
            "block": pa.array([key[0].as_py()] * len(packed), pa.int32()),
            "n": pa.array(np.diff(np.append(borders, len(dealt))), pa.int32()),
            "triggers": pa.array(packed, pa.binary()),
        })

    return run


def _shared(key: tuple, table: pa.Table) -> pa.Table:
    """For each block a bit per trigger: whether it stands more than once in the corpus."""
    sizes, parts, repeated = table["n"].to_pylist(), [], []
    for n, packed in zip(sizes, table["triggers"]):
        raw = np.frombuffer(zstandard.ZstdDecompressor().decompress(packed.as_py()), np.uint8)
        repeated.append(np.unpackbits(raw[: -4 * n], count=n).astype(bool))
        parts.append(np.cumsum(np.ascontiguousarray(raw[-4 * n :].reshape(4, n).T).view(np.uint32).ravel(), dtype=np.uint32))
    _, place, times = np.unique(np.concatenate(parts), return_inverse=True, return_counts=True)
    wanted = (times[place] > 1) | np.concatenate(repeated)
    bits = [np.packbits(x).tobytes() for x in np.split(wanted, np.cumsum(sizes)[:-1])]
    return pa.table({"block": table["block"], "bucket": table["bucket"], "bits": pa.array(bits, pa.binary()), "seen": pa.nulls(len(bits), pa.binary())})


def _width(length: int) -> int:
    return -(-(2 * length - TRIGGER) // 8) * 8


def _read(table: pa.Table, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Documents of a block by doc_id; those without one come last. Returns ids, bytes with spare ones, and offsets."""
    ids = table["doc_id"].combine_chunks().fill_null(_NO_ID).to_numpy(zero_copy_only=False)
    order = np.argsort(ids, kind="stable")
    data, offsets = utf8(table["text"].take(pa.array(order)))
    return ids[order], np.concatenate([data, np.zeros(_width(length) + 16, np.uint8)]), offsets


def _groups(found: Phrases) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each distinct phrase its first and last occurrence and its bucket."""
    ends = np.append(found.groups, len(found.order))[1:] - 1
    first = found.order[found.groups]
    return first, found.order[ends], found.buckets[first]


def _dictionary(length: int, buckets: int):
    def run(key: tuple, table: pa.Table, shared: pa.Table) -> pa.Table:
        ids, data, offsets = _read(table, length)
        found = _phrases(_cut(data, offsets, length, buckets), data, length, shared)
        first, last, dealt = _groups(found)
        of = lambda occurrence: ids[np.searchsorted(offsets, found.starts[occurrence], side="right") - 1]
        earliest, several = of(first), of(last) > of(first)
        borders = np.flatnonzero(np.concatenate([[True], dealt[1:] != dealt[:-1]])) if len(dealt) else []
        packer, packed = zstandard.ZstdCompressor(1), []
        for a, b in zip(borders, [*borders[1:], len(dealt)]):
            one = first[a:b]
            rows, counts = found.rows[one], found.counts[one]
            text = rows[np.arange(rows.shape[1]) < (counts + length - 1)[:, None]]
            head = np.stack([counts, found.triggers[one], several[a:b]]).astype(np.uint16)
            packed.append(packer.compress(np.int64(b - a).tobytes() + head.tobytes() + earliest[a:b].tobytes() + text.tobytes()))
        return pa.table({
            "bucket": pa.array(dealt[borders] if len(dealt) else [], pa.int32()),
            "block": pa.array([key[0].as_py()] * len(packed), pa.int32()),
            "phrases": pa.array(packed, pa.binary()),
        })

    return run


def _unpack(packed: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    raw = zstandard.ZstdDecompressor().decompress(packed)
    n = int(np.frombuffer(raw, np.int64, 1)[0])
    return np.frombuffer(raw, np.uint16, 3 * n, 8).reshape(3, n), np.frombuffer(raw, np.int64, n, 8 + 6 * n), np.frombuffer(raw, np.uint8, offset=8 + 14 * n)


def _earliest(rows: np.ndarray, counts: np.ndarray, ids: np.ndarray, length: int) -> np.ndarray:
    """For each window of the phrases, one phrase after the other, the smallest id of a phrase that holds it.

    Suffixes are sorted by their first ``length`` bytes; equal neighbours are one string.
    """
    phrase = np.repeat(np.arange(len(counts)), counts)
    within = np.arange(len(phrase)) - np.repeat(np.cumsum(counts) - counts, counts)
    at = phrase * rows.shape[1] + within
    words = _words_at(np.concatenate([rows.ravel(), np.zeros(8, np.uint8)]))
    keys = [words[at + k].byteswap() for k in [*range(0, length - 7, 8), *([length - 8] if length % 8 else [])]]
    order = np.lexsort(keys[::-1])
    fresh = np.zeros(len(order), bool)
    fresh[:1] = True
    for key in keys:
        key = key[order]
        fresh[1:] |= key[1:] != key[:-1]
    borders = np.flatnonzero(fresh)
    least = np.minimum.reduceat(ids[phrase][order], borders)
    result = np.empty(len(order), np.int64)
    result[order] = np.repeat(least, np.diff(np.append(borders, len(order))))
    return result


def _first_seen(length: int, at_once: int = 1 << 20):
    def run(key: tuple, table: pa.Table) -> pa.Table:
        parts = [_unpack(x.as_py()) for x in table["phrases"]]
        heads = np.concatenate([x[0] for x in parts], axis=1).astype(np.int64)
        ids, data = np.concatenate([x[1] for x in parts]), np.concatenate([x[2] for x in parts])
        sizes = np.array([len(x[1]) for x in parts])
        del parts
        counts, triggers, several = heads
        lengths = counts + length - 1
        begins = np.cumsum(lengths) - lengths
        data = np.concatenate([data, np.zeros(_width(length) + 16, np.uint8)])
        rows = _padded(begins, lengths, data, _width(length))
        words = _words_at(data)
        trigger = mix(mix(words[begins + triggers]) + words[begins + triggers + 8])
        content = _content(rows, lengths, triggers)
        del data, words
        order = np.lexsort((content, trigger))
        trigger, content = trigger[order], content[order]
        fresh = np.concatenate([[True], (content[1:] != content[:-1]) | (trigger[1:] != trigger[:-1])])
        distinct = np.flatnonzero(fresh)
        least = np.minimum.reduceat(ids[order], distinct)
        entry = np.empty(len(order), np.int64)
        entry[order] = np.cumsum(fresh) - 1
        one, trigger = order[distinct], trigger[distinct]
        # Runs of windows that first occur in the same document, one distinct phrase after the other.
        shares = np.concatenate([[False], trigger[1:] == trigger[:-1]])
        alone = np.flatnonzero(~(shares | np.append(shares[1:], False)))
        runs = [np.stack([alone, np.zeros_like(alone), counts[one[alone]] - 1, least[alone]])]
        together = np.flatnonzero(shares | np.append(shares[1:], False))
        leaders, ends = np.flatnonzero(~shares[together]), np.cumsum(counts[one[together]])
        a = 0
        while a < len(together):
            done = ends[a - 1] if a else 0
            later = leaders[leaders > a]
            fits = later[ends[later - 1] - done <= at_once]
            b = int(fits[-1] if len(fits) else later[0] if len(later) else len(together))
            if ends[-1] - done <= at_once:
                b = len(together)
            some = together[a:b]
            n = counts[one[some]]
            first = _earliest(rows[one[some]], n, least[some], length)
            phrase, within = np.repeat(some, n), np.arange(len(first)) - np.repeat(np.cumsum(n) - n, n)
            borders = np.flatnonzero(np.concatenate([[True], (first[1:] != first[:-1]) | (phrase[1:] != phrase[:-1])]))
            runs.append(np.stack([phrase[borders], within[borders], within[np.append(borders[1:], len(first)) - 1], first[borders]]))
            a = b
        phrase, low, high, first = np.concatenate(runs, axis=1)
        sort = np.argsort(phrase, kind="stable")
        low, high, first = low[sort], high[sort], first[sort]
        begin = np.searchsorted(phrase[sort], np.arange(len(distinct) + 1))
        # What each block needs to know: runs that first occur before one of its documents with the phrase.
        n = np.diff(begin)[entry]
        owner = np.repeat(np.arange(len(entry)), n)
        run_of = np.repeat(begin[entry], n) + np.arange(len(owner)) - np.repeat(np.cumsum(n) - n, n)
        told = (first[run_of] < ids[owner]) | (several[owner] > 0)
        owner, run_of = owner[told], run_of[told]
        edges = np.searchsorted(owner, np.concatenate([[0], np.cumsum(sizes)]))
        packer, blocks, packed = zstandard.ZstdCompressor(3), [], []
        for k, block in enumerate(table["block"].to_pylist()):
            a, b = edges[k], edges[k + 1]
            if a < b:
                some = run_of[a:b]
                blocks.append(block)
                packed.append(packer.compress(np.stack([owner[a:b] - sizes[:k].sum(), low[some], high[some], first[some]]).tobytes()))
        return pa.table({"block": pa.array(blocks, pa.int32()), "bucket": pa.array([key[0].as_py()] * len(blocks), pa.int32()), "bits": pa.nulls(len(blocks), pa.binary()), "seen": pa.array(packed, pa.binary())})

    return run


def _marked(length: int, buckets: int):
    def run(table: pa.Table, known: pa.Table) -> pa.Table:
        ids, data, offsets = _read(table, length)
        size = int(offsets[-1])
        removed = np.zeros(size, bool)
        seen = known.filter(pc.is_valid(known["seen"]))
        if seen.num_rows:
            found = _phrases(_cut(data, offsets, length, buckets), data, length, known.filter(pc.is_valid(known["bits"])))
            _, _, dealt = _groups(found)
            told = []
            for bucket, packed in zip(seen["bucket"].to_pylist(), seen["seen"]):
                runs = np.frombuffer(zstandard.ZstdDecompressor().decompress(packed.as_py()), np.int64).reshape(4, -1).copy()
                runs[0] += np.searchsorted(dealt, bucket)
                told.append(runs)
            group, low, high, first = np.concatenate(told, axis=1)
            n = np.diff(np.append(found.groups, len(found.order)))[group]
            which = np.repeat(np.arange(len(group)), n)
            place = found.order[np.repeat(found.groups[group], n) + np.arange(len(which)) - np.repeat(np.cumsum(n) - n, n)]
            starts = found.starts[place]
            later = ids[np.searchsorted(offsets, starts, side="right") - 1] > first[which]
            starts, which = starts[later], which[later]
            change = np.bincount(starts + low[which], minlength=size + 1) - np.bincount(starts + high[which] + length, minlength=size + 1)
            removed = np.cumsum(change[:size]) > 0
        edge = np.zeros(size + 1, bool)
        edge[offsets] = True
        before, after = np.concatenate([[False], removed[:-1]]), np.append(removed[1:], False)
        starts = np.flatnonzero(removed & (~before | edge[:-1]))
        stops = np.flatnonzero(removed & (~after | edge[1:])) + 1
        kept = np.concatenate([[0], np.cumsum(~removed)])[offsets]
        return pa.table({
            "doc_id": pa.array(ids, pa.int64(), mask=ids == _NO_ID),
            "n_bytes": np.diff(offsets),
            "spans": _lists(np.searchsorted(starts, offsets), starts, stops, offsets),
            "kept": pa.Array.from_buffers(pa.binary(), len(ids), [None, pa.py_buffer(kept.astype(np.int32)), pa.py_buffer(data[:size][~removed])]),
        })

    return run


def _lists(first: np.ndarray, starts: np.ndarray, stops: np.ndarray, offsets: np.ndarray) -> pa.Array:
    begin = np.repeat(offsets[:-1], np.diff(first))
    spans = pa.StructArray.from_arrays([pa.array(starts - begin), pa.array(stops - begin)], ["start", "stop"])
    return pa.ListArray.from_arrays(pa.array(first, pa.int32()), spans)


def without_repeats(docs: DataFrame, length: int = 50, block_bytes: int = 4 << 20, bucket_bytes: int = 24 << 20) -> DataFrame:
    """What is left of each document without the strings of ``length`` bytes that a smaller doc_id holds too.

    Returns one row per row of ``docs``: ``doc_id``, ``n_bytes`` of the text, ``spans`` of removed bytes and the bytes
    ``kept``. Strings never reach over the border of a document, and are judged on the texts as they came. Texts under
    ``length`` bytes, empty and null ones stay as they are. Rows with the same doc_id do not remove each other's text;
    rows without one count as later than all others.
    """
    if not 2 * TRIGGER <= length <= 1000:
        raise ValueError("length must be 32 to 1000")
    total = text_bytes(docs)
    # Each window adds its own byte to a phrase, which then has length - 1 more; about 2 phrases begin in length - 15 bytes.
    buckets = max(1, int(total * (1 + 2 * (length - 1) / (length - TRIGGER + 2)) / bucket_bytes))
    blocks = in_blocks(docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text"), total, block_bytes)
    triggers = blocks.groupBy("block").applyInArrow(_triggers(length, buckets), _TRIGGERS)
    shared = triggers.groupBy("bucket").applyInArrow(_shared, _SEEN)
    phrases = blocks.groupBy("block").cogroup(shared.groupBy("block")).applyInArrow(_dictionary(length, buckets), _PHRASES)
    seen = phrases.groupBy("bucket").applyInArrow(_first_seen(length), _SEEN)
    return blocks.groupBy("block").cogroup(shared.union(seen).groupBy("block")).applyInArrow(_marked(length, buckets), _RESULT)
