"""Token alignment against offsets worked out one by one, with public tokenizers."""

import collections
import os

import pytest
import sentencepiece
import tokenizers

from staffwell.llm.alignment import aligned, tokenizer, with_link_counts
from staffwell.llm.storage import stored

NAMES = "byte_bpe_50k.json", "piece_bpe_32k.model"
# Made-up texts: several languages, white space of all kinds, special tokens as plain text, a long word and repeated rows.
TEXTS = [
    "The cat sat on the mat.", "Größe, naïve, 東京 and emoji 🙂!", "a  b   c\n\n d\t e  f ", " leading", "don't  it's", None, "", " ",
    "<|endoftext|> <s> </s>", "shown as ▁ here", "x" * 5_000, " " * 20_000 + "end", "The cat sat on the mat.", "one " * 3_000,
]


@pytest.fixture(scope="module")
def files():
    return [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in NAMES]


def expected(files):
    a, b = tokenizers.Tokenizer.from_file(files[0]), sentencepiece.SentencePieceProcessor(model_file=files[1])
    a.encode_special_tokens = True
    known = [tokenizer(open(path, "rb").read()).tokens for path in files]
    found = []
    for text in TEXTS:
        both = (a.encode(" " + text, add_special_tokens=False).ids, b.encode(text)) if text else ([], [])
        if text and any(b"".join(tokens[k] for k in ids) != (" " + text).encode() for tokens, ids in zip(known, both)):
            both = [], []
        ends = []
        for tokens, ids in zip(known, both):
            end, places = 0, {}
            for place, k in enumerate(ids):
                end += len(tokens[k])
                places[end] = place
            ends.append(places)
        groups, begin = [], (0, 0)
        for end in sorted(ends[0].keys() & ends[1].keys()):
            stop = ends[0][end] + 1, ends[1][end] + 1
            groups.append((both[0][begin[0] : stop[0]], both[1][begin[1] : stop[1]]))
            begin = stop
        found.append((both, groups))
    return found


def test_alignment_matches_single_offsets(spark, files):
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string")
    table = stored(aligned(docs, *files))
    rows = {r.doc_id: r for r in table.collect()}
    counted = {r.doc_id: r for r in with_link_counts(table.select("doc_id", "block", "links")).collect()}
    wanted = expected(files)
    assert len(rows) == len(TEXTS) and not wanted[9][1]
    times = collections.Counter((a[-1], b[-1]) for _, groups in wanted for a, b in groups)
    most = {b: max(n for (_, other), n in times.items() if other == b) for _, b in times}
    for k, (both, groups) in enumerate(wanted):
        assert (rows[k].n_a, rows[k].n_b, rows[k].n_groups) == (*map(len, both), len(groups))
        assert rows[k].groups == ";".join(",".join(map(str, a)) + "|" + ",".join(map(str, b)) for a, b in groups)
        links = [(a[-1], b[-1]) for a, b in groups]
        assert counted[k].count_sum == sum(times[x] for x in links)
        assert counted[k].n_best == sum(times[x] == most[x[1]] for x in links)


def test_no_documents(spark, files):
    table = stored(aligned(spark.createDataFrame([], "doc_id long, text string, links string"), *files))
    assert with_link_counts(table).count() == 0
