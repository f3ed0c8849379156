"""Corpus operators against brute force on small texts that are made up here."""

import collections
import hashlib
import math
import random
import re

import pytest

from pyspark.sql import functions as F
from staffwell.llm import quality, toxicity
from staffwell.llm.decontamination import decontaminated, leaks
from staffwell.llm.language_model import language_scores
from staffwell.llm.mixing import mixed, mixture
from staffwell.llm.near_duplicates import near_duplicates, without_near_duplicates
from staffwell.llm.nearest import nearest
from staffwell.llm.personal_data import personal_data
from staffwell.llm.repeats import without_repeats
from staffwell.llm.sharding import sharded, with_shards

WORD = re.compile(r"[^\x20\x09-\x0D]+")
DOCS = "doc_id long, text string, source string, shard string"


def prose(seed: int, words: int) -> str:
    chosen = random.Random(seed)
    return " ".join("".join(chosen.choice(["ka", "lo", "mi", "né", "ru", "ta"]) for _ in range(chosen.randint(1, 4))) for _ in range(words))


@pytest.fixture(scope="module")
def rows():
    """Copies, near copies, shared passages and odd rows."""
    base = [prose(k, 60 + k) for k in range(12)]
    texts = [*base, base[0], base[0], base[1] + " end", "start " + base[1], base[2][:200] + base[3][:200], None, "", " \n", "one", "one", "a a a " * 90]
    return [(k, text, None if k % 7 == 0 else f"s{k % 3}", "x") for k, text in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, DOCS)


@pytest.mark.parametrize("block", [1 << 22, 2_000])
def test_repeats_match_brute_force(docs, rows, block):
    first = {}
    for k, text, *_ in rows:
        data = (text or "").encode()
        for i in range(len(data) - 49):
            first.setdefault(data[i : i + 50], k)
    for row in without_repeats(docs, block_bytes=block, bucket_bytes=10_000).collect():
        data = (rows[row.doc_id][1] or "").encode()
        gone = {j for i in range(len(data) - 49) if first[data[i : i + 50]] < row.doc_id for j in range(i, i + 50)}
        assert bytes(row.kept) == bytes(x for j, x in enumerate(data) if j not in gone)
        assert {j for x in row.spans for j in range(x.start, x.stop)} == gone


def test_near_duplicates_match_brute_force(docs, rows):
    sets = {}
    for k, text, *_ in rows:
        words = WORD.findall(text or "")
        sets[k] = set(zip(words, words[1:])) if len(words) > 1 else {tuple(words)} if words else set()
    group = {k: k for k in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
    found = {row.doc_id: row for row in near_duplicates(docs, size=2).collect()}
    assert {k: (row.n_shingles, row.component_id, row.kept) for k, row in found.items()} == {k: (len(sets[k]), group[k], group[k] == k) for k in sets}
    assert without_near_duplicates(docs).columns == docs.columns


def test_language_scores_match_counts_and_beat_them(spark):
    rows = [(k, " ".join(random.Random(k).choice(["le chat noir", "the black cat"]) for _ in range(40)), k % 7 == 2) for k in range(200)] + [(200, None, None)]
    found = language_scores(spark.createDataFrame(rows, "doc_id long, text string, held_out boolean")).collect()
    tokens = {k: [*WORD.findall(text or ""), None] for k, text, _ in rows}
    counts = collections.Counter(x for k, _, out in rows if not out for x in tokens[k])
    total = sum(counts.values())
    for row in found:
        assert (row.n_tokens, row.train_tokens) == (len(tokens[row.doc_id]), total)
        assert row.base_score == pytest.approx(sum(math.log10((counts[x] + 1) / (total + len(counts) + 1)) for x in tokens[row.doc_id]))
    held = [row for row in found if row.held_out]
    assert sum(row.score for row in held) > 0.7 * sum(row.base_score for row in held)


def test_language_scores_know_what_follows_rare_words(spark):
    """Each of 3,000 words is always followed by the same one."""

    def text(k: int) -> str:
        chosen = random.Random(k)
        return " ".join(f"a{n} b{n}" for n in (chosen.randrange(3000) for _ in range(100)))

    rows = [(k, text(k), k % 7 == 2) for k in range(400)]
    found = language_scores(spark.createDataFrame(rows, "doc_id long, text string, held_out boolean"), block_bytes=100_000, bucket_bytes=100_000).where("held_out").collect()
    assert sum(row.score for row in found) > 0.65 * sum(row.base_score for row in found)


def test_language_scores_learn_from_every_block(spark):
    """What follows a word is learned although the first of the five blocks is empty."""

    def text(k: int) -> str:
        chosen = random.Random(k)
        return " ".join(f"a{n} b{n}" for n in (chosen.randrange(3000) for _ in range(100)))

    ids = [r.id for r in spark.range(600).where("pmod(xxhash64(id), 5) > 0").limit(400).collect()]
    rows = [(k, text(k), n % 7 == 2) for n, k in enumerate(ids)]
    assert 400_000 < sum(len(r[1]) for r in rows) <= 500_000
    found = language_scores(spark.createDataFrame(rows, "doc_id long, text string, held_out boolean"), block_bytes=100_000, bucket_bytes=100_000).where("held_out").collect()
    assert sum(row.score for row in found) > 0.65 * sum(row.base_score for row in found)


def test_personal_data_places(spark):
    # The names, numbers and addresses are made up.
    text = "é 🙂 mail a.b@c.example.org, card 4111 1111 1111 1111 or 4111111111111112; +1 (202) 555-0143 at 10.0.0.255, 10.0.0.256 iban GB82 WEST 1234 5698 7654 32"
    found = personal_data(spark.createDataFrame([(1, text), (2, None), (3, "")], "doc_id long, text string")).orderBy("doc_id").collect()
    spans = [(x.kind, text[x.start : x.stop]) for x in found[0].findings]
    assert spans == [("email", "a.b@c.example.org"), ("ip", "10.0.0.255"), ("card", "4111 1111 1111 1111"), ("phone", "+1 (202) 555-0143"), ("iban", "GB82 WEST 1234 5698 7654 32")]
    assert found[1].findings == found[2].findings == []


def test_bank_accounts_end_where_their_country_says(spark):
    # The account numbers are made up.
    text = "IBAN GB82WEST12345698765432 Thanks, iban GB82 WEST 1234 5698 7654 32 BIC NWBKGB2L, account NO93 8601 1117 947 2 or DE89370400440532013000 GB82WEST12345698765432X"
    found = personal_data(spark.createDataFrame([(1, text)], "doc_id long, text string")).first().findings
    assert [text[x.start : x.stop] for x in found if x.kind == "iban"] == ["GB82WEST12345698765432", "GB82 WEST 1234 5698 7654 32", "NO93 8601 1117 947", "DE89370400440532013000"]


def test_one_label_counts_for_all_numbers_near_it(spark):
    # The numbers are made up. The label is within 40 characters of the first three, then of the last two.
    numbers = [f"{k}23-45-6789" for k in range(1, 9)]
    texts = ["SSN: " + ", ".join(numbers[:5]), ", ".join(numbers[:5]) + " is the SSN", " ".join(numbers)]
    found = personal_data(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).orderBy("doc_id").collect()
    spans = [[texts[row.doc_id][x.start : x.stop] for x in row.findings if x.kind == "ssn"] for row in found]
    near = lambda text, number: "ssn" in (text[max(0, text.index(number) - 40) : text.index(number)] + " " + text[text.index(number) + 11 :][:40]).lower()
    assert spans == [[x for x in numbers if x in text and near(text, x)] for text in texts]
    assert [len(x) for x in spans] == [3, 3, 0]


def test_mixture_meets_targets(docs):
    found = mixture(docs).collect()
    size, taken, target = collections.Counter(), collections.Counter(), {}
    for row in found:
        size[row.source] += row.size
        taken[row.source] += row.taken
        target[row.source] = row.target
        assert row.taken <= 3 * row.size
    assert sum(target.values()) == pytest.approx(sum(size.values()))
    for source, goal in target.items():
        assert abs(taken[source] - goal) <= 1 and goal <= 3 * size[source]
    assert mixed(docs).columns == docs.columns


def test_shards_are_even_and_keep_copies_together(spark):
    rows = [(k, prose(k % 400, 20 + k % 50), "s", "x") for k in range(500)] + [(500, None, None, None), (501, "", None, None)]
    docs = spark.createDataFrame(rows, DOCS)
    found = sharded(docs, 4).collect()
    load, slots, of_text = collections.Counter(), collections.defaultdict(list), collections.defaultdict(set)
    for row in found:
        load[row.shard] += row.size
        slots[row.shard].append(row.slot)
        of_text[rows[row.doc_id][1] or ""].add(row.shard)
    assert max(load.values()) - min(load.values()) < 0.01 * sum(load.values())
    assert all(sorted(x) == list(range(len(x))) for x in slots.values()) and all(len(x) == 1 for x in of_text.values())
    assert with_shards(docs, 4).count() == len(rows)


def test_leaks_in_any_order(spark):
    parts = [prose(k, 12) for k in range(3)]
    docs = spark.createDataFrame([(1, f"{prose(9, 50)} {parts[2].upper()}! {parts[0]}, {parts[1]}"), (2, prose(8, 90)), (3, parts[0]), (4, None)], "doc_id long, text string")
    benchmark = spark.createDataFrame([(7, " ".join(parts)), (8, "too short"), (9, None)], "item_id long, text string")
    assert [(row.doc_id, row.item_id) for row in leaks(docs, benchmark).collect()] == [(1, 7)]
    assert sorted(row.doc_id for row in decontaminated(docs, benchmark).collect()) == [2, 3, 4]
    assert decontaminated(docs, benchmark.limit(0)).count() == 4


def test_long_quotes_of_a_longer_benchmark_text_are_leaks(spark):
    words = prose(1, 500).split()
    docs = spark.createDataFrame([(1, f"{prose(2, 90)} {' '.join(words[100:300])} {prose(3, 90)}"), (2, " ".join(words[:30])), (3, prose(4, 300))], "doc_id long, text string")
    benchmark = spark.createDataFrame([(7, " ".join(words))], "item_id long, text string")
    assert [(row.doc_id, row.item_id) for row in leaks(docs, benchmark).collect()] == [(1, 7)]
    assert sorted(row.doc_id for row in decontaminated(docs, benchmark).collect()) == [2, 3]


def test_near_duplicates_in_a_large_group_at_the_limit(spark):
    """Edits of one text, about half of whose pairs are links: every group equals that of all pairs compared."""
    chosen, base = random.Random(3), prose(50, 90).split()
    texts = []
    for k in range(600):
        words = list(base)
        for at in chosen.sample(range(90), chosen.choice([2, 4, 5, 8])):
            words[at] = f"w{chosen.random()}"
        texts.append(" ".join(words))
    sets = [set(zip(text.split(), text.split()[1:])) for text in texts]
    group = list(range(len(texts)))

    def root(k):
        while group[k] != k:
            k = group[k]
        return k

    for a, one in enumerate(sets):
        for b in range(a):
            shared = len(one & sets[b])
            if 100 * shared >= 80 * (len(one) + len(sets[b]) - shared):
                low, high = sorted((root(a), root(b)))
                group[high] = low
    found = {row.doc_id: row.component_id for row in near_duplicates(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), size=2).collect()}
    expected = {k: root(k) for k in range(len(texts))}
    assert 1 < len(set(expected.values())) < 400
    assert found == expected


def test_nearest_matches_brute_force(spark):
    chosen = random.Random(5)
    rows = [(k, [float(chosen.randint(-9, 9)) for _ in range(40)]) for k in range(300)] + [(300, None), (301, [None])]
    vectors = spark.createDataFrame(rows, "vec_id long, vector array<double>")
    found = collections.defaultdict(list)
    for row in nearest(vectors, vectors.where("vec_id % 50 = 0"), 5).orderBy("query_id", "rank").collect():
        found[row.query_id].append((-row.score, row.vec_id))
    for query, best in found.items():
        scores = [(-sum(a * b for a, b in zip(rows[query][1], vector)), k) for k, vector in rows[:300] if k != query]
        assert best == sorted(scores)[:5]
    assert len(found) == 6


def test_classifiers_on_texts_held_out(spark):
    # Made-up texts: noisy ones have signs after each word, toxic ones an insult, sometimes in disguise.
    def text(k: int) -> str:
        words = prose(k, 40).split()
        if k % 3 == 0:
            words.insert(k % 30, ["idiot", "1D10T", "worthless"][k % 9 // 3])
        return " ".join(x + "$$$" for x in words) if k % 4 == 0 else " ".join(words)

    docs = spark.createDataFrame([(k, text(k)) for k in range(600)] + [(600, None), (601, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(k, int(k % 4 != 0), int(k % 3 == 0)) for k in range(400)] + [(None, 1, 1), (500, None, None)], "doc_id long, quality int, toxic int")
    good, bad = quality.fit(docs, labels), toxicity.fit(docs, labels)
    scored = docs.select("doc_id", quality.quality(F.col("text"), good).alias("good"), toxicity.toxicity(F.col("text"), bad).alias("toxic")).collect()
    held = [row for row in scored if 400 <= row.doc_id < 600]
    assert sum((row.good > 0.5) == (row.doc_id % 4 != 0) for row in held) > 190
    assert sum((row.toxic > 0.5) == (row.doc_id % 3 == 0) for row in held) > 190
    assert all(0 <= row.good <= 1 and 0 <= row.toxic <= 1 for row in scored)


def test_tables_without_rows_and_rows_without_ids(spark):
    empty = spark.createDataFrame([], DOCS)
    odd = spark.createDataFrame([(None, "no id", "s", "x"), (1, "twice", "s", "x"), (1, "twice", "s", "x")], DOCS)
    held = lambda docs: docs.withColumn("held_out", F.lit(None).cast("boolean"))
    for run in (without_repeats, near_duplicates, personal_data, mixture, sharded, with_shards, lambda docs: language_scores(held(docs))):
        assert run(empty).collect() == []
        assert len(run(odd).collect()) == 3
