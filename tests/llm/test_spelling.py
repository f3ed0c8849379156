"""Spelling variants against a comparison of every word with every other."""

import random

from staffwell.llm.spelling import spelling_variants, words_of


def one_edit(a: str, b: str) -> bool:
    if len(a) < len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(a) == len(b) + 1 and any(a[:k] + a[k + 1 :] == b for k in range(len(a)))


def test_variants_match_brute_force(spark):
    chosen = random.Random(3)
    # Made-up words over few letters, so that many are near each other, some with runs of one letter, and a very long one.
    counts = {"".join(chosen.choice("aabé") for _ in range(chosen.randint(5, 8))): chosen.choice([1, 5, 6, 25, 30, 130, 700]) for _ in range(300)}
    counts |= {"aaaaaa": 5, "aaaaaaa": 25, "aaaaaaaa": 125, "b" * 3_000: 5, "b" * 3_001: 25}
    rows = [(word, "x") for word, n in counts.items() for _ in range(n)] + [(None, "x")] * 9
    found = {r.word: r for r in spelling_variants(spark.createDataFrame(rows, "word string, id string")).collect()}
    known = {word: n for word, n in counts.items() if n >= 5 and len(word) >= 6}
    near = {word: [x for x in known if one_edit(word, x)] for word in known}
    form = {}
    for word, others in near.items():
        best = min(others, key=lambda x: (-known[x], x), default=None)
        form[word] = best if best and known[best] >= 5 * known[word] else None
    assert found.keys() == known.keys()
    for word, row in found.items():
        root = word
        while form[root]:
            root = form[root]
        assert tuple(row) == (word, form[word], root, known[word], len(near[word]), known.get(form[word]))
    assert found["aaaaaa"].root == max((found["aaaaaa"].root, "aaaaaaaa"), key=known.get)


def test_words_of_odd_texts(spark):
    docs = spark.createDataFrame([(1, "Été d'ÉTÉ, x2y"), (2, None), (3, ""), (None, "Ok")], "doc_id long, text string")
    assert sorted(r.word for r in words_of(docs).collect()) == sorted(["Été", "d", "ÉtÉ", "x", "y", "ok"])
    assert spelling_variants(words_of(docs.limit(0))).count() == 0
