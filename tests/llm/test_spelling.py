"""Near words and usual spellings against a comparison of all pairs of words."""

import random

import pytest

from vaultline.llm import spelling


def one_edit(a, b):
    if abs(len(a) - len(b)) > 1 or a == b:
        return False
    i = next((k for k, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))
    return a[i + (len(a) >= len(b)):] == b[i + (len(b) >= len(a)):]


def expected(counts):
    out = {}
    for word, n in counts.items():
        near = [x for x in counts if one_edit(word, x)]
        best = min(near, key=lambda x: (-counts[x], x), default=None)
        out[word] = (best if near and counts[best] >= 5 * n else None, n, len(near))
    return out


def vocabulary():
    """Made-up words over few letters, so that many are one edit apart, with ties and chains of counts."""
    rng = random.Random(2)
    words = {"".join(rng.choices("abé", k=rng.randint(6, 9))) for _ in range(900)}
    words |= {"zzzzzz", "zzzzzzz", "aaaaaa" + "b" * 40, "aaaaaa" + "b" * 41, "éèêëéè", "éèêëéé"}
    return {w: rng.choice([5, 5, 25, 26, 125, 700, 4000]) for w in sorted(words)}


@pytest.mark.parametrize("piece", [2000, 7])
def test_forms_equal_all_pairs(spark, monkeypatch, piece):
    monkeypatch.setattr(spelling, "PIECE_WORDS", piece)
    counts = vocabulary()
    rows = spark.createDataFrame([(w, n, "x", None) for w, n in counts.items()], "word string, n long, near string, text string")
    found = {r.word: r for r in spelling.spelling_forms(rows).collect()}
    assert {w: (r.form, r.n, r.n_near) for w, r in found.items()} == expected(counts)
    for word, row in found.items():
        root = word
        while found[root].form:
            root = found[root].form
        assert row.root == root and row.form_n == (counts[row.form] if row.form else None)


def test_empty_vocabulary(spark):
    assert spelling.spelling_forms(spark.createDataFrame([], "word string, n long")).count() == 0


def test_sorted_list_scan_starts_after_the_shared_beginning():
    words = sorted(["abcdef", "abcdeg", "abcdefg", "abcxef", "abc", "abcd", "abdcef"[:3] + "zzz"])
    shared = [w for w in words if w.startswith("ab") ]
    assert {(shared[i], shared[j]) for i, j in spelling.one_edit_apart(shared, 2)} == {
        (a, b) for a in shared for b in shared if one_edit(a, b)}


def test_words_of_texts(spark):
    # Made-up text with letters in and out of the range, and counts on both sides of the limit.
    text = "Straße_STRAßE ÉCOLES écoles łabcdefł abcdef9 " * 5
    docs = spark.createDataFrame([(text,), (None,), ("",)], "text string")
    words = docs.selectExpr("text").select(spelling.letter_runs(docs.text).alias("runs")).selectExpr("explode(runs) as run")
    counts = spelling.word_counts(words.select(spelling.lower_ascii(words.run).alias("word")))
    assert {tuple(r) for r in counts.collect()} == {("straße", 10), ("École".lower()[0] + "coles", 5), ("Écoles", 5), ("abcdef", 10)}
