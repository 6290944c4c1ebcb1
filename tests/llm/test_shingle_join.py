"""Linked documents against a comparison of all pairs."""

import random
import re

import numpy as np
import pyarrow as pa
import pytest

from tests.conftest import data_dir
from vaultline.llm import shingle_join

SCHEMA = "doc_id long, text string, n long, digest string, shingles string"


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def brute_force(texts):
    """doc_id: (set size, smallest linked id) by comparing every pair that shares a shingle."""
    sets = {i: shingles(t) for i, t in texts}
    root, holders = {i: i for i in sets}, {}

    def top(i):
        while root[i] != i:
            i = root[i]
        return i

    for i, own in sets.items():
        for other in {j for x in own for j in holders.get(x, [])}:
            if 100 * len(own & sets[other]) >= 80 * len(own | sets[other]):
                a, b = sorted((top(i), top(other)))
                root[b] = a
        for x in own:
            holders.setdefault(x, []).append(i)
    return {i: (len(own), top(i)) for i, own in sets.items()}


def found(df):
    return {r.doc_id: (r.n_shingles, r.component_id) for r in df.collect()}


def corpus():
    """Made-up texts: chains of edits, supersets, copies that differ in case or white space, and odd ones."""
    rng = random.Random(5)
    words = ["".join(rng.choices("abcdeÉé", k=5)) for _ in range(400)]
    texts = []
    for n in (1, 3, 5, 8, 9, 40, 40, 300, 300, 3000):
        body = rng.choices(words, k=n)
        for _ in range(12):
            texts.append(" ".join(body))
            at = rng.randrange(len(body))
            body = [*body[:at], *rng.choices(words, k=rng.randint(0, 2)), *body[at + rng.randint(0, 1):]] or ["abc"]
    texts += [texts[60].upper().replace("É", "é"), texts[61].replace(" ", "\n\t"), texts[70] + " " + texts[62], "", None, " \n"]
    texts += ["a b c d", "A b\x0bc d", "a b c d", " ", texts[100], texts[100]]
    rng.shuffle(texts)
    return [(i * 7 - 50, t) for i, t in enumerate(texts)]


def test_equals_all_pairs_with_odd_rows(spark):
    rows = corpus()
    docs = spark.createDataFrame([(i, t, None, "x", None) for i, t in rows], SCHEMA)
    assert found(shingle_join.linked_documents(docs)) == brute_force(rows)
    assert shingle_join.linked_documents(docs.limit(0)).count() == 0
    repeated = shingle_join.linked_documents(docs.union(docs))
    assert repeated.count() == 2 * len(rows) and found(repeated) == brute_force(rows)


def test_groups_are_opened_for_sets_that_have_no_similar_neighbour(spark, monkeypatch):
    """Without groups to begin with, every link has to come from the matrix."""
    monkeypatch.setattr(shingle_join, "_neighbour_links", lambda sets: spark.createDataFrame([], "a long, b long"))
    monkeypatch.setattr(shingle_join, "PIECE_SETS", 2)
    rows = corpus()
    assert found(shingle_join.linked_documents(spark.createDataFrame(rows, "doc_id long, text string"))) == brute_force(rows)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_equals_all_pairs_on_documents(spark, folder):
    docs = spark.read.parquet(f"{data_dir(folder)}/documents.parquet").select("doc_id", "text").collect()
    assert found(shingle_join.document_links(spark, data_dir(folder))) == brute_force([tuple(r) for r in docs])


def test_shingle_sets_of_short_texts():
    assert len(shingle_join.shingle_set(np.zeros(0, np.uint64))) == 0
    assert len(shingle_join.shingle_set(np.arange(3, dtype=np.uint64))) == 1
    assert len(shingle_join.shingle_set(np.zeros(9, np.uint64))) == 1


def test_a_comparison_links_classes_not_all_pairs():
    sets, n = [list(range(k, k + 100)) for k in range(6)] * 2, 12
    table = pa.table({"class_id": range(n), "n": [100] * n, "shingles": sets, "asks": [k < 6 for k in range(n)]})
    assert shingle_join._compare(table).num_rows == n - 1
    same_class = table.set_column(0, "class_id", pa.array([5] * n))
    assert shingle_join._compare(same_class).num_rows == 0
