"""Spelling variants: groups each word with more frequent words that are one edit away.

Near words are found in sorted lists.  One edit leaves either the first or the
last half of a word as it is, so words meet others with the same beginning,
and, written backwards, with the same end.  Each list is read in order with
rows of the edit matrix for all its words at once: the rows of the beginning
that a word shares with the one before are used again, and words leave a row
when no continuation can bring them back to one edit.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vaultline.llm.common import written

LETTERS = r"[A-Za-zÀ-ÿ]+"
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"

#: Only longer and more frequent words take part.
LEAST_LENGTH, LEAST_COUNT = 6, 5

#: How many times as frequent the right spelling is at least.
FREQUENCY_RATIO = 5

#: Words of one list that are compared in one piece; longer lists are cut and compared piece by piece.
PIECE_WORDS = 2000


def letter_runs(text: Column) -> Column:
    """All maximal runs of Latin letters, as an array; null for a null text."""
    return F.regexp_extract_all(text, F.lit(LETTERS), F.lit(0))


def lower_ascii(word: Column) -> Column:
    """The word with A-Z in lower case and all other letters as they are."""
    return F.when(F.length(word) == F.octet_length(word), F.lower(word)).otherwise(
        F.translate(word, CAPITALS, CAPITALS.lower()))


def word_counts(words: DataFrame) -> DataFrame:
    """word and n (occurrences) of all words that are long and frequent enough."""
    return (words.where(F.length("word") >= LEAST_LENGTH).groupBy("word").agg(F.count("*").alias("n"))
            .where(F.col("n") >= LEAST_COUNT))


def one_edit_apart(words: list[str], shared: int) -> list[tuple[int, int]]:
    """All (i, j) for which ``words[i]`` and ``words[j]`` differ by one inserted, deleted or replaced character.

    ``words`` are different, sorted, and equal in their first ``shared`` (one or more) characters.
    A row of the edit matrix has a value for the diagonal and one on each side of it.
    """
    sizes = np.fromiter(map(len, words), np.int64, len(words))
    letters = np.zeros((len(words), int(sizes.max()) + 2), np.uint32)
    for i, word in enumerate(words):
        letters[i, :len(word)] = np.frombuffer(word.encode("utf-32-le"), np.uint32)
    # Rows by length of the beginning, from the shared one on: the words still within one edit, and their values.
    rows = [(np.arange(len(words)), np.tile(np.array([1, 0, 1]), (len(words), 1)))]
    found = []
    for i, word in enumerate(words):
        if i:
            common = np.flatnonzero(letters[i] != letters[i - 1])[0]
            del rows[max(1, common - shared + 1):]
        while len(rows[-1][0]) > 1 and shared + len(rows) <= len(word):
            near, old = rows[-1]
            at = shared + len(rows) - 1
            new = old + (letters[near, at - 1:at + 2] != letters[i, at])
            new[:, 0] = np.minimum(new[:, 0], old[:, 1] + 1)
            new[:, 1] = np.minimum(new[:, 1], np.minimum(old[:, 2], new[:, 0]) + 1)
            new[:, 2] = np.minimum(new[:, 2], new[:, 1] + 1)
            keep = new.min(axis=1) <= 1
            rows.append((near[keep], new[keep]))
        near, values = rows[-1]
        if len(near) > 1 and shared + len(rows) - 1 == len(word):
            beside = sizes[near] - len(word) + 1
            fits = (beside >= 0) & (beside <= 2)
            fits[fits] = values[fits, beside[fits]] == 1
            found += [(i, j) for j in near[fits].tolist()]
    return found


def _lists(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[pa.Table]:
    """Runs of rows with equal ``keys`` from batches that are sorted by them."""
    rest = None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        table = pa.concat_tables([rest, table]).combine_chunks() if rest is not None else table
        new = np.zeros(max(0, table.num_rows - 1), bool)
        for key in keys:
            values = table.column(key).to_numpy()
            new |= values[1:] != values[:-1]
        starts = [0, *(np.flatnonzero(new) + 1).tolist()]
        for start, end in zip(starts, starts[1:]):
            yield table.slice(start, end - start)
        rest = table.slice(starts[-1])
    if rest is not None and rest.num_rows:
        yield rest


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    keys = ["backwards", "beginning", "low", "high"]
    for table in _lists(batches, keys):
        texts, counts = table.column("text").to_pylist(), table.column("n").to_numpy()
        pairs = one_edit_apart(texts, len(table.column("beginning")[0].as_py()))
        if pairs:
            turn = -1 if table.column("backwards")[0].as_py() else 1
            yield pa.record_batch([pa.array([texts[i][::turn] for i, _ in pairs]), pa.array([texts[j][::turn] for _, j in pairs]),
                                   pa.array([counts[j] for _, j in pairs], pa.int64())], ["word", "near", "near_n"])


def near_words(words: DataFrame) -> DataFrame:
    """word, near and near_n (its count) of all pairs of ``words`` (word, n) one edit apart, in both directions.

    Half of the shorter word is the same in both at one end; a word does not know
    whether the other one is longer, so it enters the lists of two lengths.
    """
    spellings = F.array(F.struct(F.lit(False).alias("backwards"), F.col("word").alias("text")),
                        F.struct(F.lit(True).alias("backwards"), F.reverse("word").alias("text")))
    halves = F.array_distinct(F.transform(F.array(F.length("word"), F.length("word") - 1),
                                          lambda n: F.greatest(F.floor(n / 2), F.lit(LEAST_LENGTH // 2)).cast("int")))
    entries = (words.select("n", halves.alias("halves"), F.inline(spellings))
               .select("n", "backwards", "text", F.explode("halves").alias("half"))
               .select("n", "backwards", "text", F.substring(F.col("text"), F.lit(1), F.col("half")).alias("beginning")))
    lists = entries.groupBy("backwards", "beginning").agg(F.count("*").alias("size")).where("size > 1")
    pieces = F.ceil(F.col("size") / PIECE_WORDS)
    piece = F.pmod(F.xxhash64("text"), pieces)
    cells = (entries.join(lists, ["backwards", "beginning"])
             .select("n", "backwards", "text", "beginning", piece.alias("own"),
                     F.explode(F.sequence(F.lit(0).cast("long"), pieces - 1)).alias("other"))
             .select("n", "backwards", "text", "beginning", F.least("own", "other").alias("low"),
                     F.greatest("own", "other").alias("high")))
    keys = ["backwards", "beginning", "low", "high"]
    return (cells.repartition(*keys).sortWithinPartitions(*keys, "text")
            .mapInArrow(_scan, "word string, near string, near_n long").distinct())


def spelling_forms(words: DataFrame) -> DataFrame:
    """The usual spelling of each of ``words`` (word, n; each word once).

    ``form`` is the most frequent near word (of equally frequent ones the first
    in code-point order) if it is at least ``FREQUENCY_RATIO`` times as frequent, else
    null; ``root`` is where following the forms ends.  An empty table gives no rows.
    """
    words = written(words.select("word", "n"), "words")
    best = near_words(words).groupBy("word").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best"))
    usual = -F.col("best.less") >= FREQUENCY_RATIO * F.col("n")
    found = written(words.join(best, "word", "left").select(
        "word", F.when(usual, F.col("best.near")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(usual, -F.col("best.less")).alias("form_n")), "forms")
    # Each step to a form multiplies the count by five, so 2 ** 5 steps are more than any chain has.
    roots = found.where("form is not null").select("word", F.col("form").alias("root"))
    for _ in range(5):
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = written(roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root")), "roots")
    return found.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
