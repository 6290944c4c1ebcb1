"""Stupid-backoff scores of documents under a word-pair model of the whole corpus.

Each document is scored by the rest of the corpus: its own occurrences do not
count.  A word that follows its predecessor elsewhere scores the share of the
predecessor's occurrences that it follows; any other backs off to 0.4 times
its own frequency.

Counts of very common words, and of pairs of them, are so few that they are
sent to all tasks.  Any other word is shuffled by hash with the pairs that it
is part of, so that one partition has all its occurrences and counts both the
word and its pairs.  A pair of two such words goes to the partitions of both:
that of the first word scores it if it occurs elsewhere, that of the second if
it does not.  Words, pairs and sums travel packed in arrays, a row for each
block of documents and partition.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vaultline.llm.common import mixed, slices, word_hashes

BACKOFF = 0.4

#: A word that makes up this share of all words or more is very common.
COMMON_SHARE = 1 / 2000

#: Words that one partition counts.
PARTITION_WORDS = 1_500_000

_START = np.uint64(0x51A27)
_FIRST = 1 << 15
_ARRAYS = {"docs": np.int32, "groups": np.int32, "words": np.uint64, "here": np.int32, "entries": np.int32,
           "others": np.uint16, "others_here": np.int32, "times": np.int32, "rare": np.uint64}
_SUMS = ["block", "ids", "sizes", "docs", "sums"]


class _Block:
    """The words of some texts; before the first word of a text stands a start mark.

    ``rank`` is a word's place among the common ones, or their number for any other word.
    """

    def __init__(self, texts: list[str | None], common: np.ndarray):
        self.words, self.sizes = word_hashes(texts)
        self.doc = np.repeat(np.arange(len(texts)), self.sizes)
        self.first = (np.cumsum(self.sizes) - self.sizes)[self.sizes > 0]
        at = np.minimum(np.searchsorted(common, self.words), len(common) - 1)
        self.rank = np.where(common[at] == self.words, at, len(common))
        self.rank_before = self.before(self.rank, np.searchsorted(common, _START))

    def before(self, values: np.ndarray, start) -> np.ndarray:
        """The value of each word's predecessor."""
        moved = np.roll(values, 1)
        moved[self.first] = start
        return moved


def _frequent_words(batches):
    """Counts of the words that are frequent in a block; under no key, the number of all its words."""
    for batch in slices(batches, "text"):
        words, n = np.unique(word_hashes(batch.column("text").to_pylist())[0], return_counts=True)
        often = n >= COMMON_SHARE / 4 * n.sum()
        yield pa.record_batch([pa.array([None, *words[often].view(np.int64).tolist()], pa.int64()),
                               pa.array([n.sum(), *n[often]], pa.int64())], ["k", "n"])


def _common_words(texts: DataFrame) -> np.ndarray:
    """Sorted hashes of the start mark and of all very common words.

    Blocks where a word is not frequent hold at most a quarter of COMMON_SHARE,
    so three quarters of it are left to tell a very common word by.
    """
    rows = texts.mapInArrow(_frequent_words, "k long, n long").groupBy("k").agg(F.sum("n").alias("n")).toArrow()
    known, n = rows["k"].is_valid(), rows["n"].to_numpy()
    total = n[~known.to_numpy()].sum()
    found = rows["k"].filter(known).to_numpy()[n[known.to_numpy()] >= max(2, 0.75 * COMMON_SHARE * total)]
    return np.unique(np.append(found.view(np.uint64), _START))


def _score(rest, first_elsewhere, second_elsewhere, total):
    """Log-score of a pair that occurs ``rest`` times elsewhere, as do its words on their own."""
    return np.where(rest > 0, np.log(np.maximum(rest, 1) / np.maximum(first_elsewhere, 1)),
                    np.log(BACKOFF * np.maximum(second_elsewhere, 0.5) / total))


def score_documents(docs: DataFrame) -> DataFrame:
    """doc_id, n_words, log_score (sum over all words) and score (mean per word) of every document.

    A text without a word, null ones included, has 0 words and null scores.
    Rows that repeat a doc_id are scored one by one.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col("doc_id").cast("long"), "text")
    common = _common_words(texts)
    n = len(common)

    def count_common(batches):
        pairs = np.zeros((n + 1) ** 2, np.int64)
        for batch in slices(batches, "text"):
            block = _Block(batch.column("text").to_pylist(), common)
            pairs += np.bincount(block.rank_before * (n + 1) + block.rank, minlength=len(pairs))
        used = np.flatnonzero(pairs)
        yield pa.record_batch([pa.array(used), pa.array(pairs[used])], ["k", "n"])

    table = texts.mapInArrow(count_common, "k long, n long").groupBy("k").agg(F.sum("n").alias("n")).toArrow()
    pairs = np.zeros((n + 1) ** 2)
    pairs[table["k"].to_numpy()] = table["n"].to_numpy()
    pairs = pairs.reshape(n + 1, n + 1)
    counts, start = pairs.sum(axis=0), np.searchsorted(common, _START)
    total = max(1.0, counts.sum())
    counts[start] = pairs[start].sum()
    shared = spark.sparkContext.broadcast((counts, pairs))
    parts = 1 + int(total) // PARTITION_WORDS

    def split(batches):
        counts, pairs = shared.value
        first = TaskContext.get().partitionId() << 32
        for number, batch in enumerate(slices(batches, "text"), first):
            block = _Block(batch.column("text").to_pylist(), common)
            salt = mixed(block.doc.astype(np.uint64) + np.uint64(1))
            _, group, here = np.unique(mixed(block.words ^ salt), return_inverse=True, return_counts=True)
            here = here[group]
            here_before, words_before = block.before(here, 1), block.before(block.words, _START)
            _, at, times = np.unique(mixed(mixed(block.words + mixed(words_before)) ^ salt),
                                     return_index=True, return_counts=True)
            left, right = block.rank_before[at], block.rank[at]
            sure = (left < n) & (right < n)
            a, b, own = left[sure], right[sure], at[sure]
            value = _score(pairs[a, b] - times[sure], counts[a] - here_before[own], counts[b] - here[own], total)
            base = np.bincount(block.doc[own], times[sure] * value, len(block.sizes))

            second, first_ = np.flatnonzero(right == n), np.flatnonzero(left == n)
            owner = np.concatenate([at[second], at[first_] - 1])
            part = ((mixed(block.words[owner]) >> np.uint64(40)) % np.uint64(parts)).astype(np.int64)
            order = np.argsort((part * len(block.sizes) + block.doc[owner]) * len(block.words) + group[owner])
            owner, part = owner[order], part[order]
            others = np.concatenate([left[second], right[first_] + _FIRST])[order].astype(np.uint16)
            others_here = np.concatenate([here_before[at[second]], here[at[first_]]])[order]
            rare = np.concatenate([words_before[at[second]], block.words[at[first_]]])[order]
            times = np.concatenate([times[second], times[first_]])[order]
            rows = []
            for p in np.unique(part).tolist():
                own = slice(*np.searchsorted(part, [p, p + 1]))
                new = np.flatnonzero(np.diff(group[owner[own]], prepend=-1))
                word = owner[own][new]
                new_doc = np.flatnonzero(np.diff(block.doc[word], prepend=-1))
                unknown = others[own] % _FIRST == n
                arrays = (block.doc[word][new_doc], np.diff(new_doc, append=len(word)), block.words[word], here[word],
                          np.diff(new, append=own.stop - own.start), others[own],
                          np.where(unknown, 0, others_here[own]), times[own], rare[own][unknown])
                rows.append((p, number, *(x.astype(t).tobytes() for x, t in zip(arrays, _ARRAYS.values())), None, None, None))
            # What needs no count from elsewhere passes through one of the partitions.
            rows.append((number % parts, number, np.arange(len(base), dtype=np.int32).tobytes(), *[None] * (len(_ARRAYS) - 1),
                         batch.column("doc_id").to_pylist(), block.sizes.tolist(), base.tobytes()))
            yield pa.record_batch([pa.array(x, t) for x, t in zip(zip(*rows), split_kinds)],
                                  ["part", "block", *_ARRAYS, "ids", "sizes", "base"])

    split_kinds = [pa.int32(), pa.int64(), *[pa.binary()] * len(_ARRAYS), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.binary()]

    def join_counts(batches):
        rows = pa.Table.from_batches(batches) if (batches := [b for b in batches if b.num_rows]) else None
        if rows is None:
            return
        own = rows.filter(rows["words"].is_valid())
        if len(own):
            docs, groups, words, here, entries, others, others_here, times, rare = (
                np.frombuffer(b"".join(own[name].to_pylist()), kind) for name, kind in _ARRAYS.items())
            _, which = np.unique(words, return_inverse=True)
            elsewhere = np.repeat(np.bincount(which, here)[which] - here, entries)
            is_first, rank = others >= _FIRST, others % _FIRST
            unknown = rank == n
            other = rank.astype(np.uint64)
            other[unknown] = rare
            pair = mixed(np.repeat(words, entries) + mixed(other ^ (is_first.astype(np.uint64) << np.uint64(63))))
            _, which = np.unique(pair, return_inverse=True)
            rest = np.bincount(which, times)[which] - times
            others_elsewhere = shared.value[0][rank] - others_here
            value = times * _score(rest, np.where(is_first, elsewhere, others_elsewhere),
                                   np.where(is_first, others_elsewhere, elsewhere), total)
            value[unknown & ((rest > 0) != is_first)] = 0
            sums = np.add.reduceat(np.add.reduceat(value, np.cumsum(entries) - entries), np.cumsum(groups) - groups)
            ends = np.cumsum([len(x) // 4 for x in own["docs"].to_pylist()]).tolist()
            packed = [sums[a:b].tobytes() for a, b in zip([0, *ends], ends)]
            nothing = pa.nulls(len(own), pa.list_(pa.int64()))
            yield pa.record_batch([own["block"].combine_chunks(), nothing, nothing, own["docs"].combine_chunks(),
                                   pa.array(packed, pa.binary())], _SUMS)
        whole = rows.filter(rows["base"].is_valid())
        yield from whole.select(["block", "ids", "sizes", "docs", "base"]).rename_columns(_SUMS).to_batches()

    def add_up(batches):
        blocks: dict[int, list] = {}
        for batch in batches:
            for row in batch.to_pylist():
                known = blocks.setdefault(row["block"], [None, None, np.zeros(0)])
                docs, sums = np.frombuffer(row["docs"], np.int32), np.frombuffer(row["sums"])
                size = max(len(known[2]), int(docs.max(initial=-1)) + 1)
                known[2] = np.pad(known[2], (0, size - len(known[2]))) + np.bincount(docs, sums, size)
                if row["ids"] is not None:
                    known[:2] = row["ids"], row["sizes"]
        for ids, n, sums in blocks.values():
            yield pa.record_batch([pa.array(ids, pa.int64()), pa.array(n, pa.int64()), pa.array(sums)],
                                  ["doc_id", "n_words", "s"])

    packed = "part int, block long, " + ", ".join(f"{name} binary" for name in _ARRAYS)
    sums = (texts.mapInArrow(split, f"{packed}, ids array<long>, sizes array<long>, base binary")
            .repartitionById(parts, "part")
            .mapInArrow(join_counts, "block long, ids array<long>, sizes array<long>, docs binary, sums binary")
            .repartition("block").mapInArrow(add_up, "doc_id long, n_words long, s double"))
    some = F.col("n_words") > 0
    return sums.select("doc_id", "n_words", F.when(some, F.col("s")).alias("log_score"),
                       F.when(some, F.col("s") / F.col("n_words")).alias("score"))


def document_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """How well the rest of the corpus predicts each document."""
    return score_documents(spark.read.parquet(f"{source_dir}/documents.parquet"))
