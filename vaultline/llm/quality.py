"""Selection of documents that resemble good ones, by importance resampling.

Two generative models over hashed words and word pairs, one of the target
texts and one of the raw corpus, give each document an importance weight: the
ratio of its probabilities.  Adding Gumbel noise to the logarithm of the weight
and keeping the highest draws a sample without replacement in proportion to
the weights.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vaultline.llm.common import mixed, slices, word_hashes, written

FEATURES = 1 << 16
TARGET_DOCUMENTS = 20_000
KEPT_SHARE = 0.75

#: Weights are those of a text of this many features, so that content decides and not length.
STANDARD_FEATURES = 500

_TOKEN = re.compile(r"\w+|[^\w\s]+")


def _features(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of all words and pairs of neighbouring words, and the number of features of each text."""
    words, sizes = word_hashes(texts, _TOKEN)
    pairs = mixed(words + mixed(np.roll(words, 1)))
    lone = np.zeros(len(words), bool)
    lone[(np.cumsum(sizes) - sizes)[sizes > 0]] = True
    pairs[lone] = words[lone]  # a text's first word has no pair and counts twice
    return (np.stack([words, pairs], axis=1).ravel() % np.uint64(FEATURES)).astype(np.int64), 2 * sizes


def _count(batches):
    counts = np.zeros((2, FEATURES), np.int64)
    for batch in slices(batches, "text"):
        features, sizes = _features(batch.column("text").to_pylist())
        target = np.repeat(batch.column("target").to_numpy(zero_copy_only=False), sizes)
        counts += np.bincount(features, minlength=FEATURES), np.bincount(features[target], minlength=FEATURES)
    used = np.flatnonzero(counts[0])
    yield pa.record_batch([pa.array(used), *(pa.array(c[used]) for c in counts)], ["feature", "raw", "target"])


def importance_weights(docs: DataFrame, target_ids: DataFrame) -> DataFrame:
    """doc_id and log_weight: log of the target model's probability over the raw model's, at standard length.

    The raw model counts every document.  The target model counts those in
    ``target_ids``, of which at most TARGET_DOCUMENTS are used, chosen by hash.
    A text without words, null ones included, has weight 0 in logarithm.
    Without any target both models are equal.
    """
    spark = docs.sparkSession
    chosen = target_ids.where("doc_id is not null").select(F.col("doc_id").cast("long").alias("target_id")).distinct()
    chosen = spark.createDataFrame(chosen.orderBy(F.xxhash64("target_id"), "target_id").limit(TARGET_DOCUMENTS).collect(),
                                   "target_id long")
    texts = docs.select(F.col("doc_id").cast("long"), "text")
    flagged = texts.join(F.broadcast(chosen), F.col("doc_id") == F.col("target_id"), "left").select(
        "text", F.col("target_id").isNotNull().alias("target"))
    counts = np.zeros((2, FEATURES))
    for feature, *n in (flagged.mapInArrow(_count, "feature long, raw long, target long").groupBy("feature")
                        .agg(F.sum("raw"), F.sum("target")).collect()):
        counts[:, feature] = n
    if not counts[1].any():
        counts[1] = counts[0]
    raw, target = (np.log((c + 1) / (c.sum() + FEATURES)) for c in counts)
    ratio = spark.sparkContext.broadcast(target - raw)

    def weigh(batches):
        for batch in slices(batches, "text"):
            features, sizes = _features(batch.column("text").to_pylist())
            sums = np.concatenate([[0], np.cumsum(ratio.value[features])])
            ends = np.cumsum(sizes)
            weights = (sums[ends] - sums[ends - sizes]) * STANDARD_FEATURES / np.maximum(sizes, 1)
            yield pa.record_batch([batch.column("doc_id"), pa.array(weights)],
                                  ["doc_id", "log_weight"])

    return texts.mapInArrow(weigh, "doc_id long, log_weight double")


def threshold(rows: DataFrame, column: str, n: int) -> float:
    """The ``n``-th highest value of ``column``, found by counting in ever finer intervals.

    Each pass over the stored ``rows`` counts 4096 intervals of the range left,
    so no task or driver ever sorts the table.
    """
    low, high = rows.agg(F.min(column), F.max(column)).first()
    above = 0
    while low < high:
        step = (high - low) / 4096
        if low + step == low or high - step == high:
            break
        place = F.least(F.lit(4095), F.floor((F.col(column) - low) / step))
        counts = dict(rows.where(F.col(column).between(low, high)).groupBy(place.alias("p")).count().collect())
        for at in sorted(counts, reverse=True):
            if above + counts[at] >= n:
                break
            above += counts[at]
        inside = rows.where(F.col(column).between(low, high) & (place == at)).agg(F.min(column), F.max(column)).first()
        if counts[at] == 1 or tuple(inside) == (low, high):
            return inside[0]
        low, high = inside
    return low


def resample(docs: DataFrame, target_ids: DataFrame, share: float = KEPT_SHARE) -> DataFrame:
    """doc_id, log_weight and kept of every document: a sample of ``share`` of them by importance.

    The noise comes from a hash of doc_id, so a second run draws the same
    sample.  Rows that tie at the threshold all stay.
    """
    uniform = (F.xxhash64("doc_id", F.lit("gumbel")) / F.lit(2.0 ** 64) + 0.5) * (1 - 2e-16) + 1e-16
    rows = written(importance_weights(docs, target_ids).withColumn(
        "key", F.col("log_weight") - F.log(-F.log(uniform))), "weights")
    n = round(share * rows.count())
    kept = F.col("key") >= threshold(rows, "key", n) if n else F.lit(False)
    return rows.select("doc_id", "log_weight", kept.alias("kept"))


def quality_sample(spark: SparkSession, source_dir: str) -> DataFrame:
    """A sample of the documents that resembles those labelled as good and not toxic."""
    good = spark.read.parquet(f"{source_dir}/labels.parquet").where("quality = 1 and toxic = 0")
    return resample(spark.read.parquet(f"{source_dir}/documents.parquet"), good)
