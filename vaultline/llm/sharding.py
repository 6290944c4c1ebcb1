"""Shards of equal weight: vector bin packing over bytes, tokens and rows."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vaultline.llm.common import written

ROW_BYTES = 16
ITEMS_PER_SHARD = 64


def assign_items(weights: np.ndarray, shards: int) -> np.ndarray:
    """A shard for each item; ``weights`` has a row per item and a column per resource.

    Heaviest items go first, each to the shard where the dot product of the
    item with the capacity left is highest.
    """
    share = weights / np.maximum(weights.sum(axis=0), 1) * shards
    left = np.ones((shards, weights.shape[1]))
    to = np.zeros(len(weights), np.int64)
    for i in np.argsort(-share.max(axis=1), kind="stable"):
        to[i] = np.argmax(left @ share[i])
        left[to[i]] -= share[i]
    return to


def level(weights: np.ndarray, to: np.ndarray, shards: int, tolerance: float = 0.001) -> np.ndarray:
    """Exchanges items between the fullest and the emptiest shard while that evens out the first resource."""
    size, to = weights[:, 0], to.copy()
    for _ in range(20 * shards):
        filled = np.bincount(to, size, shards)
        high, low = filled.argmax(), filled.argmin()
        gap = filled[high] - filled[low]
        own, other = np.flatnonzero(to == high), np.flatnonzero(to == low)
        if gap <= tolerance * filled.mean() or not len(other):
            break
        gain = size[own][:, None] - size[other]
        i, j = np.unravel_index(np.abs(gain - gap / 2).argmin(), gain.shape)
        if not 0 < gain[i, j] < gap:
            break
        to[own[i]], to[other[j]] = low, high
    return to


def shard_documents(docs: DataFrame, shards: int) -> DataFrame:
    """doc_id, size, text_crc32, shard and slot (place in the shard) of every document.

    Size is the text's UTF-8 bytes plus 16; a null text has none.  Documents
    with equal texts form a group that stays in one shard unless it outweighs
    half a shard; then it is divided by doc_id.  Groups too small to matter
    are placed in bundles by hash.  So the number of items to place depends on
    the number of shards alone, and the sizes of all shards come out near
    equal.  No shard gets a row when there is none.
    """
    spark = docs.sparkSession
    text = F.coalesce("text", F.lit(""))
    rows = written(docs.select(
        "doc_id", (F.octet_length(text) + ROW_BYTES).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
        (F.length(text) - F.length(F.translate(text, " ", "")) + 1).cast("long").alias("tokens"),
        F.xxhash64(text).alias("group")), "sizes")
    weights = [F.sum("size").alias("size"), F.sum("tokens").alias("tokens"), F.count("*").alias("n")]
    total = rows.agg(*weights).first()
    if not total.n:
        return rows.select("doc_id", "size", "text_crc32", F.lit(0).alias("shard"), F.lit(0).cast("long").alias("slot"))
    share = F.greatest(*(F.col(c) * shards / total[c] for c in ("size", "tokens", "n")))
    # Of the groups that weigh this much there are at most 3 * shards * ITEMS_PER_SHARD.
    heavy = rows.groupBy("group").agg(*weights).where(share > 1 / ITEMS_PER_SHARD).select(
        F.col("group").alias("heavy"), F.when(share > 0.5, F.ceil(share * ITEMS_PER_SHARD)).otherwise(1).alias("parts"))
    heavy = spark.createDataFrame(heavy.collect(), "heavy long, parts long")
    bundle = (F.when(F.col("heavy").isNull(), F.pmod("group", F.lit(shards * ITEMS_PER_SHARD)))
              .otherwise(F.pmod(F.xxhash64("doc_id"), "parts")))
    rows = rows.join(F.broadcast(heavy), F.col("group") == F.col("heavy"), "left").withColumn("bundle", bundle)
    items = rows.groupBy("heavy", "bundle").agg(*weights).orderBy("heavy", "bundle").collect()
    vectors = np.array([(x["size"], x["tokens"], x["n"]) for x in items], float)
    to = level(vectors, assign_items(vectors, shards), shards)
    filled, places = [0] * shards, []
    for item, shard in zip(items, to.tolist()):
        places.append((item.heavy, item.bundle, shard, filled[shard]))
        filled[shard] += item.n
    places = spark.createDataFrame(places, "of long, part long, shard int, before long")
    number = F.row_number().over(Window.partitionBy("heavy", "bundle").orderBy("doc_id"))
    return (rows.withColumn("number", number)
            .join(F.broadcast(places), F.col("heavy").eqNullSafe(F.col("of")) & (F.col("bundle") == F.col("part")))
            .select("doc_id", "size", "text_crc32", "shard", (F.col("before") + F.col("number") - 1).alias("slot")))


def document_shards(spark: SparkSession, source_dir: str) -> DataFrame:
    """All documents in 40 shards of near equal bytes."""
    placed = shard_documents(spark.read.parquet(f"{source_dir}/documents.parquet"), 40)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))
