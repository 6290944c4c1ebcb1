"""Helpers that the corpus operators share."""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pandas.util import hash_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vaultline.sources.store import workspace


def written(df: DataFrame, label: str) -> DataFrame:
    """``df`` as a Parquet table in the cluster's shared folder.

    It cuts the lineage, so that a lost executor costs the read of a file
    and not the work before it, and a frame used twice is computed once.
    """
    path = workspace(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def slices(batches: Iterable[pa.RecordBatch], column: str, max_bytes: int = 4_000_000) -> Iterator[pa.RecordBatch]:
    """Record batches cut so that ``column`` holds about ``max_bytes`` in each.

    A single longer value comes alone, whole.
    """
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        parts = np.cumsum(sizes, dtype=np.int64) // max_bytes
        starts = np.flatnonzero(np.diff(parts, prepend=-1)).tolist()
        for start, end in zip(starts, [*starts[1:], len(parts)]):
            yield batch.slice(start, end - start)


def mixed(x: np.ndarray) -> np.ndarray:
    """A well spread 64-bit hash of unsigned 64-bit integers."""
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15)
    return x ^ (x >> np.uint64(29))


def word_hashes(texts: list[str | None], pattern: re.Pattern = re.compile(r"\w+")) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all lower-case words of all texts, in order, and the number of words of each text."""
    words = [pattern.findall(x.lower()) if x else [] for x in texts]
    sizes = np.fromiter(map(len, words), np.int64, len(words))
    flat = np.fromiter((w for own in words for w in own), object, int(sizes.sum()))
    return hash_array(flat) if len(flat) else np.zeros(0, np.uint64), sizes


def numbered(rows: DataFrame, keys: list[str], order: list[str], name: str, cells: int = 64) -> DataFrame:
    """``rows`` with each row's number among those of equal ``keys``, from 0.

    ``rows`` must be stored or cheap, since they are read twice.  Each group is
    numbered in ``cells`` parts, by the hash of ``order``, so that a group of
    any size is shared out among tasks.
    """
    rows = rows.withColumn("cell", F.pmod(F.xxhash64(*order), F.lit(cells)))
    earlier = Window.partitionBy(*keys).orderBy("cell").rowsBetween(Window.unboundedPreceding, -1)
    before = rows.groupBy(*keys, "cell").agg(F.count("*").alias("n")).select(
        *keys, "cell", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    number = F.row_number().over(Window.partitionBy(*keys, "cell").orderBy(*order))
    return rows.join(before, [*keys, "cell"]).withColumn(name, F.col("before") + number - 1).drop("cell", "before")
