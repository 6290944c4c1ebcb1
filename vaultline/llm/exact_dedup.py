"""Exact duplicates by progressive refinement: length, then prefix hash, then full hash."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vaultline.llm.common import written

PREFIX_CHARS = 64


def normalised(text: Column) -> Column:
    """The text with each run of ASCII white space as one space; null as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[ \t-\r]+", " ")


def _shared(rows: DataFrame, *keys: str) -> DataFrame:
    """The rows whose keys another row has too."""
    repeated = rows.groupBy(*keys).count().where("count > 1").drop("count")
    return rows.join(repeated, list(keys), "left_semi")


def duplicate_groups(docs: DataFrame) -> DataFrame:
    """Rows of ``docs`` whose normalised text occurs more than once.

    Returns doc_id, keep_id (smallest doc_id of the equal texts) and
    group_size.  Only documents that agree with another in length and in the
    hash of their first characters take part in the comparison of full
    SHA-256 hashes; texts themselves are never shuffled.  Rows with a null
    doc_id are not compared.  Rows that repeat both id and text count
    towards group_size and carry equal values.
    """
    body = docs.select("doc_id", normalised(F.col("text")).alias("body"))
    profile = written(body.select("doc_id", F.octet_length("body").alias("n_bytes"),
                                  F.xxhash64(F.substring("body", 1, PREFIX_CHARS)).alias("prefix_hash")), "profile")
    candidates = _shared(_shared(profile, "n_bytes"), "n_bytes", "prefix_hash")
    hashed = written(body.select("doc_id", F.unhex(F.sha2("body", 256)).alias("digest"))
                     .join(candidates, "doc_id", "left_semi"), "digests")
    groups = (hashed.groupBy("digest").agg(F.min("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
              .where("group_size > 1"))
    return hashed.join(groups, "digest").select("doc_id", "keep_id", "group_size")


def label_copies(docs: DataFrame) -> DataFrame:
    """One row per document: doc_id, keep_id, group_size, kept, text_sha256.

    A text without a copy has its own id as keep_id and group_size 1.  Null
    and empty texts are equal to each other.  An empty table gives no rows.
    """
    groups = duplicate_groups(docs).distinct().withColumnRenamed("doc_id", "copy_id")
    digests = docs.select("doc_id", F.sha2(normalised(F.col("text")), 256).alias("text_sha256"))
    keep = F.coalesce("keep_id", "doc_id")
    return digests.join(groups, F.col("doc_id") == F.col("copy_id"), "left").select(
        "doc_id", keep.alias("keep_id"), F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
        F.coalesce(keep == F.col("doc_id"), F.lit(True)).alias("kept"), "text_sha256")


def drop_copies(docs: DataFrame) -> DataFrame:
    """``docs`` with one document of each group of equal texts, that with the smallest doc_id."""
    copies = duplicate_groups(docs).where("doc_id <> keep_id").select("doc_id").distinct()
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)


def document_copies(spark: SparkSession, source_dir: str) -> DataFrame:
    """Which documents are exact copies, and which of them stays."""
    return label_copies(spark.read.parquet(f"{source_dir}/documents.parquet"))
