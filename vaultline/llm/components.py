"""Connected components of a graph of any size, as joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vaultline.llm.common import written


def components(links: DataFrame) -> DataFrame:
    """member and class_id (smallest id of its component) of every id in ``links`` (a, b) but the smallest ones.

    Alternates two steps until nothing changes: every node points its larger
    neighbours, then its smaller ones, to the smallest id that it knows.  The
    number of rounds grows with the logarithm of the longest chain, and no
    task needs all neighbours of a node together.
    """
    edges = links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).where("u > v").distinct()
    before = None
    while True:
        both = edges.union(edges.select("v", "u"))
        nearest = both.groupBy("u").agg(F.least("u", F.min("v")).alias("m"))
        larger = both.join(nearest, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        smallest = larger.groupBy("u").agg(F.min("v").alias("m"))
        edges = written(larger.join(smallest, "u").where("v > m").select(F.col("v").alias("u"), F.col("m").alias("v"))
                        .union(smallest).distinct(), "components")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(20)"))).first()
        if now == before:
            return edges.select(F.col("u").alias("member"), F.col("v").alias("class_id"))
        before = now
