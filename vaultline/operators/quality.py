"""Column checks: not-null and unique, alone or as a suite over many tables."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def check_not_null(df: DataFrame, column: str) -> DataFrame:
    """Rows whose ``column`` is NULL; empty when the check passes."""
    return df.where(F.col(column).isNull())


def check_unique(df: DataFrame, column: str) -> DataFrame:
    """Each non-NULL value of ``column`` occurring twice or more, with its count ``n``."""
    return (df.where(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias("n"))
            .where(F.col("n") > 1).select(F.col(column).alias("value"), "n"))


def check_suite(tables: Mapping[str, DataFrame], not_null: Mapping[str, Sequence[str]],
                unique: Mapping[str, Sequence[str]]) -> DataFrame:
    """One row per check: table_name, column_name, check_name, failures.

    Not-null checks of one table share one scan (a ``count_if`` per column);
    each unique check is one aggregation.  The report is one DataFrame.
    """
    parts: list[DataFrame] = []
    for table, columns in not_null.items():
        df = tables[table]
        counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(f"c{i}") for i, c in enumerate(columns)])
        stack = ", ".join(f"'{c}', c{i}" for i, c in enumerate(columns))
        parts.append(counts.selectExpr(f"stack({len(columns)}, {stack}) as (column_name, failures)")
                     .select(F.lit(table).alias("table_name"), "column_name",
                             F.lit("not_null").alias("check_name"), F.col("failures").cast("long")))
    for table, columns in unique.items():
        df = tables[table]
        for c in columns:
            dup = check_unique(df, c).agg(F.count(F.lit(1)).alias("failures"))
            parts.append(dup.select(F.lit(table).alias("table_name"), F.lit(c).alias("column_name"),
                                    F.lit("unique").alias("check_name"), F.col("failures").cast("long")))
    return reduce(DataFrame.unionByName, parts)


def check_relationships(tables: Mapping[str, DataFrame], relationships: Sequence[tuple[str, str, str, str]]) -> DataFrame:
    """One row per relationship (table, column, parent table, parent column) with its orphans.

    ``orphan_rows`` counts the referring rows whose value is not NULL and not in the
    parent's column, ``orphan_keys`` their different values.  Values are counted
    before they meet the parent, so a key with many rows travels as one.
    """
    parts = []
    for table, column, parent, parent_column in relationships:
        values = tables[table].where(F.col(column).isNotNull()).groupBy(F.col(column).alias("value")).agg(F.count("*").alias("n"))
        orphans = values.join(tables[parent].select(F.col(parent_column).alias("value")), "value", "left_anti")
        parts.append(orphans.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("orphan_rows"), F.count("*").alias("orphan_keys"))
                     .select(F.lit(table).alias("table_name"), F.lit(column).alias("column_name"),
                             F.lit(parent).alias("parent_table"), "orphan_rows", "orphan_keys"))
    return reduce(DataFrame.unionByName, parts)


def audit_order_fact(fact: DataFrame, current: DataFrame) -> DataFrame:
    """The (order, customer) pairs where the stored fact and the current orders disagree.

    ``current`` has one row per order as it stands at the source.  A pair is
    'missing' from the fact, 'surplus' there, 'repeated' or 'outdated'; the first
    that applies is reported.  Status is compared regardless of case and outer
    spaces.
    """
    pair = ["order_pk", "customer_pk"]
    stored = fact.groupBy(*pair).agg(
        F.count(F.lit(1)).alias("stored_rows"),
        F.first(F.struct("order_date", "total_price", F.upper(F.trim("order_status")).alias("status"))).alias("stored"))
    source = current.select(*pair, F.col("order_date").alias("source_date"),
                            F.col("total_price").alias("source_total"), F.col("order_status").alias("source_status"),
                            F.lit(True).alias("at_source"))
    same = (F.col("stored.order_date").eqNullSafe(F.col("source_date"))
            & F.col("stored.total_price").eqNullSafe(F.col("source_total"))
            & F.col("stored.status").eqNullSafe(F.upper(F.trim("source_status"))))
    problem = (F.when(F.col("stored_rows").isNull(), "missing").when(F.col("at_source").isNull(), "surplus")
               .when(F.col("stored_rows") > 1, "repeated").when(~same, "outdated"))
    return (source.join(stored, pair, "full").withColumn("problem", problem).where(F.col("problem").isNotNull())
            .select(*pair, "problem", F.coalesce("stored_rows", F.lit(0)).cast("long").alias("stored_rows"),
                    "source_date", "source_total", "source_status"))
