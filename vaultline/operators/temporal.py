"""Time-aware building blocks: cutoffs, high-water marks and top-1 per key.

Top-1 per key is written as ``row_number() == 1`` over a window.  Spark
plans it with a partial ``WindowGroupLimit`` before the shuffle, so a hot
key is cut down to one row per input partition before any data moves.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vaultline import LOW_DATE

_RN = "__rn"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def cutoff_filter(df: DataFrame, column: Column | str, cutoff: str) -> DataFrame:
    """Keeps rows with ``column <= cutoff`` (inclusive); pushed to the scan."""
    return df.where(_col(column) <= F.lit(cutoff).cast("date"))


def top_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """The first row of each key under ``order``; ties fall to the next ordering column."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(_RN, F.row_number().over(w)).where(F.col(_RN) == 1).drop(_RN)


def latest_per_key(df: DataFrame, keys: Sequence[str], date: str = "load_date",
                   tie: Sequence[str] = ("hashdiff",)) -> DataFrame:
    """Newest row per key; among rows of the same date the greatest ``tie`` wins."""
    return top_per_key(df, keys, [F.col(date).desc(), *[F.col(t).desc() for t in tie]])


def high_water_mark(target: DataFrame, column: str = "load_date") -> Column:
    """Greatest ``column`` of a stored table as a scalar subquery; 1900-01-01 if empty."""
    return target.agg(F.coalesce(F.max(column), F.lit(LOW_DATE).cast("date"))).scalar()


def hwm_filter(batch: DataFrame, target: DataFrame | None, column: str = "load_date",
               target_column: str | None = None, mark: dt.date | None = None) -> DataFrame:
    """Keeps batch rows strictly after the target's high-water mark.

    With no target (a first load) nothing is filtered.  The mark is
    table-wide, so late and same-day rows are dropped: a stored but empty
    target still rejects rows dated 1900-01-01.  A ``mark`` that is known spares
    the scan of the target.  Staged copies, whose load date is the UTC day of
    ``extracted_at``, are also compared by that instant, a condition that reaches
    the scan of the feed.
    """
    if target is None:
        return batch
    last = F.lit(mark) if mark else high_water_mark(target, target_column or column)
    if column == "load_date" and "extracted_at" in batch.columns:
        batch = batch.where(F.col("extracted_at") >= F.timestamp_seconds((F.unix_date(last) + 1).cast("long") * 86400))
    return batch.where(F.col(column) > last)


def first_activity(df: DataFrame, key: str, date: Column | str, name: str = "first_date") -> DataFrame:
    """Earliest non-NULL date per key (partial aggregation before the shuffle)."""
    return df.groupBy(key).agg(F.min(_col(date)).alias(name))


def derive_load_date(entity: DataFrame, activity: DataFrame, entity_key: str, activity_key: str,
                     date: Column | str, name: str = "load_date") -> DataFrame:
    """Stamps each entity row with its first activity date, else 1900-01-01."""
    first = first_activity(activity.where(F.col(activity_key).isNotNull()), activity_key, date, "__first")
    joined = entity.join(first, entity[entity_key] == first[activity_key], "left")
    return joined.withColumn(
        name, F.coalesce(F.col("__first"), F.lit(LOW_DATE).cast("date"))
    ).drop("__first", *([activity_key] if activity_key != entity_key else []))


def interval_ends(df: DataFrame, key: str, start: str, end: str = "end_date",
                  current: str = "is_current", high: str = "9999-12-31") -> DataFrame:
    """Half-open intervals: each start ends at the key's next start, else ``high``.

    One window serves both the end date and the current flag.
    """
    nxt = F.lead(F.col(start)).over(Window.partitionBy(key).orderBy(start))
    return df.withColumn("__next", nxt).withColumns({
        end: F.coalesce(F.col("__next"), F.lit(high).cast("date")),
        current: F.col("__next").isNull(),
    }).drop("__next")
