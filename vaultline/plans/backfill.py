"""Replaying landings one day at a time, as a daily schedule would load them.

The staged copies are written once, partitioned by landing day, so each daily
run reads only its own day's folder.  Runs are sequential by nature: each one's
high-water mark is what the runs before have stored.  The mark is carried from
run to run, and the satellite's current versions stand in for its history.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vaultline.functions.dates import utc_date
from vaultline.plans.current import current_versions
from vaultline.sources.store import TableStore


def daily_satellite_backfill(spark: SparkSession, staged: DataFrame, store: TableStore, table: str, keys: Sequence[str],
                             loader: Callable[[DataFrame, DataFrame | None, dt.date | None], DataFrame]) -> DataFrame:
    """Loads ``table`` once per UTC landing day in increasing order; returns the stored table.

    ``loader(batch, target, mark)`` is the table's loader; the first run has no
    target (a full load), later runs pass the current versions of ``keys`` and the
    greatest stored load date.  Days that bring nothing newer than that add nothing.
    """
    landing = f"{store.root}/_landing_days/{table}"
    staged.withColumn("landed_day", utc_date("landed_at")).write.partitionBy("landed_day").parquet(landing)
    days = (spark.read.parquet(landing).groupBy("landed_day").agg(F.max("load_date").alias("newest"))
            .orderBy("landed_day").collect())
    mark = None
    for day in days:
        if mark and day.newest <= mark:
            continue
        batch = spark.read.schema(staged.schema).parquet(f"{landing}/landed_day={day.landed_day}")
        target = current_versions(store, table, keys) if store.exists(table) else None
        store.append(table, loader(batch, target, mark))
        mark = store.mark(table, "load_date")
    return store.read(table)
