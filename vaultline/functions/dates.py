"""Date expressions: UTC calendar dates, sentinels, run stamps and calendars."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

_MICROS_PER_DAY = 86_400_000_000


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc_date(ts: Column | str) -> Column:
    """UTC calendar date of an instant, whatever the session time zone is."""
    days = F.floor(F.unix_micros(_col(ts)) / F.lit(_MICROS_PER_DAY)).cast("int")
    return F.date_from_unix_date(days)


def date_or_sentinel(c: Column | str, sentinel: str) -> Column:
    """Casts to a date and replaces NULL with a sentinel such as 1900-01-01."""
    return F.coalesce(_col(c).cast("date"), F.lit(sentinel).cast("date"))


def run_timestamp(at: dt.datetime | str | None = None) -> Column:
    """The time of the run: a fixed literal when given, otherwise now.

    Pass one value for a whole load so every table stamped by it agrees.
    """
    if at is None:
        return F.current_timestamp()
    return F.lit(at).cast("timestamp")


def date_spine(spark: SparkSession, start: str, end: str, name: str = "date_day") -> DataFrame:
    """One row per day from ``start`` up to ``end``, the end excluded."""
    first = dt.date.fromisoformat(start)
    days = (dt.date.fromisoformat(end) - first).days
    return spark.range(max(days, 0)).select(
        F.date_add(F.lit(first.isoformat()).cast("date"), F.col("id").cast("int")).alias(name)
    )


def date_parts(c: Column | str) -> dict[str, Column]:
    """Year, month and quarter of a date, as integers."""
    d = _col(c)
    return {"year": F.year(d), "month": F.month(d), "quarter": F.quarter(d)}


def weekday_name(c: Column | str) -> Column:
    """Upper-case English day name, MONDAY to SUNDAY, without padding."""
    return F.upper(F.date_format(_col(c), "EEEE"))
