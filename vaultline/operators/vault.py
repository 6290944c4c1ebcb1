"""The five generic loaders of the raw and business vault.

Each loader takes a staged batch and the stored target (or ``None`` on a
first load) and returns only the rows to write.  Incremental loads follow
one rule: rows are considered only when dated strictly after the target's
high-water mark, so late and same-day rows are dropped.

Scale notes: hubs, links and satellites shuffle once on their key; the
comparison with stored history first reduces the stored table to the keys
of the batch with a semi-join, so an incremental run never sorts the whole
history.  The PIT builds every pointer in one window over the customer
key after a partial aggregation on (key, date).
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vaultline import HIGH_DATE, LOW_DATE
from vaultline.functions.dates import run_timestamp
from vaultline.operators.temporal import (
    high_water_mark,
    hwm_filter,
    interval_ends,
    latest_per_key,
    top_per_key,
)

LOAD_DATE = "load_date"
RECORD_SOURCE = "record_source"


def _order(version_order: Sequence[str], last: Sequence[str]) -> list[Column]:
    return [F.col(c).asc_nulls_last() for c in [*version_order, *last]]


def load_hub(batch: DataFrame, pk: str, business_keys: Sequence[str],
             target: DataFrame | None = None,
             version_order: Sequence[str] = (LOAD_DATE,), mark: dt.date | None = None,
             dealt_by: Sequence[str] = ()) -> DataFrame:
    """One row per hash key with the earliest load date and that copy's source.

    Incrementally, keys already stored are skipped, so a replayed batch adds
    nothing.  ``version_order`` ranks copies of one key (earliest first).
    ``mark`` is the target's greatest load date, if it is known.  ``dealt_by``
    names columns that the hash key determines: a batch that is partitioned by
    them already is not shuffled again.
    """
    columns = [pk, *business_keys, LOAD_DATE, RECORD_SOURCE]
    candidates = hwm_filter(batch, target, LOAD_DATE, mark=mark)
    first = top_per_key(candidates, [*dealt_by, pk], _order(version_order, [RECORD_SOURCE]))
    if target is not None:
        first = first.join(target.select(pk), pk, "left_anti")
    return first.select(*columns)


def load_link(batch: DataFrame, pk: str, hub_keys: Sequence[str],
              target: DataFrame | None = None,
              version_order: Sequence[str] = (LOAD_DATE,), mark: dt.date | None = None,
              dealt_by: Sequence[str] = ()) -> DataFrame:
    """One row per relationship hash key; the hub keys it relates are carried along."""
    return load_hub(batch, pk, hub_keys, target, version_order, mark, dealt_by)


def load_satellite(batch: DataFrame, pk: str | Sequence[str], hashdiff_source: str, payload: Sequence[str],
                   target: DataFrame | None = None,
                   version_order: Sequence[str] = (LOAD_DATE,),
                   hashdiff: str = "hashdiff", mark: dt.date | None = None,
                   dealt_by: Sequence[str] = ()) -> DataFrame:
    """Versions of a key's attributes, one row per distinct (key, hashdiff).

    Each version is its earliest copy in the batch (so A, B, A in one batch
    keeps A and B).  Incrementally a version is kept when its key is new or
    its hashdiff differs from the key's latest stored version (greatest
    load date, then greatest hashdiff).  The key may have several columns.
    ``target`` may be the current versions alone (see ``plans.current``), and
    ``mark`` its greatest load date, if it is known.  ``dealt_by`` is as for hubs; a column
    that the batch lacks is passed over.
    """
    keys = [pk] if isinstance(pk, str) else list(pk)
    staged = batch.withColumnRenamed(hashdiff_source, hashdiff) if hashdiff_source != hashdiff else batch
    columns = [*keys, *payload, LOAD_DATE, RECORD_SOURCE, hashdiff]
    candidates = hwm_filter(staged, target, LOAD_DATE, mark=mark)
    dealt_by = [c for c in dealt_by if c in batch.columns]
    versions = top_per_key(candidates, [*dealt_by, *keys, hashdiff], _order(version_order, [RECORD_SOURCE]))
    if target is not None:
        relevant = target.select(*keys, LOAD_DATE, hashdiff).join(versions.select(*keys), keys, "left_semi")
        latest = latest_per_key(relevant, keys, LOAD_DATE, [hashdiff])
        versions = versions.join(latest.select(*keys, hashdiff), [*keys, hashdiff], "left_anti")
    return versions.select(*columns)


def changed_versions(batch: DataFrame, pk: str, hashdiff_source: str, payload: Sequence[str], current: DataFrame,
                     version_order: Sequence[str] = (LOAD_DATE,), mark: dt.date | None = None) -> DataFrame:
    """What ``load_satellite`` adds to a stored table, in a single shuffle, for frequent small loads.

    ``current`` holds each key's latest stored version (other versions do no
    harm).  It is cut to the keys of the batch, which Spark broadcasts if they are
    few, and meets the batch in one window over the key.  So a small load moves few
    rows, however many keys are stored; a key's copies in one batch all go to one task.
    """
    new = hwm_filter(batch, current, LOAD_DATE, mark=mark).withColumnRenamed(hashdiff_source, "hashdiff")
    current = current.join(new.select(pk), pk, "left_semi")
    columns = [pk, *payload, LOAD_DATE, RECORD_SOURCE, "hashdiff"]
    rows = new.select(*dict.fromkeys([*columns, *version_order]), F.lit(False).alias("__stored")).unionByName(
        current.select(pk, LOAD_DATE, "hashdiff", F.lit(True).alias("__stored")), allowMissingColumns=True)
    latest = F.max(F.when(F.col("__stored"), F.struct(LOAD_DATE, "hashdiff"))).over(Window.partitionBy(pk))
    changed = rows.withColumn("__latest", latest["hashdiff"]).where(
        ~F.col("__stored") & ~F.col("hashdiff").eqNullSafe(F.col("__latest")))
    return top_per_key(changed, [pk, "hashdiff"], _order(version_order, [RECORD_SOURCE])).select(*columns)


def effectivity_events(link: DataFrame, pk: str) -> DataFrame:
    """Interval starts of a link: one per (link key, load date)."""
    # Dealt by key once, for the interval ends too.
    events = link.select(pk, F.col(LOAD_DATE).alias("start_date"), RECORD_SOURCE).repartition(pk)
    return top_per_key(events, [pk, "start_date"], [F.col(RECORD_SOURCE).asc()])


def load_effectivity(link: DataFrame, pk: str, target: DataFrame | None = None,
                     at: dt.datetime | str | None = None, mark: dt.date | None = None) -> DataFrame:
    """Validity intervals per link key, or the rows to upsert into a stored table.

    On a first load every start becomes an interval ending at the key's next
    start (else 9999-12-31).  Incrementally, starts after the stored greatest
    start are combined with the stored open intervals of the same keys and
    the ends recomputed; upsert the result on (key, start_date).  ``target``
    may be the open intervals alone if ``mark``, the greatest start, is given.
    """
    events = effectivity_events(link, pk)
    if target is not None:
        events = hwm_filter(events, target, "start_date", mark=mark)
        still_open = (target.where(F.col("is_current"))
                      .join(events.select(pk), pk, "left_semi")
                      .select(pk, "start_date", RECORD_SOURCE))
        events = still_open.unionByName(events)
    intervals = interval_ends(events, pk, "start_date", high=HIGH_DATE)
    return intervals.select(pk, "start_date", "end_date", "is_current", RECORD_SOURCE,
                            run_timestamp(at).alias(LOAD_DATE))


def pit_pointers(hub: DataFrame, satellites: Mapping[str, DataFrame], pk: str,
                 hub_baseline: bool = True) -> DataFrame:
    """Sparse point-in-time rows: one per key and change date, one pointer per satellite.

    The spine is every (key, load date) of the satellites plus (key,
    1900-01-01) for each hub key.  A pointer is the satellite's greatest load
    date on or before the row's date, else 1900-01-01.  This is an as-of
    join written as a union, one shuffle by key, an aggregation on (key,
    date) and one running maximum per pointer in a single window.
    """
    low = F.lit(LOW_DATE).cast("date")
    names = list(satellites)
    parts = []
    if hub_baseline:
        parts.append(hub.select(pk, low.alias("as_of_date"),
                                *[F.lit(None).cast("date").alias(n) for n in names]))
    for name, sat in satellites.items():
        parts.append(sat.select(pk, F.col(LOAD_DATE).alias("as_of_date"),
                                *[(F.col(LOAD_DATE) if n == name else F.lit(None).cast("date")).alias(n)
                                  for n in names]))
    events = parts[0]
    for p in parts[1:]:
        events = events.unionByName(p)
    # One hash partitioning by key serves both the grouping and the window.
    spine = events.repartition(pk).groupBy(pk, "as_of_date").agg(*[F.max(n).alias(n) for n in names])
    w = Window.partitionBy(pk).orderBy("as_of_date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return spine.select(pk, "as_of_date", *[F.coalesce(F.max(n).over(w), low).alias(n) for n in names])


def load_pit(hub: DataFrame, satellites: Mapping[str, DataFrame], pk: str,
             target: DataFrame | None = None, at: dt.datetime | str | None = None,
             stamp: str = "pit_load_date", mark: dt.date | None = None) -> DataFrame:
    """PIT rows to append: all of them, or those dated after the stored PIT's mark.

    Pointers always see the whole satellite history; the high-water mark is
    applied after the window.  Incrementally only keys with a satellite row
    after the mark can yield new rows, so the inputs are cut to those keys
    first.
    """
    if target is not None:
        hwm = F.lit(mark) if mark else high_water_mark(target, "as_of_date")
        changed = None
        for sat in satellites.values():
            keys = sat.where(F.col(LOAD_DATE) > hwm).select(pk)
            changed = keys if changed is None else changed.unionByName(keys)
        hub = hub.join(changed, pk, "left_semi")
        satellites = {n: s.join(changed, pk, "left_semi") for n, s in satellites.items()}
        rows = pit_pointers(hub, satellites, pk).where(F.col("as_of_date") > hwm)
    else:
        rows = pit_pointers(hub, satellites, pk)
    return rows.withColumn(stamp, run_timestamp(at))


def daily_pit(hub: DataFrame, satellites: Mapping[str, DataFrame], pk: str, end: str) -> DataFrame:
    """Dense PIT: every hub key and every day from its hub load date to ``end``.

    Each sparse PIT row covers the days up to the key's next change; those
    spans are clipped to [hub load date, end] and expanded, so no sort over
    the dense rows is needed.
    """
    names = list(satellites)
    sparse = pit_pointers(hub, satellites, pk)
    nxt = F.lead("as_of_date").over(Window.partitionBy(pk).orderBy("as_of_date"))
    spans = (sparse.withColumn("__next", nxt)
             .join(hub.select(pk, F.col(LOAD_DATE).alias("__first")), pk, "inner")
             .select(pk, *names,
                     F.greatest("as_of_date", "__first").alias("__from"),
                     F.least(F.coalesce(F.date_sub("__next", 1), F.lit(end).cast("date")),
                             F.lit(end).cast("date")).alias("__to"))
             .where(F.col("__from") <= F.col("__to")))
    return spans.select(pk, F.explode(F.sequence("__from", "__to")).alias("as_of_date"), *names)
