"""History from full snapshots: sources that send everything they hold, without dates of change.

Each load compares one snapshot with the open rows of the stored history.  A
key whose state changed, or that is gone, has its row closed; new states and keys
that are new or return get an open row.  Closed rows are never read or
written again, so a load costs as much as the source is large, however long the
history grows.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vaultline import HIGH_DATE
from vaultline.sources.store import TableStore


def load_snapshot(store: TableStore, table: str, snapshot: DataFrame, taken: dt.date, key: str,
                  state: Sequence[str]) -> DataFrame:
    """Loads the snapshot taken on a date into the stored history and returns the history.

    ``snapshot`` has one row per ``key``; two rows are equal if the columns ``state``
    are.  A stored row keeps the attributes that its first snapshot sent.
    Snapshots are loaded in order of their dates; loading the latest one again
    changes nothing.
    """
    version = store.version(table)
    last = version.parts[-1].batch if version else ""
    if last == taken.isoformat():
        return store.read(table)
    if last > taken.isoformat():
        raise ValueError(f"a later snapshot, of {last}, is already loaded into {table}")
    day, high = F.lit(taken), F.lit(HIGH_DATE).cast("date")
    columns = snapshot.columns
    fresh = snapshot.select(*columns, day.alias("valid_from"), high.alias("valid_to"),
                            F.lit(None).cast("string").alias("end_reason"))
    if version is None:
        return store.change(table, [(fresh.limit(0), "closed"), (fresh, "open")], taken.isoformat())
    stored = store.read_parts(table, version.schema, [p for p in version.parts if p.label == "open"])
    states = lambda rows, name: rows.select(key, F.struct(*state).alias(name))
    compared = stored.join(states(snapshot, "__now"), key, "left")
    equal = F.struct(*state).eqNullSafe(F.col("__now"))
    reason = F.when(F.col("__now").isNull(), "deleted").otherwise("changed")
    closed = compared.where(~equal).withColumns({"valid_to": day, "end_reason": reason}).select(fresh.columns)
    kept = compared.where(equal).select(fresh.columns)
    started = (fresh.join(states(stored, "__before"), key, "left")
               .where(~F.struct(*state).eqNullSafe(F.col("__before"))).select(fresh.columns))
    store.change(table, [(closed, "closed"), (kept.unionByName(started), "open")], taken.isoformat(),
                 lambda part: part.label == "open")
    return store.read(table)
