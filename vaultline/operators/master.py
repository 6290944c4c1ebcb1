"""One master record per customer, brought together from several source systems."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType


def master_records(copies: DataFrame, key: str, hub_key: str, attributes: Sequence[str],
                   at: str = "extracted_at") -> DataFrame:
    """One row per ``key``: master_pk, source_count and the newest value of each attribute.

    ``master_pk`` is the hub key of the earliest copy, and ``source_count`` the number
    of hub keys.  Each attribute is chosen on its own: NULLs and texts of nothing
    but spaces don't count, so one system fills the gaps of another.  Copies are
    aggregated before the shuffle, so a customer with many of them does no harm.
    """
    def newest(name: str):
        value = F.col(name)
        given = value.isNotNull()
        if isinstance(copies.schema[name].dataType, StringType):
            given &= F.trim(value) != ""
        return F.max_by(F.when(given, value), F.when(given, F.col(at))).alias(name)

    return copies.groupBy(key).agg(F.min_by(hub_key, at).alias("master_pk"),
                                   F.size(F.collect_set(hub_key)).cast("long").alias("source_count"),
                                   *map(newest, attributes))
