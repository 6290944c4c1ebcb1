"""Upserts and schema policies for appends to stored tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class RepeatedKeyError(ValueError):
    """A batch to merge holds the same merge key more than once."""


class SchemaMismatchError(ValueError):
    """A batch lacks a column the stored table requires."""


def reject_repeated_keys(delta: DataFrame, keys: Sequence[str]) -> None:
    """Fails when two rows of ``delta`` share a merge key (one distributed check)."""
    repeated = delta.groupBy(*keys).count().where(F.col("count") > 1).limit(1)
    if not repeated.isEmpty():
        sample = repeated.first()
        raise RepeatedKeyError(f"merge keys {list(keys)} repeat in the batch, e.g. {sample.asDict()}")


def upsert(target: DataFrame, delta: DataFrame, keys: Sequence[str], check: bool = True) -> DataFrame:
    """Rows of ``target`` whose key is not in ``delta``, plus every ``delta`` row.

    A delta row replaces the stored one whatever its dates.  Write the result
    with ``TableStore.replace``.
    """
    if check:
        reject_repeated_keys(delta, keys)
    kept = target.join(delta.select(*keys), list(keys), "left_anti")
    return kept.unionByName(delta.select(*target.columns))


def schema_ignore(delta: DataFrame, target: DataFrame) -> DataFrame:
    """The batch in the stored table's columns and types; extra columns are dropped.

    A batch lacking a stored column is an error.
    """
    have = {c.lower() for c in delta.columns}
    missing = [f.name for f in target.schema.fields if f.name.lower() not in have]
    if missing:
        raise SchemaMismatchError(f"batch lacks stored columns {missing}")
    return delta.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in target.schema.fields])


def schema_sync(delta: DataFrame, target: DataFrame) -> DataFrame:
    """Stored rows and the batch in the batch's schema.

    New columns are NULL in stored rows, columns the batch dropped are
    removed, and stored columns follow the batch's types.  Replace the
    stored table with the result.
    """
    have = {c.lower() for c in target.columns}
    stored = target.select(*[
        (F.col(f.name).cast(f.dataType) if f.name.lower() in have else F.lit(None).cast(f.dataType)).alias(f.name)
        for f in delta.schema.fields
    ])
    return stored.unionByName(delta)
