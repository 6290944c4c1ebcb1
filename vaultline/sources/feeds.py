"""Readers for the source feeds and other Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DecimalType, NullType, StructType

from vaultline.sources.schemas import FEED_SCHEMAS


class MissingColumnError(ValueError):
    """A source lacks a column its declared schema requires."""


class ChangedTypeError(ValueError):
    """A source column has a type whose values the declared type may not hold."""


_WHOLE = {"tinyint": 3, "smallint": 5, "int": 10, "bigint": 19}


def _fits(stored: DataType, declared: DataType) -> bool:
    """Whether every stored value keeps its value, and its text, in the declared type."""
    if stored == declared or isinstance(stored, NullType):
        return True
    have, want = stored.simpleString(), declared.simpleString()
    return have in _WHOLE and want in _WHOLE and _WHOLE[have] <= _WHOLE[want] or (
        isinstance(stored, DecimalType) and isinstance(declared, DecimalType)
        and stored.scale <= declared.scale and stored.precision - stored.scale <= declared.precision - declared.scale)


def table_path(source_dir: str, name: str) -> str:
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Reads ``<source_dir>/<name>.parquet`` with the schema stored in the files."""
    return spark.read.parquet(table_path(source_dir, name))


def read_declared(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Reads Parquet at ``path`` with a declared schema.

    Fails when a declared column is missing from the files, instead of
    silently reading it as NULL; columns the declaration does not name are
    ignored.  Narrower stored types are widened to the declared ones; any
    other change of type fails, since rounded or reformatted values would
    change hashes.
    """
    stored = spark.read.parquet(path).schema
    present = {f.name.lower() for f in stored.fields}
    missing = [f.name for f in schema.fields if f.name.lower() not in present]
    if missing:
        raise MissingColumnError(f"{path} lacks declared columns {missing}")
    types = {f.name.lower(): f.dataType for f in stored.fields}
    changed = [f"{f.name} {types[f.name.lower()].simpleString()}" for f in schema.fields
               if not _fits(types[f.name.lower()], f.dataType)]
    if changed:
        raise ChangedTypeError(f"{path} has columns of other types than declared: {changed}")
    return spark.read.parquet(path).select(
        *[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields]
    )


def read_feed(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Reads one of the declared feeds (see ``FEED_SCHEMAS``)."""
    return read_declared(spark, table_path(source_dir, name), FEED_SCHEMAS[name])


def read_marketing_csv(spark: SparkSession, path: str) -> DataFrame:
    """Reads the marketing master list from CSV with its declared schema.

    The file has a header line and is UTF-8.  Text with commas, quotes or line
    breaks stands in double quotes, inner quotes doubled; an empty field is NULL.
    A record that does not fit the schema is an error.
    """
    schema = FEED_SCHEMAS["cust_marketing"]
    rows = spark.read.csv(path, schema=schema, header=True, multiLine=True, quote='"', escape='"', mode="FAILFAST",
                          enforceSchema=False, ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False)
    return rows.select(*[F.when(F.col(f.name).cast("string") != "", F.col(f.name)).alias(f.name)
                         for f in schema.fields])
