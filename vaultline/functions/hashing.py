"""Hash keys and hashdiffs.

Every business key, relationship and attribute set is fingerprinted with
MD5 over normalised text.  A value is normalised by casting it to text,
trimming outer spaces (spaces only, not tabs), upper-casing it with the full
Unicode mapping and replacing NULL or empty text with a placeholder.  The
normalised values are joined with a separator and hashed to 32 lower-case
hex characters.

Consequences a user should know about: hashes ignore case and outer
spaces; NULL, empty text and the placeholder collide; the separator is not
escaped, so ``['a|b', 'c']`` and ``['a', 'b', 'c']`` hash alike.  Text forms
follow Spark's casts: dates print ``yyyy-MM-dd``, ``decimal(12,2)`` prints
two places, booleans print ``true``/``false`` before upper-casing.  Cast
money to a fixed-scale decimal and timestamps to dates before hashing;
doubles print in scientific notation past 10^7.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Joins normalised values inside one hash input.
SEPARATOR = "|"
# Stands for a NULL or empty value (U+2205, EMPTY SET).
NULL_MARK = "∅"

ColumnLike = Column | str


def _col(c: ColumnLike) -> Column:
    return F.col(c) if isinstance(c, str) else c


def normalize(c: ColumnLike) -> Column:
    """Text form of a value as it enters a hash: trimmed, upper-cased, NULL-safe."""
    text = F.upper(F.trim(_col(c).cast("string")))
    return F.coalesce(F.nullif(text, F.lit("")), F.lit(NULL_MARK))


def _md5_of(parts: Sequence[Column]) -> Column:
    return F.md5(F.concat_ws(SEPARATOR, *parts))


def hash_entity(field: ColumnLike, record_source: ColumnLike) -> Column:
    """Hub hash key of one business key and its record source (source last)."""
    return _md5_of([normalize(field), normalize(record_source)])


def hash_key(fields: Sequence[ColumnLike], record_source: ColumnLike) -> Column:
    """Composite hash key: the fields in order, then the record source."""
    if not fields:
        raise ValueError("hash_key needs at least one field")
    return _md5_of([normalize(f) for f in fields] + [normalize(record_source)])


def hash_diff(fields: Sequence[ColumnLike]) -> Column:
    """Attribute fingerprint: the fields in order, without a record source."""
    if not fields:
        raise ValueError("hash_diff needs at least one field")
    return _md5_of([normalize(f) for f in fields])


def _is_hash(name: str) -> bool:
    return name.endswith("_pk") or name.startswith("hashdiff")


def binary_hashes(df: DataFrame) -> DataFrame:
    """``df`` with its hash keys and hashdiffs as 16 bytes each, half of what their text takes in a shuffle.

    They are known by their names and must come from this module.  They sort and compare as their text does.
    """
    return df.select(*[F.unhex(c).alias(c) if _is_hash(c) else c for c in df.columns])


def text_hashes(df: DataFrame) -> DataFrame:
    """The reverse of ``binary_hashes``."""
    return df.select(*[F.lower(F.hex(c)).alias(c) if _is_hash(c) else c for c in df.columns])
