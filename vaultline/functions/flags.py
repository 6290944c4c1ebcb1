"""Parsing of hand-typed flags."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def parse_flag(c: Column | str) -> Column:
    """TRUE/FALSE text in any case with outer spaces to a boolean; anything else is NULL."""
    text = F.upper(F.trim((F.col(c) if isinstance(c, str) else c).cast("string")))
    return F.when(text == "TRUE", F.lit(True)).when(text == "FALSE", F.lit(False)).otherwise(
        F.lit(None).cast("boolean")
    )
