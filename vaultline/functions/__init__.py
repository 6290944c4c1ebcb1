"""Column expressions shared by every layer."""

from vaultline.functions.dates import (
    date_or_sentinel,
    date_parts,
    date_spine,
    run_timestamp,
    utc_date,
    weekday_name,
)
from vaultline.functions.flags import parse_flag
from vaultline.functions.hashing import hash_diff, hash_entity, hash_key, normalize

__all__ = [
    "date_or_sentinel",
    "date_parts",
    "date_spine",
    "hash_diff",
    "hash_entity",
    "hash_key",
    "normalize",
    "parse_flag",
    "run_timestamp",
    "utc_date",
    "weekday_name",
]
