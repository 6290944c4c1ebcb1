"""Declared schemas, feed readers and the table store."""

from vaultline.sources.feeds import read_feed, read_table
from vaultline.sources.schemas import FEED_SCHEMAS
from vaultline.sources.store import TableStore, workspace

__all__ = ["FEED_SCHEMAS", "TableStore", "read_feed", "read_table", "workspace"]
