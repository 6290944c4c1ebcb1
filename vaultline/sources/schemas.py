"""Declared schemas of the four source feeds.

Feeds are read with these schemas rather than inferred ones so that a type
drift at the source surfaces as an error at the boundary, not as a changed
hash further down.  Timestamps are instants (UTC), money is decimal(12,2).
"""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

MONEY = DecimalType(12, 2)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(n, t, True) for n, t in fields])


CUST_EXTRACT = _schema(
    ("c_custkey", LongType()),
    ("c_name", StringType()),
    ("c_address", StringType()),
    ("c_nationkey", IntegerType()),
    ("c_phone", StringType()),
    ("c_acctbal", MONEY),
    ("c_mktsegment", StringType()),
    ("src_system", StringType()),
    ("extracted_at", TimestampType()),
    ("landed_at", TimestampType()),
)

ORDER_EXTRACT = _schema(
    ("o_orderkey", LongType()),
    ("o_custkey", LongType()),
    ("o_orderstatus", StringType()),
    ("o_totalprice", MONEY),
    ("o_orderdate", DateType()),
    ("o_orderpriority", StringType()),
    ("o_clerk", StringType()),
    ("o_shippriority", IntegerType()),
    ("o_comment", StringType()),
    ("src_system", StringType()),
    ("extracted_at", TimestampType()),
    ("landed_at", TimestampType()),
)

ORDER_LINE_EXTRACT = _schema(
    ("l_orderkey", LongType()),
    ("l_partkey", LongType()),
    ("l_suppkey", LongType()),
    ("l_linenumber", IntegerType()),
    ("l_quantity", MONEY),
    ("l_extendedprice", MONEY),
    ("l_discount", MONEY),
    ("l_tax", MONEY),
    ("l_returnflag", StringType()),
    ("l_linestatus", StringType()),
    ("l_shipdate", DateType()),
    ("src_system", StringType()),
    ("extracted_at", TimestampType()),
    ("landed_at", TimestampType()),
)

CUST_MARKETING = _schema(
    ("customer_id", LongType()),
    ("marketing_group", StringType()),
    ("vip_status", StringType()),
)

# The typed lookup stored from the marketing list.
CUSTOMER_MARKETING = _schema(
    ("customer_id", LongType()),
    ("marketing_group", StringType()),
    ("vip_status", BooleanType()),
)

FEED_SCHEMAS: dict[str, StructType] = {
    "cust_extract": CUST_EXTRACT,
    "order_extract": ORDER_EXTRACT,
    "order_line_extract": ORDER_LINE_EXTRACT,
    "cust_marketing": CUST_MARKETING,
}
