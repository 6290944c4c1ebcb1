"""Staging: typed, audited and hashed source rows, ready for the vault.

Two families of sources are staged here:

* change feeds (``cust_extract``, ``order_extract``, ``order_line_extract``):
  a full copy lands whenever a source row is created, edited or sent again.
  Staging keeps one copy per (business key, extraction time), the earliest
  landed, and dates it by the UTC day of extraction.
* TPC-H-shaped source tables (``customer``, ``orders``, ``lineitem``) with one
  row per key; the customer's load date comes from its first order.

Hash keys use the record source, so the same key sent by two systems gives
two hub keys.  Staged frames are lazy views; the vault reads them once.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vaultline import LOW_DATE
from vaultline.functions.dates import utc_date
from vaultline.functions.flags import parse_flag
from vaultline.functions.hashing import hash_diff, hash_entity, hash_key
from vaultline.operators.temporal import cutoff_filter, derive_load_date, top_per_key

LANDING_CUTOFF = "2024-07-01T00:00:00+00:00"


def _instant(instant: str) -> dt.datetime:
    moment = dt.datetime.fromisoformat(instant)
    return moment if moment.tzinfo else moment.replace(tzinfo=dt.timezone.utc)


# Copies of a feed's row are equal in these columns; the first is the business key.
COPY_KEYS = {
    "cust_extract": ["c_custkey", "extracted_at"],
    "order_extract": ["o_orderkey", "extracted_at"],
    "order_line_extract": ["l_orderkey", "l_linenumber", "extracted_at"],
}


def first_landed(raw: DataFrame, feed: str) -> DataFrame:
    """The first landed of equal copies, columns as sent.

    All copies of one business key are brought together.  Stored next to
    each other they compress well, and later steps drop most of them before they shuffle.
    """
    keys = COPY_KEYS[feed]
    return top_per_key(raw.repartition(keys[0]), keys, [F.col("landed_at").asc()])


def stage_cust_extract(raw: DataFrame) -> DataFrame:
    """One customer copy per (c_custkey, extracted_at) with hash keys and hashdiffs."""
    return customer_columns(first_landed(raw, "cust_extract"))


def customer_columns(first: DataFrame) -> DataFrame:
    """Staged customers from copies without repeats."""
    return first.select(
        hash_entity("c_custkey", "src_system").alias("customer_pk"),
        F.col("c_custkey").alias("customer_id"),
        F.col("c_nationkey").alias("nation_id"),
        F.col("c_name").alias("customer_name"),
        F.col("c_address").alias("customer_address"),
        F.col("c_phone").alias("customer_phone"),
        F.col("c_acctbal").alias("account_balance"),
        F.col("c_mktsegment").alias("mkt_segment"),
        F.col("src_system").alias("record_source"),
        utc_date("extracted_at").alias("load_date"),
        "extracted_at",
        "landed_at",
        hash_diff(["c_name", "c_mktsegment"]).alias("hashdiff_invar"),
        hash_diff(["c_address", "c_phone", "c_acctbal"]).alias("hashdiff_var"),
    )


def order_keys(order_id: str, customer_id: str, record_source: str) -> dict:
    """Order, customer and link hash keys of an order row."""
    order_pk = hash_entity(order_id, record_source)
    customer_pk = hash_entity(customer_id, record_source)
    return {
        "order_pk": order_pk,
        "customer_pk": customer_pk,
        "link_customer_order_pk": hash_key([order_pk, customer_pk], record_source),
    }


def stage_order_extract(raw: DataFrame) -> DataFrame:
    """One order copy per (o_orderkey, extracted_at) with order, customer and link keys."""
    return order_columns(first_landed(raw, "order_extract"))


def order_columns(first: DataFrame) -> DataFrame:
    """Staged orders from copies without repeats."""
    keys = order_keys("o_orderkey", "o_custkey", "src_system")
    return first.select(
        keys["order_pk"].alias("order_pk"),
        keys["customer_pk"].alias("customer_pk"),
        keys["link_customer_order_pk"].alias("link_customer_order_pk"),
        F.col("o_orderkey").alias("order_id"),
        F.col("o_custkey").alias("customer_id"),
        F.col("o_orderstatus").alias("order_status"),
        F.col("o_totalprice").alias("total_price"),
        F.col("o_orderdate").alias("order_date"),
        F.col("o_orderpriority").alias("order_priority"),
        F.col("o_clerk").alias("clerk"),
        F.col("o_shippriority").alias("ship_priority"),
        F.col("o_comment").alias("order_comment"),
        F.col("src_system").alias("record_source"),
        utc_date("extracted_at").alias("load_date"),
        "extracted_at",
        "landed_at",
        hash_diff(["o_orderdate", "o_orderpriority", "o_shippriority", "o_clerk", "o_totalprice",
                   "o_comment"]).alias("hashdiff_details"),
        hash_diff(["o_orderstatus"]).alias("hashdiff_status"),
    )


def stage_order_line_extract(raw: DataFrame) -> DataFrame:
    """One line copy per (l_orderkey, l_linenumber, extracted_at) with a part hash key."""
    return line_columns(first_landed(raw, "order_line_extract"))


def line_columns(first: DataFrame) -> DataFrame:
    """Staged order lines from copies without repeats."""
    return first.select(
        hash_entity("l_partkey", "src_system").alias("part_pk"),
        F.col("l_partkey").alias("part_id"),
        F.col("l_orderkey").alias("order_id"),
        "l_linenumber", "l_quantity", "l_extendedprice", "l_discount", "l_tax",
        "l_returnflag", "l_linestatus", "l_shipdate",
        F.col("src_system").alias("record_source"),
        utc_date("extracted_at").alias("load_date"),
        "extracted_at",
        "landed_at",
    )


def landed_before(staged: DataFrame, cutoff: str = LANDING_CUTOFF) -> DataFrame:
    """Staged copies whose kept landing time is before ``cutoff`` (an ISO instant, UTC if naive)."""
    return staged.where(F.col("landed_at") < F.lit(_instant(cutoff)))


def landed_from(staged: DataFrame, cutoff: str = LANDING_CUTOFF) -> DataFrame:
    """Staged copies that landed at or after ``cutoff`` (UTC)."""
    return staged.where(F.col("landed_at") >= F.lit(_instant(cutoff)))


def seed_load(marketing: DataFrame) -> DataFrame:
    """The marketing master list as a typed lookup with a boolean VIP flag."""
    return marketing.select(F.col("customer_id").cast("bigint"), F.col("marketing_group").cast("string"),
                            parse_flag("vip_status").alias("vip_status"))


def stg_customer(customer: DataFrame, orders: DataFrame, record_source: str = "TPCH") -> DataFrame:
    """Stages one row per customer, dated by its first order over all orders, else 1900-01-01.

    ``customer`` needs c_custkey, c_name, c_address, c_nationkey, c_phone,
    c_acctbal (decimal) and c_mktsegment; ``orders`` needs o_custkey and a
    date-typed o_orderdate.
    """
    src = F.lit(record_source)
    dated = derive_load_date(customer, orders.select("o_custkey", "o_orderdate"), "c_custkey",
                             "o_custkey", "o_orderdate")
    return dated.select(
        hash_entity("c_custkey", src).alias("customer_pk"),
        hash_entity("c_nationkey", src).alias("nation_pk"),
        F.col("c_custkey").alias("customer_id"),
        F.col("c_nationkey").alias("nation_id"),
        F.col("c_name").alias("customer_name"),
        F.col("c_address").alias("customer_address"),
        F.col("c_phone").alias("customer_phone"),
        F.col("c_acctbal").alias("account_balance"),
        F.col("c_mktsegment").alias("mkt_segment"),
        src.alias("record_source"),
        "load_date",
        hash_diff(["c_name", "c_mktsegment"]).alias("hashdiff_invar"),
        hash_diff(["c_address", "c_phone", "c_acctbal"]).alias("hashdiff_var"),
    )


def stg_orders(orders: DataFrame, cutoff: str = "1998-01-01", record_source: str = "TPCH") -> DataFrame:
    """Stages orders up to an order-date cutoff (inclusive), dated by the order date.

    ``orders`` needs the TPC-H order columns typed as in the warehouse
    (o_totalprice decimal, o_orderdate date) plus o_clerk, o_shippriority
    and o_comment.
    """
    src = F.lit(record_source)
    rows = cutoff_filter(orders, "o_orderdate", cutoff)
    return rows.select(
        hash_entity("o_orderkey", src).alias("order_pk"),
        hash_entity("o_custkey", src).alias("customer_pk"),
        F.col("o_orderkey").alias("order_id"),
        F.col("o_custkey").alias("customer_id"),
        F.col("o_orderdate").alias("load_date"),
        src.alias("record_source"),
        F.col("o_totalprice").alias("total_price"),
        F.col("o_orderstatus").alias("order_status"),
        F.col("o_orderdate").alias("order_date"),
        F.col("o_orderpriority").alias("order_priority"),
        F.col("o_clerk").alias("clerk"),
        F.col("o_shippriority").alias("ship_priority"),
        F.col("o_comment").alias("order_comment"),
        hash_diff(["o_orderdate", "o_orderpriority", "o_shippriority", "o_clerk", "o_totalprice",
                   "o_comment"]).alias("hashdiff_details"),
        hash_diff(["o_orderstatus"]).alias("hashdiff_status"),
    )


def stg_lineitem(lineitem: DataFrame, cutoff: str = "1992-01-31", record_source: str = "TPCH") -> DataFrame:
    """Stages line items up to a ship-date cutoff (inclusive); the order key is dropped."""
    src = F.lit(record_source)
    rows = cutoff_filter(lineitem, "l_shipdate", cutoff)
    return rows.select(
        hash_entity("l_partkey", src).alias("part_pk"),
        F.col("l_partkey").alias("part_id"),
        "l_linenumber", "l_quantity", "l_extendedprice", "l_discount", "l_tax",
        "l_returnflag", "l_linestatus",
        F.col("l_shipdate").alias("load_date"),
        src.alias("record_source"),
    )


def stg_part(part: DataFrame, record_source: str = "TPCH") -> DataFrame:
    """Stages parts for a hub and a satellite; parts carry no date and load at 1900-01-01."""
    src = F.lit(record_source)
    rows = part.where(F.col("p_partkey").isNotNull()).select(
        hash_entity("p_partkey", src).alias("part_pk"),
        F.col("p_partkey").alias("part_id"),
        F.col("p_name").alias("name"),
        F.col("p_brand").alias("brand"),
        F.col("p_type").alias("type"),
        F.col("p_size").alias("size"),
        F.col("p_retailprice").alias("retail_price"),
        F.lit(LOW_DATE).cast("date").alias("load_date"),
        src.alias("record_source"),
    )
    return rows.withColumn("hashdiff_part", hash_diff(["name", "brand", "type", "size", "retail_price"]))
