"""Jobs that look after a stored warehouse: undo a batch, erase customers, free storage, check relationships.

Like the jobs over the feeds, each takes (spark, source_dir), builds its
warehouse in a fresh folder and returns a DataFrame.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vaultline.functions.hashing import binary_hashes
from vaultline.operators import quality
from vaultline.plans import jobs
from vaultline.plans.warehouse import TABLES, Warehouse
from vaultline.sources.feeds import read_feed
from vaultline.sources.store import TableStore, workspace

# Referring table and column, the table referred to and its column.
RELATIONSHIPS = [
    *[(table, "customer_pk", "hub_customer", "customer_pk") for table in
      ("link_customer_order", "sat_customer_invar", "sat_customer_var", "sat_customer_business", "pit_customer")],
    *[(table, "order_pk", "hub_order", "order_pk") for table in
      ("link_customer_order", "sat_order_details", "sat_order_status")],
    ("sat_eff_customer_order", "link_customer_order_pk", "link_customer_order", "link_customer_order_pk"),
    ("fct_orders", "customer_pk", "dim_customer", "customer_pk"),
    ("fct_orders", "order_date", "dim_date", "date_day"),
]


def _both_batches(spark: SparkSession, source_dir: str, label: str) -> Warehouse:
    with jobs.kept_copies(spark, source_dir) as copies:
        wh = jobs.first_batch_loaded(spark, source_dir, label, copies)
        wh.load(jobs.feed_sources(spark, source_dir, "2", copies), "incremental")
    return wh


def undo_load(spark: SparkSession, source_dir: str, batch: str = "2") -> DataFrame:
    """Rows of each table before and after a batch was taken back out of the warehouse."""
    wh = _both_batches(spark, source_dir, "undo_load")
    before = wh.row_counts().withColumnRenamed("row_count", "rows_before")
    return before.join(wh.undo(batch).withColumnRenamed("row_count", "rows_after"), "table_name")


def erase_customers(spark: SparkSession, source_dir: str, customers: DataFrame | None = None) -> DataFrame:
    """Rows erased from each table, and left in it, when the data of ``customers`` (customer_id) is erased.

    Without ``customers``, those whose marketing group is 'Dormant' are erased.
    """
    wh = Warehouse(TableStore(spark, workspace(spark, "erase_customers")))
    with jobs.kept_copies(spark, source_dir) as copies:
        wh.load(jobs.feed_sources(spark, source_dir, copies=copies), "initial")
    if customers is None:
        customers = read_feed(spark, source_dir, "cust_marketing").where("marketing_group = 'Dormant'")
    erased = spark.createDataFrame(list(wh.erase(customers).items()), "table_name string, rows_erased bigint")
    return erased.join(wh.row_counts(), "table_name")


def free_replaced_copies(spark: SparkSession, source_dir: str, keep: dt.timedelta = dt.timedelta(0)) -> DataFrame:
    """Rows that each table shows, and has in storage, after copies replaced longer than ``keep`` ago were removed."""
    wh = Warehouse(TableStore(spark, workspace(spark, "free_replaced_copies")))
    with jobs.kept_copies(spark, source_dir) as copies:
        for _ in range(2):
            wh.load(jobs.feed_sources(spark, source_dir, copies=copies), "initial")
    for name in TABLES:
        wh.store.free_replaced(name, keep)
    return spark.createDataFrame([(t, wh.store.row_count(t), wh.store.stored_rows(t)) for t in TABLES],
                                 "table_name string, row_count bigint, stored_rows bigint")


def check_relationships(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows and keys of each table that refer to nothing, after two batches with late copies."""
    wh = _both_batches(spark, source_dir, "check_relationships")
    return quality.check_relationships({t: binary_hashes(df) for t, df in wh.tables().items()}, RELATIONSHIPS)
