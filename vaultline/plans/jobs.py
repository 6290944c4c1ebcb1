"""Jobs over the change feeds: each takes (spark, source_dir) and returns a DataFrame.

``source_dir`` holds the feeds as ``<name>.parquet``.  Jobs that store
tables work in a fresh warehouse folder under the cluster's shared folder
(``spark.checkpoint.dir``) and return what they read back from storage.

Two-batch jobs split the staged feeds by landing time: batch 1 landed
before 2024-07-01 00:00 UTC, batch 2 at or after it.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vaultline import LOW_DATE
from vaultline.functions.dates import utc_date
from vaultline.functions.hashing import hash_diff, hash_entity
from vaultline.operators import marts, quality, vault
from vaultline.operators.master import master_records
from vaultline.operators.merge import schema_ignore as keep_stored_schema
from vaultline.operators.merge import upsert
from vaultline.operators.temporal import derive_load_date, top_per_key
from vaultline.plans.backfill import daily_satellite_backfill
from vaultline.plans import raw_vault, staging
from vaultline.plans.warehouse import (
    INCREMENTAL,
    PIT_POINTERS,
    TABLES,
    Sources,
    Warehouse,
    business_satellite,
    merge_intervals,
    open_intervals,
    replace_intervals,
)
from vaultline.sources.feeds import read_feed, read_table
from vaultline.sources.store import TableStore, workspace

DAILY_PIT_END = "2024-12-31"
AS_OF_DEFAULT = "2024-06-30"


# ---------------------------------------------------------------- inputs

def _first_batch(raw: DataFrame, only: bool) -> DataFrame:
    """The copies of batch 1, if only those are wanted.  Of equal copies the first landed counts, so none is missed."""
    return staging.landed_before(raw) if only else raw


def staged_customers(spark: SparkSession, source_dir: str, first_batch: bool = False) -> DataFrame:
    return staging.stage_cust_extract(_first_batch(read_feed(spark, source_dir, "cust_extract"), first_batch))


def staged_orders(spark: SparkSession, source_dir: str, first_batch: bool = False) -> DataFrame:
    return staging.stage_order_extract(_first_batch(read_feed(spark, source_dir, "order_extract"), first_batch))


def staged_lines(spark: SparkSession, source_dir: str, first_batch: bool = False) -> DataFrame:
    return staging.stage_order_line_extract(_first_batch(read_feed(spark, source_dir, "order_line_extract"), first_batch))


def _products(lines: DataFrame) -> DataFrame:
    return marts.current_line_versions(lines).select("part_id", "l_extendedprice")


@contextmanager
def kept_copies(spark: SparkSession, source_dir: str) -> Iterator[dict[str, DataFrame]]:
    """The copies of each feed, free of repeats and dealt by business key, for the loads made inside the block.

    Many tables of a load, and every load, start from the same copies.  Spark keeps
    them, on disk where memory is short, so that each feed is shuffled once.
    """
    feeds = {name: read_feed(spark, source_dir, name) for name in staging.COPY_KEYS}
    feeds["order_line_extract"] = feeds["order_line_extract"].select(
        *staging.COPY_KEYS["order_line_extract"], "landed_at", "l_partkey", "l_extendedprice")
    copies = {name: staging.first_landed(raw, name).persist() for name, raw in feeds.items()}
    try:
        yield copies
    finally:
        for kept in copies.values():
            kept.unpersist()


def feed_sources(spark: SparkSession, source_dir: str, batch: str | None = None,
                 copies: Mapping[str, DataFrame] | None = None) -> Sources:
    """Warehouse inputs from the feeds: all copies, or batch '1' or '2'.

    Products always cover every line landed up to the end of the batch,
    because the product dimension is rebuilt from the lines as they stand.
    ``copies`` are those of ``kept_copies``, if several tables or loads share them.
    """
    copies = copies or {name: staging.first_landed(_first_batch(read_feed(spark, source_dir, name), batch == "1"), name)
                        for name in staging.COPY_KEYS}
    customers, orders, lines = (copies[name] for name in staging.COPY_KEYS)
    if batch == "1":
        customers, orders, lines = (staging.landed_before(x) for x in (customers, orders, lines))
    elif batch == "2":
        customers, orders = staging.landed_from(customers), staging.landed_from(orders)
    products = marts.newest_lines(lines, "l_orderkey").select(F.col("l_partkey").alias("part_id"), "l_extendedprice")
    return Sources(staging.customer_columns(customers), staging.order_columns(orders), products,
                   read_feed(spark, source_dir, "cust_marketing"), batch or "")


def _store(spark: SparkSession, label: str) -> TableStore:
    return TableStore(spark, workspace(spark, label))


def _run_at() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc)


# ---------------------------------------------------------------- staging and hashing

def stage_cust_extract(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customer copies, typed, audited, hashed and free of repeated copies."""
    return staged_customers(spark, source_dir)


def stage_order_extract(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order copies with order, customer and link hash keys and hashdiffs."""
    return staged_orders(spark, source_dir)


def stage_order_line_extract(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order line copies with a part hash key and audit columns."""
    return staged_lines(spark, source_dir)


def seed_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stores the marketing list as a typed lookup, replacing the previous copy."""
    store = _store(spark, "seed_load")
    return store.replace("customer_marketing", staging.seed_load(read_feed(spark, source_dir, "cust_marketing")))


def hash_entity_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customer hub hash key of each distinct (c_custkey, src_system)."""
    raw = read_feed(spark, source_dir, "cust_extract").select("c_custkey", "src_system").distinct()
    return raw.select("c_custkey", "src_system", hash_entity("c_custkey", "src_system").alias("customer_pk"))


def hash_link_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order, customer and link hash keys of each distinct (o_orderkey, o_custkey, src_system)."""
    raw = read_feed(spark, source_dir, "order_extract").select("o_orderkey", "o_custkey", "src_system").distinct()
    keys = staging.order_keys("o_orderkey", "o_custkey", "src_system")
    return raw.select("o_orderkey", "o_custkey", "src_system", *[v.alias(k) for k, v in keys.items()])


def hash_diff_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """The two customer hashdiffs of each copy (copies landed twice count once)."""
    return staged_customers(spark, source_dir).select(
        F.col("customer_id").alias("c_custkey"), "extracted_at", "hashdiff_invar", "hashdiff_var")


# ---------------------------------------------------------------- raw vault, full loads

def _staged(spark: SparkSession, source_dir: str, kind: str) -> DataFrame:
    return staged_customers(spark, source_dir) if kind == "customers" else staged_orders(spark, source_dir)


def _full_load(spark: SparkSession, source_dir: str, table: str) -> DataFrame:
    kind, loader = raw_vault.LOADERS[table]
    store = _store(spark, table)
    return store.append(table, loader(_staged(spark, source_dir, kind)))


def _incremental_load(spark: SparkSession, source_dir: str, table: str) -> DataFrame:
    kind, loader = raw_vault.LOADERS[table]
    staged = _staged(spark, source_dir, kind)
    store = _store(spark, f"{table}_incremental")
    store.append(table, loader(staging.landed_before(staged)))
    return store.append(table, loader(staging.landed_from(staged), store.read(table)))


def hub_customer(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every customer key per source system once, dated by its first extraction."""
    return _full_load(spark, source_dir, "hub_customer")


def hub_order(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every order key per source system once, dated by its first extraction."""
    return _full_load(spark, source_dir, "hub_order")


def link_customer_order(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every order-customer relationship once, dated by its first extraction."""
    return _full_load(spark, source_dir, "link_customer_order")


def sat_customer_invar(spark: SparkSession, source_dir: str) -> DataFrame:
    """History of customer name and market segment."""
    return _full_load(spark, source_dir, "sat_customer_invar")


def sat_customer_var(spark: SparkSession, source_dir: str) -> DataFrame:
    """History of customer address, phone and balance."""
    return _full_load(spark, source_dir, "sat_customer_var")


def sat_order_details(spark: SparkSession, source_dir: str) -> DataFrame:
    """History of order date, priorities, clerk, total and comment."""
    return _full_load(spark, source_dir, "sat_order_details")


def sat_order_status(spark: SparkSession, source_dir: str) -> DataFrame:
    """History of order status."""
    return _full_load(spark, source_dir, "sat_order_status")


def hub_customer_incremental(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customer hub rows appended by batch 2 after batch 1 was stored."""
    return _incremental_load(spark, source_dir, "hub_customer")


def hub_order_incremental(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order hub rows appended by batch 2 after batch 1 was stored."""
    return _incremental_load(spark, source_dir, "hub_order")


def link_customer_order_incremental(spark: SparkSession, source_dir: str) -> DataFrame:
    """Link rows appended by batch 2 after batch 1 was stored."""
    return _incremental_load(spark, source_dir, "link_customer_order")


def sat_customer_invar_incremental(spark: SparkSession, source_dir: str) -> DataFrame:
    """Name and segment versions appended by batch 2."""
    return _incremental_load(spark, source_dir, "sat_customer_invar")


def sat_customer_var_incremental(spark: SparkSession, source_dir: str) -> DataFrame:
    """Address, phone and balance versions appended by batch 2."""
    return _incremental_load(spark, source_dir, "sat_customer_var")


def sat_order_details_incremental(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order details versions appended by batch 2."""
    return _incremental_load(spark, source_dir, "sat_order_details")


def sat_order_status_incremental(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order status versions appended by batch 2."""
    return _incremental_load(spark, source_dir, "sat_order_status")


# ---------------------------------------------------------------- business vault

class _CustomerVault:
    """Hub and the three customer satellites stored in one workspace."""

    def __init__(self, spark: SparkSession, source_dir: str, label: str, batch: str | None = None):
        self.spark = spark
        self.store = _store(spark, label)
        customers = staged_customers(spark, source_dir)
        self.customers = customers
        self.marketing = self.store.replace(
            "customer_marketing", staging.seed_load(read_feed(spark, source_dir, "cust_marketing")))
        first = staging.landed_before(customers) if batch == "1" else customers
        self.load(first, None)

    def load(self, customers: DataFrame, previous: dict | None) -> None:
        s = self.store

        def tgt(name):
            return None if previous is None else s.read(name)

        s.append("hub_customer", raw_vault.hub_customer(customers, tgt("hub_customer")))
        s.append("sat_customer_invar", raw_vault.sat_customer_invar(customers, tgt("sat_customer_invar")))
        s.append("sat_customer_var", raw_vault.sat_customer_var(customers, tgt("sat_customer_var")))
        s.append("sat_customer_business", business_satellite(
            s.read("sat_customer_var"), s.read("hub_customer"), self.marketing, tgt("sat_customer_business")))

    def satellites(self) -> dict[str, DataFrame]:
        return {p: self.store.read(t) for p, t in PIT_POINTERS.items()}

    def read(self, name: str) -> DataFrame:
        return self.store.read(name)


def sat_customer_business(spark: SparkSession, source_dir: str) -> DataFrame:
    """Address-and-balance versions with marketing group and VIP flag."""
    cv = _CustomerVault(spark, source_dir, "sat_customer_business")
    return cv.read("sat_customer_business")


def pit_customer(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sparse PIT over the full loads: pointers per customer and change date."""
    cv = _CustomerVault(spark, source_dir, "pit_customer")
    return cv.store.append("pit_customer", vault.load_pit(cv.read("hub_customer"), cv.satellites(),
                                                          "customer_pk", None, _run_at()))


def pit_customer_incremental(spark: SparkSession, source_dir: str) -> DataFrame:
    """PIT rows appended after batch 2 reached the hub and satellites."""
    cv = _CustomerVault(spark, source_dir, "pit_customer_incremental", batch="1")
    at = _run_at()
    cv.store.append("pit_customer", vault.load_pit(cv.read("hub_customer"), cv.satellites(), "customer_pk",
                                                   None, at))
    cv.load(staging.landed_from(cv.customers), previous={})
    return cv.store.append("pit_customer", vault.load_pit(cv.read("hub_customer"), cv.satellites(),
                                                          "customer_pk", cv.read("pit_customer"), at))


def customer_as_of(spark: SparkSession, source_dir: str, as_of: str = AS_OF_DEFAULT) -> DataFrame:
    """Each customer's name, segment, address, phone and balance on ``as_of``."""
    customers = staged_customers(spark, source_dir)
    return marts.customer_as_of(raw_vault.hub_customer(customers), raw_vault.sat_customer_invar(customers),
                                raw_vault.sat_customer_var(customers), as_of)


def dim_customer_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Type-2 customer dimension over the PIT change dates."""
    cv = _CustomerVault(spark, source_dir, "dim_customer_history")
    pit = vault.load_pit(cv.read("hub_customer"), cv.satellites(), "customer_pk").drop("pit_load_date")
    return marts.dim_customer_history(pit, cv.read("hub_customer"), cv.read("sat_customer_invar"),
                                      cv.read("sat_customer_var"), cv.read("sat_customer_business"))


def pit_customer_daily(spark: SparkSession, source_dir: str, end: str = DAILY_PIT_END) -> DataFrame:
    """Dense daily PIT from each key's hub date to ``end``."""
    cv = _CustomerVault(spark, source_dir, "pit_customer_daily")
    return vault.daily_pit(cv.read("hub_customer"), cv.satellites(), "customer_pk", end)


def dim_customer(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current customer dimension, stored by overwrite."""
    cv = _CustomerVault(spark, source_dir, "dim_customer")
    pit = cv.store.append("pit_customer", vault.load_pit(cv.read("hub_customer"), cv.satellites(),
                                                         "customer_pk", None, _run_at()))
    return cv.store.replace("dim_customer", marts.dim_customer(
        pit, cv.read("hub_customer"), cv.read("sat_customer_invar"), cv.read("sat_customer_var"),
        cv.read("sat_customer_business")))


# ---------------------------------------------------------------- orders: effectivity and fact

def sat_eff_customer_order(spark: SparkSession, source_dir: str) -> DataFrame:
    """Validity interval of every customer-order link (full load)."""
    store = _store(spark, "sat_eff_customer_order")
    link = store.append("link_customer_order", raw_vault.link_customer_order(staged_orders(spark, source_dir)))
    return store.replace("sat_eff_customer_order",
                         vault.load_effectivity(link, "link_customer_order_pk", None, _run_at()))


def sat_eff_customer_order_merge(spark: SparkSession, source_dir: str) -> DataFrame:
    """Effectivity table after batch 2's link events are merged in."""
    orders = staged_orders(spark, source_dir)
    store = _store(spark, "sat_eff_customer_order_merge")
    store.append("link_customer_order", raw_vault.link_customer_order(staging.landed_before(orders)))
    replace_intervals(store, vault.load_effectivity(store.read("link_customer_order"), "link_customer_order_pk", None,
                                                    _run_at()))
    store.append("link_customer_order", raw_vault.link_customer_order(staging.landed_from(orders),
                                                                      store.read("link_customer_order")))
    changes = vault.load_effectivity(store.read("link_customer_order"), "link_customer_order_pk", open_intervals(store),
                                     _run_at(), store.mark("sat_eff_customer_order", "start_date"))
    return merge_intervals(store, changes)


def fct_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order fact over the full loads, stored by append."""
    orders = staged_orders(spark, source_dir)
    store = _store(spark, "fct_orders")
    return store.append("fct_orders", marts.fct_orders(raw_vault.link_customer_order(orders),
                                                       raw_vault.sat_order_details(orders),
                                                       raw_vault.sat_order_status(orders)))


def _order_fact_loads(spark: SparkSession, source_dir: str, label: str) -> tuple[TableStore, DataFrame]:
    """Stores the order tables and the fact from batch 1, then batch 2; also returns the fact's new rows."""
    store = _store(spark, label)
    with kept_copies(spark, source_dir) as copies:
        for batch in ("1", "2"):
            orders = feed_sources(spark, source_dir, batch, copies).orders
            for name in ("link_customer_order", "sat_order_details", "sat_order_status"):
                store.append(name, raw_vault.LOADERS[name][1](orders, store.find(name)))
            added = store.append("fct_orders", marts.fct_orders(
                store.read("link_customer_order"), store.read("sat_order_details"), store.read("sat_order_status"),
                store.find("fct_orders")))
    return store, added


def fct_orders_incremental(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fact rows appended for links loaded after the fact's greatest order date."""
    return _order_fact_loads(spark, source_dir, "fct_orders_incremental")[1]


def audit_order_fact(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders that the incrementally loaded fact misses, repeats or shows with outdated values."""
    store, _ = _order_fact_loads(spark, source_dir, "audit_order_fact")
    current = top_per_key(staged_orders(spark, source_dir), ["order_pk"], [F.col("extracted_at").desc()])
    return quality.audit_order_fact(store.read("fct_orders"), current)


def _order_vault(spark: SparkSession, source_dir: str, label: str) -> TableStore:
    """Stores the order hub, both order satellites and their PIT in full."""
    orders = staged_orders(spark, source_dir)
    store = _store(spark, label)
    for name in ("hub_order", "sat_order_details", "sat_order_status"):
        store.append(name, raw_vault.LOADERS[name][1](orders))
    store.append("pit_order", vault.load_pit(
        store.read("hub_order"), {"sat_details_load_date": store.read("sat_order_details"),
                                  "sat_status_load_date": store.read("sat_order_status")},
        "order_pk", None, _run_at()))
    return store


def pit_order(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sparse PIT of orders: the details and status versions in force on each change date."""
    return _order_vault(spark, source_dir, "pit_order").read("pit_order")


def order_book_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many orders stood in each status on each day, and what they were worth."""
    store = _order_vault(spark, source_dir, "order_book_daily")
    return marts.order_book_daily(store.read("pit_order"), store.read("sat_order_details"),
                                  store.read("sat_order_status"))


def sat_order_line(spark: SparkSession, source_dir: str) -> DataFrame:
    """History of each order line's quantity and price, so that corrections keep earlier values."""
    lines = staged_lines(spark, source_dir).select(
        hash_entity("order_id", "record_source").alias("order_pk"), F.col("l_linenumber").alias("line_number"),
        F.col("l_quantity").alias("quantity"), F.col("l_extendedprice").alias("extended_price"),
        "load_date", "extracted_at", "record_source",
        hash_diff(["l_quantity", "l_extendedprice"]).alias("hashdiff"))
    return _store(spark, "sat_order_line").append("sat_order_line", vault.load_satellite(
        lines, ["order_pk", "line_number"], "hashdiff", ["quantity", "extended_price"], None,
        raw_vault.VERSION_ORDER))


def fct_order_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every order line with its product, customer, order date and amounts, corrections included."""
    return _store(spark, "fct_order_lines").replace(
        "fct_order_lines", marts.fct_order_lines(staged_lines(spark, source_dir), staged_orders(spark, source_dir)))


def customer_master(spark: SparkSession, source_dir: str) -> DataFrame:
    """One master record per customer number; also stores which hub keys it stands for."""
    customers, store = staged_customers(spark, source_dir), _store(spark, "customer_master")
    masters = store.replace("customer_master", master_records(
        customers, "customer_id", "customer_pk",
        ["customer_name", "mkt_segment", "customer_address", "customer_phone", "account_balance", "nation_id"]))
    hubs = customers.select("customer_pk", "customer_id", "record_source").distinct()
    store.replace("link_customer_master", hubs.join(masters.select("customer_id", "master_pk"), "customer_id")
                  .select("customer_pk", "master_pk", "record_source"))
    return masters.select("customer_id", "master_pk", "source_count", F.col("customer_name").alias("name"), "mkt_segment",
                          F.col("customer_address").alias("address"), F.col("customer_phone").alias("phone"),
                          F.col("account_balance").alias("acct_balance"), "nation_id")


def dim_date(spark: SparkSession, source_dir: str) -> DataFrame:
    """Calendar of all years in which the feed's orders were placed."""
    first, last = (read_feed(spark, source_dir, "order_extract")
                   .agg(F.year(F.min("o_orderdate")), F.year(F.max("o_orderdate"))).first())
    years = (f"{first:04d}-01-01", f"{last + 1:04d}-01-01") if first else (LOW_DATE, LOW_DATE)
    return _store(spark, "dim_date").replace("dim_date", marts.dim_date(spark, *years))


def dim_product_extract(spark: SparkSession, source_dir: str) -> DataFrame:
    """Price statistics per part over the current version of every order line."""
    store = _store(spark, "dim_product")
    return store.replace("dim_product", marts.measure_stats(_products(staged_lines(spark, source_dir)),
                                                            "part_id", "l_extendedprice"))


def product_vault(spark: SparkSession, parts: DataFrame, lines: DataFrame) -> DataFrame:
    """Stores staged parts as a hub and a satellite, and the product dimension built from them.

    Parts that only the staged ``lines`` name are in the hub too.
    """
    store = _store(spark, "product_vault")
    columns = ["part_pk", "part_id", "load_date", "record_source"]
    named = parts.select(*columns).unionByName(lines.where(F.col("part_id").isNotNull()).select(*columns))
    hub = store.append("hub_part", vault.load_hub(named, "part_pk", ["part_id"]))
    sat = store.append("sat_part", vault.load_satellite(
        parts, "part_pk", "hashdiff_part", ["name", "brand", "type", "size", "retail_price"]))
    return store.replace("dim_product", marts.product_dimension(hub, sat, lines))


# ---------------------------------------------------------------- whole-warehouse loads

def _warehouse(spark: SparkSession, label: str) -> Warehouse:
    return Warehouse(_store(spark, label))


def load_mode(spark: SparkSession, source_dir: str) -> DataFrame:
    """The load mode chosen for a missing hub, an empty hub and a hub stored from batch 1."""
    rows = []
    missing = _warehouse(spark, "load_mode_missing")
    rows.append(("no_hub", missing.load_mode()))
    empty = _warehouse(spark, "load_mode_empty")
    customers = staged_customers(spark, source_dir)
    empty.store.replace("hub_customer", raw_vault.hub_customer(customers).limit(0))
    rows.append(("empty_hub", empty.load_mode()))
    loaded = _warehouse(spark, "load_mode_loaded")
    loaded.store.replace("hub_customer", raw_vault.hub_customer(staging.landed_before(customers)))
    rows.append(("after_batch_1", loaded.load_mode()))
    return spark.createDataFrame(rows, "scenario string, mode string")


def load_initial(spark: SparkSession, source_dir: str) -> DataFrame:
    """Builds the whole warehouse from all copies; row count of each stored table."""
    with kept_copies(spark, source_dir) as copies:
        return _warehouse(spark, "load_initial").load(feed_sources(spark, source_dir, copies=copies), "initial")


def first_batch_loaded(spark: SparkSession, source_dir: str, label: str, copies: Mapping[str, DataFrame]) -> Warehouse:
    """A warehouse built from batch 1."""
    wh = _warehouse(spark, label)
    wh.load(feed_sources(spark, source_dir, "1", copies), wh.load_mode())
    return wh


def load_incremental(spark: SparkSession, source_dir: str) -> DataFrame:
    """Loads batch 2 into the warehouse built from batch 1; row counts afterwards."""
    with kept_copies(spark, source_dir) as copies:
        wh = first_batch_loaded(spark, source_dir, "load_incremental", copies)
        return wh.load(feed_sources(spark, source_dir, "2", copies), wh.load_mode())


def _counts(df: DataFrame) -> dict[str, int]:
    return {r["table_name"]: r["row_count"] for r in df.collect()}


def replay_batch(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows added to each table when batch 2 is loaded a second time (all zero)."""
    with kept_copies(spark, source_dir) as copies:
        wh = first_batch_loaded(spark, source_dir, "replay_batch", copies)
        before = wh.load(feed_sources(spark, source_dir, "2", copies), wh.load_mode())
        after = wh.load(feed_sources(spark, source_dir, "2", copies), wh.load_mode())
    before = spark.createDataFrame(list(_counts(before).items()), "table_name string, before bigint")
    return after.join(before, "table_name").select(
        "table_name", (F.col("row_count") - F.col("before")).alias("rows_added"))


def full_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order status satellite rebuilt from all copies after two incremental batches."""
    orders = staged_orders(spark, source_dir)
    store = _store(spark, "full_refresh")
    store.append("sat_order_status", raw_vault.sat_order_status(staging.landed_before(orders)))
    store.append("sat_order_status", raw_vault.sat_order_status(staging.landed_from(orders),
                                                                store.read("sat_order_status")))
    return store.replace("sat_order_status", raw_vault.sat_order_status(orders))


def refresh_tables(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows of each incremental table before and after its full refresh, two batches having been loaded."""
    with kept_copies(spark, source_dir) as copies:
        wh = first_batch_loaded(spark, source_dir, "refresh_tables", copies)
        wh.load(feed_sources(spark, source_dir, "2", copies), "incremental")
        everything = feed_sources(spark, source_dir, copies=copies)
        rows = [(name, wh.store.read(name).count(), wh.refresh(name, everything).count()) for name in INCREMENTAL]
    return spark.createDataFrame(rows, "table_name string, rows_before bigint, rows_after bigint")


def daily_backfill(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order status satellite after one load per landing day, in day order."""
    def load(batch: DataFrame, current: DataFrame | None, mark: dt.date | None) -> DataFrame:
        if current is None:
            return raw_vault.sat_order_status(batch)
        return vault.changed_versions(batch, "order_pk", "hashdiff_status", ["order_status"], current,
                                      raw_vault.VERSION_ORDER, mark)

    copies = staged_orders(spark, source_dir).select("order_pk", "order_status", "record_source", "load_date",
                                                     "extracted_at", "landed_at", "hashdiff_status")
    return daily_satellite_backfill(spark, copies, _store(spark, "daily_backfill"), "sat_order_status", ["order_pk"], load)


# ---------------------------------------------------------------- checks and reports

def check_not_null(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customer copies without a phone number."""
    return quality.check_not_null(read_feed(spark, source_dir, "cust_extract"), "c_phone")


def check_unique(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order keys sent more than once, with their counts."""
    return quality.check_unique(read_feed(spark, source_dir, "order_extract"), "o_orderkey")


def check_suite(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 44 column checks over a warehouse built from all copies."""
    wh = _warehouse(spark, "check_suite")
    with kept_copies(spark, source_dir) as copies:
        wh.load(feed_sources(spark, source_dir, copies=copies), "initial")
    return wh.check_report()


def late_arrivals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Batch-2 order copies the status satellite's high-water mark drops, quarantined."""
    orders = staged_orders(spark, source_dir)
    store = _store(spark, "late_arrivals")
    sat = store.append("sat_order_status", raw_vault.sat_order_status(staging.landed_before(orders)))
    hwm = sat.agg(F.coalesce(F.max("load_date"), F.lit(LOW_DATE).cast("date"))).scalar()
    late = (staging.landed_from(orders).where(F.col("load_date") <= hwm)
            .select("order_id", "extracted_at", "landed_at", "load_date", hwm.alias("hwm")))
    return store.append("late_arrivals", late)


def high_water_mark(spark: SparkSession, source_dir: str) -> DataFrame:
    """Latest UTC extraction date held by each feed."""
    parts = [read_feed(spark, source_dir, name)
             .agg(F.coalesce(F.max(utc_date("extracted_at")), F.lit(LOW_DATE).cast("date")).alias("hwm"))
             .select(F.lit(name).alias("table_name"), "hwm")
             for name in ("cust_extract", "order_extract", "order_line_extract")]
    return reduce(DataFrame.unionByName, parts)


def _latest_copy(raw: DataFrame) -> DataFrame:
    return top_per_key(raw, ["o_orderkey"], [F.col("extracted_at").desc(), F.col("landed_at").asc()])


def latest_order_copy(spark: SparkSession, source_dir: str) -> DataFrame:
    """Newest copy of every order, columns as sent."""
    return _latest_copy(read_feed(spark, source_dir, "order_extract"))


def _raw_batches(spark: SparkSession, source_dir: str) -> tuple[DataFrame, DataFrame]:
    raw = read_feed(spark, source_dir, "order_extract")
    return staging.landed_before(raw), staging.landed_from(raw)


def upsert_by_key(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current-order table after batch 2's newest copies are upserted by order key."""
    first, second = _raw_batches(spark, source_dir)
    store = _store(spark, "upsert_by_key")
    target = store.replace("current_orders", _latest_copy(first))
    return store.replace("current_orders", upsert(target, _latest_copy(second), ["o_orderkey"]))


def schema_sync(spark: SparkSession, source_dir: str) -> DataFrame:
    """Copies table after a batch with an extra column is appended with schema sync."""
    first, second = _raw_batches(spark, source_dir)
    store = _store(spark, "schema_sync")
    store.append("order_copies", first.drop("o_comment"))
    store.append("order_copies", second, follow_schema=True)
    return store.read("order_copies")


def schema_ignore(spark: SparkSession, source_dir: str) -> DataFrame:
    """Batch-2 copies appended in the stored table's columns (the new column ignored)."""
    first, second = _raw_batches(spark, source_dir)
    store = _store(spark, "schema_ignore")
    store.append("order_copies", first.drop("o_comment"))
    return store.append("order_copies", keep_stored_schema(second, store.read("order_copies")))


def first_order_date(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each extract customer's first order date, else 1900-01-01."""
    customers = read_feed(spark, source_dir, "cust_extract").select("c_custkey").distinct()
    orders = read_feed(spark, source_dir, "order_extract").select("o_custkey", "o_orderdate")
    return derive_load_date(customers, orders.where(F.col("o_orderdate").isNotNull()), "c_custkey",
                            "o_custkey", "o_orderdate", "first_order_date")


def approx_distinct_keys(spark: SparkSession, source_dir: str, rsd: float = 0.005) -> DataFrame:
    """Approximate distinct business keys per feed (HyperLogLog++, rsd 0.5%)."""
    parts = [read_feed(spark, source_dir, name)
             .agg(F.approx_count_distinct(key, rsd).cast("double").alias("approx_keys"))
             .select(F.lit(name).alias("table_name"), "approx_keys")
             for name, key in (("cust_extract", "c_custkey"), ("order_extract", "o_orderkey"),
                               ("order_line_extract", "l_partkey"))]
    return reduce(DataFrame.unionByName, parts)


# ---------------------------------------------------------------- shared events

def sat_user_event_type(spark: SparkSession, source_dir: str) -> DataFrame:
    """Satellite of each user's last event type of the day, from the shared events.

    Events without a user or a timestamp have no key or day to be versioned
    under and are left out.
    """
    events = (read_table(spark, source_dir, "events").select("user_id", "ts", "event_type")
              .where(F.col("user_id").isNotNull() & F.col("ts").isNotNull()))
    daily = top_per_key(events.withColumn("load_date", F.to_date("ts")), ["user_id", "load_date"],
                        [F.col("ts").desc(), F.col("event_type").desc()])
    staged = daily.select("user_id", "event_type", "load_date", F.lit("EVENTS").alias("record_source"),
                          hash_diff(["event_type"]).alias("hashdiff_event"))
    return vault.load_satellite(staged, "user_id", "hashdiff_event", ["event_type"], None, ("load_date",))


__all__ = [name for name in dir() if not name.startswith("_")] + ["TABLES"]
