"""Repeated batches, refreshes, checked loads and the reports built on the marts, on rows made here."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_dir
from vaultline.operators import marts, quality
from vaultline.operators.merge import RepeatedKeyError
from vaultline.plans import jobs, raw_vault, staging
from vaultline.plans.snapshots import load_snapshot
from vaultline.plans.warehouse import EFFECTIVITY, INCREMENTAL, Warehouse, merge_intervals, replace_intervals
from vaultline.sources.feeds import ChangedTypeError, read_declared, read_marketing_csv
from vaultline.sources.schemas import CUST_EXTRACT
from vaultline.sources.store import TableStore, workspace

DAY, AT = dt.date, dt.datetime(2024, 1, 1)


def _status(spark, *rows):
    """Staged order copies from (order, day, status)."""
    return spark.createDataFrame(
        [(k, DAY(2024, 1, d), dt.datetime(2024, 1, d, 12), s, s, "CRM") for k, d, s in rows],
        "order_pk string, load_date date, extracted_at timestamp, order_status string, hashdiff_status string, "
        "record_source string")


def test_repeated_batch_with_a_returning_value_replaces_itself(spark, scratch):
    store = TableStore(spark, scratch)
    first = store.append("sat", raw_vault.sat_order_status(_status(spark, ("o", 1, "A"))), "first")
    second = _status(spark, ("o", 2, "B"), ("o", 3, "A"))
    for _ in range(2):
        store.append("sat", raw_vault.sat_order_status(second, first), "second")
        assert sorted(r.order_status for r in store.read("sat").collect()) == ["A", "B"]


def _intervals(spark, *rows):
    return spark.createDataFrame([(k, DAY(2024, 1, d), DAY(2024, 1, e) if e else DAY(9999, 12, 31), not e, "S", AT)
                                  for k, d, e in rows],
                                 "link_customer_order_pk string, start_date date, end_date date, is_current boolean, "
                                 "record_source string, load_date timestamp")


def test_merge_rewrites_open_intervals_only_when_one_ends(spark, scratch):
    store = TableStore(spark, scratch)
    parts = lambda label: [p for p in store.version("sat_eff_customer_order").parts if p.label == label and p.rows]
    rows = lambda df: sorted((r[0], r[1].day, r[2].day if r[2].year < 9999 else None) for r in df.collect())
    replace_intervals(store, _intervals(spark, ("a", 1, 3), ("a", 3, None), ("b", 1, None)))
    closed, still_open = parts("closed"), parts("open")
    assert merge_intervals(store, _intervals(spark).limit(0)).count() == 3 and parts("open") == still_open
    merge_intervals(store, _intervals(spark, ("c", 5, None)))
    assert parts("open")[:1] == still_open and parts("closed") == closed
    merged = merge_intervals(store, _intervals(spark, ("a", 3, 7), ("a", 7, None)))
    assert parts("closed")[:1] == closed and [p.rows for p in parts("open")] == [3]
    assert rows(merged) == [("a", 1, 3), ("a", 3, 7), ("a", 7, None), ("b", 1, None), ("c", 5, None)]
    with pytest.raises(RepeatedKeyError):
        merge_intervals(store, _intervals(spark, ("d", 1, None), ("d", 1, 2)))


@pytest.fixture(scope="module")
def loaded(spark):
    """A warehouse with both batches, and the rows of each table after the first."""
    source, wh = data_dir("sf0.001"), Warehouse(TableStore(spark, workspace(spark, "upkeep-tests")))
    wh.load(jobs.feed_sources(spark, source, "1"))
    first = _contents(wh)
    wh.load(jobs.feed_sources(spark, source, "2"))
    return wh, first


def _contents(wh):
    return {t: sorted(map(repr, df.collect())) for t, df in wh.tables().items()}


def test_repeated_load_leaves_every_row_as_it_is(spark, loaded):
    wh, _ = loaded
    before = _contents(wh)
    wh.load(jobs.feed_sources(spark, data_dir("sf0.001"), "2"))
    assert _contents(wh) == before


def test_incremental_tables_equal_loads_that_read_all_history(spark, loaded):
    """The same rules over whole stored tables, without marks, current versions or parts."""
    wh, source = loaded[0], data_dir("sf0.001")
    one, two = jobs.feed_sources(spark, source, "1"), jobs.feed_sources(spark, source, "2")
    for name, (kind, loader) in raw_vault.LOADERS.items():
        first = loader(getattr(one, kind))
        expected = first.unionByName(loader(getattr(two, kind), first))
        assert sorted(map(repr, wh.store.read(name).collect())) == sorted(map(repr, expected.collect())), name


def test_undone_batch_leaves_no_trace(spark, loaded):
    wh, first = loaded
    both = _contents(wh)
    for _ in range(2):
        wh.undo("2")
        assert _contents(wh) == first
    wh.load(jobs.feed_sources(spark, data_dir("sf0.001"), "2"))
    stamped = {"sat_eff_customer_order", "pit_customer"}
    again = _contents(wh)
    assert {t: r for t, r in again.items() if t not in stamped} == {t: r for t, r in both.items() if t not in stamped}
    assert all(len(again[t]) == len(both[t]) for t in stamped)


def test_erased_customers_leave_only_keys_and_stay_out(spark, scratch):
    source, wh = data_dir("sf0.001"), Warehouse(TableStore(spark, scratch))
    wh.load(jobs.feed_sources(spark, source, "1"))
    hub = wh.store.read("hub_customer")
    gone = hub.orderBy("customer_id").limit(4).select("customer_id")
    ids = [r.customer_id for r in gone.collect()]
    keys = [r.customer_pk for r in hub.where(F.col("customer_id").isin(ids)).collect()]
    others = {t: df.where(~F.col("customer_pk").isin(keys)).count() for t, df in wh.tables().items() if "customer_pk" in df.columns}
    assert sum(wh.erase(gone.union(spark.range(-9, -8))).values()) > 0
    assert not any(wh.erase(gone).values())
    for name, df in wh.tables().items():
        if "customer_pk" in df.columns:
            assert df.where(~F.col("customer_pk").isin(keys)).count() == others[name], name
        if name.startswith("sat_customer_") and name != EFFECTIVITY:
            assert df.where(F.col("customer_pk").isin(keys)).isEmpty() and wh.store.stored_rows(name) == df.count()
    rows = wh.store.read("dim_customer").where(F.col("customer_pk").isin(keys)).collect()
    assert len(rows) == len(keys) and all(r.name is None and r.address is None for r in rows)
    wh.load(jobs.feed_sources(spark, source, "2"))
    assert wh.store.read("sat_customer_var").where(F.col("customer_pk").isin(keys)).isEmpty()


def test_snapshots_notice_edits_deletions_and_returns(spark, scratch):
    store = TableStore(spark, scratch)
    days = [DAY(2024, m, 1) for m in range(1, 6)]
    snapshots = [{1: "a", 2: "x", 3: None}, {1: "b", 2: "x", 3: None}, {1: "a", 3: "y"}, {1: "a", 2: "x", 3: "y"}, {}]
    for day, rows in zip(days, snapshots):
        for _ in range(2):
            history = load_snapshot(store, "h", spark.createDataFrame(list(rows.items()), "id long, v string"), day, "id", ["v"])
    end = DAY(9999, 12, 31)
    assert sorted(map(tuple, history.collect()), key=lambda r: (r[0], r[2])) == [
        (1, "a", days[0], days[1], "changed"), (1, "b", days[1], days[2], "changed"), (1, "a", days[2], days[4], "deleted"),
        (2, "x", days[0], days[2], "deleted"), (2, "x", days[3], days[4], "deleted"),
        (3, None, days[0], days[2], "changed"), (3, "y", days[2], days[4], "deleted")]
    assert history.where(F.col("valid_to") == F.lit(end)).isEmpty()
    with pytest.raises(ValueError):
        load_snapshot(store, "h", spark.createDataFrame([], "id long, v string"), days[0], "id", ["v"])


def test_orphans_are_counted_once_per_row_and_key(spark):
    child = spark.createDataFrame([("a",), ("b",), ("b",), (None,), ("c",)], "k string")
    parent = spark.createDataFrame([("a",), ("a",), (None,)], "p string")
    report = quality.check_relationships({"c": child, "p": parent, "e": child.limit(0)}, [("c", "k", "p", "p"), ("e", "k", "p", "p")])
    assert {tuple(r) for r in report.collect()} == {("c", "k", "p", 3, 2), ("e", "k", "p", 0, 0)}


def test_refresh_equals_a_full_load_and_touches_one_table(spark, scratch):
    source = data_dir("sf0.001")
    wh = Warehouse(TableStore(spark, scratch))
    wh.load(jobs.feed_sources(spark, source, "1"))
    wh.load(jobs.feed_sources(spark, source, "2"))
    other = wh.store.version("hub_order")
    everything = jobs.feed_sources(spark, source)
    refreshed = wh.refresh("sat_order_status", everything)
    full = raw_vault.sat_order_status(everything.orders)
    assert refreshed.exceptAll(full).isEmpty() and full.exceptAll(refreshed).isEmpty()
    assert wh.store.version("hub_order") == other and "dim_customer" not in INCREMENTAL
    with pytest.raises(ValueError):
        wh.refresh("no_such_table", everything)


def test_audit_names_each_problem(spark):
    schema = "order_pk string, customer_pk string, order_date date, total_price decimal(12,2), order_status string"
    day, one, two = DAY(2024, 1, 1), Decimal(1), Decimal(2)
    fact = spark.createDataFrame([("right", "c", day, one, " f"), ("old", "c", day, one, "F"),
                                  ("twice", "c", day, one, "F"), ("twice", "c", day, two, "F"),
                                  ("moved", "c", day, one, "F"), ("nulls", "c", None, None, None)], schema)
    current = spark.createDataFrame([("right", "c", day, one, "F"), ("old", "c", day, two, "F"),
                                     ("twice", "c", day, one, "F"), ("moved", "d", day, one, "F"),
                                     ("nulls", "c", None, None, None)], schema)
    found = {(r.order_pk, r.customer_pk): (r.problem, r.stored_rows)
             for r in quality.audit_order_fact(fact, current).collect()}
    assert found == {("old", "c"): ("outdated", 1), ("twice", "c"): ("repeated", 2), ("moved", "c"): ("surplus", 1),
                     ("moved", "d"): ("missing", 0)}


def test_marketing_csv_keeps_text_as_written(spark, scratch):
    # Made-up list entries with every kind of text that CSV has to quote.
    path = f"{scratch}/list.csv"
    with open(path, "w", encoding="utf-8", newline="") as f:
        f.write('customer_id,marketing_group,vip_status\n1," a, ""b""\nc ", true \n2,,\n3,"",no\n4, Straße ,FALSE\n')
    rows = staging.seed_load(read_marketing_csv(spark, path)).collect()
    assert [tuple(r) for r in rows] == [(1, ' a, "b"\nc ', True), (2, None, None), (3, None, None),
                                        (4, " Straße ", False)]


def test_changed_source_types_are_rejected(spark, scratch):
    feed = spark.createDataFrame([], CUST_EXTRACT)
    feed.withColumn("c_custkey", F.col("c_custkey").cast("int")).write.parquet(f"{scratch}/narrow")
    assert read_declared(spark, f"{scratch}/narrow", CUST_EXTRACT).schema == CUST_EXTRACT
    for kind in ("decimal(12,4)", "double", "string"):
        path = f"{scratch}/{kind[:6]}"
        feed.withColumn("c_acctbal", F.col("c_acctbal").cast(kind)).write.parquet(path)
        with pytest.raises(ChangedTypeError):
            read_declared(spark, path, CUST_EXTRACT)


def test_order_pit_points_at_versions_in_force(spark):
    pit = jobs.pit_order(spark, data_dir("odd"))
    details, status = (load(jobs.staged_orders(spark, data_dir("odd")))
                       for load in (raw_vault.sat_order_details, raw_vault.sat_order_status))
    for sat, pointer in ((details, "sat_details_load_date"), (status, "sat_status_load_date")):
        sat = sat.select("order_pk", "load_date")
        expected = (pit.join(sat, "order_pk", "left").groupBy("order_pk", "as_of_date", pointer)
                    .agg(F.max(F.when(F.col("load_date") <= F.col("as_of_date"), F.col("load_date"))).alias("d")))
        assert expected.where(F.coalesce("d", F.lit("1900-01-01").cast("date")) != F.col(pointer)).isEmpty()
    assert pit.count() == pit.select("order_pk", "as_of_date").distinct().count()


def test_revenue_keeps_facts_without_calendar_day_or_customer(spark):
    facts = spark.createDataFrame(
        [("a", DAY(2024, 5, 1), Decimal(5)), ("a", DAY(2024, 6, 1), None), ("b", DAY(2024, 5, 1), Decimal(1)),
         ("z", DAY(1900, 1, 1), None)], "customer_pk string, order_date date, total_price decimal(12,2)")
    customers = spark.createDataFrame([("a", "Gold"), ("b", None)], "customer_pk string, marketing_group string")
    report = marts.revenue_by_quarter(facts, customers, marts.dim_date(spark, "2024-01-01", "2025-01-01"))
    assert {tuple(r) for r in report.collect()} == {
        (2024, 2, "Gold", 2, 1, Decimal("5.00")), (2024, 2, None, 1, 1, Decimal("1.00")),
        (None, None, None, 1, 0, None)}


def test_products_without_attributes_or_prices_stay(spark):
    parts = staging.stg_part(spark.createDataFrame(
        [(1, "bolt", "B", "T", 3, Decimal("2.50")), (2, None, None, None, None, None)],
        "p_partkey long, p_name string, p_brand string, p_type string, p_size int, p_retailprice decimal(12,2)"))
    lines = staging.stg_lineitem(spark.createDataFrame(
        [(k, 1, None, p, None, None, "N", "O", DAY(1992, 1, 2)) for k, p in
         ((1, Decimal(2)), (1, Decimal(3)), (1, None), (3, None), (None, Decimal(9)))],
        "l_partkey long, l_linenumber int, l_quantity decimal(12,2), l_extendedprice decimal(12,2), "
        "l_discount decimal(12,2), l_tax decimal(12,2), l_returnflag string, l_linestatus string, l_shipdate date"))
    rows = {r.part_id: (r.name, r.min_price, r.avg_price) for r in jobs.product_vault(spark, parts, lines).collect()}
    assert rows == {1: ("bolt", Decimal("2.00"), 2.5), 2: (None, None, None), 3: (None, None, None)}


def test_calendar_covers_the_years_of_all_orders(spark):
    days = jobs.dim_date(spark, data_dir("sf0.001"))
    span = jobs.staged_orders(spark, data_dir("sf0.001")).agg(F.min("order_date"), F.max("order_date")).first()
    first, last = days.agg(F.min("date_day"), F.max("date_day")).first()
    assert (first, last) == (DAY(span[0].year, 1, 1), DAY(span[1].year, 12, 31))
    assert days.count() == (last - first).days + 1
