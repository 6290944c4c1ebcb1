"""Storage behaviour and whole-warehouse loads on the small tables."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_dir
from vaultline.operators.merge import SchemaMismatchError, schema_ignore, schema_sync
from vaultline.operators import quality
from vaultline.operators.temporal import latest_per_key
from vaultline.plans import jobs
from vaultline.plans.current import current_versions
from vaultline.plans.warehouse import NOT_NULL_CHECKS, UNIQUE_CHECKS, Warehouse
from vaultline.sources.feeds import MissingColumnError, read_declared
from vaultline.sources.schemas import CUST_EXTRACT
from vaultline.sources.store import TableStore


def test_append_returns_exactly_the_appended_rows(spark, scratch):
    store = TableStore(spark, scratch)
    assert store.find("t") is None
    store.append("t", spark.range(3))
    grown = store.read("t").where("id < 0").unionByName(spark.range(3, 5))
    added = store.append("t", grown)
    assert sorted(r.id for r in added.collect()) == [3, 4]
    assert store.read("t").count() == 5


def test_append_computed_from_the_table_itself_stays_put(spark, scratch):
    store = TableStore(spark, scratch)
    store.append("t", spark.range(3))
    added = store.append("t", store.read("t").select((F.col("id") + 10).alias("id")))
    assert added.count() == 3 and store.read("t").count() == 6


def test_stopped_write_leaves_table_unchanged(spark, scratch):
    store = TableStore(spark, scratch)
    store.append("t", spark.range(3))
    with pytest.raises(Exception):
        store.append("t", spark.range(100).withColumn("x", F.raise_error(F.lit("stop"))))
    with pytest.raises(Exception):
        store.replace("t", spark.range(100).withColumn("x", F.raise_error(F.lit("stop"))))
    assert store.read("t").count() == 3


def test_files_of_an_unfinished_load_stay_invisible(spark, scratch):
    store = TableStore(spark, scratch)
    spark.range(25).write.parquet(f"{store.path('t')}/first-load-that-stopped")
    assert store.find("t") is None
    store.append("t", spark.range(3))
    spark.range(25).write.parquet(f"{store.path('t')}/later-load-that-stopped")
    assert store.read("t").count() == 3 and store.append("t", spark.range(2)).count() == 2


def test_batches_stay_apart_after_many_appends(spark, scratch):
    store = TableStore(spark, scratch)
    for i in range(35):
        assert [r.id for r in store.append("t", spark.range(i, i + 1), f"b{i}").collect()] == [i]
    store.append("t", spark.range(3, 4), "b3")
    assert sorted(r.id for r in store.read("t").collect()) == list(range(35))
    assert store.holds("t", "b0") and not store.holds("t", "b35") and not store.holds("t", "")


def test_measures_of_a_write_equal_a_scan(spark, scratch):
    store = TableStore(spark, scratch)
    rows = spark.createDataFrame([(1, None, dt.date(2024, 1, 5)), (2, "x", None), (3, None, dt.date(2023, 1, 5))],
                                 "`a.b` int, c string, d date")
    store.append("t", rows)
    store.append("t", rows.limit(0))
    store.append("t", rows.where("c is not null"))
    assert (store.row_count("t"), store.null_count("t", "c"), store.null_count("t", "a.b")) == (4, 2, 0)
    assert store.mark("t", "d") == dt.date(2024, 1, 5)
    store.replace("t", rows.limit(0))
    assert store.row_count("t") == 0 and store.mark("t", "d") == dt.date(1900, 1, 1)


def test_gained_column_rewrites_no_stored_row(spark, scratch):
    store = TableStore(spark, scratch)
    store.append("t", spark.createDataFrame([(1, "a")], "k long, v string"))
    first = store.version("t").parts[0]
    store.append("t", spark.createDataFrame([(2, 3.5, "b")], "k long, w double, v string"), follow_schema=True)
    assert store.version("t").parts[0] == first and store.null_count("t", "w") == 1
    assert sorted(map(tuple, store.read("t").collect())) == [(1, None, "a"), (2, 3.5, "b")]


def test_undo_goes_back_one_batch(spark, scratch):
    store = TableStore(spark, scratch)
    store.replace("t", spark.range(2), "1")
    store.append("t", spark.range(2, 3), "2")
    store.replace("t", spark.range(9), "3")
    ids = lambda: sorted(r.id for r in store.read("t").collect())
    for _ in range(2):
        store.undo("t", "3")
        assert ids() == [0, 1, 2]
    with pytest.raises(ValueError):
        store.append("t", spark.range(5, 6), "4")
        store.undo("t", "2")
    store.undo("t", "4")
    store.undo("t", "2")
    assert ids() == [0, 1]
    with pytest.raises(LookupError):
        store.undo("t", "1")


def test_only_unused_folders_of_this_run_are_freed(spark, scratch):
    earlier = TableStore(spark, scratch)
    earlier.replace("t", spark.range(5))
    store = TableStore(spark, scratch)
    store.replace("t", spark.range(3))
    store.append("t", spark.range(3, 4))
    store.replace("t", spark.range(2))
    assert store.stored_rows("t") == 11
    store.free_replaced("t", dt.timedelta(hours=1))
    assert store.stored_rows("t") == 11
    left = store.free_replaced("t")
    assert len(left) == 1 and spark.read.parquet(left[0]).count() == 5
    assert store.stored_rows("t") == 7 and store.read("t").count() == 2 and store.free_replaced("t") == left
    assert earlier.free_replaced("t") == [] and earlier.stored_rows("t") == 2 and earlier.free_replaced("none") == []


def test_replace_reading_itself(spark, scratch):
    store = TableStore(spark, scratch)
    store.replace("t", spark.range(3))
    out = store.replace("t", store.read("t").unionByName(spark.range(3, 4)))
    assert out.count() == 4


def test_empty_table_is_found(spark, scratch):
    store = TableStore(spark, scratch)
    store.replace("t", spark.range(0))
    assert store.find("t") is not None and store.read("t").isEmpty()


def test_declared_read_fails_on_missing_column(spark, scratch):
    path = f"{scratch}/cust"
    spark.createDataFrame([(1, "x")], "c_custkey bigint, c_name string").write.parquet(path)
    with pytest.raises(MissingColumnError):
        read_declared(spark, path, CUST_EXTRACT)


def test_schema_policies(spark):
    stored = spark.createDataFrame([(1, "a")], "k bigint, v string")
    batch = spark.createDataFrame([(2, "b", 3.5)], "k bigint, v string, w double")
    assert schema_ignore(batch, stored).columns == ["k", "v"]
    synced = schema_sync(batch, stored)
    assert synced.columns == ["k", "v", "w"] and synced.where("k = 1").first()["w"] is None
    other_case = schema_sync(spark.createDataFrame([(2, "b")], "K bigint, V string"), stored)
    assert {tuple(r) for r in other_case.collect()} == {(1, "a"), (2, "b")}
    with pytest.raises(SchemaMismatchError):
        schema_ignore(spark.createDataFrame([(1,)], "k bigint"), stored)


def counts(df):
    return {r[0]: r[1] for r in df.collect()}


def test_replay_adds_nothing(spark):
    src = data_dir("sf0.001")
    assert set(counts(jobs.replay_batch(spark, src)).values()) == {0}


def test_load_initial_matches_the_table_jobs(spark):
    src = data_dir("sf0.001")
    got = counts(jobs.load_initial(spark, src))
    for table, job in [("hub_customer", jobs.hub_customer), ("sat_order_status", jobs.sat_order_status),
                       ("sat_customer_business", jobs.sat_customer_business),
                       ("pit_customer", jobs.pit_customer), ("dim_product", jobs.dim_product_extract),
                       ("fct_orders", jobs.fct_orders), ("customer_marketing", jobs.seed_load)]:
        assert got[table] == job(spark, src).count(), table


def test_load_mode_scenarios(spark):
    modes = counts(jobs.load_mode(spark, data_dir("sf0.001")))
    assert modes == {"no_hub": "initial", "empty_hub": "initial", "after_batch_1": "incremental"}


def test_check_suite_counts_what_a_scan_finds(spark, scratch):
    report = jobs.check_suite(spark, data_dir("sf0.001")).collect()
    assert len(report) == 44
    wh = Warehouse(TableStore(spark, scratch))
    wh.load(jobs.feed_sources(spark, data_dir("odd")), "initial")
    scanned = quality.check_suite(wh.tables(), NOT_NULL_CHECKS, UNIQUE_CHECKS)
    assert sorted(wh.check_report().collect()) == sorted(scanned.collect())


def test_effectivity_merge_keeps_one_row_per_key(spark):
    src = data_dir("sf0.001")
    merged = jobs.sat_eff_customer_order_merge(spark, src)
    assert merged.groupBy("link_customer_order_pk", "start_date").count().where("count > 1").isEmpty()
    assert merged.count() == jobs.link_customer_order(spark, src).count()


def _brute_force_backfill(rows):
    """Daily loads of a status satellite, one landing day at a time, in plain Python."""
    stored, hwm = [], None
    for day in sorted({r[4] for r in rows}):
        batch = [r for r in rows if r[4] == day and (hwm is None or r[2] > hwm)]
        first = {}
        for r in sorted(batch, key=lambda r: (r[2], r[3])):
            first.setdefault((r[0], r[1]), r)
        latest = {}
        for pk, hd, d in stored:
            if pk not in latest or (d, hd) > latest[pk]:
                latest[pk] = (d, hd)
        for (pk, hd), r in first.items():
            if hwm is None or pk not in latest or latest[pk][1] != hd:
                stored.append((pk, hd, r[2]))
        if stored:
            hwm = max(d for _, _, d in stored)
    return sorted(stored)


def test_daily_backfill_matches_brute_force(spark, scratch, monkeypatch):
    from vaultline.operators import vault
    from vaultline.plans.backfill import daily_satellite_backfill

    d = [dt.date(2024, 1, i) for i in range(1, 8)]
    t = [dt.datetime(2024, 1, i, 12) for i in range(1, 8)]
    # Made-up copies: (order, status, load date, extracted at, landed at).
    copies = [
        ("o1", "O", d[0], t[0], t[0]), ("o1", "P", d[1], t[1], t[1]), ("o1", "O", d[2], t[2], t[2]),
        ("o2", "O", d[0], t[0], t[1]), ("o2", "O", d[0], t[0], t[3]),
        ("o3", "F", d[1], t[1], t[4]),
        ("o4", "O", d[3], t[3], t[3]), ("o4", "F", d[3], t[3] + dt.timedelta(hours=1), t[3]),
        ("o4", "o", d[4], t[4], t[4]), ("o5", "P", d[5], t[5], t[6]), ("o5", "P", d[6], t[6], t[6]),
    ]
    staged = spark.createDataFrame(
        [(o, s.upper(), s, ld, ex, la, "S") for o, s, ld, ex, la in copies],
        "order_pk string, hashdiff_status string, order_status string, load_date date, "
        "extracted_at timestamp, landed_at timestamp, record_source string")

    def loader(batch, target, mark):
        return vault.load_satellite(batch, "order_pk", "hashdiff_status", ["order_status"], target,
                                    ("load_date", "extracted_at"), mark=mark)

    def quick(batch, target, mark):
        return loader(batch, None, None) if target is None else vault.changed_versions(
            batch, "order_pk", "hashdiff_status", ["order_status"], target, ("load_date", "extracted_at"), mark)

    expected = _brute_force_backfill([(o, s.upper(), ld, ex, la.date()) for o, s, ld, ex, la in copies])
    for name, load, recent in (("sat", loader, 20), ("quick", quick, 20), ("folded", quick, 1)):
        monkeypatch.setattr("vaultline.plans.current.RECENT_WRITES", recent)
        got = daily_satellite_backfill(spark, staged, TableStore(spark, scratch), name, ["order_pk"], load)
        assert sorted((r["order_pk"], r["hashdiff"], r["load_date"]) for r in got.collect()) == expected


def test_current_versions_are_not_rewritten_for_small_loads(spark, scratch, monkeypatch):
    monkeypatch.setattr("vaultline.plans.current.RECENT_WRITES", 1)
    store, day = TableStore(spark, scratch), F.lit("2024-01-01").cast("date")
    for n, keys in enumerate([spark.range(1000), *[spark.range(k, k + 1) for k in (3, 2000, 3, 4, 3)]]):
        store.append("sat", keys.select(F.col("id").cast("string").alias("k"), F.date_add(day, n).alias("load_date"),
                                        F.lit(str(n)).alias("hashdiff")))
        current = current_versions(store, "sat", ["k"])
    latest = {r.k: r.hashdiff for r in latest_per_key(current, ["k"]).collect()}
    assert len(latest) == 1001 and (latest["3"], latest["4"], latest["2000"], latest["5"]) == ("5", "4", "2", "0")
    assert store.stored_rows("sat_current") < 1100
