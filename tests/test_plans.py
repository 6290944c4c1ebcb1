"""Plan shape: built-in expressions only, no Cartesian products, filters at the scan."""

import datetime as dt

import pytest

from tests.conftest import data_dir
from vaultline.operators import marts, vault
from vaultline.plans import jobs, raw_vault


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", ["stage_cust_extract", "hub_customer_incremental", "sat_order_status_incremental",
                                  "customer_as_of", "dim_product_extract", "late_arrivals"])
def test_no_python_and_no_cartesian(spark, name):
    text = plan(getattr(jobs, name)(spark, data_dir("sf0.001")))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in text, (name, bad)


def test_batch_filter_reaches_the_scan(spark):
    from vaultline.plans import staging

    df = staging.landed_from(jobs.read_feed(spark, data_dir("sf0.001"), "order_extract"))
    text = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(landed_at), GreaterThanOrEqual(landed_at" in text


def test_projection_is_pruned(spark):
    df = jobs.first_order_date(spark, data_dir("sf0.001"))
    text = plan(df)
    assert "ReadSchema: struct<o_custkey:bigint,o_orderdate:date>" in text


def test_order_lines_are_shuffled_once(spark):
    lines = jobs.staged_lines(spark, data_dir("sf0.001"))
    assert plan(jobs.marts.current_line_versions(lines)).count("Exchange hashpartitioning") == 1


@pytest.mark.parametrize("table", list(raw_vault.LOADERS))
def test_a_raw_table_shuffles_the_feed_once(spark, table):
    kind, loader = raw_vault.LOADERS[table]
    staged = jobs.staged_customers if kind == "customers" else jobs.staged_orders
    assert plan(loader(staged(spark, data_dir("sf0.001")))).count("Exchange hashpartitioning") == 1


def test_interval_ends_need_one_shuffle(spark):
    link = spark.createDataFrame([("l", "S", dt.date(2024, 1, 1))], "pk string, record_source string, load_date date")
    assert plan(vault.load_effectivity(link, "pk")).count("Exchange hashpartitioning") == 1


def test_loads_share_one_shuffle_of_each_feed(spark):
    with jobs.kept_copies(spark, data_dir("sf0.001")) as copies:
        for kept in copies.values():
            kept.count()
        sources = [jobs.feed_sources(spark, data_dir("sf0.001"), batch, copies) for batch in ("1", "2")]
        for kind, loader in raw_vault.LOADERS.values():
            for batch in sources:
                text = plan(loader(getattr(batch, kind)))
                # What stands below the kept copies was done once, before.
                assert "Exchange" not in text.split("InMemoryRelation")[0]


def test_the_customer_dimension_shuffles_each_table_once(spark):
    pit = "customer_pk string, as_of_date date, sat_invar_load_date date, sat_var_load_date date, sat_biz_load_date date"
    tables = [spark.createDataFrame([], schema) for schema in (
        pit, "customer_pk string, customer_id long", "customer_pk string, load_date date, customer_name string",
        "customer_pk string, load_date date, customer_address string",
        "customer_pk string, load_date date, marketing_group string, vip_status boolean")]
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        assert plan(marts.dim_customer(*tables)).count("Exchange hashpartitioning") == 5
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
