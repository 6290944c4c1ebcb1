"""Hand-worked vault histories: hubs, satellites, effectivity, PIT, fact and checks.

Dates d1 < d2 < d3 stand for any three business days.
"""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from vaultline.operators import marts, quality, vault
from vaultline.operators.merge import RepeatedKeyError, upsert

LOW = dt.date(1900, 1, 1)
HIGH = dt.date(9999, 12, 31)
D1, D2, D3 = dt.date(2024, 1, 1), dt.date(2024, 1, 2), dt.date(2024, 1, 3)

HUB = "pk string, key bigint, load_date date, record_source string"
SAT = "pk string, payload string, load_date date, record_source string, hd string"


def hub_rows(spark, rows):
    return spark.createDataFrame([(str(k), k, d, "S") for k, d in rows], HUB)


def sat_rows(spark, rows):
    return spark.createDataFrame([("k", p, d, "S", p.upper()) for p, d in rows], SAT)


def keys(df):
    return sorted((r["key"], r["load_date"]) for r in df.collect())


def versions(df):
    return sorted((r["payload"], r["load_date"]) for r in df.collect())


def load_hub(batch, target=None):
    return vault.load_hub(batch, "pk", ["key"], target)


def load_sat(batch, target=None):
    stored = target.withColumnRenamed("hd", "hashdiff") if target is not None else None
    return vault.load_satellite(batch, "pk", "hd", ["payload"], stored)


@pytest.mark.parametrize("stored, batch, inserted", [
    (None, [(1, D1), (1, D1), (2, LOW)], [(1, D1), (2, LOW)]),
    ([], [(1, D1), (2, LOW)], [(1, D1)]),
    ([(1, D2)], [(2, D1), (3, D2), (4, D3)], [(4, D3)]),
    ([(1, LOW), (2, D1)], [(1, D2)], []),
])
def test_hub_loads(spark, stored, batch, inserted):
    target = None if stored is None else hub_rows(spark, stored)
    assert keys(load_hub(hub_rows(spark, batch), target)) == inserted


def test_hub_keeps_earliest_copy(spark):
    assert keys(load_hub(hub_rows(spark, [(1, D3), (1, D1), (1, D2)]))) == [(1, D1)]


@pytest.mark.parametrize("stored, batch, inserted", [
    (None, [("A", D1), ("A", D2)], [("A", D1)]),
    (None, [("A", D1), ("B", D2), ("A", D3)], [("A", D1), ("B", D2)]),
    ([("A", D1)], [("A", D2)], []),
    ([("A", D1)], [("a", D2)], []),
    ([("A", D1)], [("B", D1)], []),
    ([("A", D1)], [("B", D2), ("A", D3)], [("B", D2)]),
    ([("A", D1), ("B", D2)], [("A", D3)], [("A", D3)]),
])
def test_satellite_loads(spark, stored, batch, inserted):
    target = None if stored is None else sat_rows(spark, stored)
    assert versions(load_sat(sat_rows(spark, batch), target)) == inserted


def test_latest_version_tie_goes_to_greatest_hashdiff(spark):
    stored = sat_rows(spark, [("A", D1), ("B", D1)])
    assert versions(load_sat(sat_rows(spark, [("A", D2), ("B", D3)]), stored)) == [("A", D2)]


EFF = "lk string, load_date date, record_source string"


def effectivity(spark, events, target=None, at="2024-02-01 00:00:00"):
    link = spark.createDataFrame(events, EFF).withColumnRenamed("lk", "link_customer_order_pk")
    return vault.load_effectivity(link, "link_customer_order_pk", target, at)


def intervals(df):
    return sorted((r[0], r[1], r[2], r[3]) for r in df.select(
        "link_customer_order_pk", "start_date", "end_date", "is_current").collect())


def test_effectivity_first_load_and_merge(spark):
    first = effectivity(spark, [("X", D1, "S"), ("Y", D1, "S")], at="2024-01-05 00:00:00")
    assert intervals(first) == [("X", D1, HIGH, True), ("Y", D1, HIGH, True)]
    stored = spark.createDataFrame(first.collect(), first.schema)
    changes = effectivity(spark, [("X", D1, "S"), ("Y", D1, "S"), ("X", D2, "S"), ("X", D3, "S")], stored)
    merged = upsert(stored, changes, ["link_customer_order_pk", "start_date"])
    assert intervals(merged) == [("X", D1, D2, False), ("X", D2, D3, False), ("X", D3, HIGH, True),
                                 ("Y", D1, HIGH, True)]
    y = merged.where("link_customer_order_pk = 'Y'").first()
    assert y["load_date"] == dt.datetime(2024, 1, 5)
    stored2 = spark.createDataFrame(merged.collect(), merged.schema)
    replay = effectivity(spark, [("X", D2, "S"), ("X", D3, "S")], stored2)
    assert intervals(upsert(stored2, replay, ["link_customer_order_pk", "start_date"])) == intervals(merged)


def test_upsert_rejects_repeated_keys(spark):
    target = spark.createDataFrame([(1, "a")], "k int, v string")
    delta = spark.createDataFrame([(1, "b"), (1, "c")], "k int, v string")
    with pytest.raises(RepeatedKeyError):
        upsert(target, delta, ["k"])


def pit_inputs(spark):
    hub = spark.createDataFrame([("1", 1, D1, "S"), ("2", 2, D1, "S")],
                                "customer_pk string, customer_id bigint, load_date date, record_source string")
    sat = "customer_pk string, load_date date, hashdiff string, v string"
    invar = spark.createDataFrame([("1", D1, "h1", "name-a")], sat).withColumnRenamed("v", "customer_name")
    var = spark.createDataFrame([("1", D1, "h2", "addr-a"), ("1", D3, "h3", "addr-b")], sat) \
        .withColumnRenamed("v", "customer_address")
    biz = spark.createDataFrame([("1", D2, "h4", "grp")], sat).withColumnRenamed("v", "marketing_group") \
        .withColumn("vip_status", F.lit(True)).withColumnRenamed("hashdiff", "hashdiff_biz")
    return hub, invar, var, biz


def test_pit_pointers_and_dimension(spark):
    hub, invar, var, biz = pit_inputs(spark)
    sats = {"sat_invar_load_date": invar, "sat_var_load_date": var, "sat_biz_load_date": biz}
    pit = vault.load_pit(hub, sats, "customer_pk", None, "2024-02-01 00:00:00")
    rows = sorted(tuple(r)[:5] for r in pit.collect())
    assert rows == [("1", LOW, LOW, LOW, LOW), ("1", D1, D1, D1, LOW), ("1", D2, D1, D1, D2),
                    ("1", D3, D1, D3, D2), ("2", LOW, LOW, LOW, LOW)]
    stored = spark.createDataFrame([r for r in pit.collect() if r["as_of_date"] <= D2], pit.schema)
    new = vault.load_pit(hub, sats, "customer_pk", stored, "2024-02-02 00:00:00")
    assert [tuple(r)[:5] for r in new.collect()] == [("1", D3, D1, D3, D2)]
    dim = {r["customer_pk"]: r for r in marts.dim_customer(pit, hub, invar, var, biz).collect()}
    assert dim["1"]["valid_as_of_date"] == D3 and dim["1"]["address"] == "addr-b" and dim["1"]["vip_status"]
    assert dim["2"]["name"] is None and dim["2"]["valid_as_of_date"] == LOW


def test_daily_pit_expands_spans(spark):
    hub, invar, var, biz = pit_inputs(spark)
    sats = {"sat_invar_load_date": invar, "sat_var_load_date": var, "sat_biz_load_date": biz}
    daily = vault.daily_pit(hub, sats, "customer_pk", "2024-01-04")
    rows = sorted(tuple(r) for r in daily.where("customer_pk = '1'").collect())
    assert [r[1] for r in rows] == [D1, D2, D3, dt.date(2024, 1, 4)]
    assert rows[-1][2:] == (D1, D3, D2)
    assert daily.where("customer_pk = '2'").count() == 4


def test_fact_drops_links_without_details_and_keeps_missing_status(spark):
    link = spark.createDataFrame([("o1", "c1", D1), ("o2", "c1", D1)], "order_pk string, customer_pk string, load_date date")
    details = spark.createDataFrame([("o1", D1, 10, D1, "h"), ("o1", D2, 20, D2, "g")],
                                    "order_pk string, order_date date, total_price int, load_date date, hashdiff string")
    status = spark.createDataFrame([], "order_pk string, order_status string, load_date date, hashdiff string")
    rows = marts.fct_orders(link, details, status).collect()
    assert [tuple(r) for r in rows] == [("o1", "c1", D2, 20, None)]


def test_checks(spark):
    df = spark.createDataFrame([(1,), (1,), (2,), (None,), (None,)], "c int")
    assert quality.check_not_null(df, "c").count() == 2
    assert [tuple(r) for r in quality.check_unique(df, "c").collect()] == [(1, 2)]
    report = quality.check_suite({"t": df}, {"t": ["c"]}, {"t": ["c"]})
    assert sorted(tuple(r) for r in report.collect()) == [("t", "c", "not_null", 2), ("t", "c", "unique", 1)]


def test_calendar(spark):
    cal = marts.dim_date(spark, "1990-01-01", "2000-01-01")
    assert cal.count() == 3652
    first = cal.orderBy("date_day").first()
    assert tuple(first) == (dt.date(1990, 1, 1), 1990, 1, 1, "MONDAY")
