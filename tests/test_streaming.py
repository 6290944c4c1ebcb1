"""Streams that compare copies with those that landed before them."""

import datetime as dt
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql.pandas.group_ops import PandasGroupedOpsMixin

from vaultline.sources.schemas import ORDER_EXTRACT
from vaultline.streaming import late_copies_stream, read_landing, read_result, run_to_end, status_history_stream

# Made-up copies: (order, status, day extracted, day landed), a file for each.
COPIES = [(1, "O", 1, 1), (1, "F", 5, 5), (1, "O", 3, 6), (1, "F", 5, 7), (1, "f ", 8, 8), (1, "O", 9, 9), (1, "P", 8, 10),
          (2, "O", 2, 11)]


@pytest.fixture()
def landed(spark, scratch, monkeypatch):
    def refuse(*_):
        raise AssertionError("calls Python for each key")

    monkeypatch.setattr(PandasGroupedOpsMixin, "applyInPandasWithState", refuse)
    fields = [f.name for f in ORDER_EXTRACT]

    def land(copies, builder):
        for order, status, extracted, landed in copies:
            row = dict.fromkeys(fields) | {
                "o_orderkey": order, "o_orderstatus": status, "src_system": "S",
                "extracted_at": dt.datetime(2024, 1, extracted), "landed_at": dt.datetime(2024, 1, landed)}
            (spark.createDataFrame([tuple(row[f] for f in fields)], ORDER_EXTRACT).coalesce(1)
             .write.mode("append").parquet(f"{scratch}/landing"))
            run_to_end(builder(read_landing(spark, f"{scratch}/landing")), f"{scratch}/out", f"{scratch}/_checkpoint")
        return read_result(spark, f"{scratch}/out")
    return land


def test_late_copies_are_found_across_micro_batches(landed):
    got = landed(COPIES, late_copies_stream)
    assert sorted((r["o_orderkey"], r["extracted_at"].day, r["landed_at"].day) for r in got.collect()) == [(1, 3, 6), (1, 8, 10)]


def test_status_history_compares_with_earlier_micro_batches(landed):
    got = landed(COPIES, status_history_stream)
    assert sorted((r["order_status"], r["extracted_at"].day) for r in got.collect()) == [("F", 5), ("O", 1), ("O", 2), ("O", 9)]


def test_a_small_micro_batch_writes_few_files(landed, spark, scratch):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "40")
    try:
        landed([(order, "O", 1, 1) for order in range(2)], status_history_stream)
        rows = spark.range(200).selectExpr("id as o_orderkey", "id as o_custkey", "'O' as o_orderstatus", "'S' as src_system",
                                           "timestamp'2024-01-03' as extracted_at", "timestamp'2024-01-03' as landed_at")
        missing = [F.lit(None).cast(f.dataType).alias(f.name) for f in ORDER_EXTRACT if f.name not in rows.columns]
        rows.select("*", *missing).coalesce(1).write.mode("append").parquet(f"{scratch}/landing")
        run_to_end(status_history_stream(read_landing(spark, f"{scratch}/landing")), f"{scratch}/out", f"{scratch}/_checkpoint")
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert len(list(Path(scratch, "out", "batch_id=2").glob("*.parquet"))) == 1
    assert read_result(spark, f"{scratch}/out").count() == 200
