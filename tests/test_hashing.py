"""Hash keys and hashdiffs against hand-computed MD5 values."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from vaultline.functions import hash_diff, hash_entity, hash_key, parse_flag, utc_date, weekday_name
from vaultline.functions.hashing import binary_hashes, text_hashes


def one(spark, expr, schema="x string", row=(None,)):
    return spark.createDataFrame([row], schema).select(expr.alias("h")).first()["h"]


def test_entity_hash(spark):
    assert one(spark, hash_entity(F.lit(1), F.lit("src"))) == "cd46a755b3a6c10b30b6a23a78c5eded"


def test_null_and_blank_hash_to_placeholder(spark):
    expected = "93d212bd5732f2c04bb6c746a947c0ff"
    assert one(spark, hash_entity(F.col("x"), F.lit("src"))) == expected
    assert one(spark, hash_entity(F.col("x"), F.lit("src")), row=("  ",)) == expected


def test_outer_spaces_and_case_are_ignored(spark):
    assert one(spark, hash_entity(F.col("x"), F.lit("src")), row=(" abc ",)) == "ec6df216b8fc985a4c0ea5c08cecc53e"
    assert one(spark, hash_entity(F.col("x"), F.lit("src")), row=("ABC",)) == "ec6df216b8fc985a4c0ea5c08cecc53e"


def test_tabs_are_not_trimmed(spark):
    assert one(spark, hash_diff([F.col("x")]), row=("\tabc",)) != one(spark, hash_diff([F.lit("abc")]))


def test_composite_key_and_unescaped_separator(spark):
    assert one(spark, hash_key([F.lit("a"), F.lit("b")], F.lit("c"))) == "3ff3f27598a1a925ce72d7cde4744ef0"
    assert one(spark, hash_diff([F.lit("a|b"), F.lit("c")])) == "3ff3f27598a1a925ce72d7cde4744ef0"


def test_null_keeps_its_place(spark):
    assert one(spark, hash_diff([F.lit("a"), F.col("x"), F.lit("b")])) == "c8fe1512b1e2bdf27aca87c7bda45589"


def test_typed_values_print_fixed(spark):
    assert one(spark, hash_diff([F.col("x")]), "x decimal(12,2)", (Decimal("2547.40"),)) == \
        "798882b58bd9ae43ada8ea745e11dad0"
    assert one(spark, hash_diff([F.col("d"), F.col("b")]), "d date, b boolean", (dt.date(1997, 5, 28), True)) == \
        "52ccf4a3b858bac479c5614f201dd8b4"


def test_full_unicode_upper_case(spark):
    # 'ß' upper-cases to 'SS', so both spellings share one hash.
    assert one(spark, hash_diff([F.col("x")]), row=("straße",)) == one(spark, hash_diff([F.lit("STRASSE")]))


def test_utc_date_ignores_session_time_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        ts = dt.datetime(2024, 7, 1, 2, 0, tzinfo=dt.timezone.utc)
        df = spark.createDataFrame([(ts,)], "t timestamp")
        assert df.select(utc_date("t")).first()[0] == dt.date(2024, 7, 1)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_flag_parsing(spark):
    df = spark.createDataFrame([(v,) for v in ["TRUE", " false ", "True", "yes", None]], "v string")
    assert [r[0] for r in df.select(parse_flag("v")).collect()] == [True, False, True, None, None]


def test_weekday_names(spark):
    df = spark.createDataFrame([(dt.date(2024, 1, 1),), (dt.date(2024, 1, 7),)], "d date")
    assert [r[0] for r in df.select(weekday_name("d")).collect()] == ["MONDAY", "SUNDAY"]


def test_binary_hashes_turn_back_into_their_text(spark):
    rows = spark.range(3).select("id", hash_entity("id", F.lit("S")).alias("order_pk"), hash_diff(["id"]).alias("hashdiff"))
    rows = rows.union(spark.sql("select -1L, null, null"))
    binary = binary_hashes(rows)
    assert dict(binary.dtypes) == {"id": "bigint", "order_pk": "binary", "hashdiff": "binary"}
    assert sorted(text_hashes(binary).collect()) == sorted(rows.collect())
