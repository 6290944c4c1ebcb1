"""Star-schema marts resolved from the vault: customer dimensions, order fact, products."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vaultline import HIGH_DATE
from vaultline.functions.dates import date_parts, date_spine, weekday_name
from vaultline.functions.hashing import hash_entity
from vaultline.operators.temporal import high_water_mark, hwm_filter, latest_per_key, top_per_key

PK = "customer_pk"


def _at_pointer(sat: DataFrame, pointer: str, columns: dict[str, str], one_per_date: bool) -> DataFrame:
    """Satellite rows keyed for a lookup by (key, pointer date)."""
    if one_per_date:
        sat = latest_per_key(sat, [PK, "load_date"], "load_date", ["hashdiff"])
    return sat.select(PK, F.col("load_date").alias(pointer), *[F.col(s).alias(t) for s, t in columns.items()])


def dim_customer(pit: DataFrame, hub: DataFrame, invar: DataFrame, var: DataFrame,
                 business: DataFrame) -> DataFrame:
    """Current customer: the latest PIT row resolved through its pointers.

    The hub is inner-joined; each satellite is left-joined on (key, load date
    = pointer), so a missing version gives NULLs.  Two versions of a key on
    one date both match, and the duplicate is kept for the checks to report.
    """
    rows = top_per_key(pit, [PK], [F.col("as_of_date").desc()]).join(hub.select(PK, "customer_id"), PK, "inner")
    for sat, pointer, columns in ((invar, "sat_invar_load_date", {"customer_name": "name"}),
                                  (var, "sat_var_load_date", {"customer_address": "address"}),
                                  (business, "sat_biz_load_date", {"marketing_group": "marketing_group",
                                                                   "vip_status": "vip_status"})):
        versions = sat.select(F.col(PK).alias("__pk"), F.col("load_date").alias("__date"),
                              *[F.col(s).alias(t) for s, t in columns.items()])
        # Spark deals rows by all columns that it finds equated. With the date compared by difference, rows
        # stay dealt by customer and are not shuffled again for each satellite.
        rows = rows.join(versions, (F.col(PK) == F.col("__pk")) & (F.datediff(pointer, "__date") == 0),
                         "left").drop("__pk", "__date")
    return (rows
            .select(PK, "customer_id", "name", "address", "marketing_group", "vip_status",
                    F.col("as_of_date").alias("valid_as_of_date")))


def dim_customer_history(pit: DataFrame, hub: DataFrame, invar: DataFrame, var: DataFrame,
                         business: DataFrame) -> DataFrame:
    """Type-2 customer dimension: one row per PIT row, valid until the key's next one.

    Where a satellite holds two versions on the pointer date, the greatest
    hashdiff is used, so each PIT row yields exactly one row.
    """
    nxt = F.lead("as_of_date").over(Window.partitionBy(PK).orderBy("as_of_date"))
    rows = (pit.join(hub.select(PK, "customer_id"), PK, "inner")
            .withColumn("__next", nxt)
            .join(_at_pointer(invar, "sat_invar_load_date",
                              {"customer_name": "name", "mkt_segment": "mkt_segment"}, True),
                  [PK, "sat_invar_load_date"], "left")
            .join(_at_pointer(var, "sat_var_load_date",
                              {"customer_address": "address", "customer_phone": "phone",
                               "acct_balance": "acct_balance"}, True),
                  [PK, "sat_var_load_date"], "left")
            .join(_at_pointer(business.withColumnRenamed("hashdiff_biz", "hashdiff"), "sat_biz_load_date",
                              {"marketing_group": "marketing_group", "vip_status": "vip_status"}, True),
                  [PK, "sat_biz_load_date"], "left"))
    return rows.select(PK, "customer_id", "name", "mkt_segment", "address", "phone", "acct_balance",
                       "marketing_group", "vip_status", F.col("as_of_date").alias("valid_from"),
                       F.coalesce(F.col("__next"), F.lit(HIGH_DATE).cast("date")).alias("valid_to"),
                       F.col("__next").isNull().alias("is_current"))


def customer_as_of(hub: DataFrame, invar: DataFrame, var: DataFrame, as_of: str) -> DataFrame:
    """Each hub customer's name, segment, address, phone and balance on a date.

    For each satellite the key's newest version on or before ``as_of`` is
    used (ties: greatest hashdiff); none gives NULLs.
    """
    cut = F.lit(as_of).cast("date")
    inv = latest_per_key(invar.where(F.col("load_date") <= cut), [PK]).select(
        PK, "customer_name", "mkt_segment", F.col("load_date").alias("invar_load_date"))
    va = latest_per_key(var.where(F.col("load_date") <= cut), [PK]).select(
        PK, "customer_address", "customer_phone", "acct_balance", F.col("load_date").alias("var_load_date"))
    return (hub.select(PK, "customer_id").join(inv, PK, "left").join(va, PK, "left")
            .select(PK, "customer_id", "customer_name", "mkt_segment", "customer_address",
                    "customer_phone", "acct_balance", "invar_load_date", "var_load_date"))


def fct_orders(link: DataFrame, details: DataFrame, status: DataFrame,
               target: DataFrame | None = None, mark: dt.date | None = None) -> DataFrame:
    """Order fact rows: link rows with the order's latest details and status.

    Links without details are dropped; a missing status gives NULL.
    Incrementally only links loaded after the stored fact's greatest order
    date are added, and stored rows are never updated.  The satellites are
    then cut to the orders of those links before their versions are ranked.
    ``mark`` is that greatest order date, if it is known.
    """
    links = link
    if target is not None:
        links = link.where(F.col("load_date") > (F.lit(mark) if mark else high_water_mark(target, "order_date")))
        details, status = (sat.join(links.select("order_pk"), "order_pk", "left_semi") for sat in (details, status))
    latest_details = latest_per_key(details, ["order_pk"]).select("order_pk", "order_date", "total_price")
    latest_status = latest_per_key(status, ["order_pk"]).select("order_pk", "order_status")
    return (links.select("order_pk", "customer_pk")
            .join(latest_details, "order_pk", "inner")
            .join(latest_status, "order_pk", "left")
            .select("order_pk", "customer_pk", "order_date", "total_price", "order_status"))


def measure_stats(df: DataFrame, key: str, measure: str, key_name: str | None = None) -> DataFrame:
    """Minimum, maximum and mean of a measure per key.

    The mean is the exact decimal sum over the count, as a double.  The
    aggregation is partial before the shuffle, so a key holding a large
    share of the rows costs one row per input partition.
    """
    agg = df.groupBy(key).agg(F.min(measure).alias("min_price"), F.max(measure).alias("max_price"),
                              F.sum(measure).alias("__sum"), F.count(measure).alias("__n"))
    return agg.select(F.col(key).alias(key_name or key), "min_price", "max_price",
                      (F.col("__sum").cast("double") / F.col("__n")).alias("avg_price"))


def order_book_daily(pit: DataFrame, details: DataFrame, status: DataFrame) -> DataFrame:
    """Number and value of the orders in each status, for every day of the status history.

    Each order enters a status, or changes its value, on the dates of its PIT
    rows.  Only these steps are summed per day and status; running totals over
    the steps then give every day's state, so orders are never repeated per day.
    """
    pk = "order_pk"
    at_status = latest_per_key(status, [pk, "load_date"]).select(
        pk, F.col("load_date").alias("sat_status_load_date"), F.upper(F.trim("order_status")).alias("order_status"))
    at_details = latest_per_key(details, [pk, "load_date"]).select(
        pk, F.col("load_date").alias("sat_details_load_date"), "total_price")
    states = (pit.join(at_status, [pk, "sat_status_load_date"], "inner")
              .join(at_details, [pk, "sat_details_load_date"], "left")
              .withColumn("until", F.lead("as_of_date").over(Window.partitionBy(pk).orderBy("as_of_date"))))
    priced = F.when(F.col("total_price").isNotNull(), 1).otherwise(0)
    enter = F.struct(F.col("as_of_date").alias("day"), F.lit(1).alias("orders"), priced.alias("priced"),
                     F.col("total_price").alias("value"))
    leave = F.struct(F.col("until").alias("day"), F.lit(-1).alias("orders"), (-priced).alias("priced"),
                     (-F.col("total_price")).alias("value"))
    steps = (states.select("order_status", F.explode(F.array(enter, leave)).alias("step"))
             .select("order_status", "step.*").where(F.col("day").isNotNull())
             .groupBy("order_status", "day")
             .agg(F.sum("orders").alias("orders"), F.sum("priced").alias("priced"),
                  F.coalesce(F.sum("value"), F.lit(0)).cast("decimal(22,2)").alias("value")))
    by_status = Window.partitionBy("order_status").orderBy("day")
    so_far = by_status.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    last = status.agg(F.max("load_date")).scalar()
    totals = steps.select(
        "order_status", "day", F.coalesce(F.date_sub(F.lead("day").over(by_status), 1), last).alias("to"),
        *[F.sum(c).over(so_far).alias(c) for c in ("orders", "priced", "value")])
    return (totals.where((F.col("orders") > 0) & (F.col("day") <= last))
            .select(F.explode(F.sequence("day", F.least("to", last))).alias("as_of_date"), "order_status",
                    F.col("orders").alias("order_count"),
                    F.when(F.col("priced") > 0, F.col("value")).cast("decimal(22,2)").alias("order_value")))


def revenue_by_quarter(facts: DataFrame, customers: DataFrame, calendar: DataFrame) -> DataFrame:
    """Orders, customers and revenue per calendar quarter and marketing group.

    Every fact row counts: dates outside the calendar, unknown customers and
    customers without a group come under NULL.
    """
    groups = customers.groupBy(PK).agg(F.max("marketing_group").alias("marketing_group"), F.lit(True).alias("known"))
    quarters = calendar.select(F.col("date_day").alias("order_date"), "year", "quarter")
    return (facts.join(groups, PK, "left").join(quarters, "order_date", "left")
            .groupBy("year", "quarter", "marketing_group")
            .agg(F.count(F.lit(1)).alias("order_count"),
                 F.count_distinct(F.when(F.col("known"), F.col(PK))).alias("customer_count"),
                 F.sum("total_price").cast("decimal(22,2)").alias("revenue")))


def product_dimension(hub: DataFrame, sat: DataFrame, lines: DataFrame) -> DataFrame:
    """One row per part of the hub: its latest attributes and the prices it was sold at.

    ``lines`` holds (part_id, l_extendedprice).  Parts without attributes or
    without prices keep their row, with NULLs.
    """
    latest = latest_per_key(sat, ["part_pk"]).select("part_pk", "name", "brand", "type", "size", "retail_price")
    return (hub.select("part_pk", "part_id").join(latest, "part_pk", "left")
            .join(measure_stats(lines, "part_id", "l_extendedprice"), "part_id", "left")
            .select("part_pk", "part_id", "name", "brand", "type", "size", "retail_price",
                    "min_price", "max_price", "avg_price"))


def fct_order_lines(lines: DataFrame, orders: DataFrame) -> DataFrame:
    """Order line fact: the newest copy of every staged line, with customer and date of the order's newest copy.

    Lines whose order was never sent stay, with NULLs.  ``net_price`` is exact.
    """
    newest = top_per_key(lines.withColumn("order_pk", hash_entity("order_id", "record_source")),
                         ["order_pk", "l_linenumber"], [F.col("extracted_at").desc()])
    current = top_per_key(orders.select("order_pk", PK, "order_date", "extracted_at"), ["order_pk"],
                          [F.col("extracted_at").desc()]).drop("extracted_at")
    return newest.join(current, "order_pk", "left").select(
        "order_pk", F.col("l_linenumber").alias("line_number"), "part_pk", "part_id", PK, "order_date",
        F.col("l_quantity").alias("quantity"), F.col("l_extendedprice").alias("extended_price"),
        F.col("l_discount").alias("discount"),
        (F.col("l_extendedprice") * (1 - F.col("l_discount"))).cast("decimal(26,4)").alias("net_price"))


def current_line_versions(lines: DataFrame) -> DataFrame:
    """The newest copy of each order line (greatest extraction time)."""
    return newest_lines(lines, "order_id")


def newest_lines(lines: DataFrame, order: str) -> DataFrame:
    """The newest copy of each order line; ``order`` names the column with the order's number."""
    return top_per_key(lines, [order, "l_linenumber"], [F.col("extracted_at").desc(), F.col("landed_at").asc()])


def dim_date(spark: SparkSession, start: str, end: str) -> DataFrame:
    """Calendar from ``start`` up to ``end`` (excluded) with year, month, quarter and day name."""
    days = date_spine(spark, start, end)
    parts = date_parts("date_day")
    return days.select("date_day", parts["year"].alias("year"), parts["month"].alias("month"),
                       parts["quarter"].alias("quarter"), weekday_name("date_day").alias("day_of_week"))


__all__ = [
    "current_line_versions",
    "customer_as_of",
    "dim_customer",
    "dim_customer_history",
    "dim_date",
    "fct_orders",
    "hwm_filter",
    "measure_stats",
    "order_book_daily",
    "product_dimension",
    "revenue_by_quarter",
]
