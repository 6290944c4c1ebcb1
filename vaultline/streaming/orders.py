"""Streaming loads over the order extract's landing folder.

The landing folder receives Parquet files of order copies as they land.
It is read as a file stream with the declared schema, one file per
micro-batch by default, so files are taken in arrival order.

The hub and the link need no state but their own table: each micro-batch is
reduced to the first copy of each key to land (earliest landed_at, then
extracted_at), and keys that earlier micro-batches stored are left out.

The other two compare a copy with those that landed before it:

* the status history drops a copy that is not newer than all copies of the
  order before it, and appends a newer one when its status differs from the
  last one appended;
* the late-copy quarantine reports copies strictly older than one that landed
  before them, per order key and source system.

Of what landed before, only the newest copy of each key matters.  Each
micro-batch stores the copies that were the newest of their key when it ended,
beside the results.  The next one meets them in one window over the key.

Results go through ``foreachBatch`` into a table partitioned by batch id
with dynamic partition overwrite.  A micro-batch replayed after a restart
rewrites its own partition, so restarts neither lose nor repeat rows.

Spark plans streams without adaptive execution, so each shuffle of a small
micro-batch would run, and write files from, ``spark.sql.shuffle.partitions``
tasks.  A micro-batch is an ordinary table, so it is written with it.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vaultline.functions.dates import utc_date
from vaultline.functions.hashing import hash_diff
from vaultline.operators.temporal import top_per_key
from vaultline.plans.staging import order_keys
from vaultline.sources.schemas import ORDER_EXTRACT

BATCH_COLUMN = "batch_id"
# When a copy arrived, and among copies that landed together, when it was taken.
ARRIVAL = ("landed_at", "extracted_at")
# Ending of the folder beside the results that holds the newest copy of each key.  It is not inside the results'
# folder: Spark drops what it keeps in memory of a folder when it writes to that folder or one above it.
NEWEST = "_newest"


@dataclass(frozen=True)
class InArrivalOrder:
    """A stream of copies, and which of them are results in view of those that landed before.

    ``result`` may use the columns ``newest_before``, the greatest extraction
    time that landed before a copy, and ``last_value``, what ``value`` was in
    that newest copy.  Both are NULL for the first copy of a key.
    """

    copies: DataFrame
    keys: tuple[str, ...]
    value: str
    result: Column
    columns: tuple[str, ...]


def read_landing(spark: SparkSession, folder: str, files_per_batch: int = 1) -> DataFrame:
    """The landing folder as a stream of order copies with the declared schema."""
    return (spark.readStream.schema(ORDER_EXTRACT).option("maxFilesPerTrigger", files_per_batch)
            .parquet(folder))


def order_hub_stream(copies: DataFrame) -> DataFrame:
    """An order hub row for each copy; ``run_to_end`` stores the first to land of each ``order_pk``."""
    keys = order_keys("o_orderkey", "o_custkey", "src_system")
    return copies.select(keys["order_pk"].alias("order_pk"), F.col("o_orderkey").alias("order_id"),
                         utc_date("extracted_at").alias("load_date"), F.col("src_system").alias("record_source"),
                         *ARRIVAL)


def link_stream(copies: DataFrame) -> DataFrame:
    """A customer-order link row for each copy; ``run_to_end`` stores the first to land of each link key."""
    keys = order_keys("o_orderkey", "o_custkey", "src_system")
    return copies.select(*[keys[k].alias(k) for k in ("link_customer_order_pk", "order_pk", "customer_pk")],
                         utc_date("extracted_at").alias("load_date"), F.col("src_system").alias("record_source"),
                         *ARRIVAL)


def status_history_stream(copies: DataFrame) -> InArrivalOrder:
    """Order status versions in landing order, dropping copies behind a newer one."""
    keys = order_keys("o_orderkey", "o_custkey", "src_system")
    rows = copies.select(keys["order_pk"].alias("order_pk"), "extracted_at",
                         F.col("o_orderstatus").alias("order_status"),
                         utc_date("extracted_at").alias("load_date"), F.col("src_system").alias("record_source"),
                         hash_diff(["o_orderstatus"]).alias("hashdiff"), "landed_at")
    newer = F.col("newest_before").isNull() | (F.col("extracted_at") > F.col("newest_before"))
    return InArrivalOrder(rows, ("order_pk",), "hashdiff", newer & ~F.col("hashdiff").eqNullSafe(F.col("last_value")),
                          tuple(c for c in rows.columns if c != "landed_at"))


def late_copies_stream(copies: DataFrame) -> InArrivalOrder:
    """Copies that land behind a newer copy of the same order and source system."""
    rows = copies.select("o_orderkey", "o_orderstatus", "src_system", "extracted_at", "landed_at")
    return InArrivalOrder(rows, ("o_orderkey", "src_system"), "o_orderstatus",
                          F.col("extracted_at") < F.col("newest_before"), tuple(rows.columns))


def _compared(batch: DataFrame, stream: InArrivalOrder, table_path: str, batch_id: int) -> DataFrame:
    """The batch's results and newest copies, marked ``is_result`` and ``is_newest``."""
    rows = batch.withColumn(BATCH_COLUMN, F.lit(batch_id).cast("long"))
    if batch_id:
        kept = rows.select(*stream.keys, stream.value, *ARRIVAL, BATCH_COLUMN)
        rows = rows.unionByName(batch.sparkSession.read.schema(kept.schema).parquet(f"{table_path}{NEWEST}")
                                .where(F.col(BATCH_COLUMN) < batch_id), allowMissingColumns=True)
    key = Window.partitionBy(*stream.keys)
    before = (key.orderBy(BATCH_COLUMN, *[F.col(c).asc_nulls_last() for c in ARRIVAL], stream.value)
              .rowsBetween(Window.unboundedPreceding, -1))
    newest = F.struct("extracted_at", stream.value)
    rows = rows.withColumn("newest_before", F.max("extracted_at").over(before))
    is_newer = F.col("newest_before").isNull() | (F.col("extracted_at") > F.col("newest_before"))
    rows = (rows.withColumn("last_value", F.last(F.when(is_newer, newest), ignorenulls=True).over(before)[stream.value])
            .withColumn("is_newest", is_newer & (F.col("extracted_at") == F.max("extracted_at").over(key)))
            .withColumn("is_result", F.coalesce(stream.result, F.lit(False))))
    return rows.where((F.col(BATCH_COLUMN) == batch_id) & (F.col("is_result") | F.col("is_newest")))


def _first_to_land(batch: DataFrame, key: str, table_path: str, batch_id: int) -> DataFrame:
    """The first copy of each key that no micro-batch before this one stored."""
    rest = [F.col(c) for c in batch.columns if c not in ARRIVAL]
    first = top_per_key(batch, [key], [*map(F.col, ARRIVAL), *rest]).drop(*ARRIVAL)
    if not batch_id:
        return first
    stored = (batch.sparkSession.read.schema(f"{key} string, {BATCH_COLUMN} long").parquet(table_path)
              .where(F.col(BATCH_COLUMN) < batch_id))
    return first.join(stored, key, "left_anti")


def _write_batch(rows: DataFrame, path: str) -> None:
    rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(BATCH_COLUMN).parquet(path)


@contextmanager
def _adaptive(spark: SparkSession) -> Iterator[None]:
    """Adaptive execution for one micro-batch, also of what it persists, in the stream's own session."""
    names = ("spark.sql.adaptive.enabled", "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning")
    before = {name: spark.conf.get(name) for name in names}
    try:
        for name in names:
            spark.conf.set(name, "true")
        yield
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)


def run_to_end(stream: DataFrame | InArrivalOrder, table_path: str, checkpoint: str, first_of: str | None = None) -> None:
    """Runs a stream over everything landed so far and stops.

    Each micro-batch is written to its own ``batch_id`` partition of
    ``table_path`` with dynamic partition overwrite.  Rerunning with the
    same checkpoint resumes after the last committed batch.  ``first_of``
    names a key of which only the first row to land is stored.
    """
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        with _adaptive(batch.sparkSession):
            if isinstance(stream, InArrivalOrder):
                write_compared(batch, batch_id)
                return
            rows = _first_to_land(batch, first_of, table_path, batch_id) if first_of else batch
            _write_batch(rows.withColumn(BATCH_COLUMN, F.lit(batch_id).cast("long")), table_path)

    def write_compared(batch: DataFrame, batch_id: int) -> None:
        found = _compared(batch, stream, table_path, batch_id).persist()
        try:
            _write_batch(found.where("is_result").select(*stream.columns, BATCH_COLUMN), table_path)
            # Last, because ``found`` reads this folder and is not kept beyond a write to it.
            _write_batch(found.where("is_newest").select(*stream.keys, stream.value, *ARRIVAL, BATCH_COLUMN),
                         f"{table_path}{NEWEST}")
        finally:
            found.unpersist()

    copies = stream.copies if isinstance(stream, InArrivalOrder) else stream
    query = (copies.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()


def read_result(spark: SparkSession, table_path: str) -> DataFrame:
    """The rows a stream has written, without the batch partition column."""
    return spark.read.parquet(table_path).drop(BATCH_COLUMN)
