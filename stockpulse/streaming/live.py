"""Structured Streaming jobs: ingest arriving extract files and keep stock
positions current.

Extract files land in a folder per staging table; each job reads them as a
file stream under the declared staging schema, in the order they arrive. A
sales line is counted once per row_id and a receipt once per receipt_id
however often it is delivered: the de-duplication is streaming state keyed
by that id, kept in the checkpoint, so a restart from the checkpoint neither
loses nor repeats a row. Aggregates run in update mode; changed keys are
upserted into a versioned table (:func:`tables.upsert`), and because an upsert
writes totals rather than increments a replayed batch changes nothing. A run
over what has landed upserts once, at its end; a lasting one after every batch.

Run with ``availableNow=True`` to process what has landed and stop, or
without it to keep running with a processing-time trigger.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from stockpulse.functions import trimmed
from stockpulse.operators.loads import load_fact_purchase, load_fact_receipt, load_fact_sales
from stockpulse.schemas import RAW_SCHEMAS, SUM_MONEY
from stockpulse.sources import tables


def extract_stream(spark: SparkSession, landing: str, table: str, files_per_batch: int | None = None) -> DataFrame:
    """Files arriving under ``landing`` (any depth) as a stream of staging rows of ``table``."""
    reader = spark.readStream.schema(RAW_SCHEMAS[table]).option("recursiveFileLookup", "true")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(landing)


def _sales(spark: SparkSession, landing: str, files_per_batch: int | None) -> DataFrame:
    return load_fact_sales(extract_stream(spark, landing, "raw_fact_sales", files_per_batch)).dropDuplicates(["row_id"])


def _receipts(spark: SparkSession, landing: str, files_per_batch: int | None) -> DataFrame:
    return load_fact_receipt(extract_stream(spark, landing, "raw_fact_receipt", files_per_batch)).dropDuplicates(
        ["receipt_id"])


def _run(query_builder, checkpoint: str, available_now: bool, interval: str = "1 minute"):
    writer = query_builder.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query


def _merge_stored(spark: SparkSession, changes: str, schema: StructType, keys: list[str],
                  merge: Callable[[DataFrame], None]) -> None:
    """Merge the stored changes that no earlier call has merged, each key's newest row only."""
    try:
        stored = spark.read.schema(StructType([*schema.fields, StructField("_epoch", LongType())])).parquet(f"{changes}/batches")
    except AnalysisException as err:
        if err.getCondition() == "PATH_NOT_FOUND":
            return
        raise
    merged = tables.read_table(spark, f"{changes}/merged").first()[0] if tables.table_exists(spark, f"{changes}/merged") else None
    if merged is not None:
        stored = stored.where(F.col("_epoch") > merged)
    last = stored.agg(F.max("_epoch")).first()[0]
    if last is None and merged is not None:
        return
    merge(stored.groupBy(*keys).agg(*(F.max_by(c, "_epoch").alias(c) for c in schema.names if c not in keys)).select(*schema.names))
    if last is not None:
        tables.table_replace(spark.range(last, last + 1), f"{changes}/merged")


def _merge_batches(stream: DataFrame, changes: str, keys: list[str], merge: Callable[[DataFrame], None],
                   checkpoint: str, available_now: bool):
    """Run ``stream`` in update mode and ``merge`` its changed rows, one per ``keys``, into stored tables.

    A merge rewrites every folder that it touches. A run over what has landed
    therefore only stores each batch's rows under ``changes`` and merges them
    all at its end, so its cost doesn't grow with batches times table size. The
    next run merges what a stopped one has left.
    """
    spark, schema = stream.sparkSession, stream.schema

    def store(batch: DataFrame, epoch: int) -> None:
        # A batch that is run again adds the same totals.
        batch.write.mode("append").parquet(f"{changes}/batches/_epoch={epoch}")

    if not available_now:
        _merge_stored(spark, changes, schema, keys, merge)
    query = _run(stream.writeStream.outputMode("update").foreachBatch(store if available_now else lambda batch, _: merge(batch)),
                 checkpoint, available_now)
    if available_now:
        _merge_stored(spark, changes, schema, keys, merge)
    return query


def _upsert_batches(stream: DataFrame, location: str, keys: list[str], checkpoint: str, available_now: bool,
                    folder: Column | None = None):
    return _merge_batches(stream, f"{location}/_changes", keys, lambda rows: tables.upsert(rows, location, keys, folder),
                          checkpoint, available_now)


# ---- ingest ---------------------------------------------------------------

def ingest_sales(spark: SparkSession, landing: str, out: str, checkpoint: str,
                 files_per_batch: int | None = None, available_now: bool = True):
    """Land arriving sales lines in the typed sales fact at ``out``, once per row_id.

    The Parquet file sink commits each micro-batch in its own log, so readers
    of ``out`` only see whole batches and a replay never writes a batch twice.
    """
    lines = _sales(spark, landing, files_per_batch)
    return _run(lines.writeStream.format("parquet").option("path", out).outputMode("append"),
                checkpoint, available_now)


def ingest_receipts(spark: SparkSession, landing: str, out: str, checkpoint: str,
                    files_per_batch: int | None = None, available_now: bool = True):
    """Land arriving receipts in the typed receipt fact at ``out``, once per receipt_id."""
    rows = _receipts(spark, landing, files_per_batch)
    return _run(rows.writeStream.format("parquet").option("path", out).outputMode("append"),
                checkpoint, available_now)


# ---- live positions ---------------------------------------------------------

def _movements(spark: SparkSession, sales_landing: str, receipts_landing: str,
               files_per_batch: int | None) -> DataFrame:
    zero = F.lit(0).cast("bigint")
    r = _receipts(spark, receipts_landing, files_per_batch).select(
        trimmed("product_id").alias("product_id"), F.col("receipt_date").alias("movement_date"),
        F.coalesce(F.col("received_quantity").cast("bigint"), zero).alias("qty_in"), zero.alias("qty_out"))
    s = _sales(spark, sales_landing, files_per_batch).select(
        trimmed("product_id").alias("product_id"), F.col("order_date").alias("movement_date"),
        zero.alias("qty_in"), F.coalesce(F.col("actual_qty_sold").cast("bigint"), zero).alias("qty_out"))
    return r.unionByName(s)


def daily_movements(spark: SparkSession, sales_landing: str, receipts_landing: str, out: str, checkpoint: str,
                    files_per_batch: int | None = None, available_now: bool = True):
    """Keep units in and out per product and day current at ``out``; late rows update their day."""
    daily = _movements(spark, sales_landing, receipts_landing, files_per_batch).groupBy(
        "movement_date", "product_id").agg(F.sum("qty_in").alias("qty_in"), F.sum("qty_out").alias("qty_out"))
    return _upsert_batches(daily, out, ["movement_date", "product_id"], checkpoint, available_now,
                           tables.by_month("movement_date"))


def on_hand(spark: SparkSession, sales_landing: str, receipts_landing: str, out: str, checkpoint: str,
            files_per_batch: int | None = None, available_now: bool = True):
    """Keep each product's all-time received, sold and on-hand units current at ``out``."""
    totals = _movements(spark, sales_landing, receipts_landing, files_per_batch).groupBy("product_id").agg(
        F.sum("qty_in").alias("total_received"), F.sum("qty_out").alias("total_sold"),
        F.max("movement_date").alias("last_movement_date"))
    totals = totals.select("product_id", "total_received", "total_sold",
                           (F.col("total_received") - F.col("total_sold")).alias("on_hand"), "last_movement_date")
    return _upsert_batches(totals, out, ["product_id"], checkpoint, available_now)


def negative_stock_days(spark: SparkSession, sales_landing: str, receipts_landing: str, out: str,
                        checkpoint: str, files_per_batch: int | None = None, available_now: bool = True):
    """Keep an alert table of product movement days that end with a negative balance.

    Daily totals are kept at ``out + '/_daily'``. Each merge recomputes the
    balances of the products it touched (a running sum over that product's
    movement days, bounded by the calendar) and stores the negative ones, so a
    late receipt retracts alerts and a late sale adds them. Both tables lie in
    folders by product; a merge reads and writes those of its products.
    """
    daily_loc, alerts_loc = f"{out}/_daily", f"{out}/alerts"
    by_product = F.pmod(F.xxhash64("product_id"), F.lit(16))
    daily = (_movements(spark, sales_landing, receipts_landing, files_per_batch)
             .where(F.col("movement_date").isNotNull())
             .groupBy("product_id", "movement_date")
             .agg(F.sum("qty_in").alias("qty_in"), F.sum("qty_out").alias("qty_out")))

    def merge(batch: DataFrame) -> None:
        batch = batch.persist()  # read twice, and each reading would run the stateful plan
        stored = tables.upsert(batch, daily_loc, ["product_id", "movement_date"], by_product)
        near = stored | {"parts": {name: stored["parts"][name] for name in stored["changed"]}}
        rows = tables.read_version(spark, near).join(batch.select("product_id").distinct(), "product_id", "left_semi")
        w = Window.partitionBy("product_id").orderBy("movement_date").rowsBetween(Window.unboundedPreceding, 0)
        balances = rows.select("product_id", "movement_date", F.sum(F.col("qty_in") - F.col("qty_out")).over(w).alias("balance"))
        tables.upsert(balances, alerts_loc, ["product_id", "movement_date"], by_product, only="balance < 0")
        batch.unpersist()

    return _merge_batches(daily, f"{out}/_changes", ["product_id", "movement_date"], merge, checkpoint, available_now)


def sales_by_day_category(spark: SparkSession, sales_landing: str, out: str, checkpoint: str,
                          files_per_batch: int | None = None, available_now: bool = True):
    """Keep revenue, line count and units per order day and sales-line category current at ``out``."""
    lines = _sales(spark, sales_landing, files_per_batch)
    agg = lines.groupBy("order_date", "category").agg(
        F.sum("sales").cast(SUM_MONEY).alias("total_sales"),
        F.count(F.lit(1)).alias("lines"),
        F.sum(F.coalesce(F.col("actual_qty_sold").cast("bigint"), F.lit(0).cast("bigint"))).alias("units_sold"))
    return _upsert_batches(agg, out, ["order_date", "category"], checkpoint, available_now,
                           tables.by_month("order_date"))


def overdue_purchases(spark: SparkSession, purchases_landing: str, receipts_landing: str, out: str,
                      checkpoint: str, files_per_batch: int | None = None, available_now: bool = True):
    """Keep purchase orders that still wait for their first receipt current at ``out``.

    An order and its receipts meet under the order's id, whichever comes first,
    and only their largest values are kept, so a row delivered twice changes
    nothing. The first receipt takes the order out of the table. No timer has
    to fire when an order falls due: :func:`read_overdue` compares the waiting
    orders with the latest day seen, which is stored beside them.
    """
    order = F.struct("expected_delivery_date", trimmed("product_id").alias("product_id"), "supplier_id",
                     F.coalesce(F.lower("status") == "cancelled", F.lit(False)).alias("cancelled"))
    orders = load_fact_purchase(extract_stream(spark, purchases_landing, "raw_fact_purchase", files_per_batch)).select(
        "purchase_order_id", F.col("order_date").alias("day"), order.alias("placed"), F.lit(False).alias("received"))
    arrivals = load_fact_receipt(extract_stream(spark, receipts_landing, "raw_fact_receipt", files_per_batch)).select(
        "purchase_order_id", F.col("receipt_date").alias("day"), F.lit(True).alias("received"))
    states = orders.unionByName(arrivals, allowMissingColumns=True).groupBy("purchase_order_id").agg(
        F.max("placed").alias("placed"), F.max("received").alias("received"), F.max("day").alias("day"))

    def merge(batch: DataFrame) -> None:
        batch = batch.persist()  # read twice, and each reading would run the stateful plan
        tables.upsert(batch.select("purchase_order_id", "placed.*", "received"), f"{out}/waiting", ["purchase_order_id"],
                      tables.by_neighbours("purchase_order_id"),
                      only="not received and not cancelled and expected_delivery_date is not null")
        days = batch.select("day")
        if tables.table_exists(spark, f"{out}/today"):
            days = days.unionByName(tables.read_table(spark, f"{out}/today"))
        tables.table_replace(days.agg(F.max("day").alias("day")), f"{out}/today")
        batch.unpersist()

    return _merge_batches(states, f"{out}/_changes", ["purchase_order_id"], merge, checkpoint, available_now)


def read_overdue(spark: SparkSession, out: str) -> DataFrame:
    """Purchase orders past their expected delivery date without any receipt, on the latest day seen."""
    today = F.broadcast(tables.read_table(spark, f"{out}/today"))  # one row
    return (tables.read_table(spark, f"{out}/waiting").join(today, F.col("expected_delivery_date") < F.col("day"))
            .select("purchase_order_id", "product_id", "supplier_id", "expected_delivery_date",
                    F.datediff("day", "expected_delivery_date").alias("days_overdue")))


def read_stream_table(spark: SparkSession, location: str) -> DataFrame:
    """The current content of a table kept by one of the upserting stream jobs."""
    return tables.read_table(spark, location)


def read_sink(spark: SparkSession, path: str) -> DataFrame:
    """The committed content of a file-sink table written by an ingest job."""
    return spark.read.parquet(path)
