"""Pipelines that store tables: staging, warehouse build, snapshot publish and
refresh, fact merges and the reporting run.

Every stored table goes through :mod:`stockpulse.sources.tables`, so readers
only ever see complete versions and a stopped run can simply be started again.
"""

from __future__ import annotations

import math
from collections.abc import Mapping
from concurrent.futures import ThreadPoolExecutor
from datetime import date
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from stockpulse.operators import explore, quality, sales, stock
from stockpulse.operators.ledger import StockLedger, grid_days, stock_intervals
from stockpulse.operators.loads import distinct_rows, load_fact_receipt, load_fact_sales, with_repeats_marked
from stockpulse.plans.warehouse import Warehouse
from stockpulse.schemas import RAW_SCHEMAS, RAW_TABLES
from stockpulse.session import default_location
from stockpulse.sources import tables
from stockpulse.sources.raw import read_raw, read_raw_tables, stage_csv

WAREHOUSE_TABLES = ("dim_supplier", "dim_customer", "dim_product", "fact_purchase", "fact_receipt",
                    "fact_sales", "dim_date", "fact_inventory_snapshot")
# The snapshot is stored by year and by bucket of products, so that a late movement rewrites only its product's bucket.
SNAPSHOT_PARTITION = ("snapshot_year", "product_bucket")
PRODUCT_BUCKETS = 16
INTERVALS = "_intervals"
# Snapshot rows that one task sorts and writes.
TASK_ROWS = 2_000_000


# Independent table writes are submitted as concurrent Spark jobs so the
# cluster is not left idle between small tables.
PARALLEL_WRITES = 4


def _publish_all(frames: Mapping[str, DataFrame], out: str) -> dict[str, dict]:
    """Write each DataFrame as an uncommitted new version of ``<out>/<name>``."""
    with ThreadPoolExecutor(max_workers=PARALLEL_WRITES) as pool:
        futures = {name: pool.submit(tables.publish, df, f"{out}/{name}", commit=False)
                   for name, df in frames.items()}
        return {name: f.result() for name, f in futures.items()}


SNAPSHOT_DDL_COLUMNS = ("snapshot_date", "date_key", "product_id", "cumulative_received_qty",
                        "cumulative_sold_qty", "quantity_on_hand")
SNAPSHOT_DDL = ("snapshot_date date, date_key int, product_id string, "
                "cumulative_received_qty int, cumulative_sold_qty int, quantity_on_hand int")


def _snapshot_schema(spark: SparkSession) -> StructType:
    return StructType.fromDDL(SNAPSHOT_DDL)


# ---- staging ---------------------------------------------------------------

def stage_extracts(spark: SparkSession, csv_root: str, out: str) -> dict[str, DataFrame]:
    """Land the six headed CSV extracts ``<csv_root>/<table>`` as staging tables.

    Each extract is read under its declared schema (a malformed line fails the
    load); all six are written first and committed together at the end, so a
    failure leaves every earlier staging table in place.
    """
    records = [tables.publish(stage_csv(spark, f"{csv_root.rstrip('/')}/{t}", t), f"{out}/{t}", commit=False)
               for t in RAW_TABLES]
    for record in records:
        tables.commit(spark, record)
    return {t: tables.read_table(spark, f"{out}/{t}", RAW_SCHEMAS[t]) for t in RAW_TABLES}


# ---- warehouse build -------------------------------------------------------

class PublishedWarehouse(Warehouse):
    """The warehouse read back from the tables of :func:`warehouse_build`."""

    def __init__(self, spark: SparkSession, out: str):
        self.spark = spark
        self.raw = {}
        self.out = out
        self._open: dict[str, DataFrame] = {}

    def _t(self, name: str) -> DataFrame:
        if name not in self._open:
            self._open[name] = tables.read_table(self.spark, f"{self.out}/{name}")
        return self._open[name]

    @cached_property
    def ledger(self) -> StockLedger:
        """The published ledger, from the intervals stored with its snapshot."""
        location = f"{self.out}/fact_inventory_snapshot"
        stored = _stored_intervals(self.spark, location, tables.current_commit(self.spark, location))
        grid = grid_days(self.calendar, *stored.agg(F.min("valid_from"), F.max("valid_to")).first())
        first = F.broadcast(grid.select(F.col("full_date").alias("valid_from"), F.col("day_idx").alias("from_idx"), "n_days"))
        last = F.broadcast(grid.select(F.col("full_date").alias("valid_to"), F.col("day_idx").alias("to_idx")))
        cum_in, cum_out = (F.col(c).cast("bigint") for c in ("cumulative_received_qty", "cumulative_sold_qty"))
        return StockLedger(grid, stored.join(first, "valid_from").join(last, "valid_to").select(
            "product_id", "from_idx", "to_idx", "valid_from", "valid_to",
            (F.col("to_idx") - F.col("from_idx") + 1).cast("bigint").alias("days"),
            cum_in.alias("cum_in"), cum_out.alias("cum_out"), (cum_in - cum_out).alias("on_hand"), "n_days"))

    dim_supplier = property(lambda self: self._t("dim_supplier"))
    dim_customer = property(lambda self: self._t("dim_customer"))
    dim_product = property(lambda self: self._t("dim_product"))
    fact_purchase = property(lambda self: self._t("fact_purchase"))
    fact_receipt = property(lambda self: self._t("fact_receipt").drop("receipt_date_key"))
    fact_sales = property(lambda self: self._t("fact_sales").drop("order_date_key", "ship_date_key"))
    sales_keyed = property(lambda self: self._t("fact_sales"))
    receipts_keyed = property(lambda self: self._t("fact_receipt"))
    calendar_extended = property(lambda self: self._t("dim_date"))
    snapshot = property(lambda self: tables.read_table(self.spark, f"{self.out}/fact_inventory_snapshot",
                                                       _snapshot_schema(self.spark)))


def warehouse_build(spark: SparkSession, raw: Mapping[str, DataFrame], out: str) -> DataFrame:
    """Staging tables to the eight published warehouse tables plus audit results.

    Exactly repeated staging rows are kept once; rows that break a key are
    published and reported, not dropped. Every table is written before any
    is committed, so unparseable money or dates fail the build with the
    previous warehouse still current. Returns the published row counts.
    """
    wh = Warehouse(spark, {t: distinct_rows(df) for t, df in raw.items()})
    pending = _publish_all({
        "dim_supplier": wh.dim_supplier, "dim_customer": wh.dim_customer, "dim_product": wh.dim_product,
        "fact_purchase": wh.fact_purchase, "fact_receipt": wh.receipts_keyed, "fact_sales": wh.sales_keyed,
        "dim_date": wh.calendar_extended}, out)
    written = {name: tables.read_version(spark, rec) for name, rec in pending.items()}
    built = _WrittenWarehouse(spark, written)
    ledger = built.ledger.materialised()
    pending["fact_inventory_snapshot"] = _publish_snapshot(ledger, f"{out}/fact_inventory_snapshot", commit=False)
    written["fact_inventory_snapshot"] = tables.read_version(spark, pending["fact_inventory_snapshot"],
                                                             _snapshot_schema(spark))
    # The snapshot's own rows follow from its ledger, so its checks run on that; intervals that share a day
    # of their product are what would repeat a key.
    compact = written | {"fact_inventory_snapshot": ledger}
    shared = ledger.expand(ledger.overlapping())
    audits = {
        "audit_primary_key": quality.primary_key_audit(written | {"fact_inventory_snapshot": shared}),
        "audit_not_null": quality.not_null_audit(compact),
        "audit_foreign_key": quality.foreign_key_audit(compact),
    }
    pending.update(_publish_all(audits, out))
    for record in pending.values():
        tables.commit(spark, record)
    return explore.row_counts([(n, written[n]) for n in WAREHOUSE_TABLES])


class _WrittenWarehouse(Warehouse):
    """A warehouse over freshly written typed tables (before they are committed)."""

    def __init__(self, spark: SparkSession, written: Mapping[str, DataFrame]):
        self.spark = spark
        self.raw = {}
        self._written = dict(written)

    dim_product = property(lambda self: self._written["dim_product"])

    @cached_property
    def fact_receipt(self) -> DataFrame:
        return with_repeats_marked(self._written["fact_receipt"], "receipt_id")

    @cached_property
    def fact_sales(self) -> DataFrame:
        return with_repeats_marked(self._written["fact_sales"], "row_id")


# ---- snapshot publish and refresh ------------------------------------------

def _bucket() -> Column:
    return F.pmod(F.xxhash64("product_id"), F.lit(PRODUCT_BUCKETS)).cast("int")


def _cells(ledger: StockLedger) -> list[tuple[int, int]]:
    """Calendar years and product buckets with ledger rows: every product has rows on every grid day."""
    buckets = sorted(r[0] for r in ledger.intervals.select(_bucket()).distinct().collect())
    years = sorted(r[0] for r in ledger.grid.select(F.year("full_date")).distinct().collect()) if buckets else []
    return [(y, b) for y in years for b in buckets]


def _dealt(intervals: DataFrame) -> DataFrame:
    """``intervals`` dealt by product, so that each task makes about ``TASK_ROWS`` snapshot rows of a single bucket."""
    rows = intervals.agg(F.sum("days")).first()[0] or 0
    tasks = PRODUCT_BUCKETS * math.ceil(max(rows, 1) / (PRODUCT_BUCKETS * TASK_ROWS))
    return intervals.repartitionById(tasks, F.pmod(F.xxhash64("product_id"), F.lit(tasks)).cast("int"))


def _publish_snapshot(ledger: StockLedger, location: str, commit: bool = True,
                      rows: DataFrame | None = None, cells: list[tuple[int, int]] | None = None,
                      keep: dict[str, str] | None = None) -> dict:
    """Write ledger rows by year and product bucket, with the interval form named in the same commit."""
    year, bucket = SNAPSHOT_PARTITION
    snap = ledger.expand(_dealt(ledger.intervals)) if rows is None else rows
    snap = snap.withColumn(year, F.year("snapshot_date")).withColumn(bucket, _bucket())
    cells = _cells(ledger) if cells is None else cells
    companion = tables.publish(stock_intervals(ledger), f"{location}/{INTERVALS}", commit=False)
    record = tables.publish(snap.sortWithinPartitions(*SNAPSHOT_PARTITION, "product_id", "snapshot_date"),
                            location, partition_by=SNAPSHOT_PARTITION, values=cells, keep=keep, commit=False,
                            extra={"intervals": companion["parts"][""]})
    if commit:
        tables.commit(ledger.grid.sparkSession, record)
    return record


def snapshot_publish(ledger: StockLedger, location: str) -> DataFrame:
    """Store the dense daily ledger as a year-partitioned table that replaces the previous one.

    Returns the stored rows read back.
    """
    _publish_snapshot(ledger, location)
    spark = ledger.grid.sparkSession
    return tables.read_table(spark, location, _snapshot_schema(spark))


def _stored_intervals(spark: SparkSession, location: str, commit: dict) -> DataFrame:
    """Intervals of the stored snapshot: the companion written with that very
    version, or derived from the dense rows when there is none."""
    companion = commit.get("extra", {}).get("intervals")
    if companion:
        return spark.read.parquet(companion)
    snap = tables.read_table(spark, location, _snapshot_schema(spark))
    w = Window.partitionBy("product_id").orderBy("snapshot_date")
    same = ((F.lag("cumulative_received_qty").over(w) == F.col("cumulative_received_qty"))
            & (F.lag("cumulative_sold_qty").over(w) == F.col("cumulative_sold_qty")))
    starts = snap.select("*", F.when(same, 0).otherwise(1).alias("starts"))
    runs = starts.select("*", F.sum("starts").over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("run"))
    return runs.groupBy("product_id", "run").agg(
        F.min("snapshot_date").alias("valid_from"), F.max("snapshot_date").alias("valid_to"),
        F.first("cumulative_received_qty").alias("cumulative_received_qty"),
        F.first("cumulative_sold_qty").alias("cumulative_sold_qty")).drop("run")


def first_changed_day(old_intervals: DataFrame, new_intervals: DataFrame) -> DataFrame:
    """Per product, the first day on which two ledgers (in interval form) differ.

    Balances change wherever an interval ends, so the ledgers part on the first
    day where only one of them starts an interval, both start different ones,
    or the shorter of two that began alike has ended.
    """
    balances = ("cumulative_received_qty", "cumulative_sold_qty")
    both = old_intervals.select("product_id", "valid_from", "valid_to", *balances).unionByName(
        new_intervals.select("product_id", "valid_from", "valid_to", *balances))
    starts = both.groupBy("product_id", "valid_from").agg(F.count("*").alias("ledgers"), *(
        f(c).alias(f"{f.__name__}_{c}") for c in ("valid_to", *balances) for f in (F.min, F.max)))
    parted = F.expr(" or ".join(["ledgers = 1", *(f"min_{c} != max_{c}" for c in balances)]))
    day = F.when(parted, F.col("valid_from")).when(F.expr("min_valid_to != max_valid_to"), F.date_add("min_valid_to", 1))
    return starts.groupBy("product_id").agg(F.min(day).alias("first_changed")).where("first_changed is not null")


def snapshot_refresh(ledger: StockLedger, location: str) -> DataFrame:
    """Bring the stored snapshot at ``location`` up to date with ``ledger``.

    The stored and the current ledgers are compared in interval form. A late
    row changes its product from its date on: only that product's bucket is
    rewritten, from that year on. A wider grid changes every product at that
    end. All other folders are carried over as they are, and the result equals a
    full rebuild. Without a stored snapshot it publishes one.
    """
    spark = ledger.grid.sparkSession
    previous = tables.current_commit(spark, location)
    if previous is None:
        return snapshot_publish(ledger, location)
    changed = first_changed_day(_stored_intervals(spark, location, previous), stock_intervals(ledger))
    # At most one row per bucket.
    since = {r.bucket: r.year for r in changed.groupBy(_bucket().alias("bucket")).agg(
        F.min(F.year("first_changed")).alias("year")).collect()}
    if not since:
        return tables.read_table(spark, location, _snapshot_schema(spark))
    cells = _cells(ledger)
    for year, bucket in cells:
        if tables.part_name((year, bucket)) not in previous["parts"]:
            since[bucket] = min(year, since.get(bucket, year))
    redo = [(y, b) for y, b in cells if y >= since.get(b, y + 1)]
    keep = {name: previous["parts"][name] for name in (tables.part_name(c) for c in cells if c not in set(redo))}
    starts = F.broadcast(spark.createDataFrame([(b, date(y, 1, 1)) for b, y in since.items()], "bucket int, start date"))
    late = ledger.intervals.join(starts, _bucket() == F.col("bucket")).where("valid_to >= start").drop("bucket", "start")
    rows = (ledger.expand(_dealt(late)).join(starts, _bucket() == F.col("bucket")).where("snapshot_date >= start")
            .drop("bucket", "start"))
    _publish_snapshot(ledger, location, rows=rows, cells=redo, keep=keep)
    return tables.read_table(spark, location, _snapshot_schema(spark))


# ---- merges ----------------------------------------------------------------

def merge_by_key(extract: DataFrame, location: str, key: str, position: str | None = None) -> DataFrame:
    """Upsert ``extract`` into the stored table at ``location`` by ``key``.

    Within the extract the row with the highest ``position`` wins a key (the
    latest delivery); exact repeats collapse. Stored rows whose key is not in
    the extract are kept. Merging the same rows again, or in slices in any
    order, yields the same table. The choice per key is an aggregate
    (``max_by``), so even a key delivered millions of times is reduced
    map-side rather than gathered in one task.
    """
    spark = extract.sparkSession
    cols = [c for c in extract.columns if c != position]
    if position is None:
        latest = extract.dropDuplicates()
        latest = latest.groupBy(key).agg(F.max_by(F.struct(*cols), F.struct(*cols)).alias("r")).select("r.*")
    else:
        latest = extract.groupBy(key).agg(F.max_by(F.struct(*cols), position).alias("r")).select("r.*")
    tables.upsert(latest, location, [key], tables.by_neighbours(key))
    return tables.read_table(spark, location, latest.schema)


# ---- reporting run ---------------------------------------------------------

def kpi_worksheet(spark: SparkSession, warehouse: str, out: str) -> DataFrame:
    """Compute every sales roll-up and stock KPI from a published warehouse.

    Each report is stored as its own table under ``out``; the result lists
    them with their row counts, so a dashboard can pick them up.
    """
    wh = PublishedWarehouse(spark, warehouse)
    by_year = stock.stockout_days_by_year(wh.ledger, wh.dim_product)
    lines = with_repeats_marked(wh.fact_sales, "row_id")
    receipts = with_repeats_marked(wh.fact_receipt, "receipt_id")
    reports = {
        "sales_by_customer": sales.sales_by_customer(lines),
        "sales_by_segment": sales.sales_by_segment(lines, wh.dim_customer),
        "sales_by_region": sales.sales_by_region(lines),
        "sales_by_category": sales.sales_by_category(lines),
        "products_per_category": sales.products_per_category(wh.dim_product),
        "sales_by_year_category": sales.sales_by_year_category(lines, wh.calendar_extended,
                                                               wh.dim_product),
        "on_hand_by_product": stock.on_hand_by_product(wh.dim_product, receipts, lines),
        "year_end_inventory": stock.year_end_inventory(wh.ledger, wh.dim_product),
        "stockout_days": stock.stockout_days(wh.ledger, wh.dim_product),
        "avg_stockout_days": stock.avg_stockout_days(wh.ledger, wh.dim_product),
        "avg_stockout_by_year": stock.avg_stockout_by_year(by_year),
        "avg_stockout_by_category_year": stock.avg_stockout_by_category_year(by_year),
        "chronic_stockouts": stock.chronic_stockouts(by_year),
        "days_of_inventory": stock.days_of_inventory(wh.ledger, lines, wh.dim_product),
        "inventory_turnover": stock.inventory_turnover(wh.ledger),
    }
    pending = _publish_all(reports, out)
    for record in pending.values():
        tables.commit(spark, record)
    counts = explore.row_counts([(n, tables.read_version(spark, pending[n])) for n in reports])
    return counts.select(F.col("table_name").alias("report"), F.col("row_count").alias("rows"),
                         F.concat(F.lit(f"{out}/"), F.col("table_name")).alias("location"))


# ---- jobs over a staging folder --------------------------------------------

def warehouse_build_job(spark: SparkSession, root: str) -> DataFrame:
    """Build and publish the warehouse from the staging tables in ``root``."""
    return warehouse_build(spark, read_raw_tables(spark, root), default_location(spark, "warehouse", root))


def kpi_worksheet_job(spark: SparkSession, root: str) -> DataFrame:
    """Build the warehouse from ``root``, then run every report from the published tables."""
    warehouse = default_location(spark, "warehouse", root)
    warehouse_build(spark, read_raw_tables(spark, root), warehouse)
    return kpi_worksheet(spark, warehouse, default_location(spark, "reports", root))


def snapshot_publish_job(spark: SparkSession, root: str) -> DataFrame:
    """Build the daily ledger from ``root`` and store it partitioned by year."""
    ledger = Warehouse.from_folder(spark, root).ledger.materialised()
    return snapshot_publish(ledger, default_location(spark, "snapshot", root))


def snapshot_refresh_job(spark: SparkSession, root: str, location: str | None = None) -> DataFrame:
    """Refresh the stored snapshot of ``root`` (at ``location``) from the current tables."""
    ledger = Warehouse.from_folder(spark, root).ledger.materialised()
    return snapshot_refresh(ledger, location or default_location(spark, "snapshot", root))


def _place() -> Column:
    """Where a row stands in its extract: by file name, then by row, however Spark reads the files."""
    return F.struct("_metadata.file_path", "_metadata.row_index").alias("_place")


def fact_sales_merge_job(spark: SparkSession, root: str, location: str | None = None) -> DataFrame:
    """Upsert the sales extract of ``root`` into the stored typed sales fact by row_id; later lines win."""
    lines = load_fact_sales(read_raw(spark, root, "raw_fact_sales"), _place())
    return merge_by_key(lines, location or default_location(spark, "fact_sales", root), "row_id", "_place")


def fact_receipt_merge_job(spark: SparkSession, root: str, location: str | None = None) -> DataFrame:
    """Upsert the receipt extract of ``root`` into the stored typed receipt fact by receipt_id; later rows win."""
    receipts = load_fact_receipt(read_raw(spark, root, "raw_fact_receipt"), _place())
    return merge_by_key(receipts, location or default_location(spark, "fact_receipt", root), "receipt_id", "_place")
