"""Cleaning loads: staging extracts to typed warehouse tables.

Each load is a row-preserving projection (no filter, trimming, case change or
removal of repeated rows), so it is a narrow map over the scan with no shuffle.
Money and date text are parsed with ANSI casts: a malformed value fails the
whole load rather than becoming NULL.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockpulse.functions import day_first_date, iso_date, money
from stockpulse.session import cut_lineage

# Hashes of repeated rows that may be sent to every task.
SENT_HASHES = 1_000_000
# Begins the name of the column that marks rows whose key is repeated; the key's name follows.
_REPEATED = "_repeated_"


def load_dim_supplier(raw: DataFrame) -> DataFrame:
    """Typed supplier dimension: the three columns copied unchanged."""
    return raw.select("supplier_id", "supplier_name", F.col("lead_time_days").cast("int"))


def load_dim_customer(raw: DataFrame) -> DataFrame:
    """Typed customer dimension: the seven columns copied unchanged."""
    return raw.select("customer_id", "customer_name", "segment", "region", "city", "state", "country")


def load_dim_product(raw: DataFrame) -> DataFrame:
    """Typed product dimension with unit price and unit cost cleaned to decimal(12,2)."""
    return raw.select(
        "product_id", "product_name", "category", "sub_category", "supplier_id",
        "supplier_name", "default_warehouse_id", F.col("lead_time_days").cast("int"),
        money("avg_unit_price").alias("avg_unit_price"),
        money("standard_unit_cost").alias("standard_unit_cost"),
        F.col("reorder_point_qty").cast("int"), F.col("target_stock_qty").cast("int"),
    )


def load_fact_purchase(raw: DataFrame) -> DataFrame:
    """Typed purchase orders: two ISO dates parsed, unit and total cost cleaned."""
    return raw.select(
        "purchase_order_id", "product_id", "supplier_id", "supplier_name",
        iso_date("order_date").alias("order_date"),
        iso_date("expected_delivery_date").alias("expected_delivery_date"),
        F.col("order_quantity").cast("int"),
        money("unit_cost", 12, 2).alias("unit_cost"),
        money("total_cost", 14, 2).alias("total_cost"),
        "status",
    )


def load_fact_receipt(raw: DataFrame, *more: Column) -> DataFrame:
    """Typed receipts with the receipt date parsed; ids kept as delivered. ``more`` columns follow."""
    return raw.select(
        "receipt_id", "purchase_order_id", "product_id", "warehouse_id",
        iso_date("receipt_date").alias("receipt_date"),
        F.col("received_quantity").cast("int"), "receipt_status", *more,
    )


def load_fact_sales(raw: DataFrame, *more: Column) -> DataFrame:
    """Typed sales lines: day-first order date, ISO ship dates, money-text sales. ``more`` columns follow."""
    return raw.select(
        F.col("row_id").cast("bigint"), "order_id",
        day_first_date("order_date").alias("order_date"),
        iso_date("ship_date").alias("ship_date"),
        "ship_mode", "customer_id", "customer_name", "segment", "country", "city", "state",
        "postal_code", "region", "product_id", "category", "sub_category", "product_name",
        money("sales").alias("sales"),
        F.col("quantity").cast("int"), F.col("actual_qty_sold").cast("int"),
        iso_date("actual_ship_date").alias("actual_ship_date"), *more,
    )


LOADS = {
    "raw_dim_supplier": load_dim_supplier,
    "raw_dim_customer": load_dim_customer,
    "raw_dim_product": load_dim_product,
    "raw_fact_purchase": load_fact_purchase,
    "raw_fact_receipt": load_fact_receipt,
    "raw_fact_sales": load_fact_sales,
}


def once(df: DataFrame, *columns: str) -> DataFrame:
    """Collapse exactly repeated rows, looking only at ``columns`` (all if none).

    Callers pass the delivery key plus the columns they read: repeated
    deliveries of a key are exact copies, so this equals a whole-row distinct
    while shuffling only the projected columns. Spark aggregates partially
    before the shuffle, so even a key repeated millions of times is collapsed
    map-side and never lands whole on one task. Of a table from
    :func:`with_repeats_marked` only the marked rows are compared.
    """
    marks = [c for c in df.columns if c.startswith(_REPEATED)]
    columns = columns or tuple(c for c in df.columns if c not in marks)
    marks = [m for m in marks if m.removeprefix(_REPEATED) in columns]
    if not marks:
        return df.select(*columns).dropDuplicates()
    single = df.where(~F.col(marks[0])).select(*columns)
    return single.unionByName(df.where(F.col(marks[0])).select(*columns).dropDuplicates())


def with_repeats_marked(df: DataFrame, key: str) -> DataFrame:
    """``df`` with a mark on rows whose ``key`` is repeated, for tables that several reports read.

    The keys are shuffled here once, so that :func:`once` need not shuffle the
    other rows for each report. With too many repeated keys no row is marked.
    """
    counts = df.groupBy(F.col(key).alias("_key")).agg(F.count("*").alias("_n"))
    repeated = cut_lineage(counts.where("_n > 1").select("_key"))
    n, mark = repeated.count(), _REPEATED + key
    if n > SENT_HASHES:
        return df
    if n == 0:
        return df.withColumn(mark, F.lit(False))
    marked = df.join(F.broadcast(repeated.withColumn("_found", F.lit(True))), F.col(key).eqNullSafe(F.col("_key")), "left")
    return marked.withColumn(mark, F.col("_found").isNotNull()).drop("_key", "_found")


def distinct_rows(df: DataFrame) -> DataFrame:
    """``df`` with exactly repeated rows kept once, for wide tables with few repeats.

    All rows are compared by a hash first, so that only those whose hash
    recurs are shuffled whole. With too many of these, all rows are.
    """
    row = F.xxhash64(*df.columns)
    recurs = cut_lineage(df.groupBy(row.alias("_hash")).agg(F.count("*").alias("_n")).where("_n > 1").select("_hash"))
    if recurs.count() > SENT_HASHES:
        return df.dropDuplicates()
    hashes = F.broadcast(recurs)
    single = df.join(hashes, row == F.col("_hash"), "left_anti")
    return single.unionByName(df.join(hashes, row == F.col("_hash"), "left_semi").dropDuplicates())
