"""Declared schemas of the staging extracts and of the typed warehouse tables.

Staging tables hold money and most dates as text, exactly as the extracts
deliver them. Typed tables carry dates and decimals. The key metadata below
drives the audit jobs in :mod:`stockpulse.operators.quality`.
"""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

S = StringType()
I = IntegerType()
L = LongType()
D = DateType()


def _struct(*cols: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in cols])


RAW_SCHEMAS: dict[str, StructType] = {
    "raw_dim_supplier": _struct(("supplier_id", S), ("supplier_name", S), ("lead_time_days", I)),
    "raw_dim_customer": _struct(
        ("customer_id", S), ("customer_name", S), ("segment", S), ("region", S),
        ("city", S), ("state", S), ("country", S),
    ),
    "raw_dim_product": _struct(
        ("product_id", S), ("product_name", S), ("category", S), ("sub_category", S),
        ("supplier_id", S), ("supplier_name", S), ("default_warehouse_id", S),
        ("lead_time_days", I), ("avg_unit_price", S), ("standard_unit_cost", S),
        ("reorder_point_qty", I), ("target_stock_qty", I),
    ),
    "raw_fact_sales": _struct(
        ("row_id", L), ("order_id", S), ("order_date", S), ("ship_date", S), ("ship_mode", S),
        ("customer_id", S), ("customer_name", S), ("segment", S), ("country", S), ("city", S),
        ("state", S), ("postal_code", S), ("region", S), ("product_id", S), ("category", S),
        ("sub_category", S), ("product_name", S), ("sales", S), ("quantity", I),
        ("actual_qty_sold", I), ("actual_ship_date", S),
    ),
    "raw_fact_purchase": _struct(
        ("purchase_order_id", S), ("product_id", S), ("supplier_id", S), ("supplier_name", S),
        ("order_date", S), ("expected_delivery_date", S), ("order_quantity", I),
        ("unit_cost", S), ("total_cost", S), ("status", S),
    ),
    "raw_fact_receipt": _struct(
        ("receipt_id", S), ("purchase_order_id", S), ("product_id", S), ("warehouse_id", S),
        ("receipt_date", S), ("received_quantity", I), ("receipt_status", S),
    ),
}

RAW_TABLES = tuple(RAW_SCHEMAS)

# Staging table -> typed warehouse table made from it by the matching load job.
TYPED_NAME = {
    "raw_dim_supplier": "dim_supplier",
    "raw_dim_customer": "dim_customer",
    "raw_dim_product": "dim_product",
    "raw_fact_purchase": "fact_purchase",
    "raw_fact_receipt": "fact_receipt",
    "raw_fact_sales": "fact_sales",
}

DIM_DATE_SCHEMA = StructType([
    StructField("date_key", I, False),
    StructField("full_date", D, False),
    StructField("year_num", I, False),
    StructField("quarter_num", I, False),
    StructField("month_num", I, False),
    StructField("month_name", S, False),
    StructField("day_num", I, False),
    StructField("day_name", S, False),
    StructField("week_of_year", I, False),
    StructField("is_weekend", BooleanType(), False),
])

SNAPSHOT_COLUMNS = (
    "snapshot_date", "date_key", "product_id",
    "cumulative_received_qty", "cumulative_sold_qty", "quantity_on_hand",
)

SUM_MONEY = DecimalType(22, 2)

# Primary and unique keys of the warehouse, as (table, key columns).
PRIMARY_KEYS: tuple[tuple[str, tuple[str, ...]], ...] = (
    ("dim_supplier", ("supplier_id",)),
    ("dim_customer", ("customer_id",)),
    ("dim_product", ("product_id",)),
    ("fact_purchase", ("purchase_order_id",)),
    ("fact_receipt", ("receipt_id",)),
    ("fact_sales", ("row_id",)),
    ("dim_date", ("date_key",)),
    ("dim_date", ("full_date",)),
    ("fact_inventory_snapshot", ("snapshot_date", "product_id")),
)

# Columns that must never be NULL, per warehouse table (dim_date and the
# snapshot: every column).
REQUIRED_COLUMNS: tuple[tuple[str, tuple[str, ...]], ...] = (
    ("dim_supplier", ("supplier_id", "supplier_name")),
    ("dim_customer", ("customer_id", "customer_name")),
    ("dim_product", ("product_id", "product_name")),
    ("fact_purchase", ("purchase_order_id", "product_id", "supplier_id")),
    ("fact_receipt", ("receipt_id", "purchase_order_id", "product_id")),
    ("fact_sales", ("row_id", "order_id", "customer_id", "product_id")),
    ("dim_date", tuple(f.name for f in DIM_DATE_SCHEMA.fields)),
    ("fact_inventory_snapshot", SNAPSHOT_COLUMNS),
)

# Foreign keys: (child table, child column, parent table, parent column).
FOREIGN_KEYS: tuple[tuple[str, str, str, str], ...] = (
    ("fact_purchase", "supplier_id", "dim_supplier", "supplier_id"),
    ("fact_purchase", "product_id", "dim_product", "product_id"),
    ("fact_receipt", "purchase_order_id", "fact_purchase", "purchase_order_id"),
    ("fact_receipt", "product_id", "dim_product", "product_id"),
    ("fact_receipt", "receipt_date_key", "dim_date", "date_key"),
    ("fact_sales", "customer_id", "dim_customer", "customer_id"),
    ("fact_sales", "product_id", "dim_product", "product_id"),
    ("fact_sales", "order_date_key", "dim_date", "date_key"),
    ("fact_sales", "ship_date_key", "dim_date", "date_key"),
    ("fact_inventory_snapshot", "date_key", "dim_date", "date_key"),
    ("fact_inventory_snapshot", "product_id", "dim_product", "product_id"),
)

# Orphan checks: (child table, child column, parent table, parent column).
ORPHAN_CHECKS: tuple[tuple[str, str, str, str], ...] = (
    ("fact_sales", "customer_id", "dim_customer", "customer_id"),
    ("fact_sales", "product_id", "dim_product", "product_id"),
    ("fact_purchase", "supplier_id", "dim_supplier", "supplier_id"),
    ("fact_purchase", "product_id", "dim_product", "product_id"),
    ("fact_receipt", "purchase_order_id", "fact_purchase", "purchase_order_id"),
    ("fact_receipt", "product_id", "dim_product", "product_id"),
    ("fact_inventory_snapshot", "date_key", "dim_date", "date_key"),
    ("fact_inventory_snapshot", "product_id", "dim_product", "product_id"),
    ("dim_product", "supplier_id", "dim_supplier", "supplier_id"),
)

# Column pairs whose repeated combinations are listed by the duplicate audit.
DUPLICATE_PAIRS: tuple[tuple[str, str, str], ...] = (
    ("fact_sales", "order_id", "product_id"),
    ("fact_purchase", "purchase_order_id", "product_id"),
    ("fact_receipt", "receipt_id", "product_id"),
    ("dim_product", "product_id", "supplier_id"),
)
