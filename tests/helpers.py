"""Builders of small staging tables for tests. All values are invented."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stockpulse.schemas import RAW_SCHEMAS, RAW_TABLES


def raw_tables(spark: SparkSession, **rows: list[tuple]) -> dict[str, DataFrame]:
    """Six staging tables; those not given are empty."""
    return {t: spark.createDataFrame(rows.get(t, []), RAW_SCHEMAS[t]) for t in RAW_TABLES}


def sale(row_id: int, product: str, day: str, sold: int | None, quantity: int | None = None,
         ship: str | None = "same", customer: str = "CU-0000001", amount: str | None = "$10.00",
         order_id: str | None = None, category: str = "X") -> tuple:
    """A sales line ordered on ISO ``day`` (stored day first), shipped the same day by default."""
    y, m, d = day.split("-")
    shipped = day if ship == "same" else ship
    return (row_id, order_id or f"US-{y}-{row_id:07d}", f"{d}/{m}/{y}", day, "Standard", customer, "Ann Example",
            "Consumer", "United States", "Town", "State", "01040", "East", product, category, "Sub",
            f"Product {product.strip()}", amount, quantity if quantity is not None else (sold or 1), sold, shipped)


def receipt(rid: int, product: str, day: str, qty: int | None, po: str = "PO-00000000001") -> tuple:
    return (f"RC-{rid:011d}", po, product, "WH-01", day, qty, "Complete")


def product(pid: str, category: str | None, supplier: str | None = "SPL-OFF-100") -> tuple:
    return (pid, f"Product {pid.strip()}", category, "Sub", supplier, "Supplier", "WH-01", 7, "$1.00", "$0.50", 1, 2)
