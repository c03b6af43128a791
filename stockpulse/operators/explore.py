"""Inspection helpers: previews, row counts, lookups and column domains."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def table_preview(df: DataFrame, n: int = 10, order_by: Iterable[str | Column] | None = None) -> DataFrame:
    """The first ``n`` rows, in key order when ``order_by`` is given."""
    return (df.orderBy(*order_by) if order_by else df).limit(n)


def row_counts(tables: Iterable[tuple[str, DataFrame]]) -> DataFrame:
    """One row per (name, DataFrame): its row count, repeated and NULL rows included."""
    parts = [df.agg(F.count(F.lit(1)).cast("bigint").alias("row_count")).select(
        F.lit(name).alias("table_name"), "row_count") for name, df in tables]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def order_lookup(sales: DataFrame, order_id: str, product_id: str | None = None) -> DataFrame:
    """All lines of one order (exact match), optionally of one product.

    The equality filters reach the Parquet scan as pushed filters, so row
    groups whose statistics exclude the order are skipped.
    """
    out = sales.where(F.col("order_id") == F.lit(order_id))
    if product_id is not None:
        out = out.where(F.col("product_id") == F.lit(product_id))
    return out


def distinct_values(df: DataFrame, column: str) -> DataFrame:
    """The domain of one column, values exactly as stored (NULL is one row)."""
    return df.select(F.col(column).cast("string").alias("value")).distinct()
