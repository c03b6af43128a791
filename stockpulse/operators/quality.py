"""Data-quality audits of the warehouse.

The warehouse is a set of immutable Parquet tables, so keys are not enforced
on write; these jobs check them instead and return violation counts (the
build refuses to hide a violation, it publishes and reports it). Every audit
is a distributed aggregate or anti join: no key list is collected.

``tables`` is a mapping from warehouse table name to DataFrame. The stock
snapshot may also be given as its :class:`StockLedger`: the orphan, foreign-key
and not-null audits then count on intervals, without a row per product and day.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockpulse.functions import trimmed
from stockpulse.operators.ledger import StockLedger
from stockpulse.schemas import (
    DUPLICATE_PAIRS,
    FOREIGN_KEYS,
    ORPHAN_CHECKS,
    PRIMARY_KEYS,
    REQUIRED_COLUMNS,
)


def _union_all(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def _value_counts(table: DataFrame | StockLedger, column: str) -> DataFrame:
    """``v`` and ``n``: each value of a column and how many rows hold it."""
    if isinstance(table, StockLedger):
        return table.value_counts(column)
    return table.groupBy(F.col(column).alias("v")).agg(F.count(F.lit(1)).alias("n"))


def orphan_keys(child: DataFrame | StockLedger, column: str, parent: DataFrame, key: str, check_name: str) -> DataFrame:
    """Distinct child values with no parent row; a NULL child value is one orphan row."""
    values = _value_counts(child, column).select("v")
    parents = parent.select(F.col(key).alias("v")).distinct()
    missing = values.join(parents, "v", "left_anti")
    return missing.select(F.lit(check_name).alias("check_name"), F.col("v").cast("string").alias("orphan_key"))


def orphan_audit(tables: Mapping[str, DataFrame | StockLedger],
                 checks: Iterable[tuple[str, str, str, str]] = ORPHAN_CHECKS) -> DataFrame:
    """All orphan checks, named ``child.column``."""
    return _union_all([orphan_keys(tables[c], col, tables[p], key, f"{c}.{col}") for c, col, p, key in checks])


def foreign_key_audit(tables: Mapping[str, DataFrame | StockLedger],
                      keys: Iterable[tuple[str, str, str, str]] = FOREIGN_KEYS) -> DataFrame:
    """Per foreign key: child rows (repeats included) whose non-NULL value has no parent.

    Child values are counted per distinct value first, so the anti join only
    shuffles distinct values, however large the child table is.
    """
    parts = []
    for child, col, parent, key in keys:
        counts = _value_counts(tables[child], col).where("v is not null")
        parents = tables[parent].select(F.col(key).alias("v")).distinct()
        missing = counts.join(parents, "v", "left_anti")
        parts.append(missing.agg(F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("violations"))
                     .select(F.lit(f"{child}.{col}").alias("constraint_name"), "violations"))
    return _union_all(parts)


def primary_key_audit(tables: Mapping[str, DataFrame],
                      keys: Iterable[tuple[str, tuple[str, ...]]] = PRIMARY_KEYS) -> DataFrame:
    """Per key: distinct key values (no NULL part) that occur on more than one row."""
    parts = []
    for table, cols in keys:
        df = tables[table]
        present = df
        for c in cols:
            present = present.where(F.col(c).isNotNull())
        repeated = present.groupBy(*cols).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1)
        parts.append(repeated.agg(F.count(F.lit(1)).cast("bigint").alias("violations")).select(
            F.lit(table).alias("table_name"), F.lit(",".join(cols)).alias("key_columns"), "violations"))
    return _union_all(parts)


def not_null_audit(tables: Mapping[str, DataFrame | StockLedger],
                   required: Iterable[tuple[str, tuple[str, ...]]] = REQUIRED_COLUMNS) -> DataFrame:
    """NULL counts of required columns: one scan per table, then unpivoted."""
    parts = []
    for table, cols in required:
        rows = tables[table]
        counts = rows.null_counts(cols) if isinstance(rows, StockLedger) else rows.agg(*[
            F.count_if(F.col(c).isNull()).cast("bigint").alias(c) for c in cols])
        long = counts.unpivot([], list(cols), "column_name", "violations")
        parts.append(long.select(F.lit(table).alias("table_name"), "column_name", "violations"))
    return _union_all(parts)


def duplicate_keys(df: DataFrame, first: str, second: str, check_name: str) -> DataFrame:
    """Combinations of two columns seen on more than one row (NULL groups with NULL)."""
    return (df.groupBy(F.col(first).alias("key1"), F.col(second).alias("key2"))
            .agg(F.count(F.lit(1)).cast("bigint").alias("n")).where(F.col("n") > 1)
            .select(F.lit(check_name).alias("check_name"), F.col("key1").cast("string"),
                    F.col("key2").cast("string"), "n"))


def duplicate_audit(tables: Mapping[str, DataFrame],
                    pairs: Iterable[tuple[str, str, str]] = DUPLICATE_PAIRS) -> DataFrame:
    """The four duplicate checks, named ``table(first,second)``."""
    return _union_all([duplicate_keys(tables[t], a, b, f"{t}({a},{b})") for t, a, b in pairs])


def missing_date_keys(sales_keyed: DataFrame, receipts_keyed: DataFrame) -> DataFrame:
    """Rows left without a calendar key; a NULL actual ship date is excused."""
    s = sales_keyed.agg(
        F.count_if(F.col("order_date_key").isNull()).cast("bigint").alias("missing_order_date_key"),
        F.count_if(F.col("actual_ship_date").isNotNull() & F.col("ship_date_key").isNull())
        .cast("bigint").alias("missing_ship_date_key"))
    r = receipts_keyed.agg(F.count_if(F.col("receipt_date_key").isNull()).cast("bigint")
                           .alias("missing_receipt_date_key"))
    return s.crossJoin(r)


def date_coverage(columns: Iterable[tuple[str, DataFrame, str]]) -> DataFrame:
    """First and last non-NULL date of each (source name, DataFrame, column)."""
    return _union_all([
        df.agg(F.min(col).alias("min_date"), F.max(col).alias("max_date")).select(
            F.lit(name).alias("source"), "min_date", "max_date")
        for name, df, col in columns])


def raw_date_text_range(raw_sales: DataFrame) -> DataFrame:
    """Smallest and largest unparsed order-date text, in text (code point) order."""
    return raw_sales.agg(F.min("order_date").alias("min_text"), F.max("order_date").alias("max_text"))


def padded_key_counts(columns: Iterable[tuple[str, DataFrame, str]]) -> DataFrame:
    """Per (table name, DataFrame, id column): rows whose value carries surrounding
    white space, and trimmed values that come from two or more stored values.

    One grouped pass per column: rows are counted per stored value (partial
    aggregation before the shuffle), and both figures come from those counts.
    """
    parts = []
    for table, df, col in columns:
        per_value = (df.where(F.col(col).isNotNull()).groupBy(F.col(col).alias("v"))
                     .agg(F.count(F.lit(1)).alias("n")).withColumn("t", trimmed("v")))
        padded = per_value.agg(F.coalesce(F.sum(F.when(F.col("v") != F.col("t"), F.col("n"))), F.lit(0))
                               .cast("bigint").alias("padded_rows"))
        variants = per_value.groupBy("t").agg(F.count(F.lit(1)).alias("k"))
        colliding = variants.agg(F.count_if(F.col("k") >= 2).cast("bigint").alias("colliding_ids"))
        parts.append(padded.crossJoin(colliding).select(
            F.lit(table).alias("table_name"), F.lit(col).alias("column_name"), "padded_rows", "colliding_ids"))
    return _union_all(parts)


def approx_column_cardinality(tables: Mapping[str, DataFrame], lg_config_k: int = 16,
                              exact_below: int = 2000) -> DataFrame:
    """Approximate distinct count and exact NULL count of every column of every table.

    One pass per table builds a DataSketches HLL sketch per column
    (``hll_sketch_agg``; with ``lg_config_k=16`` the relative standard error
    is about 0.4%, so 5% is over ten standard errors). Each sketch is a single
    binary value, merged map-side, so the pass stays narrow however many
    columns a table has. Columns whose estimate is at most ``exact_below`` are
    then counted exactly in one more pass per table, with value sets whose
    size the estimate bounds. Only the per-column figures reach the Spark driver.
    """
    spark = next(iter(tables.values())).sparkSession
    rows: list[tuple[str, str, float, int]] = []
    for table, df in tables.items():
        cols = df.columns
        aggs = []
        for i, c in enumerate(cols):
            aggs.append(F.hll_sketch_estimate(F.hll_sketch_agg(F.col(c), lg_config_k)).alias(f"d{i}"))
            aggs.append(F.count_if(F.col(c).isNull()).alias(f"n{i}"))
        wide = df.agg(*aggs).first()
        small = [i for i in range(len(cols)) if wide[f"d{i}"] <= exact_below]
        exact = {}
        if small:
            got = df.agg(*[F.size(F.collect_set(F.col(cols[i]))).alias(f"e{i}") for i in small]).first()
            exact = {i: got[f"e{i}"] for i in small}
        for i, c in enumerate(cols):
            est = exact.get(i, wide[f"d{i}"])
            rows.append((table, c, float(est), int(wide[f"n{i}"])))
    return spark.createDataFrame(
        rows, "table_name string, column_name string, distinct_estimate double, null_count bigint")


def sales_line_quarantine(sales: DataFrame, customers: DataFrame, products: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split typed sales lines (each row_id once) into clean lines and (row_id, reason) rows.

    Reasons: unknown_customer (exact id), unknown_product (trimmed ids),
    missing_amount, missing_units. A line with several faults gets one row
    per reason; clean lines plus distinct quarantined row_ids cover every line.
    """
    lines = sales.dropDuplicates(["row_id"])
    cust = customers.select(F.col("customer_id").alias("c_id")).distinct().withColumn("c_known", F.lit(True))
    prod = (products.select(trimmed("product_id").alias("p_id")).distinct().withColumn("p_known", F.lit(True)))
    checked = (lines.join(cust, lines.customer_id == cust.c_id, "left")
               .join(prod, trimmed(lines.product_id) == prod.p_id, "left"))
    reasons = F.array_compact(F.array(
        F.when(F.col("c_known").isNull(), F.lit("unknown_customer")),
        F.when(F.col("p_known").isNull(), F.lit("unknown_product")),
        F.when(F.col("sales").isNull(), F.lit("missing_amount")),
        F.when(F.col("actual_qty_sold").isNull(), F.lit("missing_units")),
    ))
    tagged = checked.select(*[lines[c] for c in lines.columns], reasons.alias("reasons"))
    clean = tagged.where(F.size("reasons") == 0).drop("reasons")
    quarantine = tagged.where(F.size("reasons") > 0).select("row_id", F.explode("reasons").alias("reason"))
    return clean, quarantine
