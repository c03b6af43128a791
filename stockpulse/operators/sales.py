"""Sales roll-ups.

Revenue reports count each exactly repeated extract line once; the line
detail report keeps the lines as delivered. Sums are partial-aggregated before
their shuffle, so a hot customer, product or category is combined map-side.
Dimension joins are left to adaptive execution: the dimensions grow with the
data, so none is broadcast on faith.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockpulse.operators.loads import once
from stockpulse.schemas import SUM_MONEY


def distinct_lines(sales: DataFrame, *columns: str) -> DataFrame:
    """Sales lines with exact repeats collapsed, reading only ``columns``."""
    return once(sales, "row_id", *columns)


def _revenue(df: DataFrame, key: str) -> DataFrame:
    return df.groupBy(key).agg(F.sum("sales").cast(SUM_MONEY).alias("total_sales"))


def sales_by_customer(sales: DataFrame) -> DataFrame:
    """Revenue per customer name on the line (namesakes merge), highest first."""
    out = _revenue(distinct_lines(sales, "customer_name", "sales"), "customer_name")
    return out.orderBy(F.col("total_sales").desc_nulls_first(), F.col("customer_name").asc_nulls_last())


def sales_by_segment(sales: DataFrame, customers: DataFrame) -> DataFrame:
    """Revenue per segment of the customer dimension (unknown customers drop out)."""
    # Sum per customer first, so the join sees one row per customer, not per line.
    per_customer = distinct_lines(sales, "customer_id", "sales").groupBy("customer_id").agg(
        F.sum("sales").alias("sales"))
    joined = per_customer.join(customers.select("customer_id", "segment"), "customer_id")
    return _revenue(joined, "segment").orderBy(F.col("total_sales").desc_nulls_first(),
                                               F.col("segment").asc_nulls_last())


def sales_by_region(sales: DataFrame) -> DataFrame:
    """Revenue per region copied on the sales line, highest first."""
    out = _revenue(distinct_lines(sales, "region", "sales"), "region")
    return out.orderBy(F.col("total_sales").desc_nulls_first(), F.col("region").asc_nulls_last())


def sales_by_category(sales: DataFrame) -> DataFrame:
    """Revenue per category copied on the sales line (case counts), highest first."""
    out = _revenue(distinct_lines(sales, "category", "sales"), "category")
    return out.orderBy(F.col("total_sales").desc_nulls_first(), F.col("category").asc_nulls_last())


def products_per_category(products: DataFrame) -> DataFrame:
    """Catalogue size per dimension category, largest first."""
    return products.groupBy("category").agg(F.count("product_id").cast("bigint").alias("total_products")).orderBy(
        F.col("total_products").desc(), F.col("category").asc_nulls_last())


def sales_by_year_category(sales: DataFrame, dates: DataFrame, products: DataFrame) -> DataFrame:
    """Revenue per calendar year of the order date and dimension category.

    Lines whose order date is not in the calendar, or whose product id (as
    stored) is not in the dimension, drop out.
    """
    # Sum per year and product first: the product join then sees at most one
    # row per product and year, however many lines a hot product carries.
    cal = F.broadcast(dates.select(F.col("full_date").alias("order_date"), "year_num"))
    per_year = distinct_lines(sales, "order_date", "product_id", "sales").join(cal, "order_date").groupBy(
        "year_num", "product_id").agg(F.sum("sales").alias("sales"))
    joined = per_year.join(products.select("product_id", "category"), "product_id")
    out = joined.groupBy("year_num", "category").agg(F.sum("sales").cast(SUM_MONEY).alias("total_sales"))
    return out.select(F.col("year_num").cast("int"), "category", "total_sales").orderBy(
        "year_num", F.col("total_sales").desc_nulls_first(), F.col("category").asc_nulls_last())


def sales_line_detail(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Every sales line with the dimension's product name and category, largest sale first."""
    joined = sales.select("order_id", "product_id", "quantity", "sales").join(
        products.select("product_id", "product_name", "category"), "product_id")
    return joined.select("order_id", "product_name", "category", "quantity", "sales").orderBy(
        F.col("sales").desc_nulls_first(), "order_id")


def customer_namesakes(customers: DataFrame) -> DataFrame:
    """Customer names held by two or more distinct customer ids."""
    named = customers.where(F.col("customer_name").isNotNull())
    return (named.groupBy("customer_name").agg(F.countDistinct("customer_id").cast("bigint").alias("customer_ids"))
            .where(F.col("customer_ids") >= 2))
