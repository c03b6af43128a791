"""The warehouse as lazily derived DataFrames over a folder of staging tables.

Each property is a logical plan, and Catalyst prunes columns and pushes filters
down to the Parquet scans of whatever a report finally reads. Only the ledger
and its grid of days run a small job when first used: they read the first and
last movement day.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from stockpulse.functions import trimmed
from stockpulse.operators import calendar as cal
from stockpulse.operators import loads
from stockpulse.operators.ledger import (
    StockLedger,
    build_ledger,
    daily_receipts,
    daily_sales,
    grid_days,
    movement_bounds,
)
from stockpulse.schemas import RAW_TABLES
from stockpulse.sources.raw import read_raw_tables


class Warehouse:
    """Typed tables, calendar, date keys and stock ledger derived from staging tables.

    ``raw`` maps each staging table name (``raw_fact_sales`` ...) to a
    DataFrame with the staging schema.
    """

    def __init__(self, spark: SparkSession, raw: Mapping[str, DataFrame]):
        missing = [t for t in RAW_TABLES if t not in raw]
        if missing:
            raise ValueError(f"staging tables missing: {missing}")
        self.spark = spark
        self.raw = raw

    @classmethod
    def from_folder(cls, spark: SparkSession, root: str) -> Warehouse:
        """Staging tables stored as ``<root>/<name>.parquet``."""
        return cls(spark, read_raw_tables(spark, root))

    # ---- typed tables (one row per staging row) ----------------------------
    @cached_property
    def dim_supplier(self) -> DataFrame:
        return loads.load_dim_supplier(self.raw["raw_dim_supplier"])

    @cached_property
    def dim_customer(self) -> DataFrame:
        return loads.load_dim_customer(self.raw["raw_dim_customer"])

    @cached_property
    def dim_product(self) -> DataFrame:
        return loads.load_dim_product(self.raw["raw_dim_product"])

    @cached_property
    def fact_purchase(self) -> DataFrame:
        return loads.load_fact_purchase(self.raw["raw_fact_purchase"])

    @cached_property
    def fact_receipt(self) -> DataFrame:
        return loads.load_fact_receipt(self.raw["raw_fact_receipt"])

    @cached_property
    def fact_sales(self) -> DataFrame:
        return loads.load_fact_sales(self.raw["raw_fact_sales"])

    def typed(self) -> dict[str, DataFrame]:
        """The six typed tables under their warehouse names."""
        return {
            "dim_supplier": self.dim_supplier, "dim_customer": self.dim_customer,
            "dim_product": self.dim_product, "fact_purchase": self.fact_purchase,
            "fact_receipt": self.fact_receipt, "fact_sales": self.fact_sales,
        }

    # ---- calendar and date keys ------------------------------------------
    @cached_property
    def calendar(self) -> DataFrame:
        """The base calendar, 2014-01-01 to 2018-12-31, on which the ledger is built."""
        return cal.calendar_build(self.spark)

    @cached_property
    def calendar_extended(self) -> DataFrame:
        """The base calendar extended to 2019-01-17."""
        return cal.calendar_extend(self.calendar)

    @cached_property
    def sales_keyed(self) -> DataFrame:
        return cal.sales_date_keys(self.fact_sales, self.calendar_extended)

    @cached_property
    def receipts_keyed(self) -> DataFrame:
        return cal.receipt_date_keys(self.fact_receipt, self.calendar_extended)

    # ---- movements and ledger --------------------------------------------
    @cached_property
    def receipts_daily(self) -> DataFrame:
        return daily_receipts(self.fact_receipt)

    @cached_property
    def sales_daily(self) -> DataFrame:
        return daily_sales(self.fact_sales)

    @cached_property
    def bounds(self) -> DataFrame:
        """First and last movement day over all receipts and sales, and their number of rows."""
        return movement_bounds(self.fact_receipt, self.fact_sales)

    @cached_property
    def grid(self) -> DataFrame:
        """Calendar days between the first and last movement: the days of the ledger."""
        return grid_days(self.calendar, *self.bounds.select("lo", "hi").first())

    @cached_property
    def ledger(self) -> StockLedger:
        """Stock intervals of every product, ids matched after trimming."""
        products = self.dim_product.select(trimmed("product_id").alias("product_id"))
        return build_ledger(products, self.receipts_daily, self.sales_daily, self.calendar, self.bounds)

    @cached_property
    def ledger_untrimmed(self) -> StockLedger:
        """Stock intervals with product ids matched exactly as stored."""
        return build_ledger(self.dim_product.select("product_id"),
                            daily_receipts(self.fact_receipt, trim_keys=False),
                            daily_sales(self.fact_sales, trim_keys=False), self.calendar, self.bounds)

    @cached_property
    def snapshot(self) -> DataFrame:
        """The dense daily ledger: one row per product and grid day."""
        return self.ledger.snapshot()

    def keyed_tables(self) -> dict[str, DataFrame]:
        """The warehouse tables but the ledger, facts with their date keys, repeats kept."""
        return self.typed() | {"fact_sales": self.sales_keyed, "fact_receipt": self.receipts_keyed,
                               "dim_date": self.calendar_extended}

    def audit_tables(self) -> dict[str, DataFrame | StockLedger]:
        """The eight warehouse tables the audits check, repeats kept.

        The snapshot comes as its ledger, computed once and checkpointed, as
        several checks read it.
        """
        return self.keyed_tables() | {"fact_inventory_snapshot": self.ledger.materialised()}
