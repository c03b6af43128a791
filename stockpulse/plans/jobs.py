"""Report jobs over a folder of staging tables.

Each job takes a SparkSession and the folder holding the six staging tables
(``<root>/raw_*.parquet``) and returns a DataFrame. Loads store their table
first, replacing its earlier content, and return what is stored. Reports leave
it to the caller to collect, show or write them; those on the stock ledger read
the first and last movement day when they are called. Parameters default to the
values the reports use in production.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockpulse.functions import trimmed
from stockpulse.operators import calendar as cal
from stockpulse.operators import customers, demand, explore, planning, quality, sales, stock, supply
from stockpulse.operators.ledger import stock_intervals as _stock_intervals
from stockpulse.plans.warehouse import Warehouse
from stockpulse.schemas import RAW_TABLES, SUM_MONEY, TYPED_NAME
from stockpulse.session import default_location
from stockpulse.sources.raw import read_raw
from stockpulse.sources.tables import read_table, table_append, table_exists, table_replace


def _wh(spark: SparkSession, root: str) -> Warehouse:
    return Warehouse.from_folder(spark, root)


def _stored(spark: SparkSession, root: str, table: str, rows: DataFrame) -> DataFrame:
    """``rows`` as the new content of a stored table; a value that does not parse leaves the earlier content."""
    return table_replace(rows, f"{default_location(spark, 'loads', root)}/{table}")


# ---- loads -----------------------------------------------------------------

def load_dim_supplier(spark: SparkSession, root: str) -> DataFrame:
    """Typed supplier dimension."""
    return _stored(spark, root, "dim_supplier", _wh(spark, root).dim_supplier)


def load_dim_customer(spark: SparkSession, root: str) -> DataFrame:
    """Typed customer dimension."""
    return _stored(spark, root, "dim_customer", _wh(spark, root).dim_customer)


def load_dim_product(spark: SparkSession, root: str) -> DataFrame:
    """Typed product dimension with cleaned prices."""
    return _stored(spark, root, "dim_product", _wh(spark, root).dim_product)


def load_fact_purchase(spark: SparkSession, root: str) -> DataFrame:
    """Typed purchase orders."""
    return _stored(spark, root, "fact_purchase", _wh(spark, root).fact_purchase)


def load_fact_receipt(spark: SparkSession, root: str) -> DataFrame:
    """Typed receipts."""
    return _stored(spark, root, "fact_receipt", _wh(spark, root).fact_receipt)


def load_fact_sales(spark: SparkSession, root: str) -> DataFrame:
    """Typed sales lines."""
    return _stored(spark, root, "fact_sales", _wh(spark, root).fact_sales)


def row_counts(spark: SparkSession, root: str) -> DataFrame:
    """Row counts of the six staging tables and the typed tables made from them."""
    wh = _wh(spark, root)
    typed = wh.typed()
    pairs = [(t, wh.raw[t]) for t in RAW_TABLES] + [(TYPED_NAME[t], typed[TYPED_NAME[t]]) for t in RAW_TABLES]
    return explore.row_counts(pairs)


def order_lookup(spark: SparkSession, root: str, order_id: str = "US-2015-0000000",
                 product_id: str | None = None) -> DataFrame:
    """All typed lines of one order, optionally of one product."""
    return explore.order_lookup(_wh(spark, root).fact_sales, order_id, product_id)


def distinct_values(spark: SparkSession, root: str, table: str = "raw_dim_customer",
                    column: str = "segment") -> DataFrame:
    """Domain of one column of a staging table."""
    return explore.distinct_values(read_raw(spark, root, table), column)


# ---- calendar keys ---------------------------------------------------------

def sales_date_keys(spark: SparkSession, root: str) -> DataFrame:
    """Typed sales lines with order and actual-ship date keys."""
    return _stored(spark, root, "fact_sales_keyed", _wh(spark, root).sales_keyed)


def receipt_date_keys(spark: SparkSession, root: str) -> DataFrame:
    """Typed receipts with the receipt date key."""
    return _stored(spark, root, "fact_receipt_keyed", _wh(spark, root).receipts_keyed)


# ---- movements and ledger --------------------------------------------------

def daily_receipts(spark: SparkSession, root: str) -> DataFrame:
    """Units received per product and receipt day."""
    return _wh(spark, root).receipts_daily


def daily_sales(spark: SparkSession, root: str) -> DataFrame:
    """Units shipped per product and order day."""
    return _wh(spark, root).sales_daily


def calendar_product_grid(spark: SparkSession, root: str) -> DataFrame:
    """Every product on every grid day."""
    wh = _wh(spark, root)
    products = wh.dim_product.select(trimmed("product_id").alias("product_id")).where("product_id is not null").distinct()
    return products.crossJoin(F.broadcast(wh.grid.select("full_date", "date_key"))).select("full_date", "date_key", "product_id")


def inventory_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """The daily stock ledger (product ids matched after trimming)."""
    return _wh(spark, root).snapshot


def inventory_snapshot_untrimmed(spark: SparkSession, root: str) -> DataFrame:
    """The daily stock ledger with product ids matched exactly as stored."""
    return _wh(spark, root).ledger_untrimmed.snapshot()


def stock_intervals(spark: SparkSession, root: str) -> DataFrame:
    """The ledger as maximal runs of unchanged balances per product."""
    return _stock_intervals(_wh(spark, root).ledger)


def snapshot_head(spark: SparkSession, root: str, n: int = 20) -> DataFrame:
    """First ``n`` ledger rows by date, then product."""
    return stock.snapshot_head(_wh(spark, root).ledger, n)


def active_snapshot_rows(spark: SparkSession, root: str, n: int = 50) -> DataFrame:
    """First ``n`` ledger rows where anything has happened."""
    return stock.active_snapshot_rows(_wh(spark, root).ledger, n)


def active_snapshot_count(spark: SparkSession, root: str) -> DataFrame:
    """Number of ledger rows where anything has happened."""
    return stock.active_snapshot_count(_wh(spark, root).ledger)


def product_stock_history(spark: SparkSession, root: str, product_id: str = "OFF-PA-10000000",
                          n: int = 50) -> DataFrame:
    """One product's first ``n`` ledger days."""
    return stock.product_stock_history(_wh(spark, root).ledger, product_id, n)


def daily_total_inventory(spark: SparkSession, root: str) -> DataFrame:
    """Net units on hand across products per day."""
    return stock.daily_total_inventory(_wh(spark, root).ledger)


def negative_inventory(spark: SparkSession, root: str) -> DataFrame:
    """Ledger rows with a negative balance."""
    return stock.negative_inventory(_wh(spark, root).ledger)


def latest_inventory(spark: SparkSession, root: str) -> DataFrame:
    """Every product's balance on the last ledger day."""
    return stock.latest_inventory(_wh(spark, root).ledger)


def zero_stock_rows(spark: SparkSession, root: str) -> DataFrame:
    """Ledger rows with exactly zero on hand."""
    return stock.zero_stock_rows(_wh(spark, root).ledger)


def year_end_inventory(spark: SparkSession, root: str) -> DataFrame:
    """Units on hand per category on each year's last ledger day."""
    wh = _wh(spark, root)
    return stock.year_end_inventory(wh.ledger, wh.dim_product)


def month_end_inventory(spark: SparkSession, root: str) -> DataFrame:
    """Units on hand per category on each month's last ledger day."""
    wh = _wh(spark, root)
    return stock.month_end_inventory(wh.ledger, wh.dim_product)


# ---- stock KPIs ------------------------------------------------------------

def on_hand_by_product(spark: SparkSession, root: str) -> DataFrame:
    """Received minus sold per product as the pairwise fact join inflates it."""
    wh = _wh(spark, root)
    return stock.on_hand_by_product(wh.dim_product, wh.fact_receipt, wh.fact_sales)


def on_hand_by_product_corrected(spark: SparkSession, root: str) -> DataFrame:
    """True received minus sold per product."""
    wh = _wh(spark, root)
    return stock.on_hand_by_product(wh.dim_product, wh.fact_receipt, wh.fact_sales, corrected=True)


def stockout_days(spark: SparkSession, root: str) -> DataFrame:
    """Stockout days per dimension product."""
    wh = _wh(spark, root)
    return stock.stockout_days(wh.ledger, wh.dim_product)


def stockout_days_by_year(spark: SparkSession, root: str) -> DataFrame:
    """Stockout days per product and year."""
    wh = _wh(spark, root)
    return stock.stockout_days_by_year(wh.ledger, wh.dim_product)


def avg_stockout_days(spark: SparkSession, root: str) -> DataFrame:
    """Mean stockout days per product over all products."""
    wh = _wh(spark, root)
    return stock.avg_stockout_days(wh.ledger, wh.dim_product)


def avg_stockout_by_year(spark: SparkSession, root: str) -> DataFrame:
    """Mean stockout days per product for each year."""
    return stock.avg_stockout_by_year(stockout_days_by_year(spark, root))


def avg_stockout_by_category_year(spark: SparkSession, root: str) -> DataFrame:
    """Mean stockout days per product by category and year."""
    return stock.avg_stockout_by_category_year(stockout_days_by_year(spark, root))


def chronic_stockouts(spark: SparkSession, root: str, threshold: int = 15) -> DataFrame:
    """Products out of stock on more than ``threshold`` days, per category and year."""
    return stock.chronic_stockouts(stockout_days_by_year(spark, root), threshold)


def stockout_episodes(spark: SparkSession, root: str) -> DataFrame:
    """Runs of consecutive stockout days per product."""
    return stock.stockout_episodes(_wh(spark, root).ledger)


def days_of_inventory(spark: SparkSession, root: str, year: int = 2015) -> DataFrame:
    """Overstock ranking: 31 December stock over mean daily shipments of the year."""
    wh = _wh(spark, root)
    return stock.days_of_inventory(wh.ledger, wh.fact_sales, wh.dim_product, year)


def inventory_turnover(spark: SparkSession, root: str) -> DataFrame:
    """Turnover in unit-days over mean on hand."""
    return stock.inventory_turnover(_wh(spark, root).ledger)


def inventory_turnover_corrected(spark: SparkSession, root: str) -> DataFrame:
    """Units sold in the period over mean on hand."""
    return stock.inventory_turnover(_wh(spark, root).ledger, corrected=True)


def product_kpi_summary(spark: SparkSession, root: str) -> DataFrame:
    """One row per product with end balance, stockout days, turnover and days of cover."""
    wh = _wh(spark, root)
    ledger = wh.ledger.materialised()
    return stock.product_kpi_summary(
        wh.dim_product, ledger, stock.stockout_days(ledger, wh.dim_product),
        stock.inventory_turnover(ledger),
        stock.days_of_inventory(ledger, wh.fact_sales, wh.dim_product, 2015))


def snapshot_ledger_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Products whose last ledger balance differs from all-time receipts minus sales."""
    wh = _wh(spark, root)
    return stock.snapshot_ledger_reconciliation(wh.ledger, wh.dim_product, wh.receipts_daily, wh.sales_daily)


def daily_category_movements(spark: SparkSession, root: str) -> DataFrame:
    """Units in and out per category and day."""
    wh = _wh(spark, root)
    return stock.daily_category_movements(wh.receipts_daily, wh.sales_daily, wh.dim_product)


def reorder_point_breaches(spark: SparkSession, root: str) -> DataFrame:
    """Days each product spent below its reorder point, and the first such day."""
    wh = _wh(spark, root)
    return stock.reorder_point_breaches(wh.ledger, wh.dim_product)


# ---- purchasing ------------------------------------------------------------

def supplier_lead_time_performance(spark: SparkSession, root: str) -> DataFrame:
    """Per supplier: orders received on time or late, mean days late, mean lead time."""
    wh = _wh(spark, root)
    return supply.supplier_lead_time_performance(wh.fact_purchase, wh.fact_receipt)


def purchase_receipt_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Per purchase order: ordered versus received units and fill state."""
    wh = _wh(spark, root)
    return supply.purchase_receipt_reconciliation(wh.fact_purchase, wh.fact_receipt)


# ---- sales -----------------------------------------------------------------

def sales_by_customer(spark: SparkSession, root: str) -> DataFrame:
    """Revenue per customer name."""
    return sales.sales_by_customer(_wh(spark, root).fact_sales)


def sales_by_segment(spark: SparkSession, root: str) -> DataFrame:
    """Revenue per dimension segment."""
    wh = _wh(spark, root)
    return sales.sales_by_segment(wh.fact_sales, wh.dim_customer)


def sales_by_region(spark: SparkSession, root: str) -> DataFrame:
    """Revenue per region on the line."""
    return sales.sales_by_region(_wh(spark, root).fact_sales)


def sales_by_category(spark: SparkSession, root: str) -> DataFrame:
    """Revenue per category on the line."""
    return sales.sales_by_category(_wh(spark, root).fact_sales)


def products_per_category(spark: SparkSession, root: str) -> DataFrame:
    """Catalogue size per category."""
    return sales.products_per_category(_wh(spark, root).dim_product)


def sales_by_year_category(spark: SparkSession, root: str) -> DataFrame:
    """Revenue per order year and dimension category."""
    wh = _wh(spark, root)
    return sales.sales_by_year_category(wh.fact_sales, wh.calendar_extended, wh.dim_product)


def sales_line_detail(spark: SparkSession, root: str) -> DataFrame:
    """Every sales line with product name and category."""
    wh = _wh(spark, root)
    return sales.sales_line_detail(wh.fact_sales, wh.dim_product)


def customer_namesakes(spark: SparkSession, root: str) -> DataFrame:
    """Customer names held by more than one customer id."""
    return sales.customer_namesakes(_wh(spark, root).dim_customer)


def category_year_scorecard(spark: SparkSession, root: str, threshold: int = 15) -> DataFrame:
    """Revenue, mean stockout days and chronic-stockout products per category and year."""
    wh = _wh(spark, root)
    revenue = sales.sales_by_year_category(wh.fact_sales, wh.calendar_extended, wh.dim_product).select(
        "category", F.col("year_num").alias("year"), "total_sales")
    by_year = stock.stockout_days_by_year(wh.ledger.materialised(), wh.dim_product)
    avg = stock.avg_stockout_by_category_year(by_year)
    chronic = stock.chronic_stockouts(by_year, threshold)
    chronic = chronic.select("category", "year", F.col(chronic.columns[-1]).alias("chronic_products"))
    # Categories can be NULL, so the joins compare them null-safely.
    r, a = revenue.alias("r"), avg.alias("a")
    keyed = r.join(a, (F.col("r.year") == F.col("a.year")) & F.col("r.category").eqNullSafe(F.col("a.category")),
                   "full").select(
        F.when(F.col("r.year").isNotNull(), F.col("r.category")).otherwise(F.col("a.category")).alias("category"),
        F.coalesce(F.col("r.year"), F.col("a.year")).alias("year"), "total_sales", "avg_stockout_days")
    keyed = keyed.alias("k").join(
        chronic.alias("c"),
        (F.col("k.year") == F.col("c.year")) & F.col("k.category").eqNullSafe(F.col("c.category")), "left")
    return keyed.select(F.col("k.category").alias("category"), F.col("k.year").cast("int").alias("year"),
                        F.col("k.total_sales").cast(SUM_MONEY).alias("total_sales"),
                        F.col("k.avg_stockout_days").alias("avg_stockout_days"),
                        F.coalesce(F.col("c.chronic_products"), F.lit(0)).cast("bigint").alias("chronic_products"))


# ---- audits ----------------------------------------------------------------

def orphan_keys(spark: SparkSession, root: str) -> DataFrame:
    """Distinct child keys with no parent, for nine parent-child pairs."""
    return quality.orphan_audit(_wh(spark, root).audit_tables())


def foreign_key_audit(spark: SparkSession, root: str) -> DataFrame:
    """Violation counts of the eleven foreign keys."""
    return quality.foreign_key_audit(_wh(spark, root).audit_tables())


def primary_key_audit(spark: SparkSession, root: str) -> DataFrame:
    """Repeated primary and unique key values per table.

    Of the ledger only overlapping intervals are expanded: no other can repeat a product and day.
    """
    wh = _wh(spark, root)
    shared = wh.ledger.expand(wh.ledger.overlapping())
    return quality.primary_key_audit(wh.keyed_tables() | {"fact_inventory_snapshot": shared})


def not_null_audit(spark: SparkSession, root: str) -> DataFrame:
    """NULL counts of required columns."""
    return quality.not_null_audit(_wh(spark, root).audit_tables())


def duplicate_keys(spark: SparkSession, root: str) -> DataFrame:
    """Key pairs seen on more than one row."""
    return quality.duplicate_audit(_wh(spark, root).keyed_tables())


def missing_date_keys(spark: SparkSession, root: str) -> DataFrame:
    """Rows without calendar keys when looked up in the base calendar."""
    wh = _wh(spark, root)
    return quality.missing_date_keys(cal.sales_date_keys(wh.fact_sales, wh.calendar),
                                     cal.receipt_date_keys(wh.fact_receipt, wh.calendar))


def date_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Date range of the calendar, the ledger and each business date column."""
    wh = _wh(spark, root)
    # Every product has a ledger row on every grid day, so the days that the movements span are the ledger's.
    any_product = wh.dim_product.where("product_id is not null").select(F.lit(1)).limit(1)
    snap = wh.grid.select(F.col("full_date").alias("snapshot_date")).crossJoin(any_product)
    return quality.date_coverage([
        ("dim_date", wh.calendar_extended, "full_date"),
        ("fact_inventory_snapshot", snap, "snapshot_date"),
        ("order_date", wh.fact_sales, "order_date"),
        ("actual_ship_date", wh.fact_sales, "actual_ship_date"),
        ("receipt_date", wh.fact_receipt, "receipt_date"),
    ])


def raw_date_text_range(spark: SparkSession, root: str) -> DataFrame:
    """Text range of the unparsed order dates."""
    return quality.raw_date_text_range(read_raw(spark, root, "raw_fact_sales"))


def padded_key_counts(spark: SparkSession, root: str) -> DataFrame:
    """Key values carrying surrounding white space, per table and id column."""
    raw = _wh(spark, root).raw
    return quality.padded_key_counts([
        ("raw_fact_sales", raw["raw_fact_sales"], "customer_id"),
        ("raw_fact_sales", raw["raw_fact_sales"], "product_id"),
        ("raw_fact_receipt", raw["raw_fact_receipt"], "purchase_order_id"),
        ("raw_fact_receipt", raw["raw_fact_receipt"], "product_id"),
        ("raw_fact_purchase", raw["raw_fact_purchase"], "product_id"),
        ("raw_fact_purchase", raw["raw_fact_purchase"], "supplier_id"),
        ("raw_dim_product", raw["raw_dim_product"], "product_id"),
        ("raw_dim_product", raw["raw_dim_product"], "supplier_id"),
        ("raw_dim_customer", raw["raw_dim_customer"], "customer_id"),
    ])


def approx_column_cardinality(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct and exact NULL counts of every staging column."""
    return quality.approx_column_cardinality(_wh(spark, root).raw)


def sales_line_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Sales lines failing validation, one row per line and reason; stores these and the clean lines."""
    wh = _wh(spark, root)
    clean, failing = quality.sales_line_quarantine(wh.fact_sales, wh.dim_customer, wh.dim_product)
    _stored(spark, root, "fact_sales_clean", clean)
    return _stored(spark, root, "fact_sales_quarantine", failing)


def table_preview(spark: SparkSession, root: str, table: str = "fact_sales", n: int = 10) -> DataFrame:
    """A few whole rows of a typed table."""
    return explore.table_preview(_wh(spark, root).typed()[table], n)


# ---- buying, valuation and planning ----------------------------------------

def warehouse_receipt_mix(spark: SparkSession, root: str) -> DataFrame:
    """Units received per warehouse and month, by receipt status."""
    return planning.warehouse_receipt_mix(_wh(spark, root).fact_receipt)


def order_service_level(spark: SparkSession, root: str) -> DataFrame:
    """Order lines shipped in full and on time, per order month and ship mode."""
    return planning.order_service_level(_wh(spark, root).fact_sales)


def stockout_lost_sales(spark: SparkSession, root: str) -> DataFrame:
    """Units ordered and their value on stockout days, per product and month."""
    wh = _wh(spark, root)
    return planning.stockout_lost_sales(wh.ledger, wh.fact_sales)


def replenishment_plan(spark: SparkSession, root: str) -> DataFrame:
    """What to buy now, from whom and for how much."""
    wh = _wh(spark, root)
    return planning.replenishment_plan(wh.dim_product, wh.fact_receipt, wh.fact_sales, wh.fact_purchase)


def stockout_causes(spark: SparkSession, root: str) -> DataFrame:
    """Every run of stockout days with the purchase order that ended it and the days it came late."""
    wh = _wh(spark, root)
    return supply.stockout_causes(wh.ledger, wh.fact_receipt, wh.fact_purchase)


def cost_of_goods_sold(spark: SparkSession, root: str) -> DataFrame:
    """Revenue and first-in-first-out cost of units shipped, per product and month."""
    wh = _wh(spark, root)
    return planning.cost_of_goods_sold(wh.fact_sales, wh.fact_receipt, wh.fact_purchase)


def stock_age_and_value(spark: SparkSession, root: str) -> DataFrame:
    """Receipts with units still in stock, their age and purchase value."""
    wh = _wh(spark, root)
    return planning.stock_age_and_value(wh.fact_sales, wh.fact_receipt, wh.fact_purchase)


def demand_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Units expected to be ordered per product in the next three months, and in the last three as if unseen."""
    wh = _wh(spark, root)
    return planning.demand_forecast(wh.dim_product, wh.fact_sales)


def calendar_catch_up(spark: SparkSession, root: str) -> DataFrame:
    """The stored calendar, after the days that the facts' dates need were added to it."""
    wh = _wh(spark, root)
    location = f"{default_location(spark, 'loads', root)}/dim_date"
    stored = read_table(spark, location) if table_exists(spark, location) else table_replace(wh.calendar, location)
    missing = cal.missing_days(stored, [(wh.fact_sales, "order_date"), (wh.fact_sales, "actual_ship_date"),
                                        (wh.fact_receipt, "receipt_date")])
    return stored if missing is None else table_append(missing, location)


# ---- customers and demand ----------------------------------------------------

def customer_retention(spark: SparkSession, root: str) -> DataFrame:
    """Share of customers still buying after so many days since their first order."""
    return demand.customer_retention(_wh(spark, root).fact_sales)


def customer_history(spark: SparkSession, root: str) -> DataFrame:
    """Each customer's details over time, recovered from their sales lines."""
    return demand.customer_history(_wh(spark, root).fact_sales)


def customer_master(spark: SparkSession, root: str) -> DataFrame:
    """Customers kept under several ids put together, with their revenue."""
    wh = _wh(spark, root)
    return customers.customer_master(wh.dim_customer, wh.fact_sales)


def product_abc_classes(spark: SparkSession, root: str) -> DataFrame:
    """The catalogue by revenue: the few products that bring most of it, the middle and the rest."""
    wh = _wh(spark, root)
    return demand.product_abc_classes(wh.dim_product, wh.fact_sales)


def safety_stock(spark: SparkSession, root: str) -> DataFrame:
    """Stock that covers demand during 95% of the waits for a delivery, per product."""
    wh = _wh(spark, root)
    return demand.safety_stock(wh.fact_purchase, wh.fact_receipt, wh.fact_sales)


def demand_shifts(spark: SparkSession, root: str) -> DataFrame:
    """When each product's monthly demand moved to a lasting new level."""
    return demand.demand_shifts(_wh(spark, root).fact_sales)


def products_bought_together(spark: SparkSession, root: str) -> DataFrame:
    """Sets of products that five orders or more contain, against chance."""
    return demand.products_bought_together(_wh(spark, root).fact_sales)
