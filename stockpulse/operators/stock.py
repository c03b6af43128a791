"""Stock reports over the ledger: ledger views, stockouts, overstock, turnover.

Every report reads the interval form of :class:`StockLedger`; a stockout count
is a sum of interval lengths, a mean is length-weighted and a point-in-time
balance is a containment filter. Only reports whose output *is* ledger rows
expand intervals into days, and then only the intervals they return.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stockpulse.functions import exact_ratio, trimmed
from stockpulse.operators.ledger import StockLedger, stockout
from stockpulse.operators.loads import once

def _zero():
    return F.lit(0).cast("bigint")


# ---- ledger views ----------------------------------------------------------

def _first_rows(ledger: StockLedger, intervals: DataFrame, n: int) -> DataFrame:
    """The first ``n`` ledger rows of ``intervals`` by date, then product.

    Every interval has a row on its own first day, so the ``n`` intervals that
    begin first hold the first ``n`` rows; no other is expanded.
    """
    earliest = intervals.orderBy("valid_from", "product_id").limit(n)
    return ledger.expand(earliest, first_n=n).orderBy("snapshot_date", "product_id").limit(n)


def snapshot_head(ledger: StockLedger, n: int = 20) -> DataFrame:
    """The first ``n`` ledger rows by date, then product."""
    return _first_rows(ledger, ledger.intervals, n)


def active(ledger: StockLedger) -> DataFrame:
    """Intervals where any of the three measures is non-zero."""
    iv = ledger.intervals
    return iv.where((F.col("cum_in") != 0) | (F.col("cum_out") != 0) | (F.col("on_hand") != 0))


def active_snapshot_count(ledger: StockLedger) -> DataFrame:
    """Number of ledger rows where anything has happened."""
    return active(ledger).agg(F.coalesce(F.sum("days"), _zero()).cast("bigint").alias("active_rows"))


def active_snapshot_rows(ledger: StockLedger, n: int = 50) -> DataFrame:
    """The first ``n`` active ledger rows by date, then product."""
    return _first_rows(ledger, active(ledger), n)


def product_stock_history(ledger: StockLedger, product_id: str, n: int = 50) -> DataFrame:
    """One product's ledger rows on its ``n`` earliest days (id compared trimmed)."""
    key = product_id.strip()
    iv = ledger.intervals.where(trimmed("product_id") == F.lit(key))
    return ledger.expand(iv).orderBy("snapshot_date").limit(n)


def daily_total_inventory(ledger: StockLedger) -> DataFrame:
    """Net units on hand across all products, per ledger day.

    Each interval adds its balance on its first day and removes it the day
    after its last, so the daily total is a running sum of two events per
    interval grouped by day. The running sum runs over one row per grid day,
    a table bounded by the calendar; an empty ledger gives no rows.
    """
    event = F.explode(F.array(
        F.struct(F.col("from_idx").alias("day_idx"), F.col("on_hand").alias("delta")),
        F.struct((F.col("to_idx") + 1).alias("day_idx"), (-F.col("on_hand")).alias("delta"))))
    per_day = (ledger.intervals.select(event.alias("e")).select("e.*")
               .groupBy("day_idx").agg(F.sum("delta").alias("delta")))
    days = ledger.grid.select("day_idx", F.col("full_date").alias("snapshot_date"))
    filled = days.join(F.broadcast(per_day), "day_idx", "left")
    order = Window.orderBy("day_idx")
    running = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    whole = order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    out = filled.select(
        "snapshot_date",
        F.sum(F.coalesce("delta", _zero())).over(running).cast("bigint").alias("total_inventory_units"),
        F.count("delta").over(whole).alias("events"))
    return out.where(F.col("events") > 0).drop("events")


def negative_inventory(ledger: StockLedger) -> DataFrame:
    """Oversold product-days: ledger rows with a negative balance."""
    rows = ledger.expand(ledger.intervals.where(F.col("on_hand") < 0))
    return rows.orderBy("snapshot_date", "product_id")


def zero_stock_rows(ledger: StockLedger) -> DataFrame:
    """Product-days with exactly zero on hand (includes days before any movement)."""
    return ledger.expand(ledger.intervals.where(F.col("on_hand") == 0))


def latest_inventory(ledger: StockLedger) -> DataFrame:
    """Every product's ledger row on the last day, lowest stock first."""
    last = ledger.last_day().withColumn("from_idx", F.col("to_idx"))
    return ledger.expand(last).orderBy("quantity_on_hand", "product_id")


# ---- stockouts -------------------------------------------------------------

def _stockout_days(iv: DataFrame) -> DataFrame:
    return iv.groupBy("product_id").agg(
        F.sum(F.when(stockout(), F.col("days")).otherwise(_zero())).alias("stockout_days"))


def stockout_days(ledger: StockLedger, products: DataFrame) -> DataFrame:
    """Stockout days per dimension product over the whole ledger.

    A stockout day has on hand <= 0 after the product has received or sold
    something. Products join the ledger by their id as stored, and count 0
    when they have no stockout or no ledger rows.
    """
    per = _stockout_days(ledger.intervals)
    dims = products.select("product_id", "category")
    return dims.join(per, "product_id", "left").select(
        "product_id", "category", F.coalesce("stockout_days", _zero()).cast("bigint").alias("stockout_days"))


def stockout_days_by_year(ledger: StockLedger, products: DataFrame) -> DataFrame:
    """Stockout days per product and calendar year in which it has ledger rows."""
    split = ledger.by_year()
    per = split.groupBy("product_id", "year").agg(
        F.sum(F.when(stockout(), F.col("days")).otherwise(_zero())).cast("bigint").alias("stockout_days"))
    dims = products.select("product_id", "category")
    return dims.join(per, "product_id").select(
        "product_id", "category", F.col("year").cast("int").alias("year"), "stockout_days")


def avg_stockout_days(ledger: StockLedger, products: DataFrame) -> DataFrame:
    """Mean stockout days over all dimension products, rounded half away from zero."""
    per = stockout_days(ledger, products)
    return per.agg(exact_ratio(F.sum("stockout_days"), F.count(F.lit(1))).alias("avg_stockout_days"))


def avg_stockout_by_year(by_year: DataFrame) -> DataFrame:
    """Mean stockout days per product for each year (from :func:`stockout_days_by_year`)."""
    return by_year.groupBy(F.col("year").alias("stockout_year")).agg(
        exact_ratio(F.sum("stockout_days"), F.count(F.lit(1))).alias("avg_stockout_days"))


def avg_stockout_by_category_year(by_year: DataFrame) -> DataFrame:
    """Mean stockout days per product by category and year."""
    return by_year.groupBy("category", "year").agg(
        exact_ratio(F.sum("stockout_days"), F.count(F.lit(1))).alias("avg_stockout_days"))


def chronic_stockouts(by_year: DataFrame, threshold: int = 15) -> DataFrame:
    """Per category and year, products out of stock on more than ``threshold`` days."""
    name = f"products_with_stockout_above_{threshold}_days"
    return (by_year.where(F.col("stockout_days") > threshold)
            .groupBy("category", "year").agg(F.count(F.lit(1)).cast("bigint").alias(name)))


def stockout_episodes(ledger: StockLedger) -> DataFrame:
    """Maximal runs of consecutive stockout days per product.

    Adjacent stockout intervals are merged (gaps and islands over the
    product's intervals, which are already partitioned by product).
    """
    iv = ledger.intervals.select("product_id", "from_idx", "to_idx", "valid_from", "valid_to", "days",
                                 "on_hand", stockout().alias("out"))
    w = Window.partitionBy("product_id").orderBy("from_idx")
    starts = iv.select("*", (F.col("out") & ~F.coalesce(F.lag("out").over(w), F.lit(False))).alias("starts"))
    runs = starts.select("*", F.sum(F.col("starts").cast("int")).over(
        w.rowsBetween(Window.unboundedPreceding, Window.currentRow)).alias("run"))
    return (runs.where("out").groupBy("product_id", "run").agg(
        F.min("valid_from").alias("start_date"), F.max("valid_to").alias("end_date"),
        F.sum("days").cast("int").alias("days"), F.min("on_hand").cast("int").alias("min_on_hand"))
        .drop("run"))


# ---- balances at period ends -----------------------------------------------

def year_end_inventory(ledger: StockLedger, products: DataFrame) -> DataFrame:
    """Units on hand per category on each year's last ledger day."""
    at = ledger.at_period_ends("year").select("product_id", "year", "on_hand")
    dims = products.select("product_id", "category")
    return at.join(dims, "product_id").groupBy(F.col("year").cast("int").alias("year"), "category").agg(
        F.sum("on_hand").cast("bigint").alias("total_inventory"))


def month_end_inventory(ledger: StockLedger, products: DataFrame) -> DataFrame:
    """Units on hand and oversold products per category on each month's last ledger day."""
    at = ledger.at_period_ends("month").select("product_id", "year", "month", "end_date", "on_hand")
    dims = products.select("product_id", "category")
    return at.join(dims, "product_id").groupBy(
        F.col("year").cast("int").alias("year"), F.col("month").cast("int").alias("month"),
        F.col("end_date").alias("month_end_date"), "category").agg(
        F.sum("on_hand").cast("bigint").alias("total_inventory"),
        F.count(F.when(F.col("on_hand") < 0, 1)).cast("bigint").alias("negative_products"))


# ---- overstock and turnover ------------------------------------------------

def days_of_inventory(ledger: StockLedger, sales: DataFrame, products: DataFrame,
                      year: int = 2015) -> DataFrame:
    """Stock on 31 December of ``year`` over that year's mean daily shipped units.

    Demand is selected by actual_ship_date and divided by 365 in every year.
    days_of_inventory is NULL without demand and may be negative.
    """
    day = dt.date(year, 12, 31)
    stock = ledger.on_day(F.lit(day)).select("product_id", "on_hand")
    shipped = once(sales, "row_id", "product_id", "actual_ship_date", "actual_qty_sold").where(
        F.col("actual_ship_date").between(F.lit(dt.date(year, 1, 1)), F.lit(day)))
    demand = shipped.groupBy(trimmed("product_id").alias("product_id")).agg(
        F.sum("actual_qty_sold").alias("demand"))
    dims = products.select(trimmed("product_id").alias("key"), F.col("product_id").alias("dim_id"),
                           "product_name")
    out = (stock.join(demand, "product_id", "left")
           .join(dims, F.col("product_id") == F.col("key"), "left"))
    return out.select(
        F.col("dim_id").alias("product_id"), "product_name",
        F.col("on_hand").cast("bigint").alias("quantity_on_hand"),
        exact_ratio(F.coalesce("demand", _zero()), F.lit(365)).alias("avg_daily_sales"),
        exact_ratio(F.col("on_hand") * F.lit(365), F.col("demand")).alias("days_of_inventory"),
    ).orderBy(F.col("days_of_inventory").desc_nulls_last(), "product_id")


def inventory_turnover(ledger: StockLedger, corrected: bool = False) -> DataFrame:
    """Per product: units sold over mean units on hand, rounded exactly.

    The default numerator sums cumulative units sold over every ledger day
    (unit-days, growing with history); ``corrected=True`` uses the units sold
    by the last day instead. NULL when mean on hand is zero.
    """
    iv = ledger.intervals
    agg = iv.groupBy("product_id").agg(
        F.sum("days").alias("n"),
        F.sum(F.col("on_hand") * F.col("days")).alias("on_hand_days"),
        F.sum(F.col("cum_out") * F.col("days")).alias("sold_days"),
        F.max_by("cum_out", "to_idx").alias("sold_last"),
    )
    sold = F.col("sold_last") if corrected else F.col("sold_days")
    out = agg.select("product_id",
                     exact_ratio(F.col("n").cast("decimal(38,0)") * sold.cast("decimal(38,0)"),
                                 F.col("on_hand_days")).alias("turnover_ratio"))
    return out.orderBy(F.col("turnover_ratio").desc_nulls_first(), "product_id")


# ---- all-time balances straight from the facts -----------------------------

def on_hand_by_product(products: DataFrame, receipts: DataFrame, sales: DataFrame,
                       corrected: bool = False) -> DataFrame:
    """Received minus sold per product, ids matched exactly as stored.

    By default this reproduces joining both facts to the product at once,
    which pairs every receipt with every sale: ``R*ns - S*nr``, NULL when a
    side has no rows. It is computed from per-product sums and counts, never
    by materialising the pairs. ``corrected=True`` gives ``R - S``.
    """
    r = once(receipts, "receipt_id", "product_id", "received_quantity")
    s = once(sales, "row_id", "product_id", "actual_qty_sold")
    rin = r.groupBy("product_id").agg(F.sum("received_quantity").alias("R"), F.count(F.lit(1)).alias("nr"))
    sout = s.groupBy("product_id").agg(F.sum("actual_qty_sold").alias("S"), F.count(F.lit(1)).alias("ns"))
    base = products.select("product_id").join(rin, "product_id", "left").join(sout, "product_id", "left")
    if corrected:
        value = F.coalesce("R", _zero()) - F.coalesce("S", _zero())
        return base.select("product_id", value.cast("bigint").alias("inventory_on_hand")).orderBy(
            F.col("inventory_on_hand").desc(), "product_id")
    value = F.col("R") * F.col("ns") - F.col("S") * F.col("nr")
    return base.select("product_id", value.cast("bigint").alias("inventory_on_hand")).orderBy(
        F.col("inventory_on_hand").desc_nulls_first(), "product_id")


def snapshot_ledger_reconciliation(ledger: StockLedger, products: DataFrame,
                                   receipts_daily: DataFrame, sales_daily: DataFrame) -> DataFrame:
    """Products whose last-day ledger balance differs from all-time receipts minus sales.

    ``receipts_daily`` and ``sales_daily`` are the trimmed daily movements, so
    undated and out-of-calendar movements are included here but not in the
    ledger; those are what the report exposes.
    """
    ids = products.select(trimmed("product_id").alias("product_id")).where(F.col("product_id").isNotNull()).distinct()
    last = ledger.last_day().select("product_id", F.col("on_hand").alias("snapshot_on_hand"))
    rin = receipts_daily.groupBy("product_id").agg(F.sum("qty_in").alias("r"))
    sout = sales_daily.groupBy("product_id").agg(F.sum("qty_out").alias("s"))
    out = ids.join(last, "product_id", "left").join(rin, "product_id", "left").join(sout, "product_id", "left")
    snap = F.coalesce("snapshot_on_hand", _zero())
    led = F.coalesce("r", _zero()) - F.coalesce("s", _zero())
    return out.select("product_id", snap.cast("bigint").alias("snapshot_on_hand"),
                      led.cast("bigint").alias("ledger_on_hand"),
                      (led - snap).cast("bigint").alias("difference")).where(F.col("difference") != 0)


def daily_category_movements(receipts_daily: DataFrame, sales_daily: DataFrame,
                             products: DataFrame) -> DataFrame:
    """Units received and shipped per dimension category and day (trimmed ids)."""
    moves = receipts_daily.select("movement_date", "product_id", "qty_in", _zero().alias("qty_out")).unionByName(
        sales_daily.select("movement_date", "product_id", _zero().alias("qty_in"), "qty_out"))
    dims = products.select(trimmed("product_id").alias("product_id"), "category")
    joined = moves.join(dims, "product_id")
    out = joined.groupBy("movement_date", "category").agg(
        F.sum(F.coalesce("qty_in", _zero())).alias("units_in"),
        F.sum(F.coalesce("qty_out", _zero())).alias("units_out"))
    return out.select("movement_date", "category", F.col("units_in").cast("bigint"),
                      F.col("units_out").cast("bigint"),
                      (F.col("units_in") - F.col("units_out")).cast("bigint").alias("net_units"))


def product_kpi_summary(products: DataFrame, ledger: StockLedger, stockouts: DataFrame,
                        turnover: DataFrame, overstock: DataFrame) -> DataFrame:
    """One row per dimension product with its headline stock figures side by side."""
    last = ledger.last_day().select("product_id", F.col("on_hand").cast("int").alias("end_on_hand"))
    return (products.select("product_id", "category")
            .join(last, "product_id", "left")
            .join(stockouts.select("product_id", "stockout_days"), "product_id", "left")
            .join(turnover.select("product_id", "turnover_ratio"), "product_id", "left")
            .join(overstock.select("product_id", F.col("days_of_inventory").alias("days_of_inventory_2015")),
                  "product_id", "left")
            .select("product_id", "category", "end_on_hand", "stockout_days", "turnover_ratio",
                    "days_of_inventory_2015"))


def reorder_point_breaches(ledger: StockLedger, products: DataFrame) -> DataFrame:
    """Per dimension product: ledger days with on hand below its reorder point,
    and the first such day (ids matched after trimming).

    Days before a product's first movement don't count: it was not stocked yet.
    """
    dims = products.select(F.col("product_id").alias("dim_id"), trimmed("product_id").alias("product_id"),
                           "reorder_point_qty")
    iv = active(ledger).select("product_id", "valid_from", "days", "on_hand")
    joined = dims.join(iv, "product_id", "left")
    below = F.col("on_hand") < F.col("reorder_point_qty")
    out = joined.groupBy("dim_id", "reorder_point_qty").agg(
        F.sum(F.when(below, F.col("days"))).alias("breach_days"),
        F.min(F.when(below, F.col("valid_from"))).alias("first_breach_date"))
    return out.select(F.col("dim_id").alias("product_id"), F.col("reorder_point_qty").cast("int"),
                      F.coalesce("breach_days", _zero()).cast("bigint").alias("breach_days"),
                      "first_breach_date")
