"""The daily stock ledger, kept in a compact interval form.

A product's balance only changes on days it is received or sold, yet the
published ledger has one row per product and calendar day. Building that grid
first and running window sums over it costs products x days rows of shuffle
and sort. Instead the ledger is held as *stock intervals*: per product, one
row per run of grid days over which its cumulative received and sold units
stay the same. It is computed from the movement days alone:

1. Collapse repeated deliveries and sum units per product and day (partial
   aggregation before the shuffle, so a hot product or a hot key is combined
   map-side).
2. Keep movements on grid days and of known products, add a zero seed row on
   the first grid day for every product, and keep only the days where
   something changed.
3. One shuffle by product, then running sums and ``lead`` over the product's
   change days. A product has at most one row per grid day, so no window
   partition can outgrow the calendar, whatever the skew of the facts.

The dense ledger is a generator over the intervals (``explode(sequence())``)
joined to the broadcast grid days: no shuffle, and reports that need only
some rows (a day, the first n days, negative runs) expand only those.

Grid days are numbered by ``day_idx`` so that lengths count calendar days
even when the calendar has gaps.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stockpulse.functions import trimmed
from stockpulse.operators.loads import once

# Movements that one task puts in order.
TASK_MOVEMENTS = 500_000
_UNBOUNDED_TO_HERE = (Window.unboundedPreceding, Window.currentRow)


def daily_receipts(receipts: DataFrame, trim_keys: bool = True) -> DataFrame:
    """Units received per product and receipt day.

    Exactly repeated receipt rows count once; NULL quantities are ignored
    (qty_in is NULL only when all of a group's quantities are NULL). Unknown
    products and days past any calendar are kept.
    """
    r = once(receipts, "receipt_id", "product_id", "receipt_date", "received_quantity")
    pid = trimmed("product_id") if trim_keys else F.col("product_id")
    return r.groupBy(F.col("receipt_date").alias("movement_date"), pid.alias("product_id")).agg(
        F.sum("received_quantity").cast("bigint").alias("qty_in"))


def daily_sales(sales: DataFrame, trim_keys: bool = True) -> DataFrame:
    """Units shipped (actual_qty_sold) per product and *order* day.

    Exactly repeated lines count once; NULL quantities are ignored.
    """
    s = once(sales, "row_id", "product_id", "order_date", "actual_qty_sold")
    pid = trimmed("product_id") if trim_keys else F.col("product_id")
    return s.groupBy(F.col("order_date").alias("movement_date"), pid.alias("product_id")).agg(
        F.sum("actual_qty_sold").cast("bigint").alias("qty_out"))


def movements(receipts_daily: DataFrame, sales_daily: DataFrame) -> DataFrame:
    """Receipts and sales as one list of (product_id, movement_date, qty_in, qty_out)."""
    zero = F.lit(0).cast("bigint")
    return receipts_daily.select("product_id", "movement_date", "qty_in", zero.alias("qty_out")).unionByName(
        sales_daily.select("product_id", "movement_date", zero.alias("qty_in"), "qty_out"))


def movement_bounds(receipts: DataFrame, sales: DataFrame) -> DataFrame:
    """First and last movement day over all receipts and sales, whatever their product, and the number of rows.

    Repeated deliveries cannot move a minimum or maximum, so this reads the
    date columns straight from the facts: a partial aggregate per task and a
    one-row result, independent of the de-duplicating shuffles.
    """
    r = receipts.agg(F.min("receipt_date").alias("lo"), F.max("receipt_date").alias("hi"), F.count("*").alias("n"))
    s = sales.agg(F.min("order_date").alias("lo"), F.max("order_date").alias("hi"), F.count("*").alias("n"))
    both = r.unionByName(s)
    return both.agg(F.min("lo").alias("lo"), F.max("hi").alias("hi"), F.sum("n").alias("n"))


def grid_days(calendar: DataFrame, lo, hi) -> DataFrame:
    """Calendar days from ``lo`` to ``hi`` (the first and last movement overall), numbered from 1.

    Columns: day_idx, full_date, date_key, prev_date (the grid day before),
    n_days, last_date. The result is bounded by the calendar's length, which
    is why it is numbered in a single task and broadcast. With no movements
    (``lo`` is None) the grid is empty.
    """
    if lo is None or hi is None:
        days = calendar.select("full_date", "date_key").where(F.lit(False))
    else:
        days = calendar.select("full_date", "date_key").where(F.col("full_date").between(F.lit(lo), F.lit(hi)))
    order = Window.orderBy("full_date")
    whole = order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    return days.coalesce(1).select(
        F.row_number().over(order).alias("day_idx"),
        "full_date", "date_key",
        F.lag("full_date").over(order).alias("prev_date"),
        F.count(F.lit(1)).over(whole).alias("n_days"),
        F.max("full_date").over(whole).alias("last_date"),
    )


# Where the snapshot's columns come from: days of the grid, or intervals.
_GRID_COLUMNS = {"snapshot_date": "full_date", "date_key": "date_key"}
_BALANCE_COLUMNS = {"product_id": "product_id", "cumulative_received_qty": "cum_in", "cumulative_sold_qty": "cum_out",
                    "quantity_on_hand": "on_hand"}


@dataclass(frozen=True)
class StockLedger:
    """Grid days plus per-product stock intervals.

    ``intervals`` columns: product_id, from_idx, to_idx, valid_from, valid_to,
    days, cum_in, cum_out, on_hand (all counts bigint). It is hash-partitioned
    by product_id, so per-product aggregates on it need no further shuffle.
    """

    grid: DataFrame
    intervals: DataFrame

    # ---- dense form -------------------------------------------------------
    def expand(self, intervals: DataFrame | None = None, first_n: int | None = None) -> DataFrame:
        """Dense ledger rows of ``intervals`` (default: all), optionally only
        the first ``first_n`` days of each interval."""
        iv = self.intervals if intervals is None else intervals
        last = F.col("to_idx") if first_n is None else F.least(
            F.col("to_idx"), F.col("from_idx") + F.lit(first_n - 1))
        rows = iv.select("product_id", "cum_in", "cum_out", "on_hand",
                         F.explode(F.sequence(F.col("from_idx"), last)).alias("day_idx"))
        days = F.broadcast(self.grid.select("day_idx", F.col("full_date").alias("snapshot_date"), "date_key"))
        return rows.join(days, "day_idx").select(
            "snapshot_date", "date_key", "product_id",
            F.col("cum_in").cast("int").alias("cumulative_received_qty"),
            F.col("cum_out").cast("int").alias("cumulative_sold_qty"),
            F.col("on_hand").cast("int").alias("quantity_on_hand"),
        )

    def snapshot(self) -> DataFrame:
        """Every product on every grid day: cumulative received, sold, on hand."""
        return self.expand()

    def value_counts(self, column: str) -> DataFrame:
        """``v`` and ``n``: each value of a column of :meth:`snapshot` and how many of its rows hold it.

        Counted on intervals weighted by their days, and on grid days weighted
        by the number of products, so no row per product and day is made.
        """
        if column in _GRID_COLUMNS:
            products = self.intervals.where("from_idx = 1").agg(F.count(F.lit(1)).alias("n"))
            return self.grid.select(F.col(_GRID_COLUMNS[column]).alias("v")).crossJoin(F.broadcast(products))
        return self.intervals.groupBy(F.col(_BALANCE_COLUMNS[column]).alias("v")).agg(F.sum("days").alias("n"))

    def null_counts(self, columns: tuple[str, ...]) -> DataFrame:
        """One row with the number of NULLs in each column of :meth:`snapshot`."""
        balances = self.intervals.agg(*(F.coalesce(F.sum(F.when(F.col(of).isNull(), F.col("days"))), F.lit(0)).cast("bigint").alias(c)
                                        for c, of in _BALANCE_COLUMNS.items()), F.count_if(F.col("from_idx") == 1).alias("_products"))
        days = self.grid.agg(*(F.count_if(F.col(of).isNull()).alias(f"_{c}") for c, of in _GRID_COLUMNS.items()))
        counts = balances.crossJoin(days)
        return counts.select(*((F.col(f"_{c}") * F.col("_products")).alias(c) if c in _GRID_COLUMNS else F.col(c) for c in columns))

    def overlapping(self) -> DataFrame:
        """Intervals that share a day with another one of their product; a sound ledger has none."""
        order = Window.partitionBy("product_id").orderBy("from_idx", "to_idx")
        reached = F.max("to_idx").over(order.rowsBetween(Window.unboundedPreceding, -1))
        marked = self.intervals.withColumn("_shares", (reached >= F.col("from_idx")) | (
            F.lead("from_idx").over(order) <= F.col("to_idx")))
        return marked.where("_shares").drop("_shares")

    def materialised(self) -> StockLedger:
        """The same ledger with its intervals computed once and checkpointed,
        for reports that read them in several branches."""
        from stockpulse.session import cut_lineage
        return StockLedger(grid=self.grid, intervals=cut_lineage(self.intervals))

    # ---- point and period lookups ----------------------------------------
    def last_day(self) -> DataFrame:
        """Each product's interval that covers the last grid day."""
        return self.intervals.where(F.col("to_idx") == F.col("n_days"))

    def on_day(self, day: Column) -> DataFrame:
        """Intervals covering grid day ``day`` (a date literal), with snapshot_date."""
        target = F.broadcast(self.grid.where(F.col("full_date") == day)
                             .select(F.col("day_idx").alias("at_idx"), F.col("full_date").alias("snapshot_date"),
                                     "date_key"))
        return self.intervals.join(
            target, (F.col("from_idx") <= F.col("at_idx")) & (F.col("to_idx") >= F.col("at_idx")))

    def period_ends(self, unit: str) -> DataFrame:
        """Last grid day of each year (``unit='year'``) or month (``'month'``)."""
        keys = [F.year("full_date").alias("year")]
        if unit == "month":
            keys.append(F.month("full_date").alias("month"))
        return self.grid.groupBy(*keys).agg(F.max("day_idx").alias("end_idx"),
                                           F.max("full_date").alias("end_date"))

    def at_period_ends(self, unit: str) -> DataFrame:
        """Each product's balance on the last grid day of every year or month.

        An interval is paired with the periods it spans (a bounded generator)
        and then equi-joined to the tiny broadcast table of period ends, so no
        range join and no dense expansion is needed.
        """
        ends = F.broadcast(self.period_ends(unit))
        if unit == "year":
            span = F.sequence(F.year("valid_from"), F.year("valid_to"))
            iv = self.intervals.select("*", F.explode(span).alias("year"))
            keys = ["year"]
        else:
            span = F.sequence(F.trunc("valid_from", "month"), F.trunc("valid_to", "month"),
                              F.expr("INTERVAL 1 MONTH"))
            iv = (self.intervals.select("*", F.explode(span).alias("month_start"))
                  .withColumn("year", F.year("month_start")).withColumn("month", F.month("month_start")))
            keys = ["year", "month"]
        return (iv.join(ends, keys)
                .where((F.col("from_idx") <= F.col("end_idx")) & (F.col("to_idx") >= F.col("end_idx"))))

    def by_year(self) -> DataFrame:
        """Intervals split at year boundaries: one row per interval and year it
        touches, with ``year`` and ``days`` counted within that year."""
        years = F.broadcast(self.grid.groupBy(F.year("full_date").alias("year")).agg(
            F.min("day_idx").alias("y_first"), F.max("day_idx").alias("y_last")))
        iv = self.intervals.select(
            "product_id", "from_idx", "to_idx", "cum_in", "cum_out", "on_hand",
            F.explode(F.sequence(F.year("valid_from"), F.year("valid_to"))).alias("year"))
        return iv.join(years, "year").select(
            "product_id", "year", "cum_in", "cum_out", "on_hand",
            (F.least("to_idx", "y_last") - F.greatest("from_idx", "y_first") + 1).cast("bigint").alias("days"))


def stockout(cum_in: str = "cum_in", cum_out: str = "cum_out", on_hand: str = "on_hand") -> Column:
    """A stockout day: nothing on hand (or oversold) after the product has moved."""
    return (F.col(on_hand) <= 0) & ((F.col(cum_in) > 0) | (F.col(cum_out) > 0))


def _more_tasks(spark: SparkSession, n_rows: int) -> list[int]:
    """How many tasks share the movements, if more than the session's usual number are needed to keep them small."""
    tasks = math.ceil(n_rows / TASK_MOVEMENTS)
    return [tasks] if tasks > int(spark.conf.get("spark.sql.shuffle.partitions")) else []


def build_ledger(products: DataFrame, receipts_daily: DataFrame, sales_daily: DataFrame,
                 calendar: DataFrame, bounds: DataFrame) -> StockLedger:
    """Stock intervals for ``products`` (one ``product_id`` column) from daily movements.

    Product ids are compared exactly as given, so callers pick trimmed or
    stored ids by what they pass in. Movements of unknown products, on days
    outside the grid or with NULL dates never enter a balance; a NULL
    quantity counts as 0. ``bounds`` (see :func:`movement_bounds`) spans all
    movements, whatever their product; its two dates are read once here, so
    the grid enters every later plan as a calendar slice with literal bounds
    instead of re-running the aggregate over the facts.
    """
    lo, hi, n_rows = bounds.first()
    grid = grid_days(calendar, lo, hi)
    day = F.broadcast(grid.select(F.col("full_date").alias("movement_date"), "day_idx", "prev_date",
                                  "n_days", "last_date"))
    ids = products.select("product_id").where(F.col("product_id").isNotNull())
    zero = F.lit(0).cast("bigint")
    first = day.where(F.col("day_idx") == 1)
    # Known products get a seed row on the first grid day. Membership is
    # tested inside the per-product stage below (a product without a seed
    # is unknown), so the facts never take part in a join with the product
    # table: no extra shuffle of raw rows by product, hot product or not.
    seeds = ids.crossJoin(first).select("product_id", "movement_date", zero.alias("qty_in"), zero.alias("qty_out"),
                                        F.lit(1).alias("seed"))
    moved = movements(receipts_daily, sales_daily).withColumn("seed", F.lit(0))
    # What the grid knows of a day is looked up after the shuffle, so only its date is shuffled.
    daily = (seeds.unionByName(moved)
             .repartition(*_more_tasks(products.sparkSession, n_rows), "product_id")
             .groupBy("product_id", "movement_date")
             .agg(F.sum(F.coalesce("qty_in", zero)).alias("d_in"),
                  F.sum(F.coalesce("qty_out", zero)).alias("d_out"),
                  F.max("seed").alias("seed"))
             .join(day, "movement_date"))
    known = daily.select("*", F.max("seed").over(Window.partitionBy("product_id")).alias("known"))
    changes = known.where((F.col("known") == 1) & (
        (F.col("day_idx") == 1) | (F.col("d_in") != 0) | (F.col("d_out") != 0)))
    w = Window.partitionBy("product_id").orderBy("day_idx")
    running = w.rowsBetween(*_UNBOUNDED_TO_HERE)
    iv = changes.select(
        "product_id", F.col("day_idx").alias("from_idx"), F.col("movement_date").alias("valid_from"),
        F.coalesce(F.lead("day_idx").over(w) - 1, F.col("n_days")).alias("to_idx"),
        F.coalesce(F.lead("prev_date").over(w), F.col("last_date")).alias("valid_to"),
        F.sum("d_in").over(running).alias("cum_in"),
        F.sum("d_out").over(running).alias("cum_out"),
        "n_days",
    )
    iv = iv.select(
        "product_id", "from_idx", "to_idx", "valid_from", "valid_to",
        (F.col("to_idx") - F.col("from_idx") + 1).cast("bigint").alias("days"),
        "cum_in", "cum_out", (F.col("cum_in") - F.col("cum_out")).alias("on_hand"), "n_days")
    return StockLedger(grid=grid, intervals=iv)


def stock_intervals(ledger: StockLedger) -> DataFrame:
    """Maximal runs of grid days over which a product's balances stay the same."""
    return ledger.intervals.select(
        "product_id", "valid_from", "valid_to", F.col("days").cast("int").alias("days"),
        F.col("cum_in").cast("int").alias("cumulative_received_qty"),
        F.col("cum_out").cast("int").alias("cumulative_sold_qty"),
        F.col("on_hand").cast("int").alias("quantity_on_hand"))
