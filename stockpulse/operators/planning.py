"""Buying and valuation reports: what to reorder, what units cost, what stock is worth, what demand to expect.

Units are costed first in, first out. A product's received units are numbered
in order of receipt; the numbers a receipt brings are found by adding up whole
days first and then the receipts inside each day, so that no task has to sort
all receipts of a product, however often it is delivered.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockpulse.functions import trimmed
from stockpulse.operators.ledger import StockLedger, movement_bounds, stockout
from stockpulse.operators.loads import once
from stockpulse.schemas import SUM_MONEY

_BEFORE = (Window.unboundedPreceding, -1)


def _units(value: str | Column) -> Column:
    """Summed units, 0 without any."""
    return F.coalesce(F.sum(value), F.lit(0)).cast("bigint")


def _month(day: str) -> Column:
    return F.trunc(day, "month")


# ---- service and receipts --------------------------------------------------

def warehouse_receipt_mix(receipts: DataFrame) -> DataFrame:
    """Units received per warehouse and month, by receipt status."""
    rows = once(receipts, "receipt_id", "warehouse_id", "receipt_date", "received_quantity", "receipt_status")
    known = ("Complete", "Partial", "Damaged")
    status = F.coalesce("receipt_status", F.lit(""))
    return rows.groupBy("warehouse_id", _month("receipt_date").alias("month")).agg(
        *(_units(F.when(status == s, F.col("received_quantity"))).alias(f"{s.lower()}_units") for s in known),
        _units(F.when(~status.isin(*known), F.col("received_quantity"))).alias("other_units"))


def order_service_level(sales: DataFrame) -> DataFrame:
    """Order lines per order month and ship mode: all, shipped in full, on time, and both."""
    rows = once(sales, "row_id", "order_date", "ship_mode", "quantity", "actual_qty_sold", "ship_date", "actual_ship_date")
    in_full = F.col("actual_qty_sold") >= F.col("quantity")
    on_time = F.col("actual_ship_date") <= F.col("ship_date")
    return rows.groupBy(_month("order_date").alias("month"), "ship_mode").agg(
        F.count("*").alias("lines"), F.count_if(in_full).alias("lines_in_full"),
        F.count_if(on_time).alias("lines_on_time"), F.count_if(in_full & on_time).alias("lines_in_full_on_time"))


def stockout_lost_sales(ledger: StockLedger, sales: DataFrame) -> DataFrame:
    """Units ordered and their value on days a product was out of stock, per product and month.

    Lines are summed per product and day, then sorted between the product's
    stock intervals: the interval before a day tells whether it was a stockout
    day. A product has at most two rows per calendar day there.
    """
    daily = once(sales, "row_id", "product_id", "order_date", "quantity", "sales").groupBy(
        trimmed("product_id").alias("product_id"), F.col("order_date").alias("day")).agg(
        F.sum("quantity").alias("units"), F.sum("sales").alias("value"))
    states = ledger.intervals.select(
        "product_id", F.col("valid_from").alias("day"),
        F.struct(stockout().alias("out"), F.col("valid_to").alias("until")).alias("state"))
    so_far = Window.partitionBy("product_id").orderBy("day", F.col("state").isNull()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    placed = states.unionByName(daily, allowMissingColumns=True).withColumn("now", F.last("state", ignorenulls=True).over(so_far))
    return (placed.where(F.col("state").isNull() & F.col("now.out") & (F.col("day") <= F.col("now.until")))
            .groupBy("product_id", _month("day").alias("month"))
            .agg(_units("units").alias("units_ordered"), F.sum("value").cast(SUM_MONEY).alias("sales_value")))


# ---- reordering ------------------------------------------------------------

def replenishment_plan(products: DataFrame, receipts: DataFrame, sales: DataFrame, purchases: DataFrame) -> DataFrame:
    """Products whose stock on hand and on order is below both reorder point and target, with what to buy.

    On order is what open and partly received purchase orders still lack.
    """
    came = once(receipts, "receipt_id", "purchase_order_id", "product_id", "received_quantity")
    left = once(sales, "row_id", "product_id", "actual_qty_sold")
    by_order = came.groupBy("purchase_order_id").agg(_units("received_quantity").alias("received"))
    pending = once(purchases, "purchase_order_id", "product_id", "order_quantity", "status").where(
        F.lower("status").isin("open", "partially received"))
    lacking = F.greatest(F.col("order_quantity") - F.coalesce("received", F.lit(0)), F.lit(0))
    parts = [came.select("product_id", F.col("received_quantity").alias("on_hand")),
             left.select("product_id", (-F.col("actual_qty_sold")).alias("on_hand")),
             pending.join(by_order, "purchase_order_id", "left").select("product_id", lacking.alias("on_order"))]
    moves = parts[0].unionByName(parts[1]).unionByName(parts[2], allowMissingColumns=True)
    stock = moves.groupBy(trimmed("product_id").alias("key")).agg(
        _units("on_hand").alias("on_hand"), _units("on_order").alias("on_order"))
    dims = once(products).withColumn("key", trimmed("product_id"))
    on_hand, on_order = (F.coalesce(c, F.lit(0)).cast("bigint") for c in ("on_hand", "on_order"))
    to_buy = F.col("target_stock_qty") - F.col("on_hand") - F.col("on_order")
    return (dims.join(stock, "key", "left").withColumns({"on_hand": on_hand, "on_order": on_order})
            .where(F.col("on_hand") + F.col("on_order") < F.least("reorder_point_qty", "target_stock_qty"))
            .select("product_id", "supplier_id", "on_hand", "on_order", to_buy.cast("bigint").alias("order_qty"),
                    (to_buy.cast("decimal(20,0)") * F.col("standard_unit_cost")).cast(SUM_MONEY).alias("order_cost")))


# ---- first in, first out ---------------------------------------------------

def received_layers(receipts: DataFrame, purchases: DataFrame) -> DataFrame:
    """Receipts that brought units, with ``before`` (units of the product received earlier) and ``unit_cost``.

    Order is by receipt date, then receipt id. The cost is that of the
    receipt's purchase order, NULL where it is unknown.
    """
    rows = once(receipts, "receipt_id", "purchase_order_id", "product_id", "receipt_date", "received_quantity").where(
        "received_quantity > 0").select("receipt_id", "purchase_order_id", trimmed("product_id").alias("product_id"),
                                        "receipt_date", F.col("received_quantity").cast("bigint").alias("units"))
    days = rows.groupBy("product_id", "receipt_date").agg(F.sum("units").alias("day_units"))
    earlier = Window.partitionBy("product_id").orderBy("receipt_date").rowsBetween(*_BEFORE)
    starts = days.select("product_id", "receipt_date",
                         F.coalesce(F.sum("day_units").over(earlier), F.lit(0)).alias("day_start"))
    inside = Window.partitionBy("product_id", "receipt_date").orderBy("receipt_id").rowsBetween(*_BEFORE)
    costs = purchases.groupBy("purchase_order_id").agg(F.max("unit_cost").alias("unit_cost"))
    return (rows.join(starts, ["product_id", "receipt_date"])
            .withColumn("before", F.col("day_start") + F.coalesce(F.sum("units").over(inside), F.lit(0)))
            .join(costs, "purchase_order_id", "left")
            .select("receipt_id", "product_id", "receipt_date", "units", "before", "unit_cost"))


def _shipped() -> Column:
    return F.when(F.col("actual_qty_sold") > 0, F.col("actual_qty_sold"))


def cost_of_goods_sold(sales: DataFrame, receipts: DataFrame, purchases: DataFrame) -> DataFrame:
    """Revenue and first-in-first-out purchase cost of the units shipped, per product and order month.

    A month ships one unbroken run of a product's unit numbers. A product's
    months (one short array) meet each of its receipts once, and only the
    months that take units from the receipt are looked at further.
    """
    months = once(sales, "row_id", "product_id", "order_date", "sales", "actual_qty_sold").groupBy(
        trimmed("product_id").alias("product_id"), _month("order_date").alias("month")).agg(
        F.sum("sales").cast(SUM_MONEY).alias("revenue"), _units(_shipped()).alias("units_shipped"))
    earlier = Window.partitionBy("product_id").orderBy("month").rowsBetween(*_BEFORE)
    runs = months.withColumn("start", F.coalesce(F.sum("units_shipped").over(earlier), F.lit(0)))
    by_product = runs.where("units_shipped > 0").groupBy("product_id").agg(
        F.collect_list(F.struct("month", "start", (F.col("start") + F.col("units_shipped")).alias("stop"))).alias("months"))
    end = F.col("before") + F.col("units")
    met = (received_layers(receipts, purchases).where("unit_cost is not null").join(by_product, "product_id")
           .select("product_id", "before", end.alias("end"), "unit_cost",
                   F.explode(F.filter("months", lambda m: (m["start"] < end) & (m["stop"] > F.col("before")))).alias("m")))
    taken = F.least("end", "m.stop") - F.greatest("before", "m.start")
    costs = met.groupBy("product_id", F.col("m.month").alias("month")).agg(
        F.sum(taken).alias("costed"), F.sum(taken.cast("decimal(12,0)") * F.col("unit_cost")).alias("cost"))
    return months.join(costs, ["product_id", "month"], "left").select(
        "product_id", "month", "revenue", "units_shipped",
        (F.col("units_shipped") - F.coalesce("costed", F.lit(0))).cast("bigint").alias("uncosted_units"),
        F.coalesce("cost", F.lit(0)).cast(SUM_MONEY).alias("cost"))


def stock_age_and_value(sales: DataFrame, receipts: DataFrame, purchases: DataFrame) -> DataFrame:
    """Receipts whose units are still in stock when the oldest leave first, with age and purchase value."""
    gone = once(sales, "row_id", "product_id", "actual_qty_sold").groupBy(
        trimmed("product_id").alias("product_id")).agg(_units(_shipped()).alias("gone"))
    today = movement_bounds(receipts, sales).select(F.col("hi").alias("today"))
    left = F.least(F.col("units"), F.col("before") + F.col("units") - F.coalesce("gone", F.lit(0)))
    return (received_layers(receipts, purchases).join(gone, "product_id", "left")
            .withColumn("units_left", left.cast("bigint")).where("units_left > 0").crossJoin(F.broadcast(today))
            .select("receipt_id", "product_id", "receipt_date", "units_left",
                    F.date_diff("today", "receipt_date").alias("age_days"),
                    (F.col("units_left").cast("decimal(12,0)") * F.col("unit_cost")).cast(SUM_MONEY).alias("stock_value")))


# ---- forecast --------------------------------------------------------------

def _months_on(month: dt.date, n: int) -> dt.date:
    at = month.year * 12 + month.month - 1 + n
    return dt.date(at // 12, at % 12 + 1, 1)


def demand_forecast(products: DataFrame, sales: DataFrame, months: int = 3) -> DataFrame:
    """Expected units ordered per product for the next ``months`` months, and for the last ones as if unseen.

    A product is expected to take the share of all demand that it took in the
    twelve months before the forecast; all demand is expected to be that of the
    same month a year earlier. Summing over all products keeps the season and
    leaves out the chance ups and downs of single products. Forecasts of the
    last months use only lines ordered before the first of them. ``months`` is
    at most 12. Without any sales there are no rows.
    """
    latest = sales.agg(_month(F.max("order_date")).alias("m")).first().m
    schema = "product_id string, month date, forecast_units double, actual_units bigint"
    if latest is None:
        return products.sparkSession.createDataFrame([], schema)
    monthly = once(sales, "row_id", "product_id", "order_date", "quantity").groupBy(
        trimmed("product_id").alias("key"), _month("order_date").alias("month")).agg(_units("quantity").alias("units"))

    def within(first: dt.date, n: int = 1) -> Column:
        return _units(F.when((F.col("month") >= F.lit(first)) & (F.col("month") < F.lit(_months_on(first, n))), F.col("units")))

    # For the months seen and the months to come: the first month, and the year before it.
    starts = [_months_on(latest, 1 - months), _months_on(latest, 1)]
    years = [within(_months_on(s, -12), 12).alias(f"year{i}") for i, s in enumerate(starts)]
    wanted = [(i, k, _months_on(s, k)) for i, s in enumerate(starts) for k in range(months)]
    own = monthly.groupBy("key").agg(*years, *(within(m).alias(f"seen{k}") for i, k, m in wanted if i == 0))
    total = monthly.agg(*(y.alias(f"all{i}") for i, y in enumerate(years)),
                        *(within(_months_on(m, -12)).alias(f"all{i}_{k}") for i, k, m in wanted))
    known = (products.select("product_id", trimmed("product_id").alias("key")).distinct().join(own, "key", "left")
             .crossJoin(F.broadcast(total)))

    def row(i: int, k: int, month: dt.date) -> Column:
        share = F.coalesce(F.try_divide(F.col(f"year{i}"), F.col(f"all{i}")), F.lit(0.0))
        seen = F.coalesce(f"seen{k}", F.lit(0)) if i == 0 else F.lit(None)
        return F.struct(F.lit(month).alias("month"), (share * F.col(f"all{i}_{k}")).cast("double").alias("forecast_units"),
                        seen.cast("bigint").alias("actual_units"))

    return known.select("product_id", F.explode(F.array(*(row(*w) for w in wanted))).alias("r")).select("product_id", "r.*")
