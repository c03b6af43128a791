"""Who keeps buying, what sells together, and how demand moves: reports on sales lines for buyers and planners."""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockpulse.functions import trimmed
from stockpulse.operators.loads import once
from stockpulse.schemas import SUM_MONEY
from stockpulse.session import cut_lineage

DETAILS = ("customer_name", "segment", "country", "city", "state", "postal_code", "region")
MIN_MONTHS = 6


def customer_retention(sales: DataFrame, active_days: int = 365) -> DataFrame:
    """Share of customers still buying after so many days since their first order (a survival estimate).

    A customer without an order in the last ``active_days`` is lost at the last
    one; every other one counts up to the start of that time, which is what is
    known of them. Customers who began later are left out.
    """
    last_day = sales.agg(F.date_sub(F.max("order_date"), active_days).alias("cut_off"))
    spans = sales.groupBy("customer_id").agg(F.min("order_date").alias("first"), F.max("order_date").alias("last"))
    known = spans.join(F.broadcast(last_day)).where("first <= cut_off")
    lost = F.col("last") < F.col("cut_off")
    times = known.groupBy(F.date_diff(F.when(lost, F.col("last")).otherwise(F.col("cut_off")), "first").alias("day_idx")).agg(
        F.count_if(lost).alias("lost"), F.count("*").alias("customers"))
    # From here on there is at most one row per calendar day.
    by_day = Window.orderBy("day_idx")
    risk = times.withColumn("at_risk", F.sum("customers").over(by_day.rowsBetween(0, Window.unboundedFollowing))).where("lost > 0")
    shares = F.collect_list(1 - F.col("lost") / F.col("at_risk")).over(by_day)
    return risk.select(F.col("day_idx").alias("days"), "at_risk", "lost", F.aggregate(shares, F.lit(1.0), lambda a, b: a * b).alias("retention"))


def customer_history(sales: DataFrame) -> DataFrame:
    """Each customer's details over time, from the copies on their sales lines.

    A missing detail takes the customer's latest earlier value, or else the
    first later one. A period is the longest run of order days with the same details.
    """
    lines = once(sales, "row_id", "customer_id", "order_date", *DETAILS)
    order = Window.partitionBy("customer_id").orderBy("order_date", "row_id")
    earlier, later = order.rowsBetween(Window.unboundedPreceding, 0), order.rowsBetween(0, Window.unboundedFollowing)
    filled = lines.select("customer_id", "order_date", "row_id", *(
        F.coalesce(F.last(c, ignorenulls=True).over(earlier), F.first(c, ignorenulls=True).over(later)).alias(c) for c in DETAILS))
    days = filled.groupBy("customer_id", "order_date").agg(F.max_by(F.struct(*DETAILS), "row_id").alias("now"))
    by_day = Window.partitionBy("customer_id").orderBy("order_date")
    starts = days.withColumn("before", F.lag("now").over(by_day)).where(~F.col("now").eqNullSafe(F.col("before")))
    return starts.select("customer_id", F.col("order_date").alias("valid_from"),
                         F.date_sub(F.lead("order_date").over(by_day), 1).alias("valid_to"), "now.*")


def running_rank(rows: DataFrame, order: Sequence[Column], value: str) -> DataFrame:
    """``rows`` with ``rank`` (1, 2, ...) in ``order`` and ``before``, the sum of ``value`` over all earlier rows.

    Rows are dealt into ranges; only one total a range is added up in one place.
    """
    dealt = cut_lineage(rows.repartitionByRange(*order).withColumn("_range", F.spark_partition_id()))
    sizes = dealt.groupBy("_range").agg(F.count("*").alias("_n"), F.sum(value).alias("_sum"))
    earlier_ranges = F.broadcast(sizes.withColumnRenamed("_range", "_of"))
    ranges = sizes.select("_range").join(earlier_ranges, F.col("_of") < F.col("_range"), "left").groupBy("_range").agg(
        F.coalesce(F.sum("_n"), F.lit(0)).alias("_rank"), F.coalesce(F.sum("_sum"), F.lit(0)).alias("_before"))
    inside = Window.partitionBy("_range").orderBy(*order)
    earlier = F.coalesce(F.sum(value).over(inside.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    return (dealt.join(F.broadcast(ranges), "_range").withColumn("rank", (F.row_number().over(inside) + F.col("_rank")).cast("bigint"))
            .withColumn("before", earlier + F.col("_before")).drop("_range", "_rank", "_before"))


def product_abc_classes(products: DataFrame, sales: DataFrame) -> DataFrame:
    """Products by revenue: 'A' until 80% of all revenue is reached, 'B' until 95%, then 'C'."""
    revenue = once(sales, "row_id", "product_id", "sales").groupBy(trimmed("product_id").alias("_id")).agg(F.sum("sales").alias("_sum"))
    rows = products.select("product_id", trimmed("product_id").alias("_id")).join(revenue, "_id", "left").select(
        "product_id", F.coalesce("_sum", F.lit(0)).cast(SUM_MONEY).alias("revenue"))
    ranked = running_rank(rows, [F.desc("revenue"), F.asc("product_id")], "revenue")
    total = rows.agg(F.sum("revenue").alias("total"))
    part = F.when(F.col("before") * 100 < F.col("total") * 80, "A").when(F.col("before") * 100 < F.col("total") * 95, "B").otherwise("C")
    return ranked.join(F.broadcast(total)).select("product_id", "revenue", F.col("rank").alias("revenue_rank"), part.alias("abc_class"))


def safety_stock(purchases: DataFrame, receipts: DataFrame, sales: DataFrame, percent: int = 95) -> DataFrame:
    """Units ordered by customers while a delivery is awaited, and the stock that covers ``percent`` of such waits.

    The demand of a wait is the difference of two running totals of its
    product, which are kept for the days that matter only.
    """
    daily = once(sales, "row_id", "product_id", "order_date", "quantity").groupBy(
        trimmed("product_id").alias("product_id"), F.col("order_date").alias("day")).agg(F.sum("quantity").alias("units"))
    span = sales.agg(F.min("order_date").alias("_from"), F.max("order_date").alias("_to"))
    came = receipts.groupBy("purchase_order_id").agg(F.min("receipt_date").alias("came"))
    waits = (purchases.dropDuplicates().join(came, "purchase_order_id").where("came > order_date").join(F.broadcast(span))
             .where((F.col("order_date") >= F.col("_from")) & (F.date_sub("came", 1) <= F.col("_to")))
             .groupBy(trimmed("product_id").alias("product_id"), F.date_sub("order_date", 1).alias("start"), F.date_sub("came", 1).alias("stop"))
             .agg(F.count("*").alias("n")))
    ends = waits.select("product_id", F.explode(F.array("start", "stop")).alias("day")).distinct()
    order = Window.partitionBy("product_id").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    totals = (daily.unionByName(ends, allowMissingColumns=True).groupBy("product_id", "day").agg(F.sum("units").alias("units"))
              .select("product_id", "day", F.coalesce(F.sum("units").over(order), F.lit(0)).alias("total")))
    demand = waits
    for end in ("start", "stop"):
        demand = demand.join(totals.select("product_id", F.col("day").alias(end), F.col("total").alias(f"_{end}")), ["product_id", end])
    counts = demand.groupBy("product_id", (F.col("_stop") - F.col("_start")).alias("demand")).agg(F.sum("n").alias("n"))
    whole = Window.partitionBy("product_id")
    reached = F.sum("n").over(whole.orderBy("demand")) * 100 >= F.sum("n").over(whole) * percent
    stats = counts.withColumn("enough", F.when(reached, F.col("demand"))).groupBy("product_id").agg(
        F.sum("n").alias("waits"), (F.sum(F.col("demand") * F.col("n")) / F.sum("n")).alias("mean_demand"),
        F.min("enough").cast("bigint").alias("demand_p95"))
    return stats.withColumn("safety_stock", F.greatest(F.col("demand_p95") - F.col("mean_demand"), F.lit(0.0)))


def best_cuts(series: np.ndarray, least: int = MIN_MONTHS) -> list[int]:
    """Where to cut a series into stretches of ``least`` values or more.

    The squared deviations from the stretches' means, plus a price per cut that
    grows with the series' variance and length, are least. On a tie fewer cuts
    win, then earlier ones.
    """
    n = len(series)
    if n < 2 * least:
        return []
    sums, squares = (np.concatenate([[0.0], np.cumsum(x, dtype=float)]) for x in (series, series.astype(float) ** 2))
    price = 2 * float(np.var(series)) * math.log(n)
    # For each end: cost, number of cuts, cuts.
    best: dict[int, tuple[float, int, list[int]]] = {0: (-price, -1, [])}
    for end in range(least, n + 1):
        options = []
        for start in [s for s in best if s <= end - least]:
            cost, cuts, places = best[start]
            spread = squares[end] - squares[start] - (sums[end] - sums[start]) ** 2 / (end - start)
            options.append((cost + price + spread, cuts + 1, [*places, start] if start else places))
        low = min(o[0] for o in options)
        best[end] = min((o for o in options if o[0] <= low + 1e-9 * max(1.0, abs(low))), key=lambda o: o[1:])
    return best[n][2]


def demand_shifts(sales: DataFrame) -> DataFrame:
    """Months in which a product's demand moved to a lasting new level, with the mean before and after.

    A product has at most one row per calendar month when its series is cut.
    """
    lines = once(sales, "row_id", "product_id", "order_date", "quantity")
    monthly = lines.groupBy(trimmed("product_id").alias("product_id"), F.trunc("order_date", "month").alias("month")).agg(
        F.coalesce(F.sum("quantity"), F.lit(0)).cast("bigint").alias("units"))
    first, last = sales.agg(F.trunc(F.min("order_date"), "month"), F.trunc(F.max("order_date"), "month")).first()
    months = pd.date_range(first, last, freq="MS") if first else pd.DatetimeIndex([])

    def shifts(product: pd.DataFrame) -> pd.DataFrame:
        series = pd.Series(product["units"].to_numpy(), pd.to_datetime(product["month"])).reindex(months, fill_value=0).to_numpy()
        cuts = best_cuts(series)
        ends = [0, *cuts, len(series)]
        means = [float(series[a:b].mean()) for a, b in zip(ends[:-1], ends[1:], strict=True)]
        return pd.DataFrame({"product_id": product["product_id"].iloc[0], "month": pd.Series([months[c].date() for c in cuts], dtype=object),
                             "mean_before": means[:-1], "mean_after": means[1:]})

    return monthly.groupBy("product_id").applyInPandas(shifts, "product_id string, month date, mean_before double, mean_after double")


def longer_sets(found: DataFrame, min_baskets: int) -> DataFrame:
    """``basket``, ``items`` and ``n``: sets one item longer than those of ``found`` (``basket``, ``items``) in ``min_baskets`` or more.

    A basket joins two of its sets that differ in the last item only. Each set
    that is frequent enough arises once a basket, as all its parts are frequent too.
    """
    ends = found.groupBy("basket", F.expr("slice(items, 1, size(items) - 1)").alias("start")).agg(
        F.sort_array(F.collect_list(F.element_at("items", -1))).alias("ends")).where(F.size("ends") > 1)
    pairs = ends.select("basket", "start", "ends", F.posexplode("ends").alias("place", "end")).select(
        "basket", "start", "end", F.explode(F.expr("slice(ends, place + 2, size(ends))")).alias("next"))
    sets = pairs.select("basket", F.concat("start", F.array("end", "next")).alias("items"))
    counts = sets.groupBy("items").agg(F.count("*").alias("n")).where(F.col("n") >= min_baskets)
    return sets.join(counts, "items")


def products_bought_together(sales: DataFrame, min_orders: int = 5) -> DataFrame:
    """Sets of two or more products that ``min_orders`` orders or more contain, with support and lift.

    Sets grow by one product a pass, inside the orders that contain them, so
    that tasks hold no more than the sets of one order at a time.
    """
    lines = cut_lineage(sales.select("order_id", trimmed("product_id").alias("product")).distinct())
    orders = lines.select("order_id").distinct().count()
    single = cut_lineage(lines.where("product is not null").groupBy("product").agg(F.count("*").alias("n")).where(F.col("n") >= min_orders)
                         .withColumn("item", F.monotonically_increasing_id()))
    found = lines.join(single, "product").select(F.col("order_id").alias("basket"), F.array("item").alias("items"))
    passes = []
    while not passes or not found.isEmpty():
        found = cut_lineage(longer_sets(found, min_orders))
        passes.append(found.select("items", "n").distinct())
    by_chance = F.aggregate(F.sort_array(F.collect_list(F.col("of") / orders)), F.lit(1.0), lambda a, b: a * b)
    support = F.col("orders") / orders
    members = reduce(DataFrame.unionByName, passes).select("items", F.col("n").alias("orders"), F.explode("items").alias("item"))
    return (members.join(single.select("item", "product", F.col("n").alias("of")), "item").groupBy("items", "orders")
            .agg(F.sort_array(F.collect_list("product")).alias("products"), by_chance.alias("_chance"))
            .select("products", "orders", support.alias("support"), (support / F.col("_chance")).alias("lift")))
