"""Purchasing reports: supplier delivery performance and order fill.

Purchase orders carry an expected delivery date and an ordered quantity;
receipts record what actually arrived and when. Receipts are first reduced to
one row per purchase order (partial aggregation before the shuffle), so the
join to the orders is one row against one row, whatever the number of
deliveries per order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockpulse.functions import exact_ratio, trimmed
from stockpulse.operators.ledger import StockLedger
from stockpulse.operators.loads import once
from stockpulse.operators.stock import stockout_episodes


def receipts_per_order(receipts: DataFrame) -> DataFrame:
    """Per purchase order: first receipt date, units received (NULL as 0), receipt rows.

    Exactly repeated receipt rows count once.
    """
    r = once(receipts, "receipt_id", "purchase_order_id", "receipt_date", "received_quantity")
    return r.groupBy("purchase_order_id").agg(
        F.min("receipt_date").alias("first_receipt_date"),
        F.sum(F.coalesce(F.col("received_quantity").cast("bigint"), F.lit(0).cast("bigint"))).alias("received"),
        F.count(F.lit(1)).alias("receipts"))


def supplier_lead_time_performance(purchases: DataFrame, receipts: DataFrame) -> DataFrame:
    """Per supplier: orders, orders received, on time and late against the
    expected delivery date (judged by the first receipt), mean days late of
    the late ones and mean days from order to first receipt."""
    per_order = receipts_per_order(receipts)
    orders = purchases.select("purchase_order_id", "supplier_id", "order_date", "expected_delivery_date").join(
        per_order, "purchase_order_id", "left")
    got = F.col("first_receipt_date").isNotNull()
    judged = got & F.col("expected_delivery_date").isNotNull()
    late = judged & (F.col("first_receipt_date") > F.col("expected_delivery_date"))
    lead = F.datediff("first_receipt_date", "order_date")
    out = orders.groupBy("supplier_id").agg(
        F.count(F.lit(1)).alias("orders"),
        F.count_if(got).alias("received_orders"),
        F.count_if(judged & ~late).alias("on_time_orders"),
        F.count_if(late).alias("late_orders"),
        F.sum(F.when(late, F.datediff("first_receipt_date", "expected_delivery_date"))).alias("days_late"),
        F.sum(F.when(got & F.col("order_date").isNotNull(), lead)).alias("lead_days"),
        F.count_if(got & F.col("order_date").isNotNull()).alias("timed"))
    return out.select(
        "supplier_id", F.col("orders").cast("bigint"), F.col("received_orders").cast("bigint"),
        F.col("on_time_orders").cast("bigint"), F.col("late_orders").cast("bigint"),
        exact_ratio("days_late", "late_orders").alias("avg_days_late"),
        exact_ratio("lead_days", "timed").alias("avg_lead_days"))


def purchase_receipt_reconciliation(purchases: DataFrame, receipts: DataFrame) -> DataFrame:
    """Per purchase order: ordered and received units, receipt rows and a fill state
    (unreceived, partial, complete or over)."""
    per_order = receipts_per_order(receipts)
    out = purchases.select("purchase_order_id", "product_id", "supplier_id", "status", "order_quantity").join(
        per_order, "purchase_order_id", "left")
    received = F.coalesce("received", F.lit(0).cast("bigint"))
    n = F.coalesce("receipts", F.lit(0).cast("bigint"))
    state = (F.when(n == 0, "unreceived")
             .when(received < F.col("order_quantity"), "partial")
             .when(received == F.col("order_quantity"), "complete")
             .otherwise("over"))
    return out.select("purchase_order_id", "product_id", "supplier_id", "status", "order_quantity",
                      received.alias("received_quantity"), n.cast("bigint").alias("receipts"),
                      state.alias("fill_state"))


def stockout_causes(ledger: StockLedger, receipts: DataFrame, purchases: DataFrame) -> DataFrame:
    """Per run of stockout days: the purchase order that ended it, and how many of its days that order was late.

    A run ends with units received on the following day. Of the known orders
    they came from, the one expected first counts, then the smallest id. A run
    that lasts to the ledger's last day has not ended, so later receipts are
    left out. The orders are reduced to one per product and day before they
    meet the runs.
    """
    came = receipts.where("received_quantity > 0").select(
        trimmed("product_id").alias("product_id"), "receipt_date", "purchase_order_id").dropDuplicates()
    inside = F.broadcast(ledger.grid.select(F.col("full_date").alias("receipt_date")))  # one row a calendar day
    expected = F.col("expected_delivery_date")
    orders = purchases.select("purchase_order_id", "supplier_id", "expected_delivery_date")
    enders = came.join(inside, "receipt_date", "left_semi").join(orders, "purchase_order_id").groupBy(
        "product_id", F.date_sub("receipt_date", 1).alias("end_date")).agg(
        F.min(F.struct(expected.isNull(), expected, "purchase_order_id", "supplier_id")).alias("order"))
    due = F.col("order.expected_delivery_date")
    late = F.when(due.isNotNull(), F.greatest(F.datediff("end_date", F.greatest("start_date", due)) + 1, F.lit(0)))
    return stockout_episodes(ledger).join(enders, ["product_id", "end_date"], "left").select(
        "product_id", "start_date", "end_date", "days", "order.purchase_order_id", "order.supplier_id",
        late.alias("late_days"))
