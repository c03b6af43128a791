"""Streaming jobs: repeated deliveries count once, late rows correct earlier
results, and a restart from the checkpoint neither loses nor repeats rows.
All rows are invented for the test."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

import pytest

from stockpulse.schemas import RAW_SCHEMAS
from stockpulse.streaming import live
from tests.helpers import receipt, sale


def _land(spark, folder, table, name, rows):
    spark.createDataFrame(rows, RAW_SCHEMAS[table]).coalesce(1).write.parquet(os.path.join(folder, name))


def test_ingest_once_per_row_id_across_restart(spark, scratch):
    landing, out, ck = (os.path.join(scratch, p) for p in ("landing", "out", "ck"))
    _land(spark, landing, "raw_fact_sales", "d1", [sale(1, "A", "2016-01-01", 1), sale(2, "A", "2016-01-02", 2)])
    live.ingest_sales(spark, landing, out, ck)
    _land(spark, landing, "raw_fact_sales", "d2", [sale(2, "A", "2016-01-02", 2), sale(3, " B", "2015-06-01", 3)])
    live.ingest_sales(spark, landing, out, ck)
    live.ingest_sales(spark, landing, out, ck)
    got = sorted((r.row_id, r.product_id, r.order_date) for r in live.read_sink(spark, out).collect())
    assert got == [(1, "A", dt.date(2016, 1, 1)), (2, "A", dt.date(2016, 1, 2)), (3, " B", dt.date(2015, 6, 1))]


def test_negative_days_retracted_by_a_late_receipt(spark, scratch):
    sales, receipts, out, ck = (os.path.join(scratch, p) for p in ("s", "r", "out", "ck"))
    _land(spark, sales, "raw_fact_sales", "d1", [sale(1, "A", "2016-01-02", 3), sale(2, "A", "2016-01-04", 1)])
    _land(spark, receipts, "raw_fact_receipt", "d1", [receipt(1, "A", "2016-01-03", 2)])
    live.negative_stock_days(spark, sales, receipts, out, ck)
    alerts = {(r.movement_date.day, r.balance) for r in live.read_stream_table(spark, f"{out}/alerts").collect()}
    assert alerts == {(2, -3), (3, -1), (4, -2)}
    # A receipt dated before the first sale arrives late, delivered twice.
    _land(spark, receipts, "raw_fact_receipt", "d2", [receipt(2, " A", "2016-01-01", 5), receipt(2, " A", "2016-01-01", 5)])
    live.negative_stock_days(spark, sales, receipts, out, ck)
    assert live.read_stream_table(spark, f"{out}/alerts").count() == 0
    # A late sale brings one back.
    _land(spark, sales, "raw_fact_sales", "d2", [sale(3, "A", "2016-01-04", 4)])
    live.negative_stock_days(spark, sales, receipts, out, ck)
    alerts = {(r.movement_date.day, r.balance) for r in live.read_stream_table(spark, f"{out}/alerts").collect()}
    assert alerts == {(4, -1)}


def test_on_hand_and_daily_movements(spark, scratch):
    sales, receipts = os.path.join(scratch, "s"), os.path.join(scratch, "r")
    _land(spark, sales, "raw_fact_sales", "d1", [sale(1, "A", "2016-01-02", 3), sale(1, "A", "2016-01-02", 3),
                                                 sale(2, "B", "2016-01-02", None)])
    _land(spark, receipts, "raw_fact_receipt", "d1", [receipt(1, "A", "2016-01-01", 10), receipt(2, "C", "2016-01-05", None)])
    live.on_hand(spark, sales, receipts, os.path.join(scratch, "oh"), os.path.join(scratch, "ck1"))
    got = {r.product_id: (r.total_received, r.total_sold, r.on_hand, r.last_movement_date.day)
           for r in live.read_stream_table(spark, os.path.join(scratch, "oh")).collect()}
    assert got == {"A": (10, 3, 7, 2), "B": (0, 0, 0, 2), "C": (0, 0, 0, 5)}
    live.daily_movements(spark, sales, receipts, os.path.join(scratch, "dm"), os.path.join(scratch, "ck2"))
    daily = {(r.movement_date.day, r.product_id): (r.qty_in, r.qty_out)
             for r in live.read_stream_table(spark, os.path.join(scratch, "dm")).collect()}
    assert daily == {(1, "A"): (10, 0), (2, "A"): (0, 3), (2, "B"): (0, 0), (5, "C"): (0, 0)}


def test_a_run_rewrites_the_table_once_and_merges_what_a_stopped_run_left(spark, scratch, monkeypatch):
    sales, receipts, out, ck = (os.path.join(scratch, p) for p in ("s", "r", "out", "ck"))
    upsert, calls = live.tables.upsert, []

    def stop(*args):
        raise RuntimeError("stopped")

    def run():
        live.daily_movements(spark, sales, receipts, out, ck, files_per_batch=1)

    for i in range(1, 4):
        _land(spark, sales, "raw_fact_sales", f"d{i}", [sale(i, "A", "2016-01-02", i)])
    _land(spark, receipts, "raw_fact_receipt", "d1", [receipt(1, "A", "2016-01-01", 10)])
    monkeypatch.setattr(live.tables, "upsert", stop)
    with pytest.raises(RuntimeError, match="stopped"):
        run()
    monkeypatch.setattr(live.tables, "upsert", lambda *args: calls.append(1) or upsert(*args))
    for i in range(4, 6):
        _land(spark, sales, "raw_fact_sales", f"d{i}", [sale(i, "B", "2016-01-02", i)])
    run()
    run()
    assert len(calls) == 1
    got = {(r.movement_date.day, r.product_id): (r.qty_in, r.qty_out) for r in live.read_stream_table(spark, out).collect()}
    assert got == {(1, "A"): (10, 0), (2, "A"): (0, 6), (2, "B"): (0, 9)}


def test_revenue_by_day_and_category_keeps_null_groups(spark, scratch):
    sales = os.path.join(scratch, "s")
    rows = [sale(1, "A", "2016-01-02", 1, amount="$1,000.50"), sale(2, "A", "2016-01-02", 2, amount=None),
            sale(3, "A", "2016-01-02", 1, category=None, amount="$2.00")]
    _land(spark, sales, "raw_fact_sales", "d1", rows)
    _land(spark, sales, "raw_fact_sales", "d2", rows[:1])
    out = os.path.join(scratch, "out")
    live.sales_by_day_category(spark, sales, out, os.path.join(scratch, "ck"))
    got = {r.category: (r.total_sales, r.lines, r.units_sold) for r in live.read_stream_table(spark, out).collect()}
    assert got == {"X": (Decimal("1000.50"), 2, 3), None: (Decimal("2.00"), 1, 1)}


def test_overdue_purchases_are_withdrawn_by_their_receipt(spark, scratch):
    orders, receipts, out, ck = (os.path.join(scratch, p) for p in ("p", "r", "out", "ck"))

    def order(po, day, due, status="Open"):
        return (po, " A", "SPL-OFF-100", "Supplier", day, due, 5, "$1.00", "$5.00", status)

    def alerts():
        live.overdue_purchases(spark, orders, receipts, out, ck)
        return {r.purchase_order_id: (r.product_id, r.days_overdue) for r in live.read_overdue(spark, out).collect()}

    _land(spark, orders, "raw_fact_purchase", "d1", [
        order("P1", "2016-01-01", "2016-01-05"), order("P2", "2016-01-01", "2016-01-08", None),
        order("P3", "2016-01-01", "2016-01-02", "CANCELLED"), order("P4", "2016-01-01", None),
        order("P5", "2016-01-10", "2016-01-10")])
    # The receipt of P6 comes before the order itself.
    _land(spark, receipts, "raw_fact_receipt", "d1", [receipt(1, "A", "2016-01-03", 1, "P6")])
    assert alerts() == {"P1": ("A", 5), "P2": ("A", 2)}
    _land(spark, orders, "raw_fact_purchase", "d2", [order("P6", "2016-01-01", "2016-01-02")])
    _land(spark, receipts, "raw_fact_receipt", "d2", [receipt(2, "A", "2016-01-12", None, "P1")] * 2)
    assert alerts() == {"P2": ("A", 4), "P5": ("A", 2)}
    assert alerts() == {"P2": ("A", 4), "P5": ("A", 2)}
