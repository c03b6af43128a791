"""Buying, valuation and forecast reports on rows worked out by hand. All rows are made up."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from stockpulse.operators import planning, supply
from stockpulse.operators.calendar import calendar_build, missing_days
from stockpulse.plans.warehouse import Warehouse
from tests.helpers import product, raw_tables, receipt, sale

D = dt.date


def _order(po: str, item: str, quantity: int, cost: str | None, status: str) -> tuple:
    return (po, item, "SPL-OFF-100", "Supplier", "2015-12-01", None, quantity, cost, None, status)


@pytest.fixture(scope="module")
def wh(spark):
    """Ten units of A at 2.00, then five at 3.00; twelve ship in January, five in February, so two are never costed."""
    late = sale(3, "A ", "2016-02-01", 5, quantity=8, amount=None)
    return Warehouse(spark, raw_tables(
        spark, raw_dim_product=[product("A", "X"), product("B", "X")],
        raw_fact_purchase=[_order("P1", "A", 10, "$2.00", "Received"), _order("P2", "A", 9, "$3.00", "partially RECEIVED"),
                           _order("P3", "B", 4, None, "Received")],
        raw_fact_receipt=[receipt(2, " A", "2016-01-20", 5, "P2"), receipt(1, "A", "2016-01-01", 10, "P1"),
                          receipt(1, "A", "2016-01-01", 10, "P1"), receipt(3, "B", "2016-01-02", 4, "P3")],
        raw_fact_sales=[sale(1, "A", "2016-01-02", 7), sale(2, "A", "2016-01-03", 5, amount="$20.00"), late,
                        sale(4, "B", "2016-01-03", 1)]))


def test_cost_takes_the_oldest_units_first(wh):
    rows = planning.cost_of_goods_sold(wh.fact_sales, wh.fact_receipt, wh.fact_purchase).orderBy("product_id", "month").collect()
    assert [tuple(r) for r in rows] == [
        ("A", D(2016, 1, 1), Decimal("30.00"), 12, 0, Decimal("26.00")),
        ("A", D(2016, 2, 1), None, 5, 2, Decimal("9.00")),
        ("B", D(2016, 1, 1), Decimal("10.00"), 1, 1, Decimal("0.00"))]


def test_stock_left_is_the_youngest(wh):
    rows = planning.stock_age_and_value(wh.fact_sales, wh.fact_receipt, wh.fact_purchase).collect()
    assert [tuple(r) for r in rows] == [("RC-00000000003", "B", D(2016, 1, 2), 3, 30, None)]


def test_reorder_counts_what_is_still_to_come(wh):
    """A has -2 on hand and 4 to come, so it reaches its target of 2; without the open order it must be bought."""
    args = wh.fact_receipt, wh.fact_sales
    assert planning.replenishment_plan(wh.dim_product, *args, wh.fact_purchase).count() == 0
    rows = planning.replenishment_plan(wh.dim_product, *args, wh.fact_purchase.where("status = 'Received'")).collect()
    assert [tuple(r) for r in rows] == [("A", "SPL-OFF-100", -2, 0, 4, Decimal("2.00"))]


def test_lost_sales_are_those_of_days_that_close_without_stock(wh):
    """A closes 3 January at -2, is refilled on the 20th and closes 1 February at -2 again."""
    rows = planning.stockout_lost_sales(wh.ledger, wh.fact_sales).orderBy("month").collect()
    assert [tuple(r) for r in rows] == [("A", D(2016, 1, 1), 5, Decimal("20.00")), ("A", D(2016, 2, 1), 8, None)]


def test_service_and_receipt_mix(wh):
    rows = planning.order_service_level(wh.fact_sales).orderBy("month").collect()
    assert [tuple(r) for r in rows] == [(D(2016, 1, 1), "Standard", 3, 3, 3, 3), (D(2016, 2, 1), "Standard", 1, 0, 1, 0)]
    rows = planning.warehouse_receipt_mix(wh.fact_receipt).collect()
    assert [tuple(r) for r in rows] == [("WH-01", D(2016, 1, 1), 19, 0, 0, 0)]


def test_forecast_never_sees_the_months_it_is_tested_on(spark):
    def forecast(last: int) -> dict:
        lines = [sale(i, "A", f"{2015 + i // 12}-{i % 12 + 1:02d}-01", 1, quantity=10 if i < 21 else last) for i in range(24)]
        wh = Warehouse(spark, raw_tables(spark, raw_dim_product=[product("A", "X"), product("B", "X")], raw_fact_sales=lines))
        return {(r.product_id, r.month): (r.forecast_units, r.actual_units)
                for r in planning.demand_forecast(wh.dim_product, wh.fact_sales).collect()}

    few, many = forecast(1), forecast(1000)
    assert len(few) == 12
    assert few["A", D(2016, 10, 1)] == (10.0, 1) and many["A", D(2016, 10, 1)] == (10.0, 1000)
    assert few["B", D(2016, 12, 1)] == (0.0, 0) and few["B", D(2017, 1, 1)] == (0.0, None)


def test_forecast_beats_last_years_month(spark, data_dir):
    """Squared error over the three months held out, against repeating each product's demand of a year earlier."""
    from stockpulse.plans import jobs
    root = str(data_dir / "sf0.001")
    seen = jobs.demand_forecast(spark, root).where("actual_units is not null").toPandas()
    lines = Warehouse.from_folder(spark, root).fact_sales.select("row_id", "product_id", "order_date", "quantity").distinct().toPandas()
    key = lines["order_date"].map(lambda d: D(d.year + 1, d.month, 1))
    earlier = lines.groupby([lines["product_id"].str.strip(), key])["quantity"].sum().to_dict()
    naive = [earlier.get((p.strip(), m), 0) for p, m in zip(seen["product_id"], seen["month"], strict=True)]
    assert ((seen["forecast_units"] - seen["actual_units"]) ** 2).sum() < ((naive - seen["actual_units"]) ** 2).sum()


def test_calendar_needs_only_days_it_lacks(spark):
    days = calendar_build(spark, "2016-01-02", "2016-01-03")
    facts = spark.createDataFrame([(D(2016, 1, 5),), (None,)], "d date")
    new = missing_days(days, [(facts, "d")])
    assert [r.date_key for r in new.orderBy("date_key").collect()] == [20160104, 20160105]
    assert missing_days(days.unionByName(new), [(facts, "d")]) is None


def test_stockouts_are_laid_to_the_order_that_ended_them(spark):
    def order(po, due):
        return (po, "A", "SPL-OFF-100", "Supplier", "2015-12-01", due, 5, "$1.00", "$5.00", "Received")

    tables = Warehouse(spark, raw_tables(
        spark, raw_dim_product=[product("A", "X")],
        raw_fact_purchase=[order("P1", "2016-01-04"), order("P2", None), order("P3", "2016-02-20")],
        raw_fact_receipt=[receipt(1, "A", "2016-01-01", 5, "P0"), receipt(2, " A", "2016-01-07", 5, "P2"),
                          receipt(3, "A", "2016-01-07", 1, "P1"), receipt(4, "A", "2016-01-12", 5, "P3"),
                          receipt(5, "A", "2016-01-16", 3, "P9")],
        raw_fact_sales=[sale(1, "A", "2016-01-02", 5), sale(2, "A", "2016-01-10", 6), sale(3, "A", "2016-01-14", 5),
                        sale(4, "A", "2016-01-18", 3), sale(5, "A", "2016-01-19", 0)]))
    rows = supply.stockout_causes(tables.ledger, tables.fact_receipt, tables.fact_purchase).orderBy("start_date").collect()
    assert [(r.start_date.day, r.end_date.day, r.days, r.purchase_order_id, r.late_days) for r in rows] == [
        (2, 6, 5, "P1", 3),     # due on the 4th, came on the 7th
        (10, 11, 2, "P3", 0),   # came before it was due
        (14, 15, 2, None, None),  # ended by an unknown order
        (18, 19, 2, None, None)]  # not ended yet
