"""A four-product ledger worked out by hand pins every stock report.

Products A and B are in category X, C and D in Y. Every sale ships on its
order date. On hand, by day from 2015-12-29 to 2016-01-03:

    A  10   6   0*  0*  5   5
    B   0  -3* -3*  1   1  -1*
    C   0   6   6   6   6   6
    D   0   0   0   0   0   0          (* = stockout day)
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from stockpulse.operators import ledger as ledgers
from stockpulse.operators import stock
from stockpulse.operators.ledger import stock_intervals
from stockpulse.plans.warehouse import Warehouse
from tests.helpers import product, raw_tables, receipt, sale

D = dt.date
DAYS = [D(2015, 12, 29), D(2015, 12, 30), D(2015, 12, 31), D(2016, 1, 1), D(2016, 1, 2), D(2016, 1, 3)]
ON_HAND = {
    "A": [10, 6, 0, 0, 5, 5],
    "B": [0, -3, -3, 1, 1, -1],
    "C": [0, 6, 6, 6, 6, 6],
    "D": [0, 0, 0, 0, 0, 0],
}


@pytest.fixture(scope="module")
def wh(spark):
    raw = raw_tables(
        spark,
        raw_dim_product=[product("A", "X"), product("B", "X"), product("C", "Y"), product("D", "Y")],
        raw_fact_receipt=[receipt(1, "A", "2015-12-29", 10), receipt(2, "C", "2015-12-30", 6),
                          receipt(3, "B", "2016-01-01", 4), receipt(4, "A", "2016-01-02", 5)],
        raw_fact_sales=[sale(1, "A", "2015-12-30", 4), sale(2, "B", "2015-12-30", 3),
                        sale(3, "A", "2015-12-31", 3), sale(4, "A", "2015-12-31", 3),
                        sale(5, "B", "2016-01-03", 2)],
    )
    return Warehouse(spark, raw)


def _by(rows, key, value):
    return {r[key]: r[value] for r in rows}


def test_snapshot_values(wh):
    rows = wh.snapshot.collect()
    assert len(rows) == 24
    got = {(r.product_id, r.snapshot_date): r.quantity_on_hand for r in rows}
    want = {(p, d): v for p, vals in ON_HAND.items() for d, v in zip(DAYS, vals)}
    assert got == want
    for r in rows:
        assert r.quantity_on_hand == r.cumulative_received_qty - r.cumulative_sold_qty


def test_intervals_expand_to_snapshot(wh):
    runs = stock_intervals(wh.ledger).collect()
    a = sorted((r.valid_from, r.valid_to, r.quantity_on_hand) for r in runs if r.product_id == "A")
    assert a == [(DAYS[0], DAYS[0], 10), (DAYS[1], DAYS[1], 6), (DAYS[2], DAYS[3], 0), (DAYS[4], DAYS[5], 5)]
    d = [r for r in runs if r.product_id == "D"]
    assert len(d) == 1 and d[0].days == 6 and d[0].quantity_on_hand == 0


def test_daily_total(wh):
    rows = sorted(stock.daily_total_inventory(wh.ledger).collect())
    assert [r.total_inventory_units for r in rows] == [10, 9, 3, 7, 12, 10]


def test_row_filters(wh):
    assert stock.negative_inventory(wh.ledger).count() == 3
    assert stock.active_snapshot_count(wh.ledger).first().active_rows == 16
    assert stock.zero_stock_rows(wh.ledger).count() == 10
    first = stock.active_snapshot_rows(wh.ledger, 3).collect()
    assert [(r.snapshot_date, r.product_id) for r in first] == [(DAYS[0], "A"), (DAYS[1], "A"), (DAYS[1], "B")]
    head = stock.snapshot_head(wh.ledger, 5).collect()
    assert [(r.snapshot_date, r.product_id) for r in head] == [
        (DAYS[0], "A"), (DAYS[0], "B"), (DAYS[0], "C"), (DAYS[0], "D"), (DAYS[1], "A")]
    latest = stock.latest_inventory(wh.ledger).collect()
    assert [(r.product_id, r.quantity_on_hand) for r in latest] == [("B", -1), ("D", 0), ("A", 5), ("C", 6)]


def test_on_hand_fan_out(wh):
    got = _by(stock.on_hand_by_product(wh.dim_product, wh.fact_receipt, wh.fact_sales).collect(),
              "product_id", "inventory_on_hand")
    assert got == {"A": 25, "B": 3, "C": None, "D": None}
    fixed = _by(stock.on_hand_by_product(wh.dim_product, wh.fact_receipt, wh.fact_sales, corrected=True).collect(),
                "product_id", "inventory_on_hand")
    assert fixed == {"A": 5, "B": -1, "C": 6, "D": 0}
    order = [r.product_id for r in stock.on_hand_by_product(wh.dim_product, wh.fact_receipt, wh.fact_sales).collect()]
    assert order == ["C", "D", "A", "B"]


def test_year_end(wh):
    got = {(r.year, r.category): r.total_inventory for r in stock.year_end_inventory(wh.ledger, wh.dim_product).collect()}
    assert got == {(2015, "X"): -3, (2015, "Y"): 6, (2016, "X"): 4, (2016, "Y"): 6}


def test_stockouts(wh):
    per = _by(stock.stockout_days(wh.ledger, wh.dim_product).collect(), "product_id", "stockout_days")
    assert per == {"A": 2, "B": 3, "C": 0, "D": 0}
    assert stock.avg_stockout_days(wh.ledger, wh.dim_product).first().avg_stockout_days == Decimal("1.25")
    by_year = stock.stockout_days_by_year(wh.ledger, wh.dim_product)
    yearly = _by(stock.avg_stockout_by_year(by_year).collect(), "stockout_year", "avg_stockout_days")
    assert yearly == {2015: Decimal("0.75"), 2016: Decimal("0.50")}
    cat = {(r.category, r.year): r.avg_stockout_days for r in stock.avg_stockout_by_category_year(by_year).collect()}
    assert cat == {("X", 2015): Decimal("1.50"), ("X", 2016): Decimal("1.00"),
                   ("Y", 2015): Decimal("0.00"), ("Y", 2016): Decimal("0.00")}
    chronic = [tuple(r) for r in stock.chronic_stockouts(by_year, threshold=1).collect()]
    assert chronic == [("X", 2015, 1)]
    episodes = {(r.product_id, r.start_date): r.days for r in stock.stockout_episodes(wh.ledger).collect()}
    assert episodes == {("A", DAYS[2]): 2, ("B", DAYS[1]): 2, ("B", DAYS[5]): 1}


def test_days_of_inventory(wh):
    rows = stock.days_of_inventory(wh.ledger, wh.fact_sales, wh.dim_product, 2015).collect()
    got = {r.product_id: (r.quantity_on_hand, r.avg_daily_sales, r.days_of_inventory) for r in rows}
    assert got == {"A": (0, Decimal("0.03"), Decimal("0.00")), "B": (-3, Decimal("0.01"), Decimal("-365.00")),
                   "C": (6, Decimal("0.00"), None), "D": (0, Decimal("0.00"), None)}
    assert [r.product_id for r in rows][-2:] in (["C", "D"], ["D", "C"])


def test_turnover(wh):
    got = _by(stock.inventory_turnover(wh.ledger).collect(), "product_id", "turnover_ratio")
    assert got == {"A": Decimal("10.15"), "B": Decimal("-20.40"), "C": Decimal("0.00"), "D": None}
    fixed = _by(stock.inventory_turnover(wh.ledger, corrected=True).collect(), "product_id", "turnover_ratio")
    assert fixed == {"A": Decimal("2.31"), "B": Decimal("-6.00"), "C": Decimal("0.00"), "D": None}


def test_padded_ids_split_ledgers(spark):
    """A receipt with a space-padded product id counts only once ids are trimmed."""
    raw = raw_tables(
        spark,
        raw_dim_product=[product("A", "X")],
        raw_fact_receipt=[receipt(1, " A", "2015-12-29", 10), receipt(2, "A", "2015-12-30", 1)],
        raw_fact_sales=[sale(1, "A", "2015-12-31", 2)],
    )
    wh = Warehouse(spark, raw)
    trimmed_end = stock.latest_inventory(wh.ledger).first().quantity_on_hand
    exact_end = [r for r in wh.ledger_untrimmed.snapshot().collect() if r.snapshot_date == D(2015, 12, 31)]
    assert trimmed_end == 9
    assert [r.quantity_on_hand for r in exact_end] == [-1]


def test_no_movements_gives_empty_ledger(spark):
    wh = Warehouse(spark, raw_tables(spark, raw_dim_product=[product("A", "X")]))
    assert wh.snapshot.count() == 0
    assert stock.avg_stockout_days(wh.ledger, wh.dim_product).first().avg_stockout_days == Decimal("0.00")


def test_bounds_from_sales_when_no_receipts(spark):
    raw = raw_tables(spark, raw_dim_product=[product("A", "X"), product("B", "X")],
                     raw_fact_sales=[sale(1, "A", "2016-02-01", 1), sale(2, "A", "2016-02-03", 1)])
    snap = Warehouse(spark, raw).snapshot.collect()
    assert len(snap) == 6
    assert min(r.snapshot_date for r in snap) == D(2016, 2, 1)


def test_receipt_after_calendar_is_clipped(spark):
    raw = raw_tables(spark, raw_dim_product=[product("A", "X")],
                     raw_fact_receipt=[receipt(1, "A", "2018-12-30", 5), receipt(2, "A", "2019-01-05", 7)])
    wh = Warehouse(spark, raw)
    snap = wh.snapshot.collect()
    assert [r.quantity_on_hand for r in snap] == [5, 5]
    recon = stock.snapshot_ledger_reconciliation(wh.ledger, wh.dim_product, wh.receipts_daily, wh.sales_daily)
    assert [tuple(r) for r in recon.collect()] == [("A", 5, 12, 7)]


def test_repeated_rows_count_once(spark):
    dup = sale(1, "A", "2016-02-01", 3)
    raw = raw_tables(spark, raw_dim_product=[product("A", "X")],
                     raw_fact_receipt=[receipt(1, "A", "2016-02-01", 5)] * 3,
                     raw_fact_sales=[dup, dup, sale(2, "A", "2016-02-02", None)])
    wh = Warehouse(spark, raw)
    assert [r.quantity_on_hand for r in sorted(wh.snapshot.collect())] == [2, 2]
    assert wh.fact_sales.count() == 3


def test_overlapping_intervals_are_found(wh):
    """A sound ledger has none; an interval laid over two others makes three."""
    from stockpulse.operators.ledger import StockLedger
    assert wh.ledger.overlapping().count() == 0
    whole = wh.ledger.intervals.where("product_id = 'C'").limit(1).selectExpr(
        "product_id", "1 from_idx", "6 to_idx", *wh.ledger.intervals.columns[3:])
    broken = StockLedger(wh.ledger.grid, wh.ledger.intervals.unionByName(whole))
    assert {r.product_id for r in broken.overlapping().collect()} == {"C"}
    assert broken.overlapping().count() == 3


def test_more_movements_are_shared_by_more_tasks(spark, monkeypatch):
    monkeypatch.setattr(ledgers, "TASK_MOVEMENTS", 2)
    wh = Warehouse(spark, raw_tables(spark, raw_dim_product=[product("A", "X")],
                                     raw_fact_sales=[sale(i, "A", "2016-01-04", 1) for i in range(40)]))
    assert ", 20), REPARTITION_BY_NUM" in wh.ledger.intervals._jdf.queryExecution().executedPlan().toString()
    assert [(r.cum_out, r.days) for r in wh.ledger.intervals.collect()] == [(40, 1)]
