"""Customer and demand reports on rows worked out by hand or compared with all possibilities. All rows are made up."""

from __future__ import annotations

import datetime as dt
import itertools
import math
import random
from collections import Counter

import numpy as np
import pytest

from stockpulse.operators import customers, demand
from stockpulse.plans.warehouse import Warehouse
from tests.helpers import product, raw_tables, receipt, sale

D = dt.date


def _sales(spark, rows):
    return Warehouse(spark, raw_tables(spark, raw_fact_sales=rows)).fact_sales


def test_retention_counts_active_customers_up_to_the_cut_off(spark):
    days = {"lost at once": ["2015-01-01"], "lost after 10": ["2015-01-01", "2015-01-11"], "again 10": ["2015-02-01", "2015-02-11"],
            "active": ["2015-01-01", "2016-12-31"], "late": ["2016-06-01"]}
    rows = [sale(i, "A", day, 1, customer=who) for i, (who, day) in enumerate((w, d) for w, ds in days.items() for d in ds)]
    got = [tuple(r) for r in demand.customer_retention(_sales(spark, rows + rows[:2])).orderBy("days").collect()]
    # Cut-off: 2016-01-01, so "late" is left out. Four customers, one lost at 0 days, then two of three at 10.
    assert got == [(0, 4, 1, 0.75), (10, 3, 2, pytest.approx(0.25))]


def test_history_fills_gaps_and_joins_equal_days(spark):
    def line(i, day, city):
        row = list(sale(i, "A", day, 1, customer="C"))
        row[9] = city
        return tuple(row)
    rows = [line(1, "2016-01-01", None), line(2, "2016-01-05", "Ulm"), line(3, "2016-01-09", "Bonn"), line(4, "2016-01-09", "Ulm"),
            line(5, "2016-02-01", "Bonn"), line(6, "2016-03-01", None)]
    got = demand.customer_history(_sales(spark, rows + rows)).orderBy("valid_from").collect()
    assert [(r.valid_from, r.valid_to, r.city) for r in got] == [(D(2016, 1, 1), D(2016, 1, 31), "Ulm"), (D(2016, 2, 1), None, "Bonn")]


def test_names_one_slip_apart_are_one_customer(spark):
    names = {"C1": "Ann Smith", "C2": "ann  smiht ", "C3": "An Smith", "C4": "Ann Smyth", "C5": "Ann Smytha", "C6": "Bob Jones", "C7": "Nora Smith",
             "C8": "Ann Smith", "C9": "Bbo Jones", "D1": "Ann Smiths"}
    places = {"C8": ("Town", None), "D1": ("Other", "State")}
    rows = [(i, n, "Consumer", "East", *places.get(i, (" TOWN" if i == "C3" else "Town", "State")), "United States") for i, n in names.items()]
    wh = Warehouse(spark, raw_tables(spark, raw_dim_customer=rows, raw_fact_sales=[
        sale(1, "A", "2016-01-01", 1, customer="C2"), sale(2, "A", "2016-01-01", 1, customer="C5"), sale(2, "A", "2016-01-01", 1, customer="C5"),
        sale(3, "A", "2016-01-01", 1, customer="C9", amount=None)]))
    got = {r.master_customer_id: (r.customer_ids, int(r.revenue)) for r in customers.customer_master(wh.dim_customer, wh.fact_sales).collect()}
    assert got == {"C1": (["C1", "C2", "C3", "C4", "C5"], 20), "C6": (["C6", "C9"], 0), "C7": (["C7"], 0), "C8": (["C8"], 0), "D1": (["D1"], 0)}


def test_customer_names_are_never_gathered_on_the_driver(spark):
    links = customers.same_customer_links(Warehouse(spark, raw_tables(spark, raw_dim_customer=[
        ("C1", "Ann Smith", "Consumer", "East", "Town", "State", "United States")])).dim_customer)
    plan = links._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_classes_end_where_the_revenue_before_reaches_the_bound(spark):
    wh = Warehouse(spark, raw_tables(spark, raw_dim_product=[product(p, "X") for p in ("A", "B", "C ", "D", "E")], raw_fact_sales=[
        sale(1, "B", "2016-01-01", 1, amount="$80.00"), sale(2, "A", "2016-01-01", 1, amount="$10.00"),
        sale(3, " C", "2016-01-01", 1, amount="$10.00"), sale(4, "unknown", "2016-01-01", 1, amount="$900.00"), sale(5, "D", "2016-01-01", 1, amount=None)]))
    got = demand.product_abc_classes(wh.dim_product, wh.fact_sales).orderBy("revenue_rank").collect()
    assert [(r.product_id, int(r.revenue), r.revenue_rank, r.abc_class) for r in got] == [
        ("B", 80, 1, "A"), ("A", 10, 2, "B"), ("C ", 10, 3, "B"), ("D", 0, 4, "C"), ("E", 0, 5, "C")]


def test_safety_stock_from_three_waits(spark):
    def order(po, day):
        return (po, "A", "S", "Supplier", day, None, 5, None, None, "Received")
    wh = Warehouse(spark, raw_tables(
        spark, raw_fact_purchase=[order("P1", "2016-01-02"), order("P2", "2016-01-04"), order("P3", "2016-01-05"), order("P4", "2016-01-31")],
        raw_fact_receipt=[receipt(1, "A", "2016-01-04", 5, "P1"), receipt(2, "A", "2016-01-09", 1, "P1"), receipt(3, "A", "2016-01-06", 5, "P2"),
                          receipt(4, "A", "2016-01-07", 5, "P3"), receipt(5, "A", "2016-02-09", 5, "P4")],
        raw_fact_sales=[sale(1, "A", "2016-01-01", 9), sale(2, "A ", "2016-01-03", 4), sale(3, "A", "2016-01-05", 6), sale(4, "A", "2016-01-31", 1)]))
    # P1 waits on the 2nd and 3rd (4 units), P2 on the 4th and 5th (6), P3 on the 5th and 6th (6); P4 waits past the last order.
    assert [tuple(r) for r in demand.safety_stock(wh.fact_purchase, wh.fact_receipt, wh.fact_sales).collect()] == [
        ("A", 3, pytest.approx(16 / 3), 6, pytest.approx(6 - 16 / 3))]


def test_cuts_match_a_search_of_all_cuts():
    rng = random.Random(3)
    for _ in range(60):
        n = rng.randint(4, 14)
        series = np.array([rng.choice([0, 1, 10]) + (20 if i >= n // 2 else 0) * rng.randint(0, 1) for i in range(n)])
        price = 2 * float(np.var(series)) * math.log(n)

        def cost(cuts, series=series, price=price):
            ends = [0, *cuts, len(series)]
            return sum(float(((series[a:b] - series[a:b].mean()) ** 2).sum()) for a, b in itertools.pairwise(ends)) + price * len(cuts)
        choices = [c for k in range(4) for c in itertools.combinations(range(1, n), k)
                   if all(b - a >= 3 for a, b in itertools.pairwise([0, *c, n]))] if n >= 6 else [()]
        low = min(map(cost, choices))
        assert tuple(demand.best_cuts(series, 3)) == next(c for c in choices if cost(c) <= low + 1e-9 * max(1, low))


def test_a_planted_shift_is_dated(spark):
    rows = [sale(100 * m + k, "A" if k else "B", f"{2015 + m // 12}-{m % 12 + 1:02d}-05", 1, quantity=5 if m < 14 else 20)
            for m in range(24) for k in range(2)]
    rows += [sale(5000 + m, "C", f"2016-{m + 1:02d}-07", 1, quantity=1) for m in range(0, 12, 11)]  # C never shifts for long
    got = {r.product_id: r for r in demand.demand_shifts(_sales(spark, rows)).collect()}
    assert (got["A"].month, got["A"].mean_before, got["A"].mean_after) == (D(2016, 3, 1), 5.0, 20.0)
    assert set(got) == {"A", "B"}


def test_sets_of_products_match_counting_every_set(spark):
    rng, rows = random.Random(5), []
    for i in range(60):
        for item in rng.sample("ABCDEF", rng.randint(1, 4)) + (["X", "Y ", "Z"] if i % 4 == 0 else []):
            rows.append(sale(len(rows), item, "2016-01-01", 1, order_id=f"O{i}"))
    baskets = {}
    for r in rows:
        baskets.setdefault(r[1], set()).add(next(x for x in r if isinstance(x, str) and x.strip() in "ABCDEFXYZ").strip())
    count = Counter(s for b in baskets.values() for k in range(1, 8) for s in itertools.combinations(sorted(b), k))
    want = {s: n for s, n in count.items() if len(s) > 1 and n >= 5}
    got = {tuple(r.products): r for r in demand.products_bought_together(_sales(spark, rows + rows[:9])).collect()}
    assert {s: r.orders for s, r in got.items()} == want and ("X", "Y", "Z") in want
    for s, r in got.items():
        assert r.support == pytest.approx(want[s] / 60)
        assert r.lift == pytest.approx(want[s] / 60 / math.prod(count[p,] / 60 for p in s))


def test_sets_grow_by_one_item_inside_their_baskets(spark):
    found = spark.createDataFrame([(b, [1, i]) for b in (7, 8) for i in (2, 3, 4)] + [(9, [1, 2]), (9, [1, 3]), (8, [2, 3])], "basket int, items array<int>")
    got = {(r.basket, tuple(r["items"]), r.n) for r in demand.longer_sets(found, 3).collect()}
    assert got == {(b, (1, 2, 3), 3) for b in (7, 8, 9)}
