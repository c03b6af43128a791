"""Physical plans keep the properties the jobs rely on at scale."""

from __future__ import annotations

import inspect
import re

import pytest

from stockpulse.plans import jobs

REPORTS = [n for n, f in inspect.getmembers(jobs, inspect.isfunction)
           if f.__module__ == jobs.__name__ and not n.startswith("_") and n != "approx_column_cardinality"]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _optimized(df) -> str:
    return df._jdf.queryExecution().optimizedPlan().toString()


@pytest.fixture(scope="module")
def root(data_dir):
    return str(data_dir / "sf0.001")


@pytest.mark.parametrize("name", REPORTS)
def test_windows_are_partitioned_or_calendar_sized(spark, root, name):
    """A window without PARTITION BY runs in one task, which is only acceptable
    over the calendar-sized grid of days (ordered by full_date or day_idx)."""
    plan = _optimized(getattr(jobs, name)(spark, root))
    seen = 0
    for line in plan.splitlines():
        if "Window [" not in line:
            continue
        seen += 1
        line = line.rstrip()
        if re.search(r"\], \[[^\[\]]*\], \[[^\[\]]*\]$", line):
            continue
        only = re.search(r"\], \[([^\[\]]*)\]$", line).group(1)
        if " ASC" not in only and " DESC" not in only:
            continue  # a partition list without ordering
        assert re.match(r"(full_date|day_idx)#\d+ ASC", only), line
    if name in ("stockout_days", "daily_total_inventory", "stockout_episodes"):
        assert seen > 0


def test_scan_reads_only_needed_columns(spark, root):
    plan = _plan(jobs.sales_by_region(spark, root))
    schema = re.findall(r"ReadSchema: struct<([^>]*)>", plan)
    assert schema and all(set(re.findall(r"(\w+):", s)) <= {"row_id", "region", "sales"} for s in schema)


def test_order_lookup_pushes_filter(spark, root):
    plan = _plan(jobs.order_lookup(spark, root))
    assert "PushedFilters: [IsNotNull(order_id), EqualTo(order_id,US-2015-0000000)]" in plan


def test_fan_out_kpi_never_joins_facts_row_by_row(spark, root):
    """The inflated on-hand figure is computed from per-product aggregates."""
    plan = _optimized(jobs.on_hand_by_product(spark, root))
    joins = [line for line in plan.splitlines() if "Join " in line]
    assert len(joins) == 2
    assert plan.count("Aggregate [product_id") >= 2


def test_calendar_is_the_only_hinted_broadcast(spark, root):
    """Dimensions grow with the data and are never broadcast on faith."""
    df = jobs.sales_by_segment(spark, root)
    assert "broadcast" not in df._jdf.queryExecution().logical().toString().lower()


def test_facts_never_join_the_product_table_in_the_ledger(spark, root):
    """Product membership is decided per product after the daily reduction."""
    plan = _optimized(jobs.stock_intervals(spark, root))
    assert "LeftSemi" not in plan
    joins = [line.strip() for line in plan.splitlines() if "Join " in line]
    # The grid-day lookup of the movements and the seed rows, both on the broadcast grid.
    assert len(joins) == 2 and all("rightHint=(strategy=broadcast)" in j for j in joins)
