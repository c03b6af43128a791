"""Loads store their tables, and a bad value leaves the earlier content. All rows are made up for the tests."""

from __future__ import annotations

import pytest

from stockpulse.plans import jobs
from stockpulse.session import default_location
from stockpulse.sources.tables import read_table
from tests.helpers import product, raw_tables, sale


def _save(spark, folder, **rows):
    for name, df in raw_tables(spark, **rows).items():
        df.write.mode("overwrite").parquet(f"{folder}/{name}.parquet")


def test_bad_price_fails_the_load_and_keeps_the_stored_table(spark, scratch):
    good, bad = product("OFF-PA-1", "X"), list(product("OFF-PA-2", "X"))
    bad[8] = "(3.00)"
    _save(spark, scratch, raw_dim_product=[good])
    assert jobs.load_dim_product(spark, scratch).count() == 1
    _save(spark, scratch, raw_dim_product=[good, tuple(bad)])
    with pytest.raises(Exception, match="money|CAST|cast"):
        jobs.load_dim_product(spark, scratch).count()
    stored = read_table(spark, f"{default_location(spark, 'loads', scratch)}/dim_product")
    assert [r.product_id for r in stored.collect()] == ["OFF-PA-1"]


def test_quarantine_stores_clean_and_failing_lines(spark, scratch):
    _save(spark, scratch, raw_dim_product=[product("P1", "X")],
          raw_dim_customer=[("CU-0000001", "Ann Example", "Consumer", "United States", "Town", "State", "East")],
          raw_fact_sales=[sale(1, "P1", "2016-03-07", 2), sale(2, "P9", "2016-03-07", 2)])
    assert [tuple(r) for r in jobs.sales_line_quarantine(spark, scratch).collect()] == [(2, "unknown_product")]
    clean = read_table(spark, f"{default_location(spark, 'loads', scratch)}/fact_sales_clean")
    assert [r.row_id for r in clean.collect()] == [1]
