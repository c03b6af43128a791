"""Column profiling: estimates within 5% above 1,000 distinct values, exact below."""

from __future__ import annotations

import duckdb

from stockpulse.plans import jobs


def test_cardinality_estimates(spark, data_dir):
    root = str(data_dir / "sf0.01")
    rows = jobs.approx_column_cardinality(spark, root).collect()
    assert len(rows) == 60
    for r in rows:
        distinct, nulls = duckdb.sql(
            f'SELECT count(DISTINCT "{r.column_name}"), count(*) - count("{r.column_name}") '
            f"FROM '{root}/{r.table_name}.parquet'").fetchall()[0]
        assert r.null_count == nulls
        if distinct <= 1000:
            assert r.distinct_estimate == distinct, r
        else:
            assert abs(r.distinct_estimate - distinct) <= 0.05 * distinct, r
