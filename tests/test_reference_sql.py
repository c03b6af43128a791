"""Every report with an exact answer equals its DuckDB reference statement."""

from __future__ import annotations

import pytest

from stockpulse.plans import jobs, pipelines
from stockpulse.plans.reference_sql import reference_names, reference_sql
from stockpulse.testing import diff_summary, duckdb_rows, row_multiset

# Jobs that store tables are named with a _job suffix in the pipelines module.
STORED = {
    "warehouse_build": pipelines.warehouse_build_job,
    "snapshot_publish": pipelines.snapshot_publish_job,
    "fact_sales_merge": pipelines.fact_sales_merge_job,
    "fact_receipt_merge": pipelines.fact_receipt_merge_job,
}
NAMES = [n for n in reference_names() if hasattr(jobs, n) or n in STORED]


def _job(name: str):
    return STORED.get(name) or getattr(jobs, name)


def _check(spark, root: str, name: str) -> None:
    cols, want = duckdb_rows(reference_sql(name), root)
    df = _job(name)(spark, root)
    got = [tuple(r) for r in df.collect()]
    assert df.columns == cols
    g, w = row_multiset(got), row_multiset(want)
    assert g == w, diff_summary(g, w)


@pytest.mark.parametrize("name", NAMES)
def test_sample(spark, data_dir, name):
    _check(spark, str(data_dir / "sf0.001"), name)


@pytest.mark.parametrize("name", NAMES)
def test_odd_rows(spark, data_dir, name):
    """The copy with NULLs, repeated rows and repeated keys."""
    odd = data_dir / "odd"
    if not odd.exists():
        odd = data_dir.parent / "odd"
    _check(spark, str(odd), name)
