"""Repeated rows of wide tables are found without shuffling every row whole. All rows are made up for the test."""

from __future__ import annotations

import re

from stockpulse.operators import loads

ROWS = [(1, "a", None), (1, None, "a"), (1, "a", None), (None, None, None), (None, None, None), (2, "b", "c"), (2, "b", "d"), (3, "", None)]


def test_repeats_are_kept_once_however_many_there_are(spark, monkeypatch):
    df = spark.createDataFrame(ROWS, "id int, x string, y string").repartition(3)
    for most in (loads.SENT_HASHES, 0):
        monkeypatch.setattr(loads, "SENT_HASHES", most)
        got = [tuple(r) for r in loads.distinct_rows(df).collect()]
        assert len(got) == len(set(ROWS)) and set(got) == set(ROWS)


def test_rows_without_repeats_are_not_shuffled(spark, scratch):
    spark.createDataFrame(ROWS, "id int, x string, y string").write.parquet(f"{scratch}/t")
    plan = loads.distinct_rows(spark.read.parquet(f"{scratch}/t"))._jdf.queryExecution().executedPlan().toString()
    assert "LeftAnti" in plan and len(re.findall(r"Exchange hashpartitioning", plan)) == 1


def test_only_rows_with_repeated_keys_are_compared(spark, monkeypatch):
    df = spark.createDataFrame(ROWS, "id int, x string, y string").repartition(3)
    for most in (loads.SENT_HASHES, 0):
        monkeypatch.setattr(loads, "SENT_HASHES", most)
        marked = loads.with_repeats_marked(df, "id")
        for columns in (("id", "x"), ("x", "id", "y"), ("x",), ()):
            want = df.select(*(columns or df.columns)).distinct()
            got = loads.once(marked, *columns)
            assert got.columns == want.columns
            assert sorted(map(repr, got.collect())) == sorted(map(repr, want.collect()))


def test_rows_with_single_keys_are_not_shuffled_again(spark, scratch):
    spark.range(20).selectExpr("id", "id % 3 as x").write.parquet(f"{scratch}/t")
    marked = loads.with_repeats_marked(spark.read.parquet(f"{scratch}/t"), "id")
    assert "Exchange" not in loads.once(marked, "id", "x")._jdf.queryExecution().executedPlan().toString()
