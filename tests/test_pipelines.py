"""Stored tables: atomic publish, restart safety, incremental refresh, merges, warehouse build."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from stockpulse.plans import pipelines
from stockpulse.plans.warehouse import Warehouse
from stockpulse.sources import tables
from stockpulse.sources.raw import read_raw_tables
from stockpulse.testing import row_multiset
from tests.helpers import sale


@pytest.fixture(scope="module")
def raw(spark, data_dir):
    return read_raw_tables(spark, str(data_dir / "sf0.001"))


def _rows(df):
    return row_multiset(tuple(r) for r in df.select(*pipelines.SNAPSHOT_DDL_COLUMNS).collect())


def test_publish_is_atomic_and_restartable(spark, raw, scratch):
    ledger = Warehouse(spark, raw).ledger
    loc = os.path.join(scratch, "snapshot")
    first = pipelines.snapshot_publish(ledger, loc)
    want = _rows(ledger.snapshot())
    assert _rows(first) == want
    # A run that stopped after writing data but before its commit stays invisible.
    junk = ledger.snapshot().limit(5).withColumn("snapshot_year", F.year("snapshot_date"))
    tables.publish(junk, loc, partition_by="snapshot_year", values=[2015], commit=False)
    assert _rows(tables.read_table(spark, loc, first.schema)) == want
    again = pipelines.snapshot_publish(ledger, loc)
    assert _rows(again) == want
    parts = tables.current_commit(spark, loc)["parts"]
    assert {name.split("/")[0] for name in parts} == {"2014", "2015", "2016", "2017", "2018"}
    for name, folder in parts.items():
        year, bucket = name.split("/")
        assert folder.endswith(f"snapshot_year={year}/product_bucket={bucket}")


def _split(raw, keep):
    out = dict(raw)
    out["raw_fact_sales"] = raw["raw_fact_sales"].where(keep("raw_fact_sales"))
    out["raw_fact_receipt"] = raw["raw_fact_receipt"].where(keep("raw_fact_receipt"))
    return out


def test_refresh_after_new_days_rewrites_only_the_last_year(spark, raw, scratch):
    loc = os.path.join(scratch, "snapshot")
    early = _split(raw, lambda t: F.col("order_date" if t == "raw_fact_sales" else "receipt_date")
                   .rlike("(^|/| )2015|^2014|2015-|2016|2017") & ~F.col(
                       "order_date" if t == "raw_fact_sales" else "receipt_date").contains("2018"))
    pipelines.snapshot_publish(Warehouse(spark, early).ledger, loc)
    before = tables.current_commit(spark, loc)["parts"]
    full = Warehouse(spark, raw).ledger
    refreshed = pipelines.snapshot_refresh(full, loc)
    assert _rows(refreshed) == _rows(full.snapshot())
    after = tables.current_commit(spark, loc)["parts"]
    assert all(after[name] == before[name] for name in before if name.startswith("2015"))
    assert all(after[name] != before.get(name) for name in after if name.startswith("2018"))


def test_a_late_row_rewrites_only_its_products_bucket(spark, raw, scratch):
    loc = os.path.join(scratch, "snapshot")
    pipelines.snapshot_publish(Warehouse(spark, raw).ledger, loc)
    before = tables.current_commit(spark, loc)["parts"]
    # One sale dated in 2017 arrives late (made up for the test).
    known = raw["raw_dim_product"].select(F.trim("product_id").alias("p")).orderBy("p").first().p
    late = spark.createDataFrame([sale(10**9, known, "2017-03-05", 3)], raw["raw_fact_sales"].schema)
    full = Warehouse(spark, dict(raw) | {"raw_fact_sales": raw["raw_fact_sales"].unionByName(late)}).ledger
    assert _rows(pipelines.snapshot_refresh(full, loc)) == _rows(full.snapshot())
    after = tables.current_commit(spark, loc)["parts"]
    rewritten = {name for name in after if after[name] != before[name]}
    assert {name.split("/")[0] for name in rewritten} == {"2017", "2018"} and len({name.split("/")[1] for name in rewritten}) == 1


def test_refresh_with_late_rows_equals_rebuild(spark, raw, scratch):
    loc = os.path.join(scratch, "snapshot")
    part = _split(raw, lambda t: F.xxhash64(*raw[t].columns) % 5 != 0)
    pipelines.snapshot_publish(Warehouse(spark, part).ledger, loc)
    full = Warehouse(spark, raw).ledger
    assert _rows(pipelines.snapshot_refresh(full, loc)) == _rows(full.snapshot())
    # Nothing new: a second refresh keeps every folder.
    before = tables.current_commit(spark, loc)
    assert _rows(pipelines.snapshot_refresh(full, loc)) == _rows(full.snapshot())
    assert tables.current_commit(spark, loc)["version"] == before["version"]


def test_first_changed_day(spark):
    iv = "product_id string, valid_from date, valid_to date, cumulative_received_qty int, cumulative_sold_qty int"
    old = spark.createDataFrame([("A", _d("2016-01-01"), _d("2016-01-04"), 0, 0),
                                 ("A", _d("2016-01-05"), _d("2016-01-09"), 5, 0),
                                 ("B", _d("2016-01-01"), _d("2016-01-09"), 0, 0)], iv)
    new = spark.createDataFrame([("A", _d("2016-01-01"), _d("2016-01-04"), 0, 0),
                                 ("A", _d("2016-01-05"), _d("2016-01-06"), 5, 0),
                                 ("A", _d("2016-01-07"), _d("2016-01-12"), 5, 2),
                                 ("B", _d("2016-01-01"), _d("2016-01-12"), 0, 0),
                                 ("C", _d("2016-01-01"), _d("2016-01-12"), 0, 0)], iv)
    got = {r.product_id: r.first_changed for r in pipelines.first_changed_day(old, new).collect()}
    assert got == {"A": _d("2016-01-07"), "B": _d("2016-01-10"), "C": _d("2016-01-01")}


def _d(s):
    import datetime as dt
    return dt.date.fromisoformat(s)


def test_merge_is_idempotent_in_any_slicing(spark, raw, scratch):
    lines = Warehouse(spark, raw).fact_sales
    want = row_multiset(tuple(r) for r in lines.dropDuplicates(["row_id"]).collect())
    a = os.path.join(scratch, "a")
    pipelines.merge_by_key(lines, a, "row_id")
    got = pipelines.merge_by_key(lines, a, "row_id")
    assert row_multiset(tuple(r) for r in got.collect()) == want
    b = os.path.join(scratch, "b")
    late, early = lines.where(F.col("row_id") % 3 == 0), lines.where(F.col("row_id") % 3 != 0)
    pipelines.merge_by_key(late, b, "row_id")
    pipelines.merge_by_key(early, b, "row_id")
    got = pipelines.merge_by_key(late, b, "row_id")
    assert row_multiset(tuple(r) for r in got.collect()) == want


def test_merge_latest_delivery_wins(spark, scratch):
    df = spark.createDataFrame([(1, "old", 0), (1, "new", 1), (2, "only", 0)], "k int, v string, pos long")
    got = pipelines.merge_by_key(df, os.path.join(scratch, "t"), "k", "pos")
    assert sorted(tuple(r) for r in got.collect()) == [(1, "new"), (2, "only")]


def test_warehouse_build_rerun_and_failed_load(spark, raw, scratch):
    out = os.path.join(scratch, "wh")
    first = {r.table_name: r.row_count for r in pipelines.warehouse_build(spark, raw, out).collect()}
    assert first["dim_date"] == 1843
    assert first["fact_sales"] == raw["raw_fact_sales"].dropDuplicates().count()
    sales_before = row_multiset(tuple(r) for r in tables.read_table(spark, f"{out}/fact_sales").collect())
    again = {r.table_name: r.row_count for r in pipelines.warehouse_build(spark, raw, out).collect()}
    assert again == first
    assert row_multiset(tuple(r) for r in tables.read_table(spark, f"{out}/fact_sales").collect()) == sales_before
    audit = {r.constraint_name: r.violations for r in tables.read_table(spark, f"{out}/audit_foreign_key").collect()}
    assert len(audit) == 11
    version = tables.current_commit(spark, f"{out}/fact_sales")["version"]
    bad = dict(raw)
    bad["raw_dim_product"] = raw["raw_dim_product"].withColumn("avg_unit_price", F.lit("(3.00)"))
    with pytest.raises(Exception):
        pipelines.warehouse_build(spark, bad, out)
    assert tables.current_commit(spark, f"{out}/fact_sales")["version"] == version


def test_stage_extracts_round_trip(spark, raw, scratch):
    from stockpulse.sources.raw import write_csv_extract
    csv_root = os.path.join(scratch, "csv")
    for name, df in raw.items():
        write_csv_extract(df, f"{csv_root}/{name}")
    staged = pipelines.stage_extracts(spark, csv_root, os.path.join(scratch, "staging"))
    for name, df in raw.items():
        assert row_multiset(tuple(r) for r in staged[name].collect()) == row_multiset(tuple(r) for r in df.collect())


def test_replace_and_append(spark, scratch):
    loc = os.path.join(scratch, "t")
    one = spark.createDataFrame([(1, "a")], "k int, v string")
    assert [tuple(r) for r in tables.table_replace(one, loc).collect()] == [(1, "a")]
    both = tables.table_append(spark.createDataFrame([(2, "b")], "k int, v string"), loc)
    assert sorted(tuple(r) for r in both.collect()) == [(1, "a"), (2, "b")]
    again = tables.table_replace(spark.createDataFrame([(3, "c")], "k int, v string"), loc)
    assert [tuple(r) for r in again.collect()] == [(3, "c")]


def test_reporting_run_matches_direct_reports(spark, data_dir, raw, scratch):
    from stockpulse.plans import jobs
    warehouse, out = os.path.join(scratch, "wh"), os.path.join(scratch, "reports")
    pipelines.warehouse_build(spark, raw, warehouse)
    index = {r.report: r for r in pipelines.kpi_worksheet(spark, warehouse, out).collect()}
    assert len(index) == 15
    root = str(data_dir / "sf0.001")
    for name in ("avg_stockout_by_category_year", "days_of_inventory", "sales_by_segment", "inventory_turnover"):
        stored = tables.read_table(spark, index[name].location)
        assert index[name].rows == stored.count()
        direct = getattr(jobs, name)(spark, root)
        assert row_multiset(tuple(r) for r in stored.collect()) == row_multiset(tuple(r) for r in direct.collect())


def test_reports_do_not_compare_lines_that_are_stored_once(spark, raw, scratch, monkeypatch):
    warehouse, plans, publish_all = os.path.join(scratch, "wh"), {}, pipelines._publish_all
    pipelines.warehouse_build(spark, raw, warehouse)

    def watched(frames, out):
        plans.update({name: df._jdf.queryExecution().optimizedPlan().toString() for name, df in frames.items()})
        return publish_all(frames, out)

    monkeypatch.setattr(pipelines, "_publish_all", watched)
    pipelines.kpi_worksheet(spark, warehouse, os.path.join(scratch, "reports"))
    assert len(plans) == 15 and not [name for name, plan in plans.items() if "Aggregate [row_id#" in plan]


def test_refresh_of_a_snapshot_stored_without_intervals(spark, raw, scratch):
    """A snapshot written by other means is compared through its dense rows."""
    loc = os.path.join(scratch, "snapshot")
    part = _split(raw, lambda t: F.xxhash64(*raw[t].columns) % 4 != 1)
    rows = Warehouse(spark, part).ledger.snapshot().withColumn("snapshot_year", F.year("snapshot_date"))
    tables.publish(rows, loc, partition_by="snapshot_year")
    full = Warehouse(spark, raw).ledger
    assert _rows(pipelines.snapshot_refresh(full, loc)) == _rows(full.snapshot())


def test_upsert_rewrites_only_the_folders_it_touches(spark, scratch):
    loc = os.path.join(scratch, "t")
    schema = "k int, v string"
    tables.upsert(spark.createDataFrame([(i, "old") for i in range(5)] + [(None, "old")], schema), loc, ["k"], F.col("k"))
    before = tables.current_commit(spark, loc)["parts"]
    few = spark.createDataFrame([(1, "new"), (None, "new"), (9, "new")], schema)
    for _ in range(2):  # a batch that is played again changes nothing
        record = tables.upsert(few, loc, ["k"], F.col("k"))
        assert sorted(record["changed"]) == ["-1", "1", "9"]
        assert {name for name, path in record["parts"].items() if before.get(name) == path} == {"0", "2", "3", "4"}
        got = {r.k: r.v for r in tables.read_table(spark, loc).collect()}
        assert got == {0: "old", 1: "new", 2: "old", 3: "old", 4: "old", None: "new", 9: "new"}
    with pytest.raises(ValueError):
        tables.table_append(few, loc)


def test_upsert_takes_out_rows_that_no_longer_qualify(spark, scratch):
    loc = os.path.join(scratch, "t")
    for value, left in ((-1, 2), (1, 0)):
        tables.upsert(spark.createDataFrame([(1, value), (2, value)], "k int, v int"), loc, ["k"], only="v < 0")
        assert tables.read_table(spark, loc).count() == left


def test_neighbouring_ids_share_a_folder(spark):
    ids = spark.createDataFrame([("RC-00001234567",), ("RC-00009999999",), ("RC-00010000000",), ("7",), (None,)], "id string")
    folders = [r[0] for r in ids.select(tables.by_neighbours("id")).collect()]
    assert folders[0] == folders[1] != folders[2] and folders[3] is not None


def test_merge_keeps_the_line_of_the_later_file(spark, scratch):
    """Spark reads large files first; the extract's own order decides all the same. All rows are made up."""
    from tests.helpers import sale
    folder = os.path.join(scratch, "raw_fact_sales.parquet")
    from stockpulse.schemas import RAW_SCHEMAS
    for name, lines in (("a", [sale(1, "A", "2016-01-01", 1)]),
                        ("b", [sale(i, "A", "2016-01-01", 2) for i in range(1, 300)])):
        part = os.path.join(scratch, name)
        spark.createDataFrame(lines, RAW_SCHEMAS["raw_fact_sales"]).coalesce(1).write.parquet(part)
        os.makedirs(folder, exist_ok=True)
        written = next(f for f in os.listdir(part) if f.startswith("part-"))
        os.link(os.path.join(part, written), os.path.join(folder, f"{name}.parquet"))
    got = pipelines.fact_sales_merge_job(spark, scratch, os.path.join(scratch, "fact"))
    assert got.where("row_id = 1").first().actual_qty_sold == 2


def test_snapshot_without_products_is_empty(spark, scratch):
    from tests.helpers import raw_tables, receipt
    wh = Warehouse(spark, raw_tables(spark, raw_fact_receipt=[receipt(1, "A", "2016-01-01", 1)]))
    assert pipelines.snapshot_publish(wh.ledger, os.path.join(scratch, "s")).count() == 0


def test_each_task_writes_few_snapshot_rows_of_one_bucket(spark, monkeypatch):
    monkeypatch.setattr(pipelines, "TASK_ROWS", 20)
    rows = spark.range(64).selectExpr("concat('P', id) as product_id", "10L as days")
    dealt = pipelines._dealt(rows).withColumn("task", F.spark_partition_id()).withColumn("bucket", pipelines._bucket())
    tasks = dealt.groupBy("task").agg(F.count_distinct("bucket").alias("buckets"), F.count("*").alias("products")).collect()
    assert {t.buckets for t in tasks} == {1} and len(tasks) > pipelines.PRODUCT_BUCKETS and sum(t.products for t in tasks) == 64
