"""Each audit finds the defect planted for it. All rows are invented."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import functions as F

from stockpulse.operators import quality
from stockpulse.plans.warehouse import Warehouse
from tests.helpers import product, raw_tables, receipt, sale


def _wh(spark):
    raw = raw_tables(
        spark,
        raw_dim_supplier=[("SPL-OFF-100", "Supplier", 7), ("SPL-OFF-100", "Again", 7)],
        raw_dim_customer=[("CU-0000001", "Ann Example", "Consumer", "East", "Town", "State", "United States"),
                          ("CU-0000002", None, "Consumer", "East", "Town", "State", "United States")],
        raw_dim_product=[product("A", "X"), product("B", "X", supplier=None), product("C", "Y", supplier="SPL-NONE")],
        raw_fact_purchase=[("PO-1", "A", "SPL-OFF-100", "Supplier", "2016-01-01", "2016-01-05", 5, "$1.00", "$5.00",
                            "Received")],
        raw_fact_receipt=[receipt(1, "A", "2016-01-04", 5, po="PO-1"), receipt(2, "Z", "2016-01-05", 1, po="PO-9")],
        raw_fact_sales=[sale(1, "A", "2016-01-06", 1), sale(1, "A", "2016-01-06", 1),
                        sale(2, "Q", "2016-01-06", 1, customer="CU-9999999")],
    )
    return Warehouse(spark, raw)


def test_the_ledger_answers_like_its_dense_snapshot(spark):
    ledger = _wh(spark).ledger.materialised()
    # Two faults planted in the intervals: one without a product, one with an unknown one.
    broken = ledger.intervals.withColumn("product_id", F.when(F.col("product_id") == "A", None).when(
        F.col("product_id") == "B", "Q").otherwise(F.col("product_id")))
    ledger = replace(ledger, intervals=broken)
    names = ("snapshot_date", "date_key", "product_id", "cumulative_received_qty", "cumulative_sold_qty", "quantity_on_hand")
    dense = ledger.snapshot()
    for name in names:
        counted = {r.v: r.n for r in ledger.value_counts(name).collect()}
        assert counted == {r[0]: r[1] for r in dense.groupBy(name).count().collect()}, name
    assert ledger.null_counts(names).first().asDict() == {n: dense.where(F.col(n).isNull()).count() for n in names}
    tables = _wh(spark).audit_tables()
    whole, compact = ({(r[0], r[1]) for r in quality.foreign_key_audit(tables | {"fact_inventory_snapshot": t}).collect()} for t in (dense, ledger))
    assert whole == compact and ("fact_inventory_snapshot.product_id", 3) in compact


def test_no_audit_plan_makes_a_row_per_product_and_day(spark):
    tables = _wh(spark).audit_tables()
    for audit in (quality.orphan_audit, quality.foreign_key_audit, quality.not_null_audit):
        assert "Generate explode(sequence(from_idx" not in audit(tables)._jdf.queryExecution().toString()


def test_orphans_report_null_keys_and_missing_parents(spark):
    got = {(r.check_name, r.orphan_key) for r in quality.orphan_audit(_wh(spark).audit_tables()).collect()}
    assert ("dim_product.supplier_id", None) in got
    assert ("dim_product.supplier_id", "SPL-NONE") in got
    assert ("fact_receipt.purchase_order_id", "PO-9") in got
    assert ("fact_receipt.product_id", "Z") in got
    assert ("fact_sales.customer_id", "CU-9999999") in got
    assert ("fact_sales.product_id", "Q") in got
    assert not any(c == "fact_purchase.supplier_id" for c, _ in got)


def test_foreign_keys_let_null_pass(spark):
    got = {r.constraint_name: r.violations for r in quality.foreign_key_audit(_wh(spark).audit_tables()).collect()}
    assert got["fact_receipt.purchase_order_id"] == 1
    assert got["fact_sales.customer_id"] == 1
    assert got["fact_sales.product_id"] == 1
    assert got["fact_purchase.product_id"] == 0
    assert len(got) == 11


def test_repeated_keys_and_nulls(spark):
    tables = _wh(spark).audit_tables()
    whole = tables | {"fact_inventory_snapshot": tables["fact_inventory_snapshot"].snapshot()}
    pk = {(r.table_name, r.key_columns): r.violations for r in quality.primary_key_audit(whole).collect()}
    assert pk[("dim_supplier", "supplier_id")] == 1
    assert pk[("fact_sales", "row_id")] == 1
    assert pk[("dim_date", "full_date")] == 0
    nn = {(r.table_name, r.column_name): r.violations for r in quality.not_null_audit(tables).collect()}
    assert nn[("dim_customer", "customer_name")] == 1
    assert nn[("dim_product", "product_id")] == 0
    dups = {(r.check_name, r.key1, r.key2): r.n for r in quality.duplicate_audit(tables).collect()}
    assert dups == {("fact_sales(order_id,product_id)", "US-2016-0000001", "A"): 2}
