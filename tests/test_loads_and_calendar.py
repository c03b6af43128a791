"""Cleaning loads, calendar attributes, date keys and CSV staging."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from stockpulse.operators import calendar as cal
from stockpulse.operators import loads, quality
from stockpulse.schemas import RAW_SCHEMAS
from stockpulse.sources.raw import stage_csv, write_csv_extract
from tests.helpers import product, raw_tables, sale


def _products(spark, prices):
    rows = [product(f"P{i}", "X") for i in range(len(prices))]
    rows = [r[:8] + (p,) + r[9:] for r, p in zip(rows, prices)]
    return spark.createDataFrame(rows, RAW_SCHEMAS["raw_dim_product"])


def test_money_text(spark):
    df = loads.load_dim_product(_products(spark, ["$1,234.50", " $275.06 ", "-$3.005", None, "$3.005", "1234.5"]))
    assert [r.avg_unit_price for r in df.orderBy("product_id").collect()] == [
        Decimal("1234.50"), Decimal("275.06"), Decimal("-3.01"), None, Decimal("3.01"), Decimal("1234.50")]


@pytest.mark.parametrize("bad", ["(3.00)", "12345678901.00", "abc"])
def test_bad_money_fails_the_load(spark, bad):
    with pytest.raises(Exception):
        loads.load_dim_product(_products(spark, [bad])).collect()


def test_day_first_order_dates(spark):
    rows = [sale(1, "A", "2017-11-08", 1), sale(2, "A", "2017-11-08", 1), sale(3, "A", "2017-11-08", 1)]
    rows[1] = rows[1][:2] + ("8/11/2017",) + rows[1][3:]
    rows[2] = rows[2][:2] + (" 08/11/2017",) + rows[2][3:]
    raw = spark.createDataFrame(rows, RAW_SCHEMAS["raw_fact_sales"])
    got = {r.order_date for r in loads.load_fact_sales(raw).collect()}
    assert got == {dt.date(2017, 11, 8)}


def test_impossible_date_fails(spark):
    row = sale(1, "A", "2017-02-28", 1)
    row = row[:2] + ("31/02/2017",) + row[3:]
    with pytest.raises(Exception):
        loads.load_fact_sales(spark.createDataFrame([row], RAW_SCHEMAS["raw_fact_sales"])).collect()


def test_unpadded_iso_dates(spark):
    raw = raw_tables(spark, raw_fact_receipt=[("RC-1", "PO-1", "A", None, "2016-3-7", 1, "Complete")])
    assert loads.load_fact_receipt(raw["raw_fact_receipt"]).first().receipt_date == dt.date(2016, 3, 7)


def test_text_range_is_text_order(spark):
    rows = [sale(1, "A", "2018-12-01", 1), sale(2, "A", "2015-01-31", 1)]
    raw = spark.createDataFrame(rows, RAW_SCHEMAS["raw_fact_sales"])
    r = quality.raw_date_text_range(raw).first()
    assert (r.min_text, r.max_text) == ("01/12/2018", "31/01/2015")


def test_calendar_attributes(spark):
    days = {r.full_date: r for r in cal.calendar_build(spark, "2016-01-01", "2018-12-31").collect()}
    a, b = days[dt.date(2016, 1, 3)], days[dt.date(2018, 12, 31)]
    assert (a.date_key, a.year_num, a.week_of_year, a.is_weekend, a.day_name, a.month_name) == (
        20160103, 2016, 53, True, "Sunday", "January")
    assert (b.year_num, b.week_of_year, b.is_weekend, b.quarter_num, b.day_num) == (2018, 1, False, 4, 31)
    assert len(days) == 1096


def test_calendar_reversed_is_empty(spark):
    assert cal.calendar_build(spark, "2019-01-02", "2019-01-01").count() == 0


def test_calendar_extend_is_idempotent(spark):
    base = cal.calendar_build(spark)
    once = cal.calendar_extend(base)
    twice = cal.calendar_extend(once)
    assert once.count() == 1843 == twice.count()
    overlap = cal.calendar_extend(base, "2018-12-25", "2019-01-03")
    assert overlap.count() == 1826 + 3
    assert overlap.select("date_key").distinct().count() == overlap.count()


def test_date_keys_are_looked_up(spark):
    rows = [sale(1, "A", "2018-12-30", 1, ship="2019-01-05"), sale(2, "A", "2018-12-30", 0, ship=None)]
    sales = loads.load_fact_sales(spark.createDataFrame(rows, RAW_SCHEMAS["raw_fact_sales"]))
    base = cal.calendar_build(spark)
    keyed = {r.row_id: r for r in cal.sales_date_keys(sales, base).collect()}
    assert keyed[1].order_date_key == 20181230 and keyed[1].ship_date_key is None
    assert keyed[2].ship_date_key is None
    missing = quality.missing_date_keys(cal.sales_date_keys(sales, base),
                                        cal.receipt_date_keys(loads.load_fact_receipt(
                                            raw_tables(spark)["raw_fact_receipt"]), base)).first()
    assert (missing.missing_order_date_key, missing.missing_ship_date_key) == (0, 1)
    extended = {r.row_id: r.ship_date_key for r in cal.sales_date_keys(sales, cal.calendar_extend(base)).collect()}
    assert extended[1] == 20190105


def test_csv_extract_round_trip(spark, scratch):
    # Made-up product and sales rows, with quotes, commas, a line break,
    # surrounding spaces, Unicode and a leading-zero postal code.
    rows = [sale(1, "A", "2016-01-01", 1), sale(2, " B ", "2016-01-02", 2)]
    rows[0] = rows[0][:16] + ('12" wide, red',) + rows[0][17:]
    rows[1] = rows[1][:6] + ("Łukasz Øvergaard ",) + rows[1][7:16] + ("two\nlines",) + rows[1][17:]
    rows.append(rows[0])
    src = spark.createDataFrame(rows, RAW_SCHEMAS["raw_fact_sales"])
    path = os.path.join(scratch, "sales_csv")
    write_csv_extract(src, path)
    back = stage_csv(spark, path, "raw_fact_sales")
    assert back.schema == RAW_SCHEMAS["raw_fact_sales"]
    assert sorted(back.collect()) == sorted(src.collect())
    assert back.where(F.col("postal_code") == "01040").count() == 3


def test_csv_malformed_line_fails(spark, scratch):
    path = os.path.join(scratch, "bad.csv")
    with open(path, "w", encoding="utf-8") as f:
        f.write("supplier_id,supplier_name,lead_time_days\nSPL-1,One,seven\n")
    with pytest.raises(Exception):
        stage_csv(spark, path, "raw_dim_supplier").collect()
    with open(path, "w", encoding="utf-8") as f:
        f.write("supplier_id,supplier_name,lead_time_days\nSPL-1,One,7,extra\n")
    with pytest.raises(Exception):
        stage_csv(spark, path, "raw_dim_supplier").collect()


def test_preview_and_domain(spark):
    from stockpulse.operators import explore
    df = spark.createDataFrame([(3, "b"), (1, None), (2, "a"), (4, "a ")], "k int, v string")
    assert [r.k for r in explore.table_preview(df, 2, order_by=["k"]).collect()] == [1, 2]
    assert explore.table_preview(df, 10).count() == 4
    assert sorted(explore.distinct_values(df, "v").collect(), key=lambda r: (r.value is None, r.value)) == [
        ("a",), ("a ",), ("b",), (None,)]


def test_bad_text_fails_without_ansi_casts(spark):
    spark.conf.set("spark.sql.ansi.enabled", "false")
    try:
        with pytest.raises(Exception, match="unparseable money"):
            loads.load_dim_product(_products(spark, ["(3.00)"])).collect()
        row = sale(1, "A", "2017-02-28", 1)
        row = row[:2] + ("31/02/2017",) + row[3:]
        with pytest.raises(Exception, match="unparseable date"):
            loads.load_fact_sales(spark.createDataFrame([row], RAW_SCHEMAS["raw_fact_sales"])).collect()
        ok = loads.load_dim_product(_products(spark, ["$1,234.50", None])).orderBy("product_id").collect()
        assert [r.avg_unit_price for r in ok] == [Decimal("1234.50"), None]
    finally:
        spark.conf.set("spark.sql.ansi.enabled", "true")
