"""Sales roll-ups on rows worked out by hand, in the order they are returned. All rows are made up."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from stockpulse.operators import sales
from stockpulse.operators.calendar import calendar_build

M = Decimal


@pytest.fixture(scope="module")
def lines(spark):
    """Line 1 was delivered twice; line 4 has no amount; line 5 is of an unknown customer and product."""
    day, later = dt.date(2016, 5, 1), dt.date(2017, 5, 1)
    rows = [(1, "O1", "c1", "Ann", "East", "X", "A", day, 1, M("10.00")), (1, "O1", "c1", "Ann", "East", "X", "A", day, 1, M("10.00")),
            (2, "O1", "c2", "Ann", "West", "x", "B", day, 2, M("25.00")), (3, "O2", "c3", "Bob", "East", "X", "A", later, 3, M("15.00")),
            (4, "O3", "c3", "Cy", "North", None, "B", later, 4, None), (5, "O4", "c9", None, "West", "X", "Z", later, 5, M("5.00"))]
    return spark.createDataFrame(rows, "row_id long, order_id string, customer_id string, customer_name string, region string, "
                                       "category string, product_id string, order_date date, quantity int, sales decimal(12,2)")


@pytest.fixture(scope="module")
def products(spark):
    return spark.createDataFrame([("A", "Lamp", "Home"), ("B", "Desk", "Office"), ("C", "Chair", "Office")],
                                 "product_id string, product_name string, category string")


def _rows(df) -> list[tuple]:
    return [tuple(r) for r in df.collect()]


def test_by_columns_of_the_line(lines):
    """Highest first; a group without any amount comes before all others, ties go by name."""
    assert _rows(sales.sales_by_customer(lines)) == [("Cy", None), ("Ann", M("35.00")), ("Bob", M("15.00")), (None, M("5.00"))]
    assert _rows(sales.sales_by_region(lines)) == [("North", None), ("West", M("30.00")), ("East", M("25.00"))]
    assert _rows(sales.sales_by_category(lines)) == [(None, None), ("X", M("30.00")), ("x", M("25.00"))]


def test_by_segment_leaves_out_unknown_customers(spark, lines):
    customers = spark.createDataFrame([("c1", "Home"), ("c2", "Firm"), ("c3", "Home")], "customer_id string, segment string")
    assert _rows(sales.sales_by_segment(lines, customers)) == [("Firm", M("25.00")), ("Home", M("25.00"))]


def test_by_product_category(spark, lines, products):
    assert _rows(sales.products_per_category(products)) == [("Office", 2), ("Home", 1)]
    days = calendar_build(spark, "2016-01-01", "2017-12-31")
    assert _rows(sales.sales_by_year_category(lines, days, products)) == [
        (2016, "Office", M("25.00")), (2016, "Home", M("10.00")), (2017, "Office", None), (2017, "Home", M("15.00"))]


def test_line_detail_keeps_repeats(lines, products):
    assert _rows(sales.sales_line_detail(lines, products)) == [
        ("O3", "Desk", "Office", 4, None), ("O1", "Desk", "Office", 2, M("25.00")), ("O2", "Lamp", "Home", 3, M("15.00")),
        ("O1", "Lamp", "Home", 1, M("10.00")), ("O1", "Lamp", "Home", 1, M("10.00"))]


def test_namesakes(spark):
    people = spark.createDataFrame([("c1", "Ann"), ("c2", "Ann"), ("c3", "Bob"), ("c4", None), ("c5", None)],
                                   "customer_id string, customer_name string")
    assert _rows(sales.customer_namesakes(people)) == [("Ann", 2)]
