"""Calendar dimension and date-key lookups.

The calendar is generated from a date range, so its size is fixed by that
range (about 365 rows a year) and never by the data; that bound is what makes
broadcasting it into fact joins safe.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockpulse.schemas import DIM_DATE_SCHEMA


def _as_date(value: str | dt.date) -> dt.date:
    return value if isinstance(value, dt.date) else dt.date.fromisoformat(value)


def calendar_build(spark: SparkSession, start: str | dt.date = "2014-01-01",
                   end: str | dt.date = "2018-12-31") -> DataFrame:
    """One row per day from ``start`` to ``end`` inclusive (empty if reversed).

    date_key is yyyymmdd; month and day names are full English words;
    week_of_year is the ISO week while year_num is the calendar year; weekend
    means Saturday or Sunday.
    """
    lo, hi = _as_date(start), _as_date(end)
    if lo > hi:
        return spark.createDataFrame([], DIM_DATE_SCHEMA)
    days = spark.range(0, 1, 1, 1).select(
        F.explode(F.sequence(F.lit(lo), F.lit(hi), F.expr("INTERVAL 1 DAY"))).alias("full_date")
    )
    d = F.col("full_date")
    return days.select(
        F.date_format(d, "yyyyMMdd").cast("int").alias("date_key"),
        d.alias("full_date"),
        F.year(d).alias("year_num"),
        F.quarter(d).alias("quarter_num"),
        F.month(d).alias("month_num"),
        F.date_format(d, "MMMM").alias("month_name"),
        F.dayofmonth(d).alias("day_num"),
        F.date_format(d, "EEEE").alias("day_name"),
        F.weekofyear(d).alias("week_of_year"),
        F.dayofweek(d).isin(1, 7).alias("is_weekend"),
    )


def calendar_extend(dates: DataFrame, start: str | dt.date = "2019-01-01",
                    end: str | dt.date = "2019-01-17") -> DataFrame:
    """Add the days of ``start..end`` that ``dates`` lacks; rerunning adds nothing."""
    extra = calendar_build(dates.sparkSession, start, end)
    new_days = extra.join(F.broadcast(dates.select("full_date")), "full_date", "left_anti")
    return dates.unionByName(new_days.select(*dates.columns))


def missing_days(dates: DataFrame, columns: list[tuple[DataFrame, str]]) -> DataFrame | None:
    """Calendar rows that ``dates`` lacks to be an unbroken run of days over all of ``columns``; None if it lacks none.

    ``columns`` are pairs of a table and its date column; NULL dates are ignored.
    """
    spans = [df.agg(F.min(c).alias("lo"), F.max(c).alias("hi")) for df, c in [(dates, "full_date"), *columns]]
    lo, hi = reduce(DataFrame.unionByName, spans).agg(F.min("lo"), F.max("hi")).first()
    if lo is None:
        return None
    new = calendar_build(dates.sparkSession, lo, hi).join(F.broadcast(dates.select("full_date")), "full_date", "left_anti")
    return None if new.isEmpty() else new.select(*dates.columns)


def _key_lookup(dates: DataFrame, date_col: str, key_col: str) -> DataFrame:
    return F.broadcast(dates.select(F.col("full_date").alias(date_col), F.col("date_key").alias(key_col)))


def sales_date_keys(sales: DataFrame, dates: DataFrame) -> DataFrame:
    """Sales lines plus order_date_key and ship_date_key (from actual_ship_date).

    Keys are looked up in the calendar, never formatted: a NULL date or one the
    calendar lacks gives a NULL key.
    """
    out = sales.join(_key_lookup(dates, "order_date", "order_date_key"), "order_date", "left")
    out = out.join(_key_lookup(dates, "actual_ship_date", "ship_date_key"), "actual_ship_date", "left")
    return out.select(*sales.columns, "order_date_key", "ship_date_key")


def receipt_date_keys(receipts: DataFrame, dates: DataFrame) -> DataFrame:
    """Receipts plus receipt_date_key looked up in the calendar."""
    out = receipts.join(_key_lookup(dates, "receipt_date", "receipt_date_key"), "receipt_date", "left")
    return out.select(*receipts.columns, "receipt_date_key")
