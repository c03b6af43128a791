"""Running totals over groups of any size, and smaller batches for tasks with wide rows."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F


@contextmanager
def batches_of(spark: SparkSession, rows: int) -> Iterator[None]:
    """Python tasks of the jobs run inside get so many rows at once."""
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(name)
    spark.conf.set(name, str(rows))
    try:
        yield
    finally:
        spark.conf.set(name, before)


def evenly(*columns: Column | str) -> Column:
    """A number from 0 up to 1 that the columns' values decide, even over different values."""
    return (F.xxhash64(*columns).bitwiseAND(F.lit((1 << 52) - 1)) + F.lit(0.5)) / F.lit(float(1 << 52))


def running_totals(rows: DataFrame, by: list[str], place: str, value: str, before: str, ties: list[str],
                   bins: int = 1024) -> DataFrame:
    """``rows`` with ``before``: the sum of ``value`` over the rows of the same ``by`` values that come earlier.

    Order is by ``place`` (0 up to 1), then by ``ties``. Each group is cut into
    ``bins`` steps of ``place``: the steps' sums are added up first, then the
    rows inside each step, so no task needs a whole group.
    """
    binned = rows.withColumn("_bin", F.floor(F.col(place) * bins).cast("int"))
    keys = [*by, "_bin"]
    sums = binned.groupBy(*keys).agg(F.sum(value).alias("_sum"))
    steps = Window.partitionBy(*by).orderBy("_bin").rowsBetween(Window.unboundedPreceding, -1)
    starts = sums.withColumn("_start", F.coalesce(F.sum("_sum").over(steps), F.lit(0))).select(
        *(F.col(k).alias(f"_{k}_of") for k in keys), "_start")
    same = [F.col(k).eqNullSafe(F.col(f"_{k}_of")) for k in keys]
    inside = Window.partitionBy(*keys).orderBy(place, *ties).rowsBetween(Window.unboundedPreceding, -1)
    return (binned.join(starts, same).withColumn(before, F.coalesce(F.sum(value).over(inside), F.lit(0)) + F.col("_start"))
            .drop("_start", "_bin", *(f"_{k}_of" for k in keys)))
