"""Customers kept under several ids: found by name and place, and put together.

Names may differ by one typing slip. A name and all its forms with one letter
left out meet by an equality-join inside a city, so no two names are compared
that have nothing in common.

The joins are merge joins: Spark judges a table by its compressed files, and a
customer's many forms would look small enough to be gathered on the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockpulse.operators.loads import once
from stockpulse.schemas import SUM_MONEY
from stockpulse.session import cut_lineage

# A name itself (place 0), and without each of its letters.
_FORMS = """array_union(array(struct(name AS form, 0 AS place, '' AS letter)),
    transform(sequence(1, length(name)), i -> struct(concat(substring(name, 1, i - 1), substring(name, i + 1)) AS form,
                                                     i AS place, substring(name, i, 1) AS letter)))"""


def _plain(column: str) -> Column:
    """Lower case, single spaces, none around; NULL if nothing is left."""
    text = F.lower(F.btrim(F.regexp_replace(column, r"\s+", " ")))
    return F.when(text != "", text)


def same_customer_links(customers: DataFrame) -> DataFrame:
    """``a`` and ``b``: ids in one city and state whose names are equal or one slip apart.

    A slip is a letter added, left out, replaced, or swapped with its neighbour.
    Of customers with equal names, each is linked to the first, and only that one to others.
    """
    people = customers.select("customer_id", F.coalesce(_plain("customer_name"), F.lit("")).alias("name"), _plain("city").alias("city"),
                              _plain("state").alias("state")).where("city is not null and state is not null")
    first = people.groupBy("name", "city", "state").agg(F.min("customer_id").alias("a"))
    equal = people.join(first.hint("merge"), ["name", "city", "state"]).select("a", F.col("customer_id").alias("b"))
    forms = first.where("name != ''").select("a", "city", "state", F.explode(F.expr(_FORMS)).alias("f")).select("a", "city", "state", "f.*")
    other = forms.select("city", "state", "form", F.col("a").alias("b"), F.col("place").alias("place_b"), F.col("letter").alias("letter_b"))
    one_longer = (F.col("place") == 0) | (F.col("place_b") == 0)
    swapped = (F.abs(F.col("place") - F.col("place_b")) == 1) & (F.col("letter") == F.col("letter_b"))
    slips = forms.join(other.hint("merge"), ["city", "state", "form"]).where("a < b").where(one_longer | (F.col("place") == F.col("place_b")) | swapped)
    return equal.unionByName(slips.select("a", "b")).where("a != b").distinct()


def group_ids(ids: DataFrame, links: DataFrame) -> DataFrame:
    """``id`` and ``master``: the smallest id that links lead to, directly or through others.

    Every pass hands each id the smallest master of its neighbours, and then that
    master's own; it ends when nothing changes.
    """
    both = cut_lineage(links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct())
    now = cut_lineage(ids.distinct().toDF("id").withColumn("master", F.col("id")))
    while True:
        near = both.join(now.hint("merge"), both["b"] == now["id"]).groupBy("a").agg(F.min("master").alias("near"))
        met = now.join(near.hint("merge"), now["id"] == near["a"], "left").select("id", "master", F.least("master", "near").alias("low"))
        masters = now.select(F.col("id").alias("low"), F.col("master").alias("above"))
        new = cut_lineage(met.join(masters.hint("merge"), "low", "left").select("id", "master", F.least("low", "above").alias("new")))
        now = new.select("id", F.col("new").alias("master"))
        if new.where("new != master").isEmpty():
            return now


def customer_master(customers: DataFrame, sales: DataFrame) -> DataFrame:
    """One row per customer: master id, all ids, and the revenue of all of them."""
    masters = group_ids(customers.select("customer_id"), same_customer_links(customers))
    revenue = once(sales, "row_id", "customer_id", "sales").groupBy(F.col("customer_id").alias("id")).agg(F.sum("sales").alias("revenue"))
    return masters.join(revenue, "id", "left").groupBy(F.col("master").alias("master_customer_id")).agg(
        F.sort_array(F.collect_set("id")).alias("customer_ids"), F.coalesce(F.sum("revenue"), F.lit(0)).cast(SUM_MONEY).alias("revenue"))
