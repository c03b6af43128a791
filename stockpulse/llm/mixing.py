"""Mixes sources to target weights by Pareto order sampling.

Each source gets a target number of words. Every document then has an expected
number of copies: its whole copies are certain, and the rest is the chance of
one more. Documents are ranked by random odds divided by the odds of that
chance, and taken from the front until the source's words are reached. That
gives a sample of fixed size in which chances differ by document.

Defined results: a null text has no words; a null source is a source of its
own, ordered last; a table without words gives targets of zero and takes
nothing; a repeated row counts and is drawn each time; a null id is drawn like
any other. The draw depends on ids alone, so that reruns agree.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockpulse.llm.running import evenly, running_totals
from stockpulse.session import cut_lineage

WORD = r"[^\x20\x09-\x0D]+"


def share_out(parts: DataFrame, total: Column, weight: str, cap: str, out: str, by: list[str]) -> DataFrame:
    """``parts`` with ``out``: ``total`` shared by ``weight``, no part above its ``cap``, the excess shared again."""
    group = Window.partitionBy(*by) if by else Window.partitionBy(F.lit(0))
    ratio = F.when(F.col(weight) > 0, F.col(cap) / F.col(weight)).otherwise(F.lit(0.0))
    rising = group.orderBy("_ratio", weight).rowsBetween(Window.unboundedPreceding, -1)
    sized = parts.withColumn("_ratio", ratio).withColumn("_total", total.cast("double"))
    left = F.col("_total") - F.coalesce(F.sum(cap).over(rising), F.lit(0.0))
    open_weight = F.sum(weight).over(group) - F.coalesce(F.sum(weight).over(rising), F.lit(0.0))
    full = (sized.withColumn("_left", left).withColumn("_open", open_weight)
            .withColumn("_full", (F.col("_open") <= 0) | (F.col("_ratio") * F.col("_open") <= F.col("_left"))))
    rest = F.col("_total") - F.sum(F.when(F.col("_full"), F.col(cap)).otherwise(0.0)).over(group)
    weights = F.sum(F.when(F.col("_full"), 0.0).otherwise(F.col(weight))).over(group)
    return (full.withColumn("_rest", rest).withColumn("_weights", weights)
            .withColumn(out, F.when(F.col("_full"), F.col(cap).cast("double"))
                        .otherwise(F.col("_rest") * F.col(weight) / F.col("_weights")))
            .drop("_ratio", "_total", "_left", "_open", "_full", "_rest", "_weights"))


def source_targets(sources: DataFrame, weights: tuple[float, ...], most_copies: int) -> DataFrame:
    """``sources`` (``source``, ``source_size``) with ``target``; ``weights`` repeat over the sources in order."""
    one = Window.partitionBy(F.lit(0))
    place = F.row_number().over(one.orderBy(F.col("source").asc_nulls_last())) - 1
    cycle = F.array(*(F.lit(float(w)) for w in weights))
    known = (sources.withColumn("_weight", F.get(cycle, (place % len(weights)).cast("int")))
             .withColumn("_cap", most_copies * F.col("source_size").cast("double")))
    return share_out(known, F.sum("source_size").over(one), "_weight", "_cap", "target", []).drop("_weight", "_cap")


def mix(docs: DataFrame, weights: tuple[float, ...] = (5, 2, 1), most_copies: int = 3, appeal: Column | None = None,
        id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> DataFrame:
    """``id``, ``size`` (words), ``source_size``, ``target`` (its source's words) and ``copies`` of every row.

    ``appeal`` is a column over ``size`` with a few different positive values:
    how much a document of that kind is wanted beside others of its source.
    """
    rows = cut_lineage(
        docs.select(F.col(id_col).cast("long").alias("id"), F.col(source_col).cast("string").alias("source"),
                    F.coalesce(F.regexp_count(F.col(text_col).cast("string"), F.lit(WORD)), F.lit(0)).cast("long").alias("size"))
        .withColumn("appeal", (F.lit(1.0) if appeal is None else appeal).cast("double")))
    kinds = rows.groupBy("source", "appeal").agg(F.sum("size").alias("kind_size"))
    sources = source_targets(kinds.groupBy("source").agg(F.sum("kind_size").alias("source_size")), weights, most_copies)
    kinds = kinds.join(sources.withColumnRenamed("source", "_source"), F.col("source").eqNullSafe(F.col("_source"))).drop("_source")
    kinds = share_out(kinds.withColumn("_wish", F.col("appeal") * F.col("kind_size"))
                      .withColumn("_cap", most_copies * F.col("kind_size").cast("double")),
                      F.col("target"), "_wish", "_cap", "_share", ["source"])
    expected = F.when(F.col("kind_size") > 0, F.col("_share") / F.col("kind_size")).otherwise(0.0)
    kinds = (kinds.withColumn("whole", F.least(F.lit(most_copies), F.floor(expected + 1e-9)).cast("long"))
             .withColumn("chance", F.greatest(F.lit(0.0), expected - F.col("whole"))))
    certain = F.sum(F.col("whole") * F.col("kind_size")).over(Window.partitionBy("source"))
    kinds = kinds.withColumn("gap", F.greatest(F.lit(0.0), F.col("target") - certain)).select(
        F.col("source").alias("_source"), F.col("appeal").alias("_appeal"), "source_size", "target", "whole", "chance", "gap")

    drawn = evenly("id", F.lit("mix"))
    odds = (drawn / (1 - drawn)) / (F.col("chance") / (1 - F.col("chance")))
    state = (rows.join(kinds, F.col("source").eqNullSafe(F.col("_source")) & (F.col("appeal") == F.col("_appeal")))
             .withColumn("place", F.when(F.col("chance") > 0, odds / (1 + odds)).otherwise(drawn))
             .withColumn("more", F.lit(0)).drop("_source", "_appeal", "appeal"))
    # Again and again, as a document too long for the rest of a target leaves room for others.
    while True:
        # Only documents that still fit take part; the others keep their place at no cost.
        fits = (F.col("more") == 0) & (F.col("chance") > 0) & (F.col("size") <= F.col("gap"))
        state = running_totals(state.withColumn("asked", F.when(fits, F.col("size")).otherwise(0)), ["source"], "place",
                               "asked", "before", ["id", "size"])
        took = fits & (F.col("before") + F.col("size") <= F.col("gap"))
        state = cut_lineage(state.withColumn("now", took.cast("int")).withColumn("more", F.col("more") + F.col("now")))
        if not state.agg(F.max("now")).first()[0]:
            break
        taken = state.groupBy("source").agg(F.sum(F.col("now") * F.col("size")).alias("_taken")).withColumnRenamed("source", "_source")
        state = (state.join(taken, F.col("source").eqNullSafe(F.col("_source")))
                 .withColumn("gap", F.col("gap") - F.col("_taken")).drop("_source", "_taken", "asked", "before", "now"))
    return state.select("id", "size", "source_size", "target", (F.col("whole") + F.col("more")).alias("copies"))
