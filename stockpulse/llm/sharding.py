"""Deals documents into shards of even size that keep linked documents together.

Balanced label propagation: documents start in shards that their ids decide.
In each round, joins tell every linked document which shard most of its
neighbours of smaller id are in, and it moves there as far as quotas allow:
between two shards as much may go one way as comes back, plus the room under the
shards' capacity. As documents follow smaller ids only, moves come to an end;
rounds go on until no document that wants to move fits its quota. Last, shards
above the mean hand documents to those below it, ones without links first.

Defined results: a null text has no bytes; a document of no links stays where
it started unless sizes need it moved; a repeated row is placed each time; a
group of linked documents larger than a shard is split; an empty table gives
no rows.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockpulse.llm.running import evenly, running_totals
from stockpulse.session import cut_lineage

# Room above the mean size that moves may use; the last step evens it out.
SLACK = 0.2
# Parts of a group of equal texts that are linked through a document of their own.
HUBS = 64


def equal_text_links(texts: DataFrame) -> DataFrame:
    """Links ``a``-``b`` that connect the ids of equal texts as a tree; ``texts`` has ``id`` and ``content``.

    Documents link to the smallest id of their part of the group, and these to
    the smallest of all, so that no document has links to a whole large group.
    """
    parts = texts.where("id is not null").withColumn("hub", F.pmod(F.xxhash64("id", F.lit("hub")), F.lit(HUBS)))
    hubs = parts.groupBy("content", "hub").agg(F.min("id").alias("first"), F.count("*").alias("n"))
    whole = hubs.groupBy("content").agg(F.min("first").alias("top"), F.sum("n").alias("all")).where("all > 1")
    shared = hubs.join(whole, "content")
    return (parts.join(shared.where("n > 1").select("content", "hub", "first"), ["content", "hub"]).select(F.col("id").alias("a"), F.col("first").alias("b"))
            .unionByName(shared.select(F.col("first").alias("a"), F.col("top").alias("b"))).where("a != b"))


def _small(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    """A table with a row or two for each pair of shards at most."""
    return F.broadcast(spark.createDataFrame(rows, schema))


def _propagate(state: DataFrame, links: DataFrame, shards: int, number: int) -> tuple[DataFrame, bool]:
    """One round of moves towards the shards of neighbours with smaller ids, and whether any document moved."""
    near = (links.where("b < a").join(state.select(F.col("id").alias("b"), "shard"), "b").groupBy("a", "shard").agg(F.count("*").alias("n")))
    best = near.groupBy("a").agg(F.max(F.struct("n", F.xxhash64("a", "shard").alias("tie"), "shard")).alias("best"),
                                 F.map_from_entries(F.collect_list(F.struct("shard", "n"))).alias("seen"))
    asked = (state.join(best.withColumnRenamed("a", "id"), "id", "left")
             .withColumn("to", F.when(F.col("best.n") > F.coalesce(F.try_element_at("seen", "shard"), F.lit(0)), F.col("best.shard")))
             .withColumn("want", F.when(F.col("to").isNotNull(), F.col("size")).otherwise(0)).drop("best", "seen"))
    asked = cut_lineage(asked)
    flows = np.zeros((shards, shards))
    sizes = np.zeros(shards)
    for row in asked.groupBy("shard", "to").agg(F.sum("size").alias("size")).collect():
        sizes[row.shard] += row["size"]
        if row.to is not None:
            flows[row.shard, row.to] = row["size"]
    if not flows.any():
        return state, False
    room = np.maximum(0, (1 + SLACK) * sizes.sum() / shards - sizes)
    # Beside a fair exchange, the movers to a shard share its room by what they ask for.
    quota = np.minimum(flows, flows.T) + room * flows / np.maximum(flows.sum(axis=0), 1)
    quotas = _small(state.sparkSession, [(i, j, float(quota[i, j])) for i in range(shards) for j in range(shards)],
                    "shard int, to int, quota double")
    # Documents too large for their quota don't hold up the others.
    fitting = asked.join(quotas, ["shard", "to"]).where("size <= quota")
    movers = running_totals(fitting.withColumn("place", evenly("id", F.lit(-number))),
                            ["shard", "to"], "place", "want", "before", ["id"])
    moved = cut_lineage(movers.where("before + size <= quota").select("id", F.col("to").alias("new")).distinct())
    if moved.isEmpty():
        return state, False
    return cut_lineage(asked.select("id", "size", "crc", "linked", "shard").join(moved, "id", "left")
                       .select("id", "size", "crc", "linked", F.coalesce("new", "shard").alias("shard"))), True


def _even_out(state: DataFrame, shards: int, number: int) -> tuple[DataFrame, bool]:
    """Documents that fit into what their shard has too much go to the shards that have too little."""
    sizes = np.zeros(shards)
    for row in state.groupBy("shard").agg(F.sum("size").alias("size")).collect():
        sizes[row.shard] = row["size"]
    over = sizes - sizes.sum() / shards
    if over.max() <= 0.001 * sizes.mean():
        return state, False
    surplus, lack = np.maximum(over, 0), np.maximum(-over, 0)
    start, to = np.cumsum(surplus) - surplus, np.cumsum(lack)
    # Later rounds move small documents, which fit better.
    giving = _small(state.sparkSession, [(i, float(surplus[i]), float(start[i]), float(surplus[i]) / 2 ** min(number, 3))
                                         for i in range(shards)], "shard int, surplus double, start double, most double")
    target = F.array(*(F.lit(float(x)) for x in to[:-1]))
    offered = (state.join(giving, "shard").withColumn("place", (evenly("id", F.lit(number), F.lit("even")) + F.when(
        F.col("linked"), 1).otherwise(0)) / 2)
               .withColumn("give", F.when(F.col("size") <= F.col("most"), F.col("size")).otherwise(0)))
    placed = running_totals(offered, ["shard"], "place", "give", "before", ["id", "size"])
    goes = (F.col("give") > 0) & (F.col("before") + F.col("size") <= F.col("surplus"))
    middle = F.col("start") + F.col("before") + F.col("size") / 2
    new = F.when(goes, F.size(F.filter(target, lambda x: x <= middle))).otherwise(F.col("shard"))
    return cut_lineage(placed.select("id", "size", "crc", "linked", new.cast("int").alias("shard"))), True


def assign_shards(rows: DataFrame, links: DataFrame, shards: int = 16) -> DataFrame:
    """``rows`` (``id``, ``size``, ``crc``) with ``shard``, of nearly equal summed ``size``, and gapless ``slot`` from 0.

    ``links`` has ids ``a`` and ``b``. The driver sees sums by shard only.
    """
    both = cut_lineage(links.select("a", "b").unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
                       .where("a != b").distinct())
    linked = both.select(F.col("a").alias("id")).distinct().withColumn("linked", F.lit(True))
    state = cut_lineage(rows.join(linked, "id", "left").select(
        "id", "size", "crc", F.coalesce("linked", F.lit(False)).alias("linked"),
        F.floor(evenly("id", F.lit("shard")) * shards).cast("int").alias("shard")))
    number, again = 1, True
    while again:
        state, again = _propagate(state, both, shards, number)
        number += 1
    for number in range(6):
        state, again = _even_out(state, shards, number)
        if not again:
            break
    ranked = running_totals(state.withColumn("place", evenly("id", F.lit("slot"))).withColumn("one", F.lit(1)),
                            ["shard"], "place", "one", "slot", ["id", "size", "crc"])
    return ranked.select("id", "size", "crc", "shard", F.col("slot").cast("long").alias("slot"))


def cut_links(shards: DataFrame, links: DataFrame) -> int:
    """How many links have their ends in different shards."""
    ends = shards.select("id", "shard")
    return (links.join(ends.withColumnsRenamed({"id": "a", "shard": "left"}), "a")
            .join(ends.withColumnsRenamed({"id": "b", "shard": "right"}), "b").where("left != right").count())
