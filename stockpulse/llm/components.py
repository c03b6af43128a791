"""Connected components of a large graph, by joins."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockpulse.session import cut_lineage


def spanning_links(a: np.ndarray, b: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """At most ``n - 1`` links that connect the same of ``n`` nodes as the links ``a``-``b``: each node's to its first."""
    first = np.arange(n)
    while True:
        low = np.minimum(first[a], first[b])
        before = first.copy()
        np.minimum.at(first, first[a], low)
        np.minimum.at(first, first[b], low)
        first = first[first]
        if (first == before).all():
            break
    rest = np.flatnonzero(first != np.arange(n))
    return first[rest], rest


def _star(links: DataFrame, large: bool) -> DataFrame:
    """One pass: every node hands its smallest neighbour to its larger (or its smaller) neighbours."""
    near = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b"))) if large else links
    low = near.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
    pairs = near.join(low, "a")
    if large:
        out = pairs.where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
    else:
        out = pairs.select(F.col("b").alias("a"), F.col("low").alias("b")).unionByName(
            low.select("a", F.col("low").alias("b")))
    return out.where("a != b").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its component's smallest node) of every node in links ``a``-``b``.

    Alternates two star passes until nothing changes; the number of passes
    grows with the logarithm of the largest component. Nothing but two totals
    a pass reaches the driver. Links with a null end, and of a node with
    itself, are left out.
    """
    now = cut_lineage(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                      .where("a != b").distinct())
    state = None
    while True:
        seen = now.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if seen == state or not seen[0]:
            break
        state = seen
        now = cut_lineage(_star(_star(now, large=True), large=False))
    return now.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        now.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
