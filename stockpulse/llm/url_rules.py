"""Judges urls by allow and block rules on hosts and paths, by a sort-merge range join.

A host is written from its last label to its first, so that all subdomains of
a rule's host lie in one interval of keys. Urls and rules are dealt by ranges
of keys, a rule to every range that its interval touches, and sorted. One sweep
over each range keeps a stack of the rules' hosts that hold the current url,
outermost first, and picks the longest fitting rule.

A rule fits urls of its host and all subdomains whose path starts with the
rule's path. The longest rule (host and path together) wins, of equally long
ones that with the longer host, of the same rule given twice the blocking one.

Defined results: a null url or one without ``://`` has an empty host and path,
fits no rule and gets the default verdict; a repeated row is judged each time;
without rules every url gets the default; rules with a null or empty host are
not used. Other columns are not read.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
# After every label of a reversed host; no host or path starts with a smaller sign.
STOP = "\x01"
# Urls looked at for each range that is cut.
SAMPLE = 20


def url_host(url: Column) -> Column:
    """From after the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z lower-cased."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), UPPER, LOWER)


def url_path(url: Column) -> Column:
    """From after the host up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def reversed_host(host: Column) -> Column:
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.")), STOP), F.lit(STOP))


def _sweep(default: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        stack: list[tuple[str, str, dict[str, bool]]] = []  # reversed host, host, its paths and whether they allow
        part = None
        for batch in batches:
            ids, hosts, paths, rules, verdicts = [], [], [], [], []
            for row in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                own, key, is_url, row_id, host, path, allow = row
                if own != part:
                    part, stack = own, []
                while stack and not key.startswith(stack[-1][0]):
                    stack.pop()
                if not is_url:
                    if not stack or stack[-1][0] != key:
                        stack.append((key, host, {}))
                    stack[-1][2][path] = allow and stack[-1][2].get(path, True)
                    continue
                best = max(((len(h) + n, len(h), h + path[:n], allows[path[:n]]) for _, h, allows in stack
                            for n in {len(p) for p in allows} if path[:n] in allows), default=None)
                ids.append(row_id)
                hosts.append(host)
                paths.append(path)
                rules.append(best and best[2])
                verdicts.append(("allow" if best[3] else "block") if best else default)
            yield pa.record_batch([pa.array(ids, pa.int64()), *(pa.array(x, pa.string()) for x in (
                hosts, paths, rules, verdicts))], names=["id", "host", "path", "rule", "verdict"])
    return run


def judge_urls(pages: DataFrame, rules: DataFrame, default: str = "allow", id_col: str = "page_id",
               url_col: str = "url") -> DataFrame:
    """``id``, ``host``, ``path``, ``rule`` (the one that decided, or null) and ``verdict`` of every row of ``pages``.

    ``rules`` has ``host``, ``path`` (null: empty) and ``allow`` (boolean).
    """
    parts = int(pages.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    url = F.col(url_col).cast("string")
    # The id comes last in a key, so that a url met very often is cut into several ranges too.
    urls = (pages.select(F.col(id_col).cast("long").alias("id"), url_host(url).alias("host"), url_path(url).alias("path"))
            .withColumn("key", F.concat(reversed_host(F.col("host")), "path", F.lit("\x00"), F.hex(F.xxhash64("id")))))
    some = urls.groupBy(F.pmod(F.xxhash64("id", F.lit("cut")), F.lit(SAMPLE * parts)).alias("bucket")).agg(
        F.min_by(F.substring("key", 1, 300), F.xxhash64("key")).alias("key"))
    keys = sorted(row.key for row in some.select("key").collect())
    cuts = sorted(set(keys[SAMPLE::SAMPLE]))

    @F.pandas_udf("int")
    def part_of(key: pd.Series) -> pd.Series:
        return key.map(lambda k: bisect_right(cuts, k)).astype("int32")

    host = F.translate(F.col("host"), UPPER, LOWER)
    ruled = (rules.select(host.alias("host"), F.coalesce("path", F.lit("")).alias("path"),
                          F.coalesce("allow", F.lit(False)).alias("allow"))
             .where("host != ''").withColumn("key", reversed_host(F.col("host")))
             .withColumn("first", part_of("key"))
             .withColumn("last", part_of(F.concat("key", F.lit("\U0010ffff"))))
             .withColumn("part", F.explode(F.sequence("first", "last"))))
    columns = ["part", "key", "is_url", "id", "host", "path", "allow"]
    both = (urls.withColumn("part", part_of("key")).withColumn("is_url", F.lit(True)).withColumn("allow", F.lit(None).cast("boolean"))
            .select(columns).unionByName(ruled.withColumn("is_url", F.lit(False)).withColumn("id", F.lit(None).cast("long"))
                                         .select(columns)))
    return (both.repartitionById(len(cuts) + 1, "part").sortWithinPartitions("part", "key", "is_url")
            .mapInArrow(_sweep(default), "id long, host string, path string, rule string, verdict string"))
