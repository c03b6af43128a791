"""Stored warehouse tables with atomic, restart-safe publishing.

A table lives in a folder. Every write goes to a fresh version folder inside
it, and only after Spark's job commit succeeds is a small commit record
written under ``_commits/``. Readers take the newest commit, so they see
either the previous complete version or the new one, never a half-written
mixture; a run that dies before its commit leaves an orphan version folder
that no reader ever sees, and a rerun simply writes and commits a new one.

A commit names the data folders of its version. A table partitioned by a
column (the snapshot by year) can therefore reuse the unchanged partition
folders of the previous version and rewrite only the changed ones.

A table kept by key (:func:`upsert`) works the same way: its rows lie in folders
that follow from their keys, and a merge joins and rewrites only the folders
that its batch touches.

Only Spark's own reader and writer touch the storage, so the same code runs
on a local disk, HDFS or an object store. One job at a time may write to a
table; any number may read it.
"""

from __future__ import annotations

import json
import time
import uuid
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from stockpulse.session import cut_lineage

_COMMITS = "_commits"
_FOLDER = "_folder"


def _new_version() -> str:
    return f"v{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def _commit(spark: SparkSession, location: str, version: str, parts: dict[str, str],
            extra: dict | None = None) -> None:
    record = json.dumps({"version": version, "parts": parts, "extra": extra or {}}, sort_keys=True)
    (spark.createDataFrame([(record,)], "value string").coalesce(1)
     .write.mode("errorifexists").text(f"{location}/{_COMMITS}/{version}"))


def current_commit(spark: SparkSession, location: str) -> dict | None:
    """The newest commit record of a table, or None if it has never been published.

    Commit files are only listed (the binary-file source leaves their content
    unread unless selected) and the newest one, by its time-ordered version
    name, is the only one read, so the cost does not grow with the number of
    commits a stream has made.
    """
    try:
        listing = (spark.read.format("binaryFile").option("pathGlobFilter", "part-*")
                   .load(f"{location}/{_COMMITS}/*").select("path"))
        newest = listing.agg(F.max("path").alias("path")).first()
    except AnalysisException as err:
        if err.getCondition() == "PATH_NOT_FOUND":
            return None
        raise
    if newest is None or newest.path is None:
        return None
    return json.loads(spark.read.text(newest.path).first().value)


def part_name(value: tuple | object) -> str:
    """How a commit names the folder of a partition value, or of one value for each partition column."""
    return "/".join(map(str, value)) if isinstance(value, tuple) else str(value)


def publish(df: DataFrame, location: str, partition_by: str | tuple[str, ...] | None = None,
            values: list | None = None, keep: dict[str, str] | None = None, commit: bool = True,
            extra: dict | None = None) -> dict:
    """Write ``df`` as a new version of the table at ``location`` and commit it.

    With ``partition_by``, each value (a tuple for several columns) becomes its
    own folder; ``values`` lists the values ``df`` holds (when the caller knows them, which saves a
    listing pass) and ``keep`` names folders of an earlier version
    (value -> path) to carry over unchanged. With ``commit=False`` the version
    is written but stays invisible until :func:`commit` is called with the
    returned record, so several tables can be written before any is shown.
    ``extra`` is stored in the commit record (for example the location of a
    companion table that must always match this version).
    """
    spark = df.sparkSession
    version = _new_version()
    base = f"{location}/{version}"
    if partition_by is None:
        df.write.mode("errorifexists").parquet(base)
        parts = {"": base}
    else:
        columns = (partition_by,) if isinstance(partition_by, str) else partition_by
        df.write.mode("errorifexists").partitionBy(*columns).parquet(base)
        if values is None:
            values = [tuple(r) for r in spark.read.schema(df.schema).parquet(base).select(*columns).distinct().collect()]
        parts = dict(keep or {})
        for value in values:
            levels = value if isinstance(value, tuple) else (value,)
            parts[part_name(value)] = "/".join([base, *(f"{c}={v}" for c, v in zip(columns, levels, strict=True))])
    record = {"location": location, "version": version, "parts": parts, "extra": extra or {}}
    if commit:
        _commit(spark, location, version, parts, extra)
    return record


def commit(spark: SparkSession, record: dict) -> None:
    """Make a version written with ``publish(..., commit=False)`` the current one."""
    _commit(spark, record["location"], record["version"], record["parts"], record.get("extra"))


def read_version(spark: SparkSession, record: dict, schema: StructType | None = None) -> DataFrame:
    """The rows of a written (possibly not yet committed) version."""
    paths = list(record["parts"].values())
    if schema is None and "schema" in record.get("extra", {}):
        schema = StructType.fromJson(record["extra"]["schema"])
    reader = spark.read if schema is None else spark.read.schema(schema)
    if not paths:
        if schema is None:
            raise ValueError("the table has no rows and no schema was given")
        return spark.createDataFrame([], schema)
    return reader.parquet(*paths)


def read_table(spark: SparkSession, location: str, schema: StructType | None = None) -> DataFrame:
    """The current version of a published table (partition folders read as plain files)."""
    record = current_commit(spark, location)
    if record is None:
        raise FileNotFoundError(f"no published table at {location}")
    return read_version(spark, record, schema)


def table_exists(spark: SparkSession, location: str) -> bool:
    return current_commit(spark, location) is not None


def table_replace(df: DataFrame, location: str, partition_by: str | None = None) -> DataFrame:
    """Full refresh: publish ``df`` as the table's new content and return it read back."""
    publish(df, location, partition_by)
    return read_table(df.sparkSession, location, df.schema if partition_by is None else None)


def table_append(df: DataFrame, location: str) -> DataFrame:
    """Add rows: the new version keeps every earlier data folder and adds one for ``df``.

    Only the new rows are written; the commit is what makes them visible.
    """
    spark = df.sparkSession
    previous = current_commit(spark, location)
    if previous and "schema" in previous["extra"]:
        raise ValueError(f"{location} is kept by key; use upsert")
    version = _new_version()
    base = f"{location}/{version}"
    df.write.mode("errorifexists").parquet(base)
    parts = dict(previous["parts"]) if previous else {}
    parts[version] = base
    _commit(spark, location, version, parts)
    return read_table(spark, location, df.schema)


def by_neighbours(key: str) -> Column:
    """Folder for rows with numbered ids (``1234567``, ``RC-00001234567``): ten million neighbours lie together.

    Ids are handed out in order, so a new extract touches the last folders and
    a re-sent row only its own.
    """
    text = F.col(key).cast("string")
    return F.pmod(F.xxhash64(text.substr(F.lit(1), F.greatest(F.length(text) - 7, F.lit(0)))), F.lit(4096))


def by_month(day: str) -> Column:
    """Folder for rows kept by day: those of a month lie together."""
    return F.year(day) * 12 + F.month(day)


def upsert(rows: DataFrame, location: str, keys: list[str], folder: Column | None = None,
           only: str | None = None) -> dict:
    """Replace the stored rows whose ``keys`` match ``rows`` (NULL matches NULL) and add the rest.

    ``rows`` must hold each key once. ``folder`` is a whole number that follows
    from the keys (by default one of 16, by hash) and must stay the same for a
    table. Only folders that ``rows`` touch are read and written again, so the
    cost follows the batch. Applying the same rows twice gives the same table,
    which makes replayed stream batches harmless. A row for which the
    condition ``only`` does not hold takes its key out of the table. The
    returned commit record lists the rewritten folders under ``changed``.
    """
    spark = rows.sparkSession
    folder = F.pmod(F.xxhash64(*keys), F.lit(16)) if folder is None else folder
    folder = F.coalesce(folder.cast("int"), F.lit(-1))
    schema = rows.schema
    rows = cut_lineage(rows.withColumn(_FOLDER, folder))
    touched = {str(r[0]) for r in rows.select(_FOLDER).distinct().collect()}
    stored = (current_commit(spark, location) or {"parts": {}})["parts"]
    merged = rows if only is None else rows.where(only)
    old = [path for name, path in stored.items() if name in touched]
    if old:
        sent = rows.select(*(F.col(k).alias(f"_sent_{k}") for k in keys))
        same = reduce(Column.__and__, (F.col(k).eqNullSafe(F.col(f"_sent_{k}")) for k in keys))
        rest = spark.read.schema(schema).parquet(*old).join(sent, same, "left_anti")
        merged = rest.withColumn(_FOLDER, folder).unionByName(merged)
    record = publish(merged.hint("rebalance", _FOLDER), location, partition_by=_FOLDER,
                     keep={name: path for name, path in stored.items() if name not in touched},
                     extra={"schema": schema.jsonValue()})
    return record | {"changed": [name for name in record["parts"] if name in touched]}
