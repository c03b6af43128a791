"""Staging sources: Parquet staging tables and headed CSV extracts.

Schemas are always declared, never inferred, so a drifting extract fails at
the scan instead of silently changing a type.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from stockpulse.schemas import RAW_SCHEMAS, RAW_TABLES


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` in a folder of Parquet tables."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_raw(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One staging table from ``<root>/<name>.parquet`` under its declared schema."""
    return spark.read.schema(RAW_SCHEMAS[name]).parquet(table_path(root, name))


class StagingFolder(Mapping):
    """The six staging tables of a folder, each opened on first use.

    Opening a Parquet table lists its files, so a report that reads two
    tables does not pay for listing all six.
    """

    def __init__(self, spark: SparkSession, root: str):
        self._spark, self._root, self._open = spark, root, {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in RAW_SCHEMAS:
            raise KeyError(name)
        if name not in self._open:
            self._open[name] = read_raw(self._spark, self._root, name)
        return self._open[name]

    def __contains__(self, name: object) -> bool:
        return name in RAW_SCHEMAS

    def __iter__(self):
        return iter(RAW_TABLES)

    def __len__(self) -> int:
        return len(RAW_TABLES)


def read_raw_tables(spark: SparkSession, root: str) -> Mapping[str, DataFrame]:
    """All six staging tables of a folder, opened lazily."""
    return StagingFolder(spark, root)


def stage_csv(spark: SparkSession, path: str, table: str) -> DataFrame:
    """Read a headed, comma-separated UTF-8 extract into staging table ``table``'s schema.

    Quoted fields may hold commas, doubled quotes and line breaks; an empty
    unquoted field is NULL while ``""`` is an empty string; surrounding spaces
    and leading zeros are kept. A line with the wrong number of fields or a
    non-integer in an integer column fails the read (FAILFAST).
    """
    return (spark.read.schema(RAW_SCHEMAS[table])
            .option("header", True)
            .option("encoding", "UTF-8")
            .option("quote", '"')
            .option("escape", '"')
            .option("multiLine", True)
            .option("mode", "FAILFAST")
            .option("ignoreLeadingWhiteSpace", False)
            .option("ignoreTrailingWhiteSpace", False)
            .option("nullValue", "")
            .option("emptyValue", "")
            .option("enforceSchema", False)
            .csv(path))


def write_csv_extract(df: DataFrame, path: str) -> None:
    """Write a table as a headed CSV extract in the format :func:`stage_csv` reads."""
    (df.write.mode("overwrite")
     .option("header", True)
     .option("quote", '"')
     .option("escape", '"')
     .option("nullValue", "")
     .option("emptyValue", '""')
     .option("ignoreLeadingWhiteSpace", False)
     .option("ignoreTrailingWhiteSpace", False)
     .option("quoteAll", False)
     .csv(path))
