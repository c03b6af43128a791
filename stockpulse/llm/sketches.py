"""Document fingerprints: the smallest hashes of a text's word runs.

A fingerprint holds the ``size`` smallest distinct 48-bit hashes of a text's
five-word runs, in rising order. Fingerprints of parts merge into that of the
whole. Two of them estimate resemblance (shared runs by all runs) and
containment; one estimates how many different runs its text has. A fingerprint
that is not full holds every run, so its answers are exact.

Defined results: null and empty texts have an empty fingerprint, which
resembles another empty one fully and any other not at all; a text of one to
four words is a single run; equal texts have equal fingerprints.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType

from stockpulse.llm.text_arrays import per_slice, shingles, slices, split_words

SIZE = 128
WORDS = 5
_RANGE = float(1 << 48)


def sketch_texts(column: pa.Array, words: int = WORDS, size: int = SIZE) -> list[np.ndarray]:
    """The fingerprint of each text of a large-string column without nulls, as numbers."""
    w = split_words(column)
    runs, begins = shingles(w.hashes(), w.first, words)
    runs >>= np.uint64(16)
    return [_lowest(runs[a:b], size) for a, b in zip(begins[:-1].tolist(), begins[1:].tolist(), strict=True)]


def _lowest(values: np.ndarray, size: int) -> np.ndarray:
    if len(values) > 20 * size:  # few repeats: these hold the smallest distinct ones nearly always
        some = np.unique(np.partition(values, 4 * size)[:4 * size])
        if len(some) >= size:
            return some[:size]
    return np.unique(values)[:size]


def pack(values: np.ndarray) -> str:
    """A fingerprint as text: six bytes a hash in base 64."""
    return base64.b64encode(values.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :6].tobytes()).decode()


def unpack(text: str) -> np.ndarray:
    raw = np.frombuffer(base64.b64decode(text), dtype=np.uint8).reshape(-1, 6)
    out = np.zeros((len(raw), 8), dtype=np.uint8)
    out[:, :6] = raw
    return out.reshape(-1).view("<u8")


def resemble(a: np.ndarray, b: np.ndarray, size: int = SIZE) -> float:
    if not len(a) or not len(b):
        return float(len(a) == len(b))
    both = np.sort(np.concatenate([a, b]))
    shared = both[:-1] == both[1:]
    distinct = np.concatenate([[True], ~shared])
    last = np.flatnonzero(distinct)[:size][-1]  # the smallest hashes of the two texts together
    return float(np.count_nonzero(shared & (both[:-1] <= both[last])) / min(size, np.count_nonzero(distinct)))


def runs_in(values: np.ndarray, size: int = SIZE) -> float:
    return float(len(values)) if len(values) < size else (size - 1) * _RANGE / float(values[size - 1])


@F.pandas_udf(DoubleType())
def resemblance(a: pd.Series, b: pd.Series) -> pd.Series:
    """Shared word runs of two fingerprints as a part of all their runs."""
    return pd.Series([None if x is None or y is None else resemble(unpack(x), unpack(y))
                      for x, y in zip(a, b, strict=True)], dtype="float64")


@F.pandas_udf(DoubleType())
def distinct_runs(a: pd.Series) -> pd.Series:
    """How many different word runs the fingerprinted text has."""
    return pd.Series([None if x is None else runs_in(unpack(x)) for x in a], dtype="float64")


def containment(a: Column, b: Column) -> Column:
    """The part of the first text's word runs that the second holds too."""
    likeness, first, second = resemblance(a, b), distinct_runs(a), distinct_runs(b)
    return F.when(first == 0, F.lit(1.0)).otherwise(
        F.least(F.lit(1.0), likeness * (first + second) / ((1 + likeness) * first)))


@F.pandas_udf(StringType())
def _merge(prints: pd.Series) -> str:
    values = [unpack(x) for x in prints if x is not None]
    return pack(np.unique(np.concatenate(values))[:SIZE]) if values else ""


def merged(prints: DataFrame, by: str, salts: int = 64) -> DataFrame:
    """One fingerprint for all texts of each ``by`` value, first merged in ``salts`` parts of a group."""
    part = F.pmod(F.xxhash64("fingerprint"), F.lit(salts)).alias("part")
    once = prints.groupBy(by, part).agg(_merge("fingerprint").alias("fingerprint"))
    return once.groupBy(by).agg(_merge("fingerprint").alias("fingerprint"))


def fingerprint_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id`` and ``fingerprint`` of every row."""
    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        return pa.record_batch([batch.column("id"), pa.array([pack(x) for x in sketch_texts(batch.column("text"))])],
                               names=["id", "fingerprint"])

    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    return rows.mapInArrow(per_slice(work), "id long, fingerprint string")


def _successors(batches: Iterator[pa.RecordBatch], work) -> Iterator[pa.RecordBatch]:
    """``work(ids, texts)`` on consecutive rows; the last row of each call is only there as a successor."""
    part, ids, texts = None, [], []
    for batch in slices(batches):
        rows = zip(batch.column("part").to_pylist(), batch.column("lent").to_pylist(),
                   batch.column("id").to_pylist(), batch.column("text").to_pylist(), strict=True)
        for own, lent, row, text in rows:
            if own != part:
                part, ids, texts, done = own, [], [], False
            if done:
                continue
            ids.append(row)
            texts.append(text)
            if lent:  # the first document of the next part ends this one
                done = True
                yield work(ids, texts)
        if len(ids) > 1 and not done:
            yield work(ids, texts)
            ids, texts = ids[-1:], texts[-1:]


def with_successor(docs: DataFrame, work, schema: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``work(ids, texts)`` over runs of documents in ascending id, the first following the last.

    Documents are dealt by ranges of ids, cut at ids that exist; each range is
    also lent the first document of the next, so that no task needs more than
    its range. A null id counts as the lowest; rows of one id follow each other.
    """
    spark = docs.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    order = F.coalesce(F.col(id_col).cast("long"), F.lit(-(1 << 63)))
    at = [i / parts for i in range(parts)]
    cuts = docs.agg(F.min(order), F.percentile_approx(order, at, 10_000)).first()
    if cuts[0] is None:
        return spark.createDataFrame([], schema)
    cuts = sorted({cuts[0], *cuts[1]})
    marks = F.lit(np.array(cuts, dtype=np.int64))
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"),
                       order.alias("order"))
    own = F.size(F.filter(marks, lambda x: x <= F.col("order"))) - 1
    lent = F.when(F.array_contains(marks, F.col("order")), F.pmod(F.col("own") - 1, F.lit(len(cuts))))
    dealt = (rows.withColumn("own", own)
             .withColumn("to", F.explode(F.array_compact(F.array(
                 F.struct(F.col("own").alias("part"), F.lit(False).alias("lent")),
                 F.when(lent.isNotNull(), F.struct(lent.alias("part"), F.lit(True).alias("lent")))))))
             .select("to.part", "to.lent", "id", "order", "text"))
    sorted_rows = dealt.repartitionById(len(cuts), F.col("part").cast("int")).sortWithinPartitions("part", "lent", "order")
    return sorted_rows.select("part", "lent", "id", "text").mapInArrow(lambda it: _successors(it, work), schema)
