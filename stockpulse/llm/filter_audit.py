"""How document filters overlap: what each removes, in every order they can run in.

Five filters judge whole texts:

- ``A``: under 200 words,
- ``B``: under half of the words are different ones,
- ``C``: more than 2% of the characters are capitals A-Z,
- ``D``: holds one of ``#$%&*|``,
- ``E``: a document with a smaller id has the same text.

The files of the table are read as a stream in a few micro-batches. A to D need
the text only. For E, keyed state remembers the smallest id met so far for each
text, with the marks of that document. When a smaller id arrives later, the
former first document becomes a copy: its marks are taken back from the counters
of its part and counted anew with E. The counters (documents per part, marks and
labels) are all that the report needs, and don't grow with the table.

Copies inside one piece of the stream are settled before the shuffle, so a text
that very many documents share never gathers in one task. Progress, state and
counters are kept in the stream's folder: a stopped run goes on from there, and a
micro-batch that runs twice replaces its own counters.

Defined results: a null text counts as empty, a null source as an empty part. A
row without an id has no smaller id and is none: it never fails E. Rows that
repeat an id count each; two rows with one id are no copies of each other. Of
several labels of one id, 1 wins. An empty table gives no rows.
"""

from __future__ import annotations

import hashlib
import itertools
import math
import uuid
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stockpulse.llm.text_arrays import distinct, mix, per_slice, split_words
from stockpulse.session import shared_dir

FILTERS = "ABCDE"
SYMBOLS = b"#$%&*|"
COPY = 1 << FILTERS.index("E")
# Texts whose smallest ids one entry of state holds, about.
TEXTS_PER_STATE = 5000
TALLY = ["part", "marks", "good", "toxic"]
OPEN = ["bucket", "text", "id", "open", *TALLY, "n"]
COUNTERS = "part string, marks int, good int, toxic int, n long"


def _judge(buckets: int):
    """The marks of A to D (one bit each) of every text, and two parts of its digest: its group of texts, and its number there."""
    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        w = split_words(batch.column("text"))
        text, hashes = w.texts(), w.hashes()
        first, _ = distinct(mix(hashes + mix(text.astype(np.uint64))))
        different = np.bincount(text[first], minlength=batch.num_rows)

        def held(kind: np.ndarray) -> np.ndarray:
            return np.diff(np.concatenate([[0], np.cumsum(kind[w.data], dtype=np.int64)])[w.offsets])

        letters = np.arange(256)
        capitals = held((letters >= ord("A")) & (letters <= ord("Z")))
        failed = [w.counts < 200, 100 * different < 50 * w.counts, 100 * capitals > 2 * held(letters & 0xC0 != 0x80),
                  held(np.isin(letters, list(SYMBOLS))) > 0]
        marks = sum(x.astype(np.int32) << k for k, x in enumerate(failed))
        raw, at = w.data.tobytes(), w.offsets.tolist()
        digests = np.frombuffer(b"".join([hashlib.blake2b(raw[a:b], digest_size=16).digest() for a, b in itertools.pairwise(at)]),
                                np.uint64).reshape(-1, 2)
        return pa.record_batch([batch.column("id"), batch.column("part"), pa.array(marks), pa.array((digests[:, 0] % buckets).astype(np.int64)),
                                pa.array(digests[:, 1].view(np.int64))], names=["id", "part", "marks", "bucket", "text"])
    return per_slice(work)


def _tally(rows: pd.DataFrame, *more: str) -> pd.DataFrame:
    """Equal rows made one, with their number."""
    return rows.groupby([*more, *TALLY], as_index=False, dropna=False)["n"].sum()


def _settle(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Counts copies of a text inside each frame; only the rows with its smallest id there stay open and go on with the text."""
    for rows in frames:
        if rows.empty:
            continue
        rows["n"] = 1
        smallest = rows["id"] == rows.groupby(["named", "bucket", "text"])["id"].transform("min")
        rows["open"] = (rows["named"] == 1) & smallest
        rows.loc[~smallest & (rows["named"] == 1), "marks"] |= COPY
        settled = _tally(rows[~rows["open"]])
        # Anywhere will do for those: they ask for no state.
        yield _tally(rows[rows["open"]], "bucket", "text", "id").assign(open=True)[OPEN]
        yield settled.assign(bucket=rows["bucket"].iloc[0], text=0, id=0, open=False)[OPEN]


def _update(_key: tuple, frames: Iterator[pd.DataFrame], state) -> Iterator[pd.DataFrame]:
    """Counters' changes from new documents of a group of texts, and from those that are no longer a text's first."""
    rows = pd.concat(list(frames), ignore_index=True)
    new = rows.loc[rows["open"], ["text", "id", *TALLY, "n"]]
    changes = [rows[~rows["open"]]]
    if len(new):
        known = pa.ipc.open_stream(state.get[0]).read_pandas() if state.exists else new.iloc[:0]
        every = pd.concat([new, known], ignore_index=True)
        before = np.arange(len(every)) >= len(new)
        first = (every["id"] == every.groupby("text")["id"].transform("min")).to_numpy()
        late = every[~first]
        past = every[before & ~first]
        changes += [every[~before & first], late.assign(marks=late["marks"] | COPY), past.assign(n=-past["n"])]
        firsts = pa.Table.from_pandas(_tally(every[first], "text", "id"), preserve_index=False)
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, firsts.schema) as writer:
            writer.write_table(firsts)
        state.update((sink.getvalue().to_pybytes(),))
    yield _tally(pd.concat([x[[*TALLY, "n"]] for x in changes if len(x)]))


def count_marks(spark: SparkSession, documents: str, labels: DataFrame, folder: str, batches: int = 4) -> DataFrame:
    """``part``, ``marks``, ``good``, ``toxic`` and ``n``: how many documents of the Parquet table at ``documents`` there are of each.

    The files are read in about ``batches`` micro-batches. Run again with the
    same ``folder`` (on shared storage), it goes on from where it stopped and
    takes in new files.
    """
    table = spark.read.parquet(documents)
    rows, files = table.count(), len(table.inputFiles())
    # As a pattern, the path may also name a single file.
    stream = (spark.readStream.schema(table.schema).option("maxFilesPerTrigger", max(1, math.ceil(files / batches))).parquet(f"{documents[:-1]}[{documents[-1]}]")
              .select(F.col("doc_id").cast("long").alias("id"), F.col("text").cast("string").alias("text"),
                      F.coalesce(F.col("source").cast("string"), F.lit("")).alias("part")))
    # The number of groups of texts stays as the first run chose it.
    plan = spark.createDataFrame([(max(8, math.ceil(rows / TEXTS_PER_STATE)),)], "buckets int")
    plan.write.mode("ignore").parquet(f"{folder}/plan")
    buckets = spark.read.parquet(f"{folder}/plan").first()[0]
    flags = labels.groupBy(F.col("doc_id").cast("long").alias("id")).agg(
        F.max((F.col("quality") == 1).cast("int")).alias("good"), F.max((F.col("toxic") == 1).cast("int")).alias("toxic"))
    marked = (stream.mapInArrow(_judge(buckets), "id long, part string, marks int, bucket long, text long")
              .join(flags, "id", "left").withColumn("named", F.col("id").isNotNull().cast("int"))
              .fillna(0, ["id", "good", "toxic"]))  # pandas would turn whole numbers with nulls into rounded ones
    changes = (marked.mapInPandas(_settle, f"bucket long, text long, id long, open boolean, {COUNTERS}")
               .groupBy("bucket").applyInPandasWithState(_update, COUNTERS, "firsts binary", "append", "NoTimeout"))

    # So that a table without rows has counters, too.
    spark.createDataFrame([], COUNTERS).write.mode("ignore").parquet(f"{folder}/counters/batch=-1")

    def store(batch: DataFrame, number: int) -> None:
        batch.groupBy(TALLY).agg(F.sum("n").alias("n")).coalesce(1).write.mode("overwrite").parquet(f"{folder}/counters/batch={number}")

    changes.writeStream.foreachBatch(store).option("checkpointLocation", f"{folder}/progress").trigger(availableNow=True).start().awaitTermination()
    return spark.read.schema(COUNTERS).parquet(f"{folder}/counters").groupBy(TALLY).agg(F.sum("n").alias("n")).where("n != 0")


def _steps() -> pd.DataFrame:
    """For every order of the filters, step and marks: whether such a document is kept after it, removed there, and so on."""
    rows = []
    for order in itertools.permutations(FILTERS):
        earlier = 0
        for step, name in enumerate(order, 1):
            own = 1 << FILTERS.index(name)
            rows += [("".join(order), step, name, marks, not marks & (earlier | own), bool(marks & own) and not marks & earlier,
                      bool(marks & own and marks & earlier), marks == own) for marks in range(1 << len(FILTERS))]
            earlier |= own
    return pd.DataFrame(rows, columns=["filter_order", "step", "filter", "marks", "kept", "removed", "redundant", "unique_fails"])


def report(counters: DataFrame) -> DataFrame:
    """One row per part, order of the filters and step, from :func:`count_marks`.

    Documents of the part: ``kept`` after the step, ``removed`` there,
    ``redundant`` (the filter fails them, but they went earlier),
    ``unique_fails`` (no other filter fails them), ``good_lost`` and
    ``toxic_lost`` (removed there with that label), and ``shapley`` (removed by
    this filter in all orders together).
    """
    steps = counters.sparkSession.createDataFrame(_steps()).withColumn("step", F.col("step").cast("int"))
    kinds = ["kept", "removed", "redundant", "unique_fails"]
    lost = [F.sum(F.when(F.col("removed") & (F.col(flag) == 1), F.col("n")).otherwise(0)).alias(name)
            for flag, name in (("good", "good_lost"), ("toxic", "toxic_lost"))]
    rows = counters.join(F.broadcast(steps), "marks").groupBy("part", "filter_order", "step", "filter").agg(
        *(F.sum(F.when(F.col(k), F.col("n")).otherwise(0)).alias(k) for k in kinds), *lost)
    return rows.withColumn("shapley", F.sum("removed").over(Window.partitionBy("part", "filter"))).drop("filter")


def audit(spark: SparkSession, documents: str, labels: DataFrame) -> DataFrame:
    """The report on a whole table, in a new folder of the session's shared storage."""
    return report(count_marks(spark, documents, labels, f"{shared_dir(spark)}/filter-audit-{uuid.uuid4().hex}"))
