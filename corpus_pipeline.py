"""From raw documents to training tokens, in five stages.

Each stage takes what the one before kept: low-quality documents go, one
document of each group of near-duplicates stays, passages that recur lose their
later occurrences, sources are mixed to target weights, and the mix is encoded.
:func:`run` writes every stage to the shared folder and reads it again, so that
a lost executor never costs more than the stage at hand.

The stages decide by rows, not by ``doc_id``: different texts under one id, or
without an id, are documents of their own. Rows equal in every column are copies of
one document. Null texts pass as empty ones until a stage needs words. An empty
table gives an empty table at every stage.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockpulse.llm import mixing, passages, sentencepiece_codec, simhash, weak_labels
from stockpulse.llm.jobs import piece_vocabulary
from stockpulse.session import cut_lineage, shared_dir


def _keyed(docs: DataFrame) -> DataFrame:
    """``docs``, read from files, with ``_key``, which all columns decide, and ``_row``, the row's place in the files."""
    values = [F.coalesce(F.col(c).cast("string"), F.lit("\0")) for c in docs.columns]
    place = F.struct("_metadata.file_path", "_metadata.row_index")
    return docs.select("*", F.xxhash64(*values).alias("_key"), place.alias("_row"))


def _first_rows(keyed: DataFrame, chosen: DataFrame) -> DataFrame:
    """``chosen`` (by ``_key``) with ``_first``: the place of one row for each key."""
    return keyed.groupBy("_key").agg(F.min("_row").alias("_first")).join(chosen, "_key").drop("_key")


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality scorer, trained on this table, does not reject."""
    return weak_labels.train(docs).keep(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group whose fingerprints link: that with the smallest id."""
    keyed = _keyed(docs)
    groups = simhash.near_duplicates(keyed, words=3, max_distance=3, id_col="_key").select(F.col("id").alias("_key"), "component_id")
    ids = keyed.select("_key", F.struct(F.col("doc_id").isNull(), "doc_id", "_key").alias("_order"))
    first = ids.join(groups.distinct(), "_key").groupBy("component_id").agg(F.min("_order").alias("_order"))
    rows = cut_lineage(_first_rows(keyed, first.select(F.col("_order._key").alias("_key"))))
    return keyed.join(rows, keyed["_row"] == rows["_first"], "left_semi").select(docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without passages of 50 words or more that another document keeps."""
    keyed = _keyed(docs).drop("_row")
    cut = passages.cut_passages(keyed, passages.repeated_passages(keyed, 50, id_col="_key"), id_col="_key").drop("_key")
    if "n_chars" in docs.columns:
        cut = cut.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return cut


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the mix of their sources takes them."""
    keyed = _keyed(docs)
    taken = mixing.mix(keyed, id_col="_key").where("copies > 0").groupBy(F.col("id").alias("_key")).agg(F.sum("copies").alias("_copies"))
    rows = cut_lineage(_first_rows(keyed, taken))
    return (keyed.join(rows, keyed["_row"] == rows["_first"])
            .withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_copies").cast("int")))).select(docs.columns))


def encode_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document of the mix, and the text they decode to."""
    return sentencepiece_codec.encode(docs, piece_vocabulary()).withColumnRenamed("id", "doc_id")


STAGES = [
    ("quality classifier", drop_low_quality),
    ("near-duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("source mix", mix_sources),
    ("tokens", encode_texts),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The last stage's result for the ``documents`` table in ``sf_dir``."""
    docs = spark.read.parquet(f"{sf_dir.rstrip('/')}/documents.parquet")
    folder = f"{shared_dir(spark)}/corpus-{uuid.uuid4().hex}"
    for number, (_, stage) in enumerate(STAGES, 1):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
