"""Jobs over a folder of tables: each reads its whole table, applies one operator and names the result's columns."""

from __future__ import annotations

import hashlib
import os

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockpulse.llm import (
    filter_audit,
    main_text,
    mixing,
    passages,
    repetition,
    sentencepiece_codec,
    sharding,
    simhash,
    sketches,
    token_alignment,
    toxicity,
    url_rules,
    weak_labels,
)
from stockpulse.session import cut_lineage

# Which urls are wanted: host, path, allowed.
URL_RULES = [("com", "/", True), ("example.com", "/en/", False), ("www.example.com", "/en/", True),
             ("net", "/es/", False), ("net", "/fr/", False)]


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def near_duplicate_components(spark: SparkSession, root: str) -> DataFrame:
    """Every document's SimHash fingerprint (three-word runs) and the smallest id within reach of 3-bit links."""
    found = simhash.near_duplicates(_table(spark, root, "documents"), words=3, max_distance=3)
    return found.select(F.col("id").alias("doc_id"), F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
                        "component_id")


def repetition_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Every document's word counts, repeats and verdicts of the base and the repetition rules."""
    return repetition.judge_repetition(_table(spark, root, "documents")).select(
        F.col("id").alias("doc_id"), "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        "base_failed", "kept", "covered_words", "longest_repeat")


def _edited_fingerprints(ids: list, texts: list) -> pa.RecordBatch:
    """Fingerprints of all texts but the last, and of each with its last quarter taken from the next text's start."""
    cut = [len(t) - len(t) // 4 for t in texts[:-1]]
    edited = [t[:c] + after[:len(t) - c] for t, c, after in zip(texts, cut, texts[1:], strict=False)]
    plain = sketches.sketch_texts(pa.array(texts, pa.large_string()))
    changed = sketches.sketch_texts(pa.array(edited, pa.large_string()))
    return pa.record_batch([
        pa.array(ids[:-1], pa.int64()),
        pa.array([len(t) for t in texts[:-1]], pa.int64()),
        pa.array([hashlib.sha256(t.encode()).hexdigest() for t in edited], pa.string()),
        pa.array([sketches.pack(x) for x in plain[:-1]], pa.string()),
        pa.array([sketches.pack(x) for x in changed], pa.string()),
        pa.array([sketches.resemble(x, y) for x, y in zip(plain, changed, strict=False)], pa.float64()),
        pa.array([sketches.resemble(x, y) for x, y in zip(plain, plain[1:], strict=False)], pa.float64()),
    ], names=["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"])


def fingerprint_edits(spark: SparkSession, root: str) -> DataFrame:
    """Every document's fingerprint, that of an edited copy, and how near it is to the copy and to the next document."""
    return sketches.with_successor(
        _table(spark, root, "documents"), _edited_fingerprints,
        "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
        "near_edited double, near_next double")


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """Every document's quality score from weakly labelled training, and whether it is kept."""
    docs = _table(spark, root, "documents")
    return weak_labels.train(docs).score(docs).select(F.col("id").alias("doc_id"), "score", "label", "kept")


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Every document's toxicity score; labels of the third of documents held out are never read."""
    docs, labels = _table(spark, root, "documents"), _table(spark, root, "labels")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    model = toxicity.train(docs, labels.where(~held_out))
    return (model.score(docs).withColumnRenamed("id", "doc_id").withColumn("held_out", held_out)
            .select("doc_id", "held_out", "score", (F.col("score") >= 0.7).cast("int").alias("predicted")))


def url_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Every page's host, path and verdict under :data:`URL_RULES`."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, allow boolean")
    return url_rules.judge_urls(_table(spark, root, "pages"), rules).withColumnRenamed("id", "page_id")


def piece_vocabulary() -> str:
    """The vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def token_round_trips(spark: SparkSession, root: str, model_file: str | None = None) -> DataFrame:
    """Every document's token ids, their number, and the text that they decode to."""
    found = sentencepiece_codec.encode(_table(spark, root, "documents"), model_file or piece_vocabulary())
    return found.select(F.col("id").alias("doc_id"), F.size("tokens").alias("n_tokens"), "tokens", "decoded")


def token_alignments(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Every document's tokens in a byte-level and a SentencePiece vocabulary, where they meet, and how usual their links are."""
    folder = folder or os.environ["TOKENIZER_DIR"]
    encoded = token_alignment.encode(_table(spark, root, "documents"), os.path.join(folder, "byte_bpe_50k.json"),
                                     os.path.join(folder, "piece_bpe_32k.model"))
    # Of the groups, the job keeps a digest only.
    digest = F.when(F.col("n_a") == 0, "").otherwise(F.sha2("groups", 256))
    return token_alignment.rate_links(encoded.withColumn("groups_sha256", digest).drop("groups")).select(
        F.col("id").alias("doc_id"), "n_a", "n_b", F.col("n_links").alias("n_groups"), "n_links", "n_best", "count_sum", "groups_sha256")


def filter_interactions(spark: SparkSession, root: str) -> DataFrame:
    """What five document filters remove in each of their 120 orders, per source."""
    return filter_audit.audit(spark, f"{root.rstrip('/')}/documents.parquet", _table(spark, root, "labels"))


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """Every page's main text and its length in characters."""
    found = main_text.extract_main_text(_table(spark, root, "pages"), keep=("url",))
    return found.select(F.col("id").alias("page_id"), "url", "text", F.length("text").cast("long").alias("n_chars"))


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """How many words of every document a mix of all sources at weights 5, 2, 1 takes; short texts are wanted half as much."""
    found = mixing.mix(_table(spark, root, "documents"), (5, 2, 1), 3, F.when(F.col("size") < 50, 0.5).otherwise(1.0))
    return found.select(F.col("id").alias("doc_id"), "size", "source_size", "target",
                        (F.col("copies") * F.col("size")).alias("taken"))


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """Every document's place in 16 shards of nearly equal bytes that keep equal texts together."""
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = cut_lineage(_table(spark, root, "documents").select(
        F.col("doc_id").cast("long").alias("id"), (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text).alias("crc"), F.xxhash64(text, F.octet_length(text)).alias("content")))
    placed = sharding.assign_shards(rows.drop("content"), sharding.equal_text_links(rows), 16)
    return placed.select(F.col("id").alias("doc_id"), "size", F.col("crc").alias("text_crc32"),
                         F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """Passages of 50 words or more that recur in other documents, with the first document that holds each."""
    return passages.repeated_passages(_table(spark, root, "documents"), 50).select(
        F.col("id").alias("doc_id"), F.col("first_id").alias("first_doc_id"), F.col("start").alias("first_word"),
        F.col("stop").alias("end_word"))
