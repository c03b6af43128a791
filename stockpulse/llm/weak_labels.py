"""Document quality without hand-made labels.

Several rough rules each vote good or bad on a document, or abstain. Documents
with the same votes are counted over the whole table, and
expectation-maximisation on these counts estimates how often each rule is
right and so how likely each vote pattern means a good document. Those
probabilities are the labels on which a linear scorer over hashed word features
is trained. The scorer then judges every document.

The scorer is fitted on a sample of about ``train_rows`` documents, chosen by a
hash of their id; votes are counted and scores given over all documents.

Defined results: a null or empty text scores 0.5 and is kept when ``threshold``
is 0.5 or less; equal texts score alike; a repeated row is scored each time; an
empty table gives no rows. Other columns are not read.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockpulse.llm.repetition import SYMBOLS, repeated_window_words, totals
from stockpulse.llm.text_arrays import GAP, Words, mix, per_slice, slices, split_words

BINS = 1 << 16

_UPPER = np.zeros(256, dtype=bool)
_UPPER[ord("A"):ord("Z") + 1] = True
_LOWER = np.zeros(256, dtype=bool)
_LOWER[ord("a"):ord("z") + 1] = True
_DIGIT = np.zeros(256, dtype=bool)
_DIGIT[ord("0"):ord("9") + 1] = True
_MARK = np.zeros(256, dtype=bool)
_MARK[list(b"!?")] = True

# Share measured on a text: good up to the first bound, bad from the second.
RULES = {
    "capitals": (0.15, 0.35),      # capitals among ASCII letters
    "symbols": (0.02, 0.10),       # symbols a word
    "exclaims": (0.05, 0.20),      # exclamation and question marks a word
    "repeats": (0.20, 0.40),       # words in repeated three-word windows
    "doubled": (0.05, 0.20),       # words equal to the one before
    "odd_ends": (0.05, 0.20),      # words that end in a symbol or an exclamation or question mark
    "long_words": (9.0, 12.0),     # mean characters a word
}
# A rule's bad votes are taken to hit at most this part of the good documents.
FALSE_ALARMS = 0.005
# A rule sees one kind of fault, so it is taken to miss at least this part of the bad documents.
MISSES = 0.8


# Characters of three bytes or more are mostly of scripts without spaces between words: from this mean on, word length says nothing.
WIDE = 2.5


def word_lengths(w: Words) -> np.ndarray:
    """Characters of each word."""
    begun = np.concatenate([[0], np.cumsum(w.data & 0xC0 != 0x80)])
    return begun[w.end] - begun[w.start]


def shares(w: Words, hashes: np.ndarray) -> np.ndarray:
    """What the rules measure: one row per text, one column per rule."""
    n = np.maximum(w.counts, 1)
    capitals = totals(_UPPER[w.data], w.offsets)
    letters = np.maximum(capitals + totals(_LOWER[w.data], w.offsets), 1)
    doubled = np.zeros(len(hashes), dtype=bool)
    doubled[1:] = hashes[1:] == hashes[:-1]
    doubled[w.first[:-1][w.counts > 0]] = False
    last = w.data[w.end - 1]
    length = totals(word_lengths(w), w.first)
    wide = totals(~GAP[w.data], w.offsets) >= WIDE * np.maximum(length, 1)
    return np.column_stack([capitals / letters, totals(SYMBOLS[w.data], w.offsets) / n,
                            totals(_MARK[w.data], w.offsets) / n, repeated_window_words(hashes, w.first) / n,
                            totals(doubled, w.first) / n, totals(SYMBOLS[last] | _MARK[last], w.first) / n,
                            np.where(wide, sum(RULES["long_words"]) / 2, length / n)])


def votes(measured: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """1 for good, 0 for bad, 2 for no opinion; none on a text without words."""
    good, bad = np.array(list(RULES.values())).T
    out = np.where(measured <= good, 1, np.where(measured >= bad, 0, 2))
    out[counts == 0] = 2
    return out


def pattern(ballots: np.ndarray) -> np.ndarray:
    """A row of votes as one number in base 3."""
    return ballots @ (3 ** np.arange(ballots.shape[1]))


def estimate(patterns: np.ndarray, counts: np.ndarray, rules: int = len(RULES), rounds: int = 200) -> np.ndarray:
    """The probability that a document with each vote pattern is good.

    Each rule has its own accuracy on good and on bad documents, on good ones
    at least ``1 - FALSE_ALARMS``; an abstention says nothing. Starts by taking
    documents with a bad vote for bad.
    """
    ballots = patterns[:, None] // 3 ** np.arange(rules) % 3
    said, good_vote = ballots != 2, ballots == 1
    good = np.where(said.any(axis=1), 1 - 0.98 * (said & ~good_vote).any(axis=1), 0.5)
    for _ in range(rounds):
        weight = np.column_stack([good, 1 - good]) * counts[:, None]
        prior = (weight.sum(axis=0) + 1) / (counts.sum() + 2)
        right = (good_vote.T @ weight + [[9, 1]]) / (said.T @ weight + 10)  # good votes, by class
        right = np.maximum(right, [1 - FALSE_ALARMS, MISSES])
        log = np.log(prior) + good_vote @ np.log(right) + (said & ~good_vote) @ np.log(1 - right)
        new = 1 / (1 + np.exp(np.clip(log[:, 1] - log[:, 0], -500, 500)))
        if np.abs(new - good).max() < 1e-9:
            break
        good = new
    return good


def features(w: Words, hashes: np.ndarray, measured: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashed features as (text, bin, value): its words, their shapes, and its measured shares in steps."""
    owner = w.texts()
    share = 1 / np.maximum(w.counts, 1)[owner]
    first, last = w.data[w.start], w.data[w.end - 1]
    second = w.data[np.minimum(w.start + 1, w.end - 1)]
    kind = _UPPER * 1 + _LOWER * 2 + _DIGIT * 3 + SYMBOLS * 4 + _MARK * 5
    shape = kind[first] + 8 * kind[second] + 64 * kind[last] + 512 * np.minimum(word_lengths(w), 15)
    step = np.floor(20 * measured / np.array([b for _, b in RULES.values()])).clip(0, 40).astype(np.uint64)
    figure = mix(step + np.uint64(1 << 40) + np.arange(len(RULES), dtype=np.uint64) * np.uint64(64)) % np.uint64(BINS)
    texts = np.repeat(np.arange(len(w.counts)), len(RULES))
    return (np.concatenate([owner, owner, texts]),
            np.concatenate([hashes % np.uint64(BINS), mix(shape.astype(np.uint64) + np.uint64(1 << 50)) % np.uint64(BINS),
                            figure.reshape(-1)]).astype(np.int64),
            np.concatenate([share, 3 * share, np.full(len(texts), 0.5)]))


def fit(rows: np.ndarray, bins: np.ndarray, values: np.ndarray, labels: np.ndarray, rounds: int = 150) -> np.ndarray:
    """Weights of a logistic model on soft labels, both classes weighing the same; the last weight is the bias."""
    weights, seen = np.zeros(BINS + 1), np.full(BINS + 1, 1e-8)
    balance = labels / max(labels.sum(), 1e-9) + (1 - labels) / max((1 - labels).sum(), 1e-9)
    for _ in range(rounds):
        score = np.bincount(rows, weights[bins] * values, minlength=len(labels)) + weights[-1]
        error = (1 / (1 + np.exp(-np.clip(score, -30, 30))) - labels) * balance
        slope = np.append(np.bincount(bins, error[rows] * values, minlength=BINS), error.sum()) + 1e-6 * weights
        seen += slope ** 2
        weights -= 0.3 * slope / np.sqrt(seen)
    return weights


@dataclass
class QualityModel:
    """Vote patterns with their probability of good, and the scorer's weights."""

    patterns: np.ndarray
    good: np.ndarray
    weights: np.ndarray

    def judge(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Score and label of each text of a large-string column without nulls."""
        w = split_words(column)
        hashes = w.hashes()
        measured = shares(w, hashes)
        rows, bins, values = features(w, hashes, measured)
        raw = np.bincount(rows, self.weights[bins] * values, minlength=len(column)) + self.weights[-1]
        score = np.where(w.counts > 0, 1 / (1 + np.exp(-np.clip(raw, -30, 30))), 0.5)
        at = np.minimum(np.searchsorted(self.patterns, pattern(votes(measured, w.counts))), len(self.patterns) - 1)
        return score, self.good[at]

    def keep(self, docs: DataFrame, threshold: float = 0.5, text_col: str = "text") -> DataFrame:
        """The rows of ``docs`` whose text scores at least ``threshold``, as they are."""
        model, columns = self, docs.columns

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                kept = [model.judge(part.column(columns.index(text_col)))[0] >= threshold
                        for part in slices(iter([batch]), text_col)]
                if kept:
                    yield batch.filter(pa.array(np.concatenate(kept)))

        return docs.mapInArrow(run, docs.schema)

    def score(self, docs: DataFrame, threshold: float = 0.5, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
        """``id``, ``score`` (0 to 1, higher is better), ``label`` (probability by the votes alone) and ``kept``."""
        model = self

        def work(batch: pa.RecordBatch) -> pa.RecordBatch:
            score, label = model.judge(batch.column("text"))
            return pa.record_batch([batch.column("id"), pa.array(score), pa.array(label)], names=["id", "score", "label"])

        return (_rows(docs, id_col, text_col).mapInArrow(per_slice(work), "id long, score double, label double")
                .withColumn("kept", F.col("score") >= threshold))


def _rows(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    return docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))


def train(docs: DataFrame, train_rows: int = 8000, id_col: str = "doc_id", text_col: str = "text") -> QualityModel:
    """A model from the votes on all documents and the features of about ``train_rows`` of them."""
    def vote(batch: pa.RecordBatch) -> pa.RecordBatch:
        w = split_words(batch.column("text"))
        found, count = np.unique(pattern(votes(shares(w, w.hashes()), w.counts)), return_counts=True)
        return pa.record_batch([pa.array(found), pa.array(count)], names=["pattern", "n"])

    def describe(batch: pa.RecordBatch) -> pa.RecordBatch:
        w = split_words(batch.column("text"))
        hashes = w.hashes()
        measured = shares(w, hashes)
        rows, bins, values = features(w, hashes, measured)
        pairs, inverse = np.unique(rows * BINS + bins, return_inverse=True)
        sums = np.bincount(inverse, values).astype(np.float32)
        cut = np.searchsorted(pairs, np.arange(batch.num_rows + 1) * BINS).tolist()
        return pa.record_batch([
            pa.array(pattern(votes(measured, w.counts))),
            pa.array([(pairs[a:b] % BINS).astype(np.int32).tobytes() for a, b in zip(cut, cut[1:], strict=False)], pa.binary()),
            pa.array([sums[a:b].tobytes() for a, b in zip(cut, cut[1:], strict=False)], pa.binary()),
        ], names=["pattern", "bins", "sums"])

    rows = _rows(docs, id_col, text_col)
    counted = (rows.mapInArrow(per_slice(vote), "pattern long, n long").groupBy("pattern").agg(F.sum("n").alias("n"))
               .orderBy("pattern").toPandas())
    if not len(counted):
        return QualityModel(np.zeros(1, np.int64), np.full(1, 0.5), np.zeros(BINS + 1))
    patterns = counted["pattern"].to_numpy(np.int64)
    good = estimate(patterns, counted["n"].to_numpy(float))
    part = min(1.0, train_rows / counted["n"].sum())
    chosen = rows.where(F.pmod(F.xxhash64("id", F.lit("train")), F.lit(1 << 20)) < int(part * (1 << 20)) + (part == 1))
    sample: pd.DataFrame = chosen.mapInArrow(per_slice(describe), "pattern long, bins binary, sums binary").toPandas()
    weights = np.zeros(BINS + 1)
    if len(sample):
        bins = [np.frombuffer(x, np.int32) for x in sample["bins"]]
        labels = good[np.searchsorted(patterns, sample["pattern"])]
        weights = fit(np.repeat(np.arange(len(bins)), [len(x) for x in bins]), np.concatenate(bins),
                      np.concatenate([np.frombuffer(x, np.float32) for x in sample["sums"]]), labels)
    return QualityModel(patterns, good, weights)
