"""Toxicity scores from a weighted lexicon of word beginnings.

Texts are folded first: lower case, look-alike letters of other alphabets to
Latin ones, digits and signs that stand for letters to those letters, other
punctuation to spaces. An Aho-Corasick automaton then finds all lexicon
entries and exception phrases in one pass. An entry counts at the start of a
word, unless it lies inside an exception phrase. The weights found, per word of
the text, become a score between 0 and 1.

The lexicon, its weights and the exceptions are learned from labelled
documents, of which at most about ``max_rows`` are used.

Defined results: a null or empty text gets the score of a text without a hit;
equal texts score alike; a repeated row is scored each time; labels that are
null are not used, and a document labelled twice counts as toxic if either
label says so; without any toxic label the lexicon is empty.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockpulse.llm.text_arrays import shingles, slices, split_words

# Letters of other alphabets that look like Latin ones, and what they look like.
LOOK_ALIKES = dict(zip("аеорсухіјѕһԁԛԝкмтвнαοευικνρτχ", "aeopcyxijshdqwkmtbhaoeuikvptx", strict=True))
# Digits and signs written in place of letters.
STAND_INS = {"0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "8": "b", "@": "a", "$": "s"}
FOLD = str.maketrans({**dict.fromkeys("\t\n\r\x0b\x0c!\"#%&'()*+,-./:;<=>?[\\]^_`{|}~", " "), **LOOK_ALIKES, **STAND_INS})

# Letters of a word's beginning; shorter words count whole.
SHORTEST, LONGEST = 4, 10
# Toxic texts that an entry must be in.
LEAST = 3


def fold(text: str) -> str:
    return f" {text.lower().translate(FOLD)} "


@dataclass
class ToxicityModel:
    """Entries with their weights, exception phrases, and how the two figures of a text make its score."""

    entries: dict[str, float] = field(default_factory=dict)
    exceptions: tuple[str, ...] = ()
    bias: float = -4.0
    slopes: tuple[float, float] = (0.0, 0.0)

    def automaton(self) -> ahocorasick.Automaton | None:
        if not self.entries:
            return None
        out = ahocorasick.Automaton()
        for entry, weight in self.entries.items():
            out.add_word(f" {entry}", (len(entry), weight))
        for phrase in self.exceptions:
            out.add_word(f" {phrase} ", (len(phrase) + 1, None))
        out.make_automaton()
        return out

    def figures(self, texts: Iterable[str]) -> np.ndarray:
        """For each text, the logarithms of its weight of hits per thousand words and of its number of hits."""
        found, rows = self.automaton(), []
        for text in texts:
            folded = fold(text)
            hits = list(found.iter(folded)) if found else []
            spans = [(end - size, end) for end, (size, weight) in hits if weight is None]
            kept = [weight for end, (size, weight) in hits if weight is not None
                    and not any(a <= end - size + 1 and end <= b for a, b in spans)]
            words = folded.count(" ") if kept else 1
            rows.append((math.log1p(1000 * sum(kept) / words), math.log1p(len(kept))))
        return np.array(rows, dtype=float).reshape(-1, 2)

    def probability(self, figures: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.bias + figures @ np.array(self.slopes), -30, 30)))

    def score(self, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
        """``id`` and ``score`` (0 to 1, higher is more toxic) of every row."""
        model = self

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in slices(batches):
                scores = model.probability(model.figures(batch.column("text").to_pylist()))
                yield pa.record_batch([batch.column("id"), pa.array(scores)], names=["id", "score"])

        rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
        return rows.mapInArrow(run, "id long, score double")


def _of_word(word: str) -> list[str]:
    """What can be an entry for a word: its beginnings, or, if it is short, the whole word with the space after it."""
    return [word[:k] for k in range(SHORTEST, min(len(word), LONGEST) + 1)] or [f"{word} "]


def _beginnings(text: str) -> set[str]:
    """What can be an entry for a folded text's words, each once."""
    return {part for word in set(text.split()) for part in _of_word(word)}


def _around(model: ToxicityModel, text: str) -> set[str]:
    """The two-word phrases of a folded text that hold an entry."""
    words = text.split()
    hit = [any(part in model.entries for part in _of_word(word)) for word in words]
    return {f"{words[i]} {words[i + 1]}" for i in range(len(words) - 1) if hit[i] or hit[i + 1]}


def _count(sample: DataFrame, parts, least: int) -> list[tuple[str, int, int]]:
    """For each part that ``parts`` finds in a folded text: in how many toxic and in how many other texts it is."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        toxic, other = Counter(), Counter()
        for batch in slices(batches):
            for text, label in zip(batch.column("text").to_pylist(), batch.column("toxic").to_pylist(), strict=True):
                (toxic if label else other).update(parts(fold(text)))
        keys = list(toxic | other)
        yield pa.record_batch([pa.array(keys, pa.string()), pa.array([toxic[k] for k in keys], pa.int64()),
                               pa.array([other[k] for k in keys], pa.int64())], names=["part", "toxic", "other"])

    counted = sample.mapInArrow(run, "part string, toxic long, other long").groupBy("part").agg(
        F.sum("toxic").alias("toxic"), F.sum("other").alias("other"))
    return [tuple(r) for r in counted.where(F.greatest("toxic", "other") >= least).where(
        (F.col("toxic") >= least) | (F.col("toxic") == 0) & F.lit(parts is not _beginnings)).collect()]


def choose_entries(counts: list[tuple[str, int, int]], toxic: int, other: int) -> dict[str, float]:
    """Beginnings surely commoner in toxic texts, with the logarithm of how much; of nested ones, the one that says most.

    The weight is what the odds surely exceed, so a word that was in few texts, perhaps by chance, weighs little.

    A longer beginning replaces a shorter one if it is nearly as frequent in
    toxic texts; else the shorter one stands for all its continuations.
    """
    strong = {}
    for part, t, n in counts:
        odds = math.log((t + 0.5) / (toxic + 1)) - math.log((n + 0.5) / (other + 1))
        sure = odds - 1.64 * math.sqrt(1 / (t + 0.5) + 1 / (n + 0.5))
        if sure > math.log(2):
            strong[part] = (t, sure)
    kept: dict[str, float] = {}
    for part in sorted(strong, key=lambda p: (-len(p), p)):
        longer = [k for k in kept if k.startswith(part)]
        if any(strong[k][0] >= 0.9 * strong[part][0] for k in longer):
            continue
        for k in longer:
            del kept[k]
        kept[part] = strong[part][1]
    return kept


def _first_run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The rows with the smallest hash of their five-word runs, which near copies mostly share."""
    for batch in slices(batches):
        w = split_words(batch.column("text"))
        runs, begins = shingles(w.hashes(), w.first, 5)
        low = np.zeros(batch.num_rows, dtype=np.uint64)
        full = begins[1:] > begins[:-1]
        if full.any():
            low[full] = np.minimum.reduceat(runs, begins[:-1][full])
        yield pa.record_batch([batch.column("text"), batch.column("toxic"), pa.array(low.view(np.int64))],
                              names=["text", "toxic", "run"])


def train(docs: DataFrame, labels: DataFrame, max_rows: int = 20_000, id_col: str = "doc_id", text_col: str = "text",
          label_col: str = "toxic") -> ToxicityModel:
    """A model from the texts of ``docs`` whose id ``labels`` marks 1 (toxic) or 0.

    About ``max_rows`` labelled documents, chosen by a hash of the id, are
    used; near copies of one text count once.
    """
    marks = (labels.select(F.col(id_col).cast("long").alias("id"), F.col(label_col).cast("int").alias("toxic"))
             .dropna().groupBy("id").agg(F.max("toxic").alias("toxic")))
    total = marks.count()
    part = min(1.0, max_rows / max(total, 1))
    chosen = marks.where(F.pmod(F.xxhash64("id", F.lit("train")), F.lit(1 << 20)) < math.ceil(part * (1 << 20)))
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    # The chosen ids number about max_rows however large the tables are.
    sample = (texts.join(F.broadcast(chosen), "id").select("text", "toxic")
              .mapInArrow(_first_run, "text string, toxic int, run long").dropDuplicates(["run"])
              .select("text", "toxic")).checkpoint()
    sizes = dict(sample.groupBy("toxic").count().collect())
    toxic, other = sizes.get(1, 0), sizes.get(0, 0)
    if not toxic or not other:
        return ToxicityModel()
    model = ToxicityModel(choose_entries(_count(sample, _beginnings, LEAST), toxic, other))
    phrases = _count(sample, lambda text: _around(model, text), 2)
    model.exceptions = tuple(sorted(phrase for phrase, t, n in phrases if not t and n >= 2))

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            figures = model.figures(batch.column("text").to_pylist())
            yield pa.record_batch([pa.array(figures[:, 0]), pa.array(figures[:, 1]), batch.column("toxic")],
                                  names=["weight", "hits", "toxic"])

    rows = sample.mapInArrow(measure, "weight double, hits double, toxic int").toPandas()
    _fit(model, rows[["weight", "hits"]].to_numpy(), rows["toxic"].to_numpy(float))
    return model


def _fit(model: ToxicityModel, figures: np.ndarray, labels: np.ndarray) -> None:
    """Logistic regression by Newton's method, held back a little so that clean splits stay finite."""
    x = np.column_stack([np.ones(len(labels)), figures])
    weights, keep = np.zeros(3), np.diag([0.01, 0.1, 0.1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (labels - p) - keep @ weights
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + keep, slope)
        weights += np.clip(step, -2, 2)
        if np.abs(step).max() < 1e-8:
            break
    model.bias, model.slopes = float(weights[0]), (float(weights[1]), float(weights[2]))
