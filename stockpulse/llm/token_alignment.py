"""Where the tokens of two tokenizers meet in the same text.

One side is a byte-level BPE of the tokenizers library, the other a
SentencePiece model with byte fallback. Where the tokens decode to the very
text, as nearly always, the lengths of their bytes tell where they end. For
other texts, each library says which characters its tokens cover. These spans
are coarse cuts: several tokens may share one character. There, the bytes that
the tokens decode to give the exact ends. A
text falls into groups of tokens wherever tokens of both sides end together; the
last two tokens of a group are linked, and how often each pair of ids is linked
in the whole table tells usual partners from chance.

No token of either side reaches across a space that follows a letter, so each
different stretch between such spaces is encoded once for a batch, and tasks
keep the tokens of those that come again.

Two linked tokens end in the same bytes, so the shorter one is an ending of the
longer one. There are thus never more different pairs than the tokens of both
vocabularies have bytes (about half a million), however large the table is:
their counts can go to every task.

Defined results: a null or empty text, and one that a side doesn't give back
byte for byte (such as a text with the sign U+2581), has no tokens, and counts
nowhere. Equal texts and repeated rows are treated alike, each counted. Special
tokens' names in a text are plain text. An empty table gives no rows.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import chain, compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockpulse.llm.running import batches_of
from stockpulse.llm.text_arrays import distinct, hash_ranges, slices, text_bytes
from stockpulse.session import shared_dir

SPACE = "▁"
SLICE = 1_000_000
# Tokens of stretches that a task keeps from batch to batch.
KEPT = 1_000_000
# Rows that a task handles at once.
ROWS = 1000
# Stretches encoded as one text.
JOINED = 500
# Texts given to a library at once.
PORTION = 20


def _byte_letters() -> dict[str, int]:
    """The letter that byte-level vocabularies write for each byte: itself if it prints, else the next from 256 on."""
    prints = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in set(prints)]
    return {chr(b): b for b in prints} | {chr(256 + k): b for k, b in enumerate(rest)}


@dataclass
class Tokens:
    """All tokens of many texts after each other: ids, and where each token ends in the joined bytes."""

    ids: np.ndarray
    ends: np.ndarray
    # Whether all texts are known to be given back byte for byte.
    whole: bool = False


class Side:
    """One tokenizer, and what its tokens decode to."""

    def __init__(self, decoded: list[bytes]) -> None:
        self.decoded = decoded
        self.sizes = np.array([len(x) for x in decoded], dtype=np.int64)

    def ids(self, texts: list[bytes]) -> list[list[int]]:
        """Each text's ids alone, which take the libraries much less time and room than spans."""
        raise NotImplementedError

    def spans(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Ids, coarse ends in the joined bytes, and which of these are exact, as the library tells them."""
        raise NotImplementedError

    def spelled(self, texts: list[bytes]) -> Tokens | None:
        """All tokens, if those of each text decode to it."""
        found = self.ids(texts)
        if any(b"".join(map(self.decoded.__getitem__, x)) != text for x, text in zip(found, texts, strict=True)):
            return None
        ids = np.fromiter(chain.from_iterable(found), np.int32, sum(map(len, found)))
        return Tokens(ids, np.cumsum(self.sizes[ids]), True)

    def encode(self, texts: list[bytes]) -> Tokens:
        """All tokens. Few texts at a time, as the libraries' own results take much more room than arrays."""
        found, at = [Tokens(np.zeros(0, np.int32), np.zeros(0, np.int64), True)], 0
        for begin in range(0, len(texts), PORTION):
            portion = texts[begin:begin + PORTION]
            tokens = self.spelled(portion) or self.refine(*self.spans(portion))
            found.append(Tokens(tokens.ids, tokens.ends + at, tokens.whole))
            at += sum(map(len, portion))
        return Tokens(np.concatenate([x.ids for x in found]), np.concatenate([x.ends for x in found]),
                      all(x.whole for x in found))

    def refine(self, ids: np.ndarray, coarse: np.ndarray, exact: np.ndarray) -> Tokens:
        """Ends are ``coarse`` where ``exact``, else counted back in decoded bytes from the next exact end."""
        done = np.cumsum(self.sizes[ids])
        known = np.flatnonzero(exact)
        if len(known):
            after = known[np.minimum(np.searchsorted(known, np.arange(len(ids))), len(known) - 1)]
            coarse = done + (coarse - done)[after]
        return Tokens(ids, coarse)

    def gives_back(self, texts: list[bytes], found: Tokens) -> np.ndarray:
        """Whether each text's tokens decode to it."""
        if found.whole:
            return np.ones(len(texts), dtype=bool)
        joined = b"".join(map(self.decoded.__getitem__, found.ids.tolist()))
        if joined == b"".join(texts):
            return np.ones(len(texts), dtype=bool)
        at = np.cumsum([0, *map(len, texts)])
        spelled = np.concatenate([[0], np.cumsum(self.sizes[found.ids])])
        bounds = spelled[np.searchsorted(found.ends, at, side="right")].tolist()
        return np.array([joined[x:y] == text for x, y, text in zip(bounds[:-1], bounds[1:], texts, strict=True)], dtype=bool)


class ByteSide(Side):
    """Byte-level BPE; takes texts as they are."""

    def __init__(self, file: str) -> None:
        from tokenizers import Tokenizer

        self.model = Tokenizer.from_file(file)
        self.model.encode_special_tokens = True
        letters = _byte_letters()
        entries = [self.model.id_to_token(i) or "" for i in range(self.model.get_vocab_size())]
        super().__init__([bytes(letters[c] for c in x) if all(c in letters for c in x) else x.encode() for x in entries])

    def ids(self, texts: list[bytes]) -> list[list[int]]:
        return [self.model.encode(x.decode(), add_special_tokens=False).ids for x in texts]

    def spans(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        found = self.model.encode_batch([x.decode() for x in texts], add_special_tokens=False)
        ids = np.concatenate([np.array(x.ids, dtype=np.int64) for x in found])
        spans = np.fromiter(chain.from_iterable(chain.from_iterable(x.offsets for x in found)), np.int64, 2 * len(ids)).reshape(-1, 2)
        # From characters of each text to bytes of all texts.
        data = np.frombuffer(b"".join(texts), np.uint8)
        letters = np.append(np.flatnonzero(data & 0xC0 != 0x80), len(data))
        starts = np.searchsorted(letters, np.cumsum([0, *map(len, texts)])[:-1])
        begin, end = (spans + np.repeat(starts, [len(x) for x in found])[:, None]).T
        # A token that shares its last character with the next one ends inside it.
        return ids, letters[end], np.append(begin[1:] >= end[:-1], True)[:len(ids)]


class PieceSide(Side):
    """SentencePiece; puts a space before each text, so the texts' own first space is left to it."""

    def __init__(self, file: str) -> None:
        from sentencepiece import SentencePieceProcessor

        self.model = model = SentencePieceProcessor(model_file=file)
        size = model.get_piece_size()
        pieces = [model.id_to_piece(i) for i in range(size)]
        if any(SPACE in p.lstrip(SPACE) for p in pieces):
            raise ValueError("the vocabulary has pieces with spaces after letters")
        super().__init__([bytes([int(p[1:-1], 16)]) if model.is_byte(i) else p.replace(SPACE, " ").encode()
                          for i, p in enumerate(pieces)])

    def ids(self, texts: list[bytes]) -> list[list[int]]:
        return self.model.encode([x[1:].decode() for x in texts], out_type=int, num_threads=1)

    def spans(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        found = [x.pieces for x in self.model.encode([x[1:].decode() for x in texts], return_type="proto", num_threads=1)]
        every = list(chain.from_iterable(found))
        ids, end = np.array([p.id for p in every], dtype=np.int64), np.array([p.end for p in every], dtype=np.int64)
        starts = np.cumsum([0, *map(len, texts)])[:-1]
        ends = end + 1 + np.repeat(starts, [len(x) for x in found])
        # Of the bytes of one character, only the last has a span.
        return ids, ends, np.diff(ends, prepend=0) > 0


@lru_cache(maxsize=1)
def _sides(byte_file: str, piece_file: str) -> tuple[ByteSide, PieceSide]:
    return ByteSide(byte_file), PieceSide(piece_file)


@dataclass
class Stretches:
    """The different stretches of a column's texts: byte ranges and hashes; all texts' stretches by number, and where each text's begin."""

    data: bytes
    start: np.ndarray
    end: np.ndarray
    keys: np.ndarray
    number: np.ndarray
    first: np.ndarray

    def texts(self, which: np.ndarray) -> list[bytes]:
        return [self.data[x:y] for x, y in zip(self.start[which].tolist(), self.end[which].tolist(), strict=True)]


def _stretches(column: pa.Array) -> Stretches:
    """Every text that isn't empty gets a space in front. A stretch begins at a
    text's start and at each space that follows a visible ASCII character and
    is not the text's last character.
    """
    data, offsets = text_bytes(column)
    full = np.diff(offsets) > 0
    added = np.concatenate([[0], np.cumsum(full)])
    begins = offsets + added
    text = np.ones(begins[-1], dtype=bool)
    text[begins[:-1][full]] = False
    spaced = np.full(begins[-1], 0x20, dtype=np.uint8)
    spaced[text] = data
    cut = np.zeros(len(spaced) + 1, dtype=bool)
    if len(spaced) > 1:
        cut[1:-1] = (spaced[1:] == 0x20) & (spaced[:-1] > 0x20) & (spaced[:-1] < 0x7F)
    cut[np.maximum(begins[1:] - 1, 0)] = False
    cut[begins[:-1][full]] = True
    start = np.flatnonzero(cut)
    end = np.append(start[1:], len(spaced))[:len(start)]
    keys = hash_ranges(spaced, start, end)
    first, number = distinct(keys)
    return Stretches(spaced.tobytes(), start[first], end[first], keys[first], number, np.searchsorted(start, begins))


class Known:
    """Stretches in both encodings: numbers of tokens, groups as text, and the ids of linked tokens after each other."""

    COLUMNS = ("keys", "whole", "n_a", "n_b", "n_links", "uses")

    def __init__(self, sides: tuple[ByteSide, PieceSide]) -> None:
        self.sides = sides
        self.keys, self.whole = np.zeros(0, np.uint64), np.zeros(0, bool)
        self.n_a, self.n_b, self.n_links, self.uses = (np.zeros(0, np.int64) for _ in range(4))
        self.a, self.b = np.zeros(0, np.int32), np.zeros(0, np.int32)
        self.groups: list[str] = []

    def places(self, found: Stretches) -> np.ndarray:
        """Where each of the stretches is kept; new ones are encoded first."""
        if (self.n_a + self.n_b).sum() > KEPT:
            self.forget()
        new = np.flatnonzero(~np.isin(found.keys, self.keys))
        if len(new):
            self.add(found.texts(new), found.keys[new])
        order = np.argsort(self.keys)
        places = order[np.searchsorted(self.keys, found.keys, sorter=order)]
        self.uses[places] += 1
        return places

    def forget(self) -> None:
        """Drop what was in one batch only since the last time; everything, if that is not enough."""
        again = self.uses > 1
        if (self.n_a + self.n_b)[again].sum() > KEPT // 2:
            again[:] = False
        linked = np.repeat(again, self.n_links)
        self.a, self.b, self.groups = self.a[linked], self.b[linked], list(compress(self.groups, again.tolist()))
        for name in self.COLUMNS:
            setattr(self, name, getattr(self, name)[again])
        self.uses[:] = 0

    def add(self, raw: list[bytes], keys: np.ndarray) -> None:
        # Stretches that end in a visible character can stand after each other in one text.
        alone = np.array([not 0x20 < x[-1] < 0x7F or SPACE.encode() in x for x in raw], dtype=bool)
        order = np.argsort(alone, kind="stable")
        raw, joined = [raw[i] for i in order.tolist()], len(raw) - int(alone.sum())
        texts = [b"".join(raw[i:min(i + JOINED, joined)]) for i in range(0, joined, JOINED)] + raw[joined:]
        a, b = (side.encode(texts) for side in self.sides)
        whole = self.sides[0].gives_back(raw, a) & self.sides[1].gives_back(raw, b)
        if not whole[:joined].all():  # one that isn't given back also moves those after it
            a, b = (side.encode(raw) for side in self.sides)
            whole = self.sides[0].gives_back(raw, a) & self.sides[1].gives_back(raw, b)
        ends = np.cumsum([0, *map(len, raw)])
        n_a, n_b = (np.diff(np.searchsorted(x.ends, ends, side="right")) for x in (a, b))
        # Tokens that end together are the last ones of their groups.
        meet, a_last, b_last = np.intersect1d(a.ends, b.ends, return_indices=True)
        n_links = np.diff(np.searchsorted(meet, ends, side="right"))
        for name, more in zip(self.COLUMNS, (keys[order], whole, n_a, n_b, n_links, np.zeros_like(n_a)), strict=True):
            setattr(self, name, np.concatenate([getattr(self, name), more]))
        self.a, self.b = (np.concatenate([x, y.ids[last].astype(np.int32)]) for x, y, last in ((self.a, a, a_last), (self.b, b, b_last)))
        self.groups += _group_texts((a, a_last), (b, b_last), n_a + n_b)


def _group_texts(a: tuple[Tokens, np.ndarray], b: tuple[Tokens, np.ndarray], counts: np.ndarray) -> list[str]:
    """Groups as ``a1,a2|b1;a3|b2;`` of stretches with so many tokens, from both sides' tokens and which are the last of a group."""
    ids, mark, place = [], [], []
    for side, (tokens, last) in enumerate((a, b)):
        ends = np.zeros(len(tokens.ids), dtype=np.int64)
        ends[last] = 1 + side
        ids.append(tokens.ids)
        mark.append(ends)
        place.append(2 * np.searchsorted(last, np.arange(len(tokens.ids))) + side)
    order = np.argsort(np.concatenate(place), kind="stable")
    parts = list(map(_names(max(int(x.max(initial=0)) for x in ids).bit_length()).__getitem__,
                     (3 * np.concatenate(ids).astype(np.int64) + np.concatenate(mark))[order].tolist()))
    at = np.concatenate([[0], np.cumsum(counts)]).tolist()
    return ["".join(parts[x:y]) for x, y in zip(at[:-1], at[1:], strict=True)]


@lru_cache(maxsize=1)
def _names(bits: int) -> list[str]:
    """All ids of so many bits, each with the three signs that may follow it."""
    return [f"{i}{sign}" for i in range(1 << bits) for sign in ",|;"]


class Aligned:
    """A batch of texts in both encodings; figures are per stretch, then added up per text."""

    def __init__(self, column: pa.Array, known: Known) -> None:
        found = _stretches(column)
        self.known, self.number, self.first = known, known.places(found)[found.number], found.first
        self.good = (np.diff(self.first) > 0) & (self.total(~known.whole) == 0)

    def total(self, per_stretch: np.ndarray) -> np.ndarray:
        """Each text's sum of a figure of its stretches."""
        sums = np.concatenate([[0], np.cumsum(per_stretch[self.number], dtype=np.int64)])
        return sums[self.first[1:]] - sums[self.first[:-1]]

    def links(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The ids on both sides of all texts' linked tokens after each other, and where each text's begin."""
        count = self.known.n_links[self.number] * np.repeat(self.good, np.diff(self.first))
        done = np.concatenate([[0], np.cumsum(count)])
        begin = np.cumsum(self.known.n_links) - self.known.n_links
        at = np.arange(done[-1]) + np.repeat(begin[self.number] - done[:-1], count)
        return self.known.a[at], self.known.b[at], done[self.first]

    def groups(self) -> list[str]:
        """Each text's groups as ``a1,a2|b1;a3|b2``; empty without tokens."""
        number, first = self.number.tolist(), self.first.tolist()
        return ["".join(map(self.known.groups.__getitem__, number[x:y]))[:-1] if good else ""
                for x, y, good in zip(first[:-1], first[1:], self.good.tolist(), strict=True)]


def encode(docs: DataFrame, byte_file: str, piece_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id``, ``n_a`` and ``n_b`` (tokens of either side), ``groups`` (ids as ``a1,a2|b1;a3|b2``), and ``a`` and ``b``:
    the ids of each group's last tokens."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = Known(_sides(byte_file, piece_file))
        for batch in slices(batches, most=SLICE):
            found = Aligned(batch.column("text"), known)
            counts = [pa.array(np.where(found.good, found.total(x), 0)) for x in (known.n_a, known.n_b)]
            a, b, at = found.links()
            linked = [pa.ListArray.from_arrays(pa.array(at, pa.int32()), pa.array(x, pa.int32())) for x in (a, b)]
            yield pa.record_batch([batch.column("id"), *counts, pa.array(found.groups(), pa.string()), *linked],
                                  names=["id", "n_a", "n_b", "groups", "a", "b"])

    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    return rows.mapInArrow(run, "id long, n_a long, n_b long, groups string, a array<int>, b array<int>")


def _pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Encoded rows, a few at once, with their linked pairs, each as one number, and where each row's begin."""
    for whole in batches:
        for begin in range(0, whole.num_rows, ROWS):
            batch = whole.slice(begin, ROWS)
            a, b = (batch.column(x) for x in "ab")
            at = a.offsets.to_numpy().astype(np.int64)
            yield batch, a.flatten().to_numpy().astype(np.int64) << 32 | b.flatten().to_numpy(), at - at[0]


def link_counts(encoded: DataFrame) -> DataFrame:
    """``pair`` (the ``a`` id times 2**32, plus the ``b`` id) and ``links``: how often it is linked in all texts."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, pairs, _ in _pairs(batches):
            different, links = np.unique(pairs, return_counts=True)
            yield pa.record_batch([pa.array(different), pa.array(links)], names=["pair", "links"])

    return encoded.select("a", "b").mapInArrow(run, "pair long, links long").groupBy("pair").agg(F.sum("links").alias("links"))


def rate_links(encoded: DataFrame) -> DataFrame:
    """Rows of :func:`encode` with figures of their links in place of ``a`` and ``b``; other columns stay.

    ``n_links``: groups, and so linked pairs; ``n_best``: links whose pair is the
    most frequent one of its ``b`` id in the whole table; ``count_sum``: the
    links' frequencies added up. The rows are stored in the session's shared
    folder first, as all links are counted before any row gets its figures.
    """
    spark = encoded.sparkSession
    folder = f"{shared_dir(spark)}/token-alignment-{uuid.uuid4().hex}"
    with batches_of(spark, ROWS):
        encoded.write.parquet(folder)
    encoded = spark.read.parquet(folder)
    counts = link_counts(encoded).toPandas().sort_values("pair")
    best = (counts["links"] == counts.groupby(counts["pair"] & 0xFFFFFFFF)["links"].transform("max")).to_numpy(np.int64)
    known, often = counts["pair"].to_numpy(np.int64), counts["links"].to_numpy(np.int64)
    others = [c for c in encoded.columns if c not in ("a", "b")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, pairs, at in _pairs(batches):
            place = np.searchsorted(known, pairs)
            sums = [np.concatenate([[0], np.cumsum(x[place])]) for x in (best, often)]
            figures = [np.diff(at), *(x[at[1:]] - x[at[:-1]] for x in sums)]
            yield pa.record_batch([*(batch.column(c) for c in others), *map(pa.array, figures)],
                                  names=[*others, "n_links", "n_best", "count_sum"])

    types = [f"{c} {encoded.schema[c].dataType.simpleString()}" for c in others]
    return encoded.mapInArrow(run, ", ".join([*types, "n_links long, n_best long, count_sum long"]))


def align(docs: DataFrame, byte_file: str, piece_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every row's tokens on both sides and how they meet: :func:`encode`, then :func:`rate_links`.

    Every executor must see both vocabulary files.
    """
    return rate_links(encode(docs, byte_file, piece_file, id_col, text_col))
