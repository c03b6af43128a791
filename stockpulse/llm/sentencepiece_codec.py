"""Encodes texts with a public SentencePiece BPE vocabulary, and decodes them.

A batch's different words are joined into one text, whose suffixes are sorted.
Binary search then finds, for every piece of the vocabulary at once, the range
of suffixes that begin with it: all places where the piece occurs. Sorted by
where they end, these edges are relaxed from the start of each word to its
end: the encoding of a word's first ``n`` characters ends in the one piece that
fits the encoding of what stands before it. Two neighbouring pieces fit if
byte-pair merging of the two together gives them back, which is worked out once
for each pair. The result is that of merging the whole text.

Characters without a piece become their UTF-8 bytes. Spaces are kept, so
decoding gives back the text exactly, but for the sign U+2581, which stands for
a space in these vocabularies and comes back as one.

Defined results: a null or empty text has no tokens and decodes to an empty
text; equal texts and repeated rows are encoded alike.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockpulse.llm.text_arrays import distinct, hash_ranges, slices, text_bytes

SPACE = "▁"
# Bytes of text encoded at once: more text repeats more of its words.
SLICE = 4_000_000


class Vocabulary:
    """The pieces of a model file, as the encoder and the decoder need them."""

    def __init__(self, model_file: str) -> None:
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=model_file)
        size = model.get_piece_size()
        pieces = [model.id_to_piece(i) for i in range(size)]
        plain = [i for i in range(size) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))]
        self.ids = {pieces[i]: i for i in plain}
        self.scores = {pieces[i]: model.get_score(i) for i in plain}
        byte_ids = {int(pieces[i][1:-1], 16): i for i in range(size) if model.is_byte(i)}
        if len(byte_ids) != 256 or any(SPACE in p.lstrip(SPACE) for p in self.ids):
            raise ValueError("the vocabulary needs all single bytes, and spaces only before a piece's letters")
        self.byte_ids = np.array([byte_ids[b] for b in range(256)], dtype=np.int32)
        self.decoded = [b""] * size
        for i in plain:
            self.decoded[i] = pieces[i].replace(SPACE, " ").encode()
        for b, i in byte_ids.items():
            self.decoded[i] = bytes([b])
        # A piece that merging cannot reach from its own letters never occurs in an encoding.
        reachable = [p for p in self.ids if self.merge(p) == [p]]
        self.pieces = np.array(sorted(reachable))
        self.piece_ids = np.array([self.ids[p] for p in self.pieces], dtype=np.int64)
        self.text = {self.ids[p]: p for p in reachable}
        self.joined = {c for p in self.ids if len(p) > 1 for c in p}
        self.known: dict[int, bool] = {}
        # The pairs met last, each at a place that its number gives: twice the number, plus one if the two fit.
        self.recent = np.full(1 << 20, -1, dtype=np.int64)

    def merge(self, text: str) -> list[str]:
        """Byte-pair merging of a short text: the best-scored neighbours first, the leftmost of equals."""
        parts = list(text)
        while True:
            best, at = None, -1
            for i in range(len(parts) - 1):
                score = self.scores.get(parts[i] + parts[i + 1])
                if score is not None and (best is None or score > best):
                    best, at = score, i
            if best is None:
                return parts
            parts[at:at + 2] = [parts[at] + parts[at + 1]]

    def fit(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Whether each pair of pieces can be neighbours in an encoding; -1 on the left is a word's start."""
        pairs = (left + 1).astype(np.int64) * len(self.decoded) + right
        place = (pairs * 0x9E3779B1 >> 7) & (len(self.recent) - 1)
        found = self.recent[place]
        missed = np.flatnonzero(found >> 1 != pairs)
        if len(missed):
            first, number = distinct(pairs[missed])
            new = pairs[missed][first]
            answers = 2 * new + np.array([self._fit(pair) for pair in new.tolist()], dtype=np.int64)
            self.recent[place[missed][first]] = answers
            found[missed] = answers[number]
        return (found & 1).astype(bool)

    def _fit(self, pair: int) -> bool:
        if len(self.known) > 1_000_000:
            self.known.clear()
        if pair not in self.known:
            a, b = pair // len(self.decoded) - 1, pair % len(self.decoded)
            self.known[pair] = a < 0 or self.merge(self.text[a] + self.text[b]) == [self.text[a], self.text[b]]
        return self.known[pair]


@lru_cache(maxsize=1)
def _vocabulary(model_file: str) -> Vocabulary:
    return Vocabulary(model_file)


def occurrences(text: str, pieces: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All places in ``text`` where one of the sorted ``pieces`` stands, as (start, number of the piece)."""
    letters = np.frombuffer(text.encode("utf-32-le"), dtype=np.uint32)
    width = pieces.dtype.itemsize // 4
    suffixes = np.argsort(_ranks(letters, width))
    padded = np.concatenate([letters, np.zeros(width, np.uint32)])
    ordered = np.ndarray((len(letters), width), np.uint32, padded, strides=(4, 4))[suffixes].view(f"<U{width}").reshape(-1)
    low = np.searchsorted(ordered, pieces)
    high = np.searchsorted(ordered, np.char.add(pieces, "\U0010ffff").astype(f"<U{width + 1}"))
    counts = high - low
    piece = np.repeat(np.arange(len(pieces)), counts)
    at = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts) + low[piece]
    return suffixes[at], piece


def _ranks(letters: np.ndarray, width: int) -> np.ndarray:
    """Numbers in the order of the suffixes by their first ``width`` letters at least.

    As many letters as fit make the first numbers; each further step doubles them.
    """
    seen = np.bincount(letters, minlength=1) > 0
    rank = np.cumsum(seen)[letters]
    bits = int(seen.sum()).bit_length()
    done = 1
    while done < width:
        if done > 1:
            rank = distinct(rank)[1] + 1
            bits = len(letters).bit_length()
        key, fits = rank.copy(), 62 // bits
        for k in range(1, min(fits, -(-width // done))):
            after = np.zeros_like(rank)
            after[:max(len(rank) - k * done, 0)] = rank[k * done:]
            key = (key << bits) | after
        done *= min(fits, -(-width // done))
        rank = key
    return rank


def encode_words(words: list[str], vocabulary: Vocabulary) -> tuple[np.ndarray, np.ndarray]:
    """Token ids of all words after each other, and where each word's begin (one entry more than words)."""
    sizes = np.array([len(x) for x in words], dtype=np.int64)
    begin = np.concatenate([[0], np.cumsum(sizes)])
    text = "".join(words)
    owner = np.repeat(np.arange(len(words)), sizes)
    start, piece = occurrences(text, vocabulary.pieces)
    end = start + np.char.str_len(vocabulary.pieces)[piece]
    inside = end <= begin[owner[start] + 1]
    start, end, token = start[inside], end[inside], vocabulary.piece_ids[piece[inside]]
    # A letter that no piece covers is an edge of its own.
    letters = np.frombuffer(text.encode("utf-32-le"), dtype=np.uint32)
    single = np.zeros(len(letters), dtype=bool)
    single[start[end - start == 1]] = True
    bare = np.flatnonzero(~single)
    unknown = len(vocabulary.decoded)
    start, end = np.concatenate([start, bare]), np.concatenate([end, bare + 1])
    token = np.concatenate([token, np.full(len(bare), unknown)])
    start, end, token = start.astype(np.int32), end.astype(np.int32), token.astype(np.int32)
    base = begin[owner].astype(np.int32)  # where each letter's word begins
    depth = end - base[start]
    order = np.argsort(depth.astype(np.uint16) if len(depth) and depth.max() < 1 << 16 else depth, kind="stable")
    start, end, token = start[order], end[order], token[order]
    last = np.full(len(letters) + 1, -2, dtype=np.int32)  # the token that ends there
    back = np.zeros(len(letters) + 1, dtype=np.int32)
    bounds = np.searchsorted(depth[order], np.arange(1, (sizes.max() if len(sizes) else 0) + 2))
    for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True):
        s, e, t = start[a:b], end[a:b], token[a:b]
        before = np.where(s == base[s], -1, last[s])
        good = (t == unknown) | (before == unknown)  # a bare letter merges with nothing
        asked = np.flatnonzero(~good)
        good[asked] = vocabulary.fit(before[asked], t[asked])
        last[e[good]], back[e[good]] = t[good], s[good]
    # Walk back from the ends of all words at once.
    at, row = begin[1:][sizes > 0], np.flatnonzero(sizes > 0)
    ends = []
    while len(at):
        ends.append(at)
        at = back[at]
        going = at > begin[row]
        at, row = at[going], row[going]
    found = np.sort(np.concatenate(ends)) if ends else np.zeros(0, np.int64)
    tokens = last[found]
    plain = tokens != unknown
    rows = owner[found - 1]
    if plain.all():
        return tokens.astype(np.int32), np.searchsorted(rows, np.arange(len(words) + 1))
    bare = np.flatnonzero(~plain)
    spelled = [chr(x).encode() for x in letters[found[bare] - 1].tolist()]
    size = np.ones(len(tokens), dtype=np.int64)
    size[bare] = [len(x) for x in spelled]
    out = np.repeat(tokens, size)
    out[np.repeat(~plain, size)] = vocabulary.byte_ids[np.frombuffer(b"".join(spelled), np.uint8)]
    return out.astype(np.int32), np.searchsorted(np.repeat(rows, size), np.arange(len(words) + 1))


def encode_texts(column: pa.Array, vocabulary: Vocabulary) -> tuple[np.ndarray, np.ndarray]:
    """Token ids of all texts of a large-string column without nulls, and where each text's begin."""
    data, offsets = text_bytes(column)
    n = len(offsets) - 1
    full = np.diff(offsets) > 0
    if not offsets[-1]:
        return np.zeros(0, dtype=np.int32), np.zeros(n + 1, dtype=np.int64)
    # The model sees one space before each text. Words begin at the first of their spaces; line feeds and the like,
    # which no longer piece holds, stand alone.
    size = offsets[-1] + full.sum()
    moved = np.cumsum(full) + np.arange(0, 1)
    spaced = np.full(size, 0x20, dtype=np.uint8)
    spaced[np.arange(offsets[-1]) + np.repeat(moved, np.diff(offsets))] = data
    begins = offsets + np.concatenate([[0], moved])
    blank = spaced == 0x20
    alone = np.zeros(256, dtype=bool)
    alone[[b for b in range(128) if b != 0x20 and chr(b) not in vocabulary.joined]] = True
    lone = alone[spaced]
    edge = np.zeros(size + 1, dtype=bool)
    edge[begins] = True
    edge[:-1] |= lone
    edge[1:] |= lone
    edge[1:-1] |= blank[1:] & ~blank[:-1]
    start = np.flatnonzero(edge[:-1])
    end = np.append(start[1:], size)[:len(start)]
    first, word = distinct(hash_ranges(spaced, start, end))
    raw = spaced.tobytes()
    words = [raw[a:b].decode().replace(" ", SPACE) for a, b in zip(start[first].tolist(), end[first].tolist(), strict=True)]
    tokens, at = encode_words(words, vocabulary)
    counts = np.diff(at)[word]
    total = np.concatenate([[0], np.cumsum(counts)])
    out = tokens[np.arange(total[-1]) + np.repeat(at[word] - total[:-1], counts)] if len(word) else tokens
    return out, total[np.searchsorted(start, begins)] if n else np.zeros(1, np.int64)


def decode_texts(tokens: np.ndarray, at: np.ndarray, vocabulary: Vocabulary) -> list[str]:
    """The texts of token ids after each other; the space that encoding put before each is taken off."""
    spelled = list(map(vocabulary.decoded.__getitem__, tokens.tolist()))
    out = []
    for a, b in zip(at[:-1].tolist(), at[1:].tolist(), strict=True):
        text = b"".join(spelled[a:b]).decode("utf-8", errors="replace")
        out.append(text[1:] if text.startswith(" ") else text)
    return out


def encode(docs: DataFrame, model_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id``, ``tokens`` (array of int) and ``decoded`` (the text that the tokens give back) of every row.

    Every executor must see ``model_file``.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = _vocabulary(model_file)
        for batch in slices(batches, most=SLICE):
            tokens, at = encode_texts(batch.column("text"), vocabulary)
            lists = pa.ListArray.from_arrays(pa.array(at, pa.int32()), pa.array(tokens, pa.int32()))
            texts = pa.array(decode_texts(tokens, at, vocabulary), pa.string())
            yield pa.record_batch([batch.column("id"), lists, texts], names=["id", "tokens", "decoded"])

    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    return rows.mapInArrow(run, "id long, tokens array<int>, decoded string")


def decode(encoded: DataFrame, model_file: str, id_col: str = "id", tokens_col: str = "tokens") -> DataFrame:
    """``id`` and ``decoded`` of every row of token ids; a null list of tokens gives an empty text."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = _vocabulary(model_file)
        for batch in batches:
            lists = pa.array(batch.column("tokens").to_pylist(), pa.list_(pa.int32())).fill_null([])
            texts = decode_texts(lists.flatten().to_numpy(), lists.offsets.to_numpy(), vocabulary)
            yield pa.record_batch([batch.column("id"), pa.array(texts, pa.string())], names=["id", "decoded"])

    rows = encoded.select(F.col(id_col).cast("long").alias("id"), F.col(tokens_col).cast("array<int>").alias("tokens"))
    return rows.mapInArrow(run, "id long, decoded string")
