"""Near-duplicate documents by SimHash fingerprints a few bits apart.

Every document gets a 64-bit fingerprint. Two documents link if their
fingerprints differ in at most ``max_distance`` bits, and linked documents
form components.

Links are found without comparing all pairs. Fingerprints are cut into
``max_distance // 2 + 1`` segments, so two linked ones have a segment that
differs in at most one bit. Each segment is indexed once for each of its bits
with that bit left out; an equality on such a variant brings the two together,
and the whole fingerprints are then compared.

Defined results: a null or empty text has fingerprint zero and links like any
other; equal texts share a fingerprint; a repeated row is kept and gets the
same component; a null id counts for no component's smallest id; an empty
table gives no rows. Other columns of the input are not read.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockpulse.llm.components import connected_components, spanning_links
from stockpulse.llm.text_arrays import per_slice, split_words
from stockpulse.session import cut_lineage

SEED = 42
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A"):ord("Z") + 1] += 32
# Rows of the index compared at once.
_BLOCK = 200_000
# Fingerprints under one variant that are compared pair by pair; more are parted first.
_CROWD = 256


def _fingerprints(words: int):
    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        w = split_words(batch.column("text"))
        # The words of the whole batch, each followed by one space.
        length = w.end - w.start + 1
        to = np.concatenate([[0], np.cumsum(length)])
        spaced = np.full(to[-1], 0x20, dtype=np.uint8)
        taken = np.repeat(w.start - to[:-1], length) + np.arange(to[-1])
        last = np.zeros(to[-1], dtype=bool)
        last[to[1:] - 1] = True
        spaced[~last] = _LOWER[w.data[taken[~last]]]
        joined = spaced.tobytes()
        out = np.zeros(batch.num_rows, dtype=np.uint64)
        digest = xxhash.xxh64_intdigest
        for row, (a, b) in enumerate(zip(w.first[:-1].tolist(), w.first[1:].tolist(), strict=True)):
            if a == b:
                continue
            size = min(words, b - a)
            begins, ends = to[a:b - size + 1].tolist(), (to[a + size:b + 1] - 1).tolist()
            hashes = np.array([digest(joined[s:e], SEED) for s, e in zip(begins, ends, strict=True)], dtype=np.uint64)
            out[row] = _majority(hashes)
        return pa.record_batch([batch.column("id"), pa.array(out.view(np.int64))], names=["id", "fingerprint"])
    return per_slice(work)


def _majority(hashes: np.ndarray) -> np.uint64:
    """The bits that are set in over half of the hashes."""
    counts = np.zeros(64, dtype=np.int64)
    for i in range(0, len(hashes), 4096):
        bits = np.unpackbits(hashes[i:i + 4096].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        counts += bits.sum(axis=0, dtype=np.uint16)
    return np.packbits(2 * counts > len(hashes), bitorder="little").view(np.uint64)[0]


def fingerprints(docs: DataFrame, words: int = 3, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Columns ``id`` and ``fingerprint`` (64 bits in a long) of every row.

    A text's A-Z are lower-cased and its words joined in runs of ``words``,
    repeats included; fewer words make one run. Each run is hashed by XXH64
    (seed 42), and a bit of the fingerprint is set if over half the runs set it.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    return rows.mapInArrow(_fingerprints(words), "id long, fingerprint long")


def _near_in_groups(group: np.ndarray, value: np.ndarray, max_distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Places of near values in the same group, as links that connect them; ``group`` is sorted."""
    a, b = [], []
    rows = np.arange(len(group))
    step = 0
    while len(rows):
        step += 1
        rows = rows[rows + step < len(group)]
        rows = rows[group[rows] == group[rows + step]]
        near = rows[np.bitwise_count(value[rows] ^ value[rows + step]) <= max_distance]
        a.append(near)
        b.append(near + step)
        if sum(map(len, a)) > 10 * _BLOCK:  # keep what connects them, not every pair
            x, y = spanning_links(np.concatenate(a), np.concatenate(b), len(group))
            a, b = [x], [y]
    return spanning_links(np.concatenate(a), np.concatenate(b), len(group)) if a else (rows, rows)


def _others(value: np.ndarray, segment: np.ndarray, width: int, parts: int) -> Iterator[np.ndarray]:
    """The bits outside each value's segment, cut into ``parts``."""
    start = segment.astype(np.uint64) * np.uint64(width)
    size = np.minimum(np.uint64(width), np.uint64(64) - start)
    turn = (start + size) % np.uint64(64)
    rest = (value >> turn | value << (np.uint64(64) - turn) % np.uint64(64)) & ((np.uint64(1) << (np.uint64(64) - size)) - np.uint64(1))
    each = -(-(64 - int(size.min())) // parts)
    for part in range(parts):
        yield rest >> np.uint64(part * each) & np.uint64((1 << each) - 1)


def _linked(max_distance: int, width: int):
    def links(key: np.ndarray, value: np.ndarray, segment: np.ndarray) -> pa.RecordBatch | None:
        first = np.flatnonzero(np.r_[True, key[1:] != key[:-1]])
        size = np.diff(np.r_[first, len(key)])
        crowded = np.repeat(size > _CROWD, size)
        x, y = _near_in_groups(key[~crowded], value[~crowded], max_distance)
        a, b = [value[~crowded][x]], [value[~crowded][y]]
        if crowded.any():
            # Of max_distance + 1 parts of the other bits, two near values have one in common.
            keys, values = key[crowded], value[crowded]
            for part in _others(values, segment[crowded], width, max_distance + 1):
                order = np.lexsort((part, keys))
                k, p, v = keys[order], part[order], values[order]
                group = np.cumsum(np.r_[False, (k[1:] != k[:-1]) | (p[1:] != p[:-1])])
                x, y = _near_in_groups(group, v, max_distance)
                a.append(v[x])
                b.append(v[y])
        x, y = np.concatenate(a), np.concatenate(b)
        if not len(x):
            return None
        return pa.record_batch([pa.array(x.view(np.int64)), pa.array(y.view(np.int64))], names=["a", "b"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, values, segments, held = [], [], [], 0
        for batch in batches:
            keys.append(batch.column("variant").to_numpy())
            values.append(batch.column("fingerprint").to_numpy().view(np.uint64))
            segments.append(batch.column("segment").to_numpy())
            held += batch.num_rows
            if held < _BLOCK:
                continue
            key, value, segment = np.concatenate(keys), np.concatenate(values), np.concatenate(segments)
            cut = int(np.searchsorted(key, key[-1]))  # the last variant may go on in the next batch
            if cut and (made := links(key[:cut], value[:cut], segment[:cut])) is not None:
                yield made
            keys, values, segments, held = [key[cut:]], [value[cut:]], [segment[cut:]], 0
        if keys and (made := links(
                np.concatenate(keys), np.concatenate(values), np.concatenate(segments))) is not None:
            yield made
    return run


def near_fingerprints(prints: DataFrame, max_distance: int = 3) -> DataFrame:
    """Links ``a``, ``b`` that connect all distinct fingerprints at most ``max_distance`` bits apart.

    Fingerprints that are close to each other in numbers are returned as a
    tree of links, not as all their pairs.
    """
    width = -(-64 // (max_distance // 2 + 1))
    bit = F.col("bit")
    segment = F.floor(bit / width).cast("int")
    # A segment and a bit inside it: the segment's bits but that one, the others left out.
    inside = "".join(f"when {s} then {_signed(((1 << min(width, 64 - s * width)) - 1) << (s * width))} "
                     for s in range(-(-64 // width)))
    variants = (prints.select("fingerprint").distinct()
                .select("fingerprint", F.explode(F.sequence(F.lit(0), F.lit(63))).alias("bit"))
                .withColumn("segment", segment)
                .withColumn("kept", F.expr(f"fingerprint & (case segment {inside} end) & ~shiftleft(1L, bit)"))
                .select(F.xxhash64("kept", "bit").alias("variant"), "fingerprint", "segment"))
    return (variants.repartition("variant").sortWithinPartitions("variant")
            .mapInArrow(_linked(max_distance, width), "a long, b long").distinct())


def _signed(x: int) -> str:
    return f"{x - (1 << 64) if x >> 63 else x}L" if x != 1 << 63 else "shiftleft(1L, 63)"


def near_duplicates(docs: DataFrame, words: int = 3, max_distance: int = 3,
                    id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: ``id``, ``fingerprint`` (long) and ``component_id``, its component's smallest id."""
    prints = cut_lineage(fingerprints(docs, words, id_col, text_col))
    parts = connected_components(near_fingerprints(prints, max_distance))
    first = prints.groupBy("fingerprint").agg(F.min("id").alias("first_id"))
    linked = first.join(parts.select(F.col("node").alias("fingerprint"), "component"), "fingerprint")
    smallest = linked.groupBy("component").agg(F.min("first_id").alias("smallest"))
    moved = linked.join(smallest, "component").select("fingerprint", "smallest")
    # Stored first, so that Spark can split a fingerprint that very many documents have.
    named = cut_lineage(first.join(moved, "fingerprint", "left").select(
        "fingerprint", F.coalesce("smallest", "first_id").alias("component_id")))
    return prints.join(named, "fingerprint").select("id", "fingerprint", "component_id")
