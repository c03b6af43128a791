"""Words of many texts as flat arrays, so that tasks work on a batch at once.

A word is a run of characters other than space, tab, line feed, vertical tab,
form feed and carriage return. Texts are handled as the UTF-8 bytes that Arrow
already holds; no text is turned into a Python string here.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Bytes of text handled at once by a task; one longer text is handled alone.
SLICE_BYTES = 2_000_000

GAP = np.zeros(256, dtype=bool)
GAP[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True

_MIX_1, _MIX_2, _STEP = (np.uint64(x) for x in (0xBF58476D1CE4E5B9, 0x94D049BB133111EB, 0x9E3779B97F4A7C15))


def slices(batches: Iterator[pa.RecordBatch], text: str = "text", most: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The same rows, null texts made empty, in pieces of at most about ``most`` bytes of text."""
    for batch in batches:
        if not batch.num_rows:
            continue
        at = batch.schema.get_field_index(text)
        filled = pc.fill_null(batch.column(at).cast(pa.large_string()), "")
        batch = batch.set_column(at, text, filled)
        sizes = np.cumsum(pc.binary_length(filled).to_numpy(zero_copy_only=False))
        begin = 0
        while begin < batch.num_rows:
            done = sizes[begin - 1] if begin else 0
            end = max(begin + 1, int(np.searchsorted(sizes, done + most, side="right")))
            yield batch.slice(begin, end - begin)
            begin = end


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a large-string column without nulls, and where each text starts (one entry more than texts)."""
    offsets = np.frombuffer(column.buffers()[1], dtype=np.int64)[column.offset:column.offset + len(column) + 1]
    raw = column.buffers()[2]
    data = np.frombuffer(raw, dtype=np.uint8)[offsets[0]:offsets[-1]] if raw is not None else np.zeros(0, np.uint8)
    return data, offsets - offsets[0]


@dataclass
class Words:
    """Words of a batch: byte range of each, and the first word of each text (one entry more than texts)."""

    data: np.ndarray
    offsets: np.ndarray
    start: np.ndarray
    end: np.ndarray
    first: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def texts(self) -> np.ndarray:
        """The text that each word belongs to."""
        return np.repeat(np.arange(len(self.first) - 1), self.counts)

    def hashes(self) -> np.ndarray:
        return hash_ranges(self.data, self.start, self.end)


def split_ranges(data: np.ndarray, offsets: np.ndarray, gap: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Byte ranges of the runs without a gap byte; a run ends where its text ends."""
    inside = np.zeros(len(data) + 2, dtype=bool)
    inside[1:-1] = ~gap
    edge = np.zeros(len(data) + 1, dtype=bool)
    edge[offsets] = True
    starts = np.flatnonzero(inside[1:-1] & (~inside[:-2] | edge[:-1]))
    ends = np.flatnonzero(inside[1:-1] & (~inside[2:] | edge[1:])) + 1
    return starts, ends


def split_words(column: pa.Array) -> Words:
    data, offsets = text_bytes(column)
    start, end = split_ranges(data, offsets, GAP[data])
    return Words(data, offsets, start, end, np.searchsorted(start, offsets))


def mix(x: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit values that scatters them evenly."""
    x = (x ^ (x >> np.uint64(30))) * _MIX_1
    x = (x ^ (x >> np.uint64(27))) * _MIX_2
    return x ^ (x >> np.uint64(31))


def distinct(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A place of each different value, in order of value, and for every place the number of its value."""
    order = np.argsort(values)
    ordered = values[order]
    new = np.ones(len(values), dtype=bool)
    new[1:] = ordered[1:] != ordered[:-1]
    number = np.empty(len(values), dtype=np.int64)
    number[order] = np.cumsum(new) - 1
    return order[new], number


def hash_ranges(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each byte range, eight bytes a step for all ranges at once."""
    padded = np.zeros(len(data) + 8, dtype=np.uint8)
    padded[:len(data)] = data
    lanes = np.ndarray((len(data) + 1,), dtype="<u8", buffer=padded, strides=(1,))
    length = end - start
    out = mix(length.astype(np.uint64) + _STEP)
    left, at, rows = length, start, None
    while len(at):
        bits = np.uint64(8) * np.clip(8 - left, 0, 8).astype(np.uint64)
        lane = np.where(left > 0, (lanes[at] << (bits & np.uint64(63))), np.uint64(0))
        if rows is None:
            out = mix((out ^ lane) * _STEP)
            rows = np.flatnonzero(left > 8)
        else:
            out[rows] = mix((out[rows] ^ lane) * _STEP)
            rows = rows[left > 8]
        at, left = start[rows] + (length[rows] - left[left > 8]) + 8, left[left > 8] - 8
    return out


def shingles(hashes: np.ndarray, first: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words of each text, and where each text's runs start.

    A text with fewer words, but at least one, has one run: all its words.
    """
    counts = np.diff(first)
    runs = np.where(counts >= size, counts - size + 1, (counts > 0).astype(np.int64))
    begins = np.concatenate([[0], np.cumsum(runs)])
    at = np.arange(begins[-1]) + np.repeat(first[:-1] - begins[:-1], runs)
    length = np.repeat(np.minimum(counts, size), runs)
    out = length.astype(np.uint64)
    for k in range(size):
        more = length > k
        step = mix(out * _STEP + hashes[np.minimum(at + k, max(len(hashes) - 1, 0))]) if len(at) else out
        out = step if more.all() else np.where(more, step, out)
    return out, begins


def per_slice(work: Callable[[pa.RecordBatch], pa.RecordBatch | None],
              text: str = "text") -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """``work`` on every slice of a partition, in the form that ``mapInArrow`` takes."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, text):
            made = work(batch)
            if made is not None and made.num_rows:
                yield made
    return run
