"""Words of whole columns of text as numpy arrays.

A word is a run of characters other than space, tab, newline, vertical tab, form feed and
carriage return.  The functions read the buffers of an Arrow string column directly, so a
task splits and hashes millions of words without a Python object for each of them.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash

# Text bytes handled at once; bounds the temporary arrays of a task.  A longer text is handled alone.
SLICE_BYTES = 4 << 20
# Words longer than this are hashed one by one.
LONG_WORD_BYTES = 128

SPACE = np.zeros(256, bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit reaches every output bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def multipliers(count: int, salt: int = 0) -> np.ndarray:
    """Odd 64-bit multipliers, the same in every process."""
    return mix(np.arange(1, count + 1, dtype=np.uint64) + np.uint64(salt << 32)) | np.uint64(1)


def slices(batch: pa.RecordBatch, text_column: str, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows with about ``limit`` bytes of text each."""
    _, offsets = text_buffers(batch.column(text_column))
    first = 0
    while first < batch.num_rows:
        last = int(np.searchsorted(offsets, offsets[first] + limit, side="right")) - 1
        last = min(max(last, first + 1), batch.num_rows)
        yield batch.slice(first, last - first)
        first = last


def text_buffers(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes and row offsets of a string column; a null has no bytes."""
    if column.null_count:
        column = column.fill_null("")
    if not pa.types.is_large_string(column.type):
        column = column.cast(pa.large_string())
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    if not len(offsets):
        offsets = np.zeros(1, np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


@dataclass
class Words:
    """Words of consecutive texts: ``first[i]:first[i + 1]`` are those of text ``i``."""

    data: np.ndarray
    start: np.ndarray
    length: np.ndarray
    first: np.ndarray

    def text_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word's bytes."""
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        eight = np.ndarray((len(self.data) + 1,), "<u8", padded, strides=(1,))
        out = self.length.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        left, at, active = self.length, self.start, None
        steps = multipliers(LONG_WORD_BYTES // 8 + 1, salt=7)
        for step in steps:
            if not len(at):
                break
            bits = (np.minimum(left, 8) << 3).astype(np.uint64)
            value = eight[at] & (~np.uint64(0) >> (np.uint64(64) - bits))
            if active is None:
                out = mix(out ^ (value * step))
                more = np.flatnonzero(left > 8)
                active = more
            else:
                out[active] = mix(out[active] ^ (value * step))
                more = np.flatnonzero(left > 8)
                active = active[more]
            left, at = left[more] - 8, at[more] + 8
        for i in np.flatnonzero(self.length > LONG_WORD_BYTES):
            begin = self.start[i]
            out[i] = xxhash.xxh64_intdigest(self.data[begin : begin + self.length[i]].tobytes())
        return out


def split_words(column: pa.Array) -> Words:
    """Find all words of a string column."""
    data, offsets = text_buffers(column)
    inside = ~SPACE[data]
    edge = np.empty(len(data) + 1, bool)
    edge[0] = edge[-1] = True
    np.not_equal(inside[1:], inside[:-1], out=edge[1:-1])
    edge[offsets] = True
    edges = np.flatnonzero(edge)
    begins, ends = edges[:-1], edges[1:]
    kept = inside[begins] if len(begins) else np.zeros(0, bool)
    start, end = begins[kept], ends[kept]
    return Words(data, start, end - start, np.searchsorted(start, offsets))


def grams(hashes: np.ndarray, size: int, salt: int = 0) -> np.ndarray:
    """Hash of each run of ``size`` consecutive words, also across texts."""
    count = max(len(hashes) - size + 1, 0)
    out = np.zeros(count, np.uint64)
    for i, factor in enumerate(multipliers(size, salt + 1)):
        out += hashes[i : i + count] * factor
    return mix(out)


def gram_owner(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions of the runs of ``size`` words that stay within one text, and their texts."""
    counts = np.maximum(np.diff(words.first) - size + 1, 0)
    text = np.repeat(np.arange(len(counts)), counts)
    before = np.cumsum(counts) - counts
    return np.arange(len(text)) - before[text] + words.first[text], text
