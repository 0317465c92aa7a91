"""Words of whole Arrow text columns, hashed with numpy.

Texts are read as the UTF-8 bytes that Arrow holds, so a batch of documents is
cut into words and hashed in a few vector operations, without a Python string
per word. Null texts have no words.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

WHITE_SPACE = bytes([0x20, *range(0x09, 0x0E)])
NOT_LETTER_OR_DIGIT = bytes([*range(0x00, 0x30), *range(0x3A, 0x61), *range(0x7B, 0x80)])

SLICE_BYTES = 4 << 20

_STEP = np.uint64(0x9E3779B97F4A7C15)
_BASE = np.uint64(0xD6E8FEB86659FD93)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (the finaliser of splitmix64)."""
    x = x + _STEP
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def byte_weights(separators: bytes, lower: bool) -> np.ndarray:
    """A random odd weight for each byte value, 0 for separators. With ``lower``,
    A-Z weigh the same as a-z; they are lower-cased before separators apply."""
    folded = np.arange(256)
    if lower:
        folded[0x41:0x5B] += 0x20
    weights = (mix(np.arange(256, dtype=np.uint64)) | np.uint64(1))[folded]
    weights[np.isin(folded, list(separators))] = 0
    return weights


def text_slices(batches: Iterable[pa.RecordBatch], column: str = "text", size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches into slices of about ``size`` bytes of text, one row at least,
    so that memory does not depend on how long the texts are."""
    for batch in batches:
        _, ends = text_bytes(batch.column(column))
        first = 0
        while first < batch.num_rows:
            last = max(first + 1, int(np.searchsorted(ends, ends[first] + size, "right")) - 1)
            yield batch.slice(first, last - first)
            first = last


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a text column and the bounds of each row in them."""
    if column.null_count:
        column = column.fill_null("")
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    wide = pa.types.is_large_string(column.type)
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, np.int64 if wide else np.int32)[column.offset : column.offset + len(column) + 1].astype(np.int64)
    whole = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    return whole[bounds[0] : bounds[-1]], bounds - bounds[0]


@dataclass
class Words:
    """Words of several texts in order; those of text i are rows[i]:rows[i + 1]."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    rows: np.ndarray
    data: np.ndarray
    bounds: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.rows)

    def row_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.rows) - 1), self.counts)

    def first_words(self, length: int) -> np.ndarray:
        """Whether a window of ``length`` words of one text starts at each word."""
        left = np.repeat(self.rows[1:], self.counts) - np.arange(len(self.hashes))
        return left >= length


def split_words(column: pa.Array, weights: np.ndarray) -> Words:
    data, bounds = text_bytes(column)
    value = weights[data]
    inside = value != 0
    edge = np.zeros(len(data) + 1, bool)
    edge[bounds] = True
    before = np.concatenate([[False], inside[:-1]]) if len(data) else inside
    after = np.concatenate([inside[1:], [False]]) if len(data) else inside
    starts = np.flatnonzero(inside & (~before | edge[:-1]))
    ends = np.flatnonzero(inside & (~after | edge[1:])) + 1
    rows = np.searchsorted(starts, bounds)
    if not len(starts):
        return Words(np.zeros(0, np.uint64), starts, ends, rows, data, bounds)
    first = starts[0]
    place = np.arange(first, len(data)) - np.repeat(starts, np.diff(starts, append=len(data)))
    longest = int((ends - starts).max())
    np.minimum(place, longest - 1, out=place)
    powers = np.multiply.accumulate(np.full(longest, _BASE))
    hashes = mix(np.add.reduceat(value[first:] * powers[place], starts - first))
    return Words(hashes, starts, ends, rows, data, bounds)


def window_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """A hash of the ``length`` words from each word on. Near the end of the
    array fewer words are left; callers mask those windows."""
    total = np.zeros(len(hashes), np.uint64)
    for k in range(length):
        total *= _BASE
        total[: len(hashes) - k] += hashes[k:]
    return mix(total)


def sequence_hashes(words: Words) -> np.ndarray:
    """One hash per text of its whole word sequence; 0 for texts without words."""
    out = np.zeros(len(words.rows) - 1, np.uint64)
    full = np.flatnonzero(words.counts)
    if len(full):
        place = np.arange(len(words.hashes)) - np.repeat(words.rows[:-1], words.counts)
        powers = np.multiply.accumulate(np.full(int(words.counts.max()), _BASE))
        out[full] = mix(np.add.reduceat(words.hashes * powers[place], words.rows[full]) + words.counts[full].astype(np.uint64))
    return out
