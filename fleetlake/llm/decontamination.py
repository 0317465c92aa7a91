"""Benchmark passages in documents, found through an FM-index per shard.

A shard is a slice of documents. Its words that occur in the benchmark become
symbols; words that do not can never be part of a passage and only separate the
runs between them. Over these runs the shard builds a Burrows-Wheeler transform
with a wavelet matrix for ranks and a sample of suffix positions. All benchmark
windows are searched backwards at once, occurrences are located from the sampled
positions, and overlapping ones merge into removal spans.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetlake.llm import words

SAMPLE_STEP = 8
# Benchmarks are sent to the executors in blocks of about this much text.
BLOCK_BYTES = 8 << 20

_WEIGHTS = words.byte_weights(words.NOT_LETTER_OR_DIGIT, lower=True)


class ShardIndex:
    """FM-index of runs of positive symbols, each followed by a 0."""

    def __init__(self, symbols: np.ndarray, alphabet: int):
        size = len(symbols)
        gaps = symbols == 0
        # Each separator has a rank of its own, so that no comparison passes one.
        rank = np.where(gaps, np.cumsum(gaps) - 1, symbols + int(gaps.sum()))
        step = 1
        while True:
            ahead = np.zeros(size, np.int64)
            ahead[: max(size - step, 0)] = rank[step:] + 1
            key = rank * (size + alphabet + 2) + ahead
            order = np.argsort(key, kind="stable")
            fresh = np.concatenate([[0], np.cumsum(np.diff(key[order]) != 0)])
            rank = np.empty(size, np.int64)
            rank[order] = fresh
            if fresh[-1] == size - 1:
                break
            step *= 2
        self.last = symbols[order - 1]
        self.last[order == 0] = 0
        self.smaller = np.concatenate([[0], np.cumsum(np.bincount(symbols, minlength=alphabet + 1))])
        self.place = np.where((order % SAMPLE_STEP == 0) | (self.last == 0), order, -1)
        self.levels = []
        level = self.last
        for shift in range(int(alphabet).bit_length() - 1, -1, -1):
            ones = (level >> shift) & 1
            before = np.concatenate([[0], np.cumsum(ones)])
            self.levels.append((shift, before, size - int(before[-1])))
            level = np.concatenate([level[ones == 0], level[ones == 1]])

    def rank(self, symbol: np.ndarray, upto: np.ndarray) -> np.ndarray:
        """How often each symbol occurs in the transform before a row."""
        low = np.zeros_like(upto)
        for shift, ones, zeros in self.levels:
            one = (symbol >> shift) & 1 == 1
            low = np.where(one, zeros + ones[low], low - ones[low])
            upto = np.where(one, zeros + ones[upto], upto - ones[upto])
        return upto - low

    def search(self, patterns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """First and last row (exclusive) of the suffixes that start with each pattern."""
        low, high = self.smaller[patterns[:, -1]], self.smaller[patterns[:, -1] + 1]
        for k in range(patterns.shape[1] - 2, -1, -1):
            symbol = patterns[:, k]
            low = self.smaller[symbol] + self.rank(symbol, low)
            high = self.smaller[symbol] + self.rank(symbol, high)
        return low, np.maximum(low, high)

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Text position of each row: walk back to the nearest sampled one."""
        found, steps, open_rows = self.place[rows], 0, np.flatnonzero(self.place[rows] < 0)
        at = rows[open_rows]
        while len(open_rows):
            steps += 1
            symbol = self.last[at]
            at = self.smaller[symbol] + self.rank(symbol, at)
            known = self.place[at] >= 0
            found[open_rows[known]] = self.place[at[known]] + steps
            open_rows, at = open_rows[~known], at[~known]
        return found


class Passages:
    """The windows of one block of benchmark items, by length, as symbols."""

    def __init__(self, items: list[tuple[str | None, str | None]], window: int):
        split = words.split_words(pa.array([text for _, text in items], pa.string()), _WEIGHTS)
        self.vocabulary, symbols = np.unique(split.hashes, return_inverse=True)
        symbols = symbols + 1
        self.ids = [item for item, _ in items]
        self.groups = []
        counts = split.counts
        for length in np.unique(np.minimum(counts[counts > 0], window)):
            own = (counts >= window) if length == window else (counts == length)
            first = np.flatnonzero(split.first_words(length) & np.repeat(own, counts))
            item = np.searchsorted(split.rows, first, "right") - 1
            patterns, which = np.unique(symbols[first[:, None] + np.arange(length)], axis=0, return_inverse=True)
            pairs = np.unique(np.stack([which.ravel(), item], 1), axis=0)
            self.groups.append((int(length), patterns, np.searchsorted(pairs[:, 0], np.arange(len(patterns) + 1)), pairs[:, 1]))

    def find(self, split: words.Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Which words are hit, and the pairs of text and item that meet."""
        hit = np.zeros(len(split.hashes), bool)
        none = np.zeros(0, np.int64)
        if not len(hit) or not self.groups:
            return hit, none, none
        symbol = np.searchsorted(self.vocabulary, split.hashes)
        symbol[symbol == len(self.vocabulary)] = 0
        symbol = np.where(self.vocabulary[symbol] == split.hashes, symbol + 1, 0)
        # Runs of known words within one text, as long as the shortest window.
        known = symbol > 0
        head = known & ~np.concatenate([[False], known[:-1]])
        head[split.rows[:-1][split.counts > 0]] |= known[split.rows[:-1][split.counts > 0]]
        starts = np.flatnonzero(head)
        stops = np.concatenate([starts[1:], [len(hit)]]) if len(starts) else starts
        lengths = np.add.reduceat(known, starts, dtype=np.int64) if len(starts) else starts
        keep = lengths >= self.groups[0][0]
        starts, lengths = starts[keep], lengths[keep]
        if not len(starts):
            return hit, none, none
        bounds = np.concatenate([[0], np.cumsum(lengths + 1)])
        word = np.arange(bounds[-1]) - np.repeat(bounds[:-1] - starts, lengths + 1)
        text = symbol[np.minimum(word, len(hit) - 1)]
        text[bounds[1:] - 1] = 0
        index = ShardIndex(text, len(self.vocabulary))
        change, rows, items = np.zeros(len(hit) + 1, np.int64), [none], [none]
        for length, patterns, first, item in self.groups:
            low, high = index.search(patterns)
            times = high - low
            which = np.repeat(np.arange(len(patterns)), times)
            if not len(which):
                continue
            at = index.locate(np.arange(len(which)) - np.repeat(np.cumsum(times) - times - low, times))
            at = word[at]
            np.add.at(change, at, 1)
            np.add.at(change, at + length, -1)
            row = np.searchsorted(split.rows, at, "right") - 1
            pairs = np.unique(np.stack([row, which], 1), axis=0)
            owners = np.diff(first)[pairs[:, 1]]
            rows.append(np.repeat(pairs[:, 0], owners))
            items.append(item[np.arange(owners.sum()) + np.repeat(first[pairs[:, 1]] - (np.cumsum(owners) - owners), owners)])
        return np.cumsum(change[:-1]) > 0, np.concatenate(rows), np.concatenate(items)


def _blocks(benchmark: DataFrame) -> Iterator[list[tuple[str | None, str | None]]]:
    """Benchmark items in blocks of bounded size, one at a time on the driver."""
    block, size = [], 0
    for row in benchmark.select(F.col("item_id").cast("string"), "text").where("text IS NOT NULL").toLocalIterator():
        block.append((row[0], row[1]))
        size += len(row[1])
        if size >= BLOCK_BYTES:
            yield block
            block, size = [], 0
    yield block


def _search(passages, columns: list[str], last: bool, cut: bool):
    """Add one block's hits to those of earlier blocks, kept as a bit per word."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = passages.value
        for part in words.text_slices(batches):
            split = words.split_words(part.column("text"), _WEIGHTS)
            hit, rows, items = block.find(split)
            found = [x or [] for x in part.column("items").to_pylist()]
            for i in np.unique(rows):
                found[i] = sorted({*found[i], *(block.ids[k] for k in items[rows == i] if block.ids[k] is not None)})
            for i, bits in enumerate(part.column("hits").to_pylist()):
                if bits:
                    own = slice(split.rows[i], split.rows[i + 1])
                    hit[own] |= np.unpackbits(np.frombuffer(bits, np.uint8), count=split.counts[i]).astype(bool)
            total = np.concatenate([[0], np.cumsum(hit)])
            n_hit = total[split.rows[1:]] - total[split.rows[:-1]]
            out = [part.column(c) for c in columns]
            if last:
                out += [pa.array(split.counts.astype(np.int64)), pa.array(n_hit)]
                if cut:
                    out.append(pa.array(_without(part.column("text"), split, hit, n_hit), pa.string()))
            else:
                bits = [np.packbits(hit[a:b]).tobytes() if n else None for a, b, n in zip(split.rows[:-1], split.rows[1:], n_hit)]
                out += [pa.array(bits, pa.binary()), part.column("text")]
            out.append(pa.array(found, pa.list_(pa.string())))
            names = [*columns, *(["n_words", "n_hit", *["text"] * cut] if last else ["hits", "text"]), "items"]
            yield pa.RecordBatch.from_arrays(out, names)

    return search


def _without(column: pa.Array, split: words.Words, hit: np.ndarray, n_hit: np.ndarray) -> list[str | None]:
    """Texts without the spans of hit words; each span leaves one line break."""
    texts = column.to_pylist()
    for i in np.flatnonzero(n_hit):
        own = slice(split.rows[i], split.rows[i + 1])
        starts, ends, gone = split.starts[own], split.ends[own], hit[own]
        edges = np.flatnonzero(np.diff(np.concatenate([[False], gone, [False]]).astype(np.int8)))
        raw = split.data
        at, kept = split.bounds[i], []
        for first, stop in zip(edges[::2], edges[1::2]):
            kept.append(raw[at : starts[first]].tobytes())
            at = ends[stop - 1]
        kept.append(raw[at : split.bounds[i + 1]].tobytes())
        texts[i] = b"\n".join(kept).decode()
    return texts


def find_passages(docs: DataFrame, benchmark: DataFrame, window: int = 10, cut: bool = False) -> DataFrame:
    """Add ``n_words``, ``n_hit`` and ``items`` to ``docs``, which needs ``text``.

    Words are runs of letters A-Z, a-z (alike), digits and non-ASCII characters. A
    document word is hit if an occurrence of ``window`` consecutive words of a
    benchmark item covers it; an item with fewer words counts as one window.
    ``items`` lists the ids of the items met, as sorted distinct strings. With
    ``cut``, ``text`` is returned without the hit spans; otherwise it is left out.

    Null and empty texts have no words, and items without words match nothing.
    Items without an id hit words but are not listed; rows with the same item id
    are one item. An empty benchmark hits nothing. Columns of ``docs`` with the
    added names are replaced.
    """
    added = ("n_words", "n_hit", "items", "hits", "text")
    columns = [c for c in docs.columns if c not in added]
    kept = [docs.schema[c] for c in columns]
    text, items = T.StructField("text", T.StringType()), T.StructField("items", T.ArrayType(T.StringType()))
    counts = [T.StructField("n_words", T.LongType()), T.StructField("n_hit", T.LongType())]
    found = docs.select(*columns, "text", F.lit(None).cast("binary").alias("hits"), F.lit(None).cast("array<string>").alias("items"))
    blocks = [docs.sparkSession.sparkContext.broadcast(Passages(block, window)) for block in _blocks(benchmark)]
    for k, block in enumerate(blocks, 1):
        last = k == len(blocks)
        fields = [*kept, *counts, *[text] * cut, items] if last else [*kept, T.StructField("hits", T.BinaryType()), text, items]
        found = found.mapInArrow(_search(block, columns, last, cut), T.StructType(fields))
    return found
