"""Packing of documents into training sequences, related ones side by side.

Documents are tokenized and dealt out by a rare token that they have, chosen by a
weighted MinHash, so that those with many rare tokens in common mostly meet. They
are packed in shards, the slices in which they are then read. Each shard has an
inverted index with BM25 weights over its tokens. A window is seeded with an unused
document; the index returns the unused documents most like it, which fill the window
in that order. What does not fit seeds the next window.
"""

from __future__ import annotations

import functools
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetlake.llm import words

SEQUENCE_TOKENS = 4096
END_ID = 2
# Sequences of one task are numbered from its partition times this.
TASK_SEQUENCES = 1 << 40

SATURATION = 1.5
LENGTH_EFFECT = 0.75

CACHED_WORDS = 1_000_000
# New words that are tokenized as one text.
JOINED_WORDS = 300

# Documents with one rare token are dealt out in portions of about this much text,
# and of this share of all at most.
PORTION_BYTES = 64 << 20
LARGEST_SHARE = 1 / 64
# Fewer documents than this do not tell how many have a token.
LEAST_SAMPLE = 1000

_WEIGHTS = words.byte_weights(words.WHITE_SPACE, lower=False)


class WordTokenizer:
    """Token ids of texts, with the ids of recent words kept under their hashes.

    Only for tokenizers that treat white space as a border and drop it: then the
    ids of a text are those of its words in a row. New words are tokenized many at
    a time, as one text, since each call costs more than a word.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self._forget()
        suffix = getattr(self.tokenizer.model, "end_of_word_suffix", None)
        vocabulary = self.tokenizer.get_vocab()
        self.ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self.ends_word[[i for token, i in vocabulary.items() if suffix and token.endswith(suffix)]] = True

    def _forget(self) -> None:
        self.known, self.ids = np.zeros(0, np.uint64), np.zeros(0, "<u4")
        self.starts, self.sizes = np.zeros(0, np.int64), np.zeros(0, np.int64)

    def encode(self, texts: pa.Array) -> list[np.ndarray]:
        """The ids of each text and an end id. Every distinct word is looked up once."""
        split = words.split_words(texts, _WEIGHTS)
        distinct, first, word = np.unique(split.hashes, return_index=True, return_inverse=True)
        if len(self.known) > CACHED_WORDS:
            self._forget()
        at = np.searchsorted(self.known, distinct)
        new = first[np.append(self.known, 0)[at] != distinct]
        if len(new):
            raw = split.data.tobytes()
            spans = zip(split.starts[new].tolist(), split.ends[new].tolist())
            self._learn(split.hashes[new], [raw[a:b].decode() for a, b in spans])
            at = np.searchsorted(self.known, distinct)

        # The ids of all words in a row, then an end id behind those of each text.
        starts, count = self.starts[at][word], self.sizes[at][word]
        stops = np.cumsum(np.append(0, count))
        ids = self.ids[np.arange(stops[-1]) + np.repeat(starts - stops[:-1], count)]
        bounds = stops[split.rows]
        ids = np.insert(ids, bounds[1:], END_ID)
        return np.split(ids, bounds[1:-1] + np.arange(1, len(texts))) if len(texts) else []

    def _learn(self, hashes: np.ndarray, new: list[str]) -> None:
        letters = np.array([word.isalpha() for word in new])
        learned, ids, sizes = [], [self.ids], []
        for places, tokenize in ((np.flatnonzero(letters), self._letter_words), (np.flatnonzero(~letters), self._any_words)):
            for i in range(0, len(places), JOINED_WORDS):
                chosen = places[i : i + JOINED_WORDS]
                found, bounds = tokenize([new[k] for k in chosen])
                learned.append(hashes[chosen])
                ids.append(found)
                sizes.append(np.diff(bounds))
        sizes = np.concatenate(sizes)
        starts = len(self.ids) + np.cumsum(sizes) - sizes
        self.ids = np.concatenate(ids)
        self.known = np.concatenate([self.known, *learned])
        order = np.argsort(self.known, kind="stable")
        self.known = self.known[order]
        self.starts = np.append(self.starts, starts)[order]
        self.sizes = np.append(self.sizes, sizes)[order]

    def _letter_words(self, new: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of several words and the bounds of each. Words of letters alone mostly
        have a single token that ends a word. If there are as many such tokens as
        words, each word ends at its own."""
        ids = np.array(self.tokenizer.encode_batch_fast([" ".join(new)], add_special_tokens=False)[0].ids, "<u4")
        ends = np.flatnonzero(self.ends_word[ids]) + 1
        return (ids, np.append(0, ends)) if len(ends) == len(new) else self._any_words(new)

    def _any_words(self, new: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The same for any words, told apart by the places of their tokens in the joined text."""
        found = self.tokenizer.encode(" ".join(new), add_special_tokens=False)
        places = np.array([start for start, _ in found.offsets], np.int64)
        words_at = np.cumsum([0, *(len(word) + 1 for word in new)])
        return np.array(found.ids, "<u4"), np.searchsorted(places, words_at)


@functools.cache
def _tokenizer(path: str) -> WordTokenizer:
    """One tokenizer for all tasks of a Python worker, so that known words stay known."""
    return WordTokenizer(path)


def rare_tokens(documents: list[np.ndarray], salt: int) -> np.ndarray:
    """A token of each document. Two documents have the same one the more likely, the
    more of their tokens they share, rare ones above all.

    Tokens are weighed by how often these documents have them. Those that fewer than
    one in a hundred have come last, since hardly any document would meet another.
    """
    tokens = np.concatenate(documents)
    times = np.bincount(tokens)
    rarity = np.maximum(np.log(len(documents) / np.maximum(times, 1)), 0) ** 2 * (times > len(documents) / 100)
    chance = (words.mix(np.arange(len(times), dtype=np.uint64) + np.uint64(salt << 32)) >> np.uint64(11)) + 1.0
    order = np.argsort(-np.log(chance / 2.0**53) / np.maximum(rarity, 1e-9))
    rank = np.empty(len(order), np.int64)
    rank[order] = np.arange(len(order))
    starts = np.cumsum([0, *map(len, documents[:-1])])
    return order[np.minimum.reduceat(rank[tokens], starts)]


def portions(token: np.ndarray, second: np.ndarray, share: float) -> np.ndarray:
    """Divide the documents of frequent tokens into portions of about ``share`` of all:
    by their second token, and those that have both in common, such as copies, by
    their place."""

    def needed(keys: np.ndarray) -> np.ndarray:
        _, group, times = np.unique(keys, return_inverse=True, return_counts=True)
        return 1 + (times[group] / max(len(keys), LEAST_SAMPLE) / share).astype(np.int64)

    return (second + np.arange(len(token)) % needed(token << 32 | second)) % needed(token)


class LexicalIndex:
    """Inverted index of a shard with a BM25 weight for each token and document."""

    def __init__(self, documents: list[np.ndarray]):
        sizes = np.array([len(d) for d in documents])
        keys = np.concatenate(documents).astype(np.uint64) << np.uint64(32) | np.repeat(np.arange(len(sizes), dtype=np.uint64), sizes)
        keys, times = np.unique(keys, return_counts=True)
        token, self.document = (keys >> np.uint64(32)).astype(np.int64), (keys & np.uint64(0xFFFFFFFF)).astype(np.int64)
        self.first = np.searchsorted(token, np.arange(int(token[-1]) + 2))
        holders = np.diff(self.first)[token]
        # Tokens that most documents have weigh nothing.
        rarity = np.maximum(np.log((len(sizes) - holders + 0.5) / (holders + 0.5)), 0)
        length = 1 - LENGTH_EFFECT + LENGTH_EFFECT * sizes[self.document] / sizes.mean()
        self.weight = rarity * times * (SATURATION + 1) / (times + SATURATION * length)
        useful = self.weight > 0
        self.first = np.concatenate([[0], np.cumsum(useful)])[self.first]
        self.document, self.weight = self.document[useful], self.weight[useful]
        self.size = len(sizes)

    def scores(self, tokens: np.ndarray) -> np.ndarray:
        """How well each document matches the distinct tokens of another."""
        tokens = np.flatnonzero(np.bincount(tokens, minlength=len(self.first) - 1))
        first, count = self.first[tokens], self.first[tokens + 1] - self.first[tokens]
        entry = np.arange(count.sum()) + np.repeat(first - (np.cumsum(count) - count), count)
        return np.bincount(self.document[entry], self.weight[entry], minlength=self.size)


class Packer:
    """Fills windows one after the other; the open one goes on into the next shard."""

    def __init__(self, capacity: int, first_sequence: int):
        self.capacity, self.sequence = capacity, first_sequence
        self.filled, self.window = 0, []

    def add_shard(self, names: list, documents: list[np.ndarray]) -> Iterator[tuple]:
        """The pieces of every window that the documents fill."""
        index, unused, order = LexicalIndex(documents), np.ones(len(documents), bool), [0]
        while order:
            now = order.pop()
            unused[now] = False
            tokens, start, full = documents[now], 0, False
            while start < len(tokens):
                part = tokens[start : start + self.capacity - self.filled]
                self.window.append((names[now], start, part, len(tokens)))
                start, self.filled = start + len(part), self.filled + len(part)
                if self.filled == self.capacity:
                    yield from self._close(self.capacity)
                    full = True
            if full or not order:
                # The document that the new window begins with is its seed.
                free = np.flatnonzero(unused)
                order = free[np.lexsort([-free, index.scores(tokens)[free]])].tolist()

    def finish(self) -> Iterator[tuple]:
        """Cut what is left into sequences of a power of two, which need no padding."""
        while self.filled:
            yield from self._close(1 << self.filled.bit_length() - 1)

    def _close(self, size: int) -> Iterator[tuple]:
        """Put out the first ``size`` tokens of the window as one sequence."""
        offset, rest = 0, []
        for name, start, part, total in self.window:
            taken = part[: size - offset]
            if len(taken):
                yield name, start, taken, total, self.sequence, offset
                offset += len(taken)
            if len(taken) < len(part):
                rest.append((name, start + len(taken), part[len(taken) :], total))
        self.window, self.filled, self.sequence = rest, self.filled - size, self.sequence + 1


def _tokenize(tokenizer_path: str, share: float):
    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = _tokenizer(tokenizer_path)
        for part in words.text_slices(batches):
            documents = tokenizer.encode(part.column("text"))
            token, second = rare_tokens(documents, 0), rare_tokens(documents, 1)
            portion = portions(token, second, share)
            ids = pa.array([x.tobytes() for x in documents], pa.binary())
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), ids, *map(pa.array, (token, portion, second))], ["doc_id", "ids", "token", "portion", "second"])

    return tokenize


def _pack(capacity: int, names: pa.DataType):
    def batch(pieces: list[tuple]) -> pa.RecordBatch:
        name, start, ids, total, sequence, offset = zip(*pieces)
        longs = (pa.array(x, pa.int64()) for x in (start, map(len, ids), total, sequence, offset))
        start, length, total, sequence, offset = longs
        columns = [pa.array(name, names), start, length, pa.array([x.tobytes() for x in ids], pa.binary()), total, sequence, offset]
        return pa.RecordBatch.from_arrays(columns, ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"])

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = Packer(capacity, TaskContext.get().partitionId() * TASK_SEQUENCES)
        for part in words.text_slices(batches, "ids"):
            documents = [np.frombuffer(ids, "<u4") for ids in part.column("ids").to_pylist()]
            pieces = list(packer.add_shard(part.column("doc_id").to_pylist(), documents))
            if pieces:
                yield batch(pieces)
        if pieces := list(packer.finish()):
            yield batch(pieces)

    return pack


def pack_documents(docs: DataFrame, tokenizer_path: str | None = None, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Pack the tokens of all documents into sequences of ``capacity``, a power of two.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. The tokenizer
    file (by default ``word_bpe_49k.json`` in the folder that TOKENIZER_DIR names)
    must be readable on every executor. A document is its ids and an end id; null
    and empty texts are the end id alone. Returns the pieces: ``doc_id``, ``start``
    (tokens of the document before it), ``length``, ``ids`` (unsigned 32-bit
    little-endian), ``doc_tokens``, ``sequence_id`` and ``offset`` in the sequence.

    Every token is in one piece, and sequences have no gaps. All are full but the
    last few of each task, whose lengths are smaller powers of two. Repeated rows
    are packed as often as they occur.
    """
    path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    texts = docs.select("doc_id", F.col("text").cast("string").alias("text"))
    longs = [T.StructField(c, T.LongType()) for c in ("start", "length", "doc_tokens", "sequence_id", "offset")]
    schema = T.StructType([docs.schema["doc_id"], *longs[:2], T.StructField("ids", T.BinaryType()), *longs[2:]])
    kind = {"bigint": pa.int64(), "int": pa.int32()}.get(docs.schema["doc_id"].dataType.simpleString(), pa.string())
    keys = [T.StructField(c, T.LongType()) for c in ("token", "portion", "second")]
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    share = min(LARGEST_SHARE, PORTION_BYTES / max(size, 1))
    tokenized = texts.mapInArrow(_tokenize(path, share), T.StructType([docs.schema["doc_id"], T.StructField("ids", T.BinaryType()), *keys]))
    related = tokenized.repartition("token", "portion").sortWithinPartitions("token", "portion", "second", "doc_id")
    return related.select("doc_id", "ids").mapInArrow(_pack(capacity, kind), schema)
