"""Likelihood of texts under a hidden Markov model of the whole corpus.

Latent states emit word classes, and a class emits its words by their counts in
the corpus. The class of a word is its ending, so that rare and unseen words tell
about the state as well. Every step of Baum-Welch training sums the expected
counts of all training texts across the cluster; a text is scored by the scaled
forward recursion over all of its tokens.

The states' tables have a fixed number of classes and travel to every task. Word
counts grow with the corpus: the most frequent words, whose number is bounded,
travel with the tables, and all others meet the texts in a join.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetlake.llm import words
from fleetlake.session import Workspace

STATES = 8
CLASSES = 1 << 16
ENDING_BYTES = 4
STEPS = 4
# Texts are cut into pieces of this many tokens for training, never for scoring.
PIECE_TOKENS = 256
# Tokens' worth of the corpus-wide distribution that each state starts from.
PRIOR_TOKENS = 1000.0
FREQUENT_WORDS = 1 << 20
MERGED_WORDS = 1 << 20

_WEIGHTS = words.byte_weights(words.WHITE_SPACE, lower=True)
_LOWER = np.arange(256, dtype=np.uint64)
_LOWER[0x41:0x5B] += np.uint64(0x20)
_END = np.uint64(1)
_END_CLASS = 0


def _tokens(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash and class of all tokens (words, then one end per text), and the bounds
    of each text in them."""
    split = words.split_words(column, _WEIGHTS)
    ending = np.zeros(len(split.starts), np.uint64)
    for back in range(1, ENDING_BYTES + 1):
        at = split.ends - back
        ending = (ending << np.uint64(8)) | np.where(at >= split.starts, _LOWER[split.data[np.maximum(at, 0)]], np.uint64(0))
    bounds = split.rows + np.arange(len(split.rows))
    hashes = np.full(bounds[-1], _END, np.uint64)
    classes = np.full(bounds[-1], _END_CLASS, np.int64)
    place = np.arange(len(ending)) + split.row_of_word()
    hashes[place] = split.hashes
    classes[place] = (words.mix(ending) % np.uint64(CLASSES - 1)).astype(np.int64) + 1
    return hashes, classes, bounds


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts of each word, merged over many slices before they leave the task."""

    def merged(parts: list[tuple]) -> tuple:
        hashes, classes, counts = (np.concatenate(x) for x in zip(*parts))
        own, first, which = np.unique(hashes, return_index=True, return_inverse=True)
        return own, classes[first], np.bincount(which, counts, len(own)).astype(np.int64)

    def batch(part: tuple) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(part[0].view(np.int64)), pa.array(part[1].astype(np.int32)), pa.array(part[2])], ["word", "class", "n"])

    parts = []
    for part in words.text_slices(batches):
        hashes, classes, _ = _tokens(part.column("text"))
        parts.append(merged([(hashes, classes, np.ones(len(hashes)))]))
        if sum(len(p[0]) for p in parts) > MERGED_WORDS:
            parts = [merged(parts)]
            if len(parts[0][0]) > MERGED_WORDS // 2:
                yield batch(parts.pop())
    if parts:
        yield batch(merged(parts))


@dataclass
class MarkovModel:
    """``start`` of each state, ``move`` between states and ``emit`` of each class by state."""

    start: np.ndarray
    move: np.ndarray
    emit: np.ndarray

    @classmethod
    def initial(cls, mass: np.ndarray, states: int) -> MarkovModel:
        """States that tend to stay, each with the corpus-wide distribution of
        classes, tilted by a hash so that training can tell them apart."""
        tilt = words.mix(np.arange(mass.size * states, dtype=np.uint64)).reshape(mass.size, states) / 2.0**64 + 0.5
        move = np.full((states, states), 0.1 / max(states - 1, 1))
        np.fill_diagonal(move, 0.9)
        emit = mass[:, None] * tilt
        return cls(np.full(states, 1 / states), move / move.sum(1, keepdims=True), emit / emit.sum(0))

    @classmethod
    def from_counts(cls, start: np.ndarray, move: np.ndarray, emit: np.ndarray, mass: np.ndarray) -> MarkovModel:
        emit = emit + PRIOR_TOKENS * (mass / mass.sum())[:, None]
        start, move = start + 1, move + 1
        return cls(start / start.sum(), move / move.sum(1, keepdims=True), emit / emit.sum(0))

    def expected(self, classes: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Expected starts, moves and emissions over token runs, by the forward and
        backward recursions. Runs are handled side by side, the longest first."""
        sizes = np.diff(bounds)
        order = np.argsort(-sizes, kind="stable")
        first, sizes = bounds[:-1][order], sizes[order]
        longest, states = int(sizes[0]), len(self.start)
        move, emit = self.move.astype(np.float32), self.emit.astype(np.float32)
        active = np.searchsorted(-sizes, -np.arange(1, longest + 1), "right")
        seen = [emit[classes[first[:n] + t]] for t, n in enumerate(active)]
        ahead, scale = [], []
        for t, n in enumerate(active):
            now = (ahead[-1][:n] @ move if t else self.start.astype(np.float32)) * seen[t]
            scale.append(now.sum(1, keepdims=True))
            ahead.append(now / scale[-1])
        moves, emitted = np.zeros((states, states)), np.zeros((len(emit), states))
        back = np.ones((active[-1], states), np.float32)
        belief = np.empty((len(classes), states), np.float32)
        for t in range(longest - 1, -1, -1):
            n = active[t]
            back = np.concatenate([back, np.ones((n - len(back), states), np.float32)])
            belief[first[:n] + t] = ahead[t] * back
            if t:
                back = seen[t] * back / scale[t]
                moves += ahead[t - 1][:n].T @ back
                back = back @ move.T
        for k in range(states):
            emitted[:, k] = np.bincount(classes, belief[:, k], len(emit))
        return belief[first].sum(0), moves * self.move, emitted

    def log10_likelihood(self, classes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Exact likelihood of each run, by the scaled forward recursion."""
        sizes = np.diff(bounds)
        order = np.argsort(-sizes, kind="stable")
        first, sizes = bounds[:-1][order], sizes[order]
        total = np.zeros(len(sizes))
        ahead = np.broadcast_to(self.start, (len(sizes), len(self.start)))
        active = np.searchsorted(-sizes, -np.arange(1, int(sizes[0]) + 1), "right")
        for t, n in enumerate(active):
            now = (ahead[:n] @ self.move if t else ahead) * self.emit[classes[first[:n] + t]]
            scale = now.sum(1)
            total[:n] += np.log10(scale)
            ahead = now / scale[:, None]
        out = np.empty(len(sizes))
        out[order] = total
        return out


@dataclass
class CorpusModel:
    """A trained model with the word counts it needs."""

    states: MarkovModel
    mass: np.ndarray
    tokens: int
    words: int
    frequent: np.ndarray
    frequent_counts: np.ndarray
    counts: DataFrame


def _cut(bounds: np.ndarray, most: int) -> np.ndarray:
    """Bounds with further cuts, so that no run is longer than ``most``."""
    pieces = -(-np.diff(bounds) // most)
    inside = np.arange(pieces.sum()) - np.repeat(np.cumsum(pieces) - pieces, pieces)
    return np.append(np.repeat(bounds[:-1], pieces) + inside * most, bounds[-1])


def _expect(shared):
    """Expected counts of one task: a row per class, and one per state for moves and
    starts, under negative numbers."""

    def expect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model: MarkovModel = shared.value
        sums = None
        for part in words.text_slices(batches):
            _, classes, bounds = _tokens(part.column("text"))
            found = model.expected(classes, _cut(bounds, PIECE_TOKENS))
            sums = found if sums is None else tuple(a + b for a, b in zip(sums, found))
        if sums is not None:
            start, move, emit = sums
            used = np.flatnonzero(emit.any(1))
            number = np.concatenate([used, -1 - np.arange(len(move)), [-1 - len(move)]])
            values = np.concatenate([emit[used], move, start[None]])
            columns = [pa.array(number.astype(np.int32)), *(pa.array(np.ascontiguousarray(v)) for v in values.T)]
            yield pa.RecordBatch.from_arrays(columns, ["class", *(f"s{k}" for k in range(values.shape[1]))])

    return expect


def train_model(docs: DataFrame, states: int = STATES, steps: int = STEPS) -> CorpusModel:
    """Train on the whole ``text`` of every row of ``docs``. Null texts are empty
    ones: an end and no words. Without any rows all texts are equally unknown."""
    spark, work = docs.sparkSession, Workspace(docs.sparkSession, "language-model")
    texts = docs.select(F.col("text").cast("string").alias("text"))
    counts = texts.mapInArrow(_count_words, "word long, class int, n long").groupBy("word").agg(F.min("class").alias("class"), F.sum("n").alias("n"))
    counts = work.store(counts, "counts")
    total = counts.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("tokens"), F.count("*").alias("words")).first()
    # One more than the counts for each word, and one for all unknown words of a class.
    mass = np.ones(CLASSES)
    for row in counts.groupBy("class").agg(F.sum(F.col("n") + 1).alias("mass")).collect():
        mass[row["class"]] += row["mass"]

    # The lowest power of two that no more words reach than may travel to each task.
    sizes = counts.groupBy(F.floor(F.log2("n")).cast("int").alias("power")).count().orderBy(F.desc("power")).collect()
    room, power = FREQUENT_WORDS, 62
    for row in sizes:
        room -= row["count"]
        if room < 0:
            break
        power = row["power"]
    frequent = counts.where(F.col("n") >= F.lit(2**power)).select("word", "n").toArrow()
    hashes = frequent["word"].to_numpy().view(np.uint64)
    order = hashes.argsort()

    model = MarkovModel.initial(mass, states)
    fields = T.StructType([T.StructField("class", T.IntegerType()), *(T.StructField(f"s{k}", T.DoubleType()) for k in range(states))])
    for _ in range(steps if total.tokens else 0):
        shared = spark.sparkContext.broadcast(model)
        sums = texts.mapInArrow(_expect(shared), fields).groupBy("class").agg(*(F.sum(f"s{k}").alias(f"s{k}") for k in range(states))).toArrow()
        number, values = sums["class"].to_numpy(), np.stack([sums[f"s{k}"].to_numpy() for k in range(states)], 1)
        emit, rest = np.zeros((CLASSES, states)), np.zeros((states + 1, states))
        emit[number[number >= 0]] = values[number >= 0]
        rest[-1 - number[number < 0]] = values[number < 0]
        model = MarkovModel.from_counts(rest[-1], rest[:-1], emit, mass)
        shared.destroy()
    return CorpusModel(model, mass, int(total.tokens), int(total.words), hashes[order], frequent["n"].to_numpy()[order], counts)


def _score(shared, columns: list[str]):
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, mass, frequent, frequent_counts = shared.value
        class_part = -np.log10(mass)
        for part in words.text_slices(batches):
            hashes, classes, bounds = _tokens(part.column("text"))
            own, which = np.unique(hashes, return_inverse=True)
            at = np.minimum(np.searchsorted(frequent, own), max(len(frequent) - 1, 0))
            known = frequent[at] == own if len(frequent) else np.zeros(len(own), bool)
            word_part = np.where(known, np.log10(frequent_counts[at] + 1.0), 0) if len(frequent) else np.zeros(len(own))
            sums = lambda x: np.add.reduceat(x, bounds[:-1])
            found = known[which]
            rare_sizes = np.diff(bounds) - sums(found.astype(np.int64))
            rare = pa.ListArray.from_arrays(np.concatenate([[0], np.cumsum(rare_sizes)]).astype(np.int32), hashes[~found].view(np.int64))
            words_sum = sums(word_part[which])
            state_sum = model.log10_likelihood(classes, bounds) + sums(class_part[classes])
            out = [np.diff(bounds), np.diff(bounds) - rare_sizes, words_sum, state_sum]
            yield pa.RecordBatch.from_arrays(
                [*(part.column(c) for c in columns), *map(pa.array, out), rare],
                [*columns, "n_tokens", "n_frequent", "word_part", "state_part", "rare"],
            )

    return score


def score_texts(docs: DataFrame, model: CorpusModel) -> DataFrame:
    """Add to ``docs`` the log10 probability of each whole text.

    Adds ``n_tokens`` (words and one end), ``n_known`` (tokens seen in training),
    ``base_score`` (by word counts alone, with one added to each count) and
    ``score`` (by the hidden Markov model). ``text`` is left out. Null and empty
    texts are scored as an end alone. Repeated rows each get their scores. Columns
    of ``docs`` with the added names are replaced.
    """
    spark = docs.sparkSession
    work = Workspace(spark, "text-scores")
    added = ("n_tokens", "n_known", "base_score", "score")
    inner = ("n_frequent", "word_part", "state_part", "rare", "text_key")
    columns = [c for c in docs.columns if c not in (*added, *inner, "text")]
    shared = spark.sparkContext.broadcast((model.states, model.mass, model.frequent, model.frequent_counts))
    fields = [T.StructField("n_tokens", T.LongType()), T.StructField("n_frequent", T.LongType())]
    fields += [T.StructField("word_part", T.DoubleType()), T.StructField("state_part", T.DoubleType()), T.StructField("rare", T.ArrayType(T.LongType()))]
    schema = T.StructType([*(docs.schema[c] for c in columns), *fields])
    scored = docs.select(*columns, F.col("text").cast("string").alias("text")).mapInArrow(_score(shared, columns), schema)
    scored = work.store(scored.withColumn("text_key", F.monotonically_increasing_id()), "scored")
    rare = scored.select("text_key", F.explode("rare").alias("word")).join(model.counts, "word")
    rare = rare.groupBy("text_key").agg(F.count("*").alias("n_rare"), F.sum(F.log10(F.col("n") + 1)).alias("rare_part"))
    known = F.coalesce("rare_part", F.lit(0.0)) + F.col("word_part")
    return scored.join(rare, "text_key", "left").select(
        *columns,
        "n_tokens",
        (F.col("n_frequent") + F.coalesce("n_rare", F.lit(0))).alias("n_known"),
        (known - F.col("n_tokens") * F.log10(F.lit(float(model.tokens + model.words + 1)))).alias("base_score"),
        (known + F.col("state_part")).alias("score"),
    )
