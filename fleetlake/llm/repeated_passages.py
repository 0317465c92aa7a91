"""Repeated passages across all documents, by relative Lempel-Ziv factors.

Every document is parsed against reference blocks of earlier text. A block is
indexed by the windows of ``window`` words that start in it; a document position
whose window is in a block begins a factor, which runs on as long as the
following windows are found too. Windows that straddle the end of a factor are
looked up like all others, so no repeat is lost between two factors.

To hold this at scale, a document meets only the blocks that can match it. Each
window is named by its smallest hash of ``ANCHOR_WORDS`` words, its anchor.
Equal windows have equal anchors, so anchors that occur once in the corpus are
dropped, and the rest decide which block a window belongs to. A document is
first parsed against the slice of documents it is read with; only windows new to
the slice travel, which keeps a passage shared by very many documents small.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlake.llm import words
from fleetlake.session import Workspace

ANCHOR_WORDS = 6

_WEIGHTS = words.byte_weights(words.WHITE_SPACE, lower=False)
_PIECES = "anchor long, doc_id long, digest long, first int, stop int, windows array<long>"


def _slide(values: np.ndarray, width: int, pick) -> np.ndarray:
    """``pick`` (minimum or maximum) of the ``width`` values from each one on."""
    out, reach = values.copy(), 1
    while reach < width:
        step = min(reach, width - reach)
        if step < len(out):
            out[:-step] = pick(out[:-step], out[step:])
        reach += step
    return out


def _anchors(split: words.Words, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Each window's anchor, and whether a full window starts at each word."""
    short = words.window_hashes(split.hashes, ANCHOR_WORDS)
    return _slide(short, window - ANCHOR_WORDS + 1, np.minimum), split.first_words(window)


def _places(ids: np.ndarray, digests: np.ndarray, begins: np.ndarray) -> np.ndarray:
    """A value for each place in the corpus, equal only for repeats of one row."""
    return words.mix(words.mix(ids.view(np.uint64)) ^ digests.view(np.uint64)) + begins.astype(np.uint64)


def _lists(values: np.ndarray, sizes: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32), values)


def _profile(window: int):
    """Per document: words, a hash of the whole sequence, and its anchors."""

    def profile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in words.text_slices(batches):
            split = words.split_words(part.column("text"), _WEIGHTS)
            anchor, full = _anchors(split, window)
            short = words.window_hashes(split.hashes, ANCHOR_WORDS)
            # A place is an anchor if one of the windows over it has no smaller hash.
            reach = window - ANCHOR_WORDS + 1
            most = _slide(np.where(full, anchor, np.uint64(0))[::-1], reach, np.maximum)[::-1]
            chosen = (short == most) & split.first_words(ANCHOR_WORDS)
            counts = np.concatenate([[0], np.cumsum(chosen)])
            yield pa.RecordBatch.from_arrays(
                [
                    part.column("doc_id"),
                    part.column("digest"),
                    pa.array(split.counts.astype(np.int64)),
                    pa.array(words.sequence_hashes(split).view(np.int64)),
                    _lists(short[chosen].view(np.int64), np.diff(counts[split.rows])),
                ],
                ["doc_id", "digest", "n_words", "sequence", "anchors"],
            )

    return profile


def _runs(joined: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and last position (exclusive) of runs; ``joined`` says which
    positions continue the one before."""
    first = np.flatnonzero(~joined)
    return first, np.concatenate([first[1:], [len(joined)]]) if len(first) else first


def _pieces(window: int):
    """Parse each document against its own slice. Factors found there come out
    without windows; windows new to the slice come out by anchor."""

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in words.text_slices(batches):
            split = words.split_words(part.column("text"), _WEIGHTS)
            anchor, full = _anchors(split, window)
            row = split.row_of_word()
            repeated = np.zeros(len(anchor), bool)
            lists = part.column("repeated")
            flat, bounds = lists.flatten().to_numpy(zero_copy_only=False).view(np.uint64), np.concatenate([[0], np.cumsum(lists.value_lengths().fill_null(0).to_numpy())])
            for i in np.flatnonzero(np.diff(bounds)):
                own = slice(split.rows[i], split.rows[i + 1])
                repeated[own] = np.isin(anchor[own], flat[bounds[i] : bounds[i + 1]])
            at = np.flatnonzero(repeated & full)
            if not len(at):
                continue
            ids, digests = part.column("doc_id").to_numpy(), part.column("digest").to_numpy()
            hashes = words.window_hashes(split.hashes, window)[at]
            begins = at - split.rows[row[at]]
            places = _places(ids[row[at]], digests[row[at]], begins)
            order = np.lexsort([begins, digests[row[at]], ids[row[at]]])
            _, head, which = np.unique(hashes[order], return_index=True, return_inverse=True)
            fresh = np.empty(len(at), bool)
            fresh[order] = places[order] == places[order][head][which]
            joined = np.concatenate([[False], (np.diff(at) == 1) & (row[at[1:]] == row[at[:-1]]) & (fresh[1:] == fresh[:-1]) & (~fresh[1:] | (anchor[at[1:]] == anchor[at[:-1]]))])
            first, stop = _runs(joined)
            new, owner = fresh[first], row[at[first]]
            begin = (at[first] - split.rows[owner]).astype(np.int32)
            sizes = np.where(new, stop - first, 0)
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(anchor[at[first]].view(np.int64), mask=~new),
                    pa.array(ids[owner]),
                    pa.array(digests[owner]),
                    pa.array(begin),
                    pa.array((begin + (stop - first) + window - 1).astype(np.int32)),
                    _lists(hashes[np.repeat(new, stop - first)].view(np.int64), sizes),
                ],
                ["anchor", "doc_id", "digest", "first", "stop", "windows"],
            )

    return parse


def _factors(window: int):
    """Parse pieces, in the order of their text within each anchor, against all
    earlier ones of the reference block."""

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, seen, seen_places = None, np.zeros(0, np.int64), np.zeros(0, np.uint64)
        for part in batches:
            if not part.num_rows:
                continue
            anchor = part.column("anchor").to_numpy()
            lists = part.column("windows")
            sizes = lists.value_lengths().to_numpy()
            hashes = lists.flatten().to_numpy()
            row = np.repeat(np.arange(part.num_rows), sizes)
            offset = np.concatenate([[0], np.cumsum(sizes)])
            begins = part.column("first").to_numpy()[row] + np.arange(len(hashes)) - offset[row]
            places = _places(part.column("doc_id").to_numpy()[row], part.column("digest").to_numpy()[row], begins)
            # The index of the last anchor goes on where this batch starts with it.
            carried = len(seen) if anchor[0] == last else 0
            known, places = np.concatenate([seen[:carried], hashes]), np.concatenate([seen_places[:carried], places])
            _, head, which = np.unique(known, return_index=True, return_inverse=True)
            old = (places != places[head][which])[carried:]
            own = head[(head < carried) & (anchor[0] == anchor[-1]) | (head >= carried) & (anchor[row[np.maximum(head - carried, 0)]] == anchor[-1])]
            seen, seen_places = known[own], places[own]
            last = anchor[-1]
            at = np.flatnonzero(old)
            if not len(at):
                continue
            first, stop = _runs(np.concatenate([[False], (np.diff(at) == 1) & (row[at[1:]] == row[at[:-1]])]))
            owner = row[at[first]]
            begin = begins[at[first]]
            yield pa.RecordBatch.from_arrays(
                [
                    part.column("doc_id").take(pa.array(owner)),
                    part.column("digest").take(pa.array(owner)),
                    pa.array(begin.astype(np.int32)),
                    pa.array((begin + (stop - first) + window - 1).astype(np.int32)),
                ],
                ["doc_id", "digest", "first", "stop"],
            )

    return parse


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Remove the words that factors cover; kept words are joined by a space."""
    for part in words.text_slices(batches):
        split = words.split_words(part.column("text"), _WEIGHTS)
        removed, texts = np.zeros(part.num_rows, np.int64), []
        for i, spans in enumerate(part.column("spans").to_pylist()):
            begin, end = split.rows[i], split.rows[i + 1]
            keep = np.ones(end - begin, bool)
            for span in spans or ():
                keep[span["first"] : span["stop"]] = False
            removed[i] = len(keep) - keep.sum()
            own = split.data[split.bounds[i] : split.bounds[i + 1]].tobytes().split()
            texts.append(b" ".join(w for w, k in zip(own, keep) if k) if removed[i] else b" ".join(own))
        yield pa.RecordBatch.from_arrays(
            [part.column("doc_id"), pa.array(split.counts.astype(np.int64)), pa.array(removed), pa.array(texts, pa.binary()).cast(pa.string())],
            ["doc_id", "n_words", "n_removed", "text"],
        )


def remove_repeated_passages(docs: DataFrame, window: int = 20) -> DataFrame:
    """Remove every word covered by ``window`` consecutive words that also occur
    earlier: in a document of smaller doc_id, or before in the same one.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Words are
    runs without ASCII white space, compared as they are. Returns ``doc_id``,
    ``n_words``, ``n_removed`` and ``text`` (the kept words, joined by one space),
    one row for each row of ``docs``. All windows are judged on the input. Null
    texts have no words. Rows that repeat both doc_id and text are one document
    and come out alike; rows with equal doc_id and different texts are ordered by
    a hash of the text. Rows without doc_id are returned whole.
    """
    if window < 2 * ANCHOR_WORDS:
        raise ValueError(f"a window needs at least {2 * ANCHOR_WORDS} words")
    work = Workspace(docs.sparkSession, "repeated-passages")
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    docs = docs.withColumn("digest", F.xxhash64("text"))
    named = ["doc_id", "digest"]
    profile = docs.where("doc_id IS NOT NULL").mapInArrow(_profile(window), "doc_id long, digest long, n_words long, sequence long, anchors array<long>")
    profile = work.store(profile, "profile")

    # A copy is one factor over the whole document. It is no reference, since the
    # first copy has all of its windows.
    long = profile.where(F.col("n_words") >= window)
    first_copy = long.groupBy("sequence", "n_words").agg(F.min(F.struct(*named)).alias("original"))
    roles = long.select(*named, "sequence", "n_words", "anchors").join(first_copy, ["sequence", "n_words"])
    is_first = F.struct(*named) == F.col("original")
    copies = roles.where(~is_first).select(*named, F.lit(0).alias("first"), F.col("n_words").cast("int").alias("stop"))
    anchors = work.store(roles.where(is_first).dropDuplicates(named).select(*named, F.explode("anchors").alias("anchor")), "anchors")

    repeated = anchors.groupBy("anchor").agg(F.count("*").alias("times")).where("times > 1").select("anchor")
    suspects = anchors.join(repeated, "anchor").groupBy(*named).agg(F.collect_set("anchor").alias("repeated"))
    pieces = work.store(docs.join(suspects, named).select(*named, "text", "repeated").mapInArrow(_pieces(window), _PIECES), "pieces")
    blocks = pieces.where("anchor IS NOT NULL").repartition("anchor").sortWithinPartitions("anchor", "doc_id", "digest", "first")
    factors = blocks.mapInArrow(_factors(window), "doc_id long, digest long, first int, stop int")
    local = pieces.where("anchor IS NULL").select(*named, "first", "stop")
    spans = factors.union(local).union(copies).groupBy(*named).agg(F.collect_set(F.struct("first", "stop")).alias("spans"))
    return docs.join(spans, named, "left").select("doc_id", "text", "spans").mapInArrow(_cut, "doc_id long, n_words long, n_removed long, text string")
