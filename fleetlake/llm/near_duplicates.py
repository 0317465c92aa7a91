"""Near-duplicate documents by a Hamming join of MinHash signatures.

A document's set of word shingles is reduced to a signature of ``CHUNKS *
CHUNK_SYMBOLS`` symbols of 16 bits, each equal in two documents with the
probability of their Jaccard similarity. Signatures are cut into chunks. By the
pigeonhole principle, two signatures that differ in fewer than ``CHUNKS *
(ALLOWED + 1)`` symbols have a chunk with at most ``ALLOWED`` = 1 errors. So each
chunk is indexed under the keys that leave out one symbol, and an equi-join on
these keys finds every such pair. Candidates are then compared on whole sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlake.llm import words
from fleetlake.llm.components import connected_components
from fleetlake.session import Workspace

CHUNKS = 8
CHUNK_SYMBOLS = 5
SYMBOLS = CHUNKS * CHUNK_SYMBOLS
# All pairs at this distance or less are found for certain, and others with a
# chance of 1 - 2e-5 at a similarity of 0.8.
SURE_DISTANCE = 2 * CHUNKS - 1
# Two sets of similarity 0.8 differ in more symbols than this once in a million.
LARGEST_DISTANCE = 22
# Groups are compared in blocks of about this many shingles.
BLOCK_SHINGLES = 50_000

_WEIGHTS = words.byte_weights(words.WHITE_SPACE, lower=True)
_FACTORS = words.mix(np.arange(1, SYMBOLS + 1, dtype=np.uint64)) | np.uint64(1)


def shingles(column: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Shingle hashes of all texts in order, repeats included, and each text's
    bounds in them. Texts of fewer words than ``size`` have their whole sequence
    as the only shingle, those without words have none."""
    split = words.split_words(column, _WEIGHTS)
    counts = split.counts
    hashes = words.window_hashes(split.hashes, size)
    short = (counts > 0) & (counts < size)
    hashes[split.rows[:-1][short]] = words.sequence_hashes(split)[short]
    keep = split.first_words(size)
    keep[split.rows[:-1][short]] = True
    sizes = np.where(short, 1, np.maximum(counts - size + 1, 0))
    return hashes[keep], np.concatenate([[0], np.cumsum(sizes)])


def _profiles(size: int):
    """Per document: the size of its set, two sums that identify the set, and the signature."""

    def profile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in words.text_slices(batches):
            hashes, bounds = shingles(part.column("text"), size)
            full = np.flatnonzero(np.diff(bounds))
            count = np.zeros(part.num_rows, np.int64)
            sums = np.zeros((2, part.num_rows), np.uint64)
            for i in full:
                own = np.sort(hashes[bounds[i] : bounds[i + 1]])
                own = own[np.concatenate([[True], own[1:] != own[:-1]])]
                count[i] = len(own)
                sums[0, i] = own.sum()
                sums[1, i] = (own * (own >> np.uint64(32))).sum()
            signature = np.zeros((part.num_rows, SYMBOLS), ">u2")
            if len(full):
                for k, factor in enumerate(_FACTORS):
                    lowest = np.minimum.reduceat(hashes * factor, bounds[full])
                    signature[full, k] = words.mix(lowest) >> np.uint64(48)
            raw = pa.py_buffer(signature.tobytes())
            yield pa.RecordBatch.from_arrays(
                [
                    part.column("doc_id"),
                    pa.array(count),
                    pa.array(sums[0].view(np.int64)),
                    pa.array(sums[1].view(np.int64)),
                    pa.FixedSizeBinaryArray.from_buffers(pa.binary(2 * SYMBOLS), part.num_rows, [None, raw]).cast(pa.binary()),
                ],
                ["doc_id", "n_shingles", "set_a", "set_b", "signature"],
            )

    return profile


def _sets(size: int):
    """Whole shingle sets."""

    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in words.text_slices(batches):
            hashes, bounds = shingles(part.column("text"), size)
            own = [np.unique(hashes[a:b]).view(np.int64) for a, b in zip(bounds[:-1], bounds[1:])]
            ends = np.concatenate([[0], np.cumsum([len(x) for x in own])]).astype(np.int32)
            values = np.concatenate(own) if own else np.zeros(0, np.int64)
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.ListArray.from_arrays(ends, values)], ["id", "shingles"])

    return collect


def _keys(signature: Column) -> Column:
    """Each chunk without each of its symbols."""
    width = 2 * CHUNK_SYMBOLS
    keys = []
    for chunk in range(CHUNKS):
        for out in range(CHUNK_SYMBOLS):
            first = chunk * width + 1
            head = F.substring(signature, first, 2 * out)
            tail = F.substring(signature, first + 2 * out + 2, width - 2 * out - 2)
            keys.append(F.xxhash64(F.lit(chunk * CHUNK_SYMBOLS + out), head, tail))
    return F.array(*keys)


def _near(a: str, b: str) -> Column:
    """Whether two signatures are within the largest distance."""
    same = [(F.substring(a, 2 * k + 1, 2) == F.substring(b, 2 * k + 1, 2)).cast("int") for k in range(SYMBOLS)]
    return sum(same[1:], same[0]) >= SYMBOLS - LARGEST_DISTANCE


def near_duplicates(docs: DataFrame, shingle_words: int = 5, similarity: float = 0.8) -> DataFrame:
    """Group documents whose sets of word shingles have a Jaccard similarity of at
    least ``similarity`` (0.8 or more), directly or through others.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. A-Z count
    as a-z, and words are runs without ASCII white space. Returns ``doc_id``,
    ``n_shingles``, ``component_id`` (the smallest doc_id of the group) and
    ``kept`` (whether the document is that one), one row for each row of ``docs``.
    Documents without words, null texts included, are groups of their own. Rows
    with the same doc_id count as linked; rows without one are kept, in no group.
    """
    if not 0.8 <= similarity <= 1:
        raise ValueError("signatures are laid out for a similarity of 0.8 or more")
    work = Workspace(docs.sparkSession, "near-duplicates")
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    schema = "doc_id long, n_shingles long, set_a long, set_b long, signature binary"
    profiles = work.store(docs.mapInArrow(_profiles(shingle_words), schema), "profiles")

    # Copies share one set, which is searched once, under its smallest doc_id.
    same_set = ["n_shingles", "set_a", "set_b"]
    linkable = profiles.where("n_shingles > 0 AND doc_id IS NOT NULL")
    sets = linkable.groupBy(*same_set).agg(F.min("doc_id").alias("id"), F.first("signature").alias("signature"))
    sets = work.store(sets.select("id", "n_shingles", "signature").dropDuplicates(["id", "n_shingles", "signature"]), "sets")
    entries = sets.select("id", F.explode(_keys(F.col("signature"))).alias("key"))
    buckets = entries.groupBy("key").agg(F.min("id").alias("head"), F.max("id").alias("last")).where("head < last")
    members = work.store(entries.join(buckets.select("key", "head"), "key"), "members")

    # First each bucket's members are compared with its head only. That joins
    # most groups of near copies without forming all of their pairs.
    heads = members.where("id > head").select(F.col("head").alias("a"), F.col("id").alias("b")).distinct()
    links = _confirmed(heads, sets, docs, shingle_words, similarity, work, "heads")
    groups = connected_components(links, work, "first")

    # Then every member that is not in its head's group is compared with all groups
    # it shares a bucket with, so that no link between two groups is lost.
    head_groups = groups.select(F.col("id").alias("head"), F.col("component").alias("head_component"))
    grouped = members.join(groups, "id", "left").join(head_groups, "head", "left")
    grouped = grouped.select("key", "id", F.col("component").alias("linked"), F.coalesce("component", "id").alias("component"), F.coalesce("head_component", "head").alias("near"))
    more = _links_between(work.store(grouped, "grouped"), sets, docs, shingle_words, similarity, work)
    components = connected_components(links.union(more), work, "last")

    by_set = linkable.groupBy(*same_set).agg(F.min("doc_id").alias("id"))
    by_set = by_set.join(components, "id", "left").select(*same_set, F.coalesce("component", "id").alias("component_id"))
    return profiles.join(by_set, same_set, "left").select(
        "doc_id",
        "n_shingles",
        F.when(F.col("n_shingles") > 0, F.when(F.col("doc_id").isNotNull(), F.col("component_id"))).otherwise(F.col("doc_id")).alias("component_id"),
    ).withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))


def _confirmed(pairs: DataFrame, sets: DataFrame, docs: DataFrame, size: int, similarity: float, work: Workspace, name: str) -> DataFrame:
    """The pairs whose whole sets are similar enough."""
    side = lambda c: sets.select(F.col("id").alias(c), F.col("n_shingles").alias(f"n_{c}"), F.col("signature").alias(f"s_{c}"))
    # Sets too different in size cannot be similar.
    fits = F.least("n_a", "n_b") >= similarity * F.greatest("n_a", "n_b") - 1e-9
    near = pairs.join(side("a"), "a").join(side("b"), "b").where(fits & _near("s_a", "s_b")).select("a", "b")
    near = work.store(near, f"{name}-near")
    asked = near.select(F.col("a").alias("doc_id")).union(near.select("b")).distinct()
    whole = work.store(_whole_sets(docs, asked, size), f"{name}-sets")
    both = (
        near.join(whole.select(F.col("id").alias("a"), F.col("shingles").alias("of_a")), "a")
        .join(whole.select(F.col("id").alias("b"), F.col("shingles").alias("of_b")), "b")
        .withColumn("shared", F.size(F.array_intersect("of_a", "of_b")))
    )
    union = F.size("of_a") + F.size("of_b") - F.col("shared")
    links = work.store(both.where(F.round(100 * F.lit(similarity)).cast("long") * union <= 100 * F.col("shared")).select("a", "b").distinct(), f"{name}-links")
    work.drop(f"{name}-near", f"{name}-sets")
    return links


def _whole_sets(docs: DataFrame, asked: DataFrame, size: int) -> DataFrame:
    """Whole shingle sets of some documents. Their number grows with the corpus, so
    they are matched by a sort-merge join at every size and never broadcast."""
    return docs.join(asked.hint("merge"), "doc_id", "left_semi").mapInArrow(_sets(size), "id long, shingles array<long>")


def _links_between(grouped: DataFrame, sets: DataFrame, docs: DataFrame, size: int, similarity: float, work: Workspace) -> DataFrame:
    """Links between different groups that share a bucket, one at least for each
    document and group that have any.

    Documents without a link so far are filed with a group near them. Files are cut
    into blocks of bounded size, and blocks are compared as a whole: only links
    leave a task, never the pairs that were looked at.
    """
    files = grouped.groupBy("id").agg(F.first("component").alias("component"), F.coalesce(F.first("linked"), F.min("near")).alias("file"))
    files = work.store(files.join(sets.groupBy("id").agg(F.max("n_shingles").alias("n")), "id"), "files")
    apart = grouped.where("component <> near").select("key", F.col("id").alias("asked_id"))
    present = grouped.join(apart.select("key").distinct(), "key", "left_semi").join(files.select("id", "file"), "id").select("key", "file").distinct()
    asked = work.store(apart.join(present, "key").select(F.col("asked_id").alias("id"), F.col("file").alias("asked_file")).distinct(), "asked")

    met = asked.select(F.col("asked_file").alias("file")).distinct()
    wanted = files.join(met, "file", "left_semi").select("id").union(asked.select("id")).distinct()
    whole = _whole_sets(docs, wanted.withColumnRenamed("id", "doc_id"), size)
    whole = work.store(whole.join(files, "id"), "files-sets")

    def blocks(rows: DataFrame, name: str) -> DataFrame:
        counts = rows.groupBy("file").agg(F.ceil(F.sum("n") / BLOCK_SHINGLES).alias("blocks"))
        rows = rows.join(counts, "file").withColumn("block", F.pmod(F.xxhash64("id"), "blocks"))
        return rows.groupBy("file", "block").agg(F.collect_list(F.struct("id", "component", "shingles")).alias(name)).drop("block")

    sought = whole.drop("file").join(asked, "id").withColumnRenamed("asked_file", "file")
    pairs = blocks(sought, "asked").join(blocks(whole.join(met, "file", "left_semi"), "held"), "file")
    return work.store(pairs.select("asked", "held").mapInArrow(_compare(round(100 * similarity)), "a long, b long"), "links-between")


def _compare(percent: int):
    def unpack(column: pa.ListArray, row: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        ids, components, shingles = column.slice(row, 1).flatten().flatten()
        sizes = shingles.value_lengths().to_numpy()
        return ids.to_numpy(), components.to_numpy(), shingles.flatten().to_numpy(), np.concatenate([[0], np.cumsum(sizes)])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in batches:
            a, b = [], []
            for row in range(part.num_rows):
                asked, own, sought, bounds = unpack(part.column("asked"), row)
                held, groups, values, ends = unpack(part.column("held"), row)
                names, codes = np.unique(values, return_inverse=True)
                for k, name in enumerate(asked):
                    mine = sought[bounds[k] : bounds[k + 1]]
                    at = np.searchsorted(names, mine)
                    at = at[names[np.minimum(at, len(names) - 1)] == mine]
                    has = np.zeros(len(names), np.int32)
                    has[at] = 1
                    shared = np.add.reduceat(has[codes], ends[:-1])
                    near = 100 * shared >= percent * (len(mine) + np.diff(ends) - shared)
                    near = np.flatnonzero(near & (groups != own[k]))
                    # One link is enough to join the document with a group.
                    near = near[np.unique(groups[near], return_index=True)[1]]
                    a += [name] * len(near)
                    b += held[near].tolist()
            yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["a", "b"])

    return compare
