"""Removal of line blocks that an earlier document already has.

Documents that overlap are found through the hashes of short runs of lines, just
long enough to be deleted: every shared run proposes the earliest document that
has it, so a run costs one pair per document however common it is, and each line
of a shared block is in a run that lies in the block. Each pair is aligned with a patience diff: lines that occur
once on either side anchor the alignment, in their longest common order, and
equal neighbours extend it. A diff places each line once and in order; what it
leaves, because a text repeats or moves it, is looked up by runs. All blocks found
are deleted from the later document.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlake.llm import words
from fleetlake.session import Workspace

_WEIGHTS = words.byte_weights(b"\n", lower=False)
_BASE = 0xD6E8FEB86659FD93


def _ordered_anchors(earlier: list[int], later: list[int], a: int, a_end: int, b: int, b_end: int) -> list[tuple[int, int]]:
    """Lines unique in both ranges, in their longest common order."""
    once = {line for line, n in Counter(earlier[a:a_end]).items() if n == 1}
    once &= {line for line, n in Counter(later[b:b_end]).items() if n == 1}
    if not once:
        return []
    place = {line: i for i, line in enumerate(earlier[a:a_end], a) if line in once}
    tops: list[int] = []
    piles: list[tuple[int, int, int]] = []
    chain: list[int] = []
    for j in range(b, b_end):
        if later[j] in once:
            i = place[later[j]]
            pile = bisect_left(tops, i)
            piles.append((i, j, chain[pile - 1] if pile else -1))
            tops[pile : pile + 1] = [i]
            chain[pile : pile + 1] = [len(piles) - 1]
    found, k = [], chain[-1]
    while k >= 0:
        i, j, k = piles[k]
        found.append((i, j))
    return found[::-1]


def align(earlier: list[int], later: list[int]) -> list[tuple[int, int, int]]:
    """Common blocks of a patience diff: (place in earlier, place in later, lines)."""
    same, ranges = [], [(0, len(earlier), 0, len(later))]
    while ranges:
        a, a_end, b, b_end = ranges.pop()
        while a < a_end and b < b_end and earlier[a] == later[b]:
            same.append((a, b))
            a, b = a + 1, b + 1
        while a < a_end and b < b_end and earlier[a_end - 1] == later[b_end - 1]:
            a_end, b_end = a_end - 1, b_end - 1
            same.append((a_end, b_end))
        if a == a_end or b == b_end:
            continue
        anchors = _ordered_anchors(earlier, later, a, a_end, b, b_end)
        for (i, j), (i_next, j_next) in zip(anchors, [*anchors[1:], (a_end, b_end)]):
            ranges.append((i, i_next, j, j_next))
        if anchors:
            ranges.append((a, anchors[0][0], b, anchors[0][1]))
    blocks: list[tuple[int, int, int]] = []
    for i, j in sorted(same):
        if blocks and (i, j) == (blocks[-1][0] + blocks[-1][2], blocks[-1][1] + blocks[-1][2]):
            blocks[-1] = (*blocks[-1][:2], blocks[-1][2] + 1)
        else:
            blocks.append((i, j, 1))
    return blocks


def shortest_runs(lines: np.ndarray, sizes: np.ndarray, rows: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash, first line and end of the shortest runs of ``least`` bytes from each line
    on and up to each line, within the texts that ``rows`` bounds.

    Of a block of ``least`` bytes that two texts share, both have the same runs, and
    these cover it: the run from its first line on, and those up to each line after.
    """
    n = len(lines)
    total = np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])
    text_first, text_stop = (np.repeat(bounds, np.diff(rows)) for bounds in (rows[:-1], rows[1:]))
    stop = np.searchsorted(total, total[:-1] + max(least, 1))
    first = np.searchsorted(total, total[1:] - max(least, 1), "right") - 1
    onward = np.flatnonzero(stop <= text_stop)
    upto = np.flatnonzero(first >= text_first)
    upto = upto[stop[first[upto]] != upto + 1]
    first, stop = np.concatenate([onward, first[upto]]), np.concatenate([stop[onward], upto + 1])
    powers, inverse = (np.multiply.accumulate(np.full(n, base, np.uint64)) for base in (_BASE, pow(_BASE, -1, 1 << 64)))
    prefix = np.concatenate([np.zeros(1, np.uint64), np.cumsum(lines.view(np.uint64) * powers)])
    return words.mix((prefix[stop] - prefix[first]) * inverse[first]).view(np.int64), first, stop


def unaligned_runs(earlier: list[int], later: list[int], sizes: list[int], aligned: list[tuple[int, int]], least: int) -> list[tuple[int, int]]:
    """Runs of ``later``, as (first line, end), that ``earlier`` has too, if the
    aligned blocks leave any line that both have."""
    left = set(range(len(later))).difference(*(range(*block) for block in aligned))
    if not left or {later[j] for j in left}.isdisjoint(earlier):
        return []
    # Runs with a line that only the earlier text has match nothing, whatever its size.
    size_of = dict(zip(later, sizes))
    known, _, _ = shortest_runs(np.array(earlier), np.array([size_of.get(line, 1) for line in earlier]), np.array([0, len(earlier)]), least)
    runs, first, stop = shortest_runs(np.array(later), np.array(sizes), np.array([0, len(later)]), least)
    both = np.isin(runs, known)
    return list(zip(first[both].tolist(), stop[both].tolist()))


def _line_table(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in words.text_slices(batches):
        split = words.split_words(part.column("text"), _WEIGHTS)
        bounds = split.rows.astype(np.int32)
        hashes = pa.ListArray.from_arrays(bounds, split.hashes.view(np.int64))
        sizes = pa.ListArray.from_arrays(bounds, (split.ends - split.starts).astype(np.int32))
        yield pa.RecordBatch.from_arrays([part.column("doc_id"), part.column("digest"), hashes, sizes], ["doc_id", "digest", "lines", "sizes"])


def _run_table(least: int):
    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in batches:
            lines, sizes = (part.column(c).flatten().to_numpy() for c in ("lines", "sizes"))
            rows = np.concatenate([[0], np.cumsum(part.column("lines").value_lengths().to_numpy())])
            hashes, first, _ = shortest_runs(lines, sizes, rows, least)
            text = np.searchsorted(rows, first, "right") - 1
            columns = [part.column(c).take(pa.array(text)) for c in ("doc_id", "digest")]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(hashes)], ["doc_id", "digest", "run"])

    return runs


def _blocks(least: int):
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in batches:
            row, first, stop = [], [], []
            for k, (earlier, later, sizes) in enumerate(zip(*(part.column(c).to_pylist() for c in ("earlier", "lines", "sizes")))):
                found = [(j, j + n) for _, j, n in align(earlier, later) if sum(sizes[j : j + n]) >= least]
                for j, end in found + unaligned_runs(earlier, later, sizes, found, least):
                    row.append(k)
                    first.append(j)
                    stop.append(end)
            taken = pa.array(row, pa.int64())
            columns = [part.column(c).take(taken) for c in ("doc_id", "digest")]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(first, pa.int32()), pa.array(stop, pa.int32())], ["doc_id", "digest", "first", "stop"])

    return compare


def _delete(columns: list[str]):
    def delete(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in words.text_slices(batches):
            split = words.split_words(part.column("text"), _WEIGHTS)
            texts, gone = part.column("text").to_pylist(), np.zeros(part.num_rows, np.int64)
            for i, blocks in enumerate(part.column("deleted_blocks").to_pylist()):
                if blocks:
                    keep = np.ones(split.counts[i], bool)
                    for block in blocks:
                        keep[block["first"] : block["stop"]] = False
                    gone[i] = len(keep) - keep.sum()
                    texts[i] = "\n".join(line for line, k in zip(filter(None, texts[i].split("\n")), keep) if k)
            kept = [part.column(c) for c in columns]
            yield pa.RecordBatch.from_arrays([*kept, pa.array(texts, pa.string()), pa.array(split.counts.astype(np.int64)), pa.array(gone)], [*columns, "text", "n_lines", "n_deleted"])

    return delete


def delete_repeated_lines(docs: DataFrame, least_bytes: int = 50) -> DataFrame:
    """Delete from each document the blocks of lines that an earlier one has.

    ``docs`` needs ``doc_id`` and ``text``. Returns its columns, ``text`` without
    the deleted lines, ``n_lines`` and ``n_deleted``; empty lines do not count and
    are dropped from texts that lose a block. An earlier document has a smaller
    doc_id. A block is deleted if its lines have ``least_bytes`` bytes together, so
    that short lines met by chance stay. Texts are compared as they came, so every
    block stays in the earliest document that has it.

    Copies lose all of their lines, unless they are shorter than ``least_bytes``.
    Null and empty texts have no lines. Rows with equal doc_id are never compared
    with each other, and rows without doc_id are returned whole. Columns of
    ``docs`` with the added names are replaced.
    """
    work = Workspace(docs.sparkSession, "lines")
    columns = [c for c in docs.columns if c not in ("text", "n_lines", "n_deleted", "deleted_blocks")]
    text = F.col("text").cast("string")
    named = docs.withColumn("digest", F.xxhash64(text))
    table = named.where("doc_id IS NOT NULL").select("doc_id", "digest", text.alias("text")).mapInArrow(
        _line_table, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, digest long, lines array<long>, sizes array<int>"
    )
    table = work.store(table.where("size(lines) > 0").dropDuplicates(["doc_id", "digest"]), "table")

    # A copy aligns with the first copy as a whole; only first copies are compared.
    first_copy = table.groupBy("digest").agg(F.min("doc_id").alias("first_id"))
    roles = table.join(first_copy, "digest")
    size = F.aggregate("sizes", F.lit(0), lambda a, b: a + b)
    copies = roles.where("doc_id > first_id").where(size >= least_bytes)
    copies = copies.select("doc_id", "digest", F.lit(0).alias("first"), F.size("lines").alias("stop"))
    firsts = roles.where("doc_id = first_id").select("doc_id", "digest", "lines", "sizes")

    held = firsts.mapInArrow(_run_table(least_bytes), firsts.select("doc_id", "digest", F.lit(0).cast("long").alias("run")).schema)
    holder = F.min(F.struct("doc_id", F.col("digest").alias("earlier_digest")))
    shared = held.groupBy("run").agg(holder.alias("holder"), F.count("*").alias("times")).where("times > 1").select("run", "holder")
    pairs = held.join(shared, "run").where("holder.doc_id < doc_id").select("doc_id", "digest", F.col("holder.doc_id").alias("earlier_id"), "holder.earlier_digest").distinct()
    earlier = firsts.select(F.col("doc_id").alias("earlier_id"), F.col("digest").alias("earlier_digest"), F.col("lines").alias("earlier"))
    aligned = pairs.join(earlier, ["earlier_id", "earlier_digest"]).join(firsts, ["doc_id", "digest"]).select("doc_id", "digest", "earlier", "lines", "sizes")
    blocks = aligned.mapInArrow(_blocks(least_bytes), table.select("doc_id", "digest", F.lit(0).alias("first"), F.lit(0).alias("stop")).schema)
    deleted = blocks.union(copies).groupBy("doc_id", "digest").agg(F.collect_set(F.struct("first", "stop")).alias("deleted_blocks"))

    joined = named.join(deleted, ["doc_id", "digest"], "left").select(*columns, text.alias("text"), "deleted_blocks")
    out = joined.select(*columns, "text", F.lit(0).cast("long").alias("n_lines"), F.lit(0).cast("long").alias("n_deleted")).schema
    return joined.mapInArrow(_delete(columns), out)
