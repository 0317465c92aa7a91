"""Merkle manifest of a dataset: a digest and a proof for every row.

Rows are leaves, ordered by id within their group (say, a language). Every
``fanout`` consecutive nodes are hashed into their parent until the group has one
node left, its subroot; the subroots, in the order of their groups, are hashed on
to the root in the same way. With its proof, a row can later be checked against
the root alone.

A group is cut into blocks of consecutive leaves, and one task hashes a block at a
time. What is above the blocks is settled by a butterfly exchange: in each round,
aligned runs of ``fanout`` subtrees swap their roots, and every block of a run
hashes their common ancestor for itself. So each block holds its whole upper proof
after the last round, without a pass back down, and no task sees a whole group.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlake.functions.ranking import global_row_number
from fleetlake.session import Workspace

BLOCK_LEAVES = 1024

# What stands before and after a node among the nodes hashed with it.
PATH = "array<struct<before: string, after: string>>"


def row_digest(fields: Sequence[str]) -> Column:
    """Digest of a row: every field with its length in bytes, ``-`` for null."""
    texts = [F.col(f).cast("string") for f in fields]
    parts = [F.when(t.isNull(), "-").otherwise(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t)) for t in texts]
    return F.sha2(F.concat(*parts), 256)


def fold_proof(leaf: Column, proof: Column) -> Column:
    """The root that a leaf leads to by its proof."""
    return F.aggregate(proof, leaf, lambda node, step: F.sha2(F.concat(step["before"], node, step["after"]), 256))


def proof_digest(proof: Column) -> Column:
    """Digest of all siblings in a proof, from the leaf up, left to right."""
    return F.sha2(F.array_join(F.transform(proof, lambda step: F.concat(step["before"], step["after"])), ""), 256)


def _subtree(leaves: list[str], fanout: int, levels: int | None) -> list[list[str]]:
    """All levels above some leaves: ``levels`` of them, or up to a single node."""
    nodes = [leaves]
    while len(nodes) <= levels if levels else len(nodes[-1]) > 1:
        below = nodes[-1]
        nodes.append([sha256("".join(below[i : i + fanout]).encode()).hexdigest() for i in range(0, len(below), fanout)])
    return nodes


def _siblings(nodes: list[str], fanout: int) -> Iterator[tuple[str, str]]:
    for i in range(len(nodes)):
        first = i - i % fanout
        yield "".join(nodes[first:i]), "".join(nodes[i + 1 : first + fanout])


def _paths(levels: list[list[str]], fanout: int) -> pa.Array:
    """The path of every leaf to the top of its subtree."""
    count, height = len(levels[0]), len(levels) - 1
    steps = [step for nodes in levels[:-1] for step in _siblings(nodes, fanout)]
    starts = np.cumsum([0] + [len(nodes) for nodes in levels[:-1]])[:height]
    places = np.arange(count)[:, None] // fanout ** np.arange(height) + starts
    flat = pa.array(places.ravel(), pa.int64())
    column = lambda k: pa.array([step[k] for step in steps], pa.string()).take(flat)
    pairs = pa.StructArray.from_arrays([column(0), column(1)], ["before", "after"])
    return pa.ListArray.from_arrays(pa.array(np.arange(count + 1) * height, pa.int32()), pairs)


def _placed(leaves: DataFrame, work: Workspace) -> DataFrame:
    """Add each leaf's ``place`` in its group, and the group's ``size``."""
    order = [F.col("grp").asc_nulls_first(), F.col("id").asc_nulls_first(), F.col("leaf")]
    parts = int(leaves.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranges = leaves.repartitionByRange(parts, *order).sortWithinPartitions(*order)
    # Range bounds come from a sample, so all that follows reads one stored copy.
    ranges = work.store(ranges.select("*", F.spark_partition_id().alias("part"), F.monotonically_increasing_id().alias("row")), "ranges")
    runs = ranges.groupBy("grp", "part").agg(F.count("*").alias("n"), F.min("row").alias("first"))
    group = Window.partitionBy("grp")
    before = F.sum("n").over(group.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    runs = runs.select(
        F.col("grp").alias("run_grp"),
        F.col("part").alias("run_part"),
        (F.coalesce(before, F.lit(0)) - F.col("first")).alias("shift"),
        F.sum("n").over(group).alias("size"),
    )
    same = F.col("grp").eqNullSafe(F.col("run_grp")) & (F.col("part") == F.col("run_part"))
    return ranges.join(runs, same).select("grp", "id", "leaf", (F.col("row") + F.col("shift")).alias("place"), "size")


def exchange_roots(nodes: DataFrame, fanout: int) -> DataFrame:
    """Hash the ``node`` at each ``place`` (0 to ``size`` - 1) of a ``grp`` up to the
    group's root. Every row gets the root as ``node`` and its path there as ``above``.

    In each round a subtree spans ``span`` places. The row at a place sends its node
    to the rows of equal offset in the other subtrees of its run; the last row also
    serves those that have no partner, as only the last subtree can be incomplete.
    """
    longest = nodes.agg(F.max("size")).first()[0] or 0
    now, span = nodes.select("grp", "place", "size", "node", F.array().cast(PATH).alias("above")), 1
    while span < longest:
        tree = F.expr(f"place div {span}")
        offset = F.col("place") % span
        first = tree - tree % fanout

        def receivers(other: Column) -> Column:
            partner = other * span + offset
            without = F.when(F.col("place") == F.col("size") - 1, other * span + span - 1).otherwise(partner)
            return F.when(other == tree, F.array("place")).when(other * span < F.col("size"), F.sequence(partner, without))

        runs = F.filter(F.transform(F.sequence(first, first + fanout - 1), receivers), lambda places: places.isNotNull())
        targets = F.filter(F.flatten(runs), lambda place: place < F.col("size"))
        sent = now.select("grp", "size", F.explode(targets).alias("to"), "place", "above", F.struct(tree.alias("tree"), "node").alias("sent"))
        met = sent.groupBy("grp", "size", F.col("to").alias("place")).agg(
            F.sort_array(F.collect_list("sent")).alias("met"),
            F.first(F.when(F.col("to") == F.col("place"), F.col("above")), ignorenulls=True).alias("above"),
        )
        joined = lambda chosen: F.array_join(F.transform(chosen, lambda m: m["node"]), "")
        before = joined(F.filter("met", lambda m: m["tree"] < tree))
        after = joined(F.filter("met", lambda m: m["tree"] > tree))
        going = F.col("size") > span
        now = met.select(
            "grp",
            "place",
            "size",
            F.when(going, F.sha2(joined(F.col("met")), 256)).otherwise(F.col("met")[0]["node"]).alias("node"),
            F.when(going, F.concat("above", F.array(F.struct(before.alias("before"), after.alias("after"))))).otherwise(F.col("above")).alias("above"),
        )
        span *= fanout
    return now


def build_manifest(
    rows: DataFrame, fields: Sequence[str], key: str = "doc_id", group: str = "lang", fanout: int = 2
) -> DataFrame:
    """One row per input row: ``key``, ``leaf``, ``subroot``, ``root`` and ``proof``.

    Leaves ascend by ``key`` within a group, and groups by name, nulls first. Rows
    of equal key are ordered by their digest; repeated rows are leaves of their own.
    An empty table has an empty manifest. Columns other than ``fields``, ``key`` and
    ``group`` are not read.
    """
    work = Workspace(rows.sparkSession, "manifest")
    height = int(np.log(BLOCK_LEAVES) / np.log(fanout) + 1e-9)
    block_leaves = fanout**height
    leaves = work.store(rows.select(F.col(group).alias("grp"), F.col(key).alias("id"), row_digest(fields).alias("leaf")), "leaves")
    blocks = _placed(leaves, work).groupBy("grp", "size", F.expr(f"place div {block_leaves}").alias("block"))
    blocks = work.store(blocks.agg(F.sort_array(F.collect_list(F.struct("place", "id", "leaf"))).alias("leaves")), "blocks")
    work.drop("leaves", "ranges")

    def levels_of(size: int, leaves: list[str]) -> list[list[str]]:
        return _subtree(leaves, fanout, height if size > block_leaves else None)

    def roots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, lists = batch.column("size").to_pylist(), batch.column("digests")
            tops = [levels_of(size, lists[i].as_py())[-1][0] for i, size in enumerate(sizes)]
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array(tops, pa.string())], names=["grp", "place", "size", "node"])

    def proofs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, size in enumerate(batch.column("leaf_count").to_pylist()):
                members = batch.column("leaves")[i].values
                digests = members.field("leaf")
                same = pa.array(np.full(len(members), i), pa.int64())
                path = _paths(levels_of(size, digests.to_pylist()), fanout)
                above = [batch.column(c).take(same) for c in ("above", "subroot", "root")]
                yield pa.RecordBatch.from_arrays([members.field("id"), digests, path, *above], names=["id", "leaf", "path", "above", "subroot", "root"])

    group_type, key_type = (rows.schema[c].dataType.simpleString() for c in (group, key))
    trees = blocks.select(
        "grp", F.col("block").alias("place"), F.col("size"), F.transform("leaves", lambda leaf: leaf["leaf"]).alias("digests")
    ).mapInArrow(roots, f"grp {group_type}, place long, size long, node string")
    trees = work.store(trees.withColumn("size", F.ceil(F.col("size") / block_leaves)), "block-roots")
    trees = work.store(exchange_roots(trees, fanout), "trees")

    subroots = trees.where("place = 0").select("grp", F.col("node").alias("subroot"))
    named = work.store(global_row_number(subroots, [F.col("grp").asc_nulls_first()], "number"), "subroots")
    top = named.select(F.lit(0).alias("grp"), (F.col("number") - 1).alias("place"), F.lit(named.count()).cast("long").alias("size"), F.col("subroot").alias("node"))
    top = exchange_roots(top, fanout).select((F.col("place") + 1).alias("number"), F.col("node").alias("root"), F.col("above").alias("top"))
    groups = named.join(top, "number").select(F.col("grp").alias("top_grp"), "root", "top")

    trees = trees.select(F.col("grp").alias("tree_grp"), "place", F.col("node").alias("subroot"), "above")
    placed = (
        blocks.join(trees, F.col("grp").eqNullSafe(F.col("tree_grp")) & (F.col("block") == F.col("place")))
        .join(groups, F.col("grp").eqNullSafe(F.col("top_grp")))
        .select(F.col("size").alias("leaf_count"), "leaves", F.concat("above", "top").alias("above"), "subroot", "root")
    )
    found = placed.mapInArrow(proofs, f"id {key_type}, leaf string, path {PATH}, above {PATH}, subroot string, root string")
    return found.select(F.col("id").alias(key), "leaf", "subroot", "root", F.concat("path", "above").alias("proof"))


def check_rows(rows: DataFrame, manifest: DataFrame, fields: Sequence[str], key: str = "doc_id") -> DataFrame:
    """Check rows against a manifest: its columns, ``folded_root`` and ``verified``.

    ``folded_root`` is what the row as it is now leads to by the proof of its key. A
    row that the manifest lacks is not verified. A key should name one row; of rows
    that share one, those equal to its first leaf are verified.
    """
    entry = F.min(F.struct("leaf", "subroot", "root", "proof")).alias("entry")
    entries = manifest.groupBy(F.col(key).alias("entry_key")).agg(entry)
    now = rows.select(F.col(key), row_digest(fields).alias("now"))
    folded = fold_proof(F.col("now"), F.col("proof"))
    checked = now.join(entries, F.col(key).eqNullSafe(F.col("entry_key")), "left").select(key, "now", "entry.*")
    checked = checked.withColumn("folded_root", folded)
    return checked.withColumn("verified", F.coalesce(F.col("folded_root") == F.col("root"), F.lit(False))).drop("now")
