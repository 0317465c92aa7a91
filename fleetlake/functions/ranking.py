"""Distributed dense numbering.

``Window.orderBy(...)`` without a partition moves every row into one task.
These helpers number rows in a total order without that bottleneck:

* ``global_row_number`` range-partitions on the sort key, counts rows per
  range, turns the counts (one small row per partition) into offsets, and adds
  each row's position inside its sorted range.  The offsets table has one
  entry per partition and is applied as a literal lookup.  The range-partitioned rows are
  written once to a stage table in the shared checkpoint folder: range bounds
  come from a sample, so positions and counts must be read from the same
  stored copy rather than from two evaluations that could sample differently.
* ``group_positions`` numbers rows inside groups whose size may be huge (one
  vehicle can hold a third of all rows).  Each group is split into sub-ranges
  by a bucket that is monotone in the sort order; per-bucket counts give
  offsets, so no single task has to sort a whole hot group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlake.session import stage_table


def _default_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _range_stage(df: DataFrame, order: list[Column], num_partitions: int | None) -> DataFrame:
    """Rows range-partitioned and sorted on ``order`` with their partition id and
    position, written once so every later read sees the same assignment."""
    n = num_partitions or _default_partitions(df)
    ranged = (
        df.repartitionByRange(n, *order)
        .sortWithinPartitions(*order)
        .withColumn("_rank_part", F.spark_partition_id())
        .withColumn("_rank_pos", F.monotonically_increasing_id())
    )
    return stage_table(ranged, "ranked")


def _partition_offset(counts: dict[int, int]) -> Column:
    """Rows in all partitions before each row's own. The offsets travel as one
    string, so that thousands of partitions cost no more to plan than one."""
    total, offsets = 0, []
    for part in range(max(counts, default=-1) + 1):
        offsets.append(str(total))
        total += counts.get(part, 0)
    if not offsets:
        return F.lit(0).cast("bigint")
    return F.get(F.split(F.lit(",".join(offsets)), ",").cast("array<bigint>"), F.col("_rank_part"))


def _lookup(key: Column, values: dict) -> Column:
    """``values[key]`` for a literal table of a few sets."""
    if not values:
        return F.lit(0).cast("bigint")
    pairs = [x for k in sorted(values) for x in (F.lit(k), F.lit(int(values[k])).cast("bigint"))]
    return F.element_at(F.create_map(*pairs), key)


def _running_before(counts: dict) -> dict:
    """Rows in all keys before each key, in key order."""
    out, total = {}, 0
    for k in sorted(counts):
        out[k] = total
        total += counts[k]
    return out


def _local_position() -> Column:
    # monotonically_increasing_id is (partition id << 33) + row index.
    return F.col("_rank_pos") - F.shiftleft(F.col("_rank_part").cast("bigint"), 33)


def global_row_number(df: DataFrame, order: list[Column], name: str = "rank", num_partitions: int | None = None) -> DataFrame:
    """Add ``name``: 1..n in ``order``, which must be a total order of the rows.

    The result is dense and deterministic because ties are impossible in a
    total order.  Rows keep all their columns.  Per-partition row counts (one
    small row per range partition) are gathered and applied as a literal
    offset table, so no join is needed.
    """
    staged = _range_stage(df, order, num_partitions)
    counts = {r["_rank_part"]: r["n"] for r in staged.groupBy("_rank_part").agg(F.count(F.lit(1)).alias("n")).collect()}
    return staged.withColumn(name, (_partition_offset(counts) + _local_position() + 1).cast("bigint")).drop("_rank_part", "_rank_pos")


def row_number_within_sets(df: DataFrame, set_col: str, order: list[Column], name: str = "rank") -> DataFrame:
    """Dense 1-based numbering inside each of a few sets, with one numbering pass.

    Rows are numbered globally in the order (set, ``order``); the row count of
    the sets before each set turns the global position into the position
    inside the set.  ``order`` must be a total order within each set; columns
    that belong to other sets may be NULL.  Both offset tables have one entry
    per range partition or set and are applied as literals.
    """
    staged = _range_stage(df, [F.col(set_col).asc(), *order], None)
    rows = staged.groupBy("_rank_part", set_col).agg(F.count(F.lit(1)).alias("n")).collect()
    per_part: dict = {}
    per_set: dict = {}
    for r in rows:
        per_part[r["_rank_part"]] = per_part.get(r["_rank_part"], 0) + r["n"]
        per_set[r[set_col]] = per_set.get(r[set_col], 0) + r["n"]
    position = _partition_offset(per_part) + _local_position() + 1
    return staged.withColumn(
        name, (position - _lookup(F.col(set_col), _running_before(per_set))).cast("bigint")
    ).drop("_rank_part", "_rank_pos")


def group_positions(
    df: DataFrame,
    group_keys: list[str],
    bucket: Column,
    order: list[Column],
    position: str = "_pos",
    group_size: str | None = None,
    counted: Column | None = None,
) -> DataFrame:
    """Add ``position``, the 1-based place of each row in its group's ``order``.

    ``group_keys`` must be non-NULL key columns (see
    ``expressions.null_safe_key``), so a NULL group is still one group.
    ``bucket`` must be a non-NULL number that never decreases along ``order``
    inside a group; it splits hot groups into pieces numbered in parallel.
    When ``group_size`` is given it also adds the row count of the group.
    Rows for which ``counted`` is false take no place; they get that of the row before.
    """
    keys = [*group_keys, "_gp_bucket"]
    counted = F.lit(True) if counted is None else counted
    with_bucket = df.withColumn("_gp_bucket", bucket)
    counts = with_bucket.groupBy(*keys).agg(F.count_if(counted).alias("_gp_n"))
    w = Window.partitionBy(*group_keys).orderBy("_gp_bucket")
    cols = [
        *keys,
        F.coalesce(F.sum("_gp_n").over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_gp_offset"),
    ]
    if group_size:
        cols.append(F.sum("_gp_n").over(Window.partitionBy(*group_keys)).cast("bigint").alias(group_size))
    offsets = counts.select(*cols)
    within = Window.partitionBy(*keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    numbered = with_bucket.withColumn("_gp_local", F.count_if(counted).over(within))
    out = numbered.join(offsets, keys, "inner").withColumn(
        position, (F.col("_gp_offset") + F.col("_gp_local")).cast("bigint")
    )
    return out.drop("_gp_bucket", "_gp_local", "_gp_offset")


# Rows per slice a hot group is split into, so one task sorts at most about
# this many rows of a group.
DEFAULT_SLICE_ROWS = 1_000_000
NULL_TIME_SLICE = 1 << 62


def add_time_slices(
    df: DataFrame, group_keys: list[str], ts: str = "ts", target_rows: int = DEFAULT_SLICE_ROWS, name: str = "_slice"
) -> DataFrame:
    """Add ``name``: a time slice of each row's group that grows with ``ts``.

    Groups of at most ``target_rows`` rows are one slice (0).  A larger group
    is cut into ``ceil(rows / target_rows)`` equal time spans between its
    first and last ``ts``, so a group holding a large share of all rows is
    spread over many tasks.  Rows with a NULL ``ts`` get the last slice.
    ``group_keys`` must be non-NULL key columns.

    The table of hot groups has at most ``total rows / target_rows`` rows, so it is
    broadcast. A join by group would bring all rows of a hot group into one task.
    """
    micros = F.unix_micros(ts)
    stats = (
        df.where(F.col(ts).isNotNull())
        .groupBy(*group_keys)
        .agg(F.count(F.lit(1)).alias("_sl_n"), F.min(micros).alias("_sl_lo"), F.max(micros).alias("_sl_hi"))
    )
    hot = stats.where(F.col("_sl_n") > target_rows).select(
        *group_keys,
        "_sl_lo",
        (F.col("_sl_hi") - F.col("_sl_lo") + 1).alias("_sl_span"),
        F.ceil(F.col("_sl_n") / F.lit(target_rows)).alias("_sl_k"),
    )
    joined = df.join(F.broadcast(hot), group_keys, "left")
    slice_id = F.when(
        F.col("_sl_k").isNotNull(),
        F.floor((micros - F.col("_sl_lo")).cast("double") * F.col("_sl_k") / F.col("_sl_span")),
    ).otherwise(F.lit(0))
    return joined.withColumn(
        name, F.when(F.col(ts).isNull(), F.lit(NULL_TIME_SLICE)).otherwise(slice_id).cast("bigint")
    ).drop("_sl_lo", "_sl_span", "_sl_k")
