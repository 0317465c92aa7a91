"""Distributed numbering: dense, exact and independent of partitioning."""

from __future__ import annotations

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from fleetlake.functions.expressions import null_safe_key, null_safe_key_names
from fleetlake.functions.ranking import global_row_number, group_positions


@pytest.fixture(scope="module")
def values(spark):
    # Made-up keys with heavy ties on the first column and NULLs, plus a
    # payload column that later steps drop.
    return spark.range(0, 20000, numPartitions=7).select(
        F.when(F.col("id") % 13 == 0, None).otherwise(F.col("id") % 5).alias("a"),
        F.col("id").alias("b"),
        F.sha2(F.col("id").cast("string"), 256).alias("payload"),
    )


@pytest.mark.parametrize("partitions", [1, 3, 16])
def test_global_row_number_is_exact(spark, values, partitions):
    order = [F.col("a").desc_nulls_last(), F.col("b").asc()]
    ranked = global_row_number(values, order, "rk", partitions).select("a", "b", "rk")
    exact = values.withColumn("ex", F.row_number().over(Window.orderBy(*order))).select("b", "ex")
    joined = ranked.join(exact, "b")
    row = joined.agg(
        F.count(F.lit(1)).alias("n"),
        F.sum((F.col("rk") != F.col("ex")).cast("int")).alias("bad"),
        F.min("rk").alias("lo"),
        F.max("rk").alias("hi"),
    ).first()
    assert (row.n, row.bad, row.lo, row.hi) == (20000, 0, 1, 20000)


def test_global_row_number_survives_projection_and_filter(spark, values):
    ranked = global_row_number(values, [F.col("b").asc()], "rk", 5)
    picked = ranked.where(F.col("a") == 3).select("b", "rk")
    assert all(r.rk == r.b + 1 for r in picked.collect())


def test_group_positions(spark, values):
    keyed = values.select("*", *null_safe_key("a"))
    numbered = group_positions(keyed, null_safe_key_names("a"), F.floor(F.col("b") / 1000), [F.col("b").asc()], "pos", "size")
    exact = values.withColumn("ex", F.row_number().over(Window.partitionBy("a").orderBy("b"))).withColumn(
        "n", F.count(F.lit(1)).over(Window.partitionBy("a"))
    )
    joined = numbered.join(exact.select("b", "ex", "n"), "b")
    bad = joined.where((F.col("pos") != F.col("ex")) | (F.col("size") != F.col("n"))).count()
    assert bad == 0 and joined.count() == 20000


def test_numbering_over_thousands_of_partitions(spark):
    rows = spark.range(2100).select(F.xxhash64("id").alias("key"))
    numbered = global_row_number(rows, [F.col("key")], "place", num_partitions=2100).orderBy("key").collect()
    assert [r.place for r in numbered] == list(range(1, 2101))
