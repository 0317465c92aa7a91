"""Tier 1 data-quality gates: deterministic pass/fail checks on silver and gold.

The four silver gates read silver once: their counts are fused into a single
aggregation.  The schema gate needs no scan at all.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetlake.functions.expressions import count_true
from fleetlake.schema import EVENT_FIELDS, READING_BOUNDS, REQUIRED_FIELDS

PASS, WARN, FAIL = "pass", "warn", "fail"

# Fact key column, dimension, and the name of the orphan count it yields.
FACT_KEYS = [
    ("vehicle_key", "dim_vehicle", "orphan_vehicle"),
    ("time_key", "dim_time", "orphan_time"),
    ("weather_key", "dim_weather", "orphan_weather"),
    ("location_key", "dim_location", "orphan_location"),
]


def schema_problems(schema: T.StructType) -> list[str]:
    """Names of the fields that are missing or have another type than the fixed schema.

    Extra columns, order and nullability are ignored.  ``ts`` must be a
    time-zone-aware timestamp, so ``TIMESTAMP_NTZ`` is a problem.
    """
    wanted = set(EVENT_FIELDS)
    found = {(field.name, field.dataType) for field in schema}
    return sorted(name for name, _ in wanted - found)


def _status(failing: Column) -> Column:
    return F.when(failing, F.lit(FAIL)).otherwise(F.lit(PASS))


def schema_check(silver: DataFrame) -> DataFrame:
    problems = schema_problems(silver.schema)
    row = silver.sparkSession.range(1).select(
        F.lit("schema").alias("check"),
        F.lit(1).alias("tier"),
        F.lit(len(problems)).cast("int").alias("problem_count"),
    )
    return row.withColumn("status", _status(F.col("problem_count") > 0))


def violation_counts(silver: DataFrame) -> DataFrame:
    """All counts the silver gates need, in one pass over silver."""
    present = set(silver.columns)
    aggs = [F.count(F.lit(1)).alias("rows"), F.count_distinct("event_id").alias("distinct_ids")]
    for c in REQUIRED_FIELDS:
        aggs.append((count_true(F.col(c).isNull()) if c in present else F.lit(0).cast("bigint")).alias(f"null_{c}"))
    for c, (lo, hi) in READING_BOUNDS.items():
        bad = (F.col(c) < F.lit(lo)) | (F.col(c) > F.lit(hi))
        aggs.append((count_true(bad) if c in present else F.lit(0).cast("bigint")).alias(f"bad_{c}"))
    return silver.agg(*aggs)


def null_check(silver: DataFrame) -> DataFrame:
    counts = violation_counts(silver)
    names = [f"null_{c}" for c in REQUIRED_FIELDS]
    return counts.select(
        F.lit("null").alias("check"),
        F.lit(1).alias("tier"),
        *names,
        _status(F.greatest(*[F.col(n) for n in names]) > 0).alias("status"),
    )


def range_check(silver: DataFrame) -> DataFrame:
    counts = violation_counts(silver)
    names = [f"bad_{c}" for c in READING_BOUNDS]
    return counts.select(
        F.lit("range").alias("check"),
        F.lit(1).alias("tier"),
        *names,
        _status(F.greatest(*[F.col(n) for n in names]) > 0).alias("status"),
    )


def uniqueness_check(silver: DataFrame) -> DataFrame:
    counts = violation_counts(silver)
    dup = (F.col("rows") - F.col("distinct_ids")).alias("duplicate_count")
    return counts.select(F.lit("uniqueness").alias("check"), F.lit(1).alias("tier"), dup).withColumn(
        "status", _status(F.col("duplicate_count") > 0)
    )


def tier1_checks(silver: DataFrame) -> DataFrame:
    """The four silver gates as rows ``ordinal, check, tier, status, violations``.

    All four are evaluated from one scan, whatever the others return.
    """
    problems = len(schema_problems(silver.schema))
    counts = violation_counts(silver)
    nulls = sum(F.col(f"null_{c}") for c in REQUIRED_FIELDS)
    bad = sum(F.col(f"bad_{c}") for c in READING_BOUNDS)
    dup = F.col("rows") - F.col("distinct_ids")

    def row(ordinal: int, name: str, violations: Column) -> Column:
        v = violations.cast("bigint")
        return F.struct(
            F.lit(ordinal).alias("ordinal"),
            F.lit(name).alias("check"),
            F.lit(1).alias("tier"),
            _status(v > 0).alias("status"),
            v.alias("violations"),
        )

    return counts.select(
        F.inline(
            F.array(
                row(1, "schema", F.lit(problems)),
                row(2, "null", nulls),
                row(3, "range", bad),
                row(4, "uniqueness", dup),
            )
        )
    )


def referential_integrity_check(fact: DataFrame, dims: dict[str, DataFrame]) -> DataFrame:
    """Fact rows whose key is NULL or matches no dimension row, per key.

    The fact is first reduced to (key, row count) with map-side combining, so
    the anti-join runs on distinct keys and a hot key costs nothing extra.
    """
    parts = []
    for key, dim_name, out in FACT_KEYS:
        per_key = fact.groupBy(key).agg(F.count(F.lit(1)).alias("n"))
        orphans = per_key.join(dims[dim_name].select(key).distinct(), key, "left_anti")
        parts.append(orphans.select(F.lit(out).alias("name"), "n"))
    union = parts[0]
    for p in parts[1:]:
        union = union.unionByName(p)
    names = [out for _, _, out in FACT_KEYS]
    totals = union.agg(
        *[F.coalesce(F.sum(F.when(F.col("name") == n, F.col("n"))), F.lit(0)).cast("bigint").alias(n) for n in names]
    )
    return totals.select(
        F.lit("referential_integrity").alias("check"),
        F.lit(1).alias("tier"),
        *names,
        _status(F.greatest(*[F.col(n) for n in names]) > 0).alias("status"),
    )


def row_parity_check(silver: DataFrame, fact: DataFrame) -> DataFrame:
    """Warn, never fail, when silver and the fact differ in row count."""
    tagged = silver.select(F.lit(1).alias("s"), F.lit(0).alias("f")).unionByName(
        fact.select(F.lit(0).alias("s"), F.lit(1).alias("f"))
    )
    counts = tagged.agg(
        F.coalesce(F.sum("s"), F.lit(0)).cast("bigint").alias("silver_rows"),
        F.coalesce(F.sum("f"), F.lit(0)).cast("bigint").alias("fact_rows"),
    )
    return counts.select(
        F.lit("row_parity").alias("check"),
        "silver_rows",
        "fact_rows",
        F.when(F.col("silver_rows") != F.col("fact_rows"), F.lit(WARN)).otherwise(F.lit(PASS)).alias("status"),
    )
