"""The quality report: one JSON document per run with the overall status, the
run summary and every check in order."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlake.schema import RUN_HISTORY_COLUMNS


def quality_report(summary: DataFrame, checks: DataFrame) -> DataFrame:
    """One row: ``run_ts, overall_status, summary, checks``.

    ``checks`` holds ``ordinal, check, tier, status`` and optionally
    ``observed`` or ``findings``; they are gathered in ordinal order.  A run has a handful of
    check rows, so gathering them into one array is bounded.  The summary and
    the checks are merged by one aggregation over their union, not a join.
    """
    fields = [c for c in ["ordinal", "check", "tier", "status", "observed", "findings"] if c in checks.columns]
    check_type = checks.select(F.struct(*fields).alias("c")).schema["c"].dataType
    summary_type = summary.select(F.struct(*RUN_HISTORY_COLUMNS).alias("s")).schema["s"].dataType
    tagged = summary.select(
        F.struct(*RUN_HISTORY_COLUMNS).alias("s"), F.lit(None).cast(check_type).alias("c")
    ).unionByName(checks.select(F.lit(None).cast(summary_type).alias("s"), F.struct(*fields).alias("c")))
    status = F.col("c.status")
    fails = F.count_if(status == "fail")
    warns = F.count_if(status == "warn")
    return tagged.agg(
        F.max("s.run_ts").alias("run_ts"),
        F.when(fails > 0, "fail").when(warns > 0, "warn").otherwise("pass").alias("overall_status"),
        F.max("s").alias("summary"),
        F.sort_array(F.collect_list("c")).alias("checks"),
    )


def with_findings(evidence: DataFrame) -> DataFrame:
    """One row per check, with what it found for each item: the value observed, its
    baseline, the threshold and the finding in words."""
    check = ["ordinal", "check", "tier", "status"]
    finding = F.struct("item", *(c for c in evidence.columns if c not in [*check, "item"]))
    return evidence.groupBy(*check).agg(F.sort_array(F.collect_list(finding)).alias("findings"))


def write_report(report: DataFrame, path: str) -> None:
    """Write the report as a single JSON document, replacing an earlier one."""
    report.coalesce(1).write.mode("overwrite").json(path)
