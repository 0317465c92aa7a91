"""Why a quality run ended as it did: one row per check and item that it looked at.

Each row repeats its check's ``status`` and adds what was observed, the baseline it
was held against, the threshold and the finding in words. A run has a few dozen such
rows whatever its size, so they are put together from gathered totals.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlake.operators import anomaly, gates
from fleetlake.schema import EVENT_COLUMNS, READING_BOUNDS, REQUIRED_FIELDS
from fleetlake.session import fine_shuffles

BASELINE = ["baseline_mean", "baseline_std", "baseline_q1", "baseline_q3"]
EVIDENCE_SCHEMA = (
    "ordinal int, check string, tier int, status string, item string, observed double, "
    "baseline_mean double, baseline_std double, baseline_q1 double, baseline_q3 double, "
    "previous_vehicles bigint, threshold string, detail string"
)


def _gate(ordinal: int, check: str, found: dict[str, int], thresholds: dict[str, str], detail: str, fine: str) -> list[tuple]:
    """Rows of a gate that fails on any finding; ``detail`` is worded for one item and its count."""
    status = gates.FAIL if any(found.values()) else gates.PASS
    told = lambda item, n: detail.format(item=item, n=n) if n else fine.format(item=item)
    none = [None] * (len(BASELINE) + 1)
    return [(ordinal, check, 1, status, item, float(n), *none, thresholds[item], told(item, n)) for item, n in found.items()]


def silver_evidence(silver: DataFrame) -> DataFrame:
    """Evidence of the schema, NULL, range and uniqueness gates, from one pass over silver."""
    problems = gates.schema_problems(silver.schema)
    types = {name: kind.simpleString() for name, kind in gates.EVENT_FIELDS}
    with fine_shuffles(silver.sparkSession):
        counts = gates.violation_counts(silver).first()
    rows = _gate(
        1, "schema", {c: int(c in problems) for c in EVENT_COLUMNS}, {c: f"must be {types[c]}" for c in EVENT_COLUMNS},
        f"missing or mistyped columns: {', '.join(problems)}", "{item} is there with its type",
    )
    rows += _gate(
        2, "null", {c: counts[f"null_{c}"] for c in REQUIRED_FIELDS}, dict.fromkeys(REQUIRED_FIELDS, "no NULL"),
        "{n} events have no {item}", "every event has {item}",
    )
    rows += _gate(
        3, "range", {c: counts[f"bad_{c}"] for c in READING_BOUNDS}, {c: f"from {lo:g} to {hi:g}" for c, (lo, hi) in READING_BOUNDS.items()},
        "{n} events have {item} out of range", "every {item} is in range",
    )
    rows += _gate(
        4, "uniqueness", {"event_id": counts["rows"] - counts["distinct_ids"]}, {"event_id": "no id twice, no NULL"},
        "{n} events beyond the distinct ids", "every {item} is unique",
    )
    return silver.sparkSession.createDataFrame(rows, EVIDENCE_SCHEMA)


def integrity_evidence(fact: DataFrame, dims: dict[str, DataFrame]) -> DataFrame:
    """Evidence of the integrity gate: the fact's orphans of each dimension."""
    orphans = gates.referential_integrity_check(fact, dims).first()
    found = {dim: orphans[name] for _, dim, name in gates.FACT_KEYS}
    rows = _gate(
        5, "referential_integrity", found, dict.fromkeys(found, "no event without its row"),
        "{n} events have no row in {item}", "every event has its row in {item}",
    )
    return fact.sparkSession.createDataFrame(rows, EVIDENCE_SCHEMA)


def _band(limits: tuple[float, float, float]) -> str:
    iqr, deviations, change = limits
    return f"over {change:.0%} off the mean and either over {iqr:g} IQR outside the quartiles or over {deviations:g} deviations off"


TIER2_THRESHOLDS = {
    "volume_drop": (
        f"fail: over {anomaly.VOLUME_FAIL_DROP:.0%} or {-anomaly.VOLUME_FAIL_Z:g} deviations below the mean; "
        f"warn: over {anomaly.VOLUME_WARN_DROP:.0%} or {-anomaly.VOLUME_WARN_Z:g}"
    ),
    "freshness": f"fail: over {anomaly.FRESHNESS_FAIL_SECONDS:g} s; warn: over {anomaly.FRESHNESS_WARN_SECONDS:g} s",
    "vehicle_dropout": f"fail: {anomaly.DROPOUT_FAIL_SHARE:.0%} of the previous run's vehicles or more missing; warn: any",
}
DRIFT_THRESHOLD = f"fail: {_band(anomaly.DRIFT_FAIL)}; warn: {_band(anomaly.DRIFT_WARN)}"


def tier2_evidence(
    summary: DataFrame, current: DataFrame, history: DataFrame, run_vehicles: DataFrame, first_ordinal: int = 1
) -> DataFrame:
    """Evidence of the eight anomaly checks, with the baseline of each.

    Baselines are NULL while fewer than three runs are recorded.
    """
    checks = anomaly.tier2_checks(summary, current, history, run_vehicles).collect()
    baselines = {r["metric"]: r for r in anomaly.recent_baseline(history).collect()}
    previous = anomaly.latest_snapshot(run_vehicles).distinct().count() or None
    rows = []
    for row in checks:
        check, observed = row["check"], row["observed"]
        stats = baselines.get("row_count" if check == "volume_drop" else check.removeprefix("drift_"))
        scored = stats is not None and stats["prior_runs"] >= anomaly.MIN_PRIOR_RUNS
        kept = {"volume_drop": ["mean", "std"], "freshness": [], "vehicle_dropout": []}.get(check, ["mean", "q1", "q3"])
        baseline = [stats[name] if scored and name in kept else None for name in ("mean", "std", "q1", "q3")]
        if check == "vehicle_dropout":
            detail = f"{observed:g} of {previous} vehicles are missing" if previous else f"{observed:g} vehicles, with none recorded before"
        elif observed is None:
            detail = "nothing to observe in a run without events"
        elif check == "freshness":
            detail = f"the newest event is {observed:g} s old"
        elif scored:
            detail = f"{observed:g} against a mean of {stats['mean']} over {stats['prior_runs']} runs"
        else:
            detail = f"{observed:g}, with too few runs recorded to compare it with"
        rows.append((
            first_ordinal + row["ordinal"] - 1, check, 2, row["status"], check, observed, *baseline,
            previous if check == "vehicle_dropout" else None, TIER2_THRESHOLDS.get(check, DRIFT_THRESHOLD), detail,
        ))
    return summary.sparkSession.createDataFrame(rows, EVIDENCE_SCHEMA)


def checks_of(evidence: DataFrame) -> DataFrame:
    """One row per check: ``ordinal, check, tier, status``, in order."""
    return evidence.select("ordinal", "check", "tier", "status").distinct().orderBy("ordinal")
