"""Stored-layer flows: land, clean, model, gate, publish, score and record.

A ``Layout`` names where each table lives under one root folder.  Layers are
written at their boundaries and read back, so each stage starts from stored
Parquet (pruned and pushed down by the scan) instead of re-running upstream
work, and a rerun after a halt starts again from bronze.
"""

from __future__ import annotations

import datetime as dt
import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlake.operators import anomaly, gates, metrics, restatement, scenarios, serving, star
from fleetlake.operators.clean import add_buckets, in_vehicle_order, merge_late_events, silver_events
from fleetlake.operators.evidence import checks_of, integrity_evidence, silver_evidence, tier2_evidence
from fleetlake.operators.quarantine import clean_rows, offending_fields, with_problems
from fleetlake.schema import EVENT_COLUMNS
from fleetlake.session import stage_table
from fleetlake.sources import report as report_io
from fleetlake.sources import state
from fleetlake.sources.tables import read_table, table_exists, table_path, write_table, write_together

log = logging.getLogger(__name__)

DIMENSIONS = ["dim_weather", "dim_time", "dim_location", "dim_vehicle"]
GOLD_TABLES = DIMENSIONS + ["fact_drive_events"]
SCENARIO_TABLES = ["disengagement_clusters", "hard_brakes_bad_weather", "highspeed_autopilot_poor_weather"]
ANALYTICS_TABLES = ["metric_safety"] + SCENARIO_TABLES


@dataclass(frozen=True)
class Layout:
    root: str

    def path(self, name: str) -> str:
        return table_path(self.root, name)

    @property
    def bronze(self) -> str:
        return self.path("bronze")

    @property
    def history(self) -> str:
        return self.path("run_history")

    @property
    def snapshots(self) -> str:
        return self.path("run_vehicles")

    @property
    def report(self) -> str:
        return self.path("quality_report")


def _counts(spark: SparkSession, rows: list[tuple[str, int]]) -> DataFrame:
    return spark.createDataFrame(rows, "table_name string, row_count bigint")


def build_silver(bronze: DataFrame, layout: Layout) -> DataFrame:
    """Write ``silver_events`` from landed bronze and return it read back."""
    write_table(in_vehicle_order(silver_events(bronze)), layout.path("silver_events"))
    return read_table(bronze.sparkSession, layout.path("silver_events"))


def build_gold(silver: DataFrame, layout: Layout) -> DataFrame:
    """Write the four dimensions, then the fact built against the written
    dimensions; return ``(table_name, row_count)`` rows."""
    spark = silver.sparkSession
    built = star.all_dimensions(silver)
    rows = write_together({name: built[name] for name in DIMENSIONS}, layout.root)
    fact = star.fact_drive_events(silver, *(read_table(spark, layout.path(name)) for name in DIMENSIONS))
    rows.append(("fact_drive_events", write_table(fact, layout.path("fact_drive_events"))))
    return _counts(spark, rows)


def load_gold(spark: SparkSession, layout: Layout) -> dict[str, DataFrame]:
    return {name: read_table(spark, layout.path(name)) for name in GOLD_TABLES}


def transform_rebuild(bronze: DataFrame, layout: Layout) -> DataFrame:
    """Rebuild silver and gold without gates, then warn on a row-count gap."""
    spark = bronze.sparkSession
    silver_rows = write_table(in_vehicle_order(silver_events(bronze)), layout.path("silver_events"))
    silver = read_table(spark, layout.path("silver_events"))
    gold = build_gold(silver, layout)
    warn_of_lost_rows(silver, read_table(spark, layout.path("fact_drive_events")))
    return _counts(spark, [("silver_events", silver_rows)]).unionByName(gold)


def analytics_tables(gold: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """The metric and the three scenario lists, lazily, from gold tables."""
    fact, w, t, loc, veh = (gold[n] for n in ["fact_drive_events", "dim_weather", "dim_time", "dim_location", "dim_vehicle"])
    return {
        "metric_safety": metrics.metric_safety(metrics.metric_base(fact, w, t)),
        **scenarios.all_scenarios(fact, w, loc, veh),
    }


def publish_analytics(spark: SparkSession, layout: Layout) -> DataFrame:
    """Write the metric and the scenario tables from stored gold."""
    tables = analytics_tables(load_gold(spark, layout))
    return _counts(spark, write_together(tables, layout.root))


def dashboard_read(spark: SparkSession, layout: Layout) -> dict[str, DataFrame]:
    """Everything the dashboard shows, after checking that the metric and fact
    tables exist: headline cards, map points, hexagons, centre and trend."""
    for name in ["metric_safety", "fact_drive_events"]:
        if not table_exists(spark, layout.path(name)):
            raise FileNotFoundError(f"{name} has not been published under {layout.root}")
    metric = read_table(spark, layout.path("metric_safety"))
    # Only a list that was never published is left out; one that cannot be read fails.
    present = [read_table(spark, path) for path in map(layout.path, SCENARIO_TABLES) if table_exists(spark, path)]
    points = serving.scenario_points(*present)
    fact = read_table(spark, layout.path("fact_drive_events"), ["ts", "autopilot_engaged", "disengagement", "miles_segment"])
    out = {"kpi_cards": serving.kpi_cards(metric), "hourly_trend": serving.hourly_trend(fact)}
    if points is not None:
        out.update(
            scenario_points=points,
            hotspot_hexbin=serving.hotspot_hexbin(points),
            hotspot_centroid=serving.hotspot_centroid(points),
        )
    return out


# ---------------------------------------------------------------- quality runs


def _tier2(silver: DataFrame, summary: DataFrame, layout: Layout) -> DataFrame:
    """Evidence of the Tier 2 checks against the run state stored before this run."""
    spark = silver.sparkSession
    history = state.load_history(spark, layout.history)
    snapshots = state.load_snapshots(spark, layout.snapshots)
    return tier2_evidence(summary, anomaly.current_vehicles(silver), history, snapshots, first_ordinal=6)


def _record_run(silver: DataFrame, summary: DataFrame, layout: Layout, as_of: dt.datetime) -> None:
    state.append_history(summary, layout.history)
    state.save_snapshot(anomaly.current_vehicles(silver), as_of, layout.snapshots)


def _materialise(df: DataFrame) -> DataFrame:
    """Freeze a small result (check rows, one summary) so later writes to the
    run state cannot change it."""
    return df.sparkSession.createDataFrame(df.collect(), df.schema)


def _failed(evidence: DataFrame) -> bool:
    return not evidence.where(F.col("status") == gates.FAIL).isEmpty()


def warn_of_lost_rows(silver: DataFrame, fact: DataFrame) -> None:
    """Events without weather or position have no place in the fact; say how many."""
    parity = gates.row_parity_check(silver, fact).first()
    if parity["status"] == gates.WARN:
        log.warning("silver has %d rows but the fact has %d", parity["silver_rows"], parity["fact_rows"])


def explained_audit(
    spark: SparkSession, layout: Layout, as_of: dt.datetime = anomaly.DEFAULT_AS_OF, no_append: bool = False
) -> DataFrame:
    """All five Tier 1 checks and eight Tier 2 checks on stored silver and gold,
    without halting; then record run state and write the report. Returns the
    evidence, one row per check and item."""
    silver = read_table(spark, layout.path("silver_events"))
    gold = load_gold(spark, layout)
    summary = _materialise(anomaly.run_summary(silver, as_of))
    evidence = silver_evidence(silver).unionByName(integrity_evidence(gold["fact_drive_events"], gold))
    evidence = evidence.unionByName(_tier2(silver, summary, layout))
    if not no_append:
        _record_run(silver, summary, layout, as_of)
    report_io.write_report(report_io.quality_report(summary, report_io.with_findings(evidence)), layout.report)
    return evidence


def quality_audit(
    spark: SparkSession, layout: Layout, as_of: dt.datetime = anomaly.DEFAULT_AS_OF, no_append: bool = False
) -> DataFrame:
    """The checks of ``explained_audit`` and their status."""
    return checks_of(explained_audit(spark, layout, as_of, no_append))


def gated_run(
    bronze: DataFrame, layout: Layout, as_of: dt.datetime = anomaly.DEFAULT_AS_OF, no_append: bool = False
) -> DataFrame:
    """Silver, Tier 1 gate, gold, integrity gate, analytics, Tier 2, state, report.

    A failing gate stops the run: no later table is written, no Tier 2 check
    scored and no run state recorded, but the report is always written.
    """
    spark = bronze.sparkSession
    silver = build_silver(bronze, layout)
    summary = _materialise(anomaly.run_summary(silver, as_of))
    evidence = silver_evidence(silver)
    if not _failed(evidence):
        build_gold(silver, layout)
        gold = load_gold(spark, layout)
        warn_of_lost_rows(silver, gold["fact_drive_events"])
        evidence = evidence.unionByName(integrity_evidence(gold["fact_drive_events"], gold))
        if not _failed(evidence):
            write_together(analytics_tables(gold), layout.root)
            evidence = evidence.unionByName(_tier2(silver, summary, layout))
            if not no_append:
                _record_run(silver, summary, layout, as_of)
    report_io.write_report(report_io.quality_report(summary, report_io.with_findings(evidence)), layout.report)
    return checks_of(evidence)


class PublishHalted(RuntimeError):
    """Gold failed its integrity gate, so no analytics were published."""


def quarantine_publish(bronze: DataFrame, layout: Layout) -> DataFrame:
    """Publish gold and analytics from the rows of a dirty landing that pass the gates.

    The others are set aside in ``quarantined_events``, which is returned: one row per
    event and offending field. Mileage is measured between clean events. Raises
    ``PublishHalted`` before analytics if the fact has orphans.
    """
    spark = bronze.sparkSession
    # Hours and grid cells follow from the readings, so they are stored with clean rows only.
    events = in_vehicle_order(silver_events(bronze).select(*EVENT_COLUMNS))
    judged = stage_table(with_problems(events), "judged")
    clean = add_buckets(clean_rows(judged))
    write_together({"quarantined_events": offending_fields(judged), "silver_events": clean}, layout.root)
    silver = read_table(spark, layout.path("silver_events"))
    build_gold(silver, layout)
    gold = load_gold(spark, layout)
    warn_of_lost_rows(silver, gold["fact_drive_events"])
    evidence = integrity_evidence(gold["fact_drive_events"], gold)
    if _failed(evidence):
        orphans = {row["item"]: int(row["observed"]) for row in evidence.collect() if row["observed"]}
        raise PublishHalted(f"the fact has events without a dimension row: {orphans}")
    publish_analytics(spark, layout)
    return read_table(spark, layout.path("quarantined_events"))


def publish_daily_figures(silver: DataFrame, layout: Layout) -> None:
    """Write the safety figures of every day as ``daily_metric_safety``."""
    write_table(restatement.daily_figures(silver), layout.path("daily_metric_safety"))


def restate_late(late: DataFrame, layout: Layout) -> DataFrame:
    """Merge late events into stored silver and bring the published daily figures up to
    date, computing only the days they affect; return each figure before and after.

    Restating with the same events again changes nothing.
    """
    spark = late.sparkSession
    figures = layout.path("daily_metric_safety")
    before = stage_table(read_table(spark, layout.path("silver_events")), "silver-before")
    old = stage_table(read_table(spark, figures), "figures-before")
    write_table(merge_late_events(before, late), layout.path("silver_events"))
    after = read_table(spark, layout.path("silver_events"))
    days = stage_table(restatement.vehicle_days(after), "vehicle-days")
    changed = restatement.affected_days(before, after, late, days)
    write_table(restatement.restated_figures(old, after, changed, days), figures)
    return restatement.compare_figures(old, read_table(spark, figures))
