"""Named jobs: each runs one query over the input tables of a data folder.

Every job takes ``(spark, data_dir)`` where ``data_dir`` holds
``telemetry_bronze``, ``telemetry_late``, ``run_history``, ``run_vehicles``
and ``vehicle_registry`` as Parquet, and returns a DataFrame.  Jobs that must store
tables (landings, layers, run state, reports) write them into a fresh folder
under the shared checkpoint folder and return what they stored, read back.
The input tables themselves are never modified: run state is first copied
into the job's folder and then appended to there.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlake.operators import anomaly, clean, faults, gates, metrics, scenarios, series, serving, star, vehicles
from fleetlake.plans import flows
from fleetlake.plans.drill import fault_drill
from fleetlake.session import job_workspace, stage_table
from fleetlake.sources import bronze as bronze_io
from fleetlake.sources import state
from fleetlake.sources.tables import read_table, write_table


def raw_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def telemetry(spark: SparkSession, data_dir: str) -> DataFrame:
    return raw_table(spark, data_dir, "telemetry_bronze")


def run_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return raw_table(spark, data_dir, "run_history")


def run_vehicles(spark: SparkSession, data_dir: str) -> DataFrame:
    return raw_table(spark, data_dir, "run_vehicles")


def silver(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean.silver_events(telemetry(spark, data_dir))


def stored_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver for jobs that read it more than once, so that it is cleaned only once."""
    return stage_table(silver(spark, data_dir), "silver")


def gold(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return star.build_star(stored_silver(spark, data_dir))


def metric_base(spark: SparkSession, data_dir: str) -> DataFrame:
    g = gold(spark, data_dir)
    return metrics.metric_base(g["fact_drive_events"], g["dim_weather"], g["dim_time"])


def analytics(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return flows.analytics_tables(gold(spark, data_dir))


def _layout(spark: SparkSession, job: str) -> flows.Layout:
    return flows.Layout(job_workspace(spark, job))


def _seed_state(spark: SparkSession, data_dir: str, layout: flows.Layout) -> None:
    """Copy the recorded run state into the job's own store."""
    state.append_history(run_history(spark, data_dir), layout.history)
    state.seed_snapshots(run_vehicles(spark, data_dir), layout.snapshots)


# ---------------------------------------------------------------- landing and cleaning


def land_bronze_job(spark, data_dir):
    layout = _layout(spark, "land_bronze")
    return bronze_io.land_bronze(telemetry(spark, data_dir), layout.bronze)


def read_bronze_job(spark, data_dir):
    layout = _layout(spark, "read_bronze")
    bronze_io.write_bronze(telemetry(spark, data_dir), layout.bronze)
    return bronze_io.read_bronze(spark, layout.bronze)


def build_silver_job(spark, data_dir):
    return flows.build_silver(telemetry(spark, data_dir), _layout(spark, "build_silver"))


def dedup_events_job(spark, data_dir):
    return clean.dedup_events(telemetry(spark, data_dir))


def cast_events_job(spark, data_dir):
    return clean.cast_events(telemetry(spark, data_dir))


def conform_readings_job(spark, data_dir):
    return clean.conform_readings(telemetry(spark, data_dir))


def merge_late_events_job(spark, data_dir):
    layout = _layout(spark, "merge_late_events")
    stored = flows.build_silver(telemetry(spark, data_dir), layout)
    merged = clean.merge_late_events(stored, raw_table(spark, data_dir, "telemetry_late"))
    write_table(merged, layout.path("silver_events"), replaces_input=True)
    return read_table(spark, layout.path("silver_events"))


# ---------------------------------------------------------------- star schema


def dim_weather_job(spark, data_dir):
    return star.dim_weather(silver(spark, data_dir))


def dim_time_job(spark, data_dir):
    return star.dim_time(silver(spark, data_dir))


def dim_location_job(spark, data_dir):
    return star.dim_location(silver(spark, data_dir))


def dim_vehicle_job(spark, data_dir):
    return star.dim_vehicle(silver(spark, data_dir))


def miles_segment_job(spark, data_dir):
    return star.miles_segment(stored_silver(spark, data_dir)).select("event_id", "miles_segment")


def fact_drive_events_job(spark, data_dir):
    return gold(spark, data_dir)["fact_drive_events"]


def build_gold_job(spark, data_dir):
    layout = _layout(spark, "build_gold")
    return flows.build_gold(flows.build_silver(telemetry(spark, data_dir), layout), layout)


def transform_rebuild_job(spark, data_dir):
    return flows.transform_rebuild(telemetry(spark, data_dir), _layout(spark, "transform_rebuild"))


# ---------------------------------------------------------------- metrics and scenarios


def metric_overall_job(spark, data_dir):
    return metrics.metric_overall(metric_base(spark, data_dir))


def metric_by_mode_job(spark, data_dir):
    return metrics.metric_by_mode(metric_base(spark, data_dir))


def metric_by_weather_job(spark, data_dir):
    return metrics.metric_by_weather(metric_base(spark, data_dir))


def metric_by_time_of_day_job(spark, data_dir):
    return metrics.metric_by_time_of_day(metric_base(spark, data_dir))


def metric_safety_job(spark, data_dir):
    return metrics.metric_safety(metric_base(spark, data_dir))


def daily_metric_safety_job(spark, data_dir):
    g = gold(spark, data_dir)
    return metrics.daily_metric_safety(g["fact_drive_events"], g["dim_weather"], g["dim_time"])


def ingest_profile_job(spark, data_dir):
    return metrics.ingest_profile(telemetry(spark, data_dir))


def approx_ingest_profile_job(spark, data_dir):
    return metrics.ingest_profile(telemetry(spark, data_dir), approximate=True)


def approx_daily_vehicle_counts_job(spark, data_dir):
    return metrics.daily_vehicle_counts(telemetry(spark, data_dir), approximate=True)


def disengagement_clusters_job(spark, data_dir):
    g = gold(spark, data_dir)
    return scenarios.disengagement_clusters(g["fact_drive_events"], g["dim_location"])


def hard_brakes_bad_weather_job(spark, data_dir):
    g = gold(spark, data_dir)
    return scenarios.hard_brakes_bad_weather(g["fact_drive_events"], g["dim_weather"], g["dim_location"], g["dim_vehicle"])


def highspeed_autopilot_poor_weather_job(spark, data_dir):
    g = gold(spark, data_dir)
    return scenarios.highspeed_autopilot_poor_weather(
        g["fact_drive_events"], g["dim_weather"], g["dim_location"], g["dim_vehicle"]
    )


def scenario_daily_counts_job(spark, data_dir):
    g = gold(spark, data_dir)
    return scenarios.scenario_daily_counts(g["fact_drive_events"], g["dim_weather"])


def scenario_context_job(spark, data_dir):
    events = stored_silver(spark, data_dir)
    tables = flows.analytics_tables(star.build_star(events))
    lists = ["hard_brakes_bad_weather", "highspeed_autopilot_poor_weather"]
    return scenarios.scenario_context(events, {name: tables[name] for name in lists})


def publish_analytics_job(spark, data_dir):
    layout = _layout(spark, "publish_analytics")
    flows.build_gold(flows.build_silver(telemetry(spark, data_dir), layout), layout)
    return flows.publish_analytics(spark, layout)


def late_restatement_job(spark, data_dir):
    layout = _layout(spark, "late_restatement")
    flows.publish_daily_figures(flows.build_silver(telemetry(spark, data_dir), layout), layout)
    return flows.restate_late(raw_table(spark, data_dir, "telemetry_late"), layout)


# ---------------------------------------------------------------- serving


def metric_slice_job(spark, data_dir, slice_dimension="weather", slice_value="rain"):
    return serving.metric_slice(metrics.metric_safety(metric_base(spark, data_dir)), slice_dimension, slice_value)


def kpi_cards_job(spark, data_dir):
    return serving.kpi_cards(metrics.metric_safety(metric_base(spark, data_dir)))


def _points(spark, data_dir):
    a = analytics(spark, data_dir)
    return serving.scenario_points(*(a[n] for n in flows.SCENARIO_TABLES))


def scenario_points_job(spark, data_dir):
    return _points(spark, data_dir)


def hotspot_hexbin_job(spark, data_dir):
    return serving.hotspot_hexbin(_points(spark, data_dir))


def hotspot_hexbin_weighted_job(spark, data_dir):
    tables = analytics(spark, data_dir)
    return serving.hotspot_hexbin_weighted(
        tables["disengagement_clusters"], tables["hard_brakes_bad_weather"], tables["highspeed_autopilot_poor_weather"]
    )


def hotspot_centroid_job(spark, data_dir):
    return serving.hotspot_centroid(_points(spark, data_dir))


def hourly_trend_job(spark, data_dir):
    return serving.hourly_trend(star.keyed_events(stored_silver(spark, data_dir)))


def dashboard_read_job(spark, data_dir):
    """Publish, then load what the dashboard shows: the headline cards, the map
    points and the hourly trend, told apart by ``section``."""
    layout = _layout(spark, "dashboard_read")
    flows.build_gold(flows.build_silver(telemetry(spark, data_dir), layout), layout)
    flows.publish_analytics(spark, layout)
    views = flows.dashboard_read(spark, layout)
    shown = ["kpi_cards", "scenario_points", "hourly_trend"]
    sections = [views[name].withColumn("section", F.lit(name)) for name in shown if name in views]
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), sections)


# ---------------------------------------------------------------- vehicles


def _fact_events(spark, data_dir):
    return star.keyed_events(stored_silver(spark, data_dir))


def vehicle_safety_league_job(spark, data_dir):
    return vehicles.vehicle_safety_league(_fact_events(spark, data_dir))


def vehicle_history_job(spark, data_dir):
    path = _layout(spark, "vehicle_history").path("vehicle_history")
    write_table(vehicles.vehicle_history(_fact_events(spark, data_dir), raw_table(spark, data_dir, "vehicle_registry")), path)
    return read_table(spark, path)


def trip_summary_job(spark, data_dir):
    return vehicles.trip_summary(stored_silver(spark, data_dir))


# ---------------------------------------------------------------- tier 1 gates


def schema_check_job(spark, data_dir):
    return gates.schema_check(silver(spark, data_dir))


def null_check_job(spark, data_dir):
    return gates.null_check(silver(spark, data_dir))


def range_check_job(spark, data_dir):
    return gates.range_check(silver(spark, data_dir))


def uniqueness_check_job(spark, data_dir):
    return gates.uniqueness_check(silver(spark, data_dir))


def tier1_checks_job(spark, data_dir):
    return gates.tier1_checks(silver(spark, data_dir))


def referential_integrity_check_job(spark, data_dir):
    g = gold(spark, data_dir)
    return gates.referential_integrity_check(g["fact_drive_events"], g)


def row_parity_check_job(spark, data_dir):
    s = stored_silver(spark, data_dir)
    return gates.row_parity_check(s, star.build_star(s)["fact_drive_events"])


# ---------------------------------------------------------------- tier 2 and run state


def run_summary_job(spark, data_dir):
    return anomaly.run_summary(silver(spark, data_dir))


def daily_run_summaries_job(spark, data_dir):
    return anomaly.daily_run_summaries(silver(spark, data_dir))


def current_vehicles_job(spark, data_dir):
    return anomaly.current_vehicles(silver(spark, data_dir))


def trailing_baseline_job(spark, data_dir):
    return anomaly.trailing_baseline(run_history(spark, data_dir))


def volume_drop_job(spark, data_dir):
    return anomaly.volume_drop(run_history(spark, data_dir))


def freshness_job(spark, data_dir):
    return anomaly.freshness(run_history(spark, data_dir))


def drift_job(spark, data_dir):
    return anomaly.drift(run_history(spark, data_dir))


def vehicle_dropout_job(spark, data_dir):
    previous = anomaly.latest_snapshot(run_vehicles(spark, data_dir))
    return anomaly.vehicle_dropout(anomaly.current_vehicles(silver(spark, data_dir)), previous)


def tier2_checks_job(spark, data_dir):
    s = stored_silver(spark, data_dir)
    return anomaly.tier2_checks(
        anomaly.run_summary(s), anomaly.current_vehicles(s), run_history(spark, data_dir), run_vehicles(spark, data_dir)
    )


def tier2_daily_backfill_job(spark, data_dir):
    return anomaly.tier2_daily_backfill(stored_silver(spark, data_dir), run_history(spark, data_dir), run_vehicles(spark, data_dir))


def tier2_series_backfill_job(spark, data_dir):
    registry = raw_table(spark, data_dir, "vehicle_registry")
    events = stage_table(vehicles.with_registration(silver(spark, data_dir), registry), "registered")
    return series.tier2_series_backfill(events, ["fleet", "region"])


def append_run_history_job(spark, data_dir):
    layout = _layout(spark, "append_run_history")
    state.append_history(run_history(spark, data_dir), layout.history)
    state.append_history(anomaly.run_summary(silver(spark, data_dir)), layout.history)
    return state.load_history(spark, layout.history)


def save_vehicle_snapshot_job(spark, data_dir):
    layout = _layout(spark, "save_vehicle_snapshot")
    state.seed_snapshots(run_vehicles(spark, data_dir), layout.snapshots)
    state.save_snapshot(anomaly.current_vehicles(silver(spark, data_dir)), anomaly.DEFAULT_AS_OF, layout.snapshots)
    return state.load_snapshots(spark, layout.snapshots)


def _audit_layout(spark, data_dir):
    layout = _layout(spark, "quality_audit")
    flows.build_gold(flows.build_silver(telemetry(spark, data_dir), layout), layout)
    _seed_state(spark, data_dir, layout)
    return layout


def quality_audit_job(spark, data_dir):
    return flows.quality_audit(spark, _audit_layout(spark, data_dir))


def quality_report_job(spark, data_dir):
    return flows.explained_audit(spark, _audit_layout(spark, data_dir))


def overall_status_job(spark, data_dir):
    return anomaly.overall_status(quality_audit_job(spark, data_dir))


def gated_run_job(spark, data_dir):
    layout = _layout(spark, "gated_run")
    _seed_state(spark, data_dir, layout)
    return flows.gated_run(telemetry(spark, data_dir), layout)


def quarantine_publish_job(spark, data_dir):
    return flows.quarantine_publish(telemetry(spark, data_dir), _layout(spark, "quarantine_publish"))


# ---------------------------------------------------------------- faults


def inject_drop_vehicles_job(spark, data_dir):
    return faults.inject_drop_vehicles(telemetry(spark, data_dir))


def inject_spike_disengagements_job(spark, data_dir):
    return faults.inject_spike_disengagements(telemetry(spark, data_dir))


def inject_null_field_job(spark, data_dir):
    return faults.inject_null_field(telemetry(spark, data_dir))


def inject_volume_drop_job(spark, data_dir):
    return faults.inject_volume_drop(telemetry(spark, data_dir))


def fault_drill_job(spark, data_dir):
    return fault_drill(telemetry(spark, data_dir), run_history(spark, data_dir), run_vehicles(spark, data_dir))
