"""What the dashboard reads when tables are missing or damaged."""

import os

import pytest

from fleetlake.plans import flows
from fleetlake.plans.jobs import telemetry


@pytest.fixture()
def published(spark, odd_dir, tmp_path):
    layout = flows.Layout(str(tmp_path))
    flows.build_gold(flows.build_silver(telemetry(spark, odd_dir), layout), layout)
    flows.publish_analytics(spark, layout)
    return layout


def test_missing_list_is_skipped_and_damaged_list_fails(spark, published):
    everything = flows.dashboard_read(spark, published)["scenario_points"].count()
    folder = published.path("hard_brakes_bad_weather")
    os.rename(folder, folder + "-away")
    assert 0 < flows.dashboard_read(spark, published)["scenario_points"].count() < everything
    os.mkdir(folder)
    with open(os.path.join(folder, "part-0.parquet"), "w") as damaged:
        damaged.write("not a table")
    with pytest.raises(Exception, match="hard_brakes"):
        flows.dashboard_read(spark, published)["scenario_points"].count()


def test_unpublished_metric_is_named(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="metric_safety"):
        flows.dashboard_read(spark, flows.Layout(str(tmp_path)))
