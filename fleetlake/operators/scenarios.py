"""Ranked scenario datasets mined from the fact.

Each list is complete (no limit) and ranked densely from 1 in a total order,
numbered with the distributed ranking helper.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlake.functions.expressions import MICROS_PER_HOUR
from fleetlake.functions.ranking import global_row_number, group_positions, row_number_within_sets
from fleetlake.schema import EVENT_COLUMNS, EVENT_SCENARIO_COLUMNS
from fleetlake.session import stage_table

# Weather conditions, exactly as stored, that count as bad for hard brakes.
BAD_BRAKING_WEATHER = ["rain", "snow"]
# The only condition that is not poor weather for high-speed autopilot.
CLEAR_WEATHER = "clear"
HIGH_SPEED_MPH = 65.0
# Consecutive readings of a vehicle that are searched together for the context of an event.
CONTEXT_BLOCK = 128


def disengagement_clusters(fact: DataFrame, location: DataFrame) -> DataFrame:
    """Grid cells ranked by disengagement count, highest first."""
    counts = (
        fact.where(F.col("disengagement"))
        .groupBy("location_key")
        .agg(F.count(F.lit(1)).alias("disengagement_count"))
        .join(location, "location_key")
    )
    return ranked_clusters(counts)


def ranked_clusters(counts: DataFrame) -> DataFrame:
    order = [
        F.col("disengagement_count").desc(),
        F.col("lat_bucket").asc_nulls_last(),
        F.col("lon_bucket").asc_nulls_last(),
    ]
    return global_row_number(counts, order).select("rank", "lat_bucket", "lon_bucket", "disengagement_count")


def _event_payload(events: DataFrame, weather: DataFrame, location: DataFrame, vehicle: DataFrame) -> DataFrame:
    return (
        events.join(vehicle.select("vehicle_key", "vehicle_id"), "vehicle_key")
        .join(location.select("location_key", "lat_bucket", "lon_bucket"), "location_key")
    )


def hard_brakes_bad_weather(fact: DataFrame, weather: DataFrame, location: DataFrame, vehicle: DataFrame) -> DataFrame:
    """Hard brakes in rain or snow, most negative acceleration first."""
    bad = weather.where(F.col("condition").isin(BAD_BRAKING_WEATHER)).select("weather_key", F.col("condition").alias("weather"))
    events = fact.where(F.col("hard_brake")).join(bad, "weather_key")
    ranked = global_row_number(
        _event_payload(events, weather, location, vehicle),
        [F.col("accel").asc_nulls_last(), F.col("event_id").asc_nulls_last()],
    )
    return ranked.select(*EVENT_SCENARIO_COLUMNS)


def highspeed_autopilot_poor_weather(
    fact: DataFrame, weather: DataFrame, location: DataFrame, vehicle: DataFrame
) -> DataFrame:
    """Autopilot events above 65 mph in any weather but exactly 'clear', fastest first."""
    poor = weather.where(~F.col("condition").eqNullSafe(CLEAR_WEATHER)).select(
        "weather_key", F.col("condition").alias("weather")
    )
    events = fact.where(F.col("autopilot_engaged") & (F.col("speed_mph") > HIGH_SPEED_MPH)).join(poor, "weather_key")
    ranked = global_row_number(
        _event_payload(events, weather, location, vehicle),
        [F.col("speed_mph").desc_nulls_last(), F.col("event_id").asc_nulls_last()],
    )
    return ranked.select(*EVENT_SCENARIO_COLUMNS)


def all_scenarios(fact: DataFrame, weather: DataFrame, location: DataFrame, vehicle: DataFrame) -> dict[str, DataFrame]:
    """The three scenario lists, numbered together in one distributed pass.

    Each list's sort columns are filled only on its own rows, so ordering by
    (list, every sort column) orders each list by its own key.  Equal to the
    three single-list functions.
    """
    cells = (
        fact.where(F.col("disengagement"))
        .groupBy("location_key")
        .agg(F.count(F.lit(1)).alias("disengagement_count"))
        .join(location, "location_key")
        .select(
            F.lit(1).alias("_list"),
            "lat_bucket",
            "lon_bucket",
            "disengagement_count",
            F.col("disengagement_count").alias("_count"),
        )
    )
    bad = weather.where(F.col("condition").isin(BAD_BRAKING_WEATHER)).select("weather_key", F.col("condition").alias("weather"))
    brakes = _event_payload(fact.where(F.col("hard_brake")).join(bad, "weather_key"), weather, location, vehicle).select(
        F.lit(2).alias("_list"), *EVENT_SCENARIO_COLUMNS[1:], F.col("accel").alias("_accel")
    )
    poor = weather.where(~F.col("condition").eqNullSafe(CLEAR_WEATHER)).select("weather_key", F.col("condition").alias("weather"))
    fast = _event_payload(
        fact.where(F.col("autopilot_engaged") & (F.col("speed_mph") > HIGH_SPEED_MPH)).join(poor, "weather_key"),
        weather,
        location,
        vehicle,
    ).select(F.lit(3).alias("_list"), *EVENT_SCENARIO_COLUMNS[1:], F.col("speed_mph").alias("_speed"))
    union = cells.unionByName(brakes, allowMissingColumns=True).unionByName(fast, allowMissingColumns=True)
    order = [
        F.col("_count").desc_nulls_last(),
        F.when(F.col("_list") == 1, F.col("lat_bucket")).asc_nulls_last(),
        F.when(F.col("_list") == 1, F.col("lon_bucket")).asc_nulls_last(),
        F.col("_accel").asc_nulls_last(),
        F.col("_speed").desc_nulls_last(),
        F.col("event_id").asc_nulls_last(),
    ]
    ranked = row_number_within_sets(union, "_list", order, "rank")
    return {
        "disengagement_clusters": ranked.where(F.col("_list") == 1).select(
            "rank", "lat_bucket", "lon_bucket", "disengagement_count"
        ),
        "hard_brakes_bad_weather": ranked.where(F.col("_list") == 2).select(*EVENT_SCENARIO_COLUMNS),
        "highspeed_autopilot_poor_weather": ranked.where(F.col("_list") == 3).select(*EVENT_SCENARIO_COLUMNS),
    }


def scenario_daily_counts(fact: DataFrame, weather: DataFrame) -> DataFrame:
    """Per UTC day of the fact's ``ts``: events, disengagements, and the rows
    the two event scenario lists hold for that day, to follow scenario
    volume run by run.  One aggregation over the fact joined to the weather
    dimension; days without fact rows are absent."""
    from fleetlake.functions.expressions import count_true, utc_date

    cond = F.col("condition")
    base = fact.join(weather.select("weather_key", "condition"), "weather_key")
    return base.groupBy(utc_date("ts").alias("day")).agg(
        F.count(F.lit(1)).alias("event_count"),
        count_true(F.col("disengagement")).alias("disengagement_count"),
        count_true(F.col("hard_brake") & cond.isin(BAD_BRAKING_WEATHER)).alias("hard_brakes_bad_weather"),
        count_true(F.col("autopilot_engaged") & (F.col("speed_mph") > HIGH_SPEED_MPH) & ~cond.eqNullSafe(CLEAR_WEATHER)).alias(
            "highspeed_autopilot_poor_weather"
        ),
    )


def _with_moment(events: DataFrame, readings: DataFrame) -> DataFrame:
    """Listed events with their ``vehicle_id`` and ``ts``, looked up if the list leaves them out."""
    if {"vehicle_id", "ts"} <= set(events.columns):
        return events
    same = F.col("e.event_id").eqNullSafe(F.col("r.event_id"))
    found = events.select("rank", "event_id").alias("e").join(readings.alias("r"), same)
    return found.select("rank", "e.event_id", "vehicle_id", "ts")


def scenario_context(silver: DataFrame, event_lists: dict[str, DataFrame], steps: int = 5) -> DataFrame:
    """Readings up to ``steps`` places before and after every event of the named lists.

    Events are numbered once within their vehicle, hour by hour, so that a busy
    vehicle is spread over many tasks. The listed events are numbered along with them
    and so find their own place. Neighbours then meet in blocks of consecutive places.
    """
    readings = silver.select(*EVENT_COLUMNS).dropna(subset=["vehicle_id", "ts"])
    named = [
        _with_moment(events, readings).select(F.lit(name).alias("scenario"), "rank", "event_id", "vehicle_id", "ts")
        for name, events in event_lists.items()
    ]
    both = readings.unionByName(reduce(DataFrame.unionByName, named), allowMissingColumns=True)
    is_reading = F.col("scenario").isNull()
    order = [F.col("ts").asc(), F.col("event_id").asc_nulls_last(), is_reading.desc()]
    hour = F.floor(F.unix_micros("ts") / F.lit(MICROS_PER_HOUR))
    placed = stage_table(group_positions(both, ["vehicle_id"], hour, order, "place", counted=is_reading), "places")

    block = lambda place: F.floor(place / F.lit(CONTEXT_BLOCK))
    blocks = F.sequence(block(F.col("place") - steps), block(F.col("place") + steps))
    flagged = placed.where(~is_reading).select(
        "scenario", "rank", "event_id", "vehicle_id", F.col("place").alias("own_place"), F.explode(blocks).alias("block")
    )
    context = placed.where(is_reading).drop("scenario", "rank").withColumnRenamed("event_id", "context_event_id")
    # Both sides are dealt out by the size of the stored readings.
    context = context.withColumn("block", block(F.col("place")))
    context = context.repartition(4 * placed.rdd.getNumPartitions(), "vehicle_id", "block")
    step = F.col("place") - F.col("own_place")
    found = flagged.join(context, ["vehicle_id", "block"]).where(step.between(-steps, steps))
    return found.select("scenario", "rank", "event_id", step.cast("int").alias("step"), "context_event_id", *EVENT_COLUMNS[2:])
