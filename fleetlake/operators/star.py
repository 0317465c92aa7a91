"""Star schema: four dimensions and the drive-event fact.

Surrogate keys are dense 1-based positions in natural-key order (NULL last),
numbered with the distributed ranking helper so no dimension build funnels
through a single task.  Keys are renumbered on every build.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlake.functions.expressions import epoch_seconds, null_safe_key, null_safe_key_names, utc_date, utc_hour_of_day
from fleetlake.functions.ranking import DEFAULT_SLICE_ROWS, add_time_slices, global_row_number, row_number_within_sets

# Vehicle model by the remainder of the id's number divided by 4.
VEHICLE_MODELS = {0: "Model S", 1: "Model 3", 2: "Model X"}
OTHER_VEHICLE_MODEL = "Model Y"

# Parts of the day by UTC hour: night 0-5, morning 6-11, afternoon 12-17,
# evening otherwise (including a NULL hour).
TIME_OF_DAY_BANDS = [(0, 5, "night"), (6, 11, "morning"), (12, 17, "afternoon")]
OTHER_TIME_OF_DAY = "evening"

# Events without one of these have no place in the fact.
FACT_FIELDS = ["vehicle_id", "ts", "weather", "lat_bucket", "lon_bucket"]


def time_of_day(hour: Column) -> Column:
    expr = None
    for lo, hi, label in TIME_OF_DAY_BANDS:
        cond = hour.between(lo, hi)
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return expr.otherwise(OTHER_TIME_OF_DAY)


def dim_weather(silver: DataFrame) -> DataFrame:
    """One row per distinct weather value as stored, NULL included."""
    distinct = silver.select(F.col("weather").alias("condition")).distinct()
    ranked = global_row_number(distinct, [F.col("condition").asc_nulls_last()], "weather_key")
    return ranked.select("weather_key", "condition")


def dim_time(silver: DataFrame) -> DataFrame:
    """One row per observed UTC hour, NULL included, with hour, day and part of day."""
    hours = silver.select(F.col("ts_hour").alias("hour_ts")).distinct()
    ranked = global_row_number(hours, [F.col("hour_ts").asc_nulls_last()], "time_key")
    hour = utc_hour_of_day("hour_ts")
    return ranked.select(
        "time_key",
        "hour_ts",
        hour.alias("hour"),
        utc_date("hour_ts").alias("day"),
        time_of_day(hour).alias("time_of_day"),
    )


def dim_location(silver: DataFrame) -> DataFrame:
    """One row per observed grid cell, pairs with NULLs included."""
    cells = silver.select("lat_bucket", "lon_bucket").distinct()
    order = [F.col("lat_bucket").asc_nulls_last(), F.col("lon_bucket").asc_nulls_last()]
    return global_row_number(cells, order, "location_key").select("location_key", "lat_bucket", "lon_bucket")


def vehicle_model(vehicle_id: Column) -> Column:
    """Model derived from the number after the id's first three characters."""
    number = F.trim(F.substring(vehicle_id, 4, 1 << 30)).try_cast("bigint")
    rem = number % F.lit(4)
    expr = None
    for value, label in VEHICLE_MODELS.items():
        expr = F.when(rem == value, label) if expr is None else expr.when(rem == value, label)
    return expr.otherwise(OTHER_VEHICLE_MODEL)


def dim_vehicle(silver: DataFrame) -> DataFrame:
    """One current row per vehicle id as stored (NULL included), SCD2-shaped.

    ``valid_from`` is the id's first non-NULL ``ts``; the aggregation is
    combined map-side, so a hot vehicle costs no more than a cold one.
    """
    firsts = silver.groupBy("vehicle_id").agg(F.min("ts").alias("valid_from"))
    ranked = global_row_number(firsts, [F.col("vehicle_id").asc_nulls_last()], "vehicle_key")
    return ranked.select(
        "vehicle_key",
        "vehicle_id",
        vehicle_model(F.col("vehicle_id")).alias("model"),
        "valid_from",
        F.lit(None).cast("timestamp").alias("valid_to"),
        F.lit(True).alias("is_current"),
    )


def miles_segment(silver: DataFrame, slice_rows: int = DEFAULT_SLICE_ROWS) -> DataFrame:
    """Add ``miles_segment``: speed times hours since the vehicle's previous event."""
    return with_previous_event(silver, slice_rows).drop("_slice", "_prev_ts")


def miles_since(previous_ts: str) -> Column:
    """Miles that a vehicle drove since then at the speed of the event; 0 where one is unknown."""
    seconds = epoch_seconds("ts") - epoch_seconds(previous_ts)
    return F.coalesce(F.col("speed_mph") * seconds / F.lit(3600.0), F.lit(0.0))


def with_previous_event(silver: DataFrame, slice_rows: int = DEFAULT_SLICE_ROWS) -> DataFrame:
    """Add ``miles_segment``, the ``_prev_ts`` of the vehicle's previous event and
    the time ``_slice`` of the vehicle that an event lies in.

    Within a vehicle (NULL ids form one group) rows are ordered by ``ts`` then
    ``event_id``, NULL ``ts`` last.  The value is 0 when the product is NULL
    (first row, NULL speed, NULL ``ts`` on either side); no gap is capped.

    A single vehicle may hold a large share of all rows, so the lag is not
    computed over a whole vehicle in one task.  Vehicles with more than
    ``slice_rows`` rows are cut into time slices; the lag runs inside each
    slice, and the first row of a slice takes the last ``ts`` of the
    vehicle's previous non-empty slice. Only slices after a vehicle's first have
    one, which are so few that their table is broadcast; events move once.
    """
    keys = null_safe_key_names("vehicle_id")
    rows = add_time_slices(silver.select("*", *null_safe_key("vehicle_id")), keys, "ts", slice_rows)

    last_in_slice = rows.where(F.col("ts").isNotNull()).groupBy(*keys, "_slice").agg(F.max("ts").alias("_last"))
    boundary = last_in_slice.select(
        *keys,
        "_slice",
        F.lag("_last").over(Window.partitionBy(*keys).orderBy("_slice")).alias("_slice_prev_ts"),
    ).where("_slice > 0")
    rows = rows.join(F.broadcast(boundary), [*keys, "_slice"], "left").drop(*keys)

    w = Window.partitionBy("vehicle_id", "_slice").orderBy(F.col("ts").asc_nulls_last(), F.col("event_id").asc_nulls_last())
    prev_in_slice = F.lag("ts").over(w)
    is_first = F.row_number().over(w) == 1
    with_prev = rows.withColumn("_prev_ts", F.when(is_first, F.col("_slice_prev_ts")).otherwise(prev_in_slice))
    return with_prev.withColumn("miles_segment", miles_since("_prev_ts")).drop("_slice_prev_ts")


def keyed_events(silver: DataFrame) -> DataFrame:
    """Events with their mileage that have a vehicle, time, weather and position,
    which are those of the fact. Mileage is computed over all events first."""
    return silver.transform(miles_segment).dropna(subset=FACT_FIELDS)


def fact_drive_events(
    silver: DataFrame,
    weather: DataFrame,
    time: DataFrame,
    location: DataFrame,
    vehicle: DataFrame,
) -> DataFrame:
    """Silver events keyed by the four dimensions, with their mileage.

    Mileage is computed over all silver rows first; rows with a NULL vehicle,
    ``ts``, weather or position then fall out of the inner joins.  The joins
    are plain equi-joins: adaptive execution broadcasts each dimension whose
    measured size is small, and splits skewed keys otherwise.
    """
    events = keyed_events(silver)
    current = vehicle.where("is_current").select("vehicle_id", "vehicle_key")
    joined = (
        events.join(current, "vehicle_id")
        .join(time.select(F.col("hour_ts").alias("ts_hour"), "time_key"), "ts_hour")
        .join(weather.select(F.col("condition").alias("weather"), "weather_key"), "weather")
        .join(location.select("lat_bucket", "lon_bucket", "location_key"), ["lat_bucket", "lon_bucket"])
    )
    return joined.select(
        "event_id",
        "ts",
        "vehicle_key",
        "time_key",
        "weather_key",
        "location_key",
        "speed_mph",
        "accel",
        "autopilot_engaged",
        "disengagement",
        "hard_brake",
        "miles_segment",
    )


def all_dimensions(silver: DataFrame) -> dict[str, DataFrame]:
    """The four dimensions from one pass over silver and one numbering.

    A grouping-sets aggregation finds the distinct members of every
    dimension (and each vehicle's first ``ts``) in a single scan and shuffle.
    The members of all four are then numbered together in the order
    (dimension, natural key), so one distributed numbering serves all of
    them; subtracting the member count of the dimensions before it gives
    each dimension's own dense 1-based key.  Equal to the four ``dim_*``
    functions.
    """
    keys = ["weather", "ts_hour", "lat_bucket", "lon_bucket", "vehicle_id"]
    members = (
        silver.groupingSets(
            [["weather"], ["ts_hour"], ["lat_bucket", "lon_bucket"], ["vehicle_id"]], *keys
        )
        .agg(F.min("ts").alias("valid_from"), F.grouping_id().alias("_gid"))
    )
    keyed = row_number_within_sets(members, "_gid", [F.col(k).asc_nulls_last() for k in keys], "_key")

    def member(*grouped: str) -> DataFrame:
        # grouping_id has a 0 bit for every grouped column, in key order.
        gid = sum(1 << (len(keys) - 1 - i) for i, k in enumerate(keys) if k not in grouped)
        return keyed.where(F.col("_gid") == gid)

    hour = utc_hour_of_day("ts_hour")
    return {
        "dim_weather": member("weather").select(F.col("_key").alias("weather_key"), F.col("weather").alias("condition")),
        "dim_time": member("ts_hour").select(
            F.col("_key").alias("time_key"),
            F.col("ts_hour").alias("hour_ts"),
            hour.alias("hour"),
            utc_date("ts_hour").alias("day"),
            time_of_day(hour).alias("time_of_day"),
        ),
        "dim_location": member("lat_bucket", "lon_bucket").select(
            F.col("_key").alias("location_key"), "lat_bucket", "lon_bucket"
        ),
        "dim_vehicle": member("vehicle_id").select(
            F.col("_key").alias("vehicle_key"),
            "vehicle_id",
            vehicle_model(F.col("vehicle_id")).alias("model"),
            "valid_from",
            F.lit(None).cast("timestamp").alias("valid_to"),
            F.lit(True).alias("is_current"),
        ),
    }


def build_star(silver: DataFrame) -> dict[str, DataFrame]:
    """The four dimensions and the fact, lazily, keyed by table name."""
    dims = all_dimensions(silver)
    fact = fact_drive_events(silver, dims["dim_weather"], dims["dim_time"], dims["dim_location"], dims["dim_vehicle"])
    return {**dims, "fact_drive_events": fact}
