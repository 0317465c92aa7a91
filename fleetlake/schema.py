"""Fixed schemas of every table the library reads or writes."""

from pyspark.sql import types as T

# The eleven fields of a driving event with their fixed types.
EVENT_FIELDS = [
    ("event_id", T.LongType()),
    ("vehicle_id", T.StringType()),
    ("ts", T.TimestampType()),
    ("speed_mph", T.DoubleType()),
    ("accel", T.DoubleType()),
    ("lat", T.DoubleType()),
    ("lon", T.DoubleType()),
    ("autopilot_engaged", T.BooleanType()),
    ("disengagement", T.BooleanType()),
    ("hard_brake", T.BooleanType()),
    ("weather", T.StringType()),
]
EVENT_COLUMNS = [name for name, _ in EVENT_FIELDS]

# Required event fields: a NULL in any of them fails the NULL gate.
REQUIRED_FIELDS = ["event_id", "vehicle_id", "ts", "speed_mph"]

# Inclusive physical bounds of the readings (low, high).
READING_BOUNDS = {
    "speed_mph": (0.0, 120.0),
    "accel": (-10.0, 10.0),
    "lat": (37.70, 37.83),
    "lon": (-122.52, -122.36),
}

# Decimal places a conformed reading is rounded to.
READING_DECIMALS = {"speed_mph": 2, "accel": 2, "lat": 6, "lon": 6}


def _struct(fields):
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


EVENT_SCHEMA = _struct(EVENT_FIELDS)
BRONZE_SCHEMA = _struct(EVENT_FIELDS + [("date", T.DateType())])
SILVER_SCHEMA = _struct(
    EVENT_FIELDS
    + [
        ("ts_hour", T.TimestampType()),
        ("lat_bucket", T.DoubleType()),
        ("lon_bucket", T.DoubleType()),
    ]
)

# Statistics recorded for each scored run, in the order they are stored.
RUN_HISTORY_SCHEMA = _struct(
    [
        ("run_ts", T.TimestampType()),
        ("row_count", T.LongType()),
        ("disengagement_rate", T.DoubleType()),
        ("autopilot_share", T.DoubleType()),
        ("max_ts_lag_seconds", T.DoubleType()),
        ("distinct_vehicle_count", T.LongType()),
        ("null_rate_event_id", T.DoubleType()),
        ("null_rate_vehicle_id", T.DoubleType()),
        ("null_rate_ts", T.DoubleType()),
        ("null_rate_speed_mph", T.DoubleType()),
    ]
)
RUN_HISTORY_COLUMNS = [f.name for f in RUN_HISTORY_SCHEMA.fields]

RUN_VEHICLES_SCHEMA = _struct([("run_ts", T.TimestampType()), ("vehicle_id", T.StringType())])

METRIC_COLUMNS = [
    "slice_dimension",
    "slice_value",
    "total_miles",
    "total_autopilot_miles",
    "disengagement_count",
    "event_count",
    "miles_per_disengagement",
    "intervention_rate_per_1k",
]

EVENT_SCENARIO_COLUMNS = [
    "rank",
    "event_id",
    "ts",
    "vehicle_id",
    "speed_mph",
    "accel",
    "weather",
    "lat_bucket",
    "lon_bucket",
]
