"""Column expressions used across operators.

They are written in UTC arithmetic on microseconds so results never depend on
the session time zone, and keep all work inside Spark's generated code.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MICROS_PER_HOUR = 3_600 * MICROS_PER_SECOND
MICROS_PER_DAY = 86_400 * MICROS_PER_SECOND


def col_(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def epoch_seconds(ts) -> Column:
    """Seconds since the epoch with microsecond fractions."""
    return F.unix_micros(col_(ts)) / F.lit(1e6)


def utc_hour_start(ts) -> Column:
    """The timestamp truncated to its UTC hour."""
    micros = F.unix_micros(col_(ts))
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(MICROS_PER_HOUR)))


def utc_date(ts) -> Column:
    """The UTC calendar date of a timestamp; NULL for NULL."""
    days = F.floor(F.unix_micros(col_(ts)) / F.lit(MICROS_PER_DAY)).cast("int")
    return F.date_from_unix_date(days)


def utc_hour_of_day(ts) -> Column:
    """The UTC hour 0..23 of a timestamp, as bigint."""
    return F.pmod(F.floor(F.unix_micros(col_(ts)) / F.lit(MICROS_PER_HOUR)), F.lit(24)).cast("bigint")


def next_utc_midnight(day) -> Column:
    """Midnight UTC at the start of the day after ``day``."""
    return F.timestamp_micros((F.unix_date(col_(day)).cast("bigint") + 1) * F.lit(MICROS_PER_DAY))


def round_half_away(x, scale: int) -> Column:
    """Round half away from zero to ``scale`` decimals."""
    return F.round(col_(x), scale)


def grid_bucket(x, cells_per_degree: float = 1000.0) -> Column:
    """Centre of the grid cell holding ``x``: ``round(x * n) / n``."""
    return F.round(col_(x) * F.lit(cells_per_degree), 0) / F.lit(cells_per_degree)


def clamp(x, low: float, high: float) -> Column:
    """Clamp into ``[low, high]``; NULL stays NULL."""
    c = col_(x)
    return F.when(c.isNotNull(), F.greatest(F.lit(low), F.least(F.lit(high), c)))


def seeded_uniform(seed: int, key="event_id") -> Column:
    """A repeatable uniform value in [0, 1) per key.

    The first eight hex digits of ``md5('<seed>:<key>')`` read as an unsigned
    integer over 2^32.  It depends only on the key, never on partitioning, so
    repeats of a key always draw the same value.  NULL for a NULL key.
    """
    text = F.concat(F.lit(f"{seed}:"), col_(key).cast("string"))
    return F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("double") / F.lit(4294967296.0)


def is_true(c) -> Column:
    """True only for a true flag; NULL counts as not true."""
    return F.coalesce(col_(c), F.lit(False))


def count_true(predicate: Column) -> Column:
    """Rows where ``predicate`` is true (NULL is not counted), as bigint."""
    return F.count_if(predicate).cast("bigint")


def null_safe_key(c: str, prefix: str = "_k") -> list[Column]:
    """Two columns that compare equal exactly when ``c`` is null-safe equal.

    Used as join and partition keys so a NULL value forms its own group
    without a sentinel that could collide with real values.
    """
    return [
        F.col(c).isNull().alias(f"{prefix}_{c}_null"),
        F.coalesce(F.col(c).cast("string"), F.lit("")).alias(f"{prefix}_{c}_val"),
    ]


def null_safe_key_names(c: str, prefix: str = "_k") -> list[str]:
    return [f"{prefix}_{c}_null", f"{prefix}_{c}_val"]
