"""Calendar features, cyclic encodings and time-step arithmetic (30-minute steps by default).

Timestamps are ``timestamp_ntz``, so results do not depend on the session time zone.
"""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

STEP_SECONDS = 1800

# Amplitude and phase of the solar declination, in radians.
DECLINATION_AMPLITUDE = 0.409
DECLINATION_PHASE = 1.39
MEAN_YEAR_DAYS = 365.25


def calendar_parts(timestamp: Column) -> dict[str, Column]:
    """Return 0-based ``hour`` and ``weekday`` (Monday = 0), 1-based ``day_of_year``, ``month``."""
    return {
        "hour": F.hour(timestamp),
        "weekday": F.weekday(timestamp),
        "day_of_year": F.dayofyear(timestamp),
        "month": F.month(timestamp),
    }


def cyclic_encode(name: str, value: Column, period: float) -> dict[str, Column]:
    """Encode a periodic value as ``<name>_sin`` and ``<name>_cos``."""
    angle = _angle(value, period)
    return {f"{name}_sin": F.sin(angle), f"{name}_cos": F.cos(angle)}


def is_weekend(timestamp: Column) -> Column:
    """Return 1.0 on Saturday and Sunday, and 0.0 on other days."""
    return (F.weekday(timestamp) >= 5).cast("double")


def solar_zenith_proxy(timestamp: Column) -> Column:
    """Return a proxy for the sun's position in [0, 1]. It ignores latitude and peaks at noon."""
    year_angle = _angle(F.dayofyear(timestamp), MEAN_YEAR_DAYS)
    declination = F.sin(year_angle - DECLINATION_PHASE) * DECLINATION_AMPLITUDE
    return F.acos(F.cos(_angle(F.hour(timestamp), 24)) * F.cos(declination)) / math.pi


def steps_between(
    start: Column, end: Column, step_seconds: int = STEP_SECONDS
) -> Column:
    """Count the whole time steps from ``start`` to ``end``. Assumes ``end >= start``."""
    return F.call_function("div", end - start, _step_interval(step_seconds))


def add_steps(
    timestamp: Column, steps: Column | int, step_seconds: int = STEP_SECONDS
) -> Column:
    """Add a number of time steps to a timestamp."""
    return timestamp + _step_interval(step_seconds) * steps


def month_number(timestamp: Column) -> Column:
    """Return the year and month as a sortable ``yyyyMM`` integer, such as 201203."""
    return F.year(timestamp) * 100 + F.month(timestamp)


def _angle(value: Column, period: float) -> Column:
    return value * math.tau / period


def _step_interval(seconds: int) -> Column:
    return F.make_dt_interval(secs=F.lit(seconds))
