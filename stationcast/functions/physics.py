"""Derived meteorological quantities. Undefined or non-finite results are null."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from stationcast.functions.values import finite_or_null

# Magnus formula coefficients (hectopascals, dimensionless, degrees Celsius).
MAGNUS_PRESSURE = 6.105
MAGNUS_SLOPE = 17.27
MAGNUS_OFFSET = 237.7

# Coefficients of Steadman's apparent temperature in still air (degrees per hectopascal, degrees).
APPARENT_GAIN, APPARENT_OFFSET = 0.33, 4.0


def vapor_pressure(temp: Column, humidity: Column) -> Column:
    """Return the water vapour pressure in hectopascals."""
    return finite_or_null(
        humidity / 100 * MAGNUS_PRESSURE * F.exp(_magnus_exponent(temp))
    )


def relative_humidity(temp: Column, dew_point: Column) -> Column:
    """Return the relative humidity in percent; null if ``dew_point > temp`` (a bad reading)."""
    ratio = F.exp(_magnus_exponent(dew_point) - _magnus_exponent(temp))
    return finite_or_null(F.when(dew_point <= temp, ratio * 100))


def apparent_temperature(temp: Column, humidity: Column) -> Column:
    """Return the apparent (feels-like) temperature in still air, in degrees Celsius."""
    return finite_or_null(
        temp + vapor_pressure(temp, humidity) * APPARENT_GAIN - APPARENT_OFFSET
    )


def wind_components(speed: Column, direction: Column) -> dict[str, Column]:
    """Return the eastward ``wind_u`` and northward ``wind_v`` of a wind from ``direction``."""
    angle = F.radians(F.pmod(direction, F.lit(360.0)))
    return {
        "wind_u": finite_or_null(-speed * F.sin(angle)),
        "wind_v": finite_or_null(-speed * F.cos(angle)),
    }


def dewpoint_approx(temp: Column, humidity: Column) -> Column:
    """Estimate the dew point as the temperature minus 1 degree per 5% of humidity below 100%."""
    return finite_or_null(temp - (100 - humidity) / 5)


def dew_spread(temp: Column, dew_point: Column) -> Column:
    """Return the dew point spread (temperature minus dew point); fog forms near zero."""
    return finite_or_null(temp - dew_point)


def _magnus_exponent(temp: Column) -> Column:
    return F.try_divide(temp * MAGNUS_SLOPE, temp + MAGNUS_OFFSET)
