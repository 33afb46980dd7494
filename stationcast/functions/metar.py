"""Extract fields from a METAR report line.

Each field comes from the first match of its own regex, anywhere in the line. The parsing is
deliberately simple: gusts, variable wind and negative dew points do not match, and a runway group
such as ``R27/0800`` is parsed as a temperature.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Keywords that identify a report and a missing report.
REPORT_MARKER = "METAR"
NIL_MARKER = "NIL"

# Regexes for the METAR groups: time, wind, visibility, temperature/dew point and pressure.
TIME_GROUP = r"\d{12}"
WIND_GROUP = r"\d{3}\d{2}KT"
VISIBILITY_GROUP = r"\s\d{4}\s"
TEMPERATURE_GROUP = r"\d{2}/\d{2}"
PRESSURE_GROUP = r"Q\d{4}"

# Range of full years that can be read by tools that use nanosecond timestamps.
FIRST_YEAR, LAST_YEAR = 1678, 2261


def is_station_report(line: Column, station: Column) -> Column:
    """Return whether a line contains both the report marker and the station code."""
    return line.contains(REPORT_MARKER) & line.contains(station)


def is_nil(line: Column) -> Column:
    """Return whether a line is a NIL (missing) report; false for a null line."""
    return line.isNotNull() & line.contains(NIL_MARKER)


def is_empty(line: Column) -> Column:
    """Return whether a line is null or empty."""
    return line.isNull() | (line == "")


def extract_groups(line: Column) -> dict[str, Column]:
    """Extract the raw text of each METAR group from a line; null if the group is absent.

    Add these as columns before extracting fields from them, so that each regex is evaluated once.
    """
    return {
        "time_group": _extract_match(line, TIME_GROUP),
        "wind_group": _extract_match(_substring_near_marker(line, "KT", 5), WIND_GROUP),
        "visibility_group": _extract_match(line, VISIBILITY_GROUP),
        "temperature_group": _extract_match(
            _substring_near_marker(line, "/", 2), TEMPERATURE_GROUP
        ),
        "pressure_group": _extract_match(line, PRESSURE_GROUP),
    }


def extract_time(time_group: Column) -> Column:
    """Parse a ``yyyyMMddHHmm`` group as ``timestamp_ntz``; null if invalid or out of range."""
    year = F.substring(time_group, 1, 4)
    month, day, hour, minute = (
        F.substring(time_group, start, 2) for start in (5, 7, 9, 11)
    )
    # A cast is several times faster than make_timestamp_ntz(), which uses decimal arithmetic.
    dash = F.lit("-")
    time_str = F.concat(
        year, dash, month, dash, day, F.lit(" "), hour, F.lit(":"), minute
    )
    return F.when(
        year.between(str(FIRST_YEAR), str(LAST_YEAR)),
        time_str.try_cast("timestamp_ntz"),
    )


def extract_wind(wind_group: Column) -> dict[str, Column]:
    """Extract ``wind_dir`` in degrees and ``wind_speed`` in knots."""
    return {
        "wind_dir": _extract_int(wind_group, 1, 3),
        "wind_speed": _extract_int(wind_group, 4, 2),
    }


def extract_visibility(visibility_group: Column) -> Column:
    """Extract the visibility in metres."""
    return _extract_int(visibility_group, 2, 4)


def extract_temperature(temperature_group: Column) -> Column:
    """Extract the temperature in degrees Celsius."""
    return _extract_int(temperature_group, 1, 2)


def extract_dew_point(temperature_group: Column) -> Column:
    """Extract the dew point in degrees Celsius."""
    return _extract_int(temperature_group, 4, 2)


def extract_pressure(pressure_group: Column) -> Column:
    """Extract the pressure in hectopascals."""
    return _extract_int(pressure_group, 2, 4)


def _extract_match(line: Column, pattern: str) -> Column:
    return F.regexp_substr(line, F.lit(pattern))


def _substring_near_marker(line: Column, marker: str, chars_before: int) -> Column:
    """Return the rest of the line, starting ``chars_before`` characters before the first marker.

    Skipping the prefix is faster than scanning it with a regex.
    """
    return F.substr(line, F.greatest(F.instr(line, marker) - chars_before, F.lit(1)))


def _extract_int(group: Column, start: int, length: int) -> Column:
    return F.substring(group, start, length).cast("int")
