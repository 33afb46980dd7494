"""DuckDB SQL fragments shared by the reference queries."""

from collections.abc import Iterable

SERIES_WINDOW = "PARTITION BY station ORDER BY datetime, obs_id"
PRECEDING_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW"
FOLLOWING_FRAME = "ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING"
_SERIES_START = "min(datetime) OVER (PARTITION BY station)"
TIME_INDEX = f"date_diff('microsecond', {_SERIES_START}, datetime) // 1800000000"


def expand_template(template: str, values: Iterable, separator: str = ", ") -> str:
    """Substitute each value for ``{0}`` in the template and join the results."""
    return separator.join(template.format(value) for value in values)


def number(expr: str) -> str:
    """Return SQL that parses a string as a finite decimal number, or null if it is invalid."""
    pattern = " *[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)? *"
    value = f"TRY_CAST(trim({expr}) AS DOUBLE)"
    is_number = f"regexp_full_match({expr}, '{pattern}') AND isfinite({value})"
    return f"CASE WHEN {is_number} THEN {value} END"


def parse_exact_time(expr: str, time_format: str = "%Y-%m-%d %H:%M:%S") -> str:
    """Return SQL that parses a timestamp, or null unless it round-trips to the same string."""
    parsed = f"try_strptime({expr}, '{time_format}')"
    return f"CASE WHEN strftime({parsed}, '{time_format}') = {expr} THEN {parsed} END"


def interpolate_column(column: str, position: str) -> str:
    """Return SQL that fills nulls by linear interpolation on ``position`` over the window ``w``."""
    known_pos = f"CASE WHEN {column} IS NOT NULL THEN {position} END"
    left, left_pos = (
        f"last_value({x} IGNORE NULLS) OVER (w {PRECEDING_FRAME})"
        for x in (column, known_pos)
    )
    right, right_pos = (
        f"first_value({x} IGNORE NULLS) OVER (w {FOLLOWING_FRAME})"
        for x in (column, known_pos)
    )
    interpolated = f"{left} + ({right} - {left}) * ({position} - {left_pos}) / ({right_pos} - {left_pos})"
    return f"coalesce({column}, {interpolated}, {left}, {right}) AS {column}"


def cuts(size: str) -> str:
    """Return SQL for the training cutoff ``a`` and the validation cutoff ``b``."""
    train_cut, validation_cut = (
        f"floor(({size}) * {fraction}::DOUBLE)::BIGINT" for fraction in ("0.70", "0.85")
    )
    return f"{train_cut} AS a, {validation_cut} AS b"


_MEASUREMENTS = (
    "wind_dir",
    "wind_speed",
    "visibility",
    "temp",
    "dew_point",
    "humidity",
    "pressure",
)

# All observations with row and time indexes added, and with NaN and infinities replaced by null.
INDEXED_OBSERVATIONS = f"""(
SELECT obs_id, station, datetime, {expand_template("CASE WHEN isfinite({0}) THEN {0} END AS {0}", _MEASUREMENTS)},
       row_number() OVER ({SERIES_WINDOW}) - 1 AS idx, count(*) OVER (PARTITION BY station) AS n,
       {TIME_INDEX} AS time_idx
FROM observations)"""
