"""Missing-value handling and string parsing that returns null on invalid input."""

import math
import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"

# Spark's casts also accept "1d", "inf", "2012-1-1" and the like, so validate the format first.
_NUMBER = r"\A *[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)? *\z"
_TIME = r"\A(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d\z"


def is_finite(value: Column | str) -> Column:
    """Return whether a number is neither NaN nor infinite; Spark orders NaN above infinity."""
    return F.abs(value) < math.inf


def finite_or_null(value: Column | str) -> Column:
    """Replace NaN and infinite values with null."""
    if isinstance(value, str):
        return F.when(is_finite(value), F.col(value))
    # Unlike when(), nullif() evaluates an expression only once.
    return F.nullif(
        F.nullif(F.nanvl(value, F.lit(None)), F.lit(math.inf)), F.lit(-math.inf)
    )


def all_finite(columns: Iterable[str]) -> Column:
    """Build a predicate that is true when all the given columns are non-null and finite."""
    return reduce(operator.and_, map(is_finite, columns))


def to_number(text: Column) -> Column:
    """Parse a finite decimal number; null for any other input."""
    return finite_or_null(F.when(text.rlike(_NUMBER), text.try_cast("double")))


def to_time(text: Column) -> Column:
    """Parse a valid timestamp that exactly matches ``TIME_FORMAT``; null for any other input."""
    return F.when(text.rlike(_TIME), text.try_cast("timestamp_ntz"))


def format_fixed_point(value: Column | str, digits: int = 3) -> Column:
    """Format a number with exactly ``digits`` decimal places and no thousands separator."""
    return F.when(F.isnotnull(value), F.format_string(f"%.{digits}f", value))
