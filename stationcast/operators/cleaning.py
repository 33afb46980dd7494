"""Checking, typing and trimming tables as they are loaded."""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stationcast.functions.values import all_finite, finite_or_null, to_number, to_time
from stationcast.operators.series import SeriesSpec


def require_columns(df: DataFrame, names: Iterable[str]) -> DataFrame:
    """Return ``df``, or raise a ``ValueError`` that names every absent column. No job runs."""
    missing = [name for name in names if name not in df.columns]
    if missing:
        raise ValueError(f"The table lacks these columns: {', '.join(missing)}")
    return df


def add_column_if_missing(df: DataFrame, name: str, value: object) -> DataFrame:
    """Add a constant column if it is absent. Nulls in an existing column stay."""
    return df if name in df.columns else df.withColumn(name, F.lit(value))


def ensure_series_key(
    df: DataFrame, value: str, series: SeriesSpec = SeriesSpec()
) -> DataFrame:
    """Make a table of one unnamed series fit ``series``, adding the key and id that it lacks.

    The id is a hash of the row, which orders equal times arbitrarily but always in the same way.
    """
    added = {key: F.lit(value) for key in series.keys} | {
        series.tiebreak: F.xxhash64(*df.columns)
    }
    return df.withColumns(
        {name: added[name] for name in added if name not in df.columns}
    )


def select_features(
    df: DataFrame, names: Sequence[str], prefixes: Sequence[str] = ()
) -> DataFrame:
    """Project the named columns, then those with each prefix in turn, every column once."""
    by_prefix = [
        name for prefix in prefixes for name in df.columns if name.startswith(prefix)
    ]
    return require_columns(df, names).select(*dict.fromkeys([*names, *by_prefix]))


def nullify_non_finite(df: DataFrame, names: Iterable[str]) -> DataFrame:
    """Turn NaN and infinities into null, so that there is one kind of missing value."""
    return df.withColumns({name: finite_or_null(name) for name in names})


def drop_null_subset(df: DataFrame, names: Iterable[str]) -> DataFrame:
    """Keep the rows in which none of the named columns, of any type, is missing."""
    return df.dropna(subset=list(names))


def drop_incomplete(df: DataFrame, names: Iterable[str]) -> DataFrame:
    """Keep the rows in which all the named measurements are present and finite."""
    return df.where(all_finite(names))


def coerce_numeric(df: DataFrame, names: Iterable[str]) -> DataFrame:
    """Type columns as double; whatever is not a finite decimal number becomes null."""
    types = dict(df.dtypes)

    def typed(name: str) -> Column:
        value = F.col(name)
        return (
            to_number(value)
            if types[name] == "string"
            else finite_or_null(value.cast("double"))
        )

    return df.withColumns({name: typed(name) for name in names})


def parse_time_lenient(df: DataFrame, name: str = "datetime") -> DataFrame:
    """Type a text column as a time and drop the rows in which it is missing or unreadable."""
    if dict(df.dtypes)[name] == "string":
        # Behind a generator the filter cannot be pushed down, where it would parse a second time.
        df = df.withColumn(name, F.explode(F.array(to_time(F.col(name)))))
    return df.where(F.isnotnull(name))


def parse_time_strict(df: DataFrame, name: str = "datetime") -> DataFrame:
    """Type a text column as a time; a value that is present but unreadable fails the job."""
    text = F.col(name)
    failure = F.raise_error(
        F.concat(F.lit(f"Unreadable time in column {name}: "), text)
    )
    return df.withColumn(name, F.when(text != "", F.coalesce(to_time(text), failure)))


def dataset_summary(
    df: DataFrame, keys: Sequence[str] = (), time: str = "datetime"
) -> DataFrame:
    """Count the dated and undated rows of a table, typed or text, and give their time range."""
    if dict(df.dtypes)[time] == "string":
        df = df.withColumn(time, to_time(F.col(time)))
    return df.groupBy(*keys).agg(
        F.count(time).alias("n_rows"),
        F.count_if(F.isnull(time)).alias("n_undated"),
        F.min(time).alias("first_time"),
        F.max(time).alias("last_time"),
    )
