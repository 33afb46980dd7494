"""Feature engineering for the tree models and the four-target forecast."""

from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stationcast.functions import clock, physics
from stationcast.operators import cleaning, fills, windows
from stationcast.operators.series import SeriesSpec, partition_series

DEFAULT_HUMIDITY = 60.0

DIFFERENCES = {
    "temp_diff_1": windows.first_difference("temp"),
    "pressure_diff_1": windows.first_difference("pressure"),
    "wind_diff_1": windows.first_difference("wind_speed"),
    "temp_laplacian": windows.laplacian("temp"),
}
TEMP_LAGS = windows.lag_features("temp")
TEMP_HISTORY = (*windows.rolling_names("temp"), *TEMP_LAGS)

# Number of preceding and following rows needed to compute a row's tree features.
HISTORY_ROWS = max(windows.ROLLING_SIZES) - 1
LOOKAHEAD_ROWS = 1

# Input columns of the tree models, and their 36 features in flattened sample order.
TREE_INPUTS = ("temp", "pressure", "wind_speed", "humidity")
TREE_FEATURES = (
    *("temp", "apparent_temp", "pressure", "wind_speed", "humidity"),
    *(
        "hr_sin",
        "hr_cos",
        "dow_sin",
        "dow_cos",
        "doy_sin",
        "doy_cos",
        "solar_zenith_proxy",
    ),
    *DIFFERENCES,
    *TEMP_HISTORY,
)

# Four-target forecast: inputs, targets, known future covariates and past-only covariates.
HORIZON_INPUTS = (
    "temp",
    "pressure",
    "wind_speed",
    "visibility",
    "humidity",
    "wind_dir",
)
TARGETS = ("temp", "pressure", "wind_speed", "visibility")
CALENDAR = (
    "hour_sin",
    "hour_cos",
    "dow_sin",
    "dow_cos",
    "doy_sin",
    "doy_cos",
    "is_weekend",
)
COVARIATES = ("humidity", "wind_u", "wind_v", "temp_trend", "dewpoint_approx")
HORIZON_FEATURES = (*TARGETS, *CALENDAR, *COVARIATES)

TEXT_SERIES = SeriesSpec(tiebreak="row_id")


def select_tree_inputs(
    observations: DataFrame, series: SeriesSpec = SeriesSpec()
) -> DataFrame:
    """Select the columns needed for the tree features and drop incomplete rows."""
    columns = [series.tiebreak, *series.keys, series.time, *TREE_INPUTS]
    observations = cleaning.add_column_if_missing(
        observations, "humidity", DEFAULT_HUMIDITY
    )
    return cleaning.drop_incomplete(
        cleaning.select_features(observations, columns), TREE_INPUTS
    )


def tree_features(
    observations: DataFrame, series: SeriesSpec = SeriesSpec()
) -> DataFrame:
    """Derive ``TREE_FEATURES`` for every complete observation, with ``idx`` and ``series_rows``.

    A missing humidity column defaults to ``DEFAULT_HUMIDITY``. Rows with too little history for a
    feature are backfilled with its first value in the series, or stay null if the series is too
    short to compute it.
    """
    layout = partition_series(
        select_tree_inputs(observations, series), series, HISTORY_ROWS, LOOKAHEAD_ROWS
    )
    layout = windows.rolling_statistics(
        layout.with_moving(DIFFERENCES | TEMP_LAGS), "temp"
    )
    time = F.col(series.time)
    row_features = {
        "apparent_temp": physics.apparent_temperature(F.col("temp"), F.col("humidity")),
        **clock.cyclic_encode("hr", F.hour(time), 24),
        **clock.cyclic_encode("dow", F.weekday(time), 7),
        **clock.cyclic_encode("doy", F.dayofyear(time), clock.MEAN_YEAR_DAYS),
        "solar_zenith_proxy": clock.solar_zenith_proxy(time),
    }
    features_df = (
        fills.backfill_warm_up(layout, TEMP_HISTORY).rows().withColumns(row_features)
    )
    id_columns = [series.tiebreak, *series.keys, series.time, "idx", "series_rows"]
    return features_df.select(*id_columns, *TREE_FEATURES)


def coerce_observations(
    readings: DataFrame, series: SeriesSpec = TEXT_SERIES
) -> DataFrame:
    """Cast untyped readings, dropping rows without a valid time; invalid numbers become null."""
    return cleaning.coerce_numeric(
        _select_dated_readings(readings, series), HORIZON_INPUTS
    )


def horizon_features(
    readings: DataFrame, series: SeriesSpec = TEXT_SERIES
) -> DataFrame:
    """Derive ``HORIZON_FEATURES`` from untyped readings, with ``idx`` and ``series_rows``.

    Features are derived first and then interpolated independently. A series is dropped if any of
    its features is entirely null.
    """
    trend = windows.trend("temp")
    layout = partition_series(
        _select_dated_readings(readings, series), series, trend.before
    )
    # Cast after the shuffle, where partitions are balanced even if the input files are skewed.
    layout = replace(layout, df=cleaning.coerce_numeric(layout.df, HORIZON_INPUTS))
    layout = layout.with_moving({"temp_trend": trend}).with_columns(
        {
            **physics.wind_components(F.col("wind_speed"), F.col("wind_dir")),
            "dewpoint_approx": physics.dewpoint_approx(
                F.col("temp"), F.col("humidity")
            ),
        }
    )
    filled_df = fills.interpolate(
        layout, [*TARGETS, *COVARIATES], drop_unfilled=True
    ).rows()
    id_columns = [series.tiebreak, *series.keys, series.time, "idx", "series_rows"]
    return filled_df.withColumns(build_calendar_features(F.col(series.time))).select(
        *id_columns, *HORIZON_FEATURES
    )


def build_calendar_features(time: Column) -> dict[str, Column]:
    """Derive the ``CALENDAR`` features, which are also known for future timestamps."""
    return {
        **clock.cyclic_encode("hour", F.hour(time), 24),
        **clock.cyclic_encode("dow", F.weekday(time), 7),
        **clock.cyclic_encode("doy", F.dayofyear(time), 365),
        "is_weekend": clock.is_weekend(time),
    }


def _select_dated_readings(readings: DataFrame, series: SeriesSpec) -> DataFrame:
    columns = [series.tiebreak, *series.keys, series.time, *HORIZON_INPUTS]
    return cleaning.parse_time_lenient(
        cleaning.select_features(readings, columns), series.time
    )
