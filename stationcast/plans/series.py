"""Queries for indexing, imputation and feature engineering on each station's time series."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationcast.functions import clock, physics
from stationcast.jobs.refresh import FeatureTable
from stationcast.operators import cleaning, continuity, features, fills, windows
from stationcast.operators.loads import split_into_batches
from stationcast.operators.series import (
    Layout,
    partition_series,
    add_window_features,
    add_row_index,
)
from stationcast.operators.uploads import MEASUREMENTS
from stationcast.sources.tables import read_table_with_inferred_schema, read_table
from stationcast.workspace import new_scratch_path

FILLED = ("temp", "pressure", "wind_speed", "visibility", "humidity")


def series_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each observation's row index and time step index within its station's series."""
    time_idx = clock.steps_between(F.col("series_start"), F.col("datetime")).alias(
        "time_idx"
    )
    indexed_df = add_row_index(read_table(spark, data_dir, "observations"))
    return indexed_df.select("obs_id", "station", "datetime", "idx", time_idx)


def find_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps in the half-hourly series, which cause the visibility model to reject a station."""
    return continuity.find_gaps(read_table(spark, data_dir, "observations"))


def station_continuity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check if each station's complete rows are regular enough to train the visibility model."""
    observations = read_table(spark, data_dir, "observations")
    return continuity.check_continuity(
        continuity.select_visibility_inputs(observations)
    )


def half_hour_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample every station to one row per half hour, as the visibility model requires."""
    observations = read_table(spark, data_dir, "observations")
    return continuity.half_hour_grid(observations, continuity.VISIBILITY_INPUTS)


def calendar_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the calendar features for both feature tables from each observation's timestamp."""
    timestamp = F.col("datetime")
    date_parts = clock.calendar_parts(timestamp)
    feature_exprs = {
        **date_parts,
        **clock.cyclic_encode("hour", date_parts["hour"], 24),
        **clock.cyclic_encode("dow", date_parts["weekday"], 7),
        **clock.cyclic_encode("doy", date_parts["day_of_year"], clock.MEAN_YEAR_DAYS),
        **clock.cyclic_encode("doy365", date_parts["day_of_year"], 365),
        "is_weekend": clock.is_weekend(timestamp),
        "solar_zenith_proxy": clock.solar_zenith_proxy(timestamp),
    }
    observations = read_table(spark, data_dir, "observations")
    return observations.withColumns(feature_exprs).select("obs_id", *feature_exprs)


def physical_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive moisture features, apparent temperature and wind components for each observation."""
    temp, humidity = F.col("temp"), F.col("humidity")
    feature_exprs = {
        "vapor_pressure": physics.vapor_pressure(temp, humidity),
        "apparent_temp": physics.apparent_temperature(temp, humidity),
        **physics.wind_components(F.col("wind_speed"), F.col("wind_dir")),
        "dewpoint_approx": physics.dewpoint_approx(temp, humidity),
        "dew_diff": physics.dew_spread(temp, F.col("dew_point")),
    }
    return (
        _read_measurements(spark, data_dir)
        .withColumns(feature_exprs)
        .select("obs_id", *feature_exprs)
    )


def difference_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute first differences of temperature, pressure and wind, and the temperature Laplacian."""
    layout = add_window_features(
        _read_measurements(spark, data_dir), features.DIFFERENCES
    )
    return _select_observation_features(layout, list(features.DIFFERENCES))


def rolling_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute rolling temperature statistics, backward-filling those of incomplete windows."""
    feature_cols = windows.rolling_names("temp")
    layout = partition_series(
        _read_measurements(spark, data_dir), before=features.HISTORY_ROWS
    )
    filled_layout = fills.backward_fill(
        windows.rolling_statistics(layout, "temp"), feature_cols
    )
    return _select_observation_features(filled_layout, feature_cols)


def lag_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute lagged temperatures, backward-filling nulls in each lag column."""
    feature_cols = list(features.TEMP_LAGS)
    layout = add_window_features(
        _read_measurements(spark, data_dir), features.TEMP_LAGS
    )
    return _select_observation_features(
        fills.backward_fill(layout, feature_cols), feature_cols
    )


def temperature_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the temperature trend as the short moving average minus the long moving average."""
    mean_exprs = {
        "short_mean": windows.rolling_mean_partial("temp", windows.TREND_SHORT),
        "long_mean": windows.rolling_mean_partial("temp", windows.TREND_LONG),
    }
    means_df = _select_observation_features(
        add_window_features(_read_measurements(spark, data_dir), mean_exprs),
        list(mean_exprs),
    )
    return means_df.withColumn("temp_trend", F.col("short_mean") - F.col("long_mean"))


def fill_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a forward-filled and a backward-filled column for each measurement."""
    fill_exprs = {
        f"{name}_{direction}": F.coalesce(name, f"{name}_{suffix}")
        for name in FILLED
        for direction, suffix in (("forward", "earlier"), ("backward", "later"))
    }
    layout = fills.add_nearest_values(
        partition_series(_read_measurements(spark, data_dir)), FILLED, FILLED
    )
    return _select_observation_features(
        layout.with_columns(fill_exprs), list(fill_exprs)
    )


def interpolate_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill missing measurements by linear interpolation."""
    layout = partition_series(_read_measurements(spark, data_dir))
    return _select_observation_features(fills.interpolate(layout, FILLED), FILLED)


def tree_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the 36 features used to train the temperature models."""
    observations = read_table_with_inferred_schema(spark, data_dir, "observations")
    return features.tree_features(observations).drop("series_rows")


def refresh_tree_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the ``tree_features`` result incrementally by applying batches to a feature table."""
    table = FeatureTable(spark, new_scratch_path(spark, "features"))
    for batch_df in split_into_batches(
        read_table_with_inferred_schema(spark, data_dir, "observations"), "obs_id"
    ):
        table.apply(batch_df)
    return table.read()


def horizon_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the 16 non-null features for the four-target forecast from ``text_observations``."""
    features_df = features.horizon_features(
        read_table_with_inferred_schema(spark, data_dir, "text_observations")
    )
    return features_df.withColumnRenamed("idx", "time_idx").drop("series_rows")


def _read_measurements(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.nullify_non_finite(
        read_table(spark, data_dir, "observations"), MEASUREMENTS
    )


def _select_observation_features(
    layout: Layout, feature_cols: Sequence[str]
) -> DataFrame:
    return layout.rows().select("obs_id", "station", *feature_cols)
