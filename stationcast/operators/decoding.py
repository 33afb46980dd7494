"""Decode the METAR reports in ``raw_metar`` into typed observations. Other columns pass through."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stationcast.functions import metar, physics
from stationcast.operators.cleaning import coerce_numeric, drop_null_subset
from stationcast.operators.loads import get_latest_versions
from stationcast.operators.series import SeriesSpec

MEASUREMENTS = ("wind_dir", "wind_speed", "visibility", "temp", "pressure")
FIELDS = ("datetime", *MEASUREMENTS)

REPORT_SERIES = SeriesSpec(tiebreak="report_id")


def decode_fields(reports: DataFrame, with_dew_point: bool = False) -> DataFrame:
    """Parse ``raw_metar`` into one column per field, with null for missing fields."""
    groups = metar.extract_groups(F.col("raw_metar"))
    time, wind, visibility, temperature, pressure = map(F.col, groups)
    fields = {
        "datetime": metar.extract_time(time),
        **metar.extract_wind(wind),
        "visibility": metar.extract_visibility(visibility),
        "temp": metar.extract_temperature(temperature),
        **(
            {"dew_point": metar.extract_dew_point(temperature)}
            if with_dew_point
            else {}
        ),
        "pressure": metar.extract_pressure(pressure),
    }
    # The generator blocks predicate pushdown on the fields, which would re-evaluate every regex.
    inlined_fields = F.inline(F.array(F.struct(*fields)))
    return (
        reports.withColumns(groups)
        .withColumns(fields)
        .select(*reports.columns, inlined_fields)
    )


def drop_nil(reports: DataFrame) -> DataFrame:
    """Drop reports whose text is null or contains the NIL (missing report) marker anywhere."""
    return reports.where(~F.col("raw_metar").contains(metar.NIL_MARKER))


def drop_undated(decoded: DataFrame) -> DataFrame:
    """Drop rows with a missing or invalid timestamp."""
    return drop_null_subset(decoded, ["datetime"])


def decode_reports(reports: DataFrame, with_dew_point: bool = False) -> DataFrame:
    """Replace ``raw_metar`` with its fields and drop invalid reports. Duplicates are kept."""
    decoded = drop_undated(decode_fields(drop_nil(reports), with_dew_point))
    return drop_null_subset(decoded, MEASUREMENTS).drop("raw_metar")


def reports_to_observations(reports: DataFrame) -> DataFrame:
    """Convert the latest dated report per station and timestamp to the ``observations`` schema.

    Unlike ``decode_reports``, this keeps incomplete reports so their nulls can be imputed later,
    and adds the dew point and the humidity derived from it. ``obs_id`` is the ``report_id``.
    """
    non_nil = drop_nil(reports.select("report_id", "station", "raw_metar"))
    decoded = drop_undated(decode_fields(non_nil, with_dew_point=True)).drop(
        "raw_metar"
    )
    latest = get_latest_versions(decoded, ["station", "datetime"], "report_id")
    typed = coerce_numeric(latest, [*MEASUREMENTS, "dew_point"])
    return typed.select(
        F.col("report_id").alias("obs_id"),
        *(
            "station",
            "datetime",
            "wind_dir",
            "wind_speed",
            "visibility",
            "temp",
            "dew_point",
        ),
        physics.relative_humidity(F.col("temp"), F.col("dew_point")).alias("humidity"),
        "pressure",
    )


def classify_reports(reports: DataFrame) -> DataFrame:
    """Add the decoded fields and the first ``reason``, if any, ``decode_reports`` rejects a row."""
    raw_metar = F.col("raw_metar")
    time_reason = F.when(raw_metar.rlike(metar.TIME_GROUP), "bad_time").otherwise(
        "no_time"
    )
    reason = (
        F.when(metar.is_empty(raw_metar), "empty")
        .when(metar.is_nil(raw_metar), "nil")
        .when(F.isnull("datetime"), time_reason)
        .when(F.isnull("wind_dir"), "no_wind")
        .when(F.isnull("visibility"), "no_visibility")
        .when(F.isnull("temp"), "no_temp")
        .when(F.isnull("pressure"), "no_pressure")
    )
    return decode_fields(reports).withColumn("reason", reason)


def get_rejected_reports(reports: DataFrame) -> DataFrame:
    """Return exactly the rows that ``decode_reports`` drops, each with its rejection ``reason``."""
    return (
        classify_reports(reports)
        .where(F.isnotnull("reason"))
        .select(*reports.columns, "reason")
    )


def outcome_conditions() -> dict[str, Column]:
    """Group the ``classify_reports`` reasons into four predicates, keyed by count column name."""
    reason = F.col("reason")
    return {
        "n_nil": reason == "nil",
        "n_undated": reason.isin("empty", "no_time", "bad_time"),
        "n_incomplete": reason.isin(
            "no_wind", "no_visibility", "no_temp", "no_pressure"
        ),
        "n_clean": reason.isNull(),
    }


def decode_yield(reports: DataFrame) -> DataFrame:
    """Count decoding outcomes and valid reports' distinct timestamps per station and date range."""
    return (
        classify_reports(reports)
        .groupBy("station", "date_range")
        .agg(
            F.count("*").alias("n_lines"),
            *(
                F.count_if(cond).alias(name)
                for name, cond in outcome_conditions().items()
            ),
            F.count_distinct(F.when(F.isnull("reason"), F.col("datetime"))).alias(
                "n_times"
            ),
        )
    )


def approx_distinct_reports(reports: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Count total and approximate distinct reports per station; the default error is about 1%."""
    # The HyperLogLog sketch ignores empty strings, so hash the reports first.
    report_hash = F.when(F.isnotnull("raw_metar"), F.xxhash64("raw_metar"))
    return reports.groupBy("station").agg(
        F.count("raw_metar").alias("n_lines"),
        F.hll_sketch_estimate(F.hll_sketch_agg(report_hash, lg_config_k)).alias(
            "n_distinct"
        ),
    )
