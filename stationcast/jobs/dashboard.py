"""Build the benchmark dashboard's data, with one table per panel."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stationcast.operators import diagnostics, importances, scoring
from stationcast.sources.versions import SnapshotTable, write_snapshots
from stationcast.workspace import cached


def build_dashboard(
    forecasts: DataFrame, observations: DataFrame, weights: DataFrame, output: str
) -> dict[str, DataFrame]:
    """Write each panel to ``<output>/<panel>`` and return the panels keyed by name.

    ``comparison`` ranks all models. The others describe the best one: ``tail``, ``top_features``,
    ``hourly_mae``, ``residual_pairs``, ``trend``, ``trend_line``, ``histogram`` and ``summary``.
    """
    spark = forecasts.sparkSession

    def write_panel(name: str, panel: DataFrame) -> DataFrame:
        return SnapshotTable(spark, f"{output}/{name}").replace(panel)

    scores = scoring.score(forecasts, ["model"])
    comparison = write_panel(
        "comparison", scoring.format_metrics(scoring.leaderboard(scores))
    )
    # Use the best model's name as a literal so that the filter is pushed down to the scans.
    best_row = scoring.select_best_model(comparison).first()
    is_best_model = F.col("model") == F.lit(best_row["model"] if best_row else None)
    best_forecasts = scoring.filter_scorable(forecasts).where(is_best_model)

    with cached(
        diagnostics.attach_target_context(best_forecasts, observations)
    ) as enriched:
        residual_pairs = scoring.residuals(enriched).where(F.isnotnull("humidity"))
        trend = diagnostics.residual_trend(enriched, ["model"])
        panels = {
            "tail": diagnostics.forecast_tail(enriched),
            "top_features": importances.top_features(weights.where(is_best_model)),
            "hourly_mae": diagnostics.hourly_mae(enriched, ["model"]),
            "residual_pairs": residual_pairs.select(
                "forecast_id", "station", "humidity", "residual"
            ),
            "trend": trend,
            "trend_line": diagnostics.residual_trend_line(trend, ["model"]),
            "histogram": diagnostics.residual_histogram(best_forecasts, ["model"]),
        }
        panels = write_snapshots(output, panels)
    summary = write_panel(
        "summary", _build_summary(comparison.where(is_best_model), panels)
    )
    return {"comparison": comparison, **panels, "summary": summary}


def _build_summary(best_scores: DataFrame, panels: dict[str, DataFrame]) -> DataFrame:
    def collect_sorted(panel_name: str, sort_col: str, value_col: str) -> Column:
        sorted_structs = F.sort_array(F.collect_list(F.struct(sort_col, value_col)))
        return panels[panel_name].agg(sorted_structs[value_col]).scalar()

    null_padding = F.array_repeat(F.lit(None).cast("double"), diagnostics.HOURS_PER_DAY)
    hourly_mae = F.slice(
        F.concat(collect_sorted("hourly_mae", "hour", "mae"), null_padding),
        1,
        diagnostics.HOURS_PER_DAY,
    )
    return best_scores.select(
        "model",
        "n",
        "mae",
        "rmse",
        collect_sorted("histogram", "bin_no", "n").alias("histogram"),
        hourly_mae.alias("hourly_mae"),
        *(
            panels["trend"].select(name).scalar().alias(name)
            for name in ("slope", "intercept")
        ),
        collect_sorted("top_features", "place", "pos").alias("top_positions"),
    )
