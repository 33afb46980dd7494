"""The temperature forecaster as a Spark ML pipeline, from raw observations to forecasts in degrees.

``temperature_pipeline().fit(observations)`` returns a standard ``PipelineModel`` that can be saved,
loaded and applied. Its stages are eager: they count rows and materialize DataFrames when applied.
"""

from dataclasses import asdict

from pyspark.ml import Estimator, Model, Pipeline, Transformer
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.util import (
    DefaultParamsReadable,
    DefaultParamsReader,
    DefaultParamsWritable,
    DefaultParamsWriter,
)
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationcast.models.catalog import FOREST
from stationcast.models.ensembles import Ensemble, TreeLearner
from stationcast.models.tree_samples import (
    TreeSamples,
    fit_tree_scaler,
    build_tree_strips,
)
from stationcast.models.trees import TreeSettings
from stationcast.operators import samples
from stationcast.operators.features import TREE_FEATURES, tree_features
from stationcast.operators.samples import TREE_SPAN, SampleSpan
from stationcast.operators.scaling import Scaler, scale_value
from stationcast.operators.series import SeriesSpec
from stationcast.operators.splits import TRAIN, VALIDATION, SplitFractions
from stationcast.workspace import materialize


def _make_param(name: str, doc: str, converter=TypeConverters.identity) -> Param:
    return Param(Params._dummy(), name, doc, converter)


class _Stage(Params, DefaultParamsReadable, DefaultParamsWritable):
    """Shared params, which must have the same values in every stage of a pipeline."""

    keyCols = _make_param(
        "keyCols", "the columns that tell series apart", TypeConverters.toListString
    )
    timeCol = _make_param(
        "timeCol", "the column that orders a series", TypeConverters.toString
    )
    idCol = _make_param(
        "idCol", "the integer column that orders equal times", TypeConverters.toString
    )
    past = _make_param(
        "past", "the rows that a forecast is made from", TypeConverters.toInt
    )
    horizon = _make_param(
        "horizon", "how many rows ahead it looks", TypeConverters.toInt
    )
    trainShare = _make_param(
        "trainShare", "the share that scaling is fitted on", TypeConverters.toFloat
    )
    validationShare = _make_param(
        "validationShare",
        "the further share that trees are fitted on",
        TypeConverters.toFloat,
    )

    def __init__(self, **params: object):
        super().__init__()
        series, fractions = SeriesSpec(), SplitFractions()
        self._setDefault(
            keyCols=list(series.keys), timeCol=series.time, idCol=series.tiebreak
        )
        self._setDefault(past=TREE_SPAN.past, horizon=TREE_SPAN.future)
        self._setDefault(
            trainShare=fractions.train, validationShare=fractions.validation
        )
        self._set(**params)

    def series(self) -> SeriesSpec:
        keys, time, tiebreak = map(self.getOrDefault, ("keyCols", "timeCol", "idCol"))
        return SeriesSpec(tuple(keys), time, tiebreak)

    def span(self) -> SampleSpan:
        return SampleSpan(*map(self.getOrDefault, ("past", "horizon")))

    def shares(self) -> SplitFractions:
        return SplitFractions(
            *map(self.getOrDefault, ("trainShare", "validationShare"))
        )


class _FittedStage(_Stage, Model):
    """A stage that persists its fitted state alongside its params."""

    def write(self) -> DefaultParamsWriter:
        return _Writer(self)

    @classmethod
    def read(cls) -> DefaultParamsReader:
        return _Reader(cls)


class _Writer(DefaultParamsWriter):
    def saveImpl(self, path: str) -> None:
        super().saveImpl(path)
        self.instance.save_data(self.sparkSession, f"{path}/data")


class _Reader(DefaultParamsReader):
    def load(self, path: str) -> _FittedStage:
        stage = super().load(path)
        stage.load_data(self.sparkSession, f"{path}/data")
        return stage


class TreeFeatures(_Stage, Transformer):
    """Derives the 36 features of every complete observation."""

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return materialize(tree_features(dataset, self.series()))


class SeriesScaler(_Stage, Estimator):
    """Fits exact medians and interquartile ranges on each series' training rows."""

    def _fit(self, dataset: DataFrame) -> "SeriesScalerModel":
        model = self._copyValues(SeriesScalerModel())
        model.scaling = materialize(
            fit_tree_scaler(dataset, self.shares(), self.series())
        )
        return model


class SeriesScalerModel(_FittedStage):
    """Scales the features and adds the temperature's ``y_true``, ``center`` and ``spread``.

    The statistics are a DataFrame, so any number of series is supported. Unseen series get nulls.
    """

    scaling: DataFrame

    def save_data(self, spark: SparkSession, path: str) -> None:
        self.scaling.write.parquet(path)

    def load_data(self, spark: SparkSession, path: str) -> None:
        self.scaling = spark.read.parquet(path)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        target_cols = {
            "y_true": "temp",
            "center": "temp_center",
            "spread": "temp_spread",
        }
        columns = {name: F.col(source) for name, source in target_cols.items()}
        columns |= {name: scale_value(F.col(name), name) for name in TREE_FEATURES}
        joined_df = Scaler(self.scaling, self.series().keys, TREE_FEATURES).attach(
            dataset
        )
        return joined_df.withColumns(columns).select(*dataset.columns, *target_cols)


class SlidingWindows(_Stage, Transformer):
    """Packs rows into strips that hold a window for every origin, up to each series' last row."""

    def _transform(self, dataset: DataFrame) -> DataFrame:
        series, span = self.series(), self.span()
        idx = F.col("idx")
        length = F.col("series_rows")
        pad_offset = F.col("beyond")
        # The last origins have no future rows yet, so pad each series with null-label rows.
        n_padding = F.when(idx == length - 1, span.future).otherwise(0)
        padded_df = dataset.withColumn(
            "beyond", F.explode(F.sequence(F.lit(0), n_padding))
        ).withColumns(
            {
                "idx": idx + pad_offset,
                "series_rows": length + span.future,
                "y_true": F.when(pad_offset == 0, F.col("y_true")),
            }
        )
        passthrough_cols = [*series.order, "y_true", "center", "spread"]
        strips = build_tree_strips(
            padded_df, dataset.count(), passthrough_cols, span, series
        )
        return materialize(strips.withColumn("series_rows", length - span.future))


class WindowRegressor(_Stage, Estimator):
    """Fits a tree ensemble on the windows whose target lies before each series' test period."""

    trees = _make_param("trees", "the fields of TreeSettings")

    def _fit(self, dataset: DataFrame) -> "WindowRegressionModel":
        windows = TreeSamples(dataset, None, self.span(), self.shares(), self.series())
        learner = TreeLearner(TreeSettings(**self.getOrDefault(self.trees)))
        model = self._copyValues(WindowRegressionModel())
        model.ensemble = learner.fit(windows.split(TRAIN, VALIDATION))
        return model


class WindowRegressionModel(_FittedStage):
    """Explodes strips into one row per origin, with the scaled ``prediction``."""

    ensemble: Ensemble

    def save_data(self, spark: SparkSession, path: str) -> None:
        self.ensemble.save(spark, path)

    def load_data(self, spark: SparkSession, path: str) -> None:
        self.ensemble = TreeLearner.load(spark, path)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        series, span = self.series(), self.span()
        origin = F.col("start") + (span.past - 1)
        predictions_df = dataset.withColumn(
            "predictions", self.ensemble.per_strip(span)
        )
        return samples.explode_origins(predictions_df, span).select(
            *series.keys,
            "origin_idx",
            F.element_at(series.tiebreak, origin).alias(series.tiebreak),
            F.element_at(series.time, origin).alias("origin_time"),
            "series_rows",
            *(F.element_at(name, origin).alias(name) for name in ("center", "spread")),
            samples.get_target_element("y_true", span).alias("y_true"),
            F.col("predictions")[F.col("number")].alias("prediction"),
        )


class Unscaler(_Stage, Transformer):
    """Replaces the scaled ``prediction`` with ``y_pred``, in degrees."""

    def _transform(self, dataset: DataFrame) -> DataFrame:
        degrees = F.col("prediction") * F.col("spread") + F.col("center")
        return dataset.withColumn("y_pred", degrees).drop("prediction")


def temperature_pipeline(settings: TreeSettings = FOREST, **params: object) -> Pipeline:
    """Build the pipeline. ``params``, such as ``horizon`` or ``keyCols``, apply to all five stages."""
    return Pipeline(
        stages=[
            TreeFeatures(**params),
            SeriesScaler(**params),
            SlidingWindows(**params),
            WindowRegressor(trees=asdict(settings), **params),
            Unscaler(**params),
        ]
    )
