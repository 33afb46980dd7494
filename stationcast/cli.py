"""Command-line interface for named queries, restartable batch jobs and streaming jobs."""

import argparse
import inspect
import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from stationcast.jobs import (
    benchmark,
    boosted,
    chains,
    clean,
    collect,
    context,
    curves,
    file_forecasts,
    forecaster,
    ingest,
    refresh,
    serving,
    visibility,
)
from stationcast.jobs.archive import LineArchive
from stationcast.jobs.dashboard import build_dashboard
from stationcast.jobs.four_targets import FourTargetJob
from stationcast.models.catalog import SIZES, Learner, boosters, mllib_contestants
from stationcast.models.ensembles import TreeLearner
from stationcast.models.mllib import MLlibLearner
from stationcast.models.pipeline import temperature_pipeline
from stationcast.operators import cleaning, scoring
from stationcast.operators.features import TEXT_SERIES
from stationcast.operators.uploads import MEASUREMENTS
from stationcast.plans.forecasting import MODEL_SIZE_SETTING
from stationcast.plans.registry import QUERIES
from stationcast.sources import page_files
from stationcast.sources.csv_files import read_observations_csv
from stationcast.sources.tables import read_table_stream, table_path
from stationcast.sources.versions import SnapshotTable
from stationcast.streaming.forecasts import HourlyErrors, Leaderboard
from stationcast.streaming.observations import FindGaps, LatestWindow, MergeObservations
from stationcast.streaming.reports import (
    ChunkCounts,
    CollectPageFiles,
    CollectReports,
    DecodeReports,
)

STREAMS = {
    "collect": CollectReports,
    "decode": DecodeReports,
    "chunk-counts": ChunkCounts,
    "merge": MergeObservations,
    "last-window": LatestWindow,
    "gaps": FindGaps,
    "leaderboard": Leaderboard,
    "hourly-errors": HourlyErrors,
}


@dataclass(frozen=True)
class Jobs:
    """Batch jobs. Each public method is exposed as a CLI job of the same name."""

    spark: SparkSession
    args: argparse.Namespace
    output: str

    def collect(self) -> DataFrame:
        """Extract the requested chunks' report lines from landed pages and write them as CSV."""
        requests = self._read("backfill_requests")
        pages = self._read("report_pages")
        return collect.collect_reports(requests, pages, self.output)

    def archive(self) -> DataFrame:
        """Append landed pages to a date-partitioned archive and report coverage per request."""
        archive = LineArchive(self.spark, self.output)
        archive.save(self._read("report_pages"))
        return archive.coverage(self._read("backfill_requests"))

    def page_files(self) -> DataFrame:
        """Ingest lines from the text files that have landed in --pages since the last run."""
        if not self.args.pages:
            raise SystemExit(
                "The job page-files reads a folder of text files: give --pages"
            )
        page_stream = page_files.stream_pieces(self.spark, self.args.pages)
        return CollectPageFiles(self.spark, self.output).catch_up(page_stream)

    def decode(self) -> DataFrame:
        """Decode raw reports into clean CSV."""
        if path := self.args.csv:
            return clean.decode_station_csv(
                self.spark, path, self.args.station, self.output
            )
        return clean.decode_to_csv(self._read("raw_reports"), self.output)

    def quarantine(self) -> DataFrame:
        """Quarantine raw reports that cannot be decoded, with their rejection reasons."""
        return clean.quarantine_reports(self._read("raw_reports"), self.output)

    def observations(self) -> DataFrame:
        """Collect and decode landed pages in one run, and reconcile page and line counts."""
        ingest.pages_to_observations(
            self.spark, self._path("report_pages"), self.output
        )
        return ingest.report(self.spark, self.output)

    def store(self) -> DataFrame:
        """Write observations to a bucketed store for reuse across runs of the context job."""
        store = context.ObservationStore(self.spark, f"{self.output}/store")
        store.write(self._observations())
        return store.read()

    def context(self) -> DataFrame:
        """Enrich forecasts with target hour, humidity and lead time from the observation store."""
        observations = context.ObservationStore(
            self.spark, f"{self.output}/store"
        ).read()
        enriched_df = context.forecast_context(self._read("forecasts"), observations)
        return SnapshotTable(self.spark, f"{self.output}/context").replace(enriched_df)

    def merge(self) -> DataFrame:
        """Upsert a batch of raw reports into the observations table."""
        table = clean.ObservationTable(self.spark, self.output)
        table.merge(self._read("raw_reports"))
        return table.read()

    def refresh(self) -> DataFrame:
        """Incrementally update the tree-model feature table from a batch of observations."""
        table = refresh.FeatureTable(self.spark, self.output)
        table.apply(self._observations())
        return table.read()

    def benchmark(self) -> DataFrame:
        """Rank the three temperature models and write their dashboard tables."""
        job = benchmark.TreeBenchmark(
            self._observations(), self.output, in_turn=self.args.in_turn
        )
        leaderboard = job.compare_models(self._learners())
        job.dashboard()
        return leaderboard

    def benchmark_reports(self) -> DataFrame:
        """Decode raw reports and rank the three temperature models on them."""
        reports_path = self._path("raw_reports")
        return chains.reports_to_leaderboard(
            self.spark, reports_path, self.output, self._learners()
        )

    def select(self) -> DataFrame:
        """Select the best temperature model on the validation period and save it."""
        job = benchmark.TreeBenchmark(self._observations(), self.output)
        return job.keep_best_model(self._learners())

    def curves(self) -> DataFrame:
        """Train boosters with early stopping and save each at its best validation round."""
        job = benchmark.TreeBenchmark(self._observations(), self.output)
        return curves.boosting_curves(job, boosters(SIZES[self.args.size])).where(
            "is_best"
        )

    def train_forecaster(self) -> DataFrame:
        """Fit, save and evaluate a Spark ML pipeline of features, scaling, windows and forest."""
        observations = self._observations()
        model_path = f"{self.output}/forecaster"
        pipeline = temperature_pipeline(SIZES[self.args.size]["forest"].settings)
        forecaster.train_and_save(pipeline, observations, model_path)
        return scoring.score(forecaster.replay(model_path, observations), ["is_test"])

    def forecast(self) -> DataFrame:
        """Forecast from every observation using the pipeline saved by train-forecaster."""
        forecasts = forecaster.forecast(
            f"{self.output}/forecaster", self._observations()
        )
        return SnapshotTable(self.spark, f"{self.output}/forecasts").replace(forecasts)

    def predict(self) -> DataFrame:
        """Forecast from the latest observations using the model saved by the select job."""
        loader = MLlibLearner.load if self.args.mllib else TreeLearner.load
        saved_model = serving.SavedModel(self.spark, f"{self.output}/model", loader)
        return serving.predict_latest(self._observations(), saved_model, self.output)

    def dashboard(self) -> DataFrame:
        """Build the dashboard tables from existing forecasts and feature importances."""
        tables = map(self._read, ("forecasts", "observations", "feature_weights"))
        return build_dashboard(*tables, self.output)["comparison"]

    def visibility(self) -> DataFrame:
        """Train and score the six-hour visibility forecast."""
        return visibility.forecast_visibility(self._observations(), self.output)

    def targets(self) -> DataFrame:
        """Train and score the three-hour forecasts of four targets."""
        return self._four_targets().forecast_targets()

    def predict_targets(self) -> DataFrame:
        """Forecast from the latest readings using the models saved by the targets job."""
        return self._four_targets().predict_latest()

    def boosted_targets(self) -> DataFrame:
        """Train boosted trees for the four targets, and score them on every test window."""
        boosted.forecast_targets(self._readings(), self.output)
        return SnapshotTable(self.spark, f"{self.output}/scores").read()

    def boosted_visibility(self) -> DataFrame:
        """Train boosted trees for six-hour visibility, and score them on every test window."""
        boosted.forecast_visibility(self._observations(), self.output)
        return SnapshotTable(self.spark, f"{self.output}/scores").read()

    def forecast_reports(self) -> DataFrame:
        """Decode raw reports, then train and score the four-target forecasts on them."""
        reports_path = self._path("raw_reports")
        return chains.reports_to_forecasts(self.spark, reports_path, self.output)

    def file_targets(self) -> DataFrame:
        """Train and score the four-target forecasts separately for each uploaded file."""
        return file_forecasts.forecast_targets(self.spark, self._uploads(), self.output)

    def file_visibility(self) -> DataFrame:
        """Train and score the visibility forecast separately for each uploaded file."""
        return file_forecasts.forecast_visibility(
            self.spark, self._uploads(), self.output
        )

    def _uploads(self) -> DataFrame | str:
        return self.args.csv or self._read("observation_files")

    def _four_targets(self) -> FourTargetJob:
        return FourTargetJob(self._readings(), self.output)

    def _readings(self) -> DataFrame:
        if not self.args.csv:
            return self._read("text_observations")
        readings = read_observations_csv(self.spark, self.args.csv)
        return cleaning.ensure_series_key(readings, self.args.station, TEXT_SERIES)

    def _learners(self) -> Mapping[str, Learner]:
        learners = SIZES[self.args.size]
        return mllib_contestants(learners) if self.args.mllib else learners

    def _observations(self) -> DataFrame:
        if not self.args.csv:
            return self._read("observations")
        df = cleaning.parse_time_strict(
            read_observations_csv(self.spark, self.args.csv)
        )
        measurement_cols = [name for name in MEASUREMENTS if name in df.columns]
        df = cleaning.drop_null_subset(
            cleaning.coerce_numeric(df, measurement_cols), ["datetime"]
        )
        return cleaning.ensure_series_key(df, self.args.station)

    def _read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self._path(name))

    def _path(self, name: str) -> str:
        if not self.args.data:
            raise SystemExit(f"The job {self.args.name} reads tables: give --data")
        return table_path(self.args.data, name)


JOBS = {
    name.replace("_", "-"): job
    for name, job in vars(Jobs).items()
    if not name.startswith("_")
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected command."""
    args = _build_parser().parse_args(argv)
    if args.command == "list":
        for kind, registry in {
            "query": QUERIES,
            "job": JOBS,
            "stream": STREAMS,
        }.items():
            for name, item in registry.items():
                print(f"{kind} {name}: {inspect.getdoc(item).splitlines()[0]}")
        return

    logging.basicConfig(format="%(message)s")
    logging.getLogger("stationcast").setLevel(logging.INFO)
    spark = SparkSession.builder.config("spark.ui.enabled", "false").getOrCreate()
    handler = {"query": _run_query, "job": _run_job, "stream": _run_stream}[
        args.command
    ]
    handler(spark, args).show(args.show, truncate=40)


def _run_query(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    spark.conf.set(MODEL_SIZE_SETTING, args.size)
    result = QUERIES[args.name](spark, args.data)
    if not args.output:
        return result
    result.write.parquet(args.output)
    return spark.read.parquet(args.output)


def _run_job(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    return JOBS[args.name](Jobs(spark, args, args.output))


def _run_stream(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    job = STREAMS[args.name](spark, args.output)
    streams = [
        read_table_stream(spark, args.data, name, args.files_per_batch)
        for name in job.tables
    ]
    if not args.every:
        return job.catch_up(*streams)
    job.start(*streams, processingTime=args.every).awaitTermination()
    return job.result()


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="stationcast", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="describe every query, job and stream")

    def add_command(
        name: str, choices: dict, help_text: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(name, help=help_text)
        subparser.add_argument(
            "name", choices=choices, metavar="NAME", help="see the list command"
        )
        subparser.add_argument(
            "--show", type=int, default=20, help="how many result rows to print"
        )
        return subparser

    data_help = "the folder of the input tables"
    query = add_command("query", QUERIES, "run a named query")
    query.add_argument("--data", required=True, help=data_help)
    query.add_argument("--output", help="a new folder for the result, as Parquet")
    query.add_argument(
        "--size", choices=SIZES, default="full", help="the size of the tree models"
    )

    job = add_command(
        "job", JOBS, "run or resume a job that keeps its stages and results"
    )
    source = job.add_mutually_exclusive_group(required=True)
    source.add_argument("--data", help=data_help)
    source.add_argument(
        "--csv", help="one station's raw reports or observations, with a header"
    )
    source.add_argument("--pages", help="the folder in which pages land as text files")
    job.add_argument(
        "--station", default="STATION", help="the station that --csv is about"
    )
    job.add_argument("--output", required=True, help="the job's folder")
    job.add_argument(
        "--size", choices=SIZES, default="full", help="the size of the tree models"
    )
    job.add_argument(
        "--mllib", action="store_true", help="use MLlib's temperature models"
    )
    job.add_argument(
        "--in-turn", action="store_true", help="time benchmark's fits one by one"
    )

    stream = add_command("stream", STREAMS, "start or resume a streaming job")
    stream.add_argument("--data", required=True, help=data_help)
    stream.add_argument(
        "--output", required=True, help="the folder of its checkpoint and tables"
    )
    stream.add_argument(
        "--files-per-batch", type=int, help="the most files in one micro-batch"
    )
    stream.add_argument(
        "--every", help="keep running at this interval, such as '1 minute'"
    )
    return parser
