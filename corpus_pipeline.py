"""Pipeline that turns raw documents into a tokenised training mix.

Each stage reads the previous stage's output, which is persisted as Parquet in the shared folder
first. All stages but the last preserve their input columns. See each stage's operator for how it
handles null or duplicate ids, null, empty or very long texts, extra columns and empty tables.
"""

import argparse
from collections.abc import Mapping
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationcast import __version__
from stationcast.llm import bpe, quality
from stationcast.llm.columns import WORD_PATTERN, text_or_empty
from stationcast.llm.line_dedup import drop_shared_lines
from stationcast.llm.mixing import SourceMixture
from stationcast.llm.near_dedup import drop_near_duplicates
from stationcast.llm.queries import SOURCE_WEIGHTS
from stationcast.llm.storage import store, read_or_build
from stationcast.sources.tables import read_table_with_inferred_schema, table_path
from stationcast.sources.versions import SnapshotTable, identity, fingerprint_files

# Keyword arguments that each stage passes to its operator.
SETTINGS = {
    "quality_rules": {"policy": quality.CURRENT_POLICY},
    "line_dedup": {"min_documents": 3, "min_length": 20},
    "near_dedup": {"percent": 80, "shingle_words": 5},
    "source_mix": {"weights": SOURCE_WEIGHTS, "max_epochs": 3, "seed": 42},
    "bpe_encoding": {"tokenizer_file": None},
}


def apply_quality_rules(
    spark: SparkSession,
    docs: DataFrame,
    sf_dir: str,
    *,
    ledger: DataFrame | None = None,
) -> DataFrame:
    """Filter out documents that fail the current quality policy, including null and empty ones.

    The policy is evaluated against a persisted ledger of quality metrics, which is computed only
    if ``ledger`` is not provided.
    """
    if ledger is None:
        ledger = store(quality.measure(docs), "quality-ledger")
    return quality.filter_by_ledger(docs, ledger, **SETTINGS["quality_rules"])


def dedup_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines duplicated across documents and update ``n_chars``. Emptied rows are kept."""
    deduplicated = drop_shared_lines(docs, with_counts=False, **SETTINGS["line_dedup"])
    if "n_chars" not in docs.columns:
        return deduplicated
    n_chars = F.length("text").cast(docs.schema["n_chars"].dataType)
    return deduplicated.withColumn("n_chars", n_chars)


def dedup_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest id in each near-duplicate cluster (similarity >= 80%).

    Texts with no words never match another document and are always kept.
    """
    return drop_near_duplicates(docs, **SETTINGS["near_dedup"])


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each row up to three times so that every source, including null, meets its weight."""
    return SourceMixture(docs, **SETTINGS["source_mix"]).documents()


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace ``text`` with ``token_ids`` and ``n_tokens``. A null text yields no tokens.

    Existing columns with either name are overwritten.
    """
    return bpe.encode(docs, **SETTINGS["bpe_encoding"]).drop("text")


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("line_dedup", dedup_lines),
    ("near_dedup", dedup_near_copies),
    ("source_mix", mix_sources),
    ("bpe_encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``<sf_dir>/documents.parquet`` and return the persisted result."""
    docs = read_table_with_inferred_schema(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir), name)
    return docs


def run_or_resume(
    spark: SparkSession, data_dir: str, output: str
) -> dict[str, DataFrame]:
    """Checkpoint each stage to ``<output>/<stage>`` and return the input and all stages by name.

    An interrupted run resumes after its last completed stage. A stage and everything downstream of
    it are rebuilt if the input files, its settings, its vocabulary or the library version change.

    ``quality_ledger`` is reused across policy changes, so they do not recompute quality metrics.
    ``quality_ablations`` reports the impact of each rule under the current policy.
    """
    label = identity(
        __version__, fingerprint_files(spark, table_path(data_dir, "documents"))
    )
    extra_inputs = {"bpe_encoding": bpe.read_vocabulary(**SETTINGS["bpe_encoding"])}
    docs = read_table_with_inferred_schema(spark, data_dir, "documents")
    tables = {"documents": docs}
    ledger = _store_quality_ledger(docs, output, label)
    for name, stage in STAGES:
        if stage is apply_quality_rules:
            stage = partial(stage, ledger=ledger)
        label = identity(label, name, SETTINGS[name], extra_inputs.get(name))
        table = SnapshotTable(spark, f"{output}/{name}")
        docs = tables[name] = read_or_build(
            table, partial(stage, spark, docs, data_dir), label
        )
    return tables


def _store_quality_ledger(docs: DataFrame, output: str, label: str) -> DataFrame:
    ledger_table, ablations_table = (
        SnapshotTable(docs.sparkSession, f"{output}/quality_{name}")
        for name in ("ledger", "ablations")
    )
    label = identity(label, [(rule.bit, rule.name) for rule in quality.RULES])
    ledger = read_or_build(ledger_table, partial(quality.measure, docs), label)
    settings = SETTINGS["quality_rules"]
    read_or_build(
        ablations_table,
        partial(quality.ablations, ledger, **settings),
        identity(label, settings),
    )
    return ledger


def funnel(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return row counts and character or token counts per source after each stage.

    ``n_wordless`` counts texts with no words, such as those emptied by line deduplication.
    """

    def summarize_stage(step: int, name: str) -> DataFrame:
        docs = tables[name]
        has_text = "text" in docs.columns
        total_size = F.sum(F.length("text") if has_text else "n_tokens")
        aggs = [
            F.count("*").alias("n_docs"),
            total_size.alias("n_chars" if has_text else "n_tokens"),
        ]
        if has_text:
            aggs.append(
                F.count_if(~text_or_empty().rlike(WORD_PATTERN)).alias("n_wordless")
            )
        stage_cols = F.lit(step).alias("step"), F.lit(name).alias("stage")
        return docs.groupBy("source").agg(*aggs).select(*stage_cols, "*")

    summaries = (summarize_stage(step, name) for step, name in enumerate(tables))
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), summaries)


def main() -> None:
    """Run or resume the pipeline from the command line and print per-stage totals."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("data", help="the folder that holds documents.parquet")
    parser.add_argument(
        "output", help="the folder of the stages; bpe_encoding has the tokens"
    )
    args = parser.parse_args()
    spark = SparkSession.builder.config("spark.ui.enabled", "false").getOrCreate()
    funnel_df = funnel(run_or_resume(spark, args.data, args.output))
    funnel_df = SnapshotTable(spark, f"{args.output}/funnel").replace(funnel_df)
    sums = (
        F.sum(name).alias(name)
        for name in ("n_docs", "n_wordless", "n_chars", "n_tokens")
    )
    funnel_df.groupBy("step", "stage").agg(*sums).orderBy("step").show()


if __name__ == "__main__":
    main()
