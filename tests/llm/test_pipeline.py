"""Tests for the corpus pipeline: per-stage results on edge cases, reruns and funnel reporting."""

from collections import Counter

import pytest

import corpus_pipeline
from stationcast.llm import quality
from stationcast.llm.storage import store
from stationcast.sources.tables import table_path
from stationcast.sources.versions import SnapshotTable
from tests.llm.corpus import replace_random_words, create_df, generate_text
from tests.support import collect_sorted_tuples

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, n_lines int, kept int"
FOOTER = "\nAll rights reserved by nobody."


def clean(seed, n_words=300):
    """Generate text that passes all quality rules."""
    return generate_text(seed, n_words).translate(
        str.maketrans("0123456789", "aeioubcdfg")
    )


def test_each_stage_processes_previous_stage_output(spark):
    texts = [
        (1, None, "a"),
        (2, "", "a"),
        (3, "buy now " * 40, "a"),
        (4, clean(4) + FOOTER, "a"),
        (5, replace_random_words(clean(4), 5, 3) + FOOTER, "a"),
        (6, clean(6, 20_000) + FOOTER, "a"),
        *[(7, clean(7), "b")] * 2,
        (None, clean(8), None),
    ]
    rows = [
        (doc_id, text, None, source, None, -1, -2) for doc_id, text, source in texts
    ]
    docs = create_df(spark, rows, SCHEMA)
    stage_outputs = {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == create_df(spark, [], SCHEMA).dtypes
        docs = stage_outputs[name] = store(stage(spark, docs, "unused"), name)
        assert set(collect_sorted_tuples(docs, "n_lines", "kept")) == {(-1, -2)}

    id_counts = {
        name: Counter(row.doc_id for row in df.collect())
        for name, df in stage_outputs.items()
    }
    assert (
        id_counts["quality_rules"]
        == id_counts["line_dedup"]
        == {4: 1, 5: 1, 6: 1, 7: 2, None: 1}
    )
    assert collect_sorted_tuples(
        stage_outputs["line_dedup"].where("doc_id in (4, 6)"), "n_chars", "text"
    ) == [(len(text), text) for text in (clean(4), texts[5][1])]
    assert id_counts["near_dedup"] == {4: 1, 6: 1, 7: 1, None: 1}
    assert id_counts["source_mix"] >= Counter({6: 1, 7: 3, None: 3})
    assert id_counts["bpe_encoding"] == id_counts["source_mix"]
    assert docs.where("n_tokens < 300 or n_tokens != size(token_ids)").isEmpty()


def write_documents(spark, folder, ids):
    rows = [(i, clean(i) if i else "too short", "en", "a", None, 0, 0) for i in ids]
    create_df(spark, rows, SCHEMA).write.parquet(
        table_path(str(folder), "documents"), mode="append"
    )


def test_rerun_rebuilds_only_incomplete_or_stale_stages(spark, tmp_path, monkeypatch):
    stage_names = [name for name, _ in corpus_pipeline.STAGES]
    executed_stages = []
    failing_stages = {"near_dedup"}

    def make_stub_stage(name):
        def stage(spark, docs, sf_dir):
            executed_stages.append(name)
            return (
                docs.where("raise_error('stopped') is null")
                if name in failing_stages
                else docs
            )

        return name, stage

    def rerun():
        executed_stages.clear()
        tables = corpus_pipeline.run_or_resume(spark, str(tmp_path), f"{tmp_path}/out")
        return executed_stages, tables[stage_names[-1]].count()

    monkeypatch.setattr(corpus_pipeline, "STAGES", [*map(make_stub_stage, stage_names)])
    write_documents(spark, tmp_path, [1, 2])
    with pytest.raises(Exception, match="stopped"):
        rerun()
    failing_stages.clear()
    assert rerun() == (stage_names[2:], 2)
    assert rerun() == ([], 2)
    monkeypatch.setitem(corpus_pipeline.SETTINGS["source_mix"], "weights", (5, 1))
    assert rerun() == (stage_names[3:], 2)
    monkeypatch.setattr(corpus_pipeline.bpe, "read_vocabulary", lambda **_: "another")
    assert rerun() == (stage_names[4:], 2)
    write_documents(spark, tmp_path, [3])
    assert rerun() == (stage_names, 3)


def test_new_policy_is_applied_without_recomputing_metrics(
    spark, tmp_path, monkeypatch
):
    def rerun():
        tables = corpus_pipeline.run_or_resume(spark, str(tmp_path), f"{tmp_path}/out")
        report_df = SnapshotTable(spark, f"{tmp_path}/out/quality_ablations").read()
        uppercase_stats = collect_sorted_tuples(
            report_df.where("rule = 'mostly_capitals'"), "in_policy", "n_decided"
        )
        return collect_sorted_tuples(tables["quality_rules"], "doc_id"), uppercase_stats

    rows = [(1, clean(1)), (2, clean(2).upper()), (3, "too short")]
    create_df(spark, rows).write.parquet(table_path(str(tmp_path), "documents"))
    monkeypatch.setattr(corpus_pipeline, "STAGES", corpus_pipeline.STAGES[:1])
    assert rerun() == ([(1,)], [(True, 1)])
    monkeypatch.setattr(quality, "measure", lambda docs: pytest.fail("measured again"))
    monkeypatch.setitem(
        corpus_pipeline.SETTINGS["quality_rules"], "policy", quality.BASE_POLICY
    )
    assert rerun() == ([(1,), (2,)], [(False, 1)])


def test_funnel_counts_documents_emptied_by_line_dedup(spark):
    docs = create_df(
        spark, [(i, FOOTER, "en", "a", None, 0, 0) for i in range(3)], SCHEMA
    )
    tables = {
        "documents": docs,
        "line_dedup": corpus_pipeline.dedup_lines(spark, docs, "unused"),
    }
    assert collect_sorted_tuples(
        corpus_pipeline.funnel(tables), "step", "n_wordless"
    ) == [(0, 0), (1, 2)]


def test_cli_writes_funnel_with_per_stage_counts(spark, tmp_path, monkeypatch):
    write_documents(spark, tmp_path, [0, 1, 1])
    monkeypatch.setattr(
        "sys.argv", ["corpus_pipeline.py", str(tmp_path), f"{tmp_path}/out"]
    )
    corpus_pipeline.main()
    tokens_df, funnel_df = (
        SnapshotTable(spark, f"{tmp_path}/out/{name}").read()
        for name in ("bpe_encoding", "funnel")
    )
    length = len(clean(1))
    assert collect_sorted_tuples(
        funnel_df, "step", "source", "n_docs", "n_chars", "n_tokens"
    ) == [
        (0, "a", 3, 2 * length + len("too short"), None),
        (1, "a", 2, 2 * length, None),
        (2, "a", 2, 2 * length, None),
        (3, "a", 1, length, None),
        (4, "a", 1, length, None),
        (5, "a", 1, None, len(tokens_df.first().token_ids)),
    ]


def test_pipeline_handles_empty_input(spark, tmp_path):
    create_df(spark, [], SCHEMA).write.parquet(table_path(str(tmp_path), "documents"))
    result_df = corpus_pipeline.run(spark, str(tmp_path))
    assert result_df.isEmpty() and result_df.columns[-2:] == ["token_ids", "n_tokens"]
