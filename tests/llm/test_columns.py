"""Tests for the document key and the query plans that use it as a join key."""

from stationcast.llm.columns import document_key, exclude_documents
from stationcast.llm.storage import store
from tests.llm.corpus import create_df, assign_ids
from tests.support import get_executed_plan, collect_sorted_tuples


def test_exclude_documents_shuffles_texts_once_for_deduplication_and_join(spark):
    docs_df = store(create_df(spark, 2 * assign_ids(["a", "b", None])), "test-docs")
    excluded_keys_df = store(
        docs_df.where("doc_id = 1").select(document_key().alias("doc")), "test-keys"
    )
    result_df = exclude_documents(docs_df, excluded_keys_df)
    # Expect one shuffle for the texts and one for the keys.
    assert get_executed_plan(result_df).count("Exchange") == 2
    assert collect_sorted_tuples(result_df) == [(0, "a"), (2, None)]
