"""Tests that compare the trie-based BPE encoder with the tokenizers library."""

import json
import os
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from stationcast.llm import bpe
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_columns_preserved,
    create_df,
    assign_ids,
    generate_text,
    create_df_with_conflicting_columns,
)
from tests.support import collect_sorted_tuples

TOKENIZER_DIR = Path(os.environ["TOKENIZER_DIR"])
TEXT_FRAGMENTS = [
    "<|endoftext|>",
    "<|",
    "'s",
    "'LL",
    " ",
    "\n",
    "a",
    "aa",
    "ha",
    "!",
    ".",
    "ing",
    "İ",
    "Σ",
]
TEXT_STRATEGY = st.one_of(
    st.text(),
    st.text(st.characters(max_codepoint=0x2FF)),
    st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=40).map("".join),
)


@pytest.fixture(scope="module", params=["word_bpe_49k.json", "byte_bpe_50k.json"])
def both(request):
    tokenizer_json = (TOKENIZER_DIR / request.param).read_text()
    return bpe.Codec(tokenizer_json), Tokenizer.from_str(tokenizer_json)


def assert_same_tokens(tokenizer_pair, texts):
    codec, reference = tokenizer_pair
    expected = [
        encoding.ids
        for encoding in reference.encode_batch(texts, add_special_tokens=False)
    ]
    packed = codec.encode(pa.array(texts, pa.string())).to_pylist()
    assert [np.frombuffer(ids, "<u4").tolist() for ids in packed] == expected
    decoded = codec.decode(pa.array(expected, pa.list_(pa.int32()))).to_pylist()
    assert decoded == reference.decode_batch(expected, skip_special_tokens=False)


@settings(deadline=None)
@given(texts=st.lists(TEXT_STRATEGY, min_size=1, max_size=8))
def test_matches_reference_on_arbitrary_text(both, texts):
    assert_same_tokens(both, texts)


def test_matches_reference_on_latin_characters_and_repeated_runs(both):
    characters = [f"A{chr(code)}'s 1{chr(code)}!{chr(code)}" for code in range(0x260)]
    runs = [
        unit * n
        for unit in ("a", "o", "!", "ha", "-", "😂")
        for n in (*range(1, 40), 3_000)
    ]
    assert_same_tokens(both, characters + runs)


def test_matches_reference_on_concatenated_tokens_with_shared_prefixes(both):
    tokens = sorted(
        t.removesuffix("</w>") for t in both[1].get_vocab() if t[0].isascii()
    )
    sampled_tokens = np.random.default_rng(0).choice(tokens, (5_000, 3))
    assert_same_tokens(
        both, [f"{a}{b} {a}{b}{c} {a}{c} {a}" for a, b, c in sampled_tokens]
    )


def test_rejects_unsupported_tokenizer_config():
    tokenizer_config = json.loads((TOKENIZER_DIR / "word_bpe_49k.json").read_text())
    tokenizer_config["model"]["dropout"] = 0.1
    with pytest.raises(ValueError, match="dropout"):
        bpe.Codec(json.dumps(tokenizer_config))


@pytest.mark.parametrize("packed", [False, True])
def test_byte_level_bpe_round_trips_text(spark, packed):
    tokenizer_path = str(TOKENIZER_DIR / "byte_bpe_50k.json")
    rows = [
        (None, "twice"),
        (None, "twice"),
        *assign_ids([*EDGE_CASE_TEXTS, generate_text(0, 50_000)]),
    ]
    decoded_df = bpe.decode(
        bpe.encode(create_df(spark, rows), tokenizer_path, packed), tokenizer_path
    )
    assert collect_sorted_tuples(decoded_df, "doc_id", "decoded") == [
        (doc_id, text or "") for doc_id, text in rows
    ]


def test_decode_skips_null_and_unknown_ids(spark):
    rows = assign_ids([None, [], [320, -1, None, 10**6, 49407]])
    decoded_df = bpe.decode(create_df(spark, rows, "doc_id long, token_ids array<int>"))
    assert collect_sorted_tuples(decoded_df, "doc_id", "decoded") == [
        (0, ""),
        (1, ""),
        (2, "a</w> <|endoftext|>"),
    ]


def test_preserves_other_columns_and_handles_empty_input(spark):
    encoded_df = bpe.encode(
        create_df_with_conflicting_columns(
            spark, [(1, "A"), (2, None)], "token_ids", "n_tokens"
        )
    )
    assert collect_sorted_tuples(encoded_df, "token_ids", "n_tokens") == [
        ([], 0),
        ([320], 1),
    ]
    assert_columns_preserved(encoded_df)
    assert bpe.decode(bpe.encode(create_df(spark, []))).isEmpty()
