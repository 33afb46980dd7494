"""Small test corpora. All texts, names, addresses and numbers here are synthetic."""

import random

from stationcast.sources.tables import create_small_df

SCHEMA = "doc_id long, text string"

# Edge cases for tokenization, case folding and counting.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "\n\nleading and trailing\n",
    "ÉCOLE École école İstanbul ΟΔΟΣ ẞ",
    "no break spaces\u0085nor\x1fseparators\x00nul",
    "🙂 😀🙂 é " * 7,
    "x" * 5_000,
    "ha " * 3_000,
]


def generate_text(seed, n_words, vocabulary=5_000):
    """Generate text by sampling words from a skewed distribution."""
    rng = random.Random(seed)
    return " ".join(f"w{int(vocabulary ** rng.random())}" for _ in range(n_words))


def replace_random_words(text, seed, n_edits):
    """Replace ``n_edits`` randomly chosen words with unique ones."""
    words = text.split(" ")
    for index in random.Random(seed).sample(range(len(words)), n_edits):
        words[index] = f"edit{seed}x{index}"
    return " ".join(words)


def assign_ids(texts):
    return list(enumerate(texts))


def create_df(spark, rows, schema=SCHEMA):
    return create_small_df(spark, rows, schema).coalesce(3)


def create_df_with_conflicting_columns(spark, rows, *col_names):
    """Create a DataFrame with extra string columns set to their own names, some needing quoting."""
    col_names = (*col_names, "doc", "row", "salt", "a.b")
    schema = ", ".join([SCHEMA, *(f"`{name}` string" for name in col_names)])
    return create_df(spark, [(*row, *col_names) for row in rows], schema)


def assert_columns_preserved(result_df, *col_names):
    for row in result_df.collect():
        assert all(
            row[name] == name for name in (*col_names, "doc", "row", "salt", "a.b")
        )
    assert len(set(result_df.columns)) == len(result_df.columns)
