"""Helpers for building small test corpora. All texts, addresses and credentials are synthetic."""

from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql.functions import lit

from tests.support import make_df

DOCS_SCHEMA = "doc_id bigint, text string"

# Null, empty and whitespace-only texts, a duplicate row, a duplicate id, null ids, and non-ASCII text.
EDGE_CASE_ROWS = [
    (-1, None),
    (-2, ""),
    (-3, " \t\n"),
    (-4, "a row that is there twice"),
    (-4, "a row that is there twice"),
    (-5, "one text under a reused id"),
    (-5, "and quite another one"),
    (None, "a text without an id"),
    (None, None),
    (2**62, "Größe ΣΑΣ 語 😀 e\u0301 \x00 \u2581 \u00a0 <s> <|endoftext|>"),
]
# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = "document row row_key key node size count start end spans digest component draw position page host block"


def documents(spark, rows, schema=DOCS_SCHEMA):
    """Create a DataFrame with extra columns that collide with internal column names, each holding its own name."""
    return (
        make_df(spark, rows, schema)
        .coalesce(3)
        .withColumns({name: lit(name) for name in CONFLICTING_COLUMN_NAMES.split()})
    )


def assert_extra_columns_preserved(table, but=()):
    for name in set(CONFLICTING_COLUMN_NAMES.split()) - set(but):
        assert set(table[name].to_pylist()) == {name}


def random_words(rng, num_words):
    return [
        "".join(rng.choices("abcdefghijklmnoprstué", k=rng.randint(2, 8)))
        for _ in range(num_words)
    ]


def random_text(rng, num_words):
    return " ".join(random_words(rng, num_words))


def apply_random_edits(rng, text, num_edits):
    words = text.split(" ")
    for index in rng.sample(range(len(words)), num_edits):
        (words[index],) = random_words(rng, 1)
    return " ".join(words)


def read_test_rows(data_dir, table_name, *columns):
    """Read the given columns of a test data table as a list of tuples."""
    table = pq.read_table(
        Path(data_dir) / f"{table_name}.parquet", columns=list(columns)
    )
    return list(zip(*table.to_pydict().values(), strict=True))
