"""Helpers for building small test corpora. All text is synthetic."""

import os
import random
from pathlib import Path

import pyarrow.parquet as pq

DOC_TEXT_SCHEMA = "doc_id long, text string"
DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def get_sample_folder(size="sf0.001"):
    return str(Path(os.environ["TEST_DATA_DIR"], size))


def read_sample_rows(table, *columns, size="sf0.001"):
    arrow_table = pq.read_table(
        f"{get_sample_folder(size)}/{table}.parquet", columns=list(columns)
    )
    return [tuple(row.values()) for row in arrow_table.to_pylist()]


def generate_words(rng: random.Random, count, vocabulary=5000):
    return [f"w{rng.randrange(vocabulary)}" for _ in range(count)]


def generate_prose(rng: random.Random, count):
    return " ".join(generate_words(rng, count, vocabulary=10**6)) + "."


def edited(rng: random.Random, words, num_edits):
    """Return a copy of ``words`` with random substitutions, insertions and deletions."""
    words = list(words)
    for _ in range(num_edits):
        pos = rng.randrange(len(words) + 1)
        words[pos : pos + rng.randrange(2)] = generate_words(
            rng, rng.randrange(2), vocabulary=20
        )
    return words


def assert_rows_equal(df, expected):
    assert sorted(map(tuple, df.collect()), key=repr) == sorted(
        map(tuple, expected), key=repr
    )


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()
