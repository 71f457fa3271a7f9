"""Helpers for building small test corpora. All generated text is synthetic."""

import os
import random
import re
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit

from tests.support import make_df

DOCUMENT_SCHEMA = "doc_id bigint, text string, lang string"
# Names that the operators use for their intermediate and output columns.
CONFLICTING_COLUMNS = (
    "row id_key text_key words lines deleted node root group key n_words kept perplexity"
    " n_tokens token_ids license matches seed host verdict turns payload sha1 row.text"
).split()

# One scale of the provided dataset, plus its variant with nulls and duplicates if available.
SCALES = [
    name
    for name in ("sf0.01", "odd")
    if Path(os.environ["TEST_DATA_DIR"], name).is_dir()
]
parametrize_scales = pytest.mark.parametrize("scale", SCALES)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_random_words(seed, count: int, vocabulary: int = 10**9) -> list[str]:
    rng = random.Random(seed)
    return [f"w{rng.randrange(vocabulary)}" for _ in range(count)]


def generate_prose(seed, count: int) -> str:
    """Generate text with a long-tailed word distribution, similar to natural language."""
    rng = random.Random(seed)
    return " ".join(f"w{int(2000 ** rng.random())}" for _ in range(count))


def make_edge_case_rows() -> list[tuple]:
    """Return null, empty, whitespace-only, non-ASCII, very long and duplicate documents."""
    return [
        (9001, None, None),
        (9002, "", "en"),
        (9003, " \t\n\x0b\x0c\r ", "en"),
        (9004, "Ünï\xa0cödé 李雷\u2028🎲 \x00 a\x85b", None),
        (9005, "x" * 300_000, "en"),
        (
            9006,
            "\n".join(generate_prose(("long", n).__repr__(), 12) for n in range(3000)),
            "en",
        ),
        (None, generate_prose("no id", 40), "en"),
        (None, generate_prose("no id either", 40), "en"),
        *[(9007, generate_prose("twice", 60), "en")] * 2,
    ]


def make_documents_df(spark, rows, clashing: bool = False):
    """Build a DataFrame from (id, text[, lang]) rows, optionally adding conflicting columns."""
    df = make_df(spark, DOCUMENT_SCHEMA, [(*row, "en")[:3] for row in rows])
    return with_conflicting_columns(df) if clashing else df


def with_conflicting_columns(df):
    return df.withColumns(
        {name: lit(name) for name in CONFLICTING_COLUMNS if name not in df.columns}
    )


def read_test_table(folder: str, table: str) -> list[dict]:
    return pq.read_table(Path(folder, f"{table}.parquet")).to_pylist()
