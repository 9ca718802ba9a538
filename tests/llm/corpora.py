"""Helpers for building small synthetic corpora, and edge-case rows that every operator must handle."""

import random
import re

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

DOCUMENT_SCHEMA = "doc_id BIGINT, text STRING, source STRING"

# Column names that collide with the operators' intermediate columns.
CONFLICTING_COLUMNS = (
    "text_hash",
    "words",
    "key",
    "size",
    "host",
    "offset",
    "start",
    "hash",
    "item",
    "order",
    "_",
    "spans",
    "n",
)


def generate_text(seed: int, num_words: int, vocabulary: int = 5000) -> str:
    """Generate `num_words` random words separated by spaces."""
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(num_words))


def apply_random_edits(text: str, seed: int, num_edits: int) -> str:
    """Return the text with words randomly replaced, inserted or deleted."""
    rng, tokens = random.Random(seed), text.split()
    for edit_index in range(num_edits):
        position = rng.randrange(len(tokens))
        tokens[position : position + rng.randrange(2)] = [
            f"e{seed}x{edit_index}"
        ] * rng.randrange(2)
    return " ".join(tokens)


def words(text: str | None) -> list[str]:
    """Split the text into words on ASCII whitespace."""
    return re.findall(r"[^ \t-\r]+", text or "")


def lower(text: str | None) -> str:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return (text or "").encode().lower().decode()


EDGE_CASE_ROWS = [
    (9001, None, "a"),
    (9002, "", None),
    (9003, " \t\r\n\v\f", "b"),
    (9004, "Été K İ \U0001f600 no break\x00\x1f  ONE\nété", "é"),
    (9005, generate_text(9005, 30_000), "a"),
    (9006, "x" * 20_000, "b"),
    (9007, generate_text(9007, 80), "a"),
    (9007, generate_text(9007, 80), "a"),
    (9008, generate_text(9007, 80), None),
    (None, generate_text(9007, 80), "b"),
    (None, None, None),
    (-(2**63), generate_text(9009, 60), "c"),
    (2**63 - 1, generate_text(9009, 60), "c"),
]


def documents(spark, rows, partitions: int = 3) -> DataFrame:
    """Create a DataFrame from (doc_id, text[, source]) rows and append the `CONFLICTING_COLUMNS`."""
    df = spark.createDataFrame(
        [(*row, "a")[:3] for row in rows], DOCUMENT_SCHEMA
    ).coalesce(partitions)
    return df.withColumns({name: lit(name) for name in CONFLICTING_COLUMNS})


def assert_columns_preserved(result_df: DataFrame, docs_df: DataFrame) -> None:
    """Assert that the result starts with the input columns and that the conflicting columns keep their values."""
    assert result_df.columns[: len(docs_df.columns)] == docs_df.columns
    assert result_df.select(*CONFLICTING_COLUMNS).first() == CONFLICTING_COLUMNS
