"""Shared helpers for corpus operators: row keys, word expressions and materialized intermediate results."""

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    make_valid_utf8,
    min_by,
    pmod,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from millrace.functions.text import literal
from millrace.operators.joins import join_lookup, broadcast_if_small
from millrace.session import overriding, get_checkpoint_dir

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Reports key each row by its ID and text hash, which distinguishes rows with null or duplicate IDs.
ROW_KEY = ("doc_id", "text_hash")
ROW_KEY_SCHEMA = "doc_id BIGINT, text_hash BIGINT"

# The size of each Arrow batch sent to a Python worker, and of each slice of it that is converted to arrays.
TRANSFER_BYTES = 8 << 20
SLICE_BYTES = 1 << 20

_UPPER_CASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def split_words(text: str, word_pattern: str = WORD_PATTERN) -> str:
    """Build SQL that splits `text` into an array of words."""
    return f"regexp_extract_all({text}, {literal(word_pattern)}, 0)"


def word_count(text: str) -> str:
    """Build SQL that counts the words in `text`."""
    return f"CAST(size({split_words(text)}) AS BIGINT)"


def ascii_lower(text: str) -> str:
    """Build SQL that lowercases only A-Z. ASCII text uses `lower`, which is equivalent there and much faster."""
    translated = f"translate({text}, '{_UPPER_CASE}', '{_UPPER_CASE.lower()}')"
    return f"if(octet_length({text}) = length({text}), lower({text}), {translated})"


def select_keyed_texts(docs: DataFrame, /, **extra_columns: Column) -> DataFrame:
    """Select the `ROW_KEY`, `text` as non-null valid UTF-8, and any `extra_columns`."""
    text = make_valid_utf8(coalesce(col("text").cast("string"), lit("")))
    return docs.select(
        *_row_key_columns(),
        text.alias("text"),
        *(column.alias(name) for name, column in extra_columns.items()),
    )


def row_identity(**extra_columns: Column) -> Column:
    """Combine a document's `ROW_KEY` and any `extra_columns` into a struct for null-safe comparison."""
    return struct(
        *_row_key_columns(),
        *(column.alias(name) for name, column in extra_columns.items()),
    )


def join_on_row_key(docs: DataFrame, lookup_df: DataFrame) -> DataFrame:
    """Left join documents to `lookup_df`, which must have at most one row per `ROW_KEY`."""
    join_key = unique_column_name(docs)
    added_columns = [name for name in lookup_df.columns if name not in ROW_KEY]
    keyed_df = docs.withColumn(join_key, row_identity()).drop(*added_columns)
    return join_lookup(
        keyed_df,
        lookup_df.select(struct(*ROW_KEY).alias(join_key), *added_columns),
        [join_key],
        "left",
    ).drop(join_key)


def anti_join_on_row_key(
    docs: DataFrame, excluded_df: DataFrame, /, **extra_columns: Column
) -> DataFrame:
    """Drop documents that match `excluded_df` on `ROW_KEY` and any `extra_columns`.

    Small key sets are broadcast to avoid shuffling the texts.
    """
    join_key = unique_column_name(docs)
    keyed_df = docs.withColumn(join_key, row_identity(**extra_columns))
    excluded_keys_df = excluded_df.select(
        struct(*ROW_KEY, *extra_columns).alias(join_key)
    ).distinct()
    return keyed_df.join(
        broadcast_if_small(excluded_keys_df), join_key, "left_anti"
    ).drop(join_key)


def remove_word_spans(text: str, spans: str, word_pattern: str = WORD_PATTERN) -> str:
    """Build SQL that removes the words in `spans` from `text`, along with their trailing separators.

    `spans` is a sorted array of disjoint (`start`, `end`) word index ranges, zero-based and end-exclusive.
    `word_pattern` must have the form `[^separators]+`.
    """
    separator_pattern = f"[{word_pattern[2:-2]}]*"
    retained_segments = f"""zip_with(
        concat(array(0), {spans}.end), concat({spans}.start, array(size(_pieces))),
        (_from, _until) -> array_join(slice(_pieces, _from + 1, _until - _from), ''))"""
    retained_text = f"transform(array({split_words(text, word_pattern + separator_pattern)}), _pieces -> array_join({retained_segments}, ''))[0]"
    return f"if(size({spans}) > 0, concat(regexp_extract({text}, {literal('^' + separator_pattern)}, 0), {retained_text}), {text})"


def merge_spans(spans: str) -> str:
    """Build SQL that merges overlapping or adjacent (`start`, `end`) ranges into a sorted, disjoint array."""
    bounds = f"named_struct('starts', sort_array({spans}.start), 'ends', sort_array({spans}.end))"
    starts = (
        "filter(_all.starts, (_at, _i) -> coalesce(_at > get(_all.ends, _i - 1), true))"
    )
    ends = (
        "filter(_all.ends, (_at, _i) -> coalesce(_at < get(_all.starts, _i + 1), true))"
    )
    merged = f"zip_with({starts}, {ends}, (_start, _end) -> named_struct('start', _start, 'end', _end))"
    return f"transform(array({bounds}), _all -> {merged})[0]"


def total_span_length(spans: str) -> str:
    """Build SQL that sums the lengths of disjoint ranges, returning 0 for null."""
    return f"coalesce(aggregate({spans}, 0L, (_sum, _span) -> _sum + _span.end - _span.start), 0L)"


def sample_per_stratum(
    rows: DataFrame, stratum_column: str, sample_size: int
) -> list[Row]:
    """Collect up to `sample_size` distinct rows per stratum by taking the lowest-hash row in each hash bucket."""
    hashed_df = rows.select(
        xxhash64(*rows.columns).alias("hash"), struct(*rows.columns).alias("row")
    )
    sample_df = hashed_df.groupBy(
        col("row")[stratum_column], pmod("hash", lit(sample_size))
    ).agg(min_by("row", "hash").alias("row"))
    return sorted(sample_df.select("row.*").collect())


def unique_column_name(rows: DataFrame) -> str:
    """Return a temporary column name that does not collide with any column in `rows`."""
    return "_" * (1 + max(map(len, rows.columns)))


def materialize(rows: DataFrame) -> DataFrame:
    """Compute `rows` once into compressed Parquet in the shared checkpoint directory, which survives executor loss."""
    return _write_table(rows)[0]


@contextmanager
def stored_briefly(rows: DataFrame) -> Iterator[DataFrame]:
    """Like `materialize`, but for a large temporary table that is deleted after the `with` block.

    Any results derived from it must be materialized before the block exits.
    """
    materialized_df, path = _write_table(rows)
    yield materialized_df
    hadoop_path = rows.sparkSession._jvm.org.apache.hadoop.fs.Path(path)
    hadoop_path.getFileSystem(rows.sparkSession._jsc.hadoopConfiguration()).delete(
        hadoop_path, True
    )


def map_text_batches(
    texts_df: DataFrame,
    batch_fn: Callable[[pa.RecordBatch], dict],
    schema_ddl: str,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Apply `batch_fn` to batches of about `slice_bytes` of `text`.

    `batch_fn` must return a dict that maps each column name in `schema_ddl` to an array.
    """
    texts_df.sparkSession.conf.set(
        "spark.sql.execution.arrow.maxBytesPerBatch", TRANSFER_BYTES
    )
    schema = arrow_schema(schema_ddl)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in iter_slices(batch, slice_bytes):
                yield pa.RecordBatch.from_pydict(batch_fn(rows), schema)

    return texts_df.mapInArrow(process_batches, schema_ddl)


def iter_slices(
    rows: pa.RecordBatch | pa.Table, slice_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch | pa.Table]:
    """Yield consecutive slices with about `slice_bytes` of `text` each, without splitting any row."""
    lengths = np.asarray(pc.binary_length(rows["text"])) + 1
    _, starts = np.unique(
        (np.cumsum(lengths) - lengths) // slice_bytes, return_index=True
    )
    for start, end in zip(starts, [*starts[1:], len(rows)]):
        yield rows.slice(start, end - start)


def arrow_schema(schema_ddl: str) -> pa.Schema:
    """Convert a DDL schema string to an Arrow schema."""
    return to_arrow_schema(StructType.fromDDL(schema_ddl))


def _write_table(rows: DataFrame) -> tuple[DataFrame, str]:
    """Write `rows` to a new Parquet directory and return the reloaded DataFrame and its path.

    The upstream shuffle files are never needed again, so Spark is configured to clean them up immediately.
    """
    spark = rows.sparkSession
    path = f"{get_checkpoint_dir(spark)}/millrace/corpus_{uuid.uuid4().hex}"
    with overriding(
        spark, {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
    ):
        rows.write.option("parquet.block.size", 16 << 20).parquet(
            path, compression="zstd"
        )
    return spark.read.schema(rows.schema).parquet(path), path


def _row_key_columns() -> list[Column]:
    text = col("text").cast("string")
    return [
        col("doc_id").cast("bigint").alias("doc_id"),
        xxhash64(text).alias("text_hash"),
    ]
