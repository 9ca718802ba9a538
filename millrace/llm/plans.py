"""Predefined corpus queries. Each applies one operator to the full `documents` table in a dataset directory.

Each query returns one flat row per document, with long values replaced by digests. Where some or all of the output
columns can be expressed in SQL, `sql/<plan>.sql` provides a DuckDB reference query as an independent check.
"""

import os
from importlib import resources

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from millrace.llm import credentials, mixing, pii_labelers, spans
from millrace.llm.corpus import split_words
from millrace.llm.decontamination import find_contamination
from millrace.llm.jaccard import JaccardJoin, cluster_similar_documents
from millrace.llm.language_model import score_documents
from millrace.llm.lattice import Vocabulary
from millrace.llm.licenses import scan_licenses
from millrace.llm.pii import find_pii
from millrace.llm.quality import QUALITY_METRICS, evaluate_quality
from millrace.llm.sharding import plan_shards
from millrace.llm.substrings import remove_repeats
from millrace.operators.frames import compute_once

SOURCE_WEIGHTS = (3, 1, 2)
TRAINING_MIX = mixing.MixConfig(budget=1.5, max_repeats=2)
VOCABULARY_FILE = "piece_bpe_32k.model"


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the corpus, with `doc_id`, `text`, `source` and any additional columns."""
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def read_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the benchmark items (`item_id`, `text`) that must be excluded from training data."""
    return spark.read.parquet(f"{data_dir}/benchmark.parquet")


def plan_training_mix(docs: DataFrame) -> DataFrame:
    """Plan `TRAINING_MIX`, assigning `SOURCE_WEIGHTS` round-robin to the sources in name order."""
    sizes = mixing.compute_document_sizes(docs)
    return mixing.plan_mix(
        sizes, mixing.assign_round_robin_weights(sizes, SOURCE_WEIGHTS), TRAINING_MIX
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the training mix, with its source's size and target."""
    plan = plan_training_mix(read_documents(spark, data_dir))
    return plan.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "shard"
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word 13-gram overlap with the benchmark and a digest of the matched item IDs."""
    return find_contamination(
        read_documents(spark, data_dir), read_benchmark(spark, data_dir)
    ).selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "CAST(size(item_ids) AS BIGINT) AS n_items",
        "sha2(array_join(item_ids, ','), 256) AS items_sha256",
        "contaminated",
    )


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-word passages seen in earlier documents; return the removed word count and a digest of the rest."""
    deduplicated = remove_repeats(
        read_documents(spark, data_dir).select("doc_id", "text")
    )
    return compute_once(
        deduplicated, kept=split_words("coalesce(text, '')")
    ).selectExpr(
        "doc_id",
        "size(kept) + n_removed AS n_words",
        "n_removed",
        "sha2(array_join(kept, ' '), 256) AS kept_sha256",
    )


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's detected licenses, highest template coverage and match spans."""
    spans_sql = "transform(matches, m -> struct(m.license AS kind, m.start, m.end))"
    return scan_licenses(read_documents(spark, data_dir)).selectExpr(
        "doc_id",
        "CAST(size(matches) AS BIGINT) AS n_matches",
        "array_join(sort_array(array_distinct(matches.license)), ',') AS licenses",
        "coalesce(array_max(matches.coverage), 0d) AS coverage",
        f"{spans.format_spans_sql(spans_sql)} AS spans",
    )


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to slots in eight shards of similar byte size. Changing the shard count requires repacking."""
    return plan_shards(read_documents(spark, data_dir)).selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'bytes' AS law",
        "shard",
        "slot",
        "CAST(NULL AS INT) AS grown_shard",
    )


def host_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and whether it is kept, using `source` as the host."""
    report = evaluate_quality(read_documents(spark, data_dir))
    return report.select(
        "doc_id",
        *QUALITY_METRICS,
        "base_failed",
        "kept",
        "host_failure_rate",
        "host_rejected",
    )


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents, linking pairs with at least 85% Jaccard similarity on four-word shingles."""
    clusters = cluster_similar_documents(
        read_documents(spark, data_dir), JaccardJoin(shingle_words=4, min_percent=85)
    )
    return clusters.select("doc_id", "n_shingles", "component_id", "n_links")


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the PII spans found in each document."""
    return spans.summarise_spans(
        find_pii(read_documents(spark, data_dir)), pii_labelers.BASE_KINDS
    )


def lattice_likelihood(
    spark: SparkSession, data_dir: str, vocabulary_path: str | None = None
) -> DataFrame:
    """Return per-document log probabilities with a 1/7 holdout. Reads the vocabulary in `TOKENIZER_DIR` by default."""
    path = vocabulary_path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)
    held_out = expr("crc32(CAST(CAST(doc_id AS STRING) AS BINARY)) % 7 = 2")
    scores = score_documents(
        read_documents(spark, data_dir), Vocabulary.from_sentencepiece(path), held_out
    )
    return scores.drop("text_hash")


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the credential spans found in each document."""
    return spans.summarise_spans(
        credentials.find_secrets(read_documents(spark, data_dir)),
        credentials.BASE_KINDS,
    )


def equivalent_sql(name: str) -> str:
    """Load a reference query from the `sql` directory. It expects views named after the dataset's tables."""
    return (resources.files(__package__) / "sql" / f"{name}.sql").read_text(
        encoding="utf-8"
    )
