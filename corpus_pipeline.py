"""Build training shards from raw documents: filter, deduplicate, decontaminate, mix and shard.

Each stage takes a SparkSession, the previous stage's output, and the dataset directory. All stages preserve the input
schema except the last, which adds `shard` and `slot`. The first stage drops null and empty texts, and empty input gives
empty output. Duplicate rows are kept or dropped together until the mixing stage weights them.
"""

from pyspark.sql import DataFrame, SparkSession

from millrace.llm import plans
from millrace.llm.corpus import materialize
from millrace.llm.decontamination import drop_contaminated
from millrace.llm.jaccard import drop_near_duplicates
from millrace.llm.mixing import apply_mix
from millrace.llm.quality import drop_low_quality
from millrace.llm.sharding import assign_shards


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop short or repetitive documents, and all documents from sources that mostly fail the quality rules."""
    return drop_low_quality(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document of each near-duplicate cluster (80% Jaccard similarity on five-word shingles)."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that consist of at least 5% benchmark text."""
    return drop_contaminated(docs, plans.read_benchmark(spark, sf_dir))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample whole documents to match each source's target weight. Copies keep their `doc_id`."""
    return apply_mix(docs, plans.plan_training_mix(docs))


def pack_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each row a slot in one of eight shards, balanced by byte, token and row count."""
    return assign_shards(docs)


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", decontaminate),
    ("source_mixing", mix_sources),
    ("sharding", pack_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run `STAGES` on a dataset's documents, materializing each stage's output in the shared directory."""
    docs = plans.read_documents(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
