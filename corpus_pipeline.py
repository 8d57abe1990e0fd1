"""Pipeline that turns raw documents into training shards: filter, deduplicate, decontaminate, mix and shard."""

from pyspark.sql import DataFrame, SparkSession

from kithrank.llm.corpus import read_table, exclude_documents
from kithrank.llm.decontamination import find_overlaps
from kithrank.llm.jaccard_join import drop_near_duplicates
from kithrank.llm.mixing import apply_mix
from kithrank.llm.quality import drop_low_quality
from kithrank.llm.queries import SHARDS, production_mix
from kithrank.llm.sharding import assign_shards
from kithrank.sources.scratch import snapshot


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that pass the count-based quality rules and fall within their language's perplexity range."""
    return drop_low_quality(docs)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document in each group of near-duplicates."""
    return drop_near_duplicates(docs, shingle_words=5, threshold=0.8)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark passage."""
    return exclude_documents(
        docs, find_overlaps(docs, read_table(spark, sf_dir, "benchmark"))
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents by source weight, emitting zero, one or two copies of each."""
    return apply_mix(docs, production_mix(docs))


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign documents to shards, adding the ``size``, ``shard`` and ``slot`` columns."""
    return assign_shards(docs, SHARDS)


STAGES = [
    ("quality", filter_quality),
    ("near_duplicates", deduplicate),
    ("decontamination", decontaminate),
    ("mixing", mix_sources),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, writing each result to the shared checkpoint directory and reading it back.

    The first stage drops null and empty texts, and the second drops duplicate rows. Null IDs, languages and sources
    are treated as regular values. Other columns pass through unless the last stage adds a column with the same name.
    Empty input produces empty output.
    """
    docs = read_table(spark, sf_dir, "documents")
    checkpoint = None
    for _, stage in STAGES:
        previous = checkpoint
        checkpoint = snapshot(stage(spark, docs, sf_dir))
        docs = checkpoint.rows
        if previous:
            previous.discard()
    return docs
