"""Corpus operators with production settings, exposed as functions of ``(spark, data_dir)``."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat_ws,
    crc32,
    lit,
    sha2,
    size,
    transform,
)

from kithrank.functions.rows import alias_columns
from kithrank.llm.corpus import read_table
from kithrank.llm.decontamination import contamination_report
from kithrank.llm.jaccard_join import near_duplicate_groups
from kithrank.llm.language_model import score_documents, train_recurrent_model
from kithrank.llm.licenses import scan_licenses
from kithrank.llm.mixing import cyclic_weights, plan_mix
from kithrank.llm.personal_data import (
    IDENTIFIER_RECOGNIZER,
    SEED_RECOGNIZERS,
    find_personal_data,
)
from kithrank.llm.quality import judge_quality
from kithrank.llm.sharding import assign_shards, record_bytes

SOURCE_WEIGHTS = (3, 1, 2)
MIX_BUDGET = 1.5
MAX_REPEATS = 2
SHARDS = 24

BALANCED_SHARDS_SQL = f"""
WITH sized AS (SELECT doc_id, coalesce(strlen(text), 0) + 8 AS size FROM documents),
placed AS (
    SELECT *, ((2 * sum(size) OVER (ORDER BY doc_id) - size) * {SHARDS} // (2 * sum(size) OVER ()))::INT AS shard
    FROM sized
)
SELECT doc_id, size, shard, row_number() OVER (PARTITION BY shard ORDER BY doc_id) - 1 AS slot FROM placed
"""


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under a recurrent model and a unigram baseline (80% training split)."""
    docs = read_table(spark, data_dir, "documents")
    is_held_out = (crc32(col("doc_id").cast("string")) % 5).eqNullSafe(1)
    model = train_recurrent_model(docs.filter(~is_held_out))
    train_tokens = lit(model.tokens).cast("long").alias("train_tokens")
    return score_documents(docs, model).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's counts and perplexity, and whether it meets the rules and its language's bounds."""
    return judge_quality(read_table(spark, data_dir, "documents")).drop(
        "text_hash", "lang"
    )


def license_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find license texts and notices in each document."""
    return scan_licenses(read_table(spark, data_dir, "documents")).drop("text_hash")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near duplicates into connected components at 85% Jaccard similarity of four-word shingles."""
    groups = near_duplicate_groups(
        read_table(spark, data_dir, "documents"), shingle_words=4, threshold=0.85
    )
    return groups.select("doc_id", "n_shingles", "component_id", "component_size")


def production_mix(docs: DataFrame) -> DataFrame:
    """Build a mix plan with the production weights, budget and repeat limit."""
    return plan_mix(docs, cyclic_weights(docs, SOURCE_WEIGHTS), MIX_BUDGET, MAX_REPEATS)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the training mix."""
    plan = production_mix(read_table(spark, data_dir, "documents"))
    return plan.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        "taken",
        "source",
        "copies",
        "inclusion",
    )


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a slot in contiguous shards balanced by byte size, and include a checksum of its text."""
    metadata_cols = alias_columns(
        size=record_bytes(col("text")), text_crc32=crc32(coalesce("text", lit("")))
    )
    sharded = assign_shards(
        read_table(spark, data_dir, "documents").select("doc_id", *metadata_cols),
        SHARDS,
        col("size"),
    )
    strategy, grown_shard = alias_columns(
        law=lit("bytes"), grown_shard=lit(None).cast("int")
    )
    return sharded.select(
        "doc_id", "size", "text_crc32", strategy, "shard", "slot", grown_shard
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, with counts and a checksum of the seed spans (those recognized by format)."""

    def serialize_spans(spans: Column) -> Column:
        return array_join(
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    def count_spans(kind: str) -> Column:
        return (
            size(F.filter("spans", lambda span: span.kind == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    seed_spans = F.filter("spans", lambda span: span.kind != IDENTIFIER_RECOGNIZER.kind)
    summary_cols = alias_columns(
        base_sha256=sha2(serialize_spans(seed_spans), 256),
        spans=serialize_spans(col("spans")),
    )
    findings = find_personal_data(read_table(spark, data_dir, "documents"))
    return findings.select(
        "doc_id",
        *(count_spans(recognizer.kind) for recognizer in SEED_RECOGNIZERS),
        *summary_cols,
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether every document holds a passage of a benchmark item, and of which."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return contamination_report(docs, benchmark).drop("text_hash")
