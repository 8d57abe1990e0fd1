"""Detect near-duplicates with MinHash, so that a text counts once however often it was copied."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    explode,
    isnull,
    lit,
    max_by,
    struct,
    xxhash64,
)

from kithrank.functions.rows import alias_columns
from kithrank.graph.components import contract_components
from kithrank.graph.contraction import resolve_final_labels
from kithrank.llm.corpus import select_keyed_docs
from kithrank.llm.word_batches import (
    BATCH_BYTES,
    to_list_array,
    hash_words,
    compute_text_metrics,
    lengths_to_offsets,
    concat_ranges,
    mix64,
    limit_arrow_batch_bytes,
    window_hashes,
)
from kithrank.operators.skew import salted_lookup
from kithrank.sources.scratch import materialize, materialized

# Each odd multiplier permutes a text's shingle hashes. The minimum is one value ("probe") of its MinHash signature.
_MINHASH_MULTIPLIERS = mix64(np.arange(1, 17)) | np.uint64(1)
_WINDOW = 5


def content_key() -> Column:
    """Return a hash shared by all rows with the same ``lang`` and ``text``."""
    return xxhash64(isnull("lang"), "lang", coalesce("text", lit("")))


@materialized
def copy_groups(docs: DataFrame, copies: int) -> DataFrame:
    """Return each ``content`` hash's count (``rows``), ``is_original``, ``copied`` and duplicate group (``family``).

    A text is a near-duplicate if at least half of its MinHash values occur in same-language texts earlier in hash order.
    ``copied`` is the fraction of its values found in at least ``copies`` distinct texts. Each value is attributed to the
    first text that has it, and a text is grouped with the earlier text that supplies the most, if at least a quarter.
    """
    content = col("content")
    min_content = col("first")
    with limit_arrow_batch_bytes(docs.sparkSession):
        texts = select_keyed_docs(docs, content=content_key(), lang="lang").drop("doc")
        row_signatures = compute_text_metrics(
            texts, _minhash_signatures, "probes array<bigint>", BATCH_BYTES // 2
        )
        signatures = materialize(
            row_signatures.groupBy(row_signatures.columns).agg(count("*").alias("rows"))
        )
    hashes = signatures.withColumn("probe", explode("probes")).select(
        content, xxhash64("lang", "probe").alias("probe")
    )
    buckets = (
        hashes.groupBy("probe")
        .agg(*alias_columns(texts=count("*"), first=F.min(content)))
        .filter(col("texts") > 1)
    )
    matches = materialize(salted_lookup(hashes, buckets, ["probe"], ["content"]))
    ratios = alias_columns(
        borrowed=count_if(min_content != content) / len(_MINHASH_MULTIPLIERS),
        copied=count_if(col("texts") >= copies) / len(_MINHASH_MULTIPLIERS),
    )
    stats = (
        signatures.select(content, "rows")
        .join(matches.groupBy(content).agg(*ratios), "content", "left")
        .fillna(0.0)
    )
    with_groups = stats.join(_label_duplicate_groups(signatures, matches), "content")
    return with_groups.select(
        content,
        "rows",
        "copied",
        "family",
        (col("borrowed") < 0.5).alias("is_original"),
    )


def _label_duplicate_groups(signatures: DataFrame, matches: DataFrame) -> DataFrame:
    pair_counts = (
        matches.filter(col("first") != col("content"))
        .groupBy("content", "first")
        .count()
    )
    candidates = pair_counts.filter(
        4 * col("count") >= len(_MINHASH_MULTIPLIERS)
    ).groupBy(col("content").alias("neighbor"))
    edges = candidates.agg(
        max_by("first", struct("count", "first")).alias("node")
    ).select("node", "neighbor")
    labels = resolve_final_labels(
        [
            signatures.select(*alias_columns(node="content", label="content")),
            *contract_components(edges),
        ]
    )
    return labels.select(*alias_columns(content="node", family="label"))


def _minhash_signatures(piece: pa.RecordBatch) -> dict:
    word_hashes, lengths = hash_words(piece["text"])
    shingle_counts = np.maximum(lengths - _WINDOW + 1, 0)
    hashes = window_hashes(
        word_hashes,
        concat_ranges(lengths_to_offsets(lengths)[:-1], shingle_counts),
        _WINDOW,
    )
    offsets = lengths_to_offsets(shingle_counts)[:-1][shingle_counts > 0]
    signatures = np.column_stack(
        [
            np.minimum.reduceat(hashes * multiplier, offsets)
            for multiplier in _MINHASH_MULTIPLIERS
        ]
    )
    return {
        "probes": to_list_array(
            signatures.ravel(), len(_MINHASH_MULTIPLIERS) * (shingle_counts > 0)
        )
    }
