"""Exact Jaccard similarity join on word shingles using parity sketches (Mitzenmacher, Pagh and Pham's odd sketches, 2014).

Every shingle flips one bit of its document's sketch. Shared shingles cancel, so the Hamming distance of two sketches is
at most the size of the sets' symmetric difference, which for similar sets is bounded by some k derived from their size.

Documents are assigned to size bands, and each band splits its sketches into more than k blocks. Similar documents
differ in at most k blocks, so if each document uses its k + 1 rarest blocks as blocking keys, any similar pair shares a
key (prefix filtering). Using rare blocks excludes boilerplate, and a document with k + 1 unique blocks produces no
candidates. Blocks are wide enough that unrelated documents do not collide by chance, and are represented as the XOR of
their bits' hashes. Candidate pairs are filtered by Hamming distance on the sketch folded to a few bits per shingle, and
the remaining pairs are verified against their shingles.
"""

from fractions import Fraction
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_intersect,
    bit_count,
    broadcast,
    coalesce,
    col,
    count,
    desc,
    explode,
    get,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    md5,
    min_by,
    monotonically_increasing_id,
    row_number,
    struct,
    unhex,
    when,
    zip_with,
)

from kithrank.functions.rows import optimization_barrier, alias_columns
from kithrank.llm.corpus import (
    DOC_KEY_COLUMNS,
    select_keyed_docs,
    document_key,
    pack_columns,
    unpack_columns,
)
from kithrank.llm.linking import (
    linked_groups,
    find_candidate_pairs,
    shared_buckets,
    join_endpoint_values,
)
from kithrank.llm.word_batches import (
    to_list_array,
    map_text_chunks,
    compute_text_metrics,
    lengths_to_offsets,
    concat_ranges,
    mix64,
    limit_arrow_batch_bytes,
    split_words,
    segment_sum,
    window_hashes,
)
from kithrank.operators.skew import first_per_group, salted_lookup
from kithrank.sources.scratch import materialize, materialized, snapshot

_SHORT_SKETCH_WORDS = 16
_SHINGLES_PER_WORD = 16
# Blocks above this fraction of all shared block occurrences are broadcast, so there are at most 100,000 of them.
_HOT_SHARE = 1e-5


class Similarity(NamedTuple):
    """Sets of ``width``-word shingles are similar if their Jaccard similarity is at least ``shared / of``."""

    width: int
    shared: int
    of: int

    def max_difference(self, set_size: np.ndarray) -> np.ndarray:
        """Return the maximum symmetric difference between similar sets, given the size of either."""
        return set_size * (self.of - self.shared) // self.shared

    def allows(self, difference: Column, size: Column, other_size: Column) -> Column:
        """Check whether sets with these sizes and this symmetric difference meet the threshold."""
        total_size = size.cast("long") + other_size
        return difference.cast("long") * (self.of + self.shared) <= total_size * (
            self.of - self.shared
        )


class _SketchedCorpus:
    """A corpus preprocessed for the similarity join.

    ``nodes`` has one row per distinct text, and ``members`` one per input row. ``details`` is computed only for nodes
    that share one of the ``buckets`` with another node.
    """

    def __init__(self, docs: DataFrame, shingle_words: int, threshold: float):
        if not 0 < threshold <= 1 or shingle_words < 1:
            raise ValueError(
                "the threshold must lie in (0, 1], and a shingle needs a word"
            )
        ratio = Fraction(threshold).limit_denominator(10**6).as_integer_ratio()
        self.similarity = similarity = Similarity(shingle_words, *ratio)
        self.members = materialize(
            select_keyed_docs(docs).select("doc", unhex(md5("text")).alias("digest"))
        )
        representatives = self.members.groupBy("digest").agg(F.min("doc").alias("doc"))
        self.nodes = materialize(
            representatives.withColumn("node", monotonically_increasing_id())
        )

        def lookup_texts(nodes: DataFrame) -> DataFrame:
            matched_docs = select_keyed_docs(docs).join(
                nodes.select("doc", "node"), "doc"
            )
            return first_per_group(matched_docs, ["doc"], ["doc"]).select(
                "node", "text"
            )

        with limit_arrow_batch_bytes(docs.sparkSession):
            schema = "node long, band long, n_shingles long, offered long, blocks array<bigint>"
            sketched = snapshot(
                map_text_chunks(
                    lookup_texts(self.nodes),
                    lambda batch: _blocking_keys(batch, similarity),
                    schema,
                )
            )
            self.sizes = materialize(
                sketched.rows.select("node", "n_shingles").distinct()
            )
            self.buckets = shared_buckets(_rarest_blocks(sketched.rows))
            sketched.discard()
            schema = "sketch struct<size: long, bits: array<bigint>>, long_sketch array<bigint>, shingles array<bigint>"
            candidate_texts = lookup_texts(
                self.nodes.join(self.buckets, "node", "left_semi")
            )
            self.details = materialize(
                compute_text_metrics(
                    candidate_texts,
                    lambda batch: _verification_features(batch, similarity),
                    schema,
                )
            )

    def may_link(self, left: Column, right: Column) -> Column:
        return _passes_short_sketch_filter(left, right, self.similarity)

    def verify(self, pairs: DataFrame) -> DataFrame:
        return _verified(pairs, self.details, self.similarity)


@materialized
def similar_pairs(
    docs: DataFrame, shingle_words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Return every similar pair of distinct texts as ``doc_id``, ``other_doc_id`` and their ``jaccard`` similarity.

    Each text is represented by its smallest ID (nulls first), so exact duplicates add no rows. Texts are shingled as in
    ``near_duplicate_groups``. Use that function for grouping, since the number of pairs is quadratic in the number of
    near duplicates.
    """
    corpus = _SketchedCorpus(docs, shingle_words, threshold)
    edges = corpus.verify(
        find_candidate_pairs(corpus.buckets, corpus.details, corpus.may_link)
    )
    doc_keys = corpus.nodes.select("node", "doc")
    doc_pairs = edges.join(doc_keys, "node").join(
        doc_keys.toDF("neighbor", "other"), "neighbor"
    )
    id_columns = alias_columns(
        doc_id=least("doc", "other").doc_id,
        other_doc_id=greatest("doc", "other").doc_id,
    )
    return doc_pairs.select(*id_columns, "jaccard")


@materialized
def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Return each document's ``n_shingles`` and connected component, linking at Jaccard similarity >= ``threshold``.

    Shingles are built from ASCII-lowercased words. A text shorter than ``shingle_words`` is a single shingle, and a
    null or blank text has none and is never linked. Texts are never truncated. ``component_id`` is the group's smallest
    ID, ``component_size`` its row count, and ``is_first`` marks the one document in each group with that ID.

    The output has one row per input row, so empty input gives empty output. Duplicate rows get the same result. Null
    IDs sort last, and ties between different texts with the same ID are broken by hash.
    """
    corpus = _SketchedCorpus(docs, shingle_words, threshold)
    labels = linked_groups(
        corpus.buckets, corpus.details, corpus.may_link, corpus.verify
    )
    labeled_nodes = (
        corpus.nodes.select("digest", "node")
        .join(corpus.sizes, "node")
        .join(labels, "node", "left")
    )
    return _assign_group_ids(
        salted_lookup(corpus.members, labeled_nodes, ["digest"], ["doc"])
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep the first row of each of the ``near_duplicate_groups``, with all columns. Repeated rows are deduplicated."""
    groups = near_duplicate_groups(docs, shingle_words, threshold)
    representatives = groups.filter("is_first").select(
        struct(*DOC_KEY_COLUMNS).alias("doc")
    )
    retained_docs = pack_columns(docs, doc=document_key()).join(
        representatives, "doc", "left_semi"
    )
    return unpack_columns(
        first_per_group(
            retained_docs, ["doc"], [col("row").dropFields("text").cast("string")]
        )
    )


def _shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct shingle hashes in one flat array, along with the count per text."""
    words = split_words(pc.ascii_lower(texts))
    padded_lengths = np.where(words.lengths > 0, np.maximum(words.lengths, width), 0)
    offsets = lengths_to_offsets(padded_lengths)
    window_counts = np.maximum(padded_lengths - width + 1, 0)
    hashes = np.zeros(offsets[-1], np.int64)
    hashes[concat_ranges(offsets[:-1], words.lengths)] = words.hashes()
    shingles = window_hashes(hashes, concat_ranges(offsets[:-1], window_counts), width)
    bounds = lengths_to_offsets(window_counts)
    for start, end in zip(bounds.tolist(), bounds[1:].tolist()):
        shingles[start:end].sort()
    is_new = shingles != np.roll(shingles, 1)
    is_new[bounds[:-1][window_counts > 0]] = True
    return shingles[is_new], segment_sum(is_new, window_counts)


def _xor_into_cells(
    cells: np.ndarray, values: np.ndarray, sizes: np.ndarray, widths: np.ndarray
) -> np.ndarray:
    """XOR each segment of ``sizes`` values into a row of ``widths`` cells, and return the rows as one flat array."""
    offsets = lengths_to_offsets(widths)
    rows = np.zeros(offsets[-1], np.uint64)
    np.bitwise_xor.at(rows, np.repeat(offsets[:-1], sizes) + cells, values)
    return rows


def _size_band(size: np.ndarray) -> np.ndarray:
    """Return the band of each size, where band b covers 2 ** (b - 1) to 2 ** b - 1."""
    return np.frexp(size)[1].astype(np.int64)


def _blocking_keys(batch: pa.RecordBatch, similarity: Similarity) -> dict:
    """Return a row of blocking keys for each band in which a document could match one of equal or smaller size."""
    shingles, sizes = _shingle_sets(batch["text"], similarity.width)
    min_band = _size_band(-(-sizes * similarity.shared // similarity.of))
    band_counts = _size_band(sizes) - min_band + 1
    doc_idx = np.repeat(np.arange(len(sizes)), band_counts)
    band = concat_ranges(min_band, band_counts)
    size, max_size = sizes[doc_idx], (1 << band) - 1
    # Extra blocks let a document skip its most frequent ones.
    block_counts = np.where(
        size > 0, similarity.max_difference(max_size) * 5 // 4 + 4, 0
    )

    band_shingles = shingles[concat_ranges(lengths_to_offsets(sizes)[doc_idx], size)]
    cells = (band_shingles >> np.uint64(32)).view(np.int64) * np.repeat(
        block_counts, size
    ) >> 32
    keys = _xor_into_cells(cells, mix64(band_shingles), size, block_counts) ^ mix64(
        concat_ranges(band << 40, block_counts)
    )
    prefix_length = similarity.max_difference(np.minimum(size, max_size)) + 1
    node = batch["node"].take(doc_idx)
    return {
        "node": node,
        "band": band,
        "n_shingles": size,
        "offered": prefix_length,
        "blocks": to_list_array(keys, block_counts),
    }


@materialized
def _rarest_blocks(sketched: DataFrame) -> DataFrame:
    """Return each ``node``'s rarest blocks as ``bucket``, keeping only those that also occur in another document."""
    frequency = col("count")
    num_spare = (F.size("blocks") - col("offered")).alias("spare")
    blocks = sketched.select(
        "node", "band", num_spare, explode("blocks").alias("bucket")
    )
    shared_counts = snapshot(
        blocks.groupBy("bucket").count().filter(frequency > 1), uses=F.sum(frequency)
    )
    is_hot = frequency > _HOT_SHARE * (shared_counts.metrics["uses"] or 0)

    # Hot blocks get their counts from the broadcast join, and are then salted to avoid skew in the shuffle join.
    with_hot_counts = blocks.join(
        broadcast(shared_counts.rows.filter(is_hot).toDF("bucket", "hot_uses")),
        "bucket",
        "left",
    )
    salted = with_hot_counts.withColumn(
        "route", when(isnull("hot_uses"), 0).otherwise(col("node") + 1)
    )
    cold_counts = shared_counts.rows.filter(~is_hot).withColumn(
        "route", lit(0).cast("long")
    )
    with_counts = salted.join(
        cold_counts.hint("shuffle_hash"), ["bucket", "route"], "left"
    )
    shared_blocks = with_counts.withColumn(
        "uses", coalesce("hot_uses", frequency)
    ).filter(isnotnull("uses"))

    frequency_window = Window.partitionBy("node", "band").orderBy(
        desc("uses"), "bucket"
    )
    ranked = shared_blocks.withColumn("rank", row_number().over(frequency_window))
    return ranked.filter(col("rank") > col("spare")).select("bucket", "node")


def _verification_features(batch: pa.RecordBatch, similarity: Similarity) -> dict:
    """Return each text's shingles, a fixed-width sketch, and a sketch whose power-of-two width scales with its size."""
    shingles, sizes = _shingle_sets(batch["text"], similarity.width)
    word_idx = (shingles >> np.uint64(6)).view(np.int64)
    bit_mask = np.uint64(1) << (shingles & np.uint64(63))

    def fold_sketch(widths: np.ndarray) -> pa.ListArray:
        return to_list_array(
            _xor_into_cells(
                word_idx & np.repeat(widths - 1, sizes), bit_mask, sizes, widths
            ),
            widths,
        )

    short_sketch = fold_sketch(np.full(len(sizes), _SHORT_SKETCH_WORDS))
    return {
        "sketch": pa.StructArray.from_arrays(
            [pa.array(sizes), short_sketch], ["size", "bits"]
        ),
        "long_sketch": fold_sketch(1 << _size_band(sizes // _SHINGLES_PER_WORD)),
        "shingles": to_list_array(shingles, sizes),
    }


def _passes_short_sketch_filter(
    left: Column, right: Column, similarity: Similarity
) -> Column:
    sizes = left["size"], right["size"]
    word_indices = range(_SHORT_SKETCH_WORDS)
    distance = sum(
        bit_count(get(left["bits"], i).bitwiseXOR(get(right["bits"], i)))
        for i in word_indices
    )
    return similarity.allows(F.abs(sizes[0] - sizes[1]), *sizes) & similarity.allows(
        distance, *sizes
    )


def _verified(
    pairs: DataFrame, details: DataFrame, similarity: Similarity
) -> DataFrame:
    """Return the pairs whose exact Jaccard similarity meets the threshold.

    Long texts saturate the short sketch, so pairs are filtered on the long sketch before their shingles are shuffled.
    """
    left, right = col("mine"), col("theirs")
    sketches = details.select(
        "node", struct("sketch.size", col("long_sketch").alias("bits")).alias("sketch")
    )
    word_distances = zip_with(
        left["bits"], right["bits"], lambda a, b: bit_count(a.bitwiseXOR(b))
    )
    # Sketches of different lengths yield null and give no bound, so those pairs pass the filter.
    distance = coalesce(
        aggregate(word_distances, lit(0), lambda acc, x: acc + x), lit(0)
    )
    candidates = join_endpoint_values(pairs, sketches, "sketch").filter(
        similarity.allows(distance, left["size"], right["size"])
    )

    sizes = (F.size(left), F.size(right))
    overlap = col("shared")
    with_shingles = join_endpoint_values(candidates, details, "shingles")
    with_shingles = with_shingles.withColumn(
        "shared", optimization_barrier(F.size(array_intersect(left, right)))
    )
    matches = with_shingles.filter(similarity.allows(sum(sizes) - 2 * overlap, *sizes))
    return matches.select(
        "node", "neighbor", (overlap / (sum(sizes) - overlap)).alias("jaccard")
    )


def _assign_group_ids(members: DataFrame) -> DataFrame:
    has_words = col("n_shingles") > 0
    group_key = struct(
        coalesce("label", "node").alias("label"),
        when(~has_words, col("doc")).alias("alone"),
    )
    rows = materialize(members.select("doc", "n_shingles", group_key.alias("group")))
    first_doc = min_by("doc", struct(isnull("doc.doc_id"), "doc"))
    groups = rows.groupBy("group").agg(
        *alias_columns(first=first_doc, component_size=count("*"))
    )
    component_columns = alias_columns(
        component_id="first.doc_id",
        component_size="component_size",
        is_first=col("doc") == col("first"),
    )
    return salted_lookup(rows, groups, ["group"], ["doc"]).select(
        "doc.*", "n_shingles", *component_columns
    )
