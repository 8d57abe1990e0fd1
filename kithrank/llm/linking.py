"""Exact connected components of similar items, without enumerating the pairs within a component.

Similar items are known to share a bucket. The first pass compares each item with just one neighbor per bucket, which
is enough to connect most of a large group of near-duplicates. The second pass compares only the items in a bucket that
are still in different components. Every skipped edge lies within a component, so the result is exact.
"""

import math
from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    greatest,
    lag,
    least,
    lit,
    max_by,
    pmod,
    struct,
    xxhash64,
)

from kithrank.functions.rows import alias_columns
from kithrank.graph.components import contract_components
from kithrank.graph.contraction import resolve_final_labels, relabel_edges
from kithrank.graph.links import ENDPOINT_COLUMNS
from kithrank.operators.skew import salted_join, salted_lookup
from kithrank.sources.scratch import materialize, materialized

SketchPredicate = Callable[[Column, Column], Column]

_CHAIN_LENGTH = 1000


def process_in_slices(
    df: DataFrame, key: str, slices: float, transform: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply ``transform`` one slice at a time and union the results, so only one slice's shuffle files are on disk.

    Rows with the same ``key``, which must be a hash, are in the same slice. The number of ``slices`` is rounded up.
    """
    num_slices = max(math.ceil(slices), 1)
    slice_dfs = (
        df.filter(pmod(key, lit(num_slices)) == slice_id)
        for slice_id in range(num_slices)
    )
    return reduce(DataFrame.unionByName, map(materialized(transform), slice_dfs))


@materialized
def shared_buckets(memberships: DataFrame) -> DataFrame:
    """Return the (``bucket``, ``node``) rows of buckets with ``size`` two or more, deduplicating identical buckets."""
    signature = alias_columns(
        size=count("*"),
        checksum=F.sum(xxhash64("node").cast("decimal(20)")),
        first=F.min("node"),
    )
    buckets = memberships.groupBy("bucket").agg(*signature).filter(col("size") > 1)
    unique_buckets = buckets.groupBy("size", "checksum", "first").agg(
        F.min("bucket").alias("bucket")
    )
    return salted_lookup(
        memberships, unique_buckets.select("bucket", "size"), ["bucket"], ["node"]
    )


def join_endpoint_values(pairs: DataFrame, nodes: DataFrame, column: str) -> DataFrame:
    """Join ``column`` onto each pair, as ``mine`` for its ``node`` and ``theirs`` for its ``neighbor``."""
    values = nodes.select("node", column)
    with_node_value = pairs.select(ENDPOINT_COLUMNS).join(
        values.toDF("node", "mine"), "node"
    )
    return with_node_value.join(values.toDF("neighbor", "theirs"), "neighbor")


@materialized
def linked_groups(
    buckets: DataFrame,
    sketches: DataFrame,
    may_link: SketchPredicate,
    verify: Callable[[DataFrame], DataFrame],
    slices: float | None = None,
) -> DataFrame:
    """Assign each ``node`` of ``sketches`` a ``label``: the representative node of its connected component.

    ``buckets`` comes from ``shared_buckets``. Two nodes in a bucket are linked if their ``sketch`` values satisfy
    ``may_link`` and ``verify`` keeps their row in a DataFrame of (``node``, ``neighbor``) pairs. If ``slices`` is set,
    that DataFrame is materialized and may contain the same pair once per slice.
    """

    def merge_components(
        labels: DataFrame, generate_pairs: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        def find_candidates(members: DataFrame) -> DataFrame:
            return _filter_candidate_pairs(generate_pairs(members), may_link)

        pairs = (
            find_candidates(buckets)
            if slices is None
            else process_in_slices(buckets, "bucket", slices, find_candidates)
        )
        edges = verify(pairs).select(ENDPOINT_COLUMNS)
        return resolve_final_labels(
            [labels, *contract_components(relabel_edges(edges, labels).distinct())]
        )

    sketches = sketches.select("node", "sketch")
    singletons = sketches.select("node", col("node").alias("label"))
    labels = merge_components(
        singletons,
        lambda members: _sorted_neighbor_pairs(members.join(sketches, "node")),
    )
    return merge_components(
        labels,
        lambda members: _cross_group_pairs(members.join(labels, "node"), sketches),
    )


def find_candidate_pairs(
    buckets: DataFrame, sketches: DataFrame, may_link: SketchPredicate
) -> DataFrame:
    """Return all pairs of nodes that share a bucket and whose sketches satisfy ``may_link``."""
    singletons = buckets.withColumn("label", col("node"))
    return _filter_candidate_pairs(
        _cross_group_pairs(singletons, sketches.select("node", "sketch")), may_link
    )


def _filter_candidate_pairs(pairs: DataFrame, may_link: SketchPredicate) -> DataFrame:
    candidates = pairs.filter(may_link(col("sketch"), col("other_sketch")))
    return candidates.select(
        *alias_columns(
            node=least(*ENDPOINT_COLUMNS), neighbor=greatest(*ENDPOINT_COLUMNS)
        )
    ).distinct()


def _sorted_neighbor_pairs(members: DataFrame) -> DataFrame:
    """Pair each member with its predecessor in sketch order. Large buckets are salted into multiple such chains."""
    salt = pmod(xxhash64("bucket", "node"), ceil(col("size") / _CHAIN_LENGTH))
    window = Window.partitionBy("bucket", salt).orderBy("sketch", "node")
    lag_columns = {
        "neighbor": lag("node").over(window),
        "other_sketch": lag("sketch").over(window),
    }
    return members.withColumns(lag_columns)


def _cross_group_pairs(members: DataFrame, sketches: DataFrame) -> DataFrame:
    """Pair each member outside its bucket's largest component with the bucket's members from other components."""
    size, label = col("count"), col("label")
    groups = members.groupBy("bucket", label).count().groupBy("bucket")
    bucket_stats = groups.agg(
        *alias_columns(groups=count("*"), largest=max_by(label, struct(size, label)))
    )
    candidates = salted_lookup(
        members, bucket_stats.filter(col("groups") > 1), ["bucket"], ["node"]
    ).join(sketches, "node")
    candidates = materialize(
        candidates.select(
            "bucket",
            "node",
            label,
            "sketch",
            (label == col("largest")).alias("settled"),
        )
    )
    minority_members = candidates.filter(~col("settled")).drop("settled")
    pairs = salted_join(
        minority_members,
        candidates.toDF("bucket", "neighbor", "other_label", "other_sketch", "settled"),
        ["bucket"],
    )
    return pairs.filter(col("settled") | (label < col("other_label")))
