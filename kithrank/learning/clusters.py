"""Interest segmentation using spherical k-means.

Vectors and centroids are both tables keyed by hashtag. They are joined within blocks of accounts, so each account's
dot products are aggregated before the shuffle. No vocabulary-sized data is collected or broadcast, so neither
vocabulary pruning nor feature hashing is needed.
"""

import logging
import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    bit_xor,
    col,
    count,
    count_if,
    desc,
    get,
    lit,
    pmod,
    when,
    xxhash64,
    zip_with,
)

from kithrank.analytics.similarity import interest_vectors
from kithrank.functions.numbers import round_half_up
from kithrank.functions.rows import alias_columns
from kithrank.operators.blocks import partition_by_block, in_blocks, copartitioned_joins
from kithrank.operators.skew import first_per_group
from kithrank.sources.scratch import Snapshot, materialize, snapshot

log = logging.getLogger(__name__)

# An account is reassigned only if another centroid improves its cosine similarity by more than this.
_TOLERANCE = 0.001
_MAX_MISASSIGNED_RATIO = 0.045
# Similarities are rounded to this precision so that floating-point summation order cannot break ties.
_DECIMALS = 9


def user_interest_clusters(
    user_hashtags: DataFrame,
    num_clusters: int = 20,
    min_distinct_per_cluster: int = 20,
    max_iterations: int = 200,
) -> DataFrame:
    """Return each account's cluster and the cosine similarity between its interest vector and the centroid.

    The algorithm converges when over 95% of accounts are assigned to their nearest centroid. Given at least
    ``min_distinct_per_cluster`` distinct vectors per cluster, all clusters must also be non-empty and none may hold
    a majority. Raises ``RuntimeError`` if these conditions are not met within ``max_iterations``.
    """
    vectors, blocks = in_blocks(materialize(interest_vectors(user_hashtags)))
    tag_blocks = materialize(vectors.select("hashtag", "block").distinct())
    fingerprints = vectors.groupBy("user_id").agg(
        bit_xor(xxhash64("hashtag", F.round("weight", _DECIMALS)))
    )
    must_balance = (
        fingerprints.drop("user_id").distinct().count()
        >= min_distinct_per_cluster * num_clusters
    )
    top_tags = first_per_group(vectors, ["user_id"], [desc("weight"), "hashtag"])
    assignment = top_tags.select(
        "user_id", pmod(F.hash("hashtag"), lit(num_clusters)).alias("cluster_id")
    )
    state = _evaluate_assignment(vectors, assignment, num_clusters, tag_blocks, blocks)
    for iteration in range(max_iterations):
        log.info(
            "iteration %d: %d of %d accounts would move",
            iteration,
            state.metrics["discontent"],
            state.count,
        )
        reseed_ids = _clusters_to_reseed(state.metrics["sizes"]) if must_balance else []
        if (
            not reseed_ids
            and state.metrics["discontent"] <= _MAX_MISASSIGNED_RATIO * state.count
        ):
            return state.rows.select("user_id", "tag_total", "cluster_id", "similarity")
        next_cluster = (
            _split_largest_cluster(state.metrics["sizes"], reseed_ids)
            if reseed_ids
            else col("nearest")
        )
        assignment = state.rows.select("user_id", next_cluster.alias("cluster_id"))
        previous = state
        state = _evaluate_assignment(
            vectors, assignment, num_clusters, tag_blocks, blocks
        )
        previous.discard()
    raise RuntimeError(
        f"the clusters were not settled and balanced after {max_iterations} iterations"
    )


def _evaluate_assignment(
    vectors: DataFrame,
    assignment: DataFrame,
    num_clusters: int,
    tag_blocks: DataFrame,
    blocks: int,
) -> Snapshot:
    """Compute each account's ``similarity`` to its assigned centroid and the ``nearest`` centroid for reassignment."""
    weight = col("weight")
    cluster = col("cluster_id")
    members = vectors.join(assignment, "user_id")
    sums = array(
        *(
            F.sum(when(cluster == index, weight).otherwise(0.0))
            for index in range(num_clusters)
        )
    )
    coordinates = [col("centers")[index] for index in range(num_clusters)]
    squared_norms = array(
        *(F.sum(coordinate * coordinate) for coordinate in coordinates)
    )
    centroids = snapshot(
        members.groupBy("hashtag").agg(sums.alias("centers")), squares=squared_norms
    )

    dot_products = array(*(F.sum(weight * coordinate) for coordinate in coordinates))
    norms = lit(
        [
            math.sqrt(squared_norm or 1.0)
            for squared_norm in centroids.metrics["squares"]
        ]
    )
    cosines = zip_with(
        dot_products,
        norms,
        lambda dot_product, norm: round_half_up(dot_product / norm, _DECIMALS),
    )
    block_centroids = partition_by_block(
        tag_blocks.join(centroids.rows, "hashtag"), blocks
    ).hint("shuffle_hash")
    joined = partition_by_block(vectors, blocks).join(
        block_centroids, ["block", "hashtag"]
    )
    scored = (
        joined.groupBy("user_id")
        .agg(*alias_columns(tag_total=count("*"), cosines=cosines))
        .join(assignment, "user_id")
    )
    with_nearest = scored.withColumn("similarity", get("cosines", cluster)).withColumn(
        "nearest", _nearest_center()
    )
    with copartitioned_joins(vectors.sparkSession):
        state = snapshot(
            with_nearest.drop("cosines"),
            discontent=count_if(col("nearest") != cluster),
            sizes=array(*(count_if(cluster == index) for index in range(num_clusters))),
        )
    centroids.discard()
    return state


def _is_misassigned() -> Column:
    return array_max("cosines") - col("similarity") > _TOLERANCE


def _nearest_center() -> Column:
    nearest = (array_position("cosines", array_max("cosines")) - 1).cast("int")
    return when(_is_misassigned(), nearest).otherwise(col("cluster_id"))


def _clusters_to_reseed(sizes: Sequence[int]) -> list[int]:
    """Return the cluster IDs to reseed: any empty ones, otherwise the smallest if the largest holds a majority."""
    empty_ids = [index for index, size in enumerate(sizes) if size == 0]
    return empty_ids or (
        [sizes.index(min(sizes))]
        if len(sizes) > 2 and 2 * max(sizes) > sum(sizes)
        else []
    )


def _split_largest_cluster(sizes: Sequence[int], reseed_ids: Sequence[int]) -> Column:
    """Redistribute the largest cluster's accounts by hash across that cluster and ``reseed_ids``."""
    largest_id = sizes.index(max(sizes))
    cluster = col("cluster_id")
    target = get(
        lit([largest_id, *reseed_ids]),
        pmod(F.hash("user_id", lit(max(sizes))), lit(1 + len(reseed_ids))),
    )
    return when(cluster == largest_id, target).otherwise(cluster)
