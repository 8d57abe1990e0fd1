"""Low-dimensional account embeddings using random projection and graph smoothing (Chen et al., CIKM 2019).

Each account and hashtag gets a deterministic random vector from its hash bits. An embedding is initialized to
the weighted sum of the vectors of the account, its neighbors and its hashtags, then smoothed over its neighbors
for a few steps. Accounts with similar neighborhoods or interests end up with high cosine similarity.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    bit_get,
    col,
    lit,
    log1p,
    sqrt,
    transform,
    xxhash64,
)

from kithrank.analytics.similarity import interest_vectors
from kithrank.functions.rows import optimization_barrier
from kithrank.graph.links import (
    distinct_nodes,
    symmetrize_edges,
    links,
    to_undirected_edges,
)
from kithrank.operators.skew import find_hot_keys, salted_join
from kithrank.sources.scratch import materialize

_HASH_BITS = 64
# Self-loop weight, relative to neighbor weights that sum to about 1.
_SELF_WEIGHT = 0.5


def user_graph_embeddings(
    contacts: DataFrame,
    user_hashtags: DataFrame,
    dimensions: int = 32,
    smoothing_steps: int = 2,
) -> DataFrame:
    """Compute an L2-normalized ``embedding`` for every account in either table."""
    nodes = (
        distinct_nodes(contacts)
        .unionByName(user_hashtags.select(col("user_id").alias("node")))
        .distinct()
    )
    self_loops = nodes.withColumns(
        {"neighbor": col("node"), "weight": lit(_SELF_WEIGHT)}
    )
    edges = materialize(_normalize_edge_weights(contacts).unionByName(self_loops))

    neighbor_terms = edges.select("node", "weight", xxhash64("neighbor").alias("seed"))
    tags = interest_vectors(user_hashtags)
    tag_terms = tags.select(
        col("user_id").alias("node"), "weight", xxhash64("hashtag").alias("seed")
    )
    vectors = _weighted_sum(
        neighbor_terms.unionByName(tag_terms),
        [_random_sign(axis) for axis in range(dimensions)],
    )
    hot_keys = find_hot_keys(edges, ["neighbor"])
    for _ in range(smoothing_steps):
        neighbor_vectors = salted_join(
            materialize(vectors).withColumnRenamed("node", "neighbor"),
            edges,
            ["neighbor"],
            hot_keys,
        )
        vectors = _weighted_sum(
            neighbor_vectors, [col("embedding")[axis] for axis in range(dimensions)]
        )
    return vectors.withColumnRenamed("node", "user_id")


def _normalize_edge_weights(contacts: DataFrame) -> DataFrame:
    """Normalize log-scaled edge weights by the weighted degrees of both endpoints to down-weight hubs."""
    edges = symmetrize_edges(to_undirected_edges(links(contacts))).withColumn(
        "weight", log1p("weight")
    )
    weighted_degrees = materialize(
        edges.groupBy("node").agg(F.sum("weight").alias("volume"))
    )
    with_degrees = edges.join(weighted_degrees, "node").join(
        weighted_degrees.toDF("neighbor", "neighbor_volume"), "neighbor"
    )
    weight = col("weight") / sqrt(col("volume") * col("neighbor_volume"))
    return with_degrees.select("node", "neighbor", weight.alias("weight"))


def _random_sign(axis: int) -> Column:
    word, bit = divmod(axis, _HASH_BITS)
    return bit_get(xxhash64("seed", lit(word)), lit(bit)) * 2 - 1


def _weighted_sum(terms: DataFrame, coordinates: list[Column]) -> DataFrame:
    """Sum the vectors for each ``node``, weighted by ``weight``, and L2-normalize the result."""
    total = array(*(F.sum(col("weight") * coordinate) for coordinate in coordinates))
    norm = sqrt(aggregate("total", lit(0.0), lambda acc, value: acc + value * value))
    summed = (
        terms.groupBy("node")
        .agg(total.alias("total"))
        .withColumn("length", optimization_barrier(norm))
    )
    return summed.select(
        "node",
        transform("total", lambda value: value / col("length")).alias("embedding"),
    )
