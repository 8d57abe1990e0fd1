"""Hashtag-based account similarity search without an all-pairs comparison."""

import logging
import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    count,
    count_distinct,
    desc,
    explode,
    greatest,
    least,
    lit,
    map_entries,
    map_from_entries,
    pmod,
    sequence,
    sort_array,
    sqrt,
    struct,
    try_element_at,
    xxhash64,
)

from kithrank.functions.numbers import or_zero
from kithrank.functions.rows import alias_columns
from kithrank.operators.blocks import partition_by_block, copartitioned_joins
from kithrank.operators.hashtags import common_tags, filter_used_tags
from kithrank.operators.sieve import sieved
from kithrank.operators.skew import (
    find_hot_keys,
    lookup_join,
    number_rows,
    salted_join,
    top_per_group,
)
from kithrank.schemas import PAIR_KEY
from kithrank.sources.reports import publish_report
from kithrank.sources.scratch import Snapshot, materialize, materialized, snapshot

log = logging.getLogger(__name__)

_FIRST_DEPTH = 16
_DEPTH_GROWTH_FACTOR = 4
_LEADING_TAGS = 4
# Accounts with up to this many tags are matched on two-tag signatures.
_SMALL_TAG_SET_SIZE = 12
# Vectors with up to this many tags are shuffled as a single map value.
_MAX_MAP_TAGS = 128
# Target total number of tags across the accounts in a block.
_TAGS_PER_BLOCK = 50_000
# Prevents floating-point error from pushing the required overlap past an integer boundary.
_EPSILON = 1e-9


def interest_vectors(user_hashtags: DataFrame) -> DataFrame:
    """Build each account's L2-normalized TF-IDF vector, as one ``weight`` row per ``user_id`` and ``hashtag``."""
    tags = filter_used_tags(user_hashtags)
    num_users = tags.agg(count_distinct("user_id")).scalar()
    with_doc_freq = lookup_join(tags, tags.groupBy("hashtag").count(), ["hashtag"])
    tfidf = with_doc_freq.withColumn(
        "weight", col("tag_count") * F.log(1 + num_users / col("count"))
    )
    norms = tfidf.groupBy("user_id").agg(
        sqrt(F.sum(col("weight") ** 2)).alias("length")
    )
    normalized_weight = (col("weight") / col("length")).alias("weight")
    return lookup_join(tfidf, norms, ["user_id"]).select(
        "user_id", "hashtag", normalized_weight
    )


def similar_users_by_hashtags(
    user_hashtags: DataFrame,
    contacts: DataFrame,
    threshold: float = 0.5,
    min_tags: int = 5,
) -> DataFrame:
    """Find all pairs of accounts with at least ``min_tags`` tags whose exact Jaccard similarity meets ``threshold``."""
    if threshold * (2 * min_tags - 1) <= 1:
        raise ValueError(
            "threshold and min_tags must together demand at least two shared tags"
        )
    used_tags = filter_used_tags(user_hashtags)
    sizes = (
        used_tags.groupBy("user_id")
        .agg(count("*").alias("size"))
        .filter(col("size") >= min_tags)
    )
    tags = materialize(lookup_join(used_tags, sizes, ["user_id"]).drop("tag_count"))
    candidates = materialize(_prefix_filter_candidates(tags, threshold))
    num_shared = count("*")
    overlap = (
        common_tags(candidates, tags, "size")
        .groupBy("user_a", "user_b")
        .agg(
            *alias_columns(
                shared_tags=num_shared,
                jaccard=num_shared
                / (F.max("first_size") + F.max("second_size") - num_shared),
            )
        )
    )
    contact_pairs = contacts.select(
        *alias_columns(
            user_a=least(*PAIR_KEY), user_b=greatest(*PAIR_KEY), in_contact=lit(True)
        )
    )
    similar_pairs = overlap.filter(col("jaccard") >= threshold)
    return similar_pairs.join(
        contact_pairs.distinct(), ["user_a", "user_b"], "left"
    ).fillna(False)


def interest_neighbors(
    user_hashtags: DataFrame, limit: int = 5, min_quality: float = 0.9
) -> DataFrame:
    """Find each account's approximate nearest neighbors by cosine similarity of interest vectors.

    Candidates come from ``_sorted_neighborhood_candidates`` and from the highest-weighted entries in the posting lists
    of the account's tags, and are scored exactly. The search depth is adaptive: the weights just past the current
    depth give an upper bound on the similarity of any unseen account. The search stops only once the total similarity
    found is guaranteed to be at least ``min_quality`` times the optimum. Until then, the depth increases for every
    account that does not meet that guarantee.
    """
    vectors = materialize(interest_vectors(user_hashtags))
    by_weight = [desc("weight"), xxhash64("hashtag", "user_id"), "user_id"]
    postings = materialize(
        number_rows(
            vectors,
            ["hashtag"],
            by_weight,
            "position",
            find_hot_keys(vectors, ["hashtag"]),
        )
    )
    depth = max(_FIRST_DEPTH, limit + 1)
    initial_pairs = _posting_list_candidates(vectors, postings, 0, depth).unionByName(
        _sorted_neighborhood_candidates(postings, limit)
    )
    vector_tables = _build_vector_maps(vectors)
    neighbors = _top_k_neighbors(
        _cosines(initial_pairs, postings, *vector_tables), limit
    )
    upper_bounds = snapshot(_similarity_upper_bounds(vectors, postings, depth))
    while True:
        progress = snapshot(
            _search_progress(neighbors.rows, upper_bounds.rows),
            found=F.sum("found"),
            possible=F.sum("possible"),
        )
        quality_bound = (
            progress.metrics["found"] / progress.metrics["possible"]
            if progress.count
            else 1.0
        )
        log.info(
            "at depth %d, the neighbors hold at least %.1f%% of the possible similarity",
            depth,
            100 * quality_bound,
        )
        if quality_bound >= min_quality - _EPSILON:
            publish_report(
                vectors.sparkSession,
                "interest_neighbors",
                {"proven_share": quality_bound, "depth": depth},
            )
            return neighbors.rows.select("user_id", "rank", "neighbor_id", "similarity")
        unconverged = progress.rows.filter(col("found") < min_quality * col("possible"))
        query_vectors = vectors.join(unconverged, "user_id", "left_semi")
        stale_snapshots = (neighbors, upper_bounds, progress)
        candidates = _posting_list_candidates(
            query_vectors, postings, depth, depth * _DEPTH_GROWTH_FACTOR
        )
        depth = depth * _DEPTH_GROWTH_FACTOR
        new_pairs = candidates.join(
            neighbors.rows, ["user_id", "neighbor_id"], "left_anti"
        )
        neighbors = _top_k_neighbors(
            _cosines(new_pairs, postings, *vector_tables).unionByName(
                neighbors.rows.drop("rank")
            ),
            limit,
        )
        # Converged accounts keep the upper bound from the depth at which their search stopped.
        converged_bounds = upper_bounds.rows.join(unconverged, "user_id", "left_anti")
        upper_bounds = snapshot(
            converged_bounds.unionByName(
                _similarity_upper_bounds(query_vectors, postings, depth)
            )
        )
        for table in stale_snapshots:
            table.discard()


def _prefix_filter_candidates(tags: DataFrame, threshold: float) -> DataFrame:
    """Generate pairs that can meet the threshold, using the prefix and positional filters of Xiao et al. (WWW 2008).

    With each account's tags sorted by ascending frequency, similar accounts must share a tag in their prefixes.
    This excludes the frequent tags, which would otherwise pair every account with every other.
    """

    def required_overlap(size: Column, other_size: Column) -> Column:
        return threshold / (1 + threshold) * (size + other_size) - _EPSILON

    signatures = materialize(_signatures(tags, threshold))
    size = col("size")
    entry = struct("size", "user_id", "room")
    type_matches_size = col("is_double") == (size <= _SMALL_TAG_SET_SIZE)
    small_signatures = signatures.filter(
        type_matches_size & (col("room") >= required_overlap(size, size))
    )
    matches = salted_join(
        small_signatures.select("signature", entry.alias("small")),
        signatures.select("signature", entry.alias("large")),
        ["signature"],
    )
    small, large = col("small"), col("large")
    candidates = matches.filter(
        (small < large)
        & (
            least(small.room, large.room)
            >= required_overlap(small["size"], large["size"])
        )
    )
    ids = (small.user_id, large.user_id)
    return candidates.select(
        *alias_columns(user_a=least(*ids), user_b=greatest(*ids))
    ).distinct()


def _signatures(tags: DataFrame, threshold: float) -> DataFrame:
    """Build prefix signatures from each account's rarest shared tags, with the maximum possible overlap in ``room``.

    Accounts with few tags may have no rare tag, so they use two-tag signatures, which are far more selective.
    """
    with_doc_freq = lookup_join(tags, tags.groupBy("hashtag").count(), ["hashtag"])
    ordered = number_rows(
        with_doc_freq,
        ["user_id"],
        ["count", "hashtag"],
        "position",
        find_hot_keys(tags, ["user_id"]),
    )
    size, max_overlap = col("size"), col("room")
    min_overlap = threshold * size - _EPSILON
    with_max_overlap = ordered.withColumn("room", size - col("position") + 1)
    prefixes = materialize(
        with_max_overlap.filter((col("count") > 1) & (max_overlap + 1 >= min_overlap))
    )

    one_tag_signatures = prefixes.filter(size > _SMALL_TAG_SET_SIZE).select(
        "user_id",
        "size",
        *alias_columns(
            room=max_overlap, signature=xxhash64("hashtag"), is_double=lit(False)
        ),
    )
    short_prefixes = prefixes.filter(min_overlap <= _SMALL_TAG_SET_SIZE)
    tag_pairs = short_prefixes.join(
        short_prefixes.select(
            "user_id", *alias_columns(rarer="hashtag", rarer_room=max_overlap)
        ),
        "user_id",
    )
    two_tag_signatures = tag_pairs.filter(col("rarer_room") > max_overlap).select(
        "user_id",
        "size",
        *alias_columns(
            room=max_overlap + 1,
            signature=xxhash64("rarer", "hashtag"),
            is_double=lit(True),
        ),
    )
    return one_tag_signatures.unionByName(two_tag_signatures).filter(
        max_overlap >= min_overlap
    )


def _posting_list_candidates(
    query_vectors: DataFrame, postings: DataFrame, after: int, depth: int
) -> DataFrame:
    """Pair each query account with the accounts at positions ``after + 1`` to ``depth`` in its tags' posting lists."""
    postings_in_range = postings.filter(
        col("position").between(after + 1, depth)
    ).select("hashtag", col("user_id").alias("neighbor_id"))
    return salted_join(
        query_vectors.drop("weight"), postings_in_range, ["hashtag"]
    ).select("user_id", "neighbor_id")


def _sorted_neighborhood_candidates(postings: DataFrame, radius: int) -> DataFrame:
    """Sort accounts by their top tags and pair those with the same main tag that are within ``radius`` positions.

    Accounts with several interests rank far below single-interest accounts in each posting list. This matches
    them with each other using a fixed number of candidate pairs per account.
    """
    shared_postings = postings.join(
        postings.filter(col("position") == 2), "hashtag", "left_semi"
    )
    top_tags = top_per_group(
        shared_postings, ["user_id"], [desc("weight"), "hashtag"], _LEADING_TAGS
    )
    tags = sort_array(collect_list(struct("rank", "hashtag")))["hashtag"]
    profiles = materialize(
        top_tags.groupBy("user_id").agg(
            *alias_columns(main=tags[0], tags=tags, weight=F.max("weight"))
        )
    )
    order = ["tags", "weight", "user_id"]
    ranked = materialize(
        number_rows(
            profiles, ["main"], order, "place", find_hot_keys(profiles, ["main"])
        )
    )
    window_positions = explode(sequence(col("place") - radius, col("place") + radius))
    neighbors = ranked.select("main", "place", col("user_id").alias("neighbor_id"))
    return (
        ranked.withColumn("place", window_positions)
        .join(neighbors, ["main", "place"])
        .select("user_id", "neighbor_id")
    )


def _build_vector_maps(vectors: DataFrame) -> tuple[Snapshot, Snapshot]:
    """Return two snapshots: each account's ``vector`` as a map, and the accounts with too many tags for a map."""
    large = snapshot(
        vectors.groupBy("user_id")
        .count()
        .filter(col("count") > _MAX_MAP_TAGS)
        .drop("count")
    )
    small = (
        vectors.join(large.rows, "user_id", "left_anti")
        .filter(col("hashtag").isNotNull())
        .repartition("user_id")
    )
    weights = small.groupBy("user_id", "hashtag").agg(F.sum("weight").alias("weight"))
    vector = map_from_entries(sort_array(collect_list(struct("hashtag", "weight"))))
    return (
        snapshot(
            weights.groupBy("user_id").agg(vector.alias("vector")),
            tags=F.sum(F.size("vector")),
        ),
        large,
    )


def _cosines(
    met: DataFrame, postings: DataFrame, maps: Snapshot, large: Snapshot
) -> DataFrame:
    """Compute the exact cosine ``similarity`` of each distinct candidate pair in ``met``, excluding self-pairs."""
    with copartitioned_joins(met.sparkSession):
        return _dot_products(met, postings, maps, large)


@materialized
def _dot_products(
    met: DataFrame, postings: DataFrame, maps: Snapshot, large: Snapshot
) -> DataFrame:
    """Compute the dot product of each candidate pair in ``met`` using joins co-partitioned by block.

    Each pair is shuffled once, to its account's block, and each vector in ``maps`` is sent once to every block that
    needs it. Only pairs involving a ``large`` account fall back to a per-tag join.
    """
    num_blocks = math.ceil((maps.metrics["tags"] or 1) / _TAGS_PER_BLOCK)
    block = pmod(xxhash64("user_id"), lit(num_blocks))
    pair_keys = ["user_id", "neighbor_id"]
    pairs = met.filter(col("user_id") != col("neighbor_id"))

    def add_product(acc: Column, entry: Column) -> Column:
        return acc + entry["value"] * or_zero(try_element_at("mine", entry["key"]))

    blocked_pairs = pairs.join(large.rows, "user_id", "left_anti").withColumn(
        "block", block
    )
    neighbor_maps = (
        blocked_pairs.drop("user_id")
        .distinct()
        .join(maps.rows.toDF("neighbor_id", "theirs"), "neighbor_id")
    )
    user_maps = maps.rows.toDF("user_id", "mine").withColumn("block", block)
    joined = partition_by_block(blocked_pairs, num_blocks).distinct()
    for key, table in zip(pair_keys, (user_maps, neighbor_maps)):
        joined = joined.join(
            partition_by_block(table, num_blocks).hint("shuffle_hash"), ["block", key]
        )
    dot_product = aggregate(map_entries("theirs"), lit(0.0), add_product)
    small_scores = joined.select(*pair_keys, dot_product.alias("similarity"))
    if not large.count:
        return small_scores

    def filter_large_pairs(key: str) -> DataFrame:
        return (
            sieved(pairs, large.rows.toDF(key), key)
            .join(large.rows.toDF(key), key, "left_semi")
            .select(pair_keys)
        )

    large_pairs = materialize(
        filter_large_pairs("user_id")
        .union(filter_large_pairs("neighbor_id"))
        .distinct()
    )
    cosine = F.sum(col("first_value") * col("second_value"))
    return small_scores.unionByName(
        common_tags(large_pairs, postings, "weight")
        .groupBy(pair_keys)
        .agg(cosine.alias("similarity"))
    )


def _top_k_neighbors(scored_pairs: DataFrame, limit: int) -> Snapshot:
    return snapshot(
        top_per_group(
            scored_pairs, ["user_id"], [desc("similarity"), "neighbor_id"], limit
        )
    )


def _similarity_upper_bounds(
    query_vectors: DataFrame, postings: DataFrame, depth: int
) -> DataFrame:
    """Compute an upper bound on each account's similarity to any account past ``depth`` in all its posting lists."""
    next_unseen = postings.filter(col("position") == depth + 1).select(
        "hashtag", col("weight").alias("unseen")
    )
    weight = col("weight")
    upper_bound = least(F.sum(weight * col("unseen")), sqrt(F.sum(weight * weight)))
    return (
        query_vectors.join(next_unseen, "hashtag")
        .groupBy("user_id")
        .agg(upper_bound.alias("ceiling"))
    )


def _search_progress(neighbors: DataFrame, upper_bounds: DataFrame) -> DataFrame:
    """Return each account's total neighbor similarity (``found``) and its upper bound (``possible``)."""
    agg_exprs = alias_columns(
        found=F.sum("similarity"),
        possible=F.sum(greatest("similarity", or_zero("ceiling"))),
    )
    return (
        neighbors.join(upper_bounds, "user_id", "left")
        .groupBy("user_id")
        .agg(*agg_exprs)
    )
