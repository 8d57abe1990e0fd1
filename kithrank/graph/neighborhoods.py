"""Two-hop neighborhood analysis: mutual contacts, triangle counts and second-degree suggestions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    bit_xor,
    col,
    collect_list,
    count,
    desc,
    explode,
    greatest,
    least,
    lit,
    log,
    struct,
    try_divide,
    when,
    xxhash64,
)

from kithrank.functions.numbers import or_zero
from kithrank.functions.rows import alias_columns, named_struct
from kithrank.graph.links import symmetrize_edges, links, to_undirected_edges
from kithrank.operators.skew import (
    find_hot_keys,
    number_rows,
    salted_join,
    join_top_n,
    top_per_group,
)
from kithrank.schemas import PAIR_KEY
from kithrank.sources.scratch import materialize

_SUGGESTION_KEYS = ["user_id", "candidate_id"]


def mutual_contacts(contacts: DataFrame) -> DataFrame:
    """Return account pairs with reciprocal edges, with a two-way score and the balance of the two weights."""
    is_a_to_b = col("contacted_user_id") < col("user_id")
    weights = alias_columns(
        weight_a_to_b=F.max(when(is_a_to_b, col("weight"))),
        weight_b_to_a=F.max(when(~is_a_to_b, col("weight"))),
    )
    pairs = (
        links(contacts)
        .groupBy(*alias_columns(user_a=least(*PAIR_KEY), user_b=greatest(*PAIR_KEY)))
        .agg(*weights)
    )
    a_to_b = col("weight_a_to_b")
    b_to_a = col("weight_b_to_a")
    return pairs.dropna().withColumns(
        {
            "two_way_score": log(1 + a_to_b + b_to_a),
            "balance": least(a_to_b, b_to_a) / greatest(a_to_b, b_to_a),
        }
    )


def contact_triangles(contacts: DataFrame) -> DataFrame:
    """Compute each account's degree, triangle count and local clustering coefficient.

    Orienting each edge toward its higher-degree endpoint caps out-degree at sqrt(2 * edges), even for hubs.
    An edge's triangles are then found by intersecting the short adjacency lists of its endpoints.
    """
    undirected = materialize(to_undirected_edges(links(contacts)).drop("weight"))
    degrees = materialize(
        symmetrize_edges(undirected).groupBy("node").agg(count("*").alias("degree"))
    )
    with_degrees = undirected.join(degrees, "node").join(
        degrees.toDF("neighbor", "neighbor_degree"), "neighbor"
    )
    low_to_high = when(
        col("degree") <= col("neighbor_degree"),
        named_struct(low="node", high="neighbor"),
    )
    oriented = with_degrees.select(
        low_to_high.otherwise(named_struct(low="neighbor", high="node")).alias("tie")
    ).select("tie.*")
    adjacency = materialize(
        oriented.groupBy("low").agg(collect_list("high").alias("above_low"))
    )

    with_adjacency = adjacency.withColumn("high", explode("above_low")).join(
        adjacency.toDF("high", "above_high"), "high"
    )
    triangles = with_adjacency.select(
        "low", "high", explode(array_intersect("above_low", "above_high")).alias("top")
    )
    counts = (
        triangles.select(explode(array("low", "high", "top")).alias("node"))
        .groupBy("node")
        .count()
    )

    degree = col("degree")
    triangle_count = or_zero("count")
    clustering = or_zero(try_divide(2 * triangle_count, degree * (degree - 1.0)))
    return degrees.join(counts, "node", "left").select(
        *alias_columns(
            user_id="node",
            degree=degree,
            triangles=triangle_count,
            clustering=clustering,
        )
    )


def second_degree_suggestions(
    contacts: DataFrame, limit: int = 10, large_from: int = 100
) -> DataFrame:
    """Return each user's exact top second-degree contacts, ranked by path count, then path strength.

    Enumerating all two-hop paths would cross join the inbound and outbound edges of every high-degree account
    (``large_from`` contacts or more). Instead, users with identical high-degree contacts and edge weights are grouped
    (the ``club`` column), and the top candidates through those contacts are computed once per group. A user's candidates
    come from the group's list and their low-degree contacts; paths through high-degree ones are looked up per candidate.
    """
    edges = materialize(links(contacts))
    first_hops = edges.toDF("user_id", "middle", "weight")
    second_hops = edges.toDF("middle", "candidate_id", "onward_weight")
    degrees = materialize(second_hops.groupBy("middle").agg(count("*").alias("reach")))
    high_degree = degrees.filter(col("reach") >= large_from)
    members = materialize(
        _hub_group_members(first_hops.join(high_degree, "middle"), degrees, limit)
    )
    groups = members.groupBy("club", "hub", "hub_weight").agg(
        *alias_columns(user_id=F.min("user_id"), wanted=F.max("wanted"))
    )
    groups = materialize(groups)

    # A group's highest-degree contact (its hub) is never fully expanded; it contributes only its top candidates.
    non_hub_hops = (
        first_hops.join(high_degree, "middle")
        .join(groups, "user_id")
        .filter(col("middle") != col("hub"))
    )
    non_hub_hops = non_hub_hops.select("club", "middle", "weight")
    hub_candidates = _top_hub_candidates(
        groups, second_hops.join(high_degree, "middle", "left_semi")
    )
    group_paths = materialize(
        _aggregate_paths("club", non_hub_hops, second_hops, hub_candidates)
    )
    order = [desc("via_count"), desc("strength"), desc("candidate_id")]
    group_ranks = _with_position(
        materialize(_add_hub_paths(group_paths.join(groups, "club"), second_hops)),
        ["club"],
        order,
    )
    candidates = join_top_n(
        members, group_ranks.select("club", "candidate_id", "position"), ["club"]
    ).select(_SUGGESTION_KEYS)

    user_paths = _aggregate_paths(
        "user_id",
        first_hops.join(high_degree, "middle", "left_anti"),
        second_hops,
        candidates,
    )
    non_contacts = user_paths.filter(col("user_id") != col("candidate_id")).join(
        edges.select(PAIR_KEY).toDF(*_SUGGESTION_KEYS), _SUGGESTION_KEYS, "left_anti"
    )
    with_group_paths = non_contacts.join(members, "user_id", "left").join(
        group_paths.toDF("club", "candidate_id", "club_via_count", "club_strength"),
        ["club", "candidate_id"],
        "left",
    )
    totals = with_group_paths.withColumns(
        {
            name: col(name) + or_zero(f"club_{name}")
            for name in ("via_count", "strength")
        }
    )
    top_candidates = top_per_group(
        _add_hub_paths(totals, second_hops), ["user_id"], order, limit
    )
    return top_candidates.select(
        "user_id", "rank", "candidate_id", "via_count", "strength"
    )


def _hub_group_members(
    high_degree_hops: DataFrame, degrees: DataFrame, limit: int
) -> DataFrame:
    """Assign each user with a high-degree contact a group key (``club``), ``hub`` and candidate limit (``wanted``)."""
    checksum = struct(
        *(bit_xor(xxhash64(lit(seed), "middle", "weight")).alias(seed) for seed in "ab")
    )
    hub = F.max(struct("reach", "middle", "weight"))
    members = high_degree_hops.groupBy("user_id").agg(
        *alias_columns(club=checksum, hub=hub.middle, hub_weight=hub.weight)
    )
    # Over-fetch, because the group's list may include the user and their existing contacts, which are filtered out.
    return members.join(
        degrees.select(
            *alias_columns(user_id="middle", wanted=limit + 1 + col("reach"))
        ),
        "user_id",
    )


def _aggregate_paths(
    key: str, first_hops: DataFrame, second_hops: DataFrame, extra_candidates: DataFrame
) -> DataFrame:
    """Aggregate two-hop path count and strength per ``key`` and candidate, always including ``extra_candidates``."""
    strength = least("weight", "onward_weight").alias("strength")
    paths = salted_join(first_hops, second_hops, ["middle"]).select(
        key, "candidate_id", strength
    )
    grouped = paths.unionByName(extra_candidates, allowMissingColumns=True).groupBy(
        key, "candidate_id"
    )
    return grouped.agg(
        *alias_columns(via_count=count("strength"), strength=or_zero(F.sum("strength")))
    )


def _top_hub_candidates(groups: DataFrame, second_hops: DataFrame) -> DataFrame:
    """Return each group's top ``wanted`` candidates, considering only paths through its hub.

    The ranking depends on the group's edge weight to the hub, so it is computed per (hub, hub_weight). Only
    the highest candidate IDs for each second-hop weight need to be ranked.
    """
    ranking_keys = ["hub", "hub_weight"]
    limits = groups.groupBy(ranking_keys).agg(F.max("wanted").alias("wanted"))
    by_id = desc("candidate_id")
    hub_contacts = _with_position(
        second_hops.withColumnRenamed("middle", "hub"),
        ["hub", "onward_weight"],
        [by_id],
    )
    candidates = materialize(
        join_top_n(limits, hub_contacts, ["hub"]).drop("wanted", "position")
    )
    ranked = _with_position(
        candidates, ranking_keys, [least("hub_weight", "onward_weight").desc(), by_id]
    )
    return join_top_n(groups, ranked, ranking_keys).select("club", "candidate_id")


def _with_position(df: DataFrame, keys: list[str], order: list[Column]) -> DataFrame:
    return materialize(
        number_rows(df, keys, order, "position", find_hot_keys(df, keys))
    )


def _add_hub_paths(candidates: DataFrame, second_hops: DataFrame) -> DataFrame:
    joined = candidates.join(
        second_hops.withColumnRenamed("middle", "hub"), ["hub", "candidate_id"], "left"
    )
    hub_path_count = col("onward_weight").isNotNull().cast("int")
    return joined.withColumns(
        {
            "via_count": col("via_count") + hub_path_count,
            "strength": col("strength")
            + hub_path_count * or_zero(least("hub_weight", "onward_weight")),
        }
    )
