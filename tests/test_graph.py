"""Tests for graph algorithms on difficult topologies: long chains, hubs and dense, unweighted communities."""

import random
from collections import defaultdict
from itertools import combinations, pairwise

import pytest

from kithrank.graph.communities import contact_communities
from kithrank.graph.components import contact_components
from kithrank.graph.cores import contact_core_numbers
from kithrank.graph.influence import influence_rank
from kithrank.graph.neighborhoods import contact_triangles, second_degree_suggestions
from kithrank.graph.reach import distances, hops_from_top_account
from kithrank.queries import graph
from tests.support import brute_force
from tests.support.builders import create_contacts_df, create_df
from tests.support.compare import assert_rows_equal, rows, run_sql_statement


def build_chain_edges(accounts) -> dict:
    return dict.fromkeys(pairwise(accounts), 1)


def build_clique_edges(accounts) -> dict:
    return dict.fromkeys(combinations(accounts, 2), 1)


def load_edge_weights(data_dir: str) -> dict:
    return {
        (user, sender): weight
        for user, sender, weight in sorted(run_sql_statement("links", data_dir))
    }


def assert_valid_communities(members: list[tuple], weights: dict) -> float:
    communities = defaultdict(list)
    for account, community, _ in members:
        communities[community].append(account)
    assert [row[0] for row in members] == sorted(brute_force.neighbors(weights))
    assert all(
        (community, size) == (min(communities[community]), len(communities[community]))
        for _, community, size in members
    )
    modularity = brute_force.modularity(
        weights, {account: community for account, community, _ in members}
    )
    assert modularity >= 0.85 * brute_force.modularity(
        weights, brute_force.louvain(weights)
    )
    return modularity


def test_core_numbers_match_brute_force_peeling(spark, data_dir):
    assert_rows_equal(
        graph.contact_core_numbers(spark, data_dir),
        brute_force.core_numbers(load_edge_weights(data_dir)),
    )


def test_core_numbers_converge_on_long_chains(spark):
    tail_edges = build_chain_edges([0, *range(1000, 1400)])
    bridge_edges = build_chain_edges([1, *range(2000, 2100), 10])
    leaf_edges = {(account, -account): 1 for account in range(1000, 1400, 3)}
    weights = (
        build_clique_edges(range(5))
        | build_clique_edges(range(10, 14))
        | tail_edges
        | bridge_edges
        | leaf_edges
    )
    assert_rows_equal(
        contact_core_numbers(create_contacts_df(spark, weights), large_from=100),
        brute_force.core_numbers(weights),
    )


def test_components_span_long_chains_and_include_isolated_accounts(spark):
    weights = build_chain_edges(range(500)) | {(900, 900): 3, (901, 0): 0}
    expected = [(account, 0, 500) for account in range(500)] + [
        (900, 900, 1),
        (901, 901, 1),
    ]
    assert_rows_equal(contact_components(create_contacts_df(spark, weights)), expected)


def test_hops_have_no_depth_limit_and_do_not_revisit_nodes(spark):
    weights = (
        build_chain_edges(range(300))
        | build_chain_edges(range(299, 0, -1))
        | {(0, -1): 1, (0, -2): 1, (777, 0): 1}
    )
    expected = [(0, 0, None), (-1, 1, 0), (-2, 1, 0)] + [
        (account, account, account - 1) for account in range(1, 300)
    ]
    assert_rows_equal(
        hops_from_top_account(create_contacts_df(spark, weights)), expected
    )


def test_distances_are_exact_with_zero_shortcut_budget(spark):
    edges_df = create_df(
        spark, "node long, neighbor long", build_chain_edges(range(20))
    )
    distances_df = distances(
        edges_df, create_df(spark, "node long", [(0,)]), shortcut_rows=0
    )
    assert_rows_equal(distances_df, [(node, node) for node in range(20)])


def test_dangling_node_influence_is_redistributed_evenly(spark):
    sender_rank = 0.5
    for _ in range(3):
        sender_rank = 0.15 / 2 + 0.85 * (1 - sender_rank) / 2
    assert_rows_equal(
        influence_rank(create_contacts_df(spark, {(1, 2): 4}), iterations=3),
        [(1, 1 - sender_rank), (2, sender_rank)],
    )


def test_triangle_counts_are_exact_for_hubs(spark):
    wheel_edges = {(0, spoke): 1 for spoke in range(1, 201)} | build_chain_edges(
        [*range(1, 201), 1]
    )
    expected = [(0, 200, 200, 2 / 199)] + [
        (spoke, 3, 2, 2 / 3) for spoke in range(1, 201)
    ]
    assert_rows_equal(
        contact_triangles(create_contacts_df(spark, wheel_edges)), expected
    )


def test_suggestions_via_hub_exclude_existing_contacts_and_sum_paths(spark):
    hub_edges = {(2, follower): 1 for follower in range(100, 400)} | {(2, 150): 9}
    existing_contacts = {(1, follower): 1 for follower in range(380, 400)}
    weights = hub_edges | existing_contacts | {(1, 2): 5, (1, 3): 2, (3, 100): 4}
    suggestions_df = second_degree_suggestions(
        create_contacts_df(spark, weights), limit=4
    )
    assert_rows_equal(
        suggestions_df,
        [(1, 1, 100, 2, 3), (1, 2, 150, 1, 5), (1, 3, 379, 1, 1), (1, 4, 378, 1, 1)],
    )


def test_communities_approach_louvain_modularity_and_stay_within_components(
    spark, data_dir
):
    members = rows(graph.contact_communities(spark, data_dir))
    assert_valid_communities(members, load_edge_weights(data_dir))
    component_ids = dict(
        run_sql_statement("contact_components", data_dir, "user_id, component_id")
    )
    assert all(
        component_ids[account] == component_ids[community]
        for account, community, _ in members
    )


def test_hub_does_not_merge_unweighted_communities(spark):
    rng = random.Random(1)
    community_edges = {
        (src, dst): 1
        for src, dst in combinations(range(240), 2)
        if rng.random() < (0.35 if src // 30 == dst // 30 else 0.015)
    }
    weights = community_edges | {(-1, follower): 3 for follower in range(240)}
    result = contact_communities(create_contacts_df(spark, weights))
    assert result.modularity == pytest.approx(
        assert_valid_communities(rows(result.members), weights)
    )


def test_communities_form_on_increasing_weight_chain_regardless_of_row_order(spark):
    weights = {(account, account + 1): 100 + account for account in range(60)}
    members = rows(contact_communities(create_contacts_df(spark, weights)).members)
    assert_valid_communities(members, weights)
    assert (
        rows(
            contact_communities(
                create_contacts_df(spark, weights).repartition(3)
            ).members
        )
        == members
    )


def test_clique_forms_single_community(spark):
    result = contact_communities(
        create_contacts_df(spark, build_clique_edges(range(60)))
    )
    assert_rows_equal(result.members, [(account, 0, 60) for account in range(60)])
    assert_rows_equal(
        spark.table("communities_report").select("figure", "value"),
        [("modularity", 0.0)],
    )
