"""Tests that compare the graph algorithms with brute-force reference implementations."""

import random
from collections import Counter

import pytest

from lakeloom.frames import create_local_df
from lakeloom.model.insurance import OWNS, PARTY, POLICY
from lakeloom.model.specs import GraphModel
from lakeloom.operators.communities import find_communities
from lakeloom.operators.components import connected_components
from lakeloom.operators.keys import ModelKeys
from lakeloom.operators.topology import Topology
from lakeloom.operators.traversal import find_nearest_sources
from lakeloom.plans.expected import with_views
from lakeloom.plans.network import queries
from tests import brute_force
from tests.builders import entity_table
from tests.compare import to_multiset, collect_rows, sql_rows


def build_mixed_topology_graph():
    """Return edges over 400 vertices: a long chain, star, ring, isolated pair, self-loop and sparse random edges."""
    rng = random.Random(3)
    chain = [(n, n + 1) for n in range(30)]
    star = [(100, n) for n in range(101, 200)]
    ring = [(200 + n, 200 + (n + 1) % 9) for n in range(9)]
    sparse = {(rng.randrange(250, 400), rng.randrange(250, 400)) for _ in range(140)}
    return [*chain, *star, *ring, (220, 221), (230, 230), *sparse]


def test_connected_components_match_brute_force(spark):
    edges = build_mixed_topology_graph()
    actual = connected_components(
        spark.range(400).toDF("vertex"),
        create_local_df(spark, edges, "src bigint, dst bigint"),
    )
    assert brute_force.groups(actual.collect()) == brute_force.components(
        range(400), edges
    )


def test_nearest_source_breaks_ties_by_smallest_id(spark):
    edges = build_mixed_topology_graph()
    sources = [0, 30, 150, 151, 200, 220, 240, 260, 300, 399]
    sources_df = create_local_df(
        spark, zip(sources, sources, strict=True), "vertex bigint, source bigint"
    )
    actual = find_nearest_sources(
        sources_df, create_local_df(spark, edges, "src bigint, dst bigint")
    )
    assert collect_rows(actual) == to_multiset(
        (vertex, *nearest)
        for vertex, nearest in brute_force.nearest_sources(sources, edges).items()
    )


@pytest.mark.parametrize("key", [-5, 2**63 - 1, -(2**63)])
def test_vertices_round_trip_to_labels_and_ids(spark, key):
    tables = {
        PARTY.name: entity_table(spark, PARTY, "party_sk", [(key,)]),
        POLICY.name: entity_table(spark, POLICY, "policy_sk party_sk", [(key, key)]),
    }
    graph = Topology(ModelKeys(GraphModel.of(OWNS), tables))
    assert collect_rows(graph.labelled(graph.vertices)) == to_multiset(
        [("Party", str(key)), ("Policy", str(key))]
    )


def test_pagerank_matches_ten_reference_iterations(spark, data_dir):
    nodes = sql_rows(data_dir, with_views("SELECT label, key::VARCHAR FROM core_nodes"))
    edges_sql = "SELECT parent_label, parent_key::VARCHAR, child_label, child_key::VARCHAR FROM core_edges"
    edges = [(edge[:2], edge[2:]) for edge in sql_rows(data_dir, with_views(edges_sql))]
    scores = queries.graph_pagerank(spark, data_dir).collect()
    assert len(scores) == len(nodes)
    assert {row[:2]: row.score for row in scores} == pytest.approx(
        brute_force.pagerank(nodes, edges), rel=1e-9
    )


def test_agent_community_modularity_is_comparable_to_team_baseline(spark, data_dir):
    teams = dict(
        sql_rows(
            data_dir,
            "SELECT agent_sk, max(team_name) FROM agents WHERE agent_sk <> 1 GROUP BY 1",
        )
    )
    call_agents_sql = """SELECT DISTINCT route_call_sk, agent_sk FROM agent_event_details
        WHERE route_call_sk IN (SELECT route_call_sk FROM route_call_details)"""
    weights = brute_force.shared_meetings(
        pair for pair in sql_rows(data_dir, call_agents_sql) if pair[1] in teams
    )
    link_weights = Counter(agent for agent, _ in weights.elements())

    actual = queries.agent_communities(spark, data_dir).collect()

    assert to_multiset(row[:2] for row in actual) == to_multiset(
        (agent, link_weights[agent]) for agent in teams
    )
    community_by_agent = {row.agent_sk: row.community for row in actual}
    assert all(
        community_by_agent[min(group)] == min(group)
        for group in brute_force.groups(community_by_agent.items())
    )
    baseline = {agent: agent if team is None else team for agent, team in teams.items()}
    assert (
        brute_force.modularity(weights, community_by_agent)
        >= brute_force.modularity(weights, baseline) - 0.1
    )


def test_communities_fully_weight_large_groups_and_ignore_row_order(spark):
    communities = [range(0, 20), range(20, 40), range(40, 43)]
    memberships = [
        (group_id, node)
        for group_id, members in enumerate(communities * 3)
        for node in members
    ]
    memberships += [(99, 0), (99, 20)]
    nodes_df = spark.range(44).toDF("node")
    schema = "meeting bigint, node bigint"

    actual = find_communities(
        nodes_df, create_local_df(spark, memberships, schema)
    ).collect()
    reordered_result = find_communities(
        nodes_df, create_local_df(spark, memberships[::-1], schema).repartition(5)
    )

    assert brute_force.groups((row.node, row.community) for row in actual) == set(
        map(frozenset, [*communities, [43]])
    )
    link_weights = Counter(
        node for node, _ in brute_force.shared_meetings(memberships).elements()
    )
    assert {row.node: row.link_weight for row in actual} == {
        node: link_weights[node] for node in range(44)
    }
    assert collect_rows(reordered_result) == to_multiset(actual)


def test_large_group_is_not_expanded_into_pairwise_edges(spark):
    # Expanding this group into pairs would produce 2.5 billion edges.
    nodes_df = spark.range(50_000).toDF("node")
    actual = find_communities(nodes_df, nodes_df.selectExpr("0L AS meeting", "node"))
    assert collect_rows(actual, "link_weight", "community") == {(49_999, 0): 50_000}
