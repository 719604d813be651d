"""Tests for graph algorithms on worst-case inputs: long chains, cycles and hubs."""

import random
import re
from collections import Counter

import pytest

from crawlsieve.graphs.chains import follow_chains
from crawlsieve.graphs.communities import find_communities
from crawlsieve.graphs.components import connected_components
from crawlsieve.graphs.distances import compute_hop_distances
from crawlsieve.graphs.pagerank import pagerank
from crawlsieve.plans.links import host_link_communities
from crawlsieve.plans.links_sql import HOST_EDGES
from crawlsieve.scaling import limits, scratch
from crawlsieve.session import temporary_settings
from tests.support.build import make_df
from tests.support.compare import assert_same_rows, run_sql
from tests.support.spark import counted_jobs, get_physical_plan

EDGE_SCHEMA = "src string, dst string"
ARC_SCHEMA = "group string, src string, is_start boolean, dst string"


def test_connected_components_handles_long_chain_and_disjoint_subgraphs(spark):
    chain = [f"c{number:03d}" for number in random.Random(0).sample(range(120), 120)]
    star = [(f"s{number:02d}", "s99") for number in range(20)]
    edges = [*zip(chain, chain[1:]), *star, ("x", "y"), ("y", "x"), ("alone", "alone")]
    expected = [(node, "c000") for node in chain] + [(leaf, "s00") for leaf, _ in star]
    expected += [("s99", "s00"), ("x", "x"), ("y", "x")]
    assert_same_rows(connected_components(make_df(spark, edges, EDGE_SCHEMA)), expected)


def test_follow_chains_resolves_long_chains_and_returns_null_for_cycles(spark):
    chain = [(f"n{number}", f"n{number + 1}") for number in range(70)]
    cycle = [(f"l{number}", f"l{(number + 1) % 37}") for number in range(37)]
    nonterminating = [*cycle, ("into loop", "l5"), ("self", "self")]
    expected = [(f"n{number}", "n70", 70 - number) for number in range(70)]
    expected += [(node, None, None) for node, _ in nonterminating]
    assert_same_rows(
        follow_chains(make_df(spark, chain + nonterminating, EDGE_SCHEMA)), expected
    )


def test_hop_distances_use_shortest_paths_and_skip_dangling_edges(spark, either_plan):
    chain = [
        ("deep", f"p{number}", number == 0, f"p{number + 1}") for number in range(20)
    ]
    extra_arcs = [
        ("deep", "p0", True, "p2"),
        ("deep", "p9", False, "p0"),
        ("deep", "orphan", False, "p5"),
        ("small", "home", True, "leaf"),
        ("small", "leaf", False, None),
        ("homeless", "page", False, "page"),
    ]
    arcs_df = make_df(spark, chain + extra_arcs, ARC_SCHEMA)
    expected = [("deep", f"p{number}", number - (number > 1)) for number in range(20)]
    expected += [("deep", "orphan", None), ("homeless", "page", None)]
    assert_same_rows(
        compute_hop_distances(arcs_df),
        [*expected, ("small", "home", 0), ("small", "leaf", 1)],
    )


def test_hop_distances_avoid_join_per_level_for_long_chain_in_oversized_group(spark):
    star = [("site", "p0", True, f"leaf{number}") for number in range(3_000)]
    star += [("site", f"leaf{number}", False, "p0") for number in range(3_000)]
    chain = [
        ("site", f"p{number}", number == 0, f"p{number + 1}") for number in range(500)
    ]
    arcs_df = make_df(spark, star + chain, ARC_SCHEMA)
    with temporary_settings(spark, {limits.GROUP_ROWS_CONF: "1000"}), counted_jobs(
        spark
    ) as jobs:
        actual = compute_hop_distances(arcs_df).toArrow()
    expected = [("site", f"leaf{number}", 1) for number in range(3_000)]
    assert_same_rows(
        actual, expected + [("site", f"p{number}", number) for number in range(500)]
    )
    assert 0 < len(jobs) < 100


def test_pagerank_redistributes_rank_of_dangling_nodes(spark):
    ranks_df = pagerank(
        make_df(spark, [("a", "b"), ("a", "b")], EDGE_SCHEMA), iterations=1
    )
    assert_same_rows(
        ranks_df, [("a", 0, 1, 0.075 + 0.85 / 4), ("b", 1, 0, 0.075 + 0.85 * 3 / 4)]
    )


def reversed_pagerank(edges):
    return pagerank(edges.toDF("dst", "src"), iterations=2)


@pytest.mark.parametrize("is_hot", [False, True], ids=["ordinary hub", "hot hub"])
@pytest.mark.parametrize(
    "algorithm",
    [find_communities, connected_components, reversed_pagerank, follow_chains],
)
def test_iterations_do_not_broadcast_nodes_or_edges(
    spark, monkeypatch, algorithm, is_hot
):
    plans, write_measured = [], scratch.write_measured

    def record_plan_and_write(df, write, /, **totals):
        # Adaptive execution may still choose a broadcast, so read the plan after execution.
        df.collect()
        plans.append(get_physical_plan(df))
        return write_measured(df, write, **totals)

    monkeypatch.setattr(scratch, "write_measured", record_plan_and_write)
    edges = [*((f"leaf{number}", "hub") for number in range(8)), ("a", "b"), ("b", "c")]
    with temporary_settings(spark, {limits.GROUP_ROWS_CONF: "6" if is_hot else "1000"}):
        algorithm(make_df(spark, edges, EDGE_SCHEMA))
    plan_text = "".join(plans)
    broadcasts = re.findall(r"\) BroadcastExchange\nInput \[\d+\]: \[(.*)\]", plan_text)
    assert [
        columns for columns in broadcasts if not columns.startswith("_hot_hash")
    ] == []
    assert bool(broadcasts) == is_hot
    assert "SortMergeJoin" in plan_text


@pytest.mark.usefixtures("large_data_plans")
def test_finds_planted_communities_despite_shared_hub(spark):
    rng = random.Random(0)
    groups = [[f"{name}{number}" for number in range(12)] for name in "abcdef"]
    edges = {
        (node, other)
        for nodes in groups
        for node in nodes
        for other in rng.sample(nodes, 5)
    }
    edges |= {(node, "hub") for nodes in groups for node in nodes}
    edges |= {
        (rng.choice(left), rng.choice(right)) for left, right in zip(groups, groups[1:])
    }

    rows = find_communities(
        make_df(spark, [e for e in sorted(edges) if e[0] != e[1]], EDGE_SCHEMA)
    ).collect()
    labels = {row.node: row.community for row in rows}
    assert len(rows) == len(labels) == 73
    assert [{labels[node] for node in nodes} for nodes in groups] == [
        {nodes[0]} for nodes in groups
    ]
    assert {row.community: row.community_size for row in rows} == Counter(
        labels.values()
    )


@pytest.mark.parametrize("query", [host_link_communities])
@pytest.mark.parametrize("tables", ["sample"])
def test_communities_are_connected_and_have_high_modularity(
    query, tables, table_dirs, result
):
    links = run_sql(HOST_EDGES, table_dirs[tables]).to_pylist()
    edges = [
        (e["src_host"], e["dst_host"]) for e in links if e["src_host"] != e["dst_host"]
    ]
    labels = {row["host"]: row["community"] for row in result.to_pylist()}
    assert set(labels) == {host for edge in edges for host in edge}

    intra_fraction = sum(labels[src] == labels[dst] for src, dst in edges) / len(edges)
    degree_sums = Counter(labels[host] for edge in edges for host in edge)
    expected_fraction = sum(
        (count / degree_sums.total()) ** 2 for count in degree_sums.values()
    )
    assert intra_fraction - expected_fraction > 0.5

    intra_edges = [(src, dst) for src, dst in edges if labels[src] == labels[dst]]
    visited = set(labels.values())
    while (
        frontier := {
            host for edge in intra_edges if visited & set(edge) for host in edge
        }
        - visited
    ):
        visited |= frontier
    assert visited == set(labels)
