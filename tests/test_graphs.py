"""Test the graph reports against simple sequential reference implementations."""

from collections import Counter, defaultdict
from itertools import combinations, pairwise
from random import Random
from unittest.mock import patch

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, when

from tests.compare import assert_same_rows, collect_dicts, collect_sorted_rows
from tests.rows import block, make_df, make_payments, make_transaction
from tests.stages import stages_of
from weirflow import scratch
from weirflow.analytics import payments as reports
from weirflow.analytics.chain import resolve_main_chain
from weirflow.operators.communities import louvain_communities
from weirflow.operators.components import connected_components
from weirflow.operators.forest import Forest
from weirflow.operators.reachability import MIN_TIME, find_earliest_arrivals
from weirflow.plans import payments as plans
from weirflow.schemas import BLOCKS
from weirflow.sources.snapshot import Snapshot

NON_PAYMENT_TRANSACTIONS = [
    make_transaction("failed", from_address="x", receipt_status=0),
    make_transaction("nothing", from_address="x", value=0),
    make_transaction("unknown", from_address="x", value=None),
    make_transaction("creation", from_address="x", to_address=None),
    make_transaction("own", from_address="x", to_address="x"),
]


@pytest.fixture(scope="module")
def edges() -> list[tuple[str, str]]:
    """Return a long path with shuffled IDs, a hub, a random subgraph, a cycle and a duplicate edge."""
    rng = Random(5)
    path = [f"p{number:03d}" for number in rng.sample(range(300), 300)]
    hub_edges = [("zhub", f"h{number}") for number in range(200)] + [("h1", "zhub")]
    random_edges = [tuple(f"r{n}" for n in rng.sample(range(60), 2)) for _ in range(70)]
    return [
        *pairwise(path),
        *hub_edges,
        *random_edges,
        ("", "é"),
        ("é", "E"),
        ("E", ""),
        *[("a", "A")] * 2,
    ]


def test_pagerank_matches_power_iteration(spark, edges):
    distinct_edges = set(edges)
    nodes = {node for edge in edges for node in edge}
    out_degree = Counter(a for a, _ in distinct_edges)
    in_degree = Counter(b for _, b in distinct_edges)
    scores = dict.fromkeys(nodes, 1 / len(nodes))
    for _ in range(20):
        dangling_mass = sum(
            score for node, score in scores.items() if not out_degree[node]
        )
        next_scores = dict.fromkeys(nodes, (0.15 + 0.85 * dangling_mass) / len(nodes))
        for source, target in distinct_edges:
            next_scores[target] += 0.85 * scores[source] / out_degree[source]
        scores = next_scores

    ranked_df = reports.rank_addresses(
        make_df(spark, make_payments(edges) + NON_PAYMENT_TRANSACTIONS)
    )
    assert_same_rows(
        ranked_df,
        [(node, in_degree[node], out_degree[node], scores[node]) for node in nodes],
    )


def test_connected_components_match_naive_union_find(spark, edges):
    components = {}
    for a, b in edges:
        merged = components.get(a, {a}) | components.get(b, {b})
        components.update(dict.fromkeys(merged, merged))

    result_df = reports.address_components(
        make_df(spark, make_payments(edges) + NON_PAYMENT_TRANSACTIONS)
    )
    assert_same_rows(
        result_df,
        [(node, min(members), len(members)) for node, members in components.items()],
    )


def test_forest_finds_roots_depths_and_ancestors(spark):
    rng = Random(6)
    parents = {node: node - rng.choice([1, 1, 1, 2]) for node in range(2, 1500)}
    parents |= dict.fromkeys(range(2001, 2700), 2000) | {2000: 1999}

    def path_to_root(node: int) -> list[int]:
        nodes = [node]
        while nodes[-1] in parents:
            nodes.append(parents[nodes[-1]])
        return nodes

    forest = Forest(spark.createDataFrame(parents.items(), "node long, parent long"))
    assert_same_rows(
        forest.roots(),
        [(n, path_to_root(n)[-1], len(path_to_root(n)) - 1) for n in parents],
    )
    start_nodes_df = spark.createDataFrame([(1499,), (2500,), (7777,)], "node long")
    expected = [(node,) for node in [*path_to_root(1499), *path_to_root(2500), 7777]]
    assert_same_rows(forest.with_ancestors(start_nodes_df), expected)


def test_main_chain_excludes_long_fork_with_lower_total_difficulty(spark):
    def make_branch(
        prefix: str, heights: range, parent: str | None, difficulty: int
    ) -> list[dict]:
        hashes = [parent, *(f"{prefix}{height}" for height in heights)]
        return [
            block(
                block_hash,
                number=height,
                parent_hash=parent_hash,
                total_difficulty=difficulty,
            )
            for height, (parent_hash, block_hash) in zip(heights, pairwise(hashes))
        ]

    main_chain = make_branch("m", range(8000, 8400), None, 2)
    fork = make_branch("a", range(8101, 8400), "m8100", 1)
    expected = [
        (b["hash"], b["number"], "m8000", "m8399", True, 8399 - b["number"])
        for b in main_chain
    ]
    expected += [(b["hash"], b["number"], "m8000", "m8399", False, None) for b in fork]
    assert_same_rows(
        resolve_main_chain(make_df(spark, fork + main_chain * 2, BLOCKS.schema)),
        expected,
    )


@pytest.mark.parametrize("patience", [0, 2])
def test_earliest_arrivals_follow_time_ordered_paths_of_any_length(spark, patience):
    rng = Random(7)
    temporal_edges = [
        (*rng.sample(range(80), 2), rng.randrange(25)) for _ in range(220)
    ]
    # A 400-hop chain whose payment from node 1300 is no later than the one before it.
    temporal_edges += [
        (0, 1000, 1),
        *((n, n + 1, n - (n == 1300)) for n in range(1000, 1400)),
    ]
    arrival_times = dict.fromkeys([0, 1, 9999], MIN_TIME)
    origins_df = spark.createDataFrame([(node,) for node in arrival_times], "node long")
    for source, target, time in sorted(temporal_edges, key=lambda edge: edge[2]):
        if arrival_times.get(source, time) < time:
            arrival_times.setdefault(target, time)

    edges_df = spark.createDataFrame(
        temporal_edges, "source long, target long, time long"
    )
    assert 1300 in arrival_times and 1301 not in arrival_times
    assert_same_rows(
        find_earliest_arrivals(edges_df, origins_df, patience),
        list(arrival_times.items()),
    )


def test_long_chain_with_parallel_edges_converges_in_few_iterations(spark):
    temporal_edges = [
        (n, n + 1, 10 * n + delay) for n in range(1000) for delay in (0, 15)
    ]
    edges_df = spark.createDataFrame(
        temporal_edges, "source long, target long, time long"
    )
    with patch.object(
        scratch, "scratch_folder", wraps=scratch.scratch_folder
    ) as scratch_spy:
        result_df = find_earliest_arrivals(edges_df, spark.range(1).toDF("node"))
    assert_same_rows(
        result_df, [(0, MIN_TIME), *((n + 1, 10 * n) for n in range(1000))]
    )
    assert (
        sum(
            call.args[1] in ("arrivals", "forest")
            for call in scratch_spy.call_args_list
        )
        <= 25
    )


def test_communities_match_cliques_despite_shared_hub(spark):
    cliques = [[f"{prefix}{number}" for number in range(8)] for prefix in "abcde"]
    intra_edges = [pair for clique in cliques for pair in combinations(clique, 2)]
    inter_edges = [(a[0], b[1]) for a, b in pairwise(cliques)] + [
        (c[2], "hub") for c in cliques
    ]

    communities = defaultdict(list)
    for row in collect_dicts(
        reports.address_communities(
            make_df(spark, make_payments(intra_edges + inter_edges))
        )
    ):
        communities[row["community"], row["community_size"]].append(row["address"])

    assert (
        sorted(sorted(set(members) - {"hub"}) for members in communities.values())
        == cliques
    )
    assert all(
        label == (min(members), len(members)) for label, members in communities.items()
    )


@pytest.mark.parametrize("search", [louvain_communities, connected_components])
def test_graph_algorithms_do_not_collect_nodes_to_driver(spark, search):
    rng = Random(3)
    stars = [[rng.randbytes(500).hex() for _ in range(50)] for _ in range(20)]
    star_edges = [(hub, leaf, 1) for hub, *leaves in stars for leaf in leaves]
    edges_df = spark.createDataFrame(
        star_edges, "source string, target string, weight long"
    )
    with stages_of(spark) as stages:
        result_df = scratch.materialize(search(edges_df), "found")
    assert_same_rows(result_df, [(node, min(star)) for star in stars for node in star])
    total_node_bytes = sum(len(node) for star in stars for node in star)
    assert 0 < max(stage.resultSize() for stage in stages) < total_node_bytes / 2


def compute_intra_community_shares(
    communities_df, transactions_df
) -> tuple[float, float]:
    """Return the observed share of intra-community payments and the share expected by chance."""
    membership = dict(
        collect_sorted_rows(communities_df.select("address", "community"))
    )
    edges_df = reports.payment_edges(transactions_df).distinct()
    pairs = [
        (membership[a], membership[b])
        for a, b in collect_sorted_rows(edges_df.select("source", "target"))
    ]
    community_degrees = Counter(community for pair in pairs for community in pair)
    expected_share = sum(
        (degree / (2 * len(pairs))) ** 2 for degree in community_degrees.values()
    )
    return sum(a == b for a, b in pairs) / len(pairs), expected_share


def test_sample_communities_are_connected_and_have_high_modularity(spark, sample):
    communities_df = plans.address_communities(spark, sample)
    observed, expected = compute_intra_community_shares(
        communities_df, Snapshot(spark, sample).transactions()
    )
    assert observed > 0.5 and observed - expected > 0.5

    membership = dict(
        collect_sorted_rows(communities_df.select("address", "community"))
    )
    neighbours = defaultdict(set)
    edges_df = reports.payment_edges(Snapshot(spark, sample).transactions())
    for a, b in collect_sorted_rows(edges_df.select("source", "target")):
        if membership[a] == membership[b]:
            neighbours[a].add(b)
            neighbours[b].add(a)
    visited = set(membership.values())
    while (
        frontier := set().union(*(neighbours[address] for address in visited)) - visited
    ):
        visited |= frontier
    assert visited == set(membership)


def test_communities_are_detected_despite_dominant_payer_and_payee(spark, sample):
    skewed_columns = {
        column: when(pmod(F.hash("hash", lit(column)), lit(3)) == 0, column).otherwise(
            col(column)
        )
        for column in ("from_address", "to_address")
    }
    skewed_df = Snapshot(spark, sample).transactions().withColumns(skewed_columns)
    observed, expected = compute_intra_community_shares(
        reports.address_communities(skewed_df), skewed_df
    )
    assert observed - expected > 0.28
