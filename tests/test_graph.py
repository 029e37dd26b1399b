"""Tests comparing the graph algorithms with brute-force reference implementations."""

import random

import numpy as np
import pytest

from changewell.analytics.networks import resolve_final_titles, find_revision_roots
from changewell.operators.graph import connected_components, find_roots, page_rank
from changewell.scratch import SHARED_FOLDER_SETTING, shared_folder
from changewell.session import overridden
from tests.builders import make_change, changes, make_event, make_df
from tests.compare import to_sorted_tuples


def test_finds_roots_of_long_chain_star_and_random_tree(spark, many_tasks):
    rng = random.Random(1)
    parents = {node: node - 1 for node in range(1, 700)}
    parents |= {node: 1000 for node in range(1001, 1100)}
    parents |= {node: rng.randrange(2000, node) for node in range(2001, 2200)}
    steps = {node: rng.randint(1, 3) for node in parents}

    def walk_to_root(node):
        distance = 0
        while node in parents:
            node, distance = parents[node], distance + steps[node]
        return node, distance

    edges_df = make_df(
        spark,
        [(n, parents[n], steps[n]) for n in parents],
        node="int",
        parent="int",
        steps="int",
    )
    assert to_sorted_tuples(find_roots(edges_df)) == [
        (node, *walk_to_root(node)) for node in sorted(parents)
    ]


@pytest.mark.parametrize(
    "shape", ["shuffled path", "star with the largest hub", "sparse"]
)
def test_connected_components_match_label_propagation(spark, shape):
    rng = random.Random(2)
    shuffled_nodes = rng.sample(range(150), 150)
    edges = {
        "shuffled path": list(zip(shuffled_nodes, shuffled_nodes[1:])),
        "star with the largest hub": [(149, node) for node in shuffled_nodes],
        "sparse": [(rng.randrange(150), rng.randrange(150)) for _ in range(90)] * 2,
    }[shape]

    labels = list(range(150))
    for _ in labels:
        for a, b in edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    expected = [
        (node, component) for node, component in enumerate(labels) if node != component
    ]
    assert (
        to_sorted_tuples(connected_components(make_df(spark, edges, a="int", b="int")))
        == expected
    )


@pytest.mark.parametrize("links_per_shard", [3, 1000])
def test_page_rank_matches_power_iteration(spark, links_per_shard):
    rng, num_nodes = random.Random(3), 30
    weights = np.zeros((num_nodes, num_nodes))
    weights[0, 1:25] = 1
    for _ in range(40):
        weights[rng.randrange(20), rng.randrange(25)] += rng.randint(1, 4)
    edges = [(int(a), int(b), int(weights[a, b])) for a, b in zip(*weights.nonzero())]

    weights[weights.sum(axis=1) == 0] = 1
    expected = np.full(num_nodes, 1 / num_nodes)
    for _ in range(5):
        expected = 0.15 / num_nodes + 0.85 * expected @ (
            weights / weights.sum(axis=1, keepdims=True)
        )

    scores = page_rank(
        make_df(spark, [(node,) for node in range(num_nodes)], node="int"),
        make_df(spark, edges, source="int", target="int", weight="int"),
        iterations=5,
        damping=0.85,
        links_per_shard=links_per_shard,
    )
    assert [score for _, score in to_sorted_tuples(scores)] == pytest.approx(
        list(expected), rel=1e-12
    )


def test_iterative_algorithms_keep_only_last_checkpoint_in_shared_folder(
    spark, tmp_path
):
    chain = spark.range(1, 40).selectExpr(
        "id AS node", "id - 1 AS parent", "1 AS steps"
    )
    shared_folder(spark)
    with overridden(
        spark, {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}
    ):
        with overridden(spark, {SHARED_FOLDER_SETTING: str(tmp_path)}):
            roots = find_roots(chain)
            scores = page_rank(
                spark.range(40).toDF("node"),
                chain.toDF("source", "target", "weight"),
                3,
                0.85,
            )
    assert len(list(tmp_path.glob("*/*"))) == 2
    assert to_sorted_tuples(roots) == [(node, 0, node) for node in range(1, 40)]
    assert sum(score for _, score in to_sorted_tuples(scores)) == pytest.approx(1)


def test_traces_long_revision_chain_across_partitions_and_renames(spark, many_tasks):
    rows = [
        make_change(
            str(n),
            n,
            title=f"Name {n // 700}",
            raw_json=make_event(revision={"old": n - 1, "new": n}),
        )
        for n in range(2000)
    ]
    assert to_sorted_tuples(find_revision_roots(changes(spark, *rows))) == [
        ("w", n, 0, n) for n in range(2000)
    ]


def test_cyclic_page_moves_resolve_to_last_target(spark, many_tasks):
    def make_move(index, title, target):
        raw_json = make_event(log_type="move", log_params={"target": target})
        return make_change(
            f"{index:03}", index // 3, change_type="log", title=title, raw_json=raw_json
        )

    rows = [make_move(n, "AB"[n % 2], "BA"[n % 2]) for n in range(100)] + [
        make_move(100, "A", "A")
    ]
    resolved_df = resolve_final_titles(changes(spark, *rows)).select(
        "source_event_id", "final_title", "moves"
    )
    assert to_sorted_tuples(resolved_df) == [
        (f"{n:03}", "A", 101 - n) for n in range(101)
    ]
