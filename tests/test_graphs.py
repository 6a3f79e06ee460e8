from itertools import pairwise
from random import Random

from tests.rows import make_df
from tests.support import to_multiset
from tillproof.operators.graphs import find_roots, find_connected_components


def walk_to_root(parents, node):
    """Follow parent links one at a time and return (root, depth), or (None, None) on a cycle."""
    for depth in range(1, len(parents) + 1):
        node = parents[node]
        if node not in parents:
            return node, depth
    return None, None


def test_find_roots_resolves_chains_and_detects_cycles(spark):
    rng = Random(3)
    graphs = {
        "long chain": {node: node - 1 for node in range(1, 131)},
        "loop with a tail": {1: 2, 2: 3, 3: 1, 4: 1, 5: 4, 6: 6, 7: 8},
        "star": dict.fromkeys(range(2, 200), 1) | {1: 0},
        "random": {node: rng.randrange(160) for node in range(150)},
    }
    edges = [
        (name, *edge) for name, parents in graphs.items() for edge in parents.items()
    ]
    roots_df = find_roots(
        make_df(spark, edges, brand="string", node="bigint", parent="bigint")
    )
    expected = [
        (name, node, *walk_to_root(graphs[name], node)) for name, node, _ in edges
    ]
    assert to_multiset(roots_df, "brand", "node", "root", "depth") == to_multiset(
        expected
    )


def flood_fill_components(edges):
    labels = {node: node for edge in edges for node in edge}
    while any(labels[a] != labels[b] for a, b in edges):
        for a, b in edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return [(node, label) for node, label in labels.items() if node != label]


def test_components_are_labeled_by_minimum_node_id(spark):
    rng = Random(4)
    graphs = {
        "rising chain": list(pairwise(range(70))),
        "shuffled chain": list(pairwise(rng.sample(range(70), 70))),
        "star around the greatest": [(99, node) for node in range(100)],
        "random": [(rng.randrange(120), rng.randrange(120)) for _ in range(80)],
    }
    edges = [(name, *edge) for name, graph in graphs.items() for edge in graph]
    components_df = find_connected_components(
        make_df(spark, edges, brand="string", node="int", other="int"), "brand"
    )
    expected = [
        (name, *row)
        for name, graph in graphs.items()
        for row in flood_fill_components(graph)
    ]
    assert to_multiset(components_df, "brand", "node", "least") == to_multiset(expected)
