from collections import Counter
from itertools import pairwise
from random import Random

from showtally.operators.graph import component_roots, resolve_terminal_nodes
from tests.support import to_multiset, create_df

EDGES_SCHEMA = "source int, target int"


def test_terminal_nodes_resolve_for_long_chains_and_are_null_for_cycles(spark):
    chain_edges = list(pairwise(range(300)))
    cyclic_edges = [*pairwise(range(1000, 1040)), (1039, 1020), (2000, 2000)]
    terminal_nodes = resolve_terminal_nodes(
        create_df(spark, EDGES_SCHEMA, chain_edges + cyclic_edges)
    )
    expected = [(node, 299, 299 - node) for node, _ in chain_edges]
    expected += [(node, None, None) for node, _ in cyclic_edges]
    assert to_multiset(terminal_nodes, "source", "target", "hops") == Counter(expected)


def test_connected_components_of_shuffled_path_star_and_cycle(spark):
    path = Random(3).sample(range(500), 500)
    star_edges = [(leaf, 1500) for leaf in range(1000, 1500)]
    cyclic_edges = [
        (2001, 2000),
        (2000, 2001),
        (2000, 2001),
        (3000, 3000),
        (3000, None),
    ]
    roots = component_roots(
        create_df(spark, EDGES_SCHEMA, [*pairwise(path), *star_edges, *cyclic_edges])
    )
    expected = [(node, 0) for node in range(1, 500)] + [
        (node, 1000) for node in range(1001, 1501)
    ]
    assert to_multiset(roots) == Counter([*expected, (2001, 2000)])
