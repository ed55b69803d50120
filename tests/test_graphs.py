import random
from collections import Counter, defaultdict
from itertools import pairwise

from slot_planner.operators.graphs import (
    connected_components,
    resolve_roots,
    find_components_by_keys,
)
from tests.helpers import row_multiset, table


def collect_components(labels_df):
    groups = defaultdict(list)
    for node, component in labels_df.select("node", "component").collect():
        groups[component].append(node)
    assert all(component in nodes for component, nodes in groups.items())
    return sorted(sorted(nodes) for nodes in groups.values())


def test_connected_components_of_long_chain_star_and_cycle(spark, either_size):
    chain = random.Random(2).sample(range(200), 200)
    star = [(1000, leaf) for leaf in range(1001, 1200)]
    cycle = [(2000, 2001), (2001, 2002), (2002, 2000), (2001, 2000)]
    edges_df = table(
        spark, [*pairwise(chain), *star, *cycle, (3000, 3000)], "node int, other int"
    )
    assert collect_components(connected_components(edges_df)) == [
        list(range(200)),
        list(range(1000, 1200)),
        [2000, 2001, 2002],
    ]


def test_shared_keys_connect_nodes_transitively(spark):
    node_keys = [
        ("a", 1),
        ("b", 1),
        ("b", 2),
        ("c", 2),
        ("d", 3),
        ("d", 3),
        ("e", 4),
        ("f", 4),
    ]
    assert collect_components(
        find_components_by_keys(table(spark, node_keys, "node string, key int"))
    ) == [["a", "b", "c"], ["e", "f"]]


def test_resolve_roots_follows_chains_and_returns_null_for_cycles(spark):
    chain = [(node, node - 1) for node in range(1, 260)]
    cycles = [(500, 500), (600, 601), (601, 602), (602, 600), (603, 600)]
    roots_df = resolve_roots(table(spark, chain + cycles, "node int, target int"))
    assert row_multiset(roots_df) == Counter(
        [(node, 0, node) for node, _ in chain]
        + [(node, None, None) for node, _ in cycles]
    )
