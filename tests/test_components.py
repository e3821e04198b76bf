"""Compare connected components with a reference depth-first search."""

import random
from collections import Counter

from hoplake.operators.components import connected_components
from tests.support import find_connected_components, create_df, collect_sorted_tuples


def generate_graph_edges() -> list[tuple[int, int]]:
    rng = random.Random(11)
    shuffled_nodes = rng.sample(range(400), 400)
    chain = list(zip(shuffled_nodes, shuffled_nodes[1:]))
    star = [(1_500, leaf) for leaf in range(1_000, 1_200)]
    random_edges = [
        (rng.randrange(2_000, 2_300), rng.randrange(2_000, 2_300)) for _ in range(160)
    ]
    return chain + star + star[:20] + [(b, a) for a, b in chain[:20]] + random_edges


def test_components_match_reference(spark, either_route):
    edges = generate_graph_edges()
    root_by_node = find_connected_components((a, b) for a, b in edges if a != b)
    sizes = Counter(root_by_node.values())

    result_df = connected_components(create_df(spark, "a int, b int", edges))

    assert collect_sorted_tuples(result_df) == sorted(
        (node, root, sizes[root]) for node, root in root_by_node.items()
    )


def test_string_nodes_are_ordered_by_code_point(spark):
    edges_df = create_df(
        spark, "a string, b string", [("é", "z"), ("z", "B"), ("x", "y")]
    )

    assert collect_sorted_tuples(connected_components(edges_df)) == [
        ("B", "B", 3),
        ("x", "x", 2),
        ("y", "x", 2),
        ("z", "B", 3),
        ("é", "B", 3),
    ]


def test_ignores_self_loops_and_null_endpoints(spark):
    edges_df = create_df(spark, "a int, b int", [(1, 1), (2, None), (None, None)])

    assert connected_components(edges_df).isEmpty()
