import random

from tamiz.operators.components import connected_components
from tests.brute_force import find_connected_components
from tests.support import assert_rows, create_df


def test_handles_chain_star_and_degenerate_edges_without_broadcast(spark):
    chain = random.Random(1).sample(range(-50, 50), 14)
    edges = [
        *zip(chain, chain[1:]),
        *((5000, leaf) for leaf in range(100, 3000)),
        (60, 61),
        (61, 60),
        (70, 70),
    ]
    actual_df = connected_components(
        create_df(spark, "a long, b long", *edges, (60, None)), broadcast_edges=0
    )
    assert_rows(
        actual_df,
        [
            (node, root)
            for node, root in find_connected_components(edges).items()
            if node != root
        ],
    )


def test_empty_edge_list_returns_no_rows(spark):
    assert connected_components(create_df(spark, "a long, b long")).collect() == []
