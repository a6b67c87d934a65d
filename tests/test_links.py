from __future__ import annotations

import numpy as np

from riskloom.operators import card_links
from riskloom.operators.components import connected_components
from riskloom.operators.lookups import MAX_GROUP_ROWS_KEY
from tests.support import NAN


def test_connected_components_handles_chain_and_star_graphs_across_partitions(
    table, setting
):
    setting("spark.sql.adaptive.coalescePartitions.enabled", False)
    setting(MAX_GROUP_ROWS_KEY, 100)
    nodes = (np.random.default_rng(4).permutation(3_000) - 500).tolist()
    chain = nodes[:2_000]
    star = nodes[2_000:-2]
    pair = nodes[-2:]
    edges = [
        *zip(chain, chain[1:]),
        *((star[0], node) for node in star),
        pair,
        pair[::-1],
    ]
    actual = connected_components(table(edges, "a bigint, b bigint")).collect()
    expected = [
        (node, min(component))
        for component in (chain, star, pair)
        for node in component
        if node != min(component)
    ]
    assert sorted(actual) == sorted(expected)


def test_cards_are_linked_only_by_complete_device_fingerprints(table):
    df = table(
        [
            (5, 1, "phone", 1.0, 2.0),
            (6, 0, "phone", 1.0, 2.0),
            (6, 0, "tablet", 1.0, 2.0),
            (4, 0, "tablet", 1.0, 2.0),
            (7, 1, " ", 1.0, 2.0),
            (8, 0, " ", 1.0, 2.0),
            (7, 0, "kiosk", NAN, 2.0),
            (8, 0, "kiosk", NAN, 2.0),
            (None, 1, "phone", 1.0, 2.0),
            (9, 0, "Phone", 1.0, 2.0),
        ],
        "card1 bigint, isfraud int, deviceinfo string, id_19 double, id_20 double",
    )
    assert sorted(card_links.find_linked_card_groups(df).collect()) == [
        (4, 4, 3, 4, 0.25),
        (5, 4, 3, 4, 0.25),
        (6, 4, 3, 4, 0.25),
        (7, 7, 1, 2, 0.5),
        (8, 8, 1, 2, 0.0),
        (9, 9, 1, 1, 0.0),
    ]
    assert card_links.find_linked_card_groups(df.filter("card1 = 9")).collect() == [
        (9, 9, 1, 1, 0.0)
    ]
