"""Test connected components and tiling against brute-force results."""

import random
from collections import Counter, defaultdict
from itertools import combinations

import pytest

from playframe.llm.components import EDGE_SCHEMA, Components
from playframe.llm.tiles import partition_into_tiles
from playframe.operators.skew import MAX_GROUP_ROWS
from tests.llm.corpus import find_connected_components
from tests.support import settings, collect_tuples


@pytest.mark.parametrize(
    "limits", [{}, {MAX_GROUP_ROWS: 500}], ids=["broadcast", "salted"]
)
def test_finds_components_in_chain_star_and_random_graphs(spark, limits):
    rng = random.Random(1)
    chain = rng.sample(range(-100, 100), 200)
    edges = [
        *zip(chain, chain[1:]),
        *((2**62, leaf) for leaf in range(1000, 1200)),
        (7000, 7000),
    ]
    edges += [
        (rng.randrange(2000, 2300), rng.randrange(2000, 2300)) for _ in range(200)
    ] * 2
    expected = find_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    with settings(spark, limits):
        components = Components.of(spark.createDataFrame(edges, EDGE_SCHEMA))
    assert collect_tuples(components.members.table) == sorted(
        pair for pair in expected.items() if pair[0] != pair[1]
    )


def test_tiles_cover_each_pair_exactly_once_except_core_pairs(spark):
    sizes = {
        "all core": (50, 0),
        "few strangers": (200, 3),
        "no core": (0, 60),
        "small": (2, 2),
    }
    rows = [
        (name, node, 1, node < n_core)
        for name, (n_core, n_non_core) in sizes.items()
        for node in range(n_core + n_non_core)
    ]
    members_df = spark.createDataFrame(
        rows, "group string, node long, weight long, in_core boolean"
    )
    tiles = defaultdict(list)
    for row in partition_into_tiles(members_df, block_weight=10).collect():
        tiles[row.tile].append(row)
    pair_counts = Counter(
        (first.group, *sorted([first.node, second.node]))
        for tile in tiles.values()
        for first, second in combinations(tile, 2)
        if first.side == -second.side and not (first.in_core and second.in_core)
    )
    expected_pairs = [
        (a[0], a[1], b[1])
        for a, b in combinations(rows, 2)
        if a[0] == b[0] and not (a[3] and b[3])
    ]
    assert pair_counts == Counter(expected_pairs)
    assert max(map(len, tiles.values())) < 40
    assert (
        sum(
            len(tile_rows)
            for tile, tile_rows in tiles.items()
            if tile.group == "few strangers"
        )
        < 1.5 * 203
    )
