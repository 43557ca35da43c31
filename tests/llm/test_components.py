"""Connected components of chains, rings, hubs and links without effect."""

import pytest

from tillroll.llm.common import WorkTables
from tillroll.llm.components import connected_components

CHAIN = [(i, i + 1) for i in range(10, 60)]
HUB = [(1000, i) for i in range(900, 930)]
RING = [(200, 207), (207, 203), (203, 200)]


@pytest.mark.parametrize("links", [[], [(5, 5)], [(8, 7), (7, 8), (8, 7)], CHAIN[::-1] + HUB + RING])
def test_nodes_get_the_smallest_id_they_reach(spark, links):
    smallest = {n: n for link in links for n in link}
    for _ in smallest:
        for a, b in links:
            smallest[a] = smallest[b] = min(smallest[a], smallest[b])
    table = spark.createDataFrame(links, "a long, b long").repartition(7)
    got = connected_components(WorkTables(spark, "components-test"), table).collect()
    assert sorted(map(tuple, got)) == sorted((n, c) for n, c in smallest.items() if n != c)
