import random

import pytest

from pricetide.llm.components import connected_components


def reachable(links):
    least = {n: n for link in links if None not in link and link[0] != link[1] for n in link}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            if a in least and b in least and least[a] != least[b]:
                least[a] = least[b] = min(least[a], least[b])
                changed = True
    return least


draw = random.Random(5)


@pytest.mark.parametrize("links", [
    [],
    [(1, 2), (3, 2), (3, 2), (5, 5), (None, 1), (7, None)],
    [(k, k + 1) for k in range(40)],
    [(9, k) for k in range(10, 40)] + [(1, 39), (50, 51)],
    [(draw.randrange(60), draw.randrange(60)) for _ in range(45)],
], ids=["none", "odd", "chain", "star", "random"])
def test_smallest_node_that_links_reach(spark, links):
    found = connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    assert len(found) == len({r["node"] for r in found})
    assert {r["node"]: r["component"] for r in found} == reachable(links)
