"""Connected components against a plain union-find."""

import random

import pytest

from registrar.llm.components import connected_components


def smallest_reachable(links):
    up = {}

    def root(node):
        while up.setdefault(node, node) != node:
            node = up[node]
        return node

    for a, b in links:
        a, b = root(a), root(b)
        up[max(a, b)] = min(a, b)
    return {node: root(node) for node in list(up) if root(node) != node}


@pytest.mark.parametrize("links", [
    [], [(4, 4)], [(2, 1), (2, 1)],
    [(i, i + 1) for i in range(40)],
    [(random.Random(i).randrange(300), random.Random(i + 999).randrange(300)) for i in range(200)],
], ids=["none", "own", "twice", "chain", "random"])
def test_components_equal_union_find(spark, links):
    rows = connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    assert len(rows) == len({r.node for r in rows})
    assert {r.node: r.component for r in rows} == smallest_reachable(links)
