"""Connected components by both ways, against a plain search."""

import random

import pytest

from tributary.operators.graph import connected_components


@pytest.mark.parametrize("one_task_edges", [0, 1000])
def test_components_equal_plain_search(spark, one_task_edges):
    rng = random.Random(4)
    edges = [(rng.randrange(120), rng.randrange(120)) for _ in range(70)] + [(k, k + 1) for k in range(200, 240)] + [(500, 500)]
    root = {x: x for edge in edges for x in edge}
    for _ in root:
        for a, b in edges:
            root[a] = root[b] = min(root[a], root[b])
    found = connected_components(spark.createDataFrame(edges, "src long, dst long"), one_task_edges=one_task_edges)
    assert {r.node: r.component for r in found.collect()} == root
    empty = spark.createDataFrame([], "src string, dst string")
    assert connected_components(empty, one_task_edges=one_task_edges).count() == 0
