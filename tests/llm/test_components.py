"""Connected components against a plain search."""

import random

import pytest

from bazaarflow.llm import components as module


def smallest_reachable(links):
    near = {}
    for a, b in links:
        near.setdefault(a, set()).add(b)
        near.setdefault(b, set()).add(a)
    found = {}
    for start in sorted(near):
        todo = [start] if start not in found else []
        while todo:
            node = todo.pop()
            if node not in found:
                found[node] = start
                todo.extend(near[node])
    return {node: least for node, least in found.items() if node != least}


@pytest.mark.parametrize("links_per_task", [40, 1 << 20])
def test_components_hold_the_smallest_reachable_node(spark, links_per_task):
    draw = random.Random(5)
    chain = [(i, i + 1) for i in range(1000, 1030)]
    star = [(2000, i) for i in range(1950, 2050)]
    links = chain + star + [(draw.randrange(90), draw.randrange(90)) for _ in range(40)] + [(7, 7), chain[3]]
    got = module.components(spark.createDataFrame(links, "a long, b long"), links_per_task).collect()
    assert len(got) == len({r["node"] for r in got})
    assert {r["node"]: r["component"] for r in got} == smallest_reachable(links)
