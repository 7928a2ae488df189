"""Connected components on shapes that need many hops."""

import random

from duesbook.operators import graph


def test_long_chain_is_one_group(spark):
    edges = [(i, f"k{j}") for i in range(1, 111) for j in (i, i + 1)]
    random.Random(1).shuffle(edges)
    got = graph.connected_components(spark.createDataFrame(edges, "id long, key string")).collect()
    assert {tuple(r) for r in got} == {(i, 1) for i in range(1, 111)}


def test_random_links_match_union_find(spark):
    rng = random.Random(2)
    links = [(rng.randrange(200), rng.randrange(200)) for _ in range(150)]
    parent = list(range(200))

    def root(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in links:
        ra, rb = root(a), root(b)
        parent[max(ra, rb)] = min(ra, rb)
    got = graph.component_labels(spark.createDataFrame([*links, (None, 3), (5, None)], "a long, b long")).collect()
    nodes = {x for link in links for x in link}
    assert {tuple(r) for r in got} == {(x, root(x)) for x in nodes if root(x) != x}
