"""Connected components against a plain union-find."""

import random

from bedflow.operators.components import connected_components


def components(spark, pairs):
    links = spark.createDataFrame(pairs, "a long, b long")
    return {r.node: r.component for r in connected_components(links, "a", "b").collect()}


def test_long_chain_of_nodes_is_one_component(spark):
    order = list(range(1000))
    random.Random(5).shuffle(order)
    found = components(spark, list(zip(order, order[1:])))
    assert found == {node: 0 for node in range(1000)}


def test_random_graph_equals_union_find(spark):
    rng = random.Random(3)
    pairs = [(rng.randrange(300), rng.randrange(300)) for _ in range(200)]
    root = {n: n for pair in pairs for n in pair}

    def find(n):
        while root[n] != n:
            n = root[n]
        return n

    for a, b in pairs:
        low, high = sorted((find(a), find(b)))
        root[high] = low
    linked = {n for a, b in pairs if a != b for n in (a, b)}
    assert components(spark, [*pairs, (None, 4), pairs[0]]) == {n: find(n) for n in linked}


def test_table_without_links_gives_no_rows(spark):
    assert components(spark, [(7, 7), (None, None)]) == {}
