"""Learned views checked against brute force and held-out accuracy."""

from datetime import datetime


def union_find_components(pairs, names):
    parent = {n: n for n in names}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in pairs:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for n in names:
        groups.setdefault(find(n), []).append(n)
    return {n: min(g) for g in groups.values() for n in g}


def test_a_long_chain_in_shuffled_order_is_one_component(spark):
    import random

    from roadspeed.operators import components

    names = list(range(300))
    random.Random(4).shuffle(names)
    edges = spark.createDataFrame(list(zip(names, names[1:])), "a int, b int")
    got = components.connected_components(edges).collect()
    assert sorted(tuple(r) for r in got) == [(i, 0) for i in range(300)]
