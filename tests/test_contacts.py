"""Graph measures of contacts against plain versions on random graphs."""

import random
from collections import defaultdict

import pytest

from callweave.operators import  triangles

PAIRS = "month string, lo string, hi string"


def random_pairs(seed, months=3, people=40, links=110):
    """Pairs of some months, with a hub, a chain, self-calls and an empty id."""
    rng = random.Random(seed)
    pairs = set()
    for month in range(months):
        names = ["", *(f"p{i:02}" for i in range(people))]
        pairs |= {(str(month), *sorted(rng.choices(names, k=2))) for _ in range(links)}
        pairs |= {(str(month), "hub", f"p{i:02}") for i in range(0, people, 2)}
        pairs |= {(str(month), f"z{i:02}", f"z{i + 1:02}") for i in range(12)}
        pairs |= {(str(month), "zself", "zself")}
    return sorted(pairs)


def neighbours(pairs):
    found = defaultdict(set)
    for month, a, b in pairs:
        found[month, a] |= {(month, b)} - {(month, a)}
        found[month, b] |= {(month, a)} - {(month, b)}
    return found


@pytest.mark.parametrize("block", [2, triangles.BLOCK])
def test_triangles(spark, block):
    pairs = random_pairs(1)
    near = neighbours(pairs)
    got = {(r.month, r.id): r for r in
           triangles.clustering(spark.createDataFrame(pairs, PAIRS), ["month"], block).collect()}
    assert set(got) == set(near)
    for who, row in got.items():
        closed = sum(b in near[a] for a in near[who] for b in near[who] if a < b)
        possible = len(near[who]) * (len(near[who]) - 1) / 2
        assert (row.contacts, row.triangles) == (len(near[who]), closed)
        assert row.clustering == (closed / possible if possible else None)


def peeled(near):
    """Core numbers by taking away the vertex with the fewest links left."""
    left, core, k = {v: set(n) for v, n in near.items()}, {}, 0
    while left:
        v = min(left, key=lambda v: len(left[v]))
        k = max(k, len(left[v]))
        core[v] = k
        for other in left.pop(v):
            left[other].discard(v)
    return core


def searched(near, start):
    """Distances by a plain search, one vertex after the other."""
    hops, queue = {v: 0 for v in start}, list(start)
    for v in queue:
        for other in near[v]:
            if other not in hops:
                hops[other] = hops[v] + 1
                queue.append(other)
    return hops
