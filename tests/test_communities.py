"""Planted groups are found, and the laws of a settled grouping hold."""

import random
from collections import defaultdict

from callweave.operators import communities
from callweave.operators.graph import _fixed_partitioning

LINKS = "month string, id string, other string, weight long"


def quality_by_hand(groups, links):
    """Modularity by its formula; ``links`` from both ends."""
    total = sum(links.values())
    inside, ends = defaultdict(int), defaultdict(int)
    for (a, b), weight in links.items():
        ends[groups[a]] += weight
        inside[groups[a]] += weight * (groups[a] == groups[b])
    return sum(inside[c] / total - (ends[c] / total) ** 2 for c in ends)


def check_laws(groups, links):
    members, near = defaultdict(set), defaultdict(set)
    for a, b in links:
        near[a].add(b)
    for who, name in groups.items():
        members[name].add(who)
    for name, own in members.items():
        assert name == min(own)
        reached, queue = {name}, [name]
        for a in queue:
            new = (near[a] & own) - reached
            reached |= new
            queue += new
        assert reached == own
    now = quality_by_hand(groups, links)
    better = [a for a in groups if any(quality_by_hand(groups | {a: c}, links) > now + 1e-9
                                       for c in {groups[b] for b in near[a]} - {groups[a]})]
    assert len(better) <= len(groups) / 20
    return now


def test_planted_groups(spark):
    rng = random.Random(8)
    links = {}
    for _ in range(900):
        group = rng.randrange(5)
        a, b = rng.sample(range(16), 2)
        other = group if rng.random() < 0.9 else rng.randrange(5)
        a, b = f"g{group}-{a:02}", f"g{other}-{b:02}"
        if a != b:
            links[a, b] = links[b, a] = rng.randrange(1, 4)
    rows = [(month, a, b, w) for (a, b), w in links.items() for month in ("0601", "0602")]
    table = spark.createDataFrame(rows, LINKS)
    # Half of the vertices start in groups that have nothing to do with the planted ones.
    start = spark.createDataFrame([("0601", a, a[-1]) for a, _ in links if a < "g3"],
                                  "month string, id string, community string").distinct()
    found = communities.communities(table, start, ["month"]).checkpoint()
    by_month = defaultdict(dict)
    for row in found.collect():
        by_month[row.month][row.id] = row.community
    for groups in by_month.values():
        assert set(groups) == {a for a, _ in links}
        quality = check_laws(groups, links)
        planted = quality_by_hand({a: a[:2] for a in groups}, links)
        assert quality >= 0.9 * planted
    computed = {r.month: r.quality for r in communities.modularity(found, table, ["month"]).collect()}
    assert all(abs(computed[m] - quality_by_hand(groups, links)) < 1e-9 for m, groups in by_month.items())


def test_a_round_shuffles_one_message_per_link(spark):
    table = spark.createDataFrame([("m", "a", "b", 1), ("m", "b", "a", 1), ("m", "b", "c", 2), ("m", "c", "b", 2)],
                                  LINKS)
    start = spark.createDataFrame([("m", "a", "x")], "month string, id string, community string")
    people, graph, groups = communities.prepare(table, start, ["month"])
    with _fixed_partitioning(spark, graph.partitions):
        chosen = communities.choices(groups, graph, 0)
        text = chosen._jdf.queryExecution().executedPlan().toString()
    assert text.count("Exchange hashpartitioning") == 1
    assert chosen.count() == people.count() == 3
