import random
from collections import defaultdict

from callweave.operators import changed_ids

CALLS = "month string, src string, dst string"


def plain(calls, least_similarity=0.5, least_shared=3):
    """Every old id against every new one."""
    called, months = defaultdict(set), defaultdict(set)
    for month, a, b in calls:
        called[a].add(b)
        months[a].add(month)
        months[b].add(month)
    near = {a: {b for b in called[a] if a in called.get(b, ()) and a != b} for a in list(months)}
    found = {}
    for a in near:
        for b in near:
            shared, every = near[a] & near[b], near[a] | near[b]
            if (max(months[a]) < min(months[b]) and len(shared) >= least_shared
                    and len(shared) >= least_similarity * len(every)):
                found[a, b] = (max(months[a]), min(months[b]), len(shared), len(shared) / len(every))
    return found


def made_up_calls(seed):
    """People with circles of friends and a common line; some change their number once."""
    rng = random.Random(seed)
    calls = []
    for person in range(60):
        friends = [f"f{rng.randrange(25)}" for _ in range(rng.randrange(2, 9))] + ["care"]
        change = rng.choice([None, None, 3, 5])
        for month in range(1, 8):
            name = f"p{person}" if change is None or month < change else f"new{person}"
            if month == change:
                friends = friends[rng.randrange(3):] + [f"f{rng.randrange(25)}" for _ in range(rng.randrange(3))]
            for friend in friends:
                calls.append((f"060{month}", name, friend))
                if rng.random() < 0.6:
                    calls.append((f"060{month}", friend, name))
    return calls


def test_same_as_comparing_everyone(spark):
    for seed in (1, 2):
        calls = made_up_calls(seed)
        want = plain(calls)
        got = changed_ids.changed_ids(spark.createDataFrame(calls + calls[:50], CALLS)).collect()
        assert {(r.old_id, r.new_id): tuple(r)[2:] for r in got} == want
        assert len(got) == len(want)
        planted = {(f"p{i}", f"new{i}") for i in range(60)} & set(want)
        assert len(planted) > 10


def test_no_calls(spark):
    assert changed_ids.changed_ids(spark.createDataFrame([], CALLS)).count() == 0
