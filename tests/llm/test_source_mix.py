import random

from corpus_tables import DOCUMENTS, documents
from pyspark.sql import functions as F

from callweave.llm import source_mix


def fill(sizes, weights, share, cap):
    """Targets by the rule itself: cut what is above the cap, share it again."""
    total, full = share * sum(sizes), {}
    while True:
        rest = [i for i in range(len(sizes)) if i not in full]
        if not rest:
            return [full[i] for i in range(len(sizes))]
        unit = (total - sum(full.values())) / sum(weights[i] for i in rest)
        above = [i for i in rest if unit * weights[i] > cap * sizes[i]]
        if not above:
            return [full.get(i, unit * weights[i]) for i in range(len(sizes))]
        full |= {i: cap * sizes[i] for i in above}


def test_targets_follow_weights_and_caps(spark):
    rng = random.Random(5)
    for sizes in ([100], [10, 1000, 5], [0, 7], [rng.randrange(1000) for _ in range(17)]):
        names = [f"s{i:02d}" for i in range(len(sizes) - 1)] + [None]
        table = spark.createDataFrame(list(zip(names, sizes)), "source string, size long")
        got = {r.source: r.target for r in source_mix.source_targets(table).collect()}
        want = fill(sizes, [(3, 1, 2)[i % 3] for i in range(len(sizes))], 1.5, 2.0)
        assert all(abs(got[n] - w) < 1e-6 for n, w in zip(names, want))


def test_words_taken_come_near_the_target(spark):
    rng = random.Random(6)
    texts = ["w " * int(rng.paretovariate(1) * 5) for _ in range(900)]
    sources = [rng.choice(["big"] * 8 + ["b", "c", None]) for _ in texts]
    plan = source_mix.plan_mix(documents(spark, texts, sources)).collect()
    assert len(plan) == 900
    for name in set(sources):
        own = [r for r in plan if r.source == name]
        assert sum(r.size for r in own) == own[0].source_size
        assert abs(sum(r.taken for r in own) - own[0].target) <= 2 * max(r.size for r in own)
        assert all(0 <= r.copies <= 2 for r in own)


def test_split_over_tasks_does_not_change_the_mix(spark):
    texts = ["w " * (i % 23) for i in range(300)]
    table = documents(spark, texts, ["ab"[i % 7 == 0] for i in range(300)])
    first = sorted(map(tuple, source_mix.plan_mix(table).collect()))
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    spark.conf.set("spark.sql.shuffle.partitions", "31")
    try:
        assert sorted(map(tuple, source_mix.plan_mix(table.repartition(5)).collect())) == first
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")


def test_mixed_documents_repeat_whole_rows(spark):
    rows = [(1, "a b", "en", "s", 3), (1, "a b", "en", "s", 3), (2, None, None, None, None),
            (None, "c", "en", "t", 1), (3, "d e f", "en", "u", 5)]
    table = spark.createDataFrame(rows, DOCUMENTS).withColumn("copies", F.lit("clash"))
    plan = source_mix.plan_mix(table)
    mixed = source_mix.mixed_documents(table)
    assert mixed.columns == table.columns
    assert mixed.count() == plan.agg(F.sum("copies")).first()[0]
    assert source_mix.mixed_documents(table.limit(0)).count() == 0


def test_copies_are_those_of_a_running_sum(spark):
    """Each source passes its rows by size and id; a whole number crossed takes the row once more."""
    rng = random.Random(8)
    texts = ["w " * rng.randrange(40) for _ in range(400)]
    table = documents(spark, texts, [rng.choice("aaab") for _ in texts])
    plan = source_mix.plan_mix(table).collect()
    for name in "ab":
        own = sorted((r for r in plan if r.source == name), key=lambda r: (r.size, r.doc_id))
        expected = own[0].target / own[0].source_size
        taken, least, most = 0, 0.0, 1.0
        for place, row in enumerate(own, 1):
            taken += row.copies
            # One offset in [0, 1) must explain every copy so far.
            least, most = max(least, taken - place * expected), min(most, taken + 1 - place * expected)
        assert least <= most + 1e-9
