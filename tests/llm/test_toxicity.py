import random

import pytest
from corpus_tables import documents
from pyspark.sql import functions as F

from callweave.llm import toxicity


def scores(model, table):
    return {r.document.doc_id: r.score for r in model.score(table).collect()}


def test_features():
    kinds = toxicity.WordKinds(frozenset({"zork", "vequ-"}))
    found = lambda text: dict(zip(toxicity.FEATURES, toxicity.describe(text, kinds)))
    assert set(found("").values()) == set(found(" \n").values()) == {0.0}
    got = found("You are an IDIOT! Zork, said vequida.")
    assert (got["given"], got["learnt"], got["near_address"]) == (1 / 7, 2 / 7, 2 / 7)
    assert got["capital_words"] == 1 / 7 and got["exclamations"] > 0
    assert found("an 1d10t here")["given"] == found("an i.d.i.o.t here")["disguised"] == 1 / 3


def test_held_out_accuracy(spark):
    # Made up for the test: insults that no list has, in documents of random words.
    rng = random.Random(8)
    texts, labels = {}, []
    for i in range(1500):
        words = ["".join(rng.choices("aeioustrn", k=rng.randrange(2, 8))) for _ in range(60)]
        toxic = rng.random() < 0.3
        for _ in range(3 * toxic):
            words[rng.randrange(60)] = rng.choice(["glorfend", "bazzlewick", "idiot"])
        texts[i] = " ".join(words)
        labels.append((i, int(toxic)))
    table = documents(spark, texts)
    known = spark.createDataFrame(labels[:1000], "doc_id long, toxic int")
    model = toxicity.ToxicityModel(table, known)
    assert {"glorfend", "bazzlewick"} <= model.learnt
    got = scores(model, table)
    right = [(got[i] >= 0.7) == bool(toxic) for i, toxic in labels[1000:]]
    assert sum(right) / len(right) > 0.97
    again = scores(toxicity.ToxicityModel(table, known), table)
    assert all(again[i] == pytest.approx(got[i]) for i in got)


def test_odd_tables(spark):
    table = documents(spark, {1: None, 2: "", 3: "a", None: "b"}).withColumn("label", F.lit("clash"))
    labels = lambda rows: spark.createDataFrame(rows, "doc_id long, toxic int")
    for rows, share in (([], 0), ([(1, 0), (2, None), (9, 1)], 0)):
        got = toxicity.ToxicityModel(table, labels(rows)).score(table).collect()
        assert [r.score for r in got] == [share] * 4
    assert toxicity.ToxicityModel(table.limit(0), labels([(1, 1)])).score(table).count() == 4


def test_only_near_copies_count_as_copies(spark):
    rng = random.Random(8)
    # Made-up words; all texts have one long word in common and nothing else.
    texts = ["extraordinary " + " ".join(f"w{rng.randrange(10**6)}" for _ in range(80))
             for _ in range(30)]
    copies = [text + " more" for text in texts[:10]]
    examples = documents(spark, texts + copies).withColumn("label", F.lit(1.0))
    kept = toxicity.without_copies(examples).collect()
    assert sorted(r.doc_id for r in kept) == list(range(30))
