import random

import numpy as np
import pytest
from corpus_tables import DOCUMENTS, by_id, documents
from pyspark.sql import functions as F

from callweave.llm import links, ngram_join


def grams(text, n=5):
    words = (text or "").encode().split()
    return {tuple(words[i:i + n]) for i in range(max(1, len(words) - n + 1))} if words else set()


def plain(texts: dict, similarity=0.8):
    """Every pair, and the components of the links."""
    sets = {i: grams(t) for i, t in texts.items()}
    near = {i: {j for j in sets if j != i and sets[i] and
                len(sets[i] & sets[j]) >= similarity * len(sets[i] | sets[j])} for i in sets}
    root = {}
    for i in sorted(sets):
        todo = [i]
        while todo:
            j = todo.pop()
            if j not in root:
                root[j] = i
                todo += near[j]
    return {i: (root[i], len(near[i])) for i in sets}


def corpus(rng):
    texts = []
    for size in [1] * 30 + [2] * 20 + [3] * 5 + [70]:
        words = [f"w{rng.randrange(300)}" for _ in range(rng.choice([3, 30, 90, 400]))]
        for _ in range(size):
            copy = list(words)
            for _ in range(rng.randrange(3)):
                copy[rng.randrange(len(copy))] = "changed" + str(rng.randrange(99))
            texts.append(" ".join(copy))
    rng.shuffle(texts)
    return dict(enumerate(texts))


@pytest.mark.parametrize("block_size", [ngram_join.BLOCK_SIZE, 5_000])
def test_same_as_all_pairs(spark, block_size):
    texts = corpus(random.Random(9))
    got = by_id(ngram_join.similar_texts(documents(spark, texts), block_size=block_size))
    assert {i: (r.class_id, r.n_links) for i, r in got.items()} == plain(texts)


def test_shared_counts():
    rng = np.random.default_rng(1)
    sets = [np.unique(rng.integers(0, 4000, rng.integers(1, 900)).astype(np.uint64) ** 2 % 5003)
            for _ in range(80)]
    want = [[len(np.intersect1d(a, b)) for b in sets[30:]] for a in sets[:50]]
    assert ngram_join.shared(sets[:50], sets[30:]).tolist() == want


def test_band_shape_reaches_the_recall():
    bands, rows = ngram_join.band_shape(0.8, 0.9995, 160)
    assert bands * rows <= 160 and 1 - (1 - 0.8 ** rows) ** bands >= 0.9995


def test_components(spark):
    chain = [(i, i + 1) for i in range(40)] + [(100, 90), (90, 95), (7, 7)]
    table = spark.createDataFrame(chain, "node long, root long")
    got = {r.node: r.root for r in links.components(table).collect()}
    assert got == {**{i: 0 for i in range(1, 41)}, 95: 90, 100: 90}


def test_one_of_each_class_stays(spark):
    long = " ".join(map(str, range(80)))
    rows = [(5, long, None, None, None), (5, long, None, None, None), (5, "other", None, None, None),
            (3, long + " x", None, None, None), (None, long, None, None, None),
            (None, "alone", None, None, None), (None, "too", None, None, None), (7, None, None, None, None),
            (8, "", None, None, None), (9, " ", None, None, None)]
    table = spark.createDataFrame(rows, DOCUMENTS).withColumn("class", F.lit("clash"))
    got = ngram_join.one_of_each(table)
    assert got.columns == table.columns
    assert sorted(((r.doc_id, r.text) for r in got.collect()), key=str) == sorted(
        [(5, "other"), (3, long + " x"), (None, "alone"), (None, "too"), (7, None), (8, ""), (9, " ")], key=str)
    assert ngram_join.one_of_each(table.limit(0)).count() == 0


def test_different_texts_with_one_id_both_stay(spark):
    texts = ["one two three four five six seven", "red green blue black white grey pink"]
    table = documents(spark, {1: texts[0]}).union(documents(spark, {1: texts[1]})).union(
        documents(spark, {2: texts[0], 3: texts[1]}))
    kept = ngram_join.one_of_each(table).collect()
    assert sorted((r.doc_id, r.text) for r in kept) == [(1, text) for text in texts]
