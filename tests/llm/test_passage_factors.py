import random

import numpy as np
import pytest
from corpus_tables import DOCUMENTS, by_id, documents
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from callweave.llm import hashing, passage_factors


@given(st.lists(st.text("ab é\n\t", max_size=9), max_size=9))
def test_equal_words_have_equal_hashes(parts):
    words = "".join(parts).encode().split()
    hashes = hashing.word_hashes("".join(parts).encode()).tolist()
    assert len(hashes) == len(words)
    assert len(set(zip(words, hashes))) == len(set(words)) == len(set(hashes))


@pytest.mark.parametrize("length", [1, 2, 5, 8, 35])
def test_runs(length):
    values = np.random.default_rng(2).integers(0, 3, 60).astype(np.uint64)
    runs = [tuple(values[i:i + length]) for i in range(61 - length)]
    hashes = hashing.run_hashes(hashing.mix(values), length).tolist()
    assert len(set(zip(runs, hashes))) == len(set(runs)) == len(set(hashes))
    assert hashing.smallest_of_runs(values, length).tolist() == [min(r) for r in runs]


def plain(texts: dict, width: int):
    """The rule itself: every window of every document against all smaller ids."""
    words = {i: (t or "").encode().split() for i, t in texts.items()}
    windows = {i: [tuple(w[k:k + width]) for k in range(len(w) - width + 1)]
               for i, w in words.items()}
    result, seen = {}, set()
    for i in sorted(texts):
        covered = {k + j for k, w in enumerate(windows[i]) if w in seen for j in range(width)}
        kept = [w for k, w in enumerate(words[i]) if k not in covered]
        result[i] = (len(words[i]), len(covered), b" ".join(kept).decode())
        seen |= set(windows[i])
    return result


@pytest.mark.parametrize("width", [4, 20, 50])
def test_same_as_the_rule(spark, width):
    rng = random.Random(width)
    fresh = lambda n: [f"w{rng.randrange(10**6)}" for _ in range(n)]
    passages = [fresh(rng.randrange(width // 2, 3 * width)) for _ in range(8)]
    texts = {}
    for i in range(150):
        parts = [rng.choice([fresh(rng.randrange(9)), rng.choice(passages),
                             rng.choice(passages)[rng.randrange(width):]]) for _ in range(6)]
        texts[i * 3] = rng.choice([" ", "\n", "\t  "]).join(w for p in parts for w in p)
    texts[1000] = texts[0]
    texts[1001] = "the same few words " * 4000
    texts[1002] = texts[1001] + "é ß"
    got = by_id(passage_factors.drop_copied_passages(documents(spark, texts), width))
    assert {i: (r.n_words, r.n_removed, r.text) for i, r in got.items()} == plain(texts, width)


def test_odd_rows(spark):
    long = " ".join(map(str, range(60)))
    rows = [(None, long, None, None, None), (2, long, None, None, None), (2, long, None, None, None),
            (2, long + " x", None, None, None), (3, None, None, None, None), (4, "", None, None, None),
            (5, "y " + long, None, None, None)]
    found = passage_factors.drop_copied_passages(spark.createDataFrame(rows, DOCUMENTS))
    got = sorted(((r.doc_id, r.n_words, r.n_removed) for r in found.collect()), key=str)
    assert got == sorted([(None, 60, 0), (2, 60, 0), (2, 60, 0), (2, 61, 0), (3, 0, 0), (4, 0, 0),
                          (5, 61, 60)], key=str)
    clashing = spark.createDataFrame(rows, DOCUMENTS).withColumns(
        {name: F.lit("clash") for name in ("version", "block", "start", "window", "factors", "n_words")})
    again = passage_factors.drop_copied_passages(clashing).collect()
    assert sorted(((r.doc_id, r.n_words, r.n_removed) for r in again), key=str) == got
    empty = spark.createDataFrame([], DOCUMENTS)
    assert passage_factors.drop_copied_passages(empty).count() == 0
