import hashlib

import numpy as np
import pytest
from corpus_tables import DOCUMENTS, by_id, documents
from hypothesis import given, settings
from hypothesis import strategies as st

from callweave.llm import periodic_runs


def plain(words, least):
    """The definition: for each period, the longest stretches that keep it."""
    found = {}
    for period in range(1, len(words) // 2 + 1):
        start = 0
        for end in range(period, len(words) + 1):
            if end == len(words) or words[end] != words[end - period]:
                if end - start >= max(least, 2 * period):
                    found.setdefault((start, end - start), period)
                start = end - period + 1
    return sorted((*place, period) for place, period in found.items())


def collapsed(words, runs):
    gone = {i for start, length, period in runs for i in range(start + period, start + length)}
    return " ".join(w for i, w in enumerate(words) if i not in gone)


@settings(max_examples=400, deadline=None)
@given(st.lists(st.integers(0, 2), max_size=40), st.integers(1, 6), st.integers(2, 12))
def test_same_runs_as_the_definition(words, times, least):
    words = words * times
    assert periodic_runs.find_runs(np.array(words, np.int64), least) == plain(words, least)


@pytest.mark.parametrize("period", [1, 2, 1000])
def test_long_repetitive_texts(period):
    assert periodic_runs.find_runs(np.arange(200_000) % period) == [(0, 200_000, period)]


def test_collapsed_texts(spark):
    texts = ["a b c " * 9 + "d", "x " * 11, "x\t" * 12, "a b\nc " * 9, "é ß 漢 🙂 " * 3, None, "", " \n",
             "one two " * 7 + "three four five six seven eight " * 2, "a b c " * 9 + "d"]
    got = by_id(periodic_runs.collapse_runs(documents(spark, texts)))
    for i, text in enumerate(texts):
        words = (text or "").split()
        runs = plain(words, 12)
        assert [tuple(run) for run in got[i].runs] == runs
        assert got[i].text == collapsed(words, runs)


def test_report(spark):
    # Two runs of 12 words each: the first counts as the longest.
    text = "a b " * 6 + "z " + "x " * 12
    row = by_id(periodic_runs.run_report(documents(spark, [text, None])))
    sha = lambda value: hashlib.sha256(value.encode()).hexdigest()
    assert tuple(row[0]) == (0, 2, 0, 12, 2, 6000, sha("0,12,2\n13,12,1\n"), sha("a b z x"))
    assert tuple(row[1]) == (1, 0, None, None, None, None, sha(""), sha(""))


def test_odd_rows(spark):
    rows = [(None, "x " * 20, None, None, None)] * 2 + [(1, None, None, None, None)]
    table = spark.createDataFrame(rows, DOCUMENTS).selectExpr("*", "1 AS runs", "'y' AS symbols")
    assert [r.text for r in periodic_runs.collapse_runs(table).orderBy("doc_id").collect()] == ["x", "x", ""]
    assert periodic_runs.run_report(table.limit(0)).count() == 0
