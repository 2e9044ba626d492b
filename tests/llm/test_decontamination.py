import hashlib
import random
import re

import pytest
from corpus_tables import DOCUMENTS, by_id, documents

from callweave.llm import decontamination

ITEMS = "item_id long, text string"


def plain(texts, items, length=10):
    """Every window of every item against every place of every text."""
    lower = lambda text: re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words_of = lambda text: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text))
    result = {}
    for doc_id, text in texts.items():
        words, hit, ids = words_of(text), set(), set()
        for item_id, item in items:
            own = words_of(item)
            size = min(length, len(own))
            for window in {tuple(own[k:k + size]) for k in range(len(own) - size + 1)} if own else ():
                for at in range(len(words) - size + 1):
                    if tuple(words[at:at + size]) == window:
                        hit |= set(range(at, at + size))
                        ids.add(item_id)
        named = sorted(str(i) for i in ids if i is not None)
        result[doc_id] = (doc_id, len(words), len(hit), len(named),
                          hashlib.sha256(",".join(named).encode()).hexdigest(), bool(hit))
    return result


@pytest.fixture(scope="module")
def mixed():
    rng = random.Random(3)
    word = lambda: rng.choice(["and", "The", "é", "x1", "Ürün", "a", "b"]) + str(rng.randrange(4))
    items = [(i, " ".join(word() for _ in range(rng.choice([3, 10, 25])))) for i in range(12)]
    items += [(3, "another text of item three"), (None, "an item without any id"), (20, "?! --"), (21, None),
              (22, items[2][1].upper()), (23, "single")]
    texts = {}
    for i in range(60):
        parts = [rng.choice([" ".join(word() for _ in range(9)), rng.choice(items)[1] or "",
                             (rng.choice(items)[1] or "").replace(" ", "-\n")[5:]]) for _ in range(5)]
        texts[i] = rng.choice([" ", ", ", "\x00"]).join(parts)
    return texts | {100: None, 101: "", 102: " single word ", 103: "word " * 30_000 + items[4][1]}, items


@pytest.mark.parametrize("words_at_once", [decontamination.WORDS_AT_ONCE, 100])
def test_same_as_plain(spark, mixed, words_at_once, monkeypatch):
    texts, items = mixed
    found = decontamination.find_items
    monkeypatch.setattr(decontamination, "find_items", lambda d, i: found(d, i, words_at_once=words_at_once))
    got = by_id(decontamination.contamination_report(documents(spark, texts),
                                                     spark.createDataFrame(items, ITEMS)))
    assert {i: tuple(row) for i, row in got.items()} == plain(texts, items)


def test_passages_go(spark):
    item = "What is the capital of the small country beside the lake?"
    texts = [f"Before (it): {item.upper()} After.", item[:-12], "Nothing here.", None]
    items = spark.createDataFrame([(1, item)], ITEMS)
    table = documents(spark, texts).selectExpr("*", "7 AS spans", "8 AS document")
    clean = decontamination.decontaminated(table, items)
    assert clean.columns == table.columns
    assert [r.text for r in clean.orderBy("doc_id").collect()] == ["Before (it): ? After.", *texts[1:]]
    whole = decontamination.decontaminated(table, items, whole_documents=True)
    assert sorted(r.doc_id for r in whole.collect()) == [1, 2, 3]


def test_empty_tables(spark):
    rows = [(None, "some text", None, None, None)] * 2
    table, items = spark.createDataFrame(rows, DOCUMENTS), spark.createDataFrame([], ITEMS)
    assert [r.n_hit for r in decontamination.contamination_report(table, items).collect()] == [0, 0]
    assert decontamination.contamination_report(table.limit(0), items).count() == 0
