import random

from corpus_tables import DOCUMENTS, by_id, documents
from pyspark.sql import functions as F

from callweave.llm import line_windows


def plain(texts: dict):
    """The rule on a list of texts: later occurrences of three lines are covered."""
    seen, result = set(), {}
    for i in sorted(texts):
        lines = (texts[i] or "").split("\n")
        full = [k for k, x in enumerate(lines) if x.strip()]
        covered = set()
        for a, b, c in zip(full, full[1:], full[2:]):
            window = tuple(lines[k].strip() for k in (a, b, c))
            if window in seen:
                covered |= set(range(a, c + 1))
            seen.add(window)
        result[i] = "\n".join(x for k, x in enumerate(lines) if k not in covered)
    return result


def cleaned(table):
    return {i: r.text for i, r in by_id(line_windows.drop_repeated_lines(table)).items()}


def test_same_as_the_rule(spark):
    rng = random.Random(1)
    texts = {i: "\n".join(rng.choice(["a", "b", " a ", "", "c c", "d"])
                          for _ in range(rng.randrange(12))) for i in range(120)}
    texts[500] = "\n".join(f"only here {i}" for i in range(20_000))
    texts[501] = texts[500]
    assert cleaned(documents(spark, texts)) == plain(texts)


def test_counts_and_kept_passages(spark):
    texts = ["x\ny\nz\nown", "first\nx\n\ny\nz\nlast", "x\ny", "x\ny\nz\nx\ny\nz"]
    got = by_id(line_windows.drop_repeated_lines(documents(spark, texts)))
    assert [(got[i].text, got[i].n_lines, got[i].n_removed) for i in range(4)] == [
        ("x\ny\nz\nown", 4, 0), ("first\nlast", 6, 4), ("x\ny", 2, 0), ("", 6, 6)]


def test_odd_rows(spark):
    rows = [(1, "a\nb\nc", None, None, None), (1, "a\nb\nc", None, None, None),
            (None, "a\nb\nc", None, None, None), (2, None, None, None, None),
            (3, "", None, None, None), (4, "c\na\nb\nc", None, None, None)]
    table = spark.createDataFrame(rows, DOCUMENTS).withColumn("start", F.lit("clash"))
    got = [(r.doc_id, r.text) for r in line_windows.drop_repeated_lines(table).collect()]
    assert sorted(got, key=str) == sorted(
        [(1, ""), (1, ""), (None, "a\nb\nc"), (2, None), (3, ""), (4, "c")], key=str)
    assert line_windows.drop_repeated_lines(table.limit(0)).count() == 0
