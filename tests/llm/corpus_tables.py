"""Small tables that the tests make up."""

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"


def documents(spark, texts, sources=None):
    """A documents table: texts is a list, or a dict by doc_id."""
    pairs = list(texts.items()) if isinstance(texts, dict) else list(enumerate(texts))
    rows = [(i, t, "en", sources[k] if sources else "web", len(t or ""))
            for k, (i, t) in enumerate(pairs)]
    return spark.createDataFrame(rows, DOCUMENTS)


def by_id(frame, key="doc_id"):
    return {r[key]: r for r in frame.collect()}
