import math
import random
from collections import Counter

import numpy as np
import pytest
from corpus_tables import by_id, documents
from pyspark.sql import functions as F

from callweave.llm import language_model

TRAINING = ["The cat sat", "the cat ran", "the dog sat on the cat", "a", "the the the", ""]


def scored(spark, texts, held_out=(), **settings):
    condition = F.col("doc_id").isin(list(held_out)) if held_out else F.lit(False)
    return by_id(language_model.score_texts(documents(spark, texts), condition, **settings))


def test_base_score_is_that_of_single_words(spark):
    texts = [*TRAINING, "The unicorn sat", None, "x " * 3000]
    got = scored(spark, texts, {6, 8}, bytes_per_group=20)
    seen = Counter(w for i, t in enumerate(texts) if i not in (6, 8)
                   for w in [*(t or "").lower().split(), "END"])
    n, v = sum(seen.values()), len(seen)
    for i, text in enumerate(texts):
        words = [*(text or "").lower().split(), "END"]
        base = sum(math.log10((seen[w] + 1) / (n + v + 1)) for w in words)
        assert (got[i].n_tokens, got[i].n_known, got[i].train_tokens) == (
            len(words), sum(w in seen for w in words), n)
        assert got[i].base_score == pytest.approx(base)
        assert got[i].held_out == (i in (6, 8))


def chance(model: Counter, history: tuple, word: str, n: int, v: int, d: float) -> float:
    """The formula, by recursion over ever shorter histories."""
    if not history:
        return (model[word,] + 1) / (n + v + 1)
    after = {g: c for g, c in model.items() if len(g) == len(history) + 1 and g[:-1] == history}
    lower = chance(model, history[1:], word, n, v, d)
    if not after:
        return lower
    total = sum(after.values())
    return (max(after.get((*history, word), 0) - d, 0) + d * len(after) * lower) / total


def test_score_follows_the_formula(spark):
    rng = random.Random(4)
    texts = [" ".join(rng.choices("abcde", [9, 5, 3, 2, 1], k=rng.randrange(12)))
             for _ in range(40)] + ["a b zz a b", "zz"]
    got = scored(spark, texts, {40, 41}, order=3, bytes_per_group=100)
    model = Counter()
    for text in texts[:40]:
        words = [*text.split(), "END"]
        model.update(tuple(words[i:i + k]) for k in (1, 2, 3) for i in range(len(words) - k + 1))
    n = sum(c for g, c in model.items() if len(g) == 1)
    v = sum(len(g) == 1 for g in model)
    for i, text in enumerate(texts):
        words = [*text.split(), "END"]
        want = sum(math.log10(chance(model, tuple(words[max(0, k - 2):k]), w, n, v, 0.75))
                   for k, w in enumerate(words))
        assert got[i].score == pytest.approx(want)


def test_chances_after_any_history_add_up():
    training = [text.encode() for text in TRAINING]
    vocabulary = sorted({w for text in training for w in text.lower().split()})
    n = sum(len(language_model.tokens(text)) for text in training)
    for history in (b"", b"the", b"the cat", b"?", b"dog sat", b"a"):
        tried = [history + b" " + w for w in [*vocabulary, b"new"]] + [history]
        group = language_model.TextGroup(
            training + tried, np.arange(len(training + tried)) >= len(training), 3)
        automaton = language_model.Automaton(
            group, group.count, group.followers(group.count > 0), n, len(vocabulary) + 1, 0.75)
        # The token after the history: a word, or the end of the text that is the history.
        after = group.starts[len(training):] + len(history.split())
        assert sum(10 ** automaton.weights()[after]) == pytest.approx(1)


def test_rare_words_are_predicted_by_the_words_before_them(spark):
    rng = random.Random(6)
    # Made-up phrases of words that are each far below a ten-thousandth of all tokens.
    phrases = [" ".join(f"w{3 * i + k}" for k in range(3)) for i in range(20_000)]
    texts = [" ".join(rng.choices(phrases, k=500)) for _ in range(210)]
    got = scored(spark, texts, range(10), bytes_per_group=200_000)
    assert all(got[i].score > got[i].base_score + 1000 for i in range(10))


def test_known_word_order_scores_higher_than_single_words(spark):
    rng = random.Random(5)
    texts = [" ".join(rng.choice(["how do you do", "see you soon", "well well"])
                      for _ in range(20)) for _ in range(60)]
    got = scored(spark, texts, {0, 7, 14})
    assert all(got[i].score > got[i].base_score + 10 for i in (0, 7, 14))


def test_two_words_before_count_by_default(spark):
    rng = random.Random(7)
    texts = [" ".join(rng.choice(["a is b", "c is d"]) for _ in range(30)) for _ in range(40)]
    got, pairs = scored(spark, texts, {0, 7}), scored(spark, texts, {0, 7}, order=2)
    assert all(got[i].score > pairs[i].score + 5 for i in (0, 7))


def test_odd_tables(spark):
    assert scored(spark, []) == {}
    nothing_learnt = scored(spark, ["a b", None], {0, 1})
    assert [(r.n_known, r.train_tokens, r.score) for r in nothing_learnt.values()] == [(0, 0, 0)] * 2
    twice = documents(spark, {None: "a b"}).withColumn("part", F.lit("clash"))
    assert language_model.score_texts(twice.union(twice), F.lit(None)).count() == 2
