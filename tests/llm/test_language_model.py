"""Language model scores against a plain dictionary model, and as a probability distribution."""

from __future__ import annotations

import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from loyalflow.llm import language_model as lm

TEXTS = [
    (1, "the cat sat on the mat"), (2, "The cat ran"), (3, None), (4, ""), (5, "the dog sat\ton the log" * 3), (6, "unknown words only"),
    (6, "the cat ran"), (None, "the cat"), (7, "é " * 5000),
]
HELD_OUT = {6}


def plain_scores():
    texts = [(i, [*(t or "").encode().lower().split(), b"</s>"]) for i, t in TEXTS]
    learned = [w for i, w in texts if i not in HELD_OUT]
    words = Counter(x for w in learned for x in w)
    pairs = Counter(p for w in learned for p in zip([b"</s>", *w], w, strict=False))
    n, v = words.total(), len(words)
    figures = n, v, *(sum(c == k for c in words.values()) for k in (1, 2))
    single = lambda w: float(lm.word_probabilities(np.array([words[w]]), *figures)[0])
    rows = []
    for i, text in texts:
        score = 0.0
        for before, word in zip([b"</s>", *text], text, strict=False):
            prior = lm.PRIOR + lm.PRIOR_PER_COUNT * words[before]
            score += math.log10((pairs[before, word] + prior * single(word)) / (words[before] + prior))
        base = sum(math.log10((words[w] + 1) / (n + v + 1)) for w in text)
        rows.append((i, i in HELD_OUT, len(text), sum(words[w] > 0 for w in text), n, base, score))
    return rows


def test_scores_equal_a_plain_model(spark):
    docs = spark.createDataFrame(TEXTS, "doc_id long, text string").withColumns({"chunk": F.lit("x"), "held_out": F.lit(3)})
    got = lm.score_texts(docs, F.col("doc_id").isin(*HELD_OUT)).collect()
    order = lambda r: (r[0] is None, r[0], r[2])
    for row, expected in zip(sorted(got, key=order), sorted(plain_scores(), key=order), strict=True):
        assert tuple(row[:5]) == expected[:5]
        assert list(row[5:]) == pytest.approx(list(expected[5:]))


def test_word_probabilities_add_up_to_one():
    counts = np.array([5, 2, 1, 1, 1, 90])
    p = lm.word_probabilities(np.append(counts, 0), 100, 6, 3, 1)
    assert p.sum() == pytest.approx(1, abs=0.01)
    assert (p > 0).all()


def test_empty_table(spark):
    assert lm.score_texts(spark.createDataFrame([], "doc_id long, text string"), F.lit(False)).count() == 0
