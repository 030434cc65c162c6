"""Quality figures against plain Python, and the risk that cutoffs keep to."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from loyalflow.llm import quality_rules as qr

TEXTS = [
    None, "", " \n ", "one", "a b c d e", "a b c d e a b c d e f g", "x " * 5000, "é # 漢字 <b> $5 A B\tC\x0bD\n\n same line\nsame line\n same line\nlast",
    "p q r s t u\np q r s t u v w x y z\n\np q r s t u", "w " * 4, " ".join(str(k % 700) for k in range(3000)),
]


def plain(text):
    text = text or ""
    words = [w for w in re.split(r"[\x20\x09-\x0D]+", text) if w]
    runs = [tuple(words[k : k + 5]) for k in range(len(words) - 4)]
    times = Counter(runs)
    covered = {k + j for k, run in enumerate(runs) if times[run] > 1 for j in range(5)}
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered)


def test_figures(spark):
    docs = spark.createDataFrame([*enumerate(TEXTS), (None, TEXTS[5]), (5, TEXTS[5])], "doc_id long, text string").selectExpr("*", "NULL AS lang", "1 AS words", "2 AS runs")
    for row in qr.judge(docs, spark.createDataFrame([], "doc_id long, quality int")).collect():
        expected = plain(TEXTS[5 if row.doc_id is None else row.doc_id])
        assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words) == expected
        assert row.base_failed == (expected[0] < 10 or 100 * expected[4] > 20 * expected[0]) == (not row.kept)


@pytest.mark.parametrize("n,k,p", [(10, 0, 0.1), (50, 3, 0.02), (20000, 150, 0.01)])
def test_binomial_tail(spark, n, k, p):
    exact = sum(math.exp(math.lgamma(n + 1) - math.lgamma(i + 1) - math.lgamma(n - i + 1) + i * math.log(p) + (n - i) * math.log(1 - p)) for i in range(k + 1))
    got = spark.range(1).select(qr.log_binomial_tail(F.lit(n), F.lit(k), p)).first()[0]
    assert math.exp(got) == pytest.approx(exact, rel=1e-6)


def test_cutoffs_reject_bad_texts_and_few_good_ones(spark):
    rng = random.Random(1)
    text = lambda bad: " ".join(rng.choice(["word", "Other", "thing"]) + str(rng.random())[2:8] + ("###" if bad or rng.random() < 0.01 else "") for _ in range(30))
    rows = [(i, text(i % 4 == 0), "en" if i % 50 else None) for i in range(6000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    labels = spark.createDataFrame([(i, int(i % 4 > 0)) for i in range(0, 6000)] + [(None, 1), (1, None)], "doc_id long, quality int")
    kept = {r.doc_id for r in qr.without_low_quality(docs, labels).collect()}
    assert not any(i % 4 == 0 and i % 50 for i in kept)
    assert sum(i % 4 > 0 for i in kept) >= 0.98 * 4500
    assert all(i in kept for i in range(0, 6000, 50))  # too few labels to reject anything there


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, lang string")
    assert qr.judge(docs, spark.createDataFrame([], "doc_id long, quality int")).count() == 0
