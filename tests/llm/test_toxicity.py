"""Toxicity scores on held-out texts. The insults in these texts are made up for the tests."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from loyalflow.llm.toxicity import score_toxicity


def test_held_out_accuracy(spark):
    rng = random.Random(3)
    endings = ["er", "ish", "ing", "ed", "ly", "ness", "ism", "oid"]

    def text(toxic):
        words = [rng.choice(["table", "river", "green", "slow", "paper"]) + rng.choice("abcdefghij") * rng.randrange(3) for _ in range(rng.randrange(20, 300))]
        for _ in range(toxic * 3):
            words.insert(rng.randrange(len(words)), "grobl" + rng.choice(endings) + rng.choice(",. "))
        return " ".join(words)

    rows = [(i, text(i % 3 == 0)) for i in range(900)] + [(None, "x"), (1000, None), (1001, ""), (1001, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "'x' AS toxic", "1 AS ratio")
    labels = spark.createDataFrame([(i, int(i % 3 == 0)) for i in range(900)] + [(None, 1), (1000, None), (7, 0)], "doc_id long, toxic int")
    got = score_toxicity(docs, labels, F.col("doc_id") % 5 == 0).collect()
    assert len(got) == len(rows) and all(0 <= r.score <= 1 for r in got)
    known = [r for r in got if r.doc_id is not None and r.doc_id < 900 and r.held_out]
    assert sum(r.predicted == (r.doc_id % 3 == 0) for r in known) >= 0.97 * len(known)
    assert all(r.predicted == 0 for r in got if r.doc_id is None or r.doc_id >= 1000)


def test_many_mildly_telling_words(spark):
    rng = random.Random(5)
    words = ["".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=7)) for _ in range(600)]
    # Each word is only twice as likely in one kind of text as in the other.
    text = lambda toxic: " ".join(rng.choice(words[:300] if (rng.random() < 2 / 3) == toxic else words[300:]) for _ in range(100))
    docs = spark.createDataFrame([(i, text(i % 2 == 0)) for i in range(1500)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 2 == 0)) for i in range(1500)], "doc_id long, toxic int")
    known = [r for r in score_toxicity(docs, labels, F.col("doc_id") % 5 == 0).collect() if r.held_out]
    assert sum(r.predicted == (r.doc_id % 2 == 0) for r in known) >= 0.9 * len(known)


def test_no_labels_and_no_documents(spark):
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    assert [r.predicted for r in score_toxicity(docs, labels, F.lit(None)).collect()] == [0]
    assert score_toxicity(docs.limit(0), labels, F.lit(False)).count() == 0
