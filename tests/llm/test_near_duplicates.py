"""Near-duplicate groups against a comparison of all pairs."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from loyalflow.llm import near_duplicates


def brute_force(rows):
    def shingles(text):
        words = (text or "").encode().lower().split()
        return {tuple(words)} if len(words) == 1 else set(zip(words, words[1:], strict=False))

    sets = {i: shingles(t) for i, t in rows}
    parent = {i: i for i in sets}

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for a in sets:
        for b in sets:
            if a < b and sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                low, high = sorted((root(a), root(b)))
                parent[high] = low
    return {i: (len(s), root(i), root(i) == i) for i, s in sets.items()}


def corpus():
    rng = random.Random(4)
    rows = [None, "", " \n\t", "one", "ONE ", "two words", "Two  Words", "é à"]
    for _ in range(6):
        base = [rng.choice("abcdefghijklmnop") + rng.choice("qrstuvwxyz") for _ in range(rng.choice((30, 90)))]
        for _ in range(22):
            words = list(base)
            for _ in range(rng.randrange(9)):
                words[rng.randrange(len(words))] = str(rng.randrange(10**6))
            rows.append(" ".join(words))
            # A chain: each text differs a little from the one before.
            base = words if rng.random() < 0.3 else base
    rows.append("word " * 20000)
    return list(enumerate(rows))


@pytest.mark.parametrize("pairs_per_row", [near_duplicates.PAIRS_PER_ROW, 0.6])
def test_groups_equal_all_pairs(spark, monkeypatch, pairs_per_row):
    monkeypatch.setattr(near_duplicates, "PAIRS_PER_ROW", pairs_per_row)
    rows = corpus()
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumns({"component": F.lit(1), "node": F.lit("x")})
    got = {r[0]: tuple(r[1:]) for r in near_duplicates.near_duplicate_groups(docs).collect()}
    assert got == brute_force(rows)


def test_large_family_with_few_links(spark, monkeypatch):
    """3000 texts from one template, 0.68 alike on average: the few links are found in a handful of rounds."""
    rng, rounds = random.Random(7), []
    texts = []
    for i in range(3000):
        words = [f"w{k}" for k in range(100)]
        for k in rng.sample(range(0, 100, 2), 5):
            words[k + rng.randrange(2)] = f"x{i}-{k}"
        texts.append(words)
    # Only shingles of the template are shared, so a matrix of these tells what two texts have in common.
    common = np.array([[f"w{k}" == t[k] and f"w{k + 1}" == t[k + 1] for k in range(99)] for t in texts], np.float32)
    shared = common @ common.T
    parent = list(range(3000))
    for a, b in zip(*np.nonzero(np.triu(100 * shared >= 80 * (198 - shared), 1)), strict=True):
        low, high = sorted((parent[a], parent[b]))
        parent = [low if p == high else p for p in parent]
    assert 0 < sum(p != i for i, p in enumerate(parent)) < 300
    find = near_duplicates.connected_components
    monkeypatch.setattr(near_duplicates, "connected_components", lambda edges: rounds.append(1) or find(edges))
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string").repartition(8)
    assert {r.doc_id: r.component_id for r in near_duplicates.near_duplicate_groups(docs).collect()} == dict(enumerate(parent))
    assert len(rounds) <= 4


def test_texts_just_short_of_a_link_are_not_compared_in_full(spark, monkeypatch):
    """400 texts of which nearly all pairs have a similarity of 0.75 to 0.79: the last round compares few others than links in full."""
    rng, compared = random.Random(3), []
    rows = []
    for i in range(400):
        words = [f"w{k}" for k in range(400)]
        for k in rng.sample(range(0, 400, 2), 14):
            words[k] = f"x{i}-{k}"
        rows.append((i, " ".join(words)))
    rows.append((400, rows[7][1] + " end"))
    confirm = near_duplicates._confirmed
    monkeypatch.setattr(near_duplicates, "_confirmed", lambda pairs, sets: compared.append(pairs.count()) or confirm(pairs, sets))
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(8)
    got = {r.doc_id: tuple(r)[1:] for r in near_duplicates.near_duplicate_groups(docs).collect()}
    assert got == brute_force(rows)
    assert compared[-1] < len(rows)


def test_longer_shingles_allow_fewer_changes(spark):
    words = [f"w{k}" for k in range(100)]
    changed = ["x" if k in (20, 40, 60, 80) else w for k, w in enumerate(words)]
    docs = spark.createDataFrame([(1, " ".join(words)), (2, " ".join(changed)), (3, "a b c"), (4, "A b  c")], "doc_id long, text string")
    left = lambda kept: sorted(r.doc_id for r in kept.collect())
    assert left(near_duplicates.without_near_duplicates(docs, n_words=2)) == [1, 3]
    assert left(corpus_pipeline.near_duplicates(spark, docs, "")) == [1, 2, 3]


def test_odd_rows(spark):
    docs = spark.createDataFrame([(None, "a b c"), (3, "a b c"), (3, "a b c"), (1, None), (2, "A b C")], "doc_id long, text string")
    got = sorted(map(tuple, near_duplicates.near_duplicate_groups(docs).collect()), key=str)
    assert got == [(1, 0, 1, True), (2, 2, 2, True), (3, 2, 2, False), (3, 2, 2, False), (None, 2, None, True)]
    assert sorted(map(tuple, near_duplicates.without_near_duplicates(docs).collect()), key=str) == [(1, None), (2, "A b C"), (None, "a b c")]
    assert near_duplicates.near_duplicate_groups(docs.limit(0)).count() == 0
