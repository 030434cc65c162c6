"""Ranked search against scores of all documents."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from loyalflow.llm import ranked_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def terms(text):
    return TERM.findall((text or "").translate(LOWER))


def brute_force(docs, items, k):
    counts = [(i, Counter(terms(t))) for i, t in docs]
    n_docs, n_terms = sum(1 for _, c in counts if c), sum(sum(c.values()) for _, c in counts)
    holders = Counter(t for _, c in counts for t in c)
    found = []
    for item, text in items:
        own = {t: math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holders[t] + 1))) for t in terms(text)}
        scored = []
        for doc_id, c in counts:
            m = 100 - 50 + (50 * sum(c.values()) * n_docs) // n_terms
            scored.append((-sum(w * ((1_000_000_000 * c[t]) // (1000 * c[t] + 20 * m)) for t, w in own.items() if t in c), doc_id))
        found += [(item, rank, doc_id, -s) for rank, (s, doc_id) in enumerate(sorted(x for x in scored if x[0])[:k], 1)]
    return sorted(found)


def corpus():
    rng = random.Random(6)
    words = ["the", "of", "And", "ÉTÉ", "été", "漢字", "a1", "x"] + [f"w{k}" for k in range(60)]
    text = lambda most: rng.choice([" ", "-", "\n"]).join(words[min(int(rng.paretovariate(0.5)) - 1, rng.randrange(len(words)))] for _ in range(rng.randrange(1, most)))
    docs = [None, "", "!?", *(text(60) for _ in range(500))]
    docs += [docs[10]] * 80 + ["w50 " * 30_000]
    return list(enumerate(docs)), [(k, text(12)) for k in range(30)] + [(40, None), (41, "...")]


@pytest.mark.parametrize("query_bytes", [ranked_search.QUERY_BYTES, 300])
def test_ranks_equal_scores_of_all(spark, monkeypatch, query_bytes):
    monkeypatch.setattr(ranked_search, "QUERY_BYTES", query_bytes)
    monkeypatch.setattr(ranked_search, "BLOCK_CELLS", 10_000)
    docs, items = corpus()
    own = spark.createDataFrame(docs, "doc_id long, text string").withColumns({"terms": F.lit(1), "score": F.lit("x")}).repartition(3)
    got = ranked_search.search_documents(own, spark.createDataFrame(items, "item_id long, text string"), k=20)
    assert sorted(map(tuple, got.collect())) == brute_force(docs, items, 20)


def test_trees_leave_most_documents_closed():
    # Documents about one of 40 subjects each; a query about one leaves most others closed.
    rng = np.random.default_rng(2)
    cells = np.zeros((2000, 400), np.int64)
    for k, own in enumerate(cells):
        own[k % 40 * 10 + rng.permutation(10)[:6]] = rng.integers(200_000, 900_000, 6)
    queries = ranked_search.Queries(list(range(40)), [np.arange(10) + 10 * k for k in range(40)], np.arange(400, dtype=np.uint64))
    model = ranked_search.search_model(queries, np.full(400, 3000))
    best = [ranked_search.Best(20) for _ in queries.ids]
    opened = ranked_search.search_block(np.arange(2000), cells[:, np.argsort(model.place)], model, best)
    assert opened < 0.3 * 40 * 2000 / ranked_search.LEAF
    assert all(set(b.ids % 40) == {k} for k, b in enumerate(best))


def test_odd_tables(spark):
    docs = spark.createDataFrame([(None, "one two"), (2, "one"), (2, "one"), (3, "three")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "one"), (1, "one"), (1, "Two"), (None, "three")], "item_id long, text string")
    got = [(r.item_id, r.rank, r.doc_id) for r in ranked_search.search_documents(docs, items).collect()]
    assert sorted(got, key=str) == [(1, 1, None), (1, 2, 2), (1, 3, 2), (None, 1, 3)]
    assert ranked_search.search_documents(docs.limit(0), items).count() == 0
    assert ranked_search.search_documents(docs, items.limit(0)).count() == 0
