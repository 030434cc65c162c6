"""Removal of repeated passages against a dictionary of all windows."""

from __future__ import annotations

import random

import numpy as np
import pytest

from loyalflow.llm import repeated_passages as rp


def plain(rows):
    first = {}
    split = [(i, (t or "").encode().split()) for i, t in rows]
    runs = lambda words: [tuple(words[k : k + 13]) for k in range(len(words) - 12)]
    for i, words in split:
        for run in runs(words):
            if i is not None:
                first[run] = min(first.get(run, i), i)
    out = []
    for i, words in split:
        gone = {k + j for k, run in enumerate(runs(words)) if i is not None and first[run] < i for j in range(13)}
        out.append((i, len(words), len(gone), b" ".join(w for k, w in enumerate(words) if k not in gone).decode()))
    return sorted(out, key=str)


def corpus():
    rng = random.Random(7)
    text = lambda n, words=4000: [str(rng.randrange(words)) for _ in range(n)]
    passages = [text(n) for n in (13, 14, 20, 60, 400)]
    rows = [(0, None), (1, ""), (2, "a b"), (None, " ".join(passages[3]))]
    for i in range(3, 120):
        parts = [text(rng.randrange(40)), rng.choice(passages), text(rng.randrange(15)), rng.choice(passages)[: rng.randrange(30)]]
        rows.append((i * 7 % 120, "\n ".join(w for p in parts for w in p)))
    rows += [(500, "x " * 3000), (501, "x " * 40), (502, "x " * 12), (503, " ".join(text(3000, 2))), (504, " ".join(text(3000, 2)))]
    return [*rows, rows[9], rows[9]]


@pytest.mark.parametrize("common", [rp.COMMON, 10])
def test_removal_equals_all_windows(spark, common):
    rows = corpus()
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 AS chunk", "'s' AS shard")
    changed = spark.sparkContext.broadcast(common)
    send, remove = rp._send, rp._remove

    def patched(function):
        def run(*args, **named):
            rp.COMMON = changed.value
            return function(*args, **named)
        return run

    rp._send, rp._remove = patched(send), patched(remove)
    try:
        left = rp.remove_repeated_passages(docs).collect()
    finally:
        rp._send, rp._remove = send, remove
    got = [(*r[:3], " ".join(w.decode() for w in (r.kept_text or "").encode().split())) for r in left]
    assert sorted(got, key=str) == plain(rows)


def test_matching_statistics():
    rng = np.random.default_rng(1)
    text, asked = np.append(rng.integers(1, 4, 399), 0), rng.integers(1, 4, 90)
    index = rp.WordIndex(text, 4, 6)
    length, low, high = rp.matches(index, asked, np.arange(1, 91), 6)
    held = [text[i : i + n].tobytes() for n in range(7) for i in range(400 - n + 1)]
    for end, n, a, b in zip(range(1, 91), length, low, high, strict=True):
        assert n == max(k for k in range(min(6, end) + 1) if asked[end - k : end].tobytes() in held)
        assert {tuple(text[i : i + n]) for i in index.order[a:b]} == {tuple(asked[end - n : end])}


def test_empty_table(spark):
    assert rp.remove_repeated_passages(spark.createDataFrame([], "doc_id long, text string")).count() == 0
