"""Secret search. All credentials in these tests are made up for the tests."""

from __future__ import annotations

import random
import string
from itertools import pairwise

import numpy as np
import pandas as pd

from loyalflow.llm import secrets

RANDOM = random.Random(3)
KEY = "".join(RANDOM.choice(string.ascii_letters + string.digits) for _ in range(40))
HEX = "".join(RANDOM.choice("0123456789abcdef") for _ in range(32))
PROSE = "The committee discussed internationalization and get_connection_timeout_seconds in responsibilities_overview today. "


def documents(spark):
    rows = [(i, f'{PROSE * 3}api_key = "{"".join(RANDOM.choice(string.ascii_letters + string.digits) for _ in range(32))}" end') for i in range(100, 200)]
    rows += [
        (0, None), (1, ""), (2, PROSE * 2000), (3, f"é see {KEY} there"), (4, f"PassWord: 'short' Token={HEX}"), (5, f"AKIA{'Q7' * 8} and {HEX}"),
        (6, "token=password: internationali"), (None, f"secret={KEY}"), (3, f"é see {KEY} there"),
    ]
    return spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "'x' AS kinds", "doc_id + 1 AS row")


def test_spans(spark):
    found = {}
    for doc_id, spans in secrets.find_secrets(documents(spark)).collect():
        found.setdefault(doc_id, []).append([tuple(s) for s in spans])
    assert found[0] == found[1] == found[2] == found[6] == [[]]
    assert found[3] == [[("random", 6, 46)]] * 2
    assert found[4] == [[("assign", 18, 56), ("hex", 24, 56)]]
    assert found[5] == [[("access", 0, 20), ("hex", 25, 57)]]
    assert found[None] == [[("assign", 0, 47)]]
    assert all(s[0][0] == "assign" for i in range(100, 200) for s in found[i])


def test_spans_equal_a_plain_search():
    """Random texts of short parts, so that known and random strings touch and overlap in many ways."""
    rng, ratios = random.Random(7), np.random.default_rng(7).normal(0.6, 2, 64 * 64)
    parts = ["token=", "secret: ", "AKIA", "Q7Q7Q7Q7Q7Q7Q7", "0123456789abcdef", KEY[:17], "-", " ", "\n", "é", "=", '"', "word", "/"]
    texts = ["".join(rng.choice(parts) for _ in range(rng.randrange(30))) for _ in range(600)]
    found = next(secrets._find(iter([pd.DataFrame({"doc_id": range(len(texts)), "text": texts})]), ratios))
    counts = [0] * 4
    for text, kinds, starts, ends in zip(texts, found["kinds"], found["starts"], found["ends"], strict=True):
        known = secrets.known_secrets(text)
        expected = list(known)
        for m in secrets.CANDIDATE.finditer(text):
            codes = [63, *(secrets._CODE[ord(c)] for c in m[0]), 63]
            ratio = sum(ratios[a * 64 + b] for a, b in pairwise(codes))
            if ratio >= secrets.LEAST_RATIO and not {*range(*m.span())} & {p for a, _, b in known for p in range(a, b)}:
                expected.append((m.start(), 3, m.end()))
        assert list(zip(starts, kinds, ends, strict=True)) == sorted(expected)
        for kind in kinds:
            counts[kind] += 1
    assert min(counts) > 20


def test_redaction_keeps_rows_and_columns(spark):
    docs = documents(spark)
    clean = secrets.without_secrets(docs)
    assert clean.schema.simpleString() == docs.schema.simpleString()
    texts = {r["doc_id"]: r["text"] for r in clean.collect()}
    assert texts[3] == "é see [secret] there" and texts[5] == "[secret] and [secret]" and texts[0] is None and texts[2] == PROSE * 2000
    assert texts[4] == "PassWord: 'short' [secret]" and clean.count() == docs.count()


def test_empty_table(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert secrets.find_secrets(empty).count() == 0 == secrets.without_secrets(empty).count()
