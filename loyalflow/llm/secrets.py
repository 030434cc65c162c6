"""Search for credentials in texts: known forms, and strings that look random.

Known forms are assignments to a telling name, access keys and long hexadecimal
numbers. For all other long strings, two Markov models of characters are compared by
their log-likelihood ratio. One is trained on the values of known forms, the other on
ordinary words and identifiers, both from a bounded sample of the documents.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loyalflow.llm.text import null_ids, with_ids

#: Documents that the character models are trained on, about.
TRAINING_DOCUMENTS = 20_000
#: A string counts as random if that is so many times likelier, in natural logarithms.
LEAST_RATIO = 14.0

ASSIGN = re.compile(r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII)
ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
HEX = re.compile(r"[0-9a-f]{16,}")
CANDIDATE = re.compile(r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{16,}=*")
KINDS = ("assign", "access", "hex", "random")

_STATES = 64
#: Letters, digits and signs of candidates, from 0 on; 63 for all else and for a string's ends.
_CODE = np.full(128, _STATES - 1)
for _k, _c in enumerate("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789/"):
    _CODE[ord(_c)] = _k

_FOUND = "doc_id long, kinds array<int>, starts array<int>, ends array<int>"


def known_secrets(text: str) -> list[tuple[int, int, int]]:
    """Start, kind and end of all strings of a known form, by start and kind."""
    spans = [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if m.end(1) - m.start(1) >= 12]
    spans += [(m.start(), kind, m.end()) for kind, form in ((1, ACCESS), (2, HEX)) for m in form.finditer(text)]
    return sorted(spans)


def _steps(string: str) -> np.ndarray:
    """The transitions between a string's characters, its ends included, as numbers."""
    codes = _CODE[np.frombuffer(f"={string}=".encode("ascii"), np.uint8)]
    return codes[:-1] * _STATES + codes[1:]


def _count_steps(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    counts = np.zeros((2, _STATES * _STATES), np.int64)
    for batch in batches:
        for text in batch["text"].dropna():
            known = known_secrets(text)
            for start, kind, end in known:
                value = ASSIGN.match(text, start)[1] if kind == 0 else text[start:end]
                np.add.at(counts[1], _steps(value), 1)
            covered = {p for start, _, end in known for p in range(start, end)}
            for word, times in Counter(m[0] for m in re.finditer(r"[A-Za-z0-9+/_-]+", text) if m.start() not in covered).items():
                np.add.at(counts[0], _steps(word), times)
    kind, step = counts.nonzero()
    yield pd.DataFrame({"random": kind == 1, "step": step, "times": counts[kind, step]})


def train(documents: DataFrame) -> np.ndarray:
    """Log-likelihood ratio of each transition between characters: random strings against ordinary ones.

    Without samples of a kind, its model is even. The counts of both models have a
    fixed size, whatever the number of documents.
    """
    share = TRAINING_DOCUMENTS / max(documents.count(), 1)
    sample = documents.where(F.pmod(F.xxhash64("doc_id", "text"), F.lit(1 << 20)) < int(share * (1 << 20)) + 1)
    rows = sample.select("text").mapInPandas(_count_steps, "random boolean, step int, times long").groupBy("random", "step").agg(F.sum("times")).collect()
    counts = np.ones((2, _STATES * _STATES))
    for random, step, times in rows:
        counts[int(random), step] += times
    chains = counts.reshape(2, _STATES, _STATES)
    # Random strings have no preferred order: theirs is the chain of order 0, spread over all characters.
    random = chains[1].sum(axis=0) + chains[1].sum() / _STATES
    ordinary = chains[0] + 0.5
    return (np.log(random / random.sum()) - np.log(ordinary / ordinary.sum(axis=1, keepdims=True))).reshape(-1)


def _find(batches: Iterator[pd.DataFrame], ratios: np.ndarray) -> Iterator[pd.DataFrame]:
    for batch in batches:
        found = []
        for text in batch["text"].fillna(""):
            spans = known_secrets(text)
            starts, reach = [a for a, _, _ in spans], list(accumulate((b for _, _, b in spans), max))
            for m in CANDIDATE.finditer(text):
                # Of the known spans that start before its end, one overlaps if the farthest of their ends lies behind its start.
                before = bisect_left(starts, m.end())
                if (not before or reach[before - 1] <= m.start()) and ratios[_steps(m[0])].sum() >= LEAST_RATIO:
                    spans.append((m.start(), 3, m.end()))
            found.append(sorted(spans))
        columns = {name: [[s[k] for s in spans] for spans in found] for name, k in (("kinds", 1), ("starts", 0), ("ends", 2))}
        yield pd.DataFrame({"doc_id": batch["doc_id"], **columns})


def find_secrets(documents: DataFrame) -> DataFrame:
    """``(doc_id, spans)`` for each row of ``documents(doc_id, text)``.

    ``spans`` is an array of ``(kind, start, end)`` by start, in characters, with the
    end exclusive; ``kind`` is one of ``KINDS``. Null and empty texts have none.
    """
    ratios = train(documents)
    found = with_ids(documents).mapInPandas(lambda batches: _find(batches, ratios), _FOUND)
    names = F.array(*map(F.lit, KINDS))
    spans = F.transform(F.arrays_zip("kinds", "starts", "ends"), lambda s: F.struct(F.get(names, s["kinds"]).alias("kind"), s["starts"].alias("start"), s["ends"].alias("end")))
    return null_ids(found.select("doc_id", spans.alias("spans")))


def _redact(batches: Iterator[pd.DataFrame], ratios: np.ndarray) -> Iterator[pd.DataFrame]:
    for batch in batches:
        texts = []
        found = next(_find(iter([batch.assign(doc_id=0)]), ratios))
        for text, starts, ends in zip(batch["text"], found["starts"], found["ends"], strict=True):
            parts, done = [], 0
            for start, end in zip(starts, ends, strict=True):
                if start >= done:
                    parts += [text[done:start], "[secret]"]
                done = max(done, end)
            texts.append("".join([*parts, text[done:]]) if parts else text)
        yield batch.assign(text=texts)


def without_secrets(documents: DataFrame) -> DataFrame:
    """``documents`` with ``[secret]`` in place of every secret in their texts; all rows and columns stay."""
    ratios = train(documents)
    row = F.struct(*(F.col(f"`{c}`") for c in documents.columns))
    plain = documents.select(row.alias("row"), "text")
    kept = plain.mapInPandas(lambda batches: _redact(batches, ratios), plain.schema)
    return kept.select(F.col("row").withField("text", F.col("text")).alias("row")).select("row.*")
