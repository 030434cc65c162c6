"""Word language model: a weighted backoff automaton that scores whole texts.

Words are smoothed by absolute discounting, pairs of words by adding imagined
occurrences that follow the distribution of single words. Each known word is a state, reached
after reading it; a counted pair is an arc between states; a state's failure arc
leads to the state without history and carries the weight of backing off. Scoring
reads a text once from left to right, carries the state and adds up log10
probabilities. A text's history starts as its end mark.

The counts cover the whole corpus and stay distributed: each chunk of documents gets
the counts of its own words and pairs, and thus the part of the automaton it can reach.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loyalflow.llm.exchange import QUESTION, answers, in_chunks, questions, totals
from loyalflow.llm.text import chain, null_ids, split_words, with_ids

#: Imagined occurrences after each word that follow the distribution of single words: so many, and so many
#: more for each real one. Most pairs in fresh text are new whatever their first word, so real ones weigh little.
PRIOR, PRIOR_PER_COUNT = 4.0, 6.0

_PAIR = np.uint64(1)
_END = np.uint64(0xE4D << 1)
_COUNTED = "chunk long, part int, values binary, n_tokens long, n_words long, n_once long, n_twice long"
_SCORED = "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"


class Tokens(NamedTuple):
    """Tokens of a chunk: the text's position, the word's key, and the key of the pair with the token before."""

    doc: np.ndarray
    word: np.ndarray
    pair: np.ndarray


def _tokens(texts: pd.Series) -> Tokens:
    words = split_words(texts, lower=True)
    ends = np.cumsum(np.bincount(words.doc, minlength=len(texts)))
    doc = np.insert(words.doc, ends, np.arange(len(texts)))
    word = np.insert(words.hash & ~_PAIR, ends, _END)
    before = np.concatenate([[_END], word[:-1]])
    return Tokens(doc, word, chain(before, word) | _PAIR)


def _ask(key: tuple, docs: pd.DataFrame, n_parts: int) -> pd.DataFrame:
    tokens = _tokens(docs["text"])
    keys, place = np.unique(np.concatenate([tokens.word, tokens.pair]), return_inverse=True)
    learned = ~docs["held_out"].to_numpy(bool)[tokens.doc]
    counts = np.bincount(place, np.concatenate([learned, learned]), len(keys))
    return questions(key[0], keys, counts, n_parts)


def _count(asked: pd.DataFrame) -> pd.DataFrame:
    keys, sums, told = totals(asked)
    words = sums[(keys & _PAIR) == 0]
    rows = pd.DataFrame({"chunk": asked["chunk"], "part": asked["part"], "values": told(sums)})
    figures = {"n_tokens": words.sum(), "n_words": (words > 0).sum(), "n_once": (words == 1).sum(), "n_twice": (words == 2).sum()}
    for name, figure in figures.items():  # on one row of the range, so that sums over all rows are right
        rows[name] = [int(figure)] + [0] * (len(rows) - 1)
    return rows


def word_probabilities(counts: np.ndarray, n_tokens: int, n_words: int, n_once: int, n_twice: int) -> np.ndarray:
    """Discounted probability of words with ``counts``; all unknown words share what is taken from the known ones."""
    discount = (n_once + 0.5) / (n_once + 2 * n_twice + 1)
    spare = (discount * n_words + 1) / (n_tokens + 1)
    known = np.maximum(counts - discount, 0) / (n_tokens + 1)
    # An evenly spread tenth keeps words seen once from falling below an unknown one's share.
    return np.where(counts > 0, known + 0.1 * spare / max(n_words, 1), 0.9 * spare)


def traverse(words: list[int], arcs: dict[int, float], failure: list[float], root: list[float], start: int) -> float:
    """Log10 probability of a sequence of words, each a state's number: one pass that carries the state."""
    size, state, total = len(root), start, 0.0
    for word in words:
        weight = arcs.get(state * size + word)
        total += failure[state] + root[word] if weight is None else weight
        state = word
    return total


def _score(key: tuple, docs: pd.DataFrame, told: pd.DataFrame) -> pd.DataFrame:
    if docs.empty:
        return pd.DataFrame({c.split()[0]: [] for c in _SCORED.split(", ")})
    tokens = _tokens(docs["text"])
    keys = np.unique(np.concatenate([tokens.word, tokens.pair]))
    counts = answers(told).astype(np.float64)
    n_tokens, n_words, n_once, n_twice = (int(x) for x in told["figures"].iloc[0])
    is_word = (keys & _PAIR) == 0
    words, seen = keys[is_word], counts[is_word]
    state = np.searchsorted(words, tokens.word)
    root = word_probabilities(seen, n_tokens, n_words, n_once, n_twice)
    before = np.concatenate([[np.searchsorted(words, _END)], state[:-1]])
    pairs, at = np.unique(tokens.pair, return_index=True)
    times = counts[~is_word]
    at, times = at[times > 0], times[times > 0]
    prior = PRIOR + PRIOR_PER_COUNT * seen
    weights = np.log10((times + prior[before[at]] * root[state[at]]) / (seen + prior)[before[at]])
    arcs = dict(zip((before[at] * len(words) + state[at]).tolist(), weights.tolist(), strict=True))
    failure, root = np.log10(prior / (seen + prior)).tolist(), np.log10(root).tolist()
    length = np.bincount(tokens.doc, minlength=len(docs))
    texts = np.split(state, np.cumsum(length)[:-1])
    start = int(np.searchsorted(words, _END))
    base = np.bincount(tokens.doc, np.log10(seen[state] + 1), len(docs)) - length * np.log10(n_tokens + n_words + 1)
    return pd.DataFrame({
        "doc_id": docs["doc_id"], "held_out": docs["held_out"], "n_tokens": length,
        "n_known": np.bincount(tokens.doc, seen[state] > 0, len(docs)).astype(np.int64), "train_tokens": n_tokens, "base_score": base,
        "score": [traverse(t.tolist(), arcs, failure, root, start) for t in texts],
    })


def score_texts(documents: DataFrame, held_out: Column) -> DataFrame:
    """Log10 probability of each row of ``documents(doc_id, text)``, learned from the rows that are not ``held_out``.

    Returns ``(doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score)``.
    A-Z are folded; every text ends with one more token, so a null or empty one has
    one token. ``base_score`` is that of single words with one added to each count.
    A row for which ``held_out`` is null is learned from. Without rows to learn from,
    all tokens are unknown. Repeated rows count as often as they occur.
    """
    docs, n = in_chunks(with_ids(documents, held_out=F.coalesce(held_out, F.lit(False))))
    counted = docs.groupBy("chunk").applyInPandas(lambda key, rows: _ask(key, rows, n), QUESTION).groupBy("part").applyInPandas(_count, _COUNTED)
    figures = counted.select(F.array(*(F.sum(c) for c in ("n_tokens", "n_words", "n_once", "n_twice")))).scalar()
    told = counted.select("chunk", "part", "values", figures.alias("figures"))
    return null_ids(docs.groupBy("chunk").cogroup(told.groupBy("chunk")).applyInPandas(_score, _SCORED))

