"""Token counts for a vocabulary with word ends, by merging many words at once.

The distinct words of a batch lie one after the other in a single array of symbols. In
each round every word finds the lowest-ranked pair among its neighbouring symbols, and
all these pairs are merged at the same time. Words without a pair to merge are done;
what is left of them is their number of tokens.
"""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loyalflow.llm.byte_pairs import STRETCH
from loyalflow.llm.text import encoded, null_ids, with_ids
from loyalflow.llm.vocabulary import byte_letters, read_vocabulary, vocabulary_path

#: Distinct stretches whose number of tokens a worker remembers.
REMEMBERED = 300_000
#: Tokens that fit a model's context.
LIMIT = 2048
#: Contractions, letters, single digits, and runs of other signs are words; white space goes.
WORD_SPLIT = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+")

_NO_RANK = np.iinfo(np.int64).max


class WordCounter:
    """Number of tokens of words and texts under one vocabulary file."""

    def __init__(self, path: str):
        content = read_vocabulary(path)
        vocabulary, end = content["model"]["vocab"], content["model"]["end_of_word_suffix"]
        self.size = len(vocabulary)
        self.inner, self.last = np.zeros(256, np.int64), np.zeros(256, np.int64)
        for letter, byte in byte_letters().items():
            self.inner[byte], self.last[byte] = vocabulary[letter], vocabulary[letter + end]
        merges = [(vocabulary[a] * self.size + vocabulary[b], rank, vocabulary[a + b]) for rank, (a, b) in enumerate(content["model"]["merges"])]
        self.pairs, self.ranks, self.merged = np.array(sorted(merges)).T
        self.special = re.compile("|".join(re.escape(t["content"]) for t in content["added_tokens"]))
        self.known: dict[str, int] = {}

    def _rank(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rank of each pair of symbols, and what it merges into."""
        pair = left * self.size + right
        at = np.minimum(np.searchsorted(self.pairs, pair), len(self.pairs) - 1)
        return np.where(self.pairs[at] == pair, self.ranks[at], _NO_RANK), self.merged[at]

    def word_tokens(self, words: list[str]) -> np.ndarray:
        """Tokens of each of the given non-empty words."""
        data = [w.encode() for w in words]
        length = np.array([len(d) for d in data], np.int64)
        raw = np.frombuffer(b"".join(data), np.uint8)
        symbols, word = self.inner[raw], np.repeat(np.arange(len(words)), length)
        ends = np.cumsum(length) - 1
        symbols[ends] = self.last[raw[ends]]
        tokens = length.copy()
        while len(symbols) > 1:
            rank, merged = self._rank(symbols[:-1], symbols[1:])
            rank[word[:-1] != word[1:]] = _NO_RANK
            start = np.flatnonzero(np.diff(word, prepend=-1))
            lowest = np.repeat(np.minimum.reduceat(np.append(rank, _NO_RANK), start), np.diff(np.append(start, len(word))))
            chosen = (rank == lowest[:-1]) & (rank != _NO_RANK)
            # In a run of equal symbols pairs overlap: every other one counts, from the left.
            at = np.flatnonzero(chosen)
            run = np.flatnonzero(np.diff(at, prepend=-2) != 1)
            at = at[(np.arange(len(at)) - np.repeat(run, np.diff(np.append(run, len(at))))) % 2 == 0]
            symbols[at] = merged[at]
            stay = lowest != _NO_RANK  # done words leave, and so do the right halves of merged pairs
            stay[at + 1] = False
            np.subtract.at(tokens, word[at], 1)
            symbols, word = symbols[stay], word[stay]
        return tokens

    def learn(self, stretches: set[str]) -> None:
        """Remember the token counts of all these stretches of text."""
        new = [s for s in stretches if s not in self.known]
        if len(self.known) + len(new) > REMEMBERED:
            self.known, new = {}, list(stretches)
        words = [WORD_SPLIT.findall(s) for s in new]
        distinct = list({w for own in words for w in own})
        tokens = dict(zip(distinct, self.word_tokens(distinct).tolist(), strict=True)) if distinct else {}
        self.known.update((s, sum(tokens[w] for w in own)) for s, own in zip(new, words, strict=True))

    def text_tokens(self, texts: list[str]) -> list[int]:
        """Tokens of each text; special strings in it count as one each."""
        parts = [[STRETCH.findall(_normal(p)) for p in self.special.split(t)] for t in texts]
        self.learn({s for own in parts for part in own for s in part})
        return [len(own) - 1 + sum(sum(map(self.known.__getitem__, part)) for part in own) for own in parts]


def _normal(text: str) -> str:
    """Composed characters in lower case, each by itself: a capital sigma never becomes a final one."""
    return unicodedata.normalize("NFC", text).replace("Σ", "σ").lower()


@lru_cache(maxsize=2)
def word_counter(path: str) -> WordCounter:
    return WordCounter(path)


def _count(batches: Iterator[pd.DataFrame], vocabulary: str | None) -> Iterator[pd.DataFrame]:
    counter = word_counter(vocabulary or vocabulary_path("word_bpe_49k.json"))
    for batch in batches:
        texts = batch["text"].fillna("").to_list()
        n_tokens = [n for first in range(0, len(texts), 500) for n in counter.text_tokens(texts[first : first + 500])]
        yield pd.DataFrame({"doc_id": batch["doc_id"], "n_bytes": [len(encoded(t)) for t in texts], "n_tokens": n_tokens})


def count_tokens(documents: DataFrame, vocabulary: str | None = None, limit: int = LIMIT) -> DataFrame:
    """``(doc_id, n_bytes, n_tokens, over_limit)`` for each row of ``documents(doc_id, text)``.

    A null or empty text has no bytes and no tokens. Other columns are ignored.
    """
    counted = with_ids(documents).mapInPandas(lambda batches: _count(batches, vocabulary), "doc_id long, n_bytes long, n_tokens long")
    return null_ids(counted).withColumn("over_limit", F.col("n_tokens") > limit)
