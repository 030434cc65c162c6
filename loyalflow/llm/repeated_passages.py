"""Removal of passages that repeat text of an earlier document.

Compressed full-text indexes find the repeats: a wavelet matrix over each shard's
Burrows-Wheeler transform answers, by backward search, how far the words before any
position of a streamed text match text of the shard, and which documents hold them.

A shard holds the text around some anchors. An anchor is the run of ``ANCHOR`` words
with the smallest hash in a window of ``WINDOW`` words, so equal windows have equal
anchors and meet in one shard. Windows whose anchor occurs in one document only can't
repeat and are left out.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loyalflow.llm.exchange import QUESTION, answers, in_chunks, questions, totals
from loyalflow.llm.text import NO_ID, SPACE_PATTERN, Words, encoded, mix, n_grams, null_ids, split_words, with_ids

WINDOW, ANCHOR = 13, 6
#: Around an anchor in more documents than this, each window goes to a shard of its own choice.
COMMON = 2000

_NOWHERE = np.iinfo(np.int64).max
_TOLD = "chunk long, part int, values binary"
_PIECES = "shard int, chunk long, words array<long>, lengths array<int>, docs array<long>"
_FIRSTS = "chunk long, shard int, firsts array<long>"
_KEPT = "doc_id long, n_words long, n_removed long, kept_text string"


class Bits:
    """Packed bits that count the ones before any position."""

    def __init__(self, bits: np.ndarray):
        padded = np.zeros((len(bits) // 64 + 1) * 64, np.uint8)
        padded[: len(bits)] = bits
        self.words = np.packbits(padded, bitorder="little").view("<u8")
        self.before = np.concatenate([[0], np.cumsum(np.bitwise_count(self.words), dtype=np.int64)[:-1]])
        self.zeros = len(bits) - int(bits.sum())

    def ones(self, at: np.ndarray) -> np.ndarray:
        word, bit = at >> 6, (at & 63).astype(np.uint64)
        below = (np.uint64(1) << bit) - np.uint64(1)
        return self.before[word] + np.bitwise_count(self.words[word] & below)


class WordIndex:
    """Backward search for runs of up to ``depth`` words in a text of word numbers below ``size``.

    The text ends in 0, a number that is never searched for.
    """

    def __init__(self, text: np.ndarray, size: int, depth: int):
        self.order = _suffix_order(text, depth)
        transformed = text[self.order - 1]
        self.starts = np.concatenate([[0], np.cumsum(np.bincount(text, minlength=size))])
        self.levels: list[Bits] = []
        for shift in reversed(range(max(size - 1, 1).bit_length())):
            bits = (transformed >> shift) & 1
            self.levels.append(Bits(bits))
            transformed = np.concatenate([transformed[bits == 0], transformed[bits == 1]])
        self.origin = self._descend(np.arange(size), np.zeros(size, np.int64))

    def _descend(self, word: np.ndarray, at: np.ndarray) -> np.ndarray:
        for shift, level in zip(reversed(range(len(self.levels))), self.levels, strict=True):
            ones = level.ones(at)
            at = np.where((word >> shift) & 1, level.zeros + ones, at - ones)
        return at

    def extend(self, word: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ranges of suffixes that start with ``word`` and go on as those in the given ranges."""
        step = self.starts[word] - self.origin[word]
        return step + self._descend(word, low), step + self._descend(word, high)


def _suffix_order(text: np.ndarray, depth: int) -> np.ndarray:
    """Positions of the text, ordered by the ``depth`` or more words from there on."""
    rank, known = text.astype(np.int64), 1
    while True:
        following = np.concatenate([rank[known:] + 1, np.zeros(min(known, len(rank)), np.int64)])
        pair = rank * (len(text) + int(rank.max(initial=0)) + 2) + following
        order = np.argsort(pair, kind="stable")
        new = np.concatenate([[0], np.diff(pair[order]) != 0])
        rank = np.empty_like(rank)
        rank[order] = np.cumsum(new)
        known *= 2
        if known >= depth or (len(rank) and rank[order[-1]] == len(rank) - 1):
            return order


def matches(index: WordIndex, text: np.ndarray, ends: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Matching statistics: how many of the up to ``depth`` words before each end the index holds in a row, and their range."""
    low, high = np.zeros(len(ends), np.int64), np.full(len(ends), len(index.order))
    length, going = np.zeros(len(ends), np.int64), np.arange(len(ends))
    for k in range(1, depth + 1):
        going = going[ends[going] >= k]
        new_low, new_high = index.extend(text[ends[going] - k], low[going], high[going])
        found = new_low < new_high
        going = going[found]
        low[going], high[going], length[going] = new_low[found], new_high[found], k
    return length, low, high


class Windows(NamedTuple):
    """Every window of a batch of texts: its first word, its document's position, and its anchor's place and hash."""

    at: np.ndarray
    doc: np.ndarray
    place: np.ndarray
    anchor: np.ndarray


def _windows(words: Words) -> Windows:
    at, _ = n_grams(words, WINDOW)
    hashes = np.zeros(len(words.hash), np.uint64)
    spots, short = n_grams(words, ANCHOR)
    hashes[spots] = short
    anchor, place = hashes[at], at.copy()
    for k in range(1, WINDOW - ANCHOR + 1):
        other = hashes[at + k]
        less = other < anchor
        anchor, place = np.where(less, other, anchor), np.where(less, at + k, place)
    return Windows(at, words.doc[at], place, anchor)


def _anchors(key: tuple, docs: pd.DataFrame, n_parts: int) -> pd.DataFrame:
    """In how many documents of the chunk each anchor occurs."""
    windows = _windows(split_words(docs["text"]))
    order = np.lexsort((windows.doc, windows.anchor))
    anchor, doc = windows.anchor[order], windows.doc[order]
    first = np.ones(len(anchor), bool)
    first[1:] = (anchor[1:] != anchor[:-1]) | (doc[1:] != doc[:-1])
    keys, counts = np.unique(anchor[first], return_counts=True)
    return questions(key[0], keys, counts, n_parts)


def _spread(asked: pd.DataFrame) -> pd.DataFrame:
    _, sums, told = totals(asked)
    return pd.DataFrame({"chunk": asked["chunk"], "part": asked["part"], "values": told(sums)})


class Pieces(NamedTuple):
    """Stretches of text around shared anchors, ordered by shard, and the windows in them in the same order."""

    start: np.ndarray
    length: np.ndarray
    doc: np.ndarray
    shard: np.ndarray
    window: np.ndarray


def _pieces(words: Words, windows: Windows, told: pd.DataFrame, n_shards: int) -> Pieces:
    known = np.unique(windows.anchor)
    documents = answers(told)[np.searchsorted(known, windows.anchor)] if len(known) else np.zeros(0, np.uint64)
    shared = np.flatnonzero(documents > 1)
    at, place, common = windows.at[shared], windows.place[shared], documents[shared] > COMMON
    route = windows.anchor[shared].copy()
    _, whole = n_grams(words, WINDOW)
    route[common] = whole[shared[common]]
    new = np.ones(len(at), bool)
    new[1:] = (place[1:] != place[:-1]) | (at[1:] != at[:-1] + 1) | common[1:]
    first = np.flatnonzero(new)
    count = np.diff(np.append(first, len(at)))
    shard = (mix(route[first]) % np.uint64(n_shards)).astype(np.int64)
    order = np.argsort(shard, kind="stable")
    return Pieces(at[first][order], (count + WINDOW - 1)[order], windows.doc[shared][first][order], shard[order], shared[_ranges(first[order], count[order])])


def _ranges(start: np.ndarray, length: np.ndarray) -> np.ndarray:
    """All numbers from each start on, ``length`` of them, one range after the other."""
    before = np.cumsum(length) - length
    return np.arange(length.sum()) + np.repeat(start - before, length)


def _one_of_each(words: np.ndarray, length: np.ndarray, docs: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Which pieces are the first of their text, which of these each piece equals, and the smallest document of each."""
    start = np.cumsum(length) - length
    step = np.arange(len(words)) - np.repeat(start, length)
    whole = np.add.reduceat(mix(words.view(np.uint64) + mix(step.astype(np.uint64) + np.uint64(1))), start) if len(start) else np.zeros(0, np.uint64)
    _, first, same = np.unique(whole, return_index=True, return_inverse=True)
    smallest = np.full(len(first), _NOWHERE)
    np.minimum.at(smallest, same, docs)
    return first, same, smallest


def _send(key: tuple, docs: pd.DataFrame, told: pd.DataFrame, n_shards: int) -> pd.DataFrame:
    """The chunk's pieces for each shard, equal ones once with their smallest document."""
    words = split_words(docs["text"])
    pieces = _pieces(words, _windows(words), told, n_shards)
    ids = docs["doc_id"].replace(NO_ID, _NOWHERE).to_numpy()
    rows = []
    for shard, start, length, doc in _by_shard(pieces):
        text = words.hash[_ranges(start, length)].view(np.int64)
        first, _, smallest = _one_of_each(text, length, ids[doc])
        rows.append((shard, key[0], words.hash[_ranges(start[first], length[first])].view(np.int64), length[first], smallest))
    return pd.DataFrame(rows, columns=["shard", "chunk", "words", "lengths", "docs"])


def _by_shard(pieces: Pieces):
    shards, begin = np.unique(pieces.shard, return_index=True)
    for shard, a, b in zip(shards, begin, [*begin[1:], len(pieces.shard)], strict=True):
        yield int(shard), pieces.start[a:b], pieces.length[a:b], pieces.doc[a:b]


def first_holders(words: np.ndarray, length: np.ndarray, docs: np.ndarray) -> np.ndarray:
    """For each window of the given pieces, the smallest document that holds it in any of them."""
    distinct, text = np.unique(words, return_inverse=True)
    # Number 0 closes every piece, so that no match runs from one piece into the next.
    text = np.insert(text + 1, np.cumsum(length), 0)
    index = WordIndex(text, len(distinct) + 1, WINDOW)
    piece = np.repeat(np.arange(len(length)), length + 1)
    start = np.cumsum(length + 1) - (length + 1)
    ends = _ranges(start + WINDOW, length - WINDOW + 1)
    found, low, high = matches(index, text, ends, WINDOW)
    assert (found == WINDOW).all()
    holders = np.append(docs[piece[index.order]], _NOWHERE)
    low, one, same = np.unique(low, return_index=True, return_inverse=True)
    return np.minimum.reduceat(holders, np.stack([low, high[one]], 1).reshape(-1))[::2][same]


def _search(sent: pd.DataFrame) -> pd.DataFrame:
    """Index the shard's pieces, stream them through it and answer each chunk, window by window."""
    words, length, docs = (np.concatenate(sent[c].to_list()) for c in ("words", "lengths", "docs"))
    length = length.astype(np.int64)
    first, same, smallest = _one_of_each(words, length, docs)
    start = np.cumsum(length) - length
    firsts = first_holders(words[_ranges(start[first], length[first])], length[first], smallest)
    windows = length[first] - WINDOW + 1
    begin = np.cumsum(windows) - windows
    cuts = np.cumsum([len(x) for x in sent["lengths"]])[:-1]
    told = [firsts[_ranges(begin[p], windows[p])] for p in np.split(same, cuts)]
    return pd.DataFrame({"chunk": sent["chunk"], "shard": sent["shard"], "firsts": told})


def _remove(key: tuple, docs: pd.DataFrame, told: pd.DataFrame, n_shards: int) -> pd.DataFrame:
    """Drop the words of all windows that an earlier document holds."""
    words = split_words(docs["text"])
    windows = _windows(words)
    pieces = _pieces(words, windows, told[told["part"].notna()], n_shards)
    ids = docs["doc_id"].to_numpy()
    holder = np.full(len(windows.at), _NOWHERE)
    firsts = told[told["shard"].notna()].set_index("shard")["firsts"]
    done = 0
    for shard, start, length, _ in _by_shard(pieces):
        first, same, _ = _one_of_each(words.hash[_ranges(start, length)].view(np.int64), length, np.zeros(len(length), np.int64))
        count = length - WINDOW + 1
        begin = np.cumsum(count[first]) - count[first]
        holder[pieces.window[done : done + count.sum()]] = firsts[shard][_ranges(begin[same], count)]
        done += count.sum()
    repeated = windows.at[holder < ids[windows.doc]]
    covered = np.zeros(len(words.hash) + 1, np.int64)
    np.add.at(covered, repeated, 1)
    np.add.at(covered, repeated + WINDOW, -1)
    gone = np.cumsum(covered)[:-1] > 0
    n_words, n_removed = (np.bincount(d, minlength=len(docs)) for d in (words.doc, words.doc[gone]))
    kept, begins = docs["text"].to_list(), np.cumsum([1, *(len(encoded(t)) + 1 for t in docs["text"])])
    cuts = np.cumsum([0, *n_words])
    for at in np.flatnonzero(n_removed):
        own = np.diff(np.concatenate([[0], gone[cuts[at] : cuts[at + 1]].astype(np.int8), [0]]))
        runs = np.column_stack([np.flatnonzero(own > 0), np.flatnonzero(own < 0) - 1]) + cuts[at]
        edges = [begins[at], *(e for first, last in runs for e in (words.start[first], words.end[last])), begins[at + 1] - 1]
        kept[at] = b"".join(words.data[a:b] for a, b in zip(edges[::2], edges[1::2], strict=True)).decode()
    return pd.DataFrame({"doc_id": docs["doc_id"], "n_words": n_words, "n_removed": n_removed, "kept_text": kept})


def remove_repeated_passages(documents: DataFrame) -> DataFrame:
    """``(doc_id, n_words, n_removed, kept_text)`` for each row of ``documents(doc_id, text)``.

    Every word is removed that lies in a run of 13 words which also starts in a
    document with a smaller id; all runs are judged on the input. White space goes only
    between removed words, so what is left keeps its lines. A null text has no words and
    stays null. Rows that share an id never remove each other's text; a row without an id
    removes nothing and loses nothing. Other columns are ignored.
    """
    docs, n = in_chunks(with_ids(documents))
    spread = (
        docs.groupBy("chunk").applyInPandas(lambda key, rows: _anchors(key, rows, n), QUESTION)
        .groupBy("part").applyInPandas(_spread, _TOLD)
    )
    firsts = (
        docs.groupBy("chunk").cogroup(spread.groupBy("chunk"))
        .applyInPandas(lambda key, rows, told: _send(key, rows, told, n), _PIECES)
        .groupBy("shard").applyInPandas(_search, _FIRSTS)
    )
    told = spread.unionByName(firsts, allowMissingColumns=True)
    return null_ids(docs.groupBy("chunk").cogroup(told.groupBy("chunk")).applyInPandas(lambda key, rows, told: _remove(key, rows, told, n), _KEPT))


def kept_digests(documents: DataFrame) -> DataFrame:
    """The result of removal with a SHA-256 digest in place of each text, that of its words joined by single spaces."""
    words = F.array_join(F.array_remove(F.split(F.coalesce("kept_text", F.lit("")), SPACE_PATTERN), ""), " ")
    return remove_repeated_passages(documents).select("doc_id", "n_words", "n_removed", F.sha2(F.encode(words, "UTF-8"), 256).alias("kept_sha256"))


def without_repeated_passages(documents: DataFrame) -> DataFrame:
    """``documents`` with all their columns, repeated passages cut out of ``text``.

    Texts that lose nothing, null and empty ones included, stay as they are, and so do rows
    without an id. A document that loses its last word is dropped. Of several rows with one
    id, all take the text of the same one.
    """
    left = "left"
    while left in documents.columns:
        left += "_"
    cut = remove_repeated_passages(documents).where("n_removed > 0").dropDuplicates(["doc_id"])
    cut = cut.select("doc_id", F.struct((F.col("n_removed") < F.col("n_words")).alias("any"), F.col("kept_text").alias("text")).alias(left))
    joined = documents.join(cut, on="doc_id", how="left").where(F.coalesce(F.col(left)["any"], F.lit(True)))
    return joined.withColumn("text", F.coalesce(F.col(left)["text"], "text")).select(documents.columns)
