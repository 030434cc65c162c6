"""Words of many documents as numpy arrays.

A word is a maximal run of bytes outside the ASCII white space (space and 0x09 to
0x0D). Words are represented by 64-bit hashes of their UTF-8 bytes, computed for
all words of a batch at once.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Stands for a null id in pandas, whose integer columns hold no nulls.
NO_ID = -(1 << 63)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
SPACE_PATTERN = r"[\x20\x09-\x0D]+"

_IS_SPACE = np.zeros(256, bool)
_IS_SPACE[[0x20, *range(0x09, 0x0E)]] = True
#: Keeps the first n of eight little-endian bytes.
_FIRST_BYTES = np.array([(1 << (8 * n)) - 1 for n in range(9)], np.uint64)


def with_ids(documents: DataFrame, **columns: Column) -> DataFrame:
    """``doc_id``, ``text`` and the given columns of ``documents``, with ``NO_ID`` for null ids."""
    doc_id = F.coalesce(documents["doc_id"].cast("long"), F.lit(NO_ID))
    return documents.select(doc_id.alias("doc_id"), documents["text"], *(c.alias(n) for n, c in columns.items()))


def null_ids(result: DataFrame) -> DataFrame:
    """``result`` with null ids again where ``with_ids`` put a number."""
    return result.withColumn("doc_id", F.nullif("doc_id", F.lit(NO_ID)))


class Words(NamedTuple):
    """Words of a batch of texts, in order: the text's position, the hash, and the byte span in ``data``."""

    doc: np.ndarray
    hash: np.ndarray
    start: np.ndarray
    end: np.ndarray
    data: bytes


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers so that every input bit reaches every output bit."""
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def chain(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Hash of a sequence that ends in ``right``, from the hash of what precedes it."""
    return mix(left * np.uint64(0x9E3779B97F4A7C15) + right)


def encoded(text: str | None) -> bytes:
    """UTF-8 bytes of a text; none for a null."""
    return b"" if text is None else text.encode("utf-8", "replace")


def split_words(texts: Sequence[str | None], lower: bool = False, separators: np.ndarray = _IS_SPACE) -> Words:
    """All words of ``texts``; a null text has none. ``lower`` folds A-Z only.

    ``separators`` marks the bytes that part words, of which a space has to be one.
    """
    parts = [encoded(t) for t in texts]
    data = b" ".join([b"", *parts, b" " * 8])
    data = data.lower() if lower else data
    raw = np.frombuffer(data, np.uint8)
    space = separators[raw]
    edges = np.flatnonzero(space[1:] != space[:-1]) + 1
    start, end = edges[::2], edges[1::2]
    begins = np.cumsum([1, *(len(p) + 1 for p in parts)])
    doc = np.searchsorted(begins, start, "right") - 1
    eights = np.lib.stride_tricks.as_strided(raw[:8].view("<u8"), (len(raw) - 7,), (1,))
    length = end - start
    hashes = mix((eights[start] & _FIRST_BYTES[np.minimum(length, 8)]) + length.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    more, at = np.flatnonzero(length > 8), 8
    while len(more):
        left = length[more] - at
        hashes[more] = chain(hashes[more], eights[start[more] + at] & _FIRST_BYTES[np.minimum(left, 8)])
        at += 8
        more = more[left > 8]
    return Words(doc, hashes, start, end, data)


def n_grams(words: Words, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Start position and hash of every run of ``n`` words that lies within one text."""
    count = max(len(words.hash) - n + 1, 0)
    hashes = words.hash[:count]
    for k in range(1, n):
        hashes = chain(hashes, words.hash[k : k + count])
    at = np.flatnonzero(words.doc[:count] == words.doc[n - 1 : n - 1 + count])
    return at, hashes[at]
