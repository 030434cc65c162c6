"""Totals over a whole corpus, asked for by bounded chunks of documents.

Corpus-wide values (how often an n-gram occurs, in how many documents) don't fit in
one place. Each chunk of documents therefore sends its distinct keys, dealt out by
key range; the task that holds a range combines what all chunks sent and answers
each chunk with one value for each key it sent. Keys are distinct within a chunk, so
a frequent key costs a row's part in each chunk, not one for each occurrence.
"""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Text bytes of a chunk, which one task holds at a time. A longer document is a chunk by itself.
CHUNK_BYTES = 12 << 20

QUESTION = "part int, chunk long, keys binary, values binary"


def in_chunks(documents: DataFrame, size: int | None = None) -> tuple[DataFrame, int]:
    """``documents`` with a column ``chunk``, dealt out by it, and the number of chunks.

    ``size`` is how many bytes of text they stand for; by default those of column ``text``.
    """
    if size is None:
        size = documents.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    least = int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    n = max(math.ceil(size / CHUNK_BYTES), least)
    return documents.withColumn("chunk", F.pmod(F.xxhash64("doc_id"), F.lit(n))).repartition(n, "chunk"), n


def pack(values: np.ndarray) -> bytes:
    """64-bit values by byte position, which compresses sorted or small ones well."""
    return np.ascontiguousarray(values.astype("<u8").view(np.uint8).reshape(-1, 8).T).tobytes()


def unpack(data: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(8, -1).T).view("<u8").reshape(-1)


def dealt(keys: np.ndarray, n_parts: int) -> list[slice]:
    """Where each of ``n_parts`` equal ranges of 64-bit keys lies among sorted ``keys``."""
    bounds = np.array([(k << 64) // n_parts for k in range(1, n_parts)], np.uint64)
    cuts = [0, *np.searchsorted(keys, bounds), len(keys)]
    return [slice(a, b) for a, b in zip(cuts, cuts[1:], strict=False)]


def questions(chunk: int, keys: np.ndarray, values: np.ndarray, n_parts: int) -> pd.DataFrame:
    """Rows that ask for the totals of sorted distinct ``keys`` and bring this chunk's own ``values``."""
    rows = [(part, chunk, pack(keys[s]), pack(values[s])) for part, s in enumerate(dealt(keys, n_parts)) if s.start < s.stop]
    return pd.DataFrame(rows, columns=["part", "chunk", "keys", "values"])


def totals(asked: pd.DataFrame) -> tuple[np.ndarray, np.ndarray, Callable[[np.ndarray], list[bytes]]]:
    """For one key range: distinct keys, the sums of their values, and a function that gives each asking row its values."""
    keys = [unpack(x) for x in asked["keys"]]
    distinct, place = np.unique(np.concatenate(keys), return_inverse=True)
    sums = np.zeros(len(distinct), np.uint64)
    np.add.at(sums, place, np.concatenate([unpack(x) for x in asked["values"]]))
    cuts = np.cumsum([len(k) for k in keys])[:-1]
    return distinct, sums, lambda values: [pack(values[p]) for p in np.split(place, cuts)]


def answers(told: pd.DataFrame) -> np.ndarray:
    """The values for a chunk's sorted keys, from the rows of all key ranges."""
    if told.empty:
        return np.zeros(0, np.uint64)
    return np.concatenate([unpack(x) for x in told.sort_values("part")["values"]])
