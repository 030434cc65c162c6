"""Packing of tokenized documents into training sequences of bounded length.

Documents are dealt into partitions and packed there by best fit in decreasing
length. A lower bound from dual feasible functions certifies a partition whose
number of sequences can't be lowered. The other partitions hand in the documents of
their sequences with gaps; these are dealt anew among fewer partitions and packed
again, as long as that saves sequences. Only lengths move; tokens are computed once.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator
from itertools import count

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loyalflow.llm.byte_pairs import byte_pairs
from loyalflow.llm.text import null_ids, with_ids
from loyalflow.llm.vocabulary import byte_encoding, vocabulary_path
from loyalflow.sources.sinks import shared_root

CAPACITY = 2048
#: Pieces that one task packs at a time.
PARTITION_PIECES = 100_000

_CUT = "doc_id long, piece int, start long, length long, ids_crc32 long"
_PACKED = "row long, length long, sequence_id long, offset long, settled boolean"


def cut_lengths(n_tokens: int) -> list[int]:
    """Lengths of a document's pieces: all full but the first, which takes the rest."""
    n = max(math.ceil(n_tokens / CAPACITY), 1)
    return [n_tokens - (n - 1) * CAPACITY] + [CAPACITY] * (n - 1)


def token_ids(text: str, path: str) -> np.ndarray:
    """Tokens of a text. The library gives up on endless white space, which the streaming encoder takes."""
    try:
        return byte_encoding(path).encode_to_numpy(text, allowed_special="all")
    except ValueError:
        return np.frombuffer(byte_pairs(path).encode(text), "<u4")


def _cut(batches: Iterator[pd.DataFrame], vocabulary: str | None) -> Iterator[pd.DataFrame]:
    path = vocabulary or vocabulary_path("byte_bpe_50k.json")
    for batch in batches:
        rows = []
        for doc_id, text in zip(batch["doc_id"], batch["text"], strict=True):
            ids = np.append(token_ids(text or "", path), 0).astype("<u4")
            start = 0
            for piece, length in enumerate(cut_lengths(len(ids))):
                rows.append((doc_id, piece, start, length, zlib.crc32(ids[start : start + length].tobytes())))
                start += length
        yield pd.DataFrame(rows, columns=["doc_id", "piece", "start", "length", "ids_crc32"])


def least_sequences(lengths: np.ndarray) -> int:
    """A lower bound on the sequences that ``lengths`` need.

    For each threshold k, pieces over CAPACITY - k count as full, those under k as
    nothing and others as they are: no sequence can hold more than its capacity then.
    """
    by_length = np.bincount(lengths, minlength=CAPACITY + 1)
    pieces, tokens = (np.concatenate([[0], np.cumsum(x)]) for x in (by_length, by_length * np.arange(CAPACITY + 1)))
    k = np.arange(CAPACITY // 2 + 1)
    full = pieces[-1] - pieces[CAPACITY - k + 1]
    between = tokens[CAPACITY - k + 1] - tokens[k]
    return int((full + -(-between // CAPACITY)).max())


def best_fit(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sequence and offset of each piece: longest first, each into the fullest sequence that still takes it."""
    sequence, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    with_room: list[list[int]] = [[] for _ in range(CAPACITY + 1)]
    rooms, n = 0, 0  # bit r of rooms: some sequence has room for exactly r tokens
    for at in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[at])
        fitting = rooms >> length
        if fitting:
            room = length + (fitting & -fitting).bit_length() - 1
            chosen = with_room[room].pop()
            if not with_room[room]:
                rooms ^= 1 << room
        else:
            room, chosen, n = CAPACITY, n, n + 1
        sequence[at], offset[at] = chosen, CAPACITY - room
        left = room - length
        if left:
            with_room[left].append(chosen)
            rooms |= 1 << left
    return sequence, offset


def _pack(key: tuple, pieces: pd.DataFrame, exchange: int) -> pd.DataFrame:
    lengths = pieces["length"].to_numpy(np.int64)
    sequence, offset = best_fit(lengths)
    filled = np.bincount(sequence, lengths)
    settled = (filled == CAPACITY) | (len(filled) == least_sequences(lengths))
    # Even certified partitions hand in their emptiest sequence: two of them may make one.
    settled[np.argmin(filled)] = filled.min() == CAPACITY
    first = (exchange << 44) + (key[0] << 17)
    return pd.DataFrame({"row": pieces["row"], "length": lengths, "sequence_id": first + sequence, "offset": offset, "settled": settled[sequence]})


def _packed(pieces: DataFrame, n_pieces: int, exchange: int) -> DataFrame:
    n = max(1, math.ceil(n_pieces / PARTITION_PIECES))
    part = F.pmod(F.xxhash64("row", F.lit(exchange)), F.lit(n))
    return pieces.select("row", "length", part.alias("part")).groupBy("part").applyInPandas(lambda key, rows: _pack(key, rows, exchange), _PACKED).checkpoint()


def pack_documents(documents: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """``(doc_id, piece, start, length, ids_crc32, sequence_id, offset)`` for each piece of ``documents(doc_id, text)``.

    A document's tokens are those of the byte-level ``vocabulary`` file and a closing
    0, so a null or empty text has one token. Longer documents than a sequence are
    cut. Repeated rows are packed as often as they occur; other columns are ignored.
    """
    shared_root(documents.sparkSession)
    cut = with_ids(documents).mapInPandas(lambda batches: _cut(batches, vocabulary), _CUT)
    pieces = null_ids(cut).withColumn("row", F.monotonically_increasing_id()).checkpoint()
    placed = _packed(pieces, pieces.count(), 0)
    done = placed.where("settled")
    left = placed.where("not settled")
    # Every exchange but the last saves a sequence, so this ends.
    for exchange in count(1):
        n_pieces, before = left.agg(F.count(F.lit(1)), F.count_distinct("sequence_id")).first()
        if before < 2:
            break
        again = _packed(left, n_pieces, exchange)
        if again.agg(F.count_distinct("sequence_id")).first()[0] >= before:
            break
        done, left = done.union(again.where("settled")), again.where("not settled")
    return pieces.join(done.union(left).select("row", "sequence_id", "offset"), on="row").drop("row")
