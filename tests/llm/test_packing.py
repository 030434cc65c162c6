"""Packing: every token stays, sequences stay within bounds and close to the lower bound."""

from __future__ import annotations

import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from loyalflow.llm import packing
from loyalflow.llm.vocabulary import vocabulary_path


def plain_ids(text):
    tokenizer = Tokenizer.from_file(vocabulary_path("byte_bpe_50k.json"))
    return [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]


@pytest.mark.parametrize("partition_pieces", [packing.PARTITION_PIECES, 60])
def test_packing_keeps_all_tokens(spark, monkeypatch, partition_pieces):
    monkeypatch.setattr(packing, "PARTITION_PIECES", partition_pieces)
    rng = random.Random(2)
    texts = [None, "", "a <|endoftext|> b", "x  \n\n  y\t", "no " * 2047, "no " * 2048, "one two " * 3000]
    texts += ["word " * rng.choice((rng.randrange(2000), rng.randrange(600))) for _ in range(300)]
    rows = [*enumerate(texts), (None, "no id"), (5, texts[5])]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 AS row", "2 AS part")
    pieces = packing.pack_documents(docs).toPandas()
    for doc_id in (*range(5), 6, 30):
        ids, own = plain_ids(texts[doc_id]), pieces[pieces["doc_id"] == doc_id].sort_values("piece")
        assert list(own["start"]) == [0, *np.cumsum(own["length"])[:-1]]
        assert own["length"].sum() == len(ids)
        assert list(own["ids_crc32"]) == [zlib.crc32(np.array(ids[a : a + n], "<u4").tobytes()) for a, n in zip(own["start"], own["length"], strict=True)]
    assert (pieces["doc_id"] == 5).sum() == 2 * len(packing.cut_lengths(len(plain_ids(texts[5]))))
    for _, sequence in pieces.sort_values("offset").groupby("sequence_id"):
        assert list(sequence["offset"]) == [0, *np.cumsum(sequence["length"])[:-1]]
        assert sequence["length"].sum() <= packing.CAPACITY
    assert pieces["sequence_id"].nunique() <= packing.least_sequences(pieces["length"].to_numpy()) + 2


def test_exchanges_go_on_while_they_save_sequences(spark, monkeypatch):
    monkeypatch.setattr(packing, "PARTITION_PIECES", 6)
    exchanges, pack = [], packing._packed
    monkeypatch.setattr(packing, "_packed", lambda pieces, n, exchange: exchanges.append(exchange) or pack(pieces, n, exchange))
    rng = random.Random(3)
    docs = spark.createDataFrame([(k, "no " * rng.randrange(300, 1300)) for k in range(2000)], "doc_id long, text string")
    pieces = packing.pack_documents(docs).toPandas()
    # The first is no exchange, and the last one saves nothing.
    assert len(exchanges) > 5 and pieces["sequence_id"].nunique() <= 1.12 * packing.least_sequences(pieces["length"].to_numpy())


def test_lower_bound_and_best_fit():
    assert packing.least_sequences(np.array([1100, 1100, 1100, 900, 3])) == 3
    assert packing.least_sequences(np.array([2048, 1])) == 2
    sequence, offset = packing.best_fit(np.array([1000, 48, 1048, 1000, 2000]))
    assert len(set(sequence)) == 3 and sequence[1] == sequence[4] and list(offset) == [1048, 2000, 0, 0, 0]


def test_tokens_equal_the_library_on_odd_texts():
    path = vocabulary_path("byte_bpe_50k.json")
    assert len(packing.token_ids("x" + " " * 2_000_000 + "y", path)) > 1000
    rng = random.Random(5)
    for _ in range(300):
        text = "".join(rng.choice(["a", "b1", " ", "  ", "\n", "\t", " ", "　", "é", "'s", "'LL", "!", "漢", "\U0001f600", "\x1f", "\x85"]) for _ in range(30))
        assert [*packing.token_ids(text, path), 0] == plain_ids(text)


def test_empty_table(spark):
    assert packing.pack_documents(spark.createDataFrame([], "doc_id long, text string")).count() == 0
