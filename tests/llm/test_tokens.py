"""Encoding, decoding and counting of tokens against the tokenizers library."""

from __future__ import annotations

import hashlib
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from loyalflow.llm import byte_pairs, token_counts
from loyalflow.llm.vocabulary import vocabulary_path

SIGNS = ["a", "b1", "The", "ing", " ", "  ", "\n", "\t", " ", "　", "é", "é", "'s", "'LL", "!", "...", "漢字", "\U0001f600", "\x1f", "\x85", "Σ", "İ", "ß",
         "<|endoftext|>", "<|startoftext|>", "000", "½"]


def odd_texts():
    rng = random.Random(5)
    texts = ["", "a" * 30000, " " * 9000 + "x", "ab" * 9000, "word " * 20000, "".join(rng.choice("etaoinshr") for _ in range(12000)), "漢" * 5000]
    return texts + ["".join(rng.choice(SIGNS) for _ in range(rng.randrange(40))) for _ in range(400)]


def test_ids_and_texts_equal_the_library():
    path = vocabulary_path("byte_bpe_50k.json")
    library, own = Tokenizer.from_file(path), byte_pairs.BytePairs(path)
    for text in odd_texts():
        ids = own.encode(text)
        expected = library.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(ids, "<u4").tolist() == expected, text[:80]
        assert "".join(own.decode([ids])) == library.decode(expected, skip_special_tokens=False)


def test_decoding_of_broken_characters():
    path = vocabulary_path("byte_bpe_50k.json")
    library, own = Tokenizer.from_file(path), byte_pairs.BytePairs(path)
    rng = np.random.default_rng(0)
    for _ in range(200):
        ids = rng.integers(0, 50257, 12)
        assert "".join(own.decode([ids[:5].astype("<u4").tobytes(), ids[5:].astype("<u4").tobytes()])) == library.decode(ids.tolist(), skip_special_tokens=False)


def test_small_blocks_and_little_memory_change_nothing(monkeypatch):
    path = vocabulary_path("byte_bpe_50k.json")
    whole = [byte_pairs.byte_pairs(path).encode(t) for t in odd_texts()]
    monkeypatch.setattr(byte_pairs, "BLOCK", 5)
    monkeypatch.setattr(byte_pairs, "REMEMBERED_BYTES", 2000)
    own = byte_pairs.BytePairs(path)
    for text, ids in zip(odd_texts(), whole, strict=True):
        assert own.encode(text) == ids
        assert byte_pairs._digests(own, text)[1] == hashlib.sha256(ids).hexdigest()
        assert sum(map(len, own._stretches)) < 2000


def test_small_windows_change_nothing(monkeypatch):
    own = byte_pairs.BytePairs(vocabulary_path("byte_bpe_50k.json"))
    rng = random.Random(1)
    for _ in range(20):
        piece = "".join(rng.choice(["th", "e", "in", "g", "aa", "tion", " "]) for _ in range(800)).encode()
        whole = own._merged([own.first[b] for b in piece])
        monkeypatch.setattr(byte_pairs, "WINDOW", 16)
        assert list(own.piece_ids(piece)) == whole


def test_counts_equal_the_library():
    path = vocabulary_path("word_bpe_49k.json")
    library, texts = Tokenizer.from_file(path), odd_texts()
    assert token_counts.WordCounter(path).text_tokens(texts) == [len(library.encode(t, add_special_tokens=False).ids) for t in texts]


@pytest.mark.parametrize("empty", [False, True])
def test_tables(spark, empty):
    rows = [] if empty else [(1, None), (2, ""), (None, "Some text"), (3, "é " * 3000), (3, "é " * 3000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "'x' AS n_tokens", "0 AS ids")
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    coded = {r.doc_id: r for r in byte_pairs.encode_and_decode(docs).collect()}
    assert {i: r.decoded_sha256 for i, r in coded.items()} == {i: digest(t or "") for i, t in rows}
    ids = {r.doc_id: len(r.ids) for r in byte_pairs.encode_texts(docs).collect()}
    assert ids == {i: r.n_tokens for i, r in coded.items()}
    counts = sorted(map(tuple, token_counts.count_tokens(docs).collect()), key=str)
    assert counts == ([] if empty else [(1, 0, 0, False), (2, 0, 0, False), (3, 9000, 3000, True), (3, 9000, 3000, True), (None, 9, 2, False)])
