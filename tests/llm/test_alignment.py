"""Token alignment against both libraries applied to whole texts."""

from __future__ import annotations

import hashlib
import random
from collections import Counter

import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from loyalflow.llm import alignment
from loyalflow.llm.vocabulary import byte_letters, vocabulary_path


def tokens(text):
    """Ids and end offsets of both tokenizers' tokens; none if they don't give the text back."""
    a = Tokenizer.from_file(vocabulary_path("byte_bpe_50k.json"))
    a.encode_special_tokens = True
    b = sentencepiece.SentencePieceProcessor(model_file=vocabulary_path("piece_bpe_32k.model"))
    letters = byte_letters()
    own_a = [(i, bytes(letters[c] for c in a.id_to_token(i))) if a.id_to_token(i) != "<|endoftext|>" else (i, b"") for i in a.encode(" " + text, add_special_tokens=False).ids]
    own_b = [(i, bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode()) for i in b.encode(text)]
    if {b"".join(t for _, t in own) for own in (own_a, own_b)} != {(" " + text).encode()}:
        return [], []
    result = []
    for own in (own_a, own_b):
        end, ends = 0, []
        for i, data in own:
            ends.append((i, end, end := end + len(data)))
        result.append(ends)
    return result


def brute_force(rows):
    links, groups = {}, {}
    for key, text in rows:
        a, b = tokens(text) if text else ([], [])
        links[key] = [(i, j) for i, s, e in a for j, t, f in b if s < f and t < e]
        cuts = sorted({e for _, _, e in a} & {e for _, _, e in b})
        groups[key] = [
            "|".join(",".join(str(i) for i, _, e in own if low < e <= high) for own in (a, b)) for low, high in zip([0, *cuts], cuts, strict=False)
        ]
        links[key], groups[key] = (links[key], len(a), len(b)), groups[key]
    counts = Counter(pair for own, _, _ in links.values() for pair in own)
    best = Counter()
    for (_, j), n in counts.items():
        best[j] = max(best[j], n)
    return {
        key: (n_a, n_b, len(groups[key]), len(own), sum(counts[p] == best[p[1]] for p in own), sum(counts[p] for p in own),
              hashlib.sha256(";".join(groups[key]).encode()).hexdigest() if groups[key] else "")
        for key, (own, n_a, n_b) in links.items()
    }


def corpus():
    rng = random.Random(3)
    bits = ["a", "the", "Über", " ", "  ", "\n", "\t ", "\r\n", ",", "'s", "12", "漢字", "。", "\U0001f600", "é́", "\x85", "　", "<|endoftext|>", "<s>", "naïve", "/", "\x00"]
    texts = [None, "", " ", "   ", "\n", "x", " x ", "has a ▁ sign", "<0x41>"]
    texts += ["".join(rng.choice(bits) for _ in range(rng.randrange(1, 40))) for _ in range(60)]
    return list(enumerate(texts))


@pytest.mark.parametrize("size", [alignment.SLICE, 3])
def test_alignment_equals_the_libraries(spark, monkeypatch, size):
    monkeypatch.setattr(alignment, "SLICE", size)
    monkeypatch.setattr(alignment, "FAN", 3)
    rows = corpus()
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumns({"chunk": F.lit("x"), "links": F.lit(1)})
    got = {r.doc_id: (r.n_a, r.n_b, r.n_groups, r.n_links, r.n_best, r.count_sum, r.groups_sha256) for r in alignment.align_tokens(docs).collect()}
    assert got == brute_force(rows)


def test_fragments_join_in_any_order():
    own, rng = alignment.aligner(None, None), random.Random(4)
    for _, text in corpus()[1:]:
        text = " " + text
        cuts = sorted(rng.randrange(len(text) + 1) for _ in range(6))
        parts = [alignment.Fragment.of(text[a:b], own) for a, b in zip([0, *cuts], [*cuts, len(text)], strict=True)]
        while len(parts) > 1:
            k = rng.randrange(len(parts) - 1)
            parts[k : k + 2] = [parts[k].join(parts[k + 1], own)]
        assert parts[0].finished(own) == own.align(text)


def test_repeated_rows_and_long_text_without_spaces(spark, monkeypatch):
    monkeypatch.setattr(alignment, "SLICE", 1000)
    rows = [(1, "ab" * 3000), (1, "ab" * 3000), (None, "one two"), (2, " " * 5000)]
    got = sorted((r.doc_id or 0, r.n_a, r.n_links, r.count_sum) for r in alignment.align_tokens(spark.createDataFrame(rows, "doc_id long, text string")).collect())
    expected = brute_force(list(enumerate(t for _, t in rows)))
    assert got == sorted((i or 0, *(expected[k][c] for c in (0, 3, 5))) for k, (i, _) in enumerate(rows))
    assert alignment.align_tokens(spark.createDataFrame([], "doc_id long, text string")).count() == 0
