"""Byte-pair encoding as a streaming transducer, and decoding as a state machine.

Merges are applied in the order of the merge list, so later bytes can change an
earlier token only through a chain of merges of ever higher rank. The longest such
chain gives the list's sufficient lookahead: a token that ends that far before the
end of the bytes seen is final. A piece of any length is encoded in windows of a
fixed size; final tokens leave at once and the next window starts where they end.
"""

from __future__ import annotations

import codecs
import hashlib
import heapq
import re
from array import array
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache
from sys import getsizeof

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame

from loyalflow.llm.text import null_ids, with_ids
from loyalflow.llm.vocabulary import BYTE_SPLIT, byte_letters, read_vocabulary, vocabulary_path

#: Bytes that a window holds beyond the lookahead.
WINDOW = 4096
#: Memory for remembered results of each kind in a worker, in bytes, and the longest text worth remembering.
REMEMBERED_BYTES, LONGEST_REMEMBERED = 64 << 20, 200
#: Characters that are encoded at a time, up to the end of a stretch.
BLOCK = 1 << 16

#: White space as the tokenizers' patterns have it.
SPACES = " \t-\r" + "".join(map(chr, (0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000)))
#: No token crosses from other characters into white space, so texts are encoded by such stretches.
STRETCH = re.compile(f"[{SPACES}]*[^{SPACES}]+|[{SPACES}]+")
STRETCH_END = re.compile(f"[^{SPACES}](?=[{SPACES}])")

_CODED = "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string"


class Remembered(dict):
    """Results of a function by argument, forgotten all at once when they take too much memory."""

    def __init__(self, function: Callable):
        super().__init__()
        self.function = function
        self.room = REMEMBERED_BYTES

    def __missing__(self, key):
        value = self.function(key)
        if len(key) <= LONGEST_REMEMBERED:
            # An entry of the table itself takes about 100 bytes.
            self.room -= getsizeof(key) + getsizeof(value) + 100
            if self.room < 0:
                self.clear()
                self.room = REMEMBERED_BYTES
            self[key] = value
        return value


class BytePairs:
    """Encoder and decoder of one byte-level vocabulary file."""

    def __init__(self, path: str):
        content = read_vocabulary(path)
        vocabulary, letters = content["model"]["vocab"], byte_letters()
        self.special = {t["content"]: t["id"] for t in content["added_tokens"]}
        self.first = [0] * 256
        for letter, byte in letters.items():
            self.first[byte] = vocabulary[letter]
        self.merges = {(vocabulary[a], vocabulary[b]): (rank, vocabulary[a + b]) for rank, (a, b) in enumerate(content["model"]["merges"])}
        self.bytes_of = {i: bytes(letters[c] for c in token) for token, i in vocabulary.items() if token not in self.special}
        self.bytes_of |= {i: token.encode() for token, i in self.special.items()}
        self.lookahead = sufficient_lookahead(self.merges, {i: len(b) for i, b in self.bytes_of.items()})
        self._split = regex.compile(BYTE_SPLIT)
        self._specials = re.compile("(" + "|".join(map(re.escape, self.special)) + ")") if self.special else None
        self._pieces = Remembered(lambda piece: array("I", self.piece_ids(piece.encode())).tobytes())
        self._stretches = Remembered(lambda stretch: b"".join(map(self._pieces.__getitem__, self._split.findall(stretch))))

    def _merged(self, ids: list[int]) -> list[int]:
        """Apply all merges, lowest rank first and from left to right."""
        merges, n = self.merges, len(ids)
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        waiting = [(*merges[pair], k, pair) for k, pair in enumerate(zip(ids, ids[1:], strict=False)) if pair in merges]
        heapq.heapify(waiting)
        while waiting:
            _, merged, k, pair = heapq.heappop(waiting)
            other = after[k]
            if other >= n or (ids[k], ids[other]) != pair:
                continue
            ids[k], ids[other] = merged, -1
            after[k] = following = after[other]
            if following < n:
                before[following] = k
                if (pair := (merged, ids[following])) in merges:
                    heapq.heappush(waiting, (*merges[pair], k, pair))
            if (left := before[k]) >= 0 and (pair := (ids[left], merged)) in merges:
                heapq.heappush(waiting, (*merges[pair], left, pair))
        return [i for i in ids if i >= 0]

    def piece_ids(self, piece: bytes) -> Iterator[int]:
        """Tokens of one piece of text, each as soon as it is final."""
        start = 0
        while len(piece) - start > WINDOW + self.lookahead:
            end, final = start, start + WINDOW
            for token in self._merged([self.first[b] for b in piece[start : final + self.lookahead]]):
                end += len(self.bytes_of[token])
                if end > final:
                    break
                yield token
                start = end
        yield from self._merged([self.first[b] for b in piece[start:]])

    def encoded(self, text: str) -> Iterator[bytes]:
        """Token ids of a text as little-endian unsigned 32-bit integers, block by block; special strings are tokens."""
        for k, part in enumerate(self._specials.split(text) if self._specials else [text]):
            if k % 2:
                yield self.special[part].to_bytes(4, "little")
                continue
            start = 0
            while start < len(part):
                cut = STRETCH_END.search(part, start + BLOCK)
                end = cut.end() if cut else len(part)
                yield b"".join(map(self._stretches.__getitem__, STRETCH.findall(part, start, end)))
                start = end

    def encode(self, text: str) -> bytes:
        """All token ids of a text at once."""
        return b"".join(self.encoded(text))

    def decode(self, blocks: Iterable[bytes]) -> Iterator[str]:
        """The text of blocks of token ids, bit by bit: bytes of an unfinished character wait for the next ones."""
        decoder = codecs.getincrementaldecoder("utf-8")("replace")
        for block in blocks:
            yield decoder.decode(b"".join(map(self.bytes_of.__getitem__, np.frombuffer(block, "<u4").tolist())))
        yield decoder.decode(b"", final=True)


def sufficient_lookahead(merges: dict[tuple[int, int], tuple[int, int]], length: dict[int, int]) -> int:
    """How many bytes from a token's start on decide its fate.

    ``reach`` holds this for each token as far as the merges up to now go. Whether a
    token merges with the one after it depends on that one's fate under earlier merges.
    """
    reach = dict(length)
    for (left, right), (_, merged) in sorted(merges.items(), key=lambda m: m[1]):
        through = length[left] + reach[right]
        reach[merged] = max(reach[merged], reach[left], through)
        reach[left] = max(reach[left], through)
    return max(reach.values())


@lru_cache(maxsize=2)
def byte_pairs(path: str) -> BytePairs:
    return BytePairs(path)


def _digests(coder: BytePairs, text: str) -> tuple[int, str, str]:
    """Number of tokens, and the digests of the ids and of the text decoded from them; only a block of either is held."""
    coded, decoded, size = hashlib.sha256(), hashlib.sha256(), 0

    def seen() -> Iterator[bytes]:
        nonlocal size
        for block in coder.encoded(text):
            coded.update(block)
            size += len(block)
            yield block

    for part in coder.decode(seen()):
        decoded.update(part.encode())
    return size // 4, coded.hexdigest(), decoded.hexdigest()


def _code(batches: Iterator[pd.DataFrame], vocabulary: str | None) -> Iterator[pd.DataFrame]:
    coder = byte_pairs(vocabulary or vocabulary_path("byte_bpe_50k.json"))
    for batch in batches:
        rows = [_digests(coder, text or "") for text in batch["text"]]
        counts, coded, decoded = zip(*rows, strict=True) if rows else ((), (), ())
        yield pd.DataFrame({"doc_id": batch["doc_id"], "n_tokens": counts, "ids_sha256": coded, "decoded_sha256": decoded})


def encode_and_decode(documents: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """``(doc_id, n_tokens, ids_sha256, decoded_sha256)`` for each row of ``documents(doc_id, text)``.

    Texts are encoded with the byte-level ``vocabulary`` file and decoded again; the
    digests are those of the ids as 32-bit integers and of the decoded text. A null
    text counts as empty and has no tokens. Other columns are ignored.
    """
    return null_ids(with_ids(documents).mapInPandas(lambda batches: _code(batches, vocabulary), _CODED))


def _encode(batches: Iterator[pd.DataFrame], vocabulary: str | None) -> Iterator[pd.DataFrame]:
    coder = byte_pairs(vocabulary or vocabulary_path("byte_bpe_50k.json"))
    for batch in batches:
        yield pd.DataFrame({"doc_id": batch["doc_id"], "ids": [np.frombuffer(coder.encode(t or ""), "<u4").astype(np.int32) for t in batch["text"]]})


def encode_texts(documents: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """``(doc_id, ids)``: the tokens themselves, for use in further steps. Nulls as in ``encode_and_decode``."""
    return null_ids(with_ids(documents).mapInPandas(lambda batches: _encode(batches, vocabulary), "doc_id long, ids array<int>"))
