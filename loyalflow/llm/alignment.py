"""Alignment of the tokens of two tokenizers over the same text.

Both tokenizers end a token where a space follows another character, so such places
part a text into stretches that can be encoded by themselves. Any slice of a text is
therefore a fragment: an open start up to the first such place, closed groups of
tokens, and an open end. Fragments join associatively, as an open end and the open
start after it form text that closes in turn. Very long documents are cut into slices
that tasks encode side by side, and joined by a tree of such steps. How often two
tokens meet is counted over the whole corpus.
"""

from __future__ import annotations

import hashlib
import math
import re
import sys
from array import array
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pandas as pd
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from loyalflow.llm.byte_pairs import SPACES
from loyalflow.llm.exchange import in_chunks
from loyalflow.llm.text import null_ids, with_ids
from loyalflow.llm.vocabulary import byte_encoding, vocabulary_path
from loyalflow.sources.sinks import shared_root

#: Characters of a slice of a long document, and fragments that one step joins.
SLICE, FAN = 1 << 16, 8
#: Half the memory for stretches that a worker remembers, and the longest that it keeps.
REMEMBERED_BYTES, LONGEST_REMEMBERED = 96 << 20, 200

_OTHER = SPACES.replace(" ", "")
#: Text from one place where a space follows another character to the next.
STRETCH = re.compile(rf"[{SPACES}]*[^{SPACES}]+(?:[{_OTHER}][{SPACES}]*[^{SPACES}]+)*(?:[{_OTHER}][{SPACES}]*\Z)?|[{SPACES}]+")

_FRAGMENT = "doc_id long, hash long, k long, head string, groups binary, links binary, n_a long, n_b long, n_groups long, tail string, faithful boolean"
_ALIGNED = "doc_id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, links binary"
_RESULT = "doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups_sha256 string"


class Groups(NamedTuple):
    """Aligned text: its groups written out, a pair of tokens for every overlap, and counts; ``faithful`` if both give the text back."""

    text: bytes = b""
    links: bytes = b""
    n_a: int = 0
    n_b: int = 0
    n_groups: int = 0
    faithful: bool = True


def concatenated(parts: list[Groups]) -> Groups:
    parts = [p for p in parts if p.n_groups or not p.faithful]
    if not parts:
        return Groups()
    text, links, n_a, n_b, n_groups, faithful = zip(*parts, strict=True)
    return Groups(b";".join(text), b"".join(links), sum(n_a), sum(n_b), sum(n_groups), all(faithful))


class Aligner(dict):
    """Groups by stretch of text, for a byte-level vocabulary (A) and a sentencepiece model (B)."""

    def __init__(self, path_a: str, path_b: str):
        super().__init__()
        self.a, self.path_a, self.b = byte_encoding(path_a), path_a, sentencepiece.SentencePieceProcessor(model_file=path_b)
        pieces = [(i, self.b.id_to_piece(i)) for i in range(self.b.get_piece_size())]
        self.bytes_b = [bytes([int(p[3:5], 16)]) if self.b.is_byte(i) else p.replace("▁", " ").encode() for i, p in pieces]
        self.length_a = [len(self.a.decode_single_token_bytes(i)) for i in range(self.a.n_vocab)]
        self.length_b = list(map(len, self.bytes_b))
        self.space = self.b.piece_to_id("▁")
        # What was used since the memory was last full is kept, and of the rest what was used in the time before.
        self.older: dict[str, Groups] = {}
        self.room = REMEMBERED_BYTES

    def _ids_a(self, text: str) -> list[int]:
        try:
            return self.a.encode_ordinary(text)
        except ValueError:  # endless white space, which the other library takes
            tokenizer = Tokenizer.from_file(self.path_a)
            tokenizer.encode_special_tokens = True
            return tokenizer.encode(text, add_special_tokens=False).ids

    def _aligned(self, stretch: str) -> Groups:
        # The model puts a space before every text, in place of the stretch's own.
        a, b = self._ids_a(stretch), self.b.encode(stretch[1:]) or [self.space]
        if b"".join(map(self.bytes_b.__getitem__, b)) != stretch.encode():
            return Groups(faithful=False)
        groups, links, i, j, first_a, first_b = [], array("I"), 0, 0, 0, 0
        lead = self.length_a[a[0]] - self.length_b[b[0]]  # bytes from the end of B's token to that of A's
        while True:
            links.append(a[i] << 16 | b[j])
            if lead < 0:
                i += 1
                lead += self.length_a[a[i]]
            elif lead > 0:
                j += 1
                lead -= self.length_b[b[j]]
            else:
                i, j = i + 1, j + 1
                groups.append(f"{','.join(map(str, a[first_a:i]))}|{','.join(map(str, b[first_b:j]))}")
                if i == len(a):
                    return Groups(";".join(groups).encode(), links.tobytes(), i, j, len(groups))
                first_a, first_b = i, j
                lead = self.length_a[a[i]] - self.length_b[b[j]]

    def __missing__(self, stretch: str) -> Groups:
        value = self.older.get(stretch) or self._aligned(stretch)
        if len(stretch) <= LONGEST_REMEMBERED:
            self.room -= sys.getsizeof(stretch) + sys.getsizeof(value.text) + sys.getsizeof(value.links) + 250
            if self.room < 0:
                self.older = dict(self)
                self.clear()
                self.room = REMEMBERED_BYTES
            self[stretch] = value
        return value

    def align(self, text: str) -> Groups:
        """Groups of a text that starts with a space, at a place where both tokenizers start a token."""
        return concatenated(list(map(self.__getitem__, STRETCH.findall(text))))


class Fragment(NamedTuple):
    """A slice of text: an open start, what is aligned, and an open end. Without a place to close (None), all of it is start."""

    head: str
    closed: Groups | None
    tail: str

    @classmethod
    def of(cls, text: str, aligner: Aligner) -> Fragment:
        stretches = STRETCH.findall(text)
        # A slice may begin or end inside white space, whose stretch can't be told yet.
        if len(stretches) < 2:
            return cls(text, None, "")
        return cls(stretches[0], concatenated([aligner[s] for s in stretches[1:-1]]), stretches[-1])

    def join(self, other: Fragment, aligner: Aligner) -> Fragment:
        if self.closed is None:
            middle = Fragment.of(self.head + other.head, aligner)
            if other.closed is None:
                return middle
            closed = [other.closed] if middle.closed is None else [middle.closed, aligner.align(middle.tail), other.closed]
            return Fragment(middle.head, concatenated(closed), other.tail)
        if other.closed is None:
            stretches = STRETCH.findall(self.tail + other.head)
            return Fragment(self.head, concatenated([self.closed, *(aligner[s] for s in stretches[:-1])]), stretches[-1] if stretches else "")
        return Fragment(self.head, concatenated([self.closed, aligner.align(self.tail + other.head), other.closed]), other.tail)

    def finished(self, aligner: Aligner) -> Groups:
        """Groups of a whole document."""
        return concatenated([aligner.align(self.head), self.closed or Groups(), aligner.align(self.tail)])


@lru_cache(maxsize=1)
def aligner(path_a: str | None, path_b: str | None) -> Aligner:
    return Aligner(path_a or vocabulary_path("byte_bpe_50k.json"), path_b or vocabulary_path("piece_bpe_32k.model"))


def _row(doc_id: int, groups: Groups) -> tuple:
    if not groups.faithful or not groups.n_groups:
        return doc_id, 0, 0, 0, 0, "", b""
    return doc_id, groups.n_a, groups.n_b, groups.n_groups, len(groups.links) // 4, hashlib.sha256(groups.text).hexdigest(), groups.links


def _table(rows: list[tuple], schema: str) -> pd.DataFrame:
    return pd.DataFrame(rows, columns=[c.split()[0] for c in schema.split(", ")])


def _align(batches: Iterator[pd.DataFrame], paths: tuple) -> Iterator[pd.DataFrame]:
    own = aligner(*paths)
    for batch in batches:
        for first in range(0, len(batch), 1024):
            part = batch.iloc[first : first + 1024]
            yield _table([_row(i, own.align(" " + t) if t else Groups()) for i, t in zip(part["doc_id"], part["text"], strict=True)], _ALIGNED)


def _slices(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for doc_id, hashed, text in zip(batch["doc_id"], batch["hash"], batch["text"], strict=True):
            text = " " + text
            for k in range(math.ceil(len(text) / SLICE)):
                yield pd.DataFrame({"doc_id": [doc_id], "hash": [hashed], "k": [k], "text": [text[k * SLICE : (k + 1) * SLICE]]})


def _fragment_row(doc_id: int, hashed: int, k: int, fragment: Fragment) -> tuple:
    closed = fragment.closed
    groups = (None, *Groups()[1:]) if closed is None else closed
    return doc_id, hashed, k, fragment.head, *groups[:-1], fragment.tail, groups[-1]


def _fragments(batches: Iterator[pd.DataFrame], paths: tuple) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for doc_id, hashed, k, text in batch.itertuples(index=False):
            yield _table([_fragment_row(doc_id, hashed, k, Fragment.of(text, aligner(*paths)))], _FRAGMENT)


def _joined(rows: pd.DataFrame, paths: tuple) -> Fragment:
    result = Fragment("", None, "")
    for r in rows.sort_values("k").itertuples(index=False):
        closed = None if r.groups is None else Groups(r.groups, r.links, r.n_a, r.n_b, r.n_groups, r.faithful)
        result = result.join(Fragment(r.head, closed, r.tail), aligner(*paths))
    return result


def _align_long(docs: DataFrame, paths: tuple, most_slices: int) -> DataFrame:
    """Documents of many slices: tasks encode the slices, and steps over ``FAN`` neighbours join them. Equal rows are aligned once."""
    once = docs.groupBy("doc_id", "text").agg(F.count(F.lit(1)).alias("copies")).withColumn("hash", F.xxhash64("text"))
    slices = once.select("doc_id", "hash", "text").mapInPandas(_slices, "doc_id long, hash long, k long, text string")
    parts = slices.repartition("doc_id", "hash", "k").mapInPandas(lambda b: _fragments(b, paths), _FRAGMENT)
    while most_slices > FAN:
        step = lambda key, rows: _table([_fragment_row(*key, _joined(rows, paths))], _FRAGMENT)
        parts = parts.groupBy("doc_id", "hash", F.floor(F.col("k") / FAN).alias("step")).applyInPandas(step, _FRAGMENT)
        most_slices = math.ceil(most_slices / FAN)
    last = lambda key, rows: _table([(*_row(key[0], _joined(rows, paths).finished(aligner(*paths))), key[1])], f"{_ALIGNED}, hash long")
    whole = parts.groupBy("doc_id", "hash").applyInPandas(last, f"{_ALIGNED}, hash long")
    copies = once.select("doc_id", "hash", F.explode(F.sequence(F.lit(1), F.col("copies"))))
    return whole.join(copies, on=["doc_id", "hash"]).drop("hash", "col")


def _pairs(key: tuple, docs: pd.DataFrame) -> pd.DataFrame:
    """How often each pair of tokens meets in a chunk of documents."""
    pairs, links = np.unique(np.frombuffer(b"".join(docs["links"]), "<u4"), return_counts=True)
    return pd.DataFrame({"chunk": key[0], "pair": pairs.astype(np.int64), "links": links})


def _summed(docs: pd.DataFrame, known: pd.DataFrame) -> pd.DataFrame:
    """Corpus-wide counts of each document's pairs."""
    known = known.sort_values("pair")
    place = np.searchsorted(known["pair"].to_numpy(), np.frombuffer(b"".join(docs["links"]), "<u4"))
    doc = np.repeat(np.arange(len(docs)), docs["n_links"])
    sums, best = np.zeros(len(docs), np.int64), np.zeros(len(docs), np.int64)
    np.add.at(sums, doc, known["count"].to_numpy(np.int64)[place])
    np.add.at(best, doc, known["best"].to_numpy(np.int64)[place])
    return docs.drop(columns=["links", "chunk"]).assign(count_sum=sums, n_best=best)


def align_tokens(documents: DataFrame, vocabulary_a: str | None = None, model_b: str | None = None) -> DataFrame:
    """``(doc_id, n_a, n_b, n_groups, n_links, n_best, count_sum, groups_sha256)`` for each row of ``documents(doc_id, text)``.

    Each text is encoded after a space, with a byte-level vocabulary file (A) and a
    sentencepiece model (B) of at most 65,536 tokens each. A group ends wherever tokens of
    both end. A link is an A and a B token that share bytes; its count is how many links of
    the corpus hold the same two, ``count_sum`` adds these up, and ``n_best`` counts the
    links whose count no other A token reaches with their B token. The digest is that of the
    groups as ``a1,a2|b1;a3|b2``. Null and empty texts, and those that B doesn't give back,
    have zeros and an empty digest. Repeated rows count each time; other columns are ignored.
    """
    shared_root(documents.sparkSession)
    paths = vocabulary_a, model_b
    docs = with_ids(documents)
    longest, size = docs.agg(F.max(F.length("text")), F.sum(F.octet_length("text"))).first()
    is_long = F.coalesce(F.length("text") >= SLICE, F.lit(False))
    aligned = docs.where(~is_long).mapInPandas(lambda b: _align(b, paths), _ALIGNED)
    if (longest or 0) >= SLICE:
        aligned = aligned.unionByName(_align_long(docs.where(is_long), paths, math.ceil((longest + 1) / SLICE)))
    chunked, _ = in_chunks(aligned, size or 0)
    pairs = chunked.groupBy("chunk").applyInPandas(_pairs, "chunk long, pair long, links long").repartition("pair")
    counts = pairs.groupBy("pair").agg(F.sum("links").alias("count"))
    # One row for each token of B, so small whatever the corpus.
    most = counts.groupBy(F.col("pair").bitwiseAND(0xFFFF).alias("b")).agg(F.max("count").alias("most"))
    known = (
        pairs.join(counts, on="pair").withColumn("b", F.col("pair").bitwiseAND(0xFFFF)).join(F.broadcast(most), on="b")
        .select("chunk", "pair", "count", (F.col("count") == F.col("most")).alias("best"))
    )
    return null_ids(chunked.groupBy("chunk").cogroup(known.groupBy("chunk")).applyInPandas(_summed, _RESULT))
