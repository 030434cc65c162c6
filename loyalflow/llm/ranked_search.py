"""Ranked lexical search: the documents that match each query text best, found exactly with ball trees.

A document is a sparse vector with one weight for each term, and its score for a query
is an inner product with the weights of the query's terms. Blocks of documents form
ball trees: every node has the centre of its documents and the largest distance from
it, which bound the score of all documents below. Subtrees are opened best bound first,
and the search ends when no bound reaches the scores found. Distances are kept apart
for groups of terms (those of one query only, and each one that queries share), so that
terms which a subtree lacks don't loosen its bound. Bounds are floating-point
numbers rounded up; scores are 64-bit integers, computed at the leaves.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loyalflow.llm.text import null_ids, split_words, with_ids
from loyalflow.operators.topk import top_k_per_group
from loyalflow.sources.sinks import shared_root

#: Text bytes of the queries that are searched for together; a longer query goes by itself.
QUERY_BYTES = 1 << 20
#: Numbers in the matrix of a block of documents, which bounds the memory of a task.
BLOCK_CELLS = 1 << 22
#: Documents of a leaf at most.
LEAF = 16

#: Bytes that part terms: everything but ASCII letters and digits and the bytes of other characters.
_PARTS_TERMS = np.array([b < 0x80 and not chr(b).isalnum() for b in range(256)])

_VECTOR = "doc_id long, n_terms long, terms array<int>, counts array<int>"
_FOUND = "query int, doc_id long, score long"


class Queries(NamedTuple):
    """Queries over a common list of terms: ids, and positions of each one's terms in the list."""

    ids: list[int | None]
    terms: list[np.ndarray]
    hashes: np.ndarray

    @classmethod
    def of(cls, rows: pd.DataFrame) -> Queries:
        """From rows ``(item_id, text)``; several texts of one id form one query."""
        words = split_words(rows["text"], lower=True, separators=_PARTS_TERMS)
        own: dict[int | None, set] = {}
        ids = [None if pd.isna(i) else int(i) for i in rows["item_id"]]
        for doc, term in zip(words.doc.tolist(), words.hash.tolist(), strict=True):
            own.setdefault(ids[doc], set()).add(term)
        hashes = np.unique(words.hash)
        return cls(list(own), [np.searchsorted(hashes, np.array(sorted(terms), np.uint64)) for terms in own.values()], hashes)


def _vectors(batches: Iterator[pd.DataFrame], hashes: np.ndarray) -> Iterator[pd.DataFrame]:
    """How many terms each text has, and how often each of the given ones occurs."""
    for batch in batches:
        for first in range(0, len(batch), 512):
            part = batch.iloc[first : first + 512]
            words = split_words(part["text"], lower=True, separators=_PARTS_TERMS)
            place = np.minimum(np.searchsorted(hashes, words.hash), len(hashes) - 1)
            known = hashes[place] == words.hash
            cells, counts = np.unique(words.doc[known] * len(hashes) + place[known], return_counts=True)
            doc, term = np.divmod(cells, len(hashes))
            cuts = np.searchsorted(doc, np.arange(1, len(part)))
            yield pd.DataFrame({
                "doc_id": part["doc_id"], "n_terms": np.bincount(words.doc, minlength=len(part)),
                "terms": np.split(term.astype(np.int32), cuts), "counts": np.split(counts.astype(np.int32), cuts),
            })


def term_weight(documents: int, holders: int) -> int:
    """Weight of a term that ``holders`` of all ``documents`` hold."""
    return math.floor(1000 * math.log((2 * documents + 2) / (2 * holders + 1)))


def count_weight(count: np.ndarray, n_terms: np.ndarray, documents: int, all_terms: int) -> np.ndarray:
    """Weight of a term that occurs ``count`` times among the ``n_terms`` of a document: it levels off, sooner in short ones."""
    length = 100 - 50 + (50 * n_terms * documents) // all_terms
    return (1_000_000_000 * count) // (1000 * count + 20 * length)


class Model(NamedTuple):
    """Everything about the queries that a search needs. Terms are ordered by group; ``groups`` has each one's start."""

    place: np.ndarray
    weights: np.ndarray
    terms: list[np.ndarray]
    groups: np.ndarray
    vectors: np.ndarray
    lengths: np.ndarray


def search_model(queries: Queries, weights: np.ndarray) -> Model:
    """Order terms by group and set up the queries' vectors, in a space scaled by the root of each term's weight."""
    n = len(weights)
    holders = np.bincount(np.concatenate(queries.terms), minlength=n)
    group = -1 - np.arange(n)
    for query, own in enumerate(queries.terms):
        group[own[holders[own] == 1]] = query
    order = np.argsort(group, kind="stable")
    place = np.empty(n, np.int64)
    place[order] = np.arange(n)
    groups = np.flatnonzero(np.diff(group[order], prepend=n))
    terms = [np.sort(place[own]) for own in queries.terms]
    weights = weights[order]
    vectors = np.zeros((len(terms), n))
    for query, own in enumerate(terms):
        vectors[query, own] = np.sqrt(weights[own])
    return Model(place, weights, terms, groups, vectors, np.sqrt(np.add.reduceat(vectors**2, groups, axis=1)))


class BallTree:
    """A tree over the rows of ``points``: ``order`` lists them leaf by leaf, and every node covers a range of it.

    The children of a node are the two after ``child``; a leaf has none (0).
    """

    def __init__(self, points: np.ndarray, groups: np.ndarray):
        self.order = np.arange(len(points))
        self.ranges, self.child = [(0, len(points))], []
        centres, radii = [], []
        for start, end in self.ranges:
            own = points[self.order[start:end]]
            centre = own.mean(axis=0)
            away = own - centre
            apart = np.add.reduceat(away**2, groups, axis=1)
            centres.append(centre)
            radii.append(np.sqrt(apart.max(axis=0)))
            if end - start <= LEAF:
                self.child.append(0)
                continue
            far = away[apart.sum(axis=1).argmax()]
            other = away[(away @ far).argmin()]
            middle = (end - start) // 2
            self.order[start:end] = self.order[start:end][np.argpartition(away @ (far - other), middle)]
            self.child.append(len(self.ranges))
            self.ranges += [(start, start + middle), (start + middle, end)]
        self.centres, self.radii = np.stack(centres), np.stack(radii)

    def bounds(self, model: Model) -> np.ndarray:
        """For each query and node, a number that no document below the node exceeds."""
        return (model.vectors @ self.centres.T + model.lengths @ self.radii.T) * (1 + 1e-9) + 1


class Best:
    """The ``k`` best documents for one query so far, ties to the smaller id, and the least score that can join them."""

    def __init__(self, k: int):
        self.k, self.least = k, 1
        self.scores, self.ids = np.zeros(0, np.int64), np.zeros(0, np.int64)

    def add(self, scores: np.ndarray, ids: np.ndarray) -> None:
        good = scores >= self.least
        if good.any():
            scores, ids = np.concatenate([self.scores, scores[good]]), np.concatenate([self.ids, ids[good]])
            best = np.lexsort((ids, -scores))[: self.k]
            self.scores, self.ids = scores[best], ids[best]
            if len(best) == self.k:
                self.least = int(self.scores[-1])


def search_block(ids: np.ndarray, cells: np.ndarray, model: Model, best: list[Best]) -> int:
    """Search a block of documents, given as a matrix of count weights, and return how many leaves were opened."""
    tree = BallTree(cells * np.sqrt(model.weights), model.groups)
    cells, ids, opened = cells[tree.order], ids[tree.order], 0
    for terms, found, bounds in zip(model.terms, best, tree.bounds(model), strict=True):
        weights = model.weights[terms]
        waiting = [(-bounds[0], 0)]
        while waiting:
            bound, node = heapq.heappop(waiting)
            if -bound < found.least:
                break
            if child := tree.child[node]:
                for k in (child, child + 1):
                    if bounds[k] >= found.least:
                        heapq.heappush(waiting, (-bounds[k], k))
            else:
                leaf = slice(*tree.ranges[node])
                found.add(cells[leaf].take(terms, axis=1) @ weights, ids[leaf])
                opened += 1
    return opened


def _search(batches: Iterator[pd.DataFrame], model: Model, documents: int, all_terms: int, k: int) -> Iterator[pd.DataFrame]:
    best = [Best(k) for _ in model.terms]
    rows = max(1, BLOCK_CELLS // len(model.weights))
    for batch in batches:
        for first in range(0, len(batch), rows):
            part = batch.iloc[first : first + rows]
            held = part["terms"].str.len().to_numpy()
            doc = np.repeat(np.arange(len(part)), held)
            cells = np.zeros((len(part), len(model.weights)), np.int64)
            counts, n_terms = np.concatenate(part["counts"].to_list()).astype(np.int64), part["n_terms"].to_numpy()
            cells[doc, model.place[np.concatenate(part["terms"].to_list())]] = count_weight(counts, n_terms[doc], documents, all_terms)
            search_block(part["doc_id"].to_numpy(), cells, model, best)
    for query, found in enumerate(best):
        yield pd.DataFrame({"query": query, "doc_id": found.ids, "score": found.scores})


def _ranked(docs: DataFrame, queries: Queries, k: int) -> DataFrame:
    hashes = queries.hashes
    vectors = docs.mapInPandas(lambda b: _vectors(b, hashes), _VECTOR).checkpoint()
    documents, all_terms = vectors.agg(F.count_if(F.col("n_terms") > 0), F.coalesce(F.sum("n_terms"), F.lit(0))).first()
    holders = dict(vectors.select(F.explode("terms").alias("term")).groupBy("term").count().collect())
    weights = np.array([term_weight(documents, holders.get(t, 0)) for t in range(len(hashes))], np.int64)
    model = search_model(queries, weights)
    hits = vectors.where(F.size("terms") > 0).select("doc_id", "n_terms", "terms", "counts")
    found = null_ids(hits.mapInPandas(lambda b: _search(b, model, documents, all_terms, k), _FOUND))
    names: Column = F.array(*(F.lit(i).cast("long") for i in queries.ids))
    order = [F.desc("score"), F.asc("doc_id")]
    return top_k_per_group(found, ["query"], order, k, salt_col="doc_id").select(F.get(names, F.col("query")).alias("item_id"), "rank", "doc_id", "score")


def search_documents(documents: DataFrame, items: DataFrame, k: int = 50) -> DataFrame:
    """``(item_id, rank, doc_id, score)``: the ``k`` documents with the highest positive scores for each item.

    Terms of ``documents(doc_id, text)`` and ``items(item_id, text)`` are runs of letters,
    digits and characters beyond ASCII, with A-Z in lower case. Rare terms weigh more, and
    repeated ones ever less. Ties go to the smaller id. Null and empty texts have no terms
    and are never found; an item without terms has no rows. Several texts under one item
    id count as one, and so does a null id. Repeated documents are ranked one by one; other
    columns are ignored. Items are taken to the driver in groups of bounded size, and each
    group is searched for in all documents.
    """
    spark = documents.sparkSession
    shared_root(spark)
    docs = with_ids(documents)
    wanted = items.select(F.col("item_id").cast("long").alias("item_id"), "text").where("text IS NOT NULL").distinct()
    size = wanted.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n = math.ceil(size / QUERY_BYTES) or 1
    result = spark.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    for group in range(n):
        queries = Queries.of(wanted.where(F.pmod(F.xxhash64("item_id"), F.lit(n)) == group).toPandas())
        if queries.ids:
            result = result.union(_ranked(docs, queries, k))
    return result
