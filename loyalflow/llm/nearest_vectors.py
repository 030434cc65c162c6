"""Nearest vectors by inner product, with candidates abandoned after a few dimensions.

Vectors are dealt into lists around centres fitted on a bounded sample, and a query
looks only into the lists that are nearest by their centres, or by the best vector of the
sample in each. Which order is better and how many lists it takes depends on the vectors:
some queries are compared with all rows, which tells where their true neighbours are. In the lists, randomly rotated vectors are scanned in blocks of
columns. The distance over the columns seen gives a lower bound of the whole distance at
a chosen significance, and so an upper bound of the inner product; candidates that will
hardly reach the best ones found are dropped. Survivors are scored exactly on the
original vectors.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loyalflow.sources.sinks import shared_root

SAMPLE = 20_000
#: Vectors of an average list, vectors that a task scans at a time, and lists that a query looks into at least.
LIST_ROWS, BLOCK_ROWS, PROBES = 4000, 8000, 10
#: Queries that are compared with all rows, and the share of their neighbours that the lists looked into have to hold.
TRIAL_QUERIES, LIST_RECALL = 256, 0.95
MOST_LISTS = 4096
COLUMNS = 16
#: How far, in units of one by the root of the columns seen, the root of an estimated distance may exceed the true one.
PATIENCE = 1.0

_FOUND = "query_id long, vec_id long, score double"


def _centres(sample: np.ndarray, n: int) -> np.ndarray:
    """Centres of ``n`` lists by a few rounds of k-means on directions."""
    rng = np.random.default_rng(0)
    unit = sample / np.linalg.norm(sample, axis=1, keepdims=True)
    centres = unit[rng.permutation(len(unit))[:n]]
    for _ in range(10):
        nearest = (unit @ centres.T).argmax(axis=1)
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, unit)
        length = np.linalg.norm(sums, axis=1, keepdims=True)
        centres = np.where(length > 0, sums / np.maximum(length, 1e-12), centres)
    return centres


def _assign(batches: Iterator[pd.DataFrame], centres: np.ndarray) -> Iterator[pd.DataFrame]:
    """The nearest list of each vector."""
    for batch in batches:
        if len(batch):
            yield batch.assign(list=(np.stack(batch["vector"].to_list()) @ centres.T).argmax(axis=1))


def _compare(batches: Iterator[pd.DataFrame], ids: np.ndarray, queries: np.ndarray, k: int) -> Iterator[pd.DataFrame]:
    """Scores and lists of the ``k`` vectors of a partition that are nearest to each query."""
    scores, lists = np.full((len(ids), k), -np.inf), np.zeros((len(ids), k), np.int64)
    for batch in batches:
        for first in range(0, len(batch), BLOCK_ROWS):
            block = batch.iloc[first : first + BLOCK_ROWS]
            own = queries @ np.stack(block["vector"].to_list()).T
            own[ids[:, None] == block["vec_id"].to_numpy()] = -np.inf
            scores = np.concatenate([scores, own], axis=1)
            lists = np.concatenate([lists, np.broadcast_to(block["list"].to_numpy(), own.shape)], axis=1)
            best = np.argpartition(-scores, k - 1, axis=1)[:, :k]
            scores, lists = np.take_along_axis(scores, best, axis=1), np.take_along_axis(lists, best, axis=1)
    query, at = np.nonzero(scores > -np.inf)
    yield pd.DataFrame({"query": query, "score": scores[query, at], "list": lists[query, at]})


class Router:
    """Order in which a query looks into lists: by their centres, or by the best sampled vector in each."""

    def __init__(self, centres: np.ndarray, sample: np.ndarray):
        self.centres, self.by_sample = centres, False
        home = (sample @ centres.T).argmax(axis=1)
        order = np.argsort(home, kind="stable")
        self.sample, self.home = sample[order], home[order]
        self.lists, self.starts = np.unique(self.home, return_index=True)

    def order(self, queries: np.ndarray, scores: np.ndarray) -> np.ndarray:
        """All lists for each query; ``scores`` are those of the sampled vectors."""
        value = queries @ self.centres.T
        if self.by_sample and len(self.lists):
            value = np.full_like(value, -np.inf)
            value[:, self.lists] = np.maximum.reduceat(scores, self.starts, axis=1)
        return np.argsort(-value, axis=1, kind="stable")


def _lists_needed(assigned: DataFrame, router: Router, k: int) -> int:
    """Number of lists, in the router's better order, that hold ``LIST_RECALL`` of the true neighbours, by a comparison of some queries with all rows."""
    trial = assigned.where("is_query").orderBy(F.xxhash64("vec_id"), "vec_id").limit(TRIAL_QUERIES).select("vec_id", "vector").toPandas()
    if trial.empty:
        return 1
    ids, queries = trial["vec_id"].to_numpy(), np.stack(trial["vector"].to_list())
    near = assigned.select("vec_id", "vector", "list").mapInPandas(lambda b: _compare(b, ids, queries, k), "query int, score double, list int")
    best = Window.partitionBy("query").orderBy(F.desc("score"))
    found = near.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query", "list").toPandas()
    if found.empty:
        return 1
    needed = {}
    for router.by_sample in (False, True):
        place = np.argsort(router.order(queries, queries @ router.sample.T), axis=1, kind="stable")
        places = np.sort(place[found["query"], found["list"]])
        needed[router.by_sample] = int(places[math.ceil(LIST_RECALL * len(places)) - 1]) + 1
    router.by_sample = needed[True] <= needed[False]
    return needed[router.by_sample]


def _ask(batches: Iterator[pd.DataFrame], router: Router, n: int, k: int) -> Iterator[pd.DataFrame]:
    """The first ``n`` lists of each query, and a score that twice ``k`` other vectors in them are known to reach."""
    longest = np.linalg.norm(router.sample, axis=1).max(initial=0)
    for batch in batches:
        for first in range(0, len(batch), 256):
            part = batch.iloc[first : first + 256]
            own = np.stack(part["vector"].to_list())
            scores = own @ router.sample.T
            near = router.order(own, scores)[:, :n]
            least = np.full(len(part), -np.inf)
            if len(router.sample) > 2 * k:
                open_lists = np.zeros((len(part), len(router.centres)), bool)
                np.put_along_axis(open_lists, near, True, axis=1)
                scores = np.where(open_lists[:, router.home], scores, -np.inf)
                # One more than wanted, as the query itself may be in the sample.
                least = np.partition(scores, -2 * k - 1, axis=1)[:, -2 * k - 1] - 1e-9 * longest * np.linalg.norm(own, axis=1)
            yield part.assign(least=least, lists=list(near.astype(np.int32)))


def scan(
    query: np.ndarray, rotated_query: np.ndarray, vectors: np.ndarray, rotated: np.ndarray, squares: np.ndarray, partial: np.ndarray, k: int,
    least: float = -np.inf,
) -> tuple[np.ndarray, np.ndarray]:
    """Positions and exact scores of candidates that may be among the ``k`` best for a query.

    ``squares`` has the squared length of each candidate, ``partial`` its squared
    distance from the query over the first block of columns, and ``least`` is a score that the best are known to reach.
    """
    size, own = len(query), query @ query
    left = np.arange(len(rotated))
    for seen in range(COLUMNS, size, COLUMNS):
        if len(left) <= k:
            break
        columns = slice(seen - COLUMNS, seen)
        if seen > COLUMNS:
            apart = rotated[:, columns].take(left, axis=0) - rotated_query[columns]
            partial = partial + np.einsum("ij,ij->i", apart, apart)
        distance = partial * size / seen
        # Exact scores of the candidates that lead up to here tell what the others have to reach.
        leading = left[np.argpartition(distance - squares[left], k - 1)[:k]]
        least = max(least, (vectors[leading] * query).sum(axis=1).min())
        bound = (own + squares[left] - distance / (1 + PATIENCE / math.sqrt(seen)) ** 2) / 2
        hopeful = bound >= least - 1e-9 * (own + squares[left])
        left, partial = left[hopeful], partial[hopeful]
    if len(left) > k:
        # A matrix product is quick, but its last digits depend on a row's place; so it only tells which scores are needed.
        rough = vectors[left] @ query
        left = left[rough >= np.partition(rough, -k)[-k] - 1e-9 * (own + squares[left])]
    return left, (vectors[left] * query).sum(axis=1)


def _search(vectors: pd.DataFrame, queries: pd.DataFrame, turn: np.ndarray, k: int) -> pd.DataFrame:
    found = []
    if len(vectors) and len(queries):
        ids, own = vectors["vec_id"].to_numpy(), np.stack(vectors["vector"].to_list())
        rotated = own @ turn
        squares = (own**2).sum(axis=1)
        first, begun = rotated[:, :COLUMNS], (rotated[:, :COLUMNS] ** 2).sum(axis=1)
        for query_id, query, least in zip(queries["vec_id"], queries["vector"], queries["least"], strict=True):
            turned = query @ turn
            partial = np.maximum(begun - 2 * (first @ turned[:COLUMNS]) + turned[:COLUMNS] @ turned[:COLUMNS], 0)
            # One more than wanted, as the query itself may be among the candidates.
            at, scores = scan(query, turned, own, rotated, squares, partial, k + 1, least)
            wanted = (ids[at] != query_id) & (scores >= least)
            at, scores = at[wanted], scores[wanted]
            best = np.lexsort((ids[at], -scores))[:k]
            found.append(pd.DataFrame({"query_id": query_id, "vec_id": ids[at[best]], "score": scores[best]}))
    return pd.concat(found) if found else pd.DataFrame({"query_id": [], "vec_id": [], "score": []})


def nearest_vectors(embeddings: DataFrame, is_query: Column, k: int = 20) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: the ``k`` vectors with the largest inner product for each query.

    ``embeddings(vec_id, embedding)``; a query never finds its own id. Ties go to the
    smaller id, and repeated rows count once. Null or zero vectors, those with null or
    non-finite components, those without an id and those of another length than most
    take no part. Lists that grow large are scanned in several blocks.
    """
    shared_root(embeddings.sparkSession)
    vector = F.col("embedding").cast("array<double>")
    usable = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists(vector, lambda x: x != 0)
    rows = embeddings.where(F.col("vec_id").isNotNull() & usable).select(
        F.col("vec_id").cast("long").alias("vec_id"), vector.alias("vector"), F.coalesce(is_query, F.lit(False)).alias("is_query")
    )
    sizes = rows.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), "size").first()
    if sizes is None:
        return embeddings.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    size, count = sizes
    rows = rows.where(F.size("vector") == size).dropDuplicates(["vec_id"])
    fate = F.pmod(F.xxhash64("vec_id"), F.lit(1 << 20))
    sample = rows.where(fate <= int(min(1.0, SAMPLE / count) * (1 << 20))).select("vector").toPandas()["vector"]
    sample = np.stack(sample.to_list()) if len(sample) else np.zeros((0, size))
    n_lists = max(1, min(count // LIST_ROWS, MOST_LISTS, len(sample)))
    centres = _centres(sample, n_lists) if len(sample) else np.zeros((1, size))
    assigned = rows.mapInPandas(lambda b: _assign(b, centres), "vec_id long, vector array<double>, is_query boolean, list int").checkpoint()
    router = Router(centres, sample)
    n_near = max(PROBES, _lists_needed(assigned, router, k))
    counts = assigned.groupBy("list").agg(F.ceil(F.count(F.lit(1)) / BLOCK_ROWS).cast("int").alias("blocks"))
    blocks = {r["list"]: r["blocks"] for r in counts.collect()}
    n_blocks = F.array(*(F.lit(blocks.get(i, 0)) for i in range(n_lists)))
    own = assigned.select("vec_id", "vector", "list")
    own = own.withColumn("block", F.pmod(F.xxhash64("vec_id"), F.get(n_blocks, F.col("list"))).cast("int"))
    asked = (
        assigned.where("is_query").select("vec_id", "vector")
        .mapInPandas(lambda b: _ask(b, router, n_near, k), "vec_id long, vector array<double>, least double, lists array<int>")
        .select("vec_id", "vector", "least", F.explode("lists").alias("list"))
        .where(F.get(n_blocks, F.col("list")) > 0)
        .withColumn("block", F.explode(F.sequence(F.lit(0), F.get(n_blocks, F.col("list")) - 1)))
    )
    turn = np.linalg.qr(np.random.default_rng(1).normal(size=(size, size)))[0]
    found = own.groupBy("list", "block").cogroup(asked.groupBy("list", "block")).applyInPandas(lambda v, q: _search(v, q, turn, k), _FOUND)
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
