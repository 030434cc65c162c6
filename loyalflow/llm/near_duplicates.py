"""Near-duplicate documents: set sketches, banding, exact checks and components.

A document's set holds its distinct shingles, runs of a given number of words. Sketches are built by fast
similarity sketching: round after round, every element is thrown into a bin by a
fresh hash and each still empty bin keeps its smallest element. The first ``BINS``
rounds throw at random; round ``BINS + i`` throws everything into bin ``i``, so that
every bin is filled whatever the set's size. Two sketches agree in a bin with the
probability of the sets' Jaccard similarity.

Documents with equal sets form one class, of which the smallest id stands for all.
Classes that agree in a whole band of the sketch are candidates. Every candidate
link is confirmed on the full sets before it counts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loyalflow.llm.text import mix, n_grams, null_ids, split_words, with_ids
from loyalflow.operators.graph import connected_components
from loyalflow.sources.sinks import fresh_folder

#: Sets at a similarity of 0.8 agree in no band with a probability of (1 - 0.8 ** 5) ** 36, below one in a million.
BANDS, BAND_BINS = 36, 5
BINS = BANDS * BAND_BINS
#: All remaining pairs are compared once they are at most so many times the rows that hold them.
PAIRS_PER_ROW = 64
#: Bits for each shingle, at least, in the marks that tell how much two sets differ.
MARK_BITS = 8
#: Members of a crowded band that one task compares with as many others.
BLOCK = 2000

_SEEDS = mix(np.arange(1, 2 * BINS + 1, dtype=np.uint64))


def shingle_sets(texts: pd.Series, n_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles of ``n_words`` words of each text: text positions in order, and hashes in order within a text.

    A shorter text is its own only shingle; one without words has none.
    """
    words = split_words(texts, lower=True)
    at, hashes = n_grams(words, n_words)
    doc, length = words.doc[at], np.bincount(words.doc, minlength=len(texts))
    for n in range(1, n_words):
        at, runs = n_grams(words, n)
        whole = length[words.doc[at]] == n
        doc, hashes = np.concatenate([doc, words.doc[at[whole]]]), np.concatenate([hashes, mix(runs[whole])])
    order = np.lexsort((hashes, doc))
    doc, hashes = doc[order], hashes[order]
    new = np.ones(len(doc), bool)
    new[1:] = (doc[1:] != doc[:-1]) | (hashes[1:] != hashes[:-1])
    return doc[new], hashes[new]


def sketch(doc: np.ndarray, hashes: np.ndarray, n_docs: int) -> np.ndarray:
    """A row of ``BINS`` values for each of ``n_docs`` sets; rows of empty sets stay unfilled."""
    empty = np.uint64(0xFFFFFFFFFFFFFFFF)
    bins = np.full((n_docs, BINS), empty)
    for number, seed in enumerate(_SEEDS):
        thrown = mix(hashes ^ seed)
        at = thrown % np.uint64(BINS) if number < BINS else np.full(len(doc), number - BINS, np.uint64)
        # The round stands in the upper bits, so a bin filled in an earlier round keeps its value.
        value = (np.uint64(number) << np.uint64(48)) | (thrown >> np.uint64(16))
        np.minimum.at(bins.reshape(-1), doc * BINS + at.astype(np.int64), value)
        open_docs = (bins == empty).any(axis=1)
        going = open_docs[doc]
        if not going.any():
            break
        doc, hashes = doc[going], hashes[going]
    return bins


def _fingerprints(doc: np.ndarray, hashes: np.ndarray, n_docs: int) -> tuple[np.ndarray, np.ndarray]:
    """Two 64-bit sums of scrambled elements, which together stand for a whole set."""
    sums = []
    for seed in _SEEDS[:2]:
        total = np.zeros(n_docs, np.uint64)
        np.add.at(total, doc, mix(hashes + seed))
        sums.append(total.view(np.int64))
    return sums[0], sums[1]


def _sketched(batches: Iterator[pd.DataFrame], n_words: int) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for first in range(0, len(batch), 256):
            part = batch.iloc[first : first + 256]
            doc, hashes = shingle_sets(part["text"], n_words)
            counts = np.bincount(doc, minlength=len(part))
            bins = sketch(doc, hashes, len(part))
            bins = bins.reshape(len(part), BANDS, BAND_BINS)
            band = np.broadcast_to(_SEEDS[:BANDS], bins.shape[:2])
            for k in range(BAND_BINS):
                band = mix(band * np.uint64(31) + bins[:, :, k])
            one, two = _fingerprints(doc, hashes, len(part))
            bands = [b if n else b[:0] for b, n in zip(band.view(np.int64), counts, strict=True)]
            yield pd.DataFrame({"doc_id": part["doc_id"], "n_shingles": counts, "set_a": one, "set_b": two, "bands": bands})


def _sets(batches: Iterator[pd.DataFrame], n_words: int) -> Iterator[pd.DataFrame]:
    for batch in batches:
        doc, hashes = shingle_sets(batch["text"], n_words)
        one, two = _fingerprints(doc, hashes, len(batch))
        cuts = np.searchsorted(doc, np.arange(1, len(batch)))
        yield pd.DataFrame({"doc_id": batch["doc_id"], "set_a": one, "set_b": two, "shingles": np.split(hashes.view(np.int64), cuts)})


def _marks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Parity marks of every set: each shingle flips one bit. Their number is a power of two that grows with the set."""
    for batch in batches:
        marks = []
        for shingles in batch["shingles"]:
            bits = max(64, 1 << (MARK_BITS * len(shingles) - 1).bit_length())
            flips = np.bincount((mix(shingles.view(np.uint64)) % np.uint64(bits)).astype(np.int64), minlength=bits)
            marks.append(np.packbits((flips & 1).astype(np.uint8), bitorder="little").view(np.int64))
        yield pd.DataFrame({"node": batch["node"], "marks": marks})


def _folded(marks: pd.Series, length: int) -> np.ndarray:
    """Marks of one length, each folded to the marks that its set has with ``length`` numbers."""
    return np.bitwise_xor.reduce(np.stack(marks.to_list()).view(np.uint64).reshape(len(marks), -1, length), axis=1)


def _alike(rows: pd.DataFrame) -> pd.DataFrame:
    """Pairs of members from different components that can have a similarity of 0.8, by the sizes and marks of their sets.

    Marks differ in no more bits than their sets differ in shingles, so no link is lost.
    Only where two of these shingles share a bit do they differ in fewer.
    """
    found = [np.zeros((0, 2), np.int64)]
    rows = rows.assign(length=rows["marks"].str.len())
    others = list(rows[~rows["asks"]].groupby("length"))
    for length, one in rows[rows["asks"]].groupby("length"):
        # Sets this much alike have marks of the same length, or one of them twice the other's.
        for other_length, other in others:
            shorter = min(length, other_length)
            if max(length, other_length) > 2 * shorter:
                continue
            node, component, size, outside = (other[c].to_numpy() for c in ("node", "component", "n_shingles", "outside"))
            marks = _folded(other["marks"], shorter)
            for own, own_marks in zip(one.itertuples(index=False), _folded(one["marks"], shorter), strict=True):
                near = (component != own.component) & (~outside | (node > own.node)) & (100 * np.minimum(size, own.n_shingles) >= 80 * np.maximum(size, own.n_shingles))
                at = np.flatnonzero(near)
                # A similarity of 0.8 means that a ninth of both sizes together differs.
                at = at[9 * np.bitwise_count(marks[at] ^ own_marks).sum(axis=1, dtype=np.int64) <= size[at] + own.n_shingles]
                found.append(np.column_stack([np.full(len(at), own.node), node[at]]))
    return pd.DataFrame(np.concatenate(found), columns=["one", "other"])


def _alike_across(postings: DataFrame, wanted: DataFrame, sets: DataFrame) -> DataFrame:
    """Pairs from one band but different components whose marks allow a link.

    Within a band, only members outside its largest component are compared with all
    others. A crowded band is cut into blocks, and each pair of blocks is a group of its own.
    """
    marks = sets.join(postings.select("node").distinct(), on="node", how="left_semi").mapInPandas(_marks, "node long, marks array<long>")
    marked = postings.join(wanted.select("node", "n_shingles"), on="node").join(marks, on="node").select(
        "band", "node", "component", "n_shingles", "marks", (F.col("component") != F.col("largest")).alias("outside"), F.ceil(F.col("members") / BLOCK).cast("int").alias("blocks")
    )
    own, every = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int"), F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    one = marked.where("outside").withColumns({"asks": F.lit(True), "left": own}).withColumn("right", every)
    other = marked.withColumns({"asks": F.lit(False), "right": own}).withColumn("left", every)
    return one.unionByName(other).groupBy("band", "left", "right").applyInPandas(_alike, "one long, other long")


def _confirmed(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs whose full sets have a Jaccard similarity of at least 0.8."""
    both = (
        pairs.join(sets.select(F.col("node").alias("one"), F.col("shingles").alias("set_one")), on="one")
        .join(sets.select(F.col("node").alias("other"), F.col("shingles").alias("set_other")), on="other")
        .withColumn("shared", F.size(F.array_intersect("set_one", "set_other")))
    )
    union = F.size("set_one") + F.size("set_other") - F.col("shared")
    return both.where(100 * F.col("shared") >= 80 * union).select("one", "other")


def near_duplicate_groups(documents: DataFrame, n_words: int = 2) -> DataFrame:
    """``(doc_id, n_shingles, component_id, kept)`` for each row of ``documents(doc_id, text)``.

    Documents are linked when the Jaccard similarity of their sets of ``n_words``-word
    shingles is at least 0.8: the longer these are, the fewer changed words a link allows.
    ``component_id`` is the smallest id reachable over links and ``kept`` marks the
    document that bears it. A null or wordless text has an empty set and no links. A
    row without an id is kept, alone and with a null component. Repeated rows get
    equal results. Other columns are ignored.

    Links are searched in rounds over bands that hold more than one component, each
    with its smallest member as its hub. The first round compares every class with one
    hub and the next with those of all its bands, which joins large groups at the price
    of a few comparisons each. When few pairs from different components are left, or
    hubs join no more, marks of whole sets tell which of the others can still be links.
    """
    folder = fresh_folder(documents.sparkSession, "links")
    docs = with_ids(documents)
    schema = "doc_id long, n_shingles long, set_a long, set_b long, bands array<long>"
    rows = null_ids(docs.mapInPandas(lambda b: _sketched(b, n_words), schema)).checkpoint()
    classes = rows.where(F.col("doc_id").isNotNull() & (F.col("n_shingles") > 0)).groupBy("set_a", "set_b").agg(
        F.min("doc_id").alias("node"), *(F.first(c).alias(c) for c in ("n_shingles", "bands"))
    )
    crowded = classes.select("node", F.explode("bands").alias("band"))
    open_bands = crowded.groupBy("band").agg(F.count(F.lit(1)).alias("members")).where("members > 1").select("band")
    postings = crowded.join(open_bands, on="band").withColumn("component", F.col("node")).checkpoint()
    wanted = classes.select("node", "set_a", "set_b", "n_shingles").join(postings.select("node").distinct(), on="node").checkpoint()
    sets = (
        docs.join(wanted.select(F.col("node").alias("doc_id")), on="doc_id", how="left_semi")
        .mapInPandas(lambda b: _sets(b, n_words), "doc_id long, set_a long, set_b long, shingles array<long>")
        .join(wanted.select(F.col("node").alias("doc_id"), "set_a", "set_b"), on=["doc_id", "set_a", "set_b"])
        .dropDuplicates(["doc_id"]).select(F.col("doc_id").alias("node"), "shingles").checkpoint()
    )
    links, before = None, 0
    while True:
        bands = (
            postings.groupBy("band", "component").agg(F.count(F.lit(1)).alias("members"), F.min("node").alias("node"))
            .groupBy("band").agg(
                F.min("node").alias("hub"), F.min_by("component", "node").alias("hub_component"), F.max(F.struct("members", "component")).alias("largest"),
                ((F.sum("members") ** 2 - F.sum(F.col("members") ** 2)) / 2).alias("pairs"), F.sum("members").alias("members"),
            ).where("pairs > 0").checkpoint()
        )
        members, pairs_left = bands.agg(F.sum("members"), F.sum("pairs")).first()
        if not members:
            break
        postings = postings.join(bands.select("band", "hub", "hub_component", "members", F.col("largest.component").alias("largest")), on="band")
        first = links is None
        last = not first and (pairs_left <= PAIRS_PER_ROW * members or 2 * pairs_left > before > 0)
        if last:
            pairs = _alike_across(postings, wanted, sets)
        else:
            pairs = postings.where("component != hub_component").select(F.col("hub").alias("one"), F.col("node").alias("other"))
            if first:
                pairs = pairs.groupBy("other").agg(F.min("one").alias("one"))
            else:
                before = pairs_left
        found = _confirmed(pairs.select("one", "other").distinct(), sets)
        # A table read again carries none of the predicates that Spark would infer from all earlier rounds.
        found.write.mode("append").parquet(folder)
        links = documents.sparkSession.read.schema("one long, other long").parquet(folder)
        components = connected_components(links).checkpoint()
        if last:
            break
        postings = (
            postings.where(F.lit(first) | (F.col("node") != F.col("hub"))).select("band", "node").join(components, on="node", how="left")
            .select("band", "node", F.coalesce("component", "node").alias("component")).checkpoint()
        )
    members = classes.select("set_a", "set_b", "node")
    if links is not None:
        members = members.join(components, on="node", how="left").withColumn("node", F.coalesce("component", "node"))
    component = F.when(F.col("n_shingles") > 0, F.col("node")).otherwise(F.col("doc_id"))
    return (
        rows.join(members, on=["set_a", "set_b"], how="left")
        .select("doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), component).alias("component_id"))
        .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))
    )


def without_near_duplicates(documents: DataFrame, n_words: int = 2) -> DataFrame:
    """The rows of ``documents`` that stand for their group, with their columns; one of several equal ids stays."""
    groups = near_duplicate_groups(documents, n_words).where("kept and doc_id is not null").select("doc_id").distinct()
    named = documents.where(F.col("doc_id").isNotNull()).join(groups, on="doc_id", how="left_semi")
    return named.dropDuplicates(["doc_id"]).union(documents.where(F.col("doc_id").isNull()))
