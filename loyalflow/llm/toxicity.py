"""Toxicity of texts from two smoothed models of words, one toxic and one ordinary.

Each model is a Kneser-Ney model of labelled texts: a word's count is discounted, and
what is taken goes to its first letters, where the number of different words counts
instead of their frequency; last come counts that both models share. So a rare word is
judged by its stem, and an unknown stem tells nothing. The two log-likelihoods are
compared, divided by the length, over the whole text and over its worst passage: few
insults show in the passage, and many mildly telling words in the whole.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loyalflow.llm.text import null_ids, with_ids
from loyalflow.sources.sinks import shared_root

#: Labelled documents that the models learn from, about.
TRAINING_DOCUMENTS = 24_000
DISCOUNT = 0.75
#: Letters of the stems that a word falls back on, longest first.
STEMS = (5, 4)
#: Words of a passage.
PASSAGE = 5

_SIGNS = ".,;:!?|#*$%&\"'()[]<>"


def _words(text: str | None) -> list[str]:
    return [w.strip(_SIGNS) for w in (text or "").lower().split()]


def _distinct(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        words = [sorted(set(_words(t)) - {""}) for t in batch["text"]]
        yield pd.DataFrame({"toxic": batch["toxic"].repeat([len(w) for w in words]), "word": [w for own in words for w in own]})


def _ratios(documents: DataFrame) -> dict[str, float]:
    """Log-likelihood ratio of words and stems, toxic against ordinary. Stems end in a star, which no word does."""
    counts = (
        documents.mapInPandas(_distinct, "toxic int, word string").groupBy("word")
        .agg(F.count_if(F.col("toxic") == 1).alias("toxic"), F.count_if(F.col("toxic") == 0).alias("ordinary")).checkpoint()
    )
    above = None
    ratios: dict[str, float] = {}
    for letters in (*reversed(STEMS), None):
        if letters is None:
            level = counts.withColumn("key", F.col("word"))
        else:
            level = counts.groupBy(F.left("word", F.lit(letters)).alias("key")).agg(
                F.count_if(F.col("toxic") > 0).alias("toxic"), F.count_if(F.col("ordinary") > 0).alias("ordinary")
            )
        totals = level.agg(*(f(c) for c in ("toxic", "ordinary") for f in (F.sum, lambda c: F.count_if(F.col(c) > 0)))).first()
        both = F.col("toxic") + F.col("ordinary")
        if above is None:
            level = level.withColumns({f"{c}_before": both / ((totals[0] or 0) + (totals[2] or 0)) for c in ("toxic", "ordinary")})
        else:
            share = both / F.sum(both).over(Window.partitionBy("stem"))
            level = level.withColumn("stem", F.left("key", F.lit(letters_above))).withColumn("share", share).join(above, on="stem")
            level = level.withColumns({f"{c}_before": F.col("share") * F.col(f"{c}_p") for c in ("toxic", "ordinary")})
        for c, total, kinds in (("toxic", totals[0], totals[1]), ("ordinary", totals[2], totals[3])):
            rest = DISCOUNT * kinds / total if total else 1.0
            level = level.withColumn(f"{c}_p", F.greatest(F.col(c) - DISCOUNT, F.lit(0)) / max(total or 0, 1) + rest * F.col(f"{c}_before"))
        ratio = F.log(F.col("toxic_p") / F.col("ordinary_p"))
        ratios |= {r[0] + "*" * (letters is not None): r[1] for r in level.select("key", ratio).collect()}
        above = level.select(F.col("key").alias("stem"), "toxic_p", "ordinary_p")
        letters_above = letters
    return ratios


def text_ratios(text: str | None, ratios: dict[str, float]) -> tuple[float, float]:
    """Log-likelihood ratio for each word, in the most toxic passage of a text and in all of it."""
    own = [0.0] * PASSAGE
    for word in _words(text):
        ratio = ratios.get(word)
        if ratio is None:
            ratio = next((ratios[stem] for n in STEMS if (stem := word[:n] + "*") in ratios), 0.0)
        own.append(ratio)
    if len(own) == PASSAGE:
        return 0.0, 0.0
    sums = np.cumsum(own)
    return float((sums[PASSAGE:] - sums[:-PASSAGE]).max()) / PASSAGE, float(sums[-1]) / (len(own) - PASSAGE)


def _rate(batches: Iterator[pd.DataFrame], ratios: dict[str, float]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        rated = np.array([text_ratios(t, ratios) for t in batch["text"]]).reshape(-1, 2)
        yield batch.drop(columns="text").assign(passage=rated[:, 0], whole=rated[:, 1])


def _fit(rated: pd.DataFrame) -> list[float]:
    """Slopes for passage and whole text, and offset, of a logistic curve through rated toxic and ordinary texts."""
    design, toxic = np.column_stack([rated["passage"], rated["whole"], np.ones(len(rated))]), rated["toxic"].to_numpy(float)
    weight = np.array([5.0, 0.0, -3.0])
    if rated.empty:
        return weight.tolist()
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(design @ weight, -30, 30)))
        slope = design.T @ (toxic - p) - 0.01 * weight
        curve = (design.T * (p * (1 - p))) @ design + 0.01 * np.eye(3)
        weight = weight + np.clip(np.linalg.solve(curve, slope), -2, 2)
    return weight.tolist()


def score_toxicity(documents: DataFrame, labels: DataFrame, held_out: Column) -> DataFrame:
    """``(doc_id, held_out, score, predicted)`` for each row of ``documents(doc_id, text)``.

    Learns from ``labels(doc_id, toxic)`` of the documents that are not ``held_out``: a
    bounded sample of these, three quarters for the models and the rest for turning
    ratios into probabilities. Of several labels for one id the highest counts. A null
    or empty text gets the score of a text without a toxic word. Without labels all
    scores are low.
    """
    shared_root(documents.sparkSession)
    docs = with_ids(documents, held_out=F.coalesce(held_out, F.lit(False)))
    known = labels.where("doc_id IS NOT NULL AND toxic IS NOT NULL").groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
    share = min(1.0, TRAINING_DOCUMENTS / max(known.count(), 1))
    fate = F.pmod(F.xxhash64(F.lit("sample"), "doc_id"), F.lit(1 << 20))
    known = known.where(fate < int(share * (1 << 20)) + 1).withColumn("calibrates", fate % 4 == 0)
    sample = docs.where("NOT held_out").join(known, on="doc_id").select("text", "toxic", "calibrates").checkpoint()
    ratios = _ratios(sample.where("NOT calibrates").select("text", "toxic"))
    rated = sample.where("calibrates").select("text", "toxic").mapInPandas(lambda b: _rate(b, ratios), "toxic int, passage double, whole double")
    passage, whole, offset = _fit(rated.toPandas())
    result = docs.mapInPandas(lambda b: _rate(b, ratios), "doc_id long, held_out boolean, passage double, whole double")
    score = 1 / (1 + F.exp(-(passage * F.col("passage") + whole * F.col("whole") + offset)))
    return null_ids(result.select("doc_id", "held_out", score.alias("score"))).withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
