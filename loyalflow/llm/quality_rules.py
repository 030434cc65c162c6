"""Quality rules for texts, with cutoffs whose risk of rejecting a good document is bounded.

Fixed rules reject texts that are too short or repeat themselves. Further rules
compare a rate (such as capitals among characters) with a cutoff. Labelled documents
that took no part in anything else choose the cutoffs, separately for each language:
a cutoff may be used only if an exact binomial test shows, at level ``DELTA`` over all
languages and rules together, that it rejects at most the allowed share of good ones.

Everything is expressed in Spark's own functions; no text leaves the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loyalflow.llm.text import SPACE_PATTERN
from loyalflow.sources.sinks import shared_root

LEAST_WORDS = 10
MOST_REPEATED_PERCENT = 20
#: Share of a language's good documents that all rules together may reject, and the chance of exceeding it.
RISK, DELTA = 0.02, 0.05
#: Rates are compared in steps of one 200th.
STEPS = 200

#: The figures whose ratio each rule limits.
RULES = {"symbols": ("n_symbols", "word_chars"), "capitals": ("n_capitals", "word_chars"), "duplicate_lines": ("n_dup_lines", "n_lines")}

_RUN = 5


def _in_repeated_runs(places: Column) -> Column:
    """Words covered by runs that start at the given ascending places."""
    nothing = F.struct(F.lit(0).alias("end"), F.lit(0).alias("words"))
    return F.aggregate(
        places, nothing,
        lambda done, at: F.struct((at + _RUN).alias("end"), (done["words"] + at + _RUN - F.greatest(done["end"], at)).alias("words")),
        lambda done: done["words"],
    )


def measure(documents: DataFrame) -> DataFrame:
    """``documents(doc_id, text, lang)`` without texts, with the figures that the rules look at.

    ``n_repeat_words`` counts the words inside runs of five words that occur at least
    twice in the text. A null text has no words.
    """
    words = documents.select(
        F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("lang", F.lit("")).alias("stratum"), F.coalesce("text", F.lit("")).alias("text"),
    ).withColumn("words", F.array_remove(F.split("text", SPACE_PATTERN), ""))
    starts = F.when(F.size("words") >= _RUN, F.sequence(F.lit(0), F.size("words") - _RUN)).otherwise(F.array().cast("array<int>"))
    runs = words.select(
        "doc_id", "stratum", F.size("words").cast("long").alias("n_words"), F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.regexp_count("text", F.lit("[#*$%&|<>]")).cast("long").alias("n_symbols"), F.regexp_count("text", F.lit("[A-Z]")).cast("long").alias("n_capitals"),
        F.filter(F.split("text", "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]")).alias("lines"),
        F.transform(starts, lambda at: F.xxhash64(*(F.get("words", at + k) for k in range(_RUN)))).alias("runs"),
    )
    # Only texts with a repeated run pay for the sort that brings equal runs together.
    repeated = F.size(F.array_distinct("runs")) < F.size("runs")
    ordered = runs.withColumn("ordered", F.when(repeated, F.array_sort(F.transform("runs", lambda run, at: F.struct(run.alias("run"), at.alias("at"))))))
    beside = lambda at: F.get("ordered", at)["run"]
    again = F.filter("ordered", lambda own, k: F.coalesce(own["run"] == beside(k - 1), F.lit(False)) | F.coalesce(own["run"] == beside(k + 1), F.lit(False)))
    places = F.array_sort(F.transform(again, lambda run: run["at"]))
    return ordered.select(
        "doc_id", "stratum", "n_words", "word_chars", "n_symbols", "n_capitals", F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.coalesce(_in_repeated_runs(places), F.lit(0)).cast("long").alias("n_repeat_words"),
    ).withColumn("base_failed", (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED_PERCENT * F.col("n_words")))


def _step(rule: str) -> Column:
    part, whole = RULES[rule]
    return F.coalesce(F.ceil(F.try_divide(F.col(part) * STEPS, F.col(whole))), F.lit(0)).cast("int")


def log_binomial_tail(n: Column, k: Column, p: float) -> Column:
    """Logarithm of the probability of at most ``k`` hits among ``n`` with chance ``p`` each, term by term."""
    none = n * F.log(F.lit(1 - p))
    odds = F.log(F.lit(p / (1 - p)))

    def add(done: Column, hits: Column) -> Column:
        term = done["term"] + F.log((n - hits + 1) / hits) + odds
        high, low = F.greatest(done["total"], term), F.least(done["total"], term)
        return F.struct(term.alias("term"), (high + F.log1p(F.exp(low - high))).alias("total"))

    start = F.struct(none.alias("term"), none.alias("total"))
    return F.when(k == 0, none).otherwise(F.aggregate(F.sequence(F.lit(1), F.greatest(k, F.lit(1))), start, add, lambda done: done["total"]))


def certified_cutoffs(measured: DataFrame, labels: DataFrame) -> DataFrame:
    """``(stratum, rule, cutoff)``: the certified cutoffs that reject most bad documents net of good ones.

    Stricter cutoffs are tested only after all looser ones have passed, so that
    testing several needs no further correction. A language with too few labelled
    good documents gets no cutoff.
    """
    quality = labels.groupBy("doc_id").agg(F.min("quality").alias("quality")).where("doc_id IS NOT NULL AND quality IS NOT NULL")
    rates = F.explode(F.array(*(F.struct(F.lit(name).alias("rule"), _step(name).alias("step")) for name in RULES)))
    steps = (
        measured.where("NOT base_failed").join(quality, on="doc_id").select("stratum", "quality", rates.alias("at"))
        .groupBy("stratum", "at.rule", "at.step").agg(F.count_if(F.col("quality") == 1).alias("good"), F.count_if(F.col("quality") == 0).alias("bad"))
    )
    group = Window.partitionBy("stratum", "rule")
    above = group.orderBy(F.desc("step")).rowsBetween(Window.unboundedPreceding, -1)
    tested = steps.select(
        "stratum", "rule", "step", F.sum("good").over(group).alias("n_good"),
        F.coalesce(F.sum("good").over(above), F.lit(0)).alias("good_lost"), F.coalesce(F.sum("bad").over(above), F.lit(0)).alias("bad_caught"),
    )
    n_tests = steps.select(F.count_distinct("stratum", "rule")).scalar()
    share = RISK / len(RULES)
    passed = (F.col("good_lost") <= share * F.col("n_good")) & (log_binomial_tail(F.col("n_good"), F.col("good_lost"), share) <= F.log(F.lit(DELTA) / n_tests))
    gain = F.col("bad_caught") - F.col("good_lost")
    return tested.where(passed & (gain > 0)).groupBy("stratum", "rule").agg(F.max_by("step", F.struct(gain, F.col("step"))).alias("cutoff"))


def judge(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """The figures, ``base_failed`` and ``kept`` for each row of ``documents(doc_id, text, lang)``.

    ``labels(doc_id, quality)`` marks good documents with 1 and bad ones with 0; of
    several labels for one id the lowest counts. A row without an id is judged like
    others but teaches nothing. Null languages form a group of their own, and other
    columns are ignored.
    """
    shared_root(documents.sparkSession)
    measured = measure(documents).checkpoint()
    cutoffs = certified_cutoffs(measured, labels).groupBy("stratum").agg(F.map_from_entries(F.collect_list(F.struct("rule", "cutoff"))).alias("cutoffs"))
    within = [F.coalesce(_step(name) <= F.col("cutoffs")[name], F.lit(True)) for name in RULES]
    kept = ~F.col("base_failed")
    for rule in within:
        kept = kept & rule
    return measured.join(cutoffs, on="stratum", how="left").withColumn("kept", kept).drop("stratum", "cutoffs", "n_lines", "n_capitals")


def without_low_quality(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``documents`` whose id no rule rejects, with their columns. Rows without an id stay."""
    rejected = judge(documents, labels).where("NOT kept").select("doc_id").distinct()
    return documents.join(rejected, on="doc_id", how="left_anti").select(documents.columns)
