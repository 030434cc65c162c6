"""Products that customers buy together."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loyalflow.sources.sinks import shared_root


def materials_bought_together(sales: DataFrame, min_support: Decimal = Decimal("0.001")) -> DataFrame:
    """Pairs of products on at least ``min_support`` of all tickets, with support, confidence and lift.

    A pair can't be more frequent than its rarer product, so rare products go before any
    pair is formed. Those left number at most (products per ticket / ``min_support``),
    which also bounds the pairs of the largest ticket. Pairs are counted where they are
    formed before anything is exchanged.
    """
    shared_root(sales.sparkSession)
    lines = sales.where("quantity > 0").select("ticket", "material").where("ticket IS NOT NULL AND material IS NOT NULL").distinct().checkpoint()
    n = lines.agg(F.count_distinct("ticket")).first()[0]
    enough = F.lit(min_support * n)
    frequent = lines.groupBy("material").agg(F.count(F.lit(1)).alias("held")).where(F.col("held") >= enough)
    baskets = lines.join(frequent.select("material"), on="material", how="left_semi").groupBy("ticket").agg(F.array_sort(F.collect_list("material")).alias("own"))
    firsts = baskets.where(F.size("own") > 1).select("own", F.posexplode("own").alias("at", "material_a"))
    pairs = firsts.select("material_a", F.explode(F.slice("own", F.col("at") + 2, F.size("own"))).alias("material_b"))
    counted = pairs.groupBy("material_a", "material_b").agg(F.count(F.lit(1)).alias("tickets")).where(F.col("tickets") >= enough)
    held = lambda side: frequent.select(F.col("material").alias(f"material_{side}"), F.col("held").alias(f"held_{side}"))
    share = lambda part, whole: (F.col(part).cast("double") / whole)
    return counted.join(held("a"), on="material_a").join(held("b"), on="material_b").select(
        "material_a", "material_b", "tickets", share("tickets", F.lit(n)).alias("support"),
        share("tickets", F.col("held_a")).alias("confidence_ab"), share("tickets", F.col("held_b")).alias("confidence_ba"),
        (share("tickets", F.lit(n)) / (share("held_a", F.lit(n)) * share("held_b", F.lit(n)))).alias("lift"),
    )
