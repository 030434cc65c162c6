"""Remove tax from loyalty discounts and rescale each day's total to the finance ledger.

Per-day totals (allocation base, ledger target) are aggregated to one row per run
day and broadcast back; no window ever spans a whole day.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loyalflow.config import LoadConfig
from loyalflow.functions import expressions as E
from loyalflow.operators.basket import BASKET_KEY
from loyalflow.sources.tables import day_range, rtrim_columns


def ledger_target(ledger: DataFrame, dim_day: DataFrame, dim_store: DataFrame, days: DataFrame,
                  cfg: LoadConfig) -> DataFrame:
    """Per run day: -1 x the chain's loyalty net in the ledger, at two decimals.

    Entries count when their day is in ``dim_day`` and their store belongs to the
    chain's ledger chain in ``dim_store``; reversals and re-posts all count. A day
    with no qualifying value gets NULL.
    """
    entries = ledger.where(day_range("day", cfg.start_day, cfg.end_day)).select("day", "store_sk", "loyalty_net")
    chain_stores = rtrim_columns(dim_store, ("store",)).where(
        F.col("ledger_chain") == F.lit(cfg.ledger_chain)
    ).select("store_sk").distinct()
    known_days = dim_day.select("day").distinct()
    qualifying = (
        entries.join(F.broadcast(days.select("day")), on="day", how="left_semi")
        .join(known_days, on="day", how="left_semi")
        .join(chain_stores, on="store_sk", how="left_semi")
    )
    per_day = qualifying.groupBy("day").agg(
        E.round_to(-F.sum("loyalty_net"), 2, E.AMOUNT2).alias("target")
    )
    return days.select("day").join(F.broadcast(per_day), on="day", how="left")


def with_loyalty_discount_net(basket: DataFrame) -> DataFrame:
    return basket.withColumn(
        "loyalty_discount_net", E.net_discount_fixed("loyalty_discount", "net", "gross")
    )


def allocation_base(enriched: DataFrame, days: DataFrame) -> DataFrame:
    """Per run day: the rounded sum of tax-free loyalty discount over valid rows, 0 if none."""
    valid = enriched.where("valid")
    per_day = valid.groupBy("day").agg(
        F.sum("loyalty_discount_net").alias("_sum"), F.count(F.lit(1)).alias("valid_rows")
    )
    out = days.select("day").join(F.broadcast(per_day), on="day", how="left")
    return out.select(
        "day",
        F.coalesce(E.round_to(F.col("_sum"), 2, E.AMOUNT2), F.lit(Decimal("0.00")).cast(E.AMOUNT2)).alias("base"),
        F.coalesce(F.col("valid_rows"), F.lit(0)).cast("bigint").alias("valid_rows"),
    )


def allocate(enriched: DataFrame, base: DataFrame, target: DataFrame) -> DataFrame:
    """Spread each day's ledger target over its valid rows in proportion to their weight.

    allocated = loyalty_discount_net x target / base at three decimals for valid rows
    (multiplying first keeps the decimal scale), 0 for other rows, when the base is 0
    or the target is NULL. The residual is not redistributed.
    """
    totals = base.select("day", "base").join(target.select("day", "target"), on="day", how="left")
    joined = enriched.join(F.broadcast(totals), on="day", how="left")
    share = F.try_divide(F.col("loyalty_discount_net") * F.col("target"), F.col("base"))
    allocated = F.when(
        F.col("valid") & (F.col("base") != 0) & F.col("target").isNotNull(), E.round_to(share, 3, E.NET3)
    )
    return joined.withColumn("allocated", F.coalesce(allocated, E.zero(E.NET3)))


def discount_allocation(allocated: DataFrame) -> DataFrame:
    return allocated.select(
        *BASKET_KEY, "valid", "loyalty_discount_net", "base", "target", "allocated"
    )
