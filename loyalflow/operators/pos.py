"""POS feed operators: recode stores, build ticket keys, find redemptions, stage lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loyalflow import config as C
from loyalflow.config import LoadConfig
from loyalflow.functions import expressions as E
from loyalflow.operators.scope import restrict_to_days, scoped_stores
from loyalflow.sources.tables import clean, rtrim_columns

CLEAN_COLUMNS = [
    "day", "month", "store", "pos_store", "register", "ticket_no", "sale_time", "ticket",
    "material", "pos_points_earned", "points_redeemed", "promo_units",
]

STAGED_COLUMNS = [
    "day", "month", "chain", "pos_store", "store", "register", "ticket_no", "sale_time",
    "ticket", "material", "pos_points_earned", "points_redeemed", "promo_units", "is_redemption",
]


def pos_store_normalization(pos_lines: DataFrame) -> DataFrame:
    """Lines per (raw trimmed code, recoded code) over the whole feed."""
    trimmed = rtrim_columns(pos_lines.select("pos_store"), ("pos_store",))
    return (
        trimmed.select(F.col("pos_store").alias("raw_pos_store"), E.normalize_pos_store("pos_store").alias("pos_store"))
        .groupBy("raw_pos_store", "pos_store")
        .agg(F.count(F.lit(1)).alias("lines"))
    )


def scan_pos(pos_lines: DataFrame, days: DataFrame, cfg: LoadConfig) -> DataFrame:
    """POS rows of the run days, codes trimmed and the store code recoded."""
    pos = restrict_to_days(pos_lines, days, cfg)
    pos = clean(pos, "pos_lines")
    return pos.withColumn("pos_store", E.normalize_pos_store("pos_store"))


def pos_ticket_keys(pos_lines: DataFrame, store_master: DataFrame, days: DataFrame, cfg: LoadConfig) -> DataFrame:
    """Attach master store and the ticket key to each POS line of the chain and days.

    Inner join on the recoded code; a code shared by two stores yields both rows.
    The store master does not grow with the feed, so the planner broadcasts it
    from its file-size estimate and falls back to a sort-merge join beyond the
    threshold.
    """
    pos = scan_pos(pos_lines, days, cfg)
    stores = scoped_stores(store_master, cfg.chain_name, cfg.excluded_stores).select("store", "pos_store")
    joined = pos.join(stores, on="pos_store", how="inner")
    return joined.select(
        "day",
        E.month_key("day").alias("month"),
        "store",
        "pos_store",
        "register",
        "ticket_no",
        "sale_time",
        E.ticket_key("store", "day", "register", "ticket_no", "sale_time").alias("ticket"),
        "material",
        "promo",
        "pos_points_earned",
        "points_redeemed",
        "promo_units",
        "cashier",
    )


def _redemption_signal():
    return (F.col("promo") == F.lit(C.LOYALTY_PROMO)) | (F.col("points_redeemed") > 0)


def pos_redemption_keys(keyed: DataFrame) -> DataFrame:
    """Distinct POS keys with the loyalty promotion or points spent, and which of the two."""
    promo = F.coalesce(F.col("promo") == F.lit(C.LOYALTY_PROMO), F.lit(False))
    points = F.coalesce(F.col("points_redeemed") > 0, F.lit(False))
    return (
        keyed.where(promo | points)
        .groupBy("day", "store", "ticket", "material")
        .agg(F.bool_or(promo).alias("by_promo"), F.bool_or(points).alias("by_points"))
    )


def _has_material():
    return F.col("material").isNotNull() & (F.col("material") != F.lit(""))


def pos_clean_lines(keyed: DataFrame) -> DataFrame:
    """Drop lines without a product, leave out promo, collapse identical lines (with copies)."""
    return (
        keyed.where(_has_material())
        .groupBy(*CLEAN_COLUMNS)
        .agg(F.count(F.lit(1)).alias("copies"))
    )


def stage_pos_lines(keyed: DataFrame, cfg: LoadConfig) -> DataFrame:
    """Clean, collapse and mark redemption lines: the ``pos_staged`` snapshot.

    Lines are partitioned once by a hash of (ticket, material); the collapse of identical
    lines and the per-key redemption flag both use that partitioning. The flag's window
    sorts by the hash first: ticket keys begin alike, so comparing them is slow. A NULL
    ticket never matches another line, so its rows are never redemptions; they are spread
    by their other values so that they cannot pile up in one task.
    """
    spread = F.when(F.col("ticket").isNull(), F.xxhash64(*(c for c in CLEAN_COLUMNS if c != "ticket"))).otherwise(F.xxhash64("ticket", "material"))
    lines = keyed.where(_has_material()).withColumn("_spread", spread).repartition("_spread")
    collapsed = lines.groupBy(*CLEAN_COLUMNS, "_spread").agg(
        F.bool_or(F.coalesce(_redemption_signal(), F.lit(False)) & F.col("ticket").isNotNull()).alias("_signal")
    )
    per_key = Window.partitionBy("_spread", "ticket", "material")
    flagged = collapsed.withColumn("is_redemption", F.max("_signal").over(per_key))
    return flagged.withColumn("chain", F.lit(cfg.chain)).select(*STAGED_COLUMNS)
