"""Run scope: the days, stores and chain codes a run works on."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loyalflow.config import LoadConfig
from loyalflow.functions import expressions as E
from loyalflow.sources.tables import day_range, rtrim_columns


def calendar_days(calendar: DataFrame, start_day: int | None, end_day: int | None) -> DataFrame:
    """Calendar days inside an inclusive range, with their month.

    A day missing from the calendar is not processed. The result has at most one
    row per calendar day of the range, which bounds it for broadcasting.
    """
    return (
        calendar.where(day_range("day", start_day, end_day) & F.col("day").isNotNull())
        .select("day")
        .distinct()
        .withColumn("month", E.month_key("day"))
    )


def restrict_to_days(df: DataFrame, days: DataFrame, cfg: LoadConfig, day_col: str = "day") -> DataFrame:
    """Keep rows of run days: a literal range (pushed to the scan) plus a semi join.

    ``days`` is the run's calendar slice, one row per day, so it is broadcast.
    """
    filtered = df.where(day_range(day_col, cfg.start_day, cfg.end_day))
    return filtered.join(
        F.broadcast(days.select(F.col("day").alias(day_col))), on=day_col, how="left_semi"
    )


def scoped_stores(store_master: DataFrame, chain_name: str, excluded: tuple[str, ...]) -> DataFrame:
    """The chain's master stores minus the exclusion list.

    The chain name compares exactly (case-sensitive) after trimming trailing spaces;
    NULL store codes drop out.
    """
    stores = rtrim_columns(store_master, ("store", "chain_name", "pos_store"))
    return stores.where(
        (F.col("chain_name") == F.lit(chain_name))
        & F.col("store").isNotNull()
        & ~F.col("store").isin(list(excluded))
    ).select("store", "store_name", "chain_name", "pos_store", "store_region")


def chain_codes(store_master: DataFrame) -> DataFrame:
    """Each distinct (trimmed) chain name with its sales chain code and ledger chain."""
    stores = rtrim_columns(store_master, ("chain_name",))
    return (
        stores.groupBy("chain_name")
        .agg(F.count(F.lit(1)).alias("stores"))
        .select(
            "chain_name",
            E.chain_code("chain_name").alias("chain"),
            E.ledger_chain(E.chain_code("chain_name")).alias("ledger_chain"),
            "stores",
        )
    )


def period_index(days: DataFrame) -> DataFrame:
    """Number the run's months from 1 in ascending order.

    The input is one row per run day, so the months are few; the global window
    over them runs in one task by design and the result is ordered by month.
    """
    months = days.groupBy("month").agg(F.count(F.lit(1)).alias("days"))
    return months.select(
        "month", F.row_number().over(Window.orderBy("month")).alias("rn"), "days"
    ).orderBy("month")
