"""Approximate and heavy-hitter summaries of the sales stage.

Distinct counts use HyperLogLog++ and quantiles use Spark's
Greenwald-Khanna-style ``percentile_approx``; both are mergeable partial
aggregates, so a hot store or day costs one small sketch per task, never one
task holding the group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loyalflow import config as C


def approx_distinct_customers(sales_lines: DataFrame, rsd: float = 0.01) -> DataFrame:
    rows = sales_lines.select(F.col("day"), F.rtrim("store").alias("store"), F.rtrim("customer").alias("customer"))
    return rows.groupBy("day", "store").agg(
        F.approx_count_distinct("customer", rsd).cast("double").alias("customers_estimate"),
        F.count(F.lit(1)).alias("lines"),
    )


def approx_ticket_total_quantiles(sales_lines: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Median, 90th and 99th percentile of identified ticket amounts per chain and day.

    Each distinct (ticket, ticket_total) counts once; the distinct step is a
    shuffle on the ticket key, which spreads evenly.
    """
    tickets = (
        sales_lines.where((F.col("customer_type") == F.lit(C.IDENTIFIED_CUSTOMER)) & F.col("ticket_total").isNotNull())
        .select(F.rtrim("chain").alias("chain"), "day", F.rtrim("ticket").alias("ticket"), "ticket_total")
        .distinct()
    )
    agg = tickets.groupBy("chain", "day").agg(
        F.count(F.lit(1)).alias("tickets"),
        F.percentile_approx(F.col("ticket_total").cast("double"), [0.5, 0.9, 0.99], accuracy).alias("_q"),
    )
    return agg.select(
        "chain", "day", "tickets",
        F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99"),
    )


def approx_top_materials(sales_lines: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Products with at least ``min_share`` of their chain's sales lines.

    Counts per (chain, material) are exact: the aggregate combines map-side and
    spills when it outgrows memory, so memory per task stays bounded while the
    reported counts carry no sketch error. Per-chain totals are one row per chain.
    """
    lines = sales_lines.select(F.rtrim("chain").alias("chain"), F.rtrim("material").alias("material"))
    per_material = lines.groupBy("chain", "material").agg(F.count(F.lit(1)).alias("lines_estimate"))
    totals = lines.groupBy("chain").agg(F.count(F.lit(1)).alias("_n"))
    joined = per_material.join(totals, on="chain", how="inner")
    return joined.where(F.col("lines_estimate") >= F.lit(min_share) * F.col("_n")).select(
        "chain", "material", "lines_estimate",
        (F.col("lines_estimate") / F.col("_n")).alias("share_estimate"),
    )
