"""Sales-side operators: eligible products, basket rows, loyalty and campaign keys."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loyalflow import config as C
from loyalflow.config import LoadConfig
from loyalflow.functions import expressions as E
from loyalflow.operators.scope import restrict_to_days
from loyalflow.sources.tables import clean, rtrim_columns

BASKET_KEY = ["day", "customer_type", "store", "customer", "ticket", "ticket_total", "card", "material"]

BASKET_COLUMNS = [
    "day", "month", "chain", "customer_type", "store", "customer", "ticket", "card", "material",
    "ticket_total", "gross", "net", "margin", "quantity", "discount", "loyalty_discount",
    "identified_net", "natural_points", "points_accrued",
]


def of_chain(sales_lines: DataFrame, cfg: LoadConfig) -> DataFrame:
    """Sales lines of the run's chain on any day, codes trimmed.

    ``startswith`` on the raw chain column is a Parquet-pushable pre-filter that the
    exact comparison on the trimmed code then confirms.
    """
    return clean(sales_lines.where(F.col("chain").startswith(cfg.chain)), "sales_lines").where(F.col("chain") == F.lit(cfg.chain))


def scan_sales(sales_lines: DataFrame, days: DataFrame, cfg: LoadConfig) -> DataFrame:
    """Sales lines of the run's chain and days, codes trimmed."""
    return of_chain(restrict_to_days(sales_lines, days, cfg), cfg)


def _units(c, scale: int):
    """A fixed-scale decimal as its exact count of smallest units (cents, thousandths)."""
    return (E.col(c) * F.lit(10 ** scale)).cast("long")


def _from_units(total, scale: int, dtype: T.DecimalType):
    """Back from a long count of smallest units to the exact decimal (multiplied, which costs far less than a division)."""
    return (total.cast(T.DecimalType(20, 0)) * F.lit(Decimal(1).scaleb(-scale))).cast(dtype)


def sales_summary(sales: DataFrame) -> DataFrame:
    """The chain's sales lines summed per basket key, before eligibility.

    The basket, the loyalty keys and the campaign discounts all derive from this one
    aggregate. Lines are dealt out by (ticket, material), which spreads evenly and
    which the reconciliation with the POS feed goes on using. Money and quantities are
    summed as exact long counts of cents and thousandths, which keeps the
    aggregation buffers fixed-width and fast, and converted back to decimals once
    per group.
    """
    is_loyalty = F.col("promo") == F.lit(C.LOYALTY_PROMO)
    is_campaign = F.col("promo").isin(list(C.CAMPAIGN_PROMOS)) & F.col("material").isin(list(C.CAMPAIGN_MATERIALS))
    discount_cents = _units("discount", 2)
    summed = sales.repartition("ticket", "material").groupBy(*BASKET_KEY).agg(
        F.sum(_units("gross", 2)).alias("_gross"),
        F.sum(_units("net", 2)).alias("_net"),
        F.sum(_units("margin", 2)).alias("_margin"),
        F.sum(_units("quantity", 3)).alias("_quantity"),
        F.sum(discount_cents).alias("_discount"),
        F.sum(F.when(is_loyalty, discount_cents)).alias("_loyalty"),
        F.count(F.when(is_loyalty, 1)).alias("loyalty_lines"),
        F.bool_or(F.coalesce(is_campaign, F.lit(False))).alias("has_campaign"),
        F.sum(F.when(is_campaign, discount_cents)).alias("_campaign"),
    )
    return summed.select(
        *BASKET_KEY,
        _from_units(F.col("_gross"), 2, E.MONEY).alias("gross"),
        _from_units(F.col("_net"), 2, E.MONEY).alias("net"),
        _from_units(F.col("_margin"), 2, E.MONEY).alias("margin"),
        _from_units(F.col("_quantity"), 3, E.QTY).alias("quantity"),
        _from_units(F.col("_discount"), 2, E.MONEY).alias("discount"),
        _from_units(F.coalesce(F.col("_loyalty"), F.lit(0)), 2, E.MONEY).alias("loyalty_discount"),
        "loyalty_lines",
        "has_campaign",
        _from_units(F.col("_campaign"), 2, E.MONEY).alias("campaign_part"),
    )


def eligible_materials(sales: DataFrame, material_master: DataFrame, cfg: LoadConfig) -> DataFrame:
    """(day, material) pairs bought by an identified customer that day and in the master.

    Eligibility is per day, so a range is the union of its single days. Only three
    columns of ``sales`` are read, and equal pairs collapse before the shuffle. The
    master can hold about a million products and is never force-broadcast.
    """
    master = rtrim_columns(material_master.select("material"), ("material",)).where(F.col("material").isNotNull())
    bought = (
        sales.where(F.col("customer_type") == F.lit(C.IDENTIFIED_CUSTOMER))
        .select("day", "material")
        .distinct()
    )
    return bought.join(master, on="material", how="left_semi").select(
        F.lit(cfg.chain).alias("chain"), "day", "material"
    )


def mark_eligible(summary: DataFrame, eligible: DataFrame) -> DataFrame:
    """The sales summary with a flag for eligible (day, material) pairs."""
    pairs = eligible.select("day", "material", F.lit(True).alias("_eligible"))
    return summary.join(pairs, on=["day", "material"], how="left").withColumn("eligible", F.col("_eligible").isNotNull()).drop("_eligible")


def basket_build(kept: DataFrame, cfg: LoadConfig, *more: str) -> DataFrame:
    """Basket rows from summary rows of eligible products, with the columns named in ``more``.

    Besides the published columns they keep ``points_exact`` (the prorated points in
    decimals, which the accrual sums before rounding) and ``loyalty_lines``.
    """
    natural = E.natural_points("customer_type", "ticket_total")
    exact = E.prorated_points_exact(natural, "gross", "ticket_total")
    return kept.select(
        "day",
        E.month_key("day").alias("month"),
        F.lit(cfg.chain).alias("chain"),
        "customer_type", "store", "customer", "ticket", "card", "material",
        "ticket_total", "gross", "net", "margin", "quantity", "discount", "loyalty_discount",
        F.when(F.col("customer_type") == F.lit(C.IDENTIFIED_CUSTOMER), F.col("net"))
        .otherwise(E.zero(E.MONEY)).cast(E.MONEY).alias("identified_net"),
        natural.alias("natural_points"),
        exact.cast(T.DoubleType()).alias("points_accrued"),
        exact.alias("points_exact"),
        "loyalty_lines",
        *more,
    )


def loyalty_keys(basket: DataFrame) -> DataFrame:
    """(ticket, material) of eligible products sold under the loyalty promotion, with line counts."""
    return basket.where(F.col("loyalty_lines") > 0).groupBy("ticket", "material").agg(
        F.sum("loyalty_lines").cast("bigint").alias("lines")
    )


def campaign_lines(summary: DataFrame) -> DataFrame:
    """Summary rows holding lines of a listed campaign promotion on a listed product."""
    return summary.where("has_campaign")


def campaign_discounts(summary: DataFrame) -> DataFrame:
    """Campaign discount per (ticket, material) of listed promotions on listed products.

    Product eligibility does not apply here.
    """
    return campaign_lines(summary).groupBy("ticket", "material").agg(
        F.sum("campaign_part").cast(E.MONEY).alias("campaign_discount")
    )


def ticket_natural_points(sales: DataFrame) -> DataFrame:
    """Natural points per distinct (ticket, customer_type, ticket_total)."""
    return (
        sales.select("ticket", "customer_type", "ticket_total")
        .distinct()
        .withColumn("natural_points", E.natural_points("customer_type", "ticket_total"))
    )


def prorated_points(basket: DataFrame) -> DataFrame:
    """Each basket row's share of its ticket amount and of the ticket's natural points."""
    return basket.select(
        *BASKET_KEY,
        E.ticket_share("gross", "ticket_total").alias("ticket_share"),
        "points_accrued",
    )
