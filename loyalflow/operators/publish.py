"""Accrual and redemption outputs, the movements stage rows and the warehouse fact."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loyalflow import config as C
from loyalflow.config import LoadConfig
from loyalflow.functions import expressions as E

ACCRUAL_COLUMNS = [
    "day", "month", "store", "material", "customer", "customer_type", "movement_type",
    "points_accrued", "net", "identified_net", "ticket",
]

REDEMPTION_COLUMNS = [
    "day", "month", "store", "material", "ticket", "customer", "customer_type", "movement_type",
    "discount_gross", "discount_net", "points_redeemed", "net", "identified_net",
]

MOVEMENT_COLUMNS = [
    "day", "month", "chain", "store", "material", "ticket", "customer", "discount_gross",
    "discount_net", "identified_net", "net", "points_redeemed", "points_accrued", "movement_type",
]

FACT_COLUMNS = [
    "day", "month", "store_sk", "material_sk", "discount_gross", "discount_net", "identified_net",
    "net", "points_redeemed", "points_accrued", "movement_type",
]

ACCRUAL = "1"
REDEMPTION = "0"


def _identified(total: F.Column) -> F.Column:
    return F.when(F.col("customer_type") == F.lit(C.IDENTIFIED_CUSTOMER), total).otherwise(E.zero(E.MONEY)).cast(E.MONEY)


def points_accrual(basket: DataFrame) -> DataFrame:
    """Accrual movements (type '1').

    Grouped by day, store, product, customer, customer type, ticket and the basket
    row's own net value, so rows differing only in card or ticket total merge when
    their net is equal. Points are summed exactly in decimals (0 where the ticket
    total is 0) and rounded half away from zero to three places. Anonymous rows stay,
    with 0 points.
    """
    exact = F.coalesce(F.col("points_exact"), F.lit(0))
    grouped = basket.groupBy("day", "store", "material", "customer", "customer_type", "ticket", "net").agg(
        F.sum(exact).alias("_points"),
        F.sum("net").alias("_net"),
    )
    return grouped.select(
        "day",
        E.month_key("day").alias("month"),
        "store", "material", "customer", "customer_type",
        F.lit(ACCRUAL).alias("movement_type"),
        E.round_to(F.col("_points"), 3, E.NET3).alias("points_accrued"),
        F.col("_net").cast(E.MONEY).alias("net"),
        _identified(F.col("_net")).alias("identified_net"),
        "ticket",
    )


def points_redemption(allocated: DataFrame) -> DataFrame:
    """Redemption movements (type '0') of publishable keys.

    Sums gross loyalty discount, allocated net discount, copied POS points spent
    (NULLs ignored; all NULL stays NULL) and net per day, store, product, ticket,
    customer and customer type.
    """
    grouped = allocated.where("publishable").groupBy(
        "day", "store", "material", "ticket", "customer", "customer_type"
    ).agg(
        F.sum("loyalty_discount").alias("_gross"),
        F.sum("allocated").alias("_net_discount"),
        F.sum(F.col("points_redeemed").cast("bigint")).alias("points_redeemed"),
        F.sum("net").alias("_net"),
    )
    return grouped.select(
        "day",
        E.month_key("day").alias("month"),
        "store", "material", "ticket", "customer", "customer_type",
        F.lit(REDEMPTION).alias("movement_type"),
        F.col("_gross").cast(E.MONEY).alias("discount_gross"),
        F.col("_net_discount").cast(E.NET3).alias("discount_net"),
        F.col("points_redeemed").cast("bigint").alias("points_redeemed"),
        F.col("_net").cast(E.MONEY).alias("net"),
        _identified(F.col("_net")).alias("identified_net"),
    )


def movements(redemption: DataFrame, accrual: DataFrame, cfg: LoadConfig) -> DataFrame:
    """Union of redemption and accrual rows with the chain code; each side zero-fills the
    other's measures. A redeemed line's net appears under both movement types."""
    chain = F.lit(cfg.chain).alias("chain")
    red = redemption.select(
        "day", "month", chain, "store", "material", "ticket", "customer", "discount_gross",
        "discount_net", "identified_net", "net", "points_redeemed",
        F.lit(Decimal("0.000")).cast(E.NET3).alias("points_accrued"), "movement_type",
    )
    acc = accrual.select(
        "day", "month", chain, "store", "material", "ticket", "customer",
        F.lit(Decimal("0.00")).cast(E.MONEY).alias("discount_gross"),
        F.lit(Decimal("0.000")).cast(E.NET3).alias("discount_net"),
        "identified_net", "net",
        F.lit(0).cast(T.LongType()).alias("points_redeemed"),
        "points_accrued", "movement_type",
    )
    return red.unionByName(acc).select(*MOVEMENT_COLUMNS)


def lookup_surrogate_keys(movement_rows: DataFrame, dim_store: DataFrame, dim_material: DataFrame) -> DataFrame:
    """Replace store and product codes by warehouse surrogate keys (NULL when unknown).

    Two left joins, no aggregation: one fact row per movement. The chain column is
    kept so that the fact can be replaced by (chain, day) slice.
    """
    stores = dim_store.select(F.rtrim("store").alias("store"), "store_sk")
    materials = dim_material.select(F.rtrim("material").alias("material"), "material_sk")
    joined = movement_rows.join(stores, on="store", how="left").join(materials, on="material", how="left")
    return joined.select(*FACT_COLUMNS, "chain")
