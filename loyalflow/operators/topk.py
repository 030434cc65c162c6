"""Exact top-k per group that never ranks a whole hot group in one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k_per_group(
    df: DataFrame,
    group_cols: list[str],
    order: list[Column],
    k: int,
    salt_col: str,
    buckets: int = 32,
    rank_col: str = "rank",
) -> DataFrame:
    """The first ``k`` rows of each group under ``order``, ranked 1..k.

    Rows are first ranked inside (group, hash(salt_col) % buckets) sub-groups and
    only each sub-group's first ``k`` survive; the global top-k of a group is always
    among them, so the second ranking sees at most ``k x buckets`` rows per group.
    ``order`` must be a total order (end it with a unique tie-breaker).
    """
    salted = df.withColumn("_bucket", F.pmod(F.xxhash64(F.col(salt_col)), F.lit(buckets)))
    local = Window.partitionBy(*group_cols, "_bucket").orderBy(*order)
    survivors = salted.withColumn("_local", F.row_number().over(local)).where(F.col("_local") <= k)
    final = Window.partitionBy(*group_cols).orderBy(*order)
    ranked = survivors.withColumn(rank_col, F.row_number().over(final)).where(F.col(rank_col) <= k)
    return ranked.drop("_bucket", "_local")
