"""Reconcile loyalty redemptions between the POS feed and the sales table.

Summed sales rows and staged POS lines lie side by side, partitioned by (ticket,
material), so each feed is read and shuffled once. Totals over a key tell its
membership flags, the POS line to copy and the campaign discount: as an aggregate
they give one row per key, as a window they go onto the basket rows directly. Keys
compare as columns, and a key with a NULL part never matches.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loyalflow.functions import expressions as E

KEY = ["ticket", "material"]

FLAG_COLUMNS = [
    "is_campaign", "is_loyalty", "in_sales", "in_pos", "pos_non_redemption",
    "other_concept", "valid", "publishable",
]

#: What the reconciliation adds to a basket row.
FACT_COLUMNS = ["valid", "publishable", "is_campaign", "campaign_discount", "matched", "pos_points_earned", "points_redeemed", "promo_units"]

_SALES_COLUMNS = [
    "day", "customer_type", "store", "customer", "ticket_total", "card", "gross", "net", "margin", "quantity", "discount",
    "loyalty_discount", "loyalty_lines", "eligible",
]


def _pick() -> Column:
    """The POS redemption line to copy among competing ones: highest points spent, then
    earned, then units, NULLs last."""
    value = F.struct(
        F.col("points_redeemed").isNotNull().alias("has_redeemed"), F.col("points_redeemed"),
        F.col("pos_points_earned").isNotNull().alias("has_earned"), F.col("pos_points_earned"),
        F.col("promo_units").isNotNull().alias("has_units"), F.col("promo_units"),
    )
    return F.when(F.col("is_redemption"), value)


def _has_key() -> Column:
    return F.col("ticket").isNotNull() & F.col("material").isNotNull()


def side_by_side(marked: DataFrame, pos_staged: DataFrame) -> DataFrame:
    """Rows of both feeds in one frame; ``marked`` is the sales summary with ``eligible``.

    A POS line is not ``eligible`` and has no sales columns. Without a whole key it
    can't match and is left out.
    """
    sales = marked.select(
        *KEY, *_SALES_COLUMNS, F.col("has_campaign").alias("campaign"), F.when(F.col("has_campaign"), F.col("campaign_part")).alias("campaign_part"),
        F.lit(False).alias("in_pos"), F.lit(False).alias("not_redeemed"),
    )
    pos = pos_staged.where(_has_key()).select(
        *KEY, F.lit(False).alias("eligible"), F.lit(False).alias("campaign"), F.lit(True).alias("in_pos"),
        (~F.col("is_redemption")).alias("not_redeemed"), _pick().alias("pick"),
    )
    return sales.unionByName(pos, allowMissingColumns=True)


def _is_loyalty() -> Column:
    return F.col("eligible") & (F.col("loyalty_lines") > 0)


def key_facts(marked: DataFrame, pos_staged: DataFrame, days: DataFrame, require_pos_redemption: bool = False) -> DataFrame:
    """Membership flags per (ticket, material)."""
    run_days = F.broadcast(days.select(F.col("day").alias("_run_day")))
    # Keys that only the POS has count when the day in their ticket is a run day.
    both = side_by_side(marked, pos_staged).where(_has_key())
    dated = both.join(run_days, on=E.ticket_day("ticket") == F.col("_run_day"), how="left")
    any_of = lambda c: F.bool_or(F.coalesce(c, F.lit(False)))
    facts = dated.groupBy(*KEY).agg(
        any_of(_is_loyalty()).alias("is_loyalty"), any_of(F.col("campaign")).alias("is_campaign"), any_of(F.col("eligible")).alias("in_sales"),
        any_of(F.col("in_pos")).alias("in_pos"), any_of(F.col("not_redeemed")).alias("pos_non_redemption"),
        any_of(F.col("not_redeemed") & F.col("_run_day").isNotNull()).alias("from_pos"), any_of(F.col("in_pos") & ~F.col("not_redeemed")).alias("redeemed"),
    )
    valid = F.col("is_loyalty") & F.col("redeemed" if require_pos_redemption else "in_pos")
    return facts.select(
        *KEY,
        (F.col("is_loyalty") | F.col("is_campaign") | F.col("from_pos")).alias("in_universe"),
        F.col("is_loyalty").alias("from_loyalty"), F.col("is_campaign").alias("from_campaign"), "from_pos",
        "is_campaign", "is_loyalty", "in_sales", "in_pos", "pos_non_redemption",
        (F.col("in_sales") & ~(F.col("is_loyalty") | F.col("is_campaign"))).alias("other_concept"),
        valid.alias("valid"), (valid & ~F.col("is_campaign")).alias("publishable"),
    )


def reconciliation(facts: DataFrame) -> DataFrame:
    """One row per universe key with the five membership flags and their verdicts."""
    return facts.where("in_universe").select(*KEY, *FLAG_COLUMNS)


def recon_universe(facts: DataFrame) -> DataFrame:
    return facts.where("in_universe").select(*KEY, "from_loyalty", "from_campaign", "from_pos")


def promoted_keys(facts: DataFrame) -> DataFrame:
    return facts.where(F.col("is_loyalty") | F.col("is_campaign")).select(*KEY, "is_loyalty", "is_campaign")


def other_concept_keys(facts: DataFrame) -> DataFrame:
    return facts.where(F.col("in_universe") & F.col("other_concept")).select(*KEY, "in_pos")


def with_key_facts(marked: DataFrame, pos_staged: DataFrame, require_pos_redemption: bool = False) -> DataFrame:
    """The eligible sales rows with what their key's other rows tell.

    Adds ``valid``, ``publishable``, ``is_campaign``, ``campaign_discount`` (NULL when the
    key is not a campaign key) and the POS points copied from the chosen redemption
    line: 0 when none matches, a matched NULL staying NULL. The window sorts by a hash
    of the key first, since ticket keys begin alike and comparing them is slow.
    """
    key = Window.partitionBy(F.xxhash64(*KEY), *KEY)
    totals = side_by_side(marked, pos_staged).withColumns({
        "_loyalty": F.bool_or(_is_loyalty()).over(key), "_campaign": F.bool_or("campaign").over(key), "_in_pos": F.bool_or("in_pos").over(key),
        "_pick": F.max("pick").over(key), "_discount": F.sum("campaign_part").over(key),
    })
    matched = F.col("_pick").isNotNull()
    valid = F.coalesce(F.col("_loyalty") & (matched if require_pos_redemption else F.col("_in_pos")), F.lit(False))
    copied = lambda name, none: F.when(matched, F.col(f"_pick.{name}")).otherwise(none).alias(name)
    return totals.where("eligible").select(
        *KEY, *_SALES_COLUMNS, valid.alias("valid"), (valid & ~F.col("_campaign")).alias("publishable"),
        (F.col("_campaign") & _has_key()).alias("is_campaign"),
        F.when(_has_key(), F.col("_discount")).cast(E.MONEY).alias("campaign_discount"), matched.alias("matched"),
        copied("pos_points_earned", F.lit(0)), copied("points_redeemed", F.lit(0)), copied("promo_units", E.zero(E.QTY)),
    )
