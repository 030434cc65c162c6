"""Audits and reports over the load's stages: diagnostics, reconciliations and rollups.

Every report aggregates with ``groupBy`` (map-side partial aggregation) and joins
on high-cardinality keys; one-row results come from a tagged union and a global
aggregate rather than from joining single-row frames.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loyalflow import config as C
from loyalflow.functions import expressions as E
from loyalflow.operators.basket import BASKET_KEY
from loyalflow.operators.reconcile import KEY
from loyalflow.operators.topk import top_k_per_group
from loyalflow.sources.tables import rtrim_columns

D18_2 = T.DecimalType(18, 2)
D18_3 = T.DecimalType(18, 3)



def _accrual():
    return F.col("movement_type") == F.lit("1")


def _redemption():
    return F.col("movement_type") == F.lit("0")


def ticket_rollup(enriched: DataFrame, true_ticket_grain: bool = False) -> DataFrame:
    """Ticket-level totals at the load's own grain, which also splits by basket-row net.

    With ``true_ticket_grain`` the basket-row net value is not a grouping key, so each
    (ticket, customer, card, points) combination gives one row.
    """
    keys = ["day", "month", "chain", "customer_type", "store", "customer", "ticket", "card",
            "natural_points", "pos_points_earned"] + ([] if true_ticket_grain else ["net"])
    grouped = enriched.groupBy(*keys).agg(
        F.sum("net").alias("_net"), F.sum("margin").alias("_margin"), F.sum("gross").alias("_gross"),
        F.sum("discount").alias("_discount"), F.sum("points_accrued").alias("points_accrued"),
    )
    return grouped.select(
        *[k for k in keys if k != "net"],
        F.col("_net").cast(E.MONEY).alias("net"),
        F.when(F.col("customer_type") == F.lit(C.IDENTIFIED_CUSTOMER), F.col("_net"))
        .otherwise(E.zero(E.MONEY)).cast(E.MONEY).alias("identified_net"),
        F.col("_margin").cast(E.MONEY).alias("margin"),
        F.col("_gross").cast(E.MONEY).alias("gross"),
        F.col("_discount").cast(E.MONEY).alias("discount"),
        "points_accrued",
    )


def pos_ticket_points(pos_staged: DataFrame, basket: DataFrame) -> DataFrame:
    """POS points per ticket for tickets also in the basket; a mixed ticket gives two rows."""
    tickets = basket.select("ticket").distinct()
    return (
        pos_staged.join(tickets, on="ticket", how="left_semi")
        .select("day", "month", "is_redemption", "store", "ticket", "pos_points_earned")
        .distinct()
    )


def material_coverage(eligible: DataFrame, material_master: DataFrame, sales: DataFrame) -> DataFrame:
    """Distinct eligible products, master products and sold products missing from the master."""
    master = rtrim_columns(material_master.select("material"), ("material",)).where(F.col("material").isNotNull())
    sold_missing = sales.select("material").distinct().join(master, on="material", how="left_anti")
    parts = (
        eligible.select(F.lit("eligible").alias("kind"), "material")
        .unionByName(master.select(F.lit("master").alias("kind"), "material"))
        .unionByName(sold_missing.select(F.lit("missing").alias("kind"), "material"))
    )
    counts = parts.distinct()
    return counts.agg(
        F.count(F.when(F.col("kind") == "eligible", 1)).alias("eligible_materials"),
        F.count(F.when(F.col("kind") == "master", 1)).alias("master_materials"),
        F.count(F.when(F.col("kind") == "missing", 1)).alias("sold_not_in_master"),
    )


def tax_share_discounts(enriched: DataFrame) -> DataFrame:
    share = E.tax_share("net", "gross")
    campaign = F.coalesce(F.col("campaign_discount"), E.zero(E.MONEY))
    return enriched.select(
        *BASKET_KEY,
        share.alias("tax_share"),
        E.net_discount_implied("loyalty_discount", share).alias("loyalty_net_implied"),
        E.net_discount_implied(campaign, share).alias("campaign_net_implied"),
    )


def campaign_net_discounts(enriched: DataFrame) -> DataFrame:
    """Campaign discounts of campaign keys net of tax at the fixed rate; never rescaled."""
    return enriched.where("is_campaign").select(
        *BASKET_KEY,
        "campaign_discount",
        E.net_discount_fixed("campaign_discount", "net", "gross").alias("campaign_net"),
    )


def redeemed_points_value(enriched: DataFrame) -> DataFrame:
    return enriched.select(
        *BASKET_KEY, "points_redeemed", E.points_value("points_redeemed").alias("points_value")
    )


def redeemable_materials(enriched: DataFrame) -> DataFrame:
    """Mark every basket row whose product has a publishable redemption that day."""
    marked = enriched.where("publishable").select("day", "material").distinct().withColumn("_r", F.lit(True))
    joined = enriched.join(marked, on=["day", "material"], how="left")
    return joined.select(*BASKET_KEY, F.coalesce(F.col("_r"), F.lit(False)).alias("redeemable"))


def missing_dimension_keys(movement_rows: DataFrame, dim_store: DataFrame, dim_material: DataFrame) -> DataFrame:
    stores = rtrim_columns(dim_store.select("store"), ("store",))
    materials = rtrim_columns(dim_material.select("material"), ("material",))

    def missing(kind: str, column: str, dim: DataFrame) -> DataFrame:
        rows = movement_rows.join(dim, on=column, how="left_anti")
        return rows.groupBy(F.col(column).alias("code")).agg(
            F.count(F.lit(1)).alias("movements"),
            F.sum("net").cast(D18_2).alias("net"),
            F.sum("points_accrued").cast(D18_3).alias("points_accrued"),
        ).select(F.lit(kind).alias("kind"), "code", "movements", "net", "points_accrued")

    return missing("store", "store", stores).unionByName(missing("material", "material", materials))


def store_day_points_summary(movement_rows: DataFrame) -> DataFrame:
    return movement_rows.groupBy("day", "store").agg(
        F.coalesce(F.sum(F.when(_accrual(), F.col("points_accrued"))), F.lit(0)).cast(D18_3).alias("points_accrued"),
        F.coalesce(F.sum(F.when(_redemption(), F.col("points_redeemed"))), F.lit(0)).cast("bigint").alias("points_redeemed"),
        F.coalesce(F.sum(F.when(_redemption(), F.col("discount_gross"))), F.lit(0)).cast(D18_2).alias("discount_gross"),
        F.coalesce(F.sum(F.when(_redemption(), F.col("discount_net"))), F.lit(0)).cast(D18_3).alias("discount_net"),
        F.coalesce(F.sum(F.when(_accrual(), F.col("identified_net"))), F.lit(0)).cast(D18_2).alias("identified_net"),
        F.coalesce(F.sum(F.when(_accrual(), F.col("net"))), F.lit(0)).cast(D18_2).alias("net"),
        F.count_distinct(F.when(_accrual(), F.col("ticket"))).alias("tickets"),
        F.count_distinct(F.when(_accrual(), F.col("customer"))).alias("customers"),
    )


def customer_points_balance(movement_rows: DataFrame) -> DataFrame:
    rows = movement_rows.where(F.col("customer").isNotNull())
    agg = rows.groupBy("customer").agg(
        F.coalesce(F.sum(F.when(_accrual(), F.col("points_accrued"))), F.lit(0)).cast(D18_3).alias("points_accrued"),
        F.coalesce(F.sum(F.when(_redemption(), F.col("points_redeemed"))), F.lit(0)).cast("bigint").alias("points_redeemed"),
        F.count_distinct("ticket").alias("tickets"),
        F.min("day").alias("first_day"),
        F.max("day").alias("last_day"),
    )
    return agg.select(
        "customer", "points_accrued", "points_redeemed",
        (F.col("points_accrued") - F.col("points_redeemed")).cast(D18_3).alias("balance"),
        "tickets", "first_day", "last_day",
    )


def points_balance_history(movement_rows: DataFrame) -> DataFrame:
    """Running points balance per identified customer and day: accrued minus redeemed,
    cumulated over the run's days.

    Movements are first reduced to one row per (customer, day), so the running sum's
    window holds at most one row per run day for each customer.
    """
    daily = movement_rows.where(F.col("customer").isNotNull()).groupBy("customer", "day").agg(
        F.coalesce(F.sum(F.when(_accrual(), F.col("points_accrued"))), F.lit(0)).cast(D18_3).alias("points_accrued"),
        F.coalesce(F.sum(F.when(_redemption(), F.col("points_redeemed"))), F.lit(0)).cast("bigint").alias("points_redeemed"),
    )
    running = Window.partitionBy("customer").orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    change = (F.col("points_accrued") - F.col("points_redeemed")).cast(D18_3)
    return daily.select(
        "customer", "day", "points_accrued", "points_redeemed",
        F.sum(change).over(running).cast(D18_3).alias("balance"),
    )


def top_customers_by_points(accrual: DataFrame, k: int = 10) -> DataFrame:
    per = accrual.where(F.col("customer").isNotNull()).groupBy("store", "customer").agg(
        F.sum("points_accrued").cast(D18_3).alias("points_accrued")
    )
    ranked = top_k_per_group(
        per, ["store"], [F.col("points_accrued").desc(), F.col("customer").asc()], k, salt_col="customer"
    )
    return ranked.select("store", F.col("rank").cast("int").alias("rank"), "customer", "points_accrued")


def top_redeemed_materials(redemption: DataFrame, material_master: DataFrame, k: int = 20) -> DataFrame:
    per = redemption.groupBy("month", "material").agg(
        F.sum("points_redeemed").cast("bigint").alias("points_redeemed"),
        F.sum("discount_net").cast(D18_3).alias("discount_net"),
        F.count(F.lit(1)).alias("lines"),
    )
    ranked = top_k_per_group(
        per, ["month"],
        [F.col("points_redeemed").desc_nulls_last(), F.col("material").asc()], k, salt_col="material",
    )
    names = material_master.select(
        F.rtrim("material").alias("material"), F.trim(F.col("material_name")).alias("material_name")
    )
    return ranked.join(names, on="material", how="left").select(
        "month", F.col("rank").cast("int").alias("rank"), "material", "material_name",
        "points_redeemed", "discount_net", "lines",
    )


def ledger_allocation_gap(allocated: DataFrame, base: DataFrame, target: DataFrame,
                          redemption: DataFrame) -> DataFrame:
    per_day_alloc = allocated.where("valid").groupBy("day").agg(
        F.sum("allocated").alias("allocated_valid"),
        F.sum(F.when(F.col("is_campaign"), F.col("allocated"))).alias("allocated_campaign"),
    )
    published = redemption.groupBy("day").agg(F.sum("discount_net").alias("published"))
    joined = (
        base.join(target, on="day", how="left")
        .join(per_day_alloc, on="day", how="left")
        .join(published, on="day", how="left")
    )
    zero3 = F.lit(Decimal("0.000")).cast(D18_3)
    pub = F.coalesce(F.col("published").cast(D18_3), zero3)
    return joined.select(
        "day", "target", "base",
        F.coalesce(F.col("allocated_valid").cast(D18_3), zero3).alias("allocated_valid"),
        F.coalesce(F.col("allocated_campaign").cast(D18_3), zero3).alias("allocated_campaign"),
        pub.alias("published"),
        (F.col("target") - pub).cast(D18_3).alias("gap"),
        F.when((F.col("base") == 0) & F.col("target").isNotNull(), F.col("target"))
        .otherwise(F.lit(Decimal("0.00"))).cast(E.AMOUNT2).alias("unallocated"),
    )


def pos_sales_redemption_mismatch(recon: DataFrame, pos_redemption_keys: DataFrame) -> DataFrame:
    """Disagreements between POS and sales per (day, store) read from the ticket."""
    pos_keys = pos_redemption_keys.select(*KEY).distinct()
    flagged = recon.select(*KEY, "is_loyalty", "in_pos", "pos_non_redemption", "valid").join(
        pos_keys.withColumn("_pos_red", F.lit(True)), on=KEY, how="full"
    )
    rows = flagged.select(
        *KEY,
        E.ticket_day("ticket").alias("day"),
        F.when(E.ticket_day("ticket").isNotNull(), E.ticket_store("ticket")).alias("store"),
        (F.coalesce(F.col("is_loyalty"), F.lit(False)) & ~F.coalesce(F.col("in_pos"), F.lit(False))).alias("a"),
        (F.coalesce(F.col("is_loyalty"), F.lit(False)) & F.coalesce(F.col("pos_non_redemption"), F.lit(False))).alias("b"),
        (F.coalesce(F.col("_pos_red"), F.lit(False)) & ~F.coalesce(F.col("is_loyalty"), F.lit(False))).alias("c"),
        F.coalesce(F.col("valid"), F.lit(False)).alias("v"),
    )
    return rows.groupBy("day", "store").agg(
        F.count(F.when(F.col("a"), 1)).alias("loyalty_not_in_pos"),
        F.count(F.when(F.col("b"), 1)).alias("loyalty_as_non_redemption"),
        F.count(F.when(F.col("c"), 1)).alias("pos_redemption_no_promo"),
        F.count(F.when(F.col("v"), 1)).alias("valid"),
    )


def double_counted_pos_points(enriched: DataFrame) -> DataFrame:
    agg = enriched.groupBy(*KEY).agg(
        F.count(F.lit(1)).alias("basket_rows"),
        F.count_distinct(F.struct("card")).alias("cards"),
        F.max("points_redeemed").alias("points_redeemed_copied"),
        F.sum(F.col("points_redeemed").cast("bigint")).alias("points_redeemed_summed"),
    )
    return agg.where(F.col("basket_rows") > 1)


def conflicting_pos_rows(pos_staged: DataFrame) -> DataFrame:
    red = pos_staged.where(F.col("is_redemption") & F.col("ticket").isNotNull())
    pick = F.struct(
        F.col("points_redeemed").isNotNull().alias("a"), F.col("points_redeemed").alias("pr"),
        F.col("pos_points_earned").isNotNull().alias("b"), F.col("pos_points_earned").alias("pe"),
        F.col("promo_units").isNotNull().alias("c"), F.col("promo_units").alias("pu"),
    )
    agg = red.groupBy(*KEY).agg(
        F.count(F.lit(1)).alias("versions"),
        F.max(pick).alias("_pick"),
        F.min("points_redeemed").alias("min_points_redeemed"),
        F.max("points_redeemed").alias("max_points_redeemed"),
    )
    return agg.where(F.col("versions") >= 2).select(
        *KEY, "versions",
        F.col("_pick.pr").alias("chosen_points_redeemed"),
        F.col("_pick.pe").alias("chosen_points_earned"),
        F.col("_pick.pu").alias("chosen_promo_units"),
        "min_points_redeemed", "max_points_redeemed",
    )


def excluded_store_accrual(accrual: DataFrame, excluded: tuple[str, ...]) -> DataFrame:
    return accrual.where(F.col("store").isin(list(excluded))).groupBy("day", "store").agg(
        F.sum("points_accrued").cast(D18_3).alias("points_accrued"),
        F.sum("net").cast(D18_2).alias("net"),
        F.sum("identified_net").cast(D18_2).alias("identified_net"),
        F.count(F.lit(1)).alias("lines"),
    )


def identified_sales_share(sales: DataFrame) -> DataFrame:
    identified = F.col("customer_type") == F.lit(C.IDENTIFIED_CUSTOMER)
    agg = sales.groupBy("day", "store").agg(
        F.sum("net").cast(D18_2).alias("net"),
        F.coalesce(F.sum(F.when(identified, F.col("net"))), F.lit(0)).cast(D18_2).alias("identified_net"),
        F.count_distinct("ticket").alias("tickets"),
        F.count_distinct(F.when(identified, F.col("ticket"))).alias("identified_tickets"),
    )
    return agg.select(
        "day", "store", "net", "identified_net",
        F.try_divide(F.col("identified_net"), F.col("net")).cast("double").alias("share"),
        "tickets", "identified_tickets",
    )


def pos_points_audit(pos_staged: DataFrame, sales: DataFrame) -> DataFrame:
    pos = pos_staged.where(F.col("ticket").isNotNull()).groupBy("ticket").agg(
        F.max("pos_points_earned").alias("pos_points"),
        F.count_distinct("pos_points_earned").alias("pos_point_values"),
    )
    natural = sales.select(
        "ticket", E.natural_points("customer_type", "ticket_total").alias("natural_points")
    ).groupBy("ticket").agg(F.max("natural_points").alias("natural_points"))
    joined = pos.join(natural, on="ticket", how="inner")
    diff = (F.col("pos_points") - F.col("natural_points")).alias("difference")
    out = joined.select("ticket", "pos_points", "pos_point_values", "natural_points", diff)
    return out.where(
        (F.col("difference") != 0) | (F.col("pos_point_values") > 1) | F.col("pos_points").isNull()
    )


def late_feed_rows(pos_lines: DataFrame, sales_lines: DataFrame) -> DataFrame:
    """Rows per feed and sale day, and those loaded at or after 06:00 the next day."""
    feeds = pos_lines.select(F.lit("pos").alias("feed"), "day", "loaded_at").unionByName(
        sales_lines.select(F.lit("sales").alias("feed"), "day", "loaded_at")
    )
    start = F.try_to_date(F.col("day").cast("string"), "yyyyMMdd").cast("timestamp_ntz")
    cutoff = start + F.expr("INTERVAL 30 HOURS")
    rows = feeds.select("feed", "day", (F.col("loaded_at") >= cutoff).alias("late"),
                        F.timestamp_diff("HOUR", start, F.col("loaded_at")).cast("bigint").alias("delay"))
    return rows.groupBy("feed", "day").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(F.col("late"), 1)).alias("late_rows"),
        F.max("delay").alias("max_delay_hours"),
    )


def duplicate_feed_rows(pos_lines: DataFrame, sales_lines: DataFrame) -> DataFrame:
    """Exact repeats per feed and day: every column equal, NULLs equal."""

    def per_feed(name: str, df: DataFrame) -> DataFrame:
        groups = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
        return groups.groupBy("day").agg(
            F.sum("_n").alias("rows"),
            F.count(F.lit(1)).alias("distinct_rows"),
            F.count(F.when(F.col("_n") > 1, 1)).alias("repeated_groups"),
        ).select(
            F.lit(name).alias("feed"), "day", F.col("rows").cast("bigint").alias("rows"), "distinct_rows",
            (F.col("rows") - F.col("distinct_rows")).cast("bigint").alias("extra_copies"), "repeated_groups",
        )

    return per_feed("pos", pos_lines).unionByName(per_feed("sales", sales_lines))


def campaign_loyalty_overlap(allocated: DataFrame, recon: DataFrame, campaign: DataFrame) -> DataFrame:
    keys = recon.where(F.col("valid") & F.col("is_campaign")).select(*KEY)
    rows = allocated.join(keys, on=KEY, how="left_semi").groupBy(*KEY).agg(
        F.sum("loyalty_discount_net").cast(D18_3).alias("loyalty_discount_net"),
        F.sum("allocated").cast(D18_3).alias("allocated"),
    )
    return rows.join(campaign, on=KEY, how="left").select(
        *KEY, "loyalty_discount_net", "allocated", "campaign_discount"
    )


def redemption_rate_by_store(accrual: DataFrame, redemption: DataFrame) -> DataFrame:
    """Share of identified tickets with a redemption; store-months without such tickets have a NULL rate."""
    identified = F.col("customer_type") == F.lit(C.IDENTIFIED_CUSTOMER)
    tickets = accrual.groupBy("month", "store", "ticket").agg(F.coalesce(F.bool_or(identified), F.lit(False)).alias("_identified"))
    redeeming = redemption.select("month", "store", "ticket").distinct().withColumn("_r", F.lit(True))
    rates = tickets.join(redeeming, on=["month", "store", "ticket"], how="left").groupBy("month", "store").agg(
        F.count_if(F.col("_identified")).alias("identified_tickets"),
        F.count_if(F.col("_identified") & F.col("_r")).alias("redeeming_tickets"),
    )
    points = redemption.groupBy("month", "store").agg(
        F.coalesce(F.sum("points_redeemed"), F.lit(0)).cast("bigint").alias("points_redeemed")
    )
    joined = rates.join(points, on=["month", "store"], how="full")
    return joined.select(
        "month", "store",
        F.coalesce(F.col("identified_tickets"), F.lit(0)).cast("bigint").alias("identified_tickets"),
        F.coalesce(F.col("redeeming_tickets"), F.lit(0)).cast("bigint").alias("redeeming_tickets"),
        F.try_divide(F.col("redeeming_tickets").cast("double"), F.col("identified_tickets").cast("double")).alias("rate"),
        F.coalesce(F.col("points_redeemed"), F.lit(0)).cast("bigint").alias("points_redeemed"),
    )


def points_liability_by_month(movement_rows: DataFrame) -> DataFrame:
    agg = movement_rows.groupBy("chain", "month").agg(
        F.coalesce(F.sum(F.when(_accrual(), F.col("points_accrued"))), F.lit(0)).cast(D18_3).alias("points_accrued"),
        F.coalesce(F.sum(F.when(_redemption(), F.col("points_redeemed"))), F.lit(0)).cast("bigint").alias("points_redeemed"),
    )
    net_points = (F.col("points_accrued") - F.col("points_redeemed")).cast(D18_3)
    return agg.select(
        "chain", "month", "points_accrued", "points_redeemed", net_points.alias("net_points"),
        E.round_to(net_points * F.lit(C.POINT_VALUE), 2, D18_2).alias("liability_change"),
    )


def movement_rollup(movement_rows: DataFrame) -> DataFrame:
    """Totals for the sets (month, store, type), (month, type), (type) and ()."""
    sets = movement_rows.groupingSets(
        [["month", "store", "movement_type"], ["month", "movement_type"], ["movement_type"], []],
        "month", "store", "movement_type",
    ).agg(
        F.grouping_id().alias("_gid"),
        F.count(F.lit(1)).alias("rows"),
        F.sum("net").cast(D18_2).alias("net"),
        F.sum("points_accrued").cast(D18_3).alias("points_accrued"),
        F.sum("points_redeemed").cast("bigint").alias("points_redeemed"),
        F.sum("discount_net").cast(D18_3).alias("discount_net"),
    )
    level = (
        F.when(F.col("_gid") == 0, "month_store_type")
        .when(F.col("_gid") == 2, "month_type")
        .when(F.col("_gid") == 6, "type")
        .otherwise("all")
    )
    return sets.select(level.alias("level"), "month", "store", "movement_type", "rows", "net",
                       "points_accrued", "points_redeemed", "discount_net")


def ledger_store_day_balance(ledger: DataFrame, dim_day: DataFrame, dim_store: DataFrame,
                             enriched: DataFrame, days: DataFrame, ledger_chain: int) -> DataFrame:
    stores = rtrim_columns(dim_store, ("store",))
    chain_stores = stores.where(F.col("ledger_chain") == F.lit(ledger_chain)).select("store_sk").distinct()
    entries = (
        ledger.join(F.broadcast(days.select("day")), on="day", how="left_semi")
        .join(dim_day.select("day").distinct(), on="day", how="left_semi")
        .join(chain_stores, on="store_sk", how="left_semi")
        .groupBy("day", "store_sk")
        .agg(F.sum("loyalty_net").alias("_ln"), F.lit(True).alias("_has_ledger"))
    )
    computed = (
        enriched.join(stores.select("store", "store_sk"), on="store", how="inner")
        .groupBy("day", "store_sk")
        .agg(F.sum("loyalty_discount_net").alias("_computed"))
    )
    joined = entries.join(computed, on=["day", "store_sk"], how="full")
    ledger_loyalty = (-F.col("_ln")).cast(D18_2)
    computed_col = F.coalesce(F.col("_computed"), F.lit(0)).cast(D18_3)
    return joined.select(
        "day", "store_sk",
        ledger_loyalty.alias("ledger_loyalty"),
        computed_col.alias("computed"),
        (ledger_loyalty - computed_col).cast(D18_3).alias("difference"),
    )


def cashier_redemption_outliers(keyed: DataFrame, min_lines: int = 20, z_limit: float = 3.0) -> DataFrame:
    """Cashiers whose redemption-line share is more than ``z_limit`` deviations above
    their store's other qualifying cashiers (population statistics per store)."""
    lines = keyed.where(
        F.col("cashier").isNotNull() & F.col("material").isNotNull() & (F.col("material") != "")
    ).select("store", "cashier", "ticket", "material", (F.col("points_redeemed") > 0).alias("_red"))
    per_line = lines.groupBy("store", "cashier", "ticket", "material").agg(
        F.bool_or(F.coalesce(F.col("_red"), F.lit(False))).alias("_red")
    )
    per_cashier = per_line.groupBy("store", "cashier").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(F.col("_red"), 1)).alias("redemption_lines"),
    ).withColumn("share", F.col("redemption_lines") / F.col("lines"))
    qualified = per_cashier.where(F.col("lines") >= min_lines)
    stats = qualified.groupBy("store").agg(F.avg("share").alias("_mean"), F.stddev_pop("share").alias("_sd"))
    joined = qualified.join(stats, on="store", how="inner").where(F.col("_sd") > 0)
    z = (F.col("share") - F.col("_mean")) / F.col("_sd")
    return joined.select("store", "cashier", "lines", "redemption_lines", "share", z.alias("z")).where(
        F.col("z") > z_limit
    )
