"""What is missing: ticket numbers that the POS feed skips, and points that tickets should have earned."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loyalflow import config as C
from loyalflow.functions import expressions as E

D18_3 = T.DecimalType(18, 3)
REGISTER_DAY = ["day", "store", "register"]


def _number(text: Column) -> Column:
    """A ticket number of 1 to 18 digits, else NULL."""
    return F.when(text.rlike("^[0-9]{1,18}$"), text.cast("long"))


def pos_feed_gaps(keyed: DataFrame, sales: DataFrame, stores: DataFrame, days: DataFrame) -> DataFrame:
    """Registers and days whose ticket numbers skip values in the POS feed, or miss tickets that were sold.

    ``keyed`` has the POS lines with their stores, ``sales`` all sales lines of the chain,
    whose ticket keys name store, day, register and number. How many numbers are skipped
    follows from the first, the last and the count of those there, however wide a gap is.
    Numbers are reduced to distinct ones first; a register prints at most a few thousand a day.
    """
    pos = keyed.where(F.col("register").isNotNull()).select(*REGISTER_DAY, _number(F.col("ticket_no")).alias("number"), F.lit(True).alias("in_pos"))
    part = F.split("ticket", "-")
    sold = sales.select("ticket").distinct().where(F.size(part) == 5).select(
        F.when(part[1].rlike("^[0-9]{8}$"), part[1].cast("int")).alias("day"), part[0].alias("store"), part[2].alias("register"),
        _number(part[3]).alias("number"), F.lit(False).alias("in_pos"),
    )
    sold = sold.join(stores.select("store").distinct(), on="store", how="left_semi").join(F.broadcast(days.select("day")), on="day", how="left_semi")
    numbers = pos.unionByName(sold).where("number IS NOT NULL").groupBy(*REGISTER_DAY, "number").agg(
        F.bool_or("in_pos").alias("in_pos"), F.bool_or(~F.col("in_pos")).alias("in_sales")
    )
    own = Window.partitionBy(*REGISTER_DAY)
    in_pos = F.when(F.col("in_pos"), F.col("number"))
    spans = numbers.withColumns({"first_no": F.min(in_pos).over(own), "last_no": F.max(in_pos).over(own)})
    missing = F.col("in_sales") & ~F.col("in_pos")
    inside = F.coalesce(F.col("number").between(F.col("first_no"), F.col("last_no")), F.lit(False))
    counted = spans.groupBy(*REGISTER_DAY, "first_no", "last_no").agg(
        F.count_if("in_pos").alias("pos_tickets"), F.count_if("in_sales").alias("sales_tickets"),
        F.count_if(missing & inside).alias("skipped_sold"), F.count_if(missing).alias("missing_in_pos"),
    )
    skipped = F.coalesce(F.col("last_no") - F.col("first_no") + 1 - F.col("pos_tickets"), F.lit(0))
    return counted.withColumn("skipped", skipped).where("skipped > 0 OR missing_in_pos > 0").select(
        *REGISTER_DAY, "pos_tickets", "sales_tickets", "first_no", "last_no", "skipped", "skipped_sold", "missing_in_pos"
    )


def accrual_shortfall(sales: DataFrame, eligible: DataFrame, accrual: DataFrame) -> DataFrame:
    """Points that identified tickets should earn against those published, per store and day.

    The part lost on products that can't earn is told apart; what remains comes from
    repeated lines and wrong ticket totals and may be negative. The three sums meet in one
    union, so each is reduced before it is exchanged.
    """
    identified = sales.where(F.col("customer_type") == F.lit(C.IDENTIFIED_CUSTOMER))
    points = E.natural_points("customer_type", "ticket_total")
    natural = identified.select("day", "store", "ticket", "ticket_total", "customer_type").distinct().select("day", "store", points.alias("natural"))
    share = F.coalesce(E.round_to(E.prorated_points_exact(points, "gross", "ticket_total"), 3, D18_3), F.lit(0))
    lost = identified.join(eligible.select("day", "material"), on=["day", "material"], how="left_anti").select("day", "store", share.alias("lost"))
    published = accrual.where(F.col("customer_type") == F.lit(C.IDENTIFIED_CUSTOMER)).select("day", "store", F.col("points_accrued").alias("published"))
    parts = natural.unionByName(lost, allowMissingColumns=True).unionByName(published, allowMissingColumns=True)
    total = lambda name, dtype: F.coalesce(F.sum(name), F.lit(0)).cast(dtype)
    sums = parts.groupBy("day", "store").agg(
        total("natural", "bigint").alias("natural_points"), total("published", D18_3).alias("points_published"), total("lost", D18_3).alias("points_not_eligible")
    )
    return sums.withColumn("other_difference", (F.col("natural_points") - F.col("points_published") - F.col("points_not_eligible")).cast(D18_3))
