"""Customer and card reports: ageing of open points, value segments, and cards used in two places at once."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loyalflow import config as C
from loyalflow.functions import expressions as E

D18_2 = T.DecimalType(18, 2)
D18_3 = T.DecimalType(18, 3)


def points_liability_ageing(movement_rows: DataFrame) -> DataFrame:
    """Open points by the day they were earned, each customer's oldest points being used up first.

    A day whose accruals sum to less than 0 (refunds) counts as use, like redeemed points.
    What a customer used in all is compared with the running total of the credits: a
    credit is used as far as the use exceeds the credits before it. Use beyond all
    credits is dropped. Movements are summed per customer and day first, so a customer's
    window holds at most one row per run day.
    """
    accrued = F.coalesce(F.sum(F.when(F.col("movement_type") == "1", F.col("points_accrued"))), F.lit(0))
    redeemed = F.coalesce(F.sum(F.when(F.col("movement_type") == "0", F.col("points_redeemed"))), F.lit(0))
    daily = movement_rows.where(F.col("customer").isNotNull()).groupBy("customer", "day").agg(
        accrued.cast(D18_3).alias("accrued"), redeemed.cast(D18_3).alias("redeemed")
    )
    nothing = F.lit(0).cast(D18_3)
    customer = Window.partitionBy("customer")
    before = customer.orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    credit = F.greatest("accrued", nothing)
    use = F.sum(F.greatest(-F.col("accrued"), nothing) + F.col("redeemed")).over(customer)
    left_over = use - F.coalesce(F.sum(credit).over(before), nothing)
    aged = daily.select("day", credit.alias("earned"), F.least(credit, F.greatest(left_over, nothing)).cast(D18_3).alias("used")).where("earned > 0")
    return aged.groupBy("day").agg(
        F.sum("earned").cast(D18_3).alias("points_earned"), F.sum("used").cast(D18_3).alias("points_used"),
        F.sum(F.col("earned") - F.col("used")).cast(D18_3).alias("points_open"), F.count_if(F.col("earned") > F.col("used")).alias("open_customers"),
    ).withColumn("open_value", E.round_to(F.col("points_open") * F.lit(C.POINT_VALUE), 2, D18_2))


def _fifths(customers: DataFrame, column: str) -> list:
    """The smallest values with at least one, two, three and four fifths of all customers strictly below them.

    Distinct values are dealt out by range, so a running count needs only each range's
    own values and the totals of the ranges before it, which are as few as the tasks.
    """
    values = customers.groupBy(F.col(column).alias("value")).agg(F.count(F.lit(1)).alias("n"))
    dealt = values.repartitionByRange("value").withColumn("part", F.spark_partition_id()).checkpoint()
    parts = dealt.groupBy("part").agg(F.sum("n").alias("n"))
    before = parts.select("part", F.coalesce(F.sum("n").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("before"))
    within = F.coalesce(F.sum("n").over(Window.partitionBy("part").orderBy("value").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    below = dealt.withColumn("within", within).join(F.broadcast(before), on="part").withColumn("below", F.col("within") + F.col("before"))
    n = dealt.agg(F.sum("n")).first()[0] or 0
    return list(below.agg(*(F.min(F.when(5 * F.col("below") >= k * n, F.col("value"))) for k in range(1, 5))).first())


def customer_value_segments(sales: DataFrame) -> DataFrame:
    """Identified customers scored from 1 to 5 by how recently, how often and for how much they bought.

    A score is 1 plus the whole fifths of all customers with a strictly smaller value, so
    equal values get equal scores. Cutoffs between scores are found on the distinct
    values; no task sees all customers.
    """
    known = sales.where((F.col("customer_type") == F.lit(C.IDENTIFIED_CUSTOMER)) & F.col("customer").isNotNull())
    # Lines collapse to tickets first, so a customer with very many lines is summed up in parallel.
    tickets = known.groupBy("customer", "ticket").agg(F.max("day").alias("day"), F.sum("net").alias("net"))
    customers = tickets.groupBy("customer").agg(
        F.max("day").alias("last_day"), F.count(F.lit(1)).alias("tickets"), F.sum("net").cast(D18_2).alias("net")
    ).checkpoint()

    def score(column: str) -> Column:
        reached = (F.when(F.col(column) >= F.lit(cutoff), 1).otherwise(0) for cutoff in _fifths(customers, column) if cutoff is not None)
        return sum(reached, F.lit(1)).cast("int")

    return customers.withColumns({"recency_score": score("last_day"), "frequency_score": score("tickets"), "money_score": score("net")})


def card_use_conflicts(sales_lines: DataFrame, minutes: int = 30) -> DataFrame:
    """Cards used in two stores at most ``minutes`` apart on a day, with the uses that conflict.

    A use is a ticket of a card; place and time come from the ticket key, and tickets of
    another form are left out. Uses are first summed up by store and minute, which bounds
    what even the busiest card has in a day. A use in another store within reach exists
    if and only if the nearest one before or after it is: that is the row beside the run
    of uses in the same store, so no two uses have to be compared.
    """
    used = sales_lines.select(F.rtrim("card").alias("card"), F.rtrim("ticket").alias("ticket")).where("card IS NOT NULL").distinct()
    part = F.split("ticket", "-")
    form = F.col("ticket").rlike("^[^-]*-[0-9]{8}-[^-]*-[^-]*-([01][0-9]|2[0-3])[0-5][0-9]$")
    day, time = part[1], part[4]
    uses = used.where(form).where(F.try_to_timestamp(day, F.lit("yyyyMMdd")).isNotNull()).select(
        "card", day.cast("int").alias("day"), part[0].alias("store"), (F.left(time, F.lit(2)).cast("int") * 60 + F.right(time, F.lit(2)).cast("int")).alias("minute"),
    )
    busy = uses.groupBy("card", "day", "store", "minute").agg(F.count(F.lit(1)).alias("uses"))
    card_day = Window.partitionBy("card", "day")

    def nearest(order: Window) -> Column:
        """Minute of the nearest use in another store on the side where ``order`` starts."""
        changed = F.lag("store").over(order) != F.col("store")
        return F.struct(changed.alias("changed"), F.lag("minute").over(order).alias("minute"))

    earlier, later = card_day.orderBy("minute", "store"), card_day.orderBy(F.desc("minute"), F.desc("store"))
    beside = busy.withColumns({"before": nearest(earlier), "after": nearest(later)})
    last = lambda side, order: F.last(F.when(F.col(side)["changed"], F.col(side)["minute"]), ignorenulls=True).over(order.rowsBetween(Window.unboundedPreceding, 0))
    near = beside.withColumns({"before": last("before", earlier), "after": last("after", later)})
    conflicts = F.coalesce(F.col("minute") - F.col("before") <= minutes, F.lit(False)) | F.coalesce(F.col("after") - F.col("minute") <= minutes, F.lit(False))
    return near.groupBy("card", "day").agg(
        F.sum("uses").alias("uses"), F.count_distinct("store").alias("stores"), F.sum(F.when(conflicts, F.col("uses")).otherwise(0)).alias("conflicting_uses")
    ).where("conflicting_uses > 0")
