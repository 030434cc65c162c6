"""Changes to what earlier loads published: undoing a load, closed months, and erased customers."""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loyalflow.config import LoadConfig
from loyalflow.plans import load as L
from loyalflow.plans.stages import Stages
from loyalflow.sources import sinks
from loyalflow.sources.tables import Inputs

DAYS_SCHEMA = T.StructType([T.StructField("day", T.IntegerType())])


# Undoing a load

def _published_tables(targets: L.Targets) -> dict[str, tuple[str, T.StructType]]:
    return {"movements": (targets.movements, L.MOVEMENT_SCHEMA), "fact": (targets.fact, L.FACT_SCHEMA)}


def _is_complete(spark: SparkSession, backup: str) -> bool:
    """The days are written last, so a backup with them holds both tables."""
    return sinks.path_exists(spark, f"{backup}/days/_SUCCESS")


def load_with_backup(spark: SparkSession, inputs: Inputs, cfg: LoadConfig, targets: L.Targets, backup: str) -> L.LoadResult:
    """Run a load after copying the slices that it replaces to the folder ``backup``, one for each load.

    A complete backup is never written again: after a stop, the rerun of the load finds
    slices that the first try may have replaced already.
    """
    if not _is_complete(spark, backup):
        days = L.run_days(Stages(inputs, cfg))
        for name, (path, schema) in _published_tables(targets).items():
            held = sinks.read_table(spark, path, schema)
            sinks.write_snapshot(held.where((F.col("chain") == cfg.chain) & F.col("day").isin(days)), f"{backup}/{name}")
        sinks.write_snapshot(spark.createDataFrame([(day,) for day in days], DAYS_SCHEMA).coalesce(1), f"{backup}/days")
    return L.run_load(spark, inputs, cfg, targets)


def undo_load(spark: SparkSession, cfg: LoadConfig, targets: L.Targets, backup: str) -> DataFrame:
    """Put back the slices that a load with ``backup`` replaced, and return what both tables then hold.

    Days without rows before the load are emptied again; other chains and days stay
    untouched. Undoing again, also after a stop, gives the same tables.
    """
    if not _is_complete(spark, backup):
        raise ValueError(f"{backup} holds no complete backup of a load")
    days = sorted(r.day for r in sinks.read_table(spark, f"{backup}/days", DAYS_SCHEMA).collect())
    for name, (path, schema) in _published_tables(targets).items():
        sinks.replace_slices(sinks.read_table(spark, f"{backup}/{name}", schema), path, schema, cfg.chain, days)
    return L.table_contents(spark, targets)


# Closed months

CORRECTION_KEY = ["day", "store", "material", "ticket", "customer", "movement_type"]
CORRECTION_MEASURES = {
    "discount_gross": T.DecimalType(18, 2), "discount_net": T.DecimalType(18, 3), "identified_net": T.DecimalType(18, 2),
    "net": T.DecimalType(18, 2), "points_redeemed": T.LongType(), "points_accrued": T.DecimalType(18, 3),
}
CORRECTION_SCHEMA = T.StructType([
    T.StructField("chain", T.StringType()), T.StructField("booked_month", T.IntegerType()),
    *(T.StructField(c, L.MOVEMENT_SCHEMA[c].dataType) for c in CORRECTION_KEY), *(T.StructField(c, t) for c, t in CORRECTION_MEASURES.items()),
])


def _sums(rows: DataFrame) -> DataFrame:
    """Sums of all measures per key, for keys where one isn't 0."""
    sums = (F.coalesce(F.sum(c), F.lit(0)).cast(t).alias(c) for c, t in CORRECTION_MEASURES.items())
    return rows.groupBy(*CORRECTION_KEY).agg(*sums).where(reduce(or_, (F.col(c) != 0 for c in CORRECTION_MEASURES)))


def book_closed_month(spark: SparkSession, inputs: Inputs, cfg: LoadConfig, month: int, targets: L.Targets) -> DataFrame:
    """Book what late rows would change in a closed month as corrections in the month after it.

    The published movements of ``month`` (yyyymm) stay as they are. They, the corrections
    booked before and the movements computed from all of today's rows are summed in one
    pass with their signs, and what is left is added to the table ``corrections``. So a
    rerun books nothing more, and one after a stop books only what is missing. Returns
    all corrections of the month, summed by key.
    """
    first, last = month * 100 + 1, month * 100 + 31
    booked_month = month + 1 if month % 100 < 12 else month + 89
    path, of_month = f"{targets.root}/corrections", (F.col("chain") == cfg.chain) & F.col("day").between(first, last)

    def booked() -> DataFrame:
        return sinks.read_table(spark, path, CORRECTION_SCHEMA).where(of_month & (F.col("booked_month") == booked_month))

    current = L.compute(spark, inputs, cfg.for_days(first, last), L.Targets(targets.root, own=f"{targets.root}/closed/{cfg.chain}-{month}")).movements
    published = sinks.read_table(spark, targets.movements, L.MOVEMENT_SCHEMA).where(of_month)
    measures = list(CORRECTION_MEASURES)
    known = published.select(*CORRECTION_KEY, *measures).unionByName(booked().select(*CORRECTION_KEY, *measures))
    missing = _sums(current.select(*CORRECTION_KEY, *measures).unionByName(known.withColumns({c: -F.col(c) for c in measures})))
    labelled = missing.withColumns({"chain": F.lit(cfg.chain), "booked_month": F.lit(booked_month)})
    sinks.append_slices(labelled, path, CORRECTION_SCHEMA, slice_cols=("chain", "booked_month"))
    return _sums(booked()).select(F.lit(booked_month).alias("booked_month"), *CORRECTION_KEY, *measures)


# Erased customers

def erase_customers(spark: SparkSession, codes: DataFrame, targets: L.Targets) -> DataFrame:
    """Take the customers in ``codes(customer)`` out of the published tables; returns the movements stage table.

    Their rows stay, with a NULL customer, so counts and sums don't change. The codes are
    first added, as digests, to the list that later loads consult, then taken out of the
    movements slices that hold them and of the two snapshots. A rerun does the same again.
    If a stop hits while a snapshot is replaced, the next load writes it anew, without the codes.
    The sales stage and the loads' work tables aren't published and keep their codes.
    """
    digests = codes.select(L.customer_digest(F.rtrim("customer")).alias("digest")).where("digest IS NOT NULL").distinct()
    digests.write.mode("append").parquet(targets.erased)
    erased = sinks.read_table(spark, targets.erased, L.ERASED_SCHEMA)

    movements = sinks.read_table(spark, targets.movements, L.MOVEMENT_SCHEMA)
    holding = movements.withColumn("digest", L.customer_digest("customer")).join(erased, on="digest", how="left_semi")
    days = {}
    for chain, day in holding.select("chain", "day").distinct().collect():
        days.setdefault(chain, []).append(day)
    for chain, own in days.items():
        sinks.replace_slices(L.without_erased(movements, erased), targets.movements, L.MOVEMENT_SCHEMA, chain, own)

    for path in (targets.accrual, targets.redemption):
        if sinks.path_exists(spark, path):
            copy = sinks.fresh_folder(spark, "erasure")
            sinks.write_snapshot(L.without_erased(spark.read.parquet(path), erased), copy)
            sinks.write_snapshot(spark.read.parquet(copy), path)
    return sinks.read_table(spark, targets.movements, L.MOVEMENT_SCHEMA)
