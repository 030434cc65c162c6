"""The whole loyalty-points load and its reload, append, backfill, nightly and late-row variants.

A load writes, in order: the ``pos_staged`` snapshot, the eligible products, the
enriched basket work table, the ``accrual`` and ``redemption`` snapshots, the
movements stage table and the warehouse fact. Each step reads back what the previous step wrote, so lineage
stays short and a lost executor recomputes one step, not the job. The stage and
fact tables are replaced by (chain, day) slice, so a rerun, a reload or a restart
after a stop leaves exactly one copy of each run slice.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loyalflow.config import LoadConfig
from loyalflow.functions import expressions as E
from loyalflow.operators import publish as U
from loyalflow.operators.reconcile import KEY
from loyalflow.plans.stages import Stages, control_totals
from loyalflow.sources import sinks
from loyalflow.sources.ingest import ingest_pos_feed, ingest_sales_feed
from loyalflow.sources.tables import SCHEMAS, Inputs


def _schema_of(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


POS_STAGED_SCHEMA = _schema_of(
    ("day", T.IntegerType()), ("month", T.IntegerType()), ("chain", T.StringType()),
    ("pos_store", T.StringType()), ("store", T.StringType()), ("register", T.StringType()),
    ("ticket_no", T.StringType()), ("sale_time", T.StringType()), ("ticket", T.StringType()),
    ("material", T.StringType()), ("pos_points_earned", T.IntegerType()),
    ("points_redeemed", T.IntegerType()), ("promo_units", E.QTY), ("is_redemption", T.BooleanType()),
)

MOVEMENT_SCHEMA = _schema_of(
    ("day", T.IntegerType()), ("month", T.IntegerType()), ("chain", T.StringType()),
    ("store", T.StringType()), ("material", T.StringType()), ("ticket", T.StringType()),
    ("customer", T.StringType()), ("discount_gross", E.MONEY), ("discount_net", E.NET3),
    ("identified_net", E.MONEY), ("net", E.MONEY), ("points_redeemed", T.LongType()),
    ("points_accrued", E.NET3), ("movement_type", T.StringType()),
)

FACT_SCHEMA = _schema_of(
    ("day", T.IntegerType()), ("month", T.IntegerType()), ("store_sk", T.IntegerType()),
    ("material_sk", T.IntegerType()), ("discount_gross", E.MONEY), ("discount_net", E.NET3),
    ("identified_net", E.MONEY), ("net", E.MONEY), ("points_redeemed", T.LongType()),
    ("points_accrued", E.NET3), ("movement_type", T.StringType()), ("chain", T.StringType()),
)


@dataclass(frozen=True)
class Targets:
    """Where one deployment keeps its published and work tables.

    All loads share the movements and fact tables. Each load replaces the other
    tables, which can therefore go to a folder of their own, ``own``.
    """

    root: str
    own: str | None = None

    def _own(self, name: str) -> str:
        return f"{self.own or self.root}/{name}"

    @property
    def pos_staged(self) -> str:
        return self._own("pos_staged")

    @property
    def accrual(self) -> str:
        return self._own("accrual")

    @property
    def redemption(self) -> str:
        return self._own("redemption")

    @property
    def control(self) -> str:
        return self._own("control")

    @property
    def eligible_work(self) -> str:
        return self._own("work/eligible")

    @property
    def basket_work(self) -> str:
        return self._own("work/enriched_basket")

    @property
    def movements(self) -> str:
        return f"{self.root}/movements"

    @property
    def fact(self) -> str:
        return f"{self.root}/fact"

    @property
    def erased(self) -> str:
        return f"{self.root}/erased"

    @property
    def progress(self) -> str:
        return f"{self.root}/progress"


@dataclass
class LoadResult:
    fact: DataFrame
    movements: DataFrame
    control: DataFrame
    stages: Stages


def run_days(stages: Stages) -> list[int]:
    """The run's calendar days (bounded by the range) on the driver, for slice bookkeeping."""
    return sorted(r[0] for r in stages.days.select("day").collect())


def stage_pos(spark: SparkSession, inputs: Inputs, cfg: LoadConfig, targets: Targets) -> DataFrame:
    """Write the ``pos_staged`` snapshot and return it read back."""
    sinks.write_snapshot(Stages(inputs, cfg).pos_staged, targets.pos_staged)
    return sinks.read_table(spark, targets.pos_staged, POS_STAGED_SCHEMA)


def pos_control_figure(pos_staged: DataFrame) -> DataFrame:
    """The staged feed's total of POS points earned, the control figure of the staging."""
    return pos_staged.agg(F.coalesce(F.sum("pos_points_earned"), F.lit(0)).cast("bigint").alias("pos_points_earned"))


def _of_run(table: DataFrame, cfg: LoadConfig, days: list[int]) -> DataFrame:
    return table.where((F.col("chain") == F.lit(cfg.chain)) & F.col("day").isin(days))


def _published(stages: Stages, targets: Targets, days: list[int]) -> tuple[DataFrame, DataFrame]:
    """The run's rows of the movements stage table, and the fact rows they give."""
    spark = stages.inputs.pos_lines.sparkSession
    published = _of_run(sinks.read_table(spark, targets.movements, MOVEMENT_SCHEMA), stages.cfg, days)
    return published, U.lookup_surrogate_keys(published, stages.inputs.dim_store, stages.inputs.dim_material)


def publish(stages: Stages, targets: Targets, days: list[int]) -> tuple[DataFrame, DataFrame]:
    """Replace the run's movements slices, then build and replace its fact slices."""
    cfg = stages.cfg
    sinks.replace_slices(stages.movements, targets.movements, MOVEMENT_SCHEMA, cfg.chain, days)
    published, fact = _published(stages, targets, days)
    sinks.replace_slices(fact, targets.fact, FACT_SCHEMA, cfg.chain, days)
    return published, _of_run(sinks.read_table(fact.sparkSession, targets.fact, FACT_SCHEMA), cfg, days)


#: What the steps of a load after the enriched basket read of it.
LOAD_COLUMNS = [
    "day", "store", "customer", "customer_type", "ticket", "material", "net", "points_exact", "loyalty_discount", "loyalty_discount_net",
    "points_redeemed", "valid", "publishable",
]


def with_written_basket(stages: Stages, eligible_path: str, basket_path: str, columns: list[str] | None = None) -> Stages:
    """The same stages, reading the enriched basket, or its named columns, from a table written once.

    The eligible products are written before it: with their size known, Spark can
    choose how to join them, and each feed is then scanned once for the whole basket.
    """
    spark = stages.inputs.sales_lines.sparkSession
    sinks.write_snapshot(stages.eligible, eligible_path)
    stages = stages.using(eligible=spark.read.parquet(eligible_path))
    sinks.write_snapshot(stages.enriched.select(*(columns or ["*"])), basket_path)
    enriched = spark.read.parquet(basket_path)
    return stages.using(enriched=enriched, basket=enriched)


ERASED_SCHEMA = _schema_of(("digest", T.StringType()))


def customer_digest(customer: str | Column) -> Column:
    return F.sha2(E.col(customer), 256)


def without_erased(rows: DataFrame, erased: DataFrame) -> DataFrame:
    """The same rows with a NULL customer where it is on the list ``erased(digest)``."""
    listed = erased.distinct().withColumn("listed", F.lit(True))
    marked = rows.withColumn("digest", customer_digest("customer")).join(listed, on="digest", how="left")
    return marked.withColumn("customer", F.when(F.col("listed").isNull(), F.col("customer"))).select(*rows.columns)


def compute(spark: SparkSession, inputs: Inputs, cfg: LoadConfig, targets: Targets) -> Stages:
    """All steps of a load up to its movements, each written and read back; erased customers are NULL in them."""
    stages = Stages(inputs, cfg).using(pos_staged=stage_pos(spark, inputs, cfg, targets))
    stages = with_written_basket(stages, targets.eligible_work, targets.basket_work, LOAD_COLUMNS)
    accrual, redemption = stages.accrual, stages.redemption
    if sinks.path_exists(spark, targets.erased):
        erased = sinks.read_table(spark, targets.erased, ERASED_SCHEMA)
        accrual, redemption = without_erased(accrual, erased), without_erased(redemption, erased)
    sinks.write_snapshot(accrual, targets.accrual)
    sinks.write_snapshot(redemption, targets.redemption)
    return stages.using(accrual=spark.read.parquet(targets.accrual), redemption=spark.read.parquet(targets.redemption))


def run_load(spark: SparkSession, inputs: Inputs, cfg: LoadConfig, targets: Targets) -> LoadResult:
    """The whole job for one chain and day range; returns the run's fact rows."""
    stages = compute(spark, inputs, cfg, targets)
    published, fact_rows = publish(stages, targets, run_days(stages))
    sinks.write_snapshot(control_totals(stages.pos_staged, stages.enriched, stages.redemption, stages.accrual, stages.target), targets.control)
    control = spark.read.parquet(targets.control)
    return LoadResult(fact=fact_rows.select(*U.FACT_COLUMNS), movements=published, control=control, stages=stages)


def append_load(spark: SparkSession, inputs: Inputs, cfg: LoadConfig, targets: Targets) -> DataFrame:
    """Add a run's rows to tables that hold other loads, and return what both tables then hold.

    Rows already there are never changed, so a second append adds the movements again.
    The fact table gets one row for each row that the movements table then holds for
    the run's chain and days, whichever load it came from.
    """
    stages = compute(spark, inputs, cfg, targets)
    sinks.append_slices(stages.movements, targets.movements, MOVEMENT_SCHEMA)
    _, fact = _published(stages, targets, run_days(stages))
    sinks.append_slices(fact, targets.fact, FACT_SCHEMA)
    return table_contents(spark, targets)


def table_contents(spark: SparkSession, targets: Targets) -> DataFrame:
    """Row counts and sums of the movements and fact tables per (table_name, chain, day, movement_type)."""
    tables = {"movements": (targets.movements, MOVEMENT_SCHEMA), "fact": (targets.fact, FACT_SCHEMA)}
    columns = ["chain", "day", "movement_type", "net", "discount_net", "points_accrued", "points_redeemed"]
    movements, fact = (sinks.read_table(spark, *table).select(F.lit(name).alias("table_name"), *columns) for name, table in tables.items())
    return movements.unionByName(fact).groupBy("table_name", "chain", "day", "movement_type").agg(
        F.count(F.lit(1)).alias("rows"), F.sum("net").cast("decimal(18,2)").alias("net"),
        F.sum("discount_net").cast("decimal(18,3)").alias("discount_net"),
        F.sum("points_accrued").cast("decimal(18,3)").alias("points_accrued"), F.sum("points_redeemed").alias("points_redeemed"),
    )


def nightly_load(
    spark: SparkSession, inputs: Inputs, targets: Targets, chains: tuple[str, ...] = ("ALPHA", "BETA"),
    start_day: int | None = None, end_day: int | None = None,
) -> DataFrame:
    """Validate both feeds, then publish every chain from the accepted rows; returns the fact rows with their chain.

    Rejected rows stay in the tables ``quarantine/pos_lines`` and ``quarantine/sales_lines``
    with their reasons, and each chain keeps its control totals and snapshots in a folder
    of its own. Every step replaces what an earlier try wrote, so a run after a stop
    leaves the tables of one complete run, and the order of the chains doesn't matter.
    """
    pos = ingest_pos_feed(spark, inputs.pos_lines, f"{targets.root}/quarantine/pos_lines")
    sales = ingest_sales_feed(spark, inputs.sales_lines, f"{targets.root}/quarantine/sales_lines")
    accepted = inputs.replace(pos_lines=pos.accepted, sales_lines=sales.accepted)
    facts = []
    for name in chains:
        cfg = LoadConfig(chain_name=name, start_day=start_day, end_day=end_day)
        fact = run_load(spark, accepted, cfg, Targets(targets.root, own=f"{targets.root}/chains/{cfg.chain}")).fact
        facts.append(fact.select(F.lit(cfg.chain).alias("chain"), *U.FACT_COLUMNS))
    return reduce(DataFrame.unionByName, facts)


def slice_counts(spark: SparkSession, targets: Targets) -> DataFrame:
    """Rows of the whole movements stage table per (chain, day, movement_type)."""
    return (
        sinks.read_table(spark, targets.movements, MOVEMENT_SCHEMA)
        .groupBy("chain", "day", "movement_type")
        .agg(F.count(F.lit(1)).alias("rows"))
    )


def feed_day_span(inputs: Inputs) -> tuple[int | None, int | None]:
    """First and last sale day present in the POS and sales feeds (one small aggregate)."""
    days = inputs.sales_lines.select("day").unionByName(inputs.pos_lines.select("day"))
    row = days.agg(F.min("day"), F.max("day")).first()
    return row[0], row[1]


PROGRESS_SCHEMA = _schema_of(
    ("day", T.IntegerType()), ("done", T.BooleanType()),
    ("movement_rows", T.LongType()), ("fact_rows", T.LongType()),
)


def _clear(spark: SparkSession, targets: Targets, chain: str, days: list[int]) -> None:
    """Empty the movements and fact slices of the given days, where the tables exist."""
    for path, schema in ((targets.movements, MOVEMENT_SCHEMA), (targets.fact, FACT_SCHEMA)):
        if sinks.path_exists(spark, path):
            sinks.replace_slices(spark.createDataFrame([], schema), path, schema, chain, days)


def with_feeds_by_day(spark: SparkSession, inputs: Inputs, cfg: LoadConfig, days: list[int]) -> Inputs:
    """The same inputs, with the feeds' rows of the chain and the given days written by day once.

    A load of one day then reads that day's rows only, however many days there are.
    """
    folder = sinks.fresh_folder(spark, "feeds")
    feeds = {"pos_lines": inputs.pos_lines, "sales_lines": inputs.sales_lines.where(F.col("chain").startswith(cfg.chain))}
    for name, feed in feeds.items():
        feed.where(F.col("day").isin(days)).hint("rebalance", "day").write.partitionBy("day").parquet(f"{folder}/{name}")
    return inputs.replace(**{name: sinks.read_table(spark, f"{folder}/{name}", SCHEMAS[name]) for name in feeds})


def backfill(spark: SparkSession, inputs: Inputs, cfg: LoadConfig, targets: Targets,
             max_days: int | None = None) -> DataFrame:
    """Load a range one day at a time, recording each completed day.

    Days already recorded as done for this chain are skipped, so a restart after a
    stop resumes at the first unfinished day; ``max_days`` bounds how many days one
    invocation loads. Each day's slices are replaced before the day is recorded, so a
    stop between the two only redoes that day. Days without rows in either feed need
    no load: their slices are cleared and they are recorded all at once. Returns the progress rows of the
    range's run days.
    """
    progress_path = f"{targets.progress}/chain={cfg.chain}"
    done = {
        r[0] for r in sinks.read_table(spark, progress_path, PROGRESS_SCHEMA).where("done").select("day").collect()
    }
    days = run_days(Stages(inputs, cfg))
    feeds = inputs.sales_lines.select("day").unionByName(inputs.pos_lines.select("day"))
    filled = {r[0] for r in feeds.where(F.col("day").isin(days)).distinct().collect()} if days else set()
    idle = [day for day in days if day not in done and day not in filled]
    if idle:
        _clear(spark, targets, cfg.chain, idle)
        records = spark.createDataFrame([(day, True, 0, 0) for day in idle], PROGRESS_SCHEMA).coalesce(1)
        records.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("day").parquet(progress_path)
    open_days = [day for day in days if day not in done and day in filled][:max_days]
    if open_days:
        inputs = with_feeds_by_day(spark, inputs, cfg, open_days)
    for day in open_days:
        result = run_load(spark, inputs, cfg.for_day(day), Targets(targets.root))
        movement_rows = result.movements.count()
        fact_rows = result.fact.count()
        record = spark.createDataFrame([(day, True, movement_rows, fact_rows)], PROGRESS_SCHEMA)
        record.drop("day").write.mode("overwrite").parquet(f"{progress_path}/day={day}")
    recorded = sinks.read_table(spark, progress_path, PROGRESS_SCHEMA)
    return recorded.where(F.col("day").isin(days)).select(*PROGRESS_SCHEMA.fieldNames())


def loaded_since(cutoff: datetime) -> Column:
    """Rows loaded at or after ``cutoff``, a wall-clock time like the feeds' own, whatever the session's time zone."""
    return F.col("loaded_at") >= F.lit(cutoff.isoformat(sep=" ")).cast("timestamp_ntz")


def upsert_late_rows(spark: SparkSession, inputs: Inputs, cfg: LoadConfig, targets: Targets,
                     cutoff: datetime) -> DataFrame:
    """Recompute only the (chain, day) slices that rows loaded at or after ``cutoff`` can change.

    A late sale can make its product eligible that day, which changes the flags of every
    ticket line sold with it; a late POS line changes those of its own. Such a ticket
    line can be booked on several days, and all of these are touched. Touched slices are
    computed from all rows of the range and replaced, so the table afterwards equals a
    full load. Each step is written once, to a folder of the merge's own. Returns the
    whole movements stage table.
    """
    stages = Stages(inputs, cfg)
    late = Stages(inputs.replace(
        pos_lines=inputs.pos_lines.where(loaded_since(cutoff)), sales_lines=inputs.sales_lines.where(loaded_since(cutoff)),
    ), cfg)
    sold = stages.sales.select("day", *KEY)
    beside_late = sold.join(late.sales.select("day", "material").distinct(), on=["day", "material"], how="left_semi")
    keys = beside_late.select(*KEY).unionByName(late.pos_staged.select(*KEY)).distinct()
    days = sorted(r[0] for r in sold.join(keys, on=KEY, how="left_semi").select("day").distinct().collect())
    if days:
        work = Targets(targets.root, own=sinks.fresh_folder(spark, "late"))
        publish(compute(spark, inputs, cfg, work), work, days)
    return sinks.read_table(spark, targets.movements, MOVEMENT_SCHEMA)
