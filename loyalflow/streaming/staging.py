"""Continuous staging of the POS feed and continuous per-store accrual totals.

Both streams use Structured Streaming with ``foreachBatch``: each micro-batch is
landed, by sale day, as its own partition of a landing table (a replayed batch overwrites the
same partition, so a restart from the checkpoint never counts a line twice), and
then only the sale days that the batch touches are recomputed from everything
landed for those days and swapped into the output with dynamic partition
overwrite. Every staged row and every accrual figure depends only on the rows of
its own sale day, so recomputing a touched day is exact however late its lines
arrive, and untouched days are never rewritten.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loyalflow.config import LoadConfig
from loyalflow.operators import audit as Au
from loyalflow.operators.pos import STAGED_COLUMNS
from loyalflow.plans.load import POS_STAGED_SCHEMA
from loyalflow.plans.stages import Stages
from loyalflow.sources import sinks
from loyalflow.sources.tables import POS_LINES, SALES_LINES, Inputs


@dataclass(frozen=True)
class StreamPaths:
    """Landing table, output table and checkpoint of one continuous job."""

    root: str

    @property
    def landing(self) -> str:
        return f"{self.root}/landing"

    @property
    def output(self) -> str:
        return f"{self.root}/output"

    @property
    def checkpoint(self) -> str:
        return f"{self.root}/checkpoint"


def _landed_days(spark: SparkSession, landing: str, schema, days: list[int]) -> DataFrame:
    return spark.read.schema(schema).parquet(landing).where(F.col("day").isin(days))


def _swap_days(df: DataFrame, path: str) -> None:
    (
        df.hint("rebalance", "day")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("day")
        .parquet(path)
    )


def _run(spark: SparkSession, source: DataFrame, paths: StreamPaths, recompute) -> None:
    """Drive ``source`` through landing + per-day recompute until the input is drained."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").partitionBy("day").parquet(f"{paths.landing}/batch={batch_id}")
        days = sorted(r[0] for r in batch.select("day").where(F.col("day").isNotNull()).distinct().collect())
        if days:
            recompute(days)

    query = (
        source.writeStream.foreachBatch(handle)
        .option("checkpointLocation", paths.checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def stage_pos_stream(spark: SparkSession, source_dir: str, inputs: Inputs, chain_name: str,
                     paths: StreamPaths, files_per_batch: int = 1) -> DataFrame:
    """Keep ``pos_staged`` current while POS files arrive in ``source_dir``.

    Returns the staged table after the available input is consumed. Rerunning
    with the same ``paths`` resumes from the checkpoint.
    """
    source = (
        spark.readStream.schema(POS_LINES)
        .option("maxFilesPerTrigger", files_per_batch)
        .option("recursiveFileLookup", "true")
        .parquet(source_dir)
    )
    def recompute(days: list[int]) -> None:
        landed = _landed_days(spark, paths.landing, POS_LINES, days)
        cfg = LoadConfig(chain_name=chain_name, start_day=min(days), end_day=max(days))
        stages = Stages(inputs.replace(pos_lines=landed), cfg)
        _swap_days(stages.pos_staged.where(F.col("day").isin(days)), paths.output)

    _run(spark, source, paths, recompute)
    return sinks.read_table(spark, paths.output, POS_STAGED_SCHEMA).select(*STAGED_COLUMNS)


ACCRUAL_DAY_SCHEMA = "day int, store string, points_accrued decimal(18,3), net decimal(18,2), identified_net decimal(18,2)"


def accrual_store_day(accrual: DataFrame) -> DataFrame:
    """Points accrued, net and identified net per (day, store) of accrual rows."""
    return accrual.groupBy("day", "store").agg(
        F.sum("points_accrued").cast(Au.D18_3).alias("points_accrued"),
        F.sum("net").cast(Au.D18_2).alias("net"),
        F.sum("identified_net").cast(Au.D18_2).alias("identified_net"),
    )


def accrual_stream_store_day(spark: SparkSession, source_dir: str, inputs: Inputs, chain_name: str,
                             paths: StreamPaths, files_per_batch: int = 1) -> DataFrame:
    """Keep per-(day, store) accrual totals current while sales files arrive."""
    source = (
        spark.readStream.schema(SALES_LINES)
        .option("maxFilesPerTrigger", files_per_batch)
        .option("recursiveFileLookup", "true")
        .parquet(source_dir)
    )

    def recompute(days: list[int]) -> None:
        landed = _landed_days(spark, paths.landing, SALES_LINES, days)
        cfg = LoadConfig(chain_name=chain_name, start_day=min(days), end_day=max(days))
        stages = Stages(inputs.replace(sales_lines=landed), cfg)
        totals = accrual_store_day(stages.accrual.where(F.col("day").isin(days)))
        _swap_days(totals, paths.output)

    _run(spark, source, paths, recompute)
    return sinks.read_table(spark, paths.output, T.StructType.fromDDL(ACCRUAL_DAY_SCHEMA))
