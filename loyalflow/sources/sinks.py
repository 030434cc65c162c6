"""Sinks: snapshot tables and stage/fact tables replaced by (chain, day) slice.

Slice replacement uses Spark's dynamic partition overwrite, which swaps in only the
partitions present in the new data. A run slice that now has no rows is replaced
by writing an empty slice over it, so a reload never leaves stale rows behind and
other chains and days are never touched.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def is_local(master: str) -> bool:
    """Whether the driver and all tasks run in one process."""
    return master == "local" or master.startswith("local[")


def shared_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder (``spark.checkpoint.dir``).

    A local session that names none gets a fresh local folder. On a cluster each
    machine would write to its own disk, so there the setting is required.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current is None:
        configured = sc.getConf().get("spark.checkpoint.dir", None)
        if configured is None and not is_local(sc.master):
            raise ValueError("spark.checkpoint.dir must name a folder that all machines of the cluster share")
        sc.setCheckpointDir(configured or tempfile.mkdtemp(prefix="loyalflow-"))
        current = sc.getCheckpointDir()
    return current.rstrip("/")


def fresh_folder(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the shared root for one run's tables, deleted when the session's process ends."""
    folder = f"{shared_root(spark)}/loyalflow/{name}-{uuid.uuid4().hex[:12]}"
    path, fs = _file_system(spark, folder)
    fs.mkdirs(path)
    fs.deleteOnExit(path)
    return folder


def _file_system(spark: SparkSession, path: str):
    """The path as Hadoop has it, and the file system that holds it."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hpath, hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    hpath, fs = _file_system(spark, path)
    return bool(fs.exists(hpath))


def write_snapshot(df: DataFrame, path: str) -> None:
    """Replace a whole snapshot table (``pos_staged``, ``accrual``, ``redemption``)."""
    df.write.mode("overwrite").parquet(path)


def read_table(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a published table with its declared schema; a table never written is empty."""
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path).select(*schema.fieldNames())


def _without(schema: T.StructType, names: tuple[str, ...]) -> T.StructType:
    return T.StructType([f for f in schema.fields if f.name not in names])


def slice_days(df: DataFrame, chain: str, days: list[int], slice_cols: tuple[str, str] = ("chain", "day")) -> set[int]:
    """Days of ``days`` that hold rows of ``chain`` in ``df`` (at most one row per run day)."""
    if not days:
        return set()
    chain_col, day_col = slice_cols
    rows = df.where((F.col(chain_col) == F.lit(chain)) & F.col(day_col).isin(days)).select(day_col).distinct()
    return {r[0] for r in rows.collect()}


def replace_slices(
    df: DataFrame,
    path: str,
    schema: T.StructType,
    chain: str,
    days: list[int],
    slice_cols: tuple[str, str] = ("chain", "day"),
) -> None:
    """Replace the (chain, day) slices of ``days`` in a table partitioned by ``slice_cols``.

    Slices present in the new rows are swapped in by dynamic partition overwrite.
    A run slice that the table holds but the new rows do not is overwritten with an
    empty slice. Rows are rebalanced by the slice columns before the write
    (adaptive execution splits a hot slice over several tasks and packs small
    ones), so files stay few without sending a whole day to one task.
    """
    spark = df.sparkSession
    chain_col, day_col = slice_cols
    rows = df.where((F.col(chain_col) == F.lit(chain)) & F.col(day_col).isin(days)) if days else df.limit(0)
    existing = slice_days(read_table(spark, path, schema), chain, days, slice_cols) if path_exists(spark, path) else set()
    incoming = slice_days(rows, chain, sorted(existing), slice_cols) if existing else set()
    (
        rows.select(*schema.fieldNames())
        .hint("rebalance", chain_col, day_col)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(chain_col, day_col)
        .parquet(path)
    )
    data_schema = _without(schema, slice_cols)
    for day in sorted(existing - incoming):
        empty = spark.createDataFrame([], data_schema)
        empty.write.mode("overwrite").parquet(f"{path}/{chain_col}={chain}/{day_col}={day}")


def append_slices(df: DataFrame, path: str, schema: T.StructType, slice_cols: tuple[str, str] = ("chain", "day")) -> None:
    """Append rows to a slice-partitioned table (the unguarded load; reruns duplicate)."""
    (
        df.select(*schema.fieldNames())
        .hint("rebalance", *slice_cols)
        .write.mode("append")
        .partitionBy(*slice_cols)
        .parquet(path)
    )
