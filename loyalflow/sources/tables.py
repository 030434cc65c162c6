"""Declared schemas of the inputs and a reader that applies them.

Codes arrive with trailing spaces from fixed-width source columns; the ``clean_*``
projections right-trim them once, at ingest, so that every later comparison is an
exact, case-sensitive equality.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

MONEY = T.DecimalType(14, 2)
QTY = T.DecimalType(12, 3)


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


POS_LINES = _schema(
    ("day", T.IntegerType()), ("pos_store", T.StringType()), ("sale_time", T.StringType()),
    ("register", T.StringType()), ("ticket_no", T.StringType()), ("cashier", T.StringType()),
    ("material", T.StringType()), ("promo", T.IntegerType()), ("pos_ticket_id", T.StringType()),
    ("gross", MONEY), ("quantity", QTY), ("discount", MONEY),
    ("pos_points_earned", T.IntegerType()), ("points_redeemed", T.IntegerType()),
    ("promo_units", QTY), ("loaded_at", T.TimestampNTZType()),
)

SALES_LINES = _schema(
    ("day", T.IntegerType()), ("chain", T.StringType()), ("store", T.StringType()),
    ("customer_type", T.IntegerType()), ("customer", T.StringType()), ("card", T.StringType()),
    ("ticket", T.StringType()), ("material", T.StringType()), ("promo", T.IntegerType()),
    ("gross", MONEY), ("net", MONEY), ("margin", MONEY), ("quantity", QTY),
    ("discount", MONEY), ("ticket_total", MONEY), ("loaded_at", T.TimestampNTZType()),
)

LEDGER_ENTRIES = _schema(
    ("entry_id", T.LongType()), ("day", T.IntegerType()), ("store_sk", T.IntegerType()),
    ("net_sales", MONEY), ("loyalty_net", MONEY), ("posted_at", T.TimestampNTZType()),
)

STORE_MASTER = _schema(
    ("store", T.StringType()), ("store_name", T.StringType()), ("chain_name", T.StringType()),
    ("pos_store", T.StringType()), ("store_region", T.StringType()),
)

MATERIAL_MASTER = _schema(
    ("material", T.StringType()), ("material_name", T.StringType()),
    ("category", T.StringType()), ("sales_unit", T.StringType()),
)

DIM_STORE = _schema(("store_sk", T.IntegerType()), ("store", T.StringType()), ("ledger_chain", T.IntegerType()))
DIM_MATERIAL = _schema(("material_sk", T.IntegerType()), ("material", T.StringType()))
DIM_DAY = _schema(("day", T.IntegerType()), ("month", T.IntegerType()), ("week_day", T.ShortType()))
DAY_CALENDAR = _schema(("day", T.IntegerType()), ("comparable_day", T.IntegerType()))

SCHEMAS: dict[str, T.StructType] = {
    "pos_lines": POS_LINES,
    "sales_lines": SALES_LINES,
    "ledger_entries": LEDGER_ENTRIES,
    "store_master": STORE_MASTER,
    "material_master": MATERIAL_MASTER,
    "dim_store": DIM_STORE,
    "dim_material": DIM_MATERIAL,
    "dim_day": DIM_DAY,
    "day_calendar": DAY_CALENDAR,
}

# Columns right-trimmed at ingest, per table.
TRIMMED: dict[str, tuple[str, ...]] = {
    "pos_lines": ("pos_store", "register", "ticket_no", "cashier", "material"),
    "sales_lines": ("chain", "store", "customer", "card", "ticket", "material"),
    "store_master": ("store", "chain_name", "pos_store"),
    "material_master": ("material",),
    "dim_store": ("store",),
    "dim_material": ("material",),
}


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read ``{root}/{name}.parquet`` with its declared schema (no inference)."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{root.rstrip('/')}/{name}.parquet")


def rtrim_columns(df: DataFrame, names: tuple[str, ...]) -> DataFrame:
    """Right-trim spaces from the given string columns, keeping column order."""
    return df.withColumns({n: F.rtrim(F.col(n)) for n in names})


def clean(df: DataFrame, name: str) -> DataFrame:
    return rtrim_columns(df, TRIMMED.get(name, ()))


def day_range(column: str | Column, start_day: int | None, end_day: int | None) -> Column:
    """Literal inclusive range predicate on a yyyymmdd column; pushes down to the scan."""
    c = F.col(column) if isinstance(column, str) else column
    cond = F.lit(True)
    if start_day is not None:
        cond = cond & (c >= F.lit(start_day))
    if end_day is not None:
        cond = cond & (c <= F.lit(end_day))
    return cond


@dataclass
class Inputs:
    """Raw (untrimmed) input frames of one run, read with declared schemas."""

    pos_lines: DataFrame
    sales_lines: DataFrame
    ledger_entries: DataFrame
    store_master: DataFrame
    material_master: DataFrame
    dim_store: DataFrame
    dim_material: DataFrame
    dim_day: DataFrame
    day_calendar: DataFrame

    @classmethod
    def from_parquet(cls, spark: SparkSession, root: str) -> "Inputs":
        return cls(**{name: read_table(spark, root, name) for name in SCHEMAS})

    def replace(self, **frames: DataFrame) -> "Inputs":
        values = {name: getattr(self, name) for name in SCHEMAS}
        values.update(frames)
        return Inputs(**values)

    # Trimmed views of the small masters and dimensions.
    def stores(self) -> DataFrame:
        return clean(self.store_master, "store_master")

    def materials(self) -> DataFrame:
        return clean(self.material_master, "material_master")

    def dim_stores(self) -> DataFrame:
        return clean(self.dim_store, "dim_store")

    def dim_materials(self) -> DataFrame:
        return clean(self.dim_material, "dim_material")
