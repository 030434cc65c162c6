"""Physical plans: no Python in the hot path, no Cartesian products, filters and
column pruning reach the Parquet scans."""

from __future__ import annotations

import os

from loyalflow.config import LoadConfig
from loyalflow.plans.stages import Stages
from loyalflow.sources import sinks
from loyalflow.sources.tables import Inputs


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_load_plan_is_jvm_only_and_without_cartesian_products(spark, data_dir):
    stages = Stages(Inputs.from_parquet(spark, os.path.join(data_dir, "sf0.001")), LoadConfig(start_day=20240401, end_day=20240407))
    for df in (stages.movements, stages.allocated, stages.recon):
        plan = _plan(df)
        for node in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
            assert node not in plan, node


def test_day_and_chain_filters_reach_the_sales_scan(spark, data_dir):
    spark.conf.set("spark.sql.maxMetadataStringLength", "100000")
    stages = Stages(Inputs.from_parquet(spark, os.path.join(data_dir, "sf0.001")), LoadConfig(start_day=20240401, end_day=20240407))
    plan = _plan(stages.basket)
    scan = [line for line in plan.splitlines() if "sales_lines.parquet" in line][0]
    assert "GreaterThanOrEqual(day,20240401)" in scan and "LessThanOrEqual(day,20240407)" in scan
    assert "StringStartsWith(chain,01)" in scan
    read_schema = scan.split("ReadSchema:")[1]
    assert "loaded_at" not in read_schema


def test_enriched_basket_scans_each_feed_once(spark, data_dir):
    stages = Stages(Inputs.from_parquet(spark, os.path.join(data_dir, "sf0.001")), LoadConfig())
    path = sinks.fresh_folder(spark, "eligible")
    sinks.write_snapshot(stages.eligible, path)
    plan = _plan(stages.using(eligible=spark.read.parquet(path)).enriched)
    for table in ("sales_lines", "pos_lines"):
        assert plan.count(f"{table}.parquet") == 1, table
    assert "SortAggregate" not in plan
