"""Late-row merge, backfill of idle days, and reports on rows made up for the tests."""

from __future__ import annotations

import os
from collections import Counter
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from loyalflow.config import LoadConfig
from loyalflow.operators import audit
from loyalflow.plans import load as L
from loyalflow.sources import sinks
from loyalflow.sources.tables import Inputs


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_merge_equals_a_full_load(spark, data_dir, monkeypatch, tables):
    root = os.path.join(data_dir, tables)
    if not os.path.isdir(root):
        pytest.skip("no such tables")
    inputs, cutoff = Inputs.from_parquet(spark, root), datetime(2024, 4, 12)
    early = inputs.replace(pos_lines=inputs.pos_lines.where(~L.loaded_since(cutoff)), sales_lines=inputs.sales_lines.where(~L.loaded_since(cutoff)))
    merged, full = (L.Targets(sinks.fresh_folder(spark, name)) for name in ("merged", "full"))
    L.run_load(spark, early, LoadConfig(), merged)
    L.run_load(spark, inputs, LoadConfig(), full)
    replaced, replace = [], sinks.replace_slices
    monkeypatch.setattr(sinks, "replace_slices", lambda rows, *more: replaced.append(rows) or replace(rows, *more))
    assert Counter(L.upsert_late_rows(spark, inputs, LoadConfig(), merged, cutoff).collect()) == Counter(sinks.read_table(spark, full.movements, L.MOVEMENT_SCHEMA).collect())
    # The new rows are read from tables already written, not computed from the feeds again.
    assert replaced and not any("_lines.parquet" in name for rows in replaced for name in rows.inputFiles())


def test_backfill_of_empty_feeds_records_every_day(spark, data_dir):
    inputs = Inputs.from_parquet(spark, os.path.join(data_dir, "sf0.001"))
    empty = inputs.replace(pos_lines=inputs.pos_lines.limit(0), sales_lines=inputs.sales_lines.limit(0))
    rows = L.backfill(spark, empty, LoadConfig(), L.Targets(sinks.fresh_folder(spark, "idle"))).collect()
    assert sorted(r.day for r in rows) == sorted(r.day for r in inputs.day_calendar.select("day").collect())
    assert {tuple(r)[1:] for r in rows} == {(True, 0, 0)}


def test_backfill_reads_only_the_rows_of_each_day(spark, data_dir, monkeypatch):
    inputs, read = Inputs.from_parquet(spark, os.path.join(data_dir, "sf0.001")), []
    load = L.run_load

    def noted(spark, inputs, cfg, targets):
        files = [feed.where(F.col("day") == cfg.start_day).select(F.input_file_name()).distinct().collect() for feed in (inputs.pos_lines, inputs.sales_lines)]
        read.append((cfg.start_day, {row[0].split("/")[-2] for rows in files for row in rows}))
        return load(spark, inputs, cfg, targets)

    monkeypatch.setattr(L, "run_load", noted)
    L.backfill(spark, inputs, LoadConfig(start_day=20240401, end_day=20240402), L.Targets(sinks.fresh_folder(spark, "days")))
    assert read == [(20240401, {"day=20240401"}), (20240402, {"day=20240402"})]


def test_store_without_identified_tickets_has_no_rate(spark):
    accrual = spark.createDataFrame([(202404, "A", "t1", 1), (202404, "A", "t2", 1), (202404, "A", "t3", 3), (202404, "B", "t4", 3)], "month int, store string, ticket string, customer_type int")
    redemption = spark.createDataFrame([(202404, "A", "t1", 30), (202404, "A", "t3", 5)], "month int, store string, ticket string, points_redeemed int")
    assert sorted(map(tuple, audit.redemption_rate_by_store(accrual, redemption).collect())) == [(202404, "A", 2, 1, 0.5, 35), (202404, "B", 0, 0, None, 0)]


def test_late_rows_of_an_invalid_day_are_counted(spark):
    feed = spark.createDataFrame([(20240230, datetime(2024, 3, 1))], "day int, loaded_at timestamp_ntz")
    assert [tuple(r) for r in audit.late_feed_rows(feed, feed.limit(0)).collect()] == [("pos", 20240230, 1, 0, None)]


def test_only_local_sessions_do_without_a_shared_folder():
    assert sinks.is_local("local") and sinks.is_local("local[8]")
    assert not any(map(sinks.is_local, ("local-cluster[3,2,1000]", "yarn", "spark://host:7077")))
