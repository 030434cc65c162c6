"""Append mode, nightly runs that stop half-way, and late rows that change other days."""

from __future__ import annotations

import os
from collections import Counter
from datetime import datetime

import pytest

from loyalflow.config import LoadConfig
from loyalflow.plans import load as L
from loyalflow.sources import sinks
from loyalflow.sources.tables import SCHEMAS, Inputs
from test_golden import DAY, K1, M1, M2, _sale, golden_inputs


def _tables(spark, targets):
    return [Counter(sinks.read_table(spark, *t).collect()) for t in ((targets.movements, L.MOVEMENT_SCHEMA), (targets.fact, L.FACT_SCHEMA))]


def test_appending_keeps_all_rows(spark):
    targets, cfg = L.Targets(sinks.fresh_folder(spark, "append")), LoadConfig(start_day=DAY, end_day=DAY)
    L.run_load(spark, golden_inputs(spark), cfg, targets)
    movements, fact = _tables(spark, targets)
    contents = L.append_load(spark, golden_inputs(spark), cfg, targets).collect()
    twice = _tables(spark, targets)
    assert twice[0] == movements + movements
    # The fact gets a row for each movement there, so those of the first load come again.
    assert twice[1] == fact + fact + fact
    assert {t: sum(r.rows for r in contents if r.table_name == t) for t in ("movements", "fact")} == {"movements": 2 * movements.total(), "fact": 3 * fact.total()}


def test_a_load_writes_only_the_basket_columns_it_reads_again(spark):
    targets = L.Targets(sinks.fresh_folder(spark, "narrow"))
    L.run_load(spark, golden_inputs(spark), LoadConfig(start_day=DAY, end_day=DAY), targets)
    written = spark.read.parquet(targets.basket_work)
    assert set(written.columns) == set(L.LOAD_COLUMNS)
    assert not {"margin", "quantity", "card", "ticket_total"} & set(written.columns)


def _stopping(write, steps):
    """``write`` that fails when the countdown ``steps`` reaches 0."""
    def run(*args, **more):
        steps[0] -= 1
        if not steps[0]:
            raise InterruptedError
        return write(*args, **more)
    return run


def test_a_nightly_run_after_a_stop_leaves_one_complete_run(spark, data_dir, monkeypatch):
    inputs = Inputs.from_parquet(spark, os.path.join(data_dir, "sf0.001"))
    days = {"start_day": 20240402, "end_day": 20240402}
    whole = L.Targets(sinks.fresh_folder(spark, "whole"))
    facts = L.nightly_load(spark, inputs, whole, **days)
    assert {r.chain for r in facts.select("chain").distinct().collect()} == {"01", "02"}
    # Between the movements and the fact of either chain.
    for step in (7, 15):
        stopped, steps = L.Targets(sinks.fresh_folder(spark, "stopped")), [step]
        with monkeypatch.context() as patched:
            for name in ("write_snapshot", "replace_slices"):
                patched.setattr(sinks, name, _stopping(getattr(sinks, name), steps))
            with pytest.raises(InterruptedError):
                L.nightly_load(spark, inputs, stopped, **days)
        L.nightly_load(spark, inputs, stopped, chains=("BETA", "ALPHA"), **days)
        assert _tables(spark, stopped) == _tables(spark, whole)
    rejected = spark.read.parquet(f"{whole.root}/quarantine/pos_lines").where("NOT accepted")
    assert rejected.count() == rejected.where("reason IS NOT NULL").count() > 0
    assert all(spark.read.parquet(f"{whole.root}/chains/{chain}/control").count() == 1 for chain in ("01", "02"))


def test_late_sale_that_makes_a_product_eligible(spark):
    """The product was sold to an unknown customer only, until a late line; its other ticket line is booked on the next day too."""
    next_day, early, late = DAY + 1, datetime(2020, 4, 2), datetime(2020, 4, 5)
    other = "T001-20200401-01-0009-0800"

    def sale(day, loaded, *values):
        row = list(_sale(*values))
        row[0], row[15] = day, loaded
        return tuple(row)

    sales = [
        sale(DAY, early, K1, None, 3, "118.00", M1, 1, "59.00", "50.00", "11.80"),
        sale(next_day, early, K1, "C1", 1, "118.00", M1, 0, "59.00", "50.00", "11.80"),
        sale(next_day + 1, early, other, "C1", 1, "118.00", M2, 0, "59.00", "50.00", "11.80"),
        sale(DAY, late, other, "C2", 1, "118.00", M1, 0, "59.00", "50.00", "0.00"),
    ]
    days = [(DAY + k, 0) for k in range(3)]
    inputs = golden_inputs(spark, sales=sales).replace(day_calendar=spark.createDataFrame(days, SCHEMAS["day_calendar"]))
    cfg, cutoff = LoadConfig(), datetime(2020, 4, 4)
    merged, full = (L.Targets(sinks.fresh_folder(spark, name)) for name in ("merged", "full"))
    L.run_load(spark, inputs.replace(sales_lines=inputs.sales_lines.where(~L.loaded_since(cutoff))), cfg, merged)
    L.run_load(spark, inputs, cfg, full)
    untouched = f"{merged.movements}/chain=01/day={next_day + 1}"
    files = set(os.listdir(untouched.removeprefix("file:")))
    L.upsert_late_rows(spark, inputs, cfg, merged, cutoff)
    assert _tables(spark, merged)[0] == _tables(spark, full)[0]
    assert set(os.listdir(untouched.removeprefix("file:"))) == files
