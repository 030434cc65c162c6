"""Undone loads, closed months and erased customers, on a few days of the smallest table set."""

from __future__ import annotations

import os
from collections import Counter
from datetime import datetime

import pytest

from loyalflow.config import LoadConfig
from loyalflow.plans import corrections as C
from loyalflow.plans import load as L
from loyalflow.sources import sinks
from loyalflow.sources.tables import Inputs


@pytest.fixture
def inputs(spark, data_dir):
    return Inputs.from_parquet(spark, os.path.join(data_dir, "sf0.001"))


def _before(inputs, cutoff):
    return inputs.replace(sales_lines=inputs.sales_lines.where(~L.loaded_since(cutoff)), pos_lines=inputs.pos_lines.where(~L.loaded_since(cutoff)))


def _rows(spark, path, schema):
    return Counter(sinks.read_table(spark, path, schema).collect())


def _tables(spark, targets):
    return _rows(spark, targets.movements, L.MOVEMENT_SCHEMA), _rows(spark, targets.fact, L.FACT_SCHEMA)


def test_undoing_a_load_that_stopped_and_ran_again(spark, inputs, monkeypatch):
    folder = sinks.fresh_folder(spark, "undo")
    targets, backup = L.Targets(f"{folder}/tables"), f"{folder}/backup"
    L.run_load(spark, inputs, LoadConfig(start_day=20240402, end_day=20240402), targets)
    L.run_load(spark, inputs, LoadConfig(chain_name="BETA", start_day=20240403, end_day=20240403), targets)
    before = _tables(spark, targets)
    # The second load covers a day that was empty, and less of the sales of the day that wasn't.
    wrong, cfg = inputs.replace(sales_lines=inputs.sales_lines.where("store > 'T003'")), LoadConfig(start_day=20240402, end_day=20240403)
    with pytest.raises(ValueError):
        C.undo_load(spark, cfg, targets, backup)

    def stop(*_):
        raise InterruptedError

    with monkeypatch.context() as patched:
        patched.setattr(L, "_published", stop)
        with pytest.raises(InterruptedError):
            C.load_with_backup(spark, wrong, cfg, targets, backup)
    C.load_with_backup(spark, wrong, cfg, targets, backup)
    assert _tables(spark, targets)[0] != before[0]
    for _ in range(2):
        C.undo_load(spark, cfg, targets, backup)
        assert _tables(spark, targets) == before


def test_closed_month_with_two_rounds_of_late_rows(spark, inputs):
    targets, cfg, month = L.Targets(sinks.fresh_folder(spark, "closed")), LoadConfig(), 202403
    L.run_load(spark, _before(inputs, datetime(2024, 3, 30)), cfg.for_days(20240301, 20240331), targets)
    closed = _rows(spark, targets.movements, L.MOVEMENT_SCHEMA)
    some = C.book_closed_month(spark, _before(inputs, datetime(2024, 4, 1)), cfg, month, targets).count()
    corrections = Counter(C.book_closed_month(spark, inputs, cfg, month, targets).collect())
    booked = _rows(spark, f"{targets.root}/corrections", C.CORRECTION_SCHEMA)
    assert Counter(C.book_closed_month(spark, inputs, cfg, month, targets).collect()) == corrections
    assert _rows(spark, f"{targets.root}/corrections", C.CORRECTION_SCHEMA) == booked
    assert 0 < some < len(corrections) and {r.booked_month for r in corrections} == {202404}
    assert _rows(spark, targets.movements, L.MOVEMENT_SCHEMA) == closed

    full = L.Targets(sinks.fresh_folder(spark, "full"))
    L.run_load(spark, inputs, cfg.for_days(20240301, 20240331), full)
    for measure in ("net", "points_accrued", "discount_net"):
        sums = Counter()
        for r in [*closed.elements(), *corrections]:
            sums[tuple(r[c] for c in C.CORRECTION_KEY)] += r[measure] or 0
        for r in sinks.read_table(spark, full.movements, L.MOVEMENT_SCHEMA).collect():
            sums[tuple(r[c] for c in C.CORRECTION_KEY)] -= r[measure] or 0
        assert not any(sums.values())


def test_erased_customers_stay_out_of_reloads(spark, inputs):
    targets, cfg = L.Targets(sinks.fresh_folder(spark, "erasure")), LoadConfig(start_day=20240402, end_day=20240403)
    L.run_load(spark, inputs, cfg, targets)
    whole = _rows(spark, targets.movements, L.MOVEMENT_SCHEMA)
    known = sorted({r.customer for r in whole if r.customer})
    first, second = known[::3], known[1::3]

    def expected(gone):
        return Counter(tuple(None if c == "customer" and r[c] in gone else r[c] for c in r.__fields__) for r in whole.elements())

    def codes(own):
        return spark.createDataFrame([(f"{c} ",) for c in own] + [("nobody",), (None,)], "customer string")

    for own, gone in ((first, first), (first, first), (second, first + second)):
        assert Counter(map(tuple, C.erase_customers(spark, codes(own), targets).collect())) == expected(gone)
    L.run_load(spark, inputs, cfg, targets)
    assert Counter(map(tuple, _rows(spark, targets.movements, L.MOVEMENT_SCHEMA).elements())) == expected(first + second)
    for path in (targets.accrual, targets.redemption):
        assert not {r.customer for r in spark.read.parquet(path).collect()} & {*first, *second}
