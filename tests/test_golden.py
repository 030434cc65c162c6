"""A hand-worked run: six invented tickets for chain ALPHA on 2020-04-01.

All rows below are made up for the test. Expected values were worked out by hand:
store recodes, an excluded store, a tax-exempt line, an anonymous-only product, a
product missing from the master, a campaign line that is also loyalty-promoted, a
zero-total ticket and a refund.
"""

from __future__ import annotations

from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from loyalflow.config import LoadConfig
from loyalflow.plans import load as L
from loyalflow.plans.stages import Stages, control_totals
from loyalflow.sources import sinks
from loyalflow.sources.tables import SCHEMAS, Inputs

DAY = 20200401
M1, M2, M3, M9 = (f"{i:018d}" for i in (1, 2, 3, 9))
MG = "000000000000732557"  # a campaign product
K1 = "T001-20200401-01-0001-0930"
K2 = "T002-20200401-02-0002-1015"
K3 = "T003-20200401-01-0003-1100"
K4 = "X082-20200401-01-0004-1200"
K5 = "T001-20200401-01-0005-1300"
K6 = "T001-20200401-01-0006-1400"


def _sale(ticket, customer, ctype, total, material, promo, gross, net, discount):
    store = ticket[:4]
    return (DAY, "01", store, ctype, customer, customer, ticket, material, promo,
            D(gross), D(net), D("0.00"), D("1.000"), D(discount), D(total), None)


SALES = [
    _sale(K1, "C1", 1, "118.00", M1, 1, "59.00", "50.00", "11.80"),
    _sale(K1, "C1", 1, "118.00", M2, 1, "59.00", "59.00", "5.00"),
    _sale(K2, None, 3, "35.40", M1, 0, "23.60", "20.00", "0.00"),
    _sale(K2, None, 3, "35.40", M3, 0, "11.80", "10.00", "0.00"),
    _sale(K3, "C2", 1, "29.50", MG, 1, "11.80", "10.00", "5.90"),
    _sale(K3, "C2", 1, "29.50", MG, 139229, "11.80", "10.00", "2.36"),
    _sale(K3, "C2", 1, "29.50", M9, 0, "5.90", "5.00", "0.00"),
    _sale(K4, "C3", 1, "11.80", M1, 1, "11.80", "10.00", "1.18"),
    _sale(K5, "C1", 1, "0.00", M2, 0, "0.00", "0.00", "0.00"),
    _sale(K6, "C1", 1, "-11.80", M1, 0, "-11.80", "-10.00", "0.00"),
]


def _pos(pos_store, time, register, ticket_no, material, promo, earned, redeemed, units):
    return (DAY, pos_store, time, register, ticket_no, None, material, promo, None, None, None, None,
            earned, redeemed, D(units), None)


POS = [
    _pos("W01", "09:30:10", "01", "0001", M1, 1, 15, 400, "1"),
    _pos("W01", "09:30:10", "01", "0001", M2, 0, 15, 0, "0"),
    _pos("I01", "10:15:00", "02", "0002", M1, 0, 0, 0, "0"),
    _pos(None, "11:00:59", "01", "0003", MG, 0, 3, 200, "1"),
    _pos(None, "11:00:59", "01", "0003", "", 0, 3, 0, "0"),
    _pos("L82", "12:00:00", "01", "0004", M1, 1, 1, 40, "1"),
]


def golden_inputs(spark, sales=SALES, pos=POS, ledger=((1, DAY, 1, D("0.00"), D("-22.00"), None),)) -> Inputs:
    def frame(name, rows):
        return spark.createDataFrame(list(rows), SCHEMAS[name])

    return Inputs(
        pos_lines=frame("pos_lines", pos),
        sales_lines=frame("sales_lines", sales),
        ledger_entries=frame("ledger_entries", ledger),
        store_master=frame("store_master", [
            ("T001", "One", "ALPHA", "TH2", None), ("T002", "Two", "ALPHA", "I02", None),
            ("T003", "Three", "ALPHA", "0", None), ("X082", "Excluded", "ALPHA", "L82", None),
        ]),
        material_master=frame("material_master", [(m, "name", None, "UN") for m in (M1, M2, M3, MG)]),
        dim_store=frame("dim_store", [(1, "T001", 1), (2, "T002", 1), (3, "T003", 1)]),
        dim_material=frame("dim_material", [(i, m) for i, m in enumerate((M1, M2, M3, MG), start=1)]),
        dim_day=frame("dim_day", [(DAY, DAY // 100, 3)]),
        day_calendar=frame("day_calendar", [(DAY, 20190403)]),
    )


CFG = LoadConfig(chain_name="ALPHA", start_day=DAY, end_day=DAY)


@pytest.fixture(scope="module")
def stages(spark):
    return Stages(golden_inputs(spark), CFG)


def _by_key(df, *cols):
    return {(r["ticket"], r["material"]): tuple(r[c] for c in cols) for r in df.collect()}


def test_pos_staging(stages):
    staged = stages.pos_staged.collect()
    assert len(staged) == 4
    redemptions = {(r.ticket, r.material) for r in staged if r.is_redemption}
    assert redemptions == {(K1, M1), (K3, MG)}
    assert sum(r.pos_points_earned for r in staged) == 33
    assert {r.store for r in staged} == {"T001", "T002", "T003"}


def test_basket_points(stages):
    got = _by_key(stages.basket, "natural_points", "net")
    assert got == {
        (K1, M1): (15, D("50.00")), (K1, M2): (15, D("59.00")), (K2, M1): (0, D("20.00")),
        (K3, MG): (3, D("20.00")), (K4, M1): (1, D("10.00")), (K5, M2): (0, D("0.00")),
        (K6, M1): (-1, D("-10.00")),
    }


def test_reconciliation_flags(stages):
    flags = {
        (r.ticket, r.material): {n for n in ("is_campaign", "is_loyalty", "in_sales", "in_pos",
                                             "pos_non_redemption", "other_concept") if r[n]}
        for r in stages.recon.collect()
    }
    assert flags[(K1, M1)] == {"is_loyalty", "in_sales", "in_pos"}
    assert flags[(K1, M2)] == {"is_loyalty", "in_sales", "in_pos", "pos_non_redemption"}
    assert flags[(K2, M1)] == {"in_sales", "in_pos", "pos_non_redemption", "other_concept"}
    assert flags[(K3, MG)] == {"is_campaign", "is_loyalty", "in_sales", "in_pos"}
    assert flags[(K4, M1)] == {"is_loyalty", "in_sales"}
    assert (K5, M2) not in flags and (K6, M1) not in flags


def test_allocation(stages):
    got = _by_key(stages.allocated, "valid", "loyalty_discount_net", "allocated", "points_redeemed")
    assert got[(K1, M1)] == (True, D("10.000"), D("11.000"), 400)
    assert got[(K1, M2)] == (True, D("5.000"), D("5.500"), 0)
    assert got[(K3, MG)] == (True, D("5.000"), D("5.500"), 200)
    assert got[(K4, M1)] == (False, D("1.000"), D("0.000"), 0)
    assert got[(K2, M1)][0] is False and got[(K6, M1)][2] == D("0.000")
    base = stages.base.collect()
    target = stages.target.collect()
    assert [(r.day, r.base, r.valid_rows) for r in base] == [(DAY, D("20.00"), 3)]
    assert [(r.day, r.target) for r in target] == [(DAY, D("22.00"))]


def test_accrual_and_redemption(stages):
    accrual = stages.accrual.collect()
    assert len(accrual) == 7
    assert sum(r.identified_net for r in accrual) == D("129.00")
    assert sum(r.net for r in accrual) == D("149.00")
    assert sum(r.points_accrued for r in accrual) == D("17.400")
    redemption = stages.redemption.collect()
    assert {(r.ticket, r.material) for r in redemption} == {(K1, M1), (K1, M2)}
    assert sum(r.points_redeemed for r in redemption) == 400
    assert sum(r.discount_gross for r in redemption) == D("16.80")
    assert sum(r.discount_net for r in redemption) == D("16.500")


def test_control_totals_report_gap(stages):
    row = control_totals(stages.pos_staged, stages.basket, stages.redemption, stages.accrual, stages.target).first()
    assert row.pos_points_earned == 33 and row.basket_rows == 7
    assert row.allocation_target == D("22.00") and row.allocation_gap == D("5.500")


def test_load_publishes_movements_and_fact(spark):
    inputs = golden_inputs(spark)
    targets = L.Targets(sinks.fresh_folder(spark, "golden"))
    result = L.run_load(spark, inputs, CFG, targets)
    assert result.movements.count() == 9
    fact = result.fact.collect()
    assert len(fact) == 9
    assert [r.store_sk for r in fact if r.net == D("10.00") and r.points_accrued == D("1.000")] == [None]
    # A rerun replaces the slice instead of duplicating it.
    L.run_load(spark, inputs, CFG, targets)
    assert sinks.read_table(spark, targets.movements, L.MOVEMENT_SCHEMA).count() == 9
    assert sinks.read_table(spark, targets.fact, L.FACT_SCHEMA).count() == 9


def test_second_day_equals_first(spark):
    """Copying every row to a second day (dates in tickets too) repeats the result per day."""
    day2 = 20200402

    def shift_sale(r):
        r = list(r)
        r[0] = day2
        r[6] = r[6].replace("20200401", "20200402")
        return tuple(r)

    sales = SALES + [shift_sale(r) for r in SALES]
    pos = POS + [tuple([day2] + list(r[1:])) for r in POS]
    ledger = ((1, DAY, 1, D("0"), D("-22.00"), None), (2, day2, 1, D("0"), D("-22.00"), None))
    inputs = golden_inputs(spark, sales=sales, pos=pos, ledger=ledger)
    inputs = inputs.replace(
        day_calendar=spark.createDataFrame([(DAY, 0), (day2, 0)], SCHEMAS["day_calendar"]),
        dim_day=spark.createDataFrame([(DAY, DAY // 100, 3), (day2, DAY // 100, 4)], SCHEMAS["dim_day"]),
    )
    both = Stages(inputs, LoadConfig(start_day=DAY, end_day=day2))
    per_day = both.redemption.groupBy("day").agg(F.sum("discount_net").alias("n"), F.sum("points_redeemed").alias("p"))
    assert sorted((r.day, r.n, r.p) for r in per_day.collect()) == [
        (DAY, D("16.500"), 400), (day2, D("16.500"), 400)
    ]
    accrual = both.accrual.groupBy("day").agg(F.sum("points_accrued").alias("p")).collect()
    assert sorted((r.day, r.p) for r in accrual) == [(DAY, D("17.400")), (day2, D("17.400"))]


def test_conflicting_pos_rows_pick_most_points(spark):
    extra = _pos("W01", "09:30:10", "01", "0001", M1, 1, 15, 100, "1")
    stages = Stages(golden_inputs(spark, pos=POS + [extra]), CFG)
    got = _by_key(stages.enriched, "points_redeemed")
    assert got[(K1, M1)] == (400,)


def test_matched_null_points_stay_null(spark):
    pos = [_pos("W01", "09:30:10", "01", "0001", M1, 1, 15, None, "1")] + POS[1:]
    stages = Stages(golden_inputs(spark, pos=pos), CFG)
    got = _by_key(stages.enriched, "matched", "points_redeemed")
    assert got[(K1, M1)] == (True, None)
    assert got[(K1, M2)] == (False, 0)


def test_no_discount_or_no_ledger_allocates_zero(spark):
    no_ledger = Stages(golden_inputs(spark, ledger=()), CFG)
    assert {r.allocated for r in no_ledger.allocated.collect()} == {D("0.000")}
    sales = [tuple(list(r[:13]) + [D("0.00")] + list(r[14:])) for r in SALES]
    no_discount = Stages(golden_inputs(spark, sales=sales), CFG)
    assert {r.allocated for r in no_discount.allocated.collect()} == {D("0.000")}


def test_card_split_counts_pos_points_twice(spark):
    split = list(SALES)
    first = list(split[0])
    first[9], first[10], first[13] = D("29.50"), D("25.00"), D("5.90")
    second = list(first)
    second[5] = "CARD2"
    split[0:1] = [tuple(first), tuple(second)]
    stages = Stages(golden_inputs(spark, sales=split), CFG)
    red = {(r.ticket, r.material): r.points_redeemed for r in stages.redemption.collect()}
    assert red[(K1, M1)] == 800


def test_null_register_and_blank_material_match_nothing(spark):
    extra = [
        _pos("W01", "09:30:10", None, "0001", M1, 1, 15, 999, "1"),
        _pos("W01", "09:30:10", "01", "0001", "   ", 1, 15, 999, "1"),
    ]
    stages = Stages(golden_inputs(spark, pos=POS + extra), CFG)
    staged = stages.pos_staged.collect()
    assert len(staged) == 5
    assert [r.is_redemption for r in staged if r.ticket is None] == [False]
    assert _by_key(stages.enriched, "points_redeemed")[(K1, M1)] == (400,)


def test_equal_weights_keep_rounding_residual(spark):
    """Three valid rows of equal weight and a target of 10.00 get 3.333 each."""
    tickets = [f"T001-20200401-01-000{i}-0930" for i in (7, 8, 9)]
    sales = [_sale(t, "C1", 1, "11.80", M1, 1, "11.80", "10.00", "1.18") for t in tickets]
    pos = [_pos("W01", "09:30:10", "01", f"000{i}", M1, 1, 1, 10, "1") for i in (7, 8, 9)]
    ledger = ((1, DAY, 1, D("0"), D("-10.00"), None),)
    stages = Stages(golden_inputs(spark, sales=sales, pos=pos, ledger=ledger), CFG)
    assert sorted(r.allocated for r in stages.allocated.collect()) == [D("3.333")] * 3


def test_requiring_a_pos_redemption_line(spark):
    """K1/M2 has only a non-redemption POS line: valid by default, not when required."""
    strict = Stages(golden_inputs(spark), LoadConfig(start_day=DAY, end_day=DAY, require_pos_redemption=True))
    valid = {(r.ticket, r.material) for r in strict.enriched.where("valid").collect()}
    assert valid == {(K1, M1), (K3, MG)}


def test_true_ticket_grain_rollup(stages):
    from loyalflow.operators.audit import ticket_rollup

    rows = ticket_rollup(stages.enriched, true_ticket_grain=True).collect()
    grain = {(r.ticket, r.customer, r.card, r.natural_points, r.pos_points_earned): r.net for r in rows}
    assert len(grain) == len(rows) == 7
    # K1's lines differ only in the POS points copied to them (15 on the redeemed line).
    assert grain[(K1, "C1", "C1", 15, 15)] == D("50.00") and grain[(K1, "C1", "C1", 15, 0)] == D("59.00")
