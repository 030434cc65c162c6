"""Laws the jobs must obey, checked against brute force or exact recomputation."""

from __future__ import annotations

import math
import os
from collections import Counter, defaultdict
from decimal import Decimal as D

from pyspark.sql import functions as F

from loyalflow.config import LoadConfig
from loyalflow.operators import graph, scope, sketches
from loyalflow.operators.topk import top_k_per_group
from loyalflow.plans import load as L
from loyalflow.plans.stages import Stages
from loyalflow.sources import sinks
from loyalflow.sources.tables import SCHEMAS, Inputs


def _root(data_dir, name="sf0.001"):
    return os.path.join(data_dir, name)


def test_range_is_union_of_days(spark, data_dir):
    cal = Inputs.from_parquet(spark, _root(data_dir)).day_calendar
    whole = {r.day for r in scope.calendar_days(cal, 20240325, 20240405).collect()}
    single = set()
    for d in range(20240325, 20240332):
        single |= {r.day for r in scope.calendar_days(cal, d, d).collect()}
    for d in range(20240401, 20240406):
        single |= {r.day for r in scope.calendar_days(cal, d, d).collect()}
    assert whole == single
    assert 20240331 not in whole  # missing from the calendar, never processed
    assert scope.calendar_days(cal, 20240405, 20240401).count() == 0


def test_top_k_matches_full_sort(spark):
    # Made-up scores: one hot group with many members and ties, plus small groups.
    rows = [("hot", f"c{i:04d}", (i * 7919) % 50) for i in range(600)]
    rows += [("small", "a", 5), ("small", "b", 5), ("tiny", "z", None)]
    df = spark.createDataFrame(rows, "g string, member string, score int")
    got = top_k_per_group(df, ["g"], [F.col("score").desc_nulls_last(), F.col("member")], 10, "member", buckets=8)
    got = sorted((r.g, r["rank"], r.member) for r in got.collect())
    expected = []
    by_group = defaultdict(list)
    for g, m, s in rows:
        by_group[g].append((-(s if s is not None else -10**9), m))
    for g, members in by_group.items():
        for rank, (_, m) in enumerate(sorted(members)[:10], start=1):
            expected.append((g, rank, m))
    assert got == sorted(expected)


def _union_find(edges):
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(("c", a)), find(("k", b))
        if ra != rb:
            parent[ra] = rb
    groups = defaultdict(lambda: ([], []))
    for a, b in edges:
        groups[find(("c", a))][0].append(a)
        groups[find(("c", a))][1].append(b)
    out = {}
    for customers, cards in groups.values():
        for c in customers:
            out[c] = (min(customers), len(set(customers)), len(set(cards)))
    return out


def test_households_match_union_find(spark):
    # Made-up links: a long chain of shared cards, a star, singletons and padded codes.
    edges = [(f"u{i:03d}", f"k{i:03d}") for i in range(40)] + [(f"u{i + 1:03d}", f"k{i:03d}") for i in range(39)]
    edges += [("s1", "hub"), ("s2", "hub"), ("s3", "hub"), ("s3", "own3"), ("solo", "solo_card")]
    rows = [(None, None, None, None, c + "  ", k, None, None, None, None, None, None, None, None, None, None)
            for c, k in edges]
    rows.append((None,) * 16)
    sales = spark.createDataFrame(rows, SCHEMAS["sales_lines"])
    got = {r.customer: (r.group_id, r.group_customers, r.group_cards)
           for r in graph.card_customer_groups(sales).collect()}
    assert got == _union_find(edges)


def test_sketches_within_bounds(spark, data_dir):
    sales = Inputs.from_parquet(spark, _root(data_dir)).sales_lines
    exact = {
        (r.day, r.store): r.n
        for r in sales.groupBy("day", F.rtrim("store").alias("store"))
        .agg(F.count_distinct(F.rtrim("customer")).alias("n")).collect()
    }
    for r in sketches.approx_distinct_customers(sales).collect():
        assert abs(r.customers_estimate - exact[(r.day, r.store)]) <= 0.05 * exact[(r.day, r.store)] + 1
    tops = sketches.approx_top_materials(sales).collect()
    totals = {r.chain: r.n for r in sales.groupBy(F.rtrim("chain").alias("chain")).agg(F.count("*").alias("n")).collect()}
    counts = {
        (r.chain, r.material): r.n
        for r in sales.groupBy(F.rtrim("chain").alias("chain"), F.rtrim("material").alias("material"))
        .agg(F.count("*").alias("n")).collect()
    }
    returned = {(r.chain, r.material) for r in tops}
    for key, n in counts.items():
        if n >= 0.01 * totals[key[0]]:
            assert key in returned
        if n < 0.005 * totals[key[0]]:
            assert key not in returned


def test_quantiles_pick_values_near_the_rank(spark, data_dir):
    sales = Inputs.from_parquet(spark, _root(data_dir)).sales_lines
    got = sketches.approx_ticket_total_quantiles(sales).collect()
    values = defaultdict(list)
    for r in sales.where("customer_type = 1 AND ticket_total IS NOT NULL").select(
            F.rtrim("chain").alias("chain"), "day", F.rtrim("ticket").alias("ticket"), "ticket_total").distinct().collect():
        values[(r.chain, r.day)].append(float(r.ticket_total))
    for r in got:
        xs = sorted(values[(r.chain, r.day)])
        n = len(xs)
        assert r.tickets == n
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(xs) if x == v]
            assert any(abs(k - target) <= 0.01 * n + 1 for k in ranks)


def test_reload_replaces_only_run_slices(spark, data_dir):
    inputs = Inputs.from_parquet(spark, _root(data_dir))
    targets = L.Targets(sinks.fresh_folder(spark, "reload-test"))
    days = LoadConfig(start_day=20240401, end_day=20240403)
    L.run_load(spark, inputs, LoadConfig(chain_name="BETA", start_day=20240401, end_day=20240403), targets)
    L.run_load(spark, inputs, days, targets)
    once = sorted(L.slice_counts(spark, targets).collect())
    L.run_load(spark, inputs, days, targets)
    assert sorted(L.slice_counts(spark, targets).collect()) == once
    assert {r.chain for r in once} == {"01", "02"}
    # A day whose sales vanish is emptied, and the other chain keeps its rows.
    empty = inputs.replace(
        sales_lines=inputs.sales_lines.where(F.col("day") != 20240402),
        pos_lines=inputs.pos_lines.where(F.col("day") != 20240402),
    )
    L.run_load(spark, empty, days, targets)
    after = L.slice_counts(spark, targets).collect()
    assert not [r for r in after if r.chain == "01" and r.day == 20240402]
    assert [r for r in after if r.chain == "02" and r.day == 20240402]
    fact = sinks.read_table(spark, targets.fact, L.FACT_SCHEMA)
    moves = sinks.read_table(spark, targets.movements, L.MOVEMENT_SCHEMA)
    assert fact.count() == moves.count()


def test_backfill_resumes_after_stop(spark, data_dir):
    inputs = Inputs.from_parquet(spark, _root(data_dir))
    cfg = LoadConfig(start_day=20240401, end_day=20240403)
    stopped = L.Targets(sinks.fresh_folder(spark, "backfill-stop"))
    partial = L.backfill(spark, inputs, cfg, stopped, max_days=1).collect()
    assert [r.day for r in partial] == [20240401]
    resumed = sorted(L.backfill(spark, inputs, cfg, stopped).collect())
    straight = L.Targets(sinks.fresh_folder(spark, "backfill-straight"))
    uninterrupted = sorted(L.backfill(spark, inputs, cfg, straight).collect())
    assert resumed == uninterrupted and all(r.done for r in resumed)
    a = Counter(sinks.read_table(spark, stopped.fact, L.FACT_SCHEMA).collect())
    b = Counter(sinks.read_table(spark, straight.fact, L.FACT_SCHEMA).collect())
    assert a == b


def test_allocation_meets_target_within_rounding(spark, data_dir):
    stages = Stages(Inputs.from_parquet(spark, _root(data_dir, "sf0.01")), LoadConfig())
    per_day = stages.allocated.where("valid").groupBy("day").agg(
        F.sum("allocated").alias("allocated"), F.count("*").alias("n"), F.first("target").alias("target"),
        F.first("base").alias("base"))
    checked = 0
    for r in per_day.collect():
        if r.target is not None and r.base != 0:
            assert abs(r.allocated - r.target) <= D("0.0005") * r.n + D("0.01") * abs(r.target) / max(r.base, D("0.01")) + D("0.01")
            checked += 1
    assert checked > 0


def test_complete_ticket_points_sum_to_natural_points(spark, data_dir):
    stages = Stages(Inputs.from_parquet(spark, _root(data_dir, "sf0.01")), LoadConfig())
    basket = stages.basket
    sales = stages.sales.groupBy("ticket").agg(F.count("*").alias("lines"))
    per_ticket = basket.where("customer_type = 1 AND ticket_total <> 0").groupBy("ticket", "ticket_total", "natural_points").agg(
        F.sum("gross").alias("gross"), F.sum("points_accrued").alias("points"))
    complete = per_ticket.where(F.col("gross") == F.col("ticket_total")).join(sales, "ticket").collect()
    assert complete
    for r in complete:
        assert abs(r.points - r.natural_points) < 1e-6
