"""Customer, card, product and register reports against plain loops, on rows made up for the tests."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from decimal import Decimal as D
from itertools import combinations

from pyspark.sql import functions as F

from loyalflow.operators import customers, products, shortfalls

MOVEMENT = "customer string, day int, movement_type string, points_accrued decimal(12,3), points_redeemed long"


def test_oldest_points_are_used_first(spark):
    rng = random.Random(8)
    rows = [(None, 1, "1", D(5), 0), ("over", 1, "1", D(5), 0), ("over", 1, "0", D(0), 50), ("back", 1, "0", D(0), -7), ("back", 2, "1", D(3), 0)]
    for k in range(300):
        customer, day = f"c{rng.randrange(40)}", rng.randrange(1, 9)
        if rng.random() < 0.3:
            rows.append((customer, day, "0", D(0), rng.choice([None, 3, 12])))
        else:
            rows.append((customer, day, "1", D(rng.randrange(-4000, 9000)) / 1000, 0))
    accrued, used = defaultdict(D), defaultdict(D)
    for customer, day, kind, points, redeemed in rows:
        if customer and kind == "1":
            accrued[customer, day] += points
        elif customer:
            used[customer] += redeemed or 0
    for (customer, _), points in accrued.items():
        used[customer] += max(-points, 0)
    days = defaultdict(lambda: [D(0), D(0), 0])
    for (customer, day), points in sorted(accrued.items(), key=lambda a: a[0][1]):
        if points > 0:
            taken = min(points, max(used[customer], 0))
            used[customer] = max(used[customer], 0) - taken
            days[day] = [days[day][0] + points, days[day][1] + taken, days[day][2] + (points > taken)]
    got = customers.points_liability_ageing(spark.createDataFrame(rows, MOVEMENT)).collect()
    assert {r.day: [r.points_earned, r.points_used, r.open_customers] for r in got} == days
    assert all(r.points_open == r.points_earned - r.points_used for r in got)


def test_products_bought_together_with_one_huge_ticket(spark):
    rng = random.Random(9)
    tickets = {f"t{k}": {min(int(rng.paretovariate(0.7)), 60) for _ in range(rng.randrange(1, 7))} for k in range(400)}
    tickets["huge"] = set(range(1500))
    rows = [(t, f"{m:04d}", 1) for t, own in tickets.items() for m in own] * 2 + [("t1", "0000", 0), ("t1", "0001", -1)]
    got = products.materials_bought_together(spark.createDataFrame(rows, "ticket string, material string, quantity int"), D("0.01")).collect()
    counts = Counter(pair for own in tickets.values() for pair in combinations(sorted(f"{m:04d}" for m in own), 2))
    held, n = Counter(f"{m:04d}" for own in tickets.values() for m in own), len(tickets)
    assert {(r.material_a, r.material_b): r.tickets for r in got} == {p: c for p, c in counts.items() if 100 * c >= n}
    for r in got:
        a, b = held[r.material_a], held[r.material_b]
        assert abs(r.lift - r.tickets * n / (a * b)) < 1e-9 and abs(r.confidence_ab - r.tickets / a) < 1e-12 and abs(r.confidence_ba - r.tickets / b) < 1e-12


def test_card_conflicts_with_one_busy_card(spark):
    rng = random.Random(10)
    uses = {(card, f"S{rng.randrange(3)}-2024040{rng.randrange(1, 4)}-01-{k}-{rng.randrange(8, 20):02d}{rng.randrange(60):02d}")
            for card, n in (("busy", 3000), ("a", 9), ("b", 12), ("c", 5)) for k in range(n)}
    odd = [(None, "S1-20240401-01-1-0900"), ("a", "S9-20240401-01-1-2460"), ("a", "S9-20240230-01-1-0900"), ("a", "no ticket"), ("d", "S1-20240401-01-1-0900")]
    rows = [*uses, *uses, *odd]
    parsed = defaultdict(list)
    for card, ticket in {*uses, odd[-1]}:
        store, day, _, _, time = ticket.split("-")
        parsed[card, int(day)].append((store, int(time[:2]) * 60 + int(time[2:])))
    expected = {}
    for key, own in parsed.items():
        conflicts = sum(any(s != store and abs(t - minute) <= 5 for s, t in set(own)) for store, minute in own)
        if conflicts:
            expected[key] = (len(own), len({s for s, _ in own}), conflicts)
    got = customers.card_use_conflicts(spark.createDataFrame(rows, "card string, ticket string"), minutes=5).collect()
    assert {(r.card, r.day): (r.uses, r.stores, r.conflicting_uses) for r in got} == expected


def test_gaps_of_any_width(spark):
    pos = [(1, "S", "01", t) for t in ("1", "2", "2", "5", "1000000000000000", "x", "")] + [(1, "S", None, "9"), (1, "S", "02", "7"), (1, "S", "02", "8")]
    sales = [(t,) for t in ("S-00000001-01-3-0900", "S-00000001-01-5-0900", "S-00000001-03-4-0900", "other-00000001-01-4-0900", "S-00000009-01-4-0900", "S-1")]
    got = shortfalls.pos_feed_gaps(
        spark.createDataFrame(pos, "day int, store string, register string, ticket_no string"), spark.createDataFrame(sales, "ticket string"),
        spark.createDataFrame([("S",)], "store string"), spark.createDataFrame([(1,)], "day int"),
    )
    assert sorted(map(tuple, got.collect())) == [(1, "S", "01", 4, 2, 1, 10**15, 10**15 - 4, 1, 1), (1, "S", "03", 0, 1, None, None, 0, 0, 1)]


def test_scores_count_strictly_smaller_values(spark):
    rng = random.Random(11)
    rows = [(1, f"c{k}", f"t{k}-{j}", 20240401 + rng.randrange(3), D(rng.choice([5, 5, 5, rng.randrange(-300, 900)]))) for k in range(230) for j in range(rng.choice([1, 1, 1, 2, 9]))]
    rows += [(1, None, "t", 20240401, D(1)), (3, "c1", "t", 20240409, D(1))]
    sales = spark.createDataFrame(rows, "customer_type int, customer string, ticket string, day int, net decimal(14,2)")
    got = customers.customer_value_segments(sales.repartition(5)).collect()
    assert len(got) == 230
    for value, score in (("last_day", "recency_score"), ("tickets", "frequency_score"), ("net", "money_score")):
        for r in got:
            assert r[score] == 1 + 5 * sum(o[value] < r[value] for o in got) // len(got)
    assert customers.customer_value_segments(sales.where(F.lit(False))).count() == 0
