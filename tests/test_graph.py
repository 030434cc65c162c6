"""Connected components and households."""

from __future__ import annotations

from loyalflow.operators import graph


def test_long_chain_folds_in_few_rounds(spark, monkeypatch):
    rounds = []
    star = graph._large_star
    monkeypatch.setattr(graph, "_large_star", lambda edges: rounds.append(1) or star(edges))
    n = 300
    edges = spark.createDataFrame([(i * 7 % n, (i + 1) * 7 % n) for i in range(n - 1)] + [(1000, 1001), (1001, 1000), (2000, 2000), (None, 5)], "a long, b long")
    found = {r.node: r.component for r in graph.connected_components(edges).collect()}
    assert found == {**dict.fromkeys(range(n), 0), 1000: 1000, 1001: 1000, 2000: 2000}
    assert len(rounds) <= 12


def test_no_edges(spark):
    assert graph.connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_households(spark):
    sales = spark.createDataFrame(
        [("C3", "K1"), ("C1", "K1 "), ("C3", "K2"), ("C2", "K9"), ("C2", "K9"), (None, "K1"), ("C5", None)],
        "customer string, card string",
    )
    assert sorted(map(tuple, graph.card_customer_groups(sales).collect())) == [("C1", "C1", 2, 2), ("C2", "C2", 1, 1), ("C3", "C1", 2, 2)]
