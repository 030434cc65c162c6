"""Connected components, and households: customers linked through shared loyalty cards.

Components are found by alternating two star operations on the edge list. Each one
re-attaches a node's neighbours to the smallest node it knows, so long chains fold
up and the number of rounds grows with the logarithm of the graph, not with its
diameter. Every step is a join or an aggregate keyed by node; nothing is gathered
per component. Each round's edges are checkpointed to the shared folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loyalflow.sources.sinks import shared_root


def _large_star(edges: DataFrame) -> DataFrame:
    """Attach each node's larger neighbours to the smallest node among it and its neighbours."""
    both = edges.union(edges.select("low", "high")).toDF("node", "other")
    smallest = both.groupBy("node").agg(F.min("other").alias("least")).select("node", F.least("node", "least").alias("least"))
    return (
        both.where(F.col("other") > F.col("node")).join(smallest, on="node")
        .select(F.col("other").alias("high"), F.col("least").alias("low")).distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Attach each node and its smaller neighbours to the smallest of these."""
    smallest = edges.groupBy("high").agg(F.min("low").alias("least"))
    moved = edges.join(smallest, on="high").where(F.col("low") != F.col("least")).select(F.col("low").alias("high"), "least")
    return moved.union(smallest).toDF("high", "low").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of the two-column edge list ``edges``.

    The component is its smallest node. Repeated edges, loops and either direction
    are allowed; an edge with a null end is ignored. No edges give no rows.
    """
    shared_root(edges.sparkSession)
    one, other = (F.col(f"`{c}`") for c in edges.columns)
    current = (
        edges.where(one.isNotNull() & other.isNotNull())
        .select(F.greatest(one, other).alias("high"), F.least(one, other).alias("low")).distinct()
    )
    nodes = current.select(F.explode(F.array("high", "low")).alias("node")).distinct()
    current = current.where(F.col("high") != F.col("low"))
    before = None
    while True:
        current = _small_star(_large_star(current)).checkpoint()
        state = current.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("high", "low"))).first()
        if state == before or state[0] == 0:
            break
        before = state
    return (
        nodes.join(current.toDF("node", "component"), on="node", how="left")
        .select("node", F.coalesce("component", "node").alias("component"))
    )


def customer_card_edges(sales_lines: DataFrame) -> DataFrame:
    rows = sales_lines.select(F.rtrim("customer").alias("customer"), F.rtrim("card").alias("card"))
    return rows.where(F.col("customer").isNotNull() & F.col("card").isNotNull()).distinct()


def card_customer_groups(sales_lines: DataFrame) -> DataFrame:
    """Households, named by their smallest customer code, with their customers and cards."""
    edges = customer_card_edges(sales_lines)
    # A leading 0 sorts every customer before every card, so that a customer names the group.
    labels = connected_components(edges.select(F.concat(F.lit("0"), "customer"), F.concat(F.lit("1"), "card")))
    is_customer = F.col("node").startswith("0")
    labels = labels.select(
        F.when(is_customer, F.substring("node", 2, 1 << 30)).alias("customer"),
        F.substring("component", 2, 1 << 30).alias("group_id"),
    ).checkpoint()
    groups = labels.groupBy("group_id").agg(
        F.count("customer").alias("group_customers"),
        F.count_if(F.col("customer").isNull()).alias("group_cards"),
    )
    return (
        labels.where(F.col("customer").isNotNull()).join(groups, on="group_id")
        .select("customer", "group_id", "group_customers", "group_cards")
    )
