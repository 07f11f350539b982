"""Weakly connected components by label propagation with pointer jumping.

Every account starts labelled with the smallest account among itself and its
neighbours.  Each round an account takes the smallest label of its
neighbours, then jumps to the label of its label.  Labels only decrease and
are always accounts of the same component, so at the fixpoint every account
holds its component's smallest account.  Pointer jumping keeps the number of
rounds near the logarithm of the component diameter.  A hub, or the label of a
component that holds most accounts, is a heavy join key and split over tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundtrace.operators.heavy import heavy_keys, parts_of, spread_join, top_keys
from fundtrace.session import checkpointed


def weak_components(edge_table: DataFrame, max_rounds: int = 200) -> DataFrame:
    """``account, component`` for every account at either end of an edge."""
    links = edge_table.where(F.col("src") != F.col("dst")).select(F.col("src").alias("a"), F.col("dst").alias("b"))
    both = checkpointed(links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct())
    nodes = edge_table.select(F.col("src").alias("node")).unionByName(edge_table.select(F.col("dst").alias("node"))).distinct()
    first = both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("nb"))
    labels = checkpointed(
        nodes.join(first, "node", "left").select("node", F.least("node", F.coalesce("nb", "node")).alias("label"))
    )
    hubs, large = heavy_keys(both, "b"), heavy_keys(labels, "label")
    for _ in range(max_rounds):
        heard = spread_join(both, labels.select(F.col("node").alias("b"), F.col("label").alias("lb")), "b", hubs).groupBy(
            F.col("a").alias("node")
        ).agg(F.min("lb").alias("heard"))
        spread = labels.join(heard, "node", "left").select(
            "node", F.col("label").alias("prev"), F.least("label", F.coalesce("heard", "label")).alias("label")
        )
        pointed = labels.select(F.col("node").alias("label"), F.col("label").alias("label_of_label"))
        jumped = spread_join(spread, pointed, "label", large, "left").select(
            "node", "prev", F.least("label", F.coalesce("label_of_label", "label")).alias("label")
        )
        jumped = checkpointed(jumped)
        seen = jumped.agg(F.count_if(F.col("label") != F.col("prev")).alias("changed"), top_keys("label").alias("top")).first()
        labels, large = jumped.select("node", "label"), parts_of(seen["top"])
        if seen["changed"] == 0:
            return labels.select(F.col("node").alias("account"), F.col("label").alias("component"))
    raise RuntimeError(f"components did not converge in {max_rounds} rounds")


def component_report(edge_table: DataFrame) -> DataFrame:
    """Each account with its component, the component's size and edge count."""
    members = checkpointed(weak_components(edge_table))
    sources = edge_table.select(F.col("src").alias("account"))
    homes = spread_join(sources, members, "account", heavy_keys(sources, "account"))
    counted = members.select("component", F.lit(1).alias("accounts"), F.lit(0).alias("edges")).unionByName(
        homes.select("component", F.lit(0).alias("accounts"), F.lit(1).alias("edges"))
    )
    totals = counted.groupBy("component").agg(
        F.sum("accounts").alias("component_size"), F.sum("edges").alias("component_edges")
    )
    report = spread_join(members, totals, "component", heavy_keys(members, "component"))
    return report.select("account", "component", "component_size", "component_edges")
