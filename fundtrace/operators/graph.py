"""The account graph and its aggregate detectors.

Clean transfers collapse into one edge per ordered account pair, labelled by
the pair's last transfer (greatest ``txn_id``).  Degrees count distinct
counterparties; a self-loop counts toward both degrees but is never a cycle.
Labels annotate findings and never select them.  Every operator here is a
keyed aggregation, so a hub account is handled by partial aggregation before
the shuffle instead of landing whole in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fundtrace.operators.frames import laundering_flag

EDGE_INPUT_COLUMNS = ["txn_id", "from_account", "to_account", "amount_paid", "payment_currency", "is_laundering"]


def graph_transfers(clean_rows: DataFrame) -> DataFrame:
    """Clean transfers with both accounts present, as (src, dst) rows."""
    return clean_rows.where(F.col("from_account").isNotNull() & F.col("to_account").isNotNull()).select(
        "txn_id",
        F.col("from_account").alias("src"),
        F.col("to_account").alias("dst"),
        "amount_paid",
        "payment_currency",
        "is_laundering",
    )


def edges(clean_rows: DataFrame) -> DataFrame:
    """One edge per ordered pair with the amount, currency and label of its last transfer."""
    last = F.max(F.struct("txn_id", "amount_paid", "payment_currency", "is_laundering")).alias("last")
    per_pair = graph_transfers(clean_rows).groupBy("src", "dst").agg(F.count(F.lit(1)).alias("transfers"), last)
    return per_pair.select(
        "src",
        "dst",
        "transfers",
        F.col("last.txn_id").alias("last_txn_id"),
        F.col("last.amount_paid").alias("amount"),
        F.col("last.payment_currency").alias("currency"),
        F.col("last.is_laundering").alias("is_laundering"),
    )


def edges_any_laundering(clean_rows: DataFrame) -> DataFrame:
    """Edges labelled laundering when any transfer on the pair is laundering."""
    per_pair = graph_transfers(clean_rows).groupBy("src", "dst").agg(
        F.count(F.lit(1)).alias("transfers"),
        F.sum(laundering_flag(F.col("is_laundering"))).cast("long").alias("laundering_transfers"),
    )
    return per_pair.withColumn("is_laundering", (F.col("laundering_transfers") > 0).cast("int"))


def label_conflicts(clean_rows: DataFrame) -> DataFrame:
    """Pairs whose last transfer is clean although an earlier one was laundering."""
    per_pair = graph_transfers(clean_rows).groupBy("src", "dst").agg(
        F.count(F.lit(1)).alias("transfers"),
        F.sum(laundering_flag(F.col("is_laundering"))).cast("long").alias("laundering_transfers"),
        F.max("txn_id").alias("last_txn_id"),
        F.max_by("is_laundering", "txn_id").alias("last_label"),
        F.max(F.when(F.col("is_laundering") == 1, F.col("txn_id"))).alias("last_laundering_txn_id"),
    )
    return per_pair.where((F.col("last_label") == 0) & (F.col("laundering_transfers") > 0)).drop("last_label")


def endpoint_rows(edge_table: DataFrame) -> DataFrame:
    """Each edge seen from both ends: (account, out, in, self_loop, multi) flags."""
    src_side = edge_table.select(
        F.col("src").alias("account"),
        F.lit(1).alias("out_edge"),
        F.lit(0).alias("in_edge"),
        (F.col("src") == F.col("dst")).cast("int").alias("self_loop"),
        (F.col("transfers") > 1).cast("int").alias("multi"),
        laundering_flag(F.col("is_laundering")).alias("laundering_out"),
        F.lit(0).alias("laundering_in"),
    )
    dst_side = edge_table.select(
        F.col("dst").alias("account"),
        F.lit(0).alias("out_edge"),
        F.lit(1).alias("in_edge"),
        F.lit(0).alias("self_loop"),
        F.lit(0).alias("multi"),
        F.lit(0).alias("laundering_out"),
        laundering_flag(F.col("is_laundering")).alias("laundering_in"),
    )
    return src_side.unionByName(dst_side)


def account_edge_summary(edge_table: DataFrame) -> DataFrame:
    """Per account: out/in degree, laundering edges out/in, self-loops and multi-transfer edges sent."""
    return endpoint_rows(edge_table).groupBy("account").agg(
        F.sum("out_edge").cast("long").alias("out_degree"),
        F.sum("in_edge").cast("long").alias("in_degree"),
        F.sum("laundering_out").cast("long").alias("laundering_edges_out"),
        F.sum("laundering_in").cast("long").alias("laundering_edges_in"),
        F.sum("self_loop").cast("long").alias("self_loops"),
        F.sum("multi").cast("long").alias("multi_edges"),
    )


def degrees(edge_table: DataFrame) -> DataFrame:
    """Out-degree and in-degree of every account at either end of an edge."""
    return account_edge_summary(edge_table).select("account", "out_degree", "in_degree")


def graph_size(edge_table: DataFrame) -> DataFrame:
    """One row: nodes, edges, self-loops and edges carrying several transfers.

    Computed from the per-account summary, so distinct nodes need no separate
    distinct pass and no cross join of one-row aggregates.
    """
    return account_edge_summary(edge_table).agg(
        F.count(F.lit(1)).alias("nodes"),
        F.sum("out_degree").cast("long").alias("edges"),
        F.sum("self_loops").cast("long").alias("self_loops"),
        F.sum("multi_edges").cast("long").alias("multi_transfer_edges"),
    ).select(*(F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in ["nodes", "edges", "self_loops", "multi_transfer_edges"]))


def fans(edge_table: DataFrame, direction: str = "out", threshold: int = 5) -> DataFrame:
    """Fan-out (``direction='out'``) or fan-in centres of at least ``threshold`` counterparties."""
    key, pattern = ("src", "FAN_OUT") if direction == "out" else ("dst", "FAN_IN")
    per_account = edge_table.groupBy(F.col(key).alias("account")).agg(
        F.count(F.lit(1)).alias("degree"),
        F.sum(laundering_flag(F.col("is_laundering"))).cast("long").alias("laundering_edges"),
    )
    return per_account.where(F.col("degree") >= threshold).select(
        "account", F.lit(pattern).alias("pattern"), "degree", "laundering_edges"
    )


def reversed_edges(edge_table: DataFrame) -> DataFrame:
    """The same edges with every direction swapped."""
    return edge_table.select(
        F.col("dst").alias("src"), F.col("src").alias("dst"), *[c for c in edge_table.columns if c not in ("src", "dst")]
    )


def flagged(fan_out: DataFrame, fan_in: DataFrame, cycles: DataFrame) -> DataFrame:
    """Fan centres and cycle members, one row per account with its roles."""
    members = cycles.select(F.explode("accounts").alias("account"))
    parts = (
        fan_out.select("account", F.lit(True).alias("is_fan_out"), F.lit(False).alias("is_fan_in"), F.lit(0).alias("c"))
        .unionByName(fan_in.select("account", F.lit(False).alias("is_fan_out"), F.lit(True).alias("is_fan_in"), F.lit(0).alias("c")))
        .unionByName(members.select("account", F.lit(False).alias("is_fan_out"), F.lit(False).alias("is_fan_in"), F.lit(1).alias("c")))
    )
    return parts.groupBy("account").agg(
        F.bool_or("is_fan_out").alias("is_fan_out"),
        F.bool_or("is_fan_in").alias("is_fan_in"),
        F.sum("c").cast("long").alias("cycle_count"),
    )


def finding_samples(fan_out: DataFrame, fan_in: DataFrame, cycles: DataFrame, per_pattern: int = 20) -> DataFrame:
    """The first ``per_pattern`` findings of each pattern in a fixed order.

    Each pattern is a top-k (``orderBy().limit()``), which Spark runs as a
    per-partition top-k followed by one small merge.
    """
    def top_fans(df: DataFrame) -> DataFrame:
        return df.orderBy(F.desc("degree"), F.asc("account")).limit(per_pattern).select(
            "pattern", F.col("account").alias("finding"), F.col("degree").alias("size"), "laundering_edges",
            F.col("degree").alias("k1"), F.col("account").alias("k2"),
        )

    top_cycles = cycles.orderBy(F.asc("length"), F.asc("path")).limit(per_pattern).select(
        "pattern", F.col("path").alias("finding"), F.col("length").cast("long").alias("size"), "laundering_edges",
        (-F.col("length")).cast("long").alias("k1"), F.col("path").alias("k2"),
    )
    top = top_fans(fan_out).unionByName(top_fans(fan_in)).unionByName(top_cycles)
    order = Window.partitionBy("pattern").orderBy(F.desc("k1"), F.asc("k2"))
    return top.withColumn("rank", F.row_number().over(order)).select(
        "pattern", "rank", "finding", "size", "laundering_edges"
    )
