"""One alert list from the two detection layers, the graph detectors and the transfer model."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def account_alerts(clean_rows: DataFrame, scores: DataFrame, flagged: DataFrame, accounts: DataFrame) -> DataFrame:
    """One row per account that a graph detector flags or that takes part in a
    transfer predicted as laundering.

    ``layers`` says which put it there: 'graph', 'model' or 'both'.
    ``predicted_transfers`` counts its predicted transfers, a self-transfer once,
    and ``max_score`` is the greatest score of all its transfers.  ``entity_id``
    is the smallest owner id listed for the account number at any bank.
    """
    sides = F.explode(F.array_distinct(F.array("from_account", "to_account"))).alias("account")
    scored = clean_rows.select("txn_id", "from_account", "to_account").join(scores.select("txn_id", "score", "prediction"), "txn_id")
    by_account = scored.select(sides, "score", "prediction").where(F.col("account").isNotNull()).groupBy("account").agg(
        F.count_if(F.col("prediction") == 1.0).alias("predicted_transfers"), F.max("score").alias("max_score")
    )
    owners = accounts.groupBy(F.col("account_number").alias("account")).agg(F.min("entity_id").alias("entity_id"))
    by_graph, by_model = F.col("cycle_count").isNotNull(), F.coalesce("predicted_transfers", F.lit(0)) > 0
    listed = by_account.join(flagged, "account", "full").where(by_graph | by_model)
    return listed.join(owners, "account", "left").select(
        "account",
        F.when(by_graph & by_model, "both").when(by_graph, "graph").otherwise("model").alias("layers"),
        F.coalesce("is_fan_out", F.lit(False)).alias("is_fan_out"),
        F.coalesce("is_fan_in", F.lit(False)).alias("is_fan_in"),
        F.coalesce("cycle_count", F.lit(0)).cast("long").alias("cycle_count"),
        F.coalesce("predicted_transfers", F.lit(0)).cast("long").alias("predicted_transfers"),
        "max_score",
        "entity_id",
    )
