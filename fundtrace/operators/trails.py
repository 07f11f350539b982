"""Trails of laundered money: who it can have reached, how soon and over how many hops.

A trail starts with a transfer labelled laundering and goes on with any
transfers, each sent by the receiver of the one before at a strictly later time.
Trails are not listed one by one.  Each round keeps, for every account, the
earliest time at which a trail of so many transfers or fewer arrives, and only
accounts that were reached sooner than before pass money on in the next round.
The search ends when a round reaches nobody sooner, so no trail is cut.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundtrace.session import checkpointed


def laundering_trails(clean_rows: DataFrame) -> DataFrame:
    """One row per account that ends a trail.

    ``first_reached`` is the earliest arrival and ``hops`` the fewest transfers
    of a trail that ends there.  ``laundering_received`` counts the labelled
    transfers an account received, ``onward_received`` its other received
    transfers that end a trail.  Rows without a time or an account take no part.
    """
    rows = clean_rows.where(F.col("ts").isNotNull() & F.col("from_account").isNotNull() & F.col("to_account").isNotNull())
    labelled = F.coalesce(F.col("is_laundering") == 1, F.lit(False))
    # Transfers of one pair, minute and label act alike, so they move as one row.
    hops = checkpointed(
        rows.groupBy(F.col("from_account").alias("src"), F.col("to_account").alias("dst"), "ts", labelled.alias("laundering"))
        .agg(F.count(F.lit(1)).alias("transfers"))
    )
    first = hops.where("laundering").groupBy(F.col("dst").alias("account")).agg(F.min("ts").alias("reached"))
    reached = checkpointed(first.select("account", "reached", F.lit(1).alias("hops"), F.lit(True).alias("sooner")))
    for length in count(2):
        senders = reached.where("sooner").select(F.col("account").alias("src"), "reached")
        arrivals = hops.join(senders, "src").where(F.col("ts") > F.col("reached")).groupBy(F.col("dst").alias("account")).agg(F.min("ts").alias("arrival"))
        sooner = F.col("arrival").isNotNull() & (F.col("reached").isNull() | (F.col("arrival") < F.col("reached")))
        reached = checkpointed(
            reached.drop("sooner").join(arrivals, "account", "full").select(
                "account", F.least("reached", "arrival").alias("reached"), F.coalesce("hops", F.lit(length)).alias("hops"), sooner.alias("sooner")
            )
        )
        if not reached.where("sooner").take(1):
            break
    senders = reached.select(F.col("account").alias("src"), "reached")
    ends = hops.join(senders, "src", "left").where(F.col("laundering") | (F.col("ts") > F.col("reached")))
    received = ends.groupBy(F.col("dst").alias("account")).agg(
        F.sum(F.when(F.col("laundering"), F.col("transfers")).otherwise(0)).alias("laundering_received"),
        F.sum(F.when(F.col("laundering"), 0).otherwise(F.col("transfers"))).alias("onward_received"),
    )
    return reached.join(received, "account").select(
        "account", F.col("reached").alias("first_reached"), "hops", "laundering_received", "onward_received"
    )
