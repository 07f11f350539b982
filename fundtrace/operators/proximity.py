"""How closely payments link each account to known laundering.

A walker follows payments from account to account and now and then starts again
at an account known for laundering (personalised PageRank).  The share of time it
spends at an account is the account's score.  Starting again and leaving an
account without outgoing payments lead to the same accounts, so the shares are
the solution of ``y = start + follow * inflow(y)``, scaled to a sum of 1.

The solution is approached from below by repeated joins of the accounts'
values with their edges.  A second column solves the same with every account
known, for comparison.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundtrace.operators.heavy import heavy_keys, spread_join
from fundtrace.session import checkpointed

#: Steps between two checkpoints, each of which also tests for convergence.
STEPS = 5


def proximity(edge_table: DataFrame, follow: float = 0.85, tolerance: float = 0.002, max_steps: int = 500) -> DataFrame:
    """``account, is_known, score, lift`` for every account of the links (``src``, ``dst``, ``laundering_transfers``).

    Accounts at either end of a link with laundering transfers are known.
    Self-loops are left out.  ``lift`` is the score over the one it would be if all
    accounts were known.  Steps go on until no account gains more than
    ``tolerance`` of its value in ``STEPS`` of them.  Without known accounts there are no rows.
    """
    links = checkpointed(edge_table.where(F.col("src") != F.col("dst")).select("src", "dst", (F.col("laundering_transfers") > 0).alias("known")))
    ends = links.select(F.explode(F.array("src", "dst")).alias("account"), "known")
    accounts = ends.groupBy("account").agg(F.bool_or("known").alias("is_known"))
    accounts = checkpointed(accounts.select("account", "is_known", F.col("is_known").cast("double").alias("near"), F.lit(1.0).alias("usual")))
    degrees = links.groupBy("src").agg((follow / F.count(F.lit(1))).alias("share"))
    busy = heavy_keys(links, "src")
    steps = checkpointed(spread_join(links.select("src", "dst"), degrees, "src", busy))
    start = accounts.select("account", "near", "usual")
    values = start
    for _ in range(0, max_steps, STEPS):
        before = values
        for _ in range(STEPS):
            moved = spread_join(steps, values.withColumnRenamed("account", "src"), "src", busy)
            flows = moved.select(F.col("dst").alias("account"), *((F.col(c) * F.col("share")).alias(c) for c in ("near", "usual")))
            values = start.unionByName(flows).groupBy("account").agg(F.sum("near").alias("near"), F.sum("usual").alias("usual"))
        values = checkpointed(values)
        gained = values.join(before.select("account", F.col("near").alias("near_before"), F.col("usual").alias("usual_before")), "account")
        gain = lambda c: F.when(F.col(c) > 0, 1 - F.col(f"{c}_before") / F.col(c))
        seen = gained.agg(F.max(F.greatest(gain("near"), gain("usual"))).alias("gain"), F.sum("near").alias("near"), F.sum("usual").alias("usual")).first()
        if not seen["near"]:
            return accounts.select("account", "is_known", F.lit(0.0).alias("score"), F.lit(0.0).alias("lift")).where(F.lit(False))
        if seen["gain"] <= tolerance:
            score = F.col("near") / seen["near"]
            found = accounts.select("account", "is_known").join(values, "account")
            return found.select("account", "is_known", score.alias("score"), (score / (F.col("usual") / seen["usual"])).alias("lift"))
    raise RuntimeError(f"scores did not settle in {max_steps} steps")
