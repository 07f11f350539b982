"""Cycles that money can have travelled: each transfer leaves after the one before it.

A cycle of the account graph says nothing about time.  For every cycle, the times
of all transfers along its edges are gathered (a pair of accounts has at most one
per minute).  From each possible first transfer, taking the earliest later one on
every further edge gives the fastest round.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundtrace.functions.columns import wall_minutes, wall_time

cloudpickle.register_pickle_by_value(sys.modules[__name__])


def fastest_round(times: list[np.ndarray], accounts: list[str]) -> tuple[int, int, str] | None:
    """``(minutes, start, origin)`` of the fastest round, or None; ``times`` has the sorted times of each edge in walk order.

    Ties go to the earliest start, then to the smallest origin.
    """
    best = None
    for first, origin in enumerate(accounts):
        start = at = times[first]
        for step in range(1, len(times)):
            later = times[(first + step) % len(times)]
            following = np.searchsorted(later, at, side="right")
            there = following < len(later)
            start, at = start[there], later[following[there]]
            if not len(at):
                break
        else:
            fastest = int(np.argmin(at - start))  # the first of equals, and so the earliest
            found = (int(at[fastest] - start[fastest]), int(start[fastest]), origin)
            best = found if best is None else min(best, found, key=lambda f: (f[0], f[1], f[2].encode()))
    return best


def round_trips(cycles: DataFrame, clean_rows: DataFrame) -> DataFrame:
    """The ``cycles`` with at least one round, and their fastest.

    Returns ``path, length, laundering_edges, fastest_minutes, started_at, origin``.
    A round starts at any account of its cycle; transfers without a time take no part.
    """
    times = clean_rows.where(F.col("ts").isNotNull()).groupBy(F.col("from_account").alias("src"), F.col("to_account").alias("dst")).agg(
        F.array_sort(F.collect_set(wall_minutes(F.col("ts")))).alias("times")
    )
    following = lambda a, i: F.get("accounts", ((i + 1) % F.size("accounts")).cast("int"))
    steps = F.transform("accounts", lambda a, i: F.struct(i.alias("step"), a.alias("src"), following(a, i).alias("dst")))
    edges = cycles.select("path", F.explode(steps).alias("edge")).select("path", "edge.*").join(times, ["src", "dst"])
    rounds = edges.groupBy("path").agg(F.array_sort(F.collect_list(F.struct("step", "src", "times"))).alias("edges"))
    rounds = rounds.select("path", F.col("edges.src").alias("accounts"), F.col("edges.times").alias("times"))
    rounds = cycles.select("path", "length", "laundering_edges").join(rounds, "path").where(F.size("times") == F.col("length"))

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [fastest_round(list(t), list(a)) for t, a in zip(batch["times"], batch["accounts"])]
            batch = batch[["path", "length", "laundering_edges"]][[f is not None for f in found]]
            yield batch.assign(**{c: [f[k] for f in found if f] for k, c in enumerate(("fastest_minutes", "start", "origin"))})

    found = rounds.mapInPandas(search, "path string, length int, laundering_edges long, fastest_minutes long, start long, origin string")
    return found.select("path", "length", "laundering_edges", "fastest_minutes", wall_time(F.col("start")).alias("started_at"), "origin")
