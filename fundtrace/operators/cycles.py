"""Bounded simple-cycle search over the account graph, as DataFrame joins.

The search first peels the graph to its cycle core: accounts without an
incoming or an outgoing link inside the remaining graph can lie on no cycle,
so their edges are dropped until nothing changes.  Paths then grow one edge
per round by an equi-join of path tips to edge sources.  A path starts at
its smallest account and only extends to larger accounts not yet on it, so
each cycle is produced exactly once, rotated to start at its smallest
account.  Each round is checkpointed to cut the lineage, and the number of
open paths is checked against a budget: a search that would exceed it fails
loudly instead of returning a partial answer.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundtrace.operators.frames import laundering_flag
from fundtrace.session import checkpointed


class CycleSearchBudgetExceeded(RuntimeError):
    """The cycle search would hold more open paths than its budget allows."""


def link_edges(edge_table: DataFrame) -> DataFrame:
    """Edges without self-loops, with the laundering flag as 0/1."""
    return edge_table.where(F.col("src") != F.col("dst")).select(
        "src", "dst", laundering_flag(F.col("is_laundering")).alias("lab")
    )


def peel_to_core(links: DataFrame, max_rounds: int | None = None) -> DataFrame:
    """Drop edges until every remaining account has a link in and a link out.

    An edge survives a round when its source has an incoming edge and its
    target an outgoing edge among the edges left.  With ``max_rounds`` the
    peeling may stop early, which is safe for the cycle search because it
    only removes accounts that lie on no cycle.
    """
    current = checkpointed(links)
    size = current.count()
    rounds = 0
    while size and (max_rounds is None or rounds < max_rounds):
        has_in = current.select(F.col("dst").alias("src")).distinct()
        has_out = current.select(F.col("src").alias("dst")).distinct()
        kept = current.join(has_in, "src", "left_semi").join(has_out, "dst", "left_semi")
        kept = checkpointed(kept.select(*links.columns))
        kept_size = kept.count()
        rounds += 1
        current = kept
        if kept_size == size:
            break
        size = kept_size
    return current


def core_accounts(edge_table: DataFrame) -> DataFrame:
    """Accounts of the cycle core with their degrees inside it."""
    core = peel_to_core(link_edges(edge_table))
    ends = core.select(F.col("src").alias("account"), F.lit(1).alias("o"), F.lit(0).alias("i")).unionByName(
        core.select(F.col("dst").alias("account"), F.lit(0).alias("o"), F.lit(1).alias("i"))
    )
    return ends.groupBy("account").agg(
        F.sum("o").cast("long").alias("core_out_degree"), F.sum("i").cast("long").alias("core_in_degree")
    )


def _check_budget(open_paths: int, length: int, path_budget: int) -> None:
    """Called before a round is written, whenever its size could pass the budget."""
    if open_paths > path_budget:
        raise CycleSearchBudgetExceeded(
            f"cycle search would reach {open_paths} open paths at length {length + 1}, over its budget of {path_budget}"
        )


def simple_cycles(
    edge_table: DataFrame,
    max_length: int = 10,
    path_budget: int = 500_000_000,
    peel_rounds: int | None = None,
) -> DataFrame:
    """Every directed simple cycle of 2 to ``max_length`` accounts.

    Returns ``path, accounts, length, laundering_edges, pattern``.  Raises
    :class:`CycleSearchBudgetExceeded` when the open paths of the search would
    pass ``path_budget`` in total.
    """
    if max_length < 2:
        raise ValueError("a cycle has at least two accounts")
    core = peel_to_core(link_edges(edge_table), peel_rounds)
    steps = core.select(F.col("src").alias("tip"), F.col("dst").alias("nxt"), F.col("lab").alias("step_lab"))
    paths = checkpointed(
        core.where(F.col("src") < F.col("dst")).select(
            F.col("src").alias("root"),
            F.col("dst").alias("tip"),
            F.array("src", "dst").alias("accounts"),
            F.col("lab").cast("long").alias("lab"),
        )
    )
    open_total = open_now = paths.count()
    widest = steps.groupBy("tip").count().agg(F.max("count")).first()[0] or 0
    found = []
    for length in range(2, max_length + 1):
        if length < max_length:
            grown = paths.join(steps, "tip").where(
                (F.col("nxt") == F.col("root"))
                | ((F.col("nxt") > F.col("root")) & ~F.array_contains("accounts", F.col("nxt")))
            )
        else:
            closing = steps.withColumnRenamed("nxt", "root")
            grown = paths.join(closing, ["tip", "root"]).withColumn("nxt", F.col("root"))
        if length < max_length and open_total + open_now * widest > path_budget:
            _check_budget(open_total + grown.where(F.col("nxt") != F.col("root")).count(), length, path_budget)
        grown = checkpointed(grown.withColumn("lab", F.col("lab") + F.col("step_lab")))
        found.append(
            grown.where(F.col("nxt") == F.col("root")).select(
                "accounts", F.lit(length).alias("length"), F.col("lab").alias("laundering_edges")
            )
        )
        if length == max_length:
            break
        paths = grown.where(F.col("nxt") != F.col("root")).select(
            "root",
            F.col("nxt").alias("tip"),
            F.concat("accounts", F.array("nxt")).alias("accounts"),
            "lab",
        )
        open_now = paths.count()
        if open_now == 0:
            break
        open_total += open_now
    cycles = reduce(DataFrame.unionByName, found)
    return cycles.select(
        F.array_join("accounts", ">").alias("path"),
        "accounts",
        F.col("length").cast("int").alias("length"),
        F.col("laundering_edges").cast("long").alias("laundering_edges"),
        F.lit("CYCLE").alias("pattern"),
    )


def length_counts(cycles: DataFrame, max_length: int = 10) -> DataFrame:
    """Cycles per length 2..``max_length``, all lengths present."""
    per_length = cycles.groupBy("length").agg(
        F.count(F.lit(1)).alias("cycles"),
        F.count_if(F.col("laundering_edges") >= 1).alias("laundering_cycles"),
        F.sum("laundering_edges").cast("long").alias("laundering_edges"),
    )
    lengths = cycles.sparkSession.range(2, max_length + 1).select(F.col("id").cast("int").alias("length"))
    return lengths.join(per_length, "length", "left").select(
        "length",
        F.coalesce("cycles", F.lit(0)).cast("long").alias("cycles"),
        F.coalesce("laundering_cycles", F.lit(0)).cast("long").alias("laundering_cycles"),
        F.coalesce("laundering_edges", F.lit(0)).cast("long").alias("laundering_edges"),
    )


def canonical_rotation(accounts):
    """The same cycle rotated to start at its smallest account."""
    n = F.size(accounts)
    start = F.array_position(accounts, F.array_min(accounts)).cast("int")
    return F.concat(F.slice(accounts, start, n - start + 1), F.slice(accounts, F.lit(1), start - 1))


def cycles_through(
    edge_table: DataFrame,
    seeds: DataFrame,
    max_length: int = 10,
    path_budget: int = 500_000_000,
) -> DataFrame:
    """Every simple cycle of 2 to ``max_length`` accounts that uses at least
    one of the ``seeds`` edges (``src, dst``), rotated to its smallest account.

    Paths start with a seed edge and go on over edges that are no seeds, or
    seeds that come later in order.  So each cycle is found once, from its first
    seed, whether few edges are seeds or all.
    """
    core = peel_to_core(link_edges(edge_table))
    marked = seeds.select("src", "dst", F.lit(True).alias("seed")).distinct()
    core = checkpointed(core.join(marked, ["src", "dst"], "left").withColumn("seed", F.coalesce("seed", F.lit(False))))
    steps = core.select(F.col("src").alias("tip"), F.col("dst").alias("nxt"), F.col("lab").alias("step_lab"), "seed")
    first = F.struct(F.col("accounts")[0], F.col("accounts")[1])
    allowed = ~F.col("seed") | (F.struct("tip", "nxt") > first)
    paths = checkpointed(
        core.where("seed").select(
            F.col("src").alias("root"),
            F.col("dst").alias("tip"),
            F.array("src", "dst").alias("accounts"),
            F.col("lab").cast("long").alias("lab"),
        )
    )
    open_total = open_now = paths.count()
    widest = steps.groupBy("tip").count().agg(F.max("count")).first()[0] or 0
    found = []
    for length in range(2, max_length + 1):
        if length < max_length:
            grown = paths.join(steps, "tip").where(
                (F.col("nxt") == F.col("root")) | ~F.array_contains("accounts", F.col("nxt"))
            )
        else:
            grown = paths.join(steps.withColumnRenamed("nxt", "root"), ["tip", "root"]).withColumn("nxt", F.col("root"))
        grown = grown.where(allowed)
        if length < max_length and open_total + open_now * widest > path_budget:
            _check_budget(open_total + grown.where(F.col("nxt") != F.col("root")).count(), length, path_budget)
        grown = checkpointed(grown.withColumn("lab", F.col("lab") + F.col("step_lab")))
        found.append(
            grown.where(F.col("nxt") == F.col("root")).select(
                canonical_rotation(F.col("accounts")).alias("accounts"),
                F.lit(length).alias("length"),
                F.col("lab").alias("laundering_edges"),
            )
        )
        if length == max_length:
            break
        paths = grown.where(F.col("nxt") != F.col("root")).select(
            "root", F.col("nxt").alias("tip"), F.concat("accounts", F.array("nxt")).alias("accounts"), "lab"
        )
        open_now = paths.count()
        if open_now == 0:
            break
        open_total += open_now
    cycles = reduce(DataFrame.unionByName, found)
    return cycles.select(
        F.array_join("accounts", ">").alias("path"),
        "accounts",
        F.col("length").cast("int").alias("length"),
        F.col("laundering_edges").cast("long").alias("laundering_edges"),
        F.lit("CYCLE").alias("pattern"),
    )


def cycle_edges(cycles: DataFrame) -> DataFrame:
    """Every edge of every cycle, closing edge included: ``path, src, dst``."""
    n = F.size("accounts")
    idx = F.sequence(F.lit(0), n - 1)
    return cycles.select(
        "path",
        F.explode(
            F.transform(idx, lambda i: F.struct(
                F.element_at("accounts", i + 1).alias("src"),
                F.element_at("accounts", ((i + 1) % n) + 1).alias("dst"),
            ))
        ).alias("e"),
    ).select("path", "e.src", "e.dst")
