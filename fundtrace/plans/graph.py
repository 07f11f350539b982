"""Graph jobs: the edge table, its aggregate detectors, cycles, components
and the combined graph stage."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundtrace.operators import components, cycles, dense_groups, graph, patterns, proximity, round_trips
from fundtrace.operators.frames import one_row, row_count
from fundtrace.plans.common import CLEAN_SQL, clean_rows
from fundtrace.session import checkpointed, fresh_path, write_table

FAN_THRESHOLD = 5
MAX_CYCLE_LENGTH = 10


def edge_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The edge table of a data folder, materialised once for its detectors."""
    return checkpointed(graph.edges(clean_rows(spark, data_dir, graph.EDGE_INPUT_COLUMNS)))


@dataclass
class GraphFindings:
    """Tables of one graph stage run, all built from a single edge table."""

    edges: DataFrame
    fan_out: DataFrame
    fan_in: DataFrame
    cycles: DataFrame
    flagged: DataFrame


def detect(edges: DataFrame, threshold: int = FAN_THRESHOLD, max_length: int = MAX_CYCLE_LENGTH,
           out_dir: str | None = None) -> GraphFindings:
    """Run the three detectors on one edge table; write the findings to
    ``out_dir`` when given, else keep them checkpointed."""
    fan_out = graph.fans(edges, "out", threshold)
    fan_in = graph.fans(edges, "in", threshold)
    found = cycles.simple_cycles(edges, max_length)
    if out_dir:
        fan_out = write_table(fan_out, f"{out_dir}/fan_out")
        fan_in = write_table(fan_in, f"{out_dir}/fan_in")
        found = write_table(found, f"{out_dir}/cycles")
    else:
        fan_out, fan_in, found = checkpointed(fan_out), checkpointed(fan_in), checkpointed(found)
    flagged = graph.flagged(fan_out, fan_in, found)
    flagged = write_table(flagged, f"{out_dir}/flagged_accounts") if out_dir else checkpointed(flagged)
    return GraphFindings(edges, fan_out, fan_in, found, flagged)


def graph_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the edge table."""
    edges = graph.edges(clean_rows(spark, data_dir, graph.EDGE_INPUT_COLUMNS))
    return write_table(edges, fresh_path(spark, "graph_edges"))


def edges_any_laundering(spark: SparkSession, data_dir: str) -> DataFrame:
    return graph.edges_any_laundering(clean_rows(spark, data_dir, graph.EDGE_INPUT_COLUMNS))


def edge_label_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    return graph.label_conflicts(clean_rows(spark, data_dir, graph.EDGE_INPUT_COLUMNS))


def graph_size(spark: SparkSession, data_dir: str) -> DataFrame:
    return graph.graph_size(graph.edges(clean_rows(spark, data_dir, graph.EDGE_INPUT_COLUMNS)))


def account_degrees(spark: SparkSession, data_dir: str) -> DataFrame:
    return graph.degrees(graph.edges(clean_rows(spark, data_dir, graph.EDGE_INPUT_COLUMNS)))


def fan_out(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the fan-out findings."""
    edges = graph.edges(clean_rows(spark, data_dir, graph.EDGE_INPUT_COLUMNS))
    return write_table(graph.fans(edges, "out", FAN_THRESHOLD), fresh_path(spark, "fan_out"))


def fan_in(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the fan-in findings."""
    edges = graph.edges(clean_rows(spark, data_dir, graph.EDGE_INPUT_COLUMNS))
    return write_table(graph.fans(edges, "in", FAN_THRESHOLD), fresh_path(spark, "fan_in"))


def cycles_found(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return every simple cycle of 2 to 10 accounts."""
    found = cycles.simple_cycles(edge_table(spark, data_dir), MAX_CYCLE_LENGTH)
    return write_table(found, fresh_path(spark, "cycles"))


def cycle_length_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    found = checkpointed(cycles.simple_cycles(edge_table(spark, data_dir), MAX_CYCLE_LENGTH))
    return cycles.length_counts(found, MAX_CYCLE_LENGTH)


def cycle_core_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    return cycles.core_accounts(edge_table(spark, data_dir))


def flagged_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    return detect(edge_table(spark, data_dir)).flagged


def finding_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    found = detect(edge_table(spark, data_dir))
    return graph.finding_samples(found.fan_out, found.fan_in, found.cycles)


def graph_detection_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The graph stage end to end: one edge table, three detectors whose
    findings are written, and a one-row summary of their counts."""
    found = detect(edge_table(spark, data_dir), out_dir=fresh_path(spark, "graph_stage"))
    return graph_summary(found)


def graph_summary(found: GraphFindings) -> DataFrame:
    size = graph.graph_size(found.edges)
    return one_row(
        {
            "nodes": size.select("nodes"),
            "edges": size.select("edges"),
            "fan_out_count": row_count(found.fan_out),
            "fan_in_count": row_count(found.fan_in),
            "cycle_count": row_count(found.cycles),
            "flagged_accounts": row_count(found.flagged),
        }
    )


def account_risk_report(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = clean_rows(spark, data_dir, graph.EDGE_INPUT_COLUMNS)
    found = detect(checkpointed(graph.edges(rows)))
    profile = patterns.account_graph_profile(found.edges, found.fan_out, found.fan_in, found.cycles)
    return patterns.risk_report(rows, found.flagged, profile)


def transfer_graph_features(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = clean_rows(spark, data_dir, graph.EDGE_INPUT_COLUMNS)
    found = detect(checkpointed(graph.edges(rows)))
    profile = checkpointed(patterns.account_graph_profile(found.edges, found.fan_out, found.fan_in, found.cycles))
    return patterns.transfer_graph_features(rows, profile)


def scatter_gather(spark: SparkSession, data_dir: str) -> DataFrame:
    return patterns.scatter_gather(edge_table(spark, data_dir))


def gather_scatter(spark: SparkSession, data_dir: str) -> DataFrame:
    edges = edge_table(spark, data_dir)
    return patterns.gather_scatter(graph.fans(edges, "in", FAN_THRESHOLD), graph.fans(edges, "out", FAN_THRESHOLD))


def account_components(spark: SparkSession, data_dir: str) -> DataFrame:
    return components.component_report(edge_table(spark, data_dir))


def dense_account_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rings of accounts that nearly all pay one another."""
    return dense_groups.dense_groups(edge_table(spark, data_dir))


def laundering_proximity(spark: SparkSession, data_dir: str) -> DataFrame:
    """How closely payments link each account to known laundering."""
    return proximity.proximity(edges_any_laundering(spark, data_dir))


def timed_round_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cycles that money can have travelled, with the fastest round of each."""
    rows = checkpointed(clean_rows(spark, data_dir, ["ts", *graph.EDGE_INPUT_COLUMNS]))
    found = cycles.simple_cycles(checkpointed(graph.edges(rows)), MAX_CYCLE_LENGTH)
    return round_trips.round_trips(checkpointed(found), rows)


# ---------------------------------------------------------------- DuckDB SQL stating each result

EDGES_CTE = CLEAN_SQL + """
, g AS (SELECT * FROM clean WHERE from_account IS NOT NULL AND to_account IS NOT NULL)
, edges AS (
  SELECT from_account AS src, to_account AS dst, count(*) AS transfers, max(txn_id) AS last_txn_id,
         arg_max_null(amount_paid, txn_id) AS amount, arg_max_null(payment_currency, txn_id) AS currency,
         arg_max_null(is_laundering, txn_id) AS is_laundering
  FROM g GROUP BY 1, 2
)
, degrees AS (
  SELECT account, sum(o)::BIGINT AS out_degree, sum(i)::BIGINT AS in_degree FROM (
    SELECT src AS account, 1 AS o, 0 AS i FROM edges UNION ALL SELECT dst, 0, 1 FROM edges
  ) GROUP BY account
)
, fan_out AS (
  SELECT src AS account, 'FAN_OUT' AS pattern, count(*) AS degree,
         sum(CASE WHEN is_laundering = 1 THEN 1 ELSE 0 END)::BIGINT AS laundering_edges
  FROM edges GROUP BY src HAVING count(*) >= 5
)
, fan_in AS (
  SELECT dst AS account, 'FAN_IN' AS pattern, count(*) AS degree,
         sum(CASE WHEN is_laundering = 1 THEN 1 ELSE 0 END)::BIGINT AS laundering_edges
  FROM edges GROUP BY dst HAVING count(*) >= 5
)
"""

CYCLES_CTE = "WITH RECURSIVE" + EDGES_CTE.replace("WITH", "", 1) + """
, e AS (SELECT src, dst, CASE WHEN is_laundering = 1 THEN 1 ELSE 0 END AS lab FROM edges WHERE src <> dst)
, p(root, tip, accounts, lab, closed) AS (
  SELECT src, dst, [src, dst], lab, false FROM e WHERE src < dst
  UNION ALL
  SELECT p.root, e.dst,
         CASE WHEN e.dst = p.root THEN p.accounts ELSE list_append(p.accounts, e.dst) END,
         p.lab + e.lab, e.dst = p.root
  FROM p JOIN e ON e.src = p.tip
  WHERE NOT p.closed
    AND (e.dst = p.root OR (e.dst > p.root AND NOT list_contains(p.accounts, e.dst) AND len(p.accounts) < 10))
)
, cycles AS (
  SELECT array_to_string(accounts, '>') AS path, accounts, len(accounts)::INT AS length,
         lab::BIGINT AS laundering_edges, 'CYCLE' AS pattern
  FROM p WHERE closed
)
, flagged AS (
  SELECT account, bool_or(fo) AS is_fan_out, bool_or(fi) AS is_fan_in, sum(c)::BIGINT AS cycle_count FROM (
    SELECT account, true AS fo, false AS fi, 0 AS c FROM fan_out
    UNION ALL SELECT account, false, true, 0 FROM fan_in
    UNION ALL SELECT unnest(accounts), false, false, 1 FROM cycles
  ) GROUP BY account
)
"""

GRAPH_EDGES_SQL = EDGES_CTE + "SELECT * FROM edges"

EDGES_ANY_LAUNDERING_SQL = CLEAN_SQL + """
SELECT from_account AS src, to_account AS dst, count(*) AS transfers,
       CAST(count_if(is_laundering = 1) AS BIGINT) AS laundering_transfers,
       CASE WHEN CAST(count_if(is_laundering = 1) AS BIGINT) > 0 THEN 1 ELSE 0 END::INT AS is_laundering
FROM clean WHERE from_account IS NOT NULL AND to_account IS NOT NULL GROUP BY 1, 2
"""

EDGE_LABEL_CONFLICTS_SQL = CLEAN_SQL + """
SELECT from_account AS src, to_account AS dst, count(*) AS transfers,
       CAST(count_if(is_laundering = 1) AS BIGINT) AS laundering_transfers, max(txn_id) AS last_txn_id,
       max(CASE WHEN is_laundering = 1 THEN txn_id END) AS last_laundering_txn_id
FROM clean WHERE from_account IS NOT NULL AND to_account IS NOT NULL GROUP BY 1, 2
HAVING arg_max(is_laundering, txn_id) = 0 AND CAST(count_if(is_laundering = 1) AS BIGINT) > 0
"""

GRAPH_SIZE_SQL = EDGES_CTE + """
SELECT (SELECT count(*) FROM degrees) AS nodes, count(*) AS edges,
       CAST(count_if(src = dst) AS BIGINT) AS self_loops, CAST(count_if(transfers > 1) AS BIGINT) AS multi_transfer_edges
FROM edges
"""

ACCOUNT_DEGREES_SQL = EDGES_CTE + "SELECT * FROM degrees"

FAN_OUT_SQL = EDGES_CTE + "SELECT * FROM fan_out"

FAN_IN_SQL = EDGES_CTE + "SELECT * FROM fan_in"

CYCLES_SQL = CYCLES_CTE + "SELECT * FROM cycles"

CYCLE_LENGTH_COUNTS_SQL = CYCLES_CTE + """
SELECT l.length::INT AS length, count(c.path) AS cycles, coalesce(CAST(count_if(c.laundering_edges >= 1) AS BIGINT), 0) AS laundering_cycles,
       coalesce(sum(c.laundering_edges), 0)::BIGINT AS laundering_edges
FROM range(2, 11) l(length) LEFT JOIN cycles c ON c.length = l.length GROUP BY l.length
"""

FLAGGED_ACCOUNTS_SQL = CYCLES_CTE + "SELECT * FROM flagged"

FINDING_SAMPLES_SQL = CYCLES_CTE + """
SELECT pattern, rank::INT AS rank, finding, size, laundering_edges FROM (
  SELECT pattern, row_number() OVER (ORDER BY degree DESC, account) AS rank, account AS finding,
         degree AS size, laundering_edges FROM fan_out
  UNION ALL
  SELECT pattern, row_number() OVER (ORDER BY degree DESC, account), account, degree, laundering_edges FROM fan_in
  UNION ALL
  SELECT pattern, row_number() OVER (ORDER BY length, path), path, length::BIGINT, laundering_edges FROM cycles
) WHERE rank <= 20
"""

GRAPH_DETECTION_RUN_SQL = CYCLES_CTE + """
SELECT (SELECT count(*) FROM degrees) AS nodes, (SELECT count(*) FROM edges) AS edges,
       (SELECT count(*) FROM fan_out) AS fan_out_count, (SELECT count(*) FROM fan_in) AS fan_in_count,
       (SELECT count(*) FROM cycles) AS cycle_count, (SELECT count(*) FROM flagged) AS flagged_accounts
"""

ACCOUNT_RISK_REPORT_SQL = CYCLES_CTE + """
, lab AS (
  SELECT account, sum(lo)::BIGINT AS laundering_edges_out, sum(li)::BIGINT AS laundering_edges_in FROM (
    SELECT src AS account, CASE WHEN is_laundering = 1 THEN 1 ELSE 0 END AS lo, 0 AS li FROM edges
    UNION ALL SELECT dst, 0, CASE WHEN is_laundering = 1 THEN 1 ELSE 0 END FROM edges
  ) GROUP BY account
)
, shortest AS (SELECT unnest(accounts) AS account, min(length) AS shortest_cycle FROM cycles GROUP BY 1)
, sent AS (SELECT from_account AS account, max(amount_paid) AS max_sent FROM clean
           WHERE from_account IS NOT NULL GROUP BY 1)
, lt AS (
  SELECT account, count(*) AS laundering_transfers FROM (
    SELECT txn_id, from_account AS account FROM clean WHERE is_laundering = 1
    UNION SELECT txn_id, to_account FROM clean WHERE is_laundering = 1
  ) WHERE account IS NOT NULL GROUP BY account
)
SELECT f.account, d.out_degree, d.in_degree, f.is_fan_out, f.is_fan_in, f.cycle_count,
       s.shortest_cycle::INT AS shortest_cycle, lab.laundering_edges_out, lab.laundering_edges_in,
       sent.max_sent, coalesce(lt.laundering_transfers, 0)::BIGINT AS laundering_transfers
FROM flagged f
LEFT JOIN degrees d USING (account) LEFT JOIN lab USING (account)
LEFT JOIN shortest s USING (account) LEFT JOIN sent USING (account) LEFT JOIN lt USING (account)
"""

TRANSFER_GRAPH_FEATURES_SQL = CYCLES_CTE + """
, members AS (SELECT DISTINCT unnest(accounts) AS account FROM cycles)
SELECT c.txn_id,
       coalesce(df.out_degree, 0)::BIGINT AS from_out_degree, coalesce(df.in_degree, 0)::BIGINT AS from_in_degree,
       coalesce(dt.out_degree, 0)::BIGINT AS to_out_degree, coalesce(dt.in_degree, 0)::BIGINT AS to_in_degree,
       CASE WHEN mf.account IS NULL THEN 0.0::DOUBLE ELSE 1.0::DOUBLE END AS from_in_cycle,
       CASE WHEN mt.account IS NULL THEN 0.0::DOUBLE ELSE 1.0::DOUBLE END AS to_in_cycle,
       CASE WHEN fo.account IS NULL THEN 0.0::DOUBLE ELSE 1.0::DOUBLE END AS from_fan_out,
       CASE WHEN fi.account IS NULL THEN 0.0::DOUBLE ELSE 1.0::DOUBLE END AS to_fan_in
FROM clean c
LEFT JOIN degrees df ON df.account = c.from_account LEFT JOIN degrees dt ON dt.account = c.to_account
LEFT JOIN members mf ON mf.account = c.from_account LEFT JOIN members mt ON mt.account = c.to_account
LEFT JOIN fan_out fo ON fo.account = c.from_account LEFT JOIN fan_in fi ON fi.account = c.to_account
"""

SCATTER_GATHER_SQL = EDGES_CTE + """
, e AS (SELECT src, dst, CASE WHEN is_laundering = 1 THEN 1 ELSE 0 END AS lab FROM edges WHERE src <> dst)
SELECT a.src AS source, b.dst AS target, count(*) AS intermediaries, sum(a.lab + b.lab)::BIGINT AS laundering_edges
FROM e a JOIN e b ON a.dst = b.src
WHERE a.src <> b.dst
GROUP BY 1, 2 HAVING count(*) >= 3
"""

GATHER_SCATTER_SQL = EDGES_CTE + """
SELECT i.account, i.degree AS in_degree, o.degree AS out_degree,
       i.laundering_edges AS laundering_edges_in, o.laundering_edges AS laundering_edges_out
FROM fan_in i JOIN fan_out o USING (account)
"""
