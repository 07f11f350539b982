"""Report jobs: label and class counts, amount percentiles and histogram,
pattern panel, currency and hourly breakdowns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fundtrace.operators import graph, reports
from fundtrace.plans.common import CLEAN_SQL, clean_rows
from fundtrace.plans.graph import CYCLES_CTE, detect, edge_table
from fundtrace.session import checkpointed

AMOUNT_COLUMNS = ["txn_id", "amount_paid", "is_laundering"]


def label_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.label_summary(clean_rows(spark, data_dir, ["txn_id", "is_laundering"]))


def class_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.class_distribution(label_summary(spark, data_dir))


def amount_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.amount_percentiles(clean_rows(spark, data_dir, AMOUNT_COLUMNS))


def approx_amount_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.amount_percentiles(clean_rows(spark, data_dir, AMOUNT_COLUMNS), exact=False)


def clipped_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = checkpointed(clean_rows(spark, data_dir, AMOUNT_COLUMNS))
    return reports.clipped_amounts(rows, reports.amount_percentiles(rows))


def amount_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.amount_histogram(clipped_amounts(spark, data_dir))


def pattern_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    edges = edge_table(spark, data_dir)
    found = detect(edges)
    return reports.pattern_counts(found.fan_out, found.fan_in, found.cycles)


def cross_currency_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = clean_rows(spark, data_dir, ["txn_id", "payment_currency", "receiving_currency", "is_laundering", "amount_paid"])
    return reports.cross_currency_flows(rows)


def hourly_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.hourly_activity(clean_rows(spark, data_dir, ["txn_id", "ts", "is_laundering"]))


# ---------------------------------------------------------------- DuckDB SQL stating each result

LABEL_SUMMARY_SQL = CLEAN_SQL + """
SELECT count(*) AS total, CAST(count_if(is_laundering = 1) AS BIGINT) AS laundering,
       round(CAST(count_if(is_laundering = 1) AS BIGINT) * 100.0 / nullif(count(*), 0), 2)::DOUBLE AS laundering_pct
FROM clean
"""

CLASS_DISTRIBUTION_SQL = CLEAN_SQL + """
SELECT 'Laundering' AS class, CAST(count_if(is_laundering = 1) AS BIGINT) AS count FROM clean
UNION ALL SELECT 'Legitimate', count(*) - CAST(count_if(is_laundering = 1) AS BIGINT) FROM clean
"""

AMOUNT_PERCENTILES_SQL = CLEAN_SQL + """
SELECT is_laundering, count(*) AS rows, quantile_cont(amount_paid, 0.99) AS p99
FROM clean WHERE is_laundering IN (0, 1) GROUP BY is_laundering
"""

CLIPPED_AMOUNTS_SQL = CLEAN_SQL + """
, p AS (SELECT is_laundering, quantile_cont(amount_paid, 0.99) AS p99 FROM clean
        WHERE is_laundering IN (0, 1) GROUP BY 1)
SELECT c.txn_id, c.is_laundering, c.amount_paid, least(c.amount_paid, p.p99) AS clipped
FROM clean c JOIN p USING (is_laundering)
"""

AMOUNT_HISTOGRAM_SQL = CLEAN_SQL + """
, p AS (SELECT is_laundering, quantile_cont(amount_paid, 0.99) AS p99 FROM clean
        WHERE is_laundering IN (0, 1) GROUP BY 1)
, c AS (SELECT c.is_laundering, least(c.amount_paid, p.p99) AS x FROM clean c JOIN p USING (is_laundering))
, r0 AS (SELECT is_laundering, min(x) AS lo0, max(x) AS hi0, count(*) AS n FROM c GROUP BY 1)
, r AS (SELECT is_laundering, n,
               CASE WHEN lo0 = hi0 THEN lo0 - 0.5 ELSE lo0 END AS lo,
               CASE WHEN lo0 = hi0 THEN hi0 + 0.5 ELSE hi0 END AS hi FROM r0)
, b AS (
  SELECT c.is_laundering, least(50, floor((c.x - r.lo) / ((r.hi - r.lo) / 50))::INT + 1) AS bin, count(*) AS cnt
  FROM c JOIN r USING (is_laundering) GROUP BY 1, 2
)
SELECT r.is_laundering, g.bin::INT AS bin,
       r.lo + (g.bin - 1) * ((r.hi - r.lo) / 50) AS bin_lo, r.lo + g.bin * ((r.hi - r.lo) / 50) AS bin_hi,
       coalesce(b.cnt, 0)::BIGINT AS count,
       coalesce(b.cnt, 0) / (r.n * ((r.hi - r.lo) / 50)) AS density
FROM r CROSS JOIN range(1, 51) g(bin)
LEFT JOIN b ON b.is_laundering = r.is_laundering AND b.bin = g.bin
"""

PATTERN_COUNTS_SQL = CYCLES_CTE + """
, k AS (
  SELECT 'Fan-Out' AS pattern, (SELECT count(*) FROM fan_out) AS count
  UNION ALL SELECT 'Fan-In', (SELECT count(*) FROM fan_in)
  UNION ALL SELECT 'Cycles', (SELECT count(*) FROM cycles)
)
SELECT pattern, count,
       CASE WHEN count > 10 THEN 'high' WHEN count > 5 THEN 'medium' ELSE 'low' END AS band,
       CASE WHEN count > 10 THEN 'red' WHEN count > 5 THEN 'orange' ELSE 'green' END AS color
FROM k
"""

CROSS_CURRENCY_FLOWS_SQL = CLEAN_SQL + """
SELECT payment_currency, receiving_currency, count(*) AS transfers, CAST(count_if(is_laundering = 1) AS BIGINT) AS laundering,
       CASE WHEN payment_currency IS NULL OR receiving_currency IS NULL THEN NULL
            WHEN payment_currency <> receiving_currency THEN 1.0::DOUBLE ELSE 0.0::DOUBLE END AS is_cross_currency,
       sum(amount_paid) AS paid_total
FROM clean GROUP BY 1, 2
"""

HOURLY_ACTIVITY_SQL = CLEAN_SQL + """
SELECT h.hour::INT AS hour, count(c.txn_id) AS transfers, coalesce(CAST(count_if(c.is_laundering = 1) AS BIGINT), 0) AS laundering,
       CASE WHEN h.hour < 6 OR h.hour > 22 THEN 1.0::DOUBLE ELSE 0.0::DOUBLE END AS is_night
FROM range(24) h(hour) LEFT JOIN clean c ON hour(c.ts) = h.hour AND c.ts IS NOT NULL
GROUP BY h.hour
"""
