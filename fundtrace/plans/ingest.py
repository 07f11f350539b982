"""Ingest jobs: clean table, quarantine, load report, version audit, lateness."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fundtrace.operators import ingest
from fundtrace.plans.common import CLEAN_SQL, clean_rows, feed
from fundtrace.session import fresh_path, persisted, write_table


def clean_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the clean transfer table and its quarantine; return the clean table.

    The current versions are computed once and both tables are written from
    them, so the feed is scanned and shuffled a single time.
    """
    judged = persisted(ingest.rejection_reason(ingest.current_versions(feed(spark, data_dir))))
    base = fresh_path(spark, "ingest")
    clean_table = write_table(ingest.typed_clean(judged), f"{base}/clean_transfers")
    write_table(ingest.quarantine_of(judged), f"{base}/transfer_quarantine")
    judged.unpersist()
    return clean_table


def transfer_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the rejected current versions with their reasons."""
    rejected = ingest.quarantine(feed(spark, data_dir))
    return write_table(rejected, fresh_path(spark, "transfer_quarantine"))


def ingest_validation_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest.validation_summary(feed(spark, data_dir))


def transfer_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest.corrected_versions(feed(spark, data_dir))


def late_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    transfers = feed(spark, data_dir)
    return ingest.late_arrivals(transfers, clean_rows(spark, data_dir, ["txn_id", "ts"]))


CLEAN_TRANSFERS_SQL = CLEAN_SQL + "SELECT * FROM clean"

TRANSFER_QUARANTINE_SQL = """
WITH cur AS (
  SELECT * FROM transfers
  QUALIFY row_number() OVER (PARTITION BY txn_id ORDER BY ingested_at DESC) = 1
)
SELECT txn_id,
       CASE WHEN amount_paid IS NULL OR isnan(amount_paid) OR amount_paid <= 0 THEN 'bad_amount'
            ELSE 'null_label' END AS reason,
       ts_text, from_account, to_account, amount_paid, is_laundering, ingested_at
FROM cur
WHERE amount_paid IS NULL OR isnan(amount_paid) OR amount_paid <= 0 OR is_laundering IS NULL
"""

INGEST_VALIDATION_SUMMARY_SQL = CLEAN_SQL + """
, q AS (
  SELECT CASE WHEN amount_paid IS NULL OR isnan(amount_paid) OR amount_paid <= 0 THEN 'bad_amount'
              WHEN is_laundering IS NULL THEN 'null_label' END AS reason
  FROM cur
)
SELECT (SELECT count(*) FROM transfers) AS delivered_rows,
       (SELECT count(DISTINCT txn_id) FROM transfers) AS distinct_records,
       (SELECT count(*) FROM transfers)
         - (SELECT count(*) FROM (SELECT DISTINCT txn_id, ingested_at FROM transfers)) AS identical_repeats,
       (SELECT count(*) FROM (SELECT txn_id FROM transfers GROUP BY txn_id
                              HAVING count(DISTINCT ingested_at) >= 2)) AS corrected_records,
       (SELECT count(*) FROM q WHERE reason = 'bad_amount') AS bad_amount_rows,
       (SELECT count(*) FROM q WHERE reason = 'null_label') AS null_label_rows,
       (SELECT count(*) FROM clean) AS clean_rows,
       (SELECT count(*) FROM clean WHERE ts IS NULL) AS bad_ts_rows
"""

TRANSFER_VERSIONS_SQL = """
WITH r AS (
  SELECT txn_id,
         count(DISTINCT ingested_at) AS versions,
         count(*) AS deliveries,
         min(ingested_at) AS first_ingested_at,
         max(ingested_at) AS last_ingested_at,
         arg_min_null(is_laundering, ingested_at) AS l0, arg_max_null(is_laundering, ingested_at) AS l1,
         arg_min_null(amount_paid, ingested_at) AS a0, arg_max_null(amount_paid, ingested_at) AS a1,
         arg_min_null(payment_format, ingested_at) AS f0, arg_max_null(payment_format, ingested_at) AS f1
  FROM transfers GROUP BY txn_id
)
SELECT txn_id, versions, deliveries, first_ingested_at, last_ingested_at,
       l1 IS DISTINCT FROM l0 AS changed_label,
       a1 IS DISTINCT FROM a0 AS changed_amount,
       f1 IS DISTINCT FROM f0 AS changed_format
FROM r WHERE versions >= 2
"""

LATE_TRANSFERS_SQL = CLEAN_SQL + """
, first AS (SELECT txn_id, min(ingested_at) AS first_arrival FROM transfers GROUP BY txn_id)
SELECT c.txn_id, c.ts, f.first_arrival,
       epoch_us(f.first_arrival - c.ts) / 3.6e9 AS delay_hours
FROM clean c JOIN first f USING (txn_id)
WHERE c.ts IS NOT NULL AND epoch_us(f.first_arrival - c.ts) / 3.6e9 > 24
"""
