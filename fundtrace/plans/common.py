"""Inputs shared by the jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fundtrace.operators import ingest
from fundtrace.sources.feed import data_table, read_accounts, read_feed, read_pattern_lines


def feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_feed(spark, data_table(data_dir, "transfers"))


def accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_accounts(spark, data_table(data_dir, "accounts"))


def pattern_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_pattern_lines(spark, data_table(data_dir, "pattern_lines"))


def clean_rows(spark: SparkSession, data_dir: str, columns: list[str] | None = None) -> DataFrame:
    """The clean transfers of a data folder, limited to ``columns`` if given."""
    return ingest.clean(feed(spark, data_dir), columns)


# DuckDB text of the clean transfers, shared by the SQL that states the jobs' results.
CLEAN_SQL = """
WITH cur AS (
  SELECT * FROM transfers
  QUALIFY row_number() OVER (PARTITION BY txn_id ORDER BY ingested_at DESC) = 1
), clean AS (
  SELECT txn_id,
         CASE WHEN regexp_full_match(ts_text, '[0-9]{4}/[0-9]{2}/[0-9]{2} [0-9]{2}:[0-9]{2}')
              THEN try_strptime(ts_text, '%Y/%m/%d %H:%M') END AS ts,
         from_bank, from_account, to_bank, to_account, amount_received, receiving_currency,
         amount_paid, payment_currency, payment_format, is_laundering
  FROM cur
  WHERE amount_paid > 0 AND NOT isnan(amount_paid) AND is_laundering IS NOT NULL
)
"""
