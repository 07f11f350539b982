"""Feature jobs: scalar features, the format dictionary, account profiles,
the feature table and the model-ready projection."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fundtrace.operators import features, history
from fundtrace.plans.common import CLEAN_SQL, clean_rows
from fundtrace.session import checkpointed, fresh_path, write_table

SENDER_COLUMNS = ["txn_id", "from_account", "to_account", "amount_paid", "payment_currency"]
RECEIVER_COLUMNS = ["txn_id", "from_account", "to_account", "amount_received"]


def transfer_scalar_features(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = clean_rows(spark, data_dir, ["txn_id", "ts", "amount_paid", "amount_received", "payment_currency", "receiving_currency"])
    return features.scalar_features(rows)


def format_index(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.format_dictionary(clean_rows(spark, data_dir, ["txn_id", "payment_format"]))


def sender_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.sender_profile(clean_rows(spark, data_dir, SENDER_COLUMNS))


def receiver_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.receiver_profile(clean_rows(spark, data_dir, RECEIVER_COLUMNS))


def approx_sender_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.sender_profile(clean_rows(spark, data_dir, SENDER_COLUMNS), approximate=True)


def approx_receiver_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.receiver_profile(clean_rows(spark, data_dir, RECEIVER_COLUMNS), approximate=True)


def build_features(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """The feature table and the payment-format dictionary it was coded with."""
    rows = checkpointed(clean_rows(spark, data_dir))
    dictionary = checkpointed(features.format_dictionary(rows))
    return features.feature_table(rows, dictionary), dictionary


def transfer_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the feature table and its format dictionary; return the features."""
    table, dictionary = build_features(spark, data_dir)
    base = fresh_path(spark, "features")
    write_table(dictionary, f"{base}/format_index")
    return write_table(table, f"{base}/transfer_features")


def model_input(spark: SparkSession, data_dir: str) -> DataFrame:
    table, _ = build_features(spark, data_dir)
    return features.model_input(table)


def point_in_time_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Account profiles as they stood just before each transfer, so that models train without knowing the future."""
    columns = ["txn_id", "ts", "from_account", "to_account", "amount_paid", "amount_received", "payment_currency"]
    return history.profiles_before(clean_rows(spark, data_dir, columns))


# ---------------------------------------------------------------- DuckDB SQL stating each result

FEATURES_CTE = CLEAN_SQL + """
, fmt AS (
  SELECT payment_format, dense_rank() OVER (ORDER BY payment_format NULLS FIRST)::DOUBLE AS payment_format_idx,
         count(*) AS transfers
  FROM clean GROUP BY payment_format
)
, sp AS (
  SELECT from_account, count(*) AS from_tx_count, avg(amount_paid) AS from_tx_avg_amt,
         max(amount_paid) AS from_tx_max_amt, count(DISTINCT to_account) AS from_unique_destinations,
         count(DISTINCT payment_currency) AS from_currency_diversity
  FROM clean GROUP BY from_account
)
, rp AS (
  SELECT to_account, count(*) AS to_tx_count, avg(amount_received) AS to_tx_avg_amt,
         count(DISTINCT from_account) AS to_unique_sources
  FROM clean GROUP BY to_account
)
, feat AS (
  SELECT c.txn_id, c.amount_paid, c.amount_received,
         c.amount_received / (c.amount_paid + 1e-9) AS amount_ratio,
         CASE WHEN c.payment_currency IS NULL OR c.receiving_currency IS NULL THEN NULL
              WHEN c.payment_currency <> c.receiving_currency THEN 1.0::DOUBLE ELSE 0.0::DOUBLE END AS is_cross_currency,
         CASE WHEN c.ts IS NULL THEN NULL WHEN hour(c.ts) < 6 OR hour(c.ts) > 22 THEN 1.0::DOUBLE ELSE 0.0::DOUBLE END AS is_night,
         f.payment_format_idx, sp.from_tx_count, sp.from_tx_avg_amt, sp.from_tx_max_amt,
         sp.from_unique_destinations, rp.to_tx_count, rp.to_tx_avg_amt, rp.to_unique_sources,
         sp.from_currency_diversity, c.is_laundering
  FROM clean c
  LEFT JOIN fmt f ON f.payment_format IS NOT DISTINCT FROM c.payment_format
  LEFT JOIN sp ON sp.from_account IS NOT DISTINCT FROM c.from_account
  LEFT JOIN rp ON rp.to_account IS NOT DISTINCT FROM c.to_account
)
"""

TRANSFER_SCALAR_FEATURES_SQL = CLEAN_SQL + """
SELECT txn_id,
       CASE WHEN payment_currency IS NULL OR receiving_currency IS NULL THEN NULL
            WHEN payment_currency <> receiving_currency THEN 1.0::DOUBLE ELSE 0.0::DOUBLE END AS is_cross_currency,
       amount_received / (amount_paid + 1e-9) AS amount_ratio,
       hour(ts)::INT AS hour,
       CASE WHEN ts IS NULL THEN NULL WHEN hour(ts) < 6 OR hour(ts) > 22 THEN 1.0::DOUBLE ELSE 0.0::DOUBLE END AS is_night
FROM clean
"""

FORMAT_INDEX_SQL = FEATURES_CTE + "SELECT * FROM fmt"

SENDER_PROFILE_SQL = FEATURES_CTE + "SELECT * FROM sp"

RECEIVER_PROFILE_SQL = FEATURES_CTE + "SELECT * FROM rp"

TRANSFER_FEATURES_SQL = FEATURES_CTE + "SELECT * FROM feat"

MODEL_INPUT_SQL = FEATURES_CTE + """
SELECT txn_id, amount_paid::DOUBLE AS amount_paid, amount_received::DOUBLE AS amount_received,
       amount_ratio::DOUBLE AS amount_ratio, is_cross_currency::DOUBLE AS is_cross_currency,
       is_night::DOUBLE AS is_night, payment_format_idx::DOUBLE AS payment_format_idx,
       from_tx_count::DOUBLE AS from_tx_count, from_tx_avg_amt::DOUBLE AS from_tx_avg_amt,
       from_tx_max_amt::DOUBLE AS from_tx_max_amt, from_unique_destinations::DOUBLE AS from_unique_destinations,
       to_tx_count::DOUBLE AS to_tx_count, to_tx_avg_amt::DOUBLE AS to_tx_avg_amt,
       to_unique_sources::DOUBLE AS to_unique_sources, from_currency_diversity::DOUBLE AS from_currency_diversity,
       is_laundering::DOUBLE AS label
FROM feat WHERE is_laundering IS NOT NULL
"""

POINT_IN_TIME_PROFILES_SQL = CLEAN_SQL + """
SELECT txn_id,
       count(*) OVER s AS from_tx_count, avg(amount_paid) OVER s AS from_tx_avg_amt, max(amount_paid) OVER s AS from_tx_max_amt,
       count(DISTINCT to_account) OVER s AS from_unique_destinations,
       count(DISTINCT payment_currency) OVER s AS from_currency_diversity,
       count(*) OVER r AS to_tx_count, avg(amount_received) OVER r AS to_tx_avg_amt,
       count(DISTINCT from_account) OVER r AS to_unique_sources
FROM clean WHERE ts IS NOT NULL
WINDOW s AS (PARTITION BY from_account ORDER BY ts RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 MINUTE PRECEDING),
       r AS (PARTITION BY to_account ORDER BY ts RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 MINUTE PRECEDING)
"""
