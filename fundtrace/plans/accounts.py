"""Account-listing jobs: the directory, owners' activity and listing gaps."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fundtrace.operators import accounts as account_ops
from fundtrace.plans.common import CLEAN_SQL, accounts, clean_rows
from fundtrace.session import fresh_path, write_table


def account_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the account directory."""
    return write_table(account_ops.directory(accounts(spark, data_dir)), fresh_path(spark, "account_directory"))


def entity_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = clean_rows(spark, data_dir, ["txn_id", "from_account", "to_account", "is_laundering"])
    return account_ops.entity_activity(rows, accounts(spark, data_dir))


def unknown_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = clean_rows(spark, data_dir, ["txn_id", "from_account", "to_account"])
    return account_ops.unknown_accounts(rows, accounts(spark, data_dir))


# ---------------------------------------------------------------- DuckDB SQL stating each result
# DuckDB has no NFKC function; NFC gives the same key for composed and
# decomposed accents, which is what the listing contains.

ACCOUNT_DIRECTORY_SQL = """
SELECT account_number, bank_id, max(bank_name) AS bank_name, max(entity_id) AS entity_id,
       max(entity_name) AS entity_name,
       lower(trim(regexp_replace(nfc_normalize(max(entity_name)), '\\s+', ' ', 'g'))) AS name_key,
       count(*) AS listings
FROM accounts GROUP BY account_number, bank_id
"""

ENTITY_ACTIVITY_SQL = CLEAN_SQL + """
, own AS (SELECT account_number, min(entity_id) AS entity_id FROM accounts
          WHERE entity_id IS NOT NULL GROUP BY account_number)
, t AS (
  SELECT c.txn_id, c.is_laundering, fo.entity_id AS fo, tw.entity_id AS tw
  FROM clean c LEFT JOIN own fo ON fo.account_number = c.from_account
               LEFT JOIN own tw ON tw.account_number = c.to_account
)
, per AS (
  SELECT e AS entity_id, fo, tw, is_laundering FROM (
    SELECT fo AS e, fo, tw, is_laundering FROM t WHERE fo IS NOT NULL
    UNION ALL SELECT tw, fo, tw, is_laundering FROM t WHERE tw IS NOT NULL AND fo IS DISTINCT FROM tw
  )
)
, used AS (
  SELECT o.entity_id, count(*) AS accounts FROM (
    SELECT from_account AS a FROM clean UNION SELECT to_account FROM clean
  ) u JOIN own o ON o.account_number = u.a GROUP BY o.entity_id
)
SELECT p.entity_id, u.accounts,
       count(*) FILTER (WHERE p.fo = p.entity_id) AS sent_count,
       count(*) FILTER (WHERE p.tw = p.entity_id) AS received_count,
       count(*) FILTER (WHERE p.fo = p.entity_id AND p.tw = p.entity_id) AS internal_count,
       count(*) FILTER (WHERE p.is_laundering = 1) AS laundering_count
FROM per p JOIN used u USING (entity_id) GROUP BY p.entity_id, u.accounts
"""

UNKNOWN_ACCOUNTS_SQL = CLEAN_SQL + """
, used AS (
  SELECT a AS account_number, count(*) AS transfers FROM (
    SELECT txn_id, from_account AS a FROM clean UNION SELECT txn_id, to_account FROM clean
  ) WHERE a IS NOT NULL GROUP BY a
)
, listed AS (SELECT DISTINCT account_number FROM accounts)
SELECT u.account_number, 'unlisted' AS side, u.transfers FROM used u
WHERE u.account_number NOT IN (SELECT account_number FROM listed)
UNION ALL
SELECT l.account_number, 'unused', 0::BIGINT FROM listed l
WHERE l.account_number NOT IN (SELECT account_number FROM used)
"""
