"""Time-window pattern jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fundtrace.operators import chains, groups, windows
from fundtrace.plans.common import CLEAN_SQL, clean_rows
from fundtrace.session import checkpointed


def fan_out_within_window(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = clean_rows(spark, data_dir, ["txn_id", "ts", "from_account", "to_account", "is_laundering"])
    return windows.fan_out_within_window(rows)


FAN_OUT_WITHIN_WINDOW_SQL = CLEAN_SQL + """
, g AS (SELECT * FROM clean WHERE ts IS NOT NULL AND from_account IS NOT NULL AND to_account IS NOT NULL)
, w AS (
  SELECT a.from_account AS account, a.ts AS start,
         count(DISTINCT b.to_account) AS receivers, count(*) AS n, CAST(count_if(b.is_laundering = 1) AS BIGINT) AS l
  FROM (SELECT DISTINCT from_account, ts FROM g) a
  JOIN g b ON b.from_account = a.from_account AND b.ts >= a.ts AND b.ts <= a.ts + INTERVAL 24 HOUR
  GROUP BY 1, 2
)
SELECT account, receivers AS max_receivers, start AS window_start, n AS window_transfers, l AS laundering_transfers
FROM w
QUALIFY row_number() OVER (PARTITION BY account ORDER BY receivers DESC, start) = 1 AND receivers >= 5
"""


def stack_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Onward chains of at least three transfers, later and shrinking at each hop."""
    rows = clean_rows(spark, data_dir, [
        "txn_id", "ts", "from_account", "to_account", "amount_paid", "amount_received",
        "payment_currency", "receiving_currency", "is_laundering",
    ])
    return chains.stack_chains(rows)


CHAIN_COLUMNS = [
    "txn_id", "ts", "from_account", "to_account", "amount_paid", "amount_received",
    "payment_currency", "receiving_currency", "is_laundering",
]


def currency_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each currency's value in US dollars, as the feed's own quotes imply."""
    return chains.exchange_rates(clean_rows(spark, data_dir, CHAIN_COLUMNS))


def random_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Long onward chains through arbitrary accounts, compared in US dollars."""
    rows = checkpointed(clean_rows(spark, data_dir, CHAIN_COLUMNS))
    return chains.random_chains(rows, checkpointed(chains.exchange_rates(rows)))


def bipartite_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of senders that all paid the same receivers within four days."""
    rows = clean_rows(spark, data_dir, ["txn_id", "ts", "from_account", "to_account"])
    return groups.bipartite_groups(rows).drop("complete")


def stack_layers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Three-layer stacks: one bipartite group feeding exactly the senders of another."""
    rows = clean_rows(spark, data_dir, ["txn_id", "ts", "from_account", "to_account"])
    return groups.stack_layers(checkpointed(groups.bipartite_groups(rows, every_time=True)))
