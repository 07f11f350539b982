"""Jobs that turn detections into lists for investigators."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fundtrace.operators import alerts, trails
from fundtrace.plans.common import accounts, clean_rows
from fundtrace.plans.graph import flagged_accounts
from fundtrace.plans.models import score_transfers
from fundtrace.session import fresh_path, write_table


def account_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accounts flagged by the graph detectors, by the transfer model, or by both; the table is written."""
    rows = clean_rows(spark, data_dir, ["txn_id", "from_account", "to_account"])
    found = alerts.account_alerts(rows, score_transfers(spark, data_dir), flagged_accounts(spark, data_dir), accounts(spark, data_dir))
    return write_table(found, fresh_path(spark, "account_alerts"))


def laundering_trails(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every account that laundered money can have reached through later transfers."""
    return trails.laundering_trails(clean_rows(spark, data_dir, ["txn_id", "ts", "from_account", "to_account", "is_laundering"]))
