"""The incremental clean-table job: the feed merged batch by batch."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fundtrace.plans.common import CLEAN_SQL, feed
from fundtrace.session import fresh_path
from fundtrace.streaming.incremental import merge_in_batches
from fundtrace.streaming.versions import VersionTable, clean_table, quarantine_table


def incremental_transfer_merge(spark: SparkSession, data_dir: str, first_run_batches: int = 10) -> DataFrame:
    """Merge the feed one arrival day at a time into a fresh upsert table.

    The job is stopped after ``first_run_batches`` batches and started again,
    as a scheduled job would be, and resumes from the table's own progress
    records.  Returns the clean rows; rejected versions are in the table's
    quarantine.
    """
    transfers = feed(spark, data_dir)
    table = VersionTable(fresh_path(spark, "incremental_clean_transfers"))
    merge_in_batches(transfers, table, max_batches=first_run_batches)
    merge_in_batches(transfers, table)
    return clean_table(spark, table)


def incremental_quarantine(spark: SparkSession, table_path: str) -> DataFrame:
    """The quarantine of an upsert table at ``table_path``."""
    return quarantine_table(spark, VersionTable(table_path))


INCREMENTAL_TRANSFER_MERGE_SQL = CLEAN_SQL + "SELECT * FROM clean"
