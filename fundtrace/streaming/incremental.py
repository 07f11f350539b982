"""Batch-by-batch merging of feed deliveries into the upsert table.

Deliveries are taken in ascending ``ingested_at``, one arrival window
(a day by default) per batch, so rows with equal ``ingested_at`` always share
a batch.  The table's commit records say where the last committed batch
ended; a restarted job continues after it.  A batch that failed before its
commit record was written is merged again under the same number as a new
attempt, and its partial attempt is never read.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundtrace.functions.columns import wall_hour
from fundtrace.streaming.versions import VersionTable, clean_table, merge_batch, progress, snapshot_table


def _time(value: datetime) -> Column:
    """A zone-less literal; Spark reads a plain Python time as a zoned one."""
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


def merge_in_batches(feed: DataFrame, table: VersionTable, window: str = "day", max_batches: int | None = None) -> int:
    """Merge the feed's pending deliveries; returns the number of batches merged.

    ``max_batches`` stops the job early, as a stop between any two batches
    would; calling it again resumes where it stopped.
    """
    spark = feed.sparkSession
    done = progress(spark, table).agg(F.max("batch").alias("batch"), F.max("upper_ingested_at").alias("upper")).first()
    pending = feed if done["upper"] is None else feed.where(F.col("ingested_at") > _time(done["upper"]))
    bucket, length = wall_hour(F.col("ingested_at"), window == "day"), timedelta(days=1) if window == "day" else timedelta(hours=1)
    starts = sorted(r[0] for r in pending.select(bucket.alias("b")).distinct().collect())
    if max_batches is not None:
        starts = starts[:max_batches]
    first = 0 if done["batch"] is None else done["batch"] + 1
    for offset, start in enumerate(starts):
        merge_batch(pending.where((F.col("ingested_at") >= _time(start)) & (F.col("ingested_at") < _time(start + length))), table, first + offset)
        snapshot_table(spark, table, first + offset)
    return len(starts)


def merged_clean_table(feed: DataFrame, table: VersionTable, window: str = "day") -> DataFrame:
    """Merge everything pending and return the clean rows the table holds."""
    merge_in_batches(feed, table, window)
    return clean_table(feed.sparkSession, table)
