"""Ingest: from delivered record versions to the clean transfer table.

A record (``txn_id``) may arrive twice as identical rows, or be corrected
later; the version with the latest ``ingested_at`` is current.  A current
version is kept when its amount paid is a positive number and its label is
present; otherwise it goes to the quarantine with a reason.  Every job in the
package starts from the clean rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundtrace.functions.columns import is_bad_amount, parse_event_time, wall_micros
from fundtrace.schemas import CLEAN_COLUMNS, FEED_SCHEMA

_VERSION_FIELDS = [f.name for f in FEED_SCHEMA.fields if f.name != "txn_id"]


def current_versions(feed: DataFrame, fields: list[str] | None = None) -> DataFrame:
    """One row per ``txn_id``: the version with the latest ``ingested_at``.

    A single aggregation keyed by ``txn_id``; identical repeats collapse
    because they are equal in every column.  ``fields`` limits the carried
    columns, so the Parquet scan reads only what the caller needs.  Most records
    have one version, so rows are dealt by record first and sorted once, not also
    before that to merge the few versions that lie together.
    """
    carried = _VERSION_FIELDS if fields is None else [f for f in _VERSION_FIELDS if f in set(fields)]
    latest = F.max_by(F.struct(*carried), "ingested_at").alias("v")
    return feed.repartition("txn_id").groupBy("txn_id").agg(latest).select("txn_id", "v.*")


def rejection_reason(version: DataFrame) -> DataFrame:
    """Attach ``reason``: null for a valid version, else why ingest rejects it."""
    reason = (
        F.when(is_bad_amount(F.col("amount_paid")), F.lit("bad_amount"))
        .when(F.col("is_laundering").isNull(), F.lit("null_label"))
    )
    return version.withColumn("reason", reason)


def typed_clean(version: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Valid versions in the clean-table layout, with the event time parsed."""
    wanted = CLEAN_COLUMNS if columns is None else [c for c in CLEAN_COLUMNS if c in set(columns)]
    valid = version.where(~is_bad_amount(F.col("amount_paid")) & F.col("is_laundering").isNotNull())
    if "ts" in wanted:
        valid = valid.withColumn("ts", parse_event_time(F.col("ts_text")))
    return valid.select(*wanted)


def clean(feed: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """The clean transfers: current, valid versions, one row per ``txn_id``.

    ``columns`` selects clean-table columns; ``txn_id`` is always kept.
    """
    if columns is None:
        return typed_clean(current_versions(feed))
    wanted = ["txn_id", *[c for c in columns if c != "txn_id"]]
    needed = set(wanted) | {"amount_paid", "is_laundering"}
    if "ts" in needed:
        needed.add("ts_text")
    return typed_clean(current_versions(feed, sorted(needed)), wanted)


def clean_loaded(rows: DataFrame) -> DataFrame:
    """Apply the clean-table filters and timestamp rule to rows loaded without
    record ids or versions (such as CSV files); one row per kept line.  A
    ``txn_id`` column is kept if there is one."""
    valid = rows.where(~is_bad_amount(F.col("amount_paid")) & F.col("is_laundering").isNotNull())
    typed = valid.withColumn("ts", parse_event_time(F.col("ts_text")))
    return typed.select(*[c for c in CLEAN_COLUMNS if c in typed.columns])


def quarantine(feed: DataFrame) -> DataFrame:
    """Current versions that ingest rejects, with their raw values and reason."""
    return quarantine_of(rejection_reason(current_versions(feed)))


def quarantine_of(judged: DataFrame) -> DataFrame:
    return judged.where(F.col("reason").isNotNull()).select(
        "txn_id",
        "reason",
        "ts_text",
        "from_account",
        "to_account",
        "amount_paid",
        "is_laundering",
        "ingested_at",
    )


def validation_summary(feed: DataFrame) -> DataFrame:
    """One-row data-quality report of a feed load.

    One aggregation per ``txn_id`` (delivered rows, distinct versions and the
    current version's fields), then one global row: the feed is shuffled a
    single time.
    """
    current = F.max_by(F.struct("ts_text", "amount_paid", "is_laundering"), "ingested_at")
    per_record = feed.groupBy("txn_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("ingested_at").alias("versions"),
        current.alias("v"),
    )
    judged = rejection_reason(per_record.select("rows", "versions", "v.*")).withColumn(
        "ts", parse_event_time(F.col("ts_text"))
    )
    report = judged.agg(
        F.sum("rows").alias("delivered_rows"),
        F.count(F.lit(1)).alias("distinct_records"),
        (F.sum("rows") - F.sum("versions")).alias("identical_repeats"),
        F.count_if(F.col("versions") >= 2).alias("corrected_records"),
        F.count_if(F.col("reason") == "bad_amount").alias("bad_amount_rows"),
        F.count_if(F.col("reason") == "null_label").alias("null_label_rows"),
        F.count_if(F.col("reason").isNull()).alias("clean_rows"),
        F.count_if(F.col("reason").isNull() & F.col("ts").isNull()).alias("bad_ts_rows"),
    )
    return report.select(*(F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in report.columns))


def corrected_versions(feed: DataFrame) -> DataFrame:
    """Records delivered in more than one version, and what the latest changed.

    The earliest and latest versions are picked with ``min_by``/``max_by`` in
    one aggregation; comparisons are null-safe, and NaN equals NaN.
    """
    fields = F.struct("is_laundering", "amount_paid", "payment_format")
    per_record = feed.groupBy("txn_id").agg(
        F.count_distinct("ingested_at").alias("versions"),
        F.count(F.lit(1)).alias("deliveries"),
        F.min("ingested_at").alias("first_ingested_at"),
        F.max("ingested_at").alias("last_ingested_at"),
        F.min_by(fields, "ingested_at").alias("first"),
        F.max_by(fields, "ingested_at").alias("last"),
    )
    return per_record.where(F.col("versions") >= 2).select(
        "txn_id",
        "versions",
        "deliveries",
        "first_ingested_at",
        "last_ingested_at",
        (~F.col("last.is_laundering").eqNullSafe(F.col("first.is_laundering"))).alias("changed_label"),
        (~F.col("last.amount_paid").eqNullSafe(F.col("first.amount_paid"))).alias("changed_amount"),
        (~F.col("last.payment_format").eqNullSafe(F.col("first.payment_format"))).alias("changed_format"),
    )


def late_arrivals(feed: DataFrame, clean_rows: DataFrame, min_delay_hours: float = 24.0) -> DataFrame:
    """Clean transfers whose first delivery came more than ``min_delay_hours``
    after their event time."""
    first = feed.groupBy("txn_id").agg(F.min("ingested_at").alias("first_arrival"))
    delay = (wall_micros(F.col("first_arrival")) - wall_micros(F.col("ts"))) / 3.6e9
    return (
        clean_rows.where(F.col("ts").isNotNull())
        .select("txn_id", "ts")
        .join(first, "txn_id")
        .withColumn("delay_hours", delay)
        .where(F.col("delay_hours") > min_delay_hours)
        .select("txn_id", "ts", "first_arrival", "delay_hours")
    )
