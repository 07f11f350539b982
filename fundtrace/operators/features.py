"""Model features: per-transfer values, the payment-format dictionary and
whole-history sender and receiver profiles.

Profiles are keyed aggregations joined back to the transfers with a
null-safe key, instead of unordered window functions: the aggregation is
partial-aggregated before its shuffle, so a hot account never becomes one
window partition.  Distinct counts are exact by default; the approximate
variant uses HyperLogLog sketches for very large inputs.  Its default
relative standard error of 2 % keeps every estimate within the larger of one
and 15 % of the exact count on small and hot accounts alike; 5 % sketches
miss that bound on a few small accounts.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fundtrace.functions.columns import amount_ratio, is_cross_currency, is_night
from fundtrace.schemas import FEATURE_COLUMNS

# Dictionaries up to this many rows are broadcast to the join.
DICTIONARY_BROADCAST_ROWS = 100_000


def scalar_features(clean_rows: DataFrame) -> DataFrame:
    """Cross-currency flag, received-to-paid ratio, hour of day and night flag."""
    hour = F.hour("ts")
    return clean_rows.select(
        "txn_id",
        is_cross_currency(F.col("payment_currency"), F.col("receiving_currency")).alias("is_cross_currency"),
        amount_ratio(F.col("amount_received"), F.col("amount_paid")).alias("amount_ratio"),
        hour.alias("hour"),
        is_night(hour).alias("is_night"),
    )


def format_dictionary(clean_rows: DataFrame) -> DataFrame:
    """Dense rank of each distinct payment format, null first, with its count.

    Only the distinct values are ranked, so the single-partition window that
    a global rank needs holds one row per format, not one per transfer.
    """
    counts = clean_rows.groupBy("payment_format").agg(F.count(F.lit(1)).alias("transfers"))
    order = Window.orderBy(F.col("payment_format").asc_nulls_first())
    return counts.select(
        "payment_format", F.dense_rank().over(order).cast("double").alias("payment_format_idx"), "transfers"
    )


def _estimated_distinct(column: str, rsd: float) -> Column:
    """The estimated number of distinct values, null left out, from a sketch that is small for few values."""
    size = min(21, max(4, math.ceil(2 * math.log2(1.04 / rsd))))
    value = F.when(F.col(column).isNotNull(), F.xxhash64(column))  # as sketches leave out empty text
    return F.hll_sketch_estimate(F.hll_sketch_agg(value, size))


def sender_profile(clean_rows: DataFrame, approximate: bool = False, rsd: float = 0.02) -> DataFrame:
    """Whole-history behaviour per sending account (null senders form one group)."""
    distinct = (lambda c: _estimated_distinct(c, rsd)) if approximate else F.count_distinct
    return clean_rows.groupBy("from_account").agg(
        F.count(F.lit(1)).alias("from_tx_count"),
        F.avg("amount_paid").alias("from_tx_avg_amt"),
        F.max("amount_paid").alias("from_tx_max_amt"),
        distinct("to_account").alias("from_unique_destinations"),
        distinct("payment_currency").alias("from_currency_diversity"),
    )


def receiver_profile(clean_rows: DataFrame, approximate: bool = False, rsd: float = 0.02) -> DataFrame:
    """Whole-history behaviour per receiving account (null receivers form one group)."""
    distinct = (lambda c: _estimated_distinct(c, rsd)) if approximate else F.count_distinct
    return clean_rows.groupBy("to_account").agg(
        F.count(F.lit(1)).alias("to_tx_count"),
        F.avg("amount_received").alias("to_tx_avg_amt"),
        distinct("from_account").alias("to_unique_sources"),
    )


def with_dictionary(rows: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Attach ``payment_format_idx``; the dictionary is broadcast only when its
    row count is known to be small."""
    codes = dictionary.select(F.col("payment_format").alias("_fmt"), "payment_format_idx")
    if codes.count() <= DICTIONARY_BROADCAST_ROWS:
        codes = F.broadcast(codes)
    joined = rows.join(codes, rows["payment_format"].eqNullSafe(codes["_fmt"]), "left")
    return joined.drop("_fmt")


def feature_table(
    clean_rows: DataFrame,
    dictionary: DataFrame | None = None,
    senders: DataFrame | None = None,
    receivers: DataFrame | None = None,
) -> DataFrame:
    """The 14 model features of every clean transfer, with its label.

    ``dictionary``, ``senders`` and ``receivers`` let scoring reuse the format
    codes and profiles learned at training.
    """
    dictionary = format_dictionary(clean_rows) if dictionary is None else dictionary
    senders = sender_profile(clean_rows) if senders is None else senders
    receivers = receiver_profile(clean_rows) if receivers is None else receivers
    senders = senders.withColumnRenamed("from_account", "_from")
    receivers = receivers.withColumnRenamed("to_account", "_to")
    hour = F.hour("ts")
    base = clean_rows.select(
        "txn_id",
        "from_account",
        "to_account",
        "payment_format",
        "amount_paid",
        "amount_received",
        amount_ratio(F.col("amount_received"), F.col("amount_paid")).alias("amount_ratio"),
        is_cross_currency(F.col("payment_currency"), F.col("receiving_currency")).alias("is_cross_currency"),
        is_night(hour).alias("is_night"),
        "is_laundering",
    )
    joined = (
        with_dictionary(base, dictionary)
        .join(senders, F.col("from_account").eqNullSafe(F.col("_from")), "left")
        .join(receivers, F.col("to_account").eqNullSafe(F.col("_to")), "left")
    )
    return joined.select("txn_id", *FEATURE_COLUMNS, "is_laundering")


def model_input(features: DataFrame) -> DataFrame:
    """The 14 features as doubles in vector order, and the label as a double."""
    return features.where(F.col("is_laundering").isNotNull()).select(
        "txn_id", *(F.col(c).cast("double").alias(c) for c in FEATURE_COLUMNS), F.col("is_laundering").cast("double").alias("label")
    )
