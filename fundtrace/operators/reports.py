"""Report tables: label counts, class and amount distributions, pattern
panels and activity breakdowns."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundtrace.functions.columns import is_cross_currency, is_night
from fundtrace.operators.frames import one_row, row_count
from fundtrace.operators.order_stats import exact_quantile

HISTOGRAM_BINS = 50


def with_percentage(counts: DataFrame) -> DataFrame:
    """``total`` and ``laundering`` counts with the laundering percentage to 2 places."""
    pct = F.round(F.try_divide(F.col("laundering") * F.lit(100.0), F.col("total").cast("double")), 2)
    return counts.select(
        F.col("total").cast("long").alias("total"),
        F.coalesce(F.col("laundering"), F.lit(0)).cast("long").alias("laundering"),
        pct.alias("laundering_pct"),
    )


def label_summary(clean_rows: DataFrame) -> DataFrame:
    """Total and laundering counts, and the laundering percentage."""
    return with_percentage(
        clean_rows.agg(F.count(F.lit(1)).alias("total"), F.count_if(F.col("is_laundering") == 1).alias("laundering"))
    )


def class_distribution(summary: DataFrame) -> DataFrame:
    """Two rows, always: laundering count and legitimate count (total minus laundering)."""
    return summary.select(
        F.inline(
            F.array(
                F.struct(F.lit("Laundering").alias("class"), F.col("laundering").alias("count")),
                F.struct(F.lit("Legitimate").alias("class"), (F.col("total") - F.col("laundering")).alias("count")),
            )
        )
    )


def amount_percentiles(clean_rows: DataFrame, q: float = 0.99, exact: bool = True, accuracy: int = 10_000) -> DataFrame:
    """The ``q`` quantile of amount paid per class 0 and 1.

    Exact by default (see :mod:`fundtrace.operators.order_stats`); with
    ``exact=False`` a quantile sketch returns one of the class's amounts.
    """
    labelled = clean_rows.where(F.col("is_laundering").isin(0, 1)).select("is_laundering", "amount_paid")
    if exact:
        found = exact_quantile(labelled, "is_laundering", "amount_paid", q)
        return found.select("is_laundering", F.col("rows").cast("long").alias("rows"), F.col("q_value").alias("p99"))
    return labelled.groupBy("is_laundering").agg(
        F.count(F.lit(1)).alias("rows"), F.percentile_approx("amount_paid", q, accuracy).alias("p99")
    )


def clipped_amounts(clean_rows: DataFrame, percentiles: DataFrame) -> DataFrame:
    """Amount paid capped at its own class's p99; no row is dropped.

    The percentile table has at most one row per class (two rows), so it is
    broadcast.
    """
    caps = F.broadcast(percentiles.select("is_laundering", "p99"))
    return (
        clean_rows.where(F.col("is_laundering").isin(0, 1))
        .select("txn_id", "is_laundering", "amount_paid")
        .join(caps, "is_laundering")
        .select("txn_id", "is_laundering", "amount_paid", F.least("amount_paid", "p99").alias("clipped"))
    )


def amount_histogram(clipped: DataFrame, bins: int = HISTOGRAM_BINS) -> DataFrame:
    """Density histogram of clipped amounts per class, all bins present."""
    ranges = clipped.groupBy("is_laundering").agg(
        F.min("clipped").alias("lo0"), F.max("clipped").alias("hi0"), F.count(F.lit(1)).alias("n")
    )
    flat = F.col("lo0") == F.col("hi0")
    ranges = ranges.select(
        "is_laundering",
        "n",
        F.when(flat, F.col("lo0") - 0.5).otherwise(F.col("lo0")).alias("lo"),
        F.when(flat, F.col("hi0") + 0.5).otherwise(F.col("hi0")).alias("hi"),
    ).withColumn("w", (F.col("hi") - F.col("lo")) / bins)
    small = F.broadcast(ranges)
    binned = clipped.join(small, "is_laundering").select(
        "is_laundering",
        F.least(F.lit(bins), F.floor((F.col("clipped") - F.col("lo")) / F.col("w")).cast("int") + 1).alias("bin"),
    )
    counts = binned.groupBy("is_laundering", "bin").agg(F.count(F.lit(1)).alias("count"))
    all_bins = ranges.select("is_laundering", "n", "lo", "w", F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin"))
    return all_bins.join(counts, ["is_laundering", "bin"], "left").select(
        "is_laundering",
        "bin",
        (F.col("lo") + (F.col("bin") - 1) * F.col("w")).alias("bin_lo"),
        (F.col("lo") + F.col("bin") * F.col("w")).alias("bin_hi"),
        F.coalesce("count", F.lit(0)).cast("long").alias("count"),
        (F.coalesce("count", F.lit(0)) / (F.col("n") * F.col("w"))).alias("density"),
    )


def pattern_counts(fan_out: DataFrame, fan_in: DataFrame, cycles: DataFrame) -> DataFrame:
    """Counts of each detected pattern with a severity band and colour."""
    counts = one_row({"Fan-Out": row_count(fan_out), "Fan-In": row_count(fan_in), "Cycles": row_count(cycles)})
    rows = counts.select(
        F.inline(
            F.array(*(F.struct(F.lit(name).alias("pattern"), F.col(f"`{name}`").alias("count")) for name in counts.columns))
        )
    )
    band = F.when(F.col("count") > 10, "high").when(F.col("count") > 5, "medium").otherwise("low")
    color = F.when(F.col("count") > 10, "red").when(F.col("count") > 5, "orange").otherwise("green")
    return rows.select("pattern", F.col("count").cast("long").alias("count"), band.alias("band"), color.alias("color"))


def cross_currency_flows(clean_rows: DataFrame) -> DataFrame:
    """Transfers, laundering and amount paid per (payment, receiving) currency pair."""
    return clean_rows.groupBy("payment_currency", "receiving_currency").agg(
        F.count(F.lit(1)).alias("transfers"),
        F.count_if(F.col("is_laundering") == 1).alias("laundering"),
        F.first(is_cross_currency(F.col("payment_currency"), F.col("receiving_currency"))).alias("is_cross_currency"),
        F.sum("amount_paid").alias("paid_total"),
    )


def hourly_activity(clean_rows: DataFrame) -> DataFrame:
    """Transfers and laundering transfers per hour of day, all 24 hours present."""
    per_hour = clean_rows.where(F.col("ts").isNotNull()).groupBy(F.hour("ts").alias("hour")).agg(
        F.count(F.lit(1)).alias("transfers"), F.count_if(F.col("is_laundering") == 1).alias("laundering")
    )
    hours = clean_rows.sparkSession.range(24).select(F.col("id").cast("int").alias("hour"))
    return hours.join(per_hour, "hour", "left").select(
        "hour",
        F.coalesce("transfers", F.lit(0)).cast("long").alias("transfers"),
        F.coalesce("laundering", F.lit(0)).cast("long").alias("laundering"),
        is_night(F.col("hour")).alias("is_night"),
    )
