"""Small inputs built by the tests."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession

from fundtrace.schemas import FEED_SCHEMA


def graph_rows(spark: SparkSession, transfers: list[tuple[str, str, int]]) -> DataFrame:
    """Clean-transfer rows for the graph operators from ``(src, dst, label)``
    triples, numbered in list order."""
    rows = [(i + 1, s, d, 10.0 + i, "Euro", lab) for i, (s, d, lab) in enumerate(transfers)]
    return spark.createDataFrame(
        rows, "txn_id bigint, from_account string, to_account string, amount_paid double, payment_currency string, is_laundering int"
    )


def parse_graph(text: str) -> list[tuple[str, str, int]]:
    out = []
    for token in text.split():
        pair, label = token.split(":")
        src, dst = pair.split(">")
        out.append((src, dst, int(label)))
    return out


def feed_rows(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Feed rows in the delivered layout (txn_id ... ingested_at)."""
    return spark.createDataFrame(rows, FEED_SCHEMA)


def at(day: int, hour: int, minute: int = 0) -> datetime.datetime:
    return datetime.datetime(2024, 3, day, hour, minute)
