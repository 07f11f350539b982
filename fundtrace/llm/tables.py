"""Access to the text tables of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fundtrace.sources.feed import data_table


def text_table(spark: SparkSession, data_dir: str, name: str, columns: list[str]) -> DataFrame:
    """Only ``columns`` of the table, so that its scan reads no others."""
    return spark.read.parquet(data_table(data_dir, name)).select(*columns)
