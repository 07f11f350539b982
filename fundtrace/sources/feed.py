"""Readers for the three inputs: the transfer feed, the account listing and
the listing of known laundering attempts.  Each reader declares its schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fundtrace.operators.ingest import clean_loaded
from fundtrace.schemas import (
    ACCOUNT_SCHEMA,
    CSV_SCHEMA,
    FEED_SCHEMA,
    PATTERN_LINE_SCHEMA,
)
from fundtrace.session import checkpointed, size_shuffles


def read_feed(spark: SparkSession, path: str) -> DataFrame:
    """The raw transfer feed: every delivered record version.

    Its rows are counted, which reads file footers only, to size the session's shuffles.
    """
    rows = spark.read.schema(FEED_SCHEMA).parquet(path)
    size_shuffles(spark, rows.count())
    return rows


def read_accounts(spark: SparkSession, path: str) -> DataFrame:
    """The banks' account listing, as delivered."""
    return spark.read.schema(ACCOUNT_SCHEMA).parquet(path)


def read_pattern_lines(spark: SparkSession, path: str) -> DataFrame:
    """The attempt listing, one row per text line."""
    return spark.read.schema(PATTERN_LINE_SCHEMA).parquet(path)


def read_transfer_csv(spark: SparkSession, path: str, lenient: bool = False) -> DataFrame:
    """Read transfer CSV files with a header line whose names are ignored.

    Fields bind by position to the eleven declared columns.  By default the
    reader runs in FAILFAST mode, so a line with another number of fields,
    or a value that does not fit its declared type, stops the load with an
    error; ``lenient=True`` turns such values into nulls instead.  Empty
    fields are nulls and the text ``NaN`` is a NaN amount.
    """
    return (
        spark.read.schema(CSV_SCHEMA)
        .option("header", True)
        .option("mode", "PERMISSIVE" if lenient else "FAILFAST")
        .option("enforceSchema", True)
        .option("columnPruning", False)  # else lines of a wrong length pass where a job reads few columns
        .option("nanValue", "NaN")
        .csv(path)
    )


def read_accounts_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read account-listing CSV files with a header, binding the five declared
    columns by position; account numbers and bank codes stay text."""
    return spark.read.schema(ACCOUNT_SCHEMA).option("header", True).option("mode", "FAILFAST").csv(path)


def load_transfer_csv(spark: SparkSession, path: str, lenient: bool = False) -> DataFrame:
    """Load transfer CSV files as clean rows: positional binding, declared
    types, then the clean-table filters and timestamp rule."""
    return clean_loaded(read_transfer_csv(spark, path, lenient))


def load_numbered_transfer_csv(spark: SparkSession, path: str) -> DataFrame:
    """Load transfer CSV files as clean rows whose ``txn_id`` is the line's
    number, counted through all files in path order.

    Lines are numbered within the split that reads them and splits by what lies
    before them, so the lines themselves are never sorted.  Only the table of
    splits (one row for each, however many lines it has) is put in order.
    """
    place = [F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("offset")]
    lines = read_transfer_csv(spark, path).select("*", *place, F.monotonically_increasing_id().alias("at"))
    lines = checkpointed(lines)
    size_shuffles(spark, lines.count())
    splits = lines.groupBy("file", "offset").agg(F.min("at").alias("first"), F.count(F.lit(1)).alias("n"))
    before = F.sum("n").over(Window.orderBy("file", "offset")) - F.col("n")
    splits = splits.select("file", "offset", (before - F.col("first")).alias("shift"))
    numbered = lines.join(splits, ["file", "offset"]).withColumn("txn_id", F.col("at") + F.col("shift") + 1)
    return clean_loaded(numbered)


def data_table(data_dir: str, name: str) -> str:
    """Path of one named Parquet table in a data folder."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"

