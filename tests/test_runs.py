"""Whole runs, from the feed and from CSV files, and their JSON summary."""

import json
from pathlib import Path

from fundtrace.operators.ingest import current_versions
from fundtrace.schemas import FEED_TEXT_COLUMNS
from fundtrace.sources.feed import load_numbered_transfer_csv, read_feed


def write_csv(spark, folder, path):
    current = current_versions(read_feed(spark, f"{folder}/transfers.parquet")).orderBy("txn_id")
    current.select(*FEED_TEXT_COLUMNS).write.option("header", True).option("nanValue", "NaN").csv(path)


def test_line_numbers_follow_the_files(spark, tmp_path):
    line = "2024/03/01 00:00,1,A{n},2,B,1.0,Euro,1.0,Euro,Wire,0"
    for name, numbers in (("a", range(1, 4)), ("b", range(4, 5)), ("c", range(5, 400))):
        Path(tmp_path, f"{name}.csv").write_text("\n".join(["h" + ",h" * 10, *(line.format(n=n) for n in numbers)]) + "\n")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        rows = load_numbered_transfer_csv(spark, str(tmp_path)).select("txn_id", "from_account").collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert sorted((r["txn_id"], r["from_account"]) for r in rows) == [(n, f"A{n}") for n in range(1, 400)]
