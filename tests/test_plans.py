"""Plan shape: pruned scans, no Python UDF in the hot jobs, no whole-table
single-partition window."""

from fundtrace.plans import features, graph
from tests.compare import data_dir


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_profile_scan_reads_only_needed_columns(spark):
    text = plan_text(features.sender_profile(spark, data_dir("sf0.001")))
    scan = [line for line in text.splitlines() if "FileScan parquet" in line][0]
    for unused in ["ts_text", "from_bank", "to_bank", "receiving_currency", "amount_received", "payment_format"]:
        assert f"{unused}:" not in scan.split("ReadSchema:")[1]


def test_hot_jobs_have_no_python_udf(spark):
    folder = data_dir("sf0.001")
    for df in [features.transfer_features(spark, folder), graph.fan_out(spark, folder), features.sender_profile(spark, folder)]:
        text = plan_text(df)
        assert "ArrowEvalPython" not in text and "BatchEvalPython" not in text


def test_format_rank_runs_on_distinct_values_only(spark):
    table, _ = features.build_features(spark, data_dir("sf0.001"))
    text = plan_text(table)
    for block in text.split("Exchange SinglePartition")[1:]:
        assert "HashAggregate" in block.split("Exchange")[0] or "payment_format" in block.split("Exchange")[0]
