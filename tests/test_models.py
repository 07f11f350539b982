"""Model stage: splits, train-only imputation, parameters and metric checks."""

import math

import pytest
from pyspark.sql import functions as F

from fundtrace.operators import features, models
from fundtrace.plans import features as feature_jobs
from fundtrace.plans import models as model_jobs
from fundtrace.plans import reports as report_jobs
from fundtrace.schemas import FEATURE_COLUMNS
from tests.compare import data_dir


def test_hash_split_is_stable_and_disjoint(spark):
    rows = spark.range(1, 5001).withColumnRenamed("id", "txn_id").withColumn("label", F.lit(0.0))
    a = {r["txn_id"]: r["split"] for r in models.hash_split(rows).collect()}
    b = {r["txn_id"]: r["split"] for r in models.hash_split(rows.repartition(7).orderBy(F.rand(1))).collect()}
    assert a == b and set(a.values()) == {"train", "test"}
    share = sum(v == "test" for v in a.values()) / len(a)
    assert abs(share - 0.2) < 0.03


def test_random_split_share(spark):
    rows = spark.range(20000).withColumnRenamed("id", "txn_id").withColumn("label", (F.col("txn_id") % 50 == 0).cast("double"))
    split = models.random_split(rows)
    n = split.count()
    test = split.where("split = 'test'").count()
    assert n == 20000 and abs(test / n - 0.2) <= 4 * math.sqrt(0.16 / n)


def test_stratified_split_counts(spark):
    rows = spark.range(1, 3001).withColumnRenamed("id", "txn_id").withColumn(
        "label", F.when(F.col("txn_id") % 30 == 0, 1.0).otherwise(0.0)
    )
    split = models.stratified_split(rows)
    per_class = {r["label"]: r["n"] for r in split.where("split = 'test'").groupBy("label").agg(F.count("*").alias("n")).collect()}
    assert per_class == {0.0: math.floor(0.2 * 2900 + 0.5), 1.0: math.floor(0.2 * 100 + 0.5)}


def test_imputation_uses_train_rows_only(spark):
    rows = spark.createDataFrame(
        [(1, "train", 1.0), (2, "train", None), (3, "train", float("nan")), (4, "test", 100.0), (5, "test", None)],
        "txn_id long, split string, amount_paid double",
    )
    filled = {r["txn_id"]: r["amount_paid_imp"] for r in models.impute(rows, ["amount_paid"]).collect()}
    assert filled == {1: 1.0, 2: 1.0, 3: 1.0, 4: 100.0, 5: 1.0}


def test_imputation_without_train_values_fails(spark):
    rows = spark.createDataFrame([(1, "train", None), (2, "test", 3.0)], "txn_id long, split string, amount_paid double")
    with pytest.raises(Exception):
        models.impute(rows, ["amount_paid"]).collect()


def test_model_parameters():
    rf, gbt = models.random_forest(), models.boosted_trees()
    assert (rf.getNumTrees(), rf.getMaxDepth(), rf.getSeed(), rf.getImpurity(), rf.getMaxBins()) == (100, 6, 42, "gini", 32)
    assert (gbt.getMaxIter(), gbt.getMaxDepth(), gbt.getSeed(), gbt.getLossType(), gbt.getStepSize()) == (50, 5, 42, "logistic", 0.1)
    assert gbt.getSubsamplingRate() == 1.0 and rf.getBootstrap() and rf.getFeatureSubsetStrategy() == "auto"


def test_training_run_quality_and_consistency(spark):
    folder = data_dir("sf0.01")
    rows = model_jobs.split_rows(spark, folder)
    results = {r["model"]: r for r in model_jobs.train_and_evaluate(rows).collect()}
    assert list(results) == ["RandomForest", "GBT"]
    positives = rows.where("split = 'test' AND label = 1.0").count()
    for r in results.values():
        assert r["tp"] + r["fn"] == positives
        assert r["auc"] >= 0.75
    best = [r["model"] for r in model_jobs.compare_models(spark.createDataFrame(list(results.values()))).collect() if r["is_best"]]
    top = max(results.values(), key=lambda r: (r["auc"], r["model"] == "RandomForest"))
    assert best == [top["model"]]


def test_comparison_tie_and_empty(spark):
    schema = "model string, auc double, f1 double, accuracy double, precision double, recall double, tp long, fp long, fn long"
    tied = spark.createDataFrame([("RandomForest", 0.9, 0.1, 0.1, 0.1, 0.1, 1, 1, 1), ("GBT", 0.9, 0.2, 0.2, 0.2, 0.2, 1, 1, 1)], schema)
    assert [r["model"] for r in model_jobs.compare_models(tied).collect() if r["is_best"]] == ["RandomForest"]
    none = model_jobs.compare_models(spark.createDataFrame([], schema)).collect()
    assert [(r["model"], r["is_best"], r["auc"]) for r in none] == [("N/A", True, None)]


def test_estimated_profiles_keep_small_sketches_and_count_empty_text(spark):
    rows = spark.createDataFrame([("a", "", "X", 1.0), ("a", "b", None, 2.0), ("a", None, None, 3.0), ("b", None, None, 4.0)], "from_account string, to_account string, payment_currency string, amount_paid double")
    found = features.sender_profile(rows, approximate=True)
    assert "hll_sketch_agg" in found._jdf.queryExecution().toString()  # a few bytes for an account with few values
    assert sorted(tuple(r) for r in found.collect()) == [("a", 3, 2.0, 3.0, 2, 1), ("b", 1, 4.0, 4.0, 0, 0)]


def test_approximate_profiles_and_percentiles_within_bounds(spark):
    folder = data_dir("sf0.01")
    exact = {r["from_account"]: r for r in feature_jobs.sender_profile(spark, folder).collect()}
    for r in feature_jobs.approx_sender_profile(spark, folder).collect():
        e = exact[r["from_account"]]
        for c in ["from_unique_destinations", "from_currency_diversity"]:
            assert abs(r[c] - e[c]) <= max(1, 0.15 * e[c]) and (e[c] == 0 or r[c] >= 1)
    exact_r = {r["to_account"]: r for r in feature_jobs.receiver_profile(spark, folder).collect()}
    for r in feature_jobs.approx_receiver_profile(spark, folder).collect():
        e = exact_r[r["to_account"]]["to_unique_sources"]
        assert abs(r["to_unique_sources"] - e) <= max(1, 0.15 * e) and (e == 0 or r["to_unique_sources"] >= 1)
    approx = {r["is_laundering"]: r["p99"] for r in report_jobs.approx_amount_percentiles(spark, folder).collect()}
    rows = report_jobs.clean_rows(spark, folder, ["txn_id", "amount_paid", "is_laundering"])
    for label, p in approx.items():
        amounts = sorted(r[0] for r in rows.where(F.col("is_laundering") == label).select("amount_paid").collect())
        n = len(amounts)

        def q(f):
            h = f * (n - 1)
            lo = math.floor(h)
            return amounts[lo] + (h - lo) * (amounts[math.ceil(h)] - amounts[lo])

        assert p in amounts and q(0.989) <= p <= q(0.991)


def test_feature_order_is_fixed():
    assert FEATURE_COLUMNS[0] == "amount_paid" and FEATURE_COLUMNS[-1] == "from_currency_diversity" and len(FEATURE_COLUMNS) == 14


def test_a_class_is_not_gathered_in_one_task(spark):
    rows = spark.range(0, 400_000, 1, 8).selectExpr("id AS txn_id", "CAST(0 AS DOUBLE) AS label")
    split = models.stratified_split(rows)
    assert split.where("split = 'test'").count() == 80_000
    assert split.select(F.spark_partition_id()).distinct().count() > 1


def test_training_rows_are_dealt_into_tasks_of_bounded_size(spark, monkeypatch):
    rows = spark.range(20_000).withColumnRenamed("id", "txn_id").coalesce(1)
    assert models.in_tasks(rows).rdd.getNumPartitions() == 1
    monkeypatch.setattr(models, "TASK_ROWS", 1000)
    sizes = models.in_tasks(rows).rdd.mapPartitions(lambda part: [sum(1 for _ in part)]).collect()
    assert len(sizes) == 20 and sum(sizes) == 20_000 and max(sizes) < 1500
