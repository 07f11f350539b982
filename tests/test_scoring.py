"""Scoring with a saved model."""

import pytest
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.sql import functions as F

from fundtrace.operators import scoring
from fundtrace.plans.common import clean_rows
from fundtrace.session import checkpointed, fresh_path
from tests.compare import data_dir


@pytest.fixture(scope="module")
def transfers(spark):
    return checkpointed(clean_rows(spark, data_dir("sf0.001")).withColumn("new", F.dayofmonth("ts") > 20))


@pytest.fixture(scope="module")
def saved(spark, transfers):
    tree = DecisionTreeClassifier(labelCol="label", featuresCol="features", seed=1)
    return scoring.save_model(transfers.where("not new"), fresh_path(spark, "model"), tree)


def test_a_score_does_not_depend_on_other_new_transfers(spark, transfers, saved):
    new = transfers.where("new")
    scores = {r["txn_id"]: r for r in scoring.score_new(spark, saved, new).collect()}
    assert len(scores) == new.count()
    some = sorted(scores)[::97]
    alone = scoring.score_new(spark, saved, new.where(F.col("txn_id").isin(some))).collect()
    assert {r["txn_id"]: r for r in alone} == {i: scores[i] for i in some}


def test_unknown_accounts_and_formats_take_the_means(spark, transfers, saved):
    row = transfers.where("new").limit(1).withColumns({"from_account": F.lit("nobody"), "payment_format": F.lit("Barter")})
    got = scoring.score_new(spark, saved, row).first()
    assert got["from_tx_count"] is None and got["payment_format_idx"] is None and 0 <= got["score"] <= 1


def test_profiles_come_from_history_only(spark, transfers, saved):
    old = {r["from_account"]: r["count"] for r in transfers.where("not new").groupBy("from_account").count().collect()}
    sender = {r["txn_id"]: r["from_account"] for r in transfers.where("new").select("txn_id", "from_account").collect()}
    got = scoring.score_new(spark, saved, transfers.where("new")).collect()
    assert all(r["from_tx_count"] == old.get(sender[r["txn_id"]]) for r in got)
