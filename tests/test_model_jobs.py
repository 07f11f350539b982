"""The model and whole-run jobs, with small ensembles: which rows and fields they return."""

import json

import pytest

from fundtrace.operators import models
from fundtrace.plans import models as model_jobs

METRICS = {"auc", "f1", "accuracy", "precision", "recall", "tp", "fp", "fn"}


@pytest.fixture(autouse=True)
def small_ensembles(monkeypatch):
    forest, boosted = models.random_forest(), models.boosted_trees()
    monkeypatch.setattr(models, "random_forest", lambda: forest.copy({forest.numTrees: 4}))
    monkeypatch.setattr(models, "boosted_trees", lambda: boosted.copy({boosted.maxIter: 2}))


@pytest.fixture(scope="module")
def split(spark, sf0001):
    return {r["txn_id"]: (r["split"], r["label"]) for r in model_jobs.train_test_split(spark, sf0001).collect()}


@pytest.mark.parametrize("job", [model_jobs.random_forest_scores, model_jobs.boosted_tree_scores])
def test_every_test_row_is_scored_once(spark, sf0001, split, job):
    rows = job(spark, sf0001).collect()
    assert sorted((r["txn_id"], r["label"]) for r in rows) == sorted((i, label) for i, (part, label) in split.items() if part == "test")
    assert all(0 <= r["score"] <= 1 and r["prediction"] == float(r["score"] > 0.5) for r in rows)


def test_every_transfer_is_scored_once(spark, sf0001, split):
    rows = model_jobs.score_transfers(spark, sf0001).collect()
    assert {r["txn_id"]: (r["split"], r["label"]) for r in rows} == split and len(rows) == len(split)


def test_models_with_and_without_graph_features_see_the_same_rows(spark, sf0001, split):
    rows = {r["model"]: r for r in model_jobs.model_with_graph_features(spark, sf0001).collect()}
    positives = sum(part == "test" and label == 1 for part, label in split.values())
    assert set(rows) == {"base", "graph"} and all(r["tp"] + r["fn"] == positives for r in rows.values())
