"""Model jobs: rule-scored metrics, splits, imputation, vectors, the two tree
ensembles, the model stage and transfer scoring."""

from __future__ import annotations

import datetime
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fundtrace.functions.columns import is_cross_currency, is_night, split_hash
from fundtrace.operators import features as feature_ops
from fundtrace.operators import backtest, calibration, metrics, models, patterns, scoring
from fundtrace.operators import graph as graph_ops
from fundtrace.plans.common import CLEAN_SQL, clean_rows
from fundtrace.plans.features import FEATURES_CTE, build_features
from fundtrace.plans.graph import detect
from fundtrace.schemas import FEATURE_COLUMNS, GRAPH_FEATURE_COLUMNS
from fundtrace.session import checkpointed, fresh_path, write_table

MODEL_ORDER = ["RandomForest", "GBT"]
RISKY_FORMATS = ["Wire", "Cash", "Bitcoin"]


def rule_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """A fixed rule score per clean transfer, used to check the metrics:
    0.4 * night + 0.3 * cross-currency + 0.3 * risky payment format."""
    rows = clean_rows(spark, data_dir, ["txn_id", "ts", "payment_currency", "receiving_currency", "payment_format", "is_laundering"])
    night = F.coalesce(is_night(F.hour("ts")), F.lit(0.0))
    cross = F.coalesce(is_cross_currency(F.col("payment_currency"), F.col("receiving_currency")), F.lit(0.0))
    risky = F.coalesce(F.col("payment_format").isin(*RISKY_FORMATS).cast("double"), F.lit(0.0))
    return rows.select(
        "txn_id",
        (0.4 * night + 0.3 * cross + 0.3 * risky).alias("score"),
        F.col("is_laundering").cast("double").alias("label"),
    )


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.roc_auc(rule_scores(spark, data_dir))


def approx_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = clean_rows(spark, data_dir, ["txn_id", "amount_paid", "is_laundering"])
    scored = rows.select(
        (F.col("amount_paid") / (F.col("amount_paid") + 1000.0)).alias("score"),
        F.col("is_laundering").cast("double").alias("label"),
    )
    return metrics.roc_auc(scored, bins=1000)


def classification_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    scored = rule_scores(spark, data_dir).withColumn("prediction", (F.col("score") > 0.5).cast("double"))
    return metrics.classification_metrics(scored)


def model_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    table, _ = build_features(spark, data_dir)
    return feature_ops.model_input(table)


def split_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model rows with the hash split, materialised once for reuse."""
    return checkpointed(models.hash_split(model_rows(spark, data_dir)))


def labelled_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """``txn_id, label`` of every model row, without its features: all that a split needs."""
    rows = clean_rows(spark, data_dir, ["txn_id", "is_laundering"])
    return rows.select("txn_id", F.col("is_laundering").cast("double").alias("label"))


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    return models.hash_split(labelled_rows(spark, data_dir)).select("txn_id", "label", "split")


def random_split(spark: SparkSession, data_dir: str) -> DataFrame:
    return models.random_split(labelled_rows(spark, data_dir))


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = checkpointed(labelled_rows(spark, data_dir))
    return models.stratified_split(rows).select("txn_id", "label", "split")


def imputed_features(spark: SparkSession, data_dir: str) -> DataFrame:
    imputed = models.impute(split_rows(spark, data_dir))
    return imputed.select("txn_id", "split", *(models.imputed_name(c) for c in FEATURE_COLUMNS), "label")


def feature_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    return models.feature_vectors(models.impute(split_rows(spark, data_dir)))


def _fit(rows: DataFrame, classifier, columns: list[str] = FEATURE_COLUMNS):
    """Fit on the train rows."""
    return models.fit(rows.where(F.col("split") == "train"), classifier, columns)


def _fit_and_score(rows: DataFrame, classifier, columns: list[str] = FEATURE_COLUMNS) -> DataFrame:
    fitted = _fit(rows, classifier, columns)
    return checkpointed(models.score(fitted, rows.where(F.col("split") == "test")))


def random_forest_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return _fit_and_score(split_rows(spark, data_dir), models.random_forest())


def boosted_tree_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return _fit_and_score(split_rows(spark, data_dir), models.boosted_trees())


def train_and_evaluate(rows: DataFrame) -> DataFrame:
    """Both models on one split and one train-mean imputation; eight metrics each.

    The two pipelines are fitted from two driver threads at once: boosting
    runs many small sequential jobs, and the forest's jobs fill the executor
    slots they leave idle.
    """
    def one(entry):
        name, classifier = entry
        return checkpointed(metrics.model_metrics(name, _fit_and_score(rows, classifier)))

    with ThreadPoolExecutor(max_workers=2) as pool:
        results = list(pool.map(one, (("RandomForest", models.random_forest()), ("GBT", models.boosted_trees()))))
    return reduce(DataFrame.unionByName, results)


def model_training_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The model stage end to end; the metrics table is written."""
    return write_table(train_and_evaluate(split_rows(spark, data_dir)), fresh_path(spark, "model_metrics"))


def compare_models(results: DataFrame) -> DataFrame:
    """Scores side by side and the best model by rounded AUC; a tie goes to
    the model listed first, and no models gives one 'N/A' row."""
    if results.isEmpty():
        return results.sparkSession.createDataFrame(
            [("N/A", None, None, None, None, True)],
            "model string, auc double, f1 double, precision double, recall double, is_best boolean",
        )
    order = F.array_position(F.array(*(F.lit(m) for m in MODEL_ORDER)), F.col("model"))
    best = Window.orderBy(F.col("auc").desc_nulls_last(), order.asc())
    return results.select(
        "model", "auc", "f1", "precision", "recall", (F.row_number().over(best) == 1).alias("is_best")
    )


def model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    return compare_models(model_training_run(spark, data_dir))


def score_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every clean transfer with boosted trees fitted on the train rows;
    the scored table is written."""
    rows = split_rows(spark, data_dir)
    fitted = _fit(rows, models.boosted_trees())
    scored = models.score(fitted, rows, ["txn_id", "split", "label"])
    return write_table(scored, fresh_path(spark, "scored_transfers"))


def calibrated_alerts(spark: SparkSession, data_dir: str, review_share: float = 0.01) -> DataFrame:
    """Laundering probabilities and alerts for the test rows' boosted-tree scores, half of which calibrate them."""
    scored = boosted_tree_scores(spark, data_dir).withColumn("calibrates", split_hash(F.col("txn_id")) % 100 < 90)
    part = F.when(F.col("calibrates"), "calibration").otherwise("check")
    return calibration.calibrated(scored, "calibrates", review_share).select("txn_id", part.alias("part"), "label", "score", "probability", "alert")


def score_new_transfers(spark: SparkSession, data_dir: str, cutoff: str = "2024-03-22 00:00:00") -> DataFrame:
    """Save a model of the transfers before ``cutoff``, and score those since then with the saved copy."""
    rows = checkpointed(clean_rows(spark, data_dir))
    since = F.col("ts") >= F.lit(cutoff).cast("timestamp_ntz")
    saved = scoring.save_model(rows.where(~since), fresh_path(spark, "transfer_model"))
    return scoring.score_new(spark, saved, rows.where(since))


def model_backtest(spark: SparkSession, data_dir: str, first: datetime.date = datetime.date(2024, 3, 8), weeks: int = 3) -> DataFrame:
    """Boosted trees fitted before each week and tried on it, for ``weeks`` weeks from ``first``."""
    starts = [first + datetime.timedelta(weeks=k) for k in range(weeks)]
    return backtest.backtest(clean_rows(spark, data_dir), starts)


def model_with_graph_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Boosted trees with and without the graph features, on the same split."""
    rows = split_rows(spark, data_dir)
    clean = clean_rows(spark, data_dir, graph_ops.EDGE_INPUT_COLUMNS)
    found = detect(checkpointed(graph_ops.edges(clean)))
    profile = checkpointed(patterns.account_graph_profile(found.edges, found.fan_out, found.fan_in, found.cycles))
    graph_features = patterns.transfer_graph_features(clean, profile)
    graph_features = graph_features.select(
        "txn_id", *(F.col(c).cast("double").alias(c) for c in GRAPH_FEATURE_COLUMNS)
    )
    wide = checkpointed(rows.join(graph_features, "txn_id"))

    def one(entry):
        name, columns = entry
        return checkpointed(metrics.model_metrics(name, _fit_and_score(wide, models.boosted_trees(), columns)))

    variants = (("base", FEATURE_COLUMNS), ("graph", FEATURE_COLUMNS + GRAPH_FEATURE_COLUMNS))
    with ThreadPoolExecutor(max_workers=2) as pool:
        base, with_graph = pool.map(one, variants)
    return base.unionByName(with_graph)


# ---------------------------------------------------------------- DuckDB SQL stating each result

RULE_SCORES_CTE = CLEAN_SQL + """
, s AS (
  SELECT txn_id, is_laundering::DOUBLE AS label,
         0.4 * coalesce(CASE WHEN ts IS NULL THEN NULL WHEN hour(ts) < 6 OR hour(ts) > 22 THEN 1.0::DOUBLE ELSE 0.0::DOUBLE END, 0.0)
       + 0.3 * coalesce(CASE WHEN payment_currency IS NULL OR receiving_currency IS NULL THEN NULL
                             WHEN payment_currency <> receiving_currency THEN 1.0::DOUBLE ELSE 0.0::DOUBLE END, 0.0)
       + 0.3 * coalesce(CASE WHEN payment_format IS NULL THEN NULL
                             WHEN payment_format IN ('Wire', 'Cash', 'Bitcoin') THEN 1.0::DOUBLE ELSE 0.0::DOUBLE END, 0.0) AS score
  FROM clean
)
"""

ROC_AUC_SQL = RULE_SCORES_CTE + """
, r AS (SELECT label, rank() OVER (ORDER BY score) + (count(*) OVER (PARTITION BY score) - 1) / 2.0 AS mid
        FROM s WHERE label IN (0.0, 1.0))
, k AS (SELECT CAST(count_if(label = 1.0) AS BIGINT) AS positives, CAST(count_if(label = 0.0) AS BIGINT) AS negatives,
               sum(CASE WHEN label = 1.0 THEN mid ELSE 0 END) AS rank_sum FROM r)
SELECT positives, negatives,
       CASE WHEN positives = 0 OR negatives = 0 THEN NULL
            ELSE (rank_sum - positives * (positives + 1) / 2.0) / (positives * negatives) END AS auc
FROM k
"""

CLASSIFICATION_METRICS_SQL = RULE_SCORES_CTE + """
, c AS (
  SELECT count(*) FILTER (WHERE label = 1 AND score > 0.5) AS tp,
         count(*) FILTER (WHERE label <> 1 AND score > 0.5) AS fp,
         count(*) FILTER (WHERE label = 1 AND NOT score > 0.5) AS fn,
         count(*) FILTER (WHERE label <> 1 AND NOT score > 0.5) AS tn
  FROM s
)
, p AS (
  SELECT *,
    CASE WHEN tp + fp > 0 THEN tp / (tp + fp) ELSE 0 END AS p1, CASE WHEN tp + fn > 0 THEN tp / (tp + fn) ELSE 0 END AS r1,
    CASE WHEN tn + fn > 0 THEN tn / (tn + fn) ELSE 0 END AS p0, CASE WHEN tn + fp > 0 THEN tn / (tn + fp) ELSE 0 END AS r0
  FROM c
)
SELECT tp, fp, fn, tn, tp / (tp + fp + 1e-9) AS precision, tp / (tp + fn + 1e-9) AS recall,
       (tp + tn) / (tp + fp + fn + tn) AS accuracy,
       ((tp + fn) * CASE WHEN p1 + r1 > 0 THEN 2 * p1 * r1 / (p1 + r1) ELSE 0 END
        + (tn + fp) * CASE WHEN p0 + r0 > 0 THEN 2 * p0 * r0 / (p0 + r0) ELSE 0 END) / (tp + fp + fn + tn) AS f1,
       CASE WHEN p1 + r1 > 0 THEN 2 * p1 * r1 / (p1 + r1) ELSE 0 END AS f1_class1
FROM p
"""

SPLIT_CTE = FEATURES_CTE + """
, mi AS (SELECT *, is_laundering::DOUBLE AS label FROM feat WHERE is_laundering IS NOT NULL)
, hs AS (SELECT *, ('0x' || substr(md5('42:' || txn_id::VARCHAR), 1, 8))::BIGINT AS h FROM mi)
, sp_rows AS (SELECT *, CASE WHEN h % 100 >= 80 THEN 'test' ELSE 'train' END AS split FROM hs)
"""

TRAIN_TEST_SPLIT_SQL = SPLIT_CTE + "SELECT txn_id, label, split FROM sp_rows"

STRATIFIED_SPLIT_SQL = SPLIT_CTE + """
SELECT txn_id, label,
       CASE WHEN row_number() OVER (PARTITION BY label ORDER BY h, txn_id)
                 <= floor(0.2 * count(*) OVER (PARTITION BY label) + 0.5) THEN 'test' ELSE 'train' END AS split
FROM hs
"""

_MEANS = ",\n".join(
    f"  avg(CASE WHEN NOT isnan({c}::DOUBLE) THEN {c}::DOUBLE END) FILTER (WHERE split = 'train') AS m_{c}"
    for c in FEATURE_COLUMNS
)
_FILLED = ",\n".join(
    f"  CASE WHEN {c} IS NULL OR isnan({c}::DOUBLE) THEN m_{c} ELSE {c}::DOUBLE END AS {c}_imp" for c in FEATURE_COLUMNS
)

IMPUTED_CTE = SPLIT_CTE + f"""
, means AS (SELECT
{_MEANS}
FROM sp_rows)
, imputed AS (SELECT txn_id, split,
{_FILLED},
  label
FROM sp_rows, means)
"""

IMPUTED_FEATURES_SQL = IMPUTED_CTE + "SELECT * FROM imputed"

FEATURE_VECTORS_SQL = IMPUTED_CTE + (
    "SELECT txn_id, [" + ", ".join(f"{c}_imp" for c in FEATURE_COLUMNS) + "] AS features, label, split FROM imputed"
)
