"""Train/test splits, train-mean imputation, vectors and the two tree
ensembles, each fitted as one MLlib pipeline on the training rows."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassifier, RandomForestClassifier
from pyspark.ml.feature import Imputer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundtrace.functions.columns import split_hash
from fundtrace.operators.order_stats import rows_at_ranks
from fundtrace.schemas import FEATURE_COLUMNS
from fundtrace.session import checkpointed

# Training reads its rows again and again, in tasks of about this many.
TASK_ROWS = 250_000
TEST_SHARE = 0.2
SEED = 42


def hash_split(rows: DataFrame, seed: int = SEED, test_percent: int = 80) -> DataFrame:
    """``split`` = 'test' when md5-hash(txn_id) mod 100 >= ``test_percent``."""
    h = split_hash(F.col("txn_id"), seed) % 100
    return rows.withColumn("split", F.when(h >= test_percent, "test").otherwise("train"))


def random_split(rows: DataFrame, seed: int = SEED, test_share: float = TEST_SHARE) -> DataFrame:
    """Each row goes to test with probability ``test_share``; not stratified.

    The draw depends on partitioning, so the result is checkpointed once and
    every later use sees the same assignment.
    """
    draw = F.rand(seed)
    return checkpointed(rows.withColumn("split", F.when(draw < test_share, "test").otherwise("train")))


def stratified_split(rows: DataFrame, seed: int = SEED, test_share: float = TEST_SHARE) -> DataFrame:
    """Within each label class of n rows, exactly floor(share * n + 0.5) rows
    are test: those with the smallest md5 hash, ties by smaller txn_id.

    The cut-off per class is found with exact order statistics, so no class
    is ever sorted in a single task.
    """
    keyed = rows.withColumn("_h", split_hash(F.col("txn_id"), seed))
    sizes = keyed.groupBy("label").agg(F.count(F.lit(1)).alias("n"))
    wanted = sizes.select("label", (F.floor(F.lit(test_share) * F.col("n") + 0.5) - 1).cast("long").alias("rank")).where(
        F.col("rank") >= 0
    )
    cut = rows_at_ranks(keyed.select("label", "_h", "txn_id"), "label", ["_h", "txn_id"], wanted, test_share)
    cut = cut.select("label", F.col("_h").alias("cut_h"), F.col("txn_id").alias("cut_id"))
    marked = keyed.join(F.broadcast(cut), "label", "left")
    is_test = F.col("cut_h").isNotNull() & (
        (F.col("_h") < F.col("cut_h")) | ((F.col("_h") == F.col("cut_h")) & (F.col("txn_id") <= F.col("cut_id")))
    )
    return marked.withColumn("split", F.when(is_test, "test").otherwise("train")).drop("_h", "cut_h", "cut_id")


def imputed_name(feature: str) -> str:
    return f"{feature}_imp"


def imputer(columns: list[str]) -> Imputer:
    """Mean imputation of null and NaN values, fitted on the rows it is fitted on."""
    return Imputer(strategy="mean", inputCols=columns, outputCols=[imputed_name(c) for c in columns])


def assembler(columns: list[str]) -> VectorAssembler:
    return VectorAssembler(inputCols=[imputed_name(c) for c in columns], outputCol="features", handleInvalid="error")


def impute(rows: DataFrame, columns: list[str] = FEATURE_COLUMNS) -> DataFrame:
    """Fill missing values with each feature's mean over the train rows only."""
    model = imputer(columns).fit(rows.where(F.col("split") == "train"))
    return model.transform(rows)


def feature_vectors(imputed: DataFrame, columns: list[str] = FEATURE_COLUMNS) -> DataFrame:
    """The imputed features packed in fixed order, shown as an array."""
    packed = assembler(columns).transform(imputed)
    return packed.select("txn_id", vector_to_array("features").alias("features"), "label", "split")


def random_forest() -> RandomForestClassifier:
    return RandomForestClassifier(
        labelCol="label", featuresCol="features", numTrees=100, maxDepth=6, seed=SEED,
        impurity="gini", bootstrap=True, featureSubsetStrategy="auto", maxBins=32, subsamplingRate=1.0,
    )


def boosted_trees() -> GBTClassifier:
    return GBTClassifier(
        labelCol="label", featuresCol="features", maxIter=50, maxDepth=5, seed=SEED,
        lossType="logistic", stepSize=0.1, maxBins=32, subsamplingRate=1.0,
    )


def in_tasks(train: DataFrame) -> DataFrame:
    """``train``, dealt into tasks of about ``TASK_ROWS`` rows if it has more than that.

    The classifiers keep the partitions of the rows they are given, which may be few and large.
    """
    n = train.count()
    if n <= TASK_ROWS:
        return train
    return train.repartition(max(-(-n // TASK_ROWS), train.sparkSession.sparkContext.defaultParallelism), "txn_id")


def fit(train: DataFrame, classifier, columns: list[str] = FEATURE_COLUMNS) -> PipelineModel:
    """Fit imputation, assembly and the classifier together on the train rows.

    These are kept on disk meanwhile, as the classifier needs the memory for its own form of them.
    """
    pipeline = Pipeline(stages=[imputer(columns), assembler(columns), classifier])
    kept = in_tasks(train.select("txn_id", *columns, "label")).persist(StorageLevel.DISK_ONLY)
    try:
        return pipeline.fit(kept)
    finally:
        kept.unpersist()


def score(model: PipelineModel, rows: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Laundering probability and 0/1 prediction (score > 0.5) per row."""
    keep = keep or ["txn_id", "label"]
    scored = model.transform(rows).select(*keep, vector_to_array("probability")[1].alias("score"))
    return scored.withColumn("prediction", (F.col("score") > 0.5).cast("double"))
