"""A transfer model that is saved once and scores new transfers as they arrive.

The model is a folder with everything that scoring needs: the profiles of all
accounts, the codes of the payment formats, and the fitted pipeline with its
imputation means.  New transfers are looked up in it and never enter it, so a
score doesn't depend on what else is scored at the same time.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession

from fundtrace.operators import features, models
from fundtrace.session import checkpointed, write_table


def save_model(history: DataFrame, path: str, classifier=None) -> str:
    """Fit on the clean transfers of ``history`` and save the model in the new folder ``path``.

    ``classifier`` is an unfitted MLlib classifier, boosted trees by default.
    """
    formats = write_table(features.format_dictionary(history), f"{path}/formats")
    senders = write_table(features.sender_profile(history), f"{path}/senders")
    receivers = write_table(features.receiver_profile(history), f"{path}/receivers")
    rows = checkpointed(features.model_input(features.feature_table(history, formats, senders, receivers)))
    models.fit(rows, classifier or models.boosted_trees()).write().save(f"{path}/classifier")
    return path


def score_new(spark: SparkSession, path: str, transfers: DataFrame) -> DataFrame:
    """Score clean ``transfers`` with the model saved in ``path``.

    ``from_tx_count``, ``to_tx_count`` and ``payment_format_idx`` show what the
    model knows of a transfer's accounts and format; they are null for those it
    has never seen, and the model then takes its means.
    """
    formats, senders, receivers = (spark.read.parquet(f"{path}/{name}") for name in ("formats", "senders", "receivers"))
    rows = features.model_input(features.feature_table(transfers, formats, senders, receivers))
    known = ["from_tx_count", "to_tx_count", "payment_format_idx"]
    scored = models.score(PipelineModel.load(f"{path}/classifier"), rows, ["txn_id", *known, "label"])
    return scored.withColumns({c: scored[c].cast("long") for c in known[:2]})
