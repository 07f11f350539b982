"""Quality classifier: regularised quadratic discriminant analysis over document statistics.

Every text is reduced to a few transformed statistics (length, shares of
capitals, digits and punctuation, word lengths, repetition).  Each class gets a
mean and a covariance that is shrunk towards the pooled variances, so that
small or degenerate classes stay invertible.  A document's score is the
posterior probability of class 1: the difference of two Gaussian log-densities,
whose Mahalanobis terms use Cholesky factors computed once.

Fitting needs only sums of products per class, which Spark aggregates over all
labelled rows; the driver sees one row of sums per class.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StructField, StructType

from fundtrace.llm.tables import text_table
from fundtrace.llm.words import slices, text_bytes, word_hashes
from fundtrace.session import checkpointed

cloudpickle.register_pickle_by_value(sys.modules[__name__])

STATISTICS = ("characters", "distinct_words", "repeated_neighbours", "capitals", "digits", "punctuation", "word_length")

#: Every share is taken as if so much usual prose stood before the text, which steadies the shares of short texts.
USUAL_CHARACTERS, USUAL_WORDS = 60, 12


def statistics_of(texts: pa.Array) -> np.ndarray:
    """One row of transformed statistics per text; an empty text has zero counts and shares."""
    out = np.zeros((len(texts), len(STATISTICS)))
    for start, stop in slices(texts):
        data, bounds = text_bytes(texts.slice(start, stop - start))

        def count(mask: np.ndarray) -> np.ndarray:
            return np.diff(np.concatenate([[0], np.cumsum(mask, dtype=np.int64)])[bounds]).astype(float)

        characters = count((data & 0xC0) != 0x80)
        capitals, digits = count((data >= 65) & (data <= 90)), count((data >= 48) & (data <= 57))
        letters = count((data | 32 >= 97) & (data | 32 <= 122) | (data >= 192))
        spaces = count((data == 32) | (data >= 9) & (data <= 13))
        hashes, first = word_hashes(data, bounds)
        words = np.diff(first).astype(float)
        rows = np.repeat(np.arange(stop - start), np.diff(first))
        order = np.lexsort((hashes, rows))
        new = np.ones(len(order), bool)
        new[1:] = (hashes[order][1:] != hashes[order][:-1]) | (rows[order][1:] != rows[order][:-1])
        distinct = np.bincount(rows[order][new], minlength=stop - start)
        again = np.zeros(len(rows), bool)
        again[1:] = (hashes[1:] == hashes[:-1]) & (rows[1:] == rows[:-1])
        share = lambda part, usual, of, weight: np.log((part + usual * weight) / (of + weight) + 0.01)
        punctuation = np.maximum(characters - letters - digits - spaces, 0)
        out[start:stop] = np.stack(
            [
                np.log1p(characters),
                np.log((distinct + USUAL_WORDS) / (words + USUAL_WORDS)),
                share(np.bincount(rows[again], minlength=stop - start), 0.01, words, USUAL_WORDS),
                share(capitals, 0.015, characters, USUAL_CHARACTERS),
                share(digits, 0.001, characters, USUAL_CHARACTERS),
                share(punctuation, 0.025, characters, USUAL_CHARACTERS),
                np.log((characters - spaces + 5 * USUAL_WORDS) / (words + USUAL_WORDS)),
            ],
            axis=1,
        )
    return out


def document_statistics(docs: DataFrame, text: str = "text", keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """``keep`` columns of every row with ``statistics``, in the order of ``STATISTICS``.  A null text counts as empty."""

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = statistics_of(batch.column(batch.num_columns - 1))
            offsets = pa.array(np.arange(len(values) + 1, dtype=np.int32) * values.shape[1], pa.int32())
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.ListArray.from_arrays(offsets, pa.array(values.ravel()))], [*batch.schema.names[:-1], "statistics"])

    rows = docs.select(*keep, F.coalesce(F.col(text), F.lit("")).cast("binary").alias("__text"))
    return rows.mapInArrow(describe, StructType([*(docs.schema[c] for c in keep), StructField("statistics", ArrayType(DoubleType()))]))


@dataclass(frozen=True)
class QuadraticDiscriminant:
    """Means, inverse Cholesky factors and log-weights of class 0 and class 1."""

    means: tuple[np.ndarray, ...]
    whiteners: tuple[np.ndarray, ...]
    offsets: tuple[float, ...]

    def log_density(self, statistics: Column, label: int) -> Column:
        centred = [statistics[j] - float(m) for j, m in enumerate(self.means[label])]
        total = F.lit(self.offsets[label])
        for i, row in enumerate(self.whiteners[label]):
            along = sum((centred[j] * float(row[j]) for j in range(1, i + 1)), centred[0] * float(row[0]))
            total = total - along * along * 0.5
        return total

    def score(self, statistics: Column) -> Column:
        """Probability of class 1."""
        difference = self.log_density(statistics, 0) - self.log_density(statistics, 1)
        return F.lit(1.0) / (F.lit(1.0) + F.exp(F.least(difference, F.lit(700.0))))


@dataclass(frozen=True)
class ConstantScore:
    """Stands in where one class has no labelled rows: the smoothed share of class 1."""

    value: float

    def score(self, statistics: Column) -> Column:
        return F.lit(self.value)


def fit(labelled: DataFrame, shrinkage: float = 0.1) -> QuadraticDiscriminant | ConstantScore:
    """Fit on ``statistics`` and ``label`` (0 or 1; rows with any other label are left out).

    ``shrinkage`` is the weight of the pooled within-class variances in each class covariance.
    """
    d = len(STATISTICS)
    x = F.col("statistics")
    sums = [F.sum(x[i]).alias(f"s{i}") for i in range(d)]
    products = [F.sum(x[i] * x[j]).alias(f"p{i}_{j}") for i in range(d) for j in range(i + 1)]
    rows = labelled.where(F.col("label").isin(0, 1)).groupBy("label").agg(F.count(F.lit(1)).alias("n"), *sums, *products).collect()
    by_label = {int(r["label"]): r for r in rows}
    counts = [by_label[c]["n"] if c in by_label else 0 for c in (0, 1)]
    if not all(counts):
        return ConstantScore((counts[1] + 1) / (sum(counts) + 2))
    means, scatters = [], []
    for c in (0, 1):
        r = by_label[c]
        mean = np.array([r[f"s{i}"] for i in range(d)]) / r["n"]
        second = np.array([[r[f"p{max(i, j)}_{min(i, j)}"] for j in range(d)] for i in range(d)]) / r["n"]
        means.append(mean)
        scatters.append(second - np.outer(mean, mean))
    pooled = np.diag(sum(n * np.diag(s) for n, s in zip(counts, scatters)) / sum(counts) + 1e-4)
    whiteners, offsets = [], []
    for n, scatter in zip(counts, scatters):
        factor = np.linalg.cholesky((1 - shrinkage) * scatter + shrinkage * pooled)
        whiteners.append(np.linalg.inv(factor))
        offsets.append(math.log(n / sum(counts)) - float(np.log(np.diag(factor)).sum()))
    return QuadraticDiscriminant(tuple(means), tuple(whiteners), tuple(offsets))


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept from training: a fixed quarter of the ids."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2, F.lit(False))


def learn_quality(statistics: DataFrame, labels: DataFrame) -> QuadraticDiscriminant | ConstantScore:
    """Fit on the rows of ``labels`` (``doc_id``, ``quality``) that are not held out."""
    training = labels.where(~held_out(F.col("doc_id"))).select("doc_id", F.col("quality").alias("label"))
    return fit(statistics.join(training, "doc_id"))


def quality_scores(docs: DataFrame, labels: DataFrame, threshold: float = 0.7) -> DataFrame:
    """``doc_id``, ``held_out``, ``score`` and ``predicted`` of every row of ``docs``.

    Learns ``quality`` from the rows of ``labels`` that are not held out.  Only
    the text enters a score.  Null and empty texts are scored like any other;
    repeated rows each get a row; without labels of both classes every score is
    the smoothed share of class 1.
    """
    rows = checkpointed(document_statistics(docs))
    score = learn_quality(rows, labels).score(F.col("statistics"))
    return rows.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), score.alias("score")).withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def of_good_quality(docs: DataFrame, labels: DataFrame, threshold: float = 0.7) -> DataFrame:
    """The rows of ``docs``, with all their columns, that score at least ``threshold``."""
    model = learn_quality(document_statistics(docs), labels)
    rows = document_statistics(docs.select(F.struct(*docs.columns).alias("row"), "text"), keep=("row",))
    return rows.where(model.score(F.col("statistics")) >= threshold).select("row.*")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document, learned from the labelled ones outside the held-out quarter."""
    docs = text_table(spark, data_dir, "documents", ["doc_id", "text"])
    return quality_scores(docs, text_table(spark, data_dir, "labels", ["doc_id", "quality"]))
