"""From a table of documents to token files for training, in five stages.

``documents`` has the columns doc_id, text, lang, source and n_chars.  Every stage
takes what its predecessor kept; all but the last return the same columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fundtrace.llm import decontamination, jaccard, mixing, quality, token_files
from fundtrace.llm.tables import text_table
from fundtrace.session import fresh_path, write_table
from fundtrace.sources.feed import data_table


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects."""
    return quality.of_good_quality(docs, text_table(spark, sf_dir, "labels", ["doc_id", "quality"]))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group that near copies link."""
    return jaccard.one_of_each_group(docs)


def drop_benchmark_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that hold passages of benchmark items."""
    return decontamination.without_benchmark(docs, text_table(spark, sf_dir, "benchmark", ["item_id", "text"]))


def mix_the_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents until each source has its share."""
    return mixing.mixed_documents(docs)


def write_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write the token files, and return where each document lies in them."""
    return token_files.token_file_digest(docs)


STAGES = [
    ("quality classifier", keep_good_documents),
    ("n-gram Jaccard join", drop_near_copies),
    ("benchmark decontamination", drop_benchmark_documents),
    ("source mix", mix_the_sources),
    ("token files", write_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder."""
    docs = spark.read.parquet(data_table(sf_dir, "documents"))
    for name, stage in STAGES:
        docs = write_table(stage(spark, docs, sf_dir), fresh_path(spark, name.lower().replace(" ", "-")))
    return docs
