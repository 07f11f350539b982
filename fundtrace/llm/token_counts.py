"""Token counts of documents, looked up in the map tasks without a shuffle.

A broadcast table holds the token counts of the pieces that a tokenizer's own
vocabulary lists (frequent by how vocabularies are made, and bounded by the
vocabulary's size).  Pieces outside it are encoded once per worker and cached.
"""

from __future__ import annotations

import os
import sys
from collections.abc import Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from fundtrace.llm.tables import text_table
from fundtrace.llm.tokenizer import PieceTable, read_tokenizer

cloudpickle.register_pickle_by_value(sys.modules[__name__])


def token_counts(docs: DataFrame, tokenizer_file: str, text: str = "text", keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """``keep`` columns of every row with ``n_bytes`` (UTF-8) and ``n_tokens``.

    Counts are those of the tokenizer on the whole text, without begin, end or
    added special tokens.  A null text counts as empty (0 and 0), repeated rows
    each get their own row, and columns outside ``keep`` are not read.
    """
    table = docs.sparkSession.sparkContext.broadcast(PieceTable(read_tokenizer(tokenizer_file), lengths_only=True))
    rows = docs.select(*keep, F.coalesce(F.col(text), F.lit("")).cast("binary").alias("__text"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = table.value
        for batch in batches:
            texts = batch.column(batch.num_columns - 1)
            sizes = pa.array([len(t.as_buffer()) for t in texts], pa.int64())
            tokens = pa.array([pieces.count(t.as_py()) for t in texts], pa.int64())
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], sizes, tokens], [*batch.schema.names[:-1], "n_bytes", "n_tokens"])

    kept = [docs.schema[c] for c in keep]
    return rows.mapInArrow(count, StructType([*kept, StructField("n_bytes", LongType()), StructField("n_tokens", LongType())]))


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a context of 2,048 tokens."""
    docs = text_table(spark, data_dir, "documents", ["doc_id", "text"])
    counts = token_counts(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    return counts.withColumn("over_limit", F.col("n_tokens") > 2048)
