"""Token ids of a corpus in files of compressed byte planes, and their reader.

Ids are laid end to end in document order and cut into blocks of a fixed number
of ids.  A block is transposed into four planes, one for each byte of its
little-endian 32-bit ids, and every plane is compressed with zstandard: the
high bytes of a vocabulary vary little, so their planes shrink to almost
nothing.  Blocks are rows of a Parquet table, which any store that Spark reaches
can hold.  Columns of that table:

- ``shard``, ``first``, ``n_ids``: the block's place.  Shards follow one another
  in document order; ``first`` counts ids from the start of the shard.
- ``docs``: the chunk index, one entry for each document with ids in the block:
  its id, its number within the shard, the range of its ids in the block, and
  whether the block holds all of them.
- ``planes``: the four compressed planes.

The index can be read without the planes.
"""

from __future__ import annotations

import os
import sys
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext, cloudpickle
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fundtrace.llm.tables import text_table
from fundtrace.llm.tokenizer import PieceTable, read_tokenizer
from fundtrace.session import fresh_path

cloudpickle.register_pickle_by_value(sys.modules[__name__])

BLOCK_IDS = 1 << 16


def to_planes(ids: bytes) -> list[bytes]:
    """The byte planes of little-endian 32-bit ids, each compressed."""
    packer = zstandard.ZstdCompressor(level=3)
    return [packer.compress(plane.tobytes()) for plane in np.frombuffer(ids, np.uint8).reshape(-1, 4).T]


def from_planes(planes: list[bytes]) -> bytes:
    """The ids that ``to_planes`` was given."""
    opener = zstandard.ZstdDecompressor()
    return np.stack([np.frombuffer(opener.decompress(plane), np.uint8) for plane in planes], axis=1).tobytes()


def write_token_files(docs: DataFrame, path: str, tokenizer_file: str, end_id: int, block_ids: int = BLOCK_IDS, id_column: str = "doc_id", text: str = "text") -> None:
    """Encode every whole text, append ``end_id`` to each, and write the ids to ``path`` in ascending order of ``id_column``.

    A null text is empty and yields only the end id.  Rows that share an id
    follow one another, ordered by their texts' hashes; a null id comes first.
    Other columns are not read.  An empty table writes an empty table of blocks.
    """
    table = docs.sparkSession.sparkContext.broadcast(PieceTable(read_tokenizer(tokenizer_file), lengths_only=False))
    end = np.array([end_id], "<u4").tobytes()
    rows = docs.select(F.col(id_column).alias("id"), F.coalesce(F.col(text), F.lit("")).cast("binary").alias("text")).withColumn("tie", F.xxhash64("text"))
    rows = rows.repartitionByRange("id", "tie").sortWithinPartitions("id", "tie").select("id", "text")
    id_type = docs.schema[id_column].dataType.simpleString()

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces, shard = table.value, TaskContext.get().partitionId()
        waiting, held, first, entries, number = [], 0, 0, [], 0

        def block() -> pa.RecordBatch:
            row = {"shard": shard, "first": first, "n_ids": held, "docs": entries, "planes": to_planes(b"".join(waiting))}
            return pa.RecordBatch.from_pylist([row], schema)

        for batch in batches:
            kind = pa.struct([("id", batch.schema.field(0).type), ("number", pa.int64()), ("begin", pa.int32()), ("end", pa.int32()), ("whole", pa.bool_())])
            schema = pa.schema([("shard", pa.int32()), ("first", pa.int64()), ("n_ids", pa.int32()), ("docs", pa.list_(kind)), ("planes", pa.list_(pa.binary()))])
            for doc, body in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = pieces.ids(body.as_py()) + end
                total, done = len(ids) // 4, 0
                while done < total:
                    take = min(block_ids - held, total - done)
                    waiting.append(ids[4 * done : 4 * (done + take)])
                    entries.append({"id": doc, "number": number, "begin": held, "end": held + take, "whole": take == total})
                    held, done = held + take, done + take
                    if held == block_ids:
                        yield block()
                        waiting, first, held, entries = [], first + held, 0, []
                number += 1
        if held:
            yield block()

    index = f"array<struct<id:{id_type},number:bigint,begin:int,end:int,whole:boolean>>"
    rows.mapInArrow(blocks, f"shard int, first bigint, n_ids int, docs {index}, planes array<binary>").write.option("compression", "uncompressed").parquet(path)


def read_token_files(spark: SparkSession, path: str, with_ids: bool = True) -> DataFrame:
    """One row per document, from the files alone: ``id``, ``start`` (ids of all
    documents before it), ``n_tokens``, ``ids_crc32`` and, if asked for, ``ids``
    (little-endian unsigned 32-bit integers)."""
    blocks = spark.read.parquet(path)
    id_type = blocks.schema["docs"].dataType.elementType["id"].dataType.simpleString()

    def parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard, first, docs, planes in zip(*(column.to_pylist() for column in batch.columns)):
                ids = from_planes(planes)
                pieces = [ids[4 * d["begin"] : 4 * d["end"]] for d in docs]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array([shard] * len(docs), pa.int32()),
                        pa.array([d["number"] for d in docs], pa.int64()),
                        pa.array([d["id"] for d in docs], batch.schema.field("docs").type.value_type.field("id").type),
                        pa.array([first + d["begin"] for d in docs], pa.int64()),
                        pa.array([d["end"] - d["begin"] for d in docs], pa.int64()),
                        pa.array([zlib.crc32(p) if d["whole"] else None for d, p in zip(docs, pieces)], pa.int64()),
                        pa.array([p if with_ids or not d["whole"] else None for d, p in zip(docs, pieces)], pa.binary()),
                    ],
                    ["shard", "number", "id", "at", "n", "crc", "part"],
                )

    found = blocks.select("shard", "first", "docs", "planes").mapInArrow(parts, f"shard int, number bigint, id {id_type}, at bigint, n bigint, crc bigint, part binary")
    joined = F.unhex(F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("at", "part"))), lambda p: F.hex(p["part"])), ""))
    whole = found.groupBy("shard", "number", "id").agg(F.min("at").alias("at"), F.sum("n").alias("n_tokens"), F.max("crc").alias("crc"), joined.alias("ids"))
    shards = blocks.groupBy("shard").agg(F.sum("n_ids").alias("size"))
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    starts = shards.select("shard", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("before"))
    rows = whole.join(starts, "shard").select("id", (F.col("before") + F.col("at")).alias("start"), "n_tokens", F.coalesce("crc", F.crc32("ids")).alias("ids_crc32"), "ids")
    return rows if with_ids else rows.drop("ids")


def token_file_digest(docs: DataFrame) -> DataFrame:
    """Write ``docs`` as token files in the job folder, read them back and return each document's place and checksum."""
    spark = docs.sparkSession
    path = fresh_path(spark, "token-files")
    write_token_files(docs, path, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), end_id=2)
    return read_token_files(spark, path, with_ids=False).withColumnRenamed("id", "doc_id")


def corpus_token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token files of all documents: where each document's ids start, how many they are, and their CRC-32."""
    return token_file_digest(text_table(spark, data_dir, "documents", ["doc_id", "text"]))
