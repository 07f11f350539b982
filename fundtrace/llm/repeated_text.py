"""Removal of long byte strings that occur more than once in a corpus.

A byte goes if it lies in a string of ``LENGTH`` bytes that also starts anywhere
else.  That asks which text suffixes share their first ``LENGTH`` bytes, which
is what a suffix array answers.  Here the suffixes are never sorted as a whole:

1. A cover of the texts is sampled: of the hashes of all short grams in a
   string, the smallest marks its cover point.  Equal strings have their cover
   point at the same place, and about one position in eighty is one.
2. Suffixes fall into buckets by their cover point's gram.  Buckets with a
   single cover point hold no repeats and are dropped.
3. Each bucket is sorted by itself.  Neighbouring suffixes of one cover point
   move as one run: runs with equal bytes are ties that the cover's hashes
   resolve without looking at single suffixes.  Only the suffixes of runs that
   differ are sorted one by one.

A bucket is sorted by Spark and read as a stream, so memory does not follow its
size.  Strings are compared by 64-bit hashes over all their bytes.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundtrace.llm.tables import text_table
from fundtrace.llm.words import mix, slices, text_bytes
from fundtrace.session import fresh_path, write_table

cloudpickle.register_pickle_by_value(sys.modules[__name__])

LENGTH = 200
GRAM = 40
CHUNK = 1 << 21

_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_BASE, -1, 1 << 64)


def powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


class Chunk:
    """Hashes of all strings within some consecutive bytes."""

    def __init__(self, data: np.ndarray):
        values = mix(np.arange(256, dtype=np.uint64) + np.uint64(77))[data]
        self.sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(values * powers(_BASE, len(data)), dtype=np.uint64)])
        self.back = powers(_INVERSE, len(data) + 1)

    def hashes(self, start: np.ndarray | slice, end: np.ndarray | slice) -> np.ndarray:
        return mix((self.sums[end] - self.sums[start]) * self.back[start])


def cover_runs(texts: pa.Array) -> Iterator[tuple[np.ndarray, ...]]:
    """``row, first, last, point, run`` of each run of string starts with one cover point:
    the hash of the point's gram, and that of all the run's bytes and the point's place in them."""
    for top, stop in slices(texts, CHUNK):
        data, bounds = text_bytes(texts.slice(top, stop - top))
        for low in range(0, max(len(data) - LENGTH + 1, 0), CHUNK):
            part = data[low : low + CHUNK + LENGTH - 1]
            count = len(part) - LENGTH + 1
            chunk = Chunk(part)
            grams = chunk.hashes(slice(0, len(part) - GRAM + 1), slice(GRAM, None))
            least = (grams >> np.uint64(22) << np.uint64(22)) | np.arange(len(grams), dtype=np.uint64)
            width, span = 1, LENGTH - GRAM + 1
            while 2 * width <= span:
                least = np.minimum(least[:-width], least[width:])
                width *= 2
            least = np.minimum(least[:count], least[span - width : span - width + count])
            point = (least & np.uint64((1 << 22) - 1)).astype(np.int64)
            row = np.searchsorted(bounds, low + np.arange(count), side="right") - 1
            inside = low + np.arange(count) + LENGTH <= bounds[row + 1]
            edge = np.flatnonzero(np.concatenate([[True], (point[1:] != point[:-1]) | (row[1:] != row[:-1]) | (inside[1:] != inside[:-1])]))
            first, last = edge, np.append(edge[1:], count) - 1
            first, last = first[inside[edge]], last[inside[edge]]
            at = point[first]
            run = mix(chunk.hashes(first, last + LENGTH) ^ (at - first).astype(np.uint64))
            yield top + row[first], low + first - bounds[row[first]], low + last - bounds[row[first]], grams[at].view(np.int64), run.view(np.int64)


def repeats_in_order(batches: Iterator[pa.RecordBatch], keys: int) -> Iterator[tuple[pa.RecordBatch, list[np.ndarray]]]:
    """Sorted rows, each with a flag per prefix of the ``keys`` leading columns:
    whether another row has the same.  The last row waits for the next batch."""
    held, before = None, None
    for batch in batches:
        if not batch.num_rows:
            continue
        if held is not None:
            batch = pa.Table.from_batches([held, batch]).combine_chunks().to_batches()[0]
        columns = [batch.column(k).to_numpy() for k in range(keys)]
        same, flags = np.ones(batch.num_rows - 1, bool), []
        for k, column in enumerate(columns):
            same = same & (column[1:] == column[:-1])
            flags.append(np.concatenate([[before is not None and before[: k + 1] == [c[0] for c in columns[: k + 1]]], same]) | np.concatenate([same, [False]]))
        if batch.num_rows > 1:
            yield batch.slice(0, batch.num_rows - 1), [f[:-1] for f in flags]
            before = [c[-2] for c in columns]
        held = batch.slice(batch.num_rows - 1)
    if held is not None:
        yield held, [np.array([before is not None and before[: k + 1] == [held.column(i)[0].as_py() for i in range(k + 1)]]) for k in range(keys)]


def repeated_starts(docs: DataFrame) -> DataFrame:
    """``id, tie, places`` of every text with strings that also start elsewhere:
    ``places`` are ranges of their starts.  ``docs`` has ``id``, ``tie`` and binary ``text``."""
    id_type = docs.schema["id"].dataType.simpleString()

    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, first, last, point, run in cover_runs(batch.column(2)):
                keys = [batch.column(k).take(pa.array(row)) for k in (0, 1)]
                yield pa.RecordBatch.from_arrays([pa.array(point), pa.array(run), *keys, pa.array(first.astype(np.int32)), pa.array(last.astype(np.int32))], ["point", "run", "id", "tie", "first", "last"])

    def bucketed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """``tied`` runs are repeated as a whole.  ``open`` ones go on to be sorted by
        suffix: those that tie with none, and one of each tie where the bucket has such."""
        for batch, (shared, tied) in repeats_in_order(batches, 2):
            point, run = batch.column(0).to_numpy(), batch.column(1).to_numpy()
            alone = np.concatenate([[0], np.cumsum(shared & ~tied)])
            left, right = np.searchsorted(point, point), np.searchsorted(point, point, side="right")
            unsure = (left == 0) | (right == len(point))  # the bucket may go on in another batch
            leads = np.concatenate([[True], (point[1:] != point[:-1]) | (run[1:] != run[:-1])])
            open_ = ~tied | leads & (unsure | (alone[right] > alone[left]))
            keep = pa.array(shared)
            yield pa.RecordBatch.from_arrays([*(batch.column(k).filter(keep) for k in range(2, 6)), pa.array(tied[shared]), pa.array(open_[shared])], ["id", "tie", "first", "last", "tied", "open"])

    place = f"id {id_type}, tie bigint, first int, last int"
    found = docs.select("id", "tie", "text").mapInArrow(runs, f"point bigint, run bigint, {place}").repartition("point").sortWithinPartitions("point", "run")
    found = write_table(found.mapInArrow(bucketed, f"{place}, tied boolean, open boolean"), fresh_path(docs.sparkSession, "cover-runs"))

    def suffixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in np.flatnonzero(batch.column(3).is_valid().to_numpy(zero_copy_only=False)).tolist():
                data = np.frombuffer(batch.column(2)[row].as_buffer(), np.uint8)
                spans = sorted((p["first"], p["last"]) for p in batch.column(3)[row].as_py())
                at = 0
                while at < len(spans):
                    stop = at + 1
                    while stop < len(spans) and spans[stop][1] - spans[at][0] < CHUNK:
                        stop += 1
                    low = spans[at][0]
                    starts = np.unique(np.concatenate([np.arange(a, b + 1) for a, b in spans[at:stop]])) - low
                    hashes = Chunk(data[low : spans[stop - 1][1] + LENGTH]).hashes(starts, starts + LENGTH)
                    keys = [batch.column(k).take(pa.array(np.full(len(starts), row))) for k in (0, 1)]
                    yield pa.RecordBatch.from_arrays([pa.array(hashes.view(np.int64)), *keys, pa.array((starts + low).astype(np.int32))], ["suffix", "id", "tie", "first"])
                    at = stop

    def again(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, (repeated,) in repeats_in_order(batches, 1):
            yield pa.RecordBatch.from_arrays([c.filter(pa.array(repeated)) for c in batch.columns[1:]], ["id", "tie", "first"])

    open_runs = found.where("open").groupBy("id", "tie").agg(F.collect_list(F.struct("first", "last")).alias("places"))
    # A left join, like the one that removes the repeats later, so that both use one shuffle of the texts.
    rows = docs.join(open_runs, ["id", "tie"], "left").select("id", "tie", "text", "places").mapInArrow(suffixes, f"suffix bigint, id {id_type}, tie bigint, first int")
    single = rows.repartition("suffix").sortWithinPartitions("suffix").mapInArrow(again, f"id {id_type}, tie bigint, first int")
    ranges = found.where("tied").select("id", "tie", "first", "last").unionByName(single.select("id", "tie", "first", F.col("first").alias("last")))
    return ranges.groupBy("id", "tie").agg(F.collect_list(F.struct("first", "last")).alias("places"))


def without_repeats(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` and ``kept`` (the bytes left) of every row of ``docs`` (``doc_id``, ``text``).

    Texts are UTF-8 bytes, null is empty, and no string runs from one text into
    another.  Repeated rows count as occurrences of each other, so all their
    strings go.  A row without an id is left whole.
    """
    docs = docs.select(F.col("doc_id").alias("id"), F.coalesce("text", F.lit("")).cast("binary").alias("text")).select("id", F.xxhash64("text").alias("tie"), "text")
    id_type = docs.schema["id"].dataType.simpleString()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for text, places in zip(batch.column(1), batch.column(2)):
                data = np.frombuffer(text.as_buffer(), np.uint8)
                change = np.zeros(len(data) + 1, np.int32)
                if places.is_valid and len(places):
                    np.add.at(change, places.values.field("first").to_numpy(), 1)
                    np.add.at(change, places.values.field("last").to_numpy() + LENGTH, -1)
                gone = np.cumsum(change[:-1]) > 0
                out.append((len(data), int(gone.sum()), int(gone[:1].sum() + (gone[1:] & ~gone[:-1]).sum()), data[~gone].tobytes()))
            kinds = (pa.int64(), pa.int64(), pa.int64(), pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column(0), *(pa.array([o[k] for o in out], kind) for k, kind in enumerate(kinds))], ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    joined = docs.join(repeated_starts(docs), ["id", "tie"], "left").select("id", "text", "places")
    return joined.mapInArrow(cut, f"doc_id {id_type}, n_bytes bigint, n_removed bigint, n_spans bigint, kept binary")


def document_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes of every document in strings of 200 bytes that occur more than once, and a digest of the rest."""
    found = without_repeats(text_table(spark, data_dir, "documents", ["doc_id", "text"]))
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
