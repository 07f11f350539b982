"""Periodic runs: stretches of a text that repeat the same words over and over.

Squares (a phrase right after itself) are caught online, by blocks of dyadic
length.  Whenever a block of ``B`` words is complete, a catcher starts to watch
for it: each word appended after it completes one more window of ``B`` words,
which is compared with the block while it starts ``B`` to ``2 * B - 1`` words
after it.  So every word advances one comparison per level.  A hit shows a
period, and hits of one period in neighbouring blocks merge into one run, whose
ends are then found word by word.  A run of three or more periods holds such a
block at the level below its period, so none is missed.

The comparisons of a level are one vectorised pass over the words of many texts,
and no row is shuffled.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from fundtrace.llm.words import mix, slices, text_bytes, word_hashes

cloudpickle.register_pickle_by_value(sys.modules[__name__])

_LEFT = np.uint64(0x9FB21C651E98DF25)

RUNS = StructType(
    [
        StructField("n_words", LongType()),
        StructField("runs", ArrayType(StructType([StructField(c, LongType()) for c in ("start", "length", "period")]))),
        StructField("collapsed", StringType()),
    ]
)


def merged_squares(squares: tuple[np.ndarray, np.ndarray], block: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(begin, end, period)`` of the stretches that neighbouring blocks with one period make up."""
    at, period = squares
    order = np.lexsort((at, period))
    at, period = at[order], period[order]
    opens = np.ones(len(at), bool)
    opens[1:] = (period[1:] != period[:-1]) | (at[1:] != at[:-1] + block)
    closes = np.ones(len(at), bool)
    closes[:-1] = opens[1:]
    return at[opens], at[closes] + block, period[opens]


def widened(words: np.ndarray, edge: np.ndarray, period: np.ndarray, step: int) -> np.ndarray:
    """``edge`` moved on by ``step`` (1 or -1) for as long as the words there equal those a period later."""
    edge, moving = edge.copy(), np.arange(len(edge))
    while len(moving):
        at = edge[moving] - (step < 0)
        inside = (at >= 0) & (at + period[moving] < len(words))
        moving, at = moving[inside], at[inside]
        moving = moving[words[at] == words[at + period[moving]]]
        edge[moving] += step
    return edge


def find_runs(words: np.ndarray, longest: int, shortest: int, repeats: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(start, end, period)`` of all runs in ``words``, of at least ``shortest`` words and ``repeats`` (3 or more) periods.

    ``longest`` bounds the length of a run, and so the levels that are needed.
    """
    names, reach, found, block = words, np.zeros(len(words), np.int64), [], 1
    while block * repeats <= longest:
        whole = len(names) // block
        blocks = names[: whole * block].reshape(whole, block)
        later = np.flatnonzero(blocks[1:] == blocks[:-1, :1]) + block
        at = later // block * block - block
        new = reach[at] < later + block  # inside a run of a shorter period, a square repeats what is known
        begin, end, period = merged_squares((at[new], later[new] - at[new]), block)
        long_enough = end - begin + 2 * block - 2 >= np.maximum(shortest - period, (repeats - 1) * period)
        begin, end, period = begin[long_enough], end[long_enough], period[long_enough]
        begin, end = widened(words, begin, period, -1), widened(words, end, period, 1) + period
        kept = end - begin >= np.maximum(shortest, repeats * period)
        if kept.any():
            found.append((begin[kept], end[kept], period[kept]))
            np.maximum.at(reach, begin[kept], end[kept])
            reach = np.maximum.accumulate(reach)
        left, right = names[:-block], names[block:]
        names = mix((left ^ (left >> np.uint64(29))) * _LEFT + right)
        block *= 2
    if not found:
        return tuple(np.zeros(0, np.int64) for _ in range(3))
    start, end, period = (np.concatenate(part) for part in zip(*found))
    order = np.lexsort((period, start))
    return start[order], end[order], period[order]


def collapsed_text(text: bytes, runs: list[tuple[int, int, int]]) -> bytes:
    """The words of ``text`` joined by one space, without those after the first period of a run."""
    words = text.split()
    if runs:
        keep = np.ones(len(words), bool)
        for start, length, period in runs:
            keep[start + period : start + length] = False
        words = [words[i] for i in np.flatnonzero(keep)]
    return b" ".join(words)


def runs_of_texts(texts: pa.Array, shortest: int, repeats: int) -> tuple[np.ndarray, list[list[tuple[int, int, int]]]]:
    """Number of words, and the runs as ``(start, length, period)``, of every text."""
    counts, runs = np.zeros(len(texts), np.int64), [[] for _ in range(len(texts))]
    for low, high in slices(texts):
        hashes, first = word_hashes(*text_bytes(texts.slice(low, high - low)), lower=False)
        counts[low:high] = np.diff(first)
        # A word of its own after each text keeps runs from reaching into the next.
        begins = first[:-1] + np.arange(high - low)
        words = mix(np.arange(len(hashes) + high - low, dtype=np.uint64) + _LEFT)
        words[np.arange(len(hashes)) + np.repeat(np.arange(high - low), np.diff(first))] = hashes
        start, end, period = find_runs(words, int(counts[low:high].max(initial=0)), shortest, repeats)
        rows = np.searchsorted(begins, start, side="right") - 1
        for row, *run in zip(rows.tolist(), (start - begins[rows]).tolist(), (end - start).tolist(), period.tolist()):
            runs[low + row].append(tuple(run))
    return counts, runs


def periodic_runs(docs: DataFrame, text: str = "text", keep: tuple[str, ...] = ("doc_id",), shortest: int = 24, repeats: int = 3) -> DataFrame:
    """``keep`` columns of every row with ``n_words``, ``runs`` and ``collapsed``.

    A run is a stretch of at least ``shortest`` words and ``repeats`` times its
    smallest period (words a period apart are identical) that neither neighbouring
    word extends.  ``runs`` holds ``start`` (word number from 0), ``length`` and
    ``period``, by start, then period.  ``collapsed`` is the text with only the
    first period of each run, its words joined by one space.  Words lie between
    ASCII white space and differ by case.  A null or empty text has no words, no runs and
    an empty ``collapsed``; repeated rows each get a row; columns outside
    ``keep`` are not read.  ``repeats`` must be 3 or more.
    """
    if repeats < 3:
        raise ValueError("runs of fewer than three periods are not found")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fields = pa.struct([(c, pa.int64()) for c in ("start", "length", "period")])
        for batch in batches:
            texts = batch.column(batch.num_columns - 1)
            counts, runs = runs_of_texts(texts, shortest, repeats)
            flat = np.array([run for row in runs for run in row], np.int64).reshape(-1, 3)
            offsets = np.concatenate([[0], np.cumsum([len(row) for row in runs])]).astype(np.int32)
            found = pa.ListArray.from_arrays(pa.array(offsets), pa.StructArray.from_arrays([pa.array(flat[:, k]) for k in range(3)], fields=list(fields)))
            collapsed = pa.array([collapsed_text(t.as_py(), row) for t, row in zip(texts, runs)], pa.binary()).view(pa.string())
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(counts), found, collapsed], [*batch.schema.names[:-1], *RUNS.names])

    rows = docs.select(*keep, F.coalesce(F.col(text), F.lit("")).cast("binary").alias("__text"))
    return rows.mapInArrow(search, StructType([*(docs.schema[c] for c in keep), *RUNS.fields]))


def run_digest(docs: DataFrame) -> DataFrame:
    """Number of runs of every document, the run with most repeats, and digests of all runs and of the collapsed text.

    Among runs with equally many repeats the one that starts first is taken, then
    the one of the smallest period; without runs its columns are null.
    """
    most = F.array_max(
        F.transform("runs", lambda r: F.struct((r["length"] / r["period"]).alias("repeats"), (-r["start"]).alias("before"), (-r["period"]).alias("shorter"), r.alias("run")))
    )["run"]
    lines = F.array_join(F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"].cast("string"), r["length"].cast("string"), r["period"].cast("string")), F.lit("\n"))), "")
    found = periodic_runs(docs).withColumn("most", most)
    return found.select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        *(F.col("most")[c].alias(c) for c in ("start", "length", "period")),
        F.expr("most.length * 1000 div most.period").alias("exponent_milli"),
        F.sha2(lines.cast("binary"), 256).alias("runs_sha256"),
        F.sha2(F.col("collapsed").cast("binary"), 256).alias("collapsed_sha256"),
    )
