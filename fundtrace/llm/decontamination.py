"""Benchmark decontamination by winnowing.

Words are compared without regard to ASCII case.  A *window* is ten consecutive
words of a benchmark item, or the whole item if it has fewer.  To find the
documents that hold a window without comparing every position, both sides are
winnowed: of each ``WINNOW`` neighbouring ``GRAM``-word hashes only the smallest
is kept.  Any ten shared words contain ``WINNOW`` such hashes and therefore share
a kept one, so joining the fingerprints misses nothing.  Documents with a shared
fingerprint are then compared window by window, and each window found marks all
its words.  Items shorter than a window have no such guarantee and are looked up
by their full length.
"""

from __future__ import annotations

import string
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fundtrace.llm.tables import text_table
from fundtrace.session import checkpointed

SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
WINDOW_WORDS = 10
GRAM = 7
WINNOW = WINDOW_WORDS - GRAM + 1

#: Item tables up to this many rows (some tens of MB) go to every executor; larger ones are joined by shuffling.
BROADCAST_ROWS = 1_000_000


def ascii_lower(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def loosely_lower(text: Column) -> Column:
    """Lower case for finding candidates: faster than ``ascii_lower``, it folds more letters, but each
    word by itself.  (Only a capital sigma is lowered by what follows it, hence the replacement.)"""
    return F.replace(F.lower(text), F.lit("ς"), F.lit("σ"))


def words(lowered: Column) -> Column:
    """Runs of ASCII letters, digits and all characters beyond ASCII; an empty array for null."""
    return F.coalesce(F.array_remove(F.split(lowered, SEPARATORS), ""), F.array().cast("array<string>"))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once.  A function over an array's
    elements would compute any expression from outside it anew for each one."""
    return F.transform(F.array(value), body)[0]


def grams(of: Column, size: int) -> Column:
    """Each run of ``size`` neighbouring elements."""
    return let(of, lambda a: F.transform(F.sequence(F.lit(1), F.greatest(F.size(a) - size + 1, F.lit(1))), lambda i: F.slice(a, i, size)))


def hashes_of(of: Column, size: int, hashed: Callable[[Column], Column]) -> Column:
    """``hashed`` of each run of ``size`` elements; none if there are fewer."""
    return F.when(F.size(of) >= size, F.transform(grams(of, size), hashed)).otherwise(F.array().cast("array<bigint>"))


def winnowed(hashes: Column) -> Column:
    """The distinct smallest hashes of all runs of ``WINNOW`` neighbours."""
    return F.array_distinct(hashes_of(hashes, WINNOW, lambda h: F.array_min(h)))


def small(df: DataFrame) -> DataFrame:
    """``df``, marked for broadcasting if its rows are counted to be few."""
    return F.broadcast(df) if df.count() <= BROADCAST_ROWS else df


def item_windows(items: DataFrame) -> DataFrame:
    """``item_id``, ``length`` and ``window`` (its words, joined by spaces) of every distinct window."""
    rows = items.select(F.col("item_id").cast("string").alias("item_id"), words(ascii_lower(F.col("text"))).alias("words")).where(F.size("words") > 0)
    windows = F.when(F.size("words") < WINDOW_WORDS, F.array("words")).otherwise(grams(F.col("words"), WINDOW_WORDS))
    rows = rows.select("item_id", F.explode(windows).alias("window"))
    return rows.select("item_id", F.size("window").alias("length"), F.concat_ws(" ", "window").alias("window")).distinct()


def contamination(docs: DataFrame, items: DataFrame) -> DataFrame:
    """One row per row of ``docs`` (``doc_id``, ``text``) with its words found in windows of ``items`` (``item_id``, ``text``).

    Returns ``doc_id``, ``n_words``, ``n_hit`` (words inside any occurrence of a
    window), ``items`` (ids of the items with such windows, as sorted strings)
    and ``key``, a hash of the id and the text.  Null texts and texts without
    words have no hits; items without words have no windows; repeated rows each
    get a row.
    """
    windows = checkpointed(item_windows(items))
    short = [r[0] for r in windows.where(F.col("length") < WINDOW_WORDS).select("length").distinct().collect()]  # 9 values at most
    key = F.xxhash64("doc_id", "text").alias("key")

    def prints(of: Column) -> Column:
        def all_of(hashes: Column) -> Column:
            whole = [hashes_of(hashes, n, lambda g: F.xxhash64(F.size(g), g)) for n in short]
            return F.concat(let(hashes_of(hashes, GRAM, lambda g: F.xxhash64(g)), winnowed), *whole)

        return let(F.transform(of, lambda w: F.xxhash64(w)), all_of)

    # Candidates may match too much, never too little.
    sought = small(windows.select(F.explode(prints(F.split(loosely_lower(F.col("window")), " "))).alias("print"), F.lit(True).alias("met")).distinct())
    rows = docs.select("doc_id", key, let(words(loosely_lower(F.col("text"))), lambda w: F.struct(F.size(w).cast("long").alias("n"), prints(w).alias("prints"))).alias("found"))
    rows = rows.select("doc_id", "key", F.col("found.n").alias("n_words"), F.explode_outer("found.prints").alias("print"))
    rows = checkpointed(rows.join(sought, "print", "left").groupBy("doc_id", "key", "n_words").agg(F.max("met").alias("met")))

    suspects = rows.where("met").select("key").distinct()
    texts = docs.select(key, "text").join(suspects, "key").dropDuplicates(["key"]).select("key", words(ascii_lower(F.col("text"))).alias("words"))
    texts = checkpointed(texts)  # and so split once
    lengths = F.array(*(F.lit(n) for n in sorted({WINDOW_WORDS, *short})))
    places = texts.select("key", "words", F.explode(lengths).alias("length")).where(F.size("words") >= F.col("length"))
    runs = F.transform(F.sequence(F.lit(1), F.size("words") - F.col("length") + 1), lambda i: F.concat_ws(" ", F.slice("words", i, F.col("length"))))
    places = places.select("key", "length", F.posexplode(runs).alias("at", "window"))
    found = places.join(small(windows), ["length", "window"])
    spans = F.array_sort(F.collect_set(F.struct("at", (F.col("at") + F.col("length")).alias("end"))))
    # Walks the windows in order and adds the words beyond what earlier ones cover.
    covered = F.aggregate(
        "spans",
        F.struct(F.lit(0).alias("upto"), F.lit(0).cast("long").alias("n")),
        lambda a, s: F.struct(F.greatest(a["upto"], s["end"]).alias("upto"), (a["n"] + F.greatest(F.lit(0), s["end"] - F.greatest(a["upto"], s["at"]))).alias("n")),
        lambda a: a["n"],
    )
    found = found.groupBy("key").agg(spans.alias("spans"), F.array_sort(F.collect_set("item_id")).alias("items")).select("key", covered.alias("n_hit"), "items")
    rows = docs.select("doc_id", key).join(rows.dropDuplicates(["key"]).drop("doc_id"), "key") if _repeats(rows, docs) else rows
    nothing = F.array().cast("array<string>")
    return rows.join(found, "key", "left").select("doc_id", "n_words", F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"), F.coalesce("items", nothing).alias("items"), "key")


def _repeats(rows: DataFrame, docs: DataFrame) -> bool:
    """Whether grouping merged rows of ``docs`` that are alike."""
    return rows.count() < docs.count()


def without_benchmark(docs: DataFrame, items: DataFrame) -> DataFrame:
    """The rows of ``docs``, with all their columns, that hold no window of ``items``."""
    hit = contamination(docs.select("doc_id", "text"), items).where("n_hit > 0").select("key").distinct()
    rows = docs.select(F.struct(*docs.columns).alias("row"), F.xxhash64("doc_id", "text").alias("key"))
    return rows.join(hit, "key", "left_anti").select("row.*")


def document_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of every document that occur in benchmark windows, and which items they come from."""
    found = contamination(text_table(spark, data_dir, "documents", ["doc_id", "text"]), text_table(spark, data_dir, "benchmark", ["item_id", "text"]))
    ids = F.sha2(F.concat_ws(",", "items").cast("binary"), 256)
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"), ids.alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))
