"""Document fingerprints by one-permutation MinHash.

Every five-word shingle of a text is hashed once.  The top bits of a hash pick
one of ``BINS`` bins, and each bin keeps its smallest hash.  An empty bin takes
the value of the first filled bin in an order of its own (optimal
densification), so short texts stay comparable.  A fingerprint stores the low
eight bits of each bin.  The likeness of two fingerprints is the share of equal
bins, corrected for bins that agree by chance; it estimates the Jaccard
similarity of the shingle sets.

All steps are DataFrame functions on the row that holds the text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fundtrace.llm.decontamination import let
from fundtrace.llm.tables import text_table

BINS = 128
SHINGLE = 5
BUCKET_ROWS = 2_000
MOST_BUCKETS = 4_096

#: Shifts a hash to its bin, from -BINS / 2 to BINS / 2 - 1 in the order of the hashes.
_BIN_SHIFT = 64 - (BINS - 1).bit_length()


def bins_of(text: Column) -> Column:
    """The ``BINS`` stored values of a text, each from 0 to 255; an empty array if it has no words."""
    words = F.array_remove(F.split(F.lower(text), r"[\x09-\x0D\x20]+"), "")
    starts = lambda h: F.sequence(F.lit(1), F.greatest(F.size(h) - SHINGLE + 1, F.lit(1)))
    shingles = let(F.transform(words, lambda w: F.xxhash64(w)), lambda h: F.when(F.size(h) > 0, F.transform(starts(h), lambda i: F.xxhash64(F.slice(h, i, SHINGLE)))))
    bin_ = lambda h: F.shiftright(h, _BIN_SHIFT)
    smallest = let(F.sort_array(shingles), lambda s: F.filter(s, lambda h, i: (i == 0) | (bin_(h) != bin_(F.get(s, i - 1)))))

    def filled(mins: Column, bins: Column) -> Column:
        def value(bin_number: Column) -> Column:
            at = F.array_position(bins, bin_number)
            borrowed = F.array_min(F.transform(mins, lambda m: F.struct(F.xxhash64(bin_number, bin_(m)).alias("turn"), m.alias("value"))))["value"]
            return F.when(at > 0, F.get(mins, (at - 1).cast("int"))).otherwise(borrowed).bitwiseAND(255).cast("int")

        return F.transform(F.sequence(F.lit(-BINS // 2).cast("long"), F.lit(BINS // 2 - 1).cast("long")), value)

    dense = let(smallest, lambda m: let(F.transform(m, bin_), lambda b: filled(m, b)))
    return F.coalesce(F.when(F.size(words) > 0, dense), F.array().cast("array<int>"))


def packed(bins: Column) -> Column:
    """A fingerprint as lowercase hex, two digits per bin; empty for a text without words."""
    return F.lower(F.array_join(F.transform(bins, lambda b: F.lpad(F.hex(b), 2, "0")), ""))


def likeness(a: Column, b: Column) -> Column:
    """Estimated Jaccard similarity of two texts from their bins.  Two texts without words are alike, one without is like no other."""
    same = F.size(F.filter(F.zip_with(a, b, lambda x, y: x == y), lambda e: e)) / float(BINS)
    chance = 1 / 256
    estimate = F.greatest(F.lit(0.0), (same - chance) / (1 - chance))
    return F.when((F.size(a) == 0) & (F.size(b) == 0), 1.0).when((F.size(a) == 0) | (F.size(b) == 0), 0.0).otherwise(estimate)


def neighbour_buckets(docs: DataFrame) -> Column:
    """A bucket number for ``doc_id``: ranges of ids that hold about ``BUCKET_ROWS`` rows each, or more if
    that takes over ``MOST_BUCKETS`` buckets.  Null ids have a bucket of their own before all others.

    The bounds are approximate quantiles, so the rows spread evenly however the
    ids are spaced.  A bucket is looked up by the block of bounds it lies in.
    """
    count = min(MOST_BUCKETS, docs.count() // BUCKET_ROWS)
    shares = [i / (count + 1) for i in range(1, count + 1)]
    found = docs.agg(F.percentile_approx("doc_id", shares, 10 * MOST_BUCKETS)).first()[0] if shares else None
    bounds, block = sorted(set(found or [])), 64
    among = lambda values: F.split(F.lit(",".join(map(str, values))), ",").cast("array<bigint>")
    passed = lambda array: F.size(F.filter(array, lambda b: b <= F.col("doc_id")))
    if not bounds:
        return F.when(F.col("doc_id").isNull(), -1).otherwise(0)
    blocks = passed(among(bounds[::block]))
    inside = passed(F.slice(among(bounds), F.greatest(blocks - 1, F.lit(0)) * block + 1, F.lit(block)))
    return F.when(F.col("doc_id").isNull(), -1).otherwise(F.greatest(blocks - 1, F.lit(0)) * block + inside)


def with_next_text(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``text`` and ``bucket`` of every row with ``next_text``, that of the
    next row by ``doc_id`` (after the last: the first), and ``follower``, the bins of
    that text where the row is the last of its bucket.

    Rows are dealt into buckets of neighbouring ids, so texts are shuffled once.
    Null texts count as empty; equal ids are ordered by their texts' hashes.
    """
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    bucket = neighbour_buckets(docs.select("doc_id"))
    firsts = docs.select("doc_id", bucket.alias("bucket")).groupBy("bucket").agg(F.min("doc_id").alias("first"))
    order = Window.orderBy("bucket")
    whole = order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    following = F.when(F.lead("bucket").over(order).isNull(), F.first("first").over(whole)).otherwise(F.lead("first").over(order))
    ends = firsts.select(F.col("bucket").alias("ending"), following.alias("id"))
    heads = rows.join(ends, F.col("doc_id").eqNullSafe(F.col("id"))).groupBy("ending").agg(F.min(F.struct(F.xxhash64("text").alias("tie"), "text")).alias("head"))
    heads = heads.select(F.col("ending").alias("bucket"), F.col("head.text").alias("head")).withColumn("follower", bins_of(F.col("head")))
    along = Window.partitionBy("bucket").orderBy("doc_id", "tie")
    rows = rows.withColumn("bucket", bucket).withColumn("tie", F.xxhash64("text"))
    rows = rows.withColumn("next_text", F.lead("text").over(along)).join(heads, "bucket", "left")
    return rows.withColumn("next_text", F.coalesce("next_text", "head")).drop("head")


def fingerprint_edits(docs: DataFrame) -> DataFrame:
    """Fingerprints of every text and of its edited text, whose second half is replaced by the start of the next document.

    Returns ``doc_id``, ``n_chars``, ``edited_sha256``, ``fingerprint``,
    ``edited_fingerprint``, ``near_edited`` and ``near_next``.  Null texts count as
    empty.  Repeated rows each get a row, and rows without an id come first.  Other
    columns are not read, and an empty table gives no rows.
    """
    half = F.floor(F.col("n_chars") / 2).cast("int")
    cut = lambda text, n: F.when(n > 0, F.substring(text, F.lit(1), n)).otherwise("")
    rows = with_next_text(docs).withColumn("n_chars", F.char_length("text").cast("long"))
    rows = rows.withColumn("edited", F.concat(cut(F.col("text"), F.col("n_chars").cast("int") - half), cut(F.col("next_text"), half)))
    rows = rows.select("doc_id", "bucket", "tie", "n_chars", "follower", F.sha2(F.col("edited").cast("binary"), 256).alias("edited_sha256"), bins_of(F.col("text")).alias("bins"), bins_of(F.col("edited")).alias("edited_bins"))
    along = Window.partitionBy("bucket").orderBy("doc_id", "tie")
    rows = rows.withColumn("next_bins", F.coalesce(F.lead("bins").over(along), "follower"))
    return rows.select(
        "doc_id", "n_chars", "edited_sha256", packed(F.col("bins")).alias("fingerprint"), packed(F.col("edited_bins")).alias("edited_fingerprint"),
        likeness(F.col("bins"), F.col("edited_bins")).alias("near_edited"), likeness(F.col("bins"), F.col("next_bins")).alias("near_next"),
    )


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint of every document, and how like it an edited copy and the next document are."""
    return fingerprint_edits(text_table(spark, data_dir, "documents", ["doc_id", "text"]))
