"""Mixing sources to target weights with a low-discrepancy schedule.

Each source gets a number of words to deliver, by weight and by what it holds.
Its documents are shuffled by hash and laid end to end, and the stream is cut
into blocks of equally many words.  The mix is a sequence of slots of one block
each.  Slot ``i`` looks up its van der Corput point (the bits of ``i`` in
reverse) among the sources' cumulative slot counts, so at any stage of training
every source has had close to its share.  The slots of a source are ranked in
order and take its blocks in turn, starting again at the first block when all
are used.

Everything runs as DataFrame operations.  Running sums are split into buckets
of bounded size with a carry between buckets, so a source that holds most of
the corpus is spread over many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fundtrace.llm.tables import text_table
from fundtrace.session import checkpointed

WORD = r"[^\x20\x09-\x0D]+"
BLOCK_WORDS = 4096
BUCKET_ROWS = 20_000
SLOT_BITS = 16


def word_count(text: Column) -> Column:
    """Words of a text between ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float, most: float) -> DataFrame:
    """``source``, ``n_docs``, ``source_size`` and ``target`` of each source, with its number ``place``.

    Sources in code-point order, null last, weigh ``weights`` in turn, repeating.
    They share ``share`` times all words by weight.  A source gets at most
    ``most`` times what it holds; what that leaves over is shared again among
    the others.  Needs ``source`` and ``size`` columns.
    """
    everywhere = Window.partitionBy()
    in_order = Window.orderBy(F.col("source").asc_nulls_last())
    by_room = Window.orderBy("room", "place")
    cycle = F.array(*(F.lit(float(w)) for w in weights))
    found = sizes.groupBy("source").agg(F.count(F.lit(1)).alias("n_docs"), F.sum("size").alias("source_size"))
    found = found.withColumn("place", F.row_number().over(in_order)).withColumn("weight", cycle[(F.col("place") - 1) % len(weights)])
    found = found.withColumn("cap", F.col("source_size") * float(most)).withColumn("room", F.col("cap") / F.col("weight"))
    found = found.withColumn("total", F.sum("source_size").over(everywhere) * float(share))
    # A source is capped if the total is still not used up when every source has been filled to its room.
    filled = F.sum("cap").over(by_room) + F.col("room") * (F.sum("weight").over(everywhere) - F.sum("weight").over(by_room))
    found = found.withColumn("capped", filled <= F.col("total"))
    left = F.col("total") - F.sum(F.when(F.col("capped"), F.col("cap")).otherwise(0.0)).over(everywhere)
    sharing = F.sum(F.when(F.col("capped"), 0.0).otherwise(F.col("weight"))).over(everywhere)
    target = F.when(F.col("capped"), F.col("cap")).otherwise(F.least("cap", F.col("weight") * left / sharing))
    return found.select("source", "place", "n_docs", "source_size", target.alias("target"))


def slot_schedule(targets: DataFrame, block_words: int = BLOCK_WORDS) -> DataFrame:
    """One row per slot: ``slot`` (its turn), ``place`` of its source, ``block``, and the
    range ``slot_begin`` to ``slot_end`` of that source's words."""
    spark = targets.sparkSession
    take, size = F.round("target").cast("long"), F.col("source_size")
    plan = targets.where(size > 0).select("place", size.alias("source_size"), F.floor(take / size).alias("rounds"), (take % size).alias("rest"))
    blocks = F.ceil(F.col("source_size") / block_words)
    plan = plan.withColumn("blocks", blocks).withColumn("slots", F.col("rounds") * blocks + F.ceil(F.col("rest") / block_words))
    end = F.sum("slots").over(Window.orderBy("place"))
    plan = checkpointed(plan.withColumn("from", end - F.col("slots")).withColumn("to", end))
    total = plan.agg(F.coalesce(F.max("to"), F.lit(0))).first()[0]
    bits = max(1, (total - 1).bit_length())
    stretch = lambda point: F.shiftright(point, SLOT_BITS)
    # A source starts at its first point, and anew at each stretch of points that it reaches into.
    starts = plan.where(F.col("slots") > 0).select("place", "from", F.explode(F.sequence(stretch(F.col("from")), stretch(F.col("to") - 1))).alias("stretch"))
    starts = starts.select("stretch", F.greatest("from", F.shiftleft("stretch", SLOT_BITS)).alias("point"), F.col("place").alias("starts"))
    points = spark.range(total).select(stretch(F.col("id")).alias("stretch"), F.col("id").alias("point"), F.lit(None).cast("int").alias("starts"))
    along = Window.partitionBy("stretch").orderBy("point", F.col("starts").asc_nulls_last())
    owned = starts.unionByName(points).select("point", "starts", F.last("starts", ignorenulls=True).over(along).alias("place")).where(F.col("starts").isNull())
    turn = F.conv(F.reverse(F.lpad(F.bin("point"), bits, "0")), 2, 10).cast("long")
    slots = checkpointed(owned.select("place", turn.alias("slot")).withColumn("part", F.shiftright("slot", SLOT_BITS)))
    parts = slots.groupBy("place", "part").agg(F.count(F.lit(1)).alias("n"))
    parts = parts.select("place", "part", (F.sum("n").over(Window.partitionBy("place").orderBy("part")) - F.col("n")).alias("before"))
    rank = F.col("before") + F.row_number().over(Window.partitionBy("place", "part").orderBy("slot")) - 1
    ranked = slots.join(parts, ["place", "part"]).withColumn("rank", rank).join(plan, "place")
    block, round_ = F.col("rank") % F.col("blocks"), F.floor(F.col("rank") / F.col("blocks"))
    stop = F.when(round_ < F.col("rounds"), F.col("source_size")).otherwise(F.col("rest"))
    return ranked.select("slot", "place", block.alias("block"), (block * block_words).alias("slot_begin"), F.least((block + 1) * block_words, stop).alias("slot_end"))


def mix_sources(sizes: DataFrame, weights: Sequence[float] = (5, 2, 1), share: float = 1.5, most: float = 2.0, block_words: int = BLOCK_WORDS, seed: int = 11) -> DataFrame:
    """The mix of a table of documents with columns ``doc_id``, ``source`` and ``size`` (words).

    Returns one row per input row: its columns, ``source_size``, ``target`` (the
    words its source is to deliver), ``slots`` (the turns in which its words
    come, in order) and ``taken`` (its words in the mix, repeats counted).  The
    words taken from a source add up to its target, rounded; a document at the
    end of a source's last block may be taken in part.  Documents without words
    are taken 0 times; repeated rows count as separate documents; an empty
    table gives an empty mix.  The same rows give the same mix.
    """
    sizes = checkpointed(sizes.select("doc_id", "source", "size"))
    targets = checkpointed(source_targets(sizes, weights, share, most))
    turn = F.xxhash64(F.lit(seed), "doc_id")
    rows = sizes.join(targets.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of"))).drop("of")
    rows = rows.withColumn("turn", turn).withColumn("bucket", F.pmod("turn", F.ceil(F.col("n_docs") / BUCKET_ROWS)))
    buckets = rows.groupBy("place", "bucket").agg(F.sum("size").alias("held"))
    buckets = buckets.select("place", "bucket", (F.sum("held").over(Window.partitionBy("place").orderBy("bucket")) - F.col("held")).alias("before"))
    inside = Window.partitionBy("place", "bucket").orderBy("turn", "doc_id", "size")
    rows = rows.withColumn("number", F.row_number().over(inside)).withColumn("upto", F.sum("size").over(inside.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    rows = rows.join(buckets, ["place", "bucket"]).withColumn("end", F.col("before") + F.col("upto")).withColumn("begin", F.col("end") - F.col("size"))
    spans = F.when(F.col("size") > 0, F.sequence(F.floor(F.col("begin") / block_words), F.floor((F.col("end") - 1) / block_words)))
    pieces = rows.select("doc_id", "source", "size", "source_size", "target", "place", "bucket", "number", "begin", "end", F.explode_outer(spans).alias("block"))
    words = F.least("end", "slot_end") - F.greatest("begin", "slot_begin")
    met = pieces.join(slot_schedule(targets, block_words), ["place", "block"], "left").withColumn("words", F.when(F.col("slot").isNotNull() & (words > 0), words))
    kept = ["doc_id", "source", "size", "source_size", "target"]
    mixed = met.groupBy("place", "bucket", "number", *kept).agg(
        F.array_sort(F.collect_set(F.when(F.col("words") > 0, F.col("slot")))).alias("slots"), F.coalesce(F.sum("words"), F.lit(0)).cast("long").alias("taken")
    )
    return mixed.select(*kept, "slots", "taken")


def mixed_documents(docs: DataFrame) -> DataFrame:
    """``docs`` as the mix holds them: whole rows with all their columns, each as often as it is taken.

    A document that the mix takes in part is rounded to whole copies.  Rows with
    the same id and text are taken equally often.
    """
    key = F.xxhash64("doc_id", "text")
    mixed = mix_sources(docs.select(key.alias("doc_id"), "source", word_count(F.col("text")).alias("size")))
    copies = mixed.where("size > 0").groupBy("doc_id").agg(F.max(F.round(F.col("taken") / F.col("size"))).cast("int").alias("copies")).where("copies > 0")
    rows = docs.select(F.struct(*docs.columns).alias("row"), key.alias("doc_id")).join(copies, "doc_id")
    return rows.select("row", F.explode(F.sequence(F.lit(1), F.col("copies")))).select("row.*")


def document_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document go into a mix of 1.5 times the corpus, its sources weighing 5, 2 and 1 in turn, and at which turns."""
    docs = text_table(spark, data_dir, "documents", ["doc_id", "source", "text"])
    mixed = mix_sources(docs.select("doc_id", "source", word_count(F.col("text")).alias("size")))
    return mixed.select("doc_id", "size", "source_size", "target", "taken", "slots")
