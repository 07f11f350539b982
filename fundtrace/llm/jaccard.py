"""Exact Jaccard join of documents on word shingles, by prefix lists and set relations.

Two documents link when their sets of five-word shingles have a Jaccard
similarity of at least 0.75.  Texts with equal sets are one *set* throughout.

1. Shingles are put in one global order, rare ones first, by a fixed-size table
   of hash counts over the whole corpus.  The order only steers the cost.
2. Sets that are similar enough share a shingle among the first quarter of each
   (in that order).  Index lists hold those positions; lists of a single set go.
3. In each list the set with the earliest relative position, which has the
   fewest rare shingles of its own, leads.  Members are compared with the leader
   only, so a list costs its length and not its square.
4. Only sets that are still in different components meet again.  A list is
   ordered in blocks of equal size and, within a block, by position.  So sizes and
   positions that cannot reach the threshold skip a whole block or the rest of it.
   Long lists are divided into parts, which meet in separate tasks.
5. Members that link to their leader are near copies of it.  What they have in
   common with other sets differs from their leader's answer by no more than the
   shingles in which they differ from the leader.  So leaders are compared first,
   and most of their members' answers follow without reading the members' sets.

Every link rests on the full sets, so all links that decide a component are exact.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fundtrace.llm.tables import text_table
from fundtrace.llm.words import shingle_hashes, slices, text_bytes, word_hashes
from fundtrace.operators.components import weak_components
from fundtrace.session import checkpointed, fresh_path, write_table

cloudpickle.register_pickle_by_value(sys.modules[__name__])

PERCENT = 75
COUNTERS = 1 << 19
COUNTER_PARTS = 64

#: Id tables up to this many rows (some tens of MB) go to every executor; larger ones are joined by shuffling.
BROADCAST_ROWS = 1_000_000

#: An index list of more rows than this is divided into parts of about this many.
LIST_ROWS = 1 << 17
#: About so many pairs of rows are held in memory at once.
PAIRS_AT_ONCE = 1 << 21


def text_sets(texts: pa.Array) -> Iterator[tuple[int, np.ndarray]]:
    """``(row, sorted distinct shingles)`` of every text that has words."""
    for start, stop in slices(texts):
        shingles, rows = shingle_hashes(*word_hashes(*text_bytes(texts.slice(start, stop - start))))
        bounds = np.searchsorted(rows, np.arange(stop - start + 1))
        for row in np.flatnonzero(np.diff(bounds)):
            yield start + int(row), np.unique(shingles[bounds[row] : bounds[row + 1]])


def set_name(shingles: np.ndarray) -> int:
    """A 64-bit name for a set, the same for equal sets."""
    return xxhash.xxh3_64_intdigest(shingles.tobytes()) - (1 << 63)


def _sized(docs: DataFrame) -> tuple[DataFrame, np.ndarray]:
    """``doc_id, n_shingles, node`` of every row (node is null without words), and the counts by shingle hash."""
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).cast("binary").alias("text"))
    id_type = docs.schema["doc_id"].dataType.simpleString()

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, names = np.zeros(COUNTERS, np.int64), ["doc_id", "n_shingles", "node", "part", "counts"]
        kind = None
        for batch in batches:
            sizes, nodes = np.zeros(batch.num_rows, np.int64), [None] * batch.num_rows
            for row, shingles in text_sets(batch.column(1)):
                sizes[row], nodes[row] = len(shingles), set_name(shingles)
                np.add.at(counts, (shingles % np.uint64(COUNTERS)).astype(np.int64), 1)
            kind, none = batch.column(0).type, pa.nulls(batch.num_rows)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sizes), pa.array(nodes, pa.int64()), none.cast(pa.int32()), none.cast(pa.binary())], names)
        if kind is not None:
            parts, none = counts.astype("<i4").reshape(COUNTER_PARTS, -1), pa.nulls(COUNTER_PARTS)
            yield pa.RecordBatch.from_arrays([pa.nulls(COUNTER_PARTS, kind), none.cast(pa.int64()), none.cast(pa.int64()), pa.array(range(COUNTER_PARTS), pa.int32()), pa.array([p.tobytes() for p in parts], pa.binary())], names)

    path = fresh_path(docs.sparkSession, "shingle-counts")
    found = write_table(rows.mapInArrow(measure, f"doc_id {id_type}, n_shingles bigint, node bigint, part int, counts binary"), path)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, total = None, None
        for batch in batches:
            for number, counts in zip(batch.column(0).to_pylist(), batch.column(1)):
                part, added = number, np.frombuffer(counts.as_buffer(), "<i4").astype(np.int64)
                total = added if total is None else total + added
        if part is not None:
            yield pa.RecordBatch.from_arrays([pa.array([part], pa.int32()), pa.array([total.tobytes()], pa.binary())], ["part", "counts"])

    sums = found.where(F.col("part").isNotNull()).select("part", "counts").groupBy("part").applyInArrow(lambda t: next_table(add, t), "part int, counts binary").collect()
    total = np.concatenate([np.frombuffer(r["counts"], np.int64) for r in sorted(sums, key=lambda r: r["part"])]) if sums else np.zeros(COUNTERS, np.int64)
    return found.where(F.col("part").isNull()).select("doc_id", "n_shingles", "node"), total


def next_table(add, table: pa.Table) -> pa.Table:
    return pa.Table.from_batches(list(add(iter(table.to_batches()))))


def _index_lists(docs: DataFrame, counts: np.ndarray) -> DataFrame:
    """``shingle, node, size, place`` of each set's prefix, for shingles that two sets or more have in theirs."""
    spark = docs.sparkSession
    order = spark.sparkContext.broadcast(np.minimum(counts, (1 << 31) - 1).astype(np.int32))

    def prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch.column(0), 16 << 20):
                out = []
                for _, shingles in text_sets(batch.column(0).slice(part[0], part[1] - part[0])):
                    n = len(shingles)
                    length = n - (PERCENT * n + 99) // 100 + 1
                    rank = np.lexsort((shingles, order.value[(shingles % np.uint64(COUNTERS)).astype(np.int64)]))[:length]
                    out.append((shingles[rank].view(np.int64), np.full(length, set_name(shingles)), np.full(length, n, np.int32), np.arange(length, dtype=np.int32)))
                if out:
                    yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*out)], ["shingle", "node", "size", "place"])

    rows = docs.select(F.coalesce("text", F.lit("")).cast("binary").alias("text")).mapInArrow(prefixes, "shingle bigint, node bigint, size int, place int")

    def shared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Keeps the runs of a shingle with different sets; only the last row waits for the next batch."""
        held, emitted = None, False
        for batch in batches:
            if held is not None:
                batch = pa.Table.from_batches([held, batch]).combine_chunks().to_batches()[0]
            shingle, node = (batch.column(k).to_numpy() for k in (0, 1))
            fresh = np.ones(len(node), bool)  # not the same set as the row before
            fresh[1:] = (shingle[1:] != shingle[:-1]) | (node[1:] != node[:-1])
            batch, shingle = batch.filter(pa.array(fresh)), shingle[fresh]
            same = shingle[1:] == shingle[:-1]
            keep = np.concatenate([[False], same]) | np.concatenate([same, [False]])
            if held is not None and emitted:
                keep[0] = False
            last_out = bool(keep[-1]) or (len(keep) == 1 and emitted)
            if keep.any():
                yield batch.filter(pa.array(keep))
            held, emitted = batch.slice(len(keep) - 1), last_out

    sorted_rows = rows.repartition("shingle").sortWithinPartitions("shingle", "node")
    return write_table(sorted_rows.mapInArrow(shared, "shingle bigint, node bigint, size int, place int"), fresh_path(spark, "index-lists"))


def _overlaps(docs: DataFrame, rows: DataFrame, pairs: DataFrame) -> DataFrame:
    """The pairs ``a, b`` with ``size_a``, ``size_b`` and the number of shingles in ``common``, from their full sets."""
    sets = _sets_of(docs, rows, pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct())
    left = sets.select(F.col("node").alias("a"), F.col("shingles").alias("of_a"))
    right = sets.select(F.col("node").alias("b"), F.col("shingles").alias("of_b"))
    sizes = F.size("of_a").alias("size_a"), F.size("of_b").alias("size_b")
    return pairs.join(left, "a").join(right, "b").select(*pairs.columns, *sizes, F.size(F.array_intersect("of_a", "of_b")).alias("common"))


def _similar(common: Column) -> Column:
    """Whether sets of ``size_a`` and ``size_b`` with so many ``common`` shingles reach the threshold."""
    return (100 + PERCENT) * common >= PERCENT * (F.col("size_a") + F.col("size_b"))


def _sets_of(docs: DataFrame, rows: DataFrame, nodes: DataFrame) -> DataFrame:
    """``node, shingles`` of the given nodes, from one document of each."""
    wanted = checkpointed(rows.join(nodes, "node").groupBy("node").agg(F.min("doc_id").alias("doc_id")).select("doc_id").distinct())
    wanted = F.broadcast(wanted) if wanted.count() <= BROADCAST_ROWS else wanted
    texts = docs.join(wanted, "doc_id").select(F.coalesce("text", F.lit("")).cast("binary").alias("text"))

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, stop in slices(batch.column(0), 16 << 20):
                sets = [s for _, s in text_sets(batch.column(0).slice(start, stop - start))]
                if sets:
                    offsets = np.cumsum([0, *map(len, sets)]).astype(np.int32)
                    values = pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(sets).view(np.int64)))
                    yield pa.RecordBatch.from_arrays([pa.array([set_name(s) for s in sets], pa.int64()), values], ["node", "shingles"])

    sets = write_table(texts.mapInArrow(build, "node bigint, shingles array<bigint>"), fresh_path(docs.sparkSession, "shingle-sets"))
    repeated = sets.groupBy("node").count().where("count > 1")  # rows that share their id
    return sets.dropDuplicates(["node"]) if repeated.take(1) else sets


def _left_over(lists: DataFrame, labels: DataFrame, led: DataFrame) -> DataFrame:
    """``a, b, size_a, size_b``: sets in one list but different components that sizes and positions don't rule out."""
    named = lists.join(labels, "node", "left").withColumn("component", F.coalesce("component", "node"))
    mixed = named.groupBy("shingle").agg(F.min("component").alias("least"), F.max("component").alias("most"), F.ceil(F.count("node") / LIST_ROWS).alias("parts"))
    rows = named.join(mixed.where("least < most").select("shingle", "parts"), "shingle")
    rows = rows.withColumn("part", F.pmod(F.xxhash64("node"), "parts")).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    # Lists whose names collide only meet for nothing, as all pairs are verified.
    name = F.xxhash64("shingle", F.least("part", "other"), F.greatest("part", "other")).alias("list")
    side = F.signum(F.col("part") - F.col("other")).cast("int").alias("side")
    rows = rows.select(name, "node", "size", "place", "component", side)

    def pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _whole_lists(batches):
            columns = [c.to_numpy() for c in batch.columns]
            node, size = columns[1:3]
            for a, b in _gathered(block_pairs(*columns[:1], *columns[2:])):
                a, b = np.where(node[a] < node[b], a, b), np.where(node[a] < node[b], b, a)
                _, once = np.unique(np.stack([node[a], node[b]], axis=1), axis=0, return_index=True)
                yield pa.RecordBatch.from_arrays([pa.array(x[y[once]]) for x in (node, size) for y in (a, b)], ["a", "b", "size_a", "size_b"])

    found = rows.repartition("list").sortWithinPartitions("list", "size", "place").mapInArrow(pairs, "a bigint, b bigint, size_a int, size_b int")
    return found.distinct().join(led, ["a", "b"], "left_anti")


def block_pairs(lists: np.ndarray, size: np.ndarray, place: np.ndarray, component: np.ndarray, side: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of rows of one list that may reach the threshold but are in different components.

    Rows are in order of list, size and place; those of one list and size are a
    block.  Rows outside a list's most frequent component look through its
    blocks, from their own one up and down until sizes are too far apart.  Of two
    parts of a long list (``side`` -1 and 1) only rows of different ones are paired.
    """
    size, place = size.astype(np.int64), place.astype(np.int64)
    new_list = np.diff(lists, prepend=~lists[:1]) != 0
    in_list = np.cumsum(new_list) - 1
    begins = np.flatnonzero(new_list | (np.diff(size, prepend=-1) != 0))
    block = np.searchsorted(begins, np.arange(len(lists)), side="right") - 1
    order = np.lexsort((component, in_list))
    runs = np.flatnonzero((np.diff(in_list[order], prepend=-1) != 0) | (np.diff(component[order], prepend=~component[order[:1]]) != 0))
    by_length = np.lexsort((np.diff(np.append(runs, len(order))), in_list[order[runs]]))
    last = np.flatnonzero(np.diff(in_list[order[runs[by_length]]], append=-1) != 0)
    outside = component != component[order[runs[by_length[last]]]][in_list]
    located = (block << 32) + place
    for way in (1, -1):
        row = np.flatnonzero(outside)
        to = block[row] + (way < 0) * way
        while len(row):
            there = (to >= 0) & (to < len(begins))
            row, to = row[there], to[there]
            other = size[begins[to]]
            near = (in_list[begins[to]] == in_list[row]) & (PERCENT * np.maximum(size[row], other) <= 100 * np.minimum(size[row], other))
            row, to, other = row[near], to[near], other[near]
            need = -(-PERCENT * (size[row] + other) // (100 + PERCENT))
            able = np.flatnonzero(size[row] - place[row] >= need)  # the others skip the whole block
            start = begins[to[able]]
            count = np.searchsorted(located, (to[able] << 32) + (other - need)[able], side="right") - start
            for part in np.split(np.arange(len(able)), np.flatnonzero(np.diff(np.cumsum(count) // PAIRS_AT_ONCE)) + 1):
                n = count[part]
                first = np.repeat(row[able[part]], n)
                second = np.arange(n.sum()) + np.repeat(start[part] - (np.cumsum(n) - n), n)
                use = (component[first] != component[second]) & ((side[first] == 0) | (side[first] != side[second])) & (~outside[second] | (first < second))
                yield first[use], second[use]
            to = to + way


def _gathered(pairs: Iterator[tuple[np.ndarray, np.ndarray]]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The same pairs in fewer and larger arrays."""
    held, count = [], 0
    for pair in pairs:
        if not len(pair[0]):
            continue
        held.append(pair)
        count += len(pair[0])
        if count >= PAIRS_AT_ONCE:
            yield tuple(map(np.concatenate, zip(*held)))
            held, count = [], 0
    if held:
        yield tuple(map(np.concatenate, zip(*held)))


def _derived_links(docs: DataFrame, rows: DataFrame, pairs: DataFrame, links: DataFrame) -> DataFrame:
    """Those of the pairs ``a, b, size_a, size_b`` that link, by the answers of their leaders where these decide.

    ``links`` (``a, b, leader, size_a, size_b, common``) are links to a leader.
    """
    of_a = F.col("leader") == F.col("b")  # a is the member
    more, less = (F.when(of_a, F.col(x)).otherwise(F.col(y)) - F.col("common") for x, y in (("size_a", "size_b"), ("size_b", "size_a")))
    members = links.select(F.when(of_a, F.col("a")).otherwise(F.col("b")).alias("node"), "leader", more.alias("more"), less.alias("less"))
    nearest = F.min(F.struct((F.col("more") + F.col("less")).alias("apart"), "leader", "more", "less")).alias("nearest")
    leaders = links.select(F.col("leader").alias("node")).distinct()
    homes = checkpointed(members.join(leaders, "node", "left_anti").groupBy("node").agg(nearest).select("node", "nearest.leader", "nearest.more", "nearest.less"))
    for end in ("a", "b"):
        home = homes.select(F.col("node").alias(end), F.col("leader").alias(f"leader_{end}"), F.col("more").alias(f"more_{end}"), F.col("less").alias(f"less_{end}"))
        pairs = pairs.join(home, end, "left").withColumn(f"leader_{end}", F.coalesce(f"leader_{end}", end))
    pairs = pairs.na.fill(0, ["more_a", "more_b", "less_a", "less_b"])
    pairs = pairs.withColumn("x", F.least("leader_a", "leader_b")).withColumn("y", F.greatest("leader_a", "leader_b"))
    answers = _overlaps(docs, rows, checkpointed(pairs.select(F.col("x").alias("a"), F.col("y").alias("b")).distinct()))
    answered = pairs.join(answers.select(F.col("a").alias("x"), F.col("b").alias("y"), "common"), ["x", "y"])
    least, most = F.col("common") - F.col("less_a") - F.col("less_b"), F.col("common") + F.col("more_a") + F.col("more_b")
    answered = checkpointed(answered.where(_similar(most)).select("a", "b", _similar(least).alias("sure")))
    return answered.where("sure").select("a", "b").unionByName(_overlaps(docs, rows, answered.where("not sure").select("a", "b")).where(_similar(F.col("common"))).select("a", "b"))


def _whole_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows, with no shingle's list cut between two batches."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        shingle = batch.column(0).to_numpy()
        cut = int(np.searchsorted(shingle == shingle[-1], True)) if shingle[0] != shingle[-1] else 0
        if held and (cut or held[-1].column(0)[0].as_py() != shingle[0]):
            if cut:
                held.append(batch.slice(0, cut))
            yield pa.Table.from_batches(held).combine_chunks().to_batches()[0]
            held = []
        elif cut:
            yield batch.slice(0, cut)
        held.append(batch.slice(cut))
    if held:
        yield pa.Table.from_batches(held).combine_chunks().to_batches()[0]


def jaccard_components(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` of every row of ``docs`` (``doc_id``, ``text``).

    ``component_id`` is the smallest ``doc_id`` that links reach.  A text of one
    to four words has all its words as one shingle.  Null texts and texts without
    words have no shingles and link with nothing.  Rows that share an id count as
    linked; an empty table gives an empty result.
    """
    docs = docs.select("doc_id", "text")
    rows, counts = _sized(docs)
    lists = _index_lists(docs, counts)
    leader = lists.groupBy("shingle").agg(F.min(F.struct((F.col("place") / F.col("size")).alias("at"), "node", "size", "place")).alias("leader"))
    # What this leaves out is found in step 4, by the first shingle that two sets have in common.
    rest = F.least(F.col("size") - F.col("place"), F.col("leader.size") - F.col("leader.place"))
    led = lists.join(leader, "shingle").where((F.col("node") != F.col("leader.node")) & ((100 + PERCENT) * rest >= PERCENT * (F.col("size") + F.col("leader.size"))))
    led = checkpointed(led.groupBy(F.least("node", "leader.node").alias("a"), F.greatest("node", "leader.node").alias("b")).agg(F.min("leader.node").alias("leader")))
    ids = rows.where(F.col("node").isNotNull()).groupBy("doc_id").agg(F.min("node").alias("a"), F.collect_set("node").alias("all")).where(F.size("all") > 1)
    near = checkpointed(_overlaps(docs, rows, led).where(_similar(F.col("common"))))
    links = checkpointed(near.select("a", "b").unionByName(ids.select("a", F.explode("all").alias("b")).where("a < b")))
    labels = _labels(links)
    more = checkpointed(_left_over(lists, labels, led.select("a", "b")))
    labels = _labels(links.unionByName(_derived_links(docs, rows, more, near)))
    named = rows.join(labels, "node", "left").withColumn("component", F.coalesce("component", "node"))
    least = named.where(F.col("component").isNotNull()).groupBy("component").agg(F.min("doc_id").alias("component_id"))
    return named.join(least, "component", "left").select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def _labels(links: DataFrame) -> DataFrame:
    """``node, component`` of every linked set."""
    return weak_components(links.select(F.col("a").alias("src"), F.col("b").alias("dst"))).withColumnRenamed("account", "node")


def one_of_each_group(docs: DataFrame) -> DataFrame:
    """The rows of ``docs``, with all their columns, without near copies: of each
    component the document with the smallest id stays, once.

    Only texts link here: rows that share an id but not their text are separate
    documents.  So are rows without an id, which come last in the order of ids.
    Of rows without words, only those with the same id and text count as copies.
    """
    name = F.struct(F.col("doc_id").isNull().alias("none"), F.col("doc_id").alias("id"), F.xxhash64("text").alias("tie"))
    found = checkpointed(jaccard_components(docs.select(name.alias("doc_id"), "text")))
    copies = found.where("doc_id != component_id").select(F.col("doc_id").alias("name")).distinct()
    repeated = found.where("n_shingles > 0 or not doc_id.none").groupBy(F.col("doc_id").alias("name")).count().where("count > 1").select("name")
    rows = docs.select(F.struct(*docs.columns).alias("row"), name.alias("name")).join(copies, "name", "left_anti")
    if repeated.take(1):
        rows = rows.join(repeated, "name", "left_anti").unionByName(rows.join(repeated, "name", "left_semi").dropDuplicates(["name"]))
    return rows.select("row.*")


def document_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of near copies among all documents, by five-word shingles."""
    return jaccard_components(text_table(spark, data_dir, "documents", ["doc_id", "text"]))
