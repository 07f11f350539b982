"""Merkle manifest of a dataset: one hash over all rows, and for each row a proof that it belongs.

Each row is a leaf, each group of rows (a source) a tree with 16 nodes to a
parent, and the groups' roots are the leaves of one last tree.  A row's proof is
what stands beside its ancestors, level by level, so anyone who holds the root
can check a single row without the others.

Rows are dealt to blocks of 4,096 consecutive leaves, a whole subtree each.  From
there on the blocks work as a butterfly: in every round, aligned groups of 16
neighbours swap the roots of their subtrees, and each block hashes the common
parent for itself.  After the last round every block knows all that stands
beside its ancestors, so nothing is passed down again from the root.
"""

from __future__ import annotations

import hashlib
import sys
from collections.abc import Sequence

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fundtrace.session import checkpointed

cloudpickle.register_pickle_by_value(sys.modules[__name__])

FANOUT = 16
PROOF = "array<struct<before: string, after: string>>"
ROW = ("doc_id", "source", "lang", "n_chars", "text")


def leaf_hash(columns: Sequence[Column]) -> Column:
    """Hash of a row: every value as its byte count, a colon and its text, or ``-`` for null."""
    text = [c.cast("string") for c in columns]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in text)).cast("binary"), 256)


def folded(leaf: Column, proof: Column) -> Column:
    """The root that ``leaf`` and its proof lead to."""
    return F.aggregate(proof, leaf, lambda node, level: F.sha2(F.concat(level["before"], node, level["after"]).cast("binary"), 256))


def placed(nodes: DataFrame, order: Sequence[str]) -> DataFrame:
    """``nodes`` with ``place`` (from 0, by ``order``) in their ``tree``, and ``of``, the number of nodes there."""
    ordered = nodes.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
    ordered = checkpointed(ordered.withColumn("row", F.monotonically_increasing_id()))
    part = F.shiftright("row", 33)  # the number of the partition, by Spark's definition of these ids
    parts = ordered.groupBy("tree", part.alias("part")).agg(F.min("row").alias("first"), F.count(F.lit(1)).alias("n"))
    tree = Window.partitionBy("tree")
    parts = parts.withColumn("before", F.sum("n").over(tree.orderBy("part")) - F.col("n")).withColumn("of", F.sum("n").over(tree))
    rows = ordered.withColumn("part", part).join(parts, ["tree", "part"])
    return rows.withColumn("place", F.col("row") - F.col("first") + F.col("before")).drop("row", "part", "first", "n", "before")


def swapped(nodes: DataFrame, unit: int) -> DataFrame:
    """One round: nodes learn the roots of the subtrees of ``unit`` nodes beside their own, and hash the parent.

    All nodes below a root know it, so each of them passes it on to only one node of
    every neighbouring subtree, or to a few where its own subtree is an incomplete last one.
    """
    mine = F.floor(F.col("place") / unit)
    family = F.floor(mine / FANOUT) * FANOUT
    siblings = F.sequence(family, F.least(family + FANOUT - 1, F.ceil(F.col("of") / unit) - 1))
    width = F.least(F.lit(unit), F.col("of") - mine * unit)
    sent = nodes.select("tree", "of", "place", "top", "path", mine.alias("mine"), width.alias("width"), F.explode(siblings).alias("sibling"))
    offsets = F.sequence(F.col("place") - F.col("mine") * unit, F.lit(unit - 1).cast("long"), F.col("width"))
    sent = sent.withColumn("offset", F.explode(offsets)).withColumn("to", F.col("sibling") * unit + F.col("offset")).where(F.col("to") < F.col("of"))
    own = F.when(F.col("to") == F.col("place"), F.struct("mine", "of", "path"))
    got = sent.groupBy("tree", F.col("to").alias("place")).agg(
        F.array_sort(F.collect_list(F.struct(F.col("mine").alias("number"), "top"))).alias("run"), F.first(own, ignorenulls=True).alias("own")
    )

    def beside(side) -> Column:
        return F.array_join(F.transform(F.filter("run", lambda n: side(n["number"], F.col("own.mine"))), lambda n: n["top"]), "")

    level = F.struct(beside(lambda n, m: n < m).alias("before"), beside(lambda n, m: n > m).alias("after"))
    top = F.filter("run", lambda n: n["number"] == F.col("own.mine"))[0]["top"]
    grows = F.col("own.of") > unit
    path = F.when(grows, F.concat("own.path", F.array(level))).otherwise(F.col("own.path"))
    return got.select("tree", "place", F.col("own.of").alias("of"), F.when(grows, folded(top, F.array(level))).otherwise(top).alias("top"), path.alias("path"))


def exchanged(nodes: DataFrame) -> DataFrame:
    """``tree``, ``place``, ``of``, ``top`` (the root of the tree) and ``path`` (the proof) of every node.

    ``nodes`` has ``tree``, ``place``, ``of`` and ``node``.
    """
    most, unit = nodes.agg(F.max("of")).first()[0] or 0, 1
    state = nodes.select("tree", "place", "of", F.col("node").alias("top"), F.array().cast(PROOF).alias("path"))
    while unit < most:
        state, unit = swapped(state, unit), unit * FANOUT
    return state


def parents(nodes: list[str]) -> list[str]:
    return [hashlib.sha256("".join(nodes[i : i + FANOUT]).encode()).hexdigest() for i in range(0, len(nodes), FANOUT)]


def subtree(leaves: pa.Table, height: int) -> list[list[str]]:
    """The levels of one block's subtree, from its sorted leaves to its root, ``height`` levels up or where its tree ends."""
    levels, whole = [leaves["leaf"].to_pylist()], leaves["of"][0].as_py() <= FANOUT**height
    while len(levels[-1]) > 1 or (not whole and len(levels) <= height):
        levels.append(parents(levels[-1]))
    return levels


def dataset_manifest(rows: DataFrame, group: str, order: Sequence[str], leaf: str, keep: Sequence[str] = (), block_levels: int = 3) -> DataFrame:
    """``keep`` columns and ``leaf`` of every row with ``subroot``, ``root`` and ``proof``.

    ``leaf`` names the column with the row's hash (see ``leaf_hash``).  Each value
    of ``group`` has a tree of its own, whose root is ``subroot``; groups stand in
    byte order, null first.  Inside a group, rows stand by ``order`` (null first),
    then by leaf, so repeated rows each get a leaf and the same rows always give
    the same root.  ``proof`` has one entry per level with the hashes ``before``
    and ``after`` the row's ancestor in its run of 16; ``folded`` turns leaf and
    proof into the root.  An empty table has an empty manifest.  One task hashes
    subtrees of ``block_levels`` levels; this does not affect the result.
    """
    block = FANOUT**block_levels
    keys, kept = [f"key{i}" for i in range(len(order))], F.struct(*keep) if keep else F.lit(None).cast("int")
    tree = F.coalesce(F.concat(F.lit("="), F.col(group)), F.lit("-"))  # "-" comes before "="
    leaves = rows.select(tree.alias("tree"), *(F.col(c).alias(k) for c, k in zip(order, keys)), F.col(leaf).alias("leaf"), kept.alias("kept"))
    leaves = placed(checkpointed(leaves), [*keys, "leaf"]).drop(*keys).withColumn("block", F.floor(F.col("place") / block))
    leaves = checkpointed(leaves)

    def hash_block(table: pa.Table) -> pa.Table:
        levels = subtree(table.sort_by("place"), block_levels)
        first = table.slice(0, 1)
        return pa.table({"tree": first["tree"], "place": first["block"], "of": pa.array([-(-first["of"][0].as_py() // block)]), "node": pa.array(levels[-1])})

    blocks = leaves.select("tree", "block", "place", "of", "leaf").groupBy("tree", "block")
    blocks = checkpointed(exchanged(checkpointed(blocks.applyInArrow(hash_block, "tree string, place long, of long, node string"))))
    subroots = blocks.where("place = 0").select(F.lit(0).alias("tree"), F.col("tree").alias("member"), F.col("top").alias("node"))
    members = checkpointed(placed(subroots, ["member"]))
    roots = exchanged(members.drop("member")).withColumnRenamed("top", "root").withColumnRenamed("path", "last")
    roots = members.select("place", "member").join(roots.select("place", "root", "last"), "place").drop("place")
    paths = blocks.join(roots, F.col("tree") == F.col("member")).select(
        "tree", F.col("place").alias("block"), F.col("top").alias("subroot"), "root", F.concat("path", "last").alias("path")
    )

    def prove(table: pa.Table, above: pa.Table) -> pa.Table:
        table = table.sort_by("place")
        levels, above = subtree(table, block_levels), above.to_pylist()[0]
        upper = [(level["before"], level["after"]) for level in above["path"]]
        before, after = [], []
        for place in range(table.num_rows):
            for level in levels[:-1]:
                start = place - place % FANOUT
                before.append("".join(level[start:place]))
                after.append("".join(level[place + 1 : start + FANOUT]))
                place //= FANOUT
            before.extend(level[0] for level in upper)
            after.extend(level[1] for level in upper)
        height = len(levels) - 1 + len(upper)
        offsets = pa.array([i * height for i in range(table.num_rows + 1)], pa.int32())
        proof = pa.ListArray.from_arrays(offsets, pa.StructArray.from_arrays([pa.array(before, pa.string()), pa.array(after, pa.string())], ["before", "after"]))
        same = lambda value: pa.array([value] * table.num_rows, pa.string())
        return pa.table({"kept": table["kept"], "leaf": table["leaf"], "subroot": same(above["subroot"]), "root": same(above["root"]), "proof": proof})

    schema = StructType([leaves.schema["kept"], leaves.schema["leaf"], *StructType.fromDDL(f"subroot string, root string, proof {PROOF}").fields])
    proven = leaves.groupBy("tree", "block").cogroup(paths.groupBy("tree", "block")).applyInArrow(prove, schema)
    return proven.select(*(["kept.*"] if keep else []), "leaf", "subroot", "root", "proof")


def delivery_check(docs: DataFrame, delivered: str = "delivered_text") -> DataFrame:
    """Whether the text that arrived for each document is the one in the manifest of ``docs``.

    ``docs`` has the columns of documents and, in ``delivered``, each text as it
    arrived.  The delivered row is hashed and folded with the original's proof:
    ``verified`` is true where that leads to the manifest's ``root``.  Documents
    form one tree per source, by ``doc_id``.
    """
    original, arrived = [F.col(c) for c in ROW], [F.col(delivered if c == "text" else c) for c in ROW]
    rows = docs.select("doc_id", "source", leaf_hash(original).alias("leaf"), leaf_hash(arrived).alias("arrived"))
    manifest = dataset_manifest(rows, "source", ["doc_id"], "leaf", keep=["doc_id", "arrived"])
    beside = F.array_join(F.transform("proof", lambda level: F.concat(level["before"], level["after"])), "")
    checked = manifest.withColumn("proof_sha256", F.sha2(beside.cast("binary"), 256)).withColumn("folded_root", folded(F.col("arrived"), F.col("proof")))
    return checked.select("doc_id", "leaf", "subroot", "root", "proof_sha256", "folded_root", (F.col("folded_root") == F.col("root")).alias("verified"))
