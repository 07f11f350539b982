"""The dataset manifest against Merkle trees built in plain Python."""

import hashlib

import pytest
from pyspark.sql import functions as F

from fundtrace.llm import manifest


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def leaf(row):
    return digest("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row))


def tree(nodes):
    levels = [nodes]
    while len(levels[-1]) > 1:
        levels.append([digest("".join(levels[-1][i : i + 16])) for i in range(0, len(levels[-1]), 16)])
    return levels


def beside(levels, place):
    out = []
    for level in levels[:-1]:
        start = place // 16 * 16
        out.append(("".join(level[start:place]), "".join(level[place + 1 : start + 16])))
        place //= 16
    return out


def expected_manifest(rows):
    groups = {}
    for row in rows:
        groups.setdefault(row[1], []).append(row)
    order = sorted(groups, key=lambda s: (s is not None, (s or "").encode()))
    leaves = {s: [leaf(r) for r in sorted(groups[s], key=lambda r: (r[0], leaf(r)))] for s in order}
    trees = {s: tree(leaves[s]) for s in order}
    top = tree([trees[s][-1][0] for s in order])
    return sorted((h, trees[s][-1][0], top[-1][0], beside(trees[s], i) + beside(top, k)) for k, s in enumerate(order) for i, h in enumerate(leaves[s]))


def rows_of(sizes):
    rows = [(10 * i + k, source, None if i % 7 == 0 else "en", i, None if i % 11 == 0 else f"Text é {i}") for k, (source, n) in enumerate(sizes.items()) for i in range(n)]
    return rows + rows[:1]  # one row repeats


@pytest.fixture
def frame(spark):
    schema = "doc_id bigint, source string, lang string, n_chars int, text string, place int, tree string, leaf string"
    return lambda rows: spark.createDataFrame([(*r, 1, "t", None) for r in rows], schema).repartition(5)


@pytest.mark.parametrize("block_levels", [1, 3])
def test_every_proof(frame, block_levels):
    rows = rows_of({"hot": 1045, None: 257, "": 1, "Zeta": 16, "é": 17, "a": 273} | {f"s{i:02}": 1 + i % 3 for i in range(30)})
    docs = frame(rows).withColumn("leaf", manifest.leaf_hash([F.col(c) for c in manifest.ROW]))
    got = manifest.dataset_manifest(docs, "source", ["doc_id"], "leaf", ["doc_id"], block_levels)
    got = got.withColumn("again", manifest.folded(F.col("leaf"), F.col("proof"))).collect()
    assert sorted((r["leaf"], r["subroot"], r["root"], [tuple(level) for level in r["proof"]]) for r in got) == expected_manifest(rows)
    assert all(r["again"] == r["root"] for r in got)


def test_tampered_rows_are_seen(frame):
    rows = rows_of({"a": 40, None: 3})
    docs = frame(rows).withColumn("delivered_text", F.when(F.col("doc_id") % 20 == 0, F.lower("text")).otherwise(F.col("text")))
    checked = {(r["doc_id"], r["verified"]) for r in manifest.delivery_check(docs).collect()}
    assert checked == {(r[0], r[0] % 20 != 0 or r[4] is None) for r in rows}


def test_single_row_and_empty_table(frame):
    row = (1, "a", None, None, "")
    only = manifest.delivery_check(frame([row]).withColumn("delivered_text", F.col("text"))).first()
    assert (only["leaf"], only["subroot"], only["root"], only["proof_sha256"], only["verified"]) == (*[leaf(row)] * 3, digest(""), True)
    assert manifest.delivery_check(frame([]).withColumn("delivered_text", F.col("text"))).count() == 0
