"""Joins on accounts of which a few hold a large part of all rows.

A join deals rows to tasks by key, so one clearing account with a third of all
rows keeps one task busy long after the others are done.  A sketch finds such
keys in one pass.  Their rows are then dealt to several tasks each, and the other
side's rows for them are copied to all of these; every other key stays whole.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: A key with more than this share of all rows is split.  There can be 200 such keys at most.
SHARE = 0.005
TRACKED = 10_000

#: A task handles this many rows in no time, so keys with fewer stay whole.
LEAST_ROWS = 10_000


def top_keys(key: str) -> Column:
    """Aggregate that estimates the most frequent values of ``key`` and all rows; see ``parts_of``."""
    return F.struct(F.expr(f"approx_top_k({key}, {int(1 / SHARE)}, {TRACKED})").alias("keys"), F.count(F.lit(1)).alias("rows"))


def parts_of(top) -> dict[str, int]:
    """Into how many parts each heavy key is to be split, from a collected ``top_keys``."""
    least = max(top["rows"] * SHARE, LEAST_ROWS)
    return {k["item"]: -int(-k["count"] // least) for k in top["keys"] if k["item"] is not None and k["count"] > least}


def heavy_keys(rows: DataFrame, key: str) -> dict[str, int]:
    """The heavy values of ``key`` in ``rows``, and into how many parts to split each."""
    return parts_of(rows.agg(top_keys(key).alias("top")).first()["top"])


def spread_join(rows: DataFrame, other: DataFrame, key: str, parts: dict[str, int], how: str = "inner") -> DataFrame:
    """``rows.join(other, key, how)`` for an inner or left join, with the rows of heavy keys split into ``parts``."""
    if how not in ("inner", "left"):
        raise ValueError(f"a {how} join would repeat or lose the copied rows")
    if not parts:
        return rows.join(other, key, how)
    sizes = F.create_map(*(F.lit(v) for entry in parts.items() for v in entry))
    count = F.coalesce(F.try_element_at(sizes, F.col(key)), F.lit(1))
    dealt = rows.withColumn("_part", F.pmod(F.xxhash64(*rows.columns), count).cast("int"))
    copied = other.withColumn("_part", F.explode(F.sequence(F.lit(0), count - 1)))
    return dealt.join(copied, [key, "_part"], how).drop("_part")
