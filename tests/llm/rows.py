"""Small document tables made up for the tests."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, SparkSession

SYLLABLES = ("an", "be", "dor", "el", "fi", "gu", "ha", "is", "ko", "lu")


def prose(seed: int, words: int) -> str:
    pick = random.Random(seed)
    return " ".join("".join(pick.choices(SYLLABLES, k=pick.randint(1, 4))) for _ in range(words))


def edited(text: str, seed: int, changes: int) -> str:
    pick, words = random.Random(seed), text.split(" ")
    for _ in range(changes):
        words[pick.randrange(len(words))] = prose(pick.randrange(10**9), 1) + "x"
    return " ".join(words)


def odd_documents() -> list[tuple]:
    """Prose, copies, near copies, shared passages, repeated rows, nulls, empty and long texts."""
    base, passage = prose(1, 150), prose(2, 60)
    rows = [(i, prose(100 + i, 20 + 7 * i), f"s{i % 3}") for i in range(12)]
    rows += [(20, base, "s0"), (21, base, None), (22, base.upper(), "s1")]
    rows += [(30 + i, edited(base, i, i), "s0") for i in range(8)]
    rows += [(40 + i, prose(200 + i, 40) + "\n" + passage + ". " + prose(300 + i, 30), "s2") for i in range(3)]
    rows += [(50, None, "s1"), (51, "", "s1"), (52, " \n\t", None), (53, "one", "s1"), (54, "one", "s1"), (55, "three short words", "")]
    rows += [(60, "aé́ ß" * 90, "s2"), (61, "x" * 5000, "s2"), (62, prose(9, 9000), "s2"), (63, "ha " * 800, "s2")]
    return rows + [rows[3], rows[-6]]


def documents(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """The rows as documents, with further columns named like ones the operators make."""
    extra = [(*r, 1, "k", 2.5) for r in rows]
    return spark.createDataFrame(extra, "doc_id bigint, text string, source string, size int, key string, statistics double").repartition(3)
