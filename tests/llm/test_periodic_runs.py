"""Periodic runs against a search that tries every period."""

import hashlib
import random
from fractions import Fraction

import pytest

from fundtrace.llm import periodic_runs
from tests.llm.rows import documents, odd_documents, prose


def all_runs(words, shortest=24, repeats=3):
    found = {}
    for period in range(1, len(words) // repeats + 1):
        i = 0
        while i + period < len(words):
            j = i
            while j + period < len(words) and words[j] == words[j + period]:
                j += 1
            if j + period - i >= max(shortest, repeats * period):
                found.setdefault((i, j + period), period)
            i = max(j, i + 1)
    return sorted((i, end - i, period) for (i, end), period in found.items())


def looping_texts(count):
    pick = random.Random(3)
    texts = []
    for _ in range(count):
        letters, words = pick.choice(["ab", "abcdefgh"]), []
        while len(words) < 160:
            words += pick.choices("abcdefghij", k=pick.randint(0, 15))
            words += (pick.choices(letters, k=pick.randint(1, 14)) * 80)[: pick.randint(1, 90)]
        texts.append(" ".join(words))
    return texts


@pytest.fixture(scope="module")
def rows():
    odd = [r for r in odd_documents() if len(r[1] or "") < 20_000]
    return odd + [(100 + i, text, "s0") for i, text in enumerate(looping_texts(150))] + [(400, "A a\x0b" * 40 + prose(5, 30), "s1"), (401, "é\u00a0x " * 24, "s1")]


def test_runs_and_collapsed_texts(spark, rows):
    expected = []
    for doc_id, text, _ in rows:
        words = (text or "").encode().split()
        runs = all_runs(words)
        dropped = {k for start, length, period in runs for k in range(start + period, start + length)}
        expected.append((doc_id, len(words), runs, b" ".join(w for k, w in enumerate(words) if k not in dropped).decode()))
    got = periodic_runs.periodic_runs(documents(spark, rows)).collect()
    assert sorted((r["doc_id"], r["n_words"], [tuple(run) for run in r["runs"]], r["collapsed"]) for r in got) == sorted(expected)
    assert sum(len(e[2]) for e in expected) > 150


def test_digest_names_the_run_with_most_repeats(spark, rows):
    got = sorted(tuple(r) for r in periodic_runs.run_digest(documents(spark, rows)).collect() if r["doc_id"] >= 100)
    for row, (doc_id, text, _) in zip(got, sorted(r for r in rows if r[0] >= 100), strict=True):
        runs = all_runs(text.encode().split())
        best = min(runs, key=lambda r: (-Fraction(r[1], r[2]), r[0], r[2])) if runs else (None, None, None)
        lines = "".join(f"{s},{n},{p}\n" for s, n, p in runs)
        milli = 1000 * best[1] // best[2] if runs else None
        assert row[:7] == (doc_id, len(runs), *best, milli, hashlib.sha256(lines.encode()).hexdigest())


def test_empty_table_and_short_repeats(spark):
    assert periodic_runs.run_digest(documents(spark, [])).count() == 0
    with pytest.raises(ValueError):
        periodic_runs.periodic_runs(documents(spark, []), repeats=2)
