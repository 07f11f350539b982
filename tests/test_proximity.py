"""Scores near known laundering against a small dense solution."""

import random

import numpy as np
import pytest

from fundtrace.operators import proximity


def dense_scores(links, known, accounts):
    at = {a: i for i, a in enumerate(accounts)}
    start = np.array([a in known for a in accounts], float)
    start /= start.sum()
    move = np.zeros((len(accounts), len(accounts)))
    for a in accounts:
        following = [d for s, d in links if s == a]
        for d in following:
            move[at[d], at[a]] += 0.85 / len(following)
        move[:, at[a]] += start * (0.15 if following else 1.0)
    values = np.linalg.solve(np.vstack([(move - np.eye(len(accounts)))[:-1], np.ones(len(accounts))]), np.eye(len(accounts))[-1])
    return dict(zip(accounts, values))


def test_scores_and_lifts(spark):
    rng = random.Random(3)
    links = {(f"a{rng.randrange(40)}", f"a{rng.randrange(40)}") for _ in range(90)} | {("a1", "hub"), ("hub", "end"), ("x", "y"), ("a1", "a1")}
    links |= {(f"c{i}", f"c{i + 1}") for i in range(25)} | {("a1", "c0")}  # a long way from all known accounts
    rows = [(a, b, int(k % 17 == 1 and not a.startswith(("c", "x")))) for k, (a, b) in enumerate(sorted(links))]
    real = [(a, b) for a, b, _ in rows if a != b]
    accounts = sorted({a for link in real for a in link})
    known = {a for s, d, n in rows if n and s != d for a in (s, d)}
    near, usual = dense_scores(real, known, accounts), dense_scores(real, set(accounts), accounts)
    got = {r["account"]: r for r in proximity.proximity(spark.createDataFrame(rows, "src string, dst string, laundering_transfers int")).collect()}
    assert sorted(got) == accounts
    for a in accounts:
        assert got[a]["is_known"] == (a in known)
        assert got[a]["score"] == pytest.approx(near[a], rel=0.01, abs=1e-15) and got[a]["lift"] == pytest.approx(near[a] / usual[a], rel=0.01, abs=1e-12)
    assert got["x"]["score"] == got["y"]["lift"] == 0.0
    assert sum(r["score"] for r in got.values()) == pytest.approx(1)


def test_without_known_accounts(spark):
    assert proximity.proximity(spark.createDataFrame([("a", "b", 0)], "src string, dst string, laundering_transfers int")).count() == 0
