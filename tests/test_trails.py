"""Laundering trails and account alerts on made-up transfers."""

import datetime
import random

from fundtrace.operators.alerts import account_alerts
from fundtrace.operators.trails import laundering_trails

SCHEMA = "txn_id long, ts timestamp_ntz, from_account string, to_account string, is_laundering int"
START = datetime.datetime(2024, 3, 1)


def brute_trails(rows):
    """Spreads arrivals transfer by transfer, one trail length after the other."""
    rows = [r for r in rows if None not in r[1:4]]
    ends = {r[0]: 1 for r in rows if r[4] == 1}
    length, last = 1, set(ends)
    while last:
        length += 1
        tips = [r for r in rows if r[0] in last]
        last = {r[0] for r in rows if r[0] not in ends and any(t[3] == r[2] and t[1] < r[1] for t in tips)}
        ends |= dict.fromkeys(last, length)
    out = {}
    for r in rows:
        if r[0] in ends:
            ts, hops, own, onward = out.get(r[3], (r[1], ends[r[0]], 0, 0))
            out[r[3]] = (min(ts, r[1]), min(hops, ends[r[0]]), own + (r[4] == 1), onward + (r[4] != 1))
    return out


def test_trails_match_brute_force(spark):
    for seed in (1, 2):
        rng = random.Random(seed)
        rows = [(n, START + datetime.timedelta(minutes=rng.randrange(60)), rng.choice("ABCDEFGHIJKLMNOP"), rng.choice("ABCDEFGHIJKLMNOPQR"), int(n % 25 == 0)) for n in range(70)]
        rows += [(100, None, "A", "Z", 1), (101, START, None, "Y", 1), (102, START, "A", None, 1)]
        got = {r["account"]: tuple(r)[1:] for r in laundering_trails(spark.createDataFrame(rows, SCHEMA)).collect()}
        assert got == brute_trails(rows)


def test_trails_have_no_length_limit(spark):
    rows = [(n, START + datetime.timedelta(hours=n), f"a{n}", f"a{n + 1}", int(n == 0)) for n in range(14)]
    got = {r["account"]: r["hops"] for r in laundering_trails(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got == {f"a{n}": n for n in range(1, 15)}


def test_trails_of_clean_transfers_are_empty(spark):
    assert laundering_trails(spark.createDataFrame([(1, START, "A", "B", 0)], SCHEMA)).count() == 0


def test_alerts_name_their_layers(spark):
    rows = spark.createDataFrame([(1, START, "A", "B", 0), (2, START, "C", "C", 0), (3, START, "D", None, 0)], SCHEMA)
    scores = spark.createDataFrame([(1, 0.2, 0.0), (2, 0.9, 1.0), (3, 0.8, 1.0)], "txn_id long, score double, prediction double")
    flagged = spark.createDataFrame([("A", True, False, 0), ("D", False, False, 2)], "account string, is_fan_out boolean, is_fan_in boolean, cycle_count long")
    owners = spark.createDataFrame([("A", "e2"), ("A", "e1"), ("C", None)], "account_number string, entity_id string")
    got = sorted(tuple(r) for r in account_alerts(rows, scores, flagged, owners).collect())
    assert got == [
        ("A", "graph", True, False, 0, 0, 0.2, "e1"),
        ("C", "model", False, False, 0, 1, 0.9, None),
        ("D", "both", False, False, 2, 1, 0.8, None),
    ]
