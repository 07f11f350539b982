"""Rounds in time against an enumeration of all transfer sequences."""

import datetime
import random

from fundtrace.operators import cycles, graph, round_trips

START = datetime.datetime(2024, 3, 1)


def all_rounds(path, times):
    """Every round of a cycle as (minutes, first minute, origin)."""
    found, n = [], len(path)
    for first in range(n):
        open_ = [(t, t) for t in times.get((path[first], path[(first + 1) % n]), ())]
        for k in range(1, n):
            step = (path[(first + k) % n], path[(first + k + 1) % n])
            open_ = [(start, t) for start, at in open_ for t in times.get(step, ()) if t > at]
        found += [(at - start, start, path[first]) for start, at in open_]
    return found


def test_fastest_rounds(spark):
    rng = random.Random(12)
    rows = []
    for i in range(90):
        a, b = rng.sample("ABCDEFG", 2)
        minute = None if i % 29 == 0 else rng.randrange(0, 3000, 5)
        rows.append((i, minute, a, b))
    clean = spark.createDataFrame(
        [(i, None if m is None else START + datetime.timedelta(minutes=m), a, b, 1.0, "Euro", i % 2) for i, m, a, b in rows],
        "txn_id long, ts timestamp_ntz, from_account string, to_account string, amount_paid double, payment_currency string, is_laundering int",
    )
    times = {}
    for _, minute, a, b in rows:
        if minute is not None:
            times.setdefault((a, b), []).append(minute)
    found = cycles.simple_cycles(graph.edges(clean), 5).cache()
    want = set()
    for r in found.collect():
        rounds = all_rounds(r["accounts"], times)
        if rounds:
            minutes, start, origin = min(rounds)
            want.add((r["path"], r["length"], r["laundering_edges"], minutes, START + datetime.timedelta(minutes=start), origin))
    got = {tuple(r) for r in round_trips.round_trips(found, clean).collect()}
    assert got == want and 20 < len(want) < found.count()
