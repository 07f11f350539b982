"""One account with a third of all transfers: joins spread its rows, and the results stay the same."""

import datetime
import random
from collections import Counter

import pytest

from fundtrace.operators import components, heavy


@pytest.fixture
def every_key_may_be_heavy(monkeypatch):
    monkeypatch.setattr(heavy, "LEAST_ROWS", 1)


def hub_links(n=600):
    rng = random.Random(8)
    accounts = [f"a{i:03}" for i in range(240)]
    links = {("hub", rng.choice(accounts)) for _ in range(n // 3)} | {(rng.choice(accounts), "hub") for _ in range(n // 3)}
    return sorted(links | {tuple(rng.sample(accounts, 2)) for _ in range(n // 3)} | {("x", "y"), ("y", "z"), ("s", "s")})


def test_a_heavy_key_is_split_and_joined_whole(spark, every_key_may_be_heavy):
    rows = spark.createDataFrame([(i, "hub" if i % 3 == 0 else f"k{i}") for i in range(3000)], "id int, account string")
    other = spark.createDataFrame([("hub", 1), ("hub", 2), ("k1", 3)], "account string, value int")
    parts = heavy.heavy_keys(rows, "account")
    assert set(parts) == {"hub"} and parts["hub"] > 50
    for how in ("inner", "left"):
        joined = heavy.spread_join(rows, other, "account", parts, how)
        assert Counter(map(tuple, joined.collect())) == Counter(map(tuple, rows.join(other, "account", how).collect()))
    with pytest.raises(ValueError):
        heavy.spread_join(rows, other, "account", parts, "outer")
    assert heavy.heavy_keys(rows.where("id < 0"), "account") == {}


def test_components_around_a_hub(spark, every_key_may_be_heavy):
    links = hub_links()
    parent = {a: a for link in links for a in link}

    def top(a):
        while parent[a] != a:
            a = parent[a]
        return a

    for a, b in links:
        low, high = sorted((top(a), top(b)))
        parent[high] = low
    members, edges = Counter(map(top, parent)), Counter(top(a) for a, _ in links)
    got = components.component_report(spark.createDataFrame(links, "src string, dst string")).collect()
    assert {tuple(r) for r in got} == {(a, top(a), members[top(a)], edges[top(a)]) for a in parent}
