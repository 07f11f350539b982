"""Graph semantics on small exact graphs, and properties on random ones."""

import itertools

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from fundtrace.operators import components, cycles, graph
from tests.helpers import graph_rows, parse_graph

EXAMPLE = "H>A:1 H>B:1 H>C:0 H>D:0 H>H:0 H>A:0 A>Z:1 B>Z:1 C>Z:0 D>Z:0 E>Z:0 Z>E:1 P>Q:1 Q>R:1 R>P:0"


def edges_of(spark, transfers):
    return graph.edges(graph_rows(spark, transfers))


def test_last_transfer_labels_edge_and_sizes(spark):
    edges = edges_of(spark, parse_graph(EXAMPLE))
    size = graph.graph_size(edges).first()
    assert (size["nodes"], size["edges"], size["self_loops"], size["multi_transfer_edges"]) == (10, 14, 1, 1)
    ha = edges.where("src = 'H' AND dst = 'A'").first()
    assert ha["transfers"] == 2 and ha["is_laundering"] == 0 and ha["last_txn_id"] == 6


def test_fans_cycles_and_flagged(spark):
    edges = edges_of(spark, parse_graph(EXAMPLE))
    fan_out = graph.fans(edges, "out", 5)
    fan_in = graph.fans(edges, "in", 5)
    assert [tuple(r) for r in fan_out.collect()] == [("H", "FAN_OUT", 5, 1)]
    assert [tuple(r) for r in fan_in.collect()] == [("Z", "FAN_IN", 5, 2)]
    found = cycles.simple_cycles(edges)
    assert sorted((r["path"], r["laundering_edges"]) for r in found.collect()) == [("E>Z", 1), ("P>Q>R", 2)]
    flagged = graph.flagged(fan_out, fan_in, found)
    assert sorted(r["account"] for r in flagged.collect()) == ["E", "H", "P", "Q", "R", "Z"]


def test_fan_in_is_fan_out_of_reversed_graph(spark):
    edges = edges_of(spark, parse_graph(EXAMPLE))
    direct = sorted(tuple(r)[0::2] for r in graph.fans(edges, "in", 2).collect())
    mirrored = sorted(tuple(r)[0::2] for r in graph.fans(graph.reversed_edges(edges), "out", 2).collect())
    assert direct == mirrored


def ring(n):
    return [(f"v{i:02d}", f"v{(i + 1) % n:02d}", 0) for i in range(n)]


def complete(n):
    return [(f"v{a}", f"v{b}", 0) for a in range(n) for b in range(n) if a != b]


def test_generated_cycle_counts(spark):
    assert cycles.simple_cycles(edges_of(spark, ring(10))).count() == 1
    assert cycles.simple_cycles(edges_of(spark, ring(11))).count() == 0
    assert cycles.simple_cycles(edges_of(spark, complete(4))).count() == 20
    assert cycles.simple_cycles(edges_of(spark, complete(5))).count() == 84
    acyclic = [("a", "b", 0), ("b", "c", 0), ("a", "c", 0)]
    assert cycles.simple_cycles(edges_of(spark, acyclic)).count() == 0


def test_budget_is_enforced(spark):
    try:
        cycles.simple_cycles(edges_of(spark, complete(6)), path_budget=10)
    except cycles.CycleSearchBudgetExceeded:
        return
    raise AssertionError("the search should have failed on its budget")


def brute_cycles(edge_set, max_length=10):
    adj = {}
    for s, d in edge_set:
        if s != d:
            adj.setdefault(s, set()).add(d)
    found = set()
    for root in sorted(adj):
        stack = [[root]]
        while stack:
            path = stack.pop()
            for nxt in adj.get(path[-1], ()):
                if nxt == root and len(path) >= 2:
                    found.add(">".join(path))
                elif nxt > root and nxt not in path and len(path) < max_length:
                    stack.append(path + [nxt])
    return found


def brute_core(edge_set):
    live = {(s, d) for s, d in edge_set if s != d}
    while True:
        has_in = {d for _, d in live}
        has_out = {s for s, _ in live}
        kept = {(s, d) for s, d in live if s in has_in and d in has_out}
        if kept == live:
            return {a for e in live for a in e}
        live = kept


def brute_components(edge_set):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            x = parent[x]
        return x

    for s, d in edge_set:
        a, b = find(s), find(d)
        if a != b:
            parent[max(a, b)] = min(a, b)
    nodes = {a for e in edge_set for a in e}
    return {n: find(n) for n in nodes}


edge_lists = st.lists(
    st.tuples(st.sampled_from("abcdefg"), st.sampled_from("abcdefg")), min_size=1, max_size=18
)


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(edge_lists)
def test_cycles_core_and_components_match_brute_force(spark, pairs):
    transfers = [(s, d, 0) for s, d in pairs]
    edges = edges_of(spark, transfers)
    edge_set = set(pairs)
    assert {r["path"] for r in cycles.simple_cycles(edges, 6).collect()} == brute_cycles(edge_set, 6)
    assert {r["account"] for r in cycles.core_accounts(edges).collect()} == brute_core(edge_set)
    labels = {r["account"]: r["component"] for r in components.weak_components(edges).collect()}
    assert labels == brute_components(edge_set)
    deg = graph.degrees(edges).collect()
    assert sum(r["out_degree"] for r in deg) == sum(r["in_degree"] for r in deg) == len(edge_set)


def test_cycles_through_changed_edges(spark):
    edges = edges_of(spark, complete(4) + ring(10))
    seeds = spark.createDataFrame([("v0", "v1")], "src string, dst string")
    through = {r["path"] for r in cycles.cycles_through(edges, seeds).collect()}
    every = {r["path"] for r in cycles.simple_cycles(edges).collect()}
    expected = {p for p in every if any(f"{a}>{b}" in p + ">" + p.split(">")[0] for a, b in [("v0", "v1")])}
    assert through == expected


def test_cycles_through_many_changed_edges_are_found_once(spark):
    edges = edges_of(spark, complete(5) + ring(7))
    every = sorted(r["path"] for r in cycles.simple_cycles(edges).collect())
    assert sorted(r["path"] for r in cycles.cycles_through(edges, edges).collect()) == every
    some = edges.where("src < dst")
    through = sorted(r["path"] for r in cycles.cycles_through(edges, some).collect())
    assert through == every  # every cycle goes up somewhere


def test_cycle_edges_close_the_walk(spark):
    edges = edges_of(spark, [("a", "b", 0), ("b", "c", 0), ("c", "a", 0)])
    found = cycles.simple_cycles(edges)
    assert sorted(tuple(r)[1:] for r in cycles.cycle_edges(found).collect()) == [("a", "b"), ("b", "c"), ("c", "a")]


def test_components_of_two_groups(spark):
    pairs = [("a", "b"), ("c", "b"), ("x", "y"), ("y", "x"), ("z", "z")]
    report = components.component_report(edges_of(spark, [(s, d, 0) for s, d in pairs]))
    got = {r["account"]: (r["component"], r["component_size"], r["component_edges"]) for r in report.collect()}
    assert got == {
        "a": ("a", 3, 2), "b": ("a", 3, 2), "c": ("a", 3, 2),
        "x": ("x", 2, 2), "y": ("x", 2, 2), "z": ("z", 1, 1),
    }
    assert len(list(itertools.chain(got))) == 6
