"""Connected components against a brute-force search on small built graphs."""

from __future__ import annotations

import random

from feedlake.operators.graph import connected_components, least_costs


def _brute(edges):
    adj = {}
    for a, b in edges:
        if a is None or b is None or a == b:
            continue
        adj.setdefault(a, set()).add(b)
        adj.setdefault(b, set()).add(a)
    comp = {}
    for start in sorted(adj):
        if start in comp:
            continue
        seen, stack = {start}, [start]
        while stack:
            for n in adj[stack.pop()]:
                if n not in seen:
                    seen.add(n)
                    stack.append(n)
        least = min(seen)
        for n in seen:
            comp[n] = least
    return comp


def test_components_match_brute_force(spark):
    rng = random.Random(7)
    # a long path (a bus route), a cycle, a star, repeated and reversed edges, self-loops and nulls
    edges = [(f"p{i:03d}", f"p{i + 1:03d}") for i in range(60)]
    edges += [("c1", "c2"), ("c2", "c3"), ("c3", "c1"), ("c2", "c1")]
    edges += [("hub", f"s{i}") for i in range(10)]
    edges += [("z", "z"), (None, "q"), ("p030", "p030")]
    edges += [(f"r{rng.randrange(40)}", f"r{rng.randrange(40)}") for _ in range(50)]
    df = spark.createDataFrame(edges, "src string, dst string")
    got = {r.node: r.component for r in connected_components(df).collect()}
    assert got == _brute(edges)


def test_least_costs_match_all_ways(spark):
    dice = random.Random(4)
    nodes = [f"n{i}" for i in range(14)]
    links = [(dice.choice(nodes[:11]), dice.choice(nodes), float(dice.randrange(0, 50))) for _ in range(30)]
    links += [("p", "q", 1.0), ("q", "r", 2.0), ("p", "r", 9.0)]
    names = sorted({n for a, b, _ in links for n in (a, b)})
    best = {}
    for a, b, c in links:
        if a != b:
            best[a, b] = min(c, best.get((a, b), c))
    for via in names:
        for a in names:
            for b in names:
                if a != b and (a, via) in best and (via, b) in best:
                    best[a, b] = min(best.get((a, b), float("inf")), best[a, via] + best[via, b])
    found = least_costs(spark.createDataFrame(links, "src string, dst string, cost double"))
    assert {(r.src, r.dst): r.cost for r in found.collect()} == best
    assert least_costs(spark.createDataFrame([], "src string, dst string, cost double")).collect() == []
