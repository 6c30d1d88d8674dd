"""Connected components of the payment graph against a brute-force union-find."""

from __future__ import annotations

import random

from eventlake import runs
from eventlake.plans import graph


def _brute(pairs):
    parent = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in pairs:
        parent.setdefault(a, a)
        parent.setdefault(b, b)
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    return {x: find(x) for x in parent}


def test_components_of_paths_cycles_and_self_loops(spark):
    rng = random.Random(5)
    pairs = [(i, i + 1) for i in range(100, 160)]            # a long path
    pairs += [(5, 3), (3, 9), (9, 5), (42, 42), (7, 8)]       # a cycle, a self-payment, a pair
    pairs += [(rng.randrange(1000, 1100), rng.randrange(1000, 1100)) for _ in range(80)]
    links = spark.createDataFrame(pairs, "a long, b long")
    got = {r.account_id: r.component for r in graph.connected_components(links).collect()}
    assert got == _brute(pairs)


def test_a_round_joins_every_linked_account_with_another(spark):
    pairs = [(i, 1000) for i in range(1, 60)]                 # many small ids around a large one
    pairs += [(2000 + i, 2001 + i) for i in range(40)]        # a path
    links = spark.createDataFrame(pairs, "a long, b long")
    sizes = {}
    for r in graph.tree_roots(links).collect():
        sizes[r.root] = sizes.get(r.root, 0) + 1
    assert sum(sizes.values()) == 101 and min(sizes.values()) >= 2


def test_components_run_reads_only_integer_accounts(spark, tables):
    payments = runs._payments(spark, tables)
    pairs = [(int(r.a), int(r.b)) for r in graph.payment_links(payments).collect()]
    got = {r.account_id: r.component for r in runs.payment_account_components_run(spark, tables).collect()}
    assert got == _brute(pairs)
