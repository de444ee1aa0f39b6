import random
from collections import deque

import pytest

from feedframe.operators.line_changes import fewest_changes
from feedframe.plans import stop_jobs

SCHEMA = "line_a string, line_b string"


def searched(pairs):
    """Changes between all joined lines, by one plain search from each line."""
    near = {}
    for a, b in pairs:
        near.setdefault(a, set()).add(b)
        near.setdefault(b, set()).add(a)
    found = set()
    for start in near:
        away, queue = {start: 0}, deque([start])
        while queue:
            for b in near[a := queue.popleft()]:
                if b not in away:
                    away[b] = away[a] + 1
                    queue.append(b)
        found |= {(start, b, n) for b, n in away.items() if start < b}
    return found


def networks():
    rng = random.Random(7)
    yield "chain", [(f"l{i:03}", f"l{i + 1:03}") for i in range(70)]
    yield "random", {tuple(sorted(rng.sample("abcdefghijklmnopqrstuvwxyzABCDEFé", 2))) for _ in range(45)}
    yield "dense, with a tail", [(f"d{i:02}", f"d{j:02}") for i in range(40) for j in range(i + 1, 40) if (i * j) % 3] + [("d39", "t0"), ("t0", "t1"), ("t1", "t2"), ("t2", "t3")]
    yield "parts", [("a", "b"), ("b", "c"), ("n12", "N12")]
    yield "ring", [tuple(sorted((f"r{i}", f"r{(i + 1) % 19}"))) for i in range(19)]


@pytest.mark.parametrize("pairs", [p for _, p in networks()], ids=[n for n, _ in networks()])
def test_changes_equal_a_plain_search(spark, pairs):
    rows = [tuple(r) for r in fewest_changes(spark.createDataFrame(list(pairs), SCHEMA)).collect()]
    assert len(rows) == len(set(rows)) and set(rows) == searched(pairs)


def test_network_of_the_log(spark, tables_dir):
    shared = {(r.line_a, r.line_b) for r in stop_jobs.line_shared_stops(spark, tables_dir).collect()}
    rows = [tuple(r) for r in stop_jobs.line_fewest_changes(spark, tables_dir).collect()]
    assert {(a, b) for a, b, n in rows if n == 1} == shared and set(rows) == searched(shared)


def test_no_pairs(spark):
    assert fewest_changes(spark.createDataFrame([], SCHEMA)).count() == 0
