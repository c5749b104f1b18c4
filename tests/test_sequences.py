"""Purchase sequences against brute-force containment, with and without the hot-customer path."""

from __future__ import annotations

import datetime as dt
import itertools
import math
import random

import pytest

from cobuy.operators.sequences import purchase_sequences


def make(seed: int):
    rng = random.Random(seed)
    items = ["a", "b", "c", "d", "e f"]
    rows = []
    t0 = dt.datetime(2025, 1, 1)
    tid = 0
    customers = [f"C{i}" for i in range(40)] + ["GUEST"]
    for c in customers:
        n = 120 if c == "GUEST" else rng.randint(1, 5)
        for j in range(n):
            tid += 1
            k = rng.randint(1, 3)
            basket = sorted(set(rng.choices(items, k=k)))
            rows.append((c, t0 + dt.timedelta(hours=rng.randint(0, 2000)), f"T{tid:05d}", basket))
    return rows


def elements(max_items=3, items=("a", "b", "c", "d", "e f")):
    sets = [tuple(s) for k in (1, 2, 3) for s in itertools.combinations(items, k)]
    out = []
    for m in (1, 2, 3):
        for combo in itertools.product(sets, repeat=m):
            if sum(len(s) for s in combo) <= max_items:
                out.append(combo)
    return out


def contains(seq, pattern):
    i = 0
    for basket in seq:
        if i < len(pattern) and set(pattern[i]) <= set(basket):
            i += 1
    return i == len(pattern)


def brute(rows, min_support):
    by_c = {}
    for c, ts, tid, items in sorted(rows, key=lambda r: (r[0], r[1], r[2])):
        by_c.setdefault(c, []).append(items)
    n = len(by_c)
    bound = math.ceil(min_support * n)
    out = {}
    for p in elements():
        f = sum(contains(seq, p) for seq in by_c.values())
        if f >= bound:
            out[p] = f
    return out


@pytest.mark.parametrize("hot,chunk", [(10**9, 4096), (50, 7), (50, 1000), (1, 7)])
def test_matches_brute_force(spark, hot, chunk):
    rows = make(3)
    df = spark.createDataFrame(rows, "customer_id string, timestamp timestamp_ntz, transaction_id string, items array<string>")
    got = {tuple(tuple(s) for s in r["pattern"]): r["freq"] for r in purchase_sequences(df, 0.3, 3, hot, chunk).collect()}
    assert got == brute(rows, 0.3)


def test_no_task_gathers_the_sequences_of_an_item(spark):
    df = spark.createDataFrame(make(3), "customer_id string, timestamp timestamp_ntz, transaction_id string, items array<string>")
    found = purchase_sequences(df, 0.3)
    assert "ShuffledRDD" not in found._jdf.queryExecution().toRdd().toDebugString()
    assert found.count() == len(brute(make(3), 0.3))
