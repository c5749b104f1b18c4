"""Mining against brute-force subset counting, MLlib's own rules, and its laws."""

from __future__ import annotations

import itertools
import math
import random

import pytest
from pyspark.ml.fpm import FPGrowth
from pyspark.sql import functions as F

from cobuy.operators import mining as M
from cobuy.functions.exprs import rule_order
from cobuy.functions.ranking import global_rank


def random_baskets(seed: int, n: int = 300, vocab: int = 9, max_size: int = 6):
    rng = random.Random(seed)
    names = [f"item{i}" for i in range(vocab)] + ["Salt, coarse", "milk ", "Crème"]
    out = []
    for t in range(n):
        k = rng.randint(1, max_size)
        weights = [1.0 / (i + 1) for i in range(len(names))]
        picked = set()
        while len(picked) < k:
            picked.add(rng.choices(names, weights)[0])
        out.append((f"T{t}", sorted(picked)))
    return out


def brute_force(baskets, min_support):
    n = len(baskets)
    bound = math.ceil(min_support * n)
    counts = {}
    for _, items in baskets:
        for k in range(1, len(items) + 1):
            for sub in itertools.combinations(sorted(items), k):
                counts[sub] = counts.get(sub, 0) + 1
    return {s: c for s, c in counts.items() if c >= bound}, n


def brute_rules(frequent, n, min_conf):
    out = {}
    for z, fz in frequent.items():
        if len(z) < 2:
            continue
        for y in z:
            x = tuple(i for i in z if i != y)
            conf = fz / frequent[x]
            if conf >= min_conf:
                out[(x, y)] = (conf, conf / (frequent[(y,)] / n), fz / n)
    return out


@pytest.mark.parametrize("seed,support", [(1, 0.05), (2, 0.1), (3, 0.02)])
def test_itemsets_and_rules_match_brute_force(spark, seed, support):
    data = random_baskets(seed)
    df = spark.createDataFrame(data, "transaction_id string, items array<string>").repartition(5)
    m = M.mine_itemsets(df, support)
    got = {tuple(r["items"]): r["freq"] for r in m.itemsets.collect()}
    want, n = brute_force(data, support)
    assert got == want
    rules = {(tuple(r["antecedent"]), r["consequent"]): (r["confidence"], r["lift"], r["support"]) for r in M.association_rules(m, 0.3).collect()}
    assert rules == brute_rules(want, n, 0.3)


def test_grouped_mining_equals_mining_each_group(spark):
    data = random_baskets(4, n=400)
    rows = [(t, items, i % 3) for i, (t, items) in enumerate(data)]
    df = spark.createDataFrame(rows, "transaction_id string, items array<string>, g int")
    grouped = M.mine_itemsets(df, 0.07, group_cols=["g"])
    got = {(r["g"], tuple(r["items"])): r["freq"] for r in grouped.itemsets.collect()}
    want = {}
    for g in range(3):
        part = [(t, items) for t, items, gg in rows if gg == g]
        for s, c in brute_force(part, 0.07)[0].items():
            want[(g, s)] = c
    assert got == want


def test_rules_match_mllib(spark):
    data = random_baskets(5)
    df = spark.createDataFrame(data, "transaction_id string, items array<string>")
    model = FPGrowth(itemsCol="items", minSupport=0.05, minConfidence=0.25).fit(df)
    theirs = {
        (tuple(sorted(r["antecedent"])), r["consequent"][0]): (r["confidence"], r["lift"], r["support"])
        for r in model.associationRules.collect()
    }
    m = M.mine_itemsets(df, 0.05)
    ours = {(tuple(r["antecedent"]), r["consequent"]): (r["confidence"], r["lift"], r["support"]) for r in M.association_rules(m, 0.25).collect()}
    assert set(ours) == set(theirs)
    for k in ours:
        assert ours[k] == pytest.approx(theirs[k], rel=1e-12)


def test_laws(spark):
    data = random_baskets(6)
    df = spark.createDataFrame(data, "transaction_id string, items array<string>")
    low = M.mine_itemsets(df, 0.03)
    high = M.mine_itemsets(df, 0.08)
    lo = {tuple(r["items"]): r["freq"] for r in low.itemsets.collect()}
    hi = {tuple(r["items"]): r["freq"] for r in high.itemsets.collect()}
    assert set(hi) <= set(lo)
    for s, f in lo.items():
        for k in range(1, len(s)):
            for sub in itertools.combinations(s, k):
                assert lo[sub] >= f
    parts = spark.createDataFrame(data, "transaction_id string, items array<string>").repartition(7)
    again = M.mine_itemsets(parts, 0.03)
    assert {tuple(r["items"]): r["freq"] for r in again.itemsets.collect()} == lo


def test_global_rank_matches_single_partition_window(spark):
    from pyspark.sql import Window

    rows = [(f"k{i % 37}", float(i % 11), i) for i in range(2000)]
    df = spark.createDataFrame(rows, "a string, b double, c int").repartition(9)
    order = [F.col("b").desc(), F.col("a").asc(), F.col("c").asc()]
    ours = {r["c"]: r["rank"] for r in global_rank(df, order, num_partitions=5).collect()}
    assert ours == {r["c"]: r["rank"] for r in global_rank(df, order).collect()}
    ref = {r["c"]: r["rank"] for r in df.select("c", F.row_number().over(Window.orderBy(*order)).alias("rank")).collect()}
    assert ours == ref


def test_rule_order_is_total(spark):
    rules = spark.createDataFrame(
        [(["b"], "a", 0.5, 2.0, 0.1), (["a"], "b", 0.5, 2.0, 0.1), (["a", "c"], "b", 0.5, 2.0, 0.1)],
        "antecedent array<string>, consequent string, confidence double, lift double, support double",
    )
    ranked = [(r["antecedent"], r["consequent"]) for r in global_rank(rules, rule_order()).orderBy("rank").collect()]
    assert ranked == [(["a"], "b"), (["a", "c"], "b"), (["b"], "a")]


def test_ranks_of_many_rows_are_gapless(spark):
    df = spark.range(1_000_000).select(F.xxhash64("id").alias("h"), F.concat(F.lit("row "), F.col("id")).alias("extra"))
    ranked = global_rank(df, [F.col("h")], num_partitions=8)
    row = ranked.agg(F.count_distinct("rank"), F.min("rank"), F.max("rank")).first()
    assert tuple(row) == (1_000_000, 1, 1_000_000)


def test_a_group_of_one_basket_does_not_lower_the_bound_of_others(spark):
    # 2**22 subsets of each large basket would be frequent if one basket were enough.
    large = [(1, [f"i{k:02d}" for k in range(22) if (n + k) % 22]) for n in range(200)]
    df = spark.createDataFrame([*large, (2, ["a", "b"]), (None, ["a"])], "g int, items array<string>")
    got = M.mine_itemsets(df, 0.999, group_cols=["g"])
    assert {(r["g"], tuple(r["items"]), r["freq"]) for r in got.itemsets.collect()} == {
        (2, ("a",), 1), (2, ("b",), 1), (2, ("a", "b"), 1), (None, ("a",), 1)}
