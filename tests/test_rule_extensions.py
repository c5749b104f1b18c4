"""Revenue sets, multilevel rules, backtests, next purchases and significance against plain versions."""

from __future__ import annotations

import datetime as dt
import math
import random
from collections import Counter, defaultdict
from itertools import combinations
from math import comb

import pytest

from cobuy.functions.schemas import LINE_ITEM_SCHEMA
from cobuy.operators import mining, multilevel, revenue, sequences, significance
from cobuy.operators.backtest import backtest
from cobuy.operators.baskets import baskets_from_lines
from cobuy.operators.clean import dedup_lines
from cobuy.plans import retail, segments

T0 = dt.datetime(2025, 5, 1, 9, 30, 0)
CATEGORIES = {"a": "x", "b": "x", "c": "y", "d": "y", "e": "x", "f": "f"}


@pytest.fixture(scope="module")
def lines(spark):
    # Made-up till lines: six products, one far dearer than the rest, one missing from the catalog,
    # the same name under two ids, an infinite price and a guest who buys most.
    draw, rows = random.Random(7), []
    for t in range(400):
        time = T0 + dt.timedelta(hours=draw.randrange(4000))
        customer = "guest" if draw.random() < 0.4 else draw.choice([None, *(f"C{i}" for i in range(40))])
        for name in draw.sample("aabbcdefg", draw.randint(1, 5)):
            price = 900.0 if name == "f" and t % 40 == 0 else 0.5 + ord(name) % 7
            rows.append((f"T{t:04d}", customer, time, f"P{name}{draw.randint(0, 1)}", name, "c", draw.randint(1, 3), price, T0))
    rows.append(("T0001", "C1", T0, "Pz", "a", "c", 1, float("inf"), T0))
    return spark.createDataFrame(rows, LINE_ITEM_SCHEMA)


@pytest.fixture(scope="module")
def catalog(spark):
    return spark.createDataFrame([(f"P{k}", k, v, 1.0) for k, v in CATEGORIES.items()], "product_id string, product_name string, category string, base_price double")


@pytest.fixture(scope="module")
def baskets(lines):
    return baskets_from_lines(lines, keep=("timestamp", "customer_id")).persist()


def test_revenue_sets_equal_brute_force(lines):
    earned, total = defaultdict(lambda: defaultdict(float)), 0.0
    for r in dedup_lines(lines).collect():
        if math.isfinite(r.price):
            earned[r.transaction_id][r.product_name] += r.quantity * r.price
            total += r.quantity * r.price
    want, freq = Counter(), Counter()
    for basket in earned.values():
        for k in range(1, len(basket) + 1):
            for items in combinations(sorted(basket), k):
                want[items] += sum(basket[i] for i in items)
                freq[items] += 1
    want = {items: v for items, v in want.items() if v >= 0.05 * total}
    got = {tuple(r["items"]): r for r in revenue.revenue_itemsets(dedup_lines(lines), 0.05).collect()}
    assert set(got) == set(want) and max(map(len, got)) > 1
    # Sets with the dear product are kept although few baskets hold them.
    assert min(freq[items] for items in got) < 0.05 * len(earned)
    for items, r in got.items():
        assert (r.num_items, r.freq) == (len(items), freq[items])
        assert r.revenue == pytest.approx(want[items]) and r.revenue_share == pytest.approx(want[items] / total)


def test_no_lines_earn_nothing(lines):
    assert revenue.revenue_itemsets(dedup_lines(lines.limit(0))).count() == 0


def test_multilevel_rules_equal_brute_force(baskets, catalog):
    own = lambda product: "c" + CATEGORIES.get(product, "Unknown")
    n, counts = baskets.count(), Counter()
    for r in baskets.collect():
        elements = sorted({own(p) for p in r["items"]} | {"p" + p for p in r["items"]})
        for k in range(1, len(elements) + 1):
            counts.update(c for c in combinations(elements, k) if not any(x[0] == "p" and own(x[1:]) in c for x in c))
    frequent = {c: f for c, f in counts.items() if f >= math.ceil(0.04 * n)}
    want = set()
    for items, f in frequent.items():
        for y in items if len(items) > 1 else ():
            rest = tuple(x for x in items if x != y)
            if (confidence := f / frequent[rest]) >= 0.2:
                sides = [tuple(x[1:] for x in rest if x[0] == level) for level in "pc"]
                want.add((*sides, y[1:], {"p": "product", "c": "category"}[y[0]], confidence, confidence / (frequent[(y,)] / n), f / n))
    got = multilevel.multilevel_rules(baskets, catalog, 0.04, 0.2).collect()
    assert {(tuple(r[0]), tuple(r[1]), *r[2:]) for r in got} == want and len(got) == len(want)


def test_rules_without_categories_are_the_association_rules(spark, sf_small):
    got = retail.multilevel_rules(spark, sf_small).filter("size(antecedent_categories) = 0 AND consequent_level = 'product'")
    want = retail.association_rules(spark, sf_small).select("antecedent", "consequent", "confidence", "lift", "support")
    assert sorted(map(tuple, got.select("antecedent_products", "consequent", "confidence", "lift", "support").collect())) == sorted(map(tuple, want.collect()))


def test_backtest_equals_brute_force(baskets):
    cut = T0 + dt.timedelta(days=80)
    before = baskets.filter(baskets.timestamp < cut)
    rules = mining.association_rules(mining.mine_itemsets(before, 0.02), 0.2)
    ranked = [(set(r.antecedent), r.consequent) for r in retail.ranked_rules(rules).orderBy("rank").collect()]
    common = Counter(i for r in before.collect() for i in r["items"])
    common = sorted(common, key=lambda i: (-common[i], i))
    want = defaultdict(lambda: [0, 0, 0, 0])
    for r in baskets.filter(baskets.timestamp >= cut).collect():
        for hidden in r["items"] if len(r["items"]) > 1 else ():
            rest = set(r["items"]) - {hidden}
            named = list(dict.fromkeys(y for x, y in ranked if x <= rest and y not in rest))[:3]
            usual = [i for i in common if i not in rest][:3]
            for k, hit in enumerate((True, bool(named), hidden in named, hidden in usual)):
                want[f"{r.timestamp:%Y-%m}"][k] += hit
    got = backtest(before, baskets.filter(baskets.timestamp >= cut), rules).collect()
    assert {r.month: [r.trials, r.covered, r.hits, r.baseline_hits] for r in got} == want and len(want) > 1
    assert all(r.hits <= r.covered <= r.trials and r.hit_rate == r.hits / r.trials for r in got)


def test_next_purchases_equal_brute_force(baskets):
    visits = defaultdict(list)
    for r in baskets.collect():
        if r.customer_id is not None:
            visits[r.customer_id].append((r.timestamp, r.transaction_id, r["items"]))
    ever, steps = Counter(), Counter()
    for own in visits.values():
        own.sort()
        ever.update({i for v in own for i in v[2]})
        steps.update({(a, b) for x, y in combinations(own, 2) for a in x[2] for b in y[2]})
    n, found = len(visits), []
    for (a, b), f in steps.items():
        if a != b and f >= math.ceil(0.3 * n):
            found.append((-(f / ever[a] / (ever[b] / n)), -(f / ever[a]), a, b))
    want = []
    for customer, own in visits.items():
        last, named = own[-1][2], {}
        for lift, confidence, a, b in sorted(found):
            if a in last and b not in last and b not in named:
                named[b] = (a, -confidence, -lift)
        want += [(customer, k, b, *named[b]) for k, b in enumerate(list(named)[:3], 1)]
    patterns = sequences.purchase_sequences(baskets, 0.3, 2, hot_baskets=60)
    assert sorted(map(tuple, sequences.next_purchases(baskets, patterns).collect())) == sorted(want)
    assert {"guest"} < {w[0] for w in want}


def test_monthly_sequences_are_those_of_each_month(spark, sf_small):
    got = segments.purchase_sequences_by_month(spark, sf_small)
    b = retail.till_baskets(spark, sf_small, keep=("timestamp", "customer_id"))
    want = sequences.purchase_sequences(b.filter("date_format(timestamp, 'yyyy-MM') = '2025-12'"), 0.02)
    assert sorted(map(tuple, got.filter("month = '2025-12'").drop("month").collect())) == sorted(map(tuple, want.collect()))
    assert got.select("month").distinct().count() == 12


def test_mining_a_month_reads_its_own_baskets_alone(spark, sf_small, monkeypatch):
    read = []

    def mine(baskets, min_support):
        read.append({path.split("/month=")[1].split("/")[0] for path in baskets.inputFiles()})
        return baskets.select("items")

    monkeypatch.setattr(segments, "purchase_sequences", mine)
    got = segments.purchase_sequences_by_month(spark, sf_small)
    assert sorted(map(sorted, read)) == [[f"2025-{m:02d}"] for m in range(1, 13)]
    assert got.count() == retail.till_baskets(spark, sf_small, keep=("customer_id",)).filter("customer_id IS NOT NULL").count()


def test_chances_equal_exact_sums():
    draw = random.Random(1)
    for _ in range(500):
        total = draw.randint(1, 300)
        marked, drawn = draw.randint(0, total), draw.randint(0, total)
        hits = draw.randint(0, drawn)
        exact = sum(comb(marked, j) * comb(total - marked, drawn - j) for j in range(hits, min(marked, drawn) + 1)) / comb(total, drawn)
        assert significance.chance_of_at_least(hits, drawn, marked, total) == pytest.approx(exact, rel=1e-8, abs=1e-290)


def test_significant_rules_equal_plain_selection(baskets):
    mined = mining.mine_itemsets(baskets, 0.02)
    sets = [set(r["items"]) for r in baskets.collect()]
    f = lambda items: sum(items <= s for s in sets)
    tested = []
    for r in mining.association_rules(mined, 0.2).collect():
        x, y = set(r.antecedent), {r.consequent}
        p = max(significance.chance_of_at_least(f(x | y), f(x), f(x - {z} | y), f(x - {z})) for z in x)
        tested.append((p, tuple(r.antecedent), r.consequent))
    tested.sort()
    last = max((k for k, t in enumerate(tested, 1) if t[0] <= 0.3 * k / len(tested)), default=0)
    got = significance.significant_rules(mined, 0.2, false_share=0.3).collect()
    assert {(tuple(r.antecedent), r.consequent) for r in got} == {t[1:] for t in tested[:last]}
    assert all(r.p_value == pytest.approx(dict((t[1:], t[0]) for t in tested)[tuple(r.antecedent), r.consequent]) for r in got)


def test_next_purchases_leave_customers_in_place(spark, baskets):
    """Joined by item, all customers who bought a popular one would meet in one task."""
    patterns = sequences.purchase_sequences(baskets, 0.2, max_items=2)
    limit = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(limit)
    spark.conf.set(limit, "-1")
    try:
        plan = sequences.next_purchases(baskets, patterns)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set(limit, before)
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
