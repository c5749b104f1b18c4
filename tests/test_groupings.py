"""Shelf groups and shopping missions against plain versions on small tables."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from itertools import permutations

import numpy as np
import pytest

from cobuy.operators.missions import category_profiles, shopping_missions
from cobuy.plans import retail

CATALOG = "product_id string, product_name string, category string, base_price double"


def links_of(baskets):
    names = sorted({i for b in baskets for i in b})
    at, links = {n: i for i, n in enumerate(names)}, np.zeros((len(names), len(names)))
    for basket in baskets:
        for a, b in permutations(basket, 2):
            links[at[a], at[b]] += 1
    return names, links


def score(links, group):
    total, one_hot = links.sum(), np.array(group)[:, None] == np.unique(group)[None, :]
    return np.trace(one_hot.T @ links @ one_hot) / total - ((links.sum(1) @ one_hot / total) ** 2).sum()


def merged_greedily(links):
    """Start with every product alone and merge the two groups that gain most, until none do."""
    group = np.arange(len(links))
    while True:
        one_hot = (group[:, None] == np.unique(group)[None, :]).astype(float)
        share = one_hot.T @ links @ one_hot / links.sum()
        gain = share - np.outer(share.sum(1), share.sum(1))
        np.fill_diagonal(gain, -1)
        a, b = np.unravel_index(gain.argmax(), gain.shape)
        if gain[a, b] <= 0:
            return group
        ids = np.unique(group)
        group = np.where(group == ids[b], ids[a], group)


def check_plan(rows, baskets):
    names, links = links_of(baskets)
    plan = {r.product_name: r.group_name for r in rows}
    assert len(rows) == len(names) and sorted(plan) == names
    assert {r.product_name: r.num_baskets for r in rows} == Counter(i for b in baskets for i in b)
    members = defaultdict(list)
    for name, group in plan.items():
        members[group].append(name)
    assert all(group == min(of) for group, of in members.items())
    group = [names.index(plan[n]) for n in names]
    best = score(links, group)
    assert best >= 0.95 * score(links, merged_greedily(links))
    total, degree = links.sum(), links.sum(1)
    for i in range(len(names)):
        own = group[i]
        if not degree[i]:
            assert members[names[i]] == [names[i]]
        for to in {*group, -1} - {own}:
            here, there = (np.array([g == k and j != i for j, g in enumerate(group)]) for k in (own, to))
            gain = 2 * (links[i, there].sum() - links[i, here].sum() - degree[i] * (degree[there].sum() - degree[here].sum()) / total) / total
            assert gain <= 1e-9


def test_shelf_groups_of_till_baskets(spark, sf_small):
    check_plan(retail.placement_groups(spark, sf_small).collect(), [r["items"] for r in retail.till_baskets(spark, sf_small).collect()])


def plain_profiles(baskets, catalog):
    categories = defaultdict(set)
    for row in catalog:
        categories[row.product_name].add(row.category)
    found = {}
    for basket in baskets:
        counts = Counter(c for i in basket["items"] for c in categories.get(i.strip(" "), {"Unknown"}))
        found[basket["transaction_id"]] = {c: n / counts.total() for c, n in counts.items()}
    return found


def check_missions(rows, summary, profiles):
    names = sorted({c for p in profiles.values() for c in p})
    ids = sorted(profiles)
    points = np.array([[profiles[i].get(c, 0.0) for c in names] for i in ids])
    mission = {r.transaction_id: r.mission for r in rows}
    assert len(rows) == len(ids) and sorted(mission) == ids
    own = np.array([mission[i] for i in ids])
    different = {tuple(p) for p in points}
    count = min(8, len(different))
    assert set(own) == set(range(1, count + 1))
    assert len({(tuple(p), m) for p, m in zip(points, own)}) == len(different)
    sizes = [(own == m).sum() for m in range(1, count + 1)]
    assert sizes == sorted(sizes, reverse=True)
    centres = np.array([points[own == m].mean(0) for m in range(1, count + 1)])
    distances = ((points[:, None] - centres[None]) ** 2).sum(2)
    mine = distances[np.arange(len(ids)), own - 1]
    assert (mine > distances.min(1) + 1e-9).mean() <= 0.01

    main = points.argmax(1)
    largest = sorted(set(main), key=lambda m: (-(main == m).sum(), m))[:7]
    plain = np.array([m if m in largest else -1 for m in main])
    assert mine.sum() <= sum(((points[plain == m] - points[plain == m].mean(0)) ** 2).sum() for m in set(plain)) + 1e-6

    assert [(r.mission, r.num_baskets) for r in sorted(summary)] == list(enumerate(sizes, 1))
    for r in summary:
        assert np.allclose([r.profile.get(c, 0.0) for c in names], centres[r.mission - 1])


def test_missions_of_till_baskets(spark, sf_small, tmp_path):
    rows = retail.shopping_missions(spark, sf_small, str(tmp_path / "missions")).collect()
    summary = spark.read.parquet(str(tmp_path / "missions")).collect()
    catalog = spark.read.parquet(f"{sf_small}/products.parquet").collect()
    check_missions(rows, summary, plain_profiles(retail.till_baskets(spark, sf_small).collect(), catalog))


@pytest.mark.parametrize(
    "baskets",
    [
        [["a"], ["a", "b"], [" a"], ["no such product"]],  # Fewer different mixes than missions.
        [["a"] * (i > 0) + [f"x{j}" for j in range(i % 12)] + ["b"] for i in range(60)],  # One category leads nearly everywhere.
    ],
)
def test_missions_of_few_mixes(spark, baskets):
    catalog = spark.createDataFrame([("P1", "a", "x", 1.0), ("P2", "a", "y", 1.0), ("P3", "b", "x", 1.0)], CATALOG)
    table = spark.createDataFrame([(f"T{i}", b) for i, b in enumerate(baskets)], "transaction_id string, items array<string>")
    rows, summary = shopping_missions(*category_profiles(table, catalog))
    check_missions(rows.collect(), summary.collect(), plain_profiles(table.collect(), catalog.collect()))


def test_missions_without_baskets(spark):
    catalog = spark.createDataFrame([], CATALOG)
    rows, summary = shopping_missions(*category_profiles(spark.createDataFrame([], "transaction_id string, items array<string>"), catalog))
    assert rows.collect() == summary.collect() == []
