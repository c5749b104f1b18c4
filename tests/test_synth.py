"""Laws of the distributed generator."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from cobuy.operators import synth as S
from cobuy.sources.tables import catalog, seeds


@pytest.fixture(scope="module")
def gen(spark, sf_small):
    cat = catalog(spark, sf_small)
    sd = seeds(spark, sf_small)
    base = S.sample_baskets(spark, cat, 6000, 42).persist()
    comp = S.add_companions(base, sd, 42).persist()
    lines = S.generate_line_items(comp, cat, 6000, 42).persist()
    yield cat, sd, base, comp, lines
    for df in (base, comp, lines):
        df.unpersist()


def test_sizes_uniform(gen):
    _, _, base, _, _ = gen
    n = 6000
    sd = math.sqrt(n * 5 / 36)
    counts = {r["k"]: r["count"] for r in base.groupBy(F.size("base_items").alias("k")).count().collect()}
    assert set(counts) == set(range(1, 7))
    for k in range(1, 7):
        assert abs(counts[k] - n / 6) <= 4 * sd


def test_items_distinct_and_from_catalog(gen):
    cat, _, base, _, _ = gen
    names = {r["product_name"] for r in cat.select("product_name").distinct().collect()}
    for r in base.collect():
        assert len(set(r["base_items"])) == len(r["base_items"])
        assert set(r["base_items"]) <= names


def test_same_seed_same_rows_any_partitioning(spark, gen):
    cat, _, base, _, _ = gen
    again = S.sample_baskets(spark, cat.repartition(3), 6000, 42)
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, base.collect()))


def test_companions_laws(gen):
    _, sd, base, comp, _ = gen
    seed_rows = sd.collect()
    companions = {}
    for s in seed_rows:
        companions.setdefault(s["trigger_name"], set()).add(s["companion_name"])
    b = {r["transaction_id"]: r["base_items"] for r in base.collect()}
    for r in comp.collect():
        items = set(r["items"])
        allowed = set(b[r["transaction_id"]]) | {c for t in b[r["transaction_id"]] for c in companions.get(t, ())}
        assert 1 <= len(items) <= 8
        assert items <= allowed
        if len(allowed) <= 8:
            assert set(b[r["transaction_id"]]) <= items


def test_line_items_laws(gen):
    cat, _, _, comp, lines = gen
    assert lines.count() == comp.select(F.explode("items")).count()
    per_tx = lines.groupBy("transaction_id").agg(
        F.countDistinct("customer_id").alias("c"), F.countDistinct("timestamp").alias("t"),
        F.count("*").alias("n"), F.countDistinct("product_name").alias("d"),
    )
    assert per_tx.filter("c != 1 or t != 1 or n != d").count() == 0
    first_id = cat.groupBy("product_name").agg(F.min(F.struct("product_id", "base_price")).alias("p"))
    priced = lines.join(first_id.select("product_name", F.col("p.base_price").alias("bp")), "product_name")
    assert priced.filter((F.col("price") < F.round(F.col("bp") * 0.9, 2) - 0.01) | (F.col("price") > F.round(F.col("bp") * 1.1, 2) + 0.01)).count() == 0
    assert lines.filter((F.col("quantity") < 1) | (F.col("quantity") > 4)).count() == 0
    bounds = lines.agg(F.min("timestamp"), F.max("timestamp")).first()
    assert str(bounds[0]) >= "2024-01-01" and str(bounds[1]) < "2024-12-31"


def test_noise_exact_counts(gen):
    _, _, _, _, lines = gen
    r = lines.count()
    k = max(1, int(0.005 * r))
    noisy = S.inject_noise(lines, 42)
    assert noisy.count() == r + k
    assert noisy.filter(F.col("product_name").isNull()).count() == k
    assert noisy.filter(F.col("quantity") <= 0).count() == k
    assert noisy.filter(F.col("price") < 0).count() == k


def test_long_customer_numbers_stay_whole_and_one_bad_quantity_is_drawn(spark):
    catalog = spark.createDataFrame([(f"P{i}", f"thing {i}", "c", 2.0) for i in range(9)], "product_id string, product_name string, category string, base_price double")
    baskets = spark.range(500).select(F.format_string("T%08d", "id").alias("transaction_id"), F.array(F.lit("thing 1"), F.lit("thing 2")).alias("items"))
    lines = S.generate_line_items(baskets, catalog, n=8_000_000_000).cache()
    assert lines.select("customer_id").distinct().count() == 500
    assert lines.filter(F.length("customer_id") > 7).count() > 900
    bad = S.inject_noise(lines, rate=0.1).filter("quantity <= 0").select("quantity").distinct()
    assert bad.count() == 1
