"""Growing item sets: remainders stay where they are while the promising sets are few."""

from __future__ import annotations

from pyspark.sql import functions as F

from cobuy.operators import growth


def test_remainders_are_not_shuffled(spark, monkeypatch):
    plans = {}

    def cut(df, purpose):
        plans.setdefault(purpose, df._jdf.queryExecution().executedPlan().toString())
        return df.localCheckpoint()

    def extend(rows):
        ways = rows.select("items", "tail", F.posexplode("tail").alias("at", "next"))
        return ways.select(F.concat("items", F.array("next")).alias("items"), F.slice("tail", F.col("at") + 2, F.size("tail")).alias("tail"))

    monkeypatch.setattr(growth, "cut_lineage", cut)
    baskets = spark.createDataFrame([(["a", "b"],), (["a", "b"],), (["a", "c"],)], "tail array<string>")
    start = baskets.select(F.array().cast("array<string>").alias("items"), "tail")
    threshold = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(threshold)
    spark.conf.set(threshold, "-1")
    try:
        found = growth.grow_sets(start, extend, [F.count("*").alias("freq")], F.col("freq") >= 2).collect()
    finally:
        spark.conf.set(threshold, before)
    assert {tuple(r["items"]): r["freq"] for r in found} == {("a",): 3, ("b",): 2, ("a", "b"): 2}
    assert "BroadcastHashJoin" in plans["remainders"] and "hashpartitioning" not in plans["remainders"]
