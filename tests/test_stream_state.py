"""State of the line streams: kept on disk, and read without another shuffle."""

from __future__ import annotations

import datetime as dt
import tempfile
from pathlib import Path

from cobuy.functions.schemas import LINE_ITEM_SCHEMA
from cobuy.streaming import jobs as J

AT = dt.datetime(2025, 1, 1, 9)
# Made-up lines for the test: one transaction of two products, one of a single product.
LINES = [(t, "C1", AT, p, name, "Food", 1, 1.0, AT) for t, p, name in [("T1", "P1", "Tea"), ("T1", "P2", "Bread"), ("T2", "P1", "Tea")]]
BASKETS = {"T1": ["Bread", "Tea"], "T2": ["Tea"]}


def test_state_is_kept_on_disk(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    spark.createDataFrame(LINES, LINE_ITEM_SCHEMA).write.parquet(f"{folder}/lines")
    before = spark.conf.get(J._STATE_STORE)
    J.run_stream_baskets(spark, f"{folder}/lines", f"{folder}/out", f"{folder}/checkpoint")
    assert spark.conf.get(J._STATE_STORE) == before
    assert "RocksDB" in Path(f"{folder}/checkpoint/offsets/0").read_text()
    assert {r["transaction_id"]: r["items"] for r in J.basket_table(spark, f"{folder}/out").collect()} == BASKETS


def test_rules_are_kept_from_names_alone(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    spark.createDataFrame(LINES, LINE_ITEM_SCHEMA).write.parquet(f"{folder}/lines")
    J.run_stream_rules_refresh(spark, f"{folder}/lines", f"{folder}/out", f"{folder}/checkpoint", min_support=0.5)
    log = spark.read.parquet(f"{folder}/out/baskets_log")
    assert set(log.columns) == {"transaction_id", "items", "batch_id"}
    assert {r["transaction_id"]: r["items"] for r in log.collect()} == BASKETS
    found = {(*r["antecedent"], r["consequent"], r["confidence"]) for r in J.rules_table(spark, f"{folder}/out").collect()}
    assert found == {("Tea", "Bread", 0.5), ("Bread", "Tea", 1.0)}
