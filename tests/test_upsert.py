"""Daily upsert: exact across reused ids, idempotent reloads, resume after a stop."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from cobuy.functions.schemas import LINE_ITEM_SCHEMA
from cobuy.operators.baskets import baskets_from_lines
from cobuy.streaming import upsert as U

D0 = dt.datetime(2025, 1, 1, 9, 0, 0)


def stage(spark, rows_by_day):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    sources = {}
    for day, rows in rows_by_day.items():
        path = os.path.join(root, day.isoformat())
        spark.createDataFrame(rows, LINE_ITEM_SCHEMA).write.parquet(path)
        sources[day] = path
    return sources, os.path.join(root, "table")


def line(tid, pid, name, bought, arrived, qty=1):
    return (tid, "C1", bought, pid, name, "Cat", qty, 1.0, arrived)


def test_reused_id_months_apart_is_merged_exactly(spark):
    # Made-up lines for the test: one id used again two months later, and a late re-scan.
    late = D0 + dt.timedelta(days=60)
    days = {
        D0.date(): [line("T1", "P1", "Bread", D0, D0), line("T2", "P2", "Milk", D0, D0)],
        (D0 + dt.timedelta(days=3)).date(): [line("T2", "P2", "Milk ", D0, D0 + dt.timedelta(days=3), 2)],
        late.date(): [line("T1", "P3", "Tea", late, late)],
    }
    sources, table = stage(spark, days)
    U.load_days(spark, sources, table, days_together=1, loads_a_base=2)
    got = {r["transaction_id"]: (r["items"], r["updated_on"]) for r in U.basket_table(spark, table).collect()}
    all_lines = spark.createDataFrame([r for rows in days.values() for r in rows], LINE_ITEM_SCHEMA)
    want = {r["transaction_id"]: r["items"] for r in baskets_from_lines(all_lines).collect()}
    assert {k: v[0] for k, v in got.items()} == want
    assert got["T1"][1] == late.date() and got["T2"][1] == D0.date()


def test_reload_and_resume_give_the_same_table(spark):
    days = {
        (D0 + dt.timedelta(days=i)).date(): [line(f"T{i}", "P1", "Bread", D0, D0 + dt.timedelta(days=i)), line("T0", f"Q{i}", f"Item{i}", D0, D0 + dt.timedelta(days=i))]
        for i in range(5)
    }
    sources, table = stage(spark, days)
    first = dict(list(sorted(sources.items()))[:2])
    assert U.basket_table(spark, table).count() == 0
    U.load_days(spark, first, table)
    U.load_days(spark, sources, table, days_together=2, loads_a_base=3)
    assert U.loaded_days(spark, table) == sorted(sources)
    once = sorted(map(tuple, U.basket_table(spark, table).collect()))
    U.load_days(spark, {day: sources[day] for day in sorted(sources)[1:3]}, table, again=True)
    assert sorted(map(tuple, U.basket_table(spark, table).collect())) == once
    items = {r["transaction_id"]: r["items"] for r in U.basket_table(spark, table).collect()}
    assert items["T0"] == ["Bread"] + [f"Item{i}" for i in range(5)]


def test_reading_and_merging_leave_untouched_baskets_where_they_are(spark):
    # Made-up lines for the test: of three transactions, one gets a late line.
    late = D0 + dt.timedelta(days=1)
    days = {
        D0.date(): [line(f"T{i}", "P1", "Bread", D0, D0) for i in range(3)],
        late.date(): [line("T1", "P2", "Milk", D0, late)],
    }
    sources, table = stage(spark, days)
    U.load_days(spark, sources, table, days_together=1)
    replaced = spark.read.parquet(f"{table}/replaced/*").collect()
    assert [tuple(r) for r in replaced] == [("T1", "000000001")]
    merged = U.basket_table(spark, table)
    assert "hashpartitioning" not in merged._jdf.queryExecution().executedPlan().toString()
    assert {r["transaction_id"]: r["items"] for r in merged.collect()} == {"T0": ["Bread"], "T1": ["Bread", "Milk"], "T2": ["Bread"]}
