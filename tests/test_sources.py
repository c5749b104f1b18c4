"""Round trips through CSV, saved results and the summary document; error cases."""

from __future__ import annotations

import os
import tempfile
import datetime as dt

import pytest
from pyspark.sql import functions as F

from cobuy.functions.errors import DatasetError, MissingResultError, ThresholdError
from cobuy.functions.schemas import LINE_ITEM_SCHEMA
from cobuy.plans import jobs, retail
from cobuy.sources import lines as SL
from cobuy.sources import results as RS
from cobuy.sources.tables import line_items

T0 = dt.datetime(2025, 5, 1, 9, 30, 0)


def fresh() -> str:
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def test_csv_round_trip_keeps_text(spark):
    # Made-up lines for the test: names with commas, quotes, spaces and accents; ids with leading zeros.
    rows = [
        ("007", "C0000000000", T0, "P00001", 'Salt, "sea" coarse', "Pantry", 1, 1.25, T0),
        ("T2", None, T0, "P00002", " Crème fraîche ", "Dairy & Eggs", 2, 3.5, T0),
    ]
    df = spark.createDataFrame(rows, LINE_ITEM_SCHEMA)
    path = os.path.join(fresh(), "lines_csv")
    SL.write_line_items_csv(df.withColumn("extra", F.lit("x")), path, columns=["extra", *reversed(df.columns)])
    back = SL.read_line_items(spark, path)
    assert back.schema == LINE_ITEM_SCHEMA
    assert sorted(map(tuple, back.collect()), key=repr) == sorted(rows, key=repr)


def test_csv_bad_number_reads_null(spark):
    path = os.path.join(fresh(), "bad.csv")
    with open(path, "w") as f:
        f.write("transaction_id,customer_id,timestamp,product_id,product_name,category,quantity,price\n")
        f.write("T1,C1,2025-01-01 10:00:00,P1,Bread,Bakery,abc,NaN\n")
    row = SL.read_line_items(spark, path).first()
    assert row["quantity"] is None and row["transaction_id"] == "T1"


def test_csv_errors(spark):
    d = fresh()
    with pytest.raises(DatasetError):
        SL.read_line_items(spark, os.path.join(d, "missing.csv"))
    header_only = os.path.join(d, "header.csv")
    with open(header_only, "w") as f:
        f.write("transaction_id,customer_id,timestamp,product_id,product_name,category,quantity,price\n")
    from cobuy.operators.clean import check_line_items

    with pytest.raises(DatasetError):
        check_line_items(SL.read_line_items(spark, header_only))
    short = os.path.join(d, "short.csv")
    with open(short, "w") as f:
        f.write("transaction_id,product_name\nT1,Bread\n")
    with pytest.raises(DatasetError, match="quantity"):
        SL.read_line_items(spark, short)
    empty = os.path.join(d, "empty.csv")
    open(empty, "w").close()
    with pytest.raises(DatasetError):
        SL.read_line_items(spark, empty)


def test_results_round_trip_exact(spark, sf_small):
    out = fresh()
    rules = retail.association_rules(spark, sf_small)
    counts = {r["name"]: r["num_rows"] for r in RS.write_results({"rules": rules}, out).collect()}
    back = RS.read_result(spark, out, "rules")
    assert counts["rules"] == back.count()
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, rules.collect()))


def test_missing_result_raises(spark):
    with pytest.raises(MissingResultError, match="rules"):
        RS.read_result(spark, fresh(), "rules")


def test_summary_round_trip_keeps_nulls(spark):
    empty = spark.createDataFrame([], "antecedent array<string>, consequent string, confidence double, lift double, support double")
    from cobuy.operators.insights import rule_quality

    row = rule_quality(empty).select(
        F.lit(0.01).alias("min_support"),
        F.lit(0.2).alias("min_confidence"),
        *[F.lit(1).cast("long").alias(c) for c in ("num_transactions", "num_unique_products", "raw_row_count", "clean_row_count", "duplicates_removed", "num_frequent_itemsets")],
        F.lit(0).cast("long").alias("num_association_rules"),
        "avg_support", "avg_confidence", "avg_lift", "max_lift", "rules_with_lift_above_1",
    )
    path = os.path.join(fresh(), "summary")
    RS.write_summary(row, path)
    text = "".join(open(os.path.join(path, f)).read() for f in os.listdir(path) if f.endswith(".json"))
    assert '"avg_lift":null' in text
    back = RS.read_summary(spark, path).first().asDict()
    assert back["avg_lift"] is None and back["num_association_rules"] == 0


def test_pretty_printed_summary(spark):
    path = os.path.join(fresh(), "pretty")
    os.makedirs(path)
    with open(os.path.join(path, "summary.json"), "w") as f:
        f.write('{\n  "algorithm": "FP-Growth",\n  "parameters": {"minSupport": 0.01, "minConfidence": 0.2},\n'
                '  "dataset": {"num_transactions": 5, "num_unique_products": 3, "raw_row_count": 9,\n'
                '              "clean_row_count": 8, "duplicates_removed": 1},\n'
                '  "results": {"num_frequent_itemsets": 4, "num_association_rules": 2},\n'
                '  "rule_quality": {"avg_support": 0.5, "avg_confidence": null, "avg_lift": 1.3,\n'
                '                   "max_lift": 1.4, "rules_with_lift_above_1": 2}\n}\n')
    row = RS.read_summary(spark, path).first()
    assert row["num_transactions"] == 5 and row["avg_confidence"] is None and row["min_support"] == 0.01


def test_analyze_writes_every_output(spark, sf_small):
    out = fresh()
    summary = jobs.run_analysis(spark, os.path.join(sf_small, "basket_lines.parquet"), spark.read.parquet(os.path.join(sf_small, "products.parquet")), out)
    row = summary.first()
    for name in ("itemsets", "rules", "insights"):
        assert RS.read_result(spark, out, name).count() > 0
    assert row["num_association_rules"] == RS.read_result(spark, out, "rules").count()
    again = jobs.run_analysis(spark, os.path.join(sf_small, "basket_lines.parquet"), spark.read.parquet(os.path.join(sf_small, "products.parquet")), out)
    assert again.first() == row
    assert line_items(spark, sf_small).count() == row["raw_row_count"]


def small_inputs(spark, sf_small):
    return os.path.join(sf_small, "basket_lines.parquet"), spark.read.parquet(os.path.join(sf_small, "products.parquet"))


def test_a_failed_run_leaves_the_outputs_before_it(spark, sf_small, monkeypatch):
    out, (path, catalog) = fresh(), small_inputs(spark, sf_small)
    jobs.run_analysis(spark, path, catalog, out)
    before = sorted(RS.read_result(spark, out, "rules").collect())

    def fail(*_):
        raise OSError("disk full")

    monkeypatch.setattr(RS, "write_summary", fail)
    with pytest.raises(OSError, match="disk full"):
        jobs.run_analysis(spark, path, catalog, out, min_support=0.05)
    assert sorted(RS.read_result(spark, out, "rules").collect()) == before


def test_no_rules_are_saved_and_returned_empty(spark, sf_small):
    rules = jobs.run_mining(spark, small_inputs(spark, sf_small)[0], fresh(), min_support=0.9)
    assert rules.count() == 0 and "lift" in rules.columns


def test_insight_job_saves_rows_per_type(spark, sf_small):
    out, (path, catalog) = fresh(), small_inputs(spark, sf_small)
    jobs.run_mining(spark, path, out)
    feed = jobs.run_insights(spark, out, catalog)
    saved = RS.read_result(spark, out, "insight_counts").collect()
    assert sum(r[1] for r in saved) == feed.count() > 0


def test_rules_follow_changed_data_in_one_session(spark, sf_small):
    folder = fresh()
    lines = spark.read.parquet(os.path.join(sf_small, "basket_lines.parquet"))
    lines.write.parquet(f"{folder}/basket_lines.parquet")
    first = retail.mine_itemsets(spark, folder).count()
    lines.limit(1).write.mode("overwrite").parquet(f"{folder}/basket_lines.parquet")
    assert retail.mine_itemsets(spark, folder).count() <= 1 < first


def test_what_was_saved_last_is_read_and_the_rest_stays(spark, sf_small):
    out, (path, catalog) = fresh(), small_inputs(spark, sf_small)
    jobs.run_analysis(spark, path, catalog, out)
    feed = RS.read_result(spark, out, "insights").count()
    few = RS.read_result(spark, out, "rules").limit(2)
    RS.write_results({"rules": few}, out, csv_copy=True)
    assert RS.read_result(spark, out, "rules").count() == 2
    jobs.run_mining(spark, path, out)
    assert RS.read_result(spark, out, "rules").count() > 2
    assert RS.read_result(spark, out, "insights").count() == feed
    assert spark.read.option("header", True).csv(RS.saved_path(spark, out, "rules_csv")).count() == 2


def test_first_run_makes_its_input_once(spark, sf_small):
    folder, (_, catalog) = fresh(), small_inputs(spark, sf_small)
    seeds = spark.read.parquet(os.path.join(sf_small, "companion_seeds.parquet"))
    path, other = f"{folder}/lines.csv", f"{folder}/other.csv"
    with pytest.raises(ThresholdError):
        jobs.run_first_analysis(spark, path, catalog, seeds, f"{folder}/out", min_support=0.0)
    assert not os.path.exists(path)
    row = jobs.run_first_analysis(spark, path, catalog, seeds, f"{folder}/out", n=500).first()
    files = sorted(os.listdir(path))
    assert jobs.run_first_analysis(spark, path, catalog, seeds, f"{folder}/out", n=900).first() == row
    assert sorted(os.listdir(path)) == files and 500 <= row.raw_row_count <= 4020 and row.num_transactions <= 500
    assert jobs.run_first_analysis(spark, other, catalog, seeds, f"{folder}/out", n=500).first() == row


def test_overview_of_saved_results(spark, sf_small):
    out, (path, catalog) = fresh(), small_inputs(spark, sf_small)
    with pytest.raises(MissingResultError, match="itemsets"):
        jobs.overview_of_saved(spark, out)
    jobs.run_mining(spark, path, out)
    before = jobs.overview_of_saved(spark, out).first()
    assert before.num_transactions is None and before.num_products is None and before.num_rules > 0
    jobs.run_analysis(spark, path, catalog, out)
    assert tuple(jobs.overview_of_saved(spark, out).first())[:2] == tuple(retail.basket_stats(spark, sf_small).first())


def test_dashboard_tables_equal_their_sources(spark, sf_small):
    out, (path, catalog) = fresh(), small_inputs(spark, sf_small)
    jobs.run_mining(spark, path, out)
    shown = jobs.run_dashboard(spark, out, catalog)
    counts = {r.chart: r["count"] for r in shown.groupBy("chart").count().collect()}
    assert counts["Association Rules"] == retail.association_rules(spark, sf_small).count()
    edges = shown.filter("chart = 'Association Network'").selectExpr("items[0]", "target", "lift")
    assert sorted(map(tuple, edges.collect())) == sorted(map(tuple, retail.network_edges(spark, sf_small).collect()))
    assert RS.read_result(spark, out, "top_products").count() == counts["Top Products"]
    jobs.run_mining(spark, path, out, min_support=1.0)
    assert jobs.run_dashboard(spark, out, catalog).count() == 0
