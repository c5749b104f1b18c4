"""Cleaning, baskets and mining on a table small enough to check by hand, plus edge cases."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from cobuy.functions.errors import DatasetError, ThresholdError, check_thresholds
from cobuy.functions.schemas import LINE_ITEM_SCHEMA
from cobuy.operators import baskets as B
from cobuy.operators import clean as C
from cobuy.operators import insights as I
from cobuy.operators import mining as M

T0 = dt.datetime(2025, 3, 1, 10, 0, 0)


def lines(spark, rows):
    """Rows are (transaction_id, product_id, product_name, quantity, price[, received_at offset minutes])."""
    full = []
    for r in rows:
        tid, pid, name, qty, price = r[:5]
        late = r[5] if len(r) > 5 else 0
        full.append((tid, "C1", T0, pid, name, "Cat", qty, price, T0 + dt.timedelta(minutes=late)))
    return spark.createDataFrame(full, LINE_ITEM_SCHEMA)


# Made-up till lines for the test: four baskets of lamps, quilts, vases and a rug with dirt.
HAND_ROWS = [
    ("T1", "P1", "Lamp", 1, 31.5),
    ("T1", "P2", "Quilt", 2, 12.25),
    ("T1", "P3", "Vase", 1, 7.4),
    ("T1", "P1", "Lamp", 1, 31.5),
    ("T2", "P1", "Lamp", 3, 31.5),
    ("T2", "P2", "Quilt", 1, 12.25),
    ("T3", "P1", "Lamp", 1, 31.5),
    ("T3", "P3", "Vase", 1, 7.4),
    ("T3", "P2", "Quilt", 0, 12.25),
    ("T4", "P4", "Rug", 1, 58.0),
    ("T4", "P2", "Quilt", 1, -12.25),
    (None, "P1", "Lamp", 1, 31.5),
    (" ", "P2", "Quilt", 1, 12.25),
    ("T5", "P3", None, 1, 7.4),
]


def test_funnel_by_hand(spark):
    row = C.cleaning_funnel(lines(spark, HAND_ROWS)).first().asDict()
    assert row == {
        "raw_row_count": 14,
        "after_transaction_id_validation": 12,
        "after_product_name_validation": 11,
        "after_quantity_validation": 10,
        "after_price_validation": 9,
        "duplicates_removed": 1,
        "clean_row_count": 8,
    }


def test_baskets_and_rules_by_hand(spark):
    df = lines(spark, HAND_ROWS)
    b = B.baskets_from_lines(df)
    got = {r["transaction_id"]: r["items"] for r in b.collect()}
    assert got == {"T1": ["Lamp", "Quilt", "Vase"], "T2": ["Lamp", "Quilt"], "T3": ["Lamp", "Vase"], "T4": ["Rug"]}
    assert {r["transaction_id"]: r["items"] for r in B.baskets(C.dedup_lines(df)).collect()} == got
    m = M.mine_itemsets(b, 0.5)
    sets = {tuple(r["items"]): r["freq"] for r in m.itemsets.collect()}
    assert sets == {("Lamp",): 3, ("Quilt",): 2, ("Vase",): 2, ("Lamp", "Quilt"): 2, ("Lamp", "Vase"): 2}
    rules = {(tuple(r["antecedent"]), r["consequent"]): r for r in M.association_rules(m, 0.2).collect()}
    assert set(rules) == {(("Quilt",), "Lamp"), (("Vase",), "Lamp"), (("Lamp",), "Quilt"), (("Lamp",), "Vase")}
    assert rules[(("Quilt",), "Lamp")]["confidence"] == 1.0
    assert rules[(("Lamp",), "Vase")]["confidence"] == pytest.approx(2 / 3)
    for r in rules.values():
        assert r["support"] == 0.5
        assert r["lift"] == pytest.approx(4 / 3)


def test_category_pairs_by_hand(spark):
    df = lines(spark, HAND_ROWS)
    m = M.mine_itemsets(B.baskets_from_lines(df), 0.5)
    rules = M.association_rules(m, 0.2)
    catalog = spark.createDataFrame(
        [("P1", "Lamp", "Lighting", 31.5), ("P2", "Quilt", "Textiles", 12.25), ("P3", "Vase", "Textiles", 7.4), ("P4", "Rug", "Floors", 58.0)],
        "product_id string, product_name string, category string, base_price double",
    )
    pairs = {(r["antecedent_category"], r["consequent_category"]): r["num_rules"] for r in I.category_pairs(rules, catalog).collect()}
    assert pairs == {("Textiles", "Lighting"): 2, ("Lighting", "Textiles"): 2}


def test_valid_twin_survives_invalid_one(spark):
    df = lines(spark, [("T1", "P1", "Lamp", 0, 31.5, 0), ("T1", "P1", "Lamp", 2, 31.5, 5)])
    got = C.dedup_lines(df).collect()
    assert len(got) == 1 and got[0]["quantity"] == 2


def test_earliest_arrival_survives(spark):
    df = lines(spark, [("T1", "P1", "Lamp ", 1, 31.5, 9), ("T1", "P1", "Lamp", 3, 31.5, 1)])
    got = C.dedup_lines(df).collect()
    assert [(r["product_name"], r["quantity"]) for r in got] == [("Lamp", 3)]


def test_two_ids_one_name_give_one_item(spark):
    df = lines(spark, [("T1", "P1", "Soap", 1, 1.0), ("T1", "P9", "Soap", 1, 1.0)])
    assert C.dedup_lines(df).count() == 2
    assert [r["items"] for r in B.baskets_from_lines(df).collect()] == [["Soap"]]


def test_name_with_comma_is_one_item(spark):
    df = lines(spark, [("T1", "P1", "Salt, coarse", 1, 1.0), ("T1", "P2", "Pepper", 1, 1.0)])
    assert [r["items"] for r in B.baskets_from_lines(df).collect()] == [["Pepper", "Salt, coarse"]]


def test_nan_price_is_invalid(spark):
    df = lines(spark, [("T1", "P1", "Lamp", 1, float("nan")), ("T1", "P2", "Vase", 1, 2.0)])
    assert [r["product_id"] for r in C.dedup_lines(df).collect()] == ["P2"]
    reasons = [r["reason"] for r in C.quarantine_lines(df).collect()]
    assert reasons == ["bad_price"]


def test_quarantine_takes_first_failed_check(spark):
    df = lines(spark, [(" ", "P1", None, 0, -1.0), ("T1", "P1", "", 0, -1.0), ("T1", "P1", "A", None, -1.0)])
    assert sorted(r["reason"] for r in C.quarantine_lines(df).collect()) == [
        "bad_quantity",
        "missing_product_name",
        "missing_transaction_id",
    ]


def test_all_invalid_raises(spark):
    df = lines(spark, [("T1", "P1", "Lamp", 0, 31.5)])
    with pytest.raises(DatasetError):
        C.check_line_items(df)


def test_empty_raises(spark):
    with pytest.raises(DatasetError):
        C.check_line_items(spark.createDataFrame([], LINE_ITEM_SCHEMA))


def test_missing_column_raises(spark):
    df = lines(spark, HAND_ROWS).drop("category")
    with pytest.raises(DatasetError, match="category"):
        C.check_line_items(df)


@pytest.mark.parametrize("s,c", [(0.0, 0.2), (1.01, 0.2), (0.1, -0.1), (0.1, 1.5)])
def test_bad_thresholds(s, c):
    with pytest.raises(ThresholdError):
        check_thresholds(s, c)


def test_edge_thresholds_are_valid():
    check_thresholds(1.0, 0.0)


def test_lift_floor_edges(spark):
    rules = spark.createDataFrame(
        [(["A"], "B", 0.5, 1.0, 0.1), (["C"], "D", 0.5, 1.2, 0.1), (["E"], "F", 0.3, 1.3, 0.1)],
        "antecedent array<string>, consequent string, confidence double, lift double, support double",
    )
    strong = [r["consequent"] for r in I.strong_associations(rules).collect()]
    assert "B" not in strong and "D" in strong
    cross = [r["consequent"] for r in I.cross_sell(rules).collect()]
    assert cross == ["F", "D"]


def test_unknown_category(spark):
    rules = spark.createDataFrame(
        [(["A "], "Z", 0.5, 2.0, 0.1)],
        "antecedent array<string>, consequent string, confidence double, lift double, support double",
    )
    catalog = spark.createDataFrame([("P1", "A", "Snacks", 1.0)], "product_id string, product_name string, category string, base_price double")
    row = I.rule_categories(rules, catalog).first()
    assert (row["antecedent_category"], row["consequent_category"]) == ("Snacks", "Unknown")


def test_whole_name_search(spark):
    from cobuy.operators.explore import product_pairings

    rules = spark.createDataFrame(
        [(["Dish Soap"], "Sponge", 0.5, 2.0, 0.1), (["Soap"], "Towel", 0.5, 1.5, 0.1)],
        "antecedent array<string>, consequent string, confidence double, lift double, support double",
    )
    assert [r["consequent"] for r in product_pairings(rules, "Soap").collect()] == ["Towel"]


def test_no_rules_gives_null_quality(spark):
    empty = spark.createDataFrame([], "antecedent array<string>, consequent string, confidence double, lift double, support double")
    row = I.rule_quality(empty).first()
    assert row["avg_lift"] is None and row["max_lift"] is None and row["rules_with_lift_above_1"] == 0


def test_half_up_rounding(spark):
    from cobuy.functions.exprs import round_half_up

    got = spark.range(1).select(round_half_up(F.lit(0.03125)).alias("v")).first()["v"]
    assert got == 0.0313


def test_filter_counts_wide_matrix_and_types(spark):
    from cobuy.operators.explore import category_lift_wide, filter_rule_counts, insight_types

    rules = spark.createDataFrame(
        [(["A"], "B", 0.5, 2.0, 0.02), (["C"], "D", 0.2, 1.1, 0.01)],
        "antecedent array<string>, consequent string, confidence double, lift double, support double",
    )
    row = filter_rule_counts(rules, 0.015, 0.3, 1.5).first()
    assert (row["shown"], row["total"]) == (1, 2)
    matrix = spark.createDataFrame(
        [("Textiles", "Lighting", 1.5, 2), ("Lighting", "Textiles", 1.2, 1)],
        "antecedent_category string, consequent_category string, avg_lift double, num_rules bigint",
    )
    wide = {r["antecedent_category"]: r.asDict() for r in category_lift_wide(matrix).collect()}
    assert wide["Textiles"]["Lighting"] == 1.5 and wide["Textiles"]["Textiles"] is None
    feed = spark.createDataFrame([("B", 1), ("A", 1), ("B", 2)], "insight_type string, rank int")
    assert [r["insight_type"] for r in insight_types(feed).collect()] == ["A", "B"]
