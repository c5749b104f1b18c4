"""Physical plans: no Python in the hot path, one shuffle to baskets, filters pushed to the scan."""

from __future__ import annotations

import pytest

from cobuy.plans import jobs, retail, segments


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


PLANS = {
    "baskets": retail.baskets,
    "cleaning_funnel": retail.cleaning_funnel,
    "association_rules": retail.association_rules,
    "insight_feed": retail.insight_feed,
    "checkout_recommendations": retail.checkout_recommendations,
    "product_recommendations": retail.product_recommendations,
    "rules_by_month": segments.rules_by_month,
}


@pytest.mark.parametrize("name", sorted(PLANS))
def test_no_python_evaluation(spark, sf_small, name):
    text = plan_text(PLANS[name](spark, sf_small))
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert node not in text, f"{name} runs Python: {node}"


def test_baskets_shuffle_once_and_push_filters(spark, sf_small):
    df = retail.baskets(spark, sf_small)
    df.collect()
    text = df._jdf.queryExecution().executedPlan().toString()
    final = text.split("== Initial Plan ==")[0]
    assert final.count("ShuffleQueryStage") == 1
    assert "PushedFilters: [IsNotNull(transaction_id), IsNotNull(product_name)" in text


def test_funnel_reads_only_needed_columns(spark, sf_small):
    text = plan_text(retail.cleaning_funnel(spark, sf_small))
    assert "ReadSchema: struct<transaction_id:string,product_id:string,product_name:string,quantity:int,price:double>" in text


@pytest.mark.parametrize("query", [retail.basket_stats, retail.approx_item_frequencies])
def test_counts_read_the_lines_once(spark, sf_small, query):
    assert plan_text(query(spark, sf_small)).count("FileScan") == 1


def test_checkout_does_not_shuffle_on_items(spark, sf_small):
    text = plan_text(retail.checkout_recommendations(spark, sf_small))
    assert "BroadcastHashJoin [item" in text and "hashpartitioning(item" not in text


def test_saved_results_share_one_mining(spark, sf_small, monkeypatch):
    fits, mine = [], retail.M.mine_itemsets
    monkeypatch.setattr(retail.M, "mine_itemsets", lambda *a, **k: fits.append(a) or mine(*a, **k))
    saved = {r["name"]: r["num_rows"] for r in jobs.write_results(spark, sf_small).collect()}
    assert len(fits) == 1 and set(saved) == {"itemsets", "rules", "insights"} and min(saved.values()) > 0
