"""Every batch analysis against its SQL statement, on two data folders.

The folders are the sf0.01 tables and the small "odd" copy, which holds
nulls, repeated rows and repeated keys.
"""

from __future__ import annotations

import pytest

from cobuy.plans import jobs, retail, segments
from cobuy.plans.retail_sql import QUERY_SQL, SAME_RESULT_AS
from tests.helpers import assert_same, duck

ANALYSES = {
    "valid_transaction_id": retail.valid_transaction_id,
    "valid_product_name": retail.valid_product_name,
    "valid_quantity": retail.valid_quantity,
    "valid_price": retail.valid_price,
    "check_line_items": retail.check_line_items,
    "dedup_lines": retail.dedup_lines,
    "cleaning_funnel": retail.cleaning_funnel,
    "quarantine_lines": jobs.quarantine_lines,
    "baskets": retail.baskets,
    "basket_stats": retail.basket_stats,
    "product_catalog": retail.product_catalog,
    "mine_itemsets": retail.mine_itemsets,
    "frequent_itemsets": retail.frequent_itemsets,
    "association_rules": retail.association_rules,
    "top_combinations": retail.top_combinations,
    "strong_associations": retail.strong_associations,
    "cross_sell": retail.cross_sell,
    "top_lift_rules": retail.top_lift_rules,
    "rule_categories": retail.rule_categories,
    "category_lift_matrix": retail.category_lift_matrix,
    "category_relationships": retail.category_relationships,
    "rule_quality": retail.rule_quality,
    "overview": retail.overview,
    "filter_rules": retail.filter_rules,
    "rule_metric_bounds": retail.rule_metric_bounds,
    "sort_itemsets": retail.sort_itemsets,
    "top_products": retail.top_products,
    "network_edges": retail.network_edges,
    "network_nodes": retail.network_nodes,
    "top_cross_sell": retail.top_cross_sell,
    "searchable_products": retail.searchable_products,
    "product_pairings": retail.product_pairings,
    "product_recommendations": retail.product_recommendations,
    "evaluation_summary": retail.evaluation_summary,
    "checkout_recommendations": retail.checkout_recommendations,
    "seed_recovery": retail.seed_recovery,
    "clean_order_baskets": retail.clean_order_baskets,
    "mine_order_baskets": retail.mine_order_baskets,
    "combined_channel_rules": retail.combined_channel_rules,
    "analyze": jobs.analyze,
    "write_summary": jobs.write_summary,
    "read_results": jobs.read_results,
    "mine_rules_job": jobs.mine_rules_job,
    "rules_by_month": segments.rules_by_month,
    "rules_by_weekday": segments.rules_by_weekday,
    "rule_drift": segments.rule_drift,
    "threshold_sweep": segments.threshold_sweep,
    "scale_profile": segments.scale_profile,
    "insight_feed": retail.insight_feed,
    "insight_counts": retail.insight_counts,
    "filter_insights": retail.filter_insights,
    "insights_job": jobs.insights_job,
    "rules_by_channel": retail.rules_by_channel,
    "write_results": jobs.write_results,
}

EXTRA_SQL = {name: QUERY_SQL[base] for name, base in SAME_RESULT_AS.items()}


def sql_for(name: str) -> str:
    return EXTRA_SQL.get(name) or QUERY_SQL[name]


@pytest.mark.parametrize("folder", ["sf_mid", "odd"])
@pytest.mark.parametrize("name", sorted(ANALYSES))
def test_matches_sql(spark, request, folder, name):
    data_dir = request.getfixturevalue(folder)
    con = duck(data_dir)
    assert_same(ANALYSES[name](spark, data_dir), con, sql_for(name), name)


def test_approx_overview_within_tolerance(spark, sf_mid):
    est = retail.approx_overview(spark, sf_mid).first()
    exact = duck(sf_mid).execute(
        "SELECT count(DISTINCT transaction_id), count(DISTINCT product_name), count(DISTINCT customer_id) FROM basket_lines"
    ).fetchone()
    for e, x in zip(est, exact):
        assert abs(e - x) <= 0.05 * x


def test_approx_item_frequencies_bounds(spark, sf_mid):
    got = {r["product_name"]: r["est_support"] for r in retail.approx_item_frequencies(spark, sf_mid).collect()}
    con = duck(sf_mid)
    sql = QUERY_SQL["baskets"].replace(
        "SELECT * FROM baskets",
        "SELECT u.item, count(*) / (SELECT count(*) FROM baskets) FROM baskets, unnest(items) AS u(item) GROUP BY 1",
    )
    true = dict(con.execute(sql).fetchall())
    for name, share in true.items():
        if share >= 0.01:
            assert name in got
        if share < 0.009:
            assert name not in got
        if name in got:
            assert abs(got[name] - share) <= 0.001


def test_every_sql_has_an_analysis():
    missing = set(QUERY_SQL) - set(ANALYSES)
    assert not missing, missing


@pytest.mark.parametrize("folder", ["sf_mid", "odd"])
def test_daily_counts_and_upsert_statements(spark, request, folder):
    sf_mid = request.getfixturevalue(folder)
    from pyspark.sql import functions as F

    from cobuy.plans.retail_sql import DAILY_ITEM_COUNTS_SQL, UPSERT_BASKETS_SQL

    con = duck(sf_mid)
    daily = (
        retail.clean_lines(spark, sf_mid)
        .groupBy(F.to_date("timestamp").alias("day"), "product_name")
        .agg(F.count_distinct("transaction_id").alias("num_baskets"))
    )
    assert_same(daily, con, DAILY_ITEM_COUNTS_SQL, "daily counts")
    clean = retail.clean_lines(spark, sf_mid)
    upd = clean.groupBy("transaction_id").agg(F.to_date(F.max("received_at")).alias("updated_on"))
    assert_same(retail.baskets(spark, sf_mid).join(upd, "transaction_id"), con, UPSERT_BASKETS_SQL, "upsert")
