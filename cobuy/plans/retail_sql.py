"""SQL statements (DuckDB dialect) that state what the batch analyses return.

Each statement runs over the tables registered as views under their own
names (``basket_lines``, ``order_baskets``, ``products``,
``companion_seeds``). They are written independently of the Spark plans:
cleaning with a window, baskets with a list aggregate, and frequent itemsets
level by level with self-joins of (basket, item) rows. The tests compare
every Spark query with its statement.
"""

from __future__ import annotations

# Levels of the level-wise itemset search; deeper levels are empty here.
MAX_LEVEL = 6

CLEAN_LINES_CTE = """
valid AS (
  SELECT * FROM basket_lines
  WHERE transaction_id IS NOT NULL AND trim(transaction_id) <> ''
    AND product_name IS NOT NULL AND trim(product_name) <> ''
    AND quantity IS NOT NULL AND quantity > 0
    AND price IS NOT NULL AND NOT isnan(price) AND price > 0
), clean AS (
  SELECT transaction_id, customer_id, "timestamp", product_id, product_name, category, quantity, price, received_at
  FROM (
    SELECT *, row_number() OVER (
      PARTITION BY transaction_id, product_id
      ORDER BY received_at ASC NULLS FIRST, product_name ASC NULLS FIRST, quantity ASC NULLS FIRST,
               price ASC NULLS FIRST, category ASC NULLS FIRST, customer_id ASC NULLS FIRST,
               "timestamp" ASC NULLS FIRST) AS rn
    FROM valid)
  WHERE rn = 1
), baskets AS (
  SELECT transaction_id, list_sort(list(DISTINCT product_name)) AS items,
         CAST(count(DISTINCT product_name) AS INTEGER) AS num_items
  FROM clean GROUP BY transaction_id
)"""


def itemset_ctes(baskets: str, min_support: str, prefix: str = "") -> str:
    """CTEs ``{prefix}n`` (n, mc) and ``{prefix}itemsets`` (items, freq) over a baskets relation."""
    p = prefix
    parts = [
        f"""{p}n AS (
  SELECT count(*) AS n, CAST(ceil(CAST({min_support} AS DOUBLE) * count(*)) AS BIGINT) AS mc FROM {baskets}
), {p}bi AS (
  SELECT DISTINCT b.transaction_id AS t, u.item FROM {baskets} b, unnest(b.items) AS u(item)
), {p}f1 AS (
  SELECT [item] AS items, count(*) AS freq FROM {p}bi GROUP BY item
  HAVING count(*) >= (SELECT mc FROM {p}n)
), {p}o1 AS (
  SELECT bi.t, bi.item FROM {p}bi bi JOIN {p}f1 ON {p}f1.items[1] = bi.item
), {p}c2 AS (
  SELECT a.t, [a.item, b.item] AS items FROM {p}o1 a JOIN {p}o1 b ON a.t = b.t AND a.item < b.item
), {p}f2 AS (
  SELECT items, count(*) AS freq FROM {p}c2 GROUP BY items HAVING count(*) >= (SELECT mc FROM {p}n)
), {p}o2 AS (
  SELECT c.t, c.items FROM {p}c2 c JOIN {p}f2 USING (items)
)"""
    ]
    for k in range(3, MAX_LEVEL + 1):
        parts.append(
            f"""{p}c{k} AS (
  SELECT a.t, list_append(a.items, b.item) AS items
  FROM {p}o{k-1} a JOIN {p}o1 b ON a.t = b.t AND b.item > a.items[-1]
), {p}f{k} AS (
  SELECT items, count(*) AS freq FROM {p}c{k} GROUP BY items HAVING count(*) >= (SELECT mc FROM {p}n)
), {p}o{k} AS (
  SELECT c.t, c.items FROM {p}c{k} c JOIN {p}f{k} USING (items)
)"""
        )
    union = " UNION ALL ".join(f"SELECT items, freq FROM {p}f{k}" for k in range(1, MAX_LEVEL + 1))
    parts.append(f"{p}itemsets AS ({union})")
    return ", ".join(parts)


def rule_ctes(min_confidence: str, prefix: str = "") -> str:
    """CTE ``{prefix}rules`` over ``{prefix}itemsets`` and ``{prefix}n``."""
    p = prefix
    return f"""{p}rules AS (
  SELECT list_filter(x.items, lambda z: z <> x.y) AS antecedent, x.y AS consequent,
         x.freq / a.freq AS confidence,
         (x.freq / a.freq) / (c.freq / nn.n) AS lift,
         x.freq / nn.n AS support
  FROM (SELECT items, freq, unnest(items) AS y FROM {p}itemsets WHERE len(items) > 1) x
  JOIN {p}itemsets a ON a.items = list_filter(x.items, lambda z: z <> x.y)
  JOIN {p}itemsets c ON c.items = [x.y]
  CROSS JOIN {p}n nn
  WHERE x.freq / a.freq >= CAST({min_confidence} AS DOUBLE)
), {p}ranked_rules AS (
  SELECT CAST(row_number() OVER (ORDER BY lift DESC, confidence DESC, array_to_string(antecedent, ', '), consequent) AS INTEGER) AS rank,
         antecedent, consequent, confidence, lift, support
  FROM {p}rules
)"""


def _with(*ctes: str) -> str:
    return "WITH " + ", ".join(c.strip() for c in ctes)


MINING_CTES = _with(CLEAN_LINES_CTE, itemset_ctes("baskets", "0.01"), rule_ctes("0.2"))

FREQUENT_ITEMSETS_CTE = """fi AS (
  SELECT CAST(row_number() OVER (ORDER BY freq DESC, array_to_string(items, ', ')) AS INTEGER) AS rank,
         items, CAST(len(items) AS INTEGER) AS num_items, freq, freq / (SELECT n FROM n) AS support
  FROM itemsets
)"""

CATEGORY_CTE = """cat AS (
  SELECT DISTINCT product_name, category FROM products
), sides AS (
  SELECT antecedent, consequent, 'a' AS side, trim(u.item) AS item FROM rules, unnest(antecedent) AS u(item)
  UNION ALL
  SELECT antecedent, consequent, 'c' AS side, trim(consequent) AS item FROM rules
), looked AS (
  SELECT s.antecedent, s.consequent, s.side, coalesce(cat.category, 'Unknown') AS category
  FROM sides s LEFT JOIN cat ON cat.product_name = s.item
), rule_cats AS (
  SELECT antecedent, consequent,
         array_to_string(list_sort(list(DISTINCT category) FILTER (WHERE side = 'a')), ', ') AS antecedent_category,
         array_to_string(list_sort(list(DISTINCT category) FILTER (WHERE side = 'c')), ', ') AS consequent_category
  FROM looked GROUP BY antecedent, consequent
), cat_pairs AS (
  SELECT rc.antecedent_category, rc.consequent_category, avg(r.confidence) AS avg_confidence,
         avg(r.lift) AS avg_lift, count(*) AS num_rules
  FROM rule_cats rc JOIN rules r USING (antecedent, consequent)
  WHERE rc.antecedent_category <> rc.consequent_category
  GROUP BY rc.antecedent_category, rc.consequent_category
)"""

RULE_COLS = "rank, antecedent, consequent, confidence, lift, support"
R4 = "floor({x} * 10000 + 0.5) / 10000"

CLEANING_FUNNEL_SQL = """
SELECT count(*) AS raw_row_count,
  count(*) FILTER (WHERE transaction_id IS NOT NULL AND trim(transaction_id) <> '') AS after_transaction_id_validation,
  count(*) FILTER (WHERE transaction_id IS NOT NULL AND trim(transaction_id) <> ''
                   AND product_name IS NOT NULL AND trim(product_name) <> '') AS after_product_name_validation,
  count(*) FILTER (WHERE transaction_id IS NOT NULL AND trim(transaction_id) <> ''
                   AND product_name IS NOT NULL AND trim(product_name) <> ''
                   AND quantity > 0) AS after_quantity_validation,
  count(*) FILTER (WHERE transaction_id IS NOT NULL AND trim(transaction_id) <> ''
                   AND product_name IS NOT NULL AND trim(product_name) <> ''
                   AND quantity > 0 AND price > 0 AND NOT isnan(price)) AS after_price_validation,
  count(*) FILTER (WHERE transaction_id IS NOT NULL AND trim(transaction_id) <> ''
                   AND product_name IS NOT NULL AND trim(product_name) <> ''
                   AND quantity > 0 AND price > 0 AND NOT isnan(price))
    - count(DISTINCT CASE WHEN transaction_id IS NOT NULL AND trim(transaction_id) <> ''
                   AND product_name IS NOT NULL AND trim(product_name) <> ''
                   AND quantity > 0 AND price > 0 AND NOT isnan(price)
                   THEN (transaction_id, product_id) END) AS duplicates_removed,
  count(DISTINCT CASE WHEN transaction_id IS NOT NULL AND trim(transaction_id) <> ''
                   AND product_name IS NOT NULL AND trim(product_name) <> ''
                   AND quantity > 0 AND price > 0 AND NOT isnan(price)
                   THEN (transaction_id, product_id) END) AS clean_row_count
FROM basket_lines
"""

QUARANTINE_LINES_SQL = """
SELECT * FROM (
  SELECT *, CASE
    WHEN transaction_id IS NULL OR trim(transaction_id) = '' THEN 'missing_transaction_id'
    WHEN product_name IS NULL OR trim(product_name) = '' THEN 'missing_product_name'
    WHEN quantity IS NULL OR quantity <= 0 THEN 'bad_quantity'
    WHEN price IS NULL OR isnan(price) OR price <= 0 THEN 'bad_price' END AS reason
  FROM basket_lines) WHERE reason IS NOT NULL
"""

QUERY_SQL: dict[str, str] = {
    "valid_transaction_id": "SELECT * FROM basket_lines WHERE transaction_id IS NOT NULL AND trim(transaction_id) <> ''",
    "valid_product_name": "SELECT * FROM basket_lines WHERE product_name IS NOT NULL AND trim(product_name) <> ''",
    "valid_quantity": "SELECT * FROM basket_lines WHERE quantity IS NOT NULL AND quantity > 0",
    "valid_price": "SELECT * FROM basket_lines WHERE price IS NOT NULL AND NOT isnan(price) AND price > 0",
    "check_line_items": "SELECT * FROM basket_lines",
    "dedup_lines": _with(CLEAN_LINES_CTE) + " SELECT * FROM clean",
    "cleaning_funnel": CLEANING_FUNNEL_SQL,
    "quarantine_lines": QUARANTINE_LINES_SQL,
    "baskets": _with(CLEAN_LINES_CTE) + " SELECT * FROM baskets",
    "basket_stats": _with(CLEAN_LINES_CTE)
    + " SELECT count(DISTINCT transaction_id) AS num_transactions, count(DISTINCT product_name) AS num_unique_products FROM clean",
    "product_catalog": _with(CLEAN_LINES_CTE)
    + """, pc AS (SELECT product_name, category, count(*) AS n FROM clean GROUP BY ALL)
    SELECT c.product_name, min(c.product_id) AS product_id,
      (SELECT category FROM pc WHERE pc.product_name = c.product_name AND category IS NOT NULL
       ORDER BY n DESC, category LIMIT 1) AS category,
      count(*) AS num_lines
    FROM clean c GROUP BY c.product_name""",
    "mine_itemsets": MINING_CTES + " SELECT list_sort(items) AS items, freq FROM itemsets",
    "frequent_itemsets": MINING_CTES + ", " + FREQUENT_ITEMSETS_CTE + " SELECT * FROM fi",
    "association_rules": MINING_CTES + f" SELECT {RULE_COLS} FROM ranked_rules",
    "top_combinations": MINING_CTES + ", " + FREQUENT_ITEMSETS_CTE
    + """ SELECT CAST(row_number() OVER (ORDER BY freq DESC, array_to_string(items, ', ')) AS INTEGER) AS rank,
      items, num_items, freq, support FROM fi WHERE num_items >= 2 ORDER BY rank LIMIT 15""",
    "strong_associations": MINING_CTES
    + """ SELECT CAST(row_number() OVER (ORDER BY lift DESC, confidence DESC, array_to_string(antecedent, ', '), consequent) AS INTEGER) AS rank,
      antecedent, consequent, confidence, lift, support FROM rules WHERE lift > 1.0
      QUALIFY rank <= 15""",
    "cross_sell": MINING_CTES
    + """ SELECT CAST(row_number() OVER (ORDER BY lift DESC, confidence DESC, array_to_string(antecedent, ', '), consequent) AS INTEGER) AS rank,
      antecedent[1] AS product, consequent, confidence, lift, support FROM rules
      WHERE len(antecedent) = 1 AND confidence >= 0.3 AND lift >= 1.2 QUALIFY rank <= 15""",
    "top_lift_rules": MINING_CTES + f" SELECT {RULE_COLS} FROM ranked_rules WHERE rank <= 15",
    "rule_categories": MINING_CTES + ", " + CATEGORY_CTE
    + " SELECT antecedent, consequent, antecedent_category, consequent_category FROM rule_cats",
    "category_lift_matrix": MINING_CTES + ", " + CATEGORY_CTE
    + " SELECT antecedent_category, consequent_category, avg_lift, num_rules FROM cat_pairs",
    "category_relationships": MINING_CTES + ", " + CATEGORY_CTE
    + """ SELECT CAST(row_number() OVER (ORDER BY round(avg_lift, 9) DESC, antecedent_category, consequent_category) AS INTEGER) AS rank,
      antecedent_category, consequent_category, avg_confidence, avg_lift, num_rules FROM cat_pairs QUALIFY rank <= 15""",
    "rule_quality": MINING_CTES
    + f""" SELECT {R4.format(x='avg(support)')} AS avg_support, {R4.format(x='avg(confidence)')} AS avg_confidence,
      {R4.format(x='avg(lift)')} AS avg_lift, {R4.format(x='max(lift)')} AS max_lift,
      count(*) FILTER (WHERE lift > 1) AS rules_with_lift_above_1 FROM rules""",
    "overview": MINING_CTES
    + """ SELECT (SELECT count(DISTINCT transaction_id) FROM basket_lines) AS num_transactions,
      (SELECT count(DISTINCT product_name) FROM basket_lines) AS num_products,
      (SELECT count(*) FROM itemsets) AS num_itemsets, (SELECT count(*) FROM rules) AS num_rules""",
    "filter_rules": MINING_CTES
    + """ SELECT CAST(row_number() OVER (ORDER BY lift DESC, confidence DESC, array_to_string(antecedent, ', '), consequent) AS INTEGER) AS rank,
      antecedent, consequent, confidence, lift, support FROM rules
      WHERE support >= 0.015 AND confidence >= 0.3 AND lift >= 1.5""",
    "rule_metric_bounds": MINING_CTES
    + " SELECT max(support) AS max_support, greatest(coalesce(max(lift), 1.0), 1.0) AS max_lift_bound FROM rules",
    "sort_itemsets": MINING_CTES + ", " + FREQUENT_ITEMSETS_CTE
    + """ SELECT CAST(row_number() OVER (ORDER BY num_items DESC, freq DESC, array_to_string(items, ', ')) AS INTEGER) AS rank,
      items, num_items, freq, support FROM fi""",
    "top_products": MINING_CTES + ", " + FREQUENT_ITEMSETS_CTE
    + """, singles AS (
        SELECT CAST(row_number() OVER (ORDER BY freq DESC, items[1]) AS INTEGER) AS pos, items[1] AS product_name, freq, support
        FROM fi WHERE num_items = 1)
      SELECT pos AS rank, product_name, freq, support FROM singles WHERE pos <= 15""",
    "network_edges": MINING_CTES
    + " SELECT antecedent[1] AS src, consequent AS dst, lift AS weight FROM ranked_rules WHERE rank <= 20 AND len(antecedent) = 1",
    "network_nodes": MINING_CTES
    + """, edges AS (SELECT antecedent[1] AS src, consequent AS dst FROM ranked_rules WHERE rank <= 20 AND len(antecedent) = 1)
      SELECT node, sum(o) AS out_degree, sum(i) AS in_degree FROM (
        SELECT src AS node, 1 AS o, 0 AS i FROM edges UNION ALL SELECT dst, 0, 1 FROM edges) GROUP BY node""",
    "top_cross_sell": MINING_CTES
    + """ SELECT CAST(row_number() OVER (ORDER BY lift DESC, confidence DESC, array_to_string(antecedent, ', '), consequent) AS INTEGER) AS rank,
      antecedent[1] || ' → ' || consequent AS rule, antecedent[1] AS product, consequent, confidence, lift, support
      FROM rules WHERE len(antecedent) = 1 QUALIFY rank <= 15""",
    "searchable_products": MINING_CTES
    + """ SELECT CAST(row_number() OVER (ORDER BY product_name) AS INTEGER) AS position, product_name
      FROM (SELECT DISTINCT items[1] AS product_name FROM itemsets WHERE len(items) = 1)""",
    "product_pairings": MINING_CTES
    + """, top AS (SELECT trim(items[1]) AS product FROM itemsets WHERE len(items) = 1 ORDER BY freq DESC, items[1] LIMIT 1)
      SELECT top.product, CAST(row_number() OVER (ORDER BY lift DESC, confidence DESC, array_to_string(antecedent, ', '), consequent) AS INTEGER) AS rank,
        antecedent, consequent, confidence, lift, support
      FROM rules, top WHERE list_contains(list_transform(antecedent, lambda x: trim(x)), top.product) QUALIFY rank <= 10""",
    "product_recommendations": MINING_CTES
    + """, ex AS (SELECT DISTINCT r.*, trim(u.item) AS product FROM rules r, unnest(r.antecedent) AS u(item))
      SELECT product, CAST(row_number() OVER (PARTITION BY product ORDER BY lift DESC, confidence DESC, array_to_string(antecedent, ', '), consequent) AS INTEGER) AS rank,
        antecedent, consequent, confidence, lift, support FROM ex QUALIFY rank <= 10""",
    "evaluation_summary": MINING_CTES
    + f""", funnel AS ({CLEANING_FUNNEL_SQL})
      SELECT CAST(0.01 AS DOUBLE) AS min_support, CAST(0.2 AS DOUBLE) AS min_confidence,
        (SELECT count(DISTINCT transaction_id) FROM clean) AS num_transactions,
        (SELECT count(DISTINCT product_name) FROM clean) AS num_unique_products,
        funnel.raw_row_count, funnel.clean_row_count, funnel.duplicates_removed,
        (SELECT count(*) FROM itemsets) AS num_frequent_itemsets,
        (SELECT count(*) FROM rules) AS num_association_rules,
        (SELECT {R4.format(x='avg(support)')} FROM rules) AS avg_support,
        (SELECT {R4.format(x='avg(confidence)')} FROM rules) AS avg_confidence,
        (SELECT {R4.format(x='avg(lift)')} FROM rules) AS avg_lift,
        (SELECT {R4.format(x='max(lift)')} FROM rules) AS max_lift,
        (SELECT count(*) FILTER (WHERE lift > 1) FROM rules) AS rules_with_lift_above_1
      FROM funnel""",
    "checkout_recommendations": MINING_CTES
    + """, applicable AS (
        SELECT b.transaction_id, r.rank AS rule_rank, r.consequent, r.antecedent, r.confidence, r.lift
        FROM baskets b JOIN ranked_rules r
          ON list_has_all(b.items, r.antecedent) AND NOT list_contains(b.items, r.consequent)
      ), best AS (
        SELECT * FROM applicable
        QUALIFY row_number() OVER (PARTITION BY transaction_id, consequent ORDER BY rule_rank) = 1
      ), numbered AS (
        SELECT transaction_id, CAST(row_number() OVER (PARTITION BY transaction_id ORDER BY rule_rank) AS INTEGER) AS pos,
          consequent, antecedent, confidence, lift FROM best
      )
      SELECT transaction_id, pos AS rank, consequent, antecedent, confidence, lift FROM numbered WHERE pos <= 3""",
    "seed_recovery": MINING_CTES
    + """, item_freq AS (
        SELECT u.item, count(*) AS freq FROM baskets b, unnest(b.items) AS u(item) GROUP BY u.item
      ), pair_freq AS (
        SELECT s.trigger_name, s.companion_name, count(b.transaction_id) AS pair_freq
        FROM companion_seeds s LEFT JOIN baskets b
          ON list_contains(b.items, s.trigger_name) AND list_contains(b.items, s.companion_name)
        GROUP BY s.trigger_name, s.companion_name
      ), joined AS (
        SELECT s.trigger_name, s.companion_name, s.probability,
          coalesce(t.freq, 0) AS trigger_freq, coalesce(c.freq, 0) AS companion_freq, p.pair_freq
        FROM companion_seeds s
        LEFT JOIN item_freq t ON t.item = s.trigger_name
        LEFT JOIN item_freq c ON c.item = s.companion_name
        JOIN pair_freq p ON p.trigger_name = s.trigger_name AND p.companion_name = s.companion_name
      )
      SELECT trigger_name, companion_name, probability, trigger_freq, pair_freq,
        CASE WHEN trigger_freq = 0 THEN NULL ELSE pair_freq / trigger_freq END AS confidence,
        CASE WHEN trigger_freq = 0 OR companion_freq = 0 THEN NULL
             ELSE (pair_freq / trigger_freq) / (companion_freq / (SELECT n FROM n)) END AS lift,
        EXISTS (SELECT 1 FROM rules r WHERE r.antecedent = [j.trigger_name] AND r.consequent = j.companion_name) AS found
      FROM joined j""",
}

ORDER_BASKETS_CTE = """ob AS (
  SELECT DISTINCT order_id, customer_id, placed_at, items FROM order_baskets
), ob_clean AS (
  SELECT order_id, customer_id, placed_at,
         list_sort(list_distinct(list_filter(items, lambda x: x IS NOT NULL AND trim(x) <> ''))) AS items
  FROM ob WHERE items IS NOT NULL
), order_sets AS (
  SELECT order_id AS transaction_id, items FROM ob_clean WHERE len(items) > 0
)"""

QUERY_SQL["clean_order_baskets"] = (
    _with(ORDER_BASKETS_CTE)
    + " SELECT order_id, customer_id, placed_at, items, CAST(len(items) AS INTEGER) AS num_items FROM ob_clean WHERE len(items) > 0"
)
QUERY_SQL["mine_order_baskets"] = (
    _with(ORDER_BASKETS_CTE, itemset_ctes("order_sets", "0.01"), rule_ctes("0.2")) + f" SELECT {RULE_COLS} FROM ranked_rules"
)
QUERY_SQL["combined_channel_rules"] = (
    _with(
        CLEAN_LINES_CTE,
        ORDER_BASKETS_CTE,
        "pooled AS (SELECT transaction_id, items FROM baskets UNION ALL SELECT transaction_id, items FROM order_sets)",
        itemset_ctes("pooled", "0.01"),
        rule_ctes("0.2"),
    )
    + f" SELECT {RULE_COLS} FROM ranked_rules"
)


def grouped_itemset_ctes(baskets: str, group: str, min_support: str) -> str:
    """CTEs ``gn`` (g, n, mc) and ``gitemsets`` (g, items, freq): level-wise search within each group."""
    parts = [
        f"""gn AS (
  SELECT {group} AS g, count(*) AS n, CAST(ceil(CAST({min_support} AS DOUBLE) * count(*)) AS BIGINT) AS mc
  FROM {baskets} GROUP BY {group}
), gbi AS (
  SELECT DISTINCT b.{group} AS g, b.transaction_id AS t, u.item FROM {baskets} b, unnest(b.items) AS u(item)
), gf1 AS (
  SELECT gbi.g, [item] AS items, count(*) AS freq FROM gbi JOIN gn USING (g) GROUP BY gbi.g, item, gn.mc
  HAVING count(*) >= gn.mc
), go1 AS (
  SELECT bi.g, bi.t, bi.item FROM gbi bi JOIN gf1 f ON f.g = bi.g AND f.items[1] = bi.item
)"""
    ]
    for k in range(2, MAX_LEVEL + 1):
        ext = "[a.item, b.item]" if k == 2 else "list_append(a.items, b.item)"
        cond = "b.item > a.item" if k == 2 else "b.item > a.items[-1]"
        parts.append(
            f"""gc{k} AS (
  SELECT a.g, a.t, {ext} AS items FROM go{k-1} a JOIN go1 b ON a.g = b.g AND a.t = b.t AND {cond}
), gf{k} AS (
  SELECT c.g, c.items, count(*) AS freq FROM gc{k} c JOIN gn USING (g) GROUP BY c.g, c.items, gn.mc
  HAVING count(*) >= gn.mc
), go{k} AS (
  SELECT c.g, c.t, c.items FROM gc{k} c JOIN gf{k} f ON f.g = c.g AND f.items = c.items
)"""
        )
    union = " UNION ALL ".join(f"SELECT g, items, freq FROM gf{k}" for k in range(1, MAX_LEVEL + 1))
    parts.append(f"gitemsets AS ({union})")
    return ", ".join(parts)


GROUPED_RULES_CTE = """grules AS (
  SELECT x.g, list_filter(x.items, lambda z: z <> x.y) AS antecedent, x.y AS consequent,
         x.freq / a.freq AS confidence, (x.freq / a.freq) / (c.freq / nn.n) AS lift, x.freq / nn.n AS support
  FROM (SELECT g, items, freq, unnest(items) AS y FROM gitemsets WHERE len(items) > 1) x
  JOIN gitemsets a ON a.g = x.g AND a.items = list_filter(x.items, lambda z: z <> x.y)
  JOIN gitemsets c ON c.g = x.g AND c.items = [x.y]
  JOIN gn nn ON nn.g = x.g
  WHERE x.freq / a.freq >= CAST(0.2 AS DOUBLE)
), granked AS (
  SELECT g, CAST(row_number() OVER (PARTITION BY g ORDER BY lift DESC, confidence DESC,
             array_to_string(antecedent, ', '), consequent) AS INTEGER) AS rank,
         antecedent, consequent, confidence, lift, support
  FROM grules
)"""

TIMED_BASKETS_CTE = """tb AS (
  SELECT b.transaction_id, b.items, t."timestamp",
         strftime(t."timestamp", '%Y-%m') AS month, CAST(isodow(t."timestamp") AS INTEGER) AS weekday
  FROM baskets b JOIN (SELECT transaction_id, min("timestamp") AS "timestamp" FROM clean GROUP BY transaction_id) t
  USING (transaction_id)
)"""

MONTH_RULES = _with(CLEAN_LINES_CTE, TIMED_BASKETS_CTE, grouped_itemset_ctes("tb", "month", "0.02"), GROUPED_RULES_CTE)

QUERY_SQL["rules_by_month"] = MONTH_RULES + " SELECT g AS month, rank, antecedent, consequent, confidence, lift, support FROM granked"
QUERY_SQL["rules_by_weekday"] = (
    _with(CLEAN_LINES_CTE, TIMED_BASKETS_CTE, grouped_itemset_ctes("tb", "weekday", "0.01"), GROUPED_RULES_CTE)
    + " SELECT g AS weekday, rank, antecedent, consequent, confidence, lift, support FROM granked"
)
QUERY_SQL["rule_drift"] = (
    MONTH_RULES
    + """, months AS (SELECT g AS month FROM gn), pairs AS (
        SELECT m.month FROM months m JOIN months p
          ON p.month = strftime(CAST(m.month || '-01' AS DATE) - INTERVAL 1 MONTH, '%Y-%m')
      ), curr AS (SELECT g AS month, antecedent, consequent, lift FROM grules),
      prev AS (SELECT strftime(CAST(g || '-01' AS DATE) + INTERVAL 1 MONTH, '%Y-%m') AS month, antecedent, consequent, lift FROM grules)
      SELECT coalesce(c.month, p.month) AS month, coalesce(c.antecedent, p.antecedent) AS antecedent,
        coalesce(c.consequent, p.consequent) AS consequent,
        CASE WHEN p.lift IS NULL THEN 'new' WHEN c.lift IS NULL THEN 'gone' ELSE 'kept' END AS status,
        p.lift AS lift_prev, c.lift AS lift_curr, c.lift - p.lift AS lift_change
      FROM curr c FULL OUTER JOIN prev p
        ON c.month = p.month AND c.antecedent = p.antecedent AND c.consequent = p.consequent
      WHERE coalesce(c.month, p.month) IN (SELECT month FROM pairs)"""
)
QUERY_SQL["threshold_sweep"] = (
    _with(CLEAN_LINES_CTE, itemset_ctes("baskets", "0.005"), rule_ctes("0.1"))
    + """, grid AS (
        SELECT s, c FROM (VALUES (0.005), (0.01), (0.02), (0.05)) AS a(s), (VALUES (0.1), (0.2), (0.5)) AS b(c)
      ), bounds AS (SELECT s, CAST(ceil(CAST(s AS DOUBLE) * (SELECT n FROM n)) AS BIGINT) AS b FROM (SELECT DISTINCT s FROM grid))
      SELECT CAST(g.s AS DOUBLE) AS min_support, CAST(g.c AS DOUBLE) AS min_confidence,
        (SELECT count(*) FROM itemsets i WHERE i.freq >= bd.b) AS num_itemsets,
        (SELECT count(*) FROM rules r WHERE r.support * (SELECT n FROM n) >= bd.b - 0.5 AND r.confidence >= CAST(g.c AS DOUBLE)) AS num_rules
      FROM grid g JOIN bounds bd USING (s)"""
)
QUERY_SQL["scale_profile"] = (
    "WITH sizes AS (SELECT * FROM (VALUES (1), (3), (6), (12)) AS v(months)), "
    + CLEAN_LINES_CTE.strip().replace("SELECT * FROM basket_lines\n  WHERE ", "SELECT * FROM basket_lines\n  WHERE year(\"timestamp\") = 2025 AND ", 1)
    + """, sliced AS (
        SELECT s.months, b.transaction_id, b.items FROM baskets b
        JOIN (SELECT transaction_id, min("timestamp") AS ts FROM clean GROUP BY transaction_id) t USING (transaction_id)
        JOIN sizes s ON month(t.ts) <= s.months
      ), """
    + grouped_itemset_ctes("sliced", "months", "0.01")
    + ", "
    + GROUPED_RULES_CTE
    + """ SELECT CAST(s.months AS INTEGER) AS months,
        (SELECT count(*) FROM basket_lines l WHERE year(l."timestamp") = 2025 AND month(l."timestamp") <= s.months) AS raw_row_count,
        (SELECT count(*) FROM sliced x WHERE x.months = s.months) AS num_transactions,
        (SELECT count(DISTINCT product_name) FROM clean c WHERE month(c."timestamp") <= s.months) AS num_unique_products,
        (SELECT count(*) FROM gitemsets i WHERE i.g = s.months) AS num_frequent_itemsets,
        (SELECT count(*) FROM grules r WHERE r.g = s.months) AS num_association_rules
      FROM sizes s"""
)

QUERY_SQL["rules_by_channel"] = (
    _with(
        CLEAN_LINES_CTE,
        itemset_ctes("baskets", "0.01", prefix="t_"),
        rule_ctes("0.2", prefix="t_"),
        ORDER_BASKETS_CTE,
        itemset_ctes("order_sets", "0.01", prefix="o_"),
        rule_ctes("0.2", prefix="o_"),
    )
    + """ SELECT coalesce(t.antecedent, o.antecedent) AS antecedent, coalesce(t.consequent, o.consequent) AS consequent,
        t.confidence AS till_confidence, t.lift AS till_lift, o.confidence AS online_confidence, o.lift AS online_lift,
        o.lift - t.lift AS lift_diff
      FROM t_rules t FULL OUTER JOIN o_rules o ON t.antecedent = o.antecedent AND t.consequent = o.consequent"""
)

INSIGHT_FEED_SQL = (
    MINING_CTES
    + ", "
    + FREQUENT_ITEMSETS_CTE
    + ", "
    + CATEGORY_CTE
    + f""", tc AS (
        SELECT CAST(row_number() OVER (ORDER BY freq DESC, array_to_string(items, ', ')) AS INTEGER) AS pos, *
        FROM fi WHERE num_items >= 2
      ), sa AS (
        SELECT CAST(row_number() OVER (ORDER BY lift DESC, confidence DESC, array_to_string(antecedent, ', '), consequent) AS INTEGER) AS pos, *
        FROM rules WHERE lift > 1.0
      ), cs AS (
        SELECT CAST(row_number() OVER (ORDER BY lift DESC, confidence DESC, array_to_string(antecedent, ', '), consequent) AS INTEGER) AS pos, *
        FROM rules WHERE len(antecedent) = 1 AND confidence >= 0.3 AND lift >= 1.2
      ), cr AS (
        SELECT CAST(row_number() OVER (ORDER BY round(avg_lift, 9) DESC, antecedent_category, consequent_category) AS INTEGER) AS pos, *
        FROM cat_pairs
      ), feed AS (
        SELECT 'Frequent Combination' AS insight_type, pos AS rank, array_to_string(items, ', ') AS detail,
               'support' AS metric, {R4.format(x='support')} AS value FROM tc WHERE pos <= 15
        UNION ALL
        SELECT 'Strong Association', pos, array_to_string(antecedent, ', ') || ' -> ' || consequent, 'lift',
               {R4.format(x='lift')} FROM sa WHERE pos <= 15
        UNION ALL
        SELECT 'Cross-Selling Opportunity', pos, antecedent[1] || ' -> ' || consequent, 'confidence',
               {R4.format(x='confidence')} FROM cs WHERE pos <= 15
        UNION ALL
        SELECT 'High Lift Pair', rank, array_to_string(antecedent, ', ') || ' -> ' || consequent, 'lift',
               {R4.format(x='lift')} FROM ranked_rules WHERE rank <= 15
        UNION ALL
        SELECT 'Category-Level Relationship', pos, antecedent_category || ' -> ' || consequent_category, 'avg_lift',
               {R4.format(x='avg_lift')} FROM cr WHERE pos <= 15
      )"""
)

QUERY_SQL["insight_feed"] = INSIGHT_FEED_SQL + " SELECT * FROM feed"
QUERY_SQL["insight_counts"] = INSIGHT_FEED_SQL + " SELECT insight_type, count(*) AS num_rows FROM feed GROUP BY insight_type"
QUERY_SQL["filter_insights"] = (
    INSIGHT_FEED_SQL + " SELECT * FROM feed WHERE insight_type IN ('Cross-Selling Opportunity', 'Strong Association')"
)

QUERY_SQL["write_results"] = INSIGHT_FEED_SQL + """
  SELECT 'itemsets' AS name, (SELECT count(*) FROM itemsets) AS num_rows
  UNION ALL SELECT 'rules', (SELECT count(*) FROM rules)
  UNION ALL SELECT 'insights', (SELECT count(*) FROM feed)"""

DAILY_ITEM_COUNTS_SQL = (
    _with(CLEAN_LINES_CTE)
    + """ SELECT CAST("timestamp" AS DATE) AS day, product_name, count(DISTINCT transaction_id) AS num_baskets
      FROM clean GROUP BY ALL"""
)

UPSERT_BASKETS_SQL = (
    _with(CLEAN_LINES_CTE)
    + """ SELECT b.transaction_id, b.items, b.num_items, u.updated_on
      FROM baskets b JOIN (SELECT transaction_id, CAST(max(received_at) AS DATE) AS updated_on FROM clean GROUP BY transaction_id) u
      USING (transaction_id)"""
)

# Queries whose result equals another statement: saved and reloaded results,
# whole jobs, and streams once every row has been processed.
SAME_RESULT_AS = {
    "analyze": "evaluation_summary",
    "write_summary": "evaluation_summary",
    "read_summary": "evaluation_summary",
    "read_results": "association_rules",
    "mine_rules_job": "association_rules",
    "insights_job": "insight_feed",
    "stream_baskets": "baskets",
    "stream_cleaning_funnel": "cleaning_funnel",
    "stream_quarantine_lines": "quarantine_lines",
    "stream_checkout_recommendations": "checkout_recommendations",
    "stream_rules_refresh": "association_rules",
}

DERIVED_SQL = {
    "stream_daily_item_counts": DAILY_ITEM_COUNTS_SQL,
    "upsert_baskets": UPSERT_BASKETS_SQL,
}


def all_sql() -> dict[str, str]:
    """Every statement by query name, including those shared by several queries."""
    out = dict(QUERY_SQL)
    out.update({name: QUERY_SQL[base] for name, base in SAME_RESULT_AS.items()})
    out.update(DERIVED_SQL)
    return out
