"""DuckDB reference queries for the jobs in `rules`."""

from basketweave.plans.shop_sql import (
    PURCHASE_CTES,
    holds,
    item_pairs_sql,
    rules,
    utc_date_trunc_sql,
)

CLASS_RULES = f"WITH {PURCHASE_CTES} SELECT * FROM {rules('class')}"

SUBCLASS_RULES = f"WITH {PURCHASE_CTES} SELECT * FROM {rules('subclass')}"

PRODUCT_RULES = (
    f"WITH {PURCHASE_CTES} SELECT * FROM {rules('product', condition=holds(1, 40))}"
)

CROSS_LEVEL_RULES = f"""
WITH {PURCHASE_CTES},
lineage AS (
    SELECT product, unnest([
        {{'level': 'product', 'name': product}},
        {{'level': 'subclass', 'name': subclass}},
        {{'level': 'class', 'name': class}}
    ]) AS node
    FROM known
),
related AS (SELECT a.node AS lhs, b.node AS rhs FROM lineage a JOIN lineage b USING (product)),
nodes AS (SELECT basket_id, node FROM purchases JOIN lineage USING (product))
SELECT r.lhs.level AS lhs_level, r.lhs.name AS lhs, r.rhs.level AS rhs_level, r.rhs.name AS rhs,
       freq, confidence, lift
FROM {rules("node", "nodes")} r ANTI JOIN related USING (lhs, rhs)
WHERE r.lhs.level <> r.rhs.level
"""

RULE_THRESHOLD_SWEEP = f"""
WITH {PURCHASE_CTES},
counted AS (
    SELECT 'class' AS level, * FROM {item_pairs_sql("class")}
    UNION ALL SELECT 'subclass', * FROM {item_pairs_sql("subclass")}
),
settings AS (
    SELECT *, unnest([20, 40, 60, 80]) AS confidence_pct
    FROM (
        SELECT *, unnest([1, 5, 10, 20, 50]) AS support_per_mille
        FROM (SELECT unnest(['class', 'subclass']) AS level)
    )
)
SELECT s.*, count(lhs) AS rules, count(DISTINCT lhs) AS left_sides, avg(lift) AS mean_lift
FROM settings s LEFT JOIN counted c ON c.level = s.level
    AND freq * 1000 >= support_per_mille * total AND freq * 100 >= confidence_pct * lhs_freq
GROUP BY ALL
"""

RULES_BY_STORE = f"""
WITH {PURCHASE_CTES},
chain AS (
    SELECT lhs, rhs, confidence AS chain_confidence, NOT {holds()} AS local_only
    FROM {item_pairs_sql("subclass")}
)
SELECT scope AS store_id, lhs, rhs, freq, support, confidence, chain_confidence, local_only
FROM {item_pairs_sql("subclass", scope="store_id")} JOIN chain USING (lhs, rhs)
WHERE {holds()}
"""

RULE_STABILITY = f"""
WITH {PURCHASE_CTES},
sets AS (
    SELECT basket_id, {utc_date_trunc_sql("month", "bought_at")} AS month, list(subclass) AS items
    FROM purchases WHERE bought_at IS NOT NULL GROUP BY ALL
),
monthly AS (
    SELECT lhs, rhs, month, count(*) AS total,
           count(*) FILTER (list_contains(items, lhs)) AS lhs_freq,
           count(*) FILTER (list_contains(items, lhs) AND list_contains(items, rhs)) AS freq
    FROM (SELECT lhs, rhs FROM {rules("subclass")}), sets GROUP BY ALL
)
SELECT lhs, rhs, month, freq, freq / total AS support, freq / nullif(lhs_freq, 0) AS confidence,
       {holds()} AS holds
FROM monthly
"""

NEXT_VISIT_RULES = f"""
WITH {PURCHASE_CTES},
visits AS (
    SELECT customer_id, {utc_date_trunc_sql("day", "bought_at")} AS day, list(DISTINCT subclass) AS items
    FROM purchases WHERE customer_id IS NOT NULL AND bought_at IS NOT NULL GROUP BY ALL
),
steps AS (
    SELECT items, lead(items) OVER (PARTITION BY customer_id ORDER BY day) AS next_items
    FROM visits QUALIFY next_items IS NOT NULL
),
starts AS (SELECT unnest(items) AS lhs, next_items FROM steps),
ends AS (SELECT unnest(next_items) AS rhs FROM steps),
moves AS (
    SELECT lhs, rhs, count(*) AS freq, (SELECT count(*) FROM steps) AS total
    FROM (SELECT lhs, unnest(next_items) AS rhs FROM starts) GROUP BY lhs, rhs
)
SELECT lhs, rhs, freq, freq / total AS support, freq / lhs_freq AS confidence,
       (freq / lhs_freq) / (rhs_freq / total) AS lift
FROM moves
JOIN (SELECT lhs, count(*) AS lhs_freq FROM starts GROUP BY lhs) USING (lhs)
JOIN (SELECT rhs, count(*) AS rhs_freq FROM ends GROUP BY rhs) USING (rhs)
WHERE {holds(10, 25)}
"""

RULES_FROM_LISTS = """
WITH lists AS (
    SELECT DISTINCT 'receipts' AS source, 40 AS percent, basket_id AS id, groceries AS items
    FROM baskets WHERE groceries IS NOT NULL
    UNION ALL
    SELECT 'orders', 15, l_orderkey, list(p_brand)
    FROM lineitem LEFT JOIN part ON p_partkey = l_partkey GROUP BY l_orderkey
),
held AS MATERIALIZED (
    SELECT *, count(*) OVER (PARTITION BY source, item) AS lhs_freq
    FROM (
        SELECT source, percent, id, total, unnest(list_distinct(items)) AS item
        FROM (SELECT *, count(*) OVER (PARTITION BY source) AS total FROM lists)
    )
    QUALIFY lhs_freq * 100 >= total
),
rules AS (
    SELECT a.source, a.item AS lhs, a.lhs_freq, b.item AS rhs, count(*) AS freq
    FROM held a JOIN held b
        ON a.source = b.source AND a.id IS NOT DISTINCT FROM b.id AND a.item <> b.item
    GROUP BY ALL HAVING freq * 100 >= max(a.total) AND freq * 100 >= max(a.percent * a.lhs_freq)
)
SELECT source, lhs, lhs_freq, list(rhs ORDER BY rhs) AS rhs, list(freq ORDER BY rules.rhs) AS freqs
FROM rules GROUP BY source, lhs, lhs_freq
"""
