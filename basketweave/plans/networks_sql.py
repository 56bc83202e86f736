"""DuckDB reference queries for the jobs in `networks`."""

from basketweave.plans.shop_sql import PURCHASE_CTES, item_pairs_sql, rules, spending

RULE_CHAINS = f"""
WITH RECURSIVE {PURCHASE_CTES},
mined AS MATERIALIZED {rules("subclass")},
chains AS (
    SELECT lhs AS source, rhs AS target, 1 AS hops, confidence AS strength FROM mined
    UNION ALL
    SELECT source, rhs, hops + 1, max(strength * confidence)
    FROM chains JOIN mined ON lhs = target
    WHERE hops < (SELECT count(DISTINCT lhs) FROM mined) GROUP BY source, rhs, hops
)
SELECT source, target, min(hops) AS hops, max(strength) AS strength
FROM chains WHERE source <> target GROUP BY ALL
"""

PRODUCT_GROUPS = f"""
WITH RECURSIVE {PURCHASE_CTES},
linked AS MATERIALIZED (
    SELECT lhs, rhs FROM {item_pairs_sql("product")}
    WHERE freq >= 3 AND freq * 1000 >= total AND freq * total >= 5 * lhs_freq * rhs_freq
),
reached AS (
    SELECT lhs AS product, lhs AS member FROM linked
    UNION
    SELECT product, rhs FROM reached JOIN linked ON lhs = member
)
SELECT product, min(member) AS group_name, count(*) AS group_size,
       (SELECT count(*) FROM linked WHERE lhs = product) AS links
FROM reached GROUP BY product
"""

SIMILAR_PRODUCTS = f"""
WITH {PURCHASE_CTES},
buyers AS (SELECT customer_id AS basket_id, product FROM purchases WHERE customer_id IS NOT NULL),
scored AS (
    SELECT lhs AS product, rhs AS neighbour, freq AS shared,
           freq / sqrt(lhs_freq * rhs_freq) AS similarity
    FROM {item_pairs_sql("product", "buyers")} WHERE freq >= 3
)
SELECT product, CAST(row_number() OVER best_first AS INT) AS rank, neighbour, shared, similarity
FROM scored
WINDOW best_first AS (PARTITION BY product ORDER BY round(similarity, 9) DESC, neighbour)
QUALIFY row_number() OVER best_first <= 10
"""

WALK_RECOMMENDATIONS = f"""
WITH RECURSIVE {PURCHASE_CTES},
starts AS MATERIALIZED (SELECT customer_id, subclass, share FROM {spending()}),
moves AS MATERIALIZED (
    SELECT lhs, rhs, freq / sum(freq) OVER (PARTITION BY lhs) AS move FROM {item_pairs_sql("subclass")}
),
walked AS (
    SELECT 0 AS step, customer_id, subclass, share AS score FROM starts
    UNION ALL
    SELECT step + 1, customer_id, subclass, sum(score) / 2
    FROM (
        SELECT step, customer_id, rhs AS subclass, score * move AS score
        FROM walked JOIN moves ON lhs = subclass
        UNION ALL
        SELECT step, customer_id, subclass, share
        FROM walked JOIN starts USING (customer_id, subclass)
    )
    WHERE step < 10 GROUP BY step, customer_id, subclass
)
SELECT customer_id, CAST(row_number() OVER best_first AS INT) AS rank, subclass, score
FROM walked ANTI JOIN starts USING (customer_id, subclass) WHERE step = 10 AND score > 0
WINDOW best_first AS (PARTITION BY customer_id ORDER BY round(score, 9) DESC, subclass)
QUALIFY row_number() OVER best_first <= 5
"""
