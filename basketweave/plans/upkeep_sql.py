"""DuckDB reference queries for the jobs in `upkeep`."""

from basketweave.plans.shop_sql import (
    EARLIER_PURCHASES,
    PURCHASE_CTES,
    RECENT_PURCHASES,
    affinities_sql,
    holds,
    item_pairs_sql,
    recommend_sql,
    recommend_from_purchases_sql,
    relative_spending_sql,
    utc_date_trunc_sql,
)

INGEST_REPORT = f"""
SELECT {utc_date_trunc_sql("day", "uploaded_at")} AS upload_day,
       CASE WHEN coalesce(len(list_filter(groceries, lambda entry: entry <> '')), 0) = 0
                THEN 'no_entries'
            WHEN bought_at IS NULL THEN 'no_time'
            WHEN bought_at > uploaded_at THEN 'future_time' ELSE 'stored' END AS status,
       count(*) AS baskets, CAST(sum(sent - 1) AS BIGINT) AS copies,
       CAST(sum(coalesce(len(groceries), 0)) AS BIGINT) AS entries
FROM (SELECT *, count(*) AS sent FROM baskets GROUP BY ALL) GROUP BY ALL
"""

CORRECTED_BASKETS = """
WITH winners AS (
    SELECT * FROM basket_corrections WHERE kind IN ('replace', 'void')
    QUALIFY row_number() OVER (
        PARTITION BY basket_id ORDER BY corrected_at DESC, correction_id DESC
    ) = 1
)
SELECT DISTINCT basket_id, customer_id, store_id, bought_at, groceries, 'kept' AS origin
FROM baskets ANTI JOIN winners USING (basket_id)
UNION ALL
SELECT basket_id, customer_id, store_id, bought_at, groceries,
       CASE WHEN basket_id IN (SELECT basket_id FROM baskets) THEN 'replaced' ELSE 'inserted' END
FROM winners WHERE kind = 'replace'
"""

CHANGED_CATEGORIES = """
WITH winners AS (
    SELECT * FROM category_changes WHERE kind IN ('upsert', 'delete')
    QUALIFY row_number() OVER (PARTITION BY product ORDER BY changed_at DESC, change_id DESC) = 1
),
merged AS (
    SELECT product, categories, 'kept' AS origin
    FROM product_categories ANTI JOIN winners USING (product)
    UNION ALL
    SELECT product, categories,
           CASE WHEN product IN (SELECT product FROM product_categories) THEN 'updated'
                ELSE 'inserted' END
    FROM winners WHERE kind = 'upsert'
)
SELECT product, categories,
       (categories[1] NOT IN ('', '?') AND categories[2] NOT IN ('', '?')) IS TRUE AS known, origin
FROM merged
"""

CUSTOMER_COUNTS = f"""
WITH {PURCHASE_CTES}
SELECT customer_id, subclass, count(*) AS purchases, count(DISTINCT basket_id) AS baskets,
       {utc_date_trunc_sql("month", "min(uploaded_at)")} AS first_load,
       {utc_date_trunc_sql("month", "max(uploaded_at)")} AS last_load
FROM purchases WHERE customer_id IS NOT NULL GROUP BY customer_id, subclass
"""

CORRECTED_SUBCLASS_RULES = f"""
WITH {PURCHASE_CTES},
corrected AS MATERIALIZED (
    SELECT basket_id, subclass
    FROM (SELECT basket_id, unnest(groceries) AS product FROM ({CORRECTED_BASKETS}))
    JOIN known USING (product)
),
earlier AS (SELECT *, {holds()} AS holds FROM {item_pairs_sql("subclass")}),
later AS (SELECT *, {holds()} AS holds FROM {item_pairs_sql("subclass", "corrected")})
SELECT lhs, rhs,
       CASE WHEN earlier.holds AND later.holds THEN 'kept' WHEN later.holds THEN 'added'
            ELSE 'dropped' END AS status,
       coalesce(earlier.freq, 0) AS old_freq, coalesce(later.freq, 0) AS new_freq,
       CASE WHEN lhs IN (SELECT subclass FROM purchases) THEN coalesce(earlier.confidence, 0) END
           AS old_confidence,
       CASE WHEN lhs IN (SELECT subclass FROM corrected) THEN coalesce(later.confidence, 0) END
           AS new_confidence
FROM earlier FULL JOIN later USING (lhs, rhs) WHERE earlier.holds OR later.holds
"""

_RECENT_WEIGHTS = relative_spending_sql(RECENT_PURCHASES, EARLIER_PURCHASES)

RECOMMENDATIONS_FROM_RECENT_BASKETS = f"""
WITH {PURCHASE_CTES}
SELECT customer_id, rank, product, similarity
FROM {recommend_sql(_RECENT_WEIGHTS, affinities_sql(EARLIER_PURCHASES))}
"""

_PURCHASES_AT_PUBLISH = (
    "(SELECT * FROM purchases WHERE uploaded_at < TIMESTAMPTZ '2025-12-01 00:00:00+00')"
)

LIST_CHANGES = f"""
WITH {PURCHASE_CTES},
compared AS (
    SELECT customer_id, product, published.rank AS old_rank, fresh.rank AS new_rank
    FROM {recommend_from_purchases_sql(_PURCHASES_AT_PUBLISH)} published
    FULL JOIN {recommend_sql()} fresh USING (customer_id, product)
)
SELECT customer_id, product,
       CASE WHEN old_rank IS NULL THEN 'added' WHEN new_rank IS NULL THEN 'dropped'
            ELSE 'moved' END AS change,
       old_rank, new_rank,
       EXISTS (
           SELECT 1 FROM purchases p WHERE p.customer_id = c.customer_id AND p.product = c.product
       ) AS bought
FROM compared c WHERE old_rank IS DISTINCT FROM new_rank
"""
