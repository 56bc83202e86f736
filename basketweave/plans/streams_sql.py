"""DuckDB reference queries for the jobs in `streams` after all input has been processed."""

from basketweave.plans.shop_sql import (
    MIDYEAR,
    PURCHASE_CTES,
    SCAN_CTES,
    affinities_sql,
    holds,
    item_pairs_sql,
    recommend_sql,
    relative_spending_sql,
    utc_date_trunc_sql,
)

CATEGORIZED_PURCHASES = f"""
WITH {PURCHASE_CTES} SELECT basket_id, product, customer_id, class, subclass FROM purchases
"""

DAILY_SUBCLASS_COUNTS = f"""
WITH {PURCHASE_CTES}
SELECT {utc_date_trunc_sql("day", "bought_at")} AS day, subclass, count(*) AS purchases,
       count(DISTINCT basket_id) AS baskets
FROM purchases WHERE epoch_us(uploaded_at) - epoch_us(bought_at) BETWEEN 0 AND 168 * 3600000000
GROUP BY ALL
"""

SLIDING_RULES = f"""
WITH {PURCHASE_CTES},
windowed AS (
    SELECT *, {utc_date_trunc_sql("week", "bought_at")} - unnest([0, 7, 14, 21]) AS window_start
    FROM purchases WHERE bought_at IS NOT NULL
)
SELECT scope AS window_start, lhs, rhs, freq, support, confidence
FROM {item_pairs_sql("subclass", "windowed", "window_start")} WHERE {holds()}
"""

_TRAINING_PURCHASES = f"(SELECT * FROM purchases WHERE uploaded_at < {MIDYEAR})"

REFRESHED_RECOMMENDATIONS = f"""
WITH {PURCHASE_CTES}
SELECT customer_id, rank, product, similarity
FROM {recommend_sql(relative_spending_sql("purchases", _TRAINING_PURCHASES), affinities_sql(_TRAINING_PURCHASES))}
"""

OFFER_CONVERSIONS = f"""
WITH {SCAN_CTES}
SELECT offer_id, customer_id, product, basket_id,
       (epoch_us(bought_at) - epoch_us(shown_at)) // 1000000 AS delay_seconds
FROM offers JOIN scans USING (customer_id, product)
WHERE bought_at >= shown_at AND epoch_us(bought_at) - epoch_us(shown_at) < 336 * 3600000000
QUALIFY row_number() OVER (PARTITION BY offer_id ORDER BY bought_at, basket_id) = 1
"""
