"""DuckDB reference queries for the jobs in `campaigns`."""

from basketweave.plans.shop_sql import PURCHASE_CTES, utc_date_trunc_sql

OFFER_UPLIFT = f"""
WITH {PURCHASE_CTES},
sales AS MATERIALIZED (
    SELECT customer_id, product, {utc_date_trunc_sql("day", "bought_at")} AS day
    FROM purchases WHERE customer_id IS NOT NULL AND bought_at IS NOT NULL
),
firsts AS MATERIALIZED (
    SELECT *, {utc_date_trunc_sql("day", "shown_at")} AS shown
    FROM offers SEMI JOIN known USING (product) SEMI JOIN sales USING (customer_id)
    QUALIFY row_number() OVER (PARTITION BY customer_id, product ORDER BY shown_at, offer_id) = 1
),
tested AS (
    SELECT *, (SELECT count(DISTINCT customer_id) FROM sales)
              - count(*) OVER (PARTITION BY product) AS controls
    FROM firsts QUALIFY controls > 0
),
marked AS (
    SELECT sales.*, offer_id IS NULL AS is_control
    FROM sales LEFT JOIN firsts USING (customer_id, product)
)
SELECT channel, discount_pct, count(DISTINCT offer_id) AS offers,
       count(*) FILTER (m.customer_id = t.customer_id AND day < shown) AS purchases_before,
       count(*) FILTER (m.customer_id = t.customer_id AND day > shown) AS purchases_after,
       sum(if(is_control AND day < shown, 1 / controls, 0)) AS control_before,
       sum(if(is_control AND day > shown, 1 / controls, 0)) AS control_after,
       purchases_after * control_before / nullif(purchases_before * control_after, 0) AS uplift
FROM tested t LEFT JOIN marked m ON m.product = t.product AND day BETWEEN shown - 14 AND shown + 14
GROUP BY channel, discount_pct
"""
