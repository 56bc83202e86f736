"""DuckDB reference queries for the jobs in `reports`."""

from basketweave.plans.shop_sql import PURCHASE_CTES, SCAN_CTES, utc_date_trunc_sql

CATEGORY_ROLLUP = f"""
WITH {PURCHASE_CTES}
SELECT CASE grouping(class, subclass, product)
           WHEN 0 THEN 'product' WHEN 1 THEN 'subclass' WHEN 3 THEN 'class' ELSE 'total'
       END AS level,
       class, subclass, product, count(basket_id) AS purchases,
       count(DISTINCT basket_id) AS baskets, count(DISTINCT customer_id) AS customers,
       count(DISTINCT basket_id) / (SELECT nullif(count(DISTINCT basket_id), 0) FROM purchases)
           AS penetration
FROM known LEFT JOIN purchases USING (class, subclass, product)
GROUP BY ROLLUP (class, subclass, product)
"""

MONTHLY_PURCHASES_AS_OF = f"""
WITH {SCAN_CTES},
entries AS (SELECT DISTINCT basket_id, product, bought_at FROM scans WHERE bought_at IS NOT NULL),
paths AS (
    SELECT bought_at, master.categories AS original,
           CASE WHEN kind IS NULL THEN master.categories
                WHEN kind = 'upsert' THEN c.categories END AS path
    FROM entries e
    LEFT JOIN product_categories master ON master.product = e.product
    LEFT JOIN (SELECT * FROM category_changes WHERE kind IN ('upsert', 'delete')) c
        ON c.product = e.product AND changed_at <= bought_at
    QUALIFY row_number() OVER (
        PARTITION BY basket_id, e.product ORDER BY changed_at DESC, change_id DESC
    ) = 1
)
SELECT {utc_date_trunc_sql("month", "bought_at")} AS month, path[1] AS class, path[2] AS subclass,
       count(*) AS purchases, count(*) FILTER (path[1:2] IS DISTINCT FROM original[1:2]) AS moved
FROM paths WHERE path[1] NOT IN ('', '?') AND path[2] NOT IN ('', '?') GROUP BY ALL
"""

UNKNOWN_PRODUCT_REPORT = f"""
WITH {PURCHASE_CTES}
SELECT product AS entry,
       CASE WHEN product IN (SELECT product FROM product_categories) THEN 'uncategorized'
            ELSE 'unlisted' END AS reason,
       count(*) AS scans, count(DISTINCT basket_id) AS baskets,
       count(DISTINCT customer_id) AS customers,
       count(DISTINCT basket_id) FILTER (basket_id NOT IN (SELECT basket_id FROM purchases))
           AS lost_baskets
FROM scans ANTI JOIN known USING (product) WHERE product IS NOT NULL GROUP BY product
"""
