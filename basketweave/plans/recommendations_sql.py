"""DuckDB reference queries for the jobs in `recommendations`."""

from basketweave.plans.shop_sql import (
    EARLIER_PURCHASES,
    PURCHASE_CTES,
    affinities_sql,
    holds,
    novelty_sql,
    recommend_sql,
    similarities,
    spending,
    unbought_products_sql,
    utc_date_trunc_sql,
    diversify_sql,
)

RECOMMENDED_PRODUCTS = f"""
WITH {PURCHASE_CTES}
SELECT customer_id, rank, product, class, subclass, similarity FROM {recommend_sql()}
"""

RECOMMENDATION_LISTS = f"""
WITH {PURCHASE_CTES},
nested AS (
    SELECT customer_id,
           list({{'product': product, 'similarity': similarity}} ORDER BY rank) AS ranked
    FROM {recommend_sql()} GROUP BY customer_id
)
SELECT customer_id, coalesce(ranked, []) AS recommendations
FROM (SELECT DISTINCT customer_id FROM purchases WHERE customer_id IS NOT NULL)
LEFT JOIN nested USING (customer_id)
"""

CUSTOMER_SUBCLASS_SIMILARITY = f"WITH {PURCHASE_CTES} SELECT * FROM {similarities()}"

UNBOUGHT_CANDIDATES = f"""
WITH {PURCHASE_CTES},
customers AS (SELECT DISTINCT customer_id FROM purchases WHERE customer_id IS NOT NULL)
SELECT customer_id, class, subclass, min(product) AS product, count(*) AS unbought
FROM (SELECT * FROM customers, known) ANTI JOIN purchases USING (customer_id, product)
GROUP BY ALL
"""

DIVERSIFIED_OFFERS = f"""
WITH {PURCHASE_CTES},
offered AS (
    SELECT customer_id, product, class, subclass, max(score) FILTER (NOT isnan(score)) AS score
    FROM offers JOIN known USING (product) ANTI JOIN purchases USING (customer_id, product)
    WHERE customer_id IS NOT NULL GROUP BY ALL
)
SELECT customer_id, rank, product, class, subclass, score
FROM {diversify_sql("offered", "score DESC NULLS LAST")}
"""

RECOMMENDATIONS_FROM_ORDER_LINES = f"""
WITH known AS (
    SELECT p_partkey AS product, p_brand AS class,
           dense_rank() OVER (ORDER BY p_brand, p_type) AS subclass
    FROM part WHERE p_brand NOT IN ('', '?') AND p_type NOT IN ('', '?')
),
purchases AS MATERIALIZED (
    SELECT DISTINCT o_orderkey AS basket_id, o_custkey AS customer_id, known.*
    FROM lineitem JOIN orders ON o_orderkey = l_orderkey JOIN known ON product = l_partkey
)
SELECT customer_id, rank, product AS product_id, similarity
FROM {recommend_sql(entries=affinities_sql("purchases", holds(10, 15), holds(1, 4)))}
"""

STORE_RECOMMENDATIONS = f"""
WITH {PURCHASE_CTES},
carried AS (
    SELECT * FROM {unbought_products_sql(similarities())}
    JOIN cardholders USING (customer_id) ANTI JOIN store_gaps USING (store_id, product)
    WHERE opted_out IS NOT TRUE
)
SELECT customer_id, rank, store_id, product, similarity FROM {diversify_sql("carried")}
"""

COLD_START_RECOMMENDATIONS = f"""
WITH {PURCHASE_CTES},
sales AS (
    SELECT chart, product, class, subclass, count(*) AS sold
    FROM (SELECT *, unnest(['chain', CAST(store_id AS VARCHAR)]) AS chart FROM purchases)
    WHERE chart IS NOT NULL GROUP BY ALL
),
newcomers AS (
    SELECT customer_id,
           CASE WHEN store_id IN (SELECT store_id FROM purchases) THEN CAST(store_id AS VARCHAR)
                ELSE 'chain' END AS chart
    FROM cardholders ANTI JOIN purchases USING (customer_id) WHERE opted_out IS NOT TRUE
)
SELECT customer_id, rank, product, sold AS purchases,
       CASE chart WHEN 'chain' THEN 'chain' ELSE 'store' END AS source
FROM newcomers JOIN {diversify_sql("sales", "sold DESC", "chart")} USING (chart)
"""

RECENCY_WEIGHTED_RECOMMENDATIONS = f"""
WITH {PURCHASE_CTES},
aged AS (
    SELECT *, max(day) OVER (PARTITION BY customer_id) - day AS age
    FROM (SELECT *, {utc_date_trunc_sql("day", "bought_at")} AS day FROM purchases WHERE bought_at IS NOT NULL)
)
SELECT customer_id, rank, product, similarity
FROM {recommend_sql(spending("aged", "sum(pow(0.5, age / 90))"))}
"""

EXPLAINED_RECOMMENDATIONS = f"""
WITH {PURCHASE_CTES},
listed AS MATERIALIZED {recommend_sql()},
terms AS (
    SELECT l.customer_id, rank, source, reason, weight * affinity AS term
    FROM listed l JOIN {affinities_sql()} a USING (class, subclass)
    JOIN {spending()} x ON x.customer_id = l.customer_id AND x.subclass = a.source
    WHERE affinity > 0
),
causes AS (
    SELECT *, term / sum(term) OVER (PARTITION BY customer_id, rank) AS contribution FROM terms
    QUALIFY row_number() OVER (
        PARTITION BY customer_id, rank ORDER BY round(term, 9) DESC, source
    ) = 1
)
SELECT customer_id, rank, product, source AS driver, reason, contribution,
       {novelty_sql("purchases")} AS novelty
FROM listed r LEFT JOIN causes USING (customer_id, rank)
"""

PRODUCT_AUDIENCES = f"""
WITH {PURCHASE_CTES}
SELECT product, CAST(row_number() OVER best_first AS INT) AS rank, customer_id, similarity
FROM {unbought_products_sql(similarities())} WHERE similarity > 0
WINDOW best_first AS (PARTITION BY product ORDER BY round(similarity, 9) DESC, customer_id)
QUALIFY row_number() OVER best_first <= 20
"""

REPLENISHMENT_REMINDERS = f"""
WITH {PURCHASE_CTES},
habits AS (
    SELECT customer_id, product, count(*) AS purchase_days, avg(gap) AS usual_gap,
           DATE '2025-11-01' - max(day) AS days_since
    FROM (
        SELECT *, day - lag(day) OVER (PARTITION BY customer_id, product ORDER BY day) AS gap
        FROM (
            SELECT DISTINCT customer_id, product, {utc_date_trunc_sql("day", "bought_at")} AS day
            FROM {EARLIER_PURCHASES} WHERE customer_id IS NOT NULL
        )
    )
    GROUP BY customer_id, product
)
SELECT * REPLACE (CAST(days_since AS INT) AS days_since) FROM habits
WHERE purchase_days >= 3 AND days_since BETWEEN usual_gap AND 2 * usual_gap
"""

STORE_SUBSTITUTES = f"""
WITH {PURCHASE_CTES},
gaps AS (SELECT DISTINCT * FROM store_gaps JOIN known USING (product)),
carried AS (
    SELECT store_id, class, subclass, product AS substitute, sold, in_chain
    FROM (SELECT DISTINCT store_id, class, subclass FROM gaps) JOIN known USING (class, subclass)
    ANTI JOIN store_gaps USING (store_id, product)
    LEFT JOIN (SELECT store_id, product, count(*) AS sold FROM purchases GROUP BY ALL)
        USING (store_id, product)
    LEFT JOIN (SELECT product, count(*) AS in_chain FROM purchases GROUP BY ALL) USING (product)
)
SELECT store_id, product, substitute, coalesce(sold, 0) AS purchases
FROM gaps LEFT JOIN carried USING (store_id, class, subclass)
QUALIFY row_number() OVER (
    PARTITION BY store_id, product ORDER BY sold DESC, in_chain DESC, substitute
) = 1
"""
