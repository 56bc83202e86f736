"""DuckDB reference queries for the jobs in `vectors`."""

from basketweave.plans.shop_sql import (
    MIDYEAR,
    PURCHASE_CTES,
    affinities_sql,
    rules,
    spending,
)

_VOCABULARY_CTES = f"""{PURCHASE_CTES},
vocabulary AS (
    SELECT subclass, CAST(row_number() OVER (ORDER BY count(*) DESC, subclass) - 1 AS INT) AS idx,
           count(*) AS term_freq, count(DISTINCT basket_id) AS baskets
    FROM purchases GROUP BY subclass
)"""

CATEGORIZED_BASKETS = f"""
WITH {PURCHASE_CTES},
bags AS (
    SELECT basket_id, list(subclass ORDER BY product) AS subclass_groceries,
           list(class ORDER BY product) AS class_groceries
    FROM purchases GROUP BY basket_id
)
SELECT bags.*, customer_id, groceries FROM bags JOIN receipts USING (basket_id)
"""

SUBCLASS_VOCABULARY = f"WITH {_VOCABULARY_CTES} SELECT * FROM vocabulary"

BASKET_VECTORS = f"""
WITH {_VOCABULARY_CTES},
cells AS (
    SELECT basket_id, customer_id, idx, CAST(count(*) AS INT) AS n
    FROM purchases JOIN vocabulary USING (subclass) GROUP BY ALL
)
SELECT basket_id, customer_id, (SELECT CAST(count(*) AS INT) FROM vocabulary) AS size,
       list(idx ORDER BY idx) AS indices, list(n ORDER BY idx) AS counts
FROM cells GROUP BY basket_id, customer_id
"""

SUBCLASS_MEAN_SHARE = f"""
WITH {PURCHASE_CTES}
SELECT subclass, count(*) AS buyers, customers, max(mean_share) AS mean_share
FROM {spending()} GROUP BY ALL
"""

CUSTOMER_VECTORS = f"""
WITH {PURCHASE_CTES}
SELECT customer_id, subclass, amount AS purchases, share, weight FROM {spending()}
"""

PRODUCT_VECTORS = f"""
WITH {_VOCABULARY_CTES},
vectors AS (
    SELECT a.class, a.subclass, list(affinity ORDER BY idx) AS vector
    FROM {affinities_sql()} a JOIN vocabulary v ON v.subclass = a.source GROUP BY ALL
)
SELECT product, subclass, class, coalesce(vector, []) AS vector
FROM known LEFT JOIN vectors USING (class, subclass)
"""

SUBCLASS_ASSOCIATIONS = f"""
WITH {PURCHASE_CTES}
SELECT subclass, class,
       (SELECT list(rhs ORDER BY rhs) FROM {rules("subclass")} WHERE lhs = shelf.subclass)
           AS subclass_associations,
       (SELECT list(rhs ORDER BY rhs) FROM {rules("class")} WHERE lhs = shelf.class)
           AS class_associations,
       subclass IN (SELECT subclass FROM purchases) AS in_vocabulary
FROM (SELECT DISTINCT subclass, class FROM known) shelf
"""

BOUGHT_PRODUCTS = f"""
WITH {PURCHASE_CTES}
SELECT customer_id, product, count(*) AS scans, count(DISTINCT basket_id) AS baskets,
       bool_or(class IS NOT NULL) AS known
FROM scans LEFT JOIN known USING (product)
WHERE customer_id IS NOT NULL AND product IS NOT NULL
  AND basket_id IN (SELECT basket_id FROM purchases)
GROUP BY customer_id, product
"""

CUSTOMER_DRIFT = f"""
WITH {PURCHASE_CTES},
dated AS (SELECT * FROM purchases WHERE customer_id IS NOT NULL AND bought_at IS NOT NULL),
periods AS (
    SELECT customer_id, subclass, count(*) FILTER (bought_at < {MIDYEAR}) AS early,
           count(*) FILTER (bought_at >= {MIDYEAR}) AS late
    FROM dated GROUP BY ALL
),
weights AS (
    SELECT customer_id, early, late,
           early / sum(early) OVER (PARTITION BY customer_id) / mean_share AS x,
           late / sum(late) OVER (PARTITION BY customer_id) / mean_share AS y
    FROM periods JOIN {spending("dated")} USING (customer_id, subclass)
)
SELECT customer_id, CAST(sum(early) AS BIGINT) AS early_purchases,
       CAST(sum(late) AS BIGINT) AS late_purchases,
       sum(x * y) / sqrt(sum(x * x) * sum(y * y)) AS similarity,
       count(*) FILTER (early = 0) AS new_subclasses, count(*) FILTER (late = 0) AS lost_subclasses
FROM weights GROUP BY customer_id HAVING sum(early) > 0 AND sum(late) > 0
"""

DENSE_CUSTOMER_VECTORS = f"""
WITH terms AS ({SUBCLASS_VOCABULARY}), weights AS MATERIALIZED ({CUSTOMER_VECTORS})
SELECT customer_id, list(coalesce(weight, 0) ORDER BY idx) AS vector
FROM (SELECT DISTINCT customer_id FROM weights) JOIN terms ON true
LEFT JOIN weights USING (customer_id, subclass)
GROUP BY customer_id
"""
