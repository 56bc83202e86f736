"""DuckDB reference queries for the jobs in `evaluation`."""

from itertools import product

from basketweave.plans.shop_sql import (
    EARLIER_PURCHASES,
    PURCHASE_CTES,
    RECENT_FROM,
    RECENT_PURCHASES,
    affinities_sql,
    novelty_sql,
    recommend_sql,
    recommend_from_purchases_sql,
    similarities,
    spending,
)

_HOLDOUT_CTES = f"""{PURCHASE_CTES},
training AS MATERIALIZED {EARLIER_PURCHASES},
targets AS MATERIALIZED (
    SELECT DISTINCT customer_id, product, subclass FROM {RECENT_PURCHASES}
    ANTI JOIN training USING (customer_id, product)
    WHERE customer_id IN (SELECT customer_id FROM training)
)"""

HOLDOUT_EVALUATION = f"""
WITH {_HOLDOUT_CTES},
evaluated AS (SELECT customer_id, count(*) AS wanted FROM targets GROUP BY ALL),
sales AS (SELECT product, count(*) AS sold FROM training GROUP BY ALL),
shown AS (
    SELECT 'similarity' AS method, customer_id, product, rank
    FROM {recommend_from_purchases_sql(EARLIER_PURCHASES)}
    UNION ALL
    SELECT 'popular', customer_id, product,
           row_number() OVER (PARTITION BY customer_id ORDER BY sold DESC, product) AS rank
    FROM (SELECT * FROM evaluated, sales) ANTI JOIN training USING (customer_id, product)
    QUALIFY rank <= 10
),
settings AS (
    SELECT *, unnest([1, 5, 10]) AS k FROM (SELECT unnest(['similarity', 'popular']) AS method)
),
outcomes AS (
    SELECT method, k, wanted, count(*) AS found, sum(1 / log2(rank + 1)) AS gain,
           list_sum(list_transform(range(least(k, wanted)), lambda i: 1 / log2(i + 2))) AS ideal
    FROM shown JOIN targets USING (customer_id, product) JOIN settings USING (method)
    JOIN evaluated USING (customer_id)
    WHERE rank <= k GROUP BY method, k, customer_id, wanted
)
SELECT method, k, customers, CAST(coalesce(sum(found), 0) AS BIGINT) AS hits,
       coalesce(sum(found), 0) / nullif(k * customers, 0) AS precision,
       coalesce(sum(found / wanted), 0) / nullif(customers, 0) AS recall,
       count(found) / nullif(customers, 0) AS hit_rate,
       coalesce(sum(gain / ideal), 0) / nullif(customers, 0) AS ndcg
FROM (SELECT *, (SELECT count(*) FROM evaluated) AS customers FROM settings)
LEFT JOIN outcomes USING (method, k) GROUP BY method, k, customers
"""


def _build_trial_query(percents: tuple[int, int, int]) -> str:
    customer_targets_sql = "SELECT 1 FROM targets t WHERE t.customer_id = r.customer_id"
    return f"""
    SELECT {", ".join(map(str, percents))},
           count(*) FILTER (EXISTS ({customer_targets_sql} AND t.product = r.product)),
           count(*) FILTER (EXISTS ({customer_targets_sql} AND t.subclass = r.subclass))
    FROM {recommend_from_purchases_sql(EARLIER_PURCHASES, affinities_sql(percents=percents))} r"""


AFFINITY_WEIGHT_TRIALS = f"""
WITH {_HOLDOUT_CTES},
trials (same_class_pct, subclass_rule_pct, class_rule_pct, hits, subclass_hits) AS (
    {" UNION ALL ".join(map(_build_trial_query, product((25, 50, 75), (50, 100), (0, 25))))}
)
SELECT *, row_number() OVER (
    ORDER BY subclass_hits DESC, hits DESC, same_class_pct, subclass_rule_pct, class_rule_pct
) = 1 AS best
FROM trials
"""

RECOMMENDATION_EXPOSURE = f"""
WITH {PURCHASE_CTES},
stocked AS (SELECT class, subclass, count(*) AS products FROM known GROUP BY ALL),
sales AS (SELECT class, subclass, count(*) AS sold FROM purchases GROUP BY ALL),
shown AS (
    SELECT class, subclass, count(DISTINCT product) AS named, count(*) AS times,
           avg(rank) AS mean_rank
    FROM {recommend_sql()} GROUP BY ALL
)
SELECT class, subclass, products, coalesce(named, 0) AS products_recommended,
       coalesce(times, 0) AS recommendations, mean_rank,
       coalesce(times, 0) / sum(times) OVER () AS exposure_share,
       coalesce(sold, 0) / sum(sold) OVER () AS purchase_share
FROM stocked LEFT JOIN sales USING (class, subclass) LEFT JOIN shown USING (class, subclass)
"""

OFFER_ACCEPTANCE_BY_SIMILARITY = f"""
WITH {PURCHASE_CTES},
history AS MATERIALIZED {EARLIER_PURCHASES},
answered AS (
    SELECT * FROM (SELECT DISTINCT * FROM offers) JOIN known USING (product)
    JOIN {similarities(spending("history"), affinities_sql("history"))}
        USING (customer_id, class, subclass)
    WHERE shown_at >= {RECENT_FROM} AND accepted IS NOT NULL
),
banded AS (
    SELECT accepted AS is_accepted,
           CASE WHEN similarity IS NULL THEN -1
                ELSE least(CAST(round(similarity * 1e9) AS INT) // 100000000, 9) END AS band,
           CASE WHEN EXISTS (
               SELECT 1 FROM history h WHERE h.customer_id = r.customer_id AND h.product = r.product
           ) THEN 'bought' ELSE {novelty_sql("history")} END AS novelty
    FROM answered r
)
SELECT band, novelty, count(*) AS offers, count(*) FILTER (is_accepted) AS accepted,
       count(*) FILTER (is_accepted) / count(*) AS rate
FROM banded GROUP BY ALL
"""
