"""DuckDB reference queries for the jobs in `patterns`."""

from basketweave.plans.shop_sql import PURCHASE_CTES, utc_date_trunc_sql


def _itemsets_sql(item_column: str) -> str:
    """Build a recursive subquery with one row per frequent itemset and basket containing it."""
    return f"""(
    WITH RECURSIVE held AS MATERIALIZED (
        SELECT DISTINCT basket_id, {item_column} AS item,
               (SELECT count(DISTINCT basket_id) FROM purchases) AS total
        FROM purchases
    ),
    grown AS (
        SELECT basket_id, [item] AS itemset, total, count(*) OVER (PARTITION BY item) AS freq
        FROM held QUALIFY freq * 100 >= total
        UNION ALL
        SELECT basket_id, list_append(itemset, item), total,
               count(*) OVER (PARTITION BY itemset, item) AS holders
        FROM grown JOIN held USING (basket_id, total) WHERE item > itemset[-1]
        QUALIFY holders * 100 >= total
    )
    SELECT * FROM grown)"""


_FREQUENT_ITEMSET_CTES = f"""{PURCHASE_CTES},
frequent AS MATERIALIZED (
    SELECT DISTINCT level, itemset, CAST(len(itemset) AS INT) AS size, freq, freq / total AS support
    FROM (
        SELECT 'class' AS level, * FROM {_itemsets_sql("class")}
        UNION ALL SELECT 'subclass', * FROM {_itemsets_sql("subclass")}
    )
)"""

_RULE_CTES = f"""{PURCHASE_CTES},
holdings AS MATERIALIZED {_itemsets_sql("subclass")},
frequent AS (SELECT DISTINCT itemset, freq, total FROM holdings),
mined AS (
    SELECT rest.itemset AS antecedent, consequent, whole.freq, whole.freq / whole.total AS support,
           whole.freq / rest.freq AS confidence,
           (whole.freq / rest.freq) / (single.freq / whole.total) AS lift
    FROM (SELECT *, unnest(itemset) AS consequent FROM frequent) whole
    JOIN frequent rest ON rest.itemset = list_filter(whole.itemset, lambda x: x <> consequent)
    JOIN frequent single ON single.itemset = [consequent]
    WHERE whole.freq * 100 >= 40 * rest.freq
)"""

FREQUENT_ITEMSETS = f"WITH {_FREQUENT_ITEMSET_CTES} SELECT * FROM frequent"

MAXIMAL_ITEMSETS = f"""
WITH {_FREQUENT_ITEMSET_CTES}
SELECT level, itemset, size, freq FROM frequent f
WHERE NOT EXISTS (
    SELECT 1 FROM frequent larger
    WHERE larger.level = f.level AND larger.size > f.size
      AND list_has_all(larger.itemset, f.itemset)
)
"""

ITEMSET_RULES = f"WITH {_RULE_CTES} SELECT * FROM mined"

BASKET_COMPLETION = f"""
WITH {_RULE_CTES}
SELECT basket_id, subclass, count(*) AS rules, max(confidence) AS confidence
FROM (
    SELECT basket_id, consequent AS subclass, confidence
    FROM holdings JOIN mined ON antecedent = itemset
)
ANTI JOIN purchases USING (basket_id, subclass) GROUP BY ALL
"""

PURCHASE_SEQUENCES = f"""
WITH RECURSIVE {PURCHASE_CTES},
visits AS MATERIALIZED (
    SELECT DISTINCT customer_id, {utc_date_trunc_sql("day", "bought_at")} AS day, subclass,
           count(DISTINCT customer_id) OVER () AS total
    FROM purchases WHERE customer_id IS NOT NULL AND bought_at IS NOT NULL
),
followed AS (
    SELECT customer_id, total, [subclass] AS sequence, min(day) AS reached,
           count(*) OVER (PARTITION BY subclass) AS customers
    FROM visits GROUP BY customer_id, total, subclass QUALIFY customers * 10 >= 3 * total
    UNION ALL
    SELECT customer_id, total, list_append(sequence, subclass), min(day),
           count(*) OVER (PARTITION BY sequence, subclass) AS followers
    FROM followed JOIN visits USING (customer_id, total) WHERE day > reached
    GROUP BY customer_id, total, sequence, subclass QUALIFY followers * 10 >= 3 * total
)
SELECT DISTINCT sequence, CAST(len(sequence) AS INT) AS length, customers,
       customers / total AS support
FROM followed WHERE len(sequence) > 1
"""
