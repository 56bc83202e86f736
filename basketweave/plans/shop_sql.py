"""DuckDB SQL for the transformations shared by most jobs.

The constants define common table expressions and cutoffs. The query builders take a table name or
a parenthesized subquery as input and return a parenthesized subquery.
"""

KNOWN_PRODUCTS_CTE = """
known AS (
    SELECT product, categories[1] AS class, categories[2] AS subclass
    FROM product_categories
    WHERE categories[1] NOT IN ('', '?') AND categories[2] NOT IN ('', '?')
)"""

SCAN_CTES = """
receipts AS (SELECT DISTINCT * FROM baskets),
scans AS (SELECT * EXCLUDE (groceries), unnest(groceries) AS product FROM receipts)"""

PURCHASE_CTES = f"""{KNOWN_PRODUCTS_CTE}, {SCAN_CTES},
purchases AS MATERIALIZED (SELECT DISTINCT * FROM scans JOIN known USING (product))"""

MIDYEAR = "TIMESTAMPTZ '2025-07-01 00:00:00+00'"
RECENT_FROM = "TIMESTAMPTZ '2025-11-01 00:00:00+00'"
EARLIER_PURCHASES = f"(SELECT * FROM purchases WHERE bought_at < {RECENT_FROM})"
RECENT_PURCHASES = f"(SELECT * FROM purchases WHERE bought_at >= {RECENT_FROM})"


def utc_date_trunc_sql(unit: str, timestamp_expr: str) -> str:
    """Build SQL that truncates a timestamp to the first date of its UTC day, week or month."""
    return f"CAST(date_trunc('{unit}', make_timestamp(epoch_us({timestamp_expr}))) AS DATE)"


def item_pairs_sql(
    item_col: str, purchases: str = "purchases", scope: str = "0"
) -> str:
    """Build SQL for ordered pairs of distinct co-purchased items, with rule metrics per scope."""
    return f"""(
    WITH held AS (SELECT DISTINCT {scope} AS scope, basket_id, {item_col} AS item FROM {purchases}),
    totals AS (SELECT scope, count(DISTINCT basket_id) AS total FROM held GROUP BY ALL),
    singles AS (SELECT scope, item, count(*) AS n FROM held GROUP BY ALL),
    together AS (
        SELECT scope, a.item AS lhs, b.item AS rhs, count(*) AS freq
        FROM held a JOIN held b USING (scope, basket_id) WHERE a.item <> b.item GROUP BY ALL
    )
    SELECT t.*, l.n AS lhs_freq, r.n AS rhs_freq, total,
           freq / total AS support, freq / l.n AS confidence, (freq / l.n) / (r.n / total) AS lift
    FROM together t
    JOIN totals ON totals.scope = t.scope
    JOIN singles l ON l.scope = t.scope AND l.item = lhs
    JOIN singles r ON r.scope = t.scope AND r.item = rhs)"""


def holds(min_support_per_mille: int = 10, min_confidence_pct: int = 40) -> str:
    """Build the support and confidence predicate that makes an `item_pairs_sql` row a rule."""
    return f"(freq * 1000 >= {min_support_per_mille} * total AND freq * 100 >= {min_confidence_pct} * lhs_freq)"


def rules(item_col: str, purchases: str = "purchases", condition: str = holds()) -> str:
    """Build SQL for the association rules between values of `item_col`."""
    return f"""(
    SELECT lhs, rhs, freq, support, confidence, lift
    FROM {item_pairs_sql(item_col, purchases)} WHERE {condition})"""


def spending(purchases: str = "purchases", amount_expr: str = "count(*)") -> str:
    """Build SQL for each customer's amount, share and weight per subclass, plus the mean share."""
    return f"""(
    WITH amounts AS (
        SELECT customer_id, subclass, {amount_expr} AS amount
        FROM {purchases} WHERE customer_id IS NOT NULL GROUP BY ALL
    ),
    shares AS (
        SELECT *, amount / sum(amount) OVER (PARTITION BY customer_id) AS share,
               (SELECT count(DISTINCT customer_id) FROM amounts) AS customers
        FROM amounts
    ),
    means AS (
        SELECT *, sum(share) OVER (PARTITION BY subclass) / customers AS mean_share FROM shares
    )
    SELECT *, share / mean_share AS weight FROM means)"""


def relative_spending_sql(purchases: str, training_purchases: str) -> str:
    """Build SQL for purchases per customer and subclass, divided by the training mean share."""
    return f"""(
    SELECT customer_id, subclass, count(*) / any_value(mean_share) AS weight
    FROM {purchases}
    JOIN (SELECT DISTINCT subclass, mean_share FROM {spending(training_purchases)}) USING (subclass)
    WHERE customer_id IS NOT NULL GROUP BY ALL)"""


def affinities_sql(
    purchases: str = "purchases",
    class_condition: str = holds(),
    subclass_condition: str = holds(),
    percents: tuple[int, int, int] = (50, 100, 25),
) -> str:
    """Build SQL for each shelf's affinity to each purchased subclass, with its reason."""
    same_class_pct, subclass_rule_pct, class_rule_pct = percents
    return f"""(
    WITH shelves AS (SELECT DISTINCT class, subclass FROM known),
    reached AS (
        SELECT DISTINCT subclass, rhs
        FROM shelves JOIN {rules("class", purchases, class_condition)} ON lhs = class
    ),
    reasons AS (
        SELECT s.class, s.subclass, v.subclass AS source,
               CASE WHEN v.subclass = s.subclass THEN 'same_subclass'
                    WHEN home.class IS NOT NULL THEN 'same_class'
                    WHEN r.lhs IS NOT NULL THEN 'subclass_rule'
                    WHEN reached.rhs IS NOT NULL THEN 'class_rule' END AS reason
        FROM shelves s
        JOIN (SELECT DISTINCT subclass FROM {purchases}) v ON true
        LEFT JOIN shelves home ON home.class = s.class AND home.subclass = v.subclass
        LEFT JOIN {rules("subclass", purchases, subclass_condition)} r
            ON r.lhs = v.subclass AND r.rhs = s.subclass
        LEFT JOIN reached ON reached.subclass = v.subclass AND reached.rhs = s.class
    )
    SELECT *, CASE reason WHEN 'same_subclass' THEN 100 WHEN 'same_class' THEN {same_class_pct}
                   WHEN 'subclass_rule' THEN {subclass_rule_pct} WHEN 'class_rule' THEN {class_rule_pct}
                   ELSE 0 END / 100 AS affinity
    FROM reasons)"""


def similarities(weights: str = spending(), entries: str = affinities_sql()) -> str:
    """Build SQL for the cosine similarity between each customer in `weights` and each shelf."""
    return f"""(
    WITH x AS (SELECT customer_id, subclass AS source, weight FROM {weights}),
    y AS (
        SELECT *, sqrt(sum(affinity * affinity) OVER (PARTITION BY class, subclass)) AS length
        FROM {entries}
    )
    SELECT customer_id, class, subclass,
           sum(weight * affinity) / (sqrt(sum(weight * weight)) * nullif(max(length), 0))
               AS similarity
    FROM x JOIN y USING (source) GROUP BY ALL)"""


def unbought_products_sql(shelf_scores: str) -> str:
    """Build SQL that expands shelf scores to products, excluding the customer's past purchases."""
    return f"""(
    SELECT * FROM {shelf_scores} JOIN known USING (class, subclass)
    ANTI JOIN purchases USING (customer_id, product))"""


def diversify_sql(
    candidates: str,
    order_by: str = "round(similarity, 9) DESC NULLS LAST",
    group_key: str = "customer_id",
) -> str:
    """Build SQL that greedily selects up to ten candidates per group under diversity limits."""
    return f"""(
    WITH RECURSIVE queue AS MATERIALIZED (
        SELECT *, row_number() OVER (
            PARTITION BY {group_key} ORDER BY {order_by}, product, class, subclass
        ) AS place
        FROM (
            SELECT * FROM {candidates}
            QUALIFY row_number() OVER (
                PARTITION BY {group_key}, class, subclass ORDER BY {order_by}, product
            ) <= 10
        )
    ),
    lists AS (
        SELECT {group_key}, 1 AS rank, place,
               [product] AS products, [class] AS classes, [subclass] AS subclasses
        FROM queue WHERE place = 1
        UNION ALL
        SELECT {group_key}, rank + 1, min(q.place),
               list_append(any_value(products), arg_min(product, q.place)),
               list_append(any_value(classes), arg_min(class, q.place)),
               list_append(any_value(subclasses), arg_min(subclass, q.place))
        FROM lists JOIN queue q USING ({group_key})
        WHERE rank < 10 AND NOT list_contains(subclasses, subclass)
          AND NOT list_contains(products, product)
          AND len(list_filter(classes, lambda taken: taken = class)) < 2
        GROUP BY {group_key}, rank
    )
    SELECT rank, queue.* EXCLUDE (place) FROM lists JOIN queue USING ({group_key}, place))"""


def recommend_sql(weights: str = spending(), entries: str = affinities_sql()) -> str:
    """Build SQL for recommendations from the given customer and product vectors."""
    return diversify_sql(unbought_products_sql(similarities(weights, entries)))


def recommend_from_purchases_sql(
    purchases: str, entries: str = affinities_sql()
) -> str:
    """Build SQL for recommendations based only on the given purchases."""
    return f"""(
    WITH selection AS {purchases}
    SELECT * FROM (
        WITH purchases AS (SELECT * FROM selection)
        SELECT * FROM {recommend_sql(entries=entries)}))"""


def novelty_sql(purchases: str) -> str:
    """Build SQL that labels whether the subclass or class of row `r` is new to its customer."""
    customer_purchases = (
        f"SELECT 1 FROM {purchases} p WHERE p.customer_id = r.customer_id"
    )
    return f"""
    CASE WHEN EXISTS ({customer_purchases} AND p.subclass = r.subclass) THEN 'known_subclass'
         WHEN EXISTS ({customer_purchases} AND p.class = r.class) THEN 'new_subclass' ELSE 'new_class' END"""
