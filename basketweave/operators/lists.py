"""Build short, diversified recommendation lists from ranked candidates."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    collect_list,
    expr,
    posexplode,
    sort_array,
    struct,
    when,
)

from basketweave.operators.catalog import SHELF
from basketweave.operators.ordering import top_k
from basketweave.settings import ListLimits


def select_diverse_candidates(
    candidates: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column],
    limits: ListLimits = ListLimits(),
) -> DataFrame:
    """Greedily select diverse candidates from each group and add a 1-based `rank`.

    Candidates are scanned in ascending order of `order_by`, then product, class and subclass. A
    candidate is skipped if its product or subclass is already selected, or if the per-class or list
    length limit is reached. A subclass name can belong to two classes, so each decision depends on
    the earlier ones. Window functions cannot express this, hence the fold over a sorted array.

    Each group is collected into one row, so it must already be reduced to a few candidates per
    shelf. Use `diversify` for arbitrary candidates.
    """
    columns = ["product", *SHELF]
    columns += [
        name for name in candidates.columns if name not in (*group_cols, *columns)
    ]
    sort_keys = [key.alias(f"_key{i}") for i, key in enumerate(order_by)]
    sorted_candidates = sort_array(collect_list(struct(*sort_keys, *columns)))
    selected = expr(f"""aggregate(scan, slice(scan, 1, 0), (taken, next) -> CASE
            WHEN size(taken) >= {limits.length}
              OR size(taken) - size(array_remove(taken.class, next.class)) >= {limits.per_class}
              OR array_contains(taken.subclass, next.subclass)
              OR array_contains(taken.product, next.product) THEN taken
            ELSE concat(taken, array(next)) END)""")
    return (
        candidates.groupBy(*group_cols)
        .agg(sorted_candidates.alias("scan"))
        .select(*group_cols, posexplode(selected).alias("place", "pick"))
        .selectExpr(
            *group_cols, "place + 1 AS rank", *(f"pick.`{name}`" for name in columns)
        )
    )


def diversify(
    candidates: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column],
    limits: ListLimits = ListLimits(),
) -> DataFrame:
    """Apply `select_diverse_candidates` to groups of any size, assuming one shelf per product.

    Any constraint that rejects a shelf's top candidate also rejects the rest of that shelf, so only
    the top candidate is collected.
    """
    top_per_shelf = top_k(
        candidates, [*group_cols, *SHELF], [*order_by, "product"], 1
    ).drop("rank")
    return select_diverse_candidates(top_per_shelf, group_cols, order_by, limits)


def collect_recommendation_lists(
    recommendations: DataFrame, customers: DataFrame
) -> DataFrame:
    """Return (customer_id, recommendations) with a ranked (product, similarity) array per customer.

    Customers with no recommendations get an empty array.
    """
    ranked_entry = when(
        col("rank").isNotNull(), struct("rank", "product", "similarity")
    )
    pairs_expr = "transform(ranked, r -> named_struct('product', r.product, 'similarity', r.similarity))"
    return (
        customers.select("customer_id")
        .unionByName(recommendations, allowMissingColumns=True)
        .groupBy("customer_id")
        .agg(sort_array(collect_list(ranked_entry)).alias("ranked"))
        .selectExpr("customer_id", f"{pairs_expr} AS recommendations")
    )
