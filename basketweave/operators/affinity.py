"""Product vectors that hold each product's affinity to the purchased subclasses.

A product's vector depends only on its shelf, so it is computed once per shelf and stored in sparse
form. Each non-zero entry is a *link* from a `source` subclass to the shelf.
"""

from dataclasses import astuple, dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    element_at,
    expr,
    lit,
    sort_array,
    struct,
    when,
)

from basketweave.functions.arrays import to_dense
from basketweave.functions.shares import min_count
from basketweave.operators.catalog import SHELF, Catalog
from basketweave.operators.cooccurrence import count_category_pairs
from basketweave.operators.joins import skew_safe_join
from basketweave.operators.rules import (
    RULE_MEASURES,
    meets_rule_thresholds,
    compute_pair_statistics,
    with_rule_measures,
)
from basketweave.runtime.staging import NUMBER_BYTES, Measured, materialize
from basketweave.settings import AFFINITY_LINK_TYPES, AffinityWeights, ModelSettings

LINK_NUMBERS = {
    name: number for number, name in enumerate(AFFINITY_LINK_TYPES, start=1)
}


@dataclass(frozen=True)
class Associations:
    """Subclass basket counts and category association rules mined from baskets.

    `sold` is (subclass, baskets) for every purchased subclass, and `rules` is (level, lhs, rhs,
    freq, support, confidence, lift) with level 'class' or 'subclass'.
    """

    sold: DataFrame
    rules: Measured

    def rules_among(self, level: str) -> DataFrame:
        """Return the rules for one category level."""
        return self.rules.compact.where(col("level") == level).drop("level")


def mine_associations(
    contents: DataFrame, catalog: Catalog, settings: ModelSettings = ModelSettings()
) -> Associations:
    """Mine class and subclass association rules in one pass over the basket contents."""
    counts = materialize(count_category_pairs(contents, catalog), baskets=F.max("freq"))
    min_support = min(settings.class_rules.support, settings.subclass_rules.support)
    frequent = counts.where(
        f"freq >= {min_count(min_support, counts.totals['baskets'] or 0)}"
    )
    meets_thresholds = when(
        expr("level = 'class'"), meets_rule_thresholds(settings.class_rules)
    ).otherwise(meets_rule_thresholds(settings.subclass_rules))
    rules = with_rule_measures(
        compute_pair_statistics(frequent.compact, ["level"]).where(meets_thresholds)
    )
    subclass_counts = counts.frame.where(
        "level = 'subclass' AND lhs IS NOT NULL AND rhs IS NULL"
    )
    return Associations(
        sold=subclass_counts.selectExpr("lhs AS subclass", "freq AS baskets"),
        rules=materialize(rules.select("level", "lhs", "rhs", *RULE_MEASURES)),
    )


def find_links(catalog: Catalog, associations: Associations) -> Measured:
    """Return (shelf, source, link) for every purchased subclass; link is a `LINK_NUMBERS` value.

    A source is linked to the shelves under its own subclass and classes, and under the consequents
    of their rules. If several link types apply, the lowest-numbered one is used.
    """

    def build_link_expr(subclass_link: str, class_link: str) -> str:
        link_numbers = f"{LINK_NUMBERS[subclass_link]}, {LINK_NUMBERS[class_link]}"
        return f"if(level = 'subclass', {link_numbers}) AS link"

    shelves = catalog.shelves
    unpivot_expr = "stack(2, 'subclass', subclass, 'class', class) AS (level, name)"
    source_categories = shelves.compact.join(
        shelves.lookup_of(associations.sold), "subclass"
    ).selectExpr("subclass AS source", unpivot_expr)
    rules = associations.rules.select("level", "lhs AS name", "rhs")
    matched_rules = source_categories.join(rules.lookup, ["level", "name"])
    targets = source_categories.selectExpr(
        "source", "level", "name", build_link_expr("same_subclass", "same_class")
    ).union(
        matched_rules.selectExpr(
            "source", "level", "rhs", build_link_expr("subclass_rule", "class_rule")
        )
    )
    category_shelves = shelves.lookup_of(
        shelves.frame.selectExpr("shelf", unpivot_expr), copies=2
    )
    links = targets.join(category_shelves, ["level", "name"]).groupBy("shelf", "source")
    return materialize(links.agg(F.min("link").alias("link")))


def link_name() -> Column:
    """Map the `link` column to its link type name."""
    return element_at(lit(list(AFFINITY_LINK_TYPES)), col("link"))


def link_weight(weights: AffinityWeights) -> Column:
    """Map the `link` column to its affinity weight."""
    return element_at(lit([float(weight) for weight in astuple(weights)]), col("link"))


def dense_product_vectors(
    catalog: Catalog,
    links: Measured,
    vocabulary: Measured,
    weights: AffinityWeights = AffinityWeights(),
) -> DataFrame:
    """Return (product, subclass, class, vector) per listing; `vocabulary` gives vector indices."""
    entry = struct("idx", link_weight(weights).alias("affinity"))
    entries = (
        links.compact.join(
            vocabulary.select("subclass AS source", "idx").lookup, "source"
        )
        .groupBy("shelf")
        .agg(sort_array(collect_list(entry)).alias("entries"))
    )
    entries = links.lookup_of(entries, added_bytes=NUMBER_BYTES)
    shelves = catalog.shelves.frame.join(entries, "shelf", "left")
    vector = to_dense("entries.idx", "entries.affinity", vocabulary.rows)
    vectors = materialize(shelves.select(*SHELF, vector.alias("vector")))
    products = skew_safe_join(catalog.listings.frame, vectors, SHELF)
    return products.select("product", "subclass", "class", "vector")
