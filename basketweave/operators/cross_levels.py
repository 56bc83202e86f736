"""Pairs of items from different levels of the category tree, such as a product and a class."""

from dataclasses import replace
from itertools import permutations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_set, concat

from basketweave.operators.catalog import Catalog
from basketweave.operators.pair_graph import GraphThresholds, build_pair_graph
from basketweave.operators.purchases import get_known_scans
from basketweave.runtime.staging import materialize

LEVELS = ("class", "subclass", "product")


def cross_level_statistics(
    baskets: DataFrame, catalog: Catalog, min_support: float
) -> DataFrame:
    """Return `PairGraph.statistics` for frequent pairs of (level, name) items on different levels.

    Items that share a product are excluded, since buying that product alone makes them co-occur.
    """
    # An item's ID encodes its level and its first listing.
    id_cols = {
        f"{level}_id": F.min("listing").over(Window.partitionBy(level)) * len(LEVELS)
        + depth
        for depth, level in enumerate(LEVELS)
    }
    hierarchy = materialize(catalog.listings.compact.withColumns(id_cols))
    item_exprs = (
        f"{level}_id, named_struct('level', '{level}', 'name', {level})"
        for level in LEVELS
    )
    item_names = hierarchy.compact.selectExpr(
        f"stack({len(LEVELS)}, {', '.join(item_exprs)}) AS (id, item)"
    )

    basket_items = concat(*map(collect_set, id_cols)).alias("items")
    item_sets = (
        get_known_scans(baskets, hierarchy).groupBy("basket_id").agg(basket_items)
    )
    graph = build_pair_graph(
        item_sets,
        materialize(item_names.distinct()),
        GraphThresholds(min_support=min_support),
    )

    pair_structs = ", ".join(
        f"({lhs} AS lhs, {rhs} AS rhs)" for lhs, rhs in permutations(id_cols, 2)
    )
    related_pairs = hierarchy.frame.selectExpr(f"inline(array({pair_structs}))")
    unrelated_pairs = graph.edges.join(
        materialize(related_pairs.distinct()).lookup, ["lhs", "rhs"], "left_anti"
    )
    return (
        replace(graph, edges=unrelated_pairs)
        .statistics()
        .where("lhs.level != rhs.level")
    )
