"""Graph analytics jobs over co-purchases and association rules."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from basketweave.operators.cooccurrence import symmetrize_pairs, count_category_pairs
from basketweave.operators.graphs import (
    connected_components,
    pagerank,
    find_strongest_chains,
)
from basketweave.operators.overlaps import find_neighbours_by_overlap
from basketweave.operators.pair_graph import GraphThresholds, with_node_attributes
from basketweave.operators.purchases import explode_purchases
from basketweave.operators.rules import mine_rules
from basketweave.operators.vectors import Spending
from basketweave.operators.walks import (
    RandomWalkSettings,
    compute_transition_probabilities,
    recommend_subclasses,
)
from basketweave.plans.shop import (
    MAX_PAIRED_BASKET_SIZE,
    HAS_CUSTOMER_ID,
    RetailDataset,
)
from basketweave.runtime.parallel import run_concurrently
from basketweave.runtime.staging import checkpointed, materialize
from basketweave.settings import Thresholds


def rule_chains(
    spark: SparkSession, data_dir: str, thresholds: Thresholds = Thresholds()
) -> DataFrame:
    """Compute the transitive closure of subclass rules to find indirect cross-selling paths.

    Returns (source, target, hops, strength), where hops is the shortest path length and strength
    is the maximum product of confidences along any path.
    """
    return find_strongest_chains(
        mine_rules(RetailDataset(spark, data_dir).pair_counts("subclass"), thresholds)
    )


def product_groups(
    spark: SparkSession,
    data_dir: str,
    min_baskets: int = 3,
    min_support: float = 0.001,
    min_lift: int = 5,
) -> DataFrame:
    """Group products into the connected components of the co-purchase graph.

    Returns (product, group_name, group_size, links). Two products share an edge if the pair meets
    all three thresholds; a group is named after its first product in sort order.
    """
    graph = RetailDataset(spark, data_dir).product_graph(
        GraphThresholds(min_baskets, min_support)
    )
    # Multiplying two basket counts can overflow 64 bits, so compare the lift using decimals.
    meets_min_lift = f"""cast(freq AS decimal(19)) * {graph.total}
        >= cast(lhs_freq AS decimal(19)) * rhs_freq * {min_lift}"""
    edges = checkpointed(
        with_node_attributes(graph.edges, graph.nodes)
        .where(meets_min_lift)
        .select("lhs", "rhs")
    )

    nodes = graph.nodes
    degrees = (
        symmetrize_pairs(edges)
        .groupBy(col("lhs").alias("node"))
        .agg(count("*").alias("links"))
    )
    members = materialize(
        connected_components(edges)
        .join(nodes.lookup_of(degrees), "node")
        .join(nodes.select("id AS node", "item AS product").lookup, "node")
    )
    groups = members.frame.groupBy("component").agg(
        F.min("product").alias("group_name"), count("*").alias("group_size")
    )
    enriched = members.frame.join(members.lookup_of(groups), "component")
    return enriched.select("product", "group_name", "group_size", "links")


def product_centrality(
    spark: SparkSession,
    data_dir: str,
    damping: float = 0.85,
    longest_paired: int = MAX_PAIRED_BASKET_SIZE,
) -> DataFrame:
    """Compute PageRank on the co-purchase graph to find the most central products.

    Returns (product, strength, centrality), where strength counts the product's co-purchases. Each
    centrality is within a thousandth of its exact value.
    """
    graph = RetailDataset(spark, data_dir).product_graph(
        GraphThresholds(longest_paired=longest_paired)
    )
    product_lookup = graph.nodes.select("id AS node", "item AS product").lookup
    ranks = pagerank(graph, damping).join(product_lookup, "node")
    return ranks.select("product", "strength", "centrality")


def similar_products(
    spark: SparkSession, data_dir: str, neighbours: int = 10, min_shared: int = 3
) -> DataFrame:
    """Find each product's nearest neighbours by exact cosine similarity of their buyer sets.

    Returns (product, rank, neighbour, shared, similarity), where shared counts common buyers.
    """
    dataset = RetailDataset(spark, data_dir)
    interactions = dataset.scans(HAS_CUSTOMER_ID).select("customer_id", "listing")
    nearest = find_neighbours_by_overlap(
        interactions, dataset.product_names, neighbours, min_shared
    )
    return nearest.withColumnRenamed("item", "product")


def walk_recommendations(
    spark: SparkSession, data_dir: str, walk: RandomWalkSettings = RandomWalkSettings()
) -> DataFrame:
    """Recommend unpurchased subclasses using random walks with restart on the co-purchase graph.

    Returns (customer_id, rank, subclass, score). Unlike cosine similarity, a random walk also
    reaches subclasses that are only indirectly connected.
    """
    dataset = RetailDataset(spark, data_dir)
    catalog = dataset.catalog
    contents = dataset.stored_contents()
    spending, transitions = run_concurrently(
        spark,
        lambda: Spending.from_purchases(
            explode_purchases(contents.where(HAS_CUSTOMER_ID), catalog)
        ),
        lambda: compute_transition_probabilities(
            count_category_pairs(contents, catalog, ["subclass"])
        ),
    )
    return recommend_subclasses(spending, transitions, walk)
