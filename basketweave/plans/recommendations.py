"""Jobs that score unpurchased products and build diversified recommendations per customer."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    datediff,
    desc,
    explode,
    expr,
    isnan,
    isnull,
    lit,
    struct,
    when,
)

from basketweave.functions.dates import is_before, utc_date
from basketweave.operators.audiences import find_audiences
from basketweave.operators.candidates import unbought_per_shelf
from basketweave.operators.catalog import SHELF
from basketweave.operators.explanations import explain_lists
from basketweave.operators.history import with_recency
from basketweave.operators.joins import skew_safe_join
from basketweave.operators.lists import diversify
from basketweave.operators.ordering import top_k
from basketweave.operators.purchases import (
    explode_listings,
    get_known_scans,
    checkpoint_contents,
)
from basketweave.operators.recommender import Recommender
from basketweave.operators.serving import StoreRanges
from basketweave.plans.shop import RECENT_FROM, HAS_CUSTOMER_ID, RetailDataset
from basketweave.runtime.parallel import run_concurrently
from basketweave.runtime.staging import checkpointed, materialize
from basketweave.settings import ListLimits, ModelSettings, Thresholds
from basketweave.sources.order_lines import (
    OrderColumnMapping,
    build_order_catalog,
    build_order_contents,
)
from basketweave.sources.tables import get_table_path

RECOMMENDATION_COLUMNS = ["customer_id", "rank", "product", "similarity"]

ORDER_COLUMNS = OrderColumnMapping(
    order_id="o_orderkey",
    order_customer="o_custkey",
    line_order="l_orderkey",
    line_product="l_partkey",
    product_id="p_partkey",
    product_class="p_brand",
    product_subclass="p_type",
)
# Orders are smaller and more uniformly distributed than grocery baskets, so use lower thresholds.
ORDER_SETTINGS = ModelSettings(
    class_rules=Thresholds(support=0.01, confidence=0.15),
    subclass_rules=Thresholds(support=0.001, confidence=0.04),
)


def recommend_products(
    spark: SparkSession,
    data_dir: str,
    settings: ModelSettings = ModelSettings(),
    limits: ListLimits = ListLimits(),
) -> DataFrame:
    """Recommend unpurchased products to each customer, ranked by cosine similarity.

    Returns (customer_id, rank, product, class, subclass, similarity). The default limits allow ten
    products, at most one per subclass and two per class. Ties are broken by product name. Products
    with no affinity signal have a null similarity and rank last.
    """
    dataset = RetailDataset(spark, data_dir)
    return Recommender.fit(dataset.baskets(), dataset.catalog, settings).recommend(
        limits
    )


def recommendation_lists(
    spark: SparkSession, data_dir: str, settings: ModelSettings = ModelSettings()
) -> DataFrame:
    """Return `recommend_products` as one ranked array of (product, similarity) per customer.

    Returns (customer_id, recommendations); the array is empty if there are no candidates.
    """
    return (
        RetailDataset(spark, data_dir).recommender(settings=settings).recommend_nested()
    )


def customer_subclass_similarity(
    spark: SparkSession, data_dir: str, settings: ModelSettings = ModelSettings()
) -> DataFrame:
    """Compute the cosine similarity between every customer and every (class, subclass) pair.

    Returns (customer_id, class, subclass, similarity). All products in a category share its score,
    which is 0 if the vectors do not overlap and null if the category has no affinity signal.
    """
    dataset = RetailDataset(spark, data_dir)
    recommender = dataset.recommender(settings=settings)
    scores = dataset.catalog.describe_shelves(recommender.similarities(), *SHELF)
    return scores.select("customer_id", *SHELF, "similarity")


def unbought_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count unpurchased products per customer and (class, subclass), and select the first by name.

    Returns (customer_id, class, subclass, product, unbought). Categories in which the customer has
    purchased every product are omitted.
    """
    dataset = RetailDataset(spark, data_dir)
    purchased = (
        dataset.scans(HAS_CUSTOMER_ID).select("customer_id", "listing").distinct()
    )
    candidates = dataset.catalog.describe(
        unbought_per_shelf(purchased, dataset.catalog), *SHELF, "product"
    )
    return candidates.select("customer_id", *SHELF, "product", "unbought")


def diversify_offers(
    spark: SparkSession, data_dir: str, limits: ListLimits = ListLimits()
) -> DataFrame:
    """Rank campaign offers for unpurchased products and apply the diversity limits.

    Returns (customer_id, rank, product, class, subclass, score). Offers are deduplicated by customer
    and product, keeping the highest score. Offers without a score rank last.
    """
    dataset = RetailDataset(spark, data_dir)
    keys = ["customer_id", "listing"]
    listing_ids = dataset.catalog.numbers
    baskets = dataset.baskets(HAS_CUSTOMER_ID)
    max_score = F.max(when(~isnan("score"), col("score"))).alias("score")
    offers = skew_safe_join(
        dataset.table("offers").where(HAS_CUSTOMER_ID),
        listing_ids,
        ["product"],
        is_stored=True,
    )
    unique_offers = checkpointed(offers.groupBy(keys).agg(max_score))
    # Prefiltering baskets to customers with offers only pays off if it needs no shuffle.
    if (
        customers := materialize(unique_offers.select("customer_id").distinct())
    ).is_small:
        baskets = baskets.join(customers.lookup, "customer_id", "left_semi")
    # Project scans to two IDs and deduplicate map-side, which also shrinks hot keys such as a
    # shared store loyalty card before the shuffle.
    purchased = get_known_scans(baskets, listing_ids).select(keys).distinct()
    unpurchased = unique_offers.join(purchased, keys, "left_anti")
    candidates = dataset.catalog.describe(unpurchased, "product", *SHELF).drop(
        "listing"
    )
    return diversify(
        candidates, ["customer_id"], [isnull("score"), -col("score")], limits
    )


def recommend_from_order_lines(
    spark: SparkSession,
    data_dir: str,
    settings: ModelSettings = ORDER_SETTINGS,
    columns: OrderColumnMapping = ORDER_COLUMNS,
    tables: tuple[str, str, str] = ("orders", "lineitem", "part"),
) -> DataFrame:
    """Run the recommender on orders, lineitem and part, using brand as class and type as subclass.

    Returns (customer_id, rank, product_id, similarity). For a custom schema, pass the order, order
    line and product table names in `tables` and the column mapping in `columns`.
    """
    orders, lines, products = (
        spark.read.parquet(get_table_path(data_dir, name)) for name in tables
    )
    catalog = build_order_catalog(products, columns)
    contents = build_order_contents(orders, lines, catalog, columns)
    recommender = Recommender.fit_contents(
        checkpoint_contents(contents, catalog), catalog, settings
    )
    return (
        recommender.recommend()
        .select(RECOMMENDATION_COLUMNS)
        .withColumnRenamed("product", "product_id")
    )


def store_recommendations(
    spark: SparkSession,
    data_dir: str,
    settings: ModelSettings = ModelSettings(),
    limits: ListLimits = ListLimits(),
) -> DataFrame:
    """Recommend products carried by each cardholder's home store, skipping those who opted out.

    Returns (customer_id, rank, store_id, product, similarity). An unavailable product is replaced
    by the next-ranked candidate.
    """
    dataset = RetailDataset(spark, data_dir)
    assortments = StoreRanges(
        dataset.reachable_cardholders(), dataset.table("store_gaps")
    )
    recommendations = dataset.recommender(settings=settings).recommend(
        limits, assortments
    )
    return recommendations.select(
        "customer_id", "rank", "store_id", "product", "similarity"
    )


def cold_start_recommendations(
    spark: SparkSession, data_dir: str, limits: ListLimits = ListLimits()
) -> DataFrame:
    """Recommend diversified best sellers to cardholders with no purchase history.

    Uses the home store's ranking, or the chain's if there is no home store or it has no sales.
    Returns (customer_id, rank, product, purchases, source), where source is 'store' or 'chain'.
    """
    dataset = RetailDataset(spark, data_dir)

    def rank_best_sellers() -> DataFrame:
        # Every sale is also counted under a null store_id, which represents the whole chain.
        store_ids = explode(expr("array_distinct(array(store_id, NULL))"))
        sales = (
            explode_listings(
                dataset.contents(keep=["store_id"]).withColumn("store_id", store_ids)
            )
            .groupBy("store_id", "listing")
            .agg(count("*").alias("purchases"))
        )
        candidates = dataset.catalog.describe(sales, "product", *SHELF)
        return diversify(candidates, ["store_id"], [-col("purchases")], limits)

    buyers = dataset.scans(HAS_CUSTOMER_ID).select("customer_id").distinct()
    cold_start_customers = dataset.reachable_cardholders().join(
        buyers, "customer_id", "left_anti"
    )
    rankings, customers = run_concurrently(
        spark,
        lambda: materialize(
            rank_best_sellers().withColumn("chart", struct("store_id"))
        ),
        lambda: checkpointed(cold_start_customers),
    )
    stores_with_sales = rankings.lookup_of(
        rankings.frame.where("rank = 1").select("store_id", "chart")
    )
    ranking_assignments = customers.join(
        stores_with_sales, "store_id", "left"
    ).selectExpr(
        "customer_id",
        "named_struct('store_id', chart.store_id) AS chart",
        "if(chart IS NULL, 'chain', 'store') AS source",
    )
    recommendations = skew_safe_join(ranking_assignments, rankings, ["chart"])
    return recommendations.select(
        "customer_id", "rank", "product", "purchases", "source"
    )


def recency_weighted_recommendations(
    spark: SparkSession,
    data_dir: str,
    half_life_days: float = 90.0,
    settings: ModelSettings = ModelSettings(),
) -> DataFrame:
    """Recommend products from customer vectors weighted by exponential time decay.

    Returns (customer_id, rank, product, similarity). Undated purchases have zero weight. Age is
    measured from each customer's latest purchase, so long inactivity does not zero their vector.
    """
    dataset = RetailDataset(spark, data_dir)
    contents = with_recency(dataset.stored_contents(keep=["bought_at"]), half_life_days)
    recommender = Recommender.fit_contents(
        contents, dataset.catalog, settings, col("recency")
    )
    return recommender.recommend().select(RECOMMENDATION_COLUMNS)


def explain_recommendations(
    spark: SparkSession, data_dir: str, settings: ModelSettings = ModelSettings()
) -> DataFrame:
    """Report the top contributing subclass, reason and novelty for each recommendation.

    The reason is the affinity type that set the product vector's value for that subclass, and the
    contribution is the subclass's share of the similarity.
    """
    recommender = RetailDataset(spark, data_dir).recommender(settings=settings)
    return explain_lists(recommender, recommender.recommend()).selectExpr(
        "customer_id",
        "rank",
        "product",
        "source AS driver",
        "reason",
        "contribution",
        "novelty",
    )


def product_audiences(
    spark: SparkSession,
    data_dir: str,
    size: int = 20,
    settings: ModelSettings = ModelSettings(),
) -> DataFrame:
    """Find each product's top `size` customers by similarity, excluding those who purchased it.

    Returns (product, rank, customer_id, similarity), for similarities above 0.
    """
    return find_audiences(
        RetailDataset(spark, data_dir).recommender(settings=settings), size
    )


def replenishment_reminders(
    spark: SparkSession, data_dir: str, on: date = RECENT_FROM, min_days: int = 3
) -> DataFrame:
    """Find products each customer is due to repurchase, which regular recommendations exclude.

    A product qualifies if it was purchased on at least `min_days` distinct days before `on`. It is
    due once the mean purchase interval has elapsed, and lapses after twice that interval. Returns
    (customer_id, product, purchase_days, usual_gap, days_since).
    """
    dataset = RetailDataset(spark, data_dir)
    keys = ["customer_id", "listing"]
    due_listings = (
        dataset.scans(expr(HAS_CUSTOMER_ID) & is_before("bought_at", on))
        .select(*keys, datediff(lit(on), utc_date("bought_at")).alias("age"))
        .groupBy(keys)
        .agg(
            expr("count(DISTINCT age) AS purchase_days"),
            expr("max(age) - min(age) AS span"),
            expr("min(age) AS days_since"),
        )
        .where(f"purchase_days >= {max(min_days, 2)}")
        .where("days_since * (purchase_days - 1) BETWEEN span AND 2 * span")
        .withColumn("usual_gap", expr("span / (purchase_days - 1)"))
    )
    reminders = dataset.catalog.describe(due_listings, "product")
    return reminders.select(
        "customer_id", "product", "purchase_days", "usual_gap", "days_since"
    )


def store_substitutes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find a substitute for each known product that a store does not carry.

    The substitute is the store's best-selling available product in the same class and subclass, or
    null if there is none. Ties, including among products the store has never sold, are broken by
    chain-wide sales and then by name. Returns (store_id, product, substitute, purchases), where
    purchases counts the substitute's sales at that store.
    """
    dataset = RetailDataset(spark, data_dir)
    group_keys = ["store_id", *SHELF]
    join_keys = ["store_id", "listing"]
    listings = dataset.catalog.listings
    gaps = materialize(
        skew_safe_join(dataset.table("store_gaps").distinct(), listings, ["product"])
    )
    purchases = explode_listings(dataset.contents(keep=["store_id"]))
    store_sales = checkpointed(
        purchases.groupBy(join_keys).agg(count("*").alias("purchases"))
    )
    chain_sales = store_sales.groupBy("listing").agg(
        F.sum("purchases").alias("in_chain")
    )
    listings_with_sales = listings.frame.join(
        listings.lookup_of(chain_sales), "listing", "left"
    )
    candidates = (
        skew_safe_join(
            listings_with_sales,
            gaps.bounding(gaps.frame.select(group_keys).distinct()),
            SHELF,
        )
        .join(gaps.lookup, join_keys, "left_anti")
        .join(store_sales, join_keys, "left")
    )
    best_sellers = top_k(
        candidates, group_keys, [desc("purchases"), desc("in_chain"), "product"], 1
    )
    substitutes = best_sellers.selectExpr(
        *group_keys, "product AS substitute", "purchases"
    )
    return (
        gaps.frame.join(substitutes, group_keys, "left")
        .select("store_id", "product", "substitute", "purchases")
        .fillna(0, ["purchases"])
    )
