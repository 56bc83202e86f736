"""Extract purchases from receipts.

A *scan* is one entry of one uploaded receipt. A *purchase* is a known product that exactly matches
a scan. It counts once per basket, regardless of repeated scans or duplicate uploads.

*Contents* are the compact form of purchases: one row per basket with an array of listing IDs.
Product names are encoded as IDs map-side, and a single shuffle removes duplicate receipts. Looking
up array elements in Spark requires exploding, sorting and regrouping, so whole receipts are matched
in Arrow batches when the catalog allows it. With a large catalog the number of listings per basket
is unbounded, so each purchase stays in its own row.
"""

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    collect_list,
    collect_set,
    count,
    desc,
    explode,
    expr,
    first,
    lag,
    posexplode,
    size,
    struct,
)

from basketweave.functions.dates import utc_date
from basketweave.kernels.batches import split_batches
from basketweave.kernels.receipts import category_bags, distinct_numbers, split_entries
from basketweave.operators.catalog import SHELF, Catalog
from basketweave.operators.joins import skew_safe_join
from basketweave.runtime.parallel import run_concurrently
from basketweave.runtime.partitions import repartition_by_keys, estimate_partition_count
from basketweave.runtime.staging import Measured, checkpointed, broadcast_value

CATEGORY_LEVELS = ("class", "subclass")


def deduplicate_baskets(baskets: DataFrame) -> DataFrame:
    """Keep one row per basket_id, assuming re-uploaded receipts are exact duplicates.

    Duplicates are combined map-side before the shuffle. The result is partitioned by basket, so
    downstream aggregations by basket need no second shuffle.
    """
    return baskets.dropDuplicates(["basket_id"])


def scans(baskets: DataFrame) -> DataFrame:
    """Explode baskets into one row per scan, replacing `groceries` with `product`."""
    return baskets.withColumn("product", explode("groceries")).drop("groceries")


def get_known_scans(baskets: DataFrame, products: Measured) -> DataFrame:
    """Inner-join scans to `products`. Intended for steps that are unaffected by duplicates."""
    return skew_safe_join(scans(baskets), products, ["product"], is_stored=True)


def explode_distinct_entries(baskets: DataFrame) -> DataFrame:
    """Deduplicate each row's `groceries` and explode them into scans."""
    return scans(baskets.withColumn("groceries", array_distinct("groceries")))


def join_products(baskets: DataFrame, products: Measured) -> DataFrame:
    """Return purchases with the columns of `products`. Baskets must already be deduplicated."""
    return skew_safe_join(explode_distinct_entries(baskets), products, ["product"])


def collect_contents(
    basket_listings: DataFrame, catalog: Catalog, keep_cols: Sequence[str] = ()
) -> DataFrame:
    """Build contents from (basket_id, listing) rows, which may contain duplicates.

    `keep_cols` names the basket-level columns to retain.
    """
    if catalog.is_small:
        keep_exprs = (expr(f"any_value(`{name}`) AS `{name}`") for name in keep_cols)
        return basket_listings.groupBy("basket_id").agg(
            *keep_exprs, collect_set("listing").alias("listings")
        )
    purchases = basket_listings.select("basket_id", *keep_cols, "listing").distinct()
    return purchases.withColumn("listings", array("listing")).drop("listing")


def _match_receipts(
    receipts: DataFrame,
    lookup: pa.Table,
    match_fn: Callable,
    match_schema: str,
    keep_cols: Sequence[str],
) -> DataFrame:
    """Return `keep_cols` and the output of `match_fn` for receipts containing a known product.

    `match_schema` describes that output, whose first column must be empty when no product matches.
    Duplicate receipts are removed within each batch chunk only.
    """
    get_lookup = broadcast_value(receipts.sparkSession, lookup)

    def match_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        products = get_lookup()
        for chunk in split_batches(batches):
            matched = chunk.select(keep_cols)
            ids = chunk["basket_id"]
            for name, lists in match_fn(chunk["groceries"], products).items():
                matched = matched.append_column(name, lists)
            yield matched.take(pc.index_in(ids.unique(), ids))

    keep_schema = receipts.select(*keep_cols).schema.toNullable().toDDL()
    matched = receipts.mapInArrow(match_batches, f"{keep_schema}, {match_schema}")
    return matched.where(size(matched[len(keep_cols)]) > 0)


def _numbered(
    receipts: DataFrame, lookup: pa.Table, match_fn: Callable, match_schema: str
) -> DataFrame:
    """Apply `_match_receipts`, dropping `groceries`, then partition by basket and deduplicate."""
    encoded = _match_receipts(
        receipts, lookup, match_fn, match_schema, receipts.drop("groceries").columns
    )
    return repartition_by_keys(
        encoded, ["basket_id"], estimate_partition_count(receipts)
    ).distinct()


def encode_item_sets(
    baskets: DataFrame, numbers: Measured, keep_cols: Sequence[str] = ()
) -> DataFrame:
    """Encode each basket as one set of IDs per ID column of the lookup table `numbers`.

    All lookup columns except `product` must hold non-negative integers below 2^32. The sets have
    pluralized names (`listing` becomes `listings`) and follow basket_id and the basket-level
    `keep_cols`. Baskets with no matching product are dropped.
    """
    id_cols = numbers.frame.drop("product").columns
    if not numbers.is_small:
        set_exprs = (collect_set(name).alias(f"{name}s") for name in id_cols)
        return (
            get_known_scans(baskets, numbers)
            .groupBy("basket_id", *keep_cols)
            .agg(*set_exprs)
        )
    lookup = (
        numbers.fetch()
        .group_by("product")
        .aggregate([(name, "list") for name in id_cols])
    )
    lookup = lookup.rename_columns({f"{name}_list": f"{name}s" for name in id_cols})
    match_schema = ", ".join(f"{name}s array<bigint>" for name in id_cols)
    receipts = baskets.select("basket_id", *keep_cols, "groceries")
    return _numbered(receipts, lookup, distinct_numbers, match_schema)


def build_basket_contents(
    baskets: DataFrame, catalog: Catalog, keep_cols: Sequence[str] = ()
) -> DataFrame:
    """Return basket_id, the basket-level `keep_cols` and listings for baskets with purchases."""
    if catalog.is_small:
        return encode_item_sets(baskets, catalog.numbers, keep_cols)
    return collect_contents(
        get_known_scans(baskets, catalog.numbers), catalog, keep_cols
    )


def checkpoint_contents(contents: DataFrame, catalog: Catalog) -> DataFrame:
    """Checkpoint contents for downstream steps while computing the shelf layout concurrently."""
    steps = (lambda: checkpointed(contents), lambda: catalog.layout)
    return run_concurrently(contents.sparkSession, *steps)[0]


def explode_listings(contents: DataFrame) -> DataFrame:
    """Explode contents into one row per purchase, replacing `listings` with `listing`."""
    return contents.withColumn("listing", explode("listings")).drop("listings")


def explode_purchases(contents: DataFrame, catalog: Catalog) -> DataFrame:
    """Apply `explode_listings` and add product, class, subclass and lines from the catalog."""
    return catalog.describe(explode_listings(contents), "product", *SHELF, "lines")


def extract_purchases(
    baskets: DataFrame, catalog: Catalog, keep_cols: Sequence[str] = ()
) -> DataFrame:
    """Return (basket_id, *keep_cols, listing, product, class, subclass, lines) per purchase."""
    return explode_purchases(
        build_basket_contents(baskets, catalog, keep_cols), catalog
    )


def build_categorized_baskets(baskets: DataFrame, catalog: Catalog) -> DataFrame:
    """Add subclass and class arrays with one element per purchase, ordered by product name.

    Baskets without purchases are dropped.
    """
    products = catalog.listings.select("product", *SHELF)
    if catalog.has_shared_products or not products.is_small:
        return _categorize_by_join(baskets, products)
    # distinct() can use hash aggregation, whereas deduplicating by ID would require a sort.
    receipts = baskets.select("basket_id", "customer_id", "groceries").distinct()
    category_cols = ["subclass_groceries", "class_groceries"]
    lookup = products.fetch().sort_by("product")
    match_schema = ", ".join(f"{name} array<string>" for name in category_cols)
    matched = _match_receipts(
        receipts, lookup, category_bags, match_schema, receipts.columns
    )
    return matched.select("basket_id", *category_cols, "customer_id", "groceries")


def _categorize_by_join(baskets: DataFrame, products: Measured) -> DataFrame:
    entries = deduplicate_baskets(baskets).select(
        "*", posexplode(array_distinct("groceries")).alias("place", "product")
    )
    # Keep the groceries array on the first entry to avoid joining it back later.
    entries = entries.withColumn("groceries", expr("if(place = 0, groceries, NULL)"))
    basket_window = (
        Window.partitionBy("basket_id")
        .orderBy("product")
        .rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    return (
        skew_safe_join(entries, products, ["product"], "left")
        .select(
            "basket_id",
            collect_list("subclass").over(basket_window).alias("subclass_groceries"),
            collect_list("class").over(basket_window).alias("class_groceries"),
            "customer_id",
            "groceries",
        )
        .where("groceries IS NOT NULL AND size(class_groceries) > 0")
    )


def count_customer_entries(baskets: DataFrame, products: Measured) -> DataFrame:
    """(customer_id, product, scans, baskets, known) over the baskets that hold a known product.

    Known products are shuffled as their listings, and get their names back once they are counted.
    """
    numbers = products.select("product", "listing")
    entries = (
        _encode_entries_by_broadcast if numbers.is_small else _encode_entries_by_join
    )(baskets, numbers)
    counts = entries.groupBy("customer_id", "listing", "stray").agg(
        expr("count(*) AS scans"), expr("count_if(NOT is_repeat) AS baskets")
    )
    return skew_safe_join(counts, numbers, ["listing"], "left").selectExpr(
        "customer_id",
        "coalesce(product, stray) AS product",
        "scans",
        "baskets",
        "listing IS NOT NULL AS known",
    )


def _encode_entries_by_broadcast(baskets: DataFrame, numbers: Measured) -> DataFrame:
    """Return the same rows as `_encode_entries_by_join` without a sort.

    Receipts are encoded map-side and deduplicated by hash aggregation.
    """
    receipts = baskets.select("basket_id", "customer_id", "groceries")
    match_schema = "listings array<int>, strays array<string>"
    return (
        _numbered(receipts, numbers.fetch(), split_entries, match_schema)
        # Non-negative positions index `listings`; negative ones index `strays` (unmatched names).
        .selectExpr(
            "*", "explode(sequence(-size(strays), size(listings) - 1)) AS place"
        ).selectExpr(
            "customer_id",
            "bigint(get(listings, place)) AS listing",
            "get(strays, -1 - place) AS stray",
            "if(place < 0, get(strays, -1 - place) <=> get(strays, -2 - place), "
            "get(listings, place) <=> get(listings, place - 1)) AS is_repeat",
        )
    )


def _encode_entries_by_join(baskets: DataFrame, numbers: Measured) -> DataFrame:
    """Return (customer_id, listing, stray, is_repeat) per scan in baskets with a known product.

    Each scan has either a listing ID or an unmatched name in `stray`. Null entries are dropped.
    """
    entries = scans(deduplicate_baskets(baskets)).where("product IS NOT NULL")
    basket_window = Window.partitionBy("basket_id").orderBy(desc("listing"), "stray")
    entry = struct("listing", "stray")
    return (
        skew_safe_join(entries, numbers, ["product"], "left")
        .withColumn("stray", expr("if(listing IS NULL, product, NULL)"))
        .withColumn("is_repeat", lag(entry).over(basket_window).eqNullSafe(entry))
        .withColumn("any_listing", first("listing").over(basket_window))
        .where("any_listing IS NOT NULL")
        .select("customer_id", "listing", "stray", "is_repeat")
    )


def count_unknown_entries(baskets: DataFrame, products: Measured) -> DataFrame:
    """Return (product, scans, baskets, customers, lost_baskets) for entries not in `products`.

    `lost_baskets` counts baskets with no known product. Only unmatched names are shuffled; their
    position on the receipt distinguishes a repeated scan from a duplicate upload.
    """
    entries = baskets.select("*", posexplode("groceries").alias("place", "product"))
    unmatched_expr = (
        "if(class IS NULL AND product IS NOT NULL, struct(place, product), NULL)"
    )
    return (
        skew_safe_join(entries, products, ["product"], "left")
        .groupBy("basket_id", "customer_id")
        .agg(
            expr(f"collect_set({unmatched_expr}) AS strays"),
            expr("count(class) = 0 AS is_lost"),
        )
        .selectExpr("basket_id", "customer_id", "is_lost", "inline(strays)")
        .groupBy("basket_id", "customer_id", "is_lost", "product")
        .count()
        .groupBy("product")
        .agg(
            expr("sum(count) AS scans"),
            expr("count(*) AS baskets"),
            expr("count(DISTINCT customer_id) AS customers"),
            expr("count_if(is_lost) AS lost_baskets"),
        )
    )


def count_per_basket(purchases: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Return (basket_id, *group_cols, subclass, purchases) for basket-level `group_cols`."""
    return purchases.groupBy("basket_id", *group_cols, "subclass").agg(
        F.sum("lines").alias("purchases")
    )


def count_subclasses(
    purchases: DataFrame, group_cols: Sequence[str] = (), num_partitions: int = 0
) -> DataFrame:
    """Return (*group_cols, subclass, purchases, baskets) for basket-level `group_cols`.

    Set `num_partitions` if the result grows with the basket count, as when grouping by customer.
    """
    keys = [*group_cols, "subclass"]
    counts = count_per_basket(purchases, group_cols)
    return (
        (
            repartition_by_keys(counts, keys, num_partitions)
            if num_partitions
            else counts
        )
        .groupBy(keys)
        .agg(F.sum("purchases").alias("purchases"), count("*").alias("baskets"))
    )


def collect_item_sets(
    scans_df: DataFrame, item_col: str, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Return (basket_id, *group_cols, items) with each basket's distinct `item_col` values."""
    return scans_df.groupBy("basket_id", *group_cols).agg(
        collect_set(item_col).alias("items")
    )


def aggregate_daily_visits(scans_df: DataFrame) -> DataFrame:
    """Return (customer_id, day, items) with the subclasses each customer bought per day.

    All of a customer's baskets on the same UTC day count as one visit.
    """
    day = utc_date("bought_at").alias("day")
    return scans_df.groupBy("customer_id", day).agg(
        collect_set("subclass").alias("items")
    )
