"""Per-customer purchase history in the format used by the recommender."""

from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, collect_set, datediff, expr, lit

from basketweave.functions.dates import utc_date
from basketweave.operators.catalog import SHELF, Catalog
from basketweave.operators.joins import skew_safe_join
from basketweave.operators.purchases import explode_listings
from basketweave.runtime.partitions import repartition_by_keys
from basketweave.runtime.staging import Measured, checkpointed, materialize

# Maximum number of listings per packed row. Only applies to large catalogs.
MAX_PACKED_ROW_LENGTH = 1024

_UNPACK_EXPR = "inline(arrays_zip(listings, amounts)) AS (listing, amount)"


def _pack_listings(df: DataFrame, keys: list[str]) -> DataFrame:
    # The rows are already aggregated, so a map-side collect would not reduce the shuffle size.
    grouped = df.repartition(*keys).groupBy(keys)
    return grouped.agg(
        expr("collect_list(listing) AS listings"),
        expr("collect_list(amount) AS amounts"),
        expr("sum(amount) AS total"),
    )


@dataclass(frozen=True)
class History:
    """Each customer's purchased listings and the amount each contributes to the customer vector.

    An amount of 0 only excludes the product from their recommendations. `packed` has one row per
    customer with the parallel arrays `listings` and `amounts` and their `total`. A small catalog
    always fits in one row. With a large catalog, customers with more than `MAX_PACKED_ROW_LENGTH`
    listings are *split* into one row per `span` (a range of listing IDs); `span` is null for all
    other customers. `tasks` is the partition count used by `by_customer`.
    """

    packed: DataFrame
    catalog: Catalog
    has_split_customers: bool = False
    tasks: int = 0

    @classmethod
    def from_rows(cls, df: DataFrame, catalog: Catalog) -> "History":
        """Build a history from (customer_id, listing, amount), unique by customer and listing."""
        if not catalog.is_small:
            df = checkpointed(df.select("customer_id", "listing", "amount"))
            heavy_buyers = materialize(
                df.groupBy("customer_id")
                .count()
                .where(f"count > {MAX_PACKED_ROW_LENGTH}")
            )
            if heavy_buyers.rows:
                span = expr(
                    f"if(count IS NULL, NULL, listing DIV {MAX_PACKED_ROW_LENGTH})"
                )
                df = skew_safe_join(
                    df, heavy_buyers, ["customer_id"], "left"
                ).withColumn("span", span)
                return cls(
                    checkpointed(_pack_listings(df, ["customer_id", "span"])),
                    catalog,
                    True,
                )
        return cls(checkpointed(_pack_listings(df, ["customer_id"])), catalog)

    @classmethod
    def from_contents(
        cls, contents: DataFrame, catalog: Catalog, weight: Column | None = None
    ) -> "History":
        """Build a history from basket contents with a customer_id column.

        Each purchase contributes its basket's `weight` (1 by default). Purchases are aggregated
        before the shuffle, so even the most active customer is reduced to one row per listing.
        """
        amount = (
            lit(1.0) if weight is None else coalesce(weight.cast("double"), lit(0.0))
        )
        amounts = (
            explode_listings(
                contents.where("customer_id IS NOT NULL").withColumn("amount", amount)
            )
            .groupBy("customer_id", "listing")
            .agg(F.sum("amount").alias("amount"))
        )
        if catalog.has_repeated_lines:
            amounts = catalog.describe(amounts, "lines").withColumn(
                "amount", expr("amount * lines")
            )
        return cls.from_rows(amounts, catalog)

    @property
    def rows(self) -> DataFrame:
        """The history exploded to (customer_id, listing, amount)."""
        return self.packed.selectExpr("customer_id", _UNPACK_EXPR)

    @property
    def customers(self) -> DataFrame:
        """The distinct customer IDs."""
        return self.packed.select("customer_id").distinct()

    def only(self, customers: DataFrame) -> "History":
        """Filter the history to the given customers."""
        return replace(
            self, packed=self.packed.join(customers, "customer_id", "left_semi")
        )

    def whole_and_split(self) -> tuple[DataFrame, "History | None"]:
        """Return the packed rows of unsplit customers and the history of split ones, if any."""
        if not self.has_split_customers:
            return self.packed, None
        split = replace(self, packed=self.packed.where("span IS NOT NULL"))
        return self.packed.where("span IS NULL").drop("span"), split

    def one_row_each(self) -> DataFrame:
        """Return one packed row per customer.

        A split customer's amounts are rolled up to the first listing of each shelf.
        """
        unsplit, split = self.whole_and_split()
        if split is None:
            return unsplit
        by_shelf = self.catalog.describe(split.rows, "first_listing").groupBy(
            "customer_id", col("first_listing").alias("listing")
        )
        return unsplit.union(
            _pack_listings(
                by_shelf.agg(F.sum("amount").alias("amount")), ["customer_id"]
            )
        )

    def by_customer(self) -> "History":
        """Repartition the packed rows so that grouping `rows` by customer needs no further shuffle.

        This is a no-op if any customers are split.
        """
        if self.has_split_customers:
            return self
        return replace(
            self, packed=repartition_by_keys(self.packed, ["customer_id"], self.tasks)
        )

    def new_since(self, earlier: "History") -> DataFrame:
        """Return the (customer_id, listing) pairs not in `earlier`, for returning customers only."""
        join_keys = ["customer_id", "listing"]
        if earlier.has_split_customers:
            returning = self.only(earlier.customers)
            return returning.rows.join(earlier.rows, join_keys, "left_anti").select(
                join_keys
            )
        earlier_listings = earlier.packed.selectExpr(
            "customer_id", "listings AS before"
        )
        return self.packed.join(earlier_listings, "customer_id").selectExpr(
            "customer_id", "explode(array_except(listings, before)) AS listing"
        )

    def mean_shares(self) -> Measured:
        """Return (subclass, mean_share), averaged over customers with non-buyers counted as 0."""
        entries = (
            self.one_row_each().where("total > 0").selectExpr("total", _UNPACK_EXPR)
        )
        grouped = self.catalog.describe(entries, "subclass").groupBy("subclass")
        # Each customer's shares sum to 1, so the grand total equals the number of customers.
        sums = materialize(
            grouped.agg(expr("sum(amount / total) AS sum")), customers=F.sum("sum")
        )
        return sums.select(
            "subclass", f"sum / {sums.totals['customers'] or 1}D AS mean_share"
        )

    def with_novelty(self, df: DataFrame) -> DataFrame:
        """Add `novelty`, which classifies how new each row's shelf is to its customer.

        `df` must have customer_id, class and subclass. Values are 'known_subclass', 'new_subclass'
        (in a previously purchased class) or 'new_class'. Customers with no history are dropped.
        """
        known_categories = (
            self.catalog.describe(self.by_customer().rows, *SHELF)
            .groupBy("customer_id")
            .agg(*(collect_set(level).alias(f"_{level}_names") for level in SHELF))
        )
        novelty = """CASE WHEN array_contains(_subclass_names, subclass) THEN 'known_subclass'
            WHEN array_contains(_class_names, class) THEN 'new_subclass' ELSE 'new_class' END"""
        return df.join(known_categories, "customer_id").selectExpr(
            *df.columns, f"{novelty} AS novelty"
        )

    @property
    def longest_row(self) -> int:
        """The maximum number of listings an unsplit customer can have."""
        return (
            self.catalog.listings.rows
            if self.catalog.is_small
            else MAX_PACKED_ROW_LENGTH
        )


def with_recency(contents: DataFrame, half_life_days: float) -> DataFrame:
    """Add `recency`, an exponential decay weight that is 1 on a customer's latest purchase date."""
    latest_dates = contents.groupBy("customer_id").agg(
        F.max(utc_date("bought_at")).alias("_latest")
    )
    age_days = datediff("_latest", utc_date("bought_at"))
    joined = skew_safe_join(
        contents, materialize(latest_dates), ["customer_id"], "left"
    )
    return joined.withColumn("recency", F.pow(0.5, age_days / half_life_days)).drop(
        "_latest"
    )
