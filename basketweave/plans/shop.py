"""Table access for a data directory and the initial transformations shared by most jobs."""

from collections.abc import Sequence
from datetime import date
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession

from basketweave.operators.catalog import Catalog
from basketweave.operators.cooccurrence import count_category_pairs
from basketweave.operators.pair_graph import (
    GraphThresholds,
    PairGraph,
    build_pair_graph,
)
from basketweave.operators.purchases import (
    build_basket_contents,
    extract_purchases,
    collect_item_sets,
    get_known_scans,
    checkpoint_contents,
)
from basketweave.operators.recommender import Recommender
from basketweave.operators.vectors import Spending
from basketweave.runtime.staging import Measured
from basketweave.settings import ModelSettings
from basketweave.sources.tables import read_table

Condition = Column | str

HAS_CUSTOMER_ID = "customer_id IS NOT NULL"
HAS_CUSTOMER_ID_AND_TIMESTAMP = "customer_id IS NOT NULL AND bought_at IS NOT NULL"

# Default cutoff for jobs that split the data into a training period and a later period.
RECENT_FROM = date(2025, 11, 1)

# Jobs that need every co-purchase process baskets with more products than this as a whole instead
# of expanding them into pairs. This does not affect results.
MAX_PAIRED_BASKET_SIZE = 256


class RetailDataset:
    """A per-job view of a data directory. Instances share no state.

    `condition` filters baskets and is pushed down to the Parquet scan. `keep` lists the basket
    columns to retain in addition to the basket and customer IDs.
    """

    def __init__(self, spark: SparkSession, data_dir: str) -> None:
        self.spark = spark
        self.data_dir = data_dir

    def table(self, name: str) -> DataFrame:
        """Read a table from the data directory."""
        return read_table(self.spark, self.data_dir, name)

    def baskets(self, condition: Condition = "true") -> DataFrame:
        """Return the uploaded receipts, including duplicate uploads."""
        return self.table("baskets").where(condition)

    @cached_property
    def catalog(self) -> Catalog:
        """The catalog of known products from the product master."""
        return Catalog.from_master(self.table("product_categories"))

    @property
    def product_names(self) -> Measured:
        """The known products as (id, item), where `id` is the listing ID."""
        return self.catalog.listings.select("listing AS id", "product AS item")

    def scans(self, condition: Condition = "true") -> DataFrame:
        """Return scans of known products with their listings, without deduplication."""
        return get_known_scans(self.baskets(condition), self.catalog.listings)

    def contents(
        self, condition: Condition = "true", keep: Sequence[str] = ()
    ) -> DataFrame:
        """Return the basket contents, for jobs that read them once."""
        return build_basket_contents(
            self.baskets(condition), self.catalog, ["customer_id", *keep]
        )

    def stored_contents(
        self, condition: Condition = "true", keep: Sequence[str] = ()
    ) -> DataFrame:
        """Return checkpointed `contents`, for jobs that read them more than once."""
        return checkpoint_contents(self.contents(condition, keep), self.catalog)

    def purchases(
        self, condition: Condition = "true", keep: Sequence[str] = ()
    ) -> DataFrame:
        """Return one row per purchase."""
        return extract_purchases(
            self.baskets(condition), self.catalog, ["customer_id", *keep]
        )

    def spending(self) -> Spending:
        """Return each cardholder's purchase distribution across subclasses."""
        return Spending.from_purchases(self.purchases(HAS_CUSTOMER_ID))

    def pair_counts(
        self, level: str, condition: Condition = "true", **group_by: Column
    ) -> DataFrame:
        """Count class or subclass pairs, grouped by the basket expressions in `group_by`."""
        baskets = self.baskets(condition).withColumns(group_by)
        contents = build_basket_contents(baskets, self.catalog, list(group_by))
        return count_category_pairs(
            contents, self.catalog, [level], list(group_by)
        ).drop("level")

    def product_graph(self, thresholds: GraphThresholds) -> PairGraph:
        """Build the product co-purchase graph."""
        return build_pair_graph(
            collect_item_sets(self.scans(), "listing"), self.product_names, thresholds
        )

    def recommender(
        self, condition: Condition = "true", settings: ModelSettings = ModelSettings()
    ) -> Recommender:
        """Fit a recommender on the baskets matching `condition`."""
        return Recommender.fit(self.baskets(condition), self.catalog, settings)

    def reachable_cardholders(self) -> DataFrame:
        """Return (customer_id, store_id) for registered customers who have not opted out."""
        return (
            self.table("cardholders").where("opted_out IS NOT TRUE").drop("opted_out")
        )
