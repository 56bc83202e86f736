"""The product catalog and its category hierarchy.

A *shelf* is a (class, subclass) pair; a subclass name under two classes makes two shelves.
A *listing* is a product on a shelf. Listing IDs are assigned in (class, subclass, product) order,
so a shelf is a contiguous ID range that starts with its first product by name.
"""

from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import arrow_udf, count, expr, monotonically_increasing_id

from basketweave.functions.categories import class_and_subclass, is_valid_path
from basketweave.kernels.cosine import ShelfLayout
from basketweave.operators.joins import skew_safe_join
from basketweave.operators.ordering import with_row_index
from basketweave.runtime.staging import Measured, materialize, broadcast_value

SHELF = ["class", "subclass"]


class Catalog:
    """The product catalog. Build one with `from_master`, `from_products` or `from_lines`.

    `listings` has the columns product, class, subclass, `lines` (the listing's source line count),
    `is_shared` (whether the product is on multiple shelves) and `listing`.
    """

    def __init__(self, products: DataFrame) -> None:
        sort_keys = [*SHELF, "product"]
        row_id = monotonically_increasing_id()
        table = materialize(
            products.sortWithinPartitions(sort_keys).withColumn("listing", row_id),
            end=expr("nvl(max(listing) + 1, 0)"),
            repeated=expr("count_if(lines > 1)"),
            shared=expr("count_if(is_shared)"),
        )
        self.has_repeated_lines = table.totals["repeated"] > 0
        self.has_shared_products = table.totals["shared"] > 0
        # Contiguous IDs mean that all rows were in one partition, so they are globally sorted.
        has_contiguous_ids = table.totals["end"] == table.rows
        self.listings = (
            table
            if has_contiguous_ids
            else materialize(with_row_index(table, sort_keys, "listing"))
        )

    @classmethod
    def from_products(cls, products: DataFrame) -> "Catalog":
        """Build a catalog from (product, class, subclass) with one row per product."""
        return cls(
            products.selectExpr("product", *SHELF, "1L AS lines", "false AS is_shared")
        )

    @classmethod
    def from_master(cls, master: DataFrame) -> "Catalog":
        """Build a catalog from one (product, categories) row per product, skipping invalid paths."""
        valid_products = master.where(is_valid_path("categories"))
        return cls.from_products(
            valid_products.select("product", *class_and_subclass("categories"))
        )

    @classmethod
    def from_lines(cls, categories: DataFrame) -> "Catalog":
        """Build a catalog from the valid lines of a category file, which may repeat a product."""
        line_counts = categories.groupBy("product", *SHELF).agg(
            count("*").alias("lines")
        )
        shelf_count = count("*").over(Window.partitionBy("product"))
        return cls(line_counts.withColumn("is_shared", shelf_count > 1))

    @property
    def is_small(self) -> bool:
        """Whether the listings can be broadcast, which also means they fit in a single row."""
        return self.listings.is_small

    @property
    def numbers(self) -> Measured:
        """The (product, listing) mapping, often broadcastable even when `listings` is not."""
        return self.listings.select("product", "listing")

    @cached_property
    def shelves(self) -> Measured:
        """Rows of (class, subclass, first_listing, last_listing, shared_products, 0-based shelf)."""
        shelves = self.listings.compact.groupBy(SHELF).agg(
            expr("min(listing) AS first_listing"),
            expr("max(listing) AS last_listing"),
            expr("count_if(is_shared) AS shared_products"),
        )
        return materialize(
            with_row_index(self.listings.bounding(shelves), ["first_listing"], "shelf")
        )

    @cached_property
    def layout(self) -> ShelfLayout | None:
        """The shelves as arrays for use on executors, or None if too large to broadcast."""
        if not self.shelves.is_small:
            return None
        shelves = self.shelves.fetch().sort_by("shelf")
        classes, subclasses = (shelves[level].unique().sort() for level in SHELF)
        return ShelfLayout(
            bounds=np.append(shelves["first_listing"].to_numpy(), self.listings.rows),
            classes=classes,
            class_of=pc.index_in(shelves["class"], classes).to_numpy(),
            subclasses=subclasses,
            subclass_of=pc.index_in(shelves["subclass"], subclasses).to_numpy(),
        )

    def describe(self, df: DataFrame, *columns: str) -> DataFrame:
        """Enrich `df` with `columns` from `listings` or `shelves`, looked up by `listing`."""
        output_cols = [*df.columns, *columns]
        if (
            not self.is_small
            and self.layout
            and set(columns) & set(self.shelves.frame.columns)
        ):
            if remaining_cols := [
                name for name in columns if name not in self.shelves.frame.columns
            ]:
                df = self.describe(df, *remaining_cols)
            # Shelves are ID ranges, so derive the shelf from the listing ID to avoid a shuffle.
            with_shelf = df.withColumn("shelf", self._shelf_of("listing"))
            return skew_safe_join(with_shelf, self.shelves, ["shelf"]).select(
                output_cols
            )
        listing_cols = [name for name in columns if name in self.listings.frame.columns]
        shelf_cols = [name for name in columns if name not in listing_cols]
        lookup_cols = dict.fromkeys(
            listing_cols + SHELF if shelf_cols else listing_cols
        )
        enriched = skew_safe_join(
            df, self.listings.select("listing", *lookup_cols), ["listing"]
        )
        if shelf_cols:
            enriched = skew_safe_join(
                enriched, self.shelves.select(*SHELF, *shelf_cols), SHELF
            )
        return enriched.select(output_cols)

    def _shelf_of(self, listing_col: str) -> Column:
        get_layout = broadcast_value(self.listings.frame.sparkSession, self.layout)

        @arrow_udf("bigint")
        def lookup_shelf(listings: pa.Array) -> pa.Array:
            return pa.array(get_layout().shelves_of(listings.to_numpy()))

        return lookup_shelf(listing_col)

    def describe_shelves(self, df: DataFrame, *columns: str) -> DataFrame:
        """Enrich `df` with `columns` from `shelves`, joined on `shelf`."""
        return skew_safe_join(df, self.shelves.select("shelf", *columns), ["shelf"])

    def with_every_shelf(self, df: DataFrame) -> DataFrame:
        """Explode each row into one row per shelf, for outputs that must cover every shelf."""
        num_shelves = self.shelves.rows
        return df.selectExpr(
            "*",
            f"explode(slice(sequence(0L, {num_shelves}), 1, {num_shelves})) AS shelf",
        )
