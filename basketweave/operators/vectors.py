"""Subclass feature vectors for baskets and customers.

Customer vectors are stored as rows (customer_id, subclass, value); a missing row means 0.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_list, desc, expr, lit, posexplode, struct

from basketweave.functions.arrays import to_dense, l2_normalize
from basketweave.operators.catalog import Catalog
from basketweave.operators.joins import skew_safe_join
from basketweave.operators.ordering import with_row_index
from basketweave.operators.purchases import explode_listings, explode_purchases
from basketweave.runtime.staging import (
    NUMBER_BYTES,
    Measured,
    checkpointed,
    materialize,
)


def index_subclasses(counts: DataFrame) -> Measured:
    """Assign a vector index `idx` to (subclass, term_freq) rows, by descending frequency."""
    terms = materialize(counts)
    indexed = with_row_index(terms, [desc("term_freq"), "subclass"], "idx")
    other_cols = counts.drop("subclass").columns
    vocab = indexed.selectExpr("subclass", "int(idx) AS idx", *other_cols)
    return terms.bounding(vocab, added_bytes=NUMBER_BYTES)


def vocabulary(contents: DataFrame, catalog: Catalog) -> Measured:
    """Return (subclass, idx, term_freq) for the purchased subclasses."""
    by_subclass = explode_purchases(contents, catalog).groupBy("subclass")
    return index_subclasses(by_subclass.agg(F.sum("lines").alias("term_freq")))


def build_basket_vectors(contents: DataFrame, catalog: Catalog) -> DataFrame:
    """Return sparse subclass count vectors as (basket_id, customer_id, size, indices, counts)."""
    vocab = vocabulary(contents, catalog)
    keys = ["basket_id", "customer_id"]
    indexed_listings = skew_safe_join(catalog.listings.frame, vocab, ["subclass"])
    index_lookup = catalog.listings.bounding(
        indexed_listings.select("listing", "idx", "lines")
    )
    return (
        skew_safe_join(
            explode_listings(contents.repartition("basket_id")),
            index_lookup,
            ["listing"],
        )
        .groupBy(*keys, "idx")
        .agg(expr("int(sum(lines)) AS n"))
        .groupBy(keys)
        .agg(expr("sort_array(collect_list(struct(idx, n))) AS entries"))
        .selectExpr(
            *keys,
            f"{vocab.rows} AS size",
            "entries.idx AS indices",
            "entries.n AS counts",
        )
    )


def count_customer_purchases(purchases: DataFrame) -> DataFrame:
    """Return (customer_id, subclass, amount), where amount is the purchase count."""
    return purchases.groupBy("customer_id", "subclass").agg(
        F.sum("lines").alias("amount")
    )


@dataclass(frozen=True)
class Spending:
    """The distribution of each customer's purchases over subclasses.

    `packed` is checkpointed and has one row per customer: their `total`, and `entries` with one
    struct (subclass, amount, ...) per purchased subclass.
    """

    packed: DataFrame

    @classmethod
    def from_amounts(cls, amounts: DataFrame) -> "Spending":
        """Build from one row per customer and subclass, with `amount` > 0 and any extra columns."""
        entry = struct(amounts.drop("customer_id").columns)
        by_customer = amounts.repartition("customer_id").groupBy("customer_id")
        total = F.sum("amount").alias("total")
        return cls(
            checkpointed(by_customer.agg(collect_list(entry).alias("entries"), total))
        )

    @classmethod
    def from_purchases(cls, purchases: DataFrame) -> "Spending":
        """Build from purchases, which must have a non-null customer_id."""
        return cls.from_amounts(count_customer_purchases(purchases))

    @property
    def shares(self) -> DataFrame:
        """The exploded entries with customer_id, array index `place` and `share` of the total."""
        entries = self.packed.select("*", posexplode("entries").alias("place", "entry"))
        share = "entry.amount / total AS share"
        return entries.selectExpr("customer_id", "place", "entry.*", share)

    def mean_shares(self) -> Measured:
        """Return (subclass, buyers, customers, mean_share); non-buyers count with a share of 0."""
        sums = self.shares.groupBy("subclass").agg(
            expr("count(*) AS buyers"),
            expr("count_if(place = 0) AS first_entries"),
            expr("sum(share) AS shares"),
        )
        sums = materialize(sums, customers=F.sum("first_entries"))
        customer_count_sql = f"{sums.totals['customers'] or 1}L"
        mean_share = f"shares / {customer_count_sql} AS mean_share"
        return sums.select(
            "subclass", "buyers", f"{customer_count_sql} AS customers", mean_share
        )

    def with_mean_shares(self) -> DataFrame:
        """Return `shares` joined with the `mean_share` of each row's subclass."""
        means = self.mean_shares().select("subclass", "mean_share")
        return skew_safe_join(self.shares, means, ["subclass"])

    def relative(self) -> DataFrame:
        """Return (customer_id, subclass, purchases, share, weight); weight = share / mean_share."""
        weight = "share / mean_share AS weight"
        return self.with_mean_shares().selectExpr(
            "customer_id", "subclass", "amount AS purchases", "share", weight
        )

    def dense(self, vocab: Measured) -> DataFrame:
        """Return the `relative` weights as dense (customer_id, vector) rows, indexed by `vocab`."""
        vector = to_dense("entries.idx", "entries.x", vocab.rows).alias("vector")
        indexed_means = materialize(
            skew_safe_join(vocab.frame, self.mean_shares(), ["subclass"])
        )
        return self._placed_weights(indexed_means).select("customer_id", vector)

    def _placed_weights(self, indexed_means: Measured) -> DataFrame:
        entries = (
            "sort_array(collect_list(struct(int(idx) AS idx, share / mean_share AS x)))"
        )
        indexed_shares = skew_safe_join(
            self.shares, indexed_means, ["subclass"], is_stored=True
        )
        return indexed_shares.groupBy("customer_id").agg(expr(entries).alias("entries"))

    def unit_vectors(self) -> Measured:
        """Return the `relative` weights as sparse unit vectors (customer_id, indices, values).

        Indices are sorted ascending and are less than the dimension, `totals["size"]`.
        """
        means = self.mean_shares()
        vectors = (
            self._placed_weights(
                materialize(with_row_index(means, ["subclass"], "idx"))
            )
            .select("customer_id", "entries.idx", l2_normalize("entries.x"))
            .toDF("customer_id", "indices", "values")
        )
        return materialize(vectors, size=lit(means.rows))
