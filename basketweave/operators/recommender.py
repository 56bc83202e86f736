"""Fit a model to baskets and recommend products that customers have not yet purchased."""

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame

from basketweave.operators.affinity import Associations, find_links, mine_associations
from basketweave.operators.catalog import Catalog
from basketweave.operators.history import History
from basketweave.operators.lists import collect_recommendation_lists
from basketweave.operators.model import Model
from basketweave.operators.purchases import build_basket_contents, checkpoint_contents
from basketweave.operators.serving import (
    RecommendationRequest,
    StoreRanges,
    generate_recommendations,
)
from basketweave.operators.similarity import compute_shelf_similarities
from basketweave.operators.vectors import vocabulary
from basketweave.runtime.parallel import run_concurrently
from basketweave.runtime.staging import Measured
from basketweave.settings import AffinityWeights, ListLimits, ModelSettings


@dataclass(frozen=True)
class Recommender:
    """A model paired with the purchase history of the customers to serve.

    `fit` builds both from the same baskets. To serve other customers from a saved model, pair
    `Model.load` with their `History`.
    """

    model: Model
    history: History

    @classmethod
    def fit(
        cls,
        baskets: DataFrame,
        catalog: Catalog,
        settings: ModelSettings = ModelSettings(),
    ) -> "Recommender":
        """Fit to (basket_id, customer_id, groceries). Anonymous baskets only affect the rules."""
        contents = build_basket_contents(baskets, catalog, ["customer_id"])
        return cls.fit_contents(
            checkpoint_contents(contents, catalog), catalog, settings
        )

    @classmethod
    def fit_contents(
        cls,
        contents: DataFrame,
        catalog: Catalog,
        settings: ModelSettings = ModelSettings(),
        weight: Column | None = None,
    ) -> "Recommender":
        """Fit to materialized contents. The per-basket `weight` only affects customer vectors."""

        def fit_associations() -> tuple[Associations, Measured]:
            associations = mine_associations(contents, catalog, settings)
            return associations, find_links(catalog, associations)

        def build_history() -> tuple[History, Measured]:
            history = History.from_contents(contents, catalog, weight)
            return history, history.mean_shares()

        def count_terms() -> DataFrame:
            return vocabulary(contents, catalog).frame

        (associations, links), (history, means) = run_concurrently(
            contents.sparkSession, fit_associations, build_history
        )
        return cls(
            Model(catalog, associations, links, means, settings, count_terms), history
        )

    def for_customers(self, customers: DataFrame) -> "Recommender":
        """Return a recommender restricted to the given customers."""
        return replace(self, history=self.history.only(customers))

    def similarities(self) -> DataFrame:
        """Return (customer_id, shelf, similarity) for every customer and shelf."""
        return compute_shelf_similarities(self.history, self.model)

    def recommend(
        self, limits: ListLimits = ListLimits(), stores: StoreRanges | None = None
    ) -> DataFrame:
        """Return (customer_id, rank, product, class, subclass, similarity), most similar first.

        If `stores` is given, only its customers get recommendations and the output includes
        store_id. Products unavailable at a customer's store are skipped and do not occupy a rank.
        """
        return self.recommend_each([self.model.weights], limits, stores).drop(
            "weighting"
        )

    def recommend_nested(self, limits: ListLimits = ListLimits()) -> DataFrame:
        """Collect `recommend` output into one list per customer, empty if no candidates remain."""
        return collect_recommendation_lists(
            self.recommend(limits), self.history.customers
        )

    def recommend_each(
        self,
        weightings: Sequence[AffinityWeights],
        limits: ListLimits = ListLimits(),
        stores: StoreRanges | None = None,
    ) -> DataFrame:
        """Recommend for several sets of affinity weights at once, indexed from 0 in `weighting`."""
        return generate_recommendations(
            self.model, self.history, RecommendationRequest(weightings, limits, stores)
        )
