"""The fitted recommender model. It holds product data only, with no per-customer state."""

import uuid
from collections.abc import Callable
from dataclasses import asdict, dataclass, replace
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, struct

from basketweave.kernels.cosine import ModelMatrix
from basketweave.operators.affinity import Associations, link_name, link_weight
from basketweave.operators.catalog import SHELF, Catalog
from basketweave.runtime.files import list_committed_folders, write_finished
from basketweave.runtime.parallel import run_concurrently
from basketweave.runtime.staging import Measured, get_broadcast_limit, materialize
from basketweave.settings import AffinityWeights, ModelSettings, Thresholds


@dataclass(frozen=True)
class Model:
    """A catalog with its association rules, product vectors (`links`) and mean subclass shares.

    `vocabulary` returns (subclass, idx, term_freq). It is lazy because serving does not need it.
    """

    catalog: Catalog
    associations: Associations
    links: Measured
    mean_shares: Measured
    settings: ModelSettings
    vocabulary: Callable[[], DataFrame]

    @property
    def weights(self) -> AffinityWeights:
        """The affinity weight of each link type."""
        return self.settings.weights

    def weighted(self, weights: AffinityWeights) -> "Model":
        """Return a copy of the model with the given weights. No refitting is needed."""
        return replace(self, settings=replace(self.settings, weights=weights))

    @cached_property
    def matrix(self) -> ModelMatrix | None:
        """The model as NumPy arrays for executors, or None if it is too large to broadcast."""
        spark = self.links.frame.sparkSession
        layout = self.catalog.layout
        if layout is None or not (self.links.is_small and self.mean_shares.is_small):
            return None
        shape = (len(layout.subclass_of), len(layout.subclasses))
        if 8 * shape[0] * shape[1] > get_broadcast_limit(spark):
            return None

        def get_subclass_indices(subclasses: pa.ChunkedArray) -> np.ndarray:
            return pc.index_in(subclasses, layout.subclasses).to_numpy()

        links, means = run_concurrently(spark, self.links.fetch, self.mean_shares.fetch)
        matrix = ModelMatrix(layout, np.zeros(shape[1]), np.zeros(shape, np.int8))
        matrix.links[
            links["shelf"].to_numpy(), get_subclass_indices(links["source"])
        ] = links["link"]
        matrix.mean_share[get_subclass_indices(means["subclass"])] = means["mean_share"]
        return matrix

    def save(self, model_dir: str) -> None:
        """Write the model as Parquet tables to a new version under `model_dir`.

        The settings table is written last as a commit marker, so a partial write is never loaded.
        """
        spark = self.links.frame.sparkSession
        version_dir = f"{model_dir}/{len(_list_saved_versions(spark, model_dir)) + 1:06d}-{uuid.uuid4().hex}"
        vectors = self.catalog.describe_shelves(self.links.frame, *SHELF).withColumns(
            {"reason": link_name(), "affinity": link_weight(self.weights)}
        )
        tables = {
            "products": self.catalog.listings.frame,
            "vocabulary": self.vocabulary().join(self.associations.sold, "subclass"),
            "rules": self.associations.rules.frame,
            "product_vectors": vectors,
            "mean_shares": self.mean_shares.frame,
        }
        writes = (
            partial(write_finished, tables[name], f"{version_dir}/{name}")
            for name in tables
        )
        run_concurrently(spark, *writes)
        settings_cols = [
            struct(*(lit(float(values[name])).alias(name) for name in values)).alias(
                group
            )
            for group, values in asdict(self.settings).items()
        ]
        write_finished(
            spark.range(1, numPartitions=1).select(settings_cols),
            f"{version_dir}/settings",
        )

    @staticmethod
    def is_saved(spark: SparkSession, model_dir: str) -> bool:
        """Return whether `model_dir` contains a committed model version."""
        return bool(_list_saved_versions(spark, model_dir))

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> "Model":
        """Load the latest version in `model_dir` without refitting or reading any baskets."""
        versions = _list_saved_versions(spark, model_dir)
        if not versions:
            raise FileNotFoundError(f"No complete model in {model_dir}")

        def read_table(name: str) -> DataFrame:
            return spark.read.parquet(f"{model_dir}/{versions[-1]}/{name}")

        def read_settings() -> ModelSettings:
            *thresholds, weights = (
                group.asDict() for group in read_table("settings").first()
            )
            return ModelSettings(
                *(Thresholds(**values) for values in thresholds),
                AffinityWeights(**weights),
            )

        vocabulary = read_table("vocabulary")
        return cls(
            *run_concurrently(
                spark,
                lambda: Catalog(read_table("products")),
                lambda: Associations(
                    vocabulary["subclass", "baskets"], materialize(read_table("rules"))
                ),
                lambda: materialize(
                    read_table("product_vectors").select("shelf", "source", "link")
                ),
                lambda: materialize(read_table("mean_shares")),
                read_settings,
            ),
            lambda: vocabulary.drop("baskets"),
        )


def _list_saved_versions(spark: SparkSession, model_dir: str) -> list[str]:
    return list_committed_folders(spark, model_dir, last_table="settings")
