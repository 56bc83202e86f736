"""Exactly-once counting of uploaded baskets across runs."""

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame

from basketweave.sources.stored import AppendTable, CountTable


class CountedBaskets:
    """Tracks the basket IDs included in a count table, grouped by load.

    A load can be ingested in multiple batches. A batch's IDs are written first but take effect only
    once its counts are committed, so a failure in between neither drops nor double-counts a basket.
    """

    def __init__(self, counts: CountTable, folder: str) -> None:
        self.counts = counts
        self.ids = AppendTable(counts.spark, folder, "basket_id bigint")

    def loads(self) -> list[str]:
        """Return the loads with at least one committed batch, in sorted order."""
        return sorted({label.rpartition("_")[0] for label in self.counts.labels()})

    def uncounted(
        self, df: DataFrame, load_filter: Callable[[str], bool] = bool
    ) -> DataFrame:
        """Drop rows whose basket_id was already counted in a load matching `load_filter`."""
        batch_labels = {
            label
            for label in self.counts.labels()
            if load_filter(label.rpartition("_")[0])
        }
        return df.join(
            self.ids.read(batch_labels.__contains__), "basket_id", "left_anti"
        )

    def stage(self, load: str, basket_ids: DataFrame) -> str:
        """Write the IDs for a new batch of `load` and return the commit label for its counts."""
        label = f"{load}_{uuid.uuid4().hex}"
        self.ids.append(label, basket_ids)
        return label
