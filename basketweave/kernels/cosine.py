"""Cosine similarity between a batch of customers and all shelves, as one matrix product."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from basketweave.kernels.batches import (
    flatten_lists,
    list_row_indices,
    row_slices,
    to_matrix,
    normalize_rows,
)


@dataclass(frozen=True)
class ShelfLayout:
    """Shelves as arrays, with classes and subclasses encoded as indices into their sorted names.

    `bounds` holds each shelf's first listing, followed by the total number of listings.
    """

    bounds: np.ndarray
    classes: pa.Array
    class_of: np.ndarray
    subclasses: pa.Array
    subclass_of: np.ndarray

    def shelves_of(self, listings: np.ndarray) -> np.ndarray:
        """Return the shelf index of each listing."""
        return np.searchsorted(self.bounds, listings, "right") - 1

    def categories(self, level: str) -> tuple[pa.Array, np.ndarray]:
        """Return the names at `level` ('class' or 'subclass') and each shelf's index into them."""
        if level == "class":
            return self.classes, self.class_of
        return self.subclasses, self.subclass_of


@dataclass(frozen=True)
class ModelMatrix:
    """A model as arrays: `mean_share` by subclass, `links` by shelf and subclass (0 for none)."""

    layout: ShelfLayout
    mean_share: np.ndarray
    links: np.ndarray

    def shelf_vectors(self, link_weights: tuple[float, ...]) -> np.ndarray:
        """Return one L2-normalized column per shelf, or NaN if all its link weights are zero."""
        weights = np.array([0.0, *link_weights])
        vectors = np.empty(self.links.shape)
        for span in row_slices(*self.links.shape):
            normalized = normalize_rows(weights[self.links[span]])
            vectors[span] = np.where(
                normalized.any(axis=1, keepdims=True), normalized, np.nan
            )
        return vectors.T

    def customer_vectors(
        self, listings: pa.ListArray, amounts: pa.ListArray
    ) -> np.ndarray:
        """Return one L2-normalized row per customer.

        Customers with no purchases covered by the model get a zero vector.
        """
        subclasses = self.layout.subclass_of[
            self.layout.shelves_of(flatten_lists(listings))
        ]
        shape = (len(listings), len(self.mean_share))
        spend = to_matrix(
            list_row_indices(listings), subclasses, flatten_lists(amounts), shape
        )
        return normalize_rows(
            spend / np.where(self.mean_share > 0, self.mean_share, np.inf)
        )


def cosine_similarities(
    customer_vectors: np.ndarray, shelf_vectors: np.ndarray
) -> np.ndarray:
    """Return the customer-by-shelf similarity matrix, capped at 1 to handle rounding errors."""
    return np.minimum(customer_vectors @ shelf_vectors, 1.0)
