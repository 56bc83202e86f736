"""Scoring kernels that return only the top-k entries of each matrix row."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from basketweave.kernels.batches import (
    top_k_columns,
    flatten_lists,
    quantize_scores,
    encode_members,
    list_row_indices,
    row_slices,
    to_lists,
    to_matrix,
)


def top_unpurchased_subclasses(
    subclasses: pa.ListArray,
    amounts: pa.ListArray,
    names: pa.Array,
    propagation: np.ndarray,
    k: int,
) -> pa.ListArray:
    """Return each customer's top `k` unpurchased subclasses as (subclass, score) structs.

    Scores are the customer's spend shares over `names` multiplied by the `propagation` matrix.
    """

    def rank_slice(subclasses: pa.ListArray, amounts: pa.ListArray) -> pa.ListArray:
        # Subclasses outside the graph map to an extra column that the random walk ignores.
        codes = (
            pc.index_in(subclasses.flatten(), names).fill_null(len(names)).to_numpy()
        )
        shape = (len(subclasses), len(names) + 1)
        spend = to_matrix(
            list_row_indices(subclasses), codes, flatten_lists(amounts), shape
        )
        shares = spend[:, :-1] / spend.sum(axis=1, keepdims=True)
        scores = shares @ propagation
        is_candidate = (shares == 0) & (scores > 0)
        rows, columns = top_k_columns(
            np.where(is_candidate, quantize_scores(scores), -np.inf), k
        )
        return to_lists(
            rows, len(shares), subclass=names.take(columns), score=scores[rows, columns]
        )

    spans = row_slices(len(subclasses), len(names))
    return pa.concat_arrays(
        [rank_slice(subclasses[span], amounts[span]) for span in spans]
    )


def top_unpurchased_items(
    user_factors: pa.ListArray,
    purchased: pa.ListArray,
    items: pa.Array,
    item_factors: np.ndarray,
    k: int,
) -> pa.ListArray:
    """Return each customer's top `k` unpurchased (item, score) structs, using latent factors."""

    def rank_slice(user_factors: pa.ListArray, purchased: pa.ListArray) -> pa.ListArray:
        scores = (
            flatten_lists(user_factors).reshape(len(user_factors), -1) @ item_factors.T
        )
        scores[encode_members(purchased, items)] = -np.inf
        rows, columns = top_k_columns(scores, k)
        return to_lists(
            rows, len(scores), item=items.take(columns), score=scores[rows, columns]
        )

    spans = row_slices(len(user_factors), len(item_factors))
    return pa.concat_arrays(
        [rank_slice(user_factors[span], purchased[span]) for span in spans]
    )


def nearest_in_block(block: pa.Table, k: int) -> pa.Table:
    """Find each customer's `k` nearest neighbours within a block of sparse unit vectors.

    Returns (customer_id, neighbour_id, similarity) rows with positive similarity.
    """
    ids, first_rows = np.unique(block["customer_id"].to_numpy(), return_index=True)
    block = block.take(first_rows)
    indices = block["indices"].combine_chunks()
    values = block["values"].combine_chunks()
    features, columns = np.unique(flatten_lists(indices), return_inverse=True)
    vectors = to_matrix(
        list_row_indices(indices),
        columns,
        flatten_lists(values),
        (len(ids), len(features)),
    )
    similarities = np.minimum(vectors @ vectors.T, 1.0)
    np.fill_diagonal(similarities, 0.0)
    rows, columns = top_k_columns(
        np.where(similarities > 0, quantize_scores(similarities), -np.inf), k
    )
    pairs = {"customer_id": ids[rows], "neighbour_id": ids[columns]}
    return pa.table({**pairs, "similarity": similarities[rows, columns]})
