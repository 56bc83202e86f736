"""Arithmetic on vectors kept as arrays of doubles. Arguments are column names or SQL."""

from pyspark.sql import Column
from pyspark.sql.functions import expr


def to_dense(indices: str, values: str, size: int) -> Column:
    """A vector of `size` from ascending indices and their values; all zeros if these are null."""
    zeros_before = f"array_repeat(0D, _index - nvl(get({indices}, _n - 1), -1) - 1)"
    stretches = f"transform({indices}, (_index, _n) -> concat({zeros_before}, array({values}[_n])))"
    padded = f"concat(nvl(flatten({stretches}), array()), array_repeat(0D, {size}))"
    return expr(f"slice({padded}, 1, {size})")


def l2_normalize(vector: str) -> Column:
    """The vector scaled to Euclidean length 1; a vector of zeros stays."""
    return expr(
        f"""aggregate({vector}, 0D, (_squares, x) -> _squares + x * x,
            _squares -> transform({vector}, x -> if(_squares > 0, x / sqrt(_squares), 0D)))"""
    )


def euclidean_distance(left: str, right: str) -> Column:
    """The Euclidean distance between two vectors."""
    differences = f"zip_with({left}, {right}, (a, b) -> a - b)"
    return expr(f"sqrt(aggregate({differences}, 0D, (total, x) -> total + x * x))")


def weighted_sum(vector: str, size: int, weight: str = "1D") -> Column:
    """The aggregate sum of short vectors, as `size` plain sums that combine before a shuffle."""
    return expr(
        f"array({', '.join(f'sum({weight} * {vector}[{i}])' for i in range(size))})"
    )


def hashed_vector(key: str, size: int, seed: int) -> Column:
    """A vector of numbers between -1 and 1 that look random but depend only on key and seed."""
    return expr(
        f"transform(sequence(1, {size}), i -> xxhash64({key}, i, {seed}) / pow(2, 63))"
    )
