"""Exact share thresholds using rational arithmetic. In floating point, 0.07 * 100 exceeds 7."""

import math
from fractions import Fraction

from pyspark.sql import Column
from pyspark.sql.functions import expr


def _to_fraction(share: float) -> Fraction:
    return Fraction(share).limit_denominator(10**12)


def min_count(share: float, total: int) -> int:
    """Return the smallest positive count that is at least `share` of `total`."""
    return max(1, math.ceil(_to_fraction(share) * total))


def meets_min_share(count_col: str, share: float, total_col: str) -> Column:
    """Check whether `count_col` is at least `share` of `total_col`."""
    numerator, denominator = _to_fraction(share).as_integer_ratio()
    sql_type = "bigint" if denominator <= 1000 else "decimal(20, 0)"
    scaled_count = f"CAST(`{count_col}` AS {sql_type}) * {denominator}"
    return expr(f"{scaled_count} >= CAST(`{total_col}` AS {sql_type}) * {numerator}")
