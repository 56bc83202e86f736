"""Sort keys for floating-point scores."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, expr, lit

# Compare scores to nine decimal places so floating-point summation order cannot break ties.
SCORE_SCALE = 1_000_000_000


def quantize_score(score_col: str) -> Column:
    """Scale the score by `SCORE_SCALE` and round to the nearest integer."""
    return expr(f"floor(`{score_col}` * {SCORE_SCALE}D + 0.5D)")


def descending_score_key(score_col: str) -> Column:
    """Return an ascending sort key that orders non-negative scores highest first, nulls last."""
    return coalesce(-quantize_score(score_col), lit(1))
