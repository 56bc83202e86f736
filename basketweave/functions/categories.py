"""Helpers for category paths, which list the class, the subclass and then any finer levels."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, get, lit

# Values that mark an unassigned category in category files.
PLACEHOLDERS = ("", "?")


def class_and_subclass(path: Column | str) -> list[Column]:
    """Extract the `class` and `subclass` columns from a path; missing levels are null."""
    return [get(path, 0).alias("class"), get(path, 1).alias("subclass")]


def is_valid_path(path: Column | str) -> Column:
    """Check whether a path has both a class and a subclass assigned. Never returns null."""
    has_placeholder = get(path, 0).isin(*PLACEHOLDERS) | get(path, 1).isin(
        *PLACEHOLDERS
    )
    return coalesce(~has_placeholder, lit(False))
