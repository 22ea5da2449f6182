"""Category path parsing and label normalization."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    get,
    lit,
    lower,
    regexp_replace,
    replace,
    split,
    trim,
)

# Normalized top-level categories included in the curated table. The double space comes from normalizing " & ".
ALLOWED_CATEGORIES = (
    "baby products",
    "beauty",
    "grocery  gourmet food",
    "pet supplies",
)
CATEGORY_LEVELS = ("cat1", "cat2", "cat3")
LEVEL_SEPARATOR = ", "
MISSING_LEVEL = "Unknown"


def split_category_path(
    path: Column | str, depth: int = 3, fill_value: str = MISSING_LEVEL
) -> list[Column]:
    """Split the first ``depth`` levels of a path into columns ``cat1``, ``cat2``, ..., padded with ``fill_value``."""
    levels = split(path, LEVEL_SEPARATOR)
    return [
        coalesce(get(levels, i), lit(fill_value)).alias(f"cat{i + 1}")
        for i in range(depth)
    ]


def normalize_label(label: Column | str) -> Column:
    """Normalize a label to lowercase ASCII letters and spaces.

    All other characters become spaces. Runs of spaces are halved, not collapsed, so
    ``Grocery & Gourmet Food`` keeps a double space; stored models and the category filter depend on this.
    """
    letters = lower(regexp_replace(label, "[^a-zA-Z]", " "))
    return trim(replace(letters, lit("  "), lit(" ")))
