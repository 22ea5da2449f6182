"""Helpers that avoid re-evaluating an expensive expression referenced multiple times."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import array, explode, transform


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once even if ``body`` references it inside a lambda."""
    return transform(array(value), body)[0]


def evaluate_once(value: Column) -> Column:
    """Wrap ``value`` as a top-level column that downstream filters reference instead of inlining its expression."""
    return explode(array(value))
