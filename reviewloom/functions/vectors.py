"""Arithmetic on ``array<double>`` columns."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_position,
    lit,
    sqrt,
    transform,
    try_divide,
    when,
    zip_with,
)

from reviewloom.functions.binding import let

# A vector is treated as constant if its norm after centering is at most this fraction of its original norm.
CONSTANT_TOLERANCE = 1e-9


def total(vector: Column) -> Column:
    """Sum the elements of a vector."""
    return aggregate(vector, lit(0.0), lambda acc, x: acc + x)


def dot(left: Column, right: Column) -> Column:
    """Return the dot product, or null if either vector is null."""
    return total(zip_with(left, right, lambda a, b: a * b))


def norm(vector: Column) -> Column:
    """Return the Euclidean (L2) norm."""
    return sqrt(aggregate(vector, lit(0.0), lambda acc, x: acc + x * x))


def scale_vector(vector: Column, factor: Column) -> Column:
    """Multiply every element of ``vector`` by ``factor``."""
    return let(factor, lambda scale: transform(vector, lambda x: x * scale))


def standardize(vector: Column) -> Column:
    """Center ``vector`` and scale it to unit norm, or return null if it is constant.

    The Pearson correlation of two vectors is the dot product of their standardized forms.
    """
    mean = try_divide(total(vector), F.size(vector))
    centered = let(mean, lambda mean_value: transform(vector, lambda x: x - mean_value))

    def normalize(deviations: Column) -> Column:
        l2_norm = norm(deviations)
        return when(
            l2_norm > CONSTANT_TOLERANCE * norm(vector),
            scale_vector(deviations, 1 / l2_norm),
        )

    return let(centered, normalize)


def vector_sum(vector: Column, size: int, weight: Column | float = 1.0) -> Column:
    """Aggregate vectors of ``size`` elements into their weighted element-wise sum."""
    return array(*(F.sum(vector[i] * weight) for i in range(size))).cast(
        "array<double>"
    )


def argmax(vector: Column) -> Column:
    """Return the zero-based index of the first maximum, or null for a null or empty vector."""
    return (array_position(vector, array_max(vector)) - 1).cast("int")
