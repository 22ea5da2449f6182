"""Parsing of numeric review fields stored as strings."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, lit, struct, substring_index, when

VOTES_PATTERN = r"\A[0-9]{1,9}/[0-9]{1,9}\z"


def parse_score(score: Column) -> Column:
    """Cast a score to a 32-bit float, or return null if it cannot be parsed. ``NaN`` parses successfully."""
    return score.try_cast("float")


def finite_or_null(number: Column) -> Column:
    """Return ``number``, or null if it is infinite or NaN."""
    return when(F.abs(number) < math.inf, number)


def mean_rating(score: Column) -> Column:
    """Aggregate the parseable scores into their mean, returning 0 if there are none or the mean is not finite."""
    return coalesce(finite_or_null(avg(parse_score(score))), lit(0.0))


def helpfulness_votes(helpfulness: Column) -> Column:
    """Parse e.g. ``2/3`` into ``struct(helpful, total)``. Return null unless both are counts and helpful <= total."""
    helpful = substring_index(helpfulness, "/", 1).try_cast("long")
    total = substring_index(helpfulness, "/", -1).try_cast("long")
    is_valid = helpfulness.rlike(VOTES_PATTERN) & (helpful <= total)
    return when(is_valid, struct(helpful.alias("helpful"), total.alias("total")))
