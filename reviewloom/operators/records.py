"""Parse raw records into review fields. Parsing is a projection, with no shuffle and no Python UDFs."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, exists, get, size, struct, when

from reviewloom.functions.binding import evaluate_once
from reviewloom.functions.records import (
    FIELD_LINES,
    LINES_PER_RECORD,
    REVIEW_FIELDS,
    SEPARATOR,
    find_first_malformed_line,
    extract_field_value,
    get_malformed_reason,
    split_record_lines,
)

LINES_COL = "_lines"


def parse_reviews(records: DataFrame, truncate_values: bool = True) -> DataFrame:
    """Replace ``record_text`` with the six review fields, dropping malformed records.

    By default a value is truncated at its first ``": "``, so ``Update: it broke`` becomes ``Update``, for
    compatibility with existing curated tables. Pass ``truncate_values=False`` to keep full values.
    """
    valid_records = _with_lines(records).filter(
        get_malformed_reason(col(LINES_COL)).isNull()
    )
    return valid_records.withColumns(_field_columns(truncate_values)).drop(
        "record_text", LINES_COL
    )


def parse_untruncated_reviews(records: DataFrame) -> DataFrame:
    """Parse reviews with full values; ``would_be_cut`` flags those that the default parser would truncate."""
    has_separator = exists(
        array(*REVIEW_FIELDS), lambda value: value.contains(SEPARATOR)
    )
    return parse_reviews(records, truncate_values=False).withColumn(
        "would_be_cut", has_separator
    )


def parse_all_records(records: DataFrame) -> DataFrame:
    """Replace ``record_text`` with ``n_lines, malformed`` and the six review fields (null for malformed records)."""
    validated = _with_lines(records).withColumns(_diagnostic_columns())
    is_valid = col("reason").isNull()
    fields = (
        when(is_valid, value).alias(name)
        for name, value in _field_columns(truncate_values=True).items()
    )
    return validated.select(
        *records.drop("record_text").columns,
        "n_lines",
        (~is_valid).alias("malformed"),
        *fields,
    )


def find_malformed_records(records: DataFrame) -> DataFrame:
    """Return exactly the records that :func:`parse_reviews` drops, unchanged, plus ``n_lines, reason, bad_line``."""
    return (
        _with_lines(records)
        .withColumns(_diagnostic_columns())
        .filter(col("reason").isNotNull())
        .drop(LINES_COL)
    )


def validate_records(records: DataFrame, truncate_values: bool = True) -> DataFrame:
    """Parse and validate in a single scan, returning the six review fields and ``rejected`` for each record.

    A valid record has its fields and a null ``rejected``. A malformed record has null fields, and ``rejected``
    holds its row from :func:`find_malformed_records`.
    """
    validated = _with_lines(records).withColumns(_diagnostic_columns())
    is_valid = col("reason").isNull()
    return validated.select(
        *(
            when(is_valid, value).alias(name)
            for name, value in _field_columns(truncate_values).items()
        ),
        when(~is_valid, struct(*validated.drop(LINES_COL).columns)).alias("rejected"),
    )


def split_valid_and_malformed(validated: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split the output of :func:`validate_records` into parsed reviews and malformed records."""
    is_valid = col("rejected").isNull()
    return validated.filter(is_valid).select(*REVIEW_FIELDS), validated.filter(
        ~is_valid
    ).select("rejected.*")


def _with_lines(records: DataFrame) -> DataFrame:
    return records.withColumn(
        LINES_COL, evaluate_once(split_record_lines("record_text"))
    )


def _field_columns(truncate_values: bool) -> dict[str, Column]:
    return {
        name: extract_field_value(get(LINES_COL, i), truncate_values)
        for name, i in FIELD_LINES.items()
    }


def _diagnostic_columns() -> dict[str, Column]:
    lines = col(LINES_COL)
    return {
        "n_lines": size(lines),
        "reason": get_malformed_reason(lines),
        "bad_line": when(
            size(lines) >= LINES_PER_RECORD, find_first_malformed_line(lines)
        ),
    }
