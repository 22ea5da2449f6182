"""Parsing of raw review records: ten ``key: value`` lines, with fields identified by position rather than key."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    coalesce,
    get,
    instr,
    lit,
    replace,
    sha2,
    size,
    split,
    substr,
    substring_index,
    to_json,
    unhex,
    when,
)

# Zero-based line index of each review field within a record.
FIELD_LINES = {
    "product_id": 0,
    "title": 1,
    "user_id": 3,
    "helpfulness": 5,
    "score": 6,
    "text": 9,
}
REVIEW_FIELDS = tuple(FIELD_LINES)
LINES_PER_RECORD = 10
SEPARATOR = ": "


def normalize_line_endings(text: Column | str) -> Column:
    """Replace every CRLF in ``text`` with LF."""
    return replace(text, lit("\r\n"), lit("\n"))


def split_record_lines(record_text: Column | str) -> Column:
    """Split a record into lines on LF or CRLF."""
    return split(normalize_line_endings(record_text), "\n")


def extract_field_value(line: Column, truncate: bool = True) -> Column:
    """Extract the text after the first separator, stopping at the second one if ``truncate`` is set."""
    if truncate:
        return substring_index(substring_index(line, SEPARATOR, 2), SEPARATOR, -1)
    return substr(line, instr(line, SEPARATOR) + len(SEPARATOR))


def find_first_malformed_line(lines: Column) -> Column:
    """Return the index of the first field line without a separator, or null if there is none."""
    return coalesce(
        *(when(~get(lines, n).contains(SEPARATOR), n) for n in FIELD_LINES.values())
    )


def get_malformed_reason(lines: Column) -> Column:
    """Return the parse failure reason (``too_short`` or ``no_separator``), or null for a valid record."""
    too_short = size(lines) < LINES_PER_RECORD
    return when(too_short, "too_short").when(
        find_first_malformed_line(lines).isNotNull(), "no_separator"
    )


def fingerprint(*values: Column | str) -> Column:
    """Compute a 32-byte SHA-256 digest of string columns for use as a deduplication key."""
    return unhex(sha2(to_json(array(*values)), 256))
