"""Tokenization, stop word removal and term statistics for review texts."""

from collections.abc import Collection

from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    coalesce,
    get,
    lit,
    log,
    lower,
    regexp_extract_all,
    sort_array,
    struct,
    transform,
    when,
)

from reviewloom.functions.binding import let

# Two or more Unicode letters, numbers or underscores. Java's \w would miss accented words.
TOKEN_PATTERN = r"[\p{L}\p{N}_]{2,}"

# Adjustments to Spark's English stop words for the default list: words to exclude, and the
# fragments of tokenized contractions to add.
STOP_WORD_EXCLUSIONS = "cannot could ought would".split()
CONTRACTION_FRAGMENTS = (
    "ain aren couldn didn doesn hadn hasn haven isn ll ma mightn mustn needn re shan shouldn ve wasn weren "
    "won wouldn"
).split()


def english_stop_words() -> list[str]:
    """Return the default stop words for training. Requires an active SparkSession."""
    spark_stop_words = StopWordsRemover.loadDefaultStopWords("english")
    return sorted(
        set(spark_stop_words)
        .difference(STOP_WORD_EXCLUSIONS)
        .union(CONTRACTION_FRAGMENTS)
    )


def tokenize(text: Column | str) -> Column:
    """Split a text into lowercase tokens, preserving order. Return null for null text."""
    return regexp_extract_all(lower(text), lit(TOKEN_PATTERN), 0)


def is_not_stop_word(token: Column, stop_words: Collection[str]) -> Column:
    """Return true if ``token`` is not a stop word."""
    return ~token.isin(sorted(stop_words))


def remove_stop_words(tokens: Column | str, stop_words: Collection[str]) -> Column:
    """Remove stop words from ``tokens``, preserving order and duplicates."""
    return F.filter(tokens, lambda token: is_not_stop_word(token, stop_words))


def count_tokens(tokens: Column) -> Column:
    """Return one ``struct(term, n_uses)`` per distinct token, counting within the row to avoid a shuffle."""

    def run_length_encode(sorted_tokens: Column) -> Column:
        run_ends = array_compact(
            transform(
                sorted_tokens,
                lambda token, i: when(
                    ~token.eqNullSafe(get(sorted_tokens, i + 1)), i + 1
                ),
            )
        )
        return let(
            run_ends,
            lambda ends: transform(
                ends, lambda end, i: encode_run(sorted_tokens, get(ends, i - 1), end)
            ),
        )

    def encode_run(sorted_tokens: Column, start: Column, end: Column) -> Column:
        length = end - coalesce(start, lit(0))
        return struct(
            sorted_tokens[end - 1].alias("term"), length.cast("long").alias("n_uses")
        )

    return let(sort_array(tokens), run_length_encode)


def inverse_document_frequency(
    document_frequency: Column, n_documents: Column
) -> Column:
    """Compute the smoothed IDF, which is at least 1 even for a term that appears in every document."""
    return log((1 + n_documents) / (1 + document_frequency)) + 1
