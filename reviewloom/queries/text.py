"""Text feature queries for the classifier: tokens, term counts, vocabulary and TF-IDF weights."""

from pyspark.sql import DataFrame, SparkSession

from reviewloom.functions.payloads import request_texts
from reviewloom.functions.text import remove_stop_words
from reviewloom.operators import profiling, terms
from reviewloom.operators.classifier import filter_labelled_reviews
from reviewloom.queries.inputs import load_review_texts
from reviewloom.sources.tables import filter_latest_version, read_stop_words, read_table


def _load_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_review_texts(spark, data_dir).select("review_id", "text")


def _load_stored_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    return filter_latest_version(
        read_table(spark, data_dir, "classifier_terms")
    ).select("term", "idf")


def tokenize_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize each review and add a ``terms`` column with stop words removed."""
    tokenized = terms.with_tokens(_load_documents(spark, data_dir))
    return tokenized.withColumn(
        "terms", remove_stop_words("tokens", read_stop_words(spark, data_dir))
    )


def term_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the occurrences of each term in each review."""
    return terms.term_counts(
        _load_documents(spark, data_dir), read_stop_words(spark, data_dir)
    )


def fit_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the vocabulary with each term's alphabetical index, document frequency, total count and IDF."""
    vocabulary = terms.fit_vocabulary(
        _load_documents(spark, data_dir), read_stop_words(spark, data_dir)
    )
    return terms.number_terms(vocabulary).select(
        "term", "term_no", "n_docs", "n_uses", "idf"
    )


def tfidf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute L2-normalized TF-IDF weights for each review."""
    return terms.tfidf(
        _load_documents(spark, data_dir), read_stop_words(spark, data_dir)
    )


def tfidf_stored_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each review's TF-IDF weights using the latest stored classifier's vocabulary and IDF values."""
    return terms.weigh_terms(
        _load_documents(spark, data_dir),
        terms.number_terms(_load_stored_vocabulary(spark, data_dir)),
    )


def category_top_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 terms per category by mean TF-IDF weight."""
    return terms.category_top_terms(
        load_review_texts(spark, data_dir), read_stop_words(spark, data_dir)
    )


def unknown_request_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find terms in text requests that are out of vocabulary for the latest stored classifier."""
    requests = (
        read_table(spark, data_dir, "text_requests")
        .distinct()
        .withColumn("texts", request_texts("payload"))
    )
    return terms.unknown_terms(
        requests,
        _load_stored_vocabulary(spark, data_dir),
        read_stop_words(spark, data_dir),
    )


def approximate_training_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct users, products and terms, per category and overall."""
    labelled = filter_labelled_reviews(load_review_texts(spark, data_dir))
    return profiling.approximate_training_size(
        labelled, read_stop_words(spark, data_dir)
    )
