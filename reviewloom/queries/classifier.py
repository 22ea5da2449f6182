"""Queries for training the classifier on the review table, and for applying and evaluating stored models."""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from reviewloom.operators import classifier, classifier_audit
from reviewloom.operators.classifier import Classifier
from reviewloom.queries.inputs import load_review_texts, load_stored_classifier
from reviewloom.runtime.session import checkpoint, map_concurrently, new_work_folder
from reviewloom.runtime.sizing import collect_at_most
from reviewloom.sources.model_store import (
    CLASSIFIER,
    MAX_VERSIONS,
    Lineage,
    ModelStore,
    StoredModel,
)
from reviewloom.sources.tables import read_stop_words, read_table

FIT_RECORD_SCHEMA = (
    "family string, c double, max_iter int, n_rows bigint, n_terms bigint, n_labels bigint, "
    "n_iterations int, converged boolean, objective double"
)


def _store(
    spark: SparkSession,
    store_folder: str | None,
    model: Classifier,
    **metrics: DataFrame
) -> StoredModel:
    """Save the model under a new run ID and reload it from the store."""
    store = ModelStore(spark, store_folder or new_work_folder(spark, "models"))
    run_id = uuid.uuid4().hex
    store.save(
        CLASSIFIER, Lineage(run_id), model.tables() | metrics, fit=model.fit_notes()
    )
    return store.load(CLASSIFIER, run_id)


def _predict_labels(reviews: DataFrame, model: Classifier) -> DataFrame:
    return classifier.predict_category(
        reviews.select("review_id", "cat1", "text"), model
    )


def fit_logistic(
    spark: SparkSession, data_dir: str, store_folder: str | None = None
) -> DataFrame:
    """Fit the classifier on labelled reviews, save it, and predict labels for all texts with the reloaded model."""
    reviews = load_review_texts(spark, data_dir)
    model = classifier.fit_classifier(reviews, read_stop_words(spark, data_dir))
    stored_model = _store(spark, store_folder, model)
    return _predict_labels(reviews, Classifier.from_tables(**stored_model.tables)).drop(
        "probabilities"
    )


def record_classifier_fit(
    spark: SparkSession, data_dir: str, store_folder: str | None = None
) -> DataFrame:
    """Fit and save the classifier, and return its stored training summary (empty with fewer than two labels)."""
    model = classifier.fit_classifier(
        load_review_texts(spark, data_dir),
        read_stop_words(spark, data_dir),
        score_rows=True,
    )
    metrics = classifier_audit.classification_metrics(
        model.training_scores, model.labels
    )
    stored_model = _store(spark, store_folder, model, metrics=metrics)
    schema = StructType.fromDDL(FIT_RECORD_SCHEMA)
    summary_cols = (
        lit(stored_model.fit.get(field.name)).cast(field.dataType).alias(field.name)
        for field in schema
    )
    return (
        stored_model.tables["metrics"]
        .select(*summary_cols, "log_loss", "accuracy")
        .filter(col("n_labels") >= 2)
    )


def classifier_holdout(
    spark: SparkSession, data_dir: str, store_folder: str | None = None
) -> DataFrame:
    """Fit on 80% of the labelled reviews and predict on the rest, saving the test metrics with the model."""
    train_df, test_df = classifier_audit.split_holdout(
        load_review_texts(spark, data_dir)
    )
    model = classifier.fit_classifier(train_df, read_stop_words(spark, data_dir))
    predictions = checkpoint(_predict_labels(test_df, model))
    metrics = classifier_audit.classification_metrics(predictions, model.labels)
    _store(spark, store_folder, model, test_metrics=metrics)
    return predictions.drop("probabilities")


def tune_classifier_penalty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare holdout accuracy and log loss under default, stronger and weaker regularization."""
    return classifier_audit.tune_penalty(
        load_review_texts(spark, data_dir), read_stop_words(spark, data_dir)
    )


def predict_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a category for every review with non-null text using the latest stored classifier."""
    texts = load_review_texts(spark, data_dir).select("review_id", "text")
    return classifier.predict_category(
        texts, load_stored_classifier(spark, data_dir)
    ).drop("probabilities")


def _score_labelled_reviews(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, tuple[str, ...]]:
    model = load_stored_classifier(spark, data_dir)
    labelled_reviews = classifier.filter_labelled_reviews(
        load_review_texts(spark, data_dir)
    ).select("cat1", "text")
    return classifier.predict_category(labelled_reviews, model), model.labels


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the stored classifier's confusion matrix, as counts and normalized by true label."""
    predictions, _ = _score_labelled_reviews(spark, data_dir)
    return classifier_audit.confusion_matrix(predictions)


def classification_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the stored classifier's accuracy, weighted precision, recall and F1, and log loss."""
    return classifier_audit.classification_metrics(
        *_score_labelled_reviews(spark, data_dir)
    )


def pairwise_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the stored classifier's one-vs-one ROC AUC for each pair of categories."""
    return classifier_audit.pairwise_roc_auc(*_score_labelled_reviews(spark, data_dir))


def product_category_votes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each product's category by soft voting over its reviews, and compare it with the assigned label."""
    model = load_stored_classifier(spark, data_dir)
    reviews = (
        load_review_texts(spark, data_dir)
        .filter(col("product_id").isNotNull())
        .select("product_id", "cat1", "text")
    )
    return classifier_audit.product_category_votes(
        classifier.predict_category(reviews, model), model.labels
    )


def compare_classifier_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each stored classifier's accuracy and the number of predictions changed since the previous version."""
    version_ids = (
        read_table(spark, data_dir, "classifier_classes")
        .select("version_id")
        .distinct()
    )
    versions = [
        row.version_id
        for row in collect_at_most(version_ids, MAX_VERSIONS, "classifier versions")
    ]
    models = map_concurrently(
        spark,
        lambda version: load_stored_classifier(spark, data_dir, version),
        versions,
    )
    return classifier_audit.compare_versions(
        load_review_texts(spark, data_dir), dict(zip(versions, models))
    )
