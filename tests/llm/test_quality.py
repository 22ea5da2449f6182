from unittest.mock import patch

import numpy as np
from pyspark.sql.functions import col

from reviewloom.llm import quality, queries
from reviewloom.llm.quality import (
    ABSTAIN,
    GOOD,
    LabelModel,
    fit_quality_model,
    filter_by_quality,
)
from reviewloom.llm.tables import read_table
from tests.helpers import assert_rows, collect_rows, sample_dir
from tests.llm.corpora import documents, generate_prose, read_sample_rows


def generate_corrupted_prose(seed: int) -> str:
    """Generate prose with one of four kinds of corruption, selected by the seed."""
    words = generate_prose(seed, 120).split()
    variants = (
        " ".join(f"{word}#%" for word in words),
        " ".join(f"{word.upper()}!!!" for word in words),
        " ".join(word for word in words[:3] for _ in range(50)),
        " > ".join(words),
    )
    return variants[seed % len(variants)]


def test_label_model_recovers_accuracies_without_labels():
    rng = np.random.default_rng(0)
    accuracies = np.array(
        [[0.9, 0.95], [0.6, 0.99], [0.8, 0.7], [0.7, 0.9], [0.55, 0.55]]
    )
    y_true = (rng.random(60_000) < 0.75).astype(int)
    is_correct = rng.random((len(y_true), 5)) < accuracies.T[y_true]
    votes = np.where(
        rng.random(is_correct.shape) < 0.2,
        ABSTAIN,
        np.where(is_correct, y_true[:, None], 1 - y_true[:, None]),
    )

    model = LabelModel.fit(*np.unique(votes, axis=0, return_counts=True))
    np.testing.assert_allclose(model.accuracies, accuracies, atol=0.02)
    np.testing.assert_allclose(model.class_shares, [0.25, 0.75], atol=0.01)
    majority_vote = 2 * (votes == GOOD).sum(axis=1) >= (votes != ABSTAIN).sum(axis=1)
    assert np.mean((model.posterior(votes) > 0.5) == y_true) > np.mean(
        majority_vote == y_true
    )


def test_accuracy_on_held_out_documents(spark):
    docs, labels = (
        read_table(spark, sample_dir("sf0.01"), name)
        for name in ("documents", "labels")
    )
    model = fit_quality_model(
        docs.join(labels, "doc_id", "left_anti"), max_training_rows=500
    )
    predictions = np.array(
        collect_rows(
            docs.join(labels, "doc_id").select(
                "quality", model.score(col("text")) >= 0.5
            )
        )
    )
    assert predictions[predictions[:, 0] == 1, 1].mean() >= 0.99
    assert predictions[predictions[:, 0] == 0, 1].mean() <= 0.05


def test_feature_limit_caps_training_sample_but_all_documents_are_scored(spark):
    docs = documents(spark, [(n, generate_prose(n, 2000)) for n in range(40)])
    with patch.object(quality, "_fit_scorer", wraps=quality._fit_scorer) as fit_spy:
        model = fit_quality_model(docs, max_training_features=10_000)
    feature_counts = [len(buckets) for buckets in fit_spy.call_args.args[0]["buckets"]]
    assert 10_000 - 2 * max(feature_counts) < sum(feature_counts) <= 10_000
    assert docs.filter(model.score(col("text")) >= 0.5).count() == 40


def test_filter_preserves_schema_and_duplicates_on_edge_case_rows(spark):
    clean = [
        *((n, generate_prose(n, 5 + 4 * n)) for n in range(80)),
        (None, generate_prose(90, 50)),
        (91, generate_prose(91, 60_000)),
    ]
    clean += [
        clean[3],
        (92, "Short."),
        (93, "日本語のテキストです。これは普通の文です。"),
    ]
    low_quality = [
        *((100 + n, generate_corrupted_prose(n)) for n in range(24)),
        (200, None),
        (201, ""),
        (202, " \n"),
    ]
    docs = documents(spark, clean + low_quality)
    filtered = filter_by_quality(docs)
    assert filtered.schema == docs.schema
    assert_rows(filtered.select("doc_id", "text"), clean)


def test_filter_keeps_all_documents_in_clean_corpus(spark):
    for n_docs in (1, 200):
        assert (
            filter_by_quality(
                documents(spark, [(n, generate_prose(n, 1 + n)) for n in range(n_docs)])
            ).count()
            == n_docs
        )


def test_mostly_low_quality_corpus_does_not_invert_labels(spark):
    rows = [
        *((n, generate_prose(n, 100)) for n in range(20)),
        *((n, generate_corrupted_prose(n)) for n in range(20, 220)),
    ]
    assert_rows(
        filter_by_quality(documents(spark, rows)).select("doc_id", "text"), rows[:20]
    )


def test_empty_table_and_empty_texts(spark):
    assert filter_by_quality(documents(spark, [])).isEmpty()
    assert filter_by_quality(documents(spark, [(1, None), (2, "")])).isEmpty()


def test_report_scores_every_document(spark):
    predictions = {
        row.doc_id: row.kept
        for row in queries.quality_scores(spark, sample_dir("sf0.01")).collect()
    }
    assert sorted(predictions) == sorted(
        doc_id for (doc_id,) in read_sample_rows("documents", "doc_id", scale="sf0.01")
    )
    labels = read_sample_rows("labels", "doc_id", "quality", scale="sf0.01")
    assert np.mean([predictions[doc_id] == label for doc_id, label in labels]) >= 0.98
