"""Test classifier features, fitting and metrics against a dense Newton solver. All texts are synthetic."""

import math

import numpy as np
import pytest
from pyspark.errors import PythonException

from reviewloom.linalg import blocks, softmax
from reviewloom.linalg.lbfgs import minimize
from reviewloom.linalg.spaces import ArraySpace, NotConvergedError
from reviewloom.operators import term_lookup
from reviewloom.operators.classifier import Classifier, fit_classifier, predict_category
from reviewloom.queries import classifier
from reviewloom.runtime.session import session_settings
from reviewloom.runtime.sizing import MODEL_BUDGET_KEY, SOLVER_BUDGET_KEY
from reviewloom.sources.model_store import ModelStore
from reviewloom.sources.tables import read_stop_words
from tests.brute_force import DenseClassifier, assert_near_optimal
from tests.helpers import assert_rows, frame, collect_rows, run_sql

STOP_WORDS = ["the", "and", "for", "your", "do"]
EXAMPLES = [
    ("dog leash", "pets"),
    ("the dog and the nuts", "pets"),
    ("", "pets"),
    ("nuts NUTS cereal", "food"),
    ("cereal", "food"),
    ("cereal", "food"),
    ("serum for your dog", "skin"),
]


def make_examples_df(spark, examples):
    return frame(
        spark,
        [*examples, (None, "toys"), ("no label", None)],
        "text string, cat1 string",
    )


def objective_gap(model, reference: DenseClassifier) -> float:
    terms = sorted(collect_rows(model.terms))
    assert {term: idf for term, idf, _ in terms} == pytest.approx(reference.idf)
    weights = np.array([*(weights for _, _, weights in terms), model.intercepts])
    return reference.objective(weights) / reference.objective(reference.weights) - 1


def test_term_lookup_indexes_only_terms_in_batch(spark):
    lookup = term_lookup.TermLookup(
        spark.range(200_000).selectExpr("concat('word', id) AS term")
    )
    documents = frame(spark, [(["word7", "unseen", "word7"],)], "tokens array<string>")
    assert_rows(
        lookup.map(documents, lambda _, terms: terms.to_batches()[0], "term string"),
        [("word7",)],
    )


def test_large_model_prediction_packs_texts_compactly(spark, huge_models, monkeypatch):
    checkpointed = []
    checkpoint = term_lookup.checkpoint
    monkeypatch.setattr(
        term_lookup,
        "checkpoint",
        lambda shards: checkpointed.append(shards) or checkpoint(shards),
    )
    weights = frame(
        spark,
        [("dog", 1.0, [0.0, math.log(3)])],
        "term string, idf double, weights array<double>",
    )
    model = Classifier(weights, ("a", "b"), (0.0, 0.0))
    texts = ["the dog and the leash " * 10] * 500
    blank_texts = frame(spark, [(None,), ("",)], "text string")
    blank_expected = [(None, None), ("a", 0.5)]
    predictions = predict_category(
        frame(spark, zip(texts), "text string").union(blank_texts).coalesce(1), model
    )
    assert_rows(predictions.drop("probabilities"), [("b", 0.75)] * 500 + blank_expected)
    assert checkpointed[0].toArrow().nbytes < sum(map(len, texts)) / 10
    assert_rows(
        predict_category(blank_texts, model).drop("probabilities"), blank_expected
    )


def test_fit_converges_to_reference_optimum(spark, any_model_size, monkeypatch):
    monkeypatch.setattr(softmax, "HEAD_CELLS", 27)
    monkeypatch.setattr(blocks, "BLOCK_ENTRIES", 2)
    model = fit_classifier(make_examples_df(spark, EXAMPLES), STOP_WORDS)
    assert model.labels == ("food", "pets", "skin")
    assert (
        -1e-9
        < objective_gap(model, DenseClassifier(*zip(*EXAMPLES), STOP_WORDS))
        < 1e-6
    )


def test_gradients_too_large_to_collect_are_aggregated_in_spark(spark):
    with session_settings(spark, {MODEL_BUDGET_KEY: "200"}):
        model = fit_classifier(make_examples_df(spark, EXAMPLES), STOP_WORDS, c=20.0)
    assert (
        -1e-9
        < objective_gap(model, DenseClassifier(*zip(*EXAMPLES), STOP_WORDS, c=20.0))
        < 1e-5
    )


@pytest.mark.parametrize("n_examples", [3, 6], ids=["one label", "two labels"])
def test_fewer_than_three_labels(spark, n_examples):
    examples = EXAMPLES[:n_examples]
    texts = ["dog", "Cereal and nuts", "unseen words", ""]
    model = fit_classifier(make_examples_df(spark, examples), STOP_WORDS)
    predictions = predict_category(
        frame(spark, enumerate([*texts, None]), "id int, text string"), model
    )
    *actual, null_prediction = collect_rows(
        predictions.orderBy("id").select("prediction", "probability")
    )
    assert_near_optimal(
        actual, DenseClassifier(*zip(*examples), STOP_WORDS).probabilities(texts)
    )
    assert null_prediction == (None, None)


def test_empty_vocabulary_predicts_class_priors(spark):
    model = fit_classifier(
        make_examples_df(spark, [("the", "a"), ("", "b"), ("x", "b"), ("?", "c")]),
        STOP_WORDS,
    )
    predictions = predict_category(frame(spark, [("anything",)], "text string"), model)
    assert_rows(predictions, [("b", [0.25, 0.5, 0.25], 0.5)], 1e-3)


def test_rejects_weight_and_label_count_mismatch(spark):
    rows = [("dog", 1.0, [1.0]), ("cat", 1.0, [1.0] * 3)]
    terms = frame(spark, rows, "term string, idf double, weights array<double>")
    with pytest.raises(PythonException, match="the model is damaged"):
        predict_category(
            frame(spark, [("dog",)], "text string"),
            Classifier(terms, ("a", "b"), (0.0, 0.0)),
        ).collect()


def test_regularization_parameter_must_be_positive(spark):
    with pytest.raises(ValueError, match="c must be positive"):
        fit_classifier(make_examples_df(spark, EXAMPLES), STOP_WORDS, c=0.0)


def test_warns_when_max_iterations_reached(spark):
    with pytest.warns(RuntimeWarning, match="did not converge"):
        model = fit_classifier(
            make_examples_df(spark, EXAMPLES), STOP_WORDS, max_iterations=1
        )
    assert (model.record.n_iterations, model.record.converged) == (1, False)


@pytest.mark.parametrize(
    "evaluate",
    [
        lambda x: (math.nan, x),
        lambda x: (1.0, x * math.nan),
        lambda x: (math.inf, x),
        lambda x: (np.sum(x**2), -x),
    ],
    ids=["no value", "no gradient", "infinite value", "uphill"],
)
def test_minimize_raises_on_invalid_objective(evaluate):
    with pytest.raises(NotConvergedError):
        minimize(ArraySpace(), evaluate, np.ones((1, 3)), 100, 1e-8)


def test_fit_with_non_finite_loss_saves_nothing(spark, odd_dir, tmp_path, monkeypatch):
    monkeypatch.setattr(
        softmax, "_loss_and_gradient", lambda block, weights: (math.nan, weights)
    )
    with pytest.raises(NotConvergedError, match="not finite"):
        classifier.record_classifier_fit(spark, odd_dir, str(tmp_path))
    assert list(tmp_path.iterdir()) == []


def test_memory_estimate_includes_all_solver_state(spark, monkeypatch):
    def raise_on_join_strategy(*_):
        raise InterruptedError

    monkeypatch.setattr(blocks.JoinPasses, "over", raise_on_join_strategy)
    twenty_vector_budget = str(20 * 1000 * 4 * 8)
    with session_settings(
        spark, {SOLVER_BUDGET_KEY: twenty_vector_budget}
    ), pytest.raises(InterruptedError):
        softmax.fit_softmax(spark.range(0), 1000, 4, [1.0], 10, score_rows=False)


@pytest.mark.parametrize(
    ("n_examples", "family"), [(6, "binomial"), (7, "multinomial")]
)
def test_fit_summary_and_training_scores_match_model(spark, n_examples, family):
    texts, labels = zip(*EXAMPLES[:n_examples])
    model = fit_classifier(
        make_examples_df(spark, zip(texts, labels)), STOP_WORDS, c=2.0, score_rows=True
    )
    reference = DenseClassifier(texts, labels, STOP_WORDS, c=2.0)
    summary = model.record
    assert (summary.family, summary.c, summary.n_rows, summary.n_terms) == (
        family,
        2.0,
        n_examples,
        len(reference.idf),
    )
    assert summary.converged and summary.objective == pytest.approx(
        reference.objective(reference.weights)
    )
    rescored = predict_category(
        frame(spark, zip(labels, texts), "cat1 string, text string"), model
    )
    assert_rows(model.training_scores, collect_rows(rescored.drop("probability")))


class EdgeCaseReviews:
    def __init__(self, data_dir: str):
        self.texts = sorted(
            collect_rows(
                run_sql(
                    data_dir,
                    "SELECT review_id, text, cat1 FROM reviews WHERE text NOT NULL",
                )
            )
        )
        self.labelled = [row for row in self.texts if row[2] is not None]
        self.training = [row for row in self.labelled if row[0] % 5]
        self.test = [row for row in self.labelled if row[0] % 5 == 0]
        self._stop_words = {
            word for (word,) in collect_rows(run_sql(data_dir, "FROM stop_words"))
        }

    def optimal(
        self, train_rows: list[tuple], eval_rows: list[tuple], c: float = 1.0
    ) -> list[dict]:
        _, texts, labels = zip(*train_rows)
        return DenseClassifier(texts, labels, self._stop_words, c).probabilities(
            [text for _, text, _ in eval_rows]
        )


def test_fit_saves_model_and_classifies_every_text(spark, odd_dir, tmp_path):
    reviews = EdgeCaseReviews(odd_dir)
    actual = sorted(
        collect_rows(classifier.fit_logistic(spark, odd_dir, str(tmp_path)))
    )
    assert [row[:2] for row in actual] == [
        (review_id, label) for review_id, _, label in reviews.texts
    ]
    assert_near_optimal(
        [row[2:] for row in actual], reviews.optimal(reviews.labelled, reviews.texts)
    )
    distinct_predictions = {
        (text, *row[2:]) for (_, text, _), row in zip(reviews.texts, actual)
    }
    assert len(distinct_predictions) == len({text for _, text, _ in reviews.texts})
    assert ModelStore(spark, str(tmp_path)).versions().count() == 1


def test_saved_fit_summary_matches_reference_model(spark, odd_dir, tmp_path):
    _, texts, labels = zip(*EdgeCaseReviews(odd_dir).labelled)
    reference = DenseClassifier(texts, labels, read_stop_words(spark, odd_dir))
    [summary] = classifier.record_classifier_fit(
        spark, odd_dir, str(tmp_path)
    ).collect()
    assert summary[:6] == (
        "multinomial",
        1.0,
        3000,
        len(texts),
        len(reference.idf),
        len(reference.labels),
    )
    assert summary.converged and 0 < summary.n_iterations < 100
    assert summary.objective == pytest.approx(reference.objective(reference.weights))
    outcomes = list(zip(reference.probabilities(texts), labels))
    assert summary.log_loss == pytest.approx(
        np.mean([-math.log(p[label]) for p, label in outcomes]), rel=0.002
    )
    assert summary.accuracy == pytest.approx(
        np.mean([max(p, key=p.get) == label for p, label in outcomes]), abs=0.005
    )
    store = ModelStore(spark, str(tmp_path))
    assert (
        store.load("classifier", store.versions().first().run_id).fit["n_iterations"]
        == summary.n_iterations
    )


def test_holdout_avoids_data_leakage_and_saves_accuracy(spark, odd_dir, tmp_path):
    reviews = EdgeCaseReviews(odd_dir)
    actual = sorted(
        collect_rows(classifier.classifier_holdout(spark, odd_dir, str(tmp_path)))
    )
    assert_near_optimal(
        [row[2:] for row in actual], reviews.optimal(reviews.training, reviews.test)
    )
    store = ModelStore(spark, str(tmp_path))
    metrics = (
        store.load("classifier", store.versions().first().run_id)
        .tables["test_metrics"]
        .first()
    )
    assert metrics.accuracy == pytest.approx(
        np.mean([label == prediction for _, label, prediction, _ in actual])
    )


def test_tuning_metrics_match_reference_for_each_penalty(spark, odd_dir):
    reviews = EdgeCaseReviews(odd_dir)
    results = (
        classifier.tune_classifier_penalty(spark, odd_dir)
        .orderBy("setting_no")
        .collect()
    )
    assert [row[:4] for row in results] == [
        (setting_no, c, len(reviews.training), len(reviews.test))
        for setting_no, c in enumerate([0.1, 1.0, 10.0], 1)
    ]
    for row in results:
        outcomes = list(
            zip(
                reviews.optimal(reviews.training, reviews.test, row.c),
                (r[2] for r in reviews.test),
            )
        )
        assert row.accuracy == pytest.approx(
            np.mean([max(p, key=p.get) == label for p, label in outcomes]), abs=0.005
        )
        losses = [-np.log(p.get(label, 1e-15)) for p, label in outcomes]
        assert row.log_loss == pytest.approx(np.mean(losses), rel=0.002)
        assert row.best == (row.log_loss == min(other.log_loss for other in results))


def test_classifier_queries_handle_empty_input(spark, empty_dir):
    assert classifier.fit_logistic(spark, empty_dir).isEmpty()
    assert classifier.record_classifier_fit(spark, empty_dir).isEmpty()
    assert classifier.classifier_holdout(spark, empty_dir).isEmpty()
    expected = [
        (setting_no, c, 0, 0, None, None, False)
        for setting_no, c in enumerate([0.1, 1.0, 10.0], 1)
    ]
    assert_rows(classifier.tune_classifier_penalty(spark, empty_dir), expected)
