"""Category classification with TF-IDF features and logistic regression."""

from collections.abc import Collection, Sequence
from dataclasses import asdict, dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_max,
    coalesce,
    col,
    collect_set,
    desc,
    isnotnull,
    lit,
    posexplode,
    sort_array,
    struct,
    when,
)
from pyspark.sql.types import ArrayType, DoubleType, StringType, StructType

from reviewloom.functions.binding import evaluate_once
from reviewloom.functions.payloads import request_texts, response_body
from reviewloom.functions.vectors import argmax
from reviewloom.linalg.blocks import BLOCK_SCHEMA, SingletonEntries, SparseBlock
from reviewloom.linalg.softmax import INTERCEPT, SoftmaxFit, fit_softmax, softmax
from reviewloom.operators.ordering import with_global_row_number
from reviewloom.operators.term_lookup import (
    SingletonTerms,
    TermLookup,
    compute_normalized_tfidf,
)
from reviewloom.operators.terms import fit_idf, split_lone_terms
from reviewloom.operators.token_batches import (
    map_tokens,
    pack_tokens,
    with_token_string,
)
from reviewloom.runtime.arrow import to_list_array, to_matrix
from reviewloom.runtime.session import cached, checkpoint
from reviewloom.runtime.sizing import collect_at_most
from reviewloom.sources.tables import union_tables

MAX_ITERATIONS = 3000
MAX_LABELS = 10_000
TERMS_SCHEMA = "term string, idf double, weights array<double>"
SCORES_SCHEMA = "cat1 string, prediction string, probabilities array<double>"


@dataclass(frozen=True)
class FitSummary:
    """Training summary for a classifier. ``converged`` is true unless ``max_iter`` stopped training."""

    family: str
    c: float
    max_iter: int
    n_rows: int
    n_terms: int
    n_labels: int
    n_iterations: int
    converged: bool
    objective: float


@dataclass(frozen=True)
class Classifier:
    """A fitted classifier. ``terms`` has ``term, idf, weights``, with one weight per label; labels are sorted.

    A model newly fitted on non-empty data has its training summary in ``record``, and may have ``training_scores``.
    """

    terms: DataFrame
    labels: tuple[str, ...]
    intercepts: tuple[float, ...]
    record: FitSummary | None = None
    training_scores: DataFrame | None = None

    @classmethod
    def from_tables(cls, terms: DataFrame, classes: DataFrame) -> "Classifier":
        """Load a model from the two tables returned by :meth:`tables`."""
        rows = sorted(
            collect_at_most(classes.select("label", "intercept"), MAX_LABELS, "labels")
        )
        labels = tuple(row.label for row in rows)
        intercepts = tuple(row.intercept for row in rows)
        return cls(terms.select("term", "idf", "weights"), labels, intercepts)

    @cached_property
    def lookup(self) -> TermLookup:
        """The term lookup for scoring, cached so that a stream does not rebuild it for every micro-batch."""
        return _build_combined_lookup([self])

    def tables(self) -> dict[str, DataFrame]:
        """Return the ``terms`` and ``classes`` tables used to save the model."""
        classes = {
            "label": pa.array(self.labels, pa.string()),
            "intercept": pa.array(self.intercepts, pa.float64()),
        }
        return {
            "terms": self.terms,
            "classes": self.terms.sparkSession.createDataFrame(pa.table(classes)),
        }

    def fit_notes(self) -> dict:
        """Return the training summary as a dict for storage, or an empty dict if there is none."""
        return asdict(self.record) if self.record else {}

    def coefficients(self) -> DataFrame:
        """Return ``label, term, idf, weight, intercept``, with one row per label and term."""
        weights = self.terms.select(
            "term", "idf", posexplode("weights").alias("i", "weight")
        )
        intercept = lit(np.array(self.intercepts))[col("i")].alias("intercept")
        labelled = weights.filter(col("i") < len(self.labels))
        return labelled.select(
            label_array(self.labels)[col("i")].alias("label"),
            "term",
            "idf",
            "weight",
            intercept,
        )


def label_array(labels: Sequence[str]) -> Column:
    return lit(list(labels)).cast("array<string>")


def filter_labelled_reviews(reviews: DataFrame) -> DataFrame:
    """Return the reviews with non-null ``text`` and ``cat1``."""
    return reviews.filter(col("text").isNotNull() & col("cat1").isNotNull())


def fit_classifier(
    reviews: DataFrame,
    stop_words: Collection[str],
    c: float = 1.0,
    max_iterations: int = MAX_ITERATIONS,
    score_rows: bool = False,
) -> Classifier:
    """Fit a classifier that predicts ``cat1`` from ``text``.

    Minimises ``c`` times the summed log loss plus half the squared L2 norm of the weights. If ``score_rows`` is
    set, ``training_scores`` holds ``cat1, prediction, probabilities`` for the training rows.
    """
    return fit_classifiers(reviews, stop_words, [c], max_iterations, score_rows)[0]


def fit_classifiers(
    reviews: DataFrame,
    stop_words: Collection[str],
    c_values: Sequence[float],
    max_iterations: int = MAX_ITERATIONS,
    score_rows: bool = False,
) -> list[Classifier]:
    """Fit one classifier per value of ``c``, sharing a single scan of the texts and one cached feature matrix."""
    if min(c_values) <= 0:
        raise ValueError(f"c must be positive, not {min(c_values)}")

    def build_feature_block(batch: pa.RecordBatch, terms: pa.Table) -> pa.RecordBatch:
        rows, term_rows, weights = compute_normalized_tfidf(batch["tokens"], terms)
        is_singleton = terms["key"].is_null().to_numpy()[term_rows]
        singleton_names = terms["term"].take(term_rows[is_singleton]).combine_chunks()
        singleton_entries = SingletonEntries(
            rows[is_singleton], weights[is_singleton], singleton_names
        )
        rows = rows[~is_singleton]
        term_rows = term_rows[~is_singleton]
        weights = weights[~is_singleton]
        row_offsets = np.searchsorted(rows, np.arange(len(batch)))
        return SparseBlock.pack(
            lengths=np.bincount(rows, minlength=len(batch)) + 1,
            columns=np.insert(
                terms["key"].take(term_rows).to_numpy(), row_offsets, INTERCEPT
            ),
            values=np.insert(weights, row_offsets, 1.0),
            targets=pc.index_in(batch["cat1"], pa.array(labels)),
            private=singleton_entries,
        )

    labelled = filter_labelled_reviews(reviews).select("cat1", "text")
    with cached(pack_tokens(with_token_string(labelled))) as examples:
        targets = map_tokens(
            examples,
            lambda batch: batch.select(["cat1"]),
            labelled.select("cat1").schema,
        )
        label_counts = dict(
            collect_at_most(targets.groupBy("cat1").count(), MAX_LABELS, "labels")
        )
        labels = tuple(sorted(label_counts))
        n_rows = sum(label_counts.values())
        if not labels:
            terms, scores = (
                reviews.sparkSession.createDataFrame([], ddl)
                for ddl in (TERMS_SCHEMA, SCORES_SCHEMA)
            )
            return [Classifier(terms, (), (), training_scores=scores) for _ in c_values]
        shared_terms, singletons = split_lone_terms(
            fit_idf(examples, stop_words, lit(float(n_rows))), stop_words
        )
        vocabulary = with_global_row_number(
            shared_terms, [desc("n_docs"), "term"], "key", first=INTERCEPT + 1
        ).drop("n_docs")
        blocks = TermLookup(vocabulary, singletons).map(
            examples, build_feature_block, BLOCK_SCHEMA
        )
        n_shared = vocabulary.count()
        # A binomial model's weight w is stored as (-w/2, w/2). That halves its L2 penalty, so the loss is halved too.
        family, loss_scale = (
            ("binomial", 0.5) if len(labels) == 2 else ("multinomial", 1.0)
        )
        scaled_c_values = [c * loss_scale for c in c_values]
        fits = fit_softmax(
            blocks,
            n_shared + 1,
            len(labels),
            scaled_c_values,
            max_iterations,
            score_rows,
            bool(singletons),
        )
    n_terms = n_shared + (fits[0].private_weights.count() if singletons else 0)

    def build_summary(c: float, fit: SoftmaxFit) -> FitSummary:
        fit_stats = fit.n_iterations, fit.converged, fit.objective / loss_scale
        return FitSummary(
            family, float(c), max_iterations, n_rows, n_terms, len(labels), *fit_stats
        )

    return [
        _build_classifier(vocabulary, singletons, fit, labels, build_summary(c, fit))
        for c, fit in zip(c_values, fits)
    ]


def _build_classifier(
    vocabulary: DataFrame,
    singletons: SingletonTerms | None,
    fit: SoftmaxFit,
    labels: tuple[str, ...],
    summary: FitSummary,
) -> Classifier:
    intercepts = fit.weights.filter(col("key") == INTERCEPT).collect()[0].vector
    terms = vocabulary.join(fit.weights, "key").select(
        "term", "idf", col("vector").alias("weights")
    )
    if singletons:
        terms = terms.union(
            fit.private_weights.select("name", lit(singletons.idf), "vector")
        )
    actual, predicted = (
        label_array(labels)[i.cast("int")]
        for i in (col("target"), argmax(col("probabilities")))
    )
    scores = fit.fitted and fit.fitted.select(
        actual.alias("cat1"), predicted.alias("prediction"), "probabilities"
    )
    return Classifier(checkpoint(terms), labels, tuple(intercepts), summary, scores)


def predict_category(texts: DataFrame, model: Classifier) -> DataFrame:
    """Replace ``text`` with the top label as ``prediction``, its ``probability`` and per-label ``probabilities``.

    Texts with no in-vocabulary terms are scored on the intercepts alone. Ties go to the smallest label.
    A null text produces null outputs.
    """
    scored = _predict(texts, [model], model.lookup)
    scored = scored.withColumnsRenamed(
        {"prediction_0": "prediction", "probabilities_0": "probabilities"}
    )
    return scored.withColumn("probability", array_max("probabilities"))


def predict_with_models(texts: DataFrame, models: Sequence[Classifier]) -> DataFrame:
    """Replace ``text`` with ``prediction_<i>`` and ``probabilities_<i>`` for each model, in one pass."""
    return _predict(texts, models, _build_combined_lookup(models))


def _build_combined_lookup(models: Sequence[Classifier]) -> TermLookup:
    return TermLookup(
        union_tables(
            *(
                model.terms.withColumn("model_no", lit(i))
                for i, model in enumerate(models)
            )
        )
    )


def _predict(
    texts: DataFrame, models: Sequence[Classifier], lookup: TermLookup
) -> DataFrame:
    tokenized = with_token_string(texts)
    classes = [(model.labels, model.intercepts) for model in models]
    schema = StructType(list(tokenized.drop("tokens").schema))
    for i in range(len(models)):
        schema.add(f"prediction_{i}", StringType()).add(
            f"probabilities_{i}", ArrayType(DoubleType())
        )

    def score_batch(batch: pa.RecordBatch, terms: pa.Table) -> pa.RecordBatch:
        columns = batch.drop_columns("tokens").columns
        for model_no, (labels, intercepts) in enumerate(classes):
            model_terms = terms.filter(pc.equal(terms["model_no"], model_no))
            columns += _classify(batch["tokens"], model_terms, labels, intercepts)
        return pa.record_batch(columns, schema.names)

    return lookup.map(tokenized, score_batch, schema)


def _classify(
    tokens: pa.ListArray,
    terms: pa.Table,
    labels: Sequence[str],
    intercepts: Sequence[float],
) -> list[pa.Array]:
    if not labels:
        return [
            pa.nulls(len(tokens), pa.string()),
            pa.nulls(len(tokens), pa.list_(pa.float64())),
        ]
    if np.any(pc.list_value_length(terms["weights"]).to_numpy() != len(labels)):
        raise ValueError(
            f"the model is damaged: each term needs one weight for each of its {len(labels)} labels"
        )
    rows, term_rows, features = compute_normalized_tfidf(tokens, terms)
    label_weights = to_matrix(terms["weights"], len(labels)).T
    dot_products = np.stack(
        [
            np.bincount(rows, features * weights[term_rows], len(tokens))
            for weights in label_weights
        ]
    )
    logits = dot_products + np.array(intercepts)[:, np.newaxis]
    masked_indices = pa.array(
        np.arange(len(tokens)), mask=tokens.is_null().to_numpy(zero_copy_only=False)
    )
    outputs = pa.array(labels).take(logits.argmax(axis=0)), to_list_array(
        softmax(logits)[0].T
    )
    return [output.take(masked_indices) for output in outputs]


def parse_text_requests(requests: DataFrame) -> DataFrame:
    """Parse ``payload`` into a new ``texts`` column, which is null if the payload is invalid."""
    return requests.withColumn("texts", evaluate_once(request_texts("payload")))


def answer_text_requests(parsed: DataFrame, model: Classifier) -> DataFrame:
    """Classify each text of each valid request, returning ``request_id, text_no, label, probability``."""
    texts = parsed.select("request_id", posexplode("texts").alias("text_no", "text"))
    scored = predict_category(texts, model)
    return scored.select(
        "request_id", "text_no", col("prediction").alias("label"), "probability"
    )


def text_responses(parsed: DataFrame, scored_texts: DataFrame) -> DataFrame:
    """Build ``request_id, status, predictions, body`` per request from the output of :func:`answer_text_requests`.

    A request with no texts gets an empty list. An invalid request gets null predictions and a null body.
    """
    ordered_labels = sort_array(collect_set(struct("text_no", "label")))["label"]
    labels = scored_texts.groupBy("request_id").agg(ordered_labels.alias("labels"))
    requests = parsed.select("request_id", isnotnull("texts").alias("is_valid")).join(
        labels, "request_id", "left"
    )
    is_valid = col("is_valid")
    predictions = coalesce("labels", array())
    return requests.select(
        "request_id",
        when(is_valid, "ok").otherwise("invalid").alias("status"),
        when(is_valid, predictions).alias("predictions"),
        when(is_valid, response_body(predictions)).alias("body"),
    )
