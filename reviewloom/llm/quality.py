"""A weakly supervised text quality classifier that needs no labelled data.

Overlapping labelling functions vote on every document. Expectation-maximisation over the vote pattern counts
estimates each function's accuracy on good and poor texts (Dawid and Skene, 1979). The posterior labels then train a
linear scorer over hashed features, which generalises to texts on which the labelling functions abstain.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, coalesce, lit, pmod, size, xxhash64

from reviewloom.linalg.lbfgs import minimize
from reviewloom.linalg.spaces import ArraySpace
from reviewloom.llm.batches import slice_by_size, split_text_batches
from reviewloom.llm.tables import stored, text_or_empty
from reviewloom.llm.text_signals import TextSignals
from reviewloom.runtime.arrow import split_batches
from reviewloom.runtime.session import ScratchScope

POOR, GOOD, ABSTAIN = 0, 1, 2
MAX_LABELLERS = 12
MAX_TRAINING_ROWS = 10_000
MAX_TRAINING_FEATURES = 2**24
N_BUCKETS = 2**14
MIN_SCORE = 0.5
SIGNAL_BYTES = 2**18
EXAMPLES_PER_STEP = 256

# Pseudo-counts added to every estimate: most texts are good, and a labeller rarely votes poor on a good text.
PRIOR_CLASSES = np.array([0.2, 0.8])
PRIOR_VOTES = np.array([[1.0, 1.0], [0.1, 9.9]])
PENALTY = 0.05
MAX_ITERATIONS, TOLERANCE = 200, 1e-5


class LabelingFunction(NamedTuple):
    """A heuristic that votes by thresholding a ratio. It abstains between the two thresholds and on short texts."""

    ratio: str
    good_up_to: float
    poor_from: float
    min_words: int

    def vote(self, signals: TextSignals) -> np.ndarray:
        ratio = signals.ratios[self.ratio]
        conditions = [
            signals.n_words < self.min_words,
            ratio <= self.good_up_to,
            ratio >= self.poor_from,
        ]
        return np.select(conditions, [ABSTAIN, GOOD, POOR], ABSTAIN)


DEFAULT_LABELLERS = (
    LabelingFunction("symbol_bytes", 0.02, 0.06, 3),
    LabelingFunction("non_letter_bytes", 0.10, 0.30, 25),
    LabelingFunction("capital_letters", 0.20, 0.50, 5),
    LabelingFunction("symbol_words", 0.10, 0.30, 3),
    LabelingFunction("lone_marks", 0.05, 0.20, 8),
    LabelingFunction("capital_words", 0.15, 0.50, 5),
    LabelingFunction("stuttered_words", 0.10, 0.30, 8),
    LabelingFunction("tripled_words", 0.03, 0.20, 8),
    LabelingFunction("stuttered_vocabulary", 0.15, 0.40, 8),
    LabelingFunction("repeats_of_top_word", 0.10, 0.40, 8),
    LabelingFunction("repeated_pairs", 0.25, 0.70, 8),
)


@dataclass(frozen=True)
class LabelModel:
    """Dawid-Skene model with ``class_shares[truth]`` and ``confusion[labeller, truth, vote]``, ignoring abstentions."""

    class_shares: np.ndarray
    confusion: np.ndarray

    @classmethod
    def fit(cls, votes: np.ndarray, counts: np.ndarray) -> "LabelModel":
        """Run EM on distinct vote patterns and their counts. Patterns with two or more poor votes start as poor."""
        one_hot_votes = np.stack([votes == POOR, votes == GOOD], axis=-1)
        p_good = ((votes == POOR).sum(axis=1) < 2).astype(float)
        for _ in range(MAX_ITERATIONS):
            expected_counts = (
                np.column_stack([1 - p_good, p_good]) * counts[:, np.newaxis]
            )
            class_counts = expected_counts.sum(axis=0) + PRIOR_CLASSES
            vote_counts = (
                np.einsum("pt,plv->ltv", expected_counts, one_hot_votes) + PRIOR_VOTES
            )
            model = cls(
                class_counts / class_counts.sum(),
                vote_counts / vote_counts.sum(axis=2, keepdims=True),
            )
            prev_p_good = p_good
            p_good = model.posterior(votes)
            if np.allclose(p_good, prev_p_good, rtol=0, atol=TOLERANCE):
                break
        return model

    @property
    def accuracies(self) -> np.ndarray:
        """Each labeller's accuracy on poor and on good texts."""
        return self.confusion.diagonal(axis1=1, axis2=2)

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the posterior probability that the text is good for each row of votes."""
        log_ratios = np.pad(
            np.log(self.confusion[:, GOOD] / self.confusion[:, POOR]), ((0, 0), (0, 1))
        )
        prior_log_odds = np.log(self.class_shares[GOOD] / self.class_shares[POOR])
        return _sigmoid(
            prior_log_odds + log_ratios[np.arange(len(log_ratios)), votes].sum(axis=1)
        )


@dataclass(frozen=True)
class QualityModel:
    """A linear quality scorer. ``weights`` has one entry per feature bucket, followed by the intercept."""

    label_model: LabelModel
    weights: np.ndarray

    def score(self, text: Column) -> Column:
        """Return the probability that the full text is good. Null, empty or blank text scores 0."""
        weights = self.weights

        @arrow_udf("double")
        def quality_score(texts: pa.Array) -> pa.Array:
            scores = np.zeros(len(texts))
            for batch_slice in slice_by_size(
                pc.binary_length(texts).to_numpy(), SIGNAL_BYTES
            ):
                signals = TextSignals(texts[batch_slice])
                margins = _compute_margins(
                    weights, *signals.features(len(weights) - 1), len(signals.n_words)
                )
                scores[batch_slice] = _sigmoid(margins) * (signals.n_words > 0)
            return pa.array(scores)

        return quality_score(coalesce(text, lit("")))


def fit_quality_model(
    docs: DataFrame,
    labellers: Sequence[LabelingFunction] = DEFAULT_LABELLERS,
    max_training_rows: int = MAX_TRAINING_ROWS,
    max_training_features: int = MAX_TRAINING_FEATURES,
) -> QualityModel:
    """Estimate the labellers' accuracies on all of ``docs``, and train the scorer on their posterior labels.

    The scorer is trained on a hash-based sample of untruncated texts, capped at ``max_training_rows`` rows and
    ``max_training_features`` features in total (six bytes each). Duplicate rows are all counted, ids may be null,
    and other columns are ignored. A model fitted on an empty table scores 0.5 for any text that contains words.
    """
    if not 0 < len(labellers) <= MAX_LABELLERS:
        raise ValueError(f"there must be between 1 and {MAX_LABELLERS} labellers")
    texts = docs.select("doc_id", text_or_empty())
    votes, counts = count_vote_patterns(texts, labellers)
    label_model = LabelModel.fit(votes, counts)

    def build_examples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_text_batches(batches):
            signals = TextSignals(batch["text"])
            rows, buckets, values = signals.features(N_BUCKETS)
            flat_indices, inverse = np.unique(
                rows * N_BUCKETS + buckets, return_inverse=True
            )
            offsets = np.searchsorted(
                flat_indices, np.arange(len(batch) + 1) * N_BUCKETS
            )
            examples = {
                "draw": batch["draw"],
                "label": label_model.posterior(
                    _apply_labeling_functions(signals, labellers)
                ),
                "buckets": pa.ListArray.from_arrays(
                    offsets, (flat_indices % N_BUCKETS).astype(np.int16)
                ),
                "values": pa.ListArray.from_arrays(
                    offsets, np.bincount(inverse, values).astype(np.float32)
                ),
            }
            yield pa.record_batch(examples).filter(signals.n_words > 0)

    hashed = texts.select("text", xxhash64("doc_id", "text").alias("draw"))
    sample = hashed.filter(
        pmod("draw", lit(max(int(counts.sum()), 1))) < max_training_rows
    )
    examples = sample.mapInArrow(
        build_examples,
        "draw long, label double, buckets array<short>, values array<float>",
    )
    return QualityModel(
        label_model,
        _fit_scorer(
            _collect_training_sample(examples, max_training_rows, max_training_features)
        ),
    )


def count_vote_patterns(
    texts: DataFrame, labellers: Sequence[LabelingFunction]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct vote patterns across all texts (at most ``3 ** len(labellers)``) and their counts."""
    place_values = 3 ** np.arange(len(labellers))

    def count_patterns(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_text_batches(batches, budget=SIGNAL_BYTES):
            patterns, counts = np.unique(
                _apply_labeling_functions(TextSignals(batch["text"]), labellers)
                @ place_values,
                return_counts=True,
            )
            yield pa.record_batch({"pattern": patterns, "n": counts})

    totals = (
        texts.select("text")
        .mapInArrow(count_patterns, "pattern long, n long")
        .groupBy("pattern")
        .sum("n")
    )
    patterns, counts = np.array(sorted(totals.collect()), np.int64).reshape(-1, 2).T
    return patterns[:, np.newaxis] // place_values % 3, counts


def filter_by_quality(docs: DataFrame, min_score: float = MIN_SCORE) -> DataFrame:
    """Fit a model on ``docs`` and keep rows scoring at least ``min_score``. Only counts and the sample are shuffled."""
    return docs.filter(fit_quality_model(docs).score(text_or_empty()) >= min_score)


def _collect_training_sample(
    examples: DataFrame, max_rows: int, max_features: int
) -> pa.Table:
    """Collect the examples with the lowest sampling hashes, first checking how many fit within both limits."""
    with ScratchScope(examples.sparkSession):
        sorted_examples = stored(examples).orderBy("draw")
        sizes = (
            sorted_examples.select(size("buckets").alias("size"))
            .limit(max_rows)
            .toArrow()["size"]
            .to_numpy()
        )
        return sorted_examples.limit(
            int(np.searchsorted(np.cumsum(sizes), max_features, "right"))
        ).toArrow()


def _apply_labeling_functions(
    signals: TextSignals, labellers: Sequence[LabelingFunction]
) -> np.ndarray:
    return np.column_stack([labeller.vote(signals) for labeller in labellers])


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(margins / 2)) / 2


def _compute_margins(
    weights: np.ndarray,
    rows: np.ndarray,
    buckets: np.ndarray,
    values: np.ndarray,
    n_rows: int,
) -> np.ndarray:
    return np.bincount(rows, weights[buckets] * values, n_rows) + weights[-1]


def _fit_scorer(examples: pa.Table) -> np.ndarray:
    """Fit L2-regularised logistic regression on soft labels, unpacking only one small Arrow batch at a time."""
    batches = list(split_batches(examples.to_batches(), EXAMPLES_PER_STEP))

    def compute_loss_and_gradient(weights: np.ndarray) -> tuple[float, np.ndarray]:
        loss = PENALTY / 2 * np.sum(weights**2)
        gradient = PENALTY * weights
        for batch in batches:
            rows = np.repeat(
                np.arange(len(batch)), batch["buckets"].value_lengths().to_numpy()
            )
            buckets, values = (
                batch[name].flatten().to_numpy() for name in ("buckets", "values")
            )
            labels = batch["label"].to_numpy()
            margins = _compute_margins(weights[0], rows, buckets, values, len(batch))
            errors = _sigmoid(margins) - labels
            loss += np.sum(np.logaddexp(0, margins) - labels * margins)
            gradient += np.append(
                np.bincount(buckets, errors[rows] * values, N_BUCKETS), errors.sum()
            )
        return loss, gradient

    return minimize(
        ArraySpace(),
        compute_loss_and_gradient,
        np.zeros((1, N_BUCKETS + 1)),
        MAX_ITERATIONS,
        TOLERANCE,
    ).point[0]
