"""Mix sources to target weights using only DataFrame functions.

Each source is repeated for as many full epochs as fit in its target. The remainder is sampled from the documents
whose hash is below a threshold. That threshold is found ten bits at a time: sum the sizes by source and hash bucket,
find the bucket where the cumulative size exceeds the budget, and repeat within that bucket. Documents are never
sorted, and the mix for a smaller budget is a subset of the mix for a larger one.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    asc_nulls_last,
    col,
    count_if,
    explode,
    greatest,
    least,
    lit,
    regexp_count,
    shiftright,
    shiftrightunsigned,
    struct,
    try_divide,
    try_mod,
    when,
    xxhash64,
    zeroifnull,
)

from reviewloom.llm.tables import stored, text_or_empty
from reviewloom.operators.ordering import with_global_row_number
from reviewloom.runtime.joins import skew_join
from reviewloom.runtime.session import ScratchScope

WORD = r"[^\x20\x09-\x0D]+"
DRAW_BITS, BUCKET_BITS = 60, 10


@dataclass(frozen=True)
class MixPlan:
    """A sampling plan: per-document ``sizes``, and ``quotas`` of ``source, source_size, target, epochs, threshold``."""

    sizes: DataFrame
    quotas: DataFrame
    seed: int

    def decisions(self) -> DataFrame:
        """Return ``doc_id, source, size, source_size, target, copies`` for every document, sampled or not."""
        rows = _join_docs_to_sources(self.sizes, self.quotas)
        return rows.select(
            "doc_id",
            "source",
            "size",
            "source_size",
            "target",
            _copy_count().alias("copies"),
        )

    def apply(self, docs: DataFrame) -> DataFrame:
        """Repeat each row of ``docs`` by its planned copy count, preserving all columns regardless of their names."""
        rows = _join_docs_to_sources(
            docs.select(struct("*").alias("row"), "source", _sampling_hash(self.seed)),
            self.quotas,
        )
        return rows.select(
            "row", explode(array_repeat(lit(0), _copy_count().cast("int")))
        ).select("row.*")


def assign_cyclic_weights(docs: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Return ``source, weight``, assigning ``cycle`` round-robin to the sources in code point order, nulls last."""
    sources = with_global_row_number(
        docs.select("source").distinct(), [asc_nulls_last("source")], "position"
    )
    weight = lit([float(value) for value in cycle])[
        (col("position") % len(cycle)).cast("int")
    ]
    return sources.select("source", weight.alias("weight"))


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    budget_share: float,
    max_epochs: int,
    seed: int = 0,
) -> MixPlan:
    """Allocate ``budget_share`` times the total word count across sources by ``weights`` (``source, weight``).

    Targets are capped at ``max_epochs`` times the source's size, and the excess is redistributed by weight. Documents
    are never split, so a source misses its target by at most half its longest document, plus rounding to a word.

    Null is treated as a regular source. Each source's positive, finite weights are summed; a source with none is not
    sampled. Null and empty texts have size 0, and long texts are not truncated. Rows with the same ``doc_id`` (null
    included) and text are all counted and are sampled together. Empty input gives an empty mix. The result is
    deterministic for a given ``seed`` and input, regardless of row order.
    """
    if budget_share < 0 or max_epochs < 1:
        raise ValueError(
            "budget_share must not be negative, and max_epochs must be at least 1"
        )
    word_count = regexp_count(text_or_empty(), lit(WORD)).cast("long").alias("size")
    with ScratchScope(docs.sparkSession) as scratch:
        sizes = stored(
            docs.select("doc_id", "source", word_count, _sampling_hash(seed))
        )
        quotas = stored(_compute_quotas(sizes, weights, budget_share, max_epochs))
        return MixPlan(scratch.keep(sizes), scratch.keep(quotas), seed)


def _compute_quotas(
    sizes: DataFrame, weights: DataFrame, budget_share: float, max_epochs: int
) -> DataFrame:
    source_sizes = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    weight = col("weight").cast("double")
    valid_weights = weights.filter((weight > 0) & (weight < math.inf))
    sources = _join_sources(
        source_sizes, valid_weights.groupBy("source").agg(F.sum(weight).alias("weight"))
    )
    limits = {
        "weight": greatest("weight", lit(0.0)),
        "cap": col("source_size") * float(max_epochs),
    }
    targets = _allocate_budget(stored(sources.withColumns(limits)), budget_share)

    target_words = F.round("target").cast("long")
    remainder = zeroifnull(try_mod(target_words, col("source_size")))
    epochs = zeroifnull(try_divide(target_words - remainder, col("source_size"))).cast(
        "long"
    )
    thresholds = _find_thresholds(
        sizes, targets.select("source", remainder.alias("budget"))
    )
    return _join_sources(targets, thresholds).select(
        "source",
        "source_size",
        "target",
        epochs.alias("epochs"),
        zeroifnull("threshold").alias("threshold"),
    )


def _sampling_hash(seed: int) -> Column:
    return shiftrightunsigned(
        xxhash64(lit(seed), "doc_id", text_or_empty()), 64 - DRAW_BITS
    ).alias("draw")


def _copy_count() -> Column:
    return col("epochs") + (col("draw") < col("threshold")).cast("long")


def _with_null_safe_key(df: DataFrame) -> DataFrame:
    """Add a null-safe join key by wrapping ``source`` in a struct."""
    return df.withColumn("source_key", struct("source"))


def _join_sources(sources: DataFrame, lookup: DataFrame) -> DataFrame:
    """Left-join two tables with one row per source, using a null-safe key."""
    return (
        _with_null_safe_key(sources)
        .join(_with_null_safe_key(lookup).drop("source"), "source_key", "left")
        .drop("source_key")
    )


def _join_docs_to_sources(rows: DataFrame, lookup: DataFrame) -> DataFrame:
    """Join documents to ``lookup`` on source, salting hot keys if ``lookup`` is too large to broadcast."""
    return skew_join(
        _with_null_safe_key(rows),
        _with_null_safe_key(lookup).drop("source"),
        "source_key",
    ).drop("source_key")


def _allocate_budget(sources: DataFrame, budget_share: float) -> DataFrame:
    """Add ``target`` by water-filling: raise the words per unit of weight until no more sources reach their cap."""
    words_per_weight, n_capped = 0.0, None
    while True:
        is_capped = col("cap") <= col("weight") * words_per_weight
        totals = sources.agg(
            count_if(is_capped).alias("n_capped"),
            (
                F.sum("source_size") * budget_share
                - F.sum(when(is_capped, col("cap")).otherwise(0))
            ).alias("free"),
            F.sum(when(~is_capped, col("weight"))).alias("weight"),
        ).first()
        if totals.n_capped == n_capped or not totals.weight:
            return sources.withColumn(
                "target", least("cap", col("weight") * words_per_weight)
            )
        words_per_weight = max(words_per_weight, totals.free / totals.weight)
        n_capped = totals.n_capped


def _find_thresholds(sizes: DataFrame, budgets: DataFrame) -> DataFrame:
    """Return ``source, threshold``: the hash cutoff whose sampled word count is closest to the source's ``budget``.

    Each budget must be smaller than its source's total size. ``sizes`` is scanned to build the first histogram and
    to extract its boundary buckets. Later iterations scan only those buckets.
    """
    candidates = _join_docs_to_sources(
        sizes.drop("doc_id"), budgets.filter(col("budget") > 0)
    )
    thresholds = []
    prefix_window = Window.partitionBy("source").orderBy("prefix")
    for shift in range(DRAW_BITS - BUCKET_BITS, -1, -BUCKET_BITS):
        histogram = candidates.groupBy(
            "source", "budget", shiftright("draw", shift).alias("prefix")
        ).agg(
            F.sum("size").alias("size"),
            F.min("draw").alias("draw"),
            (F.min("draw") == F.max("draw")).alias("settled"),
        )
        remaining = col("budget") - (F.sum("size").over(prefix_window) - col("size"))
        boundary = stored(
            histogram.withColumn("budget", remaining).filter(
                col("budget").between(0, col("size") - 1)
            )
        )
        threshold = col("draw") + (2 * col("budget") >= col("size")).cast("long")
        thresholds.append(
            boundary.filter("settled").select("source", threshold.alias("threshold"))
        )
        unresolved = boundary.filter(~col("settled")).select(
            "source", "budget", "prefix"
        )
        if unresolved.isEmpty():
            break
        joined = _join_docs_to_sources(candidates.drop("budget"), unresolved)
        candidates = stored(
            joined.filter(shiftright("draw", shift) == col("prefix")).drop("prefix")
        )
    return reduce(DataFrame.union, thresholds)
