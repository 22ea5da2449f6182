"""Tests for per-task memory usage during term weighting. All texts are synthetic."""

import pyarrow as pa

from reviewloom.operators.term_lookup import TermLookup
from reviewloom.operators.token_batches import (
    TEXT_BATCH_BYTES,
    iter_token_batches,
    with_token_string,
)
from tests.helpers import frame, collect_rows


def test_large_partition_is_processed_in_bounded_batches(spark):
    def measure_batch(batch, _):
        return pa.record_batch(
            {"n_bytes": [batch.nbytes], "n_tokens": [len(batch["tokens"].values)]}
        )

    df = spark.range(0, 100_000, 1, 1).selectExpr(
        "repeat('leash cereal serum ', 10) AS text"
    )
    lookup = TermLookup(frame(spark, [("leash",)], "term string"))
    sizes, n_tokens = zip(
        *collect_rows(
            lookup.map(
                with_token_string(df), measure_batch, "n_bytes long, n_tokens long"
            )
        )
    )
    assert max(sizes) < 6 * 2**20 and sum(n_tokens) == 3_000_000


def test_long_texts_are_tokenized_in_bounded_batches():
    texts = [None, "", *["leash " * 10_000] * 400, *["serum"] * 2000]
    batches = list(
        iter_token_batches(
            [pa.record_batch({"review_id": range(len(texts)), "tokens": texts})]
        )
    )
    assert (
        max(len(batch["tokens"].values) for batch in batches) * len("leash ")
        < 2 * TEXT_BATCH_BYTES
    )
    assert [
        review_id for batch in batches for review_id in batch["review_id"].to_pylist()
    ] == list(range(len(texts)))
    n_tokens = [
        n for batch in batches for n in batch["tokens"].value_lengths().to_pylist()
    ]
    assert n_tokens == [None, 0, *[10_000] * 400, *[1] * 2000]
