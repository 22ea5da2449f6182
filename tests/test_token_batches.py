"""Tests for batch tokenization. All texts, including the malformed ones, are synthetic."""

import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from reviewloom.functions.text import tokenize
from reviewloom.operators.token_batches import (
    map_tokens,
    pack_tokens,
    with_token_string,
)
from tests.helpers import frame, collect_rows

CODE_POINT_TEXTS = [
    f"Ab{chr(code)}cD {chr(code)} {chr(code) * 2}" for code in range(600)
]
EDGE_CASE_TEXTS = [
    "I've a_b 5mg x",
    None,
    "ab",
    "cd",
    "",
    "x",
    "y",
    "ΟΔΟΣ İstanbul naïve m²",
    "cafe\u0301s 𐐀 𐐀𐐁 😀😀",
    None,
]


def assert_matches_tokenize(texts_df, prepare=lambda df: df):
    def decode_tokens(batch):
        return pa.record_batch(
            {
                "expected": batch["expected"],
                "found": batch["tokens"].cast(pa.list_(pa.string())),
            }
        )

    input_df = prepare(
        with_token_string(texts_df.withColumn("expected", tokenize("text")))
    )
    expected, actual = zip(
        *collect_rows(
            map_tokens(
                input_df, decode_tokens, "expected array<string>, found array<string>"
            )
        )
    )
    assert actual == expected and len(actual) == texts_df.count()


@pytest.mark.parametrize(
    "texts",
    [CODE_POINT_TEXTS + EDGE_CASE_TEXTS, [None], ["", "? x"]],
    ids=["all", "null", "none"],
)
def test_batch_tokenization_matches_tokenize(spark, texts):
    texts_df = frame(spark, zip(texts), "text string").coalesce(1)
    assert_matches_tokenize(texts_df)
    assert_matches_tokenize(texts_df, pack_tokens)


def test_invalid_utf8_bytes_delimit_tokens(spark):
    malformed_df = frame(
        spark, [(b"ab\x80cd",), (b"abc\xe9",), (b"\xff\xfe",)], "text binary"
    )
    assert_matches_tokenize(malformed_df.select(col("text").cast("string")))
