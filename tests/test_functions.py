"""Test column expressions. All texts and request bodies are synthetic."""

import json
import math
import random
from collections import Counter

from pyspark.sql.functions import array, col

from reviewloom.functions.categories import normalize_label, split_category_path
from reviewloom.functions.payloads import request_basket, request_texts, response_body
from reviewloom.functions.records import fingerprint
from reviewloom.functions.scores import helpfulness_votes, parse_score
from reviewloom.functions.text import (
    count_tokens,
    english_stop_words,
    remove_stop_words,
    tokenize,
)
from reviewloom.functions.vectors import standardize
from tests.helpers import frame, collect_rows


def apply(spark, column_fn, values, data_type="string") -> list:
    result_df = frame(
        spark, [(value,) for value in values], f"value {data_type}"
    ).select(column_fn(col("value")))
    return [result for (result,) in collect_rows(result_df)]


def test_normalize_label_halves_consecutive_spaces(spark):
    raw = ["  Grocery & Gourmet Food", "Crème Care", "B00000000F", "Unknown", "4", None]
    expected = ["grocery  gourmet food", "cr me care", "b    f", "unknown", "", None]
    assert apply(spark, normalize_label, raw) == expected


def test_category_paths_are_padded_or_truncated_to_three_levels(spark):
    levels = apply(
        spark,
        lambda path: array(*split_category_path(path)),
        ["  A, B, C, D", "A,B", ""],
    )
    assert levels == [
        ["  A", "B", "C"],
        ["A,B", "Unknown", "Unknown"],
        ["", "Unknown", "Unknown"],
    ]


def test_parse_score_returns_null_for_invalid_input_and_preserves_nan(spark):
    *scores, nan_score = apply(
        spark, parse_score, [" 4.0 ", "5", "-1", "n/a", "4,5", "", None, "NaN"]
    )
    assert scores == [4.0, 5.0, -1.0, None, None, None, None]
    assert math.isnan(nan_score)


def test_malformed_votes_parse_to_null(spark):
    votes = apply(
        spark, helpfulness_votes, ["2/3", "3/2", "1/", "1/2\n", "1234567890/1234567890"]
    )
    assert votes == [{"helpful": 2, "total": 3}, None, None, None, None]


def test_tokens_are_runs_of_unicode_word_characters(spark):
    tokens = apply(
        spark, tokenize, ["I've a_b 5mg x naïve m² DON'T", "cafés 𐐀 𐐀𐐁", "", None]
    )
    assert tokens == [
        ["ve", "a_b", "5mg", "naïve", "m²", "don"],
        ["cafe", "𐐨𐐩"],
        [],
        None,
    ]


def test_stop_word_removal_preserves_order_and_duplicates(spark):
    stop_words = english_stop_words()
    terms = apply(
        spark,
        lambda text: remove_stop_words(tokenize(text), stop_words),
        ["We've nuts, and wouldn't could nuts"],
    )
    assert terms == [["nuts", "could", "nuts"]]


def test_count_tokens_does_not_truncate_long_text(spark):
    words = random.Random(0).choices([f"w{i}" for i in range(5000)], k=200_000)
    [term_counts] = apply(
        spark, lambda text: count_tokens(tokenize(text)), [" ".join(words)]
    )
    assert {entry["term"]: entry["n_uses"] for entry in term_counts} == Counter(words)


def test_fingerprint_avoids_concatenation_collisions(spark):
    pairs = [
        ["ab", "c"],
        ["a", "bc"],
        ["abc", None],
        ["abc", ""],
        [None, "abc"],
        ["ab", "c"],
    ]
    assert (
        len(
            set(
                apply(
                    spark,
                    lambda pair: fingerprint(pair[0], pair[1]),
                    pairs,
                    "array<string>",
                )
            )
        )
        == 5
    )


def test_standardize_returns_null_for_constant_vectors(spark):
    vectors = [[5.0, 5.0, 5.0], [0.1, 0.1, 0.1 + 1e-15], [0.0, 0.0], [7.0], [], None]
    assert apply(spark, standardize, vectors, "array<double>") == [None] * 6


def test_response_body_serializes_null_predictions(spark):
    bodies = apply(spark, response_body, [["A", "B"], None], "array<string>")
    assert bodies == ['{"predictions":["A","B"]}', '{"predictions":null}']


def _corrupt_payloads(body: str, n: int) -> list[str]:
    rng = random.Random(0)
    fragments = [*"{}[],:\"'\\ \n0a", "", "", "null", "NaN", "{}", "[]", "/**/"]
    corrupted = []
    for _ in range(n):
        characters = [*body, ""]
        for _ in range(rng.choice([1, 1, 2, 3])):
            index = rng.randrange(len(characters))
            characters[index] = rng.choice(fragments) + rng.choice(
                ["", characters[index]]
            )
        corrupted.append("".join(characters))
    return corrupted


def _parse_field_strictly(body: str | dict, field_name: str):
    try:
        parsed = json.loads(body, parse_constant=int) if isinstance(body, str) else body
    except ValueError:
        return None
    return parsed.get(field_name) if isinstance(parsed, dict) else None


def test_text_payload_validation_matches_strict_json_parser(spark):
    payloads = _corrupt_payloads(
        '{"a": [1, {"b": null}], "inputs": ["x\\u00e9", null, ""], "z": 0}', 5000
    )
    for payload, texts in zip(payloads, apply(spark, request_texts, payloads)):
        inputs = _parse_field_strictly(payload, "inputs")
        assert (None if texts is None else len(texts)) == (
            len(inputs) if isinstance(inputs, list) else None
        ), payload


def test_request_texts_preserves_numeric_literals(spark):
    elements = ["1.50", "12e3", "1E400", "-0", "true", '{"a":[2.50,"7.0"]}']
    long_text = 'say "1.50" \\' * 20_000
    payload = f'{{"n": 1.0, "inputs": [{", ".join(elements)}, null, {json.dumps(long_text)}]}}'
    assert apply(spark, request_texts, [payload, '{"inputs": [1.5.0]}']) == [
        [*elements, None, long_text],
        None,
    ]


def test_basket_payload_validation_matches_strict_json_parser(spark):
    payloads = _corrupt_payloads(
        '{"inputs": {"customer_id": 7, "x": [{}], "basket": ["A", null], "y": 1}, "z": []}',
        5000,
    )
    for payload, basket in zip(payloads, apply(spark, request_basket, payloads)):
        inputs = _parse_field_strictly(payload, "inputs")
        has_customer_id = (
            isinstance(inputs, dict) and inputs.get("customer_id") is not None
        )
        assert (basket is not None) == (
            has_customer_id and isinstance(inputs.get("basket"), list)
        ), payload
