"""Tests for secret scanning. All credentials, card numbers and account numbers are fake."""

import hashlib
import random
import re
import zlib

from reviewloom.llm import queries
from reviewloom.llm.secret_scan import BASE62, SHAPE_RULES, SecretRule, scan_secrets
from tests.helpers import assert_rows, get_physical_plan, sample_dir
from tests.llm.corpora import documents, make_edge_case_texts, read_sample_rows

REFERENCE_PATTERNS = (
    (
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        8,
    ),
    ("access", "AKIA[A-Z0-9]+", 0, 16),
    ("hex", "[0-9a-f]+", 0, 32),
)
FRAGMENTS = (
    "password",
    "PassWD",
    "secret",
    "ſecret",
    "toKen",
    "to\u212aen",
    "api_key",
    "APIKEY",
    "apikey",
    "AKIA",
    "akia",
    "=",
    ":",
    " ",
    '"',
    "'",
    "ABCD1234",
    "0123456789abcdef",
    "0123456789abcdef",
    "f",
    "short",
    "é",
    "😀",
    "İ",
    "\n",
    "\x80",
)


def brute_force_scan(text: str | None) -> list[tuple[str, int, int]]:
    spans = [
        (kind, *match.span())
        for kind, pattern, group, min_length in REFERENCE_PATTERNS
        for match in re.finditer(pattern, text or "", re.ASCII)
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def collect_secret_spans(docs, *rules) -> list[tuple]:
    return [
        (row.doc_id, [tuple(secret[:3]) for secret in row.secrets])
        for row in scan_secrets(docs, *rules).collect()
    ]


def test_prefiltered_scan_matches_brute_force(spark):
    rng = random.Random(0)
    rows = [
        *make_edge_case_texts(),
        *((1000 + n, "".join(rng.choices(FRAGMENTS, k=60))) for n in range(1500)),
    ]
    rows.append(
        (-1, "0" * 31 + "api_key=abcdefgh " + "word " * 100_000 + "token: " + "a" * 40)
    )
    expected = [(doc_id, brute_force_scan(text)) for doc_id, text in rows]
    assert {span[0] for _, spans in expected for span in spans} == {
        "assign",
        "access",
        "hex",
    }
    assert sorted(
        collect_secret_spans(documents(spark, rows), SHAPE_RULES), key=repr
    ) == sorted(expected, key=repr)


def test_checksum_validation_rejects_false_positives(spark):
    body = "Zx" * 15
    checksum = "".join(
        BASE62[zlib.crc32(body.encode()) // 62**exponent % 62]
        for exponent in reversed(range(6))
    )
    texts = [
        f"é ghp_{body}{checksum}.",
        f"é ghp_{body}000000.",
        "Card no. 4111 1111 1111 1111",
        "Card no. 4111 1111 1111 1112",
        "IBAN: GB82 WEST 1234 5698 7654 32",
        "IBAN: GB83 WEST 1234 5698 7654 32",
    ]
    actual = dict(collect_secret_spans(documents(spark, list(enumerate(texts)))))
    assert actual == {
        0: [("crc_token", 2, 42)],
        1: [],
        2: [("card", 0, 28)],
        3: [],
        4: [("iban", 0, 33)],
        5: [],
    }


def test_custom_rule_marks_value_to_redact(spark):
    rule = SecretRule(
        "pin", ("pin",), r"(?i)pin (?P<value>\d+)", lambda digits: len(digits) == 4
    )
    (row,) = scan_secrets(
        documents(spark, [(1, "PIN 123, pin 1234")]), [rule]
    ).collect()
    assert [tuple(secret) for secret in row.secrets] == [("pin", 9, 17, 13)]


def test_empty_table(spark):
    assert collect_secret_spans(documents(spark, [])) == []


def test_report_matches_brute_force_without_shuffle(spark):
    expected = []
    for doc_id, text in read_sample_rows("documents", "doc_id", "text", scale="sf0.01"):
        spans = brute_force_scan(text)
        serialized_spans = ",".join(":".join(map(str, span)) for span in spans)
        counts = [
            sum(span[0] == kind for span in spans)
            for kind in ("assign", "access", "hex")
        ]
        expected.append(
            (
                doc_id,
                *counts,
                hashlib.sha256(serialized_spans.encode()).hexdigest(),
                serialized_spans,
            )
        )
    report = queries.secret_spans(spark, sample_dir("sf0.01"))
    assert any(row[-1] for row in expected)
    assert "Exchange" not in get_physical_plan(report)
    assert_rows(report, expected)
