"""Credential detection in text.

An Aho-Corasick automaton finds the keywords of all rules in one pass. A rule's regex runs only at keyword hits,
anchored at the hit, and a match is reported only if its value passes the rule's validator, such as a checksum
test. The scan is map-only and needs no shuffle.
"""

import re
import string
import zlib
from collections import defaultdict
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import reduce

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame

from reviewloom.llm.batches import split_text_batches
from reviewloom.llm.tables import text_or_empty

SECRETS_SCHEMA = (
    "array<struct<kind: string, start: long, end: long, value_start: long>>"
)
SECRETS_TYPE = pa.list_(
    pa.struct(
        {
            "kind": pa.string(),
            "start": pa.int64(),
            "end": pa.int64(),
            "value_start": pa.int64(),
        }
    )
)

BASE62 = string.digits + string.ascii_uppercase + string.ascii_lowercase
MIN_HEX_RUN = 32

# A run of hex digits has no literal keyword, so its first digit is replaced with this marker in the automaton's
# input. The rest of that input is ASCII, so the marker cannot collide.
HEX_RUN_MARKER = "\x80"
HEX_FLAGS = bytes(chr(code) in "0123456789abcdef" for code in range(256))


@dataclass(frozen=True)
class SecretRule:
    """A detection rule. Matches of ``pattern`` must start with one of the lowercase ``keywords``, ignoring case.

    The secret is the ``value`` capture group, or the whole match if there is none. It must satisfy ``is_valid``.
    """

    kind: str
    keywords: tuple[str, ...]
    pattern: str
    is_valid: Callable[[str], bool] = bool


def min_length_validator(min_length: int) -> Callable[[str], bool]:
    return lambda value: len(value) >= min_length


def has_crc32_suffix(token: str) -> bool:
    """Check whether the last six characters are the base62 CRC-32 of the payload between the prefix and checksum."""
    body = token.partition("_")[2]
    return reduce(
        lambda acc, digit: acc * 62 + BASE62.index(digit), body[-6:], 0
    ) == zlib.crc32(body[:-6].encode())


def has_luhn_digit(number: str) -> bool:
    digits = [int(digit) for digit in reversed(number) if digit.isdigit()]
    return (
        sum(digits[::2]) + sum(sum(divmod(2 * digit, 10)) for digit in digits[1::2])
    ) % 10 == 0


def has_mod97_digits(iban: str) -> bool:
    compact = iban.replace(" ", "")
    return (
        int("".join(str(int(char, 36)) for char in compact[4:] + compact[:4])) % 97 == 1
    )


SHAPE_RULES = (
    SecretRule(
        "assign",
        ("password", "passwd", "secret", "token", "apikey", "api_key"),
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?(?P<value>[A-Za-z0-9+/_.=-]+)""",
        min_length_validator(8),
    ),
    SecretRule("access", ("akia",), r"AKIA[A-Z0-9]+", min_length_validator(16)),
    SecretRule(
        "hex", (HEX_RUN_MARKER,), r"[0-9a-f]+", min_length_validator(MIN_HEX_RUN)
    ),
)
CHECKSUM_RULES = (
    SecretRule(
        "crc_token",
        ("ghp_", "gho_", "ghu_", "ghs_", "ghr_", "npm_"),
        r"(?:gh[pousr]|npm)_[A-Za-z0-9]{36}(?![A-Za-z0-9])",
        has_crc32_suffix,
    ),
    SecretRule(
        "card",
        ("card", "visa", "amex"),
        r"(?i)(?:card|visa|amex)\b[^0-9\n]{0,20}(?P<value>[0-9](?:[ -]?[0-9]){12,18})(?![0-9])",
        has_luhn_digit,
    ),
    SecretRule(
        "iban",
        ("iban",),
        r"(?i:iban)\W{0,4}(?P<value>[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?)\b",
        has_mod97_digits,
    ),
)
DEFAULT_RULES = SHAPE_RULES + CHECKSUM_RULES


def scan_secrets(
    docs: DataFrame, rules: Sequence[SecretRule] = DEFAULT_RULES
) -> DataFrame:
    """Return ``doc_id, secrets`` for each row of ``docs``, including duplicate rows and null ids.

    Each secret has a ``kind``, the ``start`` and exclusive ``end`` of its match, and the ``value_start`` of the part
    to redact. Offsets are in code points. Matches of each kind are leftmost and non-overlapping; a match that fails
    validation is dropped but still consumes its span. Secrets are sorted by start, then by rule order. Texts are
    never truncated; null and empty texts have no secrets. Other columns are ignored. Empty input produces no rows.
    """
    if not rules:
        raise ValueError("there must be at least one rule")

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scanner = _Scanner(rules)
        for batch in split_text_batches(batches):
            secrets = pa.array(
                [scanner.find(text) for text in batch["text"].to_pylist()], SECRETS_TYPE
            )
            yield pa.record_batch({"doc_id": batch["doc_id"], "secrets": secrets})

    texts = docs.select(
        docs["doc_id"].cast("long"), text_or_empty().cast("binary").alias("text")
    )
    return texts.mapInArrow(scan_partition, f"doc_id long, secrets {SECRETS_SCHEMA}")


class _Scanner:
    def __init__(self, rules: Sequence[SecretRule]):
        self.rules = rules
        self.patterns = [re.compile(rule.pattern, re.ASCII) for rule in rules]
        rule_ids_by_keyword = defaultdict(list)
        for rule_id, rule in enumerate(rules):
            for keyword in rule.keywords:
                rule_ids_by_keyword[keyword].append(rule_id)
        self.automaton = ahocorasick.Automaton()
        for keyword, rule_ids in rule_ids_by_keyword.items():
            self.automaton.add_word(keyword, (len(keyword), rule_ids))
        self.automaton.make_automaton()

    def find(self, text_bytes: bytes) -> list[tuple[str, int, int, int]]:
        text = text_bytes.decode(errors="replace")
        hits = self.automaton.iter(_normalize_for_keyword_search(text))
        secrets, resume_at = [], [0] * len(self.rules)
        for start, rule_id in sorted(
            (end + 1 - size, rule_id)
            for end, (size, rule_ids) in hits
            for rule_id in rule_ids
        ):
            if start >= resume_at[rule_id] and (
                match := self.patterns[rule_id].match(text, start)
            ):
                resume_at[rule_id] = match.end()
                value_group = match.re.groupindex.get("value", 0)
                if self.rules[rule_id].is_valid(match[value_group]):
                    secrets.append(
                        (
                            self.rules[rule_id].kind,
                            start,
                            match.end(),
                            match.start(value_group),
                        )
                    )
        return secrets


def _normalize_for_keyword_search(text: str) -> str:
    """Convert ``text`` to lowercase ASCII and mark long hex runs, preserving code point offsets."""
    ascii_bytes = text.encode("ascii", "replace")
    normalized = bytearray(ascii_bytes.lower())
    hex_flags = b"\0" + ascii_bytes.translate(HEX_FLAGS)
    start = -1
    while (start := hex_flags.find(b"\0" + b"\1" * MIN_HEX_RUN, start + 1)) >= 0:
        normalized[start] = ord(HEX_RUN_MARKER)
    return normalized.decode("latin-1")
