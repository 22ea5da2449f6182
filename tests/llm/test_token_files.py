import json
import random
import zlib
from functools import cache
from itertools import accumulate, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Regex, Tokenizer, normalizers, pre_tokenizers

from reviewloom.llm import bit_packing, queries, token_files, tokenizing
from reviewloom.llm.bit_packing import (
    TokenFileReader,
    required_bit_width,
    pack_bits,
    unpack_bits,
    write_token_file,
)
from reviewloom.llm.token_files import (
    read_manifest,
    read_token_files,
    write_token_files,
)
from reviewloom.llm.tokenizing import Vocabulary, WordEncoder, get_tokenizer_path
from reviewloom.runtime.session import session_settings
from tests.helpers import assert_rows, collect_rows, sample_dir
from tests.llm.corpora import (
    documents,
    clean_null_rows,
    make_edge_case_texts,
    read_sample_rows,
)
from tests.test_resilience import fail_after_first_attempt

WORD_BPE = "word_bpe_49k.json"
BYTE_BPE = "byte_bpe_50k.json"
FRAGMENTS = (
    *"aZ7.,'!<",
    " ",
    " ",
    " ",
    "\n",
    "\t",
    "\r",
    "\x1c",
    "\x85",
    "\u00a0",
    "\u2003",
    "\u3000",
    "\u0301",
    "\u0338",
    "é",
    "Σ",
    "İ",
    "😀",
    "語",
    "'s",
    "'ll",
    "word",
    "<|endoftext|>",
    "<|startoftext|>",
)


@cache
def library_tokenizer(name: str) -> Tokenizer:
    return Tokenizer.from_file(get_tokenizer_path(name))


def reference_token_ids(name: str, text: str, end_id: int) -> np.ndarray:
    return np.array(
        [*library_tokenizer(name).encode(text, add_special_tokens=False).ids, end_id],
        "<u4",
    )


def assert_matches_reference_tokenizer(encoder: WordEncoder, texts: list[str]) -> None:
    ids, offsets = encoder.encode(pa.array(["skipped", *texts])[1:])
    expected = encoder.tokenizer.encode_batch(texts, add_special_tokens=False)
    for text, (start, end), encoding in zip(
        texts, pairwise(offsets), expected, strict=True
    ):
        assert ids[start:end].tolist() == encoding.ids, repr(text)


@pytest.mark.parametrize("name", [WORD_BPE, BYTE_BPE])
def test_word_by_word_encoding_equals_whole_text_encoding(name, monkeypatch):
    monkeypatch.setattr(tokenizing, "MAX_CACHED_WORDS", 20_000)
    encoder = WordEncoder(Path(get_tokenizer_path(name)).read_text())
    rng = random.Random(0)
    assert encoder.cuts_words
    assert_matches_reference_tokenizer(encoder, ["", ""])
    for _ in range(4):
        assert_matches_reference_tokenizer(
            encoder, ["".join(rng.choices(FRAGMENTS, k=n % 30)) for n in range(6000)]
        )


def test_add_prefix_space_disables_word_splitting():
    config = json.loads(Path(get_tokenizer_path(BYTE_BPE)).read_text())
    config["pre_tokenizer"]["add_prefix_space"] = True
    encoder = WordEncoder(json.dumps(config))
    assert not encoder.cuts_words
    assert_matches_reference_tokenizer(encoder, ["One, two.\nThree", ""])


@pytest.mark.parametrize("name", [WORD_BPE, BYTE_BPE])
def test_alphabetic_words_use_fast_path(name, monkeypatch):
    encoder = WordEncoder(Path(get_tokenizer_path(name)).read_text())
    rng = random.Random(0)
    slow_path_words = []
    encode_slow_path = encoder._by_all_steps
    monkeypatch.setattr(
        encoder,
        "_by_all_steps",
        lambda words: slow_path_words.extend(words) or encode_slow_path(words),
    )
    assert_matches_reference_tokenizer(
        encoder, ["Crème brûlée à été in Łódź for McCoy's 2nd Straßenfest"]
    )
    assert slow_path_words == [" McCoy's", " 2nd"]
    characters = tokenizing.LETTERS + "×÷'.\u0301" * 3 + " \n" * 25
    assert_matches_reference_tokenizer(
        encoder, ["".join(rng.choices(characters, k=n % 40)) for n in range(6000)]
    )


@pytest.mark.parametrize("rule", ["added token", "replacement", "split"])
def test_word_specific_tokenizer_rules_are_applied(rule):
    tokenizer = Tokenizer.from_file(get_tokenizer_path(BYTE_BPE))
    if rule == "added token":
        tokenizer.add_tokens(["ashes"])
    elif rule == "replacement":
        tokenizer.normalizer = normalizers.Replace("ashes", "ads")
    else:
        split = pre_tokenizers.Split(Regex("ashes"), "isolated")
        tokenizer.pre_tokenizer = pre_tokenizers.Sequence(
            [split, tokenizer.pre_tokenizer]
        )
    assert_matches_reference_tokenizer(WordEncoder(tokenizer.to_str()), ["two leashes"])


@pytest.mark.parametrize("width", range(1, 33))
def test_packed_bit_layout_matches_format_spec(width):
    for n_ids in (0, 1, 63, 64, 131):
        ids = (
            np.random.default_rng(n_ids).integers(0, 2**width, n_ids).astype(np.uint32)
        )
        packed = pack_bits(ids, width)
        expected_int = sum(int(value) << (i * width) for i, value in enumerate(ids))
        assert packed == expected_int.to_bytes((n_ids * width + 7) // 8, "little")
        assert unpack_bits(packed, width, n_ids).tolist() == ids.tolist()


def test_required_bit_width_is_minimal():
    assert [
        required_bit_width(n) for n in (1, 2, 3, 32_000, 2**15, 2**15 + 1, 100_000)
    ] == [1, 1, 2, 15, 15, 16, 17]
    with pytest.raises(ValueError, match="does not fit"):
        pack_bits(np.array([8]), 3)


def test_random_access_across_blocks(monkeypatch):
    monkeypatch.setattr(bit_packing, "BLOCK_TOKENS", 64)
    ids = np.arange(256, dtype=np.uint32) * 7
    stream = pa.BufferOutputStream()
    batches = [
        (np.array([1, 2]), ids[:70], np.array([0, 5, 70])),
        (np.array([9]), ids[70:], np.array([0, 186])),
    ]
    write_token_file(stream, batches, 11)
    content = stream.getvalue()
    reader = TokenFileReader(pa.BufferReader(content))
    assert (reader.doc_ids.tolist(), reader.doc_bounds.tolist()) == (
        [1, 2, 9],
        [0, 5, 70, 256],
    )
    for start, stop in [(0, 256), (0, 0), (63, 65), (64, 128), (255, 256), (256, 256)]:
        assert reader.tokens(start, stop).tolist() == ids[start:stop].tolist()
    with pytest.raises(ValueError, match="not a complete"):
        TokenFileReader(pa.BufferReader(content[:-1]))


def test_round_trip_with_multiple_files(spark, tmp_path):
    rows = make_edge_case_texts()
    output_dir = str(tmp_path / "corpus [1]")
    vocabulary = Vocabulary.load(spark, get_tokenizer_path(WORD_BPE), end_id=1)
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        write_token_files(documents(spark, rows), output_dir, vocabulary)
    assert read_manifest(spark, output_dir).count() > 1

    doc_ids, starts, ids = zip(
        *sorted(
            collect_rows(read_token_files(spark, output_dir)), key=lambda row: row[1]
        )
    )
    expected = sorted(
        (doc_id, reference_token_ids(WORD_BPE, text, 1).tobytes())
        for doc_id, text in clean_null_rows(rows)
    )
    assert sorted(zip(doc_ids, ids)) == expected
    assert list(doc_ids) == sorted(doc_ids)
    assert list(starts) == [
        0,
        *accumulate(len(token_bytes) // 4 for token_bytes in ids[:-1]),
    ]
    assert sum(
        file.stat().st_size for file in Path(output_dir).glob("*.bits")
    ) < 0.51 * sum(map(len, ids))

    rows_in_range = [row for row in zip(doc_ids, starts, ids) if 64 <= row[0] <= 92]
    assert_rows(read_token_files(spark, output_dir, 64, 92), rows_in_range)
    with pytest.raises(FileExistsError):
        write_token_files(documents(spark, rows), output_dir, vocabulary)


def test_file_count_scales_with_corpus_size(spark, tmp_path):
    vocabulary = Vocabulary.load(spark, get_tokenizer_path(WORD_BPE), end_id=1)
    docs = documents(spark, [(n, "one") for n in range(600)])
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        write_token_files(docs, str(tmp_path), vocabulary, docs_per_file=50)
    doc_counts = [file.n_docs for file in read_manifest(spark, str(tmp_path)).collect()]
    assert len(doc_counts) == 12 and max(doc_counts) <= 60
    assert_rows(
        read_token_files(spark, str(tmp_path)).drop("ids"),
        [(n, 2 * n) for n in range(600)],
    )


def test_orphan_files_from_failed_task_attempts_are_ignored(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(
        token_files, "write_token_file", fail_after_first_attempt(write_token_file)
    )
    vocabulary = Vocabulary.load(spark, get_tokenizer_path(WORD_BPE), end_id=1)
    write_token_files(
        documents(spark, [(1, "one"), (2, "two")]), str(tmp_path), vocabulary
    )
    assert (
        len(list(tmp_path.glob("*.bits")))
        == 2 * read_manifest(spark, str(tmp_path)).count()
    )
    assert_rows(read_token_files(spark, str(tmp_path)).drop("ids"), [(1, 0), (2, 2)])


def test_empty_table(spark, tmp_path):
    write_token_files(
        documents(spark, []),
        str(tmp_path),
        Vocabulary.load(spark, get_tokenizer_path(WORD_BPE), 1),
    )
    assert read_token_files(spark, str(tmp_path)).isEmpty()


def test_report_matches_reference_tokenizer(spark):
    expected, start = [], 0
    for doc_id, text in sorted(read_sample_rows("documents", "doc_id", "text")):
        ids = reference_token_ids(WORD_BPE, text, 1)
        expected.append((doc_id, start, len(ids), zlib.crc32(ids)))
        start += len(ids)
    assert_rows(queries.token_file_index(spark, sample_dir("sf0.001")), expected)
