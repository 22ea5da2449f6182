import math
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from reviewloom.llm import queries
from reviewloom.llm.packing import (
    assemble_sequences,
    chunk_documents,
    pack_chunks,
    pack_sum_of_squares,
)
from reviewloom.llm.tokenizing import Vocabulary, get_tokenizer_path
from tests.helpers import assert_rows, sample_dir
from tests.llm.corpora import (
    documents,
    clean_null_rows,
    make_edge_case_texts,
    read_sample_rows,
)
from tests.llm.test_token_files import BYTE_BPE, reference_token_ids


def expected_pieces(rows: list[tuple], capacity: int) -> list[tuple]:
    chunks = []
    for doc_id, text in clean_null_rows(rows):
        ids = reference_token_ids(BYTE_BPE, text, 0)
        for chunk_index, end in enumerate(reversed(range(len(ids), 0, -capacity))):
            start = max(end - capacity, 0)
            chunks.append(
                (doc_id, chunk_index, start, end - start, ids[start:end].tobytes())
            )
    return chunks


def count_gapless_sequences(chunks: list, capacity: int) -> int:
    sequence_lengths = Counter()
    for chunk in sorted(chunks, key=lambda chunk: chunk.offset):
        assert chunk.offset == sequence_lengths[chunk.sequence_id]
        sequence_lengths[chunk.sequence_id] += chunk.length
    assert max(sequence_lengths.values()) <= capacity
    return len(sequence_lengths)


@given(st.lists(st.integers(1, 12), max_size=60))
def test_every_placement_minimises_the_sum_of_squares(lengths):
    def placement_cost(gaps: list[int], sequence_id: int, length: int) -> int:
        counts = Counter(
            gap - length * (i == sequence_id) for i, gap in enumerate(gaps)
        )
        return sum(count**2 for gap, count in counts.items() if 0 < gap < 12)

    gaps = [12] * len(lengths)
    for length, sequence_id, offset in zip(
        lengths, *pack_sum_of_squares(np.array(lengths, np.int64), 12)
    ):
        min_cost = min(
            placement_cost(gaps, candidate, length)
            for candidate, gap in enumerate(gaps)
            if gap >= length
        )
        assert offset == 12 - gaps[sequence_id] <= 12 - length
        assert placement_cost(gaps, sequence_id, length) == min_cost
        gaps[sequence_id] -= length


def test_rejects_oversized_chunk():
    with pytest.raises(ValueError, match="between 1 and 4"):
        pack_sum_of_squares(np.array([5]), 4)


def test_edge_case_rows_are_chunked_packed_and_assembled_across_shards(spark):
    rows = make_edge_case_texts()
    vocabulary = Vocabulary.load(spark, get_tokenizer_path(BYTE_BPE), end_id=0)
    rows.append((500, "a" + " a" * 254))
    packed = pack_chunks(
        chunk_documents(documents(spark, rows), vocabulary, 128),
        128,
        pieces_per_shard=100,
    )
    assert_rows(packed.drop("sequence_id", "offset"), expected_pieces(rows, 128))

    chunks = packed.orderBy("offset").collect()
    sequences = defaultdict(bytes)
    for chunk in chunks:
        sequences[chunk.sequence_id] += chunk.ids
    assert count_gapless_sequences(chunks, 128) < len(chunks)
    assert_rows(
        assemble_sequences(packed).select("sequence_id", "ids"), sequences.items()
    )


def test_empty_table(spark):
    assert queries.plan_production_packing(documents(spark, [])).isEmpty()


def test_report_is_exact_and_within_one_percent_of_minimum_sequence_count(spark):
    expected = expected_pieces(
        read_sample_rows("documents", "doc_id", "text", scale="sf0.01"), 2048
    )
    report = queries.packed_pieces(spark, sample_dir("sf0.01"))
    assert_rows(
        report.drop("sequence_id", "offset"),
        [(*chunk[:4], zlib.crc32(chunk[4])) for chunk in expected],
    )
    min_sequences = math.ceil(sum(chunk[3] for chunk in expected) / 2048)
    assert count_gapless_sequences(report.collect(), 2048) <= 1.01 * min_sequences
