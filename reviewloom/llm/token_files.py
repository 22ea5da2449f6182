"""Read and write a tokenized corpus as bit-packed binary files sorted by ``doc_id``.

Documents are range-partitioned, and each task streams its partition to one file. A Parquet manifest, written last,
lists the files and their token offsets in the corpus. It excludes files from failed or duplicate task attempts.
"""

import math
import uuid
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, xxhash64

from reviewloom.llm.batches import slice_by_size, split_text_batches, to_binary
from reviewloom.llm.bit_packing import (
    TokenFileReader,
    required_bit_width,
    write_token_file,
)
from reviewloom.llm.tables import select_texts_with_id, write_table
from reviewloom.llm.tokenizing import Vocabulary
from reviewloom.runtime.session import (
    SHUFFLE_PARTITIONS_KEY,
    session_settings,
    get_shuffle_partitions,
)
from reviewloom.sources.folders import (
    create_folder,
    exists,
    qualify_path,
    read_parquet_folders,
)
from reviewloom.sources.task_files import resolve_arrow_path

FILES_SCHEMA = "part long, file string, first_doc_id long, last_doc_id long, n_docs long, n_tokens long"
MANIFEST_SCHEMA = f"{FILES_SCHEMA}, start long"
DOCS_PER_FILE = 2**17
ENCODE_BYTES = 2**21
READ_TOKENS = 2**20
MIN_ID, MAX_ID = -(2**63), 2**63 - 1


def write_token_files(
    docs: DataFrame,
    folder: str,
    vocabulary: Vocabulary,
    docs_per_file: int = DOCS_PER_FILE,
) -> None:
    """Tokenize each document in full and write its token ids at the minimum bit width for ``vocabulary``.

    The corpus is range-partitioned into at most roughly ``docs_per_file`` documents per partition, which bounds
    both task size and the per-file index. Spark may coalesce small adjacent partitions.

    A null or empty text is encoded as just the end id. Rows with a null ``doc_id`` are dropped. Rows with
    duplicate ids are all written, ordered by a hash of the text. Empty input produces an empty manifest. Other
    columns are ignored. Raises ``FileExistsError`` if the folder already contains a corpus.
    """
    spark = docs.sparkSession
    folder, bit_width = qualify_path(spark, folder), required_bit_width(
        vocabulary.n_ids
    )
    if exists(spark, f"{folder}/manifest"):
        raise FileExistsError(f"{folder} already holds token files")
    create_folder(spark, folder)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        text_batches = split_text_batches(batches, budget=ENCODE_BYTES)
        encoded_batches = (
            (batch["doc_id"].to_numpy(), *vocabulary.encode(batch["text"]))
            for batch in text_batches
        )
        if (first_batch := next(encoded_batches, None)) is None:
            return
        partition_id = TaskContext.get().partitionId()
        file_name = f"tokens-{partition_id:06d}-{uuid.uuid4().hex}.bits"
        file_system, path = resolve_arrow_path(f"{folder}/{file_name}")
        with file_system.open_output_stream(path) as stream:
            doc_ids, n_tokens = write_token_file(
                stream, chain([first_batch], encoded_batches), bit_width
            )
        entry = {
            "part": partition_id,
            "file": file_name,
            "first_doc_id": doc_ids[0],
            "last_doc_id": doc_ids[-1],
        }
        yield pa.RecordBatch.from_pylist(
            [entry | {"n_docs": len(doc_ids), "n_tokens": n_tokens}]
        )

    texts = select_texts_with_id(docs)
    sort_keys = ["doc_id", xxhash64("text")]
    n_partitions = max(
        get_shuffle_partitions(spark), math.ceil(texts.count() / docs_per_file)
    )
    # An unpartitioned window is safe here because there is only one row per file.
    start_offset = F.sum("n_tokens").over(Window.orderBy("part")) - col("n_tokens")
    with session_settings(spark, {SHUFFLE_PARTITIONS_KEY: str(n_partitions)}):
        sorted_texts = texts.repartitionByRange(*sort_keys).sortWithinPartitions(
            *sort_keys
        )
        write_table(
            sorted_texts.mapInArrow(write_partition, FILES_SCHEMA).withColumn(
                "start", start_offset
            ),
            f"{folder}/manifest",
        )


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    return read_parquet_folders(spark, [f"{folder}/manifest"], MANIFEST_SCHEMA)


def read_token_files(
    spark: SparkSession,
    folder: str,
    first_doc_id: int = MIN_ID,
    last_doc_id: int = MAX_ID,
) -> DataFrame:
    """Return ``doc_id, start, ids`` for an inclusive ``doc_id`` range, skipping files and blocks outside it.

    ``start`` is the document's token offset in the corpus; ``ids`` holds little-endian unsigned 32-bit integers.
    """
    folder = qualify_path(spark, folder)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
            file_system, path = resolve_arrow_path(f"{folder}/{entry['file']}")
            with file_system.open_input_file(path) as file:
                yield from _read_document_batches(
                    TokenFileReader(file), entry["start"], first_doc_id, last_doc_id
                )

    overlaps_range = (col("last_doc_id") >= first_doc_id) & (
        col("first_doc_id") <= last_doc_id
    )
    files = read_manifest(spark, folder).filter(overlaps_range)
    partitioned_files = files.repartitionByRange(max(files.count(), 1), "part")
    return partitioned_files.mapInArrow(
        read_partition, "doc_id long, start long, ids binary"
    )


def _read_document_batches(
    file: TokenFileReader, file_start: int, first_doc_id: int, last_doc_id: int
) -> Iterator[pa.RecordBatch]:
    start = np.searchsorted(file.doc_ids, first_doc_id)
    stop = np.searchsorted(file.doc_ids, last_doc_id, "right")
    doc_ids = file.doc_ids[start:stop]
    doc_offsets = file.doc_bounds[start : stop + 1]
    for doc_slice in slice_by_size(np.diff(doc_offsets), READ_TOKENS):
        offsets = doc_offsets[doc_slice.start : doc_slice.stop + 1]
        token_ids = to_binary(
            file.tokens(offsets[0], offsets[-1]), offsets - offsets[0]
        )
        yield pa.record_batch(
            {
                "doc_id": doc_ids[doc_slice],
                "start": file_start + offsets[:-1],
                "ids": token_ids,
            }
        )
