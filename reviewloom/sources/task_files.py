"""Byte-level file access on executors, for cases that Spark's readers do not support: copying archive contents
verbatim, detecting a byte-order mark, and splitting a file on blank lines with mixed line endings.
"""

import gzip
import math
import re
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession

ARCHIVE_SUFFIX = ".gz"
ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}


def resolve_arrow_path(path: str) -> tuple[fs.FileSystem, str]:
    """Return the Arrow file system and path for a qualified Hadoop path such as ``file:/a`` or ``s3a://bucket/a``."""
    scheme, authority, uri_path = re.fullmatch(
        r"([\w+.-]+):(?://([^/]*))?(/.*)", path
    ).groups("")
    return fs.FileSystem.from_uri(
        f"{ARROW_SCHEMES.get(scheme, scheme)}://{authority}{quote(uri_path)}"
    )


@contextmanager
def open_unpacked(path: str) -> Iterator[BinaryIO]:
    """Open a file as a binary stream, decompressing it on the fly if it is gzipped."""
    file_system, arrow_path = resolve_arrow_path(path)
    with file_system.open_input_file(arrow_path) as file:
        yield (
            gzip.GzipFile(fileobj=file, mode="rb")
            if path.endswith(ARCHIVE_SUFFIX)
            else file
        )


def flat_map_on_executors[Item](
    spark: SparkSession,
    items: Sequence[Item],
    func: Callable[[Item], Iterable[pa.RecordBatch]],
    schema: str,
    items_per_task: int = 1,
) -> DataFrame:
    """Flat-map ``func`` over ``items`` into a DataFrame. The task count depends on item count, not cluster size."""

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for index in batch["id"].to_pylist():
                yield from func(items[index])

    return spark.range(
        0, len(items), 1, max(1, math.ceil(len(items) / items_per_task))
    ).mapInArrow(process_partition, schema)


def map_files(
    spark: SparkSession,
    names: Sequence[str],
    func: Callable[[str], str],
    files_per_task: int = 1,
) -> dict[str, str]:
    """Apply ``func`` to each file name on the executors and collect its short string results, keyed by name."""

    def process_file(name: str) -> list[pa.RecordBatch]:
        return [pa.record_batch({"name": [name], "answer": [func(name)]})]

    if not names:
        return {}
    return dict(
        flat_map_on_executors(
            spark, names, process_file, "name string, answer string", files_per_task
        ).collect()
    )
