"""Readers for raw review and taxonomy files, plain or gzipped."""

import codecs
from collections.abc import Iterator, Sequence
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    decode,
    endswith,
    left,
    length,
    lit,
    monotonically_increasing_id,
    octet_length,
    replace,
    url_decode,
    when,
    xxhash64,
)

from reviewloom.functions.records import normalize_line_endings
from reviewloom.runtime.session import checkpoint
from reviewloom.runtime.sizing import compute_split_bytes
from reviewloom.sources import folders
from reviewloom.sources.record_splits import Split, plan_splits, read_records
from reviewloom.sources.task_files import (
    ARCHIVE_SUFFIX,
    map_files,
    open_unpacked,
    flat_map_on_executors,
)

TAXONOMY_ENCODING = "ISO-8859-1"
BOM_CHECKS_PER_TASK = 256

Paths = str | Sequence[str]


def source_file_name() -> Column:
    """Return each row's source file name, URL-decoded and without the archive suffix."""
    encoded_name = col("_metadata.file_name")
    without_suffix = left(encoded_name, length(encoded_name) - len(ARCHIVE_SUFFIX))
    stem = when(encoded_name.endswith(ARCHIVE_SUFFIX), without_suffix).otherwise(
        encoded_name
    )
    decoded_name = url_decode(replace(stem, lit("+"), lit("%2B")))
    return (
        when(encoded_name.contains("%"), decoded_name)
        .otherwise(stem)
        .alias("file_name")
    )


def _to_glob_patterns(paths: Paths) -> list[str]:
    return [
        folders.escape_pattern(path)
        for path in ([paths] if isinstance(paths, str) else paths)
    ]


def _read_lines(spark: SparkSession, paths: Paths) -> DataFrame:
    return spark.read.text(
        _to_glob_patterns(paths), lineSep="\n", recursiveFileLookup=True
    )


def _split_files_by_bom(
    spark: SparkSession, paths: Paths
) -> tuple[list[str], list[str]]:
    """Return the files without and with a UTF-8 byte order mark (BOM), which Spark's text source strips."""

    def read_prefix_hex(path: str) -> str:
        with open_unpacked(path) as stream:
            return stream.read(len(codecs.BOM_UTF8)).hex()

    files = list(map(unquote, _read_lines(spark, paths).inputFiles()))
    non_bom_files = []
    bom_files = []
    for file, prefix_hex in map_files(
        spark, files, read_prefix_hex, BOM_CHECKS_PER_TASK
    ).items():
        (bom_files if prefix_hex == codecs.BOM_UTF8.hex() else non_bom_files).append(
            file
        )
    return non_bom_files, bom_files


def read_text_archives(spark: SparkSession, paths: Paths) -> DataFrame:
    """Read text files or folders as ``file_name, line_bytes``, with lines undecoded and the trailing LF removed."""
    non_bom_files, bom_files = _split_files_by_bom(spark, paths)
    lines = _read_lines(spark, non_bom_files).select(
        source_file_name(), col("value").cast("binary").alias("line_bytes")
    )
    return (
        lines.union(
            _restore_bom(_read_numbered_lines(spark, bom_files)).drop("line_no")
        )
        if bom_files
        else lines
    )


def read_raw_records(
    spark: SparkSession, paths: Paths, lone_cr_ends_line: bool = False
) -> DataFrame:
    """Read blank-line-delimited records from review files verbatim, as ``file_name, record_text``.

    LF and CRLF line endings may be mixed. With ``lone_cr_ends_line``, a lone CR also ends a line and all become LF.
    """

    def read_splits(splits: list[Split]) -> Iterator[pa.RecordBatch]:
        for split in splits:
            file_name = split.path.rpartition("/")[2].removesuffix(ARCHIVE_SUFFIX)
            for records in filter(None, read_records(split, lone_cr_ends_line)):
                yield pa.record_batch(
                    {
                        "file_name": pa.repeat(file_name, len(records)),
                        "record_text": records,
                    }
                )

    files = spark.read.load(
        _to_glob_patterns(paths), format="binaryFile", recursiveFileLookup=True
    )
    file_sizes = files.select("path", "length").collect()
    tasks = plan_splits(
        file_sizes, compute_split_bytes(spark, sum(size for _, size in file_sizes))
    )
    records = flat_map_on_executors(
        spark, tasks, read_splits, "file_name string, record_text binary"
    )
    return records.withColumn("record_text", col("record_text").cast("string"))


def read_review_records(spark: SparkSession, paths: Paths) -> DataFrame:
    """Read review records as ``file_name, record_text, n_lines``, with line endings normalized to LF."""
    records = read_raw_records(spark, paths).withColumn(
        "record_text", normalize_line_endings("record_text")
    )
    return records.withColumn("n_lines", F.size(F.split("record_text", "\n")))


def decode_lines(lines: DataFrame, encoding: str = TAXONOMY_ENCODING) -> DataFrame:
    """Replace ``line_bytes`` with the decoded ``line_text``."""
    return lines.withColumn("line_text", decode("line_bytes", encoding)).drop(
        "line_bytes"
    )


def read_taxonomy_lines(
    spark: SparkSession,
    paths: Paths,
    encoding: str = TAXONOMY_ENCODING,
    full_paths: bool = False,
) -> DataFrame:
    """Read taxonomy files as ``file_name, line_no, line_text``, with 1-based line numbers.

    Set ``full_paths`` to identify files by full path, which is required when files in different folders share a name.
    """
    non_bom_files, bom_files = _split_files_by_bom(spark, paths)
    lines = _read_numbered_lines(spark, non_bom_files, full_paths)
    if bom_files:
        lines = lines.union(
            _restore_bom(_read_numbered_lines(spark, bom_files, full_paths))
        )
    return decode_lines(lines, encoding)


def _read_numbered_lines(
    spark: SparkSession, paths: Paths, full_paths: bool = False
) -> DataFrame:
    """Read text files as ``file_name, line_no, line_bytes``.

    Lines are numbered within each file split and then offset by the line counts of the preceding splits, so
    no file has to pass through a single task. The checkpoint keeps the nondeterministic scan IDs stable.
    """
    path = col("_metadata.file_path")
    lines = checkpoint(
        _read_lines(spark, paths).select(
            path.alias("file_name") if full_paths else source_file_name(),
            xxhash64(path).alias("file"),
            col("_metadata.file_block_start").alias("split"),
            monotonically_increasing_id().alias("scan_id"),
            col("value").cast("binary").alias("line_bytes"),
        )
    )
    split_stats = lines.groupBy("file", "split").agg(
        count("*").alias("n"), F.max("scan_id").alias("last_id")
    )
    last_line_no = F.sum("n").over(Window.partitionBy("file").orderBy("split"))
    offsets = split_stats.select(
        "file", "split", (last_line_no - col("last_id")).alias("shift")
    )
    line_no = (col("scan_id") + col("shift")).alias("line_no")
    return lines.join(offsets, ["file", "split"]).select(
        "file_name", line_no, "line_bytes"
    )


def _restore_bom(lines: DataFrame) -> DataFrame:
    bom_prefix = when(col("line_no") == 1, lit(codecs.BOM_UTF8)).otherwise(lit(b""))
    return lines.withColumn("line_bytes", concat(bom_prefix, "line_bytes"))


def compute_file_line_stats(lines: DataFrame) -> DataFrame:
    """Return ``file_name, n_lines, n_bytes`` for each file's non-empty lines, excluding line endings."""
    line = col("line_bytes")
    n_bytes = octet_length(line) - endswith(line, lit(b"\r")).cast("int")
    non_empty_lines = lines.select("file_name", n_bytes.alias("n_bytes")).filter(
        col("n_bytes") > 0
    )
    return non_empty_lines.groupBy("file_name").agg(
        count("*").alias("n_lines"), F.sum("n_bytes").alias("n_bytes")
    )
