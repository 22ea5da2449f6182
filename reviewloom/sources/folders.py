"""Folder utilities for any Hadoop-compatible file system.

Output is committed atomically by renaming a staging folder, so readers never see partial writes. Nothing is
overwritten or deleted: a table is replaced by adding a snapshot with a higher number.
"""

import json
import posixpath
import re
import uuid
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from urllib.parse import unquote, urlsplit

from pyspark.sql import DataFrame, SparkSession

from reviewloom.runtime.session import resolve_hadoop_path, map_concurrently

SNAPSHOT_KEY = "snapshot"


def exists(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.isFile(hadoop_path)


def create_folder(spark: SparkSession, path: str) -> None:
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    file_system.mkdirs(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return ``path`` as an absolute path with a scheme, so it resolves identically on every node."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def escape_pattern(path: str) -> str:
    """Escape glob characters in ``path`` so that Spark's readers treat it literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def list_files(spark: SparkSession, folder: str) -> list[str]:
    """Recursively list file paths relative to ``folder``, skipping names that start with ``_`` or ``.``."""
    file_system, hadoop_path = resolve_hadoop_path(spark, folder)
    root = file_system.makeQualified(hadoop_path).toUri().getPath().rstrip("/") + "/"
    files = spark.read.load(
        escape_pattern(folder), format="binaryFile", recursiveFileLookup=True
    ).inputFiles()
    return sorted(unquote(urlsplit(file).path).removeprefix(root) for file in files)


def list_hidden_entries(
    spark: SparkSession, folder: str, subfolders: Iterable[str]
) -> list[str]:
    """List the entries in ``subfolders`` that :func:`list_files` skips, excluding checksums and success markers."""
    hidden_entries = []
    for subfolder in subfolders:
        file_system, pattern = resolve_hadoop_path(
            spark, escape_pattern(f"{folder}/{subfolder}") + "/[_.]*"
        )
        names = (
            status.getPath().getName()
            for status in file_system.globStatus(pattern) or ()
        )
        hidden_entries += [
            posixpath.join(subfolder, name)
            for name in names
            if not name.endswith((".crc", "_SUCCESS"))
        ]
    return sorted(hidden_entries)


def list_partition_values(
    spark: SparkSession, parent: str, key: str, depth: int = 0
) -> list[int]:
    """Return the sorted values of the ``<key>=<number>`` partition folders ``depth`` levels below ``parent``."""
    file_system, pattern = resolve_hadoop_path(
        spark, f"{escape_pattern(parent)}{'/*' * depth}/{key}=*"
    )
    names = (
        status.getPath().getName() for status in file_system.globStatus(pattern) or ()
    )
    return sorted(int(name.partition("=")[2]) for name in names)


@contextmanager
def committed(spark: SparkSession, path: str) -> Iterator[str]:
    """Yield a hidden staging folder, and rename it to ``path`` if the ``with`` block succeeds."""
    staging_path = create_staging_folder(spark, path.rpartition("/")[0])
    yield staging_path
    commit(spark, staging_path, path)


@contextmanager
def new_snapshot(spark: SparkSession, folder: str) -> Iterator[str]:
    """Like :func:`committed`, but commit the next snapshot of ``folder``. With concurrent jobs, the last commit wins."""
    staging_path = create_staging_folder(spark, folder)
    yield staging_path
    commit(
        spark,
        staging_path,
        f"{folder}/{SNAPSHOT_KEY}={max(list_partition_values(spark, folder, SNAPSHOT_KEY), default=0) + 1}",
    )


def create_staging_folder(spark: SparkSession, parent: str) -> str:
    """Create a hidden staging folder in ``parent`` and return its path."""
    staging_path = f"{parent}/_draft-{uuid.uuid4().hex}"
    create_folder(spark, staging_path)
    return staging_path


def commit(spark: SparkSession, staging_path: str, path: str) -> None:
    """Rename ``staging_path`` to ``path``. If several jobs race, all but one raise ``FileExistsError``."""
    file_system, source = resolve_hadoop_path(spark, staging_path)
    renamed = not exists(spark, path) and file_system.rename(
        source, resolve_hadoop_path(spark, path)[1]
    )
    # A rename that loses a race nests the staging folder inside the existing target, where it stays hidden.
    if not renamed or exists(spark, f"{path}/{source.getName()}"):
        raise FileExistsError(
            f"could not commit {path}: another job may have written it"
        )


def list_snapshots(spark: SparkSession, folder: str) -> list[str]:
    """List the committed snapshot paths in ``folder``, oldest first; the last is the current snapshot."""
    return [
        f"{folder}/{SNAPSHOT_KEY}={snapshot_id}"
        for snapshot_id in list_partition_values(spark, folder, SNAPSHOT_KEY)
    ]


def write_tables(
    spark: SparkSession, folder: str, tables: Mapping[str, DataFrame]
) -> None:
    """Write each table as Parquet to ``<folder>/<name>``."""
    map_concurrently(
        spark, lambda name: tables[name].write.parquet(f"{folder}/{name}"), tables
    )


def read_parquet_folders(
    spark: SparkSession, paths: list[str], schema: str
) -> DataFrame:
    """Read any number of Parquet folders into a single DataFrame."""
    return spark.read.schema(schema).parquet(*map(escape_pattern, paths))


def write_json(spark: SparkSession, path: str, content: Mapping) -> None:
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    stream = file_system.create(hadoop_path, False)
    try:
        stream.write(json.dumps(content).encode())
    finally:
        stream.close()


def read_json(spark: SparkSession, path: str) -> dict:
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    stream = file_system.open(hadoop_path)
    try:
        return json.loads(stream.readAllBytes())
    finally:
        stream.close()
