"""Spark session setup and management of the shared directory for intermediate results."""

import atexit
import shutil
import tempfile
import threading
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"
MAX_CONCURRENT_JOBS = 4

DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Maps (session, config key) to the original value (keyed by None), followed by each active override.
_overrides: dict[tuple[SparkSession, str], dict[object, str | None]] = {}
_overrides_lock = threading.Lock()
_scratch_scope: ContextVar["ScratchScope | None"] = ContextVar(
    "scratch_scope", default=None
)


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. If ``master`` is omitted, the launcher's setting is used."""
    builder = SparkSession.builder.appName("reviewloom").config(
        map={**DEFAULT_SETTINGS, **(settings or {})}
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    if _is_local_mode(spark) and spark.conf.get(SHUFFLE_PARTITIONS_KEY, None) is None:
        spark.conf.set(SHUFFLE_PARTITIONS_KEY, spark.sparkContext.defaultParallelism)
    return spark


def _is_local_mode(spark: SparkSession) -> bool:
    return spark.sparkContext.master.partition("[")[0] == "local"


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Override runtime settings within a ``with`` block. Blocks may be nested or overlap across threads."""
    token = object()
    with _overrides_lock:
        for key, value in settings.items():
            _overrides.setdefault((spark, key), {None: spark.conf.get(key, None)})[
                token
            ] = value
            spark.conf.set(key, value)
    try:
        yield
    finally:
        with _overrides_lock:
            for key in settings:
                del _overrides[spark, key][token]
                *earlier_values, value = _overrides[spark, key].values()
                if not earlier_values:
                    del _overrides[spark, key]
                if value is None:
                    spark.conf.unset(key)
                else:
                    spark.conf.set(key, value)


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get(SHUFFLE_PARTITIONS_KEY))


def resolve_hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``, which outlives any executor.

    Only a single-machine session may leave it unset; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if not checkpoint_dir:
        if not _is_local_mode(spark):
            raise RuntimeError(
                f"set {CHECKPOINT_DIR_KEY} to a folder that all executors can reach"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="reviewloom-")
        atexit.register(shutil.rmtree, checkpoint_dir, ignore_errors=True)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_work_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/reviewloom/{prefix}-{uuid.uuid4().hex}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` and truncate its lineage. The data survives executor loss."""
    get_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def materialize(df: DataFrame, id_columns: Sequence[str] = ()) -> DataFrame:
    """Write ``df`` to Parquet and read it back: like :func:`checkpoint`, but with accurate size statistics for joins.

    ``id_columns`` are columns whose cardinality grows with the table. They would overflow Parquet's dictionaries and
    compress poorly with Snappy, so dictionary encoding is disabled for them and Zstandard is used instead.
    """
    path = new_scratch_folder(df.sparkSession, "table")
    encoding_options = {
        f"parquet.enable.dictionary#{name}": False for name in id_columns
    }
    df.write.options(**encoding_options).parquet(
        path, compression="zstd" if id_columns else None
    )
    return df.sparkSession.read.schema(df.schema).parquet(path)


def new_scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Return a scratch path that is deleted when the innermost :class:`ScratchScope` exits, or else at process exit."""
    folder = new_work_folder(spark, prefix)
    file_system, hadoop_path = resolve_hadoop_path(spark, folder)
    file_system.mkdirs(hadoop_path)
    file_system.deleteOnExit(hadoop_path)
    if scope := _scratch_scope.get():
        scope.folders.append(folder)
    return f"{folder}/data"


class ScratchScope:
    """Context manager that, on exit, deletes only the scratch folders created within it."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._outer = _scratch_scope.get()
        self.folders: list[str] = []

    def __enter__(self) -> "ScratchScope":
        _scratch_scope.set(self)
        return self

    def __exit__(self, *_) -> None:
        _scratch_scope.set(self._outer)
        self.release()

    def keep(self, df: DataFrame) -> DataFrame:
        """Transfer the folders that ``df`` reads to the enclosing scope, so it stays readable after this one exits."""
        for folder in self._scanned_by(df):
            self.folders.remove(folder)
            if self._outer:
                self._outer.folders.append(folder)
        return df

    def release(self, *retained_dfs: DataFrame) -> None:
        """Delete the scratch folders created so far, except those read by ``retained_dfs``."""
        retained_folders = self._scanned_by(*retained_dfs)
        for folder in set(self.folders).difference(retained_folders):
            file_system, hadoop_path = resolve_hadoop_path(self._spark, folder)
            file_system.delete(hadoop_path, True)
            file_system.cancelDeleteOnExit(hadoop_path)
        self.folders = retained_folders

    def _scanned_by(self, *dfs: DataFrame) -> list[str]:
        folder_names = {
            name
            for df in dfs
            for file in df.inputFiles()
            for name in file.split("/")[:-1]
        }
        return [
            folder
            for folder in self.folders
            if folder.rpartition("/")[2] in folder_names
        ]


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Persist ``df`` for the duration of a ``with`` block."""
    df.persist()
    try:
        yield df
    finally:
        df.unpersist()


def map_concurrently[T, R](
    spark: SparkSession, action: Callable[[T], R], items: Iterable[T]
) -> list[R]:
    """Run independent Spark actions concurrently so that short jobs do not leave cores idle."""
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(
                copy_context().run, inheritable_thread_target(spark)(action), item
            )
            for item in items
        ]
        return [future.result() for future in futures]
