"""Storage for trained models. Each model consists of Parquet tables and the lineage of its training run."""

import uuid
from collections.abc import Mapping
from contextlib import suppress
from dataclasses import asdict, dataclass, field
from datetime import UTC, datetime
from typing import Protocol
from urllib.parse import quote

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql.functions import col, desc, lit

from reviewloom.runtime.sizing import collect_at_most
from reviewloom.sources import folders
from reviewloom.sources.tables import SCHEMAS, read_table

CLASSIFIER = "classifier"
RECOMMENDER = "recommender"
# Tables required for serving. A stored model may have more, such as its training metrics.
SERVED_TABLES = {CLASSIFIER: ("terms", "classes"), RECOMMENDER: ("lists",)}
MANIFEST_FILE = "manifest.json"
MAX_VERSIONS = 100_000
MAX_CONCURRENT_RUNS = 100


class UnknownRunError(LookupError):
    """Raised when a run has no registered version of the model."""

    def __init__(self, model_name: str, run_id: str):
        super().__init__(f"run {run_id!r} registered no {model_name}")


@dataclass(frozen=True)
class Lineage:
    """Tags that trace a model to its scheduler run and job, Git commit and training attempt."""

    run_id: str
    job_id: str | None = None
    git_sha: str | None = None
    tracking_id: str | None = field(default_factory=lambda: uuid.uuid4().hex)

    @classmethod
    def from_record(cls, record: Mapping | Row) -> "Lineage":
        return cls(
            record["run_id"], record["job_id"], record["git_sha"], record["tracking_id"]
        )


@dataclass(frozen=True)
class StoredModel:
    """A registered model version. ``fit`` holds its training parameters and solver diagnostics."""

    name: str
    version_id: int
    lineage: Lineage
    tables: Mapping[str, DataFrame] = field(compare=False)
    fit: Mapping[str, object] = field(default_factory=dict, compare=False)

    def tags(self, *names: str) -> list[Column]:
        """Return the named lineage tags, or ``version_id``, as literal columns."""
        columns = {
            name: lit(value).cast("string")
            for name, value in asdict(self.lineage).items()
        }
        columns["version_id"] = lit(self.version_id).cast("bigint")
        return [columns[name].alias(name) for name in names]


class ModelRegistry(Protocol):
    """Interface for looking up a model by name and run ID."""

    def load(self, model_name: str, run_id: str) -> StoredModel:
        """Load the run's latest version, or raise :class:`UnknownRunError` if there is none."""


def write_model(
    spark: SparkSession, path: str, model: StoredModel, **metadata: str
) -> None:
    """Write a model's tables to ``path``, with a manifest of its tags, fit details, schemas and ``metadata``."""
    folders.write_tables(spark, path, model.tables)
    _write_manifest(spark, path, model, **metadata)


def _write_manifest(
    spark: SparkSession, path: str, model: StoredModel, **metadata: str
) -> None:
    manifest = {
        "model_name": model.name,
        "version_id": model.version_id,
        **asdict(model.lineage),
        **metadata,
        "fit": dict(model.fit),
        "tables": {name: df.schema.toDDL() for name, df in model.tables.items()},
    }
    folders.write_json(spark, f"{path}/{MANIFEST_FILE}", manifest)


def read_model(spark: SparkSession, path: str) -> StoredModel:
    """Read a model written to ``path`` by :func:`write_model`."""
    manifest = folders.read_json(spark, f"{path}/{MANIFEST_FILE}")
    tables = {
        name: folders.read_parquet_folders(spark, [f"{path}/{name}"], ddl)
        for name, ddl in manifest["tables"].items()
    }
    lineage = Lineage.from_record(manifest)
    return StoredModel(
        manifest["model_name"],
        manifest["version_id"],
        lineage,
        tables,
        manifest.get("fit", {}),
    )


@dataclass(frozen=True)
class ModelStore:
    """A file-based model registry with the layout ``<folder>/<name>/run_id=<run>/version_id=<n>``."""

    spark: SparkSession
    folder: str

    def save(
        self,
        model_name: str,
        lineage: Lineage,
        tables: Mapping[str, DataFrame],
        version_id: int | None = None,
        fit: Mapping[str, object] | None = None,
    ) -> StoredModel:
        """Register a model, by default under the next version ID for its name, which is unique across runs.

        The commit is atomic, fully supersedes the run's previous version, and does not affect other runs.
        """
        run_folder = self._run_folder(model_name, lineage.run_id)
        saved_versions = folders.list_partition_values(
            self.spark, run_folder, "version_id"
        )
        if (
            version_id is not None
            and saved_versions
            and saved_versions[-1] >= version_id
        ):
            raise ValueError(
                f"run {lineage.run_id!r} already has version {version_id} or a later one"
            )
        staging_path = folders.create_staging_folder(self.spark, run_folder)
        folders.write_tables(self.spark, staging_path, tables)
        if version_id is None:
            version_id = self._claim_version(run_folder.rpartition("/")[0], lineage)
        model = StoredModel(model_name, version_id, lineage, tables, fit or {})
        _write_manifest(
            self.spark, staging_path, model, registered_at=datetime.now(UTC).isoformat()
        )
        path = f"{run_folder}/version_id={version_id}"
        folders.commit(self.spark, staging_path, path)
        return read_model(self.spark, path)

    def find(self, model_name: str, run_id: str) -> StoredModel | None:
        """Return the run's latest version, or None if there is none."""
        run_folder = self._run_folder(model_name, run_id)
        versions = folders.list_partition_values(self.spark, run_folder, "version_id")
        return (
            read_model(self.spark, f"{run_folder}/version_id={versions[-1]}")
            if versions
            else None
        )

    def load(self, model_name: str, run_id: str) -> StoredModel:
        """Load the run's latest version, or raise :class:`UnknownRunError` if there is none."""
        model = self.find(model_name, run_id)
        if model is None:
            raise UnknownRunError(model_name, run_id)
        return model

    def versions(self) -> DataFrame:
        """Return all stored versions and their tags, using the ``model_versions`` schema."""
        saved_versions = folders.list_partition_values(
            self.spark, self.folder, "version_id", depth=2
        )
        manifest_paths = (
            [f"{folders.escape_pattern(self.folder)}/*/*/version_id=*/{MANIFEST_FILE}"]
            if saved_versions
            else []
        )
        return self.spark.read.schema(SCHEMAS["model_versions"]).json(manifest_paths)

    def _claim_version(self, model_folder: str, lineage: Lineage) -> int:
        """Reserve the next version ID by committing a claim folder for it; only one run can commit each claim."""
        claims_folder = f"{model_folder}/_claims"
        saved_versions = folders.list_partition_values(
            self.spark, model_folder, "version_id", depth=1
        )
        next_version = (
            max(
                saved_versions
                + folders.list_partition_values(self.spark, claims_folder, "number"),
                default=0,
            )
            + 1
        )
        for version_id in range(next_version, next_version + MAX_CONCURRENT_RUNS):
            with suppress(FileExistsError):
                with folders.committed(
                    self.spark, f"{claims_folder}/number={version_id}"
                ) as staging_path:
                    folders.write_json(
                        self.spark, f"{staging_path}/claimant.json", asdict(lineage)
                    )
                return version_id
        raise FileExistsError(f"could not claim a version number in {claims_folder}")

    def _run_folder(self, model_name: str, run_id: str) -> str:
        return f"{self.folder}/{quote(model_name, safe='')}/run_id={quote(run_id, safe='')}"


@dataclass(frozen=True)
class TableRegistry:
    """A registry backed by shared tables: ``model_versions``, and ``<name>_<table>`` with a ``version_id`` column."""

    spark: SparkSession
    data_dir: str

    def tagged_versions(self) -> list[Row]:
        """Return the ``model_versions`` rows that have a run ID, oldest first."""
        tagged_df = read_table(self.spark, self.data_dir, "model_versions").filter(
            col("run_id").isNotNull()
        )
        return sorted(
            collect_at_most(tagged_df, MAX_VERSIONS, "model versions"),
            key=lambda row: row.version_id,
        )

    def load(self, model_name: str, run_id: str) -> StoredModel:
        """Load the run's latest version, or raise :class:`UnknownRunError` if there is none."""
        versions_df = read_table(self.spark, self.data_dir, "model_versions")
        run_versions_df = versions_df.filter(
            (col("model_name") == model_name) & (col("run_id") == run_id)
        )
        latest_version = run_versions_df.orderBy(desc("version_id")).first()
        if latest_version is None:
            raise UnknownRunError(model_name, run_id)
        return self.load_version(latest_version)

    def load_version(self, version: Row) -> StoredModel:
        """Load the model described by a ``model_versions`` row."""
        tables = {
            name: read_table(self.spark, self.data_dir, f"{version.model_name}_{name}")
            .filter(col("version_id") == version.version_id)
            .drop("version_id")
            for name in SERVED_TABLES[version.model_name]
        }
        return StoredModel(
            version.model_name, version.version_id, Lineage.from_record(version), tables
        )
