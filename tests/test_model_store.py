import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import isnotnull, lit, raise_error

from reviewloom.runtime.session import map_concurrently
from reviewloom.sources import folders
from reviewloom.sources.model_store import (
    RECOMMENDER,
    Lineage,
    ModelStore,
    TableRegistry,
    UnknownRunError,
)
from tests.helpers import assert_rows, frame


def lists(spark, *products):
    rows = [(product, [product, None]) for product in products]
    return {
        "lists": frame(spark, rows, "product_id string, recommendations array<string>")
    }


def make_failing_tables(spark):
    return {
        "lists": spark.range(1).select(
            raise_error(lit("stopped")).cast("string").alias("product_id")
        )
    }


@pytest.fixture
def store(spark, tmp_path):
    return ModelStore(spark, str(tmp_path / "models [new]"))


def test_resaving_run_replaces_only_that_run(spark, store):
    assert store.versions().isEmpty()
    store.save(RECOMMENDER, Lineage("a/../*"), lists(spark, "A", "B"))
    store.save(RECOMMENDER, Lineage("other", "job", "sha", "track"), lists(spark, "C"))
    store.save(RECOMMENDER, Lineage("a/../*"), lists(spark, "D"))

    assert_rows(store.load(RECOMMENDER, "a/../*").tables["lists"], [("D", ["D", None])])
    other_model = store.load(RECOMMENDER, "other")
    assert (other_model.version_id, other_model.lineage) == (
        2,
        Lineage("other", "job", "sha", "track"),
    )
    assert_rows(other_model.tables["lists"], [("C", ["C", None])])
    versions = store.versions().select(
        "version_id", "run_id", isnotnull("registered_at")
    )
    assert_rows(
        versions, [(1, "a/../*", True), (2, "other", True), (3, "a/../*", True)]
    )
    with pytest.raises(ValueError, match="already has version"):
        store.save(RECOMMENDER, Lineage("other"), lists(spark, "E"), version_id=1)


def test_concurrent_saves_get_unique_version_ids(spark, store):
    saved = map_concurrently(
        spark,
        lambda run: store.save(RECOMMENDER, Lineage(run), lists(spark, run)),
        "abcdefgh",
    )
    assert sorted(model.version_id for model in saved) == list(range(1, 9))


def test_failed_save_does_not_register_version(spark, store):
    with pytest.raises(PySparkException, match="stopped"):
        store.save(RECOMMENDER, Lineage("run"), make_failing_tables(spark))
    with pytest.raises(UnknownRunError):
        store.load(RECOMMENDER, "run")
    assert store.save(RECOMMENDER, Lineage("run"), lists(spark, "A")).version_id == 1


def test_runs_are_looked_up_by_model_name_and_exact_id(spark, odd_dir):
    registry = TableRegistry(spark, odd_dir)
    assert [
        registry.load(name, "a/b c").version_id
        for name in ("classifier", "recommender")
    ] == [4, 2]
    with pytest.raises(UnknownRunError):
        registry.load("recommender", "other")


def test_concurrent_snapshots_are_listed_in_commit_order(spark, tmp_path):
    with folders.new_snapshot(spark, str(tmp_path)) as slow_dir, folders.new_snapshot(
        spark, str(tmp_path)
    ) as fast_dir:
        folders.write_json(spark, f"{slow_dir}/job.json", {"job": "slow"})
        folders.write_json(spark, f"{fast_dir}/job.json", {"job": "fast"})
    snapshots = folders.list_snapshots(spark, str(tmp_path))
    assert [
        folders.read_json(spark, f"{snapshot}/job.json")["job"]
        for snapshot in snapshots
    ] == ["fast", "slow"]


def test_commit_conflict_leaves_existing_directory_unchanged(spark, tmp_path):
    target = tmp_path / "snapshot=1"
    with pytest.raises(FileExistsError), folders.committed(
        spark, str(target)
    ) as staging_dir:
        folders.write_json(spark, f"{staging_dir}/loser.json", {})
        target.mkdir()
    assert list(target.iterdir()) == []
