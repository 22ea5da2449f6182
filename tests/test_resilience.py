"""Tests for recovery from executor loss, which causes task retries and drops cached data."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark import TaskContext

from reviewloom.linalg import blocks
from reviewloom.operators.classifier import fit_classifier
from reviewloom.runtime import session
from tests.brute_force import DenseClassifier
from tests.helpers import frame
from tests.test_classifier import EXAMPLES, STOP_WORDS, make_examples_df, objective_gap


def fail_after_first_attempt(func):
    """Wrap ``func`` so that the first task attempt fails after calling it."""

    def wrapper(*args):
        result = func(*args)
        if TaskContext.get().attemptNumber() == 0:
            raise ConnectionError("the executor is lost")
        return result

    return wrapper


@pytest.fixture
def loss_in_the_second_pass(spark, monkeypatch):
    original_run = blocks.BroadcastPasses.run
    calls = []

    def run_with_executor_loss(self, kernel, operand):
        calls.append(kernel)
        if len(calls) != 2:
            return original_run(self, kernel, operand)
        spark.catalog.clearCache()
        self.blocks.persist()
        return original_run(self, fail_after_first_attempt(kernel), operand)

    monkeypatch.setattr(blocks.BroadcastPasses, "run", run_with_executor_loss)
    yield
    assert len(calls) > 2


def test_classifier_matches_reference_after_executor_loss(
    spark, loss_in_the_second_pass
):
    model = fit_classifier(make_examples_df(spark, EXAMPLES), STOP_WORDS)
    assert (
        abs(objective_gap(model, DenseClassifier(*zip(*EXAMPLES), STOP_WORDS))) < 1e-6
    )


def test_intermediate_tables_are_written_to_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get(
        session.CHECKPOINT_DIR_KEY, None
    ) or session.get_checkpoint_dir(spark)
    [file] = session.materialize(spark.range(0, 1, 1, 1)).inputFiles()
    assert checkpoint_dir.removeprefix("file:") in file


def test_retained_table_exists_until_outer_scope_exits(spark):
    with session.ScratchScope(spark):
        with session.ScratchScope(spark) as inner_scope:
            tables = session.map_concurrently(
                spark, session.materialize, [spark.range(0, 1, 1, 1)] * 2
            )
            files = [
                Path(table.inputFiles()[0].removeprefix("file:")) for table in tables
            ]
            inner_scope.keep(tables[1].filter("id >= 0"))
        assert [file.exists() for file in files] == [False, True]
    assert not files[1].exists()


def test_overlapping_settings_are_restored_in_any_order(spark):
    key = "spark.reviewloom.example"
    first, second = (session.session_settings(spark, {key: value}) for value in "ab")
    first.__enter__()
    with second:
        first.__exit__(None, None, None)
        assert spark.conf.get(key) == "b"
    assert spark.conf.get(key, None) is None


def mock_session_without_checkpoint_dir(
    master: str, checkpoint_dirs: list[str]
) -> SimpleNamespace:
    context = SimpleNamespace(
        master=master,
        getCheckpointDir=lambda: None,
        setCheckpointDir=checkpoint_dirs.append,
    )
    return SimpleNamespace(conf={}, sparkContext=context)


def test_checkpoint_dir_defaults_to_temp_dir_only_in_local_mode():
    checkpoint_dirs = []
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        session.get_checkpoint_dir(
            mock_session_without_checkpoint_dir("yarn", checkpoint_dirs)
        )
    assert [
        session.get_checkpoint_dir(
            mock_session_without_checkpoint_dir("local[2]", checkpoint_dirs)
        )
    ] == checkpoint_dirs
