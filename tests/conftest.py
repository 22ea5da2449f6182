from contextlib import chdir

import pytest

from reviewloom.runtime.session import build_session
from tests import large_scale, odd_tables

TEST_SETTINGS = {
    "spark.sql.shuffle.partitions": "4",
    "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=256m",
    "spark.python.unix.domain.socket.enabled": "true",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.ui.retainedExecutions": "10",
    "spark.ui.retainedJobs": "50",
    "spark.ui.retainedStages": "50",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a local session that mimics a cluster: failed tasks are retried and workers cannot import this package."""
    with chdir(tmp_path_factory.mktemp("cluster")):
        session = build_session("local[4,2]", TEST_SETTINGS)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def no_broadcast_joins(spark):
    with large_scale.no_broadcast_joins(spark):
        yield


@pytest.fixture
def huge_models(spark):
    with large_scale.huge_models(spark):
        yield


@pytest.fixture(params=["broadcast", "joined"])
def any_model_size(request):
    """Run a test against both the small-model (broadcast) and large-model (join) code paths."""
    if request.param == "joined":
        request.getfixturevalue("huge_models")


@pytest.fixture(scope="session")
def odd_dir(spark, tmp_path_factory) -> str:
    return odd_tables.write(
        spark, tmp_path_factory.mktemp("odd"), odd_tables.generate_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory) -> str:
    return odd_tables.write(spark, tmp_path_factory.mktemp("empty"), {})
