"""Config overrides that force small test tables through the large-scale code paths."""

from collections.abc import Iterator
from contextlib import contextmanager
from unittest.mock import patch

from pyspark.sql import SparkSession

from reviewloom.linalg import table_space
from reviewloom.runtime import joins
from reviewloom.runtime.session import session_settings
from reviewloom.runtime.sizing import MODEL_BUDGET_KEY


@contextmanager
def no_broadcast_joins(spark: SparkSession) -> Iterator[None]:
    """Disable automatic broadcast joins and lower the salting threshold so keys with a few rows count as hot."""
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
    with session_settings(spark, settings), patch.object(joins, "MIN_ROWS_PER_SALT", 3):
        yield


@contextmanager
def huge_models(spark: SparkSession) -> Iterator[None]:
    """Apply :func:`no_broadcast_joins` and treat every model as too large for a single process or table slice."""
    with (
        no_broadcast_joins(spark),
        session_settings(spark, {MODEL_BUDGET_KEY: "0"}),
        patch.object(table_space, "COORDINATES_PER_SLICE", 8),
    ):
        yield
