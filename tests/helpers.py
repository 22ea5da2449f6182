"""Test helpers for comparing results and accessing the sample tables."""

import io
import math
import os
from collections.abc import Iterable
from contextlib import redirect_stdout
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def sample_dir(scale: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        raise RuntimeError(
            "set TEST_DATA_DIR to the folder that holds the sample tables sf0.001, sf0.01 and sf0.1"
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


def run_sql(data_dir: str, sql: str) -> pa.Table:
    """Run a DuckDB query against the tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(path.stem)
        return connection.sql(sql).to_arrow_table()


def collect_rows(result: DataFrame | pa.Table) -> list[tuple]:
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return list(zip(*(column.to_pylist() for column in table.columns)))


def frame(spark: SparkSession, rows: Iterable[tuple], schema: str) -> DataFrame:
    """Create a DataFrame from row tuples and a DDL schema."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [dict(zip(arrow_schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, arrow_schema))


def get_physical_plan(df: DataFrame, mode: str = "simple") -> str:
    with redirect_stdout(io.StringIO()) as output:
        df.explain(mode)
    return output.getvalue()


def _sort_key(row: tuple) -> tuple:
    return repr([value for value in row if not _contains_float(value)]), repr(row)


def _contains_float(value) -> bool:
    return isinstance(value, float) or (
        isinstance(value, list) and any(map(_contains_float, value))
    )


def _values_match(actual, expected, tolerance: float) -> bool:
    if isinstance(actual, list | tuple) and isinstance(expected, list | tuple):
        return len(actual) == len(expected) and all(
            _values_match(a, e, tolerance) for a, e in zip(actual, expected)
        )
    if isinstance(actual, float) and isinstance(expected, float):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(
            actual, expected, rel_tol=tolerance, abs_tol=tolerance
        )
    return actual == expected


def assert_rows(
    actual: DataFrame | pa.Table, expected: Iterable[tuple], tolerance: float = 1e-9
) -> None:
    """Assert that the rows match, including duplicates and ignoring order."""
    actual_rows = sorted(collect_rows(actual), key=_sort_key)
    expected_rows = sorted(map(tuple, expected), key=_sort_key)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert _values_match(
            actual_row, expected_row, tolerance
        ), f"found {actual_row}, expected {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"found {len(actual_rows)} rows, expected {len(expected_rows)}"


def assert_matches_sql(result: DataFrame, data_dir: str, sql: str) -> None:
    """Assert that ``result`` has the same column names, types and rows as the SQL query's output."""
    actual = result.toArrow()
    expected = run_sql(data_dir, sql)
    assert (
        actual.column_names == expected.column_names
    ), f"{actual.column_names} != {expected.column_names}"
    for actual_field, expected_field in zip(actual.schema, expected.schema):
        assert (
            actual_field.type.id == expected_field.type.id
        ), f"{actual_field} != {expected_field}"
    assert_rows(actual, collect_rows(expected))
