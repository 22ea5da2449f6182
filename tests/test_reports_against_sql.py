"""Compare each report against its reference SQL, where one exists.

Runs on sample, edge-case and empty tables, and with the large-scale code paths forced.
"""

import importlib.util
import re
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import nullcontext

import pytest

from reviewloom.cli import get_reports
from tests import large_scale
from tests.helpers import assert_matches_sql, get_physical_plan, sample_dir


def _get_reference_sql(report) -> str | None:
    module_name = f"{report.__module__}_sql"
    if importlib.util.find_spec(module_name) is None:
        return None
    return getattr(
        importlib.import_module(module_name), f"{report.__name__.upper()}_SQL", None
    )


REPORTS_WITH_SQL = {
    name: (report, _get_reference_sql(report))
    for name, report in get_reports().items()
    if _get_reference_sql(report)
}


def _compare(spark, data_dir: str, report, sql: str) -> None:
    result_df = report(spark, data_dir)
    assert_matches_sql(result_df, data_dir, sql)
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|BatchEvalPython", get_physical_plan(result_df)
    )


@pytest.fixture(scope="module", params=["sample", "odd", "odd-as-if-huge", "empty"])
def comparisons(request, spark, odd_dir, empty_dir) -> dict[str, Future]:
    """Return a future for each report's comparison. Reports are short and independent, so they run concurrently."""
    data_dir = {"sample": sample_dir("sf0.001"), "empty": empty_dir}.get(
        request.param, odd_dir
    )
    scale_context = (
        large_scale.huge_models(spark)
        if request.param == "odd-as-if-huge"
        else nullcontext()
    )
    with scale_context, ThreadPoolExecutor(4) as pool:
        return {
            name: pool.submit(_compare, spark, data_dir, *REPORTS_WITH_SQL[name])
            for name in REPORTS_WITH_SQL
        }


@pytest.mark.parametrize("name", REPORTS_WITH_SQL)
def test_report_matches_reference_sql(comparisons, name):
    comparisons[name].result()
