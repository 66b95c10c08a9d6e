"""Test that each analysis with a SQL definition returns the same result as that query."""

import re
from concurrent.futures import ThreadPoolExecutor

import pytest

from tallyhouse.definitions import get_sql_definition
from tallyhouse.operators import ordered
from tallyhouse.registry import discover_analyses
from tests.support import assert_matches_definition, get_final_plan

ANALYSES_WITH_SQL = {
    name: analysis
    for name, analysis in discover_analyses().items()
    if get_sql_definition(analysis)
}
ANALYSES_WITHOUT_SQL = {
    name: analysis
    for name, analysis in discover_analyses().items()
    if name not in ANALYSES_WITH_SQL
}


def compare(spark, analysis, data_dir):
    result_df = analysis(spark.newSession(), data_dir)
    assert_matches_definition(result_df, analysis, data_dir)
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|BatchEvalPython", get_final_plan(result_df)
    )


@pytest.fixture(scope="module", params=["sample_dir", "awkward_dir", "empty_dir"])
def comparisons(request, spark):
    """Run the selected comparisons on one dataset concurrently, as they mostly wait on small Spark jobs."""
    data_dir = request.getfixturevalue(request.param)
    selected_params = [
        item.callspec.params
        for item in request.session.items
        if hasattr(item, "callspec")
    ]
    names = [
        params["name"]
        for params in selected_params
        if params.get("comparisons") == request.param
    ]
    with pytest.MonkeyPatch.context() as patch, ThreadPoolExecutor(4) as pool:
        if request.param == "awkward_dir":
            patch.setattr(ordered, "SAMPLE_ONE_IN", 1)
        yield {
            name: pool.submit(compare, spark, ANALYSES_WITH_SQL[name], data_dir)
            for name in names
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", ANALYSES_WITH_SQL)
def test_result_matches_sql_definition(comparisons, name):
    comparisons[name].result()


@pytest.mark.parametrize("name", ANALYSES_WITHOUT_SQL)
def test_analyses_without_sql_return_no_estimates_for_empty_tables(
    spark, empty_dir, name
):
    assert ANALYSES_WITHOUT_SQL[name](spark, empty_dir).dropna().count() == 0
