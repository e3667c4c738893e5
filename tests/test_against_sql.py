"""Check that every Spark query with reference SQL returns the same rows as that SQL."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import pytest

from firmweave.plans import sql
from firmweave.plans.catalog import QUERIES
from tests.support import Database, assert_same_rows

QUERY_NAMES = sorted(sql.defined_names() & set(QUERIES))

# Maps each scenario to the names of its Spark session and data directory fixtures.
SCENARIOS = {
    "ordinary": ("spark", "data_dir"),
    "awkward": ("strained_spark", "awkward_dir"),
    "empty": ("spark", "empty_dir"),
}


@pytest.fixture(scope="module")
def results(request):
    """Run the selected cases concurrently, since a single query leaves most cores idle."""

    def submit_query(scenario, name):
        spark, input_dir = map(request.getfixturevalue, SCENARIOS[scenario])
        return pool.submit(lambda: QUERIES[name](spark, input_dir).toArrow())

    pool = ThreadPoolExecutor(6)
    selected_items = [
        item for item in request.session.items if item.module is request.module
    ]
    cases = [item.callspec.params for item in selected_items]
    yield {(case["scenario"], case["name"]): submit_query(**case) for case in cases}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", QUERY_NAMES)
@pytest.mark.parametrize("scenario", SCENARIOS)
def test_query_matches_reference_sql(request, results, scenario, name):
    expected = Database(request.getfixturevalue(SCENARIOS[scenario][1])).query(name)
    actual = results[scenario, name].result()
    assert actual.column_names == expected.column_names
    assert_same_rows(actual, expected)
    assert scenario == "empty" or expected.num_rows > 0
