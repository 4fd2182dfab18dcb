"""Compare each query with an exact result to its equivalent SQL or naive implementation."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from snaplake.plans.index import discover_queries, get_equivalent_sql
from tests import naive
from tests.compare import assert_rows, collect_rows, run_duckdb_sql

QUERIES = discover_queries()

# Sort columns for each report with ordered output.
SORT_KEYS = {
    "roster_month": ["serial_no"],
    "services_month": ["category", "service_name"],
    "membership_diff": ["status", "s_no"],
    "attribute_drift": ["detected_on_day", "s_no"],
    "domain_distribution": ["year", "month", "day", "member_count"],
    "keyword_match": ["team_member", "service_category"],
    "skill_frequency": ["team_members_with_skill", "skill"],
    "coverage_gaps": ["coverage_status", "category"],
    **dict.fromkeys(["roster_on_day", "onboarded", "offboarded"], ["s_no"]),
    **dict.fromkeys(
        "headcount_trend headcount_change volume_anomalies services_trend quality_report".split(),
        ["year", "month", "day"],
    ),
}


@pytest.fixture(scope="module", params=["sample_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def runs(request, spark, data_dir):
    """Yield a future per selected query, run concurrently because each leaves most cores idle."""
    selected_tests = (
        item for item in request.session.items if item.module is request.module
    )
    query_names = dict.fromkeys(test.callspec.params["name"] for test in selected_tests)

    def run_query(name):
        return QUERIES[name](spark, data_dir).drop("error").toArrow()

    with ThreadPoolExecutor(6) as pool:
        yield {name: pool.submit(run_query, name) for name in query_names}
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(
    "name", [name for name in QUERIES if get_equivalent_sql(QUERIES[name])]
)
def test_query_matches_equivalent_sql(runs, data_dir, name):
    result = runs[name].result()
    expected = run_duckdb_sql(get_equivalent_sql(QUERIES[name]), data_dir)

    assert expected.num_rows > 0
    assert result.column_names == expected.column_names
    assert_rows(result, collect_rows(expected))
    if name in SORT_KEYS:
        assert collect_rows(result.select(SORT_KEYS[name])) == collect_rows(
            expected.select(SORT_KEYS[name])
        )


@pytest.mark.parametrize("name", [name for name in QUERIES if hasattr(naive, name)])
def test_query_matches_naive_implementation(runs, data_dir, name):
    expected = list(getattr(naive, name)(data_dir))

    assert expected
    assert_rows(runs[name].result(), expected)
