"""Compare every query that has a SQL equivalent with its reference result in DuckDB."""

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from meterflow.analytics import queries as analytics
from meterflow.audits import queries as audits
from meterflow.crosscheck import crosscheck_statements
from meterflow.jobs import queries as jobs
from meterflow.reports import queries as reports
from meterflow.streaming import queries as streaming
from tests.compare import assert_matches_sql

STATEMENTS = crosscheck_statements()
QUERIES = {
    name: query
    for package in (jobs, streaming, reports, audits, analytics)
    for name, query in vars(package).items()
    if name in STATEMENTS
}
INPUT_FIXTURES = ("delivery", "odd_delivery")


@pytest.fixture(scope="module")
def comparisons(spark, request) -> Iterator[dict[tuple[str, str], Future]]:
    """Run the selected cases concurrently, since a single small query underutilizes Spark."""
    input_dirs = {name: request.getfixturevalue(name) for name in INPUT_FIXTURES}

    def compare(name: str, fixture_name: str) -> None:
        assert_matches_sql(
            QUERIES[name](spark, input_dirs[fixture_name]),
            input_dirs[fixture_name],
            STATEMENTS[name],
        )

    selected = [
        item
        for item in request.session.items
        if item.function is test_query_matches_sql
    ]
    cases = [
        (item.callspec.params["name"], item.callspec.params["tables"])
        for item in selected
    ]
    pool = ThreadPoolExecutor(6)
    yield {case: pool.submit(compare, *case) for case in cases}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", INPUT_FIXTURES)
@pytest.mark.parametrize("name", QUERIES)
def test_query_matches_sql(comparisons, name, tables):
    comparisons[name, tables].result()
