"""Check that each query expressible in plain SQL returns the same rows as its reference SQL."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from lotpulse.queries.registry import get_queries, load_sql_statements
from lotpulse.session import temporary_settings
from tests.awkward_tables import SMALL_SLICE_CONF
from tests.comparing import assert_matches_sql

QUERIES = get_queries()
STATEMENTS = load_sql_statements()


@pytest.fixture(scope="module")
def comparisons(request, spark, fleet_dir, awkward_dir):
    """Run the selected comparisons in a thread pool, since a single one leaves most cores idle."""
    datasets = {"fleet": (fleet_dir, {}), "awkward": (awkward_dir, SMALL_SLICE_CONF)}

    def run_comparison(dataset, name):
        data_dir, settings = datasets[dataset]
        session = spark.newSession()
        with temporary_settings(session, settings):
            assert_matches_sql(
                QUERIES[name](session, data_dir), data_dir, STATEMENTS[name]
            )

    selected_cases = [
        (test.callspec.params["tables"], test.callspec.params["name"])
        for test in request.session.items
        if test.module is request.module
    ]
    pool = ThreadPoolExecutor(4)
    yield {case: pool.submit(run_comparison, *case) for case in selected_cases}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", STATEMENTS)
@pytest.mark.parametrize("tables", ["fleet", "awkward"])
def test_query_matches_reference_sql(comparisons, tables, name):
    comparisons[tables, name].result()
