"""Check that every query with reference SQL matches it on sample, edge-case and empty tables."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from lotgauge.catalog import named_queries
from tests.support import assert_matches_sql, get_reference_sql

QUERIES_WITH_SQL = {
    name: query for name, query in named_queries().items() if get_reference_sql(query)
}


@pytest.fixture(scope="module")
def comparisons(request, spark, sample_dir, awkward_dir, empty_dir):
    """Run the selected cases concurrently, since single-threaded query planning dominates on small tables."""
    # Disable auto-broadcast to get the join plans of a large input, and use a time zone with DST and a half-hour offset.
    edge_case_session = spark.newSession()
    edge_case_session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    edge_case_session.conf.set("spark.sql.session.timeZone", "America/St_Johns")
    inputs = {
        "sample": (spark, sample_dir),
        "awkward": (edge_case_session, awkward_dir),
        "empty": (spark, empty_dir),
    }

    def compare(name, kind):
        session, data_dir = inputs[kind]
        assert_matches_sql(
            QUERIES_WITH_SQL[name](session, data_dir),
            data_dir,
            get_reference_sql(QUERIES_WITH_SQL[name]),
        )

    cases = [item for item in request.session.items if item.module is request.module]
    pool = ThreadPoolExecutor(6)
    yield {case.name: pool.submit(compare, **case.callspec.params) for case in cases}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("kind", ["sample", "awkward", "empty"])
@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(request, comparisons, name, kind):
    comparisons[request.node.name].result()
