"""Compare each named query with its reference implementation on realistic, edge-case, empty and simulated large data."""

from concurrent.futures import ThreadPoolExecutor
from operator import itemgetter

import pytest

from tests.support.compare import to_rows
from tests.support.definitions import assert_matches_reference
from visitprep.queries.catalog import named_queries

QUERIES = named_queries()

# Names of the Spark session and data directory fixtures for each setting.
SETTINGS = {
    "realistic": ("spark", "small_dir"),
    "odd": ("spark", "odd_dir"),
    "empty": ("spark", "empty_dir"),
    "as_if_large": ("strained_spark", "odd_dir"),
}


@pytest.fixture(scope="module")
def results(request):
    """Run all selected queries concurrently, since on tables this small each spends most of its time waiting."""

    def run_query(name, spark, data_dir):
        return to_rows(QUERIES[name](spark, data_dir)), data_dir

    selected_params = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(6)
    yield {
        (name, setting): pool.submit(
            run_query, name, *map(request.getfixturevalue, SETTINGS[setting])
        )
        for name, setting in map(itemgetter("name", "setting"), selected_params)
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", QUERIES)
@pytest.mark.parametrize("setting", SETTINGS)
def test_query_matches_reference_implementation(results, setting, name):
    assert_matches_reference(QUERIES[name], *results[name, setting].result())
