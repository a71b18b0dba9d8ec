"""Validate a query result against its reference: SQL, a brute-force implementation, or an error bound."""

import sys
from functools import cache

from tests.support import estimates
from tests.support.brute_force import Expected
from tests.support.compare import assert_same_rows, run_sql
from visitprep.queries.catalog import Query

get_expected_results = cache(Expected)


def assert_matches_reference(query: Query, result: list[dict], data_dir: str) -> None:
    name = query.__name__
    if sql := getattr(sys.modules[query.__module__], f"{name.upper()}_SQL", None):
        assert_same_rows(result, run_sql(sql, data_dir))
    elif hasattr(estimates, name):
        getattr(estimates, name)(result, get_expected_results(data_dir))
    else:
        assert_same_rows(result, list(getattr(get_expected_results(data_dir), name)()))
