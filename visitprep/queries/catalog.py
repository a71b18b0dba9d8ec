"""Discover the named queries for the CLI."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from visitprep.queries import (
    distributions,
    encoding,
    files,
    imputation,
    jobs,
    labels,
    missingness,
    patients,
    profiling,
    streams,
    text,
)

Query = Callable[[SparkSession, str], DataFrame]

TOPICS = (
    jobs,
    files,
    patients,
    imputation,
    text,
    labels,
    encoding,
    profiling,
    missingness,
    distributions,
    streams,
)


def named_queries() -> dict[str, Query]:
    """Return every public function defined in the query modules, keyed by name."""
    return {
        name: member
        for module in TOPICS
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }
