"""Predefined jobs that read tables stored as ``<name>.parquet`` in a data directory.

Each takes ``(spark, data_dir)`` and returns a DataFrame. Jobs that write output use a new scratch
directory; call the wrapped function directly to choose the path. Where an exact result can be specified,
the job's ``..._SQL`` constant holds a DuckDB reference query that the tests compare it against.
"""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from peakpay.queries import (
    careers,
    estimates,
    loads,
    maintenance,
    models,
    quality,
    rankings,
    reports,
    streams,
    tables,
    text,
)

_MODULES = (
    reports,
    loads,
    text,
    tables,
    maintenance,
    quality,
    careers,
    rankings,
    streams,
    estimates,
    models,
)


def get_query_registry() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return all jobs in this package, keyed by function name."""
    return {
        name: member
        for module in _MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }
