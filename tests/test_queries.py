"""Test the registered queries against their reference SQL."""

import sys

import pytest

from peakpay.queries import get_query_registry
from tests.support import assert_same_rows, collect_sorted, run_sql

QUERIES = get_query_registry()


def get_reference_sql(name):
    return getattr(sys.modules[QUERIES[name].__module__], f"{name.upper()}_SQL", None)


STATED_IN_SQL = [name for name in QUERIES if get_reference_sql(name)]


def assert_matches_sql(spark, data_dir, name):
    actual_df = QUERIES[name](spark, data_dir)
    expected_table = run_sql(data_dir, get_reference_sql(name))
    assert actual_df.columns == expected_table.column_names
    actual_table = actual_df.toArrow()
    assert_same_rows(
        collect_sorted(actual_table),
        collect_sorted(expected_table.cast(actual_table.schema)),
    )


@pytest.mark.parametrize("name", STATED_IN_SQL)
def test_matches_sql(spark, medium_data, name):
    assert_matches_sql(spark, medium_data, name)


@pytest.mark.parametrize("name", STATED_IN_SQL)
def test_matches_sql_on_skewed_edge_cases_with_non_default_config(
    spark, odd_data, tight_limits, configure, name
):
    configure(
        {
            "spark.sql.session.timeZone": "Pacific/Kiritimati",
            "spark.sql.ansi.enabled": "false",
        }
    )
    assert_matches_sql(spark, odd_data, name)


@pytest.mark.parametrize("name", QUERIES)
def test_returns_no_rows_for_empty_tables(spark, empty_data, name):
    assert QUERIES[name](spark, empty_data).collect() == []
