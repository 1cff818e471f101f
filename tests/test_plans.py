"""Test the physical plan properties that the core jobs rely on at scale."""

import pytest

from peakpay.functions.periods import in_pay_year
from peakpay.operators.lines import faulty_lines, require_valid_lines, valid_records
from peakpay.plans.quality import reconcile
from peakpay.plans.ranking import top_earners
from peakpay.plans.report import max_salary
from peakpay.plans.timeline import max_salary_by_month
from peakpay.queries.shared import read_deliveries, read_history, read_table
from peakpay.schemas import EMPLOYEE_SALARY
from tests.support import (
    get_physical_plan,
    collect_sorted,
    read_history_records,
    get_pay_year,
)


def test_report_prunes_columns_and_shuffles_partial_aggregates_once(
    spark, odd_data, capsys
):
    plan = get_physical_plan(max_salary(read_deliveries(spark, odd_data)), capsys)
    assert "ReadSchema: struct<employee_id:int,department_id:int,salary:int>" in plan
    assert plan.count("Exchange hashpartitioning") == 1
    assert "partial_min(department_id" in plan and "Sort" not in plan


@pytest.mark.parametrize("stage", [valid_records, faulty_lines, require_valid_lines])
def test_parsing_avoids_shuffles_and_python_udfs(spark, odd_data, capsys, stage):
    plan = get_physical_plan(
        stage(read_table(spark, odd_data, "salary_lines"), EMPLOYEE_SALARY), capsys
    )
    assert "Exchange" not in plan and "Python" not in plan


def test_valid_records_splits_each_line_once(spark, odd_data, capsys):
    plan = get_physical_plan(
        valid_records(read_table(spark, odd_data, "salary_lines"), EMPLOYEE_SALARY),
        capsys,
    )
    assert plan.count("split(") == 1


def test_reconcile_scans_history_once(spark, odd_data, any_limits, configure, capsys):
    configure({"spark.sql.maxMetadataStringLength": "1000"})
    plan = get_physical_plan(
        reconcile(
            read_table(spark, odd_data, "salary_lines"), read_history(spark, odd_data)
        ),
        capsys,
    )
    assert plan.count("employee_salary.parquet") == 1


def test_reconcile_shuffles_and_sorts_records_once(
    spark, odd_data, tight_limits, configure, capsys
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    plan = get_physical_plan(
        reconcile(
            read_table(spark, odd_data, "salary_lines"), read_history(spark, odd_data)
        ),
        capsys,
    )
    shuffles = [
        node
        for node in plan.splitlines()
        if "Exchange hashpartitioning" in node and "employee_id" in node
    ]
    assert len(shuffles) == 1 and plan.count("Sort [") == 1


def test_top_earners_applies_limit_before_shuffle(spark, odd_data, capsys):
    assert "row_number(), 3, Partial" in get_physical_plan(
        top_earners(read_history(spark, odd_data)), capsys
    )


def test_monthly_report_pushes_down_filter_and_avoids_cross_joins(
    spark, odd_data, configure, capsys
):
    configure({"spark.sql.maxMetadataStringLength": "1000"})
    plan = get_physical_plan(
        max_salary_by_month(read_history(spark, odd_data), window_months=12), capsys
    )
    assert "GreaterThanOrEqual(timpestamp,1)" in plan
    assert "NestedLoop" not in plan and "Cartesian" not in plan


@pytest.mark.parametrize("year", [0, 1970, 2019, 2020, 2099, 2100])
def test_pay_year_filter_is_pushed_down(spark, odd_data, capsys, year):
    year_df = read_history(spark, odd_data).filter(in_pay_year(year))
    assert collect_sorted(year_df) == [
        record
        for record in read_history_records(odd_data)
        if get_pay_year(record[3]) == year
    ]
    assert "Than" in get_physical_plan(year_df, capsys).partition("PushedFilters")[2]
