"""Test the single-department rule and the two-stage report."""

import math

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import SparkRuntimeException

from peakpay.operators.aggregates import (
    global_max,
    grouped_max,
    max_where_single_valued,
)
from peakpay.operators.checks import require_non_null
from peakpay.plans.breakdowns import max_salary_holders, multi_department_employees
from peakpay.plans.report import (
    finish_report,
    max_salary,
    max_salary_by_employee,
    build_report_from_text,
    run_report,
    write_per_employee_table,
)
from peakpay.schemas import RECORD_COLUMNS, REPORT_COLUMNS, SchemaError
from peakpay.sources.parquet import write_parquet
from tests.support import (
    INT_MAX,
    assert_same_rows,
    get_codecs,
    snapshot_files,
    create_df,
    reference_peaks,
    required_columns,
    collect_sorted,
    salary_records,
    read_text_parts,
)

RECORDS = [(1, 1, 30), (1, 1, 50), (2, 1, 90), (2, 2, 90), (3, 0, 20)]


@pytest.fixture
def folders(spark, tmp_path):
    """Write ``RECORDS`` to the source and return the source, intermediate and output paths."""
    write_parquet(salary_records(spark, RECORDS), f"{tmp_path}/source")
    return [f"{tmp_path}/{name}" for name in ("source", "intermediate", "output")]


def test_builds_report_from_text_files(spark, tmp_path):
    lines = ["423,5,45000", "535,3,65000", "423,5,55000", "535,2,65000"]
    (tmp_path / "sound.csv").write_text(
        "".join(f"{line},1489939365\n" for line in lines) + "\n"
    )
    # Synthetic malformed file: line 2 has too few fields, so the whole file, including its high salary, is rejected.
    (tmp_path / "damaged.csv").write_text("1,1,99000,1\n1,1\n")
    report = build_report_from_text(
        spark, f"{tmp_path}/*.csv", f"{tmp_path}/run", separator=" "
    )
    assert read_text_parts(tmp_path / "run/report") == "MaxSalary 55000\n"
    assert collect_sorted(report.lines) == [("MaxSalary 55000",)]
    assert collect_sorted(report.failed_files, "line", "reason") == [
        ("1,1", "field_count")
    ]
    assert collect_sorted(spark.read.parquet(f"{tmp_path}/run/per_employee")) == [
        (423, 55000)
    ]


@pytest.mark.parametrize(
    ("rows", "per_employee"),
    [
        pytest.param(
            [(1, 1, 30), (1, 1, 10), (2, 1, 70), (3, 2, 20)],
            [(1, 30), (2, 70), (3, 20)],
            id="several",
        ),
        pytest.param(
            [(1, 1, 10), (1, 2, 20), (1, 1, 90), (2, 1, 5)],
            [(2, 5)],
            id="moved and returned",
        ),
        pytest.param(
            [(1, 1000, INT_MAX)] * 2 + [(2, 7, INT_MAX)],
            [(1, INT_MAX), (2, INT_MAX)],
            id="tie",
        ),
        pytest.param(
            [(7, 4, -5), (7, 4, -9), (8, 4, 0)],
            [(7, 0), (8, 0)],
            id="no positive salary",
        ),
        pytest.param(
            [(1, 5, 0), (1, 5, 80), (2, 0, 50)], [(1, 80), (2, 50)], id="zeros"
        ),
        pytest.param([(1, 1, 10), (1, 2, 20)], [], id="nobody qualifies"),
    ],
)
def test_max_salary_includes_only_single_department_employees(
    spark, rows, per_employee
):
    df = salary_records(spark, rows)
    assert collect_sorted(max_salary_by_employee(df)) == per_employee
    assert (
        collect_sorted(max_salary(df))
        == sorted(("MaxSalary", peak) for _, peak in per_employee)[-1:]
    )


@settings(max_examples=10, deadline=None, database=None, derandomize=True)
@given(
    rows=st.lists(
        st.tuples(st.integers(0, 12), st.integers(0, 1), st.integers(-5, 5)),
        min_size=5,
        max_size=30,
    ),
    partitions=st.integers(1, 6),
)
def test_max_salary_is_invariant_to_order_duplicates_and_partitioning(
    spark, rows, partitions
):
    df = salary_records(spark, rows + rows[::-2]).repartition(partitions)
    assert dict(collect_sorted(max_salary_by_employee(df))) == reference_peaks(rows)


@pytest.mark.parametrize("column", RECORD_COLUMNS)
def test_null_check_raises_even_for_count_action(spark, column):
    row = tuple(None if name == column else 1 for name in RECORD_COLUMNS)
    with pytest.raises(
        SparkRuntimeException, match=f"Null in required column {column}"
    ):
        require_non_null(
            salary_records(spark, [(1, 1, 1), row]), RECORD_COLUMNS
        ).count()


@pytest.mark.parametrize("column", REPORT_COLUMNS)
def test_schema_error_names_missing_column(spark, column):
    with pytest.raises(SchemaError, match=f"Missing column {column}"):
        max_salary(salary_records(spark, RECORDS).drop(column))


def test_run_report_writes_intermediate_and_final_outputs(spark, folders):
    _, intermediate_path, output_path = folders
    assert collect_sorted(run_report(spark, *folders)) == [("MaxSalary", 50)]
    assert read_text_parts(output_path) == "MaxSalary\t50\n"
    assert collect_sorted(spark.read.parquet(intermediate_path)) == [(1, 50), (3, 20)]
    assert get_codecs(intermediate_path) == {"UNCOMPRESSED"}
    assert required_columns(intermediate_path) == {
        "employee_id": "int32",
        "salary": "int32",
    }


def test_existing_output_raises_before_first_stage(spark, folders, tmp_path):
    (tmp_path / "output").mkdir()
    with pytest.raises(FileExistsError):
        run_report(spark, *folders)
    assert not (tmp_path / "intermediate").exists()


def test_null_salary_of_excluded_employee_fails_run_without_output(spark, tmp_path):
    write_parquet(salary_records(spark, [*RECORDS, (2, 3, None)]), f"{tmp_path}/source")
    with pytest.raises(SparkRuntimeException, match="required column salary"):
        run_report(
            spark,
            f"{tmp_path}/source",
            f"{tmp_path}/intermediate",
            f"{tmp_path}/output",
        )
    assert not (tmp_path / "output").exists()


def test_restart_resumes_without_source_and_is_idempotent(spark, folders, tmp_path):
    _, intermediate_path, output_path = folders
    write_per_employee_table(salary_records(spark, RECORDS), intermediate_path)
    assert collect_sorted(
        finish_report(spark, f"{tmp_path}/gone", intermediate_path, output_path)
    ) == [("MaxSalary", 50, 2)]
    snapshot = snapshot_files(tmp_path)
    assert collect_sorted(finish_report(spark, *folders)) == [("MaxSalary", 50, 2)]
    assert snapshot_files(tmp_path) == snapshot


def test_restart_rebuilds_incomplete_stages(spark, folders, tmp_path):
    write_per_employee_table(salary_records(spark, [(9, 9, 999)]), folders[1])
    (tmp_path / "intermediate/_SUCCESS").unlink()
    (tmp_path / "output/_temporary").mkdir(parents=True)
    assert collect_sorted(finish_report(spark, *folders)) == [("MaxSalary", 50, 2)]
    assert read_text_parts(tmp_path / "output") == "MaxSalary\t50\n"


def test_floored_max_salary_has_null_timestamp(spark):
    holders_df = max_salary_holders(
        salary_records(
            spark, [(1, 1, -5, 3), (2, 1, 0, 9), (2, 1, 0, 4), (2, 1, -1, 1)]
        )
    )
    assert collect_sorted(holders_df) == [(1, 1, 0, None), (2, 1, 0, 4)]


def test_excluded_employee_is_flagged_above_max_when_report_is_empty(spark):
    excluded_df = multi_department_employees(
        salary_records(spark, [(1, 10, -5), (1, 9, -5), (1, -1, -5)])
    )
    assert collect_sorted(excluded_df) == [(1, 3, "-1,9,10", 0, True)]


def test_max_aggregates_are_type_agnostic_and_have_no_default_floor(spark):
    rows = [
        ("a", "x", -2.5),
        ("a", "x", None),
        ("b", "x", 1.0),
        ("b", None, math.nan),
        (None, None, None),
    ]
    df = create_df(spark, rows, "key string, tag string, value double")
    assert collect_sorted(max_where_single_valued(df, ["key"], "tag", "value")) == [
        (None, None, None),
        ("a", "x", -2.5),
    ]
    floored = collect_sorted(grouped_max(df, ["key"], "value", floor=-1))
    assert_same_rows(floored, [(None, None), ("a", -1), ("b", math.nan)])
    assert collect_sorted(global_max(df.filter("key IS NULL"), "value", floor=0)) == []
