"""The maximum-salary report: the highest salary among employees who appear in exactly one department.

Two terms are used throughout the library. An employee *qualifies* if all their records have the same
department; a transfer disqualifies them permanently, even if they transfer back. Their *peak* is their
maximum salary, floored at 0.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, left, lit, substr, when

from peakpay.operators.aggregates import (
    floored_max,
    global_max,
    max_where_single_valued,
)
from peakpay.operators.checks import project_columns, require_non_null
from peakpay.plans.ingest import load_files
from peakpay.schemas import REPORT_COLUMNS
from peakpay.sources.folders import is_complete, publish, require_absent
from peakpay.sources.parquet import UNCOMPRESSED, read_parquet, write_parquet
from peakpay.sources.text import to_delimited_lines, read_lines, write_delimited

REPORT_LABEL = "MaxSalary"
SALARY_FLOOR = 0


def peak_salary(salary_col: Column | str = "salary") -> Column:
    """Return an aggregate expression for the maximum salary, floored at ``SALARY_FLOOR``."""
    return floored_max(salary_col, SALARY_FLOOR)


def select_report_input(records: DataFrame) -> DataFrame:
    """Select the three required columns. A missing column raises immediately; a null fails the job at runtime."""
    return require_non_null(project_columns(records, REPORT_COLUMNS), REPORT_COLUMNS)


def qualifying_employees(records: DataFrame) -> DataFrame:
    """Return ``employee_id, department_id, peak`` for each qualifying employee."""
    peaks = max_where_single_valued(
        select_report_input(records),
        ["employee_id"],
        "department_id",
        "salary",
        SALARY_FLOOR,
    )
    return peaks.withColumnRenamed("salary", "peak")


def summarize_employees(
    records: DataFrame, group_cols: Sequence[Column | str] = (), **extra_aggs: Column
) -> DataFrame:
    """Aggregate records to ``min_department, max_department, peak`` per employee.

    Unlike :func:`qualifying_employees`, this keeps non-qualifying employees, so partial summaries can be
    merged later. ``group_cols`` adds grouping keys alongside ``employee_id``.
    """
    return records.groupBy(*group_cols, "employee_id").agg(
        F.min("department_id").alias("min_department"),
        F.max("department_id").alias("max_department"),
        peak_salary().alias("peak"),
        *(agg_expr.alias(name) for name, agg_expr in extra_aggs.items()),
    )


def qualifies() -> Column:
    """Return a predicate matching :func:`summarize_employees` rows with a single department."""
    return col("min_department") == col("max_department")


def qualifying_peak() -> Column:
    """Return the peak of a :func:`summarize_employees` row, or null if the employee does not qualify."""
    return when(qualifies(), col("peak"))


def max_salary_by_employee(records: DataFrame) -> DataFrame:
    """Build the per-employee table: each qualifying ``employee_id`` with their peak as ``salary``."""
    return qualifying_employees(records).select(
        "employee_id", col("peak").alias("salary")
    )


def headline(salaries: DataFrame) -> DataFrame:
    """Aggregate ``salary`` into the report row, ``label, max_salary``. Empty input yields no rows."""
    max_salary_df = global_max(salaries, "salary", SALARY_FLOOR)
    return max_salary_df.select(
        lit(REPORT_LABEL).alias("label"), col("salary").alias("max_salary")
    )


def headline_with_headcount(employee_peaks: DataFrame) -> DataFrame:
    """Return the :func:`headline` row with an additional ``employees`` count."""
    agg_exprs = peak_salary().alias("max_salary"), count("*").alias("employees")
    return employee_peaks.agg(lit(REPORT_LABEL).alias("label"), *agg_exprs).filter(
        col("employees") > 0
    )


def max_salary(records: DataFrame) -> DataFrame:
    """Build the report row as a single lazy plan, without writing any output."""
    return headline(max_salary_by_employee(records))


def write_per_employee_table(records: DataFrame, output_path: str) -> DataFrame:
    """Write the per-employee table as uncompressed Parquet and return the written rows (stage 1)."""
    # There are no nulls to fill, but Spark only writes columns as required if it can infer they are non-nullable.
    return write_parquet(
        max_salary_by_employee(records).fillna(0), output_path, UNCOMPRESSED
    )


def write_text_report(
    employee_peaks: DataFrame, output_path: str, separator: str = "\t"
) -> DataFrame:
    """Write the report row as delimited text and return the written lines (stage 2)."""
    return write_delimited(headline(employee_peaks), output_path, separator)


def refresh_report(
    employee_peaks: DataFrame, output_path: str, separator: str = "\t"
) -> None:
    """Publish the report unless ``output_path`` is up to date. A replaced report is kept as a backup."""
    spark = employee_peaks.sparkSession
    new_lines = to_delimited_lines(headline(employee_peaks), separator).toArrow()
    existing_rows = (
        spark.read.text(output_path).head(2)
        if is_complete(spark, output_path)
        else None
    )
    if (
        existing_rows is None
        or [row.value for row in existing_rows] != new_lines["line"].to_pylist()
    ):
        with publish(spark, output_path, replace=True) as staging_dir:
            write_delimited(spark.createDataFrame(new_lines), staging_dir)


def run_report(
    spark: SparkSession,
    source: str,
    intermediate: str,
    output: str,
    separator: str = "\t",
) -> DataFrame:
    """Run both stages into two new directories and return the written report row. Both directories are kept."""
    require_absent(spark, intermediate, output)
    employee_peaks = write_per_employee_table(read_parquet(spark, source), intermediate)
    label = left("line", lit(len(REPORT_LABEL)))
    value = substr("line", lit(len(REPORT_LABEL + separator) + 1))
    return write_text_report(employee_peaks, output, separator).select(
        label.alias("label"),
        value.cast(employee_peaks.schema["salary"].dataType).alias("max_salary"),
    )


def finish_report(
    spark: SparkSession,
    source: str,
    intermediate: str,
    output: str,
    separator: str = "\t",
) -> DataFrame:
    """Resume an interrupted :func:`run_report` and return the report row with its headcount.

    Completed stages are skipped, so the source is not read if the per-employee table is complete.
    An incomplete stage is rerun, and its partial output is backed up rather than deleted.
    """
    if not is_complete(spark, intermediate):
        with publish(spark, intermediate, replace=True) as staging_dir:
            write_per_employee_table(read_parquet(spark, source), staging_dir)
    employee_peaks = read_parquet(spark, intermediate, ["employee_id", "salary"])
    if not is_complete(spark, output):
        with publish(spark, output, replace=True) as staging_dir:
            write_text_report(employee_peaks, staging_dir, separator)
    return headline_with_headcount(employee_peaks)


class TextReport(NamedTuple):
    """The written report lines and the input files that were excluded because they failed to load."""

    lines: DataFrame
    failed_files: DataFrame


def build_report_from_text(
    spark: SparkSession, source: str, output_dir: str, separator: str = "\t"
) -> TextReport:
    """Run the pipeline on salary text files, writing ``records``, ``per_employee`` and ``report`` to a new directory."""
    require_absent(spark, output_dir)
    load_result = load_files(read_lines(spark, source), f"{output_dir}/records")
    employee_peaks = write_per_employee_table(
        load_result.records, f"{output_dir}/per_employee"
    )
    return TextReport(
        write_text_report(employee_peaks, f"{output_dir}/report", separator),
        load_result.rejected,
    )
