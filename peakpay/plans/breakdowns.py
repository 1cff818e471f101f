"""Breakdowns of the maximum-salary report: top earners, excluded employees and per-group results."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bool_and,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    lit,
    size,
    sort_array,
    when,
)

from peakpay.operators.aggregates import grouped_max
from peakpay.operators.checks import all_non_null, project_columns
from peakpay.plans.report import (
    SALARY_FLOOR,
    qualifies,
    qualifying_employees,
    qualifying_peak,
    select_report_input,
    summarize_employees,
)
from peakpay.schemas import REPORT_COLUMNS


def peaks_by_employee_and_department(records: DataFrame) -> DataFrame:
    """Return the peak ``salary`` per employee and department, without excluding any employees."""
    return grouped_max(
        select_report_input(records),
        ["employee_id", "department_id"],
        "salary",
        SALARY_FLOOR,
    )


def max_salary_holders(records: DataFrame) -> DataFrame:
    """Return qualifying employees whose peak equals the reported maximum, and when they were first paid it."""
    employees = qualifying_employees(records)
    reported_max = employees.agg(F.max("peak")).scalar()
    first_payments = (
        records.filter(col("salary") == reported_max)
        .groupBy("employee_id")
        .agg(F.min("timpestamp").alias("first_timpestamp"))
    )
    top_earners = employees.filter(col("peak") == reported_max).withColumnRenamed(
        "peak", "max_salary"
    )
    return top_earners.join(first_payments, "employee_id", "left")


def multi_department_employees(records: DataFrame) -> DataFrame:
    """Return excluded employees with their departments, peak salary and whether it exceeds the reported maximum.

    Records are pre-aggregated to one row per employee and department, so ``collect_list`` never buffers
    more values than appear in the result.
    """
    employees = (
        peaks_by_employee_and_department(records)
        .groupBy("employee_id")
        .agg(
            collect_list("department_id").alias("department_ids"),
            F.max("salary").alias("peak"),
        )
    )
    reported_max = (
        employees.filter(size("department_ids") == 1).agg(F.max("peak")).scalar()
    )
    return employees.filter(size("department_ids") > 1).select(
        "employee_id",
        size("department_ids").alias("departments"),
        array_join(sort_array("department_ids").cast("array<string>"), ",").alias(
            "department_list"
        ),
        "peak",
        coalesce(col("peak") > reported_max, lit(True)).alias("above_report"),
    )


def max_salary_by_department(records: DataFrame) -> DataFrame:
    """Return each department's qualifying and excluded headcounts, and its maximum with and without exclusions."""
    peaks = peaks_by_employee_and_department(records)
    overall_stats = peaks.groupBy("department_id").agg(
        count("*").alias("employees"), F.max("salary").alias("max_salary_all")
    )
    qualifying_stats = (
        qualifying_employees(peaks)
        .groupBy("department_id")
        .agg(count("*").alias("qualifying"), F.max("peak").alias("max_salary"))
    )
    joined_df = overall_stats.join(qualifying_stats, "department_id", "left").fillna(
        0, ["qualifying"]
    )
    num_excluded = col("employees") - col("qualifying")
    return joined_df.select(
        "department_id",
        "qualifying",
        num_excluded.alias("dropped"),
        "max_salary",
        "max_salary_all",
    )


def max_salary_by_department_limit(records: DataFrame) -> DataFrame:
    """Compute the report per ``department_limit``, including employees with up to that many departments."""
    stats_by_limit = (
        peaks_by_employee_and_department(records)
        .groupBy("employee_id")
        .agg(
            count("*").cast("int").alias("department_limit"),
            F.max("salary").alias("peak"),
        )
        .groupBy("department_limit")
        .agg(count("*").alias("employees"), F.max("peak").alias("peak"))
    )
    # It takes n(n+1)/2 records to produce n distinct limits, so this unpartitioned window stays small.
    cumulative_window = Window.orderBy("department_limit")
    return stats_by_limit.select(
        "department_limit",
        F.sum("employees").over(cumulative_window).alias("employees"),
        F.max("peak").over(cumulative_window).alias("max_salary"),
    )


def max_salary_per_delivery(deliveries: DataFrame) -> DataFrame:
    """Compute the report separately for each delivery. A null in a required column fails only that delivery."""
    records = project_columns(deliveries, ["delivery_id", *REPORT_COLUMNS])
    is_complete = bool_and("complete")
    num_qualifying = count_if(qualifies())
    return (
        summarize_employees(
            records, ["delivery_id"], complete=bool_and(all_non_null(REPORT_COLUMNS))
        )
        .groupBy("delivery_id")
        .agg(
            when(~is_complete, "failed")
            .when(num_qualifying == 0, "empty")
            .otherwise("ok")
            .alias("status"),
            when(is_complete, num_qualifying).alias("employees"),
            when(is_complete, F.max(qualifying_peak())).alias("max_salary"),
        )
    )
