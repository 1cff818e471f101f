"""Maximum-salary and payroll reports by calendar period.

Every job first aggregates to one row per employee and period. The calendar covers 130 years, so an
employee's window partition has at most 1,560 rows, regardless of their record count.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    count_if,
    explode,
    expr,
    greatest,
    inline,
    lag,
    lead,
    least,
    lit,
    sequence,
    struct,
    when,
)

from peakpay.functions.periods import (
    CALENDAR_MONTHS,
    END_YEAR,
    month_start_date,
    has_valid_timestamp,
    month_number,
    pay_year,
)
from peakpay.plans.careers import sortable_record
from peakpay.plans.report import (
    peak_salary,
    qualifies,
    qualifying_peak,
    summarize_employees,
)
from peakpay.sources.scratch import materialize


def max_salary_by_year(records: DataFrame) -> DataFrame:
    """Compute the report independently for each year. Records without a valid timestamp go into year 0."""
    return (
        summarize_employees(records, [pay_year().alias("pay_year")])
        .groupBy("pay_year")
        .agg(
            count("*").alias("employees"),
            count_if(qualifies()).alias("qualifying"),
            F.max(qualifying_peak()).alias("max_salary"),
        )
    )


def max_salary_by_month(
    records: DataFrame, window_months: int = CALENDAR_MONTHS
) -> DataFrame:
    """Compute the month-end report over a rolling window of ``window_months`` months.

    Only months containing a record with a valid timestamp are reported. The default window covers the
    full history. To avoid duplicating records across windows, each employee-month is mapped to the
    interval of report months it contributes to, and identical intervals are aggregated before exploding.
    """
    if window_months < 1:
        raise ValueError(f"The window needs at least one month, not {window_months}")
    dated_records = records.filter(has_valid_timestamp()).withColumn(
        "month", month_number()
    )
    intervals = (
        _qualifying_spans(summarize_employees(dated_records, ["month"]), window_months)
        .groupBy("start", "end", "has_records")
        .agg(F.sum("employees").alias("employees"), F.max("peak").alias("peak"))
    )
    return (
        intervals.withColumn("month", explode(sequence("start", col("end") - 1)))
        .groupBy("month")
        .agg(
            F.sum("employees").alias("qualifying"),
            F.max("peak").alias("max_salary"),
            bool_or("has_records").alias("has_records"),
        )
        .filter("has_records")
        .select(
            month_start_date("month").alias("month_start"), "qualifying", "max_salary"
        )
    )


def _qualifying_spans(employee_months: DataFrame, window_months: int) -> DataFrame:
    """Return the ``[start, end)`` report intervals for each employee-month's ``peak`` and headcount.

    A month contributes once the employee's last month in another department has left the window, and
    stops when it leaves the window itself or the department changes. Only the employee's latest month
    adds to the headcount. An extra marker interval sets ``has_records`` for the month itself without
    affecting either metric.
    """
    month = col("month")
    department = when(qualifies(), col("min_department"))
    employee_window = Window.partitionBy("employee_id").orderBy(month)
    department_changed = ~department.eqNullSafe(lag(department).over(employee_window))
    next_transfer_month = expr("lead(moved_in) IGNORE NULLS").over(employee_window)

    def build_interval(end: Column, headcount: int) -> Column:
        metric_cols = (
            col("peak"),
            lit(headcount).alias("employees"),
            lit(False).alias("has_records"),
        )
        return when(qualifies(), struct(col("start"), end.alias("end"), *metric_cols))

    months_with_bounds = employee_months.withColumns(
        {
            "moved_in": when(department_changed, month),
            "last_elsewhere": when(
                department_changed, lag(month).over(employee_window)
            ),
        }
    ).withColumns(
        {
            "start": greatest(
                month, F.max("last_elsewhere").over(employee_window) + window_months
            ),
            "until": least(
                month + window_months, next_transfer_month, lit(CALENDAR_MONTHS)
            ),
            "next_month": lead(month).over(employee_window),
        }
    )
    marker_cols = (
        lit(None).alias("peak"),
        lit(0).alias("employees"),
        lit(True).alias("has_records"),
    )
    month_marker = struct(month.alias("start"), (month + 1).alias("end"), *marker_cols)
    intervals = array(
        build_interval(col("until"), headcount=0),
        build_interval(least("until", "next_month"), headcount=1),
        month_marker,
    )
    return months_with_bounds.select(inline(intervals)).filter(
        col("start") < col("end")
    )


def year_end_payroll(records: DataFrame) -> DataFrame:
    """Compute year-end headcount, payroll and peak salary per department.

    Only years containing a record with a valid timestamp are reported. An employee's latest record is
    carried forward until their next one. Records with the same validity interval are aggregated per
    department before being exploded into years.
    """
    dated_records = records.filter(has_valid_timestamp()).withColumn(
        "since", pay_year()
    )
    next_record_year = lead("since", default=END_YEAR).over(
        Window.partitionBy("employee_id").orderBy("since")
    )
    payroll_intervals = (
        dated_records.groupBy("employee_id", "since")
        .agg(F.max(sortable_record()).alias("latest"))
        .select(
            "latest.department_id",
            "latest.salary",
            "since",
            next_record_year.alias("until"),
        )
        .groupBy("department_id", "since", "until")
        .agg(
            count("*").alias("employees"),
            F.sum("salary").alias("payroll"),
            peak_salary().alias("peak"),
        )
    )
    payroll_intervals = materialize(payroll_intervals, "in-force")
    years = [
        row.since for row in payroll_intervals.select("since").distinct().collect()
    ]
    return (
        payroll_intervals.withColumn("pay_year", explode(lit(years).cast("array<int>")))
        .filter(col("pay_year").between(col("since"), col("until") - 1))
        .groupBy("pay_year", "department_id")
        .agg(
            F.sum("employees").alias("employees"),
            F.sum("payroll").alias("payroll"),
            F.max("peak").alias("max_salary"),
        )
    )
