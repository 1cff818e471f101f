"""Streaming queries that process all currently available input files and then stop."""

from pyspark.sql import DataFrame, SparkSession

from peakpay.queries.shared import (
    IS_COMPLETE,
    HAS_VALID_TIMESTAMP,
    VALIDATED_LINES,
    MONTH_START,
    RECORD_COLUMNS_SQL,
    IS_REPORTABLE,
    history_and_deliveries_sql,
    qualifying_employees_sql,
    read_history,
    table_path,
)
from peakpay.schemas import DELIVERIES_SCHEMA, NUMBERED_LINES_SCHEMA
from peakpay.sources.scratch import new_scratch_path
from peakpay.streaming import ingest, reports
from peakpay.streaming.sources import read_parquet_stream


def _read_delivery_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_parquet_stream(
        spark, table_path(data_dir, "salary_deliveries"), DELIVERIES_SCHEMA
    )


def streamed_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest a stream of salary lines, writing each valid line once and quarantining invalid lines."""
    lines_df = read_parquet_stream(
        spark, table_path(data_dir, "salary_lines"), NUMBERED_LINES_SCHEMA
    )
    return ingest.start_line_load(
        lines_df, new_scratch_path(spark, "line-stream")
    ).wait()


STREAMED_RECORDS_SQL = (
    f"SELECT file_id, line_no, {RECORD_COLUMNS_SQL} FROM {VALIDATED_LINES} WHERE valid"
)


def streamed_distinct_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the delivery stream, regardless of how far apart the duplicates arrive."""
    deliveries_df = _read_delivery_stream(spark, data_dir)
    return ingest.start_deduplication(
        deliveries_df, new_scratch_path(spark, "distinct-stream")
    ).wait()


def streamed_per_employee(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a per-employee table from deliveries only, removing employees seen in a second department."""
    deliveries_df = _read_delivery_stream(spark, data_dir)
    return reports.start_per_employee_table(
        deliveries_df, new_scratch_path(spark, "employee-stream")
    ).wait()


STREAMED_PER_EMPLOYEE_SQL = f"""
WITH usable AS (SELECT * FROM salary_deliveries WHERE {IS_REPORTABLE})
SELECT employee_id, peak AS salary FROM {qualifying_employees_sql("usable")}
"""


def streamed_max_salary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the text report over the history and the delivery stream."""
    history_df = read_history(spark, data_dir)
    deliveries_df = _read_delivery_stream(spark, data_dir)
    return reports.start_live_report(
        history_df, deliveries_df, new_scratch_path(spark, "report-stream")
    ).wait()


STREAMED_MAX_SALARY_SQL = f"""
SELECT 'MaxSalary' AS label, max(peak) AS max_salary, count(*) AS employees
FROM {qualifying_employees_sql(history_and_deliveries_sql(IS_REPORTABLE))} HAVING count(*) > 0
"""


def streamed_conflict_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alert once per employee who has one department in the history and a different one in a delivery."""
    history_df = read_history(spark, data_dir)
    deliveries_df = _read_delivery_stream(spark, data_dir)
    return reports.start_conflict_alerts(
        history_df, deliveries_df, new_scratch_path(spark, "alert-stream")
    ).wait()


def streamed_current_salaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain each employee's latest delivered record; late-arriving records never overwrite newer ones."""
    deliveries_df = _read_delivery_stream(spark, data_dir)
    return reports.start_current_salaries(
        deliveries_df, new_scratch_path(spark, "current-stream")
    ).wait()


STREAMED_CURRENT_SALARIES_SQL = f"""
SELECT {RECORD_COLUMNS_SQL}, make_timestamp(epoch_us(arrived_at)) AS arrived_at FROM salary_deliveries WHERE {IS_COMPLETE}
QUALIFY row_number() OVER (
    PARTITION BY employee_id ORDER BY timpestamp DESC, arrived_at DESC, department_id DESC, salary DESC) = 1
"""


def streamed_monthly_maxima(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain each department's monthly maximum salary, with a 30-day grace period and a count of late rows."""
    deliveries_df = _read_delivery_stream(spark, data_dir)
    return reports.start_monthly_maxima(
        deliveries_df, new_scratch_path(spark, "month-stream"), open_days=30
    ).wait()


STREAMED_MONTHLY_MAXIMA_SQL = f"""
SELECT month_start, department_id, count(*) FILTER (NOT is_late) AS on_time, count(*) FILTER (is_late) AS late,
       max(greatest(salary, 0)) FILTER (NOT is_late) AS max_salary
FROM (
    SELECT *, {MONTH_START} AS month_start,
           epoch_us(arrived_at) >= epoch_us(month_start + INTERVAL 1 MONTH + INTERVAL 30 DAY) AS is_late
    FROM salary_deliveries WHERE {IS_REPORTABLE} AND {HAS_VALID_TIMESTAMP})
GROUP BY month_start, department_id
"""
