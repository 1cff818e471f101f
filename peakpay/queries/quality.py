"""Data quality checks for the salary history and incoming records."""

from pyspark.sql import DataFrame, SparkSession

from peakpay.plans import quality
from peakpay.queries.shared import (
    IS_COMPLETE,
    VALIDATED_LINES,
    RECORD_COLUMNS_SQL,
    history_and_deliveries_sql,
    read_deliveries,
    read_history,
    read_table,
)


def delivery_quality_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count incomplete records, duplicates and non-positive salaries per source system."""
    return quality.delivery_quality_by_source(read_deliveries(spark, data_dir))


DELIVERY_QUALITY_BY_SOURCE_SQL = f"""
SELECT coalesce(nullif(lower(trim(source_system, ' ')), ''), 'unknown') AS source_name, count(*) AS records,
       count(DISTINCT delivery_id) AS deliveries, count(*) FILTER (NOT {IS_COMPLETE}) AS incomplete,
       count(*) FILTER (salary <= 0) AS non_positive, count(*) - count(DISTINCT [{RECORD_COLUMNS_SQL}]) AS repeats
FROM salary_deliveries GROUP BY source_name
"""


def same_time_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find conflicting departments or salaries for the same employee and timestamp."""
    return quality.same_time_conflicts(
        read_history(spark, data_dir), read_deliveries(spark, data_dir)
    )


SAME_TIME_CONFLICTS_SQL = f"""
SELECT employee_id, timpestamp, count(DISTINCT department_id) AS departments, count(DISTINCT salary) AS salaries,
       min(salary) AS min_salary, max(salary) AS max_salary
FROM {history_and_deliveries_sql(IS_COMPLETE)}
GROUP BY employee_id, timpestamp HAVING departments > 1 OR salaries > 1
"""


def salary_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find likely data entry errors: salaries that differ from the employee's median by a factor of five or more."""
    return quality.salary_outliers(read_history(spark, data_dir), factor=5)


SALARY_OUTLIERS_SQL = f"""
WITH paid AS (SELECT DISTINCT {RECORD_COLUMNS_SQL} FROM employee_salary WHERE salary > 0)
SELECT {RECORD_COLUMNS_SQL}, usual_salary, CASE WHEN salary > usual_salary THEN 'high' ELSE 'low' END AS direction
FROM paid JOIN (
    SELECT employee_id, list_sort(list(salary))[(count(*) + 1) // 2] AS usual_salary
    FROM paid GROUP BY employee_id HAVING count(*) >= 3) USING (employee_id)
WHERE salary >= 5 * usual_salary::BIGINT OR 5 * salary::BIGINT <= usual_salary
"""


def reconciled_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each salary file with the history before loading, counting existing, conflicting and new records."""
    return quality.reconcile(
        read_table(spark, data_dir, "salary_lines"), read_history(spark, data_dir)
    )


RECONCILED_FILES_SQL = f"""
SELECT file_id, count(*) FILTER (class = 1) AS known, count(*) FILTER (class = 2) AS conflicting,
       count(*) FILTER (class = 3) AS new_record, count(*) FILTER (class = 4) AS new_employee
FROM (
    SELECT file_id,
           CASE WHEN NOT valid THEN NULL
                WHEN [{RECORD_COLUMNS_SQL}] IN (SELECT [{RECORD_COLUMNS_SQL}] FROM employee_salary) THEN 1
                WHEN [employee_id, timpestamp] IN (SELECT [employee_id, timpestamp] FROM employee_salary) THEN 2
                WHEN employee_id IN (SELECT employee_id FROM employee_salary) THEN 3
                ELSE 4 END AS class
    FROM {VALIDATED_LINES})
GROUP BY file_id
"""
