"""Maximum-salary report queries and breakdowns by employee, department, delivery and time."""

from pyspark.sql import DataFrame, SparkSession

from peakpay.plans import breakdowns, report, timeline
from peakpay.queries.shared import (
    HAS_VALID_TIMESTAMP,
    MONTH_START,
    PAY_YEAR,
    QUALIFYING_EMPLOYEES,
    IS_REPORTABLE,
    read_deliveries,
    read_history,
    table_path,
)
from peakpay.sources.scratch import new_scratch_path

_EMPLOYEE_SUMMARY = (
    "count(DISTINCT department_id) = 1 AS qualifies, greatest(max(salary), 0) AS peak"
)


def max_salary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the main job: write the per-employee table and the text report, and return the report row."""
    output_dir = new_scratch_path(spark, "max-salary")
    source_path = table_path(data_dir, "employee_salary")
    return report.run_report(
        spark, source_path, f"{output_dir}/per_employee", f"{output_dir}/report"
    )


MAX_SALARY_SQL = f"SELECT 'MaxSalary' AS label, max(peak) AS max_salary FROM {QUALIFYING_EMPLOYEES} HAVING count(*) > 0"


def max_salary_by_employee(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the report's first stage: write the maximum salary of each employee with exactly one department."""
    return report.write_per_employee_table(
        read_history(spark, data_dir), new_scratch_path(spark, "per-employee")
    )


MAX_SALARY_BY_EMPLOYEE_SQL = (
    f"SELECT employee_id, peak AS salary FROM {QUALIFYING_EMPLOYEES}"
)


def restarted_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run only the report's first stage, then resume from the stored per-employee table."""
    output_dir = new_scratch_path(spark, "restarted-report")
    source_path = table_path(data_dir, "employee_salary")
    report.write_per_employee_table(
        read_history(spark, data_dir), f"{output_dir}/per_employee"
    )
    return report.finish_report(
        spark, source_path, f"{output_dir}/per_employee", f"{output_dir}/report"
    )


RESTARTED_REPORT_SQL = f"""
SELECT 'MaxSalary' AS label, max(peak) AS max_salary, count(*) AS employees FROM {QUALIFYING_EMPLOYEES} HAVING count(*) > 0
"""


def overall_max_salary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the report row without the single-department rule: the overall maximum salary, floored at 0."""
    return report.headline(read_history(spark, data_dir))


OVERALL_MAX_SALARY_SQL = """
SELECT 'MaxSalary' AS label, greatest(max(salary), 0) AS max_salary FROM employee_salary HAVING count(*) > 0
"""


def peaks_by_employee_and_department(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the maximum salary per employee and department, floored at 0."""
    return breakdowns.peaks_by_employee_and_department(read_history(spark, data_dir))


PEAKS_BY_EMPLOYEE_AND_DEPARTMENT_SQL = """
SELECT employee_id, department_id, greatest(max(salary), 0) AS salary
FROM employee_salary GROUP BY employee_id, department_id
"""


def max_salary_per_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the report per delivery; a null in a required column fails only that delivery."""
    return breakdowns.max_salary_per_delivery(read_deliveries(spark, data_dir))


MAX_SALARY_PER_DELIVERY_SQL = f"""
SELECT delivery_id,
       CASE WHEN NOT bool_and(sound) THEN 'failed' WHEN bool_or(qualifies) THEN 'ok' ELSE 'empty' END AS status,
       CASE WHEN bool_and(sound) THEN count(*) FILTER (qualifies) END AS employees,
       CASE WHEN bool_and(sound) THEN max(peak) FILTER (qualifies) END AS max_salary
FROM (
    SELECT delivery_id, bool_and({IS_REPORTABLE}) AS sound, {_EMPLOYEE_SUMMARY}
    FROM salary_deliveries GROUP BY delivery_id, employee_id)
GROUP BY delivery_id
"""


def max_salary_holders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the employees with the reported maximum salary and when they were first paid it."""
    return breakdowns.max_salary_holders(read_history(spark, data_dir))


MAX_SALARY_HOLDERS_SQL = f"""
WITH qualifying AS {QUALIFYING_EMPLOYEES}
SELECT employee_id, department_id, peak AS max_salary,
       (SELECT min(timpestamp) FROM employee_salary AS r
        WHERE r.employee_id = qualifying.employee_id AND r.salary = qualifying.peak) AS first_timpestamp
FROM qualifying WHERE peak = (SELECT max(peak) FROM qualifying)
"""


def multi_department_employees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the employees excluded by the single-department rule, with their maximum salaries."""
    return breakdowns.multi_department_employees(read_history(spark, data_dir))


MULTI_DEPARTMENT_EMPLOYEES_SQL = f"""
SELECT *, peak > (SELECT coalesce(max(peak), -1) FROM {QUALIFYING_EMPLOYEES}) AS above_report
FROM (
    SELECT employee_id, count(DISTINCT department_id)::INT AS departments,
           array_to_string(list_sort(list(DISTINCT department_id)), ',') AS department_list,
           greatest(max(salary), 0) AS peak
    FROM employee_salary GROUP BY employee_id)
WHERE departments > 1
"""


def max_salary_by_department(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the maximum salary per department, with and without the single-department rule."""
    return breakdowns.max_salary_by_department(read_history(spark, data_dir))


MAX_SALARY_BY_DEPARTMENT_SQL = f"""
SELECT department_id, count(DISTINCT employee_id) FILTER (peak IS NOT NULL) AS qualifying,
       count(DISTINCT employee_id) FILTER (peak IS NULL) AS dropped,
       max(peak) AS max_salary, greatest(max(salary), 0) AS max_salary_all
FROM employee_salary LEFT JOIN {QUALIFYING_EMPLOYEES} USING (employee_id, department_id)
GROUP BY department_id
"""


def max_salary_by_department_limit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the maximum salary for each limit on the number of departments per employee."""
    return breakdowns.max_salary_by_department_limit(read_history(spark, data_dir))


MAX_SALARY_BY_DEPARTMENT_LIMIT_SQL = """
SELECT DISTINCT department_limit, count(*) OVER up_to AS employees, max(peak) OVER up_to AS max_salary
FROM (
    SELECT count(DISTINCT department_id)::INT AS department_limit, greatest(max(salary), 0) AS peak
    FROM employee_salary GROUP BY employee_id)
WINDOW up_to AS (ORDER BY department_limit)
"""


def max_salary_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the report per calendar year, using only that year's records."""
    return timeline.max_salary_by_year(read_history(spark, data_dir))


MAX_SALARY_BY_YEAR_SQL = f"""
SELECT pay_year, count(*) AS employees, count(*) FILTER (qualifies) AS qualifying,
       max(peak) FILTER (qualifies) AS max_salary
FROM (SELECT {PAY_YEAR} AS pay_year, {_EMPLOYEE_SUMMARY} FROM employee_salary GROUP BY pay_year, employee_id)
GROUP BY pay_year
"""

_MONTHLY_REPORT = f"""
WITH dated AS (SELECT *, {MONTH_START} AS record_month FROM employee_salary WHERE {HAS_VALID_TIMESTAMP})
SELECT month_start, count(*) FILTER (qualifies) AS qualifying, max(peak) FILTER (qualifies) AS max_salary
FROM (
    SELECT month_start, {_EMPLOYEE_SUMMARY}
    FROM (SELECT DISTINCT record_month AS month_start FROM dated)
    JOIN dated ON record_month BETWEEN {{first_month}} AND month_start
    GROUP BY month_start, employee_id)
GROUP BY month_start
"""


def max_salary_as_of_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cumulative report as of the end of each month."""
    return timeline.max_salary_by_month(read_history(spark, data_dir))


MAX_SALARY_AS_OF_MONTH_SQL = _MONTHLY_REPORT.format(first_month="DATE '1970-01-01'")


def max_salary_trailing_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the report over a sliding 12-month window, ignoring older department changes and salaries."""
    return timeline.max_salary_by_month(read_history(spark, data_dir), window_months=12)


MAX_SALARY_TRAILING_YEAR_SQL = _MONTHLY_REPORT.format(
    first_month="month_start - INTERVAL 11 MONTH"
)
