"""Employee history queries: current salaries, department stints, transfers, salary changes and payroll."""

from pyspark.sql import DataFrame, SparkSession

from peakpay.plans import careers, timeline
from peakpay.queries.shared import (
    IS_COMPLETE,
    HAS_VALID_TIMESTAMP,
    PAY_YEAR,
    RECORD_COLUMNS_SQL,
    history_and_deliveries_sql,
    read_deliveries,
    read_history,
)
from peakpay.sources.parquet import write_parquet
from peakpay.sources.scratch import new_scratch_path

_LATEST_FIRST = "timpestamp DESC, department_id DESC, salary DESC"
_CAREER = "PARTITION BY employee_id ORDER BY timpestamp, department_id, salary"
_STEPS = f"""(
    SELECT *, lag(department_id) OVER ({_CAREER}) AS from_department, lag(salary) OVER ({_CAREER}) AS from_salary
    FROM (SELECT DISTINCT {RECORD_COLUMNS_SQL} FROM employee_salary))"""


def current_salaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each employee's latest department and salary, along with their peak salary."""
    return careers.current_salaries(read_history(spark, data_dir))


CURRENT_SALARIES_SQL = f"""
SELECT {RECORD_COLUMNS_SQL}, greatest(max(salary) OVER employee, 0) AS peak,
       count(DISTINCT department_id) OVER employee = 1 AS qualifies
FROM employee_salary WINDOW employee AS (PARTITION BY employee_id)
QUALIFY row_number() OVER (PARTITION BY employee_id ORDER BY {_LATEST_FIRST}) = 1
"""


def department_stints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each employee's contiguous periods in a department, with their validity interval and peak salary."""
    return write_parquet(
        careers.department_stints(read_history(spark, data_dir)),
        new_scratch_path(spark, "stints"),
    )


DEPARTMENT_STINTS_SQL = f"""
SELECT employee_id, stint_no, department_id, min(timpestamp) AS valid_from,
       lead(min(timpestamp)) OVER (PARTITION BY employee_id ORDER BY stint_no) AS valid_to,
       count(*) AS records, greatest(max(salary), 0) AS peak
FROM (
    SELECT *, (sum((department_id IS DISTINCT FROM from_department)::INT) OVER ({_CAREER}))::INT AS stint_no
    FROM {_STEPS})
GROUP BY employee_id, stint_no, department_id
"""


def department_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute transfer counts and the mean salary change for each pair of departments."""
    return careers.department_transfers(read_history(spark, data_dir))


DEPARTMENT_TRANSFERS_SQL = f"""
SELECT from_department, department_id AS to_department, count(*) AS transfers,
       count(DISTINCT employee_id) AS employees, avg(salary::BIGINT - from_salary) AS mean_change
FROM {_STEPS} WHERE department_id <> from_department GROUP BY from_department, department_id
"""


def salary_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every salary increase and decrease, flagging those that set a new peak for the employee."""
    return careers.salary_changes(read_history(spark, data_dir))


SALARY_CHANGES_SQL = """
SELECT employee_id, timpestamp, previous_salary, salary, salary::BIGINT - previous_salary AS difference,
       salary > 0 AND salary > earlier_high AS new_high
FROM (
    SELECT *, lag(salary) OVER career AS previous_salary,
           max(salary) OVER (career ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS earlier_high
    FROM (SELECT employee_id, timpestamp, max(salary) AS salary FROM employee_salary GROUP BY ALL)
    WINDOW career AS (PARTITION BY employee_id ORDER BY timpestamp))
WHERE salary <> previous_salary
"""


def year_end_payroll(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute year-end headcount, payroll and maximum salary per department."""
    return timeline.year_end_payroll(read_history(spark, data_dir))


YEAR_END_PAYROLL_SQL = f"""
WITH dated AS (SELECT *, {PAY_YEAR} AS record_year FROM employee_salary WHERE {HAS_VALID_TIMESTAMP})
SELECT pay_year, department_id, count(*) AS employees, sum(salary)::BIGINT AS payroll,
       greatest(max(salary), 0) AS max_salary
FROM (
    SELECT * FROM (SELECT DISTINCT record_year AS pay_year FROM dated) JOIN dated ON record_year <= pay_year
    QUALIFY row_number() OVER (PARTITION BY pay_year, employee_id ORDER BY {_LATEST_FIRST}) = 1)
GROUP BY pay_year, department_id
"""


def deliveries_with_prior_record(spark: SparkSession, data_dir: str) -> DataFrame:
    """As-of join each delivered record, including late arrivals, to the employee's preceding record."""
    return careers.with_prior_record(
        read_deliveries(spark, data_dir), read_history(spark, data_dir)
    )


DELIVERIES_WITH_PRIOR_RECORD_SQL = f"""
SELECT delivered.*, known.department_id AS prior_department_id, known.salary AS prior_salary,
       known.timpestamp AS prior_timpestamp
FROM (SELECT DISTINCT {RECORD_COLUMNS_SQL} FROM salary_deliveries WHERE {IS_COMPLETE}) AS delivered
ASOF LEFT JOIN (
    SELECT * FROM {history_and_deliveries_sql(IS_COMPLETE)}
    QUALIFY row_number() OVER (PARTITION BY employee_id, timpestamp ORDER BY {_LATEST_FIRST}) = 1) AS known
ON delivered.employee_id = known.employee_id AND delivered.timpestamp > known.timpestamp
"""
