"""Table readers and SQL fragments shared by the queries."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from peakpay.sources.parquet import read_parquet


def table_path(data_dir: str, table_name: str) -> str:
    return f"{data_dir}/{table_name}.parquet"


def read_table(
    spark: SparkSession,
    data_dir: str,
    table_name: str,
    columns: Sequence[str] | None = None,
) -> DataFrame:
    return read_parquet(spark, table_path(data_dir, table_name), columns)


def read_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "employee_salary")


def read_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "salary_deliveries")


RECORD_COLUMNS_SQL = "employee_id, department_id, salary, timpestamp"
IS_REPORTABLE = (
    "(employee_id IS NOT NULL AND department_id IS NOT NULL AND salary IS NOT NULL)"
)
IS_COMPLETE = f"({IS_REPORTABLE} AND timpestamp IS NOT NULL)"

HAS_VALID_TIMESTAMP = "(timpestamp > 0 AND timpestamp < 4102444800)"
RECORD_TIME = (
    f"make_timestamp(CASE WHEN {HAS_VALID_TIMESTAMP} THEN timpestamp END * 1000000)"
)
PAY_YEAR = f"coalesce(year({RECORD_TIME}), 0)::INT"
MONTH_START = f"date_trunc('month', {RECORD_TIME})::DATE"


def qualifying_employees_sql(relation: str) -> str:
    """Build a subquery for the single-department employees in ``relation`` and their maximum salaries."""
    return f"""(
    SELECT employee_id, min(department_id) AS department_id, greatest(max(salary), 0) AS peak
    FROM {relation} GROUP BY employee_id HAVING count(DISTINCT department_id) = 1)"""


def history_and_deliveries_sql(condition: str) -> str:
    """Build a subquery that unions the history with the delivery rows matching ``condition``."""
    return f"""(
    SELECT {RECORD_COLUMNS_SQL} FROM employee_salary UNION ALL SELECT {RECORD_COLUMNS_SQL} FROM salary_deliveries WHERE {condition})"""


def is_integer_sql(expr: str, sql_type: str) -> str:
    return f"(regexp_full_match({expr}, '[+-]?[0-9]+') AND try_cast({expr} AS {sql_type}) IS NOT NULL)"


QUALIFYING_EMPLOYEES = qualifying_employees_sql("employee_salary")

FIELDS = "CASE WHEN rtrim(line, ',') = '' THEN [] ELSE string_split(rtrim(line, ','), ',') END"


def validated_salary_lines_sql(relation: str) -> str:
    """Build a subquery that adds a ``valid`` flag and the four parsed columns to a relation of salary lines."""
    return f"""(
    SELECT *,
           len(f) = 4 AND {is_integer_sql("f[1]", "INT")} AND {is_integer_sql("f[2]", "INT")}
               AND {is_integer_sql("f[3]", "INT")} AND {is_integer_sql("f[4]", "BIGINT")} AS valid,
           try_cast(f[1] AS INT) AS employee_id, try_cast(f[2] AS INT) AS department_id,
           try_cast(f[3] AS INT) AS salary, try_cast(f[4] AS BIGINT) AS timpestamp
    FROM (SELECT *, {FIELDS} AS f FROM {relation}))"""


VALIDATED_LINES = validated_salary_lines_sql("salary_lines")

LOADED_RECORDS = f"""(
    SELECT file_id, {RECORD_COLUMNS_SQL} FROM {VALIDATED_LINES}
    WHERE line <> '' QUALIFY bool_and(valid) OVER (PARTITION BY file_id))"""
