"""Single-step queries on typed tables: scans, exports, null checks and generic max aggregations."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from peakpay.functions.fields import empty_to_null
from peakpay.operators.aggregates import max_where_single_valued, single_valued_groups
from peakpay.operators.checks import count_nulls, project_columns
from peakpay.plans.report import max_salary_by_employee
from peakpay.queries.shared import (
    QUALIFYING_EMPLOYEES,
    RECORD_COLUMNS_SQL,
    read_deliveries,
    read_history,
    read_table,
)
from peakpay.schemas import RECORD_COLUMNS, REPORT_COLUMNS
from peakpay.sources.parquet import write_parquet
from peakpay.sources.scratch import new_scratch_path
from peakpay.sources.text import write_delimited


def report_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the three report columns from the history and delivery tables, whose schemas differ."""
    history_df, deliveries_df = (
        read_table(spark, data_dir, table_name, REPORT_COLUMNS).select(
            lit(table_name).alias("origin"), "*"
        )
        for table_name in ("employee_salary", "salary_deliveries")
    )
    return history_df.unionByName(deliveries_df)


REPORT_SOURCES_SQL = """
SELECT 'employee_salary' AS origin, employee_id, department_id, salary FROM employee_salary
UNION ALL SELECT 'salary_deliveries', employee_id, department_id, salary FROM salary_deliveries
"""


def report_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the report columns from the history; the unused column is pruned from the scan."""
    return project_columns(read_history(spark, data_dir), REPORT_COLUMNS)


REPORT_COLUMNS_SQL = "SELECT employee_id, department_id, salary FROM employee_salary"


def history_copy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the history as a new Snappy-compressed Parquet table and read it back."""
    return write_parquet(
        read_history(spark, data_dir), new_scratch_path(spark, "history-copy")
    )


HISTORY_COPY_SQL = f"SELECT {RECORD_COLUMNS_SQL} FROM employee_salary"


def history_as_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the history in the comma-separated format that the strict load accepts."""
    records_df = project_columns(read_history(spark, data_dir), RECORD_COLUMNS)
    return write_delimited(records_df, new_scratch_path(spark, "history-text"), ",")


HISTORY_AS_TEXT_SQL = (
    f"SELECT concat_ws(',', {RECORD_COLUMNS_SQL}) AS line FROM employee_salary"
)


def per_employee_as_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the per-employee table as tab-separated pairs of employee ID and maximum salary."""
    per_employee_df = max_salary_by_employee(read_history(spark, data_dir))
    return write_delimited(
        per_employee_df, new_scratch_path(spark, "per-employee-text")
    )


PER_EMPLOYEE_AS_TEXT_SQL = (
    f"SELECT concat(employee_id, chr(9), peak) AS line FROM {QUALIFYING_EMPLOYEES}"
)


def delivery_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return null and total row counts per delivery for each required column that contains nulls."""
    null_counts_df = count_nulls(
        read_deliveries(spark, data_dir), ["delivery_id"], RECORD_COLUMNS
    )
    return null_counts_df.withColumnRenamed("group_rows", "delivery_rows")


DELIVERY_NULLS_SQL = f"""
SELECT delivery_id, column_name, delivery_rows - filled AS null_rows, delivery_rows
FROM (
    SELECT delivery_id, count(*) AS delivery_rows, count(employee_id) AS employee_id,
           count(department_id) AS department_id, count(salary) AS salary, count(timpestamp) AS timpestamp
    FROM salary_deliveries GROUP BY delivery_id)
UNPIVOT (filled FOR column_name IN ({RECORD_COLUMNS_SQL}))
WHERE filled < delivery_rows
"""


def delivery_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deliveries' string columns with empty strings converted to null, as in a text load."""
    string_columns = (
        empty_to_null(name).alias(name) for name in ("source_system", "remark")
    )
    return read_deliveries(spark, data_dir).select(
        "delivery_id", "employee_id", *string_columns
    )


DELIVERY_TEXTS_SQL = """
SELECT delivery_id, employee_id, nullif(source_system, '') AS source_system, nullif(remark, '') AS remark
FROM salary_deliveries
"""


def single_source_employees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the employees whose delivery rows all come from one source system."""
    with_employee_id_df = read_deliveries(spark, data_dir).filter(
        col("employee_id").isNotNull()
    )
    return single_valued_groups(with_employee_id_df, ["employee_id"], "source_system")


SINGLE_SOURCE_EMPLOYEES_SQL = """
SELECT * FROM (SELECT DISTINCT employee_id, source_system FROM salary_deliveries WHERE employee_id IS NOT NULL)
QUALIFY count(*) OVER (PARTITION BY employee_id) = 1
"""


def single_flag_order_maxima(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the report's rule to line items: return the maximum price per order with one distinct return flag."""
    line_items_df = read_table(spark, data_dir, "lineitem")
    max_prices_df = max_where_single_valued(
        line_items_df, ["l_orderkey"], "l_returnflag", "l_extendedprice"
    )
    return max_prices_df.withColumnRenamed("l_extendedprice", "max_price")


SINGLE_FLAG_ORDER_MAXIMA_SQL = """
SELECT l_orderkey, l_returnflag, max(l_extendedprice) AS max_price FROM lineitem
GROUP BY l_orderkey, l_returnflag QUALIFY count(*) OVER (PARTITION BY l_orderkey) = 1
"""
