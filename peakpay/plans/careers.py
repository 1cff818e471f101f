"""Employee history: latest records, department stints, transfers and salary changes.

Shared accounts can heavily skew the data, so this module avoids windows partitioned only by employee.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bitwise_not,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    greatest,
    lit,
    sequence,
    struct,
    when,
)

from peakpay.operators.checks import all_non_null
from peakpay.operators.ordered import (
    PRECEDING_ROWS,
    THROUGH_CURRENT_ROW,
    OrderedGroups,
    running_max,
    running_sum,
)
from peakpay.plans.report import (
    SALARY_FLOOR,
    peak_salary,
    qualifies,
    summarize_employees,
)
from peakpay.schemas import RECORD_COLUMNS

#: Sort order of an employee's records. The timestamp is numeric, and the other two columns break ties.
RECORD_ORDER = ("timpestamp", "department_id", "salary")


def sortable_record() -> Column:
    """Return the record as a struct that sorts in ``RECORD_ORDER``."""
    return struct(*RECORD_ORDER)


def current_salaries(records: DataFrame) -> DataFrame:
    """Return each employee's latest record, with their ``peak`` salary and whether they qualify."""
    return summarize_employees(records, latest=F.max(sortable_record())).select(
        "employee_id",
        "latest.department_id",
        "latest.salary",
        "latest.timpestamp",
        "peak",
        qualifies().alias("qualifies"),
    )


def department_stints(records: DataFrame) -> DataFrame:
    """Return each employee's continuous department stints, numbered from 1, each valid until the next begins."""
    is_stint_start = ~col("department_id").eqNullSafe(col("previous.department_id"))
    numbered_df = (
        _with_previous_record(records)
        .annotate(stint_no=running_sum(is_stint_start.cast("int"), THROUGH_CURRENT_ROW))
        .rows
    )
    # Duplicate each stint's first record into the previous stint to derive valid_to without a second window.
    ends_prev_stint = is_stint_start & (col("stint_no") > 1)
    exploded_df = numbered_df.withColumn(
        "closing", explode(sequence(lit(0), ends_prev_stint.cast("int")))
    )
    is_in_stint = col("closing") == 0
    return exploded_df.groupBy(
        "employee_id", (col("stint_no") - col("closing")).cast("int").alias("stint_no")
    ).agg(
        F.min(when(is_in_stint, col("department_id"))).alias("department_id"),
        F.min("timpestamp").alias("valid_from"),
        F.min(when(~is_in_stint, col("timpestamp"))).alias("valid_to"),
        count_if(is_in_stint).alias("records"),
        peak_salary(when(is_in_stint, col("salary"))).alias("peak"),
    )


def department_changes(records: DataFrame) -> DataFrame:
    """Return one row per department change: ``employee_id, from_department, to_department, pay_change``."""
    lagged_df = _with_previous_record(records).rows
    return lagged_df.filter(
        col("department_id") != col("previous.department_id")
    ).select(
        "employee_id",
        col("previous.department_id").alias("from_department"),
        col("department_id").alias("to_department"),
        (col("salary").cast("long") - col("previous.salary")).alias("pay_change"),
    )


def department_transfers(records: DataFrame) -> DataFrame:
    """Return the transfer count, distinct employee count and mean pay change per (from, to) department pair."""
    return (
        department_changes(records)
        .groupBy("from_department", "to_department")
        .agg(
            count("*").alias("transfers"),
            count_distinct("employee_id").alias("employees"),
            avg("pay_change").alias("mean_change"),
        )
    )


def salary_changes(records: DataFrame) -> DataFrame:
    """Return every raise and pay cut, using the highest salary per timestamp and flagging new personal peaks."""
    salary = col("salary")
    previous_salary = col("before.salary")
    # Bitwise NOT sorts salaries in descending order and, unlike negation, cannot overflow.
    payments = records.select(
        "employee_id", "timpestamp", salary, bitwise_not(salary).alias("falling_salary")
    )
    ordered_payments = OrderedGroups.of(
        payments, "employee_id", ["timpestamp", "falling_salary"]
    ).annotate(
        before=running_max(struct("timpestamp", "salary"), PRECEDING_ROWS),
        earlier_high=running_max("salary", PRECEDING_ROWS),
    )
    is_new_timestamp = col("before.timpestamp") < col("timpestamp")
    return ordered_payments.rows.filter(
        is_new_timestamp & (salary != previous_salary)
    ).select(
        "employee_id",
        "timpestamp",
        previous_salary.alias("previous_salary"),
        salary,
        (salary.cast("long") - previous_salary).alias("difference"),
        (salary > greatest("earlier_high", lit(SALARY_FLOOR))).alias("new_high"),
    )


def with_prior_record(deliveries: DataFrame, history: DataFrame) -> DataFrame:
    """As-of join each distinct, complete delivered record to the employee's latest strictly earlier record.

    The prior record may come from the history or from any delivery. A regular join would pair all of an
    employee's records, so both tables are unioned and sorted instead. The predecessor of the first record
    at a timestamp is forward-filled to all records with that timestamp.
    """
    delivered_df = deliveries.filter(all_non_null(RECORD_COLUMNS)).select(
        *RECORD_COLUMNS, lit(1).alias("delivered")
    )
    union_df = delivered_df.unionByName(
        history.select(*RECORD_COLUMNS, lit(0).alias("delivered"))
    )
    earlier_record = when(
        col("previous.timpestamp") < col("timpestamp"), col("previous")
    )
    forward_filled = (
        OrderedGroups.of(union_df, "employee_id", [*RECORD_ORDER, "delivered"])
        .with_previous()
        .annotate(prior=running_max(earlier_record, THROUGH_CURRENT_ROW))
    )
    prior_cols = (
        col("prior")[name].alias(f"prior_{name}") for name in RECORD_COLUMNS[1:]
    )
    return forward_filled.rows.filter(col("delivered") == 1).select(
        *RECORD_COLUMNS, *prior_cols
    )


def _with_previous_record(records: DataFrame) -> OrderedGroups:
    return OrderedGroups.of(
        records.select(*RECORD_COLUMNS), "employee_id", RECORD_ORDER
    ).with_previous()
