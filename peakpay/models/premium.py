"""Estimate department pay premiums from employees who move between departments.

The fixed-effects model ``log salary = employee effect + department effect + slope * time`` is fitted by
least squares. Demeaning by employee leaves a Laplacian system over the departments. It is solved once for
pay and once for time, and the common slope is estimated from the residuals of the two solutions.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, covar_pop, log, var_pop

from peakpay.models.observations import seconds_to_years, filter_paid_records
from peakpay.operators.graph.laplacian import solve_laplacian
from peakpay.operators.ordered import (
    PRECEDING_ROWS,
    WHOLE_GROUP,
    OrderedGroups,
    running_count,
    running_max,
    running_sum,
)
from peakpay.sources.scratch import materialize

#: Added to employee ids so that employee node ids are greater than all department node ids.
_EMPLOYEE_NODE_OFFSET = 1 << 40

# The slope is unidentifiable if the residual sum of squares of time is only floating-point error: below this
# fraction of the total, or below an absolute threshold (in years squared) far smaller than one second squared.
_MIN_TIME_SHARE = 1e-10
_MIN_TIME_SQUARES = 1e-18


def department_premiums(records: DataFrame) -> DataFrame:
    """Estimate each department's ``premium`` over its base, the lowest department id in its connected component."""
    stats = materialize(
        _aggregate_employee_departments(filter_paid_records(records)), "cells"
    )
    departments = materialize(_sum_by_department(stats), "departments")
    edges = materialize(_build_department_edges(stats), "links")
    employees = (
        edges.filter(col("target") > _EMPLOYEE_NODE_OFFSET // 2)
        .select(col("target").alias("node"))
        .distinct()
    )
    nodes = departments.unionByName(employees, allowMissingColumns=True).fillna(0.0)
    effects = solve_laplacian(nodes, edges, ["time", "pay"])
    fitted = departments.join(
        effects.withColumnsRenamed({"time": "time_effect", "pay": "pay_effect"}), "node"
    )
    premium = col("pay_effect") - _estimate_common_slope(fitted) * col("time_effect")
    return fitted.select(
        col("node").cast("int").alias("department_id"),
        col("component").cast("int").alias("base_department_id"),
        premium.alias("premium"),
    )


def _aggregate_employee_departments(paid_records: DataFrame) -> DataFrame:
    """Return one row per employee and department, summing its records' deviations from the employee's mean."""
    years = seconds_to_years(col("timpestamp"))
    log_salary = log("salary")
    record_count = col("size")
    stats = (
        paid_records.distinct()
        .groupBy("employee_id", "department_id")
        .agg(
            count("*").alias("size"),
            avg(years).alias("mean_time"),
            avg(log_salary).alias("mean_pay"),
            var_pop(years).alias("time_variance"),
            covar_pop(years, log_salary).alias("covariance"),
        )
    )
    employees = OrderedGroups.of(
        stats, "employee_id", ["department_id"], grouped_from=paid_records
    ).annotate(
        departments=running_count(WHOLE_GROUP),
        previous_department=running_max("department_id", PRECEDING_ROWS),
        employee_size=running_sum(record_count, WHOLE_GROUP),
        employee_time=running_sum(record_count * col("mean_time"), WHOLE_GROUP),
        employee_pay=running_sum(record_count * col("mean_pay"), WHOLE_GROUP),
    )
    time_deviation = col("mean_time") - col("employee_time") / col("employee_size")
    pay_deviation = col("mean_pay") - col("employee_pay") / col("employee_size")
    return employees.rows.select(
        "employee_id",
        "department_id",
        "previous_department",
        "departments",
        "size",
        "employee_size",
        (record_count * time_deviation).alias("time"),
        (record_count * pay_deviation).alias("pay"),
        (record_count * (col("time_variance") + time_deviation * time_deviation)).alias(
            "time_by_time"
        ),
        (record_count * (col("covariance") + time_deviation * pay_deviation)).alias(
            "time_by_pay"
        ),
    )


def _sum_by_department(stats: DataFrame) -> DataFrame:
    sums = (
        F.sum(name).alias(name)
        for name in ("time", "pay", "time_by_time", "time_by_pay")
    )
    return stats.groupBy(col("department_id").cast("long").alias("node")).agg(*sums)


def _build_department_edges(stats: DataFrame) -> DataFrame:
    """Connect an employee's departments directly if there are two, or via an employee node to avoid all-pairs edges."""
    record_count = col("size").cast("double")
    total_count = col("employee_size")
    department = col("department_id")
    department_pairs = stats.filter(
        (col("departments") == 2) & col("previous_department").isNotNull()
    ).groupBy(
        col("previous_department").cast("long").alias("source"),
        department.cast("long").alias("target"),
    )
    employee_edges = stats.filter(col("departments") > 2).select(
        department, col("employee_id") + _EMPLOYEE_NODE_OFFSET, record_count
    )
    return department_pairs.agg(
        F.sum(record_count * (total_count - record_count) / total_count).alias("weight")
    ).union(employee_edges)


def _estimate_common_slope(fitted: DataFrame) -> float:
    """Estimate annual log growth. Return 0 if departments explain all variation in time, since any slope then fits."""
    total_sum_squares, residual_sum_squares, residual_cross_product = fitted.agg(
        F.sum("time_by_time"),
        F.sum(col("time_by_time") - col("time") * col("time_effect")),
        F.sum(col("time_by_pay") - col("time") * col("pay_effect")),
    ).first()
    if residual_sum_squares is None or residual_sum_squares <= max(
        _MIN_TIME_SHARE * total_sum_squares, _MIN_TIME_SQUARES
    ):
        return 0.0
    return residual_cross_product / residual_sum_squares
