"""Data quality checks for incomplete records, conflicts, data entry errors and duplicates."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count_distinct,
    count_if,
    lit,
    lower,
    trim,
    when,
)

from peakpay.functions.fields import empty_to_null
from peakpay.operators.checks import all_non_null
from peakpay.operators.joins import lookup_join
from peakpay.operators.lines import valid_records
from peakpay.operators.matching import with_match_depth
from peakpay.operators.ordered import cumulative_counts
from peakpay.schemas import EMPLOYEE_SALARY, RECORD_COLUMNS
from peakpay.sources.scratch import materialize


def delivery_quality_by_source(deliveries: DataFrame) -> DataFrame:
    """Count each source system's deliveries and its total, incomplete, non-positive salary and duplicate rows."""
    source_name = coalesce(empty_to_null(lower(trim("source_system"))), lit("unknown"))
    normalized = deliveries.withColumn("source_name", source_name)
    occurrences = col("count")
    row_metrics = (
        normalized.groupBy("source_name", *RECORD_COLUMNS)
        .count()
        .groupBy("source_name")
        .agg(
            F.sum(occurrences).alias("records"),
            F.sum(when(all_non_null(RECORD_COLUMNS), 0).otherwise(occurrences)).alias(
                "incomplete"
            ),
            F.sum(when(col("salary") <= 0, occurrences).otherwise(0)).alias(
                "non_positive"
            ),
            F.sum(occurrences - 1).alias("repeats"),
        )
    )
    delivery_counts = normalized.groupBy("source_name").agg(
        count_distinct("delivery_id").alias("deliveries")
    )
    return row_metrics.join(delivery_counts, "source_name").select(
        "source_name", "records", "deliveries", "incomplete", "non_positive", "repeats"
    )


def same_time_conflicts(history: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Find the (employee, timestamp) keys with multiple departments or salaries in the union of both tables.

    Conflicts are rare, so they are detected with min/max aggregates, and the more expensive distinct
    counts run only on the conflicting records.
    """
    key_columns = ["employee_id", "timpestamp"]
    complete = deliveries.filter(all_non_null(RECORD_COLUMNS))
    combined = history.select(*RECORD_COLUMNS).unionByName(
        complete.select(*RECORD_COLUMNS)
    )
    has_conflict = (F.min("department_id") != F.max("department_id")) | (
        F.min("salary") != F.max("salary")
    )
    conflicts = (
        combined.groupBy(*key_columns)
        .agg(has_conflict.alias("disagrees"))
        .filter("disagrees")
        .select(*key_columns)
    )
    return (
        lookup_join(
            combined, materialize(conflicts, "conflicts"), key_columns, "left_semi"
        )
        .groupBy(*key_columns)
        .agg(
            count_distinct("department_id").alias("departments"),
            count_distinct("salary").alias("salaries"),
            F.min("salary").alias("min_salary"),
            F.max("salary").alias("max_salary"),
        )
    )


def salary_outliers(
    records: DataFrame, factor: int = 5, min_records: int = 3
) -> DataFrame:
    """Find the positive salaries at least ``factor`` times above or below the employee's exact lower median.

    Duplicate records count once, and employees with fewer than ``min_records`` positive salaries are skipped.
    Medians are computed only for the few employees whose salary range is wide enough to contain an outlier.
    """
    salary = col("salary").cast("long")
    median = col("usual_salary").cast("long")
    positive = records.select(*RECORD_COLUMNS).filter(col("salary") > 0)
    ranges = positive.groupBy("employee_id").agg(
        (F.max(salary) >= factor * F.min(salary)).alias("is_wide")
    )
    candidate_ids = materialize(
        ranges.filter("is_wide").select("employee_id"), "suspects"
    )
    candidates = materialize(
        lookup_join(positive, candidate_ids, ["employee_id"], "left_semi").distinct(),
        "suspect-pay",
    )
    median_rank = ceil(col("group_size") / 2)
    medians = (
        cumulative_counts(candidates, "employee_id", "salary")
        .filter(col("group_size") >= min_records)
        .filter(
            median_rank.between(
                col("at_or_below") - col("count") + 1, col("at_or_below")
            )
        )
        .select("employee_id", col("salary").alias("usual_salary"))
    )
    joined = lookup_join(candidates, materialize(medians, "medians"), ["employee_id"])
    direction = when(salary >= factor * median, "high").when(
        factor * salary <= median, "low"
    )
    flagged = joined.select(
        *RECORD_COLUMNS, "usual_salary", direction.alias("direction")
    )
    return flagged.filter(col("direction").isNotNull())


def reconcile(lines: DataFrame, history: DataFrame) -> DataFrame:
    """Count the valid lines in each salary file that match, conflict with or are missing from the history.

    A full-record match implies a match on employee and timestamp, which implies a match on employee, so each
    line is classified by its deepest matching key level.
    """
    key_levels = [["employee_id"], ["timpestamp"], ["department_id", "salary"]]
    depth_by_status = {"known": 3, "conflicting": 2, "new_record": 1, "new_employee": 0}
    long_columns = [col(name).cast("long") for name in RECORD_COLUMNS]
    valid = materialize(
        valid_records(lines, EMPLOYEE_SALARY, keep=["file_id"]), "valid-records"
    )
    matched = with_match_depth(
        valid.select("file_id", *long_columns),
        history.select(*long_columns),
        key_levels,
    )
    match_depths = matched.select("file_id", "depth").unionByName(
        lines.select("file_id"), allowMissingColumns=True
    )
    return match_depths.groupBy("file_id").agg(
        *(
            count_if(col("depth") == depth).alias(status)
            for status, depth in depth_by_status.items()
        )
    )
