"""Table maintenance jobs: merging, compacting, and applying or rolling back deliveries."""

from pyspark.sql import DataFrame, SparkSession

from peakpay.plans.history import SalaryHistory, compact_history, compaction_totals
from peakpay.plans.peaks import PeakTable, delivery_impact, find_invalid_deliveries
from peakpay.queries.shared import (
    IS_COMPLETE,
    PAY_YEAR,
    QUALIFYING_EMPLOYEES,
    RECORD_COLUMNS_SQL,
    IS_REPORTABLE,
    history_and_deliveries_sql,
    qualifying_employees_sql,
    read_deliveries,
    read_history,
    read_table,
)
from peakpay.sources.scratch import new_scratch_path


def merged_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a copy of the history, insert delivered records not already present, and return the merged table."""
    history = SalaryHistory.create(
        read_history(spark, data_dir), new_scratch_path(spark, "history")
    )
    history.merge(read_deliveries(spark, data_dir))
    return history.read()


MERGED_HISTORY_SQL = f"""
SELECT {RECORD_COLUMNS_SQL}, false AS inserted FROM employee_salary
UNION ALL SELECT *, true FROM (
    SELECT {RECORD_COLUMNS_SQL} FROM salary_deliveries WHERE {IS_COMPLETE} EXCEPT SELECT {RECORD_COLUMNS_SQL} FROM employee_salary)
"""


def compacted_history_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rewrite the history without exact duplicates, partitioned by year, and return yearly input and output totals."""
    records = read_history(spark, data_dir)
    return compaction_totals(
        records, compact_history(records, new_scratch_path(spark, "compacted-history"))
    )


COMPACTED_HISTORY_TOTALS_SQL = f"""
SELECT {PAY_YEAR} AS pay_year, sum(copies)::BIGINT AS rows_read, count(*) AS rows_written,
       sum(salary)::BIGINT AS salary_sum
FROM (SELECT {RECORD_COLUMNS_SQL}, count(*) AS copies FROM employee_salary GROUP BY ALL) GROUP BY pay_year
"""

_AFTER_ALL_DELIVERIES = qualifying_employees_sql(
    history_and_deliveries_sql(IS_REPORTABLE)
)
_SOUND_DELIVERY = f"delivery_id NOT IN (SELECT delivery_id FROM salary_deliveries WHERE NOT {IS_REPORTABLE})"
_CHANGES = """
SELECT employee_id,
       CASE WHEN earlier.peak IS NULL THEN '{arrival}' WHEN later.peak IS NULL THEN 'delete'
            ELSE 'update' END AS change_kind,
       earlier.peak AS old_salary, later.peak AS new_salary
FROM {earlier} AS earlier FULL JOIN {later} AS later USING (employee_id)
WHERE earlier.peak IS DISTINCT FROM later.peak
"""


def delivery_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the per-employee table from the history, apply the deliveries, and return the changes."""
    table = PeakTable.create(
        read_history(spark, data_dir), new_scratch_path(spark, "peaks")
    )
    return table.apply(read_deliveries(spark, data_dir))


DELIVERY_CHANGES_SQL = _CHANGES.format(
    earlier=QUALIFYING_EMPLOYEES, later=_AFTER_ALL_DELIVERIES, arrival="insert"
)


def previewed_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run each manual correction delivery independently and return its impact on the per-employee table."""
    table = PeakTable.create(
        read_history(spark, data_dir), new_scratch_path(spark, "peaks")
    )
    return delivery_impact(table, read_table(spark, data_dir, "correction_deliveries"))


PREVIEWED_DELIVERIES_SQL = f"""
WITH delivered AS (SELECT delivery_id, {RECORD_COLUMNS_SQL} FROM correction_deliveries WHERE {IS_REPORTABLE}),
later AS (
    SELECT delivery_id, employee_id,
           CASE WHEN count(DISTINCT department_id) = 1 THEN greatest(max(salary), 0) END AS new_peak
    FROM (
        SELECT * FROM delivered
        UNION ALL SELECT delivery_id, {RECORD_COLUMNS_SQL}
        FROM employee_salary JOIN (SELECT DISTINCT delivery_id, employee_id FROM delivered) USING (employee_id))
    GROUP BY delivery_id, employee_id)
SELECT delivery_id, count(*) FILTER (peak IS NULL) AS inserts, count(*) FILTER (new_peak > peak) AS updates,
       count(*) FILTER (new_peak IS NULL) AS deletes, max(new_peak) AS highest_set,
       max(peak) FILTER (new_peak IS NULL) AS highest_removed
FROM later LEFT JOIN {QUALIFYING_EMPLOYEES} USING (employee_id)
WHERE new_peak IS DISTINCT FROM peak GROUP BY delivery_id
"""


def withdrawal_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all deliveries, roll back those with an incomplete row, and return the changes made by the rollback."""
    deliveries = read_deliveries(spark, data_dir)
    table = PeakTable.create(
        read_history(spark, data_dir), new_scratch_path(spark, "peaks")
    )
    table.apply(deliveries)
    return table.withdraw(find_invalid_deliveries(deliveries))


WITHDRAWAL_CHANGES_SQL = _CHANGES.format(
    earlier=_AFTER_ALL_DELIVERIES,
    later=qualifying_employees_sql(history_and_deliveries_sql(_SOUND_DELIVERY)),
    arrival="restore",
)
