"""Tables and reports that are updated incrementally from a stream of delivered records.

The aggregates are min, max and count, so results are independent of arrival order and batch boundaries, and partial
aggregation reduces a hot employee key to one row per task. No watermark is set, so late rows are never dropped.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    lit,
    nullif,
    struct,
    unix_date,
    unix_seconds,
    when,
)

from peakpay.functions.periods import (
    SECONDS_PER_DAY,
    month_start_date,
    has_valid_timestamp,
    month_number,
)
from peakpay.operators.checks import all_non_null
from peakpay.plans.peaks import PeakTable
from peakpay.plans.report import (
    peak_salary,
    qualifying_employees,
    qualifying_peak,
    refresh_report,
    summarize_employees,
)
from peakpay.schemas import RECORD_COLUMNS, REPORT_COLUMNS, declare
from peakpay.sources.tables import AppendTable, KeyedTable
from peakpay.streaming.job import RunningJob, StreamJob

_WATCHLIST_SCHEMA = declare(
    (name, "int", True) for name in ("employee_id", "department_id", "peak")
)
_ALERT_SCHEMA = declare(
    (name, "int", True) for name in (*_WATCHLIST_SCHEMA.names, "other_department_id")
)


def start_per_employee_table(
    deliveries: DataFrame, folder: str, interval: str | None = None
) -> RunningJob:
    """Maintain each qualifying employee's peak salary in ``employees``, deleting those seen in a second department."""
    job = StreamJob(deliveries.sparkSession, folder, interval)
    summaries = summarize_employees(
        job.quarantine_incomplete(deliveries, REPORT_COLUMNS)
    )
    updates = summaries.select("employee_id", qualifying_peak().alias("salary"))
    return _start_upserts(
        job, "employees", updates, ["employee_id"], delete_where=col("salary").isNull()
    )


def start_current_salaries(
    deliveries: DataFrame, folder: str, interval: str | None = None
) -> RunningJob:
    """Maintain each employee's latest record in ``current``. On timestamp ties, later arrivals apply as corrections."""
    job = StreamJob(deliveries.sparkSession, folder, interval)
    latest = (
        job.quarantine_incomplete(deliveries, RECORD_COLUMNS)
        .groupBy("employee_id")
        .agg(
            F.max(struct("timpestamp", "arrived_at", "department_id", "salary")).alias(
                "latest"
            )
        )
        .select("employee_id", "latest.*")
    )
    return _start_upserts(
        job, "current", latest.select(*RECORD_COLUMNS, "arrived_at"), ["employee_id"]
    )


def start_monthly_maxima(
    deliveries: DataFrame, folder: str, open_days: int = 30, interval: str | None = None
) -> RunningJob:
    """Maintain ``months``: on-time and late row counts and the peak on-time salary, per month and department.

    A month closes ``open_days`` after it ends. Lateness is based on each row's ``arrived_at`` rather than on a
    watermark, so replays are deterministic and late rows are counted instead of dropped.
    """
    job = StreamJob(deliveries.sparkSession, folder, interval)
    is_valid = all_non_null(RECORD_COLUMNS) & has_valid_timestamp()
    job.append("quarantine", deliveries.filter(~is_valid))
    cutoff_day = (
        unix_date(month_start_date(month_number() + 1)).cast("long") + open_days
    )
    is_late = unix_seconds("arrived_at") >= cutoff_day * SECONDS_PER_DAY
    monthly_stats = (
        deliveries.filter(is_valid)
        .groupBy(month_start_date(month_number()).alias("month_start"), "department_id")
        .agg(
            count_if(~is_late).alias("on_time"),
            count_if(is_late).alias("late"),
            peak_salary(when(~is_late, col("salary"))).alias("max_salary"),
        )
    )
    return _start_upserts(
        job, "months", monthly_stats, ["month_start", "department_id"]
    )


def start_live_report(
    history: DataFrame,
    deliveries: DataFrame,
    folder: str,
    separator: str = "\t",
    interval: str | None = None,
) -> RunningJob:
    """Maintain the text ``report`` over the history and all incoming records.

    The maximum can decrease when the top earner stops qualifying, so a maximum is stored per employee bucket, and
    each micro-batch reads only the affected buckets. The history is read only on the first run.
    """
    spark = deliveries.sparkSession
    job = StreamJob(spark, folder, interval)
    table = (
        PeakTable(spark, folder)
        if PeakTable.exists(spark, folder)
        else PeakTable.create(history, folder)
    )

    def refresh() -> None:
        refresh_report(
            table.headline().withColumnRenamed("max_salary", "salary"),
            job.path("report"),
            separator,
        )

    def process_batch(batch_df: DataFrame, _: int) -> None:
        table.add(batch_df)
        refresh()

    refresh()
    job.each_batch(
        "employees",
        job.quarantine_incomplete(deliveries, REPORT_COLUMNS).select(*REPORT_COLUMNS),
        process_batch,
    )
    return job.start(table.headline)


def start_conflict_alerts(
    history: DataFrame, deliveries: DataFrame, folder: str, interval: str | None = None
) -> RunningJob:
    """Append one row to ``alerts`` per employee who qualifies in the history and then appears in another department.

    Each micro-batch is aggregated to one row per employee and joined to only the affected watchlist buckets.
    Reported employees are deleted from the watchlist. The history is read only on the first run.
    """
    spark = deliveries.sparkSession
    job = StreamJob(spark, folder, interval)
    alerts = AppendTable(spark, job.path("alerts"), _ALERT_SCHEMA)
    watchlist_args = (job.path("watched"), _WATCHLIST_SCHEMA, ["employee_id"])
    watchlist = KeyedTable.find(spark, *watchlist_args)
    if watchlist is None:
        watchlist = KeyedTable.start(
            qualifying_employees(history), *watchlist_args, max_rows=history.count()
        )

    def write_alerts(batch_df: DataFrame, batch_id: int) -> None:
        min_dept = F.min("department_id").alias("low")
        max_dept = F.max("department_id").alias("high")
        candidates = watchlist.read(buckets=watchlist.buckets_of(batch_df))
        matched_df = (
            batch_df.groupBy("employee_id")
            .agg(min_dept, max_dept)
            .join(candidates, "employee_id")
        )
        other_dept = coalesce(
            nullif("low", "department_id"), nullif("high", "department_id")
        )
        # Both writes are keyed by batch ID, so a replay skips any write that was already committed.
        alerts.append(
            matched_df.filter(other_dept.isNotNull()).withColumn(
                "other_department_id", other_dept
            ),
            batch_id,
        )
        watchlist.upsert(
            alerts.read_batch(batch_id), delete_where=lit(True), version=batch_id + 1
        )

    job.each_batch(
        "alerts",
        deliveries.select("employee_id", "department_id").dropna(),
        write_alerts,
    )
    return job.start(lambda: alerts.read().drop("batch"))


def _start_upserts(
    job: StreamJob,
    name: str,
    updates: DataFrame,
    keys: Sequence[str],
    delete_where: Column | None = None,
) -> RunningJob:
    table = KeyedTable(updates.sparkSession, job.path(name), updates.schema, keys)

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.upsert(batch_df, delete_where=delete_where, version=batch_id)

    job.each_new_batch(name, updates, upsert_batch, table.has_version)
    return job.start(table.read)
