"""A per-employee peak salary table, updated incrementally as deliveries are applied and withdrawn."""

from collections.abc import Sequence
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    greatest,
    least,
    lit,
    struct,
    when,
)

from peakpay.operators.checks import all_non_null, project_columns, require_non_null
from peakpay.operators.joins import lookup_join, bloom_prefilter
from peakpay.plans.history import quarantine_incomplete
from peakpay.plans.report import (
    REPORT_LABEL,
    qualifies,
    select_report_input,
    summarize_employees,
)
from peakpay.schemas import REPORT_COLUMNS, declare
from peakpay.sources.scratch import materialize
from peakpay.sources.tables import AppendTable, KeyedTable

_SUMMARY_COLUMNS = ("min_department", "max_department", "peak")
_SUMMARY_SCHEMA = declare(
    (name, "int", True) for name in ("employee_id", *_SUMMARY_COLUMNS)
)
_DELIVERY_ID_SCHEMA = declare([("delivery_id", "long", True)])
_CONTRIBUTION_SCHEMA = declare(
    [
        ("delivery_id", "long", False),
        *((name, "int", True) for name in _SUMMARY_SCHEMA.names),
    ]
)
_BUCKET_STATS_SCHEMA = declare(
    [("bucket", "int", True), ("max_salary", "int", True), ("employees", "long", True)]
)


def find_invalid_deliveries(deliveries: DataFrame) -> DataFrame:
    """Return each ``delivery_id`` that has a row with a null in a required report column."""
    return (
        deliveries.filter(~all_non_null(REPORT_COLUMNS))
        .select("delivery_id")
        .distinct()
    )


class PeakTable:
    """A per-employee table, maintained incrementally to match a full recomputation without rescanning the history.

    A summary is stored for every employee, including non-qualifying ones, who would otherwise requalify
    with their next single-department delivery. Each delivery's contribution is also stored, so that it
    can be withdrawn by id alone. Changes are returned as ``employee_id, change_kind, old_salary,
    new_salary``, and operations are idempotent.
    """

    def __init__(self, spark: SparkSession, folder: str):
        """Open an existing table initialized by :meth:`create`."""
        self._summaries = _find_summary_table(spark, folder)
        if self._summaries is None:
            raise FileNotFoundError(f"No per-employee table in {folder}")
        self._contributions = AppendTable(
            spark, f"{folder}/contributions", _CONTRIBUTION_SCHEMA
        )
        self._figures = AppendTable(spark, f"{folder}/figures", _BUCKET_STATS_SCHEMA)
        self._withdrawn = AppendTable(spark, f"{folder}/withdrawn", _DELIVERY_ID_SCHEMA)
        self.quarantine_path = f"{folder}/quarantine"

    @classmethod
    def create(cls, history: DataFrame, folder: str) -> Self:
        """Create a table from the salary history. The folder must not already contain one."""
        spark = history.sparkSession
        if cls.exists(spark, folder):
            raise FileExistsError(f"Target already exists: {folder}")
        summaries = summarize_employees(select_report_input(history))
        KeyedTable.start(
            summaries,
            f"{folder}/employees",
            _SUMMARY_SCHEMA,
            ["employee_id"],
            history.count(),
        )
        return cls(spark, folder)

    @staticmethod
    def exists(spark: SparkSession, folder: str) -> bool:
        return _find_summary_table(spark, folder) is not None

    def read(self) -> DataFrame:
        """Return each qualifying ``employee_id`` with their peak salary as ``salary``."""
        return (
            self._summaries.read()
            .filter(qualifies())
            .select("employee_id", col("peak").alias("salary"))
        )

    def headline(self) -> DataFrame:
        """The report's ``label, max_salary, employees``; no row if nobody qualifies.

        Both figures are stored per bucket of employees, and only buckets that have changed since are read again.
        """
        version = self._summaries.next_version() - 1
        stats_version = self._figures.next_batch() - 1
        if stats_version < version:
            stale_buckets = self._summaries.changed_buckets(after=stats_version)
            by_bucket = (
                self._summaries.read(buckets=stale_buckets)
                .filter(qualifies())
                .groupBy(self._summaries.bucket())
            )
            stats = by_bucket.agg(
                F.max("peak").alias("max_salary"), count("*").alias("employees")
            )
            if stats_version >= 0:
                stats = stats.union(
                    self._figures.read_batch(stats_version).filter(
                        ~col("bucket").isin(stale_buckets)
                    )
                )
            self._figures.append(stats, version)
        totals = F.max("max_salary").alias("max_salary"), F.sum("employees").alias(
            "employees"
        )
        return (
            self._figures.read_batch(version)
            .agg(lit(REPORT_LABEL).alias("label"), *totals)
            .dropna()
        )

    def withdrawn_deliveries(self) -> DataFrame:
        return self._withdrawn.read().select("delivery_id")

    def preview(self, deliveries: DataFrame) -> DataFrame:
        """Return the changes each ``delivery_id`` would cause if added on its own, without modifying the table."""
        summaries = summarize_employees(
            deliveries.filter(all_non_null(REPORT_COLUMNS)), ["delivery_id"]
        )
        added = _nest_summary(
            materialize(summaries, "delivered-employees"), "added", keep=["delivery_id"]
        )
        joined = lookup_join(
            added, self._summaries.read(), ["employee_id"], "left"
        ).withColumn("old", _summary_struct())
        peaks = _with_qualifying_peaks(
            joined.withColumn("new", _merge_summaries("old", "added"))
        )
        return _classify_changes(peaks, arrival_kind="insert", keep=["delivery_id"])

    def apply(self, deliveries: DataFrame) -> DataFrame:
        """Quarantine incomplete rows and :meth:`add` the rest, skipping withdrawn deliveries."""
        complete = quarantine_incomplete(
            deliveries, REPORT_COLUMNS, self.quarantine_path
        )
        if self._withdrawn.batches():
            complete = self._mark_withdrawn(
                complete.select("delivery_id", *REPORT_COLUMNS)
            ).filter("NOT withdrawn")
        return self.add(complete)

    def add(self, records: DataFrame) -> DataFrame:
        """Merge complete records into the table and return the ``insert``, ``update`` and ``delete`` changes.

        Only the affected employees' buckets are read. Records without a ``delivery_id`` cannot be withdrawn.
        """
        if "delivery_id" not in records.columns:
            records = records.withColumn("delivery_id", lit(None))
        validated = require_non_null(
            project_columns(records, ["delivery_id", *REPORT_COLUMNS]), REPORT_COLUMNS
        )
        batch = self._contributions.next_batch()
        delivery_id = col("delivery_id").cast("long").alias("delivery_id")
        self._contributions.append(summarize_employees(validated, [delivery_id]), batch)
        contributions = self._contributions.read_batch(batch)

        existing = self._summaries.read(
            buckets=self._summaries.buckets_of(contributions)
        )
        old_summaries = _nest_summary(
            bloom_prefilter(existing, contributions, ["employee_id"]), "old"
        )
        joined = _nest_summary(_aggregate_summaries(contributions), "added").join(
            old_summaries, "employee_id", "left"
        )
        return self._store(
            joined.withColumn("new", _merge_summaries("old", "added")),
            arrival_kind="insert",
        )

    def withdraw(self, delivery_ids: DataFrame) -> DataFrame:
        """Roll back entire deliveries and return the ``restore``, ``update`` and ``delete`` changes.

        A maximum is not invertible, so the affected employees' summaries are recomputed from the table's
        initial version and the remaining contributions. The withdrawal is recorded first, so rerunning
        it completes an interrupted rollback.
        """
        self._withdrawn.append(
            delivery_ids.select("delivery_id").subtract(self.withdrawn_deliveries())
        )
        contributions = self._mark_withdrawn(self._contributions.read())
        masked_columns = {
            name: when(~col("withdrawn"), col(name)) for name in _SUMMARY_COLUMNS
        }
        remaining = _aggregate_summaries(
            contributions.withColumns(masked_columns),
            bool_or("withdrawn").alias("affected"),
        )
        joined = (
            _nest_summary(remaining.filter("affected"), "remaining")
            .join(
                _nest_summary(self._summaries.read(as_of=0), "history"),
                "employee_id",
                "left",
            )
            .join(_nest_summary(self._summaries.read(), "old"), "employee_id", "left")
        )
        return self._store(
            joined.withColumn("new", _merge_summaries("history", "remaining")),
            arrival_kind="restore",
        )

    def _mark_withdrawn(self, df: DataFrame) -> DataFrame:
        withdrawn_flags = self.withdrawn_deliveries().withColumn("withdrawn", lit(True))
        return lookup_join(df, withdrawn_flags, ["delivery_id"], "left").fillna(
            False, ["withdrawn"]
        )

    def _store(self, summaries: DataFrame, arrival_kind: str) -> DataFrame:
        """Upsert the summaries where ``new`` differs from ``old``, and return the changes visible to readers."""
        changed = _with_qualifying_peaks(
            summaries.filter(~col("old").eqNullSafe(col("new")))
        )
        updates = changed.select("employee_id", "new.*", "old_salary", "new_salary")
        return _classify_changes(
            self._summaries.upsert(updates, delete_where=col("peak").isNull()),
            arrival_kind,
        )


def delivery_impact(table: PeakTable, deliveries: DataFrame) -> DataFrame:
    """Return change counts by kind and the highest peaks set and removed, per delivery that would change the table.

    Use this to detect a delivery that would distort the report or disqualify many employees before applying it.
    """
    kind = col("change_kind")
    counts = (
        count_if(kind == name).alias(f"{name}s")
        for name in ("insert", "update", "delete")
    )
    highest_set = F.max("new_salary").alias("highest_set")
    highest_removed = F.max(when(kind == "delete", col("old_salary"))).alias(
        "highest_removed"
    )
    return (
        table.preview(deliveries)
        .groupBy("delivery_id")
        .agg(*counts, highest_set, highest_removed)
    )


def _find_summary_table(spark: SparkSession, folder: str) -> KeyedTable | None:
    return KeyedTable.find(
        spark, f"{folder}/employees", _SUMMARY_SCHEMA, ["employee_id"]
    )


def _aggregate_summaries(summaries: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Aggregate partial summaries into one summary per employee."""
    aggs = F.min("min_department"), F.max("max_department"), F.max("peak")
    return summaries.groupBy("employee_id").agg(
        *map(Column.alias, aggs, _SUMMARY_COLUMNS), *extra_aggs
    )


def _summary_struct() -> Column:
    return struct(*_SUMMARY_COLUMNS)


def _nest_summary(
    summaries: DataFrame, struct_name: str, keep: Sequence[str] = ()
) -> DataFrame:
    return summaries.select(*keep, "employee_id", _summary_struct().alias(struct_name))


def _merge_summaries(left: str, right: str) -> Column:
    """Merge two summary structs, returning null if neither covers any records."""
    summary = struct(
        least(f"{left}.min_department", f"{right}.min_department").alias(
            "min_department"
        ),
        greatest(f"{left}.max_department", f"{right}.max_department").alias(
            "max_department"
        ),
        greatest(f"{left}.peak", f"{right}.peak").alias("peak"),
    )
    return when(summary["peak"].isNotNull(), summary)


def _with_qualifying_peaks(summaries: DataFrame) -> DataFrame:
    """Add ``old_salary`` and ``new_salary``: each summary's peak, or null if that summary does not qualify."""

    def get_qualifying_peak(summary: Column) -> Column:
        return when(
            summary["min_department"] == summary["max_department"], summary["peak"]
        )

    return summaries.withColumns(
        {
            "old_salary": get_qualifying_peak(col("old")),
            "new_salary": get_qualifying_peak(col("new")),
        }
    )


def _classify_changes(
    peaks: DataFrame, arrival_kind: str, keep: Sequence[str] = ()
) -> DataFrame:
    old = col("old_salary")
    new = col("new_salary")
    kind = (
        when(old.isNull(), arrival_kind)
        .when(new.isNull(), "delete")
        .otherwise("update")
    )
    return peaks.filter(~old.eqNullSafe(new)).select(
        *keep, "employee_id", kind.alias("change_kind"), old, new
    )
