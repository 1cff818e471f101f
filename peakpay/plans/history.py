"""Maintain the stored salary history: merge deliveries into it and compact it."""

from collections.abc import Sequence
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, sha2, struct, to_json

from peakpay.functions.periods import in_pay_year, pay_year
from peakpay.operators.checks import all_non_null, project_columns
from peakpay.operators.joins import lookup_join, bloom_prefilter
from peakpay.schemas import EMPLOYEE_SALARY, RECORD_COLUMNS
from peakpay.sources.folders import publish
from peakpay.sources.parquet import write_parquet
from peakpay.sources.tables import AppendTable


def quarantine_incomplete(
    deliveries: DataFrame, required_columns: Sequence[str], quarantine_path: str
) -> DataFrame:
    """Quarantine the rows with a null in ``required_columns``, and return the remaining rows.

    Rows quarantined by an earlier run are skipped, so reruns are idempotent.
    """
    quarantine = AppendTable(
        deliveries.sparkSession, quarantine_path, deliveries.schema
    )
    incomplete = deliveries.filter(~all_non_null(required_columns))
    if quarantine.batches():
        row_json = to_json(
            struct(*deliveries.columns),
            {"timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSSZ"},
        )
        row_hash = sha2(row_json, 256).alias("digest")
        existing_hashes = quarantine.read().select(row_hash).distinct()
        incomplete = lookup_join(
            incomplete.select("*", row_hash), existing_hashes, ["digest"], "left_anti"
        )
    quarantine.append(incomplete)
    return deliveries.filter(all_non_null(required_columns))


class SalaryHistory:
    """A folder containing an append-only ``records`` table and a ``quarantine`` table."""

    def __init__(self, spark: SparkSession, folder: str):
        """Open an existing history initialized by :meth:`create`."""
        self._records = _record_table(spark, folder)
        self.quarantine_path = f"{folder}/quarantine"
        if not self._records.batches():
            raise FileNotFoundError(f"No salary history in {folder}")

    @classmethod
    def create(cls, records: DataFrame, folder: str) -> Self:
        """Create a history from a copy of ``records``, including duplicates. The folder must not already contain one."""
        table = _record_table(records.sparkSession, folder)
        if table.batches():
            raise FileExistsError(f"Target already exists: {folder}")
        table.append(project_columns(records, RECORD_COLUMNS))
        return cls(records.sparkSession, folder)

    def merge(self, deliveries: DataFrame) -> None:
        """Deduplicate the complete delivered records and insert those not already in the history.

        Existing files are never rewritten, and for a small delivery they are scanned but not shuffled.
        """
        complete = quarantine_incomplete(
            deliveries, RECORD_COLUMNS, self.quarantine_path
        ).select(*RECORD_COLUMNS)
        existing = bloom_prefilter(self._records.read(), complete, RECORD_COLUMNS)
        # Aggregate instead of anti-joining: it needs no sort, and duplicates are combined before the shuffle.
        combined = existing.unionByName(complete, allowMissingColumns=True)
        deduplicated = combined.groupBy(*RECORD_COLUMNS).agg(
            F.max("batch").alias("batch")
        )
        self._records.append(deduplicated.filter(col("batch").isNull()))

    def read(self) -> DataFrame:
        """Return all records, with ``inserted`` set to true for those added by a merge."""
        return self._records.read().select(
            *RECORD_COLUMNS, (col("batch") > 0).alias("inserted")
        )


def _record_table(spark: SparkSession, folder: str) -> AppendTable:
    return AppendTable(spark, f"{folder}/records", EMPLOYEE_SALARY)


def compact_history(records: DataFrame, target: str) -> DataFrame:
    """Drop exact duplicates and write the records to a new table partitioned by ``pay_year``.

    Rebalancing evens out file sizes: it splits large years across tasks and coalesces small ones.
    """
    deduplicated = (
        project_columns(records, RECORD_COLUMNS)
        .distinct()
        .withColumn("pay_year", pay_year())
    )
    return write_parquet(
        deduplicated.hint("rebalance", "pay_year"), target, partition_by=["pay_year"]
    )


def rewrite_year(records: DataFrame, target: str, year: int) -> None:
    """Overwrite one year's partition of a compacted table with that year's deduplicated ``records``.

    Other partitions are untouched, and the replaced files are archived rather than deleted.
    """
    deduplicated = (
        project_columns(records, RECORD_COLUMNS).filter(in_pay_year(year)).distinct()
    )
    with publish(
        records.sparkSession, f"{target}/pay_year={year}", replace=True
    ) as folder:
        write_parquet(deduplicated.hint("rebalance"), folder)


def compaction_totals(records: DataFrame, compacted: DataFrame) -> DataFrame:
    """Return a compaction's input row count, output row count and output salary total per year."""
    input_totals = records.groupBy(pay_year().alias("pay_year")).agg(
        count("*").alias("rows_read")
    )
    output_totals = compacted.groupBy("pay_year").agg(
        count("*").alias("rows_written"), F.sum("salary").alias("salary_sum")
    )
    return input_totals.join(output_totals, "pay_year")
