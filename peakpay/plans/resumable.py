"""Batched file ingestion that can resume after an interruption at any point."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, spark_partition_id, when
from pyspark.sql.types import StringType, StructField, StructType

from peakpay.operators.joins import lookup_join
from peakpay.plans.ingest import write_load
from peakpay.schemas import EMPLOYEE_SALARY, require_no_reserved_names
from peakpay.sources.folders import publish
from peakpay.sources.parquet import read_folders, write_parquet
from peakpay.sources.scratch import temporary_scratch
from peakpay.sources.tables import AppendTable

_FINISHED_FILES_FOLDER = "_load/finished_files"


class ResumableLoad:
    """Idempotent loader that writes each valid file in ``lines`` to ``target`` exactly once.

    Files are loaded in batches. A batch's records and its manifest of processed files share a directory
    that is committed atomically, so they stay consistent and partial batches are never visible.
    """

    def __init__(
        self, lines: DataFrame, target: str, schema: StructType = EMPLOYEE_SALARY
    ):
        require_no_reserved_names(schema, ["file_id"])
        self._spark = lines.sparkSession
        self._lines = lines
        self._schema = schema
        self._table = AppendTable(
            self._spark, target, StructType([lines.schema["file_id"], *schema])
        )

    def run(self, batches: int = 1, stop_after: int | None = None) -> None:
        """Load pending files in up to ``batches`` batches, stopping after ``stop_after`` batches if set.

        Batches are range-partitioned by file id, so each scan can skip data from other batches.
        """
        pending_files = (
            self._lines.select("file_id")
            .distinct()
            .join(self.finished_files(), "file_id", "left_anti")
        )
        partitioned_files = pending_files.repartitionByRange(
            batches, "file_id"
        ).withColumn("part", spark_partition_id())
        with temporary_scratch(self._spark, "unfinished-files") as scratch_dir:
            files = write_parquet(partitioned_files, scratch_dir)
            id_ranges = (
                files.groupBy("part").agg(F.min("file_id"), F.max("file_id")).collect()
            )
            for _, min_id, max_id in sorted(id_ranges)[:stop_after]:
                in_range = col("file_id").between(min_id, max_id)
                self._load_batch(
                    self._lines.filter(in_range),
                    files.filter(in_range).select("file_id"),
                )

    def records(self) -> DataFrame:
        return self._table.read().drop("batch")

    def finished_files(self) -> DataFrame:
        """Return each processed ``file_id`` with its ``status`` (``loaded`` or ``failed``)."""
        schema = StructType(
            [self._lines.schema["file_id"], StructField("status", StringType())]
        )
        manifest_dirs = [
            f"{self._table.batch_path(batch_id)}/{_FINISHED_FILES_FOLDER}"
            for batch_id in self._table.batches()
        ]
        return read_folders(self._spark, schema, manifest_dirs)

    def _load_batch(self, lines: DataFrame, files: DataFrame) -> None:
        with publish(
            self._spark, self._table.batch_path(self._table.next_batch())
        ) as staging_dir:
            load_result = write_load(
                lookup_join(lines, files, ["file_id"], "left_semi"),
                staging_dir,
                self._schema,
            )
            status = when(col("bad_lines").isNull(), "loaded").otherwise("failed")
            manifest = files.join(load_result.rejected, "file_id", "left").select(
                "file_id", status.alias("status")
            )
            write_parquet(manifest, f"{staging_dir}/{_FINISHED_FILES_FOLDER}")


def control_totals(load: ResumableLoad) -> DataFrame:
    """Compute ``rows_stored`` and ``salary_sum`` from the target table for each processed salary file."""
    totals = (
        load.records()
        .groupBy("file_id")
        .agg(count("*").alias("rows_stored"), F.sum("salary").alias("salary_sum"))
    )
    return (
        load.finished_files()
        .join(totals, "file_id", "left")
        .fillna(0, ["rows_stored", "salary_sum"])
    )
