"""Exactly-once streaming ingestion of lines and records."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import current_timestamp
from pyspark.sql.types import StructType

from peakpay.operators.lines import faulty_lines, valid_records
from peakpay.schemas import EMPLOYEE_SALARY, RECORD_COLUMNS
from peakpay.sources.tables import AppendTable
from peakpay.streaming.job import RunningJob, StreamJob


def start_line_load(
    lines: DataFrame,
    folder: str,
    schema: StructType = EMPLOYEE_SALARY,
    interval: str | None = None,
) -> RunningJob:
    """Append valid lines to ``records`` as typed rows, and invalid lines to ``quarantine`` with a rejection reason."""
    job = StreamJob(lines.sparkSession, folder, interval)
    job.append("quarantine", faulty_lines(lines, schema))
    return job.start(
        job.append(
            "records", valid_records(lines, schema, keep=lines.drop("line").columns)
        )
    )


def start_deduplication(
    deliveries: DataFrame, folder: str, interval: str | None = None
) -> RunningJob:
    """Deduplicate complete records and append each to ``records`` with one of its ``delivery_id`` values.

    Duplicates may arrive arbitrarily late, so state is never evicted. This uses an aggregation because
    streaming ``dropDuplicates`` would shuffle every duplicate of a hot key to a single task. A record
    is new if it was first and last seen in the same micro-batch. Micro-batches are identified by their
    start timestamp, which Spark stores in the checkpoint and reuses on replay.
    """
    job = StreamJob(deliveries.sparkSession, folder, interval)
    distinct_records = (
        job.quarantine_incomplete(deliveries, RECORD_COLUMNS)
        .withColumn("batch_time", current_timestamp())
        .groupBy(*RECORD_COLUMNS)
        .agg(
            F.min("delivery_id").alias("delivery_id"),
            (F.min("batch_time") == F.max("batch_time")).alias("is_new"),
        )
    )
    new_records = distinct_records.filter("is_new").drop("is_new")
    table = AppendTable(
        deliveries.sparkSession, job.path("records"), new_records.schema
    )
    job.each_new_batch("records", new_records, table.append, table.has_batch)
    return job.start(lambda: table.read().drop("batch"))
