"""CLI command implementations. The first line of each docstring is used as the command's help text."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from peakpay.plans import history, ingest
from peakpay.plans.peaks import PeakTable, delivery_impact
from peakpay.plans.report import finish_report, build_report_from_text, run_report
from peakpay.plans.resumable import ResumableLoad
from peakpay.queries import get_query_registry
from peakpay.schemas import DELIVERIES_SCHEMA
from peakpay.sources.parquet import Encoding, read_parquet, write_parquet
from peakpay.sources.scratch import materialize
from peakpay.sources.text import read_lines, read_numbered_lines, write_delimited
from peakpay.streaming import ingest as stream_ingest
from peakpay.streaming import reports as stream_reports
from peakpay.streaming.sources import read_line_stream, read_parquet_stream

#: Exit code for a command that completed but rejected some input.
EXIT_BAD_INPUT = 3

#: Streaming jobs by name: those that read only deliveries, and those that also need a salary history.
DELIVERY_STREAMS = {
    "distinct-records": stream_ingest.start_deduplication,
    "per-employee": stream_reports.start_per_employee_table,
    "current-salaries": stream_reports.start_current_salaries,
    "monthly-maxima": stream_reports.start_monthly_maxima,
}
HISTORY_STREAMS = {
    "report": stream_reports.start_live_report,
    "conflicts": stream_reports.start_conflict_alerts,
}


def report(
    spark: SparkSession,
    source: str,
    intermediate: str,
    output: str,
    separator: str,
    resume: bool,
) -> None:
    """Write the per-employee table and the maximum-salary report from a Parquet salary table."""
    _show(
        (finish_report if resume else run_report)(
            spark, source, intermediate, output, separator
        )
    )


def text_report(spark: SparkSession, source: str, folder: str, separator: str) -> int:
    """Load salary text files and write their per-employee table and report, all in one new folder."""
    report_df, failed_files_df = build_report_from_text(
        spark, source, folder, separator
    )
    _show(report_df)
    return _show_rejected(failed_files_df)


def load(
    spark: SparkSession,
    source: str,
    target: str,
    schema: StructType,
    encoding: Encoding,
    skip_bad_files: bool,
    quarantine: str | None,
) -> int:
    """Load comma-separated text into a new Parquet table. By default, any invalid line fails the load."""
    if quarantine:
        lines_df = read_numbered_lines(spark, source)
        result = ingest.load_with_quarantine(
            lines_df, target, quarantine, schema, encoding=encoding
        )
    elif skip_bad_files:
        result = ingest.load_files(
            read_lines(spark, source), target, schema, encoding=encoding
        )
    else:
        ingest.load_strictly(
            read_lines(spark, source), target, schema, encoding=encoding
        )
        return 0
    return _show_rejected(result.rejected)


def load_new(
    spark: SparkSession, source: str, target: str, schema: StructType, batches: int
) -> int:
    """Incrementally load unprocessed text files. Each file is loaded atomically."""
    loader = ResumableLoad(read_lines(spark, source), target, schema)
    loader.run(batches)
    return _show_rejected(loader.finished_files().filter("status = 'failed'"))


def check(spark: SparkSession, source: str, schema: StructType) -> int:
    """Validate text files without loading them and show the first error in each invalid file."""
    file_report_df = ingest.file_report(read_numbered_lines(spark, source), schema)
    return _show_rejected(
        materialize(file_report_df.filter("NOT loadable"), "unloadable-files")
    )


def export(
    spark: SparkSession,
    source: str,
    target: str,
    columns: Sequence[str] | None,
    separator: str,
) -> None:
    """Export a Parquet table as delimited text without a header."""
    write_delimited(read_parquet(spark, source, columns), target, separator)


def compact(spark: SparkSession, source: str, target: str, year: int | None) -> None:
    """Rewrite a salary history partitioned by year, removing exact duplicates."""
    records_df = read_parquet(spark, source)
    if year is None:
        history.compact_history(records_df, target)
    else:
        history.rewrite_year(records_df, target, year)


def merge(
    spark: SparkSession, deliveries: str, folder: str, start_from: str | None
) -> None:
    """Insert delivered records that are not already in a stored salary history."""
    if start_from:
        history.SalaryHistory.create(read_parquet(spark, start_from), folder)
    history.SalaryHistory(spark, folder).merge(read_parquet(spark, deliveries))


def apply(
    spark: SparkSession, deliveries: str, folder: str, start_from: str | None
) -> None:
    """Apply deliveries to a stored per-employee table."""
    if start_from:
        PeakTable.create(read_parquet(spark, start_from), folder)
    _show(
        PeakTable(spark, folder)
        .apply(read_parquet(spark, deliveries))
        .groupBy("change_kind")
        .count()
    )


def preview(spark: SparkSession, deliveries: str, folder: str) -> None:
    """Show which deliveries would set the highest peak salaries in a stored per-employee table (dry run)."""
    impact_df = delivery_impact(
        PeakTable(spark, folder), read_parquet(spark, deliveries)
    )
    _show(impact_df.orderBy("highest_set", ascending=False))


def withdraw(spark: SparkSession, folder: str, delivery_ids: Sequence[int]) -> None:
    """Roll back the given deliveries in a stored per-employee table."""
    delivery_ids_df = spark.createDataFrame(
        [(delivery_id,) for delivery_id in delivery_ids], "delivery_id long"
    )
    changes_df = PeakTable(spark, folder).withdraw(delivery_ids_df)
    _show(changes_df.groupBy("change_kind").count())


def stream_load(
    spark: SparkSession,
    source: str,
    folder: str,
    schema: StructType,
    interval: str | None,
) -> None:
    """Load text files as they arrive, quarantining invalid lines."""
    stream_ingest.start_line_load(
        read_line_stream(spark, source), folder, schema, interval=interval
    ).wait()


def stream(
    spark: SparkSession, job: str, deliveries: str, folder: str, interval: str | None
) -> None:
    """Incrementally update a table from a stream of deliveries."""
    DELIVERY_STREAMS[job](
        read_parquet_stream(spark, deliveries, DELIVERIES_SCHEMA),
        folder,
        interval=interval,
    ).wait()


def watch(
    spark: SparkSession,
    job: str,
    source: str,
    deliveries: str,
    folder: str,
    interval: str | None,
) -> None:
    """Compare streaming deliveries with a salary history to update the report or alert on department conflicts."""
    deliveries_stream = read_parquet_stream(spark, deliveries, DELIVERIES_SCHEMA)
    HISTORY_STREAMS[job](
        read_parquet(spark, source), deliveries_stream, folder, interval=interval
    ).wait()


def query(spark: SparkSession, name: str, data_dir: str, output: str | None) -> None:
    """Run a registered query on a folder of tables."""
    result_df = get_query_registry()[name](spark, data_dir)
    _show(write_parquet(result_df, output) if output else result_df)


def _show(df: DataFrame) -> None:
    df.show(truncate=200)


def _show_rejected(rejected_df: DataFrame) -> int:
    if rejected_df.isEmpty():
        return 0
    _show(rejected_df)
    return EXIT_BAD_INPUT
