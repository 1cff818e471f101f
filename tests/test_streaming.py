"""Streaming results match batch results regardless of micro-batch boundaries, restarts and batch replays."""

import time
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from peakpay.limits import BUCKET_ROWS
from peakpay.queries import streams
from peakpay.queries.loads import QUARANTINED_LINES_SQL
from peakpay.queries.shared import read_history
from peakpay.schemas import DELIVERIES_SCHEMA, NUMBERED_LINES_SCHEMA
from peakpay.streaming import ingest, reports
from peakpay.streaming.job import StreamJob
from peakpay.streaming.sources import read_line_stream, read_parquet_stream
from tests.odd_tables import edge_case_deliveries, edge_case_records, write_table
from tests.support import (
    is_valid_timestamp,
    reference_peaks,
    collect_sorted,
    run_sql,
    salary_records,
    read_text_parts,
)


@pytest.fixture(autouse=True)
def few_state_stores(configure):
    configure({"spark.sql.shuffle.partitions": "2"})


@pytest.fixture
def inbox(tmp_path):
    (tmp_path / "inbox").mkdir()
    return tmp_path / "inbox"


@pytest.fixture
def folder(tmp_path):
    return f"{tmp_path}/job"


@pytest.fixture
def run_with_a_crash(spark, odd_data, inbox, folder):
    """Stream a table through a job in three micro-batches, simulating a crash just before the second commits."""

    def run(start_job, table_name="salary_deliveries", schema=DELIVERIES_SCHEMA):
        rows = pq.read_table(f"{odd_data}/{table_name}.parquet")

        def process_batches(*batch_ids):
            for batch_id in batch_ids:
                pq.write_table(rows[batch_id::3], inbox / f"{batch_id}.parquet")
            return start_job(
                read_parquet_stream(spark, str(inbox), schema, max_files_per_batch=1),
                folder,
            ).wait()

        process_batches(0, 1)
        commit_files = list(Path(folder).glob("_checkpoints/*/commits/*1*"))
        assert commit_files
        for commit_file in commit_files:
            commit_file.unlink()
        return process_batches(2)

    return run


def assert_matches_sql(result_df, odd_data, sql):
    arrow_table = result_df.toArrow()
    assert collect_sorted(arrow_table) == collect_sorted(
        run_sql(odd_data, sql).cast(arrow_table.schema)
    )


def read_quarantine(spark, folder):
    return spark.read.parquet(f"{folder}/quarantine")


def test_lines_are_loaded_or_quarantined_exactly_once(
    spark, odd_data, folder, run_with_a_crash
):
    records_df = run_with_a_crash(
        ingest.start_line_load, "salary_lines", NUMBERED_LINES_SCHEMA
    )
    assert_matches_sql(records_df, odd_data, streams.STREAMED_RECORDS_SQL)
    assert_matches_sql(read_quarantine(spark, folder), odd_data, QUARANTINED_LINES_SQL)


@pytest.mark.parametrize(
    ("start", "sql", "is_unusable"),
    [
        (
            reports.start_per_employee_table,
            streams.STREAMED_PER_EMPLOYEE_SQL,
            lambda row: None in row[:3],
        ),
        (
            reports.start_current_salaries,
            streams.STREAMED_CURRENT_SALARIES_SQL,
            lambda row: None in row[:4],
        ),
        (
            reports.start_monthly_maxima,
            streams.STREAMED_MONTHLY_MAXIMA_SQL,
            lambda row: None in row[:4] or not is_valid_timestamp(row[3]),
        ),
    ],
    ids=["per employee", "current salaries", "monthly maxima"],
)
def test_upserted_tables_match_batch_sql(
    spark, odd_data, folder, run_with_a_crash, start, sql, is_unusable
):
    assert_matches_sql(run_with_a_crash(start), odd_data, sql)
    assert read_quarantine(spark, folder).count() == sum(
        map(is_unusable, edge_case_deliveries())
    )


def test_deduplication_stores_each_record_once_with_a_source_delivery(run_with_a_crash):
    stored_rows = collect_sorted(run_with_a_crash(ingest.start_deduplication))
    valid_deliveries = {
        row[:5] for row in edge_case_deliveries() if None not in row[:4]
    }
    assert [row[:4] for row in stored_rows] == sorted(
        {row[:4] for row in valid_deliveries}
    )
    assert set(stored_rows) <= valid_deliveries


def test_conflict_alerts_are_emitted_once_per_employee(
    spark, odd_data, run_with_a_crash
):
    history_df = read_history(spark, odd_data)
    alerts = collect_sorted(
        run_with_a_crash(lambda *args: reports.start_conflict_alerts(history_df, *args))
    )
    max_salaries = reference_peaks(edge_case_records())
    known_departments = {record[0]: record[1] for record in edge_case_records()}
    conflicts = {
        (
            employee_id,
            known_departments[employee_id],
            max_salaries[employee_id],
            department_id,
        )
        for employee_id, department_id, *_ in edge_case_deliveries()
        if employee_id in max_salaries
        and department_id not in (None, known_departments[employee_id])
    }
    assert (
        [alert[0] for alert in alerts]
        == sorted({conflict[0] for conflict in conflicts})
        != []
    )
    assert set(alerts) <= conflicts


def test_live_report_recovers_from_crash(spark, odd_data, run_with_a_crash):
    history_df = read_history(spark, odd_data)
    result_df = run_with_a_crash(
        lambda *args: reports.start_live_report(history_df, *args)
    )
    assert_matches_sql(result_df, odd_data, streams.STREAMED_MAX_SALARY_SQL)


def test_live_report_updates_incrementally_without_rereading_history(
    spark, inbox, folder
):
    arrival_time = edge_case_deliveries()[0][5]

    def run_report(history_rows, *records):
        rows = [(*record, 1, 1, arrival_time, None, None) for record in records]
        write_table(
            inbox / f"{len(list(inbox.iterdir()))}.parquet", "salary_deliveries", rows
        )
        deliveries_df = read_parquet_stream(spark, str(inbox), DELIVERIES_SCHEMA)
        reports.start_live_report(
            salary_records(spark, history_rows), deliveries_df, folder
        ).wait()
        return read_text_parts(f"{folder}/report")

    assert run_report([(1, 1, 10), (2, 1, 20)], (2, 1, 30)) == "MaxSalary\t30\n"
    assert run_report([], (2, 2, 40)) == "MaxSalary\t10\n"
    replaced_paths = set(Path(folder).glob("_replaced/*"))
    assert run_report([], (2, 2, 50), (1, 1, 5)) == "MaxSalary\t10\n"
    assert set(Path(folder).glob("_replaced/*")) == replaced_paths
    assert run_report([], (1, 3, 5)) == ""


@pytest.mark.parametrize(
    ("start", "expected"),
    [
        (reports.start_live_report, [("MaxSalary", 198, 199)]),
        (reports.start_conflict_alerts, [(199, 1, 199, 2)]),
    ],
    ids=["report", "alerts"],
)
def test_small_batch_prunes_unrelated_buckets(
    spark, inbox, folder, configure, start, expected
):
    configure({BUCKET_ROWS.key: "10"})
    history_df = salary_records(
        spark, [(employee_id, 1, employee_id) for employee_id in range(200)]
    )
    start(
        history_df, read_parquet_stream(spark, str(inbox), DELIVERIES_SCHEMA), folder
    ).wait()
    bucket_files = list(Path(folder).glob("*/buckets=*/changes=0/bucket=*/*.parquet"))
    unrelated_files = [
        path
        for path in bucket_files
        if 199 not in pq.ParquetFile(path).read()["employee_id"].to_pylist()
    ]
    assert len(unrelated_files) == len(bucket_files) - 1 >= 15
    for path in unrelated_files:
        # Corrupted on purpose, so that any read of another bucket fails.
        path.write_bytes(b"not a table")

    write_table(
        inbox / "0.parquet",
        "salary_deliveries",
        [(199, 2, 5, 1, 1, edge_case_deliveries()[0][5], None, None)],
    )
    assert (
        collect_sorted(
            start(
                history_df,
                read_parquet_stream(spark, str(inbox), DELIVERIES_SCHEMA),
                folder,
            ).wait()
        )
        == expected
    )


def test_job_with_trigger_interval_ingests_new_files_while_running(
    spark, tmp_path, inbox, folder
):
    job = ingest.start_line_load(
        read_line_stream(spark, str(inbox)), folder, interval="100 milliseconds"
    )
    try:
        (tmp_path / "late.csv").write_text("1,2,3,4\n")
        (tmp_path / "late.csv").rename(inbox / "late.csv")
        deadline = time.monotonic() + 60
        while job.read().isEmpty() and time.monotonic() < deadline:
            time.sleep(0.2)
        assert collect_sorted(job.read().drop("file_id")) == [(1, 2, 3, 4)]
    finally:
        job.stop()


def test_line_stream_preserves_leading_bom_and_reads_subdirectories(
    spark, configure, inbox, folder
):
    configure(
        {
            "spark.sql.files.maxPartitionBytes": "20",
            "spark.sql.execution.arrow.maxRecordsPerBatch": "1",
        }
    )
    (inbox / "late é").mkdir()
    (inbox / "late é" / "marked.csv").write_text(
        "\N{BYTE ORDER MARK}1,2,99,4\n" + "5,6,7,8\n" * 6, encoding="utf-8"
    )
    # The invalid UTF-8 is synthetic test data.
    (inbox / "plain.csv").write_bytes(b"2,2,10,4\n\xff\n")
    records_df = ingest.start_line_load(
        read_line_stream(spark, str(inbox)), folder
    ).wait()
    assert (
        collect_sorted(records_df.drop("file_id"))
        == [(2, 2, 10, 4)] + [(5, 6, 7, 8)] * 6
    )
    quarantined_df = spark.read.parquet(f"{folder}/quarantine").selectExpr(
        "make_valid_utf8(line)"
    )
    assert collect_sorted(quarantined_df) == [
        ("\N{BYTE ORDER MARK}1,2,99,4",),
        ("\N{REPLACEMENT CHARACTER}",),
    ]


def test_sink_failure_stops_all_queries(spark, inbox, folder):
    def fail_batch(*_):
        raise InterruptedError

    (inbox / "lines.csv").write_text("1,2,3,4\n")
    lines_df = read_line_stream(spark, str(inbox))
    job = StreamJob(spark, folder, interval="1 second")
    job.append("copy", lines_df)
    job.each_batch("failing", lines_df, fail_batch)
    with pytest.raises(StreamingQueryException):
        job.start(lambda: lines_df).wait()
    assert spark.streams.active == []
