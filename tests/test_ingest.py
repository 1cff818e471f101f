"""Ingestion tests. All malformed lines are synthetic."""

import shutil

import pytest
from pyspark.errors import SparkRuntimeException

from peakpay.plans import ingest, resumable
from peakpay.plans.feeds import feed_folder, load_feeds
from peakpay.plans.ingest import (
    FAILED_FILES_FOLDER,
    LineCountMismatchError,
    load_files,
    load_strictly,
    load_with_quarantine,
)
from peakpay.plans.report import build_report_from_text
from peakpay.plans.resumable import ResumableLoad, control_totals
from peakpay.queries.shared import read_history, read_table
from peakpay.schemas import BADGE_SCHEMA, SchemaError, declare
from peakpay.sources.parquet import PLAIN
from peakpay.sources.text import read_lines, write_delimited
from tests.odd_tables import UNSAFE_FEED_NAME
from tests.support import (
    get_codecs,
    column_chunks,
    snapshot_files,
    create_df,
    numbered_lines,
    required_columns,
    collect_sorted,
    read_history_records,
)

FILES = {
    1: ["1,1,10,1", "", "1,1,10,1"],
    2: ["2,1,20,1", "2,1,x,1", "2,1"],
    3: [""],
    4: ["4,1,-40,1,,"],
    5: ["5,1,50,1"],
}
EXPECTED_TOTALS = [
    (1, "loaded", 2, 20),
    (2, "failed", 0, 0),
    (3, "loaded", 0, 0),
    (4, "loaded", 1, -40),
    (5, "loaded", 1, 50),
]


def test_export_and_load_round_trip(spark, odd_data, tmp_path):
    write_delimited(read_history(spark, odd_data), f"{tmp_path}/text", ",")
    loaded_df = load_strictly(
        read_lines(spark, f"{tmp_path}/text"), f"{tmp_path}/table"
    )
    assert collect_sorted(loaded_df) == read_history_records(odd_data)
    assert get_codecs(tmp_path / "table") == {"SNAPPY"}
    expected_types = {
        "employee_id": "int32",
        "department_id": "int32",
        "salary": "int32",
        "timpestamp": "int64",
    }
    assert required_columns(tmp_path / "table") == expected_types


@pytest.mark.parametrize(
    ("line", "message"),
    [
        ("1,2,3,", r"Expected 4 fields \(employee_id.*found 3: \[1, 2, 3\]"),
        ("1, 2,3,4", "does not fit.*1, 2,3,4"),
    ],
)
def test_strict_load_fails_on_malformed_line_without_creating_table(
    spark, tmp_path, line, message
):
    (tmp_path / "input.csv").write_text(f"1,2,3,4\n{line}\n")
    with pytest.raises(SparkRuntimeException, match=message):
        load_strictly(read_lines(spark, f"{tmp_path}/input.csv"), f"{tmp_path}/table")
    assert not (tmp_path / "table").exists()


def test_rejects_file_with_byte_order_mark(spark, tmp_path):
    source_dir = tmp_path / "text"
    source_dir.mkdir()
    (source_dir / "marked.csv").write_text("1,2,99999,4\n", encoding="utf-8-sig")
    (source_dir / "plain.csv").write_text("2,2,10,4\n")
    lines_df = read_lines(spark, str(source_dir))
    with pytest.raises(SparkRuntimeException, match="In file .*marked.csv"):
        load_strictly(lines_df, f"{tmp_path}/strict")
    assert collect_sorted(
        load_files(lines_df, f"{tmp_path}/by_file").records, "salary"
    ) == [(10,)]
    report = build_report_from_text(spark, str(source_dir), f"{tmp_path}/report", " ")
    assert collect_sorted(report.lines) == [("MaxSalary 10",)]
    assert collect_sorted(report.failed_files, "line") == [("\ufeff1,2,99999,4",)]


@pytest.mark.parametrize(
    ("name", "load"),
    [
        ("batch", ResumableLoad),
        ("file_id", ResumableLoad),
        ("File_ID", load_files),
        (
            "line_no",
            lambda lines_df, target, schema: load_with_quarantine(
                lines_df, target, f"{target}-bad", schema
            ),
        ),
    ],
)
def test_rejects_reserved_column_name_before_writing(spark, tmp_path, name, load):
    lines_df = numbered_lines(spark, {1: ["7"]})
    schema = declare([(name, "int", True)])
    with pytest.raises(SchemaError, match=name):
        load(lines_df, f"{tmp_path}/table", schema)
    assert list(tmp_path.iterdir()) == []
    assert collect_sorted(
        load_strictly(lines_df, f"{tmp_path}/table", schema), name
    ) == [(7,)]


def test_load_files_rejects_only_files_with_malformed_lines(
    spark, tmp_path, any_limits
):
    result = load_files(numbered_lines(spark, FILES), f"{tmp_path}/table")
    assert collect_sorted(result.records, "file_id", "salary") == [
        (1, 10),
        (1, 10),
        (4, -40),
        (5, 50),
    ]
    assert collect_sorted(result.rejected) == [
        (2, 2, 2, "2,1,x,1", "not_integer", "salary")
    ]
    assert collect_sorted(spark.read.parquet(f"{tmp_path}/table")) == collect_sorted(
        result.records
    )


@pytest.mark.parametrize("load", [load_files, load_strictly])
def test_load_raises_if_target_exists(spark, tmp_path, load):
    with pytest.raises(FileExistsError):
        load(numbered_lines(spark, FILES), str(tmp_path))


def test_plain_encoding_writes_raw_bytes_without_compression_or_dictionary(
    spark, tmp_path
):
    result = load_files(
        numbered_lines(spark, {1: ["7,é,true"] * 99}),
        f"{tmp_path}/table",
        BADGE_SCHEMA,
        encoding=PLAIN,
    )
    assert collect_sorted(result.records) == [(1, 7, b"\xc3\xa9", True)] * 99
    chunk_formats = {
        (chunk.compression, chunk.has_dictionary_page)
        for chunk in column_chunks(tmp_path / "table")
    }
    assert chunk_formats == {("UNCOMPRESSED", False)}


def test_quarantines_only_malformed_lines(spark, tmp_path):
    result = load_with_quarantine(
        numbered_lines(spark, FILES), f"{tmp_path}/table", f"{tmp_path}/quarantine"
    )
    assert collect_sorted(result.records, "file_id", "line_no") == [
        (1, 1),
        (1, 3),
        (2, 1),
        (4, 1),
        (5, 1),
    ]
    assert collect_sorted(result.rejected) == [
        (2, 2, "2,1,x,1", "not_integer", "salary"),
        (2, 3, "2,1", "field_count", None),
    ]


def test_line_count_mismatch_commits_neither_table(spark, tmp_path, monkeypatch):
    original_faulty_lines = ingest.faulty_lines
    monkeypatch.setattr(
        ingest, "faulty_lines", lambda *args: original_faulty_lines(*args).limit(1)
    )
    with pytest.raises(LineCountMismatchError):
        load_with_quarantine(
            numbered_lines(spark, FILES), f"{tmp_path}/table", f"{tmp_path}/quarantine"
        )
    assert list(tmp_path.iterdir()) == []


def test_resumed_load_ingests_each_file_once_and_is_idempotent(spark, tmp_path):
    load = ResumableLoad(numbered_lines(spark, FILES), f"{tmp_path}/table")
    load.run(batches=2, stop_after=1)
    assert 0 < load.finished_files().count() < len(FILES)
    first_batch_snapshot = snapshot_files(tmp_path / "table/batch=0")
    # Simulate a killed process that staged a batch but never committed it.
    shutil.copytree(
        tmp_path / "table/batch=0", tmp_path / "table/_staging-abandoned/output"
    )

    load.run()
    assert collect_sorted(control_totals(load)) == EXPECTED_TOTALS
    assert snapshot_files(tmp_path / "table/batch=0") == first_batch_snapshot

    final_snapshot = snapshot_files(tmp_path)
    load.run(batches=3)
    assert snapshot_files(tmp_path) == final_snapshot


def test_rerun_reloads_batch_that_failed_after_write(spark, tmp_path, monkeypatch):
    def write_then_fail(*args):
        ingest.write_load(*args)
        raise InterruptedError

    load = ResumableLoad(numbered_lines(spark, FILES), f"{tmp_path}/table")
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(resumable, "write_load", write_then_fail)
        load.run()
    assert collect_sorted(load.records()) == []
    load.run()
    assert collect_sorted(control_totals(load)) == EXPECTED_TOTALS


def test_each_feed_is_written_under_target_with_declared_schema(
    spark, odd_data, tmp_path
):
    target = f"{tmp_path}/feeds"
    load_feeds(
        read_table(spark, odd_data, "feed_lines"),
        read_table(spark, odd_data, "feed_schemas"),
        target,
    )
    loadable_feeds = ["payslip", "badge", "leaver", "no fields", "", UNSAFE_FEED_NAME]
    assert {table.name for table in tmp_path.glob("feeds/feed*")} == set(
        map(feed_folder, loadable_feeds)
    )
    badge_path = f"{target}/feed-badge"
    assert collect_sorted(spark.read.parquet(badge_path), *BADGE_SCHEMA.names) == [
        (1, b"a1", True),
        (2, None, True),
        (3, "é ".encode(), False),
    ]
    assert get_codecs(badge_path) == {"SNAPPY"}
    failed_df = spark.read.parquet(f"{target}/{FAILED_FILES_FOLDER}").filter(
        "feed = 'badge'"
    )
    assert collect_sorted(failed_df, "line", "reason") == [("1,a1,", "field_count")]


def test_feeds_with_overlapping_file_ids_load_independently(spark, tmp_path):
    widths = range(1, 11)
    schemas_df = create_df(
        spark,
        [
            (f"w{width}", [(f"c{n}", "int", True) for n in range(width)])
            for width in widths
        ],
        "feed string, field_list array<struct<field_name: string, field_type: string, is_required: boolean>>",
    )
    rows = [
        (f"w{width}", 1, "1," * width) for width in widths for _ in range(width)
    ] + [("w3", 1, "x,1,1")]
    report_df = load_feeds(
        create_df(spark, rows, "feed string, file_id long, line string"),
        schemas_df,
        f"{tmp_path}/feeds",
    )
    expected = [(f"w{width}", 1, "loaded", width) for width in widths if width != 3] + [
        ("w3", 1, "bad_line", 0)
    ]
    assert collect_sorted(report_df) == sorted(expected)
