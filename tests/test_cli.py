"""CLI tests, run in the shared test Spark session. All malformed lines are synthetic."""

import pytest

from peakpay.cli import main
from peakpay.cli.commands import EXIT_BAD_INPUT
from peakpay.plans.history import SalaryHistory
from peakpay.plans.peaks import PeakTable
from peakpay.schemas import RECORD_COLUMNS
from tests.odd_tables import edge_case_deliveries, edge_case_records
from tests.support import (
    INT_MAX,
    get_codecs,
    reference_peaks,
    collect_sorted,
    read_text_parts,
)


@pytest.fixture
def run(spark, odd_data, tmp_path):
    """Run a command, expanding ``{here}``, ``{text}``, ``{data}``, ``{history}`` and ``{deliveries}`` to paths."""
    (tmp_path / "text").mkdir()
    (tmp_path / "text/sound.csv").write_text("1,1,10,1\n2,1,20,1\n2,2,20,2\n")
    (tmp_path / "text/damaged.csv").write_text("3,1,30,1\n\n3,1,x,2\n")
    paths = {
        "here": tmp_path,
        "text": tmp_path / "text",
        "data": odd_data,
        "history": f"{odd_data}/employee_salary.parquet",
        "deliveries": f"{odd_data}/salary_deliveries.parquet",
    }
    return lambda command: main([arg.format(**paths) for arg in command.split()])


@pytest.fixture
def stored(spark, tmp_path):
    return lambda name, *columns: collect_sorted(
        spark.read.parquet(f"{tmp_path}/{name}"), *columns
    )


@pytest.mark.parametrize(
    "command",
    ["", "report in out", "load in out --schema day:date", "query unknown data"],
)
def test_invalid_arguments_exit_before_spark_starts(command, capsys):
    with pytest.raises(SystemExit) as exc_info:
        main(command.split())
    assert exc_info.value.code == 2
    assert "usage:" in capsys.readouterr().err


def test_load_report_and_export(run, tmp_path, capsys):
    assert run("load {text}/sound.csv {here}/table") == 0
    assert run("report {here}/table {here}/peaks {here}/report --separator =") == 0
    assert read_text_parts(tmp_path / "report") == "MaxSalary=10\n"
    assert run("report {here}/table {here}/peaks {here}/report") == 1
    assert "already exists" in capsys.readouterr().err
    assert run("report {here}/table {here}/peaks {here}/report --resume") == 0
    assert run("export {here}/peaks {here}/exported --columns salary employee_id") == 0
    assert read_text_parts(tmp_path / "exported") == "10\t1\n"


def test_load_modes_fail_skip_or_quarantine_malformed_input(run, stored, tmp_path):
    assert run("load {text} {here}/strict") == 1
    assert not (tmp_path / "strict").exists()
    assert run("load {text} {here}/files --skip-bad-files") == EXIT_BAD_INPUT
    assert stored("files", "salary") == [(10,), (20,), (20,)]
    assert run("load {text} {here}/lines --quarantine {here}/bad") == EXIT_BAD_INPUT
    assert stored("lines", "salary") == [(10,), (20,), (20,), (30,)]
    assert stored("bad", "line_no", "line") == [(3, "3,1,x,2")]


def test_load_accepts_schema_and_encoding_options(run, stored, tmp_path):
    assert (
        run(
            "load {text}/damaged.csv {here}/table --schema a:int,b:double,c:string?,d:long --encoding plain"
        )
        == 0
    )
    assert stored("table") == [(3, 1.0, "30", 1), (3, 1.0, "x", 2)]
    assert get_codecs(tmp_path / "table") == {"UNCOMPRESSED"}


def test_check_and_text_report_print_malformed_file_name(run, capsys):
    assert run("check {text}/sound.csv") == 0
    for command in ("check {text}", "text-report {text} {here}/run"):
        assert run(command) == EXIT_BAD_INPUT
        assert "damaged.csv" in capsys.readouterr().out


def test_incremental_load_appends_only_new_files(run, stored, tmp_path):
    assert run("load-new {text} {here}/table") == EXIT_BAD_INPUT
    (tmp_path / "text/later.csv").write_text("4,1,40,1\n")
    run("load-new {text} {here}/table")
    assert stored("table", "batch", "salary") == [(0, 10), (0, 20), (0, 20), (1, 40)]


def test_compact_and_merge_history(run, spark, stored, tmp_path):
    assert (
        run("compact {history} {here}/compact")
        == run("compact {history} {here}/compact --year 2020")
        == 0
    )
    assert stored("compact", *RECORD_COLUMNS) == sorted(set(edge_case_records()))
    assert run("merge {deliveries} {here}/merged --start-from {here}/compact") == 0
    expected = {
        row[:4]
        for row in edge_case_records() + edge_case_deliveries()
        if None not in row[:4]
    }
    assert collect_sorted(
        SalaryHistory(spark, f"{tmp_path}/merged").read(), *RECORD_COLUMNS
    ) == sorted(expected)


def test_apply_withdraw_and_preview_deliveries(run, spark, tmp_path, capsys):
    assert run("apply {deliveries} {here}/peaks") == 1
    assert run("apply {deliveries} {here}/peaks --start-from {history}") == 0
    assert run("withdraw {here}/peaks 0 1") == 0
    assert run("preview {deliveries} {here}/peaks") == 0
    assert "highest_removed" in capsys.readouterr().out
    remaining = [
        row for row in edge_case_deliveries() if None not in row[:3] and row[4] > 1
    ]
    assert dict(
        collect_sorted(PeakTable(spark, f"{tmp_path}/peaks").read())
    ) == reference_peaks(edge_case_records() + remaining)


def test_streaming_commands(run, stored, tmp_path):
    assert run("stream-load {text} {here}/lines") == 0
    assert stored("lines/quarantine", "line") == [("3,1,x,2",)]
    assert run("stream distinct-records {deliveries} {here}/distinct") == 0
    assert len(stored("distinct/records")) == len(
        {row[:4] for row in edge_case_deliveries() if None not in row[:4]}
    )
    assert run("watch report {history} {deliveries} {here}/live") == 0
    assert read_text_parts(tmp_path / "live/report") == f"MaxSalary\t{INT_MAX}\n"


def test_predefined_query_writes_result(run, stored):
    assert run("query max_salary_by_employee {data} --output {here}/result") == 0
    assert dict(stored("result")) == reference_peaks(edge_case_records())
