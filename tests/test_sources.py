"""Test Parquet and text I/O, output publishing and scratch storage."""

from pathlib import Path
from types import SimpleNamespace

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from peakpay.schemas import REPORT_COLUMNS, SchemaError
from peakpay.sources.folders import publish
from peakpay.sources.parquet import (
    PLAIN,
    SNAPPY,
    UNCOMPRESSED,
    Encoding,
    read_parquet,
    write_parquet,
)
from peakpay.sources.scratch import (
    materialize,
    rolling_checkpoint,
    new_scratch_path,
    scratch_scope,
)
from peakpay.sources.text import read_lines, read_numbered_lines, write_delimited
from tests.support import (
    column_chunks,
    snapshot_files,
    create_df,
    collect_sorted,
    salary_records,
    read_text_parts,
)


@pytest.mark.parametrize(
    ("encoding", "codec", "has_dictionary"),
    [
        (SNAPPY, "SNAPPY", True),
        (UNCOMPRESSED, "UNCOMPRESSED", True),
        (PLAIN, "UNCOMPRESSED", False),
        (Encoding("gzip"), "GZIP", True),
    ],
)
def test_write_parquet_uses_requested_codec_and_encoding(
    spark, tmp_path, encoding, codec, has_dictionary
):
    rows = [(1, 2, 3, 4)] * 200
    assert (
        collect_sorted(
            write_parquet(
                salary_records(spark, rows).coalesce(1), f"{tmp_path}/table", encoding
            )
        )
        == rows
    )
    actual = {
        (chunk.compression, chunk.has_dictionary_page)
        for chunk in column_chunks(tmp_path / "table")
    }
    assert actual == {(codec, has_dictionary)}


def test_read_parquet_resolves_columns_by_name_from_directory_or_file(spark, tmp_path):
    reordered_df = create_df(
        spark,
        [("x", 30, 2, 1)],
        "remark string, salary int, department_id int, employee_id int",
    )
    write_parquet(reordered_df, f"{tmp_path}/table")
    for path in (tmp_path / "table", *(tmp_path / "table").glob("*.parquet")):
        assert collect_sorted(read_parquet(spark, str(path), REPORT_COLUMNS)) == [
            (1, 2, 30)
        ]
    with pytest.raises(SchemaError, match="Missing column timpestamp"):
        read_parquet(spark, f"{tmp_path}/table", ["salary", "timpestamp"])


@pytest.mark.parametrize("lacking", ["a", "b"])
def test_read_parquet_reports_column_missing_from_any_part_file(
    spark, tmp_path, lacking
):
    (tmp_path / "department_id=1").mkdir()
    for name in "ab":
        columns = (
            {"employee_id": [1]}
            if name == lacking
            else {"employee_id": [1], "salary": [2]}
        )
        pq.write_table(pa.table(columns), tmp_path / f"department_id=1/{name}.parquet")
    assert (
        read_parquet(spark, str(tmp_path), ["employee_id", "department_id"]).count()
        == 2
    )
    with pytest.raises(SchemaError, match=r"Missing column salary(;| in .*/b.parquet)"):
        read_parquet(spark, str(tmp_path), REPORT_COLUMNS)


@pytest.mark.parametrize("only_hadoop_reads_it", [False, True])
def test_reads_subdirectories_and_preserves_leading_bom(
    spark, tmp_path, only_hadoop_reads_it
):
    (tmp_path / "sub folder").mkdir()
    (tmp_path / "sub folder/marked 1%.csv").write_text(
        "same\nsame\n", encoding="utf-8-sig"
    )
    (tmp_path / "plain.csv").write_text("p")
    (tmp_path / "_hidden.csv").write_text("hidden")
    spark._jsc.hadoopConfiguration().set(
        "fs.viewfs.mounttable.marks.link./in", tmp_path.as_uri()
    )
    lines_df = read_numbered_lines(
        spark, "viewfs://marks/in" if only_hadoop_reads_it else str(tmp_path)
    )
    assert collect_sorted(lines_df, "line_no", "line") == [
        (1, "p"),
        (1, "\ufeffsame"),
        (2, "same"),
    ]


@pytest.mark.parametrize("write", [write_parquet, write_delimited])
def test_write_rejects_existing_target_without_modifying_it(spark, tmp_path, write):
    (tmp_path / "kept.txt").write_text("kept")
    snapshot = snapshot_files(tmp_path)
    with pytest.raises(FileExistsError):
        write(spark.range(3), str(tmp_path))
    assert snapshot_files(tmp_path) == snapshot


def test_write_delimited_skips_quoting_and_writes_nulls_as_empty_fields(
    spark, tmp_path
):
    df = create_df(spark, [(-1, None, ' "é" ')], "a int, b int, c string")
    assert collect_sorted(write_delimited(df, f"{tmp_path}/tabs")) == [('-1\t\t "é" ',)]
    write_delimited(df, f"{tmp_path}/arrows", "=>")
    assert read_text_parts(tmp_path / "arrows") == '-1=>=> "é" \n'


def test_read_lines_includes_source_file(spark, tmp_path):
    (tmp_path / "a.csv").write_bytes(b"1\r\n2\r3\n\n")
    (tmp_path / "b.csv").write_bytes(b"4")
    lines = [
        (Path(file_id).name, line)
        for file_id, line in collect_sorted(read_lines(spark, str(tmp_path)))
    ]
    assert lines == [
        ("a.csv", ""),
        ("a.csv", "1"),
        ("a.csv", "2"),
        ("a.csv", "3"),
        ("b.csv", "4"),
    ]


def test_line_numbers_are_consecutive_across_file_splits(spark, tmp_path, configure):
    configure(
        {
            "spark.sql.files.maxPartitionBytes": "700",
            "spark.sql.files.openCostInBytes": "0",
        }
    )
    for name, count in (("long", 2000), ("short", 5), ("shorter", 2)):
        (tmp_path / name).write_bytes(
            b"".join(b"%d\r\n" % line_no for line_no in range(1, count + 1))
        )
    assert read_lines(spark, str(tmp_path)).rdd.getNumPartitions() > 10
    rows = collect_sorted(read_numbered_lines(spark, str(tmp_path)), "line_no", "line")
    assert len(rows) == 2007
    assert all(str(line_no) == line for line_no, line in rows)


def test_failed_publish_cleans_up_partial_output(spark, tmp_path):
    with pytest.raises(InterruptedError), publish(
        spark, f"{tmp_path}/table"
    ) as staging_dir:
        write_parquet(spark.range(3), staging_dir)
        raise InterruptedError
    assert list(tmp_path.iterdir()) == []


def test_publish_backs_up_replaced_directory(spark, tmp_path):
    write_delimited(spark.range(1), f"{tmp_path}/report")
    with publish(spark, f"{tmp_path}/report", replace=True) as staging_dir:
        write_delimited(spark.range(1, 2), staging_dir)
    assert read_text_parts(tmp_path / "report") == "1\n"
    assert [
        read_text_parts(backup_dir)
        for backup_dir in tmp_path.glob("_replaced/*/report")
    ] == ["0\n"]


def test_scratch_scope_uses_checkpoint_dir_and_cleans_up_on_exit(spark):
    unscoped_df = materialize(spark.range(2), "outside")
    with scratch_scope(spark):
        scope_dir = Path(new_scratch_path(spark, "any")).parent
        assert materialize(spark.range(3), "inside").count() == 3
        assert scope_dir.is_relative_to(spark.conf.get("spark.checkpoint.dir")) and any(
            scope_dir.iterdir()
        )
    assert not scope_dir.exists()
    assert unscoped_df.count() == 2


def test_rolling_checkpoint_retains_only_latest(spark):
    with scratch_scope(spark), rolling_checkpoint(spark, "steps") as checkpoint:
        df = spark.range(1)
        for _ in range(3):
            df = checkpoint(df.selectExpr("id + 1 AS id"))
        assert collect_sorted(df) == [(3,)]
        assert len(list(Path(new_scratch_path(spark, "any")).parent.iterdir())) == 1


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_path(SimpleNamespace(conf={}, sparkContext=spark_context), "any")
