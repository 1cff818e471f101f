"""Test helpers for building small DataFrames and comparing results regardless of row order."""

import math
from collections import defaultdict
from datetime import UTC, datetime
from functools import cache
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema

from peakpay.schemas import EMPLOYEE_SALARY, NUMBERED_LINES_SCHEMA, RECORD_COLUMNS

INT_MIN, INT_MAX = -(2**31), 2**31 - 1
LONG_MIN, LONG_MAX = -(2**63), 2**63 - 1


def create_df(spark, rows, schema):
    """Create a DataFrame from tuples, using Arrow to avoid starting a Python worker."""
    schema = (
        StructType.fromDDL(schema) if isinstance(schema, str) else schema.toNullable()
    )
    row_dicts = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(row_dicts, to_arrow_schema(schema)), schema
    )


def salary_records(spark, rows):
    """Create a salary DataFrame from ``(employee, department, salary[, timestamp])`` tuples."""
    return create_df(spark, [(*row, 1)[:4] for row in rows], EMPLOYEE_SALARY)


def numbered_lines(spark, files):
    """Create a DataFrame of numbered lines from a mapping of file IDs to lists of lines."""
    rows = [
        (file_id, line_no, line)
        for file_id, lines in files.items()
        for line_no, line in enumerate(lines, 1)
    ]
    return create_df(spark, rows, NUMBERED_LINES_SCHEMA)


def delivered_records(spark, rows):
    """Create a deliveries DataFrame from ``(delivery, employee, department, salary[, timestamp])`` tuples."""
    schema = "delivery_id long, employee_id int, department_id int, salary int, timpestamp long"
    return create_df(spark, [(*row, 1)[:5] for row in rows], schema)


def read_history_records(data_dir):
    """Read the salary history in ``data_dir`` as sorted tuples."""
    return collect_sorted(
        pq.read_table(f"{data_dir}/employee_salary.parquet"), *RECORD_COLUMNS
    )


def group_by_employee(records):
    groups = defaultdict(list)
    for record in records:
        groups[record[0]].append(record)
    return groups


def reference_peaks(records):
    """Compute each single-department employee's peak salary, floored at zero, in plain Python."""
    return {
        employee: max(0, *(record[2] for record in employee_records))
        for employee, employee_records in group_by_employee(records).items()
        if len({record[1] for record in employee_records}) == 1
    }


def collect_sorted(table, *columns):
    """Collect a DataFrame or Arrow table as sorted tuples."""
    arrow_table = table.toArrow() if hasattr(table, "toArrow") else table
    values = (
        arrow_table[name].to_pylist() for name in columns or arrow_table.column_names
    )
    return sort_rows(zip(*values, strict=True))


def sort_rows(rows):
    """Sort tuples with nulls first and NaN last."""

    def sort_key(value):
        if value is None:
            return (0,)
        return (2,) if isinstance(value, float) and math.isnan(value) else (1, value)

    return sorted(rows, key=lambda row: [sort_key(value) for value in row])


def assert_same_rows(actual, expected):
    """Assert that two sorted lists of rows are equal, with a rounding tolerance for floats."""
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(actual, expected, strict=True):
        if actual_row != expected_row:
            assert actual_row == tuple(
                _approx_if_float(value) for value in expected_row
            )


def _approx_if_float(value):
    return (
        pytest.approx(value, rel=1e-7, abs=1e-9, nan_ok=True)
        if isinstance(value, float)
        else value
    )


def run_sql(data_dir, sql):
    """Run a DuckDB query against the tables in ``data_dir`` and return an Arrow table."""
    return _connect_duckdb(data_dir).sql(sql).to_arrow_table()


@cache
def _connect_duckdb(data_dir):
    connection = duckdb.connect()
    connection.sql("SET TimeZone = 'UTC'")
    for path in Path(data_dir).glob("*.parquet"):
        connection.sql(f"CREATE VIEW {path.stem} AS SELECT * FROM '{path}'")
    return connection


def get_physical_plan(df, capsys):
    """Return a DataFrame's physical plan as text."""
    capsys.readouterr()
    df.explain()
    return capsys.readouterr().out


def column_chunks(table_dir):
    """Return the footer metadata for every column chunk in a Parquet table."""
    footers = [pq.read_metadata(part) for part in Path(table_dir).glob("*.parquet")]
    row_groups = [
        footer.row_group(i) for footer in footers for i in range(footer.num_row_groups)
    ]
    return [
        row_group.column(i)
        for row_group in row_groups
        for i in range(row_group.num_columns)
    ]


def get_codecs(table_dir):
    return {chunk.compression for chunk in column_chunks(table_dir)}


def required_columns(table_dir):
    """Map each column marked as required in a Parquet table's footer to its type."""
    schema = pq.read_schema(next(Path(table_dir).glob("*.parquet")))
    return {field.name: str(field.type) for field in schema if not field.nullable}


def snapshot_files(directory):
    """Map every file under a directory to its contents, so tests can check that nothing changed."""
    return {
        path: path.read_bytes() for path in Path(directory).rglob("*") if path.is_file()
    }


def read_text_parts(directory):
    """Read and concatenate the text part files in a directory."""
    return "".join(
        part.read_text(encoding="utf-8")
        for part in sorted(Path(directory).glob("part-*"))
    )


def reference_connected_components(edges):
    """Map each node in ``edges`` to the smallest node in its connected component."""
    neighbours, labels = defaultdict(set), {}
    for source, target in edges:
        neighbours[source].add(target)
        neighbours[target].add(source)
    for start in sorted(neighbours):
        frontier = [start]
        while frontier:
            if (node := frontier.pop()) not in labels:
                labels[node] = start
                frontier.extend(neighbours[node])
    return labels


def is_valid_timestamp(timestamp):
    return 0 < timestamp < 4_102_444_800


def get_pay_year(timestamp):
    return (
        datetime.fromtimestamp(timestamp, UTC).year
        if is_valid_timestamp(timestamp)
        else 0
    )
