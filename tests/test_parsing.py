"""Test line parsing and validation. All malformed lines here are synthetic."""

import math
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import SparkRuntimeException
from pyspark.sql.types import StructType

from peakpay.operators.lines import (
    explode_fields,
    explode_lines,
    faulty_lines,
    parse_validated_lines,
    valid_records,
)
from peakpay.schemas import EMPLOYEE_SALARY, SchemaError, declare
from tests.support import (
    INT_MAX,
    LONG_MAX,
    assert_same_rows,
    create_df,
    numbered_lines,
    collect_sorted,
)

ALL_TYPES_SCHEMA = declare(
    (name, name, name == "long")
    for name in ("boolean", "float", "double", "int", "string", "bytes", "long")
)


def get_parse_results(spark, lines, schema=EMPLOYEE_SALARY):
    """Map each non-skipped line to its parsed values, or to its rejection reason and column."""
    lines_df = numbered_lines(spark, {1: lines})
    parsed = collect_sorted(valid_records(lines_df, schema, keep=["line_no"]))
    rejected = collect_sorted(
        faulty_lines(lines_df, schema), "line_no", "reason", "column_name"
    )
    assert not {row[0] for row in parsed} & {row[0] for row in rejected}
    return {lines[row[0] - 1]: row[1:] for row in parsed + rejected}


def reference_parse_line(line):
    fields = line.rstrip(",").split(",")
    if len(fields) != 4:
        return "field_count", None
    for text, name, bits in zip(
        fields, EMPLOYEE_SALARY.names, (31, 31, 31, 63), strict=True
    ):
        if not text:
            return "missing_value", name
        if not re.fullmatch("[+-]?[0-9]+", text):
            return "not_integer", name
        if not -(2**bits) <= int(text) < 2**bits:
            return "out_of_range", name
    return tuple(map(int, fields))


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_parses_and_validates_salary_lines(spark, configure, ansi):
    configure({"spark.sql.ansi.enabled": ansi})
    expected = {
        "1,2,3,4": (1, 2, 3, 4),
        "+1,02,-3,4,,": (1, 2, -3, 4),
        "0" * 50_000 + "7,-0,0,0": (7, 0, 0, 0),
        "   ": ("field_count", None),
        ",,,": ("field_count", None),
        "1,2,3,": ("field_count", None),
        "x,2,3,4,5": ("field_count", None),
        "1,,x,4": ("missing_value", "department_id"),
        " 1,2,3,4": ("not_integer", "employee_id"),
        '"1",2,3,4': ("not_integer", "employee_id"),
        "1,2,3.5,4": ("not_integer", "salary"),
        "1,2,3,4\N{LINE SEPARATOR}": ("not_integer", "timpestamp"),
        "1,2,2147483648,x": ("out_of_range", "salary"),
    }
    assert get_parse_results(spark, ["", *expected]) == expected


def test_integer_range_checks_at_every_boundary_digit(spark):
    boundary_values = [
        sign * (limit + step * 10**power + offset)
        for limit in (INT_MAX, LONG_MAX, 10**9, 10**18)
        for power in range(20)
        for step in (-1, 0, 1)
        for offset in (0, 1)
        for sign in (1, -1)
    ]
    lines = [
        fmt.format(n)
        for n in boundary_values
        for fmt in ("1,2,{},4", "1,2,3,{}", "{0:+030},2,3,{0:030}")
    ]
    assert get_parse_results(spark, lines) == {
        line: reference_parse_line(line) for line in lines
    }


FIELD_STRATEGY = st.one_of(st.integers().map(str), st.text("0129+- .e٣,", max_size=12))


@settings(max_examples=10, deadline=None, database=None, derandomize=True)
@given(
    lines=st.lists(
        st.lists(FIELD_STRATEGY, min_size=3, max_size=5).map(",".join),
        min_size=20,
        max_size=60,
    )
)
def test_matches_reference_parser_on_arbitrary_lines(spark, lines):
    assert get_parse_results(spark, lines) == {
        line: reference_parse_line(line) for line in lines
    }


def test_parses_all_supported_types(spark):
    expected = {
        "true,1.5,2.25,7,abc,a1,1": (True, 1.5, 2.25, 7, "abc", b"a1", 1),
        "TrUe,1.5f,1e3D,-7,héllo,é,2": (
            True,
            1.5,
            1000.0,
            -7,
            "héllo",
            "é".encode(),
            2,
        ),
        "yes, .5\t,NaN,+7, pad , ,3": (False, 0.5, math.nan, 7, " pad ", b" ", 3),
        ' true,1e39,-Infinity,0,"q",NULL,4': (
            False,
            math.inf,
            -math.inf,
            0,
            '"q"',
            b"NULL",
            4,
        ),
        f"1,40.,0x1.8p1,0,x,y,{LONG_MAX}": (False, 40.0, 3.0, 0, "x", b"y", LONG_MAX),
        ",,,,,,5": (None, None, None, None, None, None, 5),
    }
    actual = get_parse_results(spark, list(expected), ALL_TYPES_SCHEMA)
    assert_same_rows([actual[line] for line in expected], list(expected.values()))


def test_rejects_malformed_doubles(spark):
    lines = [
        f",,{text},,,,1"
        for text in (
            "inf",
            "nan",
            "infinity",
            "NaNf",
            "1.2.3",
            ".",
            "1e",
            " ",
            "1 2",
            "0x10",
        )
    ]
    assert get_parse_results(spark, lines, ALL_TYPES_SCHEMA) == dict.fromkeys(
        lines, ("not_number", "double")
    )


def test_rejects_empty_last_field_even_when_nullable(spark):
    schema = declare([("id", "int", False), ("note", "string", False)])
    assert get_parse_results(spark, [",a", "1,"], schema) == {
        ",a": (None, "a"),
        "1,": ("field_count", None),
    }


def test_parses_lines_with_wide_schema(spark):
    schema = declare((f"c{i}", "long", False) for i in range(300))
    expected = {
        ",".join(map(str, range(300))): tuple(range(300)),
        "1," * 299 + "x": ("not_integer", "c299"),
    }
    assert get_parse_results(spark, list(expected), schema) == expected


def test_unvalidated_malformed_line_raises_instead_of_defaulting_to_zero(spark):
    with pytest.raises(SparkRuntimeException, match="required column salary"):
        parse_validated_lines(
            numbered_lines(spark, {1: ["1,2,x,4"]}), EMPLOYEE_SALARY
        ).collect()


@pytest.mark.parametrize(
    "column",
    ["day date", "amount decimal(9,2)", "home struct<street:string>", "ids array<int>"],
)
def test_rejects_unsupported_types_before_reading_lines(spark, column):
    with pytest.raises(SchemaError, match=column.split()[0]):
        valid_records(numbered_lines(spark, {}), StructType.fromDDL(column))


def test_explode_fields_preserves_text_and_drops_only_trailing_empty_fields(spark):
    fields_df = explode_fields(numbered_lines(spark, {1: [",a,, b,,", "", ",,"]}))
    assert collect_sorted(fields_df, "field_no", "field_text") == [
        (1, None),
        (2, "a"),
        (3, None),
        (4, " b"),
    ]


def test_explode_lines_splits_only_on_lf_cr_and_crlf(spark):
    files_df = create_df(
        spark, [("a\r\nb\r\r\nc\n\rd\f\x85\N{LINE SEPARATOR}e",)], "text string"
    )
    lines = ["a", "b", "", "c", "", "d\f\x85\N{LINE SEPARATOR}e"]
    assert collect_sorted(explode_lines(files_df, "text")) == list(enumerate(lines, 1))
