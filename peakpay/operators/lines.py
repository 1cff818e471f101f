"""Transformations that parse a text column named ``line`` into typed records. None requires a shuffle."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_join,
    col,
    format_string,
    lit,
    posexplode,
    raise_error,
    size,
    split,
    when,
)
from pyspark.sql.types import StructType

from peakpay.functions.fields import empty_to_null, split_fields, split_lines
from peakpay.functions.parsing import get_line_error, cast_fields
from peakpay.functions.syntax import line_pattern
from peakpay.schemas import require_no_reserved_names


def is_blank() -> Column:
    """Return whether the line has zero length. A whitespace-only line is not blank."""
    return col("line") == ""


def is_malformed(schema: StructType) -> Column:
    """Return whether the line is non-blank and does not match ``schema``."""
    return ~is_blank() & ~col("line").rlike(line_pattern(schema))


def skip_blank_lines(lines: DataFrame) -> DataFrame:
    return lines.filter(~is_blank())


def explode_lines(files: DataFrame, text_col: str) -> DataFrame:
    """Explode ``text_col`` into one row per line, replacing it with ``line_no`` (1-based) and ``line``."""
    lines = files.select(
        "*", posexplode(split_lines(text_col)).alias("line_no", "line")
    )
    return lines.drop(text_col).withColumn("line_no", col("line_no").cast("long") + 1)


def with_fields(lines: DataFrame) -> DataFrame:
    """Add each line's ``fields`` as an array."""
    return lines.withColumn("fields", split_fields(col("line")))


def explode_fields(lines: DataFrame) -> DataFrame:
    """Replace ``line`` with one row per field: ``field_no`` (1-based) and ``field_text`` (null if empty)."""
    fields = lines.select(
        "*", posexplode(split_fields(col("line"))).alias("field_no", "field_text")
    )
    return fields.drop("line").withColumns(
        {"field_no": col("field_no") + 1, "field_text": empty_to_null("field_text")}
    )


def find_field_count_errors(lines: DataFrame, field_names: Column) -> DataFrame:
    """Return lines with the wrong field count, adding ``expected_fields``, ``found_fields`` and ``message``."""
    expected_count = size(field_names)
    actual_count = size("fields")
    message = _field_count_message(field_names, col("fields"))
    return (
        with_fields(skip_blank_lines(lines))
        .filter(actual_count != expected_count)
        .withColumns(
            {
                "expected_fields": expected_count,
                "found_fields": actual_count,
                "message": message,
            }
        )
        .drop("fields")
    )


def require_valid_lines(lines: DataFrame, schema: StructType) -> DataFrame:
    """Add a lazy check that fails the job on a malformed line, reporting the line, its file and the schema."""
    expected_fields = lit([field.simpleString() for field in schema])
    fields = split_fields(col("line"))
    value_error = format_string(
        "A value does not fit its column (%s): %s",
        array_join(expected_fields, ", "),
        "line",
    )
    message = when(size(fields) == len(schema), value_error).otherwise(
        _field_count_message(expected_fields, fields)
    )
    if "file_id" in lines.columns:
        message = format_string("In file %s: %s", "file_id", message)
    return lines.filter(
        when(is_malformed(schema), raise_error(message)).otherwise(True)
    )


def faulty_lines(lines: DataFrame, schema: StructType) -> DataFrame:
    """Return lines that do not match ``schema``, each with a ``reason`` and the offending ``column_name``.

    Only malformed lines are split and validated field by field.
    """
    malformed_df = with_fields(lines.filter(is_malformed(schema)))
    return malformed_df.withColumn(
        "fault", get_line_error(col("fields"), schema)
    ).select(*lines.columns, "fault.*")


def valid_records(
    lines: DataFrame, schema: StructType, keep: Sequence[str] = ()
) -> DataFrame:
    """Parse lines that match ``schema`` into typed records, prepending the input columns listed in ``keep``."""
    return parse_validated_lines(lines.filter(~is_malformed(schema)), schema, keep)


def parse_validated_lines(
    lines: DataFrame, schema: StructType, keep: Sequence[str] = ()
) -> DataFrame:
    """Parse already validated lines like :func:`valid_records`, without the cost of revalidating them."""
    require_no_reserved_names(schema, keep)
    split_df = skip_blank_lines(lines).withColumn("fields", split("line", ","))
    return split_df.select(*keep, *cast_fields(col("fields"), schema))


def _field_count_message(expected_fields: Column, fields: Column) -> Column:
    return format_string(
        "Expected %d fields (%s) but found %d: [%s]",
        size(expected_fields),
        array_join(expected_fields, ", "),
        size(fields),
        array_join(fields, ", "),
    )
