"""Column expressions for casting text fields to their declared types and reporting parse errors.

Results are independent of the session's ANSI mode.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    get,
    lit,
    raise_error,
    size,
    struct,
    when,
    zip_with,
)
from pyspark.sql.types import BooleanType, StructField, StructType

from peakpay.functions.constants import complex_literal
from peakpay.functions.fields import empty_to_null
from peakpay.functions.syntax import INTEGER_PATTERN, NUMBER_PATTERNS, field_pattern
from peakpay.schemas import FIELD_TYPES, get_type_name

# Reason codes for rejected lines.
FIELD_COUNT = "field_count"
MISSING_VALUE = "missing_value"
NOT_INTEGER = "not_integer"
OUT_OF_RANGE = "out_of_range"
NOT_NUMBER = "not_number"


def parse_boolean(text: Column) -> Column:
    """Parse ``true`` (case-insensitive) as true and any other text as false."""
    return text.rlike(r"(?i)\Atrue\z")


def is_convertible(text: Column, type_name: Column) -> Column:
    """Check whether a non-empty field parses as the type in the ``type_name`` column; false for unsupported types."""
    convertible = type_name.isin(*FIELD_TYPES)
    for name in reversed(NUMBER_PATTERNS):
        convertible = when(
            type_name == name, text.rlike(field_pattern(name))
        ).otherwise(convertible)
    return convertible


def cast_fields(fields: Column, schema: StructType) -> list[Column]:
    """Cast a line's fields to the schema's columns. The line must be valid for the schema."""
    return [
        _cast_field(get(fields, position), field).alias(field.name)
        for position, field in enumerate(schema)
    ]


def get_line_error(fields: Column, schema: StructType) -> Column:
    """Return a line's first validation error as ``struct(reason, column_name)``, or null if the line is valid.

    A field count mismatch takes precedence and has no column name. Otherwise, the leftmost invalid field is reported.
    """
    column_specs = complex_literal(
        [
            {
                "name": field.name,
                "type": get_type_name(field),
                "required": not field.nullable,
            }
            for field in schema
        ],
        "array<struct<name: string, type: string, required: boolean>>",
    )
    return get_dynamic_schema_error(fields, column_specs)


def get_dynamic_schema_error(fields: Column, column_specs: Column) -> Column:
    """Like :func:`get_line_error`, but with the schema given as an array column of ``struct(name, type, required)``."""
    errors = zip_with(
        fields,
        column_specs,
        lambda text, spec: _error_struct(_get_field_error(text, spec), spec["name"]),
    )
    first_error = get(F.filter(errors, lambda error: error["reason"].isNotNull()), 0)
    return when(size(fields) == size(column_specs), first_error).otherwise(
        _error_struct(lit(FIELD_COUNT), lit(None))
    )


def _cast_field(text: Column, field: StructField) -> Column:
    raw_value = empty_to_null(text) if field.nullable else text
    value = (
        parse_boolean(raw_value)
        if isinstance(field.dataType, BooleanType)
        else raw_value.try_cast(field.dataType)
    )
    if field.nullable:
        return value
    missing_value_error = raise_error(f"No value for required column {field.name}")
    # The literal is unreachable. It makes Spark infer a non-nullable column, so Parquet marks it as required.
    return coalesce(value, missing_value_error, lit("0").cast(field.dataType))


def _get_field_error(text: Column, column_spec: Column) -> Column:
    """Return the reason code for an invalid field, or null if it is valid."""
    return (
        when(text == "", when(column_spec["required"], MISSING_VALUE))
        .when(is_convertible(text, column_spec["type"]), None)
        .when(column_spec["type"].isin("float", "double"), NOT_NUMBER)
        .when(text.rlike(INTEGER_PATTERN), OUT_OF_RANGE)
        .otherwise(NOT_INTEGER)
    )


def _error_struct(reason: Column, column_name: Column) -> Column:
    return struct(reason.alias("reason"), column_name.alias("column_name"))
