"""Declared schemas. Text is never inferred: it binds to one of these by position."""

from collections.abc import Iterable

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

#: The types that a text field can be loaded as, by the name that a schema declaration gives them.
FIELD_TYPES: dict[str, DataType] = {
    "int": IntegerType(),
    "long": LongType(),
    "float": FloatType(),
    "double": DoubleType(),
    "boolean": BooleanType(),
    "string": StringType(),
    "bytes": BinaryType(),
}


class SchemaError(ValueError):
    """A schema lacks a needed column or declares a type that cannot be loaded."""


def declare(fields: Iterable[tuple[str, str, bool]]) -> StructType:
    """Build a schema from ``(name, type name, required)`` triples in line order."""
    schema = StructType()
    for name, type_name, required in fields:
        if type_name not in FIELD_TYPES:
            raise SchemaError(f"Column {name} has the unsupported type {type_name}")
        schema.add(name, FIELD_TYPES[type_name], nullable=not required)
    return schema


def get_type_name(field: StructField) -> str:
    """The declared name of a column's type. Nested, date and decimal types have none and are refused."""
    for type_name, data_type in FIELD_TYPES.items():
        if field.dataType == data_type:
            return type_name
    raise SchemaError(
        f"Column {field.name} has the unsupported type {field.dataType.simpleString()}"
    )


def require_no_reserved_names(schema: StructType, reserved: Iterable[str]) -> None:
    """Raise ``SchemaError`` if a column has a name that a job needs for one of its own, in any case."""
    taken = {name.lower() for name in reserved}
    if clashing := [name for name in schema.names if name.lower() in taken]:
        raise SchemaError(
            f"Column {', '.join(clashing)} must be renamed: this job stores its own under that name"
        )


#: One salary record. ``timpestamp`` is how existing salary tables spell it, and Parquet binds by name.
EMPLOYEE_SALARY = declare(
    [
        ("employee_id", "int", True),
        ("department_id", "int", True),
        ("salary", "int", True),
        ("timpestamp", "long", True),
    ]
)

#: The columns that make up a record, and those of them that the maximum-salary report reads.
RECORD_COLUMNS = tuple(EMPLOYEE_SALARY.fieldNames())
REPORT_COLUMNS = ("employee_id", "department_id", "salary")

PAYSLIP_SCHEMA = declare(
    [
        ("employee_id", "int", True),
        ("full_time", "boolean", False),
        ("hours", "float", False),
        ("gross_pay", "double", False),
        ("cost_center", "string", False),
        ("remark", "string", False),
        ("payslip_id", "long", True),
    ]
)

BADGE_SCHEMA = declare(
    [
        ("employee_id", "int", True),
        ("token", "bytes", False),
        ("active", "boolean", True),
    ]
)

#: Text files held as a table, one row per line.
NUMBERED_LINES_SCHEMA = declare(
    [("file_id", "long", True), ("line_no", "long", True), ("line", "string", True)]
)

#: Typed but unchecked records as other systems deliver them.
DELIVERIES_SCHEMA = StructType(
    [
        StructField("delivery_id", LongType(), nullable=False),
        StructField("arrived_at", TimestampType(), nullable=False),
        StructField("source_system", StringType()),
        *EMPLOYEE_SALARY.toNullable(),
        StructField("remark", StringType()),
    ]
)
