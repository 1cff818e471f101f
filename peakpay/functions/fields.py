"""Column expressions for splitting text into lines and lines into fields."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    lit,
    nullif,
    regexp_replace,
    replace,
    split,
    when,
)


def split_lines(text: Column | str) -> Column:
    """Split text into lines. Only LF, CR and CRLF are treated as line terminators."""
    # Splitting on a single character lets Spark bypass the regex engine.
    return split(
        replace(replace(text, lit("\r\n"), lit("\n")), lit("\r"), lit("\n")), "\n"
    )


def split_fields(line: Column) -> Column:
    """Split a line on every comma, without quote handling or trimming, and drop trailing empty fields.

    A line containing only commas produces an empty array.
    """
    # Stripping trailing commas scans the whole line, so only do it for the few lines that end with one.
    stripped = when(
        line.endswith(","), regexp_replace(line, r"(?<!,),++\z", "")
    ).otherwise(line)
    return when(stripped != "", split(stripped, ",")).otherwise(array())


def empty_to_null(field: Column | str) -> Column:
    """Convert an empty string to null, leaving other values unchanged."""
    return nullif(field, lit(""))
