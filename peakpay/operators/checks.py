"""Required-column and not-null checks. Spark reads every file column as nullable and enforces neither."""

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, count_if, lit, raise_error, when

from peakpay.schemas import SchemaError


def project_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Select ``columns`` by name. Raise ``SchemaError`` listing any that are missing."""
    missing = [name for name in columns if name not in df.columns]
    if missing:
        raise SchemaError(
            f"Missing column {', '.join(missing)}; the table has {', '.join(df.columns)}"
        )
    return df.select(*columns)


def all_non_null(columns: Sequence[str]) -> Column:
    """Return a predicate that is true when all ``columns`` are non-null."""
    return reduce(and_, (col(name).isNotNull() for name in columns))


def require_non_null(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Add a lazy check that fails the job on a null in ``columns`` and reports the column name.

    The check is a filter because Spark prunes an assertion whose column is unused.
    """
    is_valid = lit(True)
    for name in reversed(columns):
        null_error = raise_error(lit(f"Null in required column {name}"))
        is_valid = when(col(name).isNull(), null_error).otherwise(is_valid)
    return df.filter(is_valid)


def count_nulls(
    df: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Return the keys and ``column_name, null_rows, group_rows`` for each group and column containing nulls."""
    null_counts = (count_if(col(name).isNull()).alias(name) for name in columns)
    return (
        df.groupBy(*keys)
        .agg(count("*").alias("group_rows"), *null_counts)
        .unpivot([*keys, "group_rows"], list(columns), "column_name", "null_rows")
        .filter(col("null_rows") > 0)
        .select(*keys, "column_name", "null_rows", "group_rows")
    )
