"""Max aggregations and filters for groups with a single distinct value.

A group is single-valued when its minimum equals its maximum. Unlike a distinct count, this needs only one
shuffle and a fixed-size buffer, so map-side aggregation reduces a hot key to one row per task.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, when


def floored_max(value_col: Column | str, floor: float | None) -> Column:
    """Return the aggregate maximum with an optional lower bound ``floor``, or null if there are no non-null values."""
    max_value = F.max(value_col)
    return (
        max_value
        if floor is None
        else when(max_value < floor, floor).otherwise(max_value)
    )


def grouped_max(
    rows: DataFrame, keys: Sequence[str], value_col: str, floor: float | None = None
) -> DataFrame:
    """Return the maximum of ``value_col`` per key."""
    return rows.groupBy(*keys).agg(floored_max(value_col, floor).alias(value_col))


def global_max(
    rows: DataFrame, value_col: str, floor: float | None = None
) -> DataFrame:
    """Return one row with the overall maximum of ``value_col``, or no rows if there are no non-null values."""
    return rows.agg(floored_max(value_col, floor).alias(value_col)).filter(
        col(value_col).isNotNull()
    )


def single_valued_groups(
    rows: DataFrame, keys: Sequence[str], attribute_col: str, /, **aggregates: Column
) -> DataFrame:
    """Return the keys with exactly one distinct value of ``attribute_col``, with that value and any ``aggregates``.

    Null counts as a distinct value: all-null groups are kept, and groups mixing null and non-null values are dropped.
    """
    groups = rows.groupBy(*keys).agg(
        F.min(attribute_col).alias(attribute_col),
        F.max(attribute_col).alias("_highest"),
        bool_or(col(attribute_col).isNull()).alias("_has_null"),
        *(aggregate.alias(name) for name, aggregate in aggregates.items()),
    )
    is_all_null = col(attribute_col).isNull()
    has_single_value = (col(attribute_col) == col("_highest")) & ~col("_has_null")
    return groups.filter(is_all_null | has_single_value).drop("_highest", "_has_null")


def max_where_single_valued(
    rows: DataFrame,
    keys: Sequence[str],
    attribute_col: str,
    value_col: str,
    floor: float | None = None,
) -> DataFrame:
    """Return the keys with one distinct ``attribute_col`` value, with that value and the maximum of ``value_col``."""
    return single_valued_groups(
        rows, keys, attribute_col, **{value_col: floored_max(value_col, floor)}
    )
