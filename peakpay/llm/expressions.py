"""Column expressions shared by the text processing jobs."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_remove,
    coalesce,
    lit,
    regexp_replace,
    shiftrightunsigned,
    split,
    transform,
    xxhash64,
)

_RANDOM_BITS = 53


def text_or_empty(column: Column | str) -> Column:
    """Replace nulls in a text column with the empty string."""
    return coalesce(column, lit(""))


def split_words(text: Column) -> Column:
    """Split text on ASCII whitespace, dropping empty strings."""
    return array_remove(split(regexp_replace(text, r"[\x09-\x0D]", " "), " "), "")


def split_paragraphs(text: Column) -> Column:
    """Split text into non-blank lines."""
    return F.filter(split(text, r"\n"), lambda line: line.rlike(r"\S"))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once. Spark would otherwise recompute it at every reference."""
    return transform(F.array(value), lambda bound: body(bound))[0]


def array_indices(array: Column) -> Column:
    """Return the zero-based indices of an array."""
    return transform(array, lambda _, index: index)


def array_sum(array: Column, data_type: str = "long") -> Column:
    return aggregate(array, lit(0).cast(data_type), lambda acc, x: acc + x)


def deterministic_uniform(*keys: Column | str) -> Column:
    """Hash the keys to a uniform value in [0, 1), so task retries produce the same result."""
    return shiftrightunsigned(xxhash64(*keys), 64 - _RANDOM_BITS) / float(
        2**_RANDOM_BITS
    )
