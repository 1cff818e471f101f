"""Literal expressions for complex types."""

import json

from pyspark.sql import Column
from pyspark.sql.functions import from_json, lit
from pyspark.sql.types import ArrayType, MapType


def complex_literal(value: list | dict, data_type: ArrayType | MapType | str) -> Column:
    """Build an array or map literal, using dicts for structs. Unlike ``lit``, this takes one JVM call at any size."""
    return from_json(lit(json.dumps(value)), data_type)
