"""Parquet I/O. Reads use the stored schema, and writes require a target that does not exist yet."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from peakpay.operators.checks import project_columns
from peakpay.schemas import SchemaError
from peakpay.sources.folders import is_file, require_absent
from peakpay.sources.inspection import inspect_files

#: A Parquet file ends with a 4-byte footer length and a 4-byte magic number.
_TRAILER_BYTES = 8


@dataclass(frozen=True)
class Encoding:
    """Compression and dictionary encoding options for Parquet writes."""

    compression: str = "snappy"
    dictionary: bool = True

    def writer(self, rows: DataFrame) -> DataFrameWriter:
        writer = rows.write.format("parquet").option("compression", self.compression)
        return writer.option("parquet.enable.dictionary", self.dictionary)


SNAPPY = Encoding()
UNCOMPRESSED = Encoding("uncompressed")
PLAIN = Encoding("uncompressed", dictionary=False)


def read_parquet(
    spark: SparkSession, path: str, columns: Sequence[str] | None = None
) -> DataFrame:
    """Read a Parquet file or directory, selecting only ``columns`` if given.

    Spark infers the schema from one part file and fills in nulls for columns missing from the others. To catch
    this, every footer is checked for ``columns``, and ``SchemaError`` reports a file and its missing columns.
    """
    df = spark.read.parquet(path)
    if columns is None:
        return df

    def find_missing_columns(
        uri: str, file_size: int, read: Callable[[int, int], bytes]
    ) -> str | None:
        footer_size = (
            int.from_bytes(read(file_size - _TRAILER_BYTES, 4), "little")
            + _TRAILER_BYTES
        )
        file_columns = pq.read_schema(
            pa.BufferReader(read(file_size - footer_size, footer_size))
        ).names
        return (
            ", ".join(
                name
                for name in columns
                if name not in file_columns and f"/{name}=" not in uri
            )
            or None
        )

    projected_df = project_columns(df, columns)
    if not is_file(spark, path) and (
        missing_by_uri := inspect_files(spark, path, find_missing_columns)
    ):
        raise SchemaError(
            f"Missing column {missing_by_uri[min(missing_by_uri)]} in {min(missing_by_uri)}"
        )
    return projected_df


def read_folders(
    spark: SparkSession, schema: StructType, paths: Sequence[str]
) -> DataFrame:
    """Read Parquet directories known to match ``schema``. The result is empty if there are no paths or files."""
    if not paths:
        return spark.range(0).select(
            *(lit(None).cast(field.dataType).alias(field.name) for field in schema)
        )
    return spark.read.schema(schema).parquet(*paths)


def read_with_same_schema(rows: DataFrame, path: str) -> DataFrame:
    """Read a table known to match the schema of ``rows``."""
    return read_folders(rows.sparkSession, rows.schema, [path])


def write_parquet(
    rows: DataFrame,
    target: str,
    encoding: Encoding = SNAPPY,
    partition_by: Sequence[str] = (),
) -> DataFrame:
    """Write a new Parquet table and return a DataFrame that reads from it."""
    require_absent(rows.sparkSession, target)
    encoding.writer(rows).save(target, partitionBy=list(partition_by) or None)
    return read_with_same_schema(rows, target)
