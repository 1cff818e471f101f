"""Streaming file sources for Parquet and text."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from peakpay.sources.folders import is_file
from peakpay.sources.inspection import resolve_uri
from peakpay.sources.text import BYTE_ORDER_MARK


def read_parquet_stream(
    spark: SparkSession, path: str, schema: StructType, max_files_per_batch: int = 1000
) -> DataFrame:
    """Stream a folder of Parquet files, or a single file, with an explicit schema."""
    reader = spark.readStream.schema(schema).option(
        "maxFilesPerTrigger", max_files_per_batch
    )
    return reader.parquet(_to_stream_path(spark, path))


def read_line_stream(
    spark: SparkSession, path: str, max_files_per_batch: int = 1000
) -> DataFrame:
    """Stream a folder of text files, or a single file, as ``file_id`` (the file's path) and ``line``.

    As in the batch reader, folders are read recursively and a byte order mark (BOM) is preserved as text.
    A leading BOM is lost only on file systems that Arrow does not support.
    """
    reader = spark.readStream.options(
        maxFilesPerTrigger=max_files_per_batch, recursiveFileLookup=True
    )
    lines = reader.text(_to_stream_path(spark, path)).select(
        col("_metadata.file_path").alias("file_id", metadata={}),
        col("value").alias("line"),
        (col("_metadata.file_block_start") == 0).alias("in_first_split"),
    )
    return lines.mapInArrow(_restore_byte_order_marks, "file_id string, line string")


def _restore_byte_order_marks(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Restore leading BOMs stripped by Spark's reader. Relies on a task receiving each split's lines in order."""
    seen_uris = set()
    for batch in batches:
        file_ids, lines, in_first_split = batch.columns
        first_split_uris = pc.if_else(in_first_split, file_ids, None)
        needs_bom = np.zeros(len(batch), bool)
        for uri in set(first_split_uris.drop_null().unique().to_pylist()) - seen_uris:
            seen_uris.add(uri)
            if _starts_with_bom(uri):
                needs_bom[pc.index(first_split_uris, uri).as_py()] = True
        if needs_bom.any():
            lines = pc.if_else(
                needs_bom,
                pc.binary_join_element_wise(BYTE_ORDER_MARK, lines, ""),
                lines,
            )
        yield pa.record_batch({"file_id": file_ids, "line": lines})


def _starts_with_bom(uri: str) -> bool:
    try:
        file_system, path = resolve_uri(uri)
    except (OSError, pa.ArrowException):
        return False
    with file_system.open_input_stream(path) as file:
        return file.read(3) == BYTE_ORDER_MARK.encode()


def _to_stream_path(spark: SparkSession, path: str) -> str:
    """Convert a file path to a glob matching only that file, since Spark streams only from folders and globs."""
    folder, separator, name = path.rpartition("/")
    return f"{folder}{separator}{{{name}}}" if is_file(spark, path) else path
