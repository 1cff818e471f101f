"""Read and write headerless UTF-8 text files with one record per line."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    lit,
    monotonically_increasing_id,
    row_number,
    substring_index,
    when,
)

from peakpay.operators.joins import lookup_join
from peakpay.sources.folders import require_absent
from peakpay.sources.inspection import inspect_files
from peakpay.sources.scratch import materialize

BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"
_FILE_ID_PARTITION_PREFIX = "/file_id="


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read text files as ``file_id, line``. Lines end at LF, CR or CRLF, and large files are split.

    ``file_id`` is the file's path. Part files in a ``file_id=<value>`` folder are treated as one file with
    that ID. Folders are read recursively, but Spark ignores names that start with ``_`` or ``.`` as
    usual. A byte order mark (BOM) is preserved as text, even at the start of a file.
    """
    return _scan(spark, path).select("file_id", "line")


def read_numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read like :func:`read_lines`, adding the 1-based line number within each file as ``line_no``.

    The line number is the position within a split plus the line count of the file's earlier splits. This
    avoids sending a whole file through one task, at the cost of materializing the lines once in scratch storage.
    """
    split_keys = ["part", "split_start"]
    lines = materialize(
        _scan(spark, path).withColumn("row_id", monotonically_increasing_id()), "lines"
    )
    splits = lines.groupBy("file_id", *split_keys).agg(
        F.max("row_id").alias("last_row_id"), count("*").alias("n")
    )
    last_line_no = F.sum("n").over(Window.partitionBy("file_id").orderBy(*split_keys))
    offsets = materialize(
        splits.select(*split_keys, (last_line_no - col("last_row_id")).alias("shift")),
        "splits",
    )
    line_no = col("row_id") + col("shift")
    return lookup_join(lines, offsets, split_keys).select(
        "file_id", line_no.alias("line_no"), "line"
    )


def to_delimited_lines(rows: DataFrame, separator: str) -> DataFrame:
    """Concatenate each row's values into a ``line`` column, delimited by ``separator``.

    Values are not quoted. Nulls become empty fields to preserve field positions.
    """
    values = [
        coalesce(rows[position].cast("string"), lit(""))
        for position in range(len(rows.columns))
    ]
    return rows.select(concat_ws(separator, *values).alias("line"))


def write_delimited(rows: DataFrame, target: str, separator: str = "\t") -> DataFrame:
    """Write the output of :func:`to_delimited_lines` to a new folder and return the stored lines."""
    require_absent(rows.sparkSession, target)
    to_delimited_lines(rows, separator).write.text(target)
    return rows.sparkSession.read.text(target).toDF("line")


def _scan(spark: SparkSession, path: str) -> DataFrame:
    file_path = col("_metadata.file_path")
    partition_value = substring_index(
        substring_index(file_path, _FILE_ID_PARTITION_PREFIX, -1), "/", 1
    )
    lines = spark.read.text(path, recursiveFileLookup=True).select(
        when(file_path.contains(_FILE_ID_PARTITION_PREFIX), partition_value)
        .otherwise(file_path)
        .alias("file_id"),
        file_path.alias("part", metadata={}),
        col("_metadata.file_block_start").alias("split_start", metadata={}),
        col("value").alias("line"),
    )
    return _restore_byte_order_marks(lines, path)


def _restore_byte_order_marks(lines: DataFrame, path: str) -> DataFrame:
    """Restore leading BOMs stripped by Spark's reader. Only the first split of each affected file is shuffled."""

    def detect_bom(
        uri: str, size: int, read_bytes: Callable[[int, int], bytes]
    ) -> str | None:
        return (
            BYTE_ORDER_MARK
            if read_bytes(0, min(size, 3)) == BYTE_ORDER_MARK.encode()
            else None
        )

    bom_files = inspect_files(
        lines.sparkSession, path, detect_bom, recursiveFileLookup=True
    )
    if not bom_files:
        return lines
    has_bom = col("part").isin(list(bom_files))
    in_first_split = col("split_start") == 0
    is_first_line = (
        row_number().over(Window.partitionBy("part").orderBy("position")) == 1
    )
    restored = (
        lines.filter(has_bom & in_first_split)
        .withColumn("position", monotonically_increasing_id())
        .withColumn(
            "line", concat(when(is_first_line, BYTE_ORDER_MARK).otherwise(""), "line")
        )
    )
    return lines.filter(~(has_bom & in_first_split)).unionByName(
        restored.drop("position")
    )
