"""Load headerless comma-separated text into Parquet, validating it against a declared schema.

The input is a DataFrame with a ``line`` column and a column identifying the source file, as returned by
:func:`peakpay.sources.text.read_lines`. The three load modes differ in what is rejected when a line is
invalid: the whole load, the line's file, or only the line.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, struct, when
from pyspark.sql.types import StructType

from peakpay.operators.joins import lookup_join
from peakpay.operators.lines import (
    faulty_lines,
    is_blank,
    is_malformed,
    parse_validated_lines,
    require_valid_lines,
    valid_records,
)
from peakpay.schemas import EMPLOYEE_SALARY, require_no_reserved_names
from peakpay.sources.folders import publish
from peakpay.sources.parquet import (
    SNAPPY,
    Encoding,
    read_with_same_schema,
    write_parquet,
)

#: Report location, relative to the load's output folder. Parquet readers skip names with a leading underscore.
FAILED_FILES_FOLDER = "_load/failed_files"


class LineCountMismatchError(RuntimeError):
    """Raised when the written row counts do not reconcile with the input line count."""


@dataclass(frozen=True)
class Load:
    """The persisted outputs of a load: the loaded records, and the rejected input with rejection reasons."""

    records: DataFrame
    rejected: DataFrame

    def moved_to(self, records_path: str, rejected_path: str) -> "Load":
        return Load(
            read_with_same_schema(self.records, records_path),
            read_with_same_schema(self.rejected, rejected_path),
        )


def failed_files(
    lines: DataFrame, schema: StructType, file_key: str = "file_id"
) -> DataFrame:
    """Return one row per invalid file, with its ``bad_lines`` count and a sample invalid line with its error.

    The sample is the file's first invalid line if the input has ``line_no``.
    """
    sample_columns = [name for name in ("line_no", "line") if name in lines.columns]
    return (
        faulty_lines(lines, schema)
        .groupBy(file_key)
        .agg(
            count("*").alias("bad_lines"),
            F.min(struct(*sample_columns, "reason", "column_name")).alias("shown"),
        )
        .select(file_key, "bad_lines", "shown.*")
    )


def file_report(lines: DataFrame, schema: StructType = EMPLOYEE_SALARY) -> DataFrame:
    """Dry-run a load of numbered lines: return each file's line counts, first invalid line and ``loadable`` flag."""
    return (
        lines.select(
            "file_id",
            "line_no",
            is_blank().alias("blank"),
            is_malformed(schema).alias("invalid"),
        )
        .groupBy("file_id")
        .agg(
            count_if("blank").alias("blank_lines"),
            count_if(~col("blank") & ~col("invalid")).alias("valid_lines"),
            count_if("invalid").alias("invalid_lines"),
            F.min(when(col("invalid"), col("line_no"))).alias("first_invalid_line"),
        )
        .withColumn("loadable", col("invalid_lines") == 0)
    )


def load_strictly(
    lines: DataFrame,
    target: str,
    schema: StructType = EMPLOYEE_SALARY,
    *,
    encoding: Encoding = SNAPPY,
) -> DataFrame:
    """Load all lines into a new table with exactly the schema's columns, and return its rows.

    Runs in a single pass with no shuffle. The first invalid line fails the load, and no table is published.
    """
    records = parse_validated_lines(require_valid_lines(lines, schema), schema)
    with publish(lines.sparkSession, target) as folder:
        encoding.writer(records).save(folder)
    return read_with_same_schema(records, target)


def load_files(
    lines: DataFrame,
    target: str,
    schema: StructType = EMPLOYEE_SALARY,
    *,
    file_key: str = "file_id",
    encoding: Encoding = SNAPPY,
) -> Load:
    """Load fully valid files into a new table, and reject and report any file with an invalid line."""
    with publish(lines.sparkSession, target) as folder:
        result = write_load(lines, folder, schema, file_key=file_key, encoding=encoding)
    return result.moved_to(target, f"{target}/{FAILED_FILES_FOLDER}")


def write_load(
    lines: DataFrame,
    folder: str,
    schema: StructType,
    *,
    file_key: str = "file_id",
    encoding: Encoding = SNAPPY,
) -> Load:
    """Write the output of :func:`load_files` to a staging folder that the caller will publish.

    The first pass finds the failed files and the second writes the valid ones. The records are not
    shuffled unless the list of failed files is too large to broadcast.
    """
    require_no_reserved_names(schema, [file_key])
    failures = write_parquet(
        failed_files(lines, schema, file_key), f"{folder}/{FAILED_FILES_FOLDER}"
    )
    valid_lines = lookup_join(
        lines.select(file_key, "line"),
        failures.select(file_key),
        [file_key],
        "left_anti",
    )
    records = parse_validated_lines(valid_lines, schema, keep=[file_key])
    encoding.writer(records).save(folder, mode="append")
    return Load(read_with_same_schema(records, folder), failures)


def load_with_quarantine(
    lines: DataFrame,
    target: str,
    quarantine: str,
    schema: StructType = EMPLOYEE_SALARY,
    *,
    encoding: Encoding = SNAPPY,
) -> Load:
    """Load every valid line, even from partly invalid files, and quarantine each invalid line with its reason.

    Both tables keep the other input columns, such as the file and line number. Neither is published unless
    the loaded, quarantined and blank line counts add up to the input line count.
    """
    spark = lines.sparkSession
    metrics = Observation()
    observed_lines = lines.observe(
        metrics, count("*").alias("lines"), count_if(is_blank()).alias("blank")
    )
    records = valid_records(observed_lines, schema, keep=lines.drop("line").columns)
    with publish(spark, target) as records_folder, publish(
        spark, quarantine
    ) as quarantine_folder:
        result = Load(
            write_parquet(records, records_folder, encoding),
            write_parquet(faulty_lines(lines, schema), quarantine_folder),
        )
        counts = {
            "loaded": result.records.count(),
            "quarantined": result.rejected.count(),
            "blank": metrics.get["blank"],
        }
        if sum(counts.values()) != metrics.get["lines"]:
            raise LineCountMismatchError(
                f"Read {metrics.get['lines']} lines but accounted for {counts}"
            )
    return result.moved_to(target, quarantine)
