"""Validate and load text from multiple feeds, each against its own declared schema.

``lines`` has ``feed``, ``file_id`` and ``line``. ``schemas`` has one row per ``feed``, whose ``field_list``
holds ``field_name``, ``field_type`` and ``is_required`` in field order. Validation treats the schemas as
data, so it takes a single pass over the lines regardless of the number of feeds.
"""

import re
from collections.abc import Iterable
from concurrent.futures import ThreadPoolExecutor
from hashlib import sha256
from itertools import islice

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Observation, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    count,
    count_if,
    forall,
    get,
    isnotnull,
    lit,
    posexplode,
    posexplode_outer,
    size,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from peakpay.functions.parsing import (
    get_dynamic_schema_error,
    is_convertible,
    parse_boolean,
)
from peakpay.operators.joins import lookup_join
from peakpay.operators.lines import (
    is_blank,
    parse_validated_lines,
    skip_blank_lines,
    with_fields,
    find_field_count_errors,
)
from peakpay.plans.ingest import FAILED_FILES_FOLDER, LineCountMismatchError
from peakpay.schemas import FIELD_TYPES, declare
from peakpay.sources.folders import publish
from peakpay.sources.parquet import read_with_same_schema, write_parquet
from peakpay.sources.scratch import temporary_scratch

#: Lineage column that identifies the source file of each stored row.
SOURCE_FILE = "source_file_id"

_REPORT_FOLDER = "_load/files"
_FILE_KEYS = ["feed", "file_id"]
_MAX_CONCURRENT_FEEDS = 8
_MAX_QUEUED_FEEDS = 256


def field_count_errors(lines: DataFrame, schemas: DataFrame) -> DataFrame:
    """Return the lines whose field count does not match their feed's schema, with both counts and a message."""
    field_names = schemas.select(
        "feed", col("field_list.field_name").alias("field_names")
    )
    errors = find_field_count_errors(
        lookup_join(lines, field_names, ["feed"]), col("field_names")
    )
    return errors.select(
        "file_id", "line_no", "feed", "expected_fields", "found_fields", "message"
    )


def conversion_profile(lines: DataFrame, schemas: DataFrame) -> DataFrame:
    """Count the null, convertible and invalid values of each declared column, plus true values for booleans.

    Lines with the wrong field count are excluded, since their fields may be misaligned.
    """
    field_types = schemas.select(
        "feed", col("field_list.field_type").alias("field_types")
    )
    text = col("text")
    field_type = get("field_types", "position")
    convertible = col("converts")
    counts = (
        with_fields(
            lookup_join(
                skip_blank_lines(lines).select("feed", "line"), field_types, ["feed"]
            )
        )
        # Set to null rather than filter, because a filter would make Spark split the line a second time.
        .withColumn(
            "fields", when(size("fields") == size("field_types"), col("fields"))
        )
        .select(
            "feed", "field_types", posexplode_outer("fields").alias("position", "text")
        )
        .withColumn("converts", when(text != "", is_convertible(text, field_type)))
        .groupBy("feed", "position")
        .agg(
            count_if(text == "").alias("null_values"),
            count_if(convertible).alias("good_values"),
            count_if(~convertible).alias("bad_values"),
            count_if((field_type == "boolean") & parse_boolean(text)).alias(
                "true_values"
            ),
        )
    )
    declared_fields = schemas.select(
        "feed", posexplode("field_list").alias("position", "field")
    )
    return (
        declared_fields.join(counts, ["feed", "position"], "left")
        .fillna(0)
        .select(
            "feed",
            (col("position") + 1).alias("field_no"),
            "field.field_name",
            "null_values",
            "good_values",
            "bad_values",
            when(col("field.field_type") == "boolean", col("true_values")).alias(
                "true_values"
            ),
        )
    )


def feed_folder(feed: str) -> str:
    """Return the folder name for a feed's table. Feed names come from data, so path-unsafe ones are hashed."""
    return (
        f"feed-{feed}"
        if re.fullmatch(r"[a-z0-9_-]{1,64}", feed)
        else f"feed.{sha256(feed.encode()).hexdigest()}"
    )


def load_feeds(lines: DataFrame, schemas: DataFrame, target: str) -> DataFrame:
    """Write one table per loadable feed under ``target``, and return each file's ``status`` and ``rows_loaded``.

    The status is ``no_schema``, ``unsupported_type``, ``bad_line`` or ``loaded``. Files with invalid lines are
    listed in ``_load/failed_files`` with a sample line. The input is scanned twice regardless of the number of
    feeds: once to validate all files, and once to partition the lines of the valid files by feed.
    """
    schemas = schemas.withColumn(
        "supported",
        forall("field_list.field_type", lambda name: name.isin(*FIELD_TYPES)),
    )
    with publish(lines.sparkSession, target) as folder:
        report = write_parquet(
            _validate_files(lines, schemas), f"{folder}/{_REPORT_FOLDER}"
        )
        failures = report.filter(col("status") == "bad_line").select(
            *_FILE_KEYS, "bad_lines", "shown.*"
        )
        write_parquet(failures, f"{folder}/{FAILED_FILES_FOLDER}")
        rejected = report.filter(col("status") != "loaded").select(*_FILE_KEYS)
        valid = lookup_join(
            skip_blank_lines(lines).select(*_FILE_KEYS, "line"),
            rejected,
            _FILE_KEYS,
            "left_anti",
        )
        feeds = (
            report.groupBy("feed")
            .agg(F.sum("rows_loaded").alias("rows"))
            .join(schemas.filter("supported"), "feed")
        )
        _write_tables(valid.withColumnRenamed("file_id", SOURCE_FILE), feeds, folder)
    return read_with_same_schema(report, f"{target}/{_REPORT_FOLDER}").select(
        *_FILE_KEYS, "status", "rows_loaded"
    )


def _validate_files(lines: DataFrame, schemas: DataFrame) -> DataFrame:
    """Return each file's ``status``, expected ``rows_loaded``, ``bad_lines`` count and first error as ``shown``."""
    field_attrs = (
        "field_list.field_name",
        "field_list.field_type",
        "field_list.is_required",
    )
    columns = arrays_zip(*field_attrs).cast(
        "array<struct<name: string, type: string, required: boolean>>"
    )
    feed_schemas = schemas.select("feed", "supported", columns.alias("columns"))
    error = when(
        col("supported") & ~is_blank(),
        get_dynamic_schema_error(col("fields"), col("columns")),
    )
    error_sample = struct(
        *(name for name in ("line_no", "line") if name in lines.columns), "fault.*"
    )
    status = (
        when(F.max("supported").isNull(), "no_schema")
        .when(~F.max("supported"), "unsupported_type")
        .when(count("fault") > 0, "bad_line")
        .otherwise("loaded")
    )
    validated = with_fields(
        lookup_join(lines, feed_schemas, ["feed"], "left")
    ).withColumn("fault", error)
    return validated.groupBy(*_FILE_KEYS).agg(
        status.alias("status"),
        when(status == "loaded", count_if(~is_blank()))
        .otherwise(0)
        .alias("rows_loaded"),
        count("fault").alias("bad_lines"),
        F.min(when(isnotnull("fault"), error_sample)).alias("shown"),
    )


def _write_tables(lines: DataFrame, feeds: DataFrame, folder: str) -> None:
    """Write valid ``lines`` to one table per feed, concurrently. Each write reads only its own scratch partition."""
    with temporary_scratch(lines.sparkSession, "feeds") as scratch, ThreadPoolExecutor(
        _MAX_CONCURRENT_FEEDS
    ) as pool:
        lines = write_parquet(
            lines.withColumn("feed_hash", xxhash64("feed")),
            scratch,
            partition_by=["feed_hash"],
        )

        @inheritable_thread_target(lines.sparkSession)
        def write_table(spec: Row) -> None:
            feed_lines = lines.filter(
                (col("feed") == spec.feed)
                & (col("feed_hash") == xxhash64(lit(spec.feed)))
            )
            records = parse_validated_lines(
                feed_lines, _table_schema(spec.field_list), [SOURCE_FILE]
            )
            metrics = Observation()
            write_parquet(
                records.observe(metrics, count("*").alias("rows")),
                f"{folder}/{feed_folder(spec.feed)}",
            )
            if metrics.get["rows"] != spec.rows:
                raise LineCountMismatchError(
                    f"Feed {spec.feed} has {spec.rows} sound lines but got {metrics.get}"
                )

        pending_feeds = feeds.toLocalIterator()
        while batch := list(islice(pending_feeds, _MAX_QUEUED_FEEDS)):
            list(pool.map(write_table, batch))


def _table_schema(field_list: Iterable[Row]) -> StructType:
    """Build a schema from a field list. Parquet requires unique column names, so duplicates get trailing underscores."""
    used_names, fields = {SOURCE_FILE}, []
    for field in field_list:
        name = field.field_name
        while name.lower() in used_names:
            name += "_"
        used_names.add(name.lower())
        fields.append((name, field.field_type, field.is_required))
    return declare(fields)
