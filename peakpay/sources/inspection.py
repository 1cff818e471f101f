"""Source file inspection using byte-range reads, which Spark's readers do not support."""

from collections.abc import Callable, Iterable, Iterator
from functools import partial
from string import punctuation
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import SparkSession

from peakpay.sources.folders import read_bytes

#: Callback that takes a file's URI, its size and a ``read(offset, length)`` function. Returns a finding or None.
Inspector = Callable[[str, int, Callable[[int, int], bytes]], str | None]


def resolve_uri(uri: str) -> tuple[FileSystem, str]:
    """Resolve a URI to an Arrow file system and path. Unlike Hadoop, Arrow accepts only ASCII URIs."""
    return FileSystem.from_uri(
        quote(uri, safe=punctuation).replace("s3a://", "s3://", 1)
    )


def inspect_files(
    spark: SparkSession, path: str, inspector: Inspector, **options: bool
) -> dict[str, str]:
    """Run ``inspector`` on each file that a reader with ``options`` would list, and return the findings by URI.

    Files are inspected on the executors, and only the findings are collected. Files that Arrow cannot open
    fall back to a Hadoop read on the driver.
    """

    def inspect_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            findings, opened = [], []
            for uri, size in zip(*batch.to_pydict().values(), strict=True):
                try:
                    file_system, file_path = resolve_uri(uri)
                    file = file_system.open_input_file(file_path)
                except (OSError, pa.ArrowException):
                    findings.append(None)
                    opened.append(False)
                    continue
                with file:
                    findings.append(
                        inspector(
                            uri,
                            size,
                            lambda pos, length, file=file: file.read_at(length, pos),
                        )
                    )
                    opened.append(True)
            yield batch.append_column(
                "finding", pa.array(findings, pa.string())
            ).append_column("opened", opened)

    files_df = (
        spark.read.format("binaryFile")
        .load(path, **options)
        .selectExpr("_metadata.file_path AS uri", "length")
    )
    inspected_df = files_df.coalesce(spark.sparkContext.defaultParallelism).mapInArrow(
        inspect_batches, "uri string, length long, finding string, opened boolean"
    )
    findings = {
        uri: (
            finding if opened else inspector(uri, size, partial(read_bytes, spark, uri))
        )
        for uri, size, finding, opened in inspected_df.filter(
            "finding IS NOT NULL OR NOT opened"
        ).collect()
    }
    return {uri: finding for uri, finding in findings.items() if finding is not None}
