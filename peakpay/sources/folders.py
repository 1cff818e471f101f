"""Directory utilities and atomic publishing for Hadoop-compatible file systems."""

from collections.abc import Iterator
from contextlib import closing, contextmanager
from urllib.parse import unquote
from uuid import uuid4

from pyspark.sql import SparkSession


def exists(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = _resolve_path(spark, path)
    return file_system.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = _resolve_path(spark, path)
    return file_system.isFile(hadoop_path)


def is_complete(spark: SparkSession, path: str) -> bool:
    """Return whether a directory has the ``_SUCCESS`` marker of a completed write."""
    return exists(spark, f"{path}/_SUCCESS")


def require_absent(spark: SparkSession, *paths: str) -> None:
    """Raise ``FileExistsError`` if any path exists, so that a job fails before doing any work."""
    for path in paths:
        if exists(spark, path):
            raise FileExistsError(f"Target already exists: {path}")


def list_child_names(spark: SparkSession, path: str) -> list[str]:
    """Return the entry names in a directory, or an empty list if it does not exist."""
    file_system, hadoop_path = _resolve_path(spark, path)
    if not file_system.exists(hadoop_path):
        return []
    return [
        status.getPath().getName() for status in file_system.listStatus(hadoop_path)
    ]


def has_glob_match(spark: SparkSession, pattern: str) -> bool:
    file_system, hadoop_path = _resolve_path(spark, pattern)
    return bool(file_system.globStatus(hadoop_path))


def read_bytes(spark: SparkSession, uri: str, offset: int, length: int) -> bytes:
    """Read up to ``length`` bytes, starting at ``offset``, from the file at a percent-encoded URI."""
    file_system, hadoop_path = _resolve_path(spark, unquote(uri))
    with closing(file_system.open(hadoop_path)) as stream:
        stream.seek(offset)
        return bytes(stream.readNBytes(length))


@contextmanager
def temporary_child(spark: SparkSession, parent: str, label: str) -> Iterator[str]:
    """Yield a unique temporary path under ``parent`` and delete it recursively on exit."""
    path = f"{parent}/{label}-{uuid4().hex}"
    try:
        yield path
    finally:
        file_system, hadoop_path = _resolve_path(spark, path)
        file_system.delete(hadoop_path, True)


@contextmanager
def publish(
    spark: SparkSession, target: str, *, replace: bool = False
) -> Iterator[str]:
    """Yield a hidden staging directory, then rename it to ``target`` so readers never see partial output.

    An existing target raises ``FileExistsError``. With ``replace``, it is instead archived intact in a sibling
    ``_replaced`` directory. A killed process leaves the staging directory behind, but readers ignore it.
    """
    if not replace:
        require_absent(spark, target)
    file_system, hadoop_path = _resolve_path(spark, target)
    parent = hadoop_path.getParent().toString()
    name = hadoop_path.getName()
    with temporary_child(spark, parent, "_staging") as staging_dir:
        yield f"{staging_dir}/output"
        if replace and file_system.exists(hadoop_path):
            _rename(spark, target, f"{parent}/_replaced/{uuid4().hex}/{name}")
        _rename(spark, f"{staging_dir}/output", target)


def _rename(spark: SparkSession, source: str, target: str) -> None:
    require_absent(spark, target)
    file_system, destination = _resolve_path(spark, target)
    file_system.mkdirs(destination.getParent())
    if not file_system.rename(_resolve_path(spark, source)[1], destination):
        raise OSError(f"Could not rename {source} to {target}")


def _resolve_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and fully qualified ``Path``. PySpark has no public API for these."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    file_system = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
    return file_system, file_system.makeQualified(hadoop_path)
