"""Scratch storage in the cluster's shared checkpoint directory, where data survives executor loss."""

import tempfile
from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager, ExitStack, contextmanager
from dataclasses import dataclass, replace
from functools import cache
from itertools import count
from typing import Any, Self
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, octet_length
from pyspark.sql.types import BooleanType, NumericType, StructType

from peakpay.session import overridden
from peakpay.sources.folders import temporary_child
from peakpay.sources.parquet import write_parquet

_CHECKPOINT_SETTING = "spark.checkpoint.dir"
_SCOPE_SETTING = "spark.peakpay.scratchScope"
_WORD_BYTES = 8


@dataclass(frozen=True)
class MaterializedResult:
    """A materialized DataFrame and its metrics, collected during the write to avoid an extra Spark job."""

    rows: DataFrame
    count: int
    #: Estimated in-memory size in bytes, from :func:`estimate_row_bytes`.
    size: int
    totals: dict[str, Any]

    def bounding(self, rows: DataFrame) -> Self:
        """Reuse these metrics as upper bounds for ``rows``, which must be no larger (e.g. a subset or aggregate)."""
        return replace(self, rows=rows)


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique, unused scratch path."""
    return f"{_scratch_root(spark)}/{label}-{uuid4().hex}"


def temporary_scratch(spark: SparkSession, label: str) -> AbstractContextManager[str]:
    """Return a context manager that yields a unique scratch path and deletes it on exit."""
    return temporary_child(spark, _scratch_root(spark), label)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Redirect the session's scratch data to a temporary directory that is deleted on exit.

    Lazy DataFrames read from scratch data, so write or collect them inside the block. Outside any scope,
    scratch data is retained in a per-application directory, like Spark's own checkpoints.
    """
    with temporary_scratch(spark, "scope") as scope_dir, overridden(
        spark, {_SCOPE_SETTING: scope_dir}
    ):
        yield


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Write ``rows`` to scratch storage and return a DataFrame that reads the stored copy.

    This truncates the lineage, and downstream steps get column pruning and row counts from the Parquet footers.
    """
    return write_parquet(rows, new_scratch_path(rows.sparkSession, label))


def materialize_with_metrics(
    rows: DataFrame, label: str, **metrics: Column
) -> MaterializedResult:
    """Run :func:`materialize`, collecting the row count, estimated size and named aggregates during the write."""
    return write_with_metrics(
        rows, lambda observed_df: materialize(observed_df, label), **metrics
    )


def write_with_metrics(
    rows: DataFrame, write: Callable[[DataFrame], DataFrame], **metrics: Column
) -> MaterializedResult:
    """Write ``rows`` with a custom function, collecting the same metrics as :func:`materialize_with_metrics`.

    ``write`` must write its input once and return a DataFrame that reads the stored copy.
    """
    observation = Observation()
    aggregates = {
        "_count": F.count("*"),
        "_size": F.sum(estimate_row_bytes(rows.schema)),
        **metrics,
    }
    stored_df = write(
        rows.observe(
            observation, *(expr.alias(name) for name, expr in aggregates.items())
        )
    )
    metric_values = dict(observation.get)
    return MaterializedResult(
        stored_df,
        metric_values.pop("_count"),
        metric_values.pop("_size") or 0,
        metric_values,
    )


def estimate_row_bytes(schema: StructType) -> Column:
    """Estimate a row's in-memory size: a word per column, a word of overhead and variable-width values as text."""
    size = lit(_WORD_BYTES * (1 + len(schema))).cast("long")
    for field in schema:
        if not isinstance(field.dataType, (NumericType, BooleanType)):
            size += coalesce(octet_length(col(field.name).cast("string")), lit(0))
    return size


@contextmanager
def rolling_checkpoint(
    spark: SparkSession, label: str
) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a :func:`materialize` variant for loops that deletes each checkpoint once the next is written."""
    with ExitStack() as cleanup_stack:

        def checkpoint(rows: DataFrame) -> DataFrame:
            with cleanup_stack.pop_all():
                return write_parquet(
                    rows, cleanup_stack.enter_context(temporary_scratch(spark, label))
                )

        yield checkpoint


@contextmanager
def rolling_cache(
    spark: SparkSession, label: str, period: int
) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function that checkpoints every ``period`` iterations and caches the results in between.

    Use this instead of :func:`rolling_checkpoint` for loops with many cheap iterations.
    """
    with rolling_checkpoint(spark, label) as checkpoint, ExitStack() as unpersist_stack:
        iteration_counter = count(1)

        def cache_or_checkpoint(rows: DataFrame) -> DataFrame:
            if next(iteration_counter) % period:
                unpersist_stack.callback(rows.unpersist)
                return rows.persist()
            with unpersist_stack.pop_all():
                return checkpoint(rows)

        yield cache_or_checkpoint


def _scratch_root(spark: SparkSession) -> str:
    if scope_dir := spark.conf.get(_SCOPE_SETTING, None):
        return scope_dir
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(_CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if not checkpoint_dir:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"Set {_CHECKPOINT_SETTING} to a folder that every executor can reach"
            )
        checkpoint_dir = _local_scratch_dir()
    return f"{checkpoint_dir.rstrip('/')}/peakpay-{sc.applicationId}"


@cache
def _local_scratch_dir() -> str:
    return tempfile.mkdtemp(prefix="peakpay-")
