"""Versioned tables stored as plain Parquet. Concurrent writers are not supported.

Each write is committed atomically as an immutable, numbered folder. A failed or retried write
therefore cannot corrupt a table, and previously read DataFrames remain valid.
"""

import math
import re
from collections.abc import Collection, Sequence
from dataclasses import dataclass
from functools import reduce
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, collect_set, lit, max_by, pmod, struct, xxhash64
from pyspark.sql.types import BooleanType, LongType, StructField, StructType

from peakpay.limits import BUCKET_ROWS
from peakpay.schemas import require_no_reserved_names
from peakpay.sources.folders import list_child_names, exists, has_glob_match, publish
from peakpay.sources.parquet import SNAPPY, read_folders, read_with_same_schema

_DELETED, _BUCKET = "_deleted", "bucket"
_MAX_BUCKETS = 4096


@dataclass(frozen=True)
class AppendTable:
    """An append-only table, readable by any Parquet reader as a table partitioned by ``batch``."""

    spark: SparkSession
    path: str
    schema: StructType

    def __post_init__(self):
        require_no_reserved_names(self.schema, ["batch"])

    def batches(self) -> list[int]:
        return _list_folder_numbers(self.spark, self.path, "batch")

    def next_batch(self) -> int:
        return max(self.batches(), default=-1) + 1

    def has_batch(self, number: int) -> bool:
        return exists(self.spark, self.batch_path(number))

    def batch_path(self, number: int) -> str:
        return f"{self.path}/batch={number}"

    def read(self) -> DataFrame:
        """Read all rows, with a ``batch`` column identifying the batch that added each one."""
        schema = StructType([*self.schema, StructField("batch", LongType())])
        return read_folders(self.spark, schema, [self.path] if self.batches() else [])

    def read_batch(self, number: int) -> DataFrame:
        return read_folders(self.spark, self.schema, [self.batch_path(number)])

    def append(self, df: DataFrame, number: int | None = None) -> None:
        """Append ``df`` as batch ``number`` (by default, the next batch). Do nothing if that batch exists."""
        number = self.next_batch() if number is None else number
        if not self.has_batch(number):
            with publish(self.spark, self.batch_path(number)) as folder:
                SNAPPY.writer(df.select(*self.schema.names)).save(folder)


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read table with one row per non-null key, supporting upserts and deletes.

    Each version stores only the changed rows, so small updates to a large table stay cheap. Every
    ``merge_every`` versions are also compacted into one folder, and those folders are compacted in turn with the
    same fan-in. This bounds read amplification without rewriting the first version, so storage scales with the changes.
    With multiple ``buckets``, each version is hash-partitioned by key, which lets readers prune buckets.
    """

    spark: SparkSession
    path: str
    schema: StructType
    keys: Sequence[str]
    merge_every: int = 8
    buckets: int = 1

    def __post_init__(self):
        require_no_reserved_names(self.schema, [_DELETED, _BUCKET])

    @classmethod
    def start(
        cls,
        df: DataFrame,
        path: str,
        schema: StructType,
        keys: Sequence[str],
        max_rows: int,
    ) -> Self:
        """Create a table with enough buckets for ``max_rows`` and write ``df`` as version 0."""
        num_buckets = min(max_rows // BUCKET_ROWS.of(df.sparkSession) + 1, _MAX_BUCKETS)
        table = cls(
            df.sparkSession,
            f"{path}/buckets={num_buckets}",
            schema,
            keys,
            buckets=num_buckets,
        )
        table.upsert(df)
        return table

    @classmethod
    def find(
        cls, spark: SparkSession, path: str, schema: StructType, keys: Sequence[str]
    ) -> Self | None:
        """Return the table created by :meth:`start` under ``path``, or ``None`` if it does not exist."""
        bucket_counts = _list_folder_numbers(spark, path, "buckets")
        tables = (
            cls(spark, f"{path}/buckets={buckets}", schema, keys, buckets=buckets)
            for buckets in bucket_counts
        )
        return next((table for table in tables if table.has_version(0)), None)

    def next_version(self) -> int:
        return (
            max(_list_folder_numbers(self.spark, self.path, "changes"), default=-1) + 1
        )

    def has_version(self, number: int) -> bool:
        return exists(self.spark, f"{self.path}/changes={number}")

    def bucket(self) -> Column:
        """Return an expression that hashes a row's key to its bucket ID."""
        key_cols = (col(key).cast(self.schema[key].dataType) for key in self.keys)
        return pmod(xxhash64(*key_cols), lit(self.buckets)).cast("int").alias(_BUCKET)

    def buckets_of(self, df: DataFrame) -> list[int]:
        """Return the IDs of the buckets that may contain the keys in ``df``."""
        return (
            df.agg(collect_set(self.bucket())).first()[0] if self.buckets > 1 else [0]
        )

    def changed_buckets(self, after: int) -> set[int]:
        """Return the IDs of the buckets that may have changed since version ``after``."""
        if self.buckets == 1:
            return {0}
        folders = (
            f"{self.path}/changes={version}"
            for version in range(after + 1, self.next_version())
        )
        return {
            bucket
            for folder in folders
            for bucket in _list_folder_numbers(self.spark, folder, _BUCKET)
        }

    def read(
        self, as_of: float = math.inf, buckets: Collection[int] | None = None
    ) -> DataFrame:
        """Read the snapshot at version ``as_of`` (by default, the latest), optionally limited to ``buckets``."""
        snapshot_df, *deltas = [
            self._stored(folder, buckets)
            for folder in self._live_folders(as_of) or [None]
        ]
        if deltas:
            changes_df = self._latest(deltas)
            snapshot_df = snapshot_df.join(
                changes_df, list(self.keys), "left_anti"
            ).unionByName(changes_df)
        return snapshot_df.filter(~col(_DELETED)).select(*self.schema.names)

    def upsert(
        self,
        df: DataFrame,
        *,
        delete_where: Column | None = None,
        version: int | None = None,
    ) -> DataFrame:
        """Upsert ``df``, which must have one row per key, and delete the keys of rows matching ``delete_where``.

        Return the rows as stored, including any columns outside the table's schema. An existing
        ``version`` is not rewritten, so replaying a change is idempotent.
        """
        version = self.next_version() if version is None else version
        if not self.has_version(version):
            self._write(
                f"changes={version}",
                df.withColumn(_DELETED, lit(delete_where).eqNullSafe(True)),
            )
            if (span := self._merged_span(version)) > 1:
                folders = self._live_folders(version, after=version - span)
                self._write(
                    f"merged={version}",
                    self._latest([self._stored(folder) for folder in folders]),
                )
        return read_with_same_schema(df, f"{self.path}/changes={version}").select(
            *df.columns
        )

    def _write(self, name: str, df: DataFrame) -> None:
        with publish(self.spark, f"{self.path}/{name}") as folder:
            if self.buckets == 1:
                SNAPPY.writer(df).save(folder)
            else:
                SNAPPY.writer(df.select("*", self.bucket()).repartition(_BUCKET)).save(
                    folder, partitionBy=_BUCKET
                )

    def _stored(
        self, folder: str | None, buckets: Collection[int] | None = None
    ) -> DataFrame:
        """Read a folder's rows and tombstones. Unrequested buckets are pruned before file listing."""
        if folder and buckets is not None and len(buckets) < self.buckets:
            pattern = f"{folder}/{_BUCKET}={{{','.join(map(str, buckets))}}}"
            folder = (
                pattern if buckets and has_glob_match(self.spark, pattern) else None
            )
        schema = StructType([*self.schema, StructField(_DELETED, BooleanType())])
        return read_folders(self.spark, schema, [folder] if folder else []).select(
            *schema.names
        )

    def _merged_span(self, version: int) -> int:
        """Return how many versions, up to and including ``version``, are compacted when it is written."""
        span = 1
        while version and version % (span * self.merge_every) == 0:
            span *= self.merge_every
        return span

    def _live_folders(self, as_of: float, after: int = -1) -> list[str]:
        """Return the fewest folders that cover the version range ``(after, as_of]``, oldest first."""
        compacted = set(_list_folder_numbers(self.spark, self.path, "merged"))
        folders = []
        for version in reversed(_list_folder_numbers(self.spark, self.path, "changes")):
            if after < version <= as_of:
                folders.append(
                    f"{self.path}/{'merged' if version in compacted else 'changes'}={version}"
                )
                as_of = version - (
                    self._merged_span(version) if version in compacted else 1
                )
        return folders[::-1]

    def _latest(self, deltas: Sequence[DataFrame]) -> DataFrame:
        """Return the latest change for each key, given ``deltas`` ordered oldest first."""
        if len(deltas) == 1:
            return deltas[0]
        versioned = (
            df.withColumn("_version", lit(version)) for version, df in enumerate(deltas)
        )
        latest = max_by(struct(*deltas[0].columns), "_version")
        return (
            reduce(DataFrame.unionByName, versioned)
            .groupBy(*self.keys)
            .agg(latest.alias("_last"))
            .select("_last.*")
        )


def _list_folder_numbers(spark: SparkSession, path: str, prefix: str) -> list[int]:
    matches = (
        re.fullmatch(rf"{prefix}=(\d+)", name) for name in list_child_names(spark, path)
    )
    return sorted(int(match[1]) for match in matches if match)
