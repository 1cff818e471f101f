"""Split a corpus into size-bounded shards using extendible hashing (Fagin et al., 1979).

A row's address is the hash of its key, and a bucket contains all addresses with a given bit prefix. A bucket is split
on the next bit only if it exceeds the byte limit. This keeps the shard count as low as the limit allows. As the
corpus grows, each shard either keeps its prefix or splits, so rows never move between unrelated shards.

A bucket ID is its prefix with a leading 1 bit: the root is 1, and bucket ``n`` splits into ``2n`` and ``2n + 1``.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    lit,
    monotonically_increasing_id,
    octet_length,
    shiftright,
    shiftrightunsigned,
    struct,
    substr,
    when,
    xxhash64,
)

from peakpay.operators.joins import lookup_join
from peakpay.sources.folders import publish
from peakpay.sources.parquet import Encoding, write_parquet
from peakpay.sources.scratch import (
    MaterializedResult,
    materialize,
    materialize_with_metrics,
)

_ADDRESS_BITS = 62
#: Extra bits per directory level beyond what uniform buckets would need, so one level is almost always enough.
_SPARE_BITS = 4
#: Number of low-order address bits to salt when rows with the same key overflow a shard.
_SALT_BITS = 32


@dataclass(frozen=True)
class ShardSettings:
    #: Maximum text size per shard, in UTF-8 bytes.
    max_bytes: int = 16 * 1024 * 1024
    #: Columns hashed to form the shard key.
    keys: Sequence[str] = ("doc_id",)
    seed: int = 0

    def __post_init__(self):
        if self.max_bytes < 1:
            raise ValueError(f"The byte limit must be positive, not {self.max_bytes}")


@dataclass(frozen=True)
class ShardedCorpus:
    """Reader for :func:`write_shards` output: one ``shards/shard_id=<n>`` partition per shard, and a ``manifest``."""

    spark: SparkSession
    path: str

    def manifest(self) -> DataFrame:
        """Return each shard's ``shard_id``, binary hash ``prefix``, ``n_docs``, ``n_bytes`` and ``oversized`` flag."""
        return self.spark.read.parquet(f"{self.path}/manifest")

    def rows(self) -> DataFrame:
        """Return each row as a ``document`` struct with its ``shard_id``. Filters on ``shard_id`` prune partitions."""
        schema = self.spark.read.parquet(f"{self.path}/layout").schema
        return self.spark.read.schema(schema).parquet(f"{self.path}/shards")


def assign_shards(
    documents: DataFrame, settings: ShardSettings = ShardSettings()
) -> DataFrame:
    """Return each row's ``doc_id``, text ``n_bytes`` (0 if null), ``shard_id``, ``shard_bytes`` and ``oversized``.

    Rows with equal keys, including null keys, share a shard if they fit in one. Otherwise they are salted across
    adjacent shards, which also applies to duplicate rows and is not deterministic across runs. A shard is
    ``oversized`` only when it consists of a single text that exceeds the limit.
    """
    assigned_df, _ = _compute_shard_layout(documents, settings)
    shard_bytes = col("shard.n_bytes").alias("shard_bytes")
    return assigned_df.select(
        "document.doc_id", "n_bytes", "shard.shard_id", shard_bytes, "shard.oversized"
    )


def write_shards(
    documents: DataFrame, output_path: str, settings: ShardSettings = ShardSettings()
) -> ShardedCorpus:
    """Shard the documents as in :func:`assign_shards` and write them atomically to a new directory.

    The text is shuffled once.
    """
    spark = documents.sparkSession
    with publish(spark, output_path) as folder:
        assigned_df, shards_df = _compute_shard_layout(documents, settings)
        df = assigned_df.select("document", "shard.shard_id")
        write_parquet(
            df.hint("rebalance", "shard_id"),
            f"{folder}/shards",
            Encoding("zstd"),
            ["shard_id"],
        )
        write_parquet(df.limit(0), f"{folder}/layout")
        write_parquet(shards_df, f"{folder}/manifest")
    return ShardedCorpus(spark, output_path)


def _compute_shard_layout(
    documents: DataFrame, settings: ShardSettings
) -> tuple[DataFrame, DataFrame]:
    """Return each ``document`` with its assigned ``shard``, and a DataFrame of all shards."""
    key_hash = shiftrightunsigned(
        xxhash64(lit(settings.seed), *settings.keys), 64 - _ADDRESS_BITS
    )
    df = documents.select(
        struct("*").alias("document"),
        (key_hash + 2**_ADDRESS_BITS).alias("address"),
        coalesce(octet_length("text"), lit(0)).cast("long").alias("n_bytes"),
    )
    levels = _build_directory(df.drop("document"), settings.max_bytes)
    while any(slots.totals["crowded"] for slots in levels.values()):
        df = _salt_addresses(_with_shards(df, levels))
        levels = _build_directory(df.drop("document"), settings.max_bytes)
    shards_df = (
        reduce(DataFrame.union, (slots.rows for slots in levels.values()))
        .select("shard.*")
        .distinct()
    )
    return _with_shards(df, levels), shards_df


def _with_shards(df: DataFrame, levels: dict[int, MaterializedResult]) -> DataFrame:
    columns = df.columns
    for depth, slots in levels.items():
        slots = slots.bounding(slots.rows.withColumnRenamed("shard", f"shard_{depth}"))
        df = lookup_join(
            df.withColumn("slot", _bucket_at(depth)), slots, ["slot"], "left"
        )
    return df.select(
        *columns, coalesce(*(f"shard_{depth}" for depth in levels)).alias("shard")
    )


def _salt_addresses(df: DataFrame) -> DataFrame:
    """Salt colliding addresses in overflowing shards. Materialize those rows to keep the salt stable across reads."""
    salt = shiftrightunsigned(
        xxhash64("address", monotonically_increasing_id()), 64 - _SALT_BITS
    )
    salted_df = df.filter(_has_collision_overflow()).withColumn(
        "address", col("address").bitwiseXOR(salt)
    )
    return (
        df.filter(~_has_collision_overflow())
        .drop("shard")
        .unionByName(materialize(salted_df.drop("shard"), "salted"))
    )


def _build_directory(
    addresses: DataFrame, max_bytes: int
) -> dict[int, MaterializedResult]:
    """Return the directory levels keyed by bit depth. Each level maps an occupied ``slot`` to its ``shard``.

    A flat directory would double in size for every prefix bit shared by any two large rows. To avoid this, only
    slots that still overflow get another level.
    """
    materialized = materialize_with_metrics(
        addresses, "addresses", n_bytes=F.sum("n_bytes")
    )
    addresses = materialized.rows
    max_slot_bytes = materialized.totals["n_bytes"] or 0
    levels = {}
    depth = 0
    needs_split = ~_is_leaf_bucket(max_bytes)
    while max_slot_bytes is not None:
        bits = min(
            math.ceil(math.log2(max(max_slot_bytes / max_bytes, 1))) + _SPARE_BITS,
            _ADDRESS_BITS - depth,
        )
        depth += bits
        addresses = addresses.withColumn("slot", _bucket_at(depth))
        slots = addresses.groupBy("slot").agg(
            count("*").alias("n_docs"),
            F.sum("n_bytes").alias("n_bytes"),
            F.min("address").alias("first"),
            F.max("address").alias("last"),
        )
        slots = materialize_with_metrics(
            slots,
            "slots",
            fullest=F.max(when(needs_split, col("n_bytes"))),
            differing=F.max(when(needs_split, col("first").bitwiseXOR(col("last")))),
        )
        levels[depth] = materialize_with_metrics(
            _map_slots_to_buckets(slots.rows, bits, max_bytes),
            "directory",
            crowded=F.max(_has_collision_overflow()),
        )
        if (max_slot_bytes := slots.totals["fullest"]) is not None:
            # Skip common prefix bits, since they would not split any slot.
            depth = _ADDRESS_BITS - slots.totals["differing"].bit_length()
            overflow_slots = slots.bounding(
                slots.rows.filter(needs_split).select("slot")
            )
            addresses = materialize(
                lookup_join(addresses, overflow_slots, ["slot"], "left_semi"),
                "addresses",
            )
    return levels


def _map_slots_to_buckets(slots: DataFrame, bits: int, max_bytes: int) -> DataFrame:
    """Map each slot to its largest unsplit bucket at most ``bits`` levels up, if one exists."""
    ancestors = array(*(shiftright("slot", shift) for shift in range(bits + 1)))
    ancestors_df = slots.withColumn("shard_id", explode(ancestors))
    buckets_df = ancestors_df.groupBy("shard_id").agg(
        F.sum("n_docs").alias("n_docs"),
        F.sum("n_bytes").alias("n_bytes"),
        F.min("first").alias("first"),
        F.max("last").alias("last"),
    )
    prefix = substr(F.bin("shard_id"), lit(2))
    is_oversized = col("n_bytes") > max_bytes
    shard = struct(
        "shard_id",
        prefix.alias("prefix"),
        "n_docs",
        "n_bytes",
        is_oversized.alias("oversized"),
    )
    leaves = materialize_with_metrics(
        buckets_df.filter(_is_leaf_bucket(max_bytes)).select(
            "shard_id", shard.alias("shard")
        ),
        "buckets",
    )
    matched_df = lookup_join(
        ancestors_df.select("slot", "shard_id"), leaves, ["shard_id"]
    )
    return matched_df.groupBy("slot").agg(F.min("shard").alias("shard"))


def _is_leaf_bucket(max_bytes: int) -> Column:
    """Check whether a bucket is within the byte limit, or has a single address and cannot be split."""
    return (col("n_bytes") <= max_bytes) | (col("first") == col("last"))


def _has_collision_overflow() -> Column:
    """Check whether multiple rows with the same address overflow their ``shard``."""
    return col("shard.oversized") & (col("shard.n_docs") > 1)


def _bucket_at(depth: int) -> Column:
    return shiftright("address", _ADDRESS_BITS - depth)
