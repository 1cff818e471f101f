"""Skew-aware joins to a lookup table with one row per join key.

The joins return each left row at most once, so ``how`` must be ``inner``, ``left``, ``left_semi`` or
``left_anti``. They scan an input for statistics before joining, so it should be materialized or cheap to compute.
"""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    bit_or,
    bitwise_not,
    broadcast,
    coalesce,
    col,
    explode,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    struct,
    xxhash64,
)

from peakpay.functions.bloom import bloom_mask
from peakpay.limits import BROADCAST_BYTES
from peakpay.operators.skew import find_hot_keys
from peakpay.session import overridden
from peakpay.sources.scratch import MaterializedResult, estimate_row_bytes

_SALT, _SALTS = "_salt", "_salts"

#: Size of one Bloom filter row (a word and its index), according to :func:`estimate_row_bytes`.
_FILTER_ROW_BYTES = 24
#: At this many keys per word, the filter's false positive rate reaches 50%.
_MAX_KEYS_PER_WORD = 24


def lookup_join(
    rows: DataFrame,
    lookup: DataFrame | MaterializedResult,
    on: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Use a broadcast join if ``lookup`` fits the broadcast limit, otherwise fall back to :func:`salted_join`."""
    is_known_to_fit = isinstance(
        lookup, MaterializedResult
    ) and lookup.size <= BROADCAST_BYTES.of(rows.sparkSession)
    lookup = lookup.rows if isinstance(lookup, MaterializedResult) else lookup
    if is_known_to_fit or _fits_broadcast(lookup):
        return rows.join(broadcast(lookup), list(on), how)
    return salted_join(rows, lookup, on, how)


def bloom_prefilter(
    rows: DataFrame, keys_df: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Drop rows that cannot match in a later join to ``keys_df``, without shuffling them.

    Only a Bloom filter of the join keys is broadcast, so false positives remain for the join to drop. The filter
    is capped at the broadcast limit. Its false positive rate grows with the key count, and it is skipped above 50%.
    """
    hashes = keys_df.select(
        xxhash64(*(col(key).try_cast(rows.schema[key].dataType) for key in on)).alias(
            "_hash"
        )
    )
    num_words = BROADCAST_BYTES.of(rows.sparkSession) // _FILTER_ROW_BYTES
    if (
        hashes.agg(approx_count_distinct("_hash")).first()[0]
        >= _MAX_KEYS_PER_WORD * num_words
    ):
        return rows
    word_index = pmod(xxhash64("_hash"), lit(num_words))
    mask = bloom_mask(col("_hash"))
    bloom_df = hashes.groupBy(word_index.alias("_word_no")).agg(
        bitwise_not(bit_or(mask)).alias("_unset")
    )
    may_match = (word_index == col("_word_no")) & (mask.bitwiseAND(col("_unset")) == 0)
    return (
        rows.withColumn("_hash", xxhash64(*on))
        .join(broadcast(bloom_df), may_match, "left_semi")
        .drop("_hash")
    )


def salted_join(
    rows: DataFrame, lookup: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Run a shuffle join, salting each hot key of ``rows`` to spread it across several tasks."""
    return SaltedRows(rows, on).join(lookup, how)


class SaltedRows:
    """The left side of a salted join, reusable across multiple joins."""

    def __init__(self, rows: DataFrame, on: Sequence[str]):
        self._on = list(on)
        self._hot_keys = find_hot_keys(rows, on)
        self._rows, self._keys = rows, self._on
        if self._hot_keys is not None:
            # The partition ID spreads exact duplicates and, unlike a random number, is stable across task retries.
            salt_hash = (
                F.hash(*_hashable_columns(rows)).cast("long") + spark_partition_id()
            )
            self._rows = (
                self._with_salts(rows)
                .withColumn(_SALT, pmod(salt_hash, _SALTS))
                .drop(_SALTS)
            )
            self._keys = [*on, _SALT]

    def join(self, lookup: DataFrame, how: str = "inner") -> DataFrame:
        """Join to ``lookup``, replicating only its hot-key rows, once per salt."""
        return self._rows.join(self._once_per_salt(lookup), self._keys, how).drop(_SALT)

    def pool(self, other: DataFrame) -> tuple[DataFrame, list[str]]:
        """Return the union with ``other``, repartitioned by the salted join key, and the partitioning columns.

        No join is performed, so ``other`` may have several rows per key.
        """
        union_df = self._rows.unionByName(
            self._once_per_salt(other), allowMissingColumns=True
        )
        return union_df.repartition(*self._keys), self._keys

    @contextmanager
    def pinned(self) -> Iterator[Self]:
        """Repartition, sort and cache the rows once, so that joins within the block shuffle only the right side.

        AQE is disabled within the block: it would run a job for every stage and could undo the partitioning.
        Cached partitions lost with an executor are recomputed from the materialized input.
        """
        original_df = self._rows
        conf_overrides = {
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
        with overridden(original_df.sparkSession, conf_overrides):
            self._rows = (
                original_df.repartition(*self._keys)
                .sortWithinPartitions(*self._keys)
                .persist()
            )
            try:
                yield self
            finally:
                self._rows.unpersist()
                self._rows = original_df

    def _once_per_salt(self, df: DataFrame) -> DataFrame:
        if self._hot_keys is None:
            return df
        salts = explode(sequence(lit(0), col(_SALTS) - 1))
        return self._with_salts(df).withColumn(_SALT, salts).drop(_SALTS)

    def _with_salts(self, df: DataFrame) -> DataFrame:
        """Add each key's salt count. Keys are compared as structs so that null keys can also be salted."""
        hot_keys_df = broadcast(self._hot_keys.toDF("_hot_key", _SALTS))
        joined_df = df.join(
            hot_keys_df, struct(*self._on) == col("_hot_key"), "left"
        ).drop("_hot_key")
        return joined_df.withColumn(_SALTS, coalesce(_SALTS, lit(1)))


def _hashable_columns(rows: DataFrame) -> list[str]:
    return [
        name
        for name, data_type in rows.dtypes
        if "map<" not in data_type and "variant" not in data_type
    ]


def _fits_broadcast(df: DataFrame) -> bool:
    return (
        df.agg(F.sum(estimate_row_bytes(df.schema))).first()[0] or 0
    ) <= BROADCAST_BYTES.of(df.sparkSession)
