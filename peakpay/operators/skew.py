"""Sample-based hot key detection and slice sizing for skewed data."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_count, ceil, col, count, grouping_id, struct

from peakpay.limits import MIN_SLICE_ROWS, get_shuffle_partitions
from peakpay.sources.scratch import materialize

#: Expected number of sampled rows per slice. A key with more sampled rows than this is hot.
SAMPLES_PER_SLICE = 32

_SLICES_PER_PARTITION = 8
_MAX_SLICES = 16_384


def sample_for_slicing(df: DataFrame) -> DataFrame | None:
    """Sample about ``SAMPLES_PER_SLICE`` rows per slice, or return None if ``df`` fits in one slice.

    A slice is a fraction of an average shuffle partition. The slice count is capped at ``_MAX_SLICES``
    regardless of table size, which bounds the sample size, the number of hot keys and the size of the
    related broadcasts.
    """
    spark = df.sparkSession
    total_rows = df.count()
    num_slices = min(_SLICES_PER_PARTITION * get_shuffle_partitions(spark), _MAX_SLICES)
    rows_per_slice = max(
        total_rows / num_slices, MIN_SLICE_ROWS.of(spark), SAMPLES_PER_SLICE
    )
    return (
        df.sample(SAMPLES_PER_SLICE / rows_per_slice, seed=0)
        if total_rows > rows_per_slice
        else None
    )


def find_hot_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame | None:
    """Return each hot ``key`` as a struct with the number of ``slices`` it spans, or None if there are none.

    The result is materialized so that every consumer sees the same sample.
    """
    sample_df = sample_for_slicing(df.select(*keys))
    if sample_df is None:
        return None
    num_slices = ceil(col("count") / SAMPLES_PER_SLICE).alias("slices")
    hot_df = (
        sample_df.groupBy(*keys)
        .count()
        .select(struct(*keys).alias("key"), num_slices)
        .filter(col("slices") > 1)
    )
    materialized_df = materialize(hot_df, "hot-keys")
    return None if materialized_df.isEmpty() else materialized_df


def find_hot_prefixes(df: DataFrame, keys: Sequence[str]) -> DataFrame | None:
    """Like :func:`find_hot_keys`, for all prefixes of ``keys``. Each prefix is the first ``length`` fields of ``key``."""
    sample_df = sample_for_slicing(df.select(*keys))
    if sample_df is None:
        return None
    counts_df = sample_df.rollup(*keys).agg(
        count("*").alias("_rows"), bit_count(grouping_id()).alias("_left_out")
    )
    hot_df = counts_df.filter(
        (col("_rows") > SAMPLES_PER_SLICE) & (col("_left_out") < len(keys))
    )
    prefix_length = (len(keys) - col("_left_out")).alias("length")
    materialized_df = materialize(
        hot_df.select(struct(*keys).alias("key"), prefix_length), "hot-prefixes"
    )
    return None if materialized_df.isEmpty() else materialized_df
