"""Longest-prefix matching on composite keys, with one shuffle and one sort for all prefix lengths.

Rows that share a key prefix are co-located in one task, which can also compare their longer prefixes.
A prefix that is hot in a sample of the reference table is already known to exist there, so it needs no
comparison and its rows are partitioned by the next longer prefix. Results are exact regardless of the sample.
"""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, greatest, lit, struct, when

from peakpay.operators.joins import SaltedRows, bloom_prefilter
from peakpay.operators.skew import find_hot_prefixes

_SALT = "_part"


def with_match_depth(
    df: DataFrame, reference_df: DataFrame, levels: Sequence[Sequence[str]]
) -> DataFrame:
    """Add ``depth``: the number of leading column ``levels`` a row shares with its best match in ``reference_df``.

    These columns must have the same types on both sides and no nulls in ``df``. Each row is returned once, even
    if reference keys are duplicated. Both sides are sampled first, so they should be materialized or cheap to compute.
    """
    prefixes = list(accumulate(map(list, levels)))
    hot_df = find_hot_prefixes(reference_df, prefixes[-1])
    join_keys = [*prefixes[0], _SALT]
    probe_df = _salt_hot_keys(df, prefixes, hot_df)
    lookup_df = (
        _salt_hot_keys(reference_df.select(*prefixes[-1]), prefixes, hot_df)
        .filter(col("depth") < len(prefixes))
        .drop("depth")
    )
    union_df, partition_cols = SaltedRows(probe_df, join_keys).pool(
        bloom_prefilter(lookup_df, probe_df, join_keys)
    )

    is_reference = col("depth").isNull()
    # Process the longest prefix first so that the shorter ones can reuse its sort order.
    for depth, prefix in reversed(list(enumerate(prefixes, 1))):
        has_match = F.max(is_reference).over(
            Window.partitionBy(*partition_cols, *prefix[len(prefixes[0]) :])
        )
        union_df = union_df.withColumn(
            "depth", when(~is_reference, greatest("depth", when(has_match, depth)))
        )
    return union_df.filter(~is_reference).select(*df.columns, "depth")


def _salt_hot_keys(
    df: DataFrame, prefixes: Sequence[Sequence[str]], hot_df: DataFrame | None
) -> DataFrame:
    """Add the ``depth`` of each row's longest hot prefix, and a salt that subpartitions that prefix."""
    df = df.withColumns({"depth": lit(0), _SALT: lit(0)})
    if hot_df is None:
        return df
    for depth, (prefix, next_prefix) in enumerate(
        zip(prefixes, [*prefixes[1:], prefixes[-1]], strict=True), 1
    ):
        hot_key = struct(*(col("key")[name].alias(name) for name in prefix)).alias(
            "_hot_key"
        )
        level_hot_df = broadcast(
            hot_df.filter(col("length") == len(prefix)).select(hot_key)
        )
        is_cold = col("_hot_key").isNull()
        df = (
            df.join(level_hot_df, struct(*prefix) == col("_hot_key"), "left")
            .withColumn("depth", when(is_cold, col("depth")).otherwise(depth))
            .withColumn(
                _SALT, when(is_cold, col(_SALT)).otherwise(F.hash(*next_prefix))
            )
            .drop("_hot_key")
        )
    return df
