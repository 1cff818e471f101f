"""Hash-based sketches for set membership and heavy-hitter detection."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bit_or, broadcast, col, lit, pmod, xxhash64

from peakpay.functions.bloom import bloom_mask
from peakpay.operators.joins import lookup_join

_BUCKETS_PER_HEAVY_KEY = 16

# Four keys per 64-bit word, each setting six bits, give a false positive rate of about 1 in 200.
_KEYS_PER_WORD = 4


def find_heavy_hitters(df: DataFrame, keys: Sequence[str], one_in: int) -> DataFrame:
    """Return keys that account for at least ``1 / one_in`` of all rows, with ``key_rows`` and ``table_rows``.

    The first pass counts rows in a fixed number of hash buckets. A heavy hitter's bucket always meets the
    threshold, and at most ``one_in`` buckets can, so the second pass counts only the keys in those buckets.
    There are no false negatives and the counts are exact.
    """
    num_buckets = _BUCKETS_PER_HEAVY_KEY * one_in
    total_rows = lit(df.count()).cast("long")
    bucketed_df = df.select(
        *keys, pmod(xxhash64(*keys), lit(num_buckets)).alias("bucket")
    )
    is_heavy = col("count") * one_in >= total_rows
    heavy_buckets = bucketed_df.groupBy("bucket").count().filter(is_heavy)
    heavy_hitters = (
        bucketed_df.join(broadcast(heavy_buckets), "bucket", "left_semi")
        .groupBy(*keys)
        .count()
        .filter(is_heavy)
    )
    return heavy_hitters.select(
        *keys, col("count").alias("key_rows"), total_rows.alias("table_rows")
    )


def build_bloom_filter(keys_df: DataFrame, key: str) -> DataFrame:
    """Build a blocked Bloom filter from a materialized table of distinct keys, using 16 bits per key.

    The filter is a DataFrame of ``word_no, bits, words``, so it never has to fit on a single machine.
    """
    num_words = keys_df.count() // _KEYS_PER_WORD + 1
    return (
        keys_df.groupBy(_word_index(key, num_words).alias("word_no"))
        .agg(bit_or(_mask(key)).alias("bits"))
        .withColumn("words", lit(num_words).cast("long"))
    )


def probe_bloom_filter(
    df: DataFrame, bloom_df: DataFrame, key: str, output_col: str
) -> DataFrame:
    """Add a boolean ``output_col`` that is true for every key in the filter, with rare false positives."""
    first_row = bloom_df.select("words").first()
    indexed_df = df.withColumn(
        "word_no", _word_index(key, first_row.words if first_row else 1)
    )
    all_bits_set = col("bits").bitwiseAND(_mask(key)).eqNullSafe(_mask(key))
    joined_df = lookup_join(
        indexed_df, bloom_df.select("word_no", "bits"), ["word_no"], "left"
    )
    return joined_df.select(*df.columns, all_bits_set.alias(output_col))


def _word_index(key: str, num_words: int) -> Column:
    return pmod(_hash(key, "word"), lit(num_words))


def _mask(key: str) -> Column:
    return bloom_mask(_hash(key, "bits"))


def _hash(key: str, salt: str) -> Column:
    """Hash the key as a string so that 32-bit and 64-bit columns give the same filter results."""
    return xxhash64(lit(salt), col(key).cast("string"))
