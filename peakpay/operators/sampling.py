"""Deterministic sampling by key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, shiftrightunsigned, xxhash64

_SAMPLE_HASH_BITS = 53


def sample_keys(
    df: DataFrame, keys: Sequence[str], share: float, seed: int = 0
) -> DataFrame:
    """Sample each key with probability ``share`` and keep all of its rows.

    Selection is based on a hash of the key and the seed, so it needs no shuffle and does not depend on
    row order, partitioning or which other keys are present.
    """
    if not 0 <= share <= 1:
        raise ValueError(f"The share must lie between 0 and 1, not {share}")
    key_hash = shiftrightunsigned(xxhash64(lit(seed), *keys), 64 - _SAMPLE_HASH_BITS)
    return df.filter(key_hash < int(share * 2**_SAMPLE_HASH_BITS))
