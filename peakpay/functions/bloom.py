"""Key bitmasks for a blocked Bloom filter."""

from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import call_function, lit, pmod, shiftrightunsigned

_BITS_PER_KEY = 6
_BIT_INDEX_WIDTH = 6


def bloom_mask(key_hash: Column) -> Column:
    """Return a 64-bit mask whose set bits are derived from a key's 64-bit hash."""
    chunks = (
        shiftrightunsigned(key_hash, _BIT_INDEX_WIDTH * i) for i in range(_BITS_PER_KEY)
    )
    one = lit(1).cast("long")
    bits = (
        call_function("shiftleft", one, pmod(chunk, lit(64)).cast("int"))
        for chunk in chunks
    )
    return reduce(lambda mask, bit: mask.bitwiseOR(bit), bits)
