"""Repeatable pseudo-randomness.

``rand(seed)`` depends on how rows are partitioned, so a retried task or a
different cluster size would draw different numbers. Here every draw is a
hash of (seed, purpose, row key): reruns, retries and repartitioning give the
same values, and any SQL engine with MD5 can recompute them.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

HASH_BITS = 52
_SCALE = float(2 ** HASH_BITS)


def hash_bits(seed, tag: str, *keys: Column) -> Column:
    """A 52-bit non-negative integer: the first 13 hex digits of
    md5('<seed>:<tag>:<key1>:<key2>...')."""
    text = F.concat_ws(":", F.lit(str(seed)), F.lit(tag), *[k.cast("string") for k in keys])
    return F.conv(F.substring(F.md5(text), 1, 13), 16, 10).cast("bigint")


def unit_uniform(seed, tag: str, *keys: Column) -> Column:
    """A uniform draw in [0, 1), exact in a double."""
    return hash_bits(seed, tag, *keys) / F.lit(_SCALE)
