"""Deterministic, bounded-size sampling for model training."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, pmod, xxhash64

_HASH_RANGE = 1 << 53


def bounded_sample(df: DataFrame, key: str, limit: int) -> DataFrame:
    """Return up to ``limit`` rows with the lowest ``key`` hashes, in hash order, regardless of partitioning.

    Each task first filters on a hash threshold, so the final sort handles only about twice ``limit`` rows.
    """
    key_hash = pmod(xxhash64(key), lit(_HASH_RANGE))
    fraction = (2 * limit + 100) / max(df.count(), 1)
    return (
        df.filter(key_hash < fraction * _HASH_RANGE)
        .orderBy(key_hash, *df.columns)
        .limit(limit)
    )
