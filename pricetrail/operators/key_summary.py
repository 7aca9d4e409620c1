"""A Bloom filter over the warehouse keys, stored as a table so it does not have to fit on one machine.

Each day has its own split-block filter (Putze et al., 2007). A key hashes to one block and sets one bit
in each of the block's eight 64-bit words. At 16 bits per key, the false positive rate is about 0.1%.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    expr,
    least,
    lit,
    pmod,
    xxhash64,
)

from pricetrail.schemas import DAY, KEY

_WORDS = [f"word_{index}" for index in range(8)]
_KEYS_PER_BLOCK = 32


def _assign_blocks(keys_df: DataFrame, block_counts_df: DataFrame) -> DataFrame:
    """Add each key's ``block`` index and ``bits`` hash. ``block_counts_df`` has one row per day."""
    return keys_df.join(broadcast(block_counts_df), DAY, "left").withColumns(
        {"block": pmod(xxhash64("deal_id"), col("blocks")), "bits": xxhash64(*KEY)}
    )


def _bit_mask(word_index: int) -> Column:
    return expr(f"shiftleft(1L, CAST(shiftright(bits, {6 * word_index}) & 63 AS int))")


def build_bloom_filter(stored_df: DataFrame) -> DataFrame:
    """Build the filter's blocks. Days are independent, so a load only needs to rebuild the days it writes."""
    block_counts_df = stored_df.groupBy(DAY).agg(
        ceil(count("*") / _KEYS_PER_BLOCK).alias("blocks")
    )
    word_aggs = [
        bit_or(_bit_mask(index)).alias(name) for index, name in enumerate(_WORDS)
    ]
    return (
        _assign_blocks(stored_df.select(*KEY), block_counts_df)
        .groupBy(DAY, "blocks", "block")
        .agg(*word_aggs)
    )


def probe_bloom_filter(keys_df: DataFrame, bloom_filter_df: DataFrame) -> DataFrame:
    """Flag distinct keys with ``maybe_loaded``. False is definitive; true must be verified against the warehouse."""
    assigned_df = _assign_blocks(
        keys_df, bloom_filter_df.select(DAY, "blocks").distinct()
    )
    bits_set = [
        col(name).bitwiseAND(_bit_mask(index)) != 0 for index, name in enumerate(_WORDS)
    ]
    return assigned_df.join(
        bloom_filter_df.drop("blocks"), [DAY, "block"], "left"
    ).select(*KEY, coalesce(least(*bits_set), lit(False)).alias("maybe_loaded"))
