"""Bloom filter prefiltering for joins, which drops most non-matching rows before the shuffle."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bit_or, broadcast, col, expr

from kithrank.sources.scratch import materialize

# The filter has at most 2 ** _ROW_BITS rows, each a 64-bit block, regardless of the number of keys.
_ROW_BITS = 20


def sieved(rows: DataFrame, wanted: DataFrame, *keys: str) -> DataFrame:
    """Keep all rows whose keys are in ``wanted``, with a false positive rate of about 1% at five million keys.

    Uses a blocked Bloom filter. Its size is bounded, so it is always broadcast and ``rows`` is not
    shuffled. The keys must have the same types on both sides.
    """
    bloom_filter, join_condition = _build_bloom_filter(wanted, keys)
    return rows.join(broadcast(bloom_filter), join_condition, "left_semi")


def split_by_bloom_filter(
    rows: DataFrame, wanted: DataFrame, *keys: str
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into possible matches, as in ``sieved``, and rows whose keys are definitely not in ``wanted``."""
    bloom_filter, join_condition = _build_bloom_filter(wanted, keys)
    broadcast_filter = broadcast(materialize(bloom_filter))
    return rows.join(broadcast_filter, join_condition, "left_semi"), rows.join(
        broadcast_filter, join_condition, "left_anti"
    )


def _build_bloom_filter(
    wanted: DataFrame, keys: tuple[str, ...]
) -> tuple[DataFrame, Column]:
    hash_sql = f"xxhash64({', '.join(keys)})"
    block_index = expr(f"shiftrightunsigned({hash_sql}, {64 - _ROW_BITS})")
    bit_mask = expr(
        " | ".join(
            f"shiftleft(1L, int(shiftright({hash_sql}, {shift}) & 63))"
            for shift in (0, 6, 12)
        )
    )
    bloom_filter = wanted.groupBy(block_index.alias("_row")).agg(
        bit_or(bit_mask).alias("_bits")
    )
    has_all_bits = bit_mask.bitwiseAND(col("_bits")) == bit_mask
    return bloom_filter, (block_index == col("_row")) & has_all_bits
