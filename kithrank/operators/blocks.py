"""Hash-partition accounts into blocks, so hashtag data is shuffled once per block that uses it, not once per use."""

import math
from contextlib import AbstractContextManager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, pmod, xxhash64

from kithrank.operators.skew import transform_by_skew, find_hot_keys
from kithrank.session import shuffle_partitions, temporary_settings

BLOCK_ROWS = 100_000


def in_blocks(uses: DataFrame, block_rows: int = BLOCK_ROWS) -> tuple[DataFrame, int]:
    """Return the rows with a ``block`` column, and the block count. Only accounts too large for one task span blocks."""
    num_blocks = max(math.ceil(uses.count() / block_rows), 1)

    def assign_block_by(*keys: str):
        return lambda df: df.withColumn(
            "block", pmod(xxhash64(*keys), lit(num_blocks)).cast("int")
        )

    hot_keys = find_hot_keys(uses, ["user_id"])
    return (
        transform_by_skew(
            uses,
            hot_keys,
            assign_block_by("user_id"),
            assign_block_by("user_id", "hashtag"),
        ),
        num_blocks,
    )


def partition_by_block(df: DataFrame, num_blocks: int) -> DataFrame:
    """Repartition by ``block``, using at least the session's shuffle partition count so that joins do not reshuffle."""
    return df.repartition(max(num_blocks, shuffle_partitions(df.sparkSession)), "block")


def copartitioned_joins(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily let tables from ``partition_by_block`` join on ``block`` plus other keys without a shuffle."""
    return temporary_settings(
        spark, {"spark.sql.requireAllClusterKeysForCoPartition": "false"}
    )
