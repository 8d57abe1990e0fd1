"""Tests for the number of state store partitions used by a replay."""

from kithrank.session import temporary_settings
from kithrank.streaming import replay


def test_state_partitions_grow_in_size_before_exceeding_core_count(spark):
    num_cores = spark.sparkContext.defaultParallelism
    with temporary_settings(spark, {"spark.sql.shuffle.partitions": 600}):
        assert replay._state_partitions(spark, 10) == 4
        assert replay._state_partitions(spark, 50_000 * num_cores) == max(num_cores, 4)
        assert replay._state_partitions(spark, 30_000_000) == max(num_cores, 30)
        assert replay._state_partitions(spark, 10**10) == 600
