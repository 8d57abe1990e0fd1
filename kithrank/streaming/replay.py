"""Replay stored tables through a streaming job, for backfills and dry runs."""

import math
from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, percentile_approx, size

from kithrank.session import shuffle_partitions, temporary_settings
from kithrank.sources.scratch import scratch_folder, scratch_path
from kithrank.streaming.job import StreamJob

# Adaptive query execution does not resize stateful shuffles, so they are sized from the input row count.
_MIN_ROWS_PER_PARTITION = 50_000
_ROWS_PER_PARTITION = 1_000_000
_MIN_PARTITIONS = 4
_MIN_BATCHES = 3


def replay(
    job_factory: Callable[..., StreamJob],
    tables: Sequence[DataFrame],
    order_by: str,
    rows_per_wave: int = 20_000_000,
) -> DataFrame:
    """Stream ``tables`` in batches ordered by the ``order_by`` column, and return the job's output table.

    ``job_factory`` takes one stream per table and an output path. The input is split into at least three batches of
    similar size, or more if one would exceed ``rows_per_wave``, so batch size stays bounded. The job stops after
    each batch and resumes from its checkpoint for the next.
    """
    spark = tables[0].sparkSession
    sort_key = col(order_by).cast("long")
    source_paths = [scratch_folder(spark, "inbox").path for _ in tables]
    streams = [
        spark.readStream.schema(table.schema).parquet(path)
        for table, path in zip(tables, source_paths)
    ]
    job = job_factory(*streams, scratch_path(spark, "stream"))

    sort_keys = reduce(
        DataFrame.union, (table.select(sort_key.alias("position")) for table in tables)
    )
    row_count = sort_keys.count()
    num_batches = max(math.ceil(row_count / rows_per_wave), _MIN_BATCHES)
    quantiles = [batch_index / num_batches for batch_index in range(1, num_batches)]
    (upper_bounds,) = sort_keys.agg(
        percentile_approx("position", quantiles, accuracy=100 * num_batches)
    ).first()
    batch_index_col = size(
        F.filter(
            lit(upper_bounds or []).cast("array<long>"), lambda bound: bound < sort_key
        )
    )
    staged_tables = [
        _stage_by_batch(table.withColumn("_wave", batch_index_col)) for table in tables
    ]

    partitions = _state_partitions(spark, row_count)
    settings = {
        "spark.sql.shuffle.partitions": partitions,
        "spark.sql.streaming.noDataMicroBatches.enabled": "false",
    }
    for batch_index in range(num_batches):
        for table, path in zip(staged_tables, source_paths):
            table.filter(col("_wave") == batch_index).drop("_wave").write.mode(
                "append"
            ).parquet(path)
        with temporary_settings(spark, settings):
            query = job.start(availableNow=True)
        query.awaitTermination()
    return job.table.read()


def _state_partitions(spark: SparkSession, row_count: int) -> int:
    """Choose the state partition count, using small partitions until every core has one and larger ones after that.

    Each task reports state store metrics for all partitions, so the data sent to the driver grows quadratically with
    the partition count.
    """
    parallelism = min(
        math.ceil(row_count / _MIN_ROWS_PER_PARTITION),
        spark.sparkContext.defaultParallelism,
    )
    return min(
        max(math.ceil(row_count / _ROWS_PER_PARTITION), parallelism, _MIN_PARTITIONS),
        shuffle_partitions(spark),
    )


def _stage_by_batch(df: DataFrame) -> DataFrame:
    """Materialize ``df`` partitioned by ``_wave``, so reading one batch prunes the other partitions."""
    path = scratch_path(df.sparkSession, "backlog")
    df.write.partitionBy("_wave").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
