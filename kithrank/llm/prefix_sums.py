"""Distributed prefix sums over a whole table or groups of any size, without forcing a group into a single task."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, spark_partition_id, struct

from kithrank.sources.scratch import materialize


def prefix_sums(
    df: DataFrame,
    order_cols: Sequence[str],
    value_cols: Sequence[str],
    by: Sequence[str] = (),
) -> DataFrame:
    """Add each value column's exclusive prefix sum (``<name>_before``) and total (``<name>_total``) within its group.

    Rows are range-partitioned. The partition totals, one small row each, are accumulated into offsets, and each
    partition then adds its local running sum. Values must not be null. Rows that tie on ``order_cols`` are ordered
    nondeterministically, so they should be interchangeable.
    """
    # Range boundaries are sampled, so materialize the partitions before anything depends on them.
    partitioned = df.repartitionByRange(*by, *order_cols)
    sliced = materialize(
        partitioned.withColumn(
            "_slice", struct(*by, spark_partition_id().alias("_partition"))
        )
    )

    group_window = Window.partitionBy(*(f"_slice.{name}" for name in by))
    preceding_slices = group_window.orderBy("_slice").rowsBetween(
        Window.unboundedPreceding, -1
    )
    preceding_rows = (
        Window.partitionBy("_slice")
        .orderBy(*order_cols)
        .rowsBetween(Window.unboundedPreceding, -1)
    )

    totals = sliced.groupBy("_slice").agg(
        *(F.sum(name).alias(name) for name in value_cols)
    )
    offsets = totals.select(
        "_slice",
        *(
            coalesce(F.sum(name).over(preceding_slices), lit(0)).alias(f"{name}_before")
            for name in value_cols
        ),
        *(F.sum(name).over(group_window).alias(f"{name}_total") for name in value_cols),
    )
    local_sums = {
        name: coalesce(F.sum(name).over(preceding_rows), lit(0)) for name in value_cols
    }
    global_sums = {
        f"{name}_before": col(f"{name}_before") + local_sum
        for name, local_sum in local_sums.items()
    }
    return sliced.join(offsets, "_slice").withColumns(global_sums).drop("_slice")
