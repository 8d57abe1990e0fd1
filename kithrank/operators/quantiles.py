"""Exact quantiles of discrete values, such as whole seconds or rounded scores."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from kithrank.functions.rows import alias_columns


def histogram(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    weight: Column | str,
    **extra_aggs: Column
) -> DataFrame:
    """Aggregate to one row per group and distinct ``value_col``, with the summed ``weight`` and any ``extra_aggs``.

    ``weight_up_to`` is the cumulative weight at or below the value, and ``total_weight`` is the group total; both
    exclude null values. Partial aggregation reduces each group to its distinct values before the shuffle, so its
    size is bounded by value cardinality rather than row count.
    """
    aggregated = df.groupBy(*keys, value_col).agg(
        *alias_columns(weight=F.sum(weight), **extra_aggs)
    )
    non_null_weight = F.sum(when(col(value_col).isNotNull(), col("weight")))
    group_window = Window.partitionBy(*keys)
    return aggregated.withColumns(
        {
            "weight_up_to": non_null_weight.over(group_window.orderBy(value_col)),
            "total_weight": non_null_weight.over(group_window),
        }
    )


def percentile(value_col: str, percent: int) -> Column:
    """Aggregate a histogram to the smallest value whose cumulative weight is at least ``percent`` % of the total."""
    return F.min(
        when(col("weight_up_to") * 100 >= col("total_weight") * percent, col(value_col))
    )


def median(value_col: str) -> Column:
    """Aggregate a histogram to its median: the middle value, or the mean of the middle two."""
    upper_median = F.min(
        when(col("weight_up_to") * 2 > col("total_weight"), col(value_col))
    )
    return (percentile(value_col, 50) + upper_median) / 2
