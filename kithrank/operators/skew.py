"""Skew-aware joins, rankings and concatenations.

A cheap count identifies the hot keys. Non-skewed keys use the standard plan, while hot keys use a plan that
distributes them across many tasks. Both plans are exact, so the choice of hot keys never affects the result.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    count_if,
    explode,
    greatest,
    lead,
    least,
    length,
    lit,
    min_by,
    pmod,
    row_number,
    sequence,
    sort_array,
    spark_partition_id,
    sqrt,
    struct,
    when,
    xxhash64,
)

from kithrank.functions.numbers import or_zero
from kithrank.functions.rows import alias_columns
from kithrank.session import shuffle_partitions
from kithrank.sources.scratch import materialize, snapshot

SLICE = "_slice"

HOT_KEY_SETTING = "spark.kithrank.hotKeyRows"
DEFAULT_HOT_KEY_ROWS = 200_000
# Above this many hot keys, the hot key table uses a salted join instead of a broadcast join.
_BROADCAST_KEYS = 2_000_000
_SALT_COUNT_COLUMNS = ["_left_parts", "_right_parts"]
_MAX_TOP_K_CANDIDATES = 20_000_000


def get_hot_key_threshold(spark: SparkSession) -> int:
    """Return the maximum number of rows per key that a single task should process."""
    return int(spark.conf.get(HOT_KEY_SETTING, str(DEFAULT_HOT_KEY_ROWS)))


@dataclass(frozen=True)
class HotKeys:
    """An arbitrarily large set of keys that each have too many rows for one task. Falsy when empty.

    ``table`` holds the number of salt buckets per ``_key`` for each side of a join, and ``tasks`` is the total number
    of tasks required. A grouping is modeled as a join with a single row on the left.
    """

    columns: Sequence[str] = ()
    table: DataFrame | None = None
    count: int = 0
    tasks: int = 0
    large_group_tasks: int = 0

    def __bool__(self) -> bool:
        return self.tasks > 0

    def large_groups(self) -> "HotKeys":
        """Return the keys whose right-side row count alone exceeds the hot key threshold."""
        return (
            replace(
                self,
                table=self.table.filter("_is_large_group"),
                tasks=self.large_group_tasks,
            )
            if self
            else self
        )

    def ordinary(self, rows: DataFrame) -> DataFrame:
        """Return the rows with non-skewed keys."""
        return self._join(rows, "left_anti") if self else rows

    def crowded(self, rows: DataFrame) -> DataFrame:
        """Return the rows with hot keys, along with their salt bucket counts."""
        return self._join(rows, "inner")

    def _join(self, rows: DataFrame, how: str) -> DataFrame:
        keyed = rows.withColumn("_key", _key(self.columns))
        salt_counts = self.table.select("_key", *_SALT_COUNT_COLUMNS)
        if self.count > _BROADCAST_KEYS:
            return salted_lookup(keyed, salt_counts, ["_key"], rows.columns, how).drop(
                "_key"
            )
        return keyed.join(broadcast(salt_counts), "_key", how).drop("_key")


def find_hot_keys(rows: DataFrame, keys: Sequence[str]) -> HotKeys:
    """Find the keys whose row count exceeds the hot key threshold."""
    sizes = rows.groupBy(_key(keys).alias("key")).agg(
        *alias_columns(left=lit(1), right=F.count("*"))
    )
    return _filter_hot_keys(sizes, keys)


def find_hot_join_keys(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> HotKeys:
    """Find the keys for which joining ``left`` and ``right`` produces more rows than the hot key threshold."""
    is_left = col("on_left")
    tagged_keys = left.select(
        *alias_columns(key=_key(keys), on_left=lit(True))
    ).unionByName(right.select(*alias_columns(key=_key(keys), on_left=lit(False))))
    sizes = tagged_keys.groupBy("key").agg(
        *alias_columns(left=count_if(is_left), right=count_if(~is_left))
    )
    return _filter_hot_keys(sizes, keys)


def salted_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], hot: HotKeys | None = None
) -> DataFrame:
    """Inner join two DataFrames, salting hot keys on both sides to distribute their matches across tasks.

    Adaptive query execution (AQE) detects skew from join input size, so it misses keys with small inputs but a large
    output. Pass ``hot`` if it is known, even for a subset of ``keys``; otherwise both sides are counted first.
    Non-skewed keys use a regular join, which Spark can still broadcast.
    """
    hot = find_hot_join_keys(left, right, keys) if hot is None else hot
    regular_join = hot.ordinary(left).join(hot.ordinary(right), list(keys))
    if not hot:
        return regular_join
    salted_keys = [*keys, *_SALT_COUNT_COLUMNS]
    num_partitions = max(hot.tasks, shuffle_partitions(left.sparkSession))

    def add_salt(rows: DataFrame, salt_col: str, other_salt_col: str) -> DataFrame:
        salt = pmod(F.hash(*rows.columns), salt_col)
        other_salts = explode(sequence(lit(0), col(other_salt_col) - 1))
        salted = hot.crowded(rows).select(
            *rows.columns, salt.alias(salt_col), other_salts.alias(other_salt_col)
        )
        return salted.repartition(num_partitions, *salted_keys)

    return regular_join.unionByName(
        add_salt(left, *_SALT_COUNT_COLUMNS)
        .join(add_salt(right, *reversed(_SALT_COUNT_COLUMNS)), salted_keys)
        .drop(*_SALT_COUNT_COLUMNS)
    )


def lookup_join(
    rows: DataFrame, aggregate: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join skewed ``rows`` to an aggregate with one or a few rows per key.

    AQE only splits a skewed partition when both sides read directly from the join's shuffle. An aggregate
    on the same key would reuse its own shuffle instead, unless it is rebalanced first.
    """
    return rows.join(aggregate.hint("rebalance"), list(keys), how)


def salted_lookup(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    salt_by: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Join skewed ``rows`` to a lookup table with few rows per key, without relying on broadcasts or AQE.

    Each row is salted with a hash of the ``salt_by`` columns, and lookup rows are replicated only for the salts that
    occur for their key. A hot key spreads across all tasks, while a rare key goes to one. ``rows`` is read twice.
    """
    salted = rows.withColumn(
        "_salt", pmod(xxhash64(*salt_by), lit(shuffle_partitions(rows.sparkSession)))
    )
    replicated = salted.select(*keys, "_salt").distinct().join(table, list(keys))
    return salted.join(replicated, [*keys, "_salt"], how).drop("_salt")


def top_per_group(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    limit: int,
    name: str = "rank",
) -> DataFrame:
    """Return the top ``limit`` rows of each group, numbered from 1.

    For limits up to 1,000, Spark also applies the limit in each task before the shuffle, so even a very
    large group shuffles only a few rows per task.
    """
    return _with_row_number(rows, keys, order_by, name).filter(col(name) <= limit)


def top_overall(
    rows: DataFrame, order_by: Sequence[Column | str], limit: int, name: str = "rank"
) -> DataFrame:
    """Return the global top ``limit`` rows, numbered from 1.

    Each partition sends its top ``limit`` rows to a single final task, so larger limits use fewer partitions.
    """
    top_rows = (
        rows.coalesce(math.ceil(_MAX_TOP_K_CANDIDATES / limit))
        .orderBy(*order_by)
        .limit(limit)
    )
    return _with_row_number(top_rows, [], order_by, name)


def first_per_group(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the first row of each group."""
    return top_per_group(rows, keys, order_by, 1, "_position").drop("_position")


def number_rows(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    name: str,
    hot: HotKeys,
) -> DataFrame:
    """Add a 1-based, 64-bit row number within each group. ``order_by`` must not produce ties.

    Hot groups are range-partitioned into slices. Each slice is numbered independently, then offset by the
    row count of the preceding slices.
    """

    def number_hot_rows(hot_rows: DataFrame) -> DataFrame:
        sliced = assign_slices(hot_rows, keys, order_by, hot)
        numbered_slices = _with_row_number(sliced, [*keys, SLICE], order_by, name)
        return _apply_slice_offsets(
            numbered_slices, _slice_summary(sliced, keys), keys, name
        ).drop(SLICE)

    numbered = transform_by_skew(
        rows,
        hot,
        lambda df: _with_row_number(df, keys, order_by, name),
        number_hot_rows,
    )
    return numbered.withColumn(name, col(name).cast("long"))


def join_top_n(
    requests: DataFrame, numbered: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Join each request to the rows with the same key whose ``position`` is at most the request's ``wanted``.

    Positions are bucketed into blocks that double in size, and the block is added to the join key. Each request
    therefore matches at most twice the rows it needs before filtering, regardless of group size.
    """

    def block_id(position: str) -> Column:
        return length(F.bin(position))

    request_blocks = requests.withColumn(
        "_block", explode(sequence(lit(1), block_id("wanted")))
    )
    joined = salted_join(
        request_blocks,
        numbered.withColumn("_block", block_id("position")),
        [*keys, "_block"],
    )
    return joined.filter(col("position") <= col("wanted")).drop("_block")


def assign_slices(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], hot: HotKeys
) -> DataFrame:
    """Range-partition hot key rows by ``keys`` and ``order_by`` into task-sized slices, identified by ``SLICE``."""
    # Range boundaries are sampled, so materialize the result to keep slice IDs stable for downstream reads.
    partitioned = rows.repartitionByRange(
        max(hot.tasks, rows.sparkSession.sparkContext.defaultParallelism),
        *keys,
        *order_by,
    )
    return materialize(partitioned.withColumn(SLICE, spark_partition_id()))


def with_position_and_next(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str], value: Column
) -> DataFrame:
    """Add ``position`` (the row number within the group) and ``next`` (the following row's ``value``, if any).

    Input from ``assign_slices`` is processed per slice. ``value`` must never be null.
    """
    is_sliced = SLICE in rows.columns
    window = Window.partitionBy([*keys, SLICE] if is_sliced else list(keys)).orderBy(
        *order_by
    )
    position = row_number().over(window).cast("long")
    with_next = rows.withColumns(
        {"position": position, "next": lead(value).over(window)}
    )
    if not is_sliced:
        return with_next
    summary = _slice_summary(rows, keys, _first=min_by(value, struct(*order_by)))
    slice_boundaries = summary.withColumn(
        "_first", lead("_first").over(Window.partitionBy(*keys).orderBy(SLICE))
    )
    return (
        _apply_slice_offsets(with_next, slice_boundaries, keys, "position")
        .withColumn("next", coalesce("next", "_first"))
        .drop("_first")
    )


def concat_in_order(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: str,
    text: str,
    separator: str,
    hot: HotKeys,
) -> DataFrame:
    """Concatenate each group's ``text`` values sorted by ``order_by``, taking the maximum of every other column.

    Hot groups are sorted and concatenated per slice in parallel; only the partial results are merged in a
    single task. The output is still one string per group, which Spark limits to 2 GiB.
    """
    concat_expr = array_join(
        sort_array(collect_list(struct(order_by, text)))[text], separator
    ).alias(text)
    max_exprs = [
        F.max(name).alias(name) for name in rows.columns if name not in (*keys, text)
    ]

    def concat_groups(df: DataFrame) -> DataFrame:
        return df.groupBy(*keys).agg(concat_expr, *max_exprs)

    def concat_hot_groups(hot_rows: DataFrame) -> DataFrame:
        return concat_groups(
            assign_slices(hot_rows, keys, [order_by], hot)
            .groupBy(*keys, SLICE)
            .agg(concat_expr, *max_exprs)
        )

    return transform_by_skew(rows, hot, concat_groups, concat_hot_groups)


def concat_in_pages(
    numbered: DataFrame,
    keys: Sequence[str],
    position: str,
    text: str,
    separator: str,
    page_size: int,
) -> DataFrame:
    """Like ``concat_in_order``, but return one row per group and ``page`` to keep row size bounded."""
    page = ceil(col(position) / page_size).alias("page")
    paged = numbered.select(*keys, page, position, text)
    return concat_in_order(
        paged, [*keys, "page"], position, text, separator, HotKeys()
    ).drop(position)


def transform_by_skew(
    rows: DataFrame,
    hot: HotKeys,
    default_transform: Callable[[DataFrame], DataFrame],
    hot_transform: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Transform non-skewed and hot keys separately and union the results. ``rows`` is read once per transform."""
    if not hot:
        return default_transform(rows)
    return default_transform(hot.ordinary(rows)).unionByName(
        hot_transform(hot.crowded(rows).drop(*_SALT_COUNT_COLUMNS))
    )


def _key(columns: Sequence[str]) -> Column:
    # Hash collisions are harmless: they only route a non-skewed key through the hot key plan.
    return col(columns[0]) if len(columns) == 1 else xxhash64(*columns)


def _filter_hot_keys(sizes: DataFrame, keys: Sequence[str]) -> HotKeys:
    threshold = get_hot_key_threshold(sizes.sparkSession)
    left_count = col("left").cast("double")
    right_count = col("right")
    num_tasks = ceil(left_count * right_count / threshold)
    # Equal bucket sizes on both sides minimize row replication.
    left_buckets = least(
        greatest(F.round(sqrt(num_tasks * left_count / right_count)), lit(1)), num_tasks
    ).cast("int")
    bucket_columns = alias_columns(
        _key="key",
        _left_parts=left_buckets,
        _right_parts=ceil(num_tasks / left_buckets).cast("int"),
    )
    hot_key_sizes = sizes.filter(col("key").isNotNull() & (num_tasks > 1))
    hot = snapshot(
        hot_key_sizes.select(
            *bucket_columns,
            *alias_columns(_pieces=num_tasks, _is_large_group=right_count > threshold),
        ),
        tasks=or_zero(F.sum("_pieces")),
        large_group_tasks=or_zero(F.sum(when(col("_is_large_group"), col("_pieces")))),
    )
    if not hot.count:
        hot.discard()
        return HotKeys()
    return HotKeys(tuple(keys), hot.rows, hot.count, **hot.metrics)


def _with_row_number(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], name: str
) -> DataFrame:
    return rows.withColumn(
        name, row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    )


def _slice_summary(
    sliced: DataFrame, keys: Sequence[str], **extra_aggs: Column
) -> DataFrame:
    """Return one row per group and slice, where ``_offset`` is the group's row count in preceding slices."""
    sizes = sliced.groupBy(*keys, SLICE).agg(
        *alias_columns(_size=F.count("*"), **extra_aggs)
    )
    running_total = F.sum("_size").over(Window.partitionBy(*keys).orderBy(SLICE))
    return sizes.withColumn("_offset", running_total - col("_size")).drop("_size")


def _apply_slice_offsets(
    numbered: DataFrame, summary: DataFrame, keys: Sequence[str], name: str
) -> DataFrame:
    joined = numbered.join(summary, [*keys, SLICE])
    return joined.withColumn(name, col(name) + col("_offset")).drop("_offset")
