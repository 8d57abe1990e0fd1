"""Split a corpus into contiguous shards of equal byte size using global prefix sums."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    expr,
    greatest,
    isnull,
    lit,
    octet_length,
    struct,
    xxhash64,
)

from kithrank.functions.rows import named_struct
from kithrank.llm.corpus import pack_columns, unpack_columns
from kithrank.llm.prefix_sums import prefix_sums
from kithrank.operators.skew import first_per_group
from kithrank.sources.scratch import materialize, materialized

RECORD_HEADER_BYTES = 8


def record_bytes(text: Column) -> Column:
    """Return a record's size in a shard: the UTF-8 length of its text (0 for null) plus a header."""
    return coalesce(octet_length(text), lit(0)).cast("long") + RECORD_HEADER_BYTES


def assign_shards(
    docs: DataFrame,
    shards: int,
    size: Column | None = None,
    order: Column | None = None,
) -> DataFrame:
    """Add each row's ``size``, ``shard`` and ``slot`` (its zero-based position within the shard).

    Rows are sorted by ``order`` (by default ``doc_id``, nulls first) and split into equal byte ranges. Each row is
    assigned by its midpoint offset, so a shard deviates from its target size by less than the largest row.
    ``size`` defaults to ``record_bytes`` of the text; sizes that are null or below 1 count as 1.

    Ties are broken by size and content, and duplicate rows get consecutive slots. A row larger than a shard can leave
    adjacent shards empty, and empty input yields no rows. Existing columns with the three output names are replaced.
    """
    if shards < 1:
        raise ValueError("there must be at least one shard")
    sort_key = named_struct(
        place=col("doc_id") if order is None else order,
        size=greatest(record_bytes(col("text")) if size is None else size, lit(1)).cast(
            "long"
        ),
        content=_content_hash(docs),
    )
    # Only the keys are sorted and summed. Rows with equal keys are duplicates, so one copy is shuffled, once.
    packed = pack_columns(docs, key=sort_key)
    assigned = first_per_group(packed, ["key"], ["key"]).join(
        _assign_shard_slots(packed.select("key"), shards), "key"
    )
    return unpack_columns(assigned, ["size", "shard", "slot"])


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write one Parquet file per shard, in slot order, as ``<path>/shard=<n>``. ``path`` must not exist yet."""
    sharded.repartition("shard").sortWithinPartitions(
        "shard", "slot"
    ).write.partitionBy("shard").parquet(path)


def _content_hash(docs: DataFrame) -> Column:
    """Hash every column as a string plus a null flag, because Spark's hash skips nulls and rejects maps."""
    values = [struct("*").getField(name) for name in docs.columns]
    return xxhash64(*(value.cast("string") for value in values), *map(isnull, values))


@materialized
def _assign_shard_slots(keys: DataFrame, shards: int) -> DataFrame:
    sizes = materialize(keys).select("key", "key.size", lit(1).alias("rows"))
    shard_expr = (
        f"cast(2 * size_before + size as decimal(20)) * {shards} div (2 * size_total)"
    )
    assigned = prefix_sums(sizes, ["key"], ["size", "rows"]).withColumn(
        "shard", expr(shard_expr).cast("int")
    )
    shard_offsets = assigned.groupBy("shard").agg(F.min("rows_before").alias("first"))
    slot = (col("rows_before") - col("first")).alias("slot")
    return assigned.join(broadcast(shard_offsets), "shard").select(
        "key", "size", "shard", slot
    )
