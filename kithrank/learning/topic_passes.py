"""Topic model update passes over account-hashtag rows that stay partitioned by block.

A pass shuffles only the sums for tags and accounts that span multiple blocks. The per-row topic shares are much
larger, so they are stored only every few passes. In between, tasks recompute them from the sums.
"""

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, xxhash64

# Dirichlet priors: the per-topic pseudocounts for each account and each tag.
ACCOUNT_PRIOR = 0.1
TAG_PRIOR = 0.01

_PASSES_PER_REPLICATION = 7
_BLOCKS_PER_SHARD = 8
_COPY = -1
# Key for the global topic sums. Account and tag keys are 64-bit hashes.
_EVERYTHING = 0


def update_topic_shares(
    tag_counts: DataFrame, num_blocks: int, num_passes: int, smoothing: float
) -> DataFrame:
    """Update ``shares`` for ``num_passes`` passes. ``tag_counts`` must have blocks assigned by ``in_blocks``."""
    sc = tag_counts.sparkSession.sparkContext
    num_shards = math.ceil(num_blocks / _BLOCKS_PER_SHARD)
    schema = tag_counts.drop("block").schema

    # Nested functions are serialized with the tasks, so executors do not need this package installed.
    def serialize_table(table: pa.Table) -> bytes:
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, table.schema) as writer:
            writer.write_table(table)
        return sink.getvalue().to_pybytes()

    def block_to_row(table: pa.Table) -> pa.Table:
        return pa.table({"block": table["block"][:1], "uses": [serialize_table(table)]})

    def replay_passes(messages: Iterable[tuple]) -> Iterator[tuple]:
        """Replay passes from the received totals, and yield the block ID, updated rows, and outgoing keys and sums."""
        payloads_by_step = {}
        for block_id, (step, payload) in messages:
            payloads_by_step.setdefault(step, []).append(payload)
        if not payloads_by_step:
            return
        table = pa.ipc.open_stream(payloads_by_step.pop(_COPY)[0]).read_all()
        all_keys = np.concatenate(
            [table["account_key"], table["tag_key"], [_EVERYTHING]]
        )
        keys, indices = np.unique(all_keys, return_inverse=True)
        account_idx, tag_idx, global_idx = np.split(
            indices, [len(table), 2 * len(table)]
        )
        shares = (
            table["shares"]
            .combine_chunks()
            .flatten()
            .to_numpy()
            .reshape(len(table), -1)
            .T.copy()
        )
        weights, sync_indices = table["weight"].to_numpy(), [np.arange(len(keys))]

        def compute_partial_sums() -> np.ndarray:
            sums = np.empty((len(shares), len(keys)))
            for topic, share in enumerate(shares):
                counts = weights * share
                sums[topic] = np.bincount(account_idx, counts, len(keys)) + np.bincount(
                    tag_idx, counts, len(keys)
                )
                sums[topic, global_idx] = counts.sum()
            return sums

        for step in sorted(payloads_by_step):
            sums, sync_indices = compute_partial_sums(), []
            for shared_keys, totals in payloads_by_step[step]:
                sync_indices.append(np.searchsorted(keys, shared_keys))
                sums[:, sync_indices[-1]] = totals
            for share, total in zip(shares, sums):
                numerator = (total[account_idx] - share + ACCOUNT_PRIOR) * (
                    total[tag_idx] - share + TAG_PRIOR
                )
                share[:] = numerator / (total[global_idx] - share + smoothing)
            shares /= shares.sum(axis=0)
            weights = weights * table["hashtag"].is_valid().to_numpy()

        share_lists = pa.ListArray.from_arrays(
            np.arange(0, shares.size + 1, len(shares), np.int32), shares.T.ravel()
        )
        table = table.drop_columns(["shares", "weight"]).append_column(
            "shares", share_lists
        )
        send_idx = np.concatenate(sync_indices)
        yield block_id, table.append_column("weight", pa.array(weights)), keys[
            send_idx
        ], compute_partial_sums()[:, send_idx]

    def emit_partial_sums(messages: Iterable[tuple]) -> Iterator[tuple]:
        for block_id, _, keys, sums in replay_passes(messages):
            order = np.argsort(keys % num_shards)
            shard_ids, starts = np.unique(keys[order] % num_shards, return_index=True)
            for shard_id, indices in zip(
                shard_ids.tolist(), np.split(order, starts[1:])
            ):
                yield shard_id, (block_id, keys[indices], sums[:, indices])

    def merge_partial_sums(step: int, messages: Iterable[tuple]) -> Iterator[tuple]:
        """Yield each block's totals for shared keys. Keys local to one block are then not sent again."""
        partials = sorted(
            (payload for _, payload in messages), key=lambda payload: payload[0]
        )
        if partials:
            keys, block_counts = np.unique(
                np.concatenate([block_keys for _, block_keys, _ in partials]),
                return_counts=True,
            )
            totals = np.zeros((len(partials[0][2]), len(keys)))
            is_shared = (block_counts > 1) | (keys == _EVERYTHING)
            for _, block_keys, sums in partials:
                totals[:, np.searchsorted(keys, block_keys)] += sums
            for block_id, block_keys, _ in partials:
                indices = np.searchsorted(keys, block_keys)
                indices = indices[is_shared[indices]]
                yield block_id, (step, (keys[indices], totals[:, indices]))

    def serialize_updated_blocks(messages: Iterable[tuple]) -> Iterator[tuple]:
        return (
            (block_id, serialize_table(table))
            for block_id, table, _, _ in replay_passes(messages)
        )

    def deserialize_blocks(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for payload in batch["uses"]:
                table = pa.ipc.open_stream(payload.as_py()).read_all()
                yield from table.select(schema.names).combine_chunks().to_batches()

    keys = {
        "account_key": xxhash64("user_id"),
        "tag_key": xxhash64("hashtag", lit("tag")),
    }
    keyed = tag_counts.withColumns(keys | {"weight": col("tag_count").cast("double")})
    block_schema = "block int, uses binary"
    blocks = (
        keyed.repartition(num_blocks, "block")
        .groupBy("block")
        .applyInArrow(block_to_row, block_schema)
        .rdd.map(tuple)
    )
    for first_step in range(0, num_passes, _PASSES_PER_REPLICATION):
        # A union of co-partitioned RDDs preserves the partitioner, so blocks receive their totals without being reshuffled.
        state = blocks.mapValues(lambda payload: (_COPY, payload)).partitionBy(
            num_blocks
        )
        for step in range(
            first_step, min(first_step + _PASSES_PER_REPLICATION, num_passes)
        ):
            partial_sums = state.mapPartitions(emit_partial_sums).partitionBy(
                num_shards
            )
            merged_sums = partial_sums.mapPartitions(
                lambda messages, step=step: merge_partial_sums(step, messages)
            )
            state = state.union(merged_sums.partitionBy(num_blocks))
        blocks = state.mapPartitions(serialize_updated_blocks)
    result = tag_counts.sparkSession.createDataFrame(blocks, block_schema).mapInArrow(
        deserialize_blocks, schema.toNullable()
    )
    return result.filter(col("hashtag").isNotNull()) if num_passes else result
