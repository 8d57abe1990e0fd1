"""Sessionize the replies between pairs of accounts, using a 30-minute inactivity gap by default.

A reply can arrive arbitrarily late and merge two sessions, so a watermark can never finalize a session. Each pair's
sessions are therefore kept in keyed state, at most one per gap interval regardless of reply volume. Pairs are hashed
into groups that share a state entry, because a Python call costs far more than processing one pair's sessions.
Each batch loads state only for the groups it contains and writes only the sessions that changed.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    greatest,
    least,
    lit,
    pmod,
    timestamp_seconds,
    when,
    xxhash64,
)
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from kithrank.functions.rows import alias_columns
from kithrank.operators.cleaning import filter_valid_deliveries, filter_valid_timestamps
from kithrank.operators.contacts import reply_edges
from kithrank.schemas import LONG, TIMESTAMP, Layout, struct
from kithrank.sources.batch_tables import DELETED, UPDATED, AppendTable, KeyedTable
from kithrank.streaming.job import StreamJob

SESSIONS = Layout(
    "reply_sessions",
    struct(
        user_a=LONG,
        user_b=LONG,
        started_at=TIMESTAMP,
        ended_at=TIMESTAMP,
        replies_from_a=LONG,
        replies_from_b=LONG,
    ),
    key_width=3,
)

_SESSION_CHANGE_SCHEMA = struct(**dict.fromkeys([*SESSIONS.columns, "is_gone"], LONG))


def reply_sessions(
    deliveries: DataFrame, path: str, max_gap: int = 1800, groups: int = 4096
) -> StreamJob:
    """Build a job that upserts one row per session, including open ones. ``max_gap`` is the inactivity gap in seconds.

    Each session takes 48 bytes of its group's state, so increase ``groups`` for billions of sessions. State depends
    on the group count, so it is persisted on the first run and reused on restart.
    """
    spark = deliveries.sparkSession
    groups_table = AppendTable(spark, f"{path}/groups", struct(groups=LONG))
    groups_table.append(
        spark.range(1, numPartitions=1).select(lit(groups).alias("groups")),
        "first start",
    )
    group_key = pmod(
        xxhash64("user_a", "user_b"), lit(groups_table.read().first().groups)
    )
    sender = col("sender_id")
    recipient = col("recipient_id")
    valid_replies = filter_valid_timestamps(
        reply_edges(filter_valid_deliveries(deliveries)).where(sender != recipient)
    )
    pair_cols = alias_columns(
        user_a=least(sender, recipient),
        user_b=greatest(sender, recipient),
        from_a=sender < recipient,
    )
    replies = (
        valid_replies.select("tweet_id", "second", *pair_cols)
        .distinct()
        .withColumn("group", group_key)
    )
    changes = replies.groupBy("group").applyInPandasWithState(
        _make_session_updater(max_gap),
        _SESSION_CHANGE_SCHEMA,
        "sessions binary",
        "append",
        GroupStateTimeout.NoTimeout,
    )
    timestamp_cols = {
        name: timestamp_seconds(name) for name in ("started_at", "ended_at")
    }
    outcome = when(col("is_gone") == 1, DELETED).otherwise(UPDATED)
    table = KeyedTable(spark, path, SESSIONS)
    return StreamJob(
        changes.withColumns(timestamp_cols | {"outcome": outcome}), table, table.upsert
    )


def _make_session_updater(max_gap: int) -> Callable:
    """Build the state update function. A session row holds the pair, start and end seconds, and both reply counts."""

    def update_sessions(
        key: tuple, batches: Iterator[pd.DataFrame], state: GroupState
    ) -> Iterator[pd.DataFrame]:
        sessions = previous = np.frombuffer(
            state.get[0] if state.exists else b"", np.int64
        ).reshape(-1, 6)
        new_indices = np.arange(len(previous))
        for replies in batches:
            columns = [
                replies[name].to_numpy(np.int64)
                for name in ("user_a", "user_b", "second", "second", "from_a")
            ]
            sessions, session_indices = merge_intervals(
                np.vstack([sessions, np.column_stack([*columns, 1 - columns[-1]])])
            )
            new_indices = session_indices[new_indices]
        state.update((sessions.tobytes(),))
        is_equal = sessions[new_indices] == previous
        upserts = np.delete(sessions, new_indices[is_equal.all(axis=1)], axis=0)
        deletes = previous[~is_equal[:, 2]]
        is_deleted = np.repeat([0, 1], [len(upserts), len(deletes)])
        yield pd.DataFrame(
            np.column_stack([np.vstack([upserts, deletes]), is_deleted]),
            columns=_SESSION_CHANGE_SCHEMA.names,
        )

    def merge_intervals(intervals: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Merge intervals into sessions, and return the sessions and each interval's session index."""
        order = np.lexsort(intervals.T[[2, 1, 0]])
        sorted_intervals = intervals[order]
        session_indices = np.empty_like(order)
        # With starts and ends sorted independently, a new session begins wherever start - previous end > max_gap.
        ends = intervals[np.lexsort(intervals.T[[3, 1, 0]]), 3]
        is_new_pair = (sorted_intervals[1:, :2] != sorted_intervals[:-1, :2]).any(
            axis=1
        )
        is_session_start = np.append(
            True, is_new_pair | (sorted_intervals[1:, 2] - ends[:-1] > max_gap)
        )
        start_indices, session_indices[order] = (
            np.flatnonzero(is_session_start),
            np.cumsum(is_session_start) - 1,
        )
        reply_counts = np.add.reduceat(sorted_intervals[:, 4:], start_indices)
        return (
            np.column_stack(
                [
                    sorted_intervals[start_indices, :3],
                    np.maximum.reduceat(ends, start_indices),
                    reply_counts,
                ]
            ),
            session_indices,
        )

    return update_sessions
