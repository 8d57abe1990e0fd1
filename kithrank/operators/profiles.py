"""Latest account profiles and profile history, derived from tweets."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, desc, lit, struct, timestamp_seconds, when

from kithrank.functions.rows import alias_columns, named_struct, explode_structs
from kithrank.functions.text import or_empty
from kithrank.functions.times import TimeOrder, recency_key
from kithrank.operators.cleaning import sanitize_text, filter_valid_timestamps
from kithrank.operators.skew import (
    HotKeys,
    transform_by_skew,
    with_position_and_next,
    assign_slices,
    first_per_group,
    find_hot_keys,
)
from kithrank.schemas import USERS
from kithrank.sources.scratch import materialize

PROFILE_COLUMNS = USERS.values

_CHRONOLOGICAL_ORDER = ("second", "tweet_id", "is_author")


def profile_observations(tweets: DataFrame) -> DataFrame:
    """Extract profile observations for each tweet's author and retweeted account, both with the tweet's timestamp."""

    def build_observation(prefix: str) -> Column:
        return named_struct(
            **{name: prefix + name for name in USERS.columns}, is_author=lit(not prefix)
        )

    observations = tweets.select(
        "tweet_id",
        "created_at",
        explode_structs(build_observation(""), build_observation("rt_")),
    )
    return observations.filter(col("user_id").isNotNull())


def latest_profiles(
    observations: DataFrame, time_order: TimeOrder = "raw"
) -> DataFrame:
    """Build the ``users`` table from each account's latest observation, even if an earlier one is more complete."""
    with_recency = observations.withColumn(
        "created_at", recency_key(col("created_at"), time_order)
    )
    latest = first_per_group(
        with_recency,
        USERS.key,
        [desc("created_at"), desc("tweet_id"), desc("is_author")],
    )
    return sanitize_text(latest.select(USERS.columns), PROFILE_COLUMNS)


def profile_history(
    observations: DataFrame, hot_keys: HotKeys | None = None
) -> DataFrame:
    """Build each account's profile history (SCD Type 2), with versions and validity intervals based on event time.

    A version is a run of consecutive identical profiles, so reverting to an earlier profile starts a new version.
    Pass the most frequently observed accounts as ``hot_keys``, if known, to avoid counting ``observations``.
    """
    hot_keys = find_hot_keys(observations, USERS.key) if hot_keys is None else hot_keys
    profile = named_struct(**{name: or_empty(name) for name in PROFILE_COLUMNS})
    timestamped = filter_valid_timestamps(observations).select(
        "user_id", "second", "tweet_id", "is_author", profile.alias("profile")
    )

    def build_versions_in_slices(hot_rows: DataFrame) -> DataFrame:
        return _build_profile_versions(
            assign_slices(hot_rows, USERS.key, _CHRONOLOGICAL_ORDER, hot_keys)
        )

    return transform_by_skew(
        materialize(timestamped) if hot_keys else timestamped,
        hot_keys,
        _build_profile_versions,
        build_versions_in_slices,
    )


def _build_profile_versions(sightings: DataFrame) -> DataFrame:
    """Build one profile version for each interval between consecutive boundaries."""
    intervals = with_position_and_next(
        _find_version_boundaries(sightings),
        USERS.key,
        ["seen"],
        struct("seen", "opens.second"),
    )
    return intervals.filter(col("opens").isNotNull()).select(
        "user_id",
        col("position").cast("int").alias("version"),
        "opens.profile.*",
        *alias_columns(
            valid_from=timestamp_seconds("opens.second"),
            valid_to=timestamp_seconds("next.second"),
            observations=col("next.seen") - col("seen"),
        ),
    )


def _find_version_boundaries(sightings: DataFrame) -> DataFrame:
    """Find the start, change points and end of each account's profile history.

    ``seen`` counts the observations before the boundary, and ``opens`` is the first one after it, if any.
    """
    observation = struct("second", "profile")
    is_version_end = ~col("profile").eqNullSafe(col("next.profile"))
    initial_boundary = when(
        col("position") == 1, named_struct(seen=lit(0).cast("long"), opens=observation)
    )
    end_boundary = when(is_version_end, named_struct(seen="position", opens="next"))
    boundaries = with_position_and_next(
        sightings, USERS.key, _CHRONOLOGICAL_ORDER, observation
    ).select("*", explode_structs(initial_boundary, end_boundary))
    return boundaries.filter(col("seen").isNotNull()).drop("position", "next")
