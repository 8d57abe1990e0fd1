"""Reconcile the legacy build (rounded IDs, dates compared as strings) with the corrected build."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from kithrank.functions.numbers import nearest_float
from kithrank.functions.rows import first_matching_rule
from kithrank.operators.exports import as_line, union_by_layout
from kithrank.plans.build import build_tables
from kithrank.plans.merge import initialize_tables, read_tables
from kithrank.schemas import Layout, ServingTables
from kithrank.sources.scratch import materialize, scratch_scope

_ID_COLUMNS = ("tweet_id", "user_id", "reply_to_user_id", "rt_user_id")


def reconcile_legacy_build(tweets: DataFrame, stop: DataFrame, path: str) -> DataFrame:
    """Write the legacy and corrected builds under ``path`` and return their diff. ``tweets`` must have exact IDs."""
    with scratch_scope():
        exact = materialize(tweets)
        rounded = exact.withColumns(
            {name: nearest_float(col(name)) for name in _ID_COLUMNS}
        )
        initialize_tables(
            build_tables(rounded, stop, time_order="raw"), f"{path}/legacy"
        )
        initialize_tables(
            build_tables(exact, stop, time_order="parsed"), f"{path}/corrected"
        )
    legacy, corrected = (
        read_tables(tweets.sparkSession, f"{path}/{build}")
        for build in ("legacy", "corrected")
    )
    return diff_builds(legacy, corrected)


def diff_builds(legacy: ServingTables, corrected: ServingTables) -> DataFrame:
    """Return one row per table and key where the builds differ, with both versions as tab-separated lines."""
    legacy_line = col("legacy_line")
    corrected_line = col("corrected_line")
    diff_type = first_matching_rule(
        {
            "only_legacy": corrected_line.isNull(),
            "only_corrected": legacy_line.isNull(),
            "changed": legacy_line != corrected_line,
        }
    )

    def diff_table(layout: Layout) -> DataFrame:
        legacy_df = legacy.rows(layout).select(
            *layout.key, as_line(layout.columns).alias("legacy_line")
        )
        corrected_df = corrected.rows(layout).select(
            *layout.key, as_line(layout.columns).alias("corrected_line")
        )
        joined = legacy_df.join(corrected_df, layout.key, "full")
        return joined.select(
            diff_type.alias("difference"), legacy_line, corrected_line
        ).dropna(subset="difference")

    return union_by_layout(diff_table)
