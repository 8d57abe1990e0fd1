"""Point-in-time URL filtering, using the list as of each page's fetch time.

The list is a changelog of timestamped entries. Each entry is valid until the next one for the same rule, or until it
expires. For every rule that could match a capture, an as-of join finds the validity interval active at fetch time.
Timelines are partitioned by hour, so neither a hot host nor a frequently updated rule overloads a single task.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_position,
    array_remove,
    coalesce,
    col,
    concat_ws,
    element_at,
    explode,
    floor,
    isnotnull,
    isnull,
    last,
    least,
    lit,
    lower,
    max_by,
    regexp_extract,
    sequence,
    size,
    split,
    struct,
    timestamp_micros,
    unix_micros,
    when,
    xxhash64,
)

from kithrank.functions.rows import alias_columns, named_struct
from kithrank.llm.corpus import pack_columns, unpack_columns
from kithrank.operators.skew import salted_lookup
from kithrank.sources.scratch import materialize, materialized, snapshot

# In ascending priority, which breaks ties between entries with the same rule and timestamp.
ACTIONS = ("remove", "allow", "block")
VERDICT_COLUMNS = ["blocked", "rule", "category", "valid_from", "valid_to"]

_URL_PATTERN = r"^\s*+(?:(?:[A-Za-z][A-Za-z0-9+.-]*+:)?//)?+(?:[^/?#]*@)?(\[[^\]]*\]|[^/?#:\s]*+)(?::[0-9]*+)?(/[^?#\s]*+)?"
_PERIOD_MICROS = 3_600_000_000


def validity_intervals(entries: DataFrame) -> DataFrame:
    """Convert entries (``pattern``, ``action``, ``category``, ``listed_at``, ``expires_at``) to disjoint intervals.

    A pattern is a host, which also matches its subdomains, with an optional path prefix. Each output row holds a
    ``rule`` and its ``action`` from ``valid_from`` (inclusive) to ``valid_to`` (exclusive, null if open-ended).
    Entries without a host, a timestamp or a known action are ignored, and repeated entries are deduplicated.
    """
    priority = array_position(lit(list(ACTIONS)), lower("action"))
    expires = _epoch_micros("expires_at")
    entry = named_struct(
        strength=priority, lasts=expires.isNull(), expires=expires, category="category"
    )
    labels = _host_labels(col("pattern"))
    segments = _path_segments(col("pattern"))
    valid_entries = entries.filter(
        (priority > 0) & (size(labels) > 0) & _epoch_micros("listed_at").isNotNull()
    )
    changes = valid_entries.groupBy(
        *alias_columns(
            rule=_rule_key(labels, segments), value=_epoch_micros("listed_at")
        )
    )
    reversed_timeline = changes.agg(F.max(entry).alias("entry")).withColumn(
        "at", -col("value")
    )
    intervals = _with_previous_value(reversed_timeline).select(
        "rule",
        element_at(lit(list(ACTIONS)), col("entry.strength").cast("int")).alias(
            "action"
        ),
        "entry.category",
        timestamp_micros("value").alias("valid_from"),
        timestamp_micros(least("preceding", "entry.expires")).alias("valid_to"),
    )
    is_empty = coalesce(col("valid_to") <= col("valid_from"), lit(False))
    return intervals.filter((col("action") != "remove") & ~is_empty)


def filter_captures(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """Annotate each capture (``url``, ``fetched_at``) with a ``blocked`` flag and the matching rule and interval.

    The active rule with the longest host takes precedence, then the one with the longest path, so an ``allow`` can
    override a broader ``block``. Host matching ignores case, port and credentials; paths match on whole segments.

    A capture with no matching rule, or with a null or unparseable URL or timestamp, is not blocked and has nulls in
    the other added columns. The same holds for all captures if the list is empty. Duplicate rows are preserved, and
    URLs may be of any length. Other columns pass through, except those in ``VERDICT_COLUMNS``, which are replaced.
    """
    visits = pack_columns(
        captures, visit=named_struct(url="url", at=_epoch_micros("fetched_at"))
    )
    hashed = visits.withColumn("content", xxhash64(col("row").cast("string")))
    joined = salted_lookup(
        hashed,
        _match_active_rules(visits.select("visit"), entries),
        ["visit"],
        ["content"],
        "left",
    )
    return unpack_columns(
        joined.withColumn("blocked", col("action").eqNullSafe("block")), VERDICT_COLUMNS
    )


@materialized
def _match_active_rules(visits: DataFrame, entries: DataFrame) -> DataFrame:
    """Return the interval of the most specific active rule for each distinct visit, omitting unmatched visits."""
    rule = col("rule")
    url = col("visit.url")
    fetched_at = col("visit.at")
    max_depths = {
        "labels": F.max(size(_host_labels(rule))),
        "segments": F.max(size(_path_segments(rule))),
    }
    intervals = snapshot(validity_intervals(entries), **max_depths)

    def explode_depths(col_name: str) -> Column:
        return explode(
            sequence(
                lit(0), least(size(col_name), lit(intervals.metrics[col_name] or 0))
            )
        )

    host_suffix = F.slice("labels", -col("n_labels"), col("n_labels"))
    probes = materialize(
        visits.filter(fetched_at.isNotNull())
        .distinct()
        .select(
            "visit",
            fetched_at,
            *alias_columns(labels=_host_labels(url), segments=_path_segments(url)),
        )
        .withColumn("n_labels", explode_depths("labels"))
        .filter(col("n_labels") > 0)
        .withColumn("n_segments", explode_depths("segments"))
        .withColumn(
            "rule", _rule_key(host_suffix, F.slice("segments", 1, col("n_segments")))
        )
        .drop("labels", "segments")
    )
    matched = salted_lookup(
        probes,
        _as_of_join(probes.select("rule", "at"), intervals.rows),
        ["rule", "at"],
        ["visit"],
    )
    longest_match = max_by(
        struct(*intervals.rows.columns), struct("n_labels", "n_segments")
    )
    return (
        matched.groupBy("visit")
        .agg(longest_match.alias("interval"))
        .select("visit", "interval.*")
    )


def _as_of_join(probes: DataFrame, intervals: DataFrame) -> DataFrame:
    """Join each distinct (``rule``, ``at``) pair to the rule's interval containing it, dropping unmatched pairs."""
    details = struct(*intervals.drop("rule").columns)
    starts = intervals.select(
        "rule", *alias_columns(at=unix_micros("valid_from"), value=details)
    )
    timeline = _with_previous_value(
        starts.unionByName(probes.distinct(), allowMissingColumns=True)
    )
    latest = timeline.filter(isnull("value") & isnotnull("preceding")).select(
        "rule", "at", "preceding.*"
    )
    return latest.filter(isnull("valid_to") | (col("at") < unix_micros("valid_to")))


def _with_previous_value(timeline: DataFrame) -> DataFrame:
    """Add the previous non-null ``value`` per ``rule`` as ``preceding``. On timestamp ties, non-nulls sort first."""

    def last_value(partition_cols: list[str], *order_cols: Column | str) -> Column:
        window = (
            Window.partitionBy(*partition_cols)
            .orderBy(*order_cols)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        return last("value", ignorenulls=True).over(window)

    keys = ["rule", "period"]
    bucketed = timeline.withColumn("period", floor(col("at") / _PERIOD_MICROS))
    closing = bucketed.groupBy(*keys).agg(
        max_by("value", when(isnotnull("value"), col("at"))).alias("value")
    )
    opening = closing.select(*keys, last_value(["rule"], "period").alias("preceding"))
    within_period = last_value(keys, "at", isnull("value"))
    return bucketed.join(opening, keys).withColumn(
        "preceding", coalesce(within_period, "preceding")
    )


def _host_labels(url: Column) -> Column:
    return array_remove(split(lower(regexp_extract(url, _URL_PATTERN, 1)), r"\."), "")


def _path_segments(url: Column) -> Column:
    return array_remove(split(regexp_extract(url, _URL_PATTERN, 2), "/"), "")


def _rule_key(labels: Column, segments: Column) -> Column:
    return concat_ws("/", array_join(labels, "."), segments)


def _epoch_micros(col_name: str) -> Column:
    return unix_micros(col(col_name).try_cast("timestamp"))
