"""Filter captures by the URL lists in effect at fetch time, using only DataFrame functions.

A list is a change log with columns ``list_name``, ``pattern``, ``action``, ``effective_at`` and an
optional ``expires_at``. A ``block`` or ``allow`` entry is valid from ``effective_at`` until it
expires or is superseded by the next entry for the same list and pattern, which may be a ``remove``.

A pattern is a host with an optional path, and also matches subdomains and subpaths:
``example.org/a`` matches ``https://www.example.org/a/b`` but not ``example.org/ab``. Matching
ignores the scheme, user, port, query, fragment, empty path segments and host case.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_join,
    array_max,
    array_position,
    array_remove,
    coalesce,
    col,
    collect_set,
    concat_ws,
    element_at,
    explode,
    expr,
    isnull,
    lead,
    least,
    lit,
    lower,
    regexp_extract,
    sequence,
    size,
    split,
    struct,
)

from panelwright.errors import ConfigError
from panelwright.operators.lookup import SALT, Salting, lookup_join
from panelwright.sources.scratch import ScratchDirectory

# Ordered from least to most strict. The strictest action takes precedence on a tie.
ACTIONS = ("remove", "allow", "block")

BUCKET_DAYS = 7

_RULE_KEYS = ["list_name", "pattern"]
_CAPTURE_KEYS = ["url", "fetched_at"]
_HOST_AND_PATH = (
    r"^\s*(?:(?:[A-Za-z][A-Za-z0-9+.-]*:)?//)?(?:[^/?#]*@)?"
    r"(\[[^\]]*\]|[^/?#:\s]*)[^/?#]*([^?#\s]*)"
)
_MICROSECONDS_PER_DAY = 86_400 * 10**6


def build_validity_intervals(
    entries_df: DataFrame, bucket_days: int = BUCKET_DAYS
) -> DataFrame:
    """Convert URL list entries to validity intervals.

    Returns ``list_name``, normalised ``pattern``, ``action``, ``valid_from`` (inclusive) and
    ``valid_to`` (exclusive, null if open-ended). Entries are deduplicated by list, pattern and
    effective time, keeping the strictest action and then the latest expiry. Entries without a
    host, an effective time or a known action are dropped. A null list name becomes an empty string.

    Each pattern's history is windowed by time bucket to spread hot patterns across tasks.
    """
    expires_at = col("expires_at") if "expires_at" in entries_df.columns else lit(None)
    valid_df = entries_df.select(
        coalesce("list_name", lit("")).alias("list_name"),
        _format_pattern(_extract_host_labels("pattern"), _segments("pattern")).alias(
            "pattern"
        ),
        array_position(lit(list(ACTIONS)), col("action"))
        .cast("int")
        .alias("strictness"),
        col("effective_at").try_cast("timestamp").alias("valid_from"),
        expires_at.try_cast("timestamp").alias("expires_at"),
    ).where("strictness > 0 and valid_from is not null and pattern rlike '^[^/]'")
    top_entry = F.max(struct("strictness", isnull("expires_at"), "expires_at")).alias(
        "winner"
    )
    changes_df = valid_df.groupBy(*_RULE_KEYS, "valid_from").agg(top_entry)
    changes_df = changes_df.withColumn(
        "bucket", _time_bucket("valid_from", bucket_days)
    )

    # Close each bucket's last interval with a sentinel row at the pattern's first later change.
    next_start = lead(F.min("valid_from")).over(
        Window.partitionBy(*_RULE_KEYS).orderBy("bucket")
    )
    sentinels_df = (
        changes_df.groupBy(*_RULE_KEYS, "bucket")
        .agg(next_start.alias("valid_from"))
        .na.drop()
    )
    bucket_window = Window.partitionBy(*_RULE_KEYS, "bucket").orderBy("valid_from")
    return (
        changes_df.unionByName(sentinels_df, allowMissingColumns=True)
        .select(
            *_RULE_KEYS,
            element_at(lit(list(ACTIONS)), col("winner.strictness")).alias("action"),
            "valid_from",
            least(lead("valid_from").over(bucket_window), "winner.expires_at").alias(
                "valid_to"
            ),
        )
        .where("action != 'remove' and (valid_to is null or valid_to > valid_from)")
    )


def flag_blocked_captures(
    captures_df: DataFrame, entries_df: DataFrame, bucket_days: int = BUCKET_DAYS
) -> DataFrame:
    """Add ``blocked`` and ``rule`` (the deciding interval) to rows with ``url`` and ``fetched_at``.

    Among matching intervals valid at fetch time, the longest path takes precedence, then the
    longest host, then ``block``. If none matches, as with a null or hostless URL or a null fetch
    time, ``rule`` is null and the capture is not blocked. Duplicate captures are preserved.
    Existing ``blocked`` and ``rule`` columns are overwritten.
    """
    is_blocked = col("rule.action").eqNullSafe("block")
    row = col("row").withField("blocked", is_blocked).withField("rule", col("rule"))
    return (
        _join_deciding_rule(captures_df, entries_df, bucket_days)
        .select(row.alias("row"))
        .select("row.*")
    )


def drop_blocked(
    captures_df: DataFrame, entries_df: DataFrame, bucket_days: int = BUCKET_DAYS
) -> DataFrame:
    """Drop captures that :func:`flag_blocked_captures` marks as blocked, preserving the columns."""
    joined_df = _join_deciding_rule(captures_df, entries_df, bucket_days)
    return joined_df.where(~col("rule.action").eqNullSafe("block")).select("row.*")


def _join_deciding_rule(
    captures_df: DataFrame, entries_df: DataFrame, bucket_days: int
) -> DataFrame:
    scratch = ScratchDirectory(captures_df.sparkSession, "url-filter")
    intervals_df = scratch.save(build_validity_intervals(entries_df, bucket_days))
    fetched_at = col("fetched_at").try_cast("timestamp").alias("fetched_at")
    keyed_df = captures_df.select("url", fetched_at, struct("*").alias("row"))
    key_counts_df = scratch.save(keyed_df.groupBy(*_CAPTURE_KEYS).count())

    active_rules_df = _as_of_join(
        _generate_candidate_patterns(key_counts_df, intervals_df),
        intervals_df,
        bucket_days,
    )
    rule = struct("action", *_RULE_KEYS, "valid_from", "valid_to").alias("rule")
    top_rule = F.max(struct("depth", "n_labels", rule))["rule"].alias("rule")
    top_rules_df = active_rules_df.groupBy(*_CAPTURE_KEYS).agg(top_rule)
    salting = Salting.from_counts(key_counts_df, _CAPTURE_KEYS)
    return salting.deal(keyed_df, _CAPTURE_KEYS).join(
        salting.copy(top_rules_df), [*_CAPTURE_KEYS, SALT], "left"
    )


def _generate_candidate_patterns(
    captures_df: DataFrame, intervals_df: DataFrame
) -> DataFrame:
    """Explode each capture into every ``pattern`` that could match, up to the longest listed."""
    max_size_exprs = (
        F.max(size(split_fn("pattern")))
        for split_fn in (_extract_host_labels, _segments)
    )
    max_labels, max_segments = (
        n or 0 for n in intervals_df.agg(*max_size_exprs).first()
    )
    n_labels = sequence(lit(0), least(size("labels"), lit(max_labels)))
    depths = sequence(lit(0), least(size("segments"), lit(max_segments)))
    domain = F.slice("labels", -col("n_labels"), col("n_labels"))
    return (
        captures_df.na.drop()
        .select(
            *_CAPTURE_KEYS,
            _extract_host_labels("url").alias("labels"),
            _segments("url").alias("segments"),
        )
        .withColumn("n_labels", explode(array_remove(n_labels, 0)))
        .withColumn("depth", explode(depths))
        .withColumn(
            "pattern", _format_pattern(domain, F.slice("segments", 1, col("depth")))
        )
        .drop("labels", "segments")
    )


def _as_of_join(
    probe_df: DataFrame, intervals_df: DataFrame, bucket_days: int
) -> DataFrame:
    """Join each probe row to the intervals for its pattern that are valid at ``fetched_at``.

    Intervals are indexed by their start and end buckets. An interval containing a timestamp is
    then in the latest populated bucket at or before it, which avoids joining a row to a pattern's
    full history.
    """
    endpoint_buckets = array(
        _time_bucket("valid_from", bucket_days), _time_bucket("valid_to", bucket_days)
    )
    bucketed_df = intervals_df.withColumn(
        "bucket", explode(array_distinct(array_compact(endpoint_buckets)))
    )
    bucket_index_df = bucketed_df.groupBy(*_RULE_KEYS).agg(
        collect_set("bucket").alias("used")
    )
    fetch_bucket = _time_bucket("fetched_at", bucket_days)
    bucketed_probe_df = (
        lookup_join(probe_df, bucket_index_df, ["pattern"])
        .withColumn(
            "bucket", array_max(F.filter("used", lambda bucket: bucket <= fetch_bucket))
        )
        .drop("used")
    )
    candidates_df = lookup_join(bucketed_probe_df, bucketed_df, [*_RULE_KEYS, "bucket"])
    return candidates_df.where(
        "fetched_at >= valid_from and (fetched_at < valid_to) is not false"
    )


def _extract_host_labels(url: str) -> Column:
    return array_remove(split(lower(regexp_extract(url, _HOST_AND_PATH, 1)), r"\."), "")


def _segments(url: str) -> Column:
    return array_remove(split(regexp_extract(url, _HOST_AND_PATH, 2), "/"), "")


def _format_pattern(labels: Column, segments: Column) -> Column:
    return concat_ws("/", array_join(labels, "."), segments)


def _time_bucket(timestamp_col: str, days: int) -> Column:
    if days < 1:
        raise ConfigError("a time bucket needs at least one day")
    return expr(f"unix_micros({timestamp_col}) div {days * _MICROSECONDS_PER_DAY}")
