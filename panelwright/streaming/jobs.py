"""Streaming jobs. Each takes an input stream, starts its queries and returns without blocking."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import count

from panelwright.plans import policy
from panelwright.plans.downloads import newest_per_file
from panelwright.plans.indicators import COMMERCIAL_PRICES, EXCHANGE_RATES, PANEL_KEYS
from panelwright.plans.scope import within_scope
from panelwright.streaming.feeds import RunningJob, StreamOutputConfig


def tightening_panel(feed: DataFrame, sink: StreamOutputConfig) -> RunningJob:
    """Maintain action counts by country, tool and quarter, and quarantine rows with invalid dates.

    The state and stored table have one row per country and quarter; tools are unpivoted on read.
    """
    actions = policy.aggregate_quarterly_actions(feed, policy.CODE_KEYS)
    panel_job = sink.keep_current(
        "tightening_panel", actions.folded, ["country_code", "year_quarter"]
    )
    rejected_job = sink.append(
        "rejected/policy_tightening", policy.find_invalid_date_rows(feed)
    )
    return RunningJob(
        [*panel_job.queries, *rejected_job.queries],
        lambda: actions.then(lambda _: panel_job.result()).by_tool(),
    )


def commercial_price_panel(feed: DataFrame, sink: StreamOutputConfig) -> RunningJob:
    """Maintain the quarterly mean of commercial property prices.

    Partial aggregation before the shuffle keeps a skewed country key from overloading a task.
    """
    panel_df = COMMERCIAL_PRICES.panel(feed, count("*").alias("n_rows"))
    return sink.keep_current("commercial_price_panel", panel_df, PANEL_KEYS)


def exchange_rate_panel(feed: DataFrame, sink: StreamOutputConfig) -> RunningJob:
    """Maintain quarterly mean exchange rates from a feed that may contain duplicates.

    Each quarter's state has one entry per month and type, so duplicates in any batch are ignored.
    """
    return sink.keep_current(
        "exchange_rate_panel", EXCHANGE_RATES.panel(feed), PANEL_KEYS
    )


def latest_downloads(feed: DataFrame, sink: StreamOutputConfig) -> RunningJob:
    """Upsert each file's latest successful download; failed or older ones never overwrite it."""
    return sink.keep_current("latest_downloads", newest_per_file(feed), ["filename"])


def scoped_policy_actions(
    feed: DataFrame, sink: StreamOutputConfig, scope: DataFrame
) -> RunningJob:
    """Append incoming policy actions for in-scope countries, enriched with country attributes."""
    attribute_cols = ["country_name", "classification", "region"]
    actions_df = within_scope(policy.extract_taken_actions(feed), scope, attribute_cols)
    return sink.append("scoped_actions", actions_df)
