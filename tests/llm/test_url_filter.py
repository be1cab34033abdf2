"""Tests for URL blocklist filtering. All hosts and list entries are synthetic."""

import random
from collections import Counter
from datetime import UTC, datetime, timedelta

from pyspark.sql.functions import lit, unix_seconds

from panelwright.llm.url_filter import (
    ACTIONS,
    drop_blocked,
    flag_blocked_captures,
    build_validity_intervals,
)
from tests.support import bag, table

START = datetime(1969, 12, 1, tzinfo=UTC)


def day_to_timestamp(day):
    return None if day is None else START + timedelta(days=day)


def make_entries_df(spark, *rows):
    schema = "list_name string, pattern string, action string"
    timestamped_rows = [
        (*row[:3], day_to_timestamp(row[3]), day_to_timestamp(row[4])) for row in rows
    ]
    return table(
        spark,
        f"{schema}, effective_at timestamp, expires_at timestamp",
        *timestamped_rows,
    )


def make_captures_df(spark, *rows):
    timestamped_rows = [(url, day_to_timestamp(day), day) for url, day in rows]
    return table(spark, "url string, fetched_at timestamp, row int", *timestamped_rows)


def replay_log(changelog, url, fetch_day):
    latest_entries = {}
    for list_name, pattern, action, effective_day, expiry_day in changelog:
        if effective_day <= fetch_day:
            entry = (
                effective_day,
                ACTIONS.index(action),
                999 if expiry_day is None else expiry_day,
            )
            latest_entries[list_name, pattern] = max(
                entry, latest_entries.get((list_name, pattern), entry)
            )
    host, *path = url.split("/")
    matching_rules = [
        (len(path_prefix), len(domain), ACTIONS[priority], list_name, pattern)
        for (list_name, pattern), (_, priority, expiry_day) in latest_entries.items()
        for domain, *path_prefix in [pattern.split("/")]
        if priority and fetch_day < expiry_day
        if f".{host}".endswith(f".{domain}") and path[: len(path_prefix)] == path_prefix
    ]
    return max(matching_rules, default=(None,) * 5)[2:]


def test_block_decisions_match_changelog_replay(spark):
    rng = random.Random(0)
    hosts = ["a.test", "www.a.test", "x.www.a.test", "aa.test", "b.test"]
    urls = [host + path for host in hosts for path in ("", "/p", "/p/q", "/pq")]
    changelog = [
        (rng.choice("xy"), pattern, rng.choice(ACTIONS), effective_day, expiry_day)
        for pattern in [*rng.choices(urls, k=50), *["a.test"] * 40]
        for effective_day in [rng.randrange(60)]
        for expiry_day in [
            rng.choice([None, None, effective_day + rng.randrange(-1, 20)])
        ]
    ]
    captures = [(url, day) for url in urls for day in range(-2, 80)] + [
        ("a.test/p", 40)
    ] * 600
    flagged_df = flag_blocked_captures(
        make_captures_df(spark, *captures),
        make_entries_df(spark, *changelog),
        bucket_days=3,
    )
    actual_df = flagged_df.select(
        "url", "row", "rule.action", "rule.list_name", "rule.pattern", "blocked"
    )
    expected = [(*capture, *replay_log(changelog, *capture)) for capture in captures]
    assert bag(actual_df) == Counter((*row, row[2] == "block") for row in expected)


def test_builds_validity_intervals_from_entries(spark):
    entries_df = make_entries_df(
        spark,
        ("x", "HTTP://A.test:80/", "block", 0, None),
        ("x", "a.test", "block", 0, 3),
        ("x", "a.test", "remove", 0, None),
        ("x", "a.test", "remove", 30, None),
        ("x", "a.test", "allow", 31, 35),
        (None, "a.test/P/", "block", 5, None),
        ("x", None, "block", 1, None),
        ("x", "/path", "block", 1, None),
        ("x", "a.test", "ponder", 1, None),
        ("x", "a.test", None, 1, None),
        ("x", "a.test", "allow", None, None),
    )
    bounds = unix_seconds("valid_from"), unix_seconds("valid_to")
    day_offsets = [(bound - START.timestamp()) / 86_400 for bound in bounds]
    assert bag(
        build_validity_intervals(entries_df).select(
            "list_name", "pattern", "action", *day_offsets
        )
    ) == bag(
        [
            ("x", "a.test", "block", 0, 30),
            ("x", "a.test", "allow", 31, 35),
            ("", "a.test/P", "block", 5, None),
        ]
    )


def test_handles_obfuscated_and_edge_case_urls(spark):
    long_url = "http://" + "x." * 5000 + "bad.test" + "/y" * 5000
    blocked_urls = [
        " HTTPS://me@WWW.Bad.Test.:8080//a?b#c",
        "//bad.test",
        "http://[::1]:80/",
        long_url,
    ]
    allowed_urls = [
        "http://bad.test@good.test/",
        "http://good.test/?u=bad.test",
        "notbad.test",
        "",
        None,
    ]
    allowed_rows = [*((url, 1) for url in allowed_urls), (None, 1), ("bad.test", None)]
    captures_df = make_captures_df(
        spark, *((url, 1) for url in blocked_urls), *allowed_rows
    ).withColumn("rule", lit(7))
    entries_df = make_entries_df(
        spark, ("x", "bad.test", "block", 0, None), ("x", "[::1]", "block", 0, None)
    )
    result_df = drop_blocked(captures_df, entries_df.drop("expires_at"))
    assert bag(result_df.drop("fetched_at")) == bag((*row, 7) for row in allowed_rows)


def test_handles_empty_inputs(spark):
    assert (
        not flag_blocked_captures(
            make_captures_df(spark, ("a.test", 1)), make_entries_df(spark)
        )
        .first()
        .blocked
    )
    assert flag_blocked_captures(
        make_captures_df(spark), make_entries_df(spark, ("x", "a.test", "block", 0, 1))
    ).isEmpty()
