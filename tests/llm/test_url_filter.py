"""Test the URL filter's temporal join against a per-capture replay of the list history. All hosts are fictitious."""

import random
from datetime import date, datetime, timedelta, timezone

from pairscore.llm.url_filter import filter_captures, build_validity_intervals
from tests.comparing import assert_rows
from tests.llm import corpora

CAPTURE_SCHEMA = "page_id long, url string, fetched_at timestamp"
ENTRY_SCHEMA = "pattern string, action string, category string, listed_on date"
START = datetime(2024, 1, 1, tzinfo=timezone.utc)


def day(offset):
    return date(2024, 1, 1) + timedelta(offset)


def expected_filter_decision(host, path, fetched_at, entries):
    """Return the most specific matching pattern active at fetch time and whether it blocks the URL."""
    state = {}
    for pattern, action, _, listed_on in sorted(
        entries, key=lambda entry: (entry[3], "rab".index(entry[1][0]))
    ):
        if listed_on <= fetched_at.date():
            state[pattern] = action
    labels = host.split(".")
    for suffix_start in range(len(labels)):
        for depth in reversed(range(len(path) + 1)):
            pattern = "/".join([".".join(labels[suffix_start:]), *path[:depth]])
            if state.get(pattern, "remove") != "remove":
                return pattern, state[pattern] == "block"
    return None, False


def test_filter_decisions_match_list_history_replay(spark, without_broadcasts):
    rng = random.Random(9)
    hosts = ["a.test", "www.a.test", "x.www.a.test", "aa.test", "b.test", "c.invalid"]

    def sample_host_and_path():
        return rng.choice(hosts), rng.choices(["p", "pp", "q"], k=rng.randrange(4))

    entries = [
        (
            "/".join([host, *path[:2]]),
            rng.choice(["block", "allow", "remove"]),
            None,
            day(rng.randrange(20)),
        )
        for host, path in (sample_host_and_path() for _ in range(120))
    ]
    captures = [
        (*sample_host_and_path(), START + timedelta(hours=6 * rng.randrange(-4, 90)))
        for _ in range(600)
    ]
    captures += captures[:1] * 2500
    rows = [
        (i, f"https://{host}/{'/'.join(path)}?q=/p", time)
        for i, (host, path, time) in enumerate(captures)
    ]
    captures_df = corpora.with_conflicting_columns(
        spark.createDataFrame(rows, CAPTURE_SCHEMA)
    )
    result = filter_captures(
        captures_df, spark.createDataFrame(entries * 2, ENTRY_SCHEMA)
    )
    assert len(set(result.columns)) == len(result.columns)
    expected = [
        (i, *expected_filter_decision(*capture, entries))
        for i, capture in enumerate(captures)
    ]
    assert_rows(result.select("page_id", "pattern", "blocked"), expected)


def test_builds_validity_intervals_and_ignores_invalid_entries(spark):
    entries = [
        ("HTTP://A.test./p/", "block", "spam", day(0)),
        ("a.test/p", "remove", None, day(5)),
        ("a.test/p", "allow", None, day(9)),
        ("a.test/p", "block", "malware", day(9)),
        *[
            (None, "block", None, day(1)),
            ("/p", "block", None, day(1)),
            ("a.test/p", "block", None, None),
        ],
        *[("a.test/p", action, None, day(1)) for action in (None, "ponder")],
    ]
    expected = [
        ("a.test/p", "block", "spam", day(0), day(5)),
        ("a.test/p", "block", "malware", day(9), None),
    ]
    assert_rows(
        build_validity_intervals(spark.createDataFrame(entries, ENTRY_SCHEMA)), expected
    )


def test_blocks_obfuscated_urls_and_allows_malformed_or_unmatched_urls(spark):
    blocked = [
        "HTTP://user@WWW.Bad.test.:8080//%70/x#top",
        " bad.test/p",
        "http://bad.test/p/" + "x/" * 50_000,
    ]
    allowed = [
        None,
        "",
        "http://",
        "http://bad.test@good.test/p",
        "http://notbad.test/p",
        "http://bad.test/pp/%zz",
    ]
    rows = [(1, url, START) for url in blocked] + [(0, url, START) for url in allowed]
    rows += [
        (0, "http://bad.test/p", time) for time in (None, START - timedelta(seconds=1))
    ]
    captures = spark.createDataFrame(rows, CAPTURE_SCHEMA)
    entries = spark.createDataFrame(
        [("bad.test/p", "block", "spam", day(0))], ENTRY_SCHEMA
    )
    assert_rows(
        filter_captures(captures, entries).select("url", "blocked"),
        [(url, bool(label)) for label, url, _ in rows],
    )
    assert_rows(
        filter_captures(captures, entries.limit(0)).select("blocked"),
        [(False,)] * len(rows),
    )
    assert filter_captures(captures.limit(0), entries).collect() == []
