"""Point-in-time filtering of captures against the blocklists and allowlists in effect on the fetch date.

Domain ownership and the lists change over time. Applying the current list would drop content published before a
site became harmful, and allow content published before it was cleaned up.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pairscore.llm.urls import extract_host, extract_path_segments
from pairscore.operators.joins import salted_join
from pairscore.sources.scratch import materialize

# Supported actions in ascending precedence, which breaks ties between entries with the same pattern and date.
ACTIONS = ("remove", "allow", "block")

_SECONDS_PER_DAY = 86_400
_LABEL_COUNT_EXPR = "size(split(substring_index(pattern, '/', 1), '[.]'))"
_SEGMENT_COUNT_EXPR = "size(split(pattern, '/')) - 1"


def build_validity_intervals(entries: DataFrame) -> DataFrame:
    """Convert dated entries (``pattern``, ``action``, ``category``, ``listed_on``) into validity intervals.

    A pattern is a domain with an optional path, and also matches subdomains and subpaths. An entry is valid
    from ``valid_from`` (inclusive) to ``valid_to`` (exclusive), the date of the pattern's next entry, or
    indefinitely if that is null. Entries without a host, a date or one of the ``ACTIONS`` are ignored. Entries
    are first deduplicated to one per pattern and day, so the number of days bounds each window partition.
    """
    parsed = entries.select(
        _build_address(
            F.split(extract_host("pattern"), r"\."), extract_path_segments("pattern")
        ).alias("pattern"),
        F.col("listed_on").try_cast("date").alias("valid_from"),
        F.struct(
            F.array_position(F.lit(list(ACTIONS)), F.col("action")),
            "action",
            "category",
        ).alias("entry"),
    )
    valid_entries = parsed.dropna(subset=["pattern", "valid_from"]).filter(
        F.col("entry.action").isin(*ACTIONS)
    )
    daily = valid_entries.groupBy("pattern", "valid_from").agg(
        F.max("entry").alias("entry")
    )
    valid_to = F.lead("valid_from").over(
        Window.partitionBy("pattern").orderBy("valid_from")
    )
    intervals = daily.select(
        "pattern",
        "entry.action",
        "entry.category",
        "valid_from",
        valid_to.alias("valid_to"),
    )
    return intervals.filter("action != 'remove'")


def filter_captures(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """Match each capture's ``url`` against the entries valid on the UTC date of its ``fetched_at``.

    Adds or replaces ``blocked`` and the matching entry's ``pattern``, ``action``, ``category``, ``valid_from`` and
    ``valid_to``. The most specific match applies: longest domain, then longest path. A capture without a match,
    a host or a timestamp is not blocked and has null entry columns. No rows are dropped.
    """
    intervals = materialize(build_validity_intervals(entries), "url-intervals")
    max_depths = intervals.selectExpr(
        f"ifnull(max({_LABEL_COUNT_EXPR}), 1)", f"ifnull(max({_SEGMENT_COUNT_EXPR}), 0)"
    )
    max_labels, max_segments = max_depths.first()

    # Truncating URLs to the maximum pattern depth cannot affect matches, and lets many captures share a lookup key.
    host = F.split(F.substring_index(extract_host("url"), ".", -max_labels), r"\.")
    address = _build_address(
        host, F.slice(extract_path_segments("url"), 1, max_segments)
    )
    seconds = F.unix_seconds(F.col("fetched_at").try_cast("timestamp"))
    day = F.date_from_unix_date(F.floor(seconds / _SECONDS_PER_DAY).cast("int"))
    join_keys = ["address", "day"]
    result_columns = [*intervals.columns, "blocked"]
    keyed_captures = captures.drop(*result_columns).select(
        F.struct("*").alias("row"), address.alias("address"), day.alias("day")
    )

    distinct_keys = materialize(
        keyed_captures.select(*join_keys).dropna().distinct(), "url-questions"
    )
    candidates = distinct_keys.withColumn(
        "pattern", F.explode(_candidate_patterns(F.col("address")))
    )
    matches = salted_join(candidates, intervals, ["pattern"]).filter(
        "valid_from <= day AND ifnull(day < valid_to, true)"
    )
    most_specific_entry = F.max_by(
        F.struct(*intervals.columns),
        F.expr(f"struct({_LABEL_COUNT_EXPR}, {_SEGMENT_COUNT_EXPR})"),
    )
    best_matches = matches.groupBy(*join_keys).agg(most_specific_entry.alias("entry"))
    joined = salted_join(keyed_captures, best_matches, join_keys, "left")
    return joined.selectExpr("row.*", "entry.action <=> 'block' AS blocked", "entry.*")


def _build_address(labels: Column, segments: Column) -> Column:
    """Join the domain and path segments with slashes. Return null if the domain is null."""
    return F.when(
        labels.isNotNull(), F.concat_ws("/", F.array_join(labels, "."), segments)
    )


def _candidate_patterns(address: Column) -> Column:
    """Return every combination of domain suffix and path prefix for an address."""
    parts = F.split(address, "/")
    labels = F.split(parts[0], r"\.")

    def build_suffix_patterns(_: Column, label_index: Column) -> Column:
        domain = F.slice(labels, label_index + 1, F.size(labels))
        return F.transform(
            parts, lambda _, depth: _build_address(domain, F.slice(parts, 2, depth))
        )

    return F.flatten(F.transform(labels, build_suffix_patterns))
