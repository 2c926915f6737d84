import pytest
from pyspark.sql import functions as F

from pairscore.operators import joins, pairs
from pairscore.operators.joins import grid_join, lookup_join, salted_join
from pairscore.sources.tables import PAIR_SCHEMA
from tests.comparing import assert_rows, assert_same_table
from tests.costs import bytes_moved


@pytest.fixture(scope="module")
def rows(spark):
    """Return skewed data: a hot key with distinct rows, one with duplicates, many nulls and a tail of rare keys."""
    key_expr = "CASE id % 6 WHEN 0 THEN 'hot' WHEN 1 THEN 'copies' WHEN 2 THEN NULL ELSE string(id % 500) END"
    return spark.range(0, 18_000, numPartitions=4).selectExpr(
        f"{key_expr} AS key", "if(id % 6 = 1, 0, id) AS number"
    )


@pytest.fixture(scope="module")
def lookup(spark):
    keys = ["hot", "hot", "copies", None, "unused", *map(str, range(250))]
    return spark.createDataFrame(
        [(key, index) for index, key in enumerate(keys)], "key string, place int"
    )


def largest_partition_fraction(df):
    """Return the fraction of rows in the largest partition."""
    partition_counts = (
        df.select(F.spark_partition_id().alias("task")).groupBy("task").count()
    )
    sizes = [row["count"] for row in partition_counts.collect()]
    return max(sizes) / sum(sizes)


@pytest.fixture
def without_coalescing(spark):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_plain_join(without_broadcasts, rows, lookup, how):
    assert_same_table(
        salted_join(rows, lookup, ["key"], how), rows.join(lookup, "key", how)
    )


def test_salted_join_rejects_full_outer_join(rows, lookup):
    with pytest.raises(ValueError, match="full"):
        salted_join(rows, lookup, ["key"], "full")


def test_salted_join_rejects_mismatched_key_types(spark, without_broadcasts):
    with pytest.raises(TypeError, match="same types"):
        salted_join(spark.range(5), spark.range(5).selectExpr("int(id) AS id"), ["id"])


@pytest.mark.parametrize(
    "content", ["id", "0"], ids=["distinct rows", "identical rows"]
)
def test_salted_join_distributes_hot_key(
    spark, without_broadcasts, without_coalescing, lookup, content
):
    numbers = spark.range(0, 64_000, numPartitions=32)
    skewed = numbers.selectExpr("if(id < 0, '', 'hot') AS key", f"{content} AS content")
    assert largest_partition_fraction(skewed.join(lookup, "key")) == 1
    assert largest_partition_fraction(salted_join(skewed, lookup, ["key"])) < 0.5


def test_grid_join_matches_plain_join(rows, lookup):
    assert_same_table(grid_join(rows, lookup, ["key"]), rows.join(lookup, "key"))
    assert_same_table(grid_join(lookup, rows, ["key"]), lookup.join(rows, "key"))


def test_grid_join_distributes_key_skewed_on_both_sides(spark):
    skewed = spark.range(4_000).selectExpr("id div 4000 AS key", "id")
    joined = grid_join(skewed.toDF("key", "one"), skewed.toDF("key", "other"), ["key"])
    assert tuple(joined.selectExpr("count(*)", "sum(one * other)").first()) == (
        4_000**2,
        sum(range(4_000)) ** 2,
    )
    assert largest_partition_fraction(joined) < 0.5


@pytest.mark.parametrize("limit", ["MAX_BROADCAST_ROWS", "MAX_BROADCAST_BYTES"])
def test_lookup_join_over_broadcast_limit_matches_plain_join(
    without_broadcasts, monkeypatch, rows, lookup, limit
):
    monkeypatch.setattr(joins, limit, 10)
    assert_same_table(
        lookup_join(rows, lookup, ["key"], "left"), rows.join(lookup, "key", "left")
    )


def test_papers_are_prefiltered_only_when_pairs_fit_broadcast_limit(spark, monkeypatch):
    papers = spark.createDataFrame([("a",), ("b",), ("b",), ("c",)], "id string")
    candidates = spark.createDataFrame(
        [("a", "b"), ("a", "z")], "src_id string, dst_id string"
    )
    assert_rows(pairs.papers_named_by(candidates, papers), [("a",), ("b",), ("b",)])
    monkeypatch.setattr(pairs, "MAX_BROADCAST_PAIRS", 1)
    assert pairs.papers_named_by(candidates, papers).count() == 4


def test_labeling_shuffles_citations_once(spark, without_broadcasts):
    edges = spark.range(40_000).selectExpr(
        "md5(string(id)) AS src_id", "string(id) AS dst_id"
    )
    citations = edges.union(
        spark.createDataFrame([("a", "b")] * 3 + [(None, "b")], PAIR_SCHEMA)
    )
    candidates = spark.createDataFrame(
        [("a", "b")] * 2_500 + [("b", "a"), (None, "b")], PAIR_SCHEMA
    )
    with bytes_moved(spark) as baseline_bytes:
        citations.distinct().toArrow()
    with bytes_moved(spark) as labeling_bytes:
        labeled = pairs.label_candidates(candidates, citations).toArrow()
    assert_rows(labeled, [("a", "b", 1)] * 2_500 + [("b", "a", 0), (None, "b", 0)])
    assert labeling_bytes["shuffled"] < 1.3 * baseline_bytes["shuffled"]
