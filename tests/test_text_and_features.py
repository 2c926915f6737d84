import math
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.ml import Pipeline
from pyspark.ml.feature import IDF, HashingTF, StopWordsRemover, Tokenizer
from pyspark.ml.linalg import Vectors
from pyspark.sql import functions as F

from pairscore.functions import vectors
from pairscore.functions.bags import shared_items, to_bag
from pairscore.functions.text import tokens
from pairscore.operators.features import (
    assemble_features,
    build_examples,
    compare_papers,
    profile_papers,
)
from pairscore.operators.sampling import sample_rows
from pairscore.operators.text import (
    TextWeights,
    clean_papers,
    with_term_frequencies,
    english_stop_words,
)
from pairscore.plans.preparation import store_prepared_papers
from pairscore.queries.text import sample_papers
from pairscore.sources.lines import read_papers
from pairscore.sources.tables import PAPER_SCHEMA, Tables
from tests import graphs
from tests.comparing import assert_rows, sorted_rows

PAPERS = [
    (
        "1",
        "1995",
        "Gauge Theory of Strings",
        "A. Ito,B. Rao",
        "J1",
        "field field field gauge",
    ),
    ("2", "1999", "The gauge theory", "B. Rao, A. Ito", "J1", "field field spin"),
    ("3", "2001", None, None, None, None),
    ("4", "1993", None, None, None, None),
    ("5", "1999", "theory, gauge", "C. Wu", "j1", "the of"),
    ("6", "n/a", "Spin", "C. Wu", "J2", "spin"),
]


@pytest.fixture(scope="module")
def papers(spark):
    return spark.createDataFrame(PAPERS, PAPER_SCHEMA)


def count_shared_items(spark, list_pairs):
    df = spark.createDataFrame(list_pairs, "left array<string>, right array<string>")
    bags = df.select(to_bag("left").alias("left"), to_bag("right").alias("right"))
    return [row[0] for row in bags.select(shared_items("left", "right")).collect()]


def test_tokens_match_expected_values(spark):
    cases = {
        "": ([""], [""]),
        " ": ([], []),
        "a  B ": (["a", "", "b"], ["", "b"]),
        " The x.": (["", "the", "x."], ["", "x."]),
        "The of": (["the", "of"], []),
        "the, ΟΔΟΣ\tİ": (["the,", "οδος", "i̇"],) * 2,
    }
    texts = spark.createDataFrame([(text,) for text in cases], "text string")
    result = texts.select(
        "text", tokens("text"), tokens("text", ["the", "of", "a"])
    ).collect()
    assert {row[0]: tuple(row[1:]) for row in result} == cases


def test_tokens_hash_to_expected_buckets(spark):
    buckets = {"": 3372, "spin": 7409, "gauge": 8541, "é": 7903}
    cleaned = spark.createDataFrame(
        [([token],) for token in buckets], "abstract_tokens array<string>"
    )
    assert [
        row.tf.indices[0] for row in with_term_frequencies(cleaned).collect()
    ] == list(buckets.values())


def test_tf_idf_matches_spark_ml_pipeline(spark, small_graph):
    input_papers = Tables(spark, small_graph).read("papers").fillna("")
    stages = [
        Tokenizer(inputCol="abstract", outputCol="raw"),
        StopWordsRemover(inputCol="raw", outputCol="kept"),
        HashingTF(inputCol="kept", outputCol="counts", numFeatures=10_000),
        IDF(inputCol="counts", outputCol="expected"),
    ]
    reference = Pipeline(stages=stages).fit(input_papers).transform(input_papers)
    for row in (
        TextWeights.fit(input_papers, english_stop_words())
        .transform(reference)
        .collect()
    ):
        assert row.abstract_tokens == row.kept
        np.testing.assert_allclose(
            row.tf_idf.toArray(), row.expected.toArray(), rtol=1e-12
        )


def test_loaded_weights_reproduce_prepared_papers(spark, papers, tmp_path):
    prepared = store_prepared_papers(papers, ["the", "of"], str(tmp_path))
    weights = TextWeights.load(spark, str(tmp_path / "weights"))
    assert (weights.paper_rows, sorted(weights.stop_words)) == (6, ["of", "the"])
    assert (
        weights.transform(papers).orderBy("id").collect()
        == prepared.orderBy("id").collect()
    )


items = st.lists(st.sampled_from(["x", "y", "", "x,", " 1", "1", "x1"]), max_size=12)


@settings(max_examples=15, deadline=None, database=None)
@given(st.lists(st.tuples(items, items), min_size=20, max_size=40))
def test_shared_items_equals_multiset_intersection_size(spark, list_pairs):
    assert count_shared_items(spark, list_pairs) == [
        (Counter(left) & Counter(right)).total() for left, right in list_pairs
    ]


def test_shared_items_handles_long_and_null_lists(spark):
    long_text = [f"w{n % 50_000}" for n in range(200_000)] + ["x"] * 5_000
    list_pairs = [
        (long_text, long_text[25_000:]),
        (long_text, ["x", "x", "w1"]),
        (None, ["x"]),
    ]
    assert count_shared_items(spark, list_pairs) == [180_000, 3, 0]


def test_pair_features_match_expected_values(spark, papers):
    expected = [
        ("1", "2", 2, 1, 2, 4, 1),
        ("2", "1", 2, 1, 2, 4, 1),
        ("3", "4", 1, 1, 1, 8, 1),
        ("1", "3", 0, 0, 0, 6, 0),
        ("2", "5", 1, 0, 0, 0, 0),
        ("2", "6", 0, 0, 1, None, 0),
    ]
    pairs = spark.createDataFrame(
        [row[:2] for row in expected] + [("1", "9")], "src_id string, dst_id string"
    )
    assert_rows(
        compare_papers(pairs, profile_papers(clean_papers(papers, ["the", "of"]))),
        expected,
    )


def test_examples_with_invalid_year_or_null_label_are_dropped(spark, papers):
    labeled = [
        ("1", "2", 1),
        ("1", "3", 2),
        ("1", "4", None),
        ("1", "6", 1),
        ("6", "1", 0),
    ]
    pairs = spark.createDataFrame(labeled, "src_id string, dst_id string, label int")
    examples = build_examples(pairs, profile_papers(clean_papers(papers)))
    assert_rows(
        examples.select("src_id", "dst_id", "label"), [("1", "2", 1.0), ("1", "3", 0.0)]
    )


def test_feature_vector_concatenates_pair_features_and_cited_paper_tf_idf(
    spark, papers
):
    prepared = TextWeights.fit(papers, ["the", "of"]).transform(papers)
    pair = spark.createDataFrame([("1", "2")], "src_id string, dst_id string")
    vector = (
        assemble_features(pair, profile_papers(prepared, keep=["tf_idf"]))
        .first()
        .features
    )
    cited_tf_idf = prepared.filter("id = '2'").first().tf_idf
    assert vector.toArray().tolist() == [2, 1, 2, 4, 1, *cited_tf_idf.toArray()]


@pytest.mark.parametrize("size", [7, 500])
def test_vector_expressions_support_dense_and_sparse_vectors(spark, size):
    dense = Vectors.dense(np.arange(size) % 5)
    sparse = Vectors.sparse(size, {index: index / 2 for index in range(1, size, 2)})
    df = spark.createDataFrame([(dense, sparse)], ["dense", "sparse"])
    maps = df.withColumns(
        {"left": vectors.as_map("dense"), "right": vectors.as_map("sparse")}
    )
    result = maps.select(
        vectors.dot("left", "right"),
        vectors.length("sparse"),
        vectors.value_sum("dense"),
    ).first()
    assert tuple(result) == pytest.approx(
        (dense.dot(sparse), sparse.norm(2), dense.norm(1))
    )


def test_duplicate_rows_are_sampled_independently(spark, tmp_path):
    rows = (
        PAPERS[:1] * 3_000
        + [(None,) * 6] * 2_000
        + [(str(n), "2020", "", "", "", "") for n in range(4_000)]
    )
    data_dir = graphs.write_tables(tmp_path, {"papers": rows})
    sampled = sorted_rows(sample_papers(spark, data_dir))
    assert sampled == sorted_rows(sample_papers(spark, data_dir))
    assert not Counter(sampled) - Counter(rows)
    sampled_per_year = Counter(paper[1] for paper in sampled)
    for year, count in Counter(paper[1] for paper in rows).items():
        assert abs(sampled_per_year[year] - count / 10) <= 1.2 * math.sqrt(count)


def test_sample_depends_on_seed_but_not_partitioning(spark):
    numbers = spark.range(2_000)
    assert sorted_rows(sample_rows(numbers.repartition(7, F.col("id")))) == sorted_rows(
        sample_rows(numbers.coalesce(1))
    )
    assert sorted_rows(sample_rows(numbers, seed=1)) != sorted_rows(
        sample_rows(numbers, seed=2)
    )
    assert (sample_rows(numbers, 0).count(), sample_rows(numbers, 1).count()) == (
        0,
        2_000,
    )


def test_duplicate_csv_lines_are_sampled_independently(spark, tmp_path):
    (tmp_path / "papers.csv").write_text("1,2020,The same line,,,\n" * 3_000)
    assert (
        240
        < sample_rows(read_papers(spark, str(tmp_path / "papers.csv"))).count()
        < 360
    )
