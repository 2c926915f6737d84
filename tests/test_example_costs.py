"""Test the shuffle and storage costs of building training examples."""

from pyspark.sql import functions as F

from pairscore.operators.features import assemble_features
from pairscore.plans.preparation import store_examples, store_profiles
from tests.costs import bytes_moved, make_synthetic_graph


def test_weighting_counts_after_joins_gives_same_vectors_with_less_shuffle(
    spark, without_broadcasts, tmp_path
):
    papers, pairs = make_synthetic_graph(spark)
    weights, profiles = store_profiles(papers, (), f"{tmp_path}/profiles")
    with bytes_moved(spark) as early_weighting_bytes:
        expected = sorted(assemble_features(pairs, weights.weigh(profiles)).collect())
    with bytes_moved(spark) as late_weighting_bytes:
        assert sorted(assemble_features(pairs, profiles, weights).collect()) == expected
    assert late_weighting_bytes["shuffled"] < 0.9 * early_weighting_bytes["shuffled"]


def test_store_examples_evaluates_input_pairs_once(spark, without_broadcasts, tmp_path):
    papers, pairs = make_synthetic_graph(spark, papers=20)
    calls = spark.sparkContext.accumulator(0)
    tracked_pairs = pairs.withColumn(
        "src_id", F.udf(lambda key: calls.add(1) or key)("src_id")
    )
    examples = store_examples(
        papers,
        tracked_pairs.withColumn("example_set", F.lit("train")),
        (),
        f"{tmp_path}/examples",
    )
    assert examples.train.count() == calls.value == 20


def test_vectors_shared_by_train_and_test_are_stored_once(
    spark, without_broadcasts, tmp_path
):
    papers, pairs = make_synthetic_graph(spark)
    sizes = []
    for splits in (["train"], ["train", "test"]):
        path = tmp_path / "-".join(splits)
        examples = store_examples(
            papers,
            pairs.withColumn("example_set", F.explode(F.lit(splits))),
            (),
            str(path),
        )
        sizes.append(sum(file.stat().st_size for file in path.rglob("*.parquet")))
    assert examples.train.count() == 1_000
    assert sorted(examples.train.collect()) == sorted(examples.test.collect())
    assert sizes[1] < 1.3 * sizes[0]
