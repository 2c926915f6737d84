"""Feature ablation: train and evaluate one learner on several feature sets."""

from collections.abc import Sequence
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pairscore.concurrency import run_concurrently
from pairscore.functions import vectors
from pairscore.learners import DecisionTree, Learner
from pairscore.operators.features import (
    PAIR_FEATURES,
    build_examples,
    cosine_input_columns,
    with_cosine,
    with_features,
)
from pairscore.operators.graph import compute_neighbour_features
from pairscore.operators.joins import salted_join
from pairscore.operators.reports import SUMMARY_METRICS
from pairscore.plans.preparation import weighed_profiles
from pairscore.plans.training import evaluate
from pairscore.sources.scratch import (
    REPEATED_VECTOR_WRITE_OPTIONS,
    Scratch,
    new_scratch_path,
)
from pairscore.sources.tables import PAIR_KEY

_NEIGHBOURS = ["common_neighbours", "weighted_neighbours"]
FEATURE_SETS = {
    "pair": [*PAIR_FEATURES],
    "text": ["tf_idf_to"],
    "both": [*PAIR_FEATURES, "tf_idf_to"],
    "extended": [*PAIR_FEATURES, "tf_idf_to", "cosine", *_NEIGHBOURS],
}


def compare_feature_sets(
    papers: DataFrame,
    pairs: DataFrame,
    stop_words: Sequence[str],
    learner: Learner = DecisionTree(),
) -> DataFrame:
    """Return one row of metrics per feature set for the pairs from ``build_train_test_examples``.

    The result is empty if the training or test set is empty. Examples are built once with all features.
    Neighbour features use only the training citations.
    """
    spark = papers.sparkSession
    with Scratch(spark, "feature-sets") as scratch:
        pairs = scratch.materialize(pairs)
        neighbour_features = compute_neighbour_features(
            pairs, pairs.filter("example_set = 'train' AND label = 1")
        )
        enriched_pairs = scratch.materialize(
            salted_join(
                pairs,
                neighbour_features.select(*PAIR_KEY, *_NEIGHBOURS),
                PAIR_KEY,
                "left",
            )
        )
        with weighed_profiles(papers, stop_words, keep=["abstract_tokens"]) as (
            _,
            profiles,
        ):
            cosine_inputs = cosine_input_columns()
            enriched_profiles = profiles.withColumns(cosine_inputs).drop(
                "abstract_tokens"
            )
            base_examples = build_examples(
                enriched_pairs.fillna(0, _NEIGHBOURS),
                enriched_profiles,
                list(cosine_inputs),
                maps=["weights"],
            )
            columns = ("example_set", *PAIR_KEY, "label", *FEATURE_SETS["extended"])
            examples = scratch.materialize(
                with_cosine(base_examples).select(*columns),
                **REPEATED_VECTOR_WRITE_OPTIONS,
            )
        reports = run_concurrently(
            spark,
            [
                partial(_evaluate_feature_set, learner, examples, name)
                for name in FEATURE_SETS
            ],
        )
    return spark.createDataFrame(pa.concat_tables(reports, promote_options="default"))


def _evaluate_feature_set(learner: Learner, examples: DataFrame, name: str) -> pa.Table:
    assembled = with_features(examples, FEATURE_SETS[name])
    train, test = (
        assembled.filter(F.col("example_set") == split) for split in ("train", "test")
    )
    feature_sum = F.coalesce(F.sum(vectors.value_sum("features")), F.lit(0.0))
    train_sum, train_count = train.select(feature_sum, F.count("*")).first()
    report = evaluate(
        learner, train, test, new_scratch_path(examples.sparkSession, "predictions")
    ).report
    return report.select(
        F.lit(name).alias("feature_set"),
        F.lit(vectors.width(assembled, "features")).alias("slots"),
        F.lit(train_sum).alias("train_value_sum"),
        F.lit(test.select(feature_sum).first()[0]).alias("test_value_sum"),
        F.lit(train_count).cast("long").alias("train_examples"),
        *SUMMARY_METRICS,
    ).toArrow()
