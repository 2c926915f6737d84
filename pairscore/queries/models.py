"""Queries that fit classifiers on the stored graph and score its candidate pairs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pairscore.learners import LEARNERS, NaiveBayes, RandomForest
from pairscore.operators import merges, text
from pairscore.operators.features import (
    PAIR_FEATURES,
    assemble_features,
    build_train_test_examples,
)
from pairscore.operators.pairs import label_candidates
from pairscore.plans import backtest, feature_sets, retraining, training
from pairscore.plans.preparation import store_profiles, weighed_profiles
from pairscore.plans.scoring import Scorer, score_candidates, suggest_citations
from pairscore.queries.features import materialize_examples
from pairscore.sources.lines import CANDIDATE_PAIRS, parse_identified_papers
from pairscore.sources.scratch import (
    REPEATED_VECTOR_WRITE_OPTIONS,
    Scratch,
    new_scratch_path,
    write_table,
)
from pairscore.sources.tables import Tables


def logistic_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each candidate's citation probability with logistic regression."""
    return _scores(spark, folder, "logistic")


def logistic_margin_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """Rank all candidates by logistic margin, which distinguishes pairs whose scores round to the same value."""
    examples = materialize_examples(Tables(spark, folder))
    return training.rank_by_margin(LEARNERS["logistic"], examples.train, examples.test)


def naive_bayes_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each candidate's citation probability with multinomial naive Bayes."""
    return _scores(spark, folder, "naive_bayes")


def linear_svm_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each candidate's signed margin and prediction with a linear support vector machine."""
    return _scores(spark, folder, "linear_svm")


def boosted_tree_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each candidate's citation probability with two boosted trees of depth 2."""
    return _scores(spark, folder, "boosted_tree")


def decision_tree_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each candidate's citation probability with a decision tree of depth 5."""
    return _scores(spark, folder, "decision_tree")


def random_forest_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each candidate's citation probability with a random forest of 20 trees of depth 5."""
    return _scores(spark, folder, "random_forest")


def mlp_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each candidate's citation probability with a multilayer perceptron (one hidden layer of 4 units)."""
    return _scores(spark, folder, "mlp")


def naive_bayes_model(spark: SparkSession, folder: str) -> DataFrame:
    """Return the fitted naive Bayes parameters: a log prior per label and a log weight per label and feature."""
    tables = Tables(spark, folder)
    with Scratch(spark, "profiles") as scratch:
        weights, profiles = store_profiles(
            tables.read_texts("papers"), tables.stop_words(), scratch.new_path()
        )
        return NaiveBayes().parameters(
            assemble_features(tables.read("train_pairs"), profiles, weights)
        )


def compare_classifiers(spark: SparkSession, folder: str) -> DataFrame:
    """Fit all seven learners on the same examples and rank them by F1 on the same candidates."""
    examples = materialize_examples(Tables(spark, folder))
    return training.compare_learners(
        LEARNERS, examples.train, examples.test, new_scratch_path(spark, "comparison")
    )


def compare_feature_sets(spark: SparkSession, folder: str) -> DataFrame:
    """Evaluate a decision tree on pair features, TF-IDF, both, and both plus similarity and neighbour features."""
    tables = Tables(spark, folder)
    pairs = build_train_test_examples(
        *map(tables.read, ("train_pairs", "test_pairs", "citation_edges"))
    )
    return feature_sets.compare_feature_sets(
        tables.read_texts("papers"), pairs, tables.stop_words()
    )


def backtest_by_year(spark: SparkSession, folder: str) -> DataFrame:
    """Backtest naive Bayes on each year's pairs, training only on data from earlier years."""
    tables = Tables(spark, folder)
    return backtest.backtest_by_year(
        tables.read_texts("papers"), tables.read("train_pairs"), tables.stop_words()
    )


def suggest_missing_citations(spark: SparkSession, folder: str) -> DataFrame:
    """Suggest each paper's top five citations among unlabeled two-hop pairs, flagging ground-truth matches."""
    tables = Tables(spark, folder)
    suggestions = suggest_citations(
        tables.read_texts("papers"), tables.read("train_pairs"), tables.stop_words()
    )
    labeled_suggestions = label_candidates(suggestions, tables.read("citation_edges"))
    return labeled_suggestions.selectExpr(*suggestions.columns, "label = 1 AS in_truth")


def retrain_on_delivery(spark: SparkSession, folder: str) -> DataFrame:
    """Compare models trained with and without the delivery on held-out pairs, and save the better one."""
    tables = Tables(spark, folder)
    pair_tables = map(tables.read, ("train_pairs", "test_pairs", "citation_edges"))
    line_tables = map(
        tables.read, ("paper_lines", "train_lines", "test_lines", "citation_lines")
    )
    stored_graph = retraining.Graph(tables.read_texts("papers"), *pair_tables)
    delivery = retraining.Graph(*line_tables)
    return retraining.retrain_on_delivery(
        stored_graph,
        delivery,
        tables.stop_words(),
        new_scratch_path(spark, "retraining"),
    )


def score_with_saved_model(spark: SparkSession, folder: str) -> DataFrame:
    """Fit and save a naive Bayes model on the stored graph, then load it to score the delivered candidates."""
    tables = Tables(spark, folder)
    work_dir = new_scratch_path(spark, "scoring")
    papers = tables.read_texts("papers")
    Scorer.fit(papers, tables.read("train_pairs"), tables.stop_words()).save(
        spark, f"{work_dir}/scorer"
    )

    merged_papers = merges.upsert_papers(
        papers, parse_identified_papers(tables.read("paper_lines")).rows
    )
    candidates = CANDIDATE_PAIRS.parse(tables.read("test_lines")).rows
    materialized_papers = write_table(
        merged_papers, f"{work_dir}/papers", compression="zstd"
    )
    return score_candidates(
        candidates, materialized_papers, f"{work_dir}/scorer", f"{work_dir}/scores"
    )


def forest_feature_importance(spark: SparkSession, folder: str) -> DataFrame:
    """Fit a random forest and report each feature's split count and importance (share of total gain).

    Each vector index maps to a pair feature name, or to an abstract hash bucket and its most frequent token.
    """
    tables = Tables(spark, folder)
    papers = tables.read_texts("papers")
    stop_words = tables.stop_words()
    with weighed_profiles(papers, stop_words) as (_, profiles), Scratch(
        spark, "examples"
    ) as scratch:
        train = scratch.materialize(
            assemble_features(tables.read("train_pairs"), profiles),
            **REPEATED_VECTOR_WRITE_OPTIONS,
        )
        importances = spark.createDataFrame(RandomForest().importances(train))

    bucket = F.col("slot") - len(PAIR_FEATURES)
    feature_name = F.coalesce(
        F.get(F.lit(list(PAIR_FEATURES)), "slot"),
        F.format_string("abstract_bucket_%d", bucket),
    )
    named_importances = importances.withColumns(
        {"feature": feature_name, "bucket": F.when(bucket >= 0, bucket)}
    )
    with_bucket_stats = named_importances.join(
        text.bucket_collision_stats(text.clean_papers(papers, stop_words)),
        "bucket",
        "left",
    )
    return with_bucket_stats.select(
        "slot", "feature", "bucket", "top_token", "splits", "importance"
    )


def _scores(spark: SparkSession, folder: str, learner: str) -> DataFrame:
    examples = materialize_examples(Tables(spark, folder))
    return training.predict(LEARNERS[learner], examples.train, examples.test)
