"""Streaming queries that process all available input and return the resulting sink table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pairscore.plans.preparation import store_profiles
from pairscore.plans.scoring import Scorer
from pairscore.sources.scratch import new_scratch_path
from pairscore.sources.tables import Tables
from pairscore.streaming.counts import CurrentWeights, DailyConfusion
from pairscore.streaming.deliveries import CandidateLabels, LatestPapers
from pairscore.streaming.scoring import CandidateScores


def stream_score_candidates(spark: SparkSession, folder: str) -> DataFrame:
    """Score a stream of candidate pairs with a naive Bayes model fitted before the stream starts."""
    tables = Tables(spark, folder)
    weights, profiles = store_profiles(
        tables.read_texts("papers"),
        tables.stop_words(),
        new_scratch_path(spark, "profiles"),
    )
    scorer = Scorer.fit_profiled(weights, profiles, tables.read("train_pairs"))
    scores = CandidateScores(spark, new_scratch_path(spark, "scores"))
    scores.start_profiled(
        tables.stream("test_pairs"), profiles, scorer
    ).awaitTermination()
    return scores.read()


def stream_label_candidates(spark: SparkSession, folder: str) -> DataFrame:
    """Label each distinct delivered candidate against the citation stream, regardless of arrival order."""
    tables = Tables(spark, folder)
    labels = CandidateLabels(spark, new_scratch_path(spark, "labels"))
    labels.start(
        tables.stream("test_lines"), tables.stream("citation_lines")
    ).awaitTermination()
    return labels.read()


def stream_upsert_papers(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert delivered papers, keeping the latest version of each despite late or duplicate records."""
    papers = LatestPapers(spark, new_scratch_path(spark, "papers"))
    papers.start(Tables(spark, folder).stream("paper_lines")).awaitTermination()
    return papers.read()


def stream_document_frequencies(spark: SparkSession, folder: str) -> DataFrame:
    """Incrementally compute the document frequency and IDF of each non-empty hash bucket as papers arrive."""
    tables = Tables(spark, folder)
    weights = CurrentWeights(
        spark, new_scratch_path(spark, "weights"), tables.stop_words()
    )
    weights.start(tables.stream("papers")).awaitTermination()
    return weights.read().filter(F.col("df") > 0)


def stream_daily_confusion(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the confusion matrix and accuracy per run and UTC day, assigning late rows by event time."""
    daily_confusion = DailyConfusion(spark, new_scratch_path(spark, "daily"))
    daily_confusion.start(
        Tables(spark, folder).stream("model_scores")
    ).awaitTermination()
    return daily_confusion.read()
