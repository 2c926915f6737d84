"""Queries that evaluate the classifier runs in the log of scored pairs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pairscore.operators import curves, reports
from pairscore.sources.scratch import materialize
from pairscore.sources.tables import PAIR_KEY, Tables

RUN_KEY = ("run_name",)
DEFAULT_THRESHOLD = 0.5


def positive_class_score(spark: SparkSession, folder: str) -> DataFrame:
    """Return every logged pair with its unvalidated citation probability, which may be null or NaN."""
    return reports.with_score(_read_model_scores(spark, folder)).select(
        *RUN_KEY, *PAIR_KEY, "label", "score"
    )


def apply_threshold(spark: SparkSession, folder: str) -> DataFrame:
    """Classify every pair with a valid score, labeled or not, at a threshold of 0.5."""
    predictions = reports.apply_threshold(
        reports.valid_scores(_read_model_scores(spark, folder)), DEFAULT_THRESHOLD
    )
    return predictions.select(*RUN_KEY, *PAIR_KEY, "label", "score", "decision")


def metrics_at_threshold(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each run's confusion matrix, per-class metrics and accuracy at a threshold of 0.5."""
    return reports.metrics_at_threshold(
        _read_labeled_scores(spark, folder), RUN_KEY, DEFAULT_THRESHOLD
    )


def threshold_curve(spark: SparkSession, folder: str) -> DataFrame:
    """Compute precision, recall, false positive rate and F1 at every distinct score of each run."""
    curve = curves.with_point_metrics(
        curves.compute_exact_curve(_read_labeled_scores(spark, folder), RUN_KEY)
    )
    return curve.select(*RUN_KEY, "threshold", "tp", "fp", *curves.POINT_METRICS)


def best_f1_threshold(spark: SparkSession, folder: str) -> DataFrame:
    """Find the decision threshold with the highest F1 for each run."""
    return reports.best_f1_threshold(_read_labeled_scores(spark, folder), RUN_KEY)


def curve_areas(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each run's exact ROC AUC and precision-recall AUC."""
    return curves.summarize_curve(
        curves.compute_exact_curve(_read_labeled_scores(spark, folder), RUN_KEY),
        RUN_KEY,
    ).select(*RUN_KEY, "roc_area", "pr_area")


def approx_roc_area(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate each run's ROC AUC to within 0.002, without sorting its scores."""
    example_count = (F.col("positives") + F.col("negatives")).alias("examples")
    return _coarse_summary(spark, folder).select(
        *RUN_KEY, example_count, "positives", "roc_area"
    )


def approx_best_threshold(spark: SparkSession, folder: str) -> DataFrame:
    """Find a threshold whose F1 is within 0.005 of each run's best, with exact counts at that threshold."""
    best_points = curves.with_point_metrics(_coarse_summary(spark, folder))
    return best_points.select(*RUN_KEY, "positives", "threshold", "tp", "fp", "f1_pos")


def probabilistic_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report each run's ROC AUC, best threshold and per-class metrics at that threshold."""
    return reports.probabilistic_report(_read_labeled_scores(spark, folder), RUN_KEY)


def hard_label_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report the confusion matrix, per-class metrics, ROC AUC and PR AUC of each run's logged 0/1 predictions."""
    return reports.hard_label_report(
        reports.labeled_decisions(_read_model_scores(spark, folder)), RUN_KEY
    )


def apply_best_threshold(spark: SparkSession, folder: str) -> DataFrame:
    """Classify every labeled pair with a valid score at its run's best threshold."""
    return reports.apply_best_threshold(_read_labeled_scores(spark, folder), RUN_KEY)


def select_best_run(spark: SparkSession, folder: str) -> DataFrame:
    """Report accuracy at the best threshold for each run with both classes, and flag the most accurate run."""
    report = probabilistic_report(spark, folder).filter(
        F.col("positives").between(1, F.col("examples") - 1)
    )
    runs = materialize(report.select(*RUN_KEY, "threshold", "accuracy"), "runs")
    return reports.flag_best_row(runs, "accuracy", "run_name")


def errors_by_journal(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each run's confusion matrix at its best threshold, grouped by the cited paper's journal."""
    return reports.errors_by_journal(
        apply_best_threshold(spark, folder),
        Tables(spark, folder).read("papers"),
        RUN_KEY,
    )


def top_citations_per_paper(spark: SparkSession, folder: str) -> DataFrame:
    """Return the five highest-scoring pairs for each run and citing paper."""
    return reports.top_citations(
        reports.valid_scores(_read_model_scores(spark, folder)), RUN_KEY
    )


def ranking_report(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each run's ranking metrics from the ranks of true citations among each citing paper's scored pairs."""
    return reports.ranking_report(
        reports.valid_scores(_read_model_scores(spark, folder)), RUN_KEY
    )


def _read_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    return Tables(spark, folder).read("model_scores")


def _read_labeled_scores(spark: SparkSession, folder: str) -> DataFrame:
    return reports.labeled_scores(_read_model_scores(spark, folder)).select(
        *RUN_KEY, *PAIR_KEY, "label", "score"
    )


def _coarse_summary(spark: SparkSession, folder: str) -> DataFrame:
    return curves.summarize_curve(
        curves.compute_coarse_curve(_read_labeled_scores(spark, folder), RUN_KEY),
        RUN_KEY,
    )
