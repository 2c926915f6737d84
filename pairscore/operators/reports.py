"""Evaluation metrics for classifier scores and binary predictions.

``by`` lists the grouping columns that identify each classifier's rows. It may be empty, but the
columns must not contain nulls. Empty groups produce no output row.
"""

from collections.abc import Sequence

from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pairscore.functions.measures import (
    ACCURACY_EXPR,
    CONFUSION_CELLS,
    METRIC_EXPRS,
    confusion_counts,
)
from pairscore.operators.curves import (
    compute_exact_curve,
    summarize_curve,
    with_ranks,
    with_point_metrics,
)
from pairscore.operators.joins import lookup_join, salted_join
from pairscore.operators.ranking import top_per_group

# Metrics reported for each model in a comparison.
SUMMARY_METRICS = (
    "examples",
    "positives",
    *CONFUSION_CELLS,
    "f1_pos",
    "accuracy",
    "roc_area",
)

_COUNT_EXPRS = ("tp + fp + tn + fn AS examples", "tp + fn AS positives")


def with_score(predictions: DataFrame) -> DataFrame:
    """Add ``score``, the second element of ``probability``, which is an array or an ML vector."""
    probability = F.col("probability")
    if isinstance(predictions.schema["probability"].dataType, VectorUDT):
        probability = F.when(probability.isNotNull(), vector_to_array(probability))
    return predictions.withColumn("score", F.get(probability, 1))


def valid_scores(predictions: DataFrame) -> DataFrame:
    """Apply ``with_score`` and keep rows with a score in [0, 1], which excludes null and NaN."""
    return with_score(predictions).filter("score >= 0 AND score <= 1")


def labeled_scores(predictions: DataFrame) -> DataFrame:
    """Return the rows of ``valid_scores`` that have a 0/1 label to evaluate against."""
    return valid_scores(predictions).filter("label IN (0, 1)")


def labeled_decisions(predictions: DataFrame) -> DataFrame:
    """Return the rows whose ``label`` and ``prediction`` are each 0 or 1."""
    return predictions.filter("label IN (0, 1) AND prediction IN (0, 1)")


def apply_threshold(scored: DataFrame, threshold: float) -> DataFrame:
    """Add ``decision``: 1.0 where the score is at least the threshold, else 0.0."""
    return scored.withColumn("decision", (F.col("score") >= threshold).cast("double"))


def confusion_matrix(
    predictions: DataFrame, by: Sequence[str], prediction_col: str = "prediction"
) -> DataFrame:
    """Count ``tp``, ``fp``, ``tn`` and ``fn`` per group in one aggregation. Supports streaming DataFrames."""
    return (
        predictions.groupBy(*by)
        .agg(*confusion_counts(prediction_col))
        .filter("tp + fp + tn + fn > 0")
    )


def metrics_at_threshold(
    scored: DataFrame, by: Sequence[str], threshold: float = 0.5
) -> DataFrame:
    """Compute the confusion matrix, per-class metrics and accuracy at the given threshold."""
    return confusion_matrix(
        apply_threshold(scored, threshold), by, "decision"
    ).selectExpr("*", *METRIC_EXPRS, ACCURACY_EXPR)


def hard_label_report(predictions: DataFrame, by: Sequence[str]) -> DataFrame:
    """Evaluate 0/1 predictions. Their curve has two points, so ROC and PR AUC follow from the confusion matrix."""
    metrics = confusion_matrix(predictions, by).selectExpr(
        *by, *_COUNT_EXPRS, *CONFUSION_CELLS, *METRIC_EXPRS, ACCURACY_EXPR
    )
    base_rate = "positives / examples"
    first_precision = f"if(tp + fp > 0, precision_pos, {base_rate})"
    return metrics.selectExpr(
        "*",
        "CASE positives WHEN 0 THEN 0 WHEN examples THEN 1 ELSE (recall_pos + recall_neg) / 2 END AS roc_area",
        f"recall_pos * {first_precision} + (1 - recall_pos) * ({first_precision} + {base_rate}) / 2 AS pr_area",
    )


def probabilistic_report(scored: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute the exact ROC AUC, the threshold with the best F1, and all metrics at that threshold."""
    summary = summarize_curve(compute_exact_curve(scored, by), by).selectExpr(
        "*", "negatives - fp AS tn", "positives - tp AS fn"
    )
    return summary.selectExpr(
        *by,
        *_COUNT_EXPRS,
        "roc_area",
        "threshold",
        *CONFUSION_CELLS,
        *METRIC_EXPRS,
        ACCURACY_EXPR,
    )


def margin_report(predictions: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute ``SUMMARY_METRICS`` for each group's 0/1 predictions, using ``margin`` for the ROC AUC."""
    roc_auc = summarize_curve(
        compute_exact_curve(predictions.withColumn("score", F.col("margin")), by), by
    ).select(*by, "roc_area")
    return (
        hard_label_report(predictions, by)
        .drop("roc_area")
        .join(roc_auc, list(by))
        .select(*by, *SUMMARY_METRICS)
    )


def with_global_rank(labeled: DataFrame, metric_col: str) -> DataFrame:
    """Add ``place``: 1 plus the number of rows with a higher ``metric_col``. Avoids a single-partition sort."""
    keyed = labeled.withColumn("threshold", F.expr(f"{metric_col} + 0D"))
    curve = compute_exact_curve(keyed.selectExpr("threshold AS score", "label"), [])
    ranks = curve.selectExpr("threshold", "tp - pos + fp - neg + 1 AS place")
    return salted_join(keyed, ranks, ["threshold"]).select(*labeled.columns, "place")


def best_f1_threshold(scored: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return the threshold that maximizes F1, with its precision and recall. Ties go to the highest threshold."""
    summary = with_point_metrics(summarize_curve(compute_exact_curve(scored, by), by))
    return summary.selectExpr(*by, "threshold", "precision_pos", "recall_pos", "f1_pos")


def apply_best_threshold(scored: DataFrame, by: Sequence[str]) -> DataFrame:
    """Add ``decision``: 1.0 where the score is at least its group's ``best_f1_threshold``, else 0.0."""
    thresholds = best_f1_threshold(scored, by).select(*by, "threshold")
    return lookup_join(scored, thresholds, by).selectExpr(
        *scored.columns, "double(score >= threshold) AS decision"
    )


def flag_best_row(report: DataFrame, metric_col: str, key: str) -> DataFrame:
    """Add ``chosen``, true only for the highest ``metric_col``. Ties go to the smallest ``key``, which must be unique."""
    best_key = report.orderBy(F.desc(metric_col), key).limit(1).select(key)
    return report.withColumn("chosen", F.col(key) == best_key.scalar())


def errors_by_journal(
    predictions: DataFrame, papers: DataFrame, by: Sequence[str]
) -> DataFrame:
    """Compute the confusion matrix of ``decision`` per group and cited paper's journal (null if missing).

    A paper with several rows is assigned the journal that sorts first, so no prediction is counted twice.
    """
    journals = papers.groupBy(F.expr("id AS dst_id")).agg(
        F.expr("min(journal) AS journal")
    )
    # Pre-aggregate to one row per group and cited paper so that highly cited papers do not skew the join.
    with_journal = confusion_matrix(predictions, [*by, "dst_id"], "decision").join(
        journals, "dst_id", "left"
    )
    counts = with_journal.groupBy(*by, "journal").agg(
        *(F.expr(f"sum({cell}) AS {cell}") for cell in CONFUSION_CELLS)
    )
    return counts.selectExpr("*", ACCURACY_EXPR)


def top_citations(scored: DataFrame, by: Sequence[str], k: int = 5) -> DataFrame:
    """Return each citing paper's top ``k`` citations, excluding self-citations. Duplicates keep their highest score."""
    max_scores = (
        scored.filter("src_id != dst_id")
        .groupBy(*by, "src_id", "dst_id")
        .agg(F.expr("max(score) AS score"))
    )
    top_k = top_per_group(max_scores, [*by, "src_id"], "score", "dst_id", k)
    return top_k.select(*by, "src_id", "place", "dst_id", "score")


def ranking_report(scored: DataFrame, by: Sequence[str], k: int = 5) -> DataFrame:
    """Compute mean ranking metrics over citing papers with a true citation, ranked as in ``top_citations``.

    A pair is a hit if any of its rows has label 1. All other pairs stay in the ranking as misses.
    """
    paper_keys = [*by, "src_id"]
    grouped = scored.filter("src_id != dst_id").groupBy(*paper_keys, "dst_id")
    pairs = grouped.agg(
        F.expr("max(score) AS score"), F.expr("max(int(label <=> 1)) AS label")
    )
    hits = (
        with_ranks(pairs, paper_keys, "dst_id").filter("label = 1").groupBy(*paper_keys)
    )
    per_paper = hits.agg(
        F.expr("count(*) AS hits"),
        F.expr(f"count_if(place <= {k}) AS top_hits"),
        F.expr("min(place) AS first_place"),
        F.expr("avg(tp / place) AS average_precision"),
    )
    return per_paper.groupBy(*by).agg(
        F.expr("count(*) AS citing_papers"),
        F.expr(f"avg(top_hits / {k}) AS precision_at_{k}"),
        F.expr(f"avg(top_hits / hits) AS recall_at_{k}"),
        F.expr("avg(1 / first_place) AS mean_reciprocal_rank"),
        F.expr("avg(average_precision) AS mean_average_precision"),
    )
