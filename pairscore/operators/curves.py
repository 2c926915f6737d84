"""Threshold curves: true and false positive counts at each decision threshold.

Input rows have a ``score`` and a 0/1 ``label``; ``group_columns`` identifies the classifier that each row
belongs to. A curve has one row per group and ``threshold``, with label counts at that point
(``pos``, ``neg``), at or above it (``tp``, ``fp``) and for the whole group (``positives``, ``negatives``).

Computing a curve scans the input more than once, so pass a materialized table rather than an expensive plan.
"""

import math
from collections.abc import Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pairscore.functions.measures import safe_divide_sql
from pairscore.functions.vectors import double_array
from pairscore.operators.joins import lookup_join, shuffle_partitions

# A coarse curve has a point at each quantile cut and one between cuts: at most 999 thresholds per group.
COARSE_THRESHOLD_COUNT = 499
_QUANTILE_ACCURACY = 20_000

POINT_METRICS = {
    "precision_pos": safe_divide_sql("tp", "tp + fp"),
    "recall_pos": safe_divide_sql("tp", "positives"),
    "false_positive_rate": safe_divide_sql("fp", "negatives"),
    "f1_pos": safe_divide_sql("2 * tp", "tp + fp + positives"),
}


def compute_exact_curve(
    scored: DataFrame, group_columns: Sequence[str], weight: str = "1"
) -> DataFrame:
    """Compute a curve with a point at every distinct score. ``weight`` names a column of frequency weights.

    To avoid processing a whole group in one task, scores are split into buckets of roughly equal size.
    Cumulative sums are computed within each bucket, then offset by the totals of the higher buckets.
    """
    bucketed = _with_score_range(scored)
    bucket_keys = [*group_columns, "score_range"]
    count_exprs = _label_counts(weight)
    points = bucketed.groupBy(*bucket_keys, "threshold").agg(*count_exprs)
    bucket_offsets = _with_cumulative_counts(
        bucketed.groupBy(*bucket_keys).agg(*count_exprs), group_columns, "score_range"
    ).selectExpr(
        *bucket_keys,
        "tp - pos AS tp_above",
        "fp - neg AS fp_above",
        "positives",
        "negatives",
    )
    running_window = _window_sql(bucket_keys, "threshold")
    return points.join(bucket_offsets, bucket_keys).selectExpr(
        *group_columns,
        "threshold",
        "pos",
        "neg",
        f"tp_above + sum(pos) {running_window} AS tp",
        f"fp_above + sum(neg) {running_window} AS fp",
        "positives",
        "negatives",
    )


def with_ranks(
    scored: DataFrame, group_columns: Sequence[str], tiebreaker: str
) -> DataFrame:
    """Add ``place`` (rank in the group by descending score, then ``tiebreaker``) and ``tp`` (cumulative positives).

    As in ``compute_exact_curve``, each score bucket is ranked separately.
    """
    bucketed = _with_score_range(scored)
    bucket_keys = [*group_columns, "score_range"]
    bucket_counts = _with_cumulative_counts(
        bucketed.groupBy(*bucket_keys).agg(*_label_counts("1")),
        group_columns,
        "score_range",
    )
    running_window = f"OVER (PARTITION BY {', '.join(bucket_keys)} ORDER BY threshold DESC, {tiebreaker} ROWS UNBOUNDED PRECEDING)"
    joined = bucketed.join(
        bucket_counts.selectExpr(
            *bucket_keys, "tp - pos AS tp_above", "fp - neg AS fp_above"
        ),
        bucket_keys,
    )
    return joined.selectExpr(
        *scored.columns,
        f"tp_above + fp_above + count(*) {running_window} AS place",
        f"tp_above + count_if(label = 1) {running_window} AS tp",
    )


def compute_coarse_curve(scored: DataFrame, group_columns: Sequence[str]) -> DataFrame:
    """Compute fewer than 1,000 exact curve points per group, in two scans that shuffle only aggregates.

    The cuts are quantiles of the positive-class scores, and a score equal to a cut gets its own point.
    At most 0.22% of the positives therefore fall between two cuts, regardless of class imbalance,
    ties or score skew. The ROC AUC error is at most half that fraction, and the error in the best F1
    is at most twice that fraction.
    """
    probabilities = double_array(
        step / (COARSE_THRESHOLD_COUNT - 1) for step in range(COARSE_THRESHOLD_COUNT)
    )
    quantiles = F.array_distinct(
        F.percentile_approx("score", probabilities, _QUANTILE_ACCURACY)
    )
    cuts = (
        scored.filter("label = 1").groupBy(*group_columns).agg(quantiles.alias("cuts"))
    )

    # Unrolled binary search for the number of cuts less than or equal to the score.
    bucketed = lookup_join(
        scored.selectExpr(*group_columns, "score", "label", "0 AS reached"),
        cuts,
        group_columns,
        "left",
    )
    for step in (
        2**power for power in reversed(range(COARSE_THRESHOLD_COUNT.bit_length()))
    ):
        probe = f"reached + {step}"
        bucketed = bucketed.withColumn(
            "reached", F.expr(f"if(get(cuts, {probe} - 1) <= score, {probe}, reached)")
        )

    grouped = bucketed.groupBy(
        *group_columns, "reached", F.expr("score <=> get(cuts, reached - 1) AS on_cut")
    )
    point_counts = grouped.agg(
        F.expr("min(score) AS threshold"), *_label_counts("1")
    ).drop("reached", "on_cut")
    return _with_cumulative_counts(point_counts, group_columns, "threshold")


def with_point_metrics(points: DataFrame) -> DataFrame:
    """Add the ``POINT_METRICS`` columns to each curve point."""
    return points.selectExpr(
        "*", *(f"{formula} AS {name}" for name, formula in POINT_METRICS.items())
    )


def summarize_curve(curve: DataFrame, group_columns: Sequence[str]) -> DataFrame:
    """Return one row per group with its totals, ``roc_area``, ``pr_area`` and the point with the highest F1.

    F1 ties are broken by the highest ``threshold``. Both areas are 0 without positives and 1 without negatives.
    Subtracting a point's own counts gives the previous point, so trapezoidal integration needs no sort.
    """
    previous_precision = (
        "coalesce(try_divide(tp - pos, tp - pos + fp - neg), precision_pos)"
    )
    grouped = with_point_metrics(curve).groupBy(
        *group_columns, "positives", "negatives"
    )
    return grouped.agg(
        F.expr("sum(neg * (tp - pos / 2)) AS ordered_pairs"),
        F.expr(
            f"sum(pos * (precision_pos + {previous_precision}) / 2) AS precision_sum"
        ),
        F.expr("max(struct(f1_pos, threshold, tp, fp)) AS best"),
    ).selectExpr(
        *group_columns,
        "positives",
        "negatives",
        f"if(negatives = 0, 1, {safe_divide_sql('ordered_pairs', 'double(positives) * negatives')}) AS roc_area",
        f"{safe_divide_sql('precision_sum', 'positives')} AS pr_area",
        "best.threshold",
        "best.tp",
        "best.fp",
    )


def _label_counts(weight: str) -> list[Column]:
    return [
        F.expr(f"sum(if(label = 1, {weight}, 0)) AS pos"),
        F.expr(f"sum(if(label = 0, {weight}, 0)) AS neg"),
    ]


def _window_sql(
    partition_columns: Sequence[str], order_column: str | None = None
) -> str:
    """Build a SQL window over the whole partition or, if given, a running window by descending ``order_column``."""
    partition = (
        f"PARTITION BY {', '.join(partition_columns)}" if partition_columns else ""
    )
    frame = (
        f"ORDER BY {order_column} DESC ROWS UNBOUNDED PRECEDING" if order_column else ""
    )
    return f"OVER ({partition} {frame})"


def _with_cumulative_counts(
    counts: DataFrame, group_columns: Sequence[str], order_column: str
) -> DataFrame:
    """Add running and total sums of ``pos`` and ``neg``. Assumes a bounded number of rows per group."""
    running_window = _window_sql(group_columns, order_column)
    group_window = _window_sql(group_columns)
    return counts.selectExpr(
        "*",
        f"sum(pos) {running_window} AS tp",
        f"sum(neg) {running_window} AS fp",
        f"sum(pos) {group_window} AS positives",
        f"sum(neg) {group_window} AS negatives",
    )


def _with_score_range(scored: DataFrame) -> DataFrame:
    """Add ``threshold`` (the score) and its ``score_range`` bucket. Splits are computed eagerly so task retries agree."""
    num_buckets = 2 * shuffle_partitions(scored.sparkSession)
    bounds = scored.approxQuantile(
        "score",
        [step / num_buckets for step in range(1, num_buckets)],
        0.25 / num_buckets,
    )
    bucketizer = Bucketizer(
        splits=sorted({-math.inf, 0.0, *bounds, math.inf}),
        inputCol="threshold",
        outputCol="score_range",
    )
    # Adding zero normalizes -0.0 to 0.0; otherwise these equal scores would fall into different buckets.
    return bucketizer.transform(scored.withColumn("threshold", F.expr("score + 0D")))
