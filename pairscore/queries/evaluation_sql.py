"""DuckDB SQL equivalents of the evaluation queries."""


def _safe_divide(numerator: str, denominator: str) -> str:
    return f"coalesce(({numerator}) / nullif({denominator}, 0), 0)"


def confusion_counts_sql(predicted: str) -> str:
    """Return SQL for the four confusion matrix counts, where ``predicted`` is true for a predicted citation."""
    return f"""
    count(*) FILTER ({predicted} AND label = 1) AS tp, count(*) FILTER ({predicted} AND label = 0) AS fp,
    count(*) FILTER (NOT ({predicted}) AND label = 0) AS tn, count(*) FILTER (NOT ({predicted}) AND label = 1) AS fn"""


ACCURACY = "(tp + tn) / (tp + fp + tn + fn) AS accuracy"

_METRIC_EXPRS = f"""
    tp, fp, tn, fn,
    {_safe_divide("tp", "tp + fp")} AS precision_pos, {_safe_divide("tp", "tp + fn")} AS recall_pos,
    {_safe_divide("2 * precision_pos * recall_pos", "precision_pos + recall_pos")} AS f1_pos,
    {_safe_divide("tn", "tn + fn")} AS precision_neg, {_safe_divide("tn", "tn + fp")} AS recall_neg,
    {_safe_divide("2 * precision_neg * recall_neg", "precision_neg + recall_neg")} AS f1_neg,
    {ACCURACY}"""

# CTEs that compute the threshold curve, AUCs and report from a ``rated`` table of run_name, score and label.
REPORT_CTES = f"""
running AS (
    SELECT DISTINCT run_name, score AS threshold,
           count(*) FILTER (label = 1) OVER at_or_above AS tp, count(*) FILTER (label = 0) OVER at_or_above AS fp,
           count(*) FILTER (label = 1) OVER whole_run AS positives,
           count(*) FILTER (label = 0) OVER whole_run AS negatives
    FROM rated
    WINDOW whole_run AS (PARTITION BY run_name), at_or_above AS (PARTITION BY run_name ORDER BY score DESC)
), curve AS MATERIALIZED (
    SELECT *, tp / (tp + fp) AS precision_pos, {_safe_divide("tp", "positives")} AS recall_pos,
           {_safe_divide("fp", "negatives")} AS false_positive_rate, 2 * tp / (tp + fp + positives) AS f1_pos
    FROM running
), trapezoids AS (
    SELECT run_name, recall_pos, false_positive_rate,
           (false_positive_rate - lag(false_positive_rate, 1, 0) OVER falling)
               * (recall_pos + lag(recall_pos, 1, 0) OVER falling) / 2 AS roc_part,
           (recall_pos - lag(recall_pos, 1, 0) OVER falling)
               * (precision_pos + lag(precision_pos, 1, precision_pos) OVER falling) / 2 AS pr_part
    FROM curve
    WINDOW falling AS (PARTITION BY run_name ORDER BY threshold DESC)
), areas AS (
    SELECT run_name, sum(roc_part) + (1 - max(false_positive_rate)) * (1 + max(recall_pos)) / 2 AS roc_area,
           sum(pr_part) AS pr_area
    FROM trapezoids
    GROUP BY run_name
), best AS (
    SELECT * FROM curve QUALIFY row_number() OVER (PARTITION BY run_name ORDER BY f1_pos DESC, threshold DESC) = 1
), report AS (
    SELECT run_name, tp + fp + tn + fn AS examples, tp + fn AS positives, roc_area, threshold, {_METRIC_EXPRS}
    FROM (SELECT run_name, threshold, tp, fp, negatives - fp AS tn, positives - tp AS fn FROM best)
    JOIN areas USING (run_name)
)"""

# Parquet statistics exclude NaN, so DuckDB may skip a range filter that only NaN would fail.
_SCORED_CTES = """
scored AS (
    SELECT run_name, src_id, dst_id, label, probability[2] AS score FROM model_scores
), valid AS (
    SELECT * FROM scored WHERE score BETWEEN 0 AND 1 AND NOT isnan(score)
), rated AS (
    SELECT * FROM valid WHERE label IN (0, 1)
)"""

POSITIVE_CLASS_SCORE_SQL = f"WITH {_SCORED_CTES} SELECT * FROM scored"

APPLY_THRESHOLD_SQL = (
    f"WITH {_SCORED_CTES} SELECT *, (score >= 0.5)::DOUBLE AS decision FROM valid"
)

METRICS_AT_THRESHOLD_SQL = f"""
WITH {_SCORED_CTES}
SELECT run_name, {_METRIC_EXPRS} FROM (SELECT run_name, {confusion_counts_sql("score >= 0.5")} FROM rated GROUP BY run_name)
"""

THRESHOLD_CURVE_SQL = f"WITH {_SCORED_CTES}, {REPORT_CTES} SELECT * EXCLUDE (positives, negatives) FROM curve"

BEST_F1_THRESHOLD_SQL = f"""
WITH {_SCORED_CTES}, {REPORT_CTES} SELECT run_name, threshold, precision_pos, recall_pos, f1_pos FROM best
"""

CURVE_AREAS_SQL = f"WITH {_SCORED_CTES}, {REPORT_CTES} SELECT * FROM areas"

PROBABILISTIC_REPORT_SQL = f"WITH {_SCORED_CTES}, {REPORT_CTES} SELECT * FROM report"

HARD_LABEL_REPORT_SQL = f"""
WITH rated AS (
    SELECT run_name, label, prediction AS score FROM model_scores WHERE label IN (0, 1) AND prediction IN (0, 1)
), {REPORT_CTES}
SELECT run_name, tp + fp + tn + fn AS examples, tp + fn AS positives, {_METRIC_EXPRS}, roc_area, pr_area
FROM (SELECT run_name, {confusion_counts_sql("score = 1")} FROM rated GROUP BY run_name) JOIN areas USING (run_name)
"""

APPLY_BEST_THRESHOLD_SQL = f"""
WITH {_SCORED_CTES}, {REPORT_CTES}
SELECT rated.*, (score >= threshold)::DOUBLE AS decision FROM rated JOIN best USING (run_name)
"""

SELECT_BEST_RUN_SQL = f"""
WITH {_SCORED_CTES}, {REPORT_CTES}
SELECT run_name, threshold, accuracy, row_number() OVER (ORDER BY accuracy DESC, run_name) = 1 AS chosen
FROM report
WHERE positives > 0 AND positives < examples
"""

ERRORS_BY_JOURNAL_SQL = f"""
WITH {_SCORED_CTES}, {REPORT_CTES}, journals AS (
    SELECT id AS dst_id, min(journal) AS journal FROM papers GROUP BY id
), decided AS (
    SELECT run_name, journal, label, score >= threshold AS predicted
    FROM rated JOIN best USING (run_name) LEFT JOIN journals USING (dst_id)
)
SELECT run_name, journal, {confusion_counts_sql("predicted")}, {ACCURACY} FROM decided GROUP BY run_name, journal
"""

TOP_CITATIONS_PER_PAPER_SQL = f"""
WITH {_SCORED_CTES}, distinct_pairs AS (
    SELECT run_name, src_id, dst_id, max(score) AS score FROM valid WHERE src_id <> dst_id GROUP BY ALL
)
SELECT run_name, src_id,
       row_number() OVER (PARTITION BY run_name, src_id ORDER BY score DESC, dst_id)::INTEGER AS place, dst_id, score
FROM distinct_pairs
QUALIFY place <= 5
"""

RANKING_REPORT_SQL = f"""
WITH {_SCORED_CTES}, distinct_pairs AS (
    SELECT run_name, src_id, dst_id, max(score) AS score, coalesce(bool_or(label = 1), false) AS hit
    FROM valid WHERE src_id <> dst_id GROUP BY ALL
), placed AS (
    SELECT *, row_number() OVER ranking AS place, count(*) FILTER (hit) OVER ranking AS hits_so_far
    FROM distinct_pairs
    WINDOW ranking AS (PARTITION BY run_name, src_id ORDER BY score DESC, dst_id)
), citing AS (
    SELECT run_name, count(*) AS hits, count(*) FILTER (place <= 5) AS top_hits, min(place) AS first_place,
           avg(hits_so_far / place) AS average_precision
    FROM placed WHERE hit GROUP BY run_name, src_id
)
SELECT run_name, count(*) AS citing_papers, avg(top_hits / 5) AS precision_at_5, avg(top_hits / hits) AS recall_at_5,
       avg(1 / first_place) AS mean_reciprocal_rank, avg(average_precision) AS mean_average_precision
FROM citing GROUP BY run_name
"""
