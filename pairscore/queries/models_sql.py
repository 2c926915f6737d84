"""DuckDB SQL equivalents of the naive Bayes queries. The other models have no closed-form solution."""

from pairscore.queries.deliveries_sql import (
    DELIVERED_PAIRS,
    DELIVERED_PAPERS,
    MERGED_PAPERS,
    valid_year,
)
from pairscore.queries.evaluation_sql import ACCURACY, REPORT_CTES, confusion_counts_sql
from pairscore.queries.features_sql import (
    FEATURES,
    LABELED_PAIRS,
    TRAINING_CTES,
    examples,
)
from pairscore.queries.text_sql import prepared, tf_idf_cte

NAIVE_BAYES_CTES = f"""{TRAINING_CTES}, slot_sums AS (
    SELECT (label = 1)::DOUBLE AS class, slot, fsum(value) AS total
    FROM train_pairs_examples JOIN train_pairs_entries USING (example_no)
    GROUP BY ALL
), priors AS (
    SELECT class, ln((count(example_no) + 1) / ((SELECT count(*) FROM train_pairs_examples) + 2)) AS log_prior
    FROM (SELECT range::DOUBLE AS class FROM range(2)) LEFT JOIN train_pairs_examples ON class = (label = 1)::DOUBLE
    GROUP BY class
), bayes AS MATERIALIZED (
    SELECT class, slot, log_prior,
           ln((coalesce(total, 0) + 1) / (coalesce(class_total, 0) + 10005)) AS log_weight
    FROM (SELECT *, unnest(range(10005))::INTEGER AS slot FROM priors) LEFT JOIN slot_sums USING (class, slot)
    LEFT JOIN (SELECT class, fsum(total ORDER BY total) AS class_total FROM slot_sums GROUP BY class) USING (class)
)"""


def bayes_scores(pairs: str, papers: str = "papers") -> str:
    """Build CTEs ending in ``bayes_scores``, which adds a score and prediction to each example from ``pairs``."""
    return f"""{examples(pairs, papers)}, likelihoods AS (
    SELECT example_no, class, log_prior + fsum(value * log_weight ORDER BY slot) AS likelihood
    FROM {pairs}_entries JOIN bayes USING (slot)
    GROUP BY example_no, class, log_prior
), chances AS (
    SELECT example_no, sum(likelihood * (2 * class - 1)) AS log_odds, 1 / (1 + exp(least(-log_odds, 700))) AS chance
    FROM likelihoods
    GROUP BY example_no
), bayes_scores AS (
    SELECT *, CASE WHEN chance < 1e-300 THEN 0 ELSE chance END AS score, (chance > 0.5)::DOUBLE AS prediction
    FROM {pairs}_examples JOIN chances USING (example_no)
)"""


NAIVE_BAYES_MODEL_SQL = f"WITH {NAIVE_BAYES_CTES} SELECT class AS label, slot, log_prior, log_weight FROM bayes"

NAIVE_BAYES_SCORES_SQL = f"""
WITH {NAIVE_BAYES_CTES}, {LABELED_PAIRS}, {bayes_scores("labeled_candidates")}
SELECT src_id, dst_id, label::DOUBLE AS label, score, prediction
FROM bayes_scores
WHERE EXISTS (FROM train_pairs_examples)
"""

SCORE_WITH_SAVED_MODEL_SQL = f"""
WITH {NAIVE_BAYES_CTES}, {DELIVERED_PAPERS}, {DELIVERED_PAIRS}, {MERGED_PAPERS},
{prepared("merged_papers")}, {tf_idf_cte("merged_papers")}, {bayes_scores("delivered_test", "merged_papers")}
SELECT src_id, dst_id, score, prediction FROM bayes_scores
"""

SUGGEST_MISSING_CITATIONS_SQL = f"""
WITH {NAIVE_BAYES_CTES}, links AS (
    SELECT DISTINCT src_id, dst_id FROM train_pairs WHERE label = 1 AND src_id <> dst_id
), reached AS (
    SELECT near.src_id, far.dst_id, count(*) AS paths
    FROM links near JOIN links far ON near.dst_id = far.src_id AND near.src_id <> far.dst_id
    GROUP BY ALL
), unlabeled AS (
    SELECT * FROM reached ANTI JOIN train_pairs USING (src_id, dst_id)
), {bayes_scores("unlabeled")}
SELECT src_id, dst_id, row_number() OVER (PARTITION BY src_id ORDER BY log_odds DESC, dst_id)::INTEGER AS place,
       paths, log_odds,
       EXISTS (FROM citation_edges edge WHERE edge.src_id = pair.src_id AND edge.dst_id = pair.dst_id) AS in_truth
FROM (SELECT src_id, dst_id, paths, max(log_odds) AS log_odds FROM bayes_scores GROUP BY ALL) pair
QUALIFY place <= 5
"""

# CTEs that compute summary metrics per run from a ``rated`` table whose scores are log odds.
_SUMMARY_CTES = f"""{REPORT_CTES}, headline AS (
    SELECT run_name, tp + fp + tn + fn AS examples, tp + fn AS positives, tp, fp, tn, fn,
           coalesce(2 * tp / nullif(2 * tp + fp + fn, 0), 0) AS f1_pos, {ACCURACY}, roc_area
    FROM (SELECT run_name, {confusion_counts_sql("score > 0")} FROM rated GROUP BY run_name) JOIN areas USING (run_name)
)"""

BACKTEST_BY_YEAR_SQL = f"""
WITH {TRAINING_CTES}, paper_years AS (
    SELECT row_no, {valid_year("year")} AS year FROM papers_cleaned
), dated AS MATERIALIZED (
    SELECT example.* REPLACE ((label = 1)::INTEGER AS label), greatest(citing.year, cited.year) AS year
    FROM train_pairs_examples example
    JOIN paper_years citing ON citing.row_no = row_from JOIN paper_years cited ON cited.row_no = row_to
), years AS MATERIALIZED (
    SELECT test_year, count(*) AS train_examples, ln((sum(label) + 1) / (sum(1 - label) + 1)) AS bias,
           (SELECT count(*) FROM paper_years paper WHERE paper.year < test_year) AS paper_rows
    FROM (SELECT DISTINCT year AS test_year FROM dated) JOIN dated ON year < test_year
    GROUP BY test_year
), counts AS MATERIALIZED (
    SELECT example_no, year, label, unnest(range(5)) AS slot, unnest([{FEATURES}]) AS value FROM dated
    UNION ALL SELECT example_no, year, label, bucket + 5, tf FROM dated JOIN papers_tf ON row_no = row_to
), frequencies AS (
    SELECT test_year, bucket + 5 AS slot, count(*) AS df
    FROM papers_tf JOIN paper_years USING (row_no) JOIN years ON year < test_year GROUP BY ALL
), totals AS (
    SELECT test_year, slot, sum(value * label) AS pos, sum(value * (1 - label)) AS neg
    FROM counts JOIN years ON year < test_year GROUP BY ALL
), smoothed AS (
    SELECT test_year, slot, if(slot < 5, 1, ln((paper_rows + 1) / (coalesce(df, 0) + 1))) AS idf,
           coalesce(pos, 0) * idf + 1 AS ones, coalesce(neg, 0) * idf + 1 AS zeros
    FROM (SELECT *, unnest(range(10005)) AS slot FROM years)
    LEFT JOIN frequencies USING (test_year, slot) LEFT JOIN totals USING (test_year, slot)
), slopes AS (
    SELECT test_year AS year, slot, idf * ln(ones / fsum(ones) OVER own / zeros * fsum(zeros) OVER own) AS slope
    FROM smoothed WINDOW own AS (PARTITION BY test_year)
), rated AS MATERIALIZED (
    SELECT year AS run_name, label, bias + fsum(value * slope ORDER BY slot) AS score
    FROM counts JOIN slopes USING (year, slot) JOIN years ON year = test_year
    GROUP BY example_no, year, label, bias
), {_SUMMARY_CTES}
SELECT test_year, train_examples, headline.* EXCLUDE (run_name) FROM headline JOIN years ON test_year = run_name
"""


def _model_evaluation_sql(model_name: str, papers: str, train_pairs: str) -> str:
    return f"""(
WITH papers AS (FROM {papers}), train_pairs AS (FROM {train_pairs}), {NAIVE_BAYES_CTES},
{prepared("merged_papers")}, {tf_idf_cte("merged_papers")}, {bayes_scores("unseen", "merged_papers")},
rated AS (SELECT '{model_name}' AS run_name, log_odds AS score, label FROM bayes_scores), {_SUMMARY_CTES}
SELECT run_name AS model, train_examples, coalesce(COLUMNS('^(examples|positives|tp|fp|tn|fn)$'), 0),
       f1_pos, accuracy, roc_area
FROM (SELECT '{model_name}' AS run_name, count(*) AS train_examples FROM train_pairs_examples)
LEFT JOIN headline USING (run_name))"""


RETRAIN_ON_DELIVERY_SQL = f"""
WITH {DELIVERED_PAPERS}, {DELIVERED_PAIRS}, {MERGED_PAPERS},
stored_papers AS (FROM papers), stored_pairs AS (FROM train_pairs), merged_pairs AS (
    FROM delivered_train UNION ALL FROM train_pairs ANTI JOIN delivered_train USING (src_id, dst_id)
), truth AS (
    FROM citation_edges UNION SELECT src_id, dst_id FROM delivered_citations
), unseen AS (
    SELECT *, EXISTS (FROM truth WHERE truth.src_id = pair.src_id AND truth.dst_id = pair.dst_id)::INTEGER AS label
    FROM (FROM test_pairs UNION SELECT src_id, dst_id FROM delivered_test) pair
    ANTI JOIN merged_pairs USING (src_id, dst_id)
)
SELECT model, row_number() OVER (ORDER BY round(roc_area, 12) DESC, model) = 1 AS chosen, * EXCLUDE (model)
FROM ({_model_evaluation_sql("current", "stored_papers", "stored_pairs")}
      UNION ALL {_model_evaluation_sql("retrained", "merged_papers", "merged_pairs")})
"""
