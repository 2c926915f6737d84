"""DuckDB SQL equivalents of the end-to-end job queries that have closed-form results."""

from pairscore.queries.deliveries_sql import DELIVERED_PAIRS, DELIVERED_PAPERS
from pairscore.queries.evaluation_sql import REPORT_CTES
from pairscore.queries.features_sql import FEATURES, LABELED_PAIRS, examples
from pairscore.queries.models_sql import NAIVE_BAYES_CTES, bayes_scores
from pairscore.queries.text_sql import PAPER_TF_IDF_CTES

# Shadow the stored table names so that CTEs written for those tables run against the delivery.
_DELIVERY_GRAPH_CTES = f"""{DELIVERED_PAPERS}, {DELIVERED_PAIRS},
papers AS (SELECT * FROM delivered_papers),
train_pairs AS (SELECT * FROM delivered_train),
test_pairs AS (SELECT src_id, dst_id FROM delivered_test),
citation_edges AS (SELECT src_id, dst_id FROM delivered_citations)"""

EXAMPLES_FROM_FILES_SQL = f"""
WITH {_DELIVERY_GRAPH_CTES}, {PAPER_TF_IDF_CTES}, {LABELED_PAIRS}, {examples("both_pairs")}
SELECT example_set, src_id, dst_id, label, {FEATURES}, value_sum
FROM both_pairs_examples
JOIN (SELECT example_no, sum(value) AS value_sum FROM both_pairs_entries GROUP BY ALL) USING (example_no)
"""

CITATION_JOB_NAIVE_BAYES_SQL = f"""
WITH {_DELIVERY_GRAPH_CTES}, {NAIVE_BAYES_CTES}, {LABELED_PAIRS}, {bayes_scores("labeled_candidates")}, rated AS (
    SELECT 'naive_bayes' AS run_name, score, label FROM bayes_scores WHERE EXISTS (FROM train_pairs_examples)
), {REPORT_CTES}
SELECT (SELECT count(*) FROM train_pairs_examples) AS train_examples, * EXCLUDE (run_name) FROM report
"""
