"""DuckDB SQL equivalents of the streaming queries' results after all input has been processed."""

from pairscore.queries.deliveries_sql import DELIVERED_PAIRS, DELIVERED_PAPERS
from pairscore.queries.evaluation_sql import ACCURACY, confusion_counts_sql
from pairscore.queries.models_sql import NAIVE_BAYES_CTES, bayes_scores
from pairscore.queries.text_sql import PAPER_TF_IDF_CTES

STREAM_SCORE_CANDIDATES_SQL = f"""
WITH {NAIVE_BAYES_CTES}, {bayes_scores("test_pairs")} SELECT src_id, dst_id, score, prediction FROM bayes_scores
"""

STREAM_LABEL_CANDIDATES_SQL = f"""
WITH {DELIVERED_PAIRS}
SELECT src_id, dst_id, (confirmed_at IS NOT NULL)::INTEGER AS label, asked_at, confirmed_at
FROM (SELECT src_id, dst_id, min(sent_at) AS asked_at FROM delivered_test GROUP BY ALL)
LEFT JOIN (SELECT src_id, dst_id, min(sent_at) AS confirmed_at FROM delivered_citations GROUP BY ALL)
USING (src_id, dst_id)
"""

STREAM_UPSERT_PAPERS_SQL = f"WITH {DELIVERED_PAPERS} SELECT * FROM latest_papers"

STREAM_DOCUMENT_FREQUENCIES_SQL = (
    f"WITH {PAPER_TF_IDF_CTES} SELECT * FROM bucket_weights WHERE df > 0"
)

STREAM_DAILY_CONFUSION_SQL = f"""
SELECT run_name, make_timestamp(epoch_us(scored_at))::DATE AS score_day, {confusion_counts_sql("prediction = 1")}, {ACCURACY}
FROM model_scores
WHERE label IN (0, 1) AND prediction IN (0, 1)
GROUP BY run_name, score_day
"""
