"""DuckDB SQL equivalents of the feature queries."""

from pairscore.queries.deliveries_sql import valid_year
from pairscore.queries.text_sql import PAPER_TF_IDF_CTES

FEATURES = "common_title_words, common_authors, common_abstract_words, year_difference, same_journal"

LABELED_PAIRS = """
labeled_candidates AS (
    SELECT src_id, dst_id,
           EXISTS (FROM citation_edges edge WHERE edge.src_id = pair.src_id AND edge.dst_id = pair.dst_id)::INTEGER
           AS label
    FROM test_pairs pair
), both_pairs AS (
    SELECT 'train' AS example_set, src_id, dst_id, (label = 1)::DOUBLE AS label FROM train_pairs
    UNION ALL SELECT 'test', src_id, dst_id, label::DOUBLE FROM labeled_candidates
)"""


def _shared(list_col: str) -> str:
    def count_occurrences(table_alias: str) -> str:
        return f"len(list_filter({table_alias}.{list_col}, lambda other: other = item))"

    return f"""coalesce(list_sum(list_transform(list_intersect(citing.{list_col}, cited.{list_col}),
        lambda item: least({count_occurrences("citing")}, {count_occurrences("cited")}))), 0)::INTEGER"""


def examples(pairs: str, papers: str = "papers") -> str:
    """Return CTEs for pair features, examples with valid years and vector entries, prefixed with ``pairs``."""
    return f"""
{pairs}_compared AS (
    SELECT pair.*, citing.row_no AS row_from, cited.row_no AS row_to,
           {_shared("title_tokens")} AS common_title_words,
           {_shared("author_names")} AS common_authors,
           {_shared("abstract_tokens")} AS common_abstract_words,
           abs({valid_year("citing.year")} - {valid_year("cited.year")}) AS year_difference,
           (citing.journal = cited.journal)::INTEGER AS same_journal
    FROM {pairs} pair
    JOIN {papers}_cleaned citing ON citing.id = src_id
    JOIN {papers}_cleaned cited ON cited.id = dst_id
), {pairs}_examples AS MATERIALIZED (
    SELECT row_number() OVER () AS example_no, * FROM {pairs}_compared WHERE year_difference IS NOT NULL
), {pairs}_entries AS (
    SELECT example_no, unnest(range(5)) AS slot, unnest([{FEATURES}])::DOUBLE AS value FROM {pairs}_examples
    UNION ALL
    SELECT example_no, bucket + 5, weight FROM {pairs}_examples JOIN {papers}_weights ON row_no = row_to
)"""


TRAINING_CTES = f"{PAPER_TF_IDF_CTES}, {examples('train_pairs')}"

ATTACH_ENDPOINTS_SQL = f"""
WITH {PAPER_TF_IDF_CTES}, shown AS (
    SELECT id, year, coalesce(array_to_string(title_tokens, ' '), '') AS title, authors, journal,
           coalesce(array_to_string(abstract_tokens, ' '), '') AS abstract, coalesce(total, 0) AS weight_sum
    FROM papers_cleaned LEFT JOIN (SELECT row_no, sum(weight) AS total FROM papers_weights GROUP BY ALL) USING (row_no)
)
SELECT src_id, dst_id, label,
       citing.year AS year_from, citing.title AS title_from, citing.authors AS authors_from,
       citing.journal AS journal_from, citing.abstract AS abstract_from,
       cited.year AS year_to, cited.title AS title_to, cited.authors AS authors_to,
       cited.journal AS journal_to, cited.abstract AS abstract_to, cited.weight_sum AS weight_sum_to
FROM train_pairs JOIN shown citing ON citing.id = src_id JOIN shown cited ON cited.id = dst_id
"""

LABEL_CANDIDATES_SQL = f"WITH {LABELED_PAIRS} SELECT * FROM labeled_candidates"

BINARIZE_LABEL_SQL = (
    "SELECT src_id, dst_id, (label = 1)::DOUBLE AS label FROM train_pairs"
)

COMMON_TITLE_WORDS_SQL = f"WITH {TRAINING_CTES} SELECT src_id, dst_id, common_title_words FROM train_pairs_compared"

COMMON_AUTHORS_SQL = f"WITH {TRAINING_CTES} SELECT src_id, dst_id, common_authors FROM train_pairs_compared"

COMMON_ABSTRACT_WORDS_SQL = f"""
WITH {TRAINING_CTES} SELECT src_id, dst_id, common_abstract_words FROM train_pairs_compared
"""

YEAR_GAP_AND_JOURNAL_SQL = f"""
WITH {TRAINING_CTES} SELECT src_id, dst_id, year_difference, same_journal FROM train_pairs_compared
"""

TRAINING_EXAMPLES_SQL = f"""
WITH {TRAINING_CTES} SELECT src_id, dst_id, (label = 1)::DOUBLE AS label, {FEATURES} FROM train_pairs_examples
"""

TEST_EXAMPLES_SQL = f"""
WITH {PAPER_TF_IDF_CTES}, {LABELED_PAIRS}, {examples("labeled_candidates")}
SELECT src_id, dst_id, label::DOUBLE AS label, {FEATURES} FROM labeled_candidates_examples
"""

ASSEMBLE_FEATURES_SQL = f"""
WITH {PAPER_TF_IDF_CTES}, {LABELED_PAIRS}, {examples("both_pairs")}
SELECT example_set, src_id, dst_id, label, count(*) FILTER (value <> 0)::INTEGER AS nonzero_slots,
       sum(value) AS value_sum, sum((slot + 1) * value) AS slot_weighted_sum
FROM both_pairs_examples JOIN both_pairs_entries USING (example_no)
GROUP BY example_no, example_set, src_id, dst_id, label
"""

FEATURE_PROFILE_SQL = f"""
WITH {TRAINING_CTES}, names AS (
    SELECT unnest(string_split('{FEATURES}', ', ')) AS feature
), histogram AS (
    SELECT feature, value, count(*) FILTER (label = 1) AS pos, count(*) FILTER (label <> 1) AS neg
    FROM train_pairs_examples UNPIVOT (value FOR feature IN ({FEATURES}))
    GROUP BY ALL
), ranked AS (
    SELECT *, sum(neg) OVER (PARTITION BY feature ORDER BY value) - neg / 2 AS outranked FROM histogram
)
SELECT feature, sum(pos * value) / nullif(sum(pos), 0) AS mean_pos, sum(neg * value) / nullif(sum(neg), 0) AS mean_neg,
       max(value) AS max_value, sum(pos * outranked) / nullif(sum(pos) * sum(neg), 0) AS roc_area
FROM names LEFT JOIN ranked USING (feature)
GROUP BY feature
"""

UNIT_VECTORS = """
unit_vectors AS MATERIALIZED (
    SELECT row_no, id, bucket, weight / sqrt(sum(weight * weight) OVER (PARTITION BY row_no)) AS unit
    FROM papers_weights
    WHERE weight > 0 AND row_no IN (SELECT row_no FROM papers_hashed WHERE token <> '')
)"""

PAIR_TEXT_COSINE_SQL = f"""
WITH {TRAINING_CTES}, {UNIT_VECTORS}, citing AS MATERIALIZED (
    SELECT row_from, row_to, bucket, unit
    FROM (SELECT DISTINCT row_from, row_to FROM train_pairs_compared) JOIN unit_vectors ON row_no = row_from
), products AS (
    SELECT row_from, row_to, sum(citing.unit * cited.unit) AS cosine
    FROM citing JOIN unit_vectors cited ON cited.row_no = row_to AND cited.bucket = citing.bucket
    GROUP BY ALL
)
SELECT src_id, dst_id, label, coalesce(cosine, 0) AS cosine
FROM train_pairs_compared LEFT JOIN products USING (row_from, row_to)
"""
