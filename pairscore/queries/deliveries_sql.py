"""DuckDB SQL equivalents of the delivery queries."""

# A field is either quoted, with backslash escapes and an optional closing quote, or runs to the next comma.
_CSV_FIELD_PATTERN = r'("(?:[^"\\]|\\.?)*"?[^,]*|[^,]*)'

DELIVERED_PAPERS = rf"""
paper_fields AS (
    SELECT line_id, sent_at, list_transform(
        regexp_extract_all(',' || line, ',{_CSV_FIELD_PATTERN}', 1),
        lambda field: nullif(CASE
            WHEN starts_with(field, '"')
            THEN regexp_replace(regexp_extract(field, '^"((?:[^"\\]|\\.?)*)', 1), '\\(["\\])', '\1', 'g')
            ELSE field END, '')) AS fields
    FROM paper_lines
    WHERE regexp_matches(line, '[^ \t]')
), delivered_papers AS (
    SELECT fields[1] AS id, fields[2] AS year, fields[3] AS title, fields[4] AS authors, fields[5] AS journal,
           fields[6] AS abstract, sent_at, line_id
    FROM paper_fields
), latest_papers AS (
    SELECT * EXCLUDE (line_id), count(*) OVER (PARTITION BY id) AS versions
    FROM delivered_papers
    WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY sent_at DESC, line_id DESC) = 1
)"""

DELIVERED_PAIRS = """
delivered_train AS (
    SELECT fields[1] AS src_id, fields[2] AS dst_id, TRY_CAST(fields[3] AS INTEGER) AS label
    FROM (SELECT string_split(rtrim(line, ' '), ' ') AS fields FROM train_lines)
    WHERE regexp_full_match(fields[3], '[+-]?[0-9]+') AND label IS NOT NULL
), delivered_test AS (
    SELECT fields[1] AS src_id, fields[2] AS dst_id, sent_at
    FROM (SELECT string_split(rtrim(line, ' '), ' ') AS fields, sent_at FROM test_lines)
    WHERE len(fields) >= 2
), delivered_citations AS (
    SELECT fields[1] AS src_id, fields[2] AS dst_id, sent_at
    FROM (SELECT string_split(rtrim(line, chr(9)), chr(9)) AS fields, sent_at FROM citation_lines)
    WHERE len(fields) >= 2
)"""

MERGED_PAPERS = """
merged_papers AS (
    SELECT * EXCLUDE (sent_at, versions),
           CASE WHEN id IN (SELECT id FROM papers) THEN 'updated' ELSE 'inserted' END AS outcome
    FROM latest_papers
    UNION ALL
    SELECT papers.*, 'kept' FROM papers ANTI JOIN latest_papers USING (id)
)"""


def valid_year(year: str) -> str:
    """Return a SQL expression that parses the year as an integer, or yields null if it is invalid."""
    return rf"TRY_CAST(regexp_extract({year}, '^[[:space:]]*([+-]?[0-9]{{1,9}})[[:space:]]*$', 1) AS INTEGER)"


READ_PAPERS_SQL = (
    f"WITH {DELIVERED_PAPERS} SELECT * EXCLUDE (sent_at, line_id) FROM delivered_papers"
)

READ_LABELED_PAIRS_SQL = (
    f"WITH {DELIVERED_PAIRS} SELECT src_id, dst_id, label FROM delivered_train"
)

READ_CANDIDATE_PAIRS_SQL = (
    f"WITH {DELIVERED_PAIRS} SELECT src_id, dst_id FROM delivered_test"
)

READ_TRUTH_EDGES_SQL = (
    f"WITH {DELIVERED_PAIRS} SELECT src_id, dst_id FROM delivered_citations"
)

VALIDATE_DELIVERY_SQL = f"""
WITH {DELIVERED_PAPERS}, {DELIVERED_PAIRS}, known AS (
    SELECT id FROM (SELECT id FROM papers UNION SELECT id FROM delivered_papers) WHERE id IS NOT NULL
), pair_rows AS (
    SELECT 'train_lines' AS table_name, src_id, dst_id, label::VARCHAR AS label FROM delivered_train
    UNION ALL SELECT 'test_lines', src_id, dst_id, NULL FROM delivered_test
    UNION ALL SELECT 'citation_lines', src_id, dst_id, NULL FROM delivered_citations
), parsed AS (
    SELECT 'paper_lines' AS table_name, [id, year, title, authors, journal, abstract] AS content,
           id IS NULL OR {valid_year("year")} IS NULL AS is_unusable
    FROM delivered_papers
    UNION ALL
    SELECT table_name, [src_id, dst_id, label], src_id NOT IN (FROM known) OR dst_id NOT IN (FROM known)
    FROM pair_rows
), sizes AS (
    SELECT 'paper_lines' AS table_name, count(*) AS line_count FROM paper_lines
    UNION ALL SELECT 'train_lines', count(*) FROM train_lines
    UNION ALL SELECT 'test_lines', count(*) FROM test_lines
    UNION ALL SELECT 'citation_lines', count(*) FROM citation_lines
)
SELECT table_name, line_count, line_count - count(content) AS unreadable,
       count(content) - count(DISTINCT content) AS repeats, count(*) FILTER (is_unusable) AS unusable
FROM sizes LEFT JOIN parsed USING (table_name)
GROUP BY table_name, line_count
"""

UPSERT_PAPERS_SQL = (
    f"WITH {DELIVERED_PAPERS}, {MERGED_PAPERS} SELECT * FROM merged_papers"
)

MERGE_CITATIONS_SQL = f"""
WITH {DELIVERED_PAIRS}
SELECT DISTINCT src_id, dst_id, false AS is_new FROM citation_edges
UNION ALL
SELECT DISTINCT src_id, dst_id, true FROM delivered_citations ANTI JOIN citation_edges USING (src_id, dst_id)
"""

AUDIT_PAIR_LOSSES_SQL = f"""
WITH versions AS (
    SELECT id, count({valid_year("year")}) AS dated FROM papers GROUP BY id
), pair_rows AS (
    SELECT 'train_pairs' AS table_name, src_id, dst_id FROM train_pairs
    UNION ALL SELECT 'test_pairs', src_id, dst_id FROM test_pairs
), yields AS (
    SELECT table_name, src_id, citing.dated * cited.dated AS yielded
    FROM pair_rows
    LEFT JOIN versions citing ON citing.id = src_id
    LEFT JOIN versions cited ON cited.id = dst_id
)
SELECT table_name, count(src_id) AS pair_rows, count(src_id) - count(yielded) AS unknown_paper,
       count(*) FILTER (yielded = 0) AS invalid_year, count(*) FILTER (yielded > 1) AS multiplied,
       coalesce(sum(yielded), 0)::BIGINT AS examples
FROM (VALUES ('train_pairs'), ('test_pairs')) names(table_name) LEFT JOIN yields USING (table_name)
GROUP BY table_name
"""

AUDIT_TRAINING_LABELS_SQL = """
SELECT * FROM (
    SELECT src_id, dst_id, count(*) FILTER (label = 1) AS positive_rows, count(*) FILTER (label <> 1) AS negative_rows,
           EXISTS (FROM citation_edges edge WHERE edge.src_id = pair.src_id AND edge.dst_id = pair.dst_id) AS in_truth
    FROM train_pairs pair
    GROUP BY src_id, dst_id
)
WHERE (in_truth AND negative_rows > 0) OR (NOT in_truth AND positive_rows > 0)
"""
