"""DuckDB SQL equivalents of the text queries."""

from pairscore.queries.deliveries_sql import DELIVERED_PAPERS

_UINT32_MODULUS = 2**32


def _tokens(column: str) -> str:
    normalized = f"rtrim(regexp_replace(lower({column}), '[[:space:]]', ' ', 'g'), ' ')"
    return f"CASE WHEN {column} <> '' AND {normalized} = '' THEN [] ELSE string_split({normalized}, ' ') END"


def _multiply_uint32(expr: str, factor: int) -> str:
    return f"({expr})::UBIGINT * {factor}::UBIGINT % {_UINT32_MODULUS}"


def _rotate_left_uint32(expr: str, bits: int) -> str:
    return f"({_multiply_uint32(expr, 2**bits)} + ({expr}) // {2 ** (32 - bits)})"


def prepared(papers: str) -> str:
    """Build CTEs prefixed with ``papers`` that number, tokenize and clean its rows and count terms per bucket.

    Tokens are bucketed by 32-bit MurmurHash3 with seed 42; the hexadecimal literals are that algorithm's constants.
    """
    mix_k1_sql = _multiply_uint32(
        _rotate_left_uint32(_multiply_uint32("word", 0xCC9E2D51), 15), 0x1B873593
    )
    mix_h1_sql = f"({_rotate_left_uint32('xor(state, word)', 13)} * 5 + {0xE6546B64}) % {_UINT32_MODULUS}"
    return f"""
{papers}_filled AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, id, year, coalesce(title, '') AS title, coalesce(authors, '') AS authors,
           coalesce(journal, '') AS journal, coalesce(abstract, '') AS abstract
    FROM {papers}
), {papers}_tokenized AS (
    SELECT *, string_split(authors, ',') AS author_names, {_tokens("title")} AS title_tokens,
           {_tokens("abstract")} AS abstract_tokens
    FROM {papers}_filled
), {papers}_cleaned AS MATERIALIZED (
    SELECT * EXCLUDE (ignored) REPLACE (
        list_filter(title_tokens, lambda token: NOT list_contains(ignored, token)) AS title_tokens,
        list_filter(abstract_tokens, lambda token: NOT list_contains(ignored, token)) AS abstract_tokens)
    FROM {papers}_tokenized, (SELECT coalesce(list(word), []) AS ignored FROM stop_words)
), {papers}_tokens AS (
    SELECT row_no, id, unnest(abstract_tokens) AS token FROM {papers}_cleaned
), {papers}_hash_words AS (
    SELECT token, strlen(token) AS size, list_transform(
        list_transform(range((strlen(token) + 3) // 4), lambda place: list_sum(list_transform(range(4),
            lambda byte: ('0x0' || substr(hex(encode(token)), 8 * place + 2 * byte + 1, 2))::BIGINT << (8 * byte)))),
        lambda word: ({mix_k1_sql})::BIGINT) AS words
    FROM (SELECT DISTINCT token FROM {papers}_tokens)
), {papers}_hashes AS (
    SELECT token,
           list_reduce([42::BIGINT] || words[1:size // 4], lambda state, word: ({mix_h1_sql})::BIGINT) AS body,
           xor(xor(body, coalesce(words[size // 4 + 1], 0)), size) AS ended,
           ({_multiply_uint32("xor(ended, ended >> 16)", 0x85EBCA6B)})::BIGINT AS once,
           ({_multiply_uint32("xor(once, once >> 13)", 0xC2B2AE35)})::BIGINT AS twice,
           (xor(twice, twice >> 16) + {_UINT32_MODULUS // 2}) % {_UINT32_MODULUS} - {_UINT32_MODULUS // 2} AS signed
    FROM {papers}_hash_words
), {papers}_hashed AS MATERIALIZED (
    SELECT row_no, id, token, ((signed % 10000 + 10000) % 10000)::INTEGER AS bucket
    FROM {papers}_tokens JOIN {papers}_hashes USING (token)
), {papers}_tf AS (
    SELECT row_no, id, bucket, count(*)::INTEGER AS tf FROM {papers}_hashed GROUP BY ALL
)"""


def tf_idf_cte(papers: str) -> str:
    """Build the CTE that multiplies the term frequencies of ``papers`` by the IDF in ``bucket_weights``."""
    return f"""
{papers}_weights AS MATERIALIZED (
    SELECT row_no, id, bucket, tf * idf AS weight FROM {papers}_tf JOIN bucket_weights USING (bucket)
)"""


PAPER_TF_IDF_CTES = f"""{prepared("papers")}, bucket_weights AS MATERIALIZED (
    SELECT bucket, count(row_no) AS df, (SELECT count(*) FROM papers) AS paper_rows,
           ln(((SELECT count(*) FROM papers) + 1) / (count(row_no) + 1)) AS idf
    FROM (SELECT range::INTEGER AS bucket FROM range(10000)) LEFT JOIN papers_tf USING (bucket)
    GROUP BY bucket
), {tf_idf_cte("papers")}"""

_TOKEN_OUTPUT_EXPRS = """
id, coalesce(array_to_string(title_tokens, ' '), '') AS title_tokens, len(paper.title_tokens)::INTEGER AS title_count,
coalesce(array_to_string(abstract_tokens, ' '), '') AS abstract_tokens,
len(paper.abstract_tokens)::INTEGER AS abstract_count
"""

FILL_MISSING_TEXT_SQL = (
    f"WITH {prepared('papers')} SELECT * EXCLUDE (row_no) FROM papers_filled"
)

SPLIT_AUTHORS_SQL = """
SELECT id, generate_subscripts(names, 1)::INTEGER AS author_no, unnest(names) AS author
FROM (SELECT id, string_split(coalesce(authors, ''), ',') AS names FROM papers)
"""

TOKENIZE_TEXT_SQL = f"WITH {prepared('papers')} SELECT {_TOKEN_OUTPUT_EXPRS} FROM papers_tokenized paper"

REMOVE_STOP_WORDS_SQL = (
    f"WITH {prepared('papers')} SELECT {_TOKEN_OUTPUT_EXPRS} FROM papers_cleaned paper"
)

HASHED_TERM_FREQUENCY_SQL = (
    f"WITH {prepared('papers')} SELECT id, bucket, tf FROM papers_tf"
)

IDF_WEIGHTS_SQL = f"""
WITH {PAPER_TF_IDF_CTES}, vocabulary AS (
    SELECT bucket, token, count(*) AS uses FROM papers_hashed GROUP BY ALL
)
SELECT bucket, df, idf, coalesce(sum(uses), 0)::BIGINT AS occurrences, count(token) AS distinct_tokens,
       first(token ORDER BY uses DESC, token) AS top_token
FROM bucket_weights LEFT JOIN vocabulary USING (bucket)
GROUP BY bucket, df, idf
"""

TF_IDF_SQL = f"WITH {PAPER_TF_IDF_CTES} SELECT id, bucket, weight FROM papers_weights"

PREPARE_PAPERS_SQL = f"""
WITH {PAPER_TF_IDF_CTES}
SELECT id, year, title, authors, journal, abstract, len(author_names)::INTEGER AS author_count,
       len(title_tokens)::INTEGER AS title_count, len(abstract_tokens)::INTEGER AS abstract_count,
       coalesce(buckets, 0)::INTEGER AS bucket_count, coalesce(total, 0) AS weight_sum
FROM papers_cleaned
LEFT JOIN (SELECT row_no, count(*) AS buckets, sum(weight) AS total FROM papers_weights GROUP BY ALL) USING (row_no)
"""

WEIGH_NEW_PAPERS_SQL = f"""
WITH {PAPER_TF_IDF_CTES}, {DELIVERED_PAPERS}, {prepared("delivered_papers")}, {tf_idf_cte("delivered_papers")}
SELECT id, bucket, weight FROM delivered_papers_weights
"""
