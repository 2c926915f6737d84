"""Expressions that parse a paper's text fields into author names, tokens and years."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# ASCII whitespace characters, as matched by \s in a Java regex.
WHITE_SPACE = " \t\n\x0b\f\r"


def author_names(authors_col: str) -> Column:
    """Split the authors on commas without trimming, keeping empty and duplicate names."""
    return F.expr(f"split({authors_col}, ',')")


def tokens(text: str, stop_words: Sequence[str] = ()) -> Column:
    """Lowercase the text, split it on each ASCII whitespace character and remove stop words.

    Only trailing empty tokens are dropped. An empty string yields one empty token, and
    whitespace-only text yields none. Punctuation stays part of its token.
    """
    trimmed = f"trim(TRAILING {sql_string(WHITE_SPACE)} FROM {text})"
    # Under the default collation, lower() depends on the JVM locale.
    lowercased = f"lower({trimmed} COLLATE UNICODE) COLLATE UTF8_BINARY"
    tokens_sql = (
        rf"if({trimmed} = '' AND {text} != '', array(), split({lowercased}, r'\s'))"
    )
    if not stop_words:
        return F.expr(tokens_sql)
    return F.expr(
        f"filter({tokens_sql}, token -> token NOT IN ({', '.join(map(sql_string, stop_words))}))"
    )


def publication_year(year: str) -> Column:
    """Parse the year as an integer, returning null unless it is one to nine digits with an optional sign."""
    return F.expr(
        rf"try_cast(regexp_extract({year}, r'\A\s*([+-]?[0-9]{{1,9}})\s*\z') AS int)"
    )


def has_words(tokens_col: str) -> Column:
    """Check for at least one non-empty token. An abstract without one is treated as missing."""
    return F.expr(f"exists({tokens_col}, token -> token != '')")


def sql_string(text: str) -> str:
    """Return SQL for a string literal, hex-encoding any value that might need escaping."""
    return (
        f"'{text}'" if text.isalnum() else f"cast(X'{text.encode().hex()}' AS string)"
    )
