"""Lenient URL parsing: the scheme is optional and malformed input never raises an error."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Scheme, user info, host (group 1), port and path (group 2).
_URL_PATTERN = r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*://|//)?(?:[^/\\?#]*@)?(\[[^\]]*\]|[^/\\?#:\s]*)(?::\d*)?([^?#\s]*)"


def extract_host(url: Column | str) -> Column:
    """Return the lowercase host without user info, port or leading and trailing dots, or null if it is missing."""
    return F.nullif(
        F.btrim(F.lower(F.regexp_extract(url, _URL_PATTERN, 1)), F.lit(".")), F.lit("")
    )


def extract_path_segments(url: Column | str) -> Column:
    """Return the non-empty path segments, percent-decoded if all escapes are valid."""
    path = F.regexp_extract(url, _URL_PATTERN, 2)
    decoded = F.coalesce(
        F.try_url_decode(F.replace(path, F.lit("+"), F.lit("%2B"))), path
    )
    return F.array_remove(F.split(decoded, "/"), "")
