"""High-recall regex detection of candidate credentials, and feature extraction for classifying them."""

import math
import re
from collections import Counter
from collections.abc import Iterator
from itertools import pairwise, product
from typing import NamedTuple

# Number of context characters kept on each side of a candidate.
CONTEXT_CHARS = 48

_ASSIGNMENT = (
    r"(?i:password|passwd|pwd|secret|token|key|credential|auth)[A-Za-z0-9_]{0,20}"
    r"""["']?[ \t]{0,4}(?::=|=>|[:=])[ \t]{0,4}["']?"""
)
_URL_USER = r"://[^\s:/@]{0,64}:"
# Matches every text that contains a candidate, and is cheap to evaluate on whole columns.
PREFILTER_PATTERN = rf"[A-Za-z0-9_+/-]{{20}}|{_ASSIGNMENT}|{_URL_USER}|PRIVATE KEY-----"
_CANDIDATE = re.compile(
    r"BEGIN [A-Z ]{0,20}PRIVATE KEY-----\s{0,4}(?P<private_key>[A-Za-z0-9+/=\s]{20,}[A-Za-z0-9+/=])"
    rf"|{_URL_USER}(?P<url_password>[^\s/@]{{4,}})@"
    rf"""|{_ASSIGNMENT}(?:Bearer |Basic )?(?P<assigned>[^\s"',;&]{{6,}})"""
    r"|(?<![A-Za-z0-9_+/-])(?P<opaque>[A-Za-z0-9_+/-]{20,}(?:\.[A-Za-z0-9_-]{16,}){0,2}={0,2})",
    re.ASCII,
)
# A quoted value ends at the matching quote on its line. The lookahead stops a stray quote consuming the next value.
_QUOTED_ASSIGNMENT = re.compile(
    rf"""{_ASSIGNMENT}(?<=(?P<quote>["']))(?=(?:Bearer |Basic )?"""
    r"(?P<assigned>(?:\\.|(?!(?P=quote))[^\\\n]){6,}|(?:(?!(?P=quote)).){6,})(?P=quote))",
    re.ASCII,
)

# Prefixes of common service tokens, JSON Web Tokens and DER-encoded keys.
TOKEN_PREFIXES = (
    "AKIA",
    "AIza",
    "ghp_",
    "gho_",
    "glpat-",
    "hf_",
    "npm_",
    "sk-",
    "sk_live_",
    "xoxb-",
    "eyJ",
    "MII",
)

# Nearby keywords that indicate a candidate's type.
CONTEXT_KEYWORDS = {
    "credential": frozenset(
        "access api apikey auth authorization basic bearer credential credentials key pass passwd password private"
        " pwd secret token".split()
    ),
    "identifier": frozenset(
        "build cache checksum commit digest etag fingerprint guid hash id integrity md order primary public request"
        " revision sha sort trace uuid version".split()
    ),
    "example": frozenset(
        "demo dummy example fake mock placeholder replace sample your".split()
    ),
}

# Path keywords that indicate the file type.
PATH_KEYWORDS = {
    "settings": frozenset(
        "cfg conf config credentials env ini properties secrets settings toml yaml yml".split()
    ),
    "illustration": frozenset(
        "doc docs example examples fixtures md mock readme rst sample spec test tests".split()
    ),
    "generated": frozenset("dist lock log map min sum svg vendor".split()),
}

_CHAR_CLASSES = ("lower", "upper", "digit", "other")
_NAME_PART = re.compile("[A-Z]?[a-z]+|[A-Z]+")
_WORD_LENGTHS = range(4, 13)


class SecretCandidate(NamedTuple):
    """A possible secret and its surrounding context. ``start`` and ``end`` are code point offsets."""

    kind: str
    start: int
    end: int
    value: str
    before: str
    after: str


def find_candidates(text: str) -> Iterator[SecretCandidate]:
    """Yield all candidates in ``text`` in order of position, skipping long plain words.

    A quoted value is a single candidate. Matches inside it are also yielded, so harmless words cannot mask a token.
    """
    matches = (
        match
        for pattern in (_QUOTED_ASSIGNMENT, _CANDIDATE)
        for match in pattern.finditer(text)
    )
    kind_by_span = {match.span(match.lastgroup): match.lastgroup for match in matches}
    for (start, end), kind in sorted(kind_by_span.items()):
        value = text[start:end]
        if kind != "opaque" or not (value.isalpha() and value[1:].islower()):
            yield SecretCandidate(
                kind,
                start,
                end,
                value,
                text[max(start - CONTEXT_CHARS, 0) : start],
                text[end : end + CONTEXT_CHARS],
            )


def describe(
    value: str, before: str, after: str, path: str, dictionary: frozenset[str]
) -> list[float]:
    """Compute a candidate's features: length, entropy, character transitions, dictionary coverage, path and context."""
    n_chars = max(len(value), 1)
    n_transitions = max(len(value) - 1, 1)
    char_classes = [_classify_char(char) for char in value]
    transitions = Counter(pairwise(char_classes))
    entropy = -sum(
        count / n_chars * math.log2(count / n_chars)
        for count in Counter(value).values()
    )
    words_before = _split_identifiers(before)
    words_after = _split_identifiers(after)
    path_parts = _split_identifiers(path)
    return [
        len(value),
        entropy,
        entropy / math.log2(n_chars + 1),
        *(char_classes.count(char_class) / n_chars for char_class in _CHAR_CLASSES),
        *(
            transitions[pair] / n_transitions
            for pair in product(_CHAR_CLASSES, repeat=2)
        ),
        sum(count for (left, right), count in transitions.items() if left != right)
        / n_transitions,
        sum(0 <= ord(right) - ord(left) <= 1 for left, right in pairwise(value))
        / n_transitions,
        value.startswith(TOKEN_PREFIXES),
        any(bracket in value for bracket in "<{[("),
        dictionary_coverage(value, dictionary),
        *(not keywords.isdisjoint(path_parts) for keywords in PATH_KEYWORDS.values()),
        *(
            _keyword_proximity(reversed(words_before), keywords)
            for keywords in CONTEXT_KEYWORDS.values()
        ),
        *(
            _keyword_proximity(words_after, keywords)
            for keywords in CONTEXT_KEYWORDS.values()
        ),
        before.rstrip("\"' \t").endswith(("=", ":", "=>")),
        before.endswith(("'", '"')),
        after.startswith("@"),
    ]


def dictionary_coverage(value: str, dictionary: frozenset[str]) -> float:
    """Return the fraction of characters covered by dictionary words of 4 to 12 letters, ignoring case."""
    lowered = value.lower()
    n_covered = 0
    covered_end = 0
    for start in range(len(lowered)):
        ends = (
            start + length
            for length in _WORD_LENGTHS
            if lowered[start : start + length] in dictionary
        )
        covered_end = max(covered_end, max(ends, default=0))
        n_covered += covered_end > start
    return n_covered / max(len(lowered), 1)


def _classify_char(char: str) -> str:
    return _CHAR_CLASSES[
        0 if char.islower() else 1 if char.isupper() else 2 if char.isdigit() else 3
    ]


def _split_identifiers(text: str) -> list[str]:
    return [part.lower() for part in _NAME_PART.findall(text)]


def _keyword_proximity(words: Iterator[str], keywords: frozenset[str]) -> float:
    """Return the reciprocal rank of the first keyword in ``words`` (1, 1/2, ...), or 0 if there is none."""
    return next(
        (1 / rank for rank, word in enumerate(words, 1) if word in keywords), 0.0
    )
