"""Heuristic quality rules: a table of thresholds compiled into one projection of built-in functions."""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pairscore.llm.words import WORD_CHARACTER, split_into_words


class QualityRule(NamedTuple):
    """A text passes if ``count``, divided by ``per`` if set, is in the range [``least``, ``most``]. 0/0 counts as 0."""

    name: str
    count: str
    per: str | None = None
    least: float | None = None
    most: float | None = None


DEFAULT_RULES = (
    QualityRule("length", "n_words", least=50),
    QualityRule("repeated_words", "n_repeat_words", per="n_words", most=0.5),
    QualityRule("stutter", "n_stutter_words", per="n_words", most=0.25),
    QualityRule("word_length", "word_chars", per="n_words", least=2.5, most=12),
    QualityRule("symbols", "n_symbols", per="n_words", most=0.1),
    QualityRule("capitals", "n_capitals", per="word_chars", most=0.4),
    QualityRule("digits", "n_digits", per="word_chars", most=0.4),
    QualityRule("stop_words", "n_stop_words", per="n_words", least=0.01),
    QualityRule("repeated_lines", "n_dup_lines", per="n_lines", most=0.5),
    QualityRule("bullet_lines", "n_bullet_lines", per="n_lines", most=0.9),
    QualityRule("ellipsis_lines", "n_ellipsis_lines", per="n_lines", most=0.5),
)

# The most common function words in English, German, French and Spanish, one line per language.
STOP_WORDS = tuple("""
    the of and to a in is that it for was on with as be by at this are from have
    der die das und den von zu mit sich des auf für ist im dem nicht ein eine als auch
    de la le les et un une du en que qui dans pour pas par sur est au avec
    el los las y del se por con no una su para es al lo
    """.split())

COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_capitals",
    "n_digits",
    "n_stop_words",
    "n_repeat_words",
    "n_stutter_words",
    "n_lines",
    "n_dup_lines",
    "n_bullet_lines",
    "n_ellipsis_lines",
)

_REPEAT_WINDOW = 3


def apply_quality_rules(
    documents: DataFrame,
    rules: Sequence[QualityRule] = DEFAULT_RULES,
    stop_words: Sequence[str] = STOP_WORDS,
) -> DataFrame:
    """Evaluate each row's full ``text``, adding ``COUNT_COLUMNS``, the names of its ``failed_rules``, and ``kept``.

    ``word_chars`` counts the code points in words, and ``n_symbols`` counts the characters ``#*$%&|<>``.
    ``n_repeat_words`` counts the words covered by trigrams that occur more than once in the text,
    and ``n_stutter_words`` counts the words that equal the preceding word.
    Lines are split on line feeds and count only if they contain a word; ``n_dup_lines`` counts repeats of earlier lines.

    Every row is evaluated independently and returned, including duplicates. All counts are 0 for null or empty text.
    Output columns replace input columns of the same name. There is no shuffle, and a text of n words takes O(n log n).
    """
    unknown_columns = {
        name for rule in rules for name in (rule.count, rule.per) if name
    } - set(COUNT_COLUMNS)
    if unknown_columns:
        raise ValueError(
            f"Rules can use {', '.join(COUNT_COLUMNS)}, but not {', '.join(sorted(unknown_columns))}."
        )

    def evaluate_rules(counts: Column) -> Column:
        failures = (F.when(~_passes_rule(rule, counts), rule.name) for rule in rules)
        failed_rules = F.array_compact(F.array(*failures).cast("array<string>"))
        count_fields = (counts[name].alias(name) for name in COUNT_COLUMNS)
        return F.struct(
            *count_fields,
            failed_rules.alias("failed_rules"),
            (F.size(failed_rules) == 0).alias("kept"),
        )

    # Use inline to block predicate pushdown, which would recompute the counts for every rule.
    result_columns = F.inline(
        F.transform(
            F.array(_compute_text_counts(F.coalesce("text", F.lit("")), stop_words)),
            evaluate_rules,
        )
    )
    return documents.drop(*COUNT_COLUMNS, "failed_rules", "kept").select(
        "*", result_columns
    )


def _passes_rule(rule: QualityRule, counts: Column) -> Column:
    value = (
        counts[rule.count] / F.greatest(counts[rule.per], F.lit(1))
        if rule.per
        else counts[rule.count]
    )
    meets_minimum = F.lit(True) if rule.least is None else value >= rule.least
    return meets_minimum if rule.most is None else meets_minimum & (value <= rule.most)


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once no matter how often the body or its lambdas reference it."""
    return F.transform(F.array(value), body)[0]


def _compute_text_counts(text: Column, stop_words: Sequence[str]) -> Column:
    def count_chars(char_class: str) -> Column:
        return F.length(text) - F.length(F.regexp_replace(text, f"{char_class}+", ""))

    def build_counts(words: Column, lines: Column) -> Column:
        counts = {
            "n_words": F.size(words),
            "word_chars": F.length(F.array_join(words, "")),
            "n_symbols": count_chars("[#*$%&|<>]"),
            "n_capitals": count_chars(r"\p{Lu}"),
            "n_digits": count_chars("[0-9]"),
            "n_stop_words": F.size(
                F.filter(words, lambda word: word.isin(stop_word_variants))
            ),
            "n_repeat_words": _count_repeated_words(words),
            "n_stutter_words": F.size(
                F.filter(words, lambda word, i: word == F.get(words, i - 1))
            ),
            "n_lines": F.size(lines),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_bullet_lines": F.size(
                F.filter(
                    lines, lambda line: F.left(F.ltrim(line), F.lit(1)).isin(*"-*•")
                )
            ),
            "n_ellipsis_lines": F.size(
                F.filter(lines, lambda line: line.endswith("...") | line.endswith("…"))
            ),
        }
        return F.struct(
            *(counts[name].cast("long").alias(name) for name in COUNT_COLUMNS)
        )

    stop_word_variants = sorted(
        {
            variant
            for word in stop_words
            for variant in (word, word.capitalize(), word.upper())
        }
    )
    lines_with_words = F.filter(
        F.split(text, "\n"), lambda line: line.rlike(WORD_CHARACTER)
    )
    return _let(
        split_into_words(text),
        lambda words: _let(lines_with_words, lambda lines: build_counts(words, lines)),
    )


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by duplicate n-grams, found by sorting on a 64-bit hash and comparing neighbors."""

    def build_ngram(start: Column) -> Column:
        ngram_hash = F.xxhash64(
            *(words[start + offset] for offset in range(_REPEAT_WINDOW))
        )
        return F.struct(ngram_hash.alias("content"), start.alias("start"))

    def find_duplicate_starts(ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, i: Column) -> Column:
            prev_hash = F.get(ngrams, i - 1)["content"]
            next_hash = F.get(ngrams, i + 1)["content"]
            return (ngram["content"] == prev_hash) | (ngram["content"] == next_hash)

        return F.sort_array(F.filter(ngrams, is_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        span_lengths = F.transform(
            starts,
            lambda start, i: F.least(
                F.get(starts, i + 1) - start, F.lit(_REPEAT_WINDOW)
            ),
        )
        return F.aggregate(span_lengths, F.lit(0), lambda acc, length: acc + length)

    sorted_ngrams = F.sort_array(
        F.transform(F.sequence(F.lit(0), F.size(words) - _REPEAT_WINDOW), build_ngram)
    )
    return F.when(
        F.size(words) > _REPEAT_WINDOW,
        _let(_let(sorted_ngrams, find_duplicate_starts), count_covered_words),
    ).otherwise(0)
