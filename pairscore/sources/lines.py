"""Parsers for the four headerless text formats of a delivery, read from files or from a ``line`` column."""

from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pairscore.functions.text import sql_string
from pairscore.sources.tables import PAPER_COLUMNS, repartition_small_scan

# Maps each escape character to two regexes: one matches a quoted field up to its closing quote, and
# the other matches an escaped character.
_QUOTED_FIELD_PATTERNS = {
    "\\": (r'"(?:[^"\\]++|\\.?)*+', r'\\(["\\])'),
    '"': (r'"(?:[^"]++|"")*+', r'"(")'),
}


class ParseResult(NamedTuple):
    """Successfully parsed rows and rejected input lines."""

    rows: DataFrame
    rejected: DataFrame


@dataclass(frozen=True)
class PairFormat:
    """A format of ``src_id``, ``dst_id`` and an optional integer ``label``, delimited by a single character.

    Consecutive separators are not collapsed, values are not trimmed and extra fields are ignored. Empty
    fields are kept unless trailing. Comment lines are skipped only if ``comment`` specifies a prefix.
    """

    separator: str
    labeled: bool = False
    comment: str | None = None

    def fields(self) -> dict[str, Column]:
        """Return the columns parsed from ``line``. They are valid only where ``readable`` is true."""
        pattern = (
            self.separator if self.separator.isspace() else rf"\Q{self.separator}\E"
        )
        split_sql = f"split(trim(TRAILING {sql_string(self.separator)} FROM line), {sql_string(pattern)})"
        fields = {"src_id": f"get({split_sql}, 0)", "dst_id": f"get({split_sql}, 1)"}
        if self.labeled:
            fields["label"] = (
                rf"try_cast(regexp_extract(get({split_sql}, 2), r'\A([+-]?[0-9]+)\z') AS int)"
            )
        return {name: F.expr(sql) for name, sql in fields.items()}

    def readable(self) -> Column:
        """Return a predicate that is true when all required fields can be parsed from ``line``."""
        return self.fields()["label" if self.labeled else "dst_id"].isNotNull()

    def parse(self, lines: DataFrame, strict: bool = False) -> ParseResult:
        """Replace ``line`` with its parsed fields. With ``strict``, a malformed line fails the job when evaluated."""
        if self.comment:
            lines = lines.filter(~F.col("line").startswith(self.comment))
        is_valid = row_filter = self.readable()
        if strict:
            parse_error = F.raise_error(
                F.format_string("Unreadable line: '%s'", "line")
            )
            row_filter = F.when(is_valid, True).otherwise(parse_error)
        return ParseResult(
            lines.filter(row_filter).withColumns(self.fields()).drop("line"),
            lines.filter(~is_valid),
        )


LABELED_PAIRS = PairFormat(" ", labeled=True)
CANDIDATE_PAIRS = PairFormat(" ")
TRUTH_EDGES = PairFormat("\t")


def read_pairs(
    spark: SparkSession,
    path: str,
    form: PairFormat,
    quarantine: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Read a file of pairs into one row per valid line, keeping duplicates.

    Malformed lines are written with their source file path to a new Parquet table at
    ``quarantine``, if given. With ``strict`` they fail the read instead.
    """
    lines = spark.read.text(path).select(
        F.col("_metadata.file_path").alias("file"), F.col("value").alias("line")
    )
    pairs, rejected = form.parse(lines, strict)
    if quarantine and not strict:
        rejected.write.parquet(quarantine)
    return pairs.drop("file")


def read_papers(spark: SparkSession, path: str, escape: str = "\\") -> DataFrame:
    """Read a CSV file of papers into six string columns. See ``paper_fields`` for the parsing rules."""
    return parse_papers(
        repartition_small_scan(spark.read.text(path)).toDF("line"), escape
    ).drop("line")


def is_non_blank_line() -> Column:
    """Check that ``line`` contains more than spaces and tabs. Every such line parses to a paper."""
    return F.expr(r"line RLIKE r'[^ \t]'")


def paper_fields(escape: str = "\\") -> Column:
    """Parse the first six fields of ``line`` into a struct of untrimmed strings. Empty and missing fields are null.

    A field that starts with a double quote extends to its closing quote or to the end of the line. Embedded quotes
    are escaped with ``escape``: a backslash or another quote. Spark's CSV reader is not used because
    it corrupts lines truncated after a quote or a backslash, and fails on lines with too many commas.
    """
    quoted_pattern, escape_pattern = _QUOTED_FIELD_PATTERNS[escape]
    raw_fields = rf"regexp_extract_all(concat(',', line), r'(?s)\G,({quoted_pattern}|[^,]*+)[^,]*+')"
    unquoted_field = f"""CASE WHEN field IN ('', '"') THEN NULL
        WHEN startswith(field, '"') THEN regexp_replace(substr(field, 2), r'{escape_pattern}', '$1') ELSE field END"""
    fields = f"transform(slice({raw_fields}, 1, {len(PAPER_COLUMNS)}), field -> {unquoted_field})"
    struct_fields = ", ".join(
        f"get(fields, {index}) AS {name}" for index, name in enumerate(PAPER_COLUMNS)
    )
    return F.expr(f"transform(array({fields}), fields -> struct({struct_fields}))[0]")


def parse_papers(lines: DataFrame, escape: str = "\\") -> DataFrame:
    """Drop blank lines and add the six paper columns parsed from ``line``."""
    # The generator blocks predicate pushdown, which would otherwise parse each line again.
    return lines.filter(is_non_blank_line()).select(
        "*", F.inline(F.array(paper_fields(escape)))
    )


def parse_identified_papers(lines: DataFrame) -> ParseResult:
    """Parse paper lines and reject those without an id, since they cannot be referenced."""
    papers = parse_papers(lines)
    has_id = F.col("id").isNotNull()
    return ParseResult(
        papers.filter(has_id).drop("line"),
        papers.filter(~has_id).select(*lines.columns),
    )


def write_lines(lines: DataFrame, path: str) -> str:
    """Write the ``line`` column as headerless text to a new directory, and return its path."""
    lines.select("line").write.text(path)
    return path
