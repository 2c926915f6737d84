"""Tests for parsing the text file formats. The malformed lines are synthetic."""

import random
from itertools import product

import pytest
from pyspark.errors import SparkRuntimeException

from pairscore.sources.lines import (
    CANDIDATE_PAIRS,
    LABELED_PAIRS,
    TRUTH_EDGES,
    PairFormat,
    parse_papers,
    read_pairs,
    read_papers,
)
from pairscore.sources.tables import PAPER_COLUMNS
from tests.comparing import assert_rows


def reference_parse_fields(line):
    """Parse a paper line into six fields. Return None if text follows a closing quote, as the result is undefined."""
    fields, pos = [], 0
    while pos <= len(line) and len(fields) < 6:
        if line[pos : pos + 1] == '"':
            field, pos = "", pos + 1
            while pos < len(line) and line[pos] != '"':
                if line[pos : pos + 2] in ('\\"', "\\\\"):
                    pos += 1
                field, pos = field + line[pos], pos + 1
            if line[pos + 1 : pos + 2] not in ("", ","):
                return None
            pos += 2
        else:
            field = line[pos:].split(",")[0]
            pos += len(field) + 1
        fields.append(field or None)
    return (*fields, *[None] * (6 - len(fields)))


@pytest.fixture(scope="module")
def paper_lines():
    rng = random.Random(3)
    all_short_lines = [
        "".join(chars)
        for length in range(7)
        for chars in product('a,"\\', repeat=length)
    ]
    fragments = [
        "a",
        "é",
        " ",
        "\t",
        ",",
        ",",
        ',"',
        '",',
        '\\"',
        "\\\\",
        "\\",
        "#",
        "\x0b",
        "\0",
        "'",
        " ",
        "\x85",
    ]
    random_lines = [
        "".join(rng.choices(fragments, k=rng.randrange(1, 18))) for _ in range(6000)
    ]
    return [
        line for line in all_short_lines + random_lines if reference_parse_fields(line)
    ]


def write_text_file(directory, lines):
    (directory / "lines.txt").write_text(
        "".join(f"{line}\n" for line in lines), encoding="utf-8"
    )
    return str(directory / "lines.txt")


def test_read_papers_matches_reference_parser(spark, tmp_path, paper_lines):
    expected = [
        reference_parse_fields(line) for line in paper_lines if line.strip(" \t")
    ]
    assert_rows(read_papers(spark, write_text_file(tmp_path, paper_lines)), expected)


def test_parse_papers_matches_reference_parser(spark, paper_lines):
    lines = spark.createDataFrame([(line,) for line in paper_lines], "line string")
    expected = [
        (line, *reference_parse_fields(line))
        for line in paper_lines
        if line.strip(" \t")
    ]
    assert_rows(parse_papers(lines).select("line", *PAPER_COLUMNS), expected)


def test_read_papers_handles_large_field_and_many_extra_fields(spark, tmp_path):
    abstract = 'word, "quoted" ' * 100_000
    escaped = abstract.replace('"', '\\"')
    path = write_text_file(
        tmp_path,
        [f'1,2001,t,a,j,"{escaped}"', "2,2002,t,a,j,short" + ",extra" * 30_000],
    )
    assert_rows(
        read_papers(spark, path).select("id", "abstract"),
        [("1", abstract), ("2", "short")],
    )


def test_read_papers_supports_doubled_quote_escaping(spark, tmp_path):
    papers = read_papers(
        spark,
        write_text_file(tmp_path, ['1,2001,"A ""good"", short title"']),
        escape='"',
    )
    assert papers.first().title == 'A "good", short title'


def test_every_pair_line_is_parsed_or_quarantined(spark, tmp_path):
    valid = ["042 42 1", "042 42 1", "a b -7 more", " a 0", "#a b +1 "]
    malformed = ["", "a b", "a b ", "a b 1.0", "a\tb\t1", "a b 2147483648", "a b  1"]
    quarantine_path = str(tmp_path / "quarantine")
    pairs = read_pairs(
        spark,
        write_text_file(tmp_path, valid + malformed),
        LABELED_PAIRS,
        quarantine_path,
    )
    assert_rows(
        pairs,
        [
            ("042", "42", 1),
            ("042", "42", 1),
            ("a", "b", -7),
            ("", "a", 0),
            ("#a", "b", 1),
        ],
    )
    quarantined = spark.read.parquet(quarantine_path).collect()
    assert sorted(row.line for row in quarantined) == sorted(malformed)
    assert all(row.file.endswith("lines.txt") for row in quarantined)


@pytest.mark.parametrize(
    ("form", "line"),
    [(LABELED_PAIRS, "a b 1"), (CANDIDATE_PAIRS, "a b"), (TRUTH_EDGES, "a\tb")],
)
def test_strict_mode_fails_only_on_malformed_lines(spark, tmp_path, form, line):
    assert (
        read_pairs(spark, write_text_file(tmp_path, [line]), form, strict=True).count()
        == 1
    )
    with pytest.raises(SparkRuntimeException, match="Unreadable line: 'lonely'"):
        read_pairs(
            spark, write_text_file(tmp_path, [line, "lonely"]), form, strict=True
        ).count()


def test_pair_format_supports_comments_and_custom_separator(spark, tmp_path):
    path = write_text_file(tmp_path, ["# from|to", "#", "a|b||"])
    assert_rows(
        read_pairs(spark, path, PairFormat("|", comment="#"), strict=True), [("a", "b")]
    )
