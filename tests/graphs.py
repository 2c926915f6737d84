"""Small citation graphs for tests. All papers, names and malformed lines are synthetic."""

import math
import random
from datetime import datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

_TEXT = pa.string()
_TIME = pa.timestamp("us", "UTC")
_PAIR_COLUMNS = {"src_id": _TEXT, "dst_id": _TEXT}
_LINE_COLUMNS = {"line_id": pa.int64(), "sent_at": _TIME, "line": _TEXT}
COLUMNS = {
    "papers": dict.fromkeys(
        ["id", "year", "title", "authors", "journal", "abstract"], _TEXT
    ),
    "train_pairs": {**_PAIR_COLUMNS, "label": pa.int32()},
    "test_pairs": _PAIR_COLUMNS,
    "citation_edges": _PAIR_COLUMNS,
    "paper_lines": _LINE_COLUMNS,
    "train_lines": _LINE_COLUMNS,
    "test_lines": _LINE_COLUMNS,
    "citation_lines": _LINE_COLUMNS,
    "model_scores": {
        "run_name": _TEXT,
        **_PAIR_COLUMNS,
        "label": pa.float64(),
        "probability": pa.list_(pa.float64()),
        "prediction": pa.float64(),
        "scored_at": _TIME,
    },
    "stop_words": {"word": _TEXT},
}

STOP_WORDS = ("the", "of", "a", "don't", "back\\slash", "${dollar}")

EDGE_CASE_PAPERS = [
    (
        "1",
        "1995",
        "Gauge Theory of Strings",
        "A. Ito,B. Rao",
        "J1",
        "field field field gauge",
    ),
    ("2", " 1999\t", "The gauge  theory ", "B. Rao, A. Ito", "J1", "field FIELD spin"),
    (
        "2",
        "2000",
        "A second version",
        "B. Rao,B. Rao,",
        "J0",
        "field field field gauge",
    ),
    ("3", "2001", None, None, None, None),
    ("3", "2001", None, None, None, None),
    ("4", "+1993", "", "", "", ""),
    ("5", "-999999999", "theory, gauge", "C. Wu", "j1", "the of"),
    ("6", "n/a", "Spin", "C. Wu", "J2", "spin"),
    ("7", "999999999", " \t", ",,", "J1 ", "\x0b\f\r\n"),
    ("8", "1999.0", "Spin", "C. Wu", "J2", "spin spin"),
    (
        "8",
        "2010",
        "ÉTÉ Δ",
        "É. Ré",
        "\U0001d4d0",
        "été été no break \U0001d4d0 tab\tline\nfeed",
    ),
    (
        "042",
        "2014",
        " Don't back\\slash ${dollar}",
        "D. Ng",
        "Ａ",
        "  gauge  spin the, field",
    ),
    (
        "42",
        "2015",
        "the of",
        "D. Ng,C. Wu",
        "J2",
        "gauge " * 700 + " ".join(f"w{n % 900}" for n in range(3000)),
    ),
    ("", "2016", "An empty id", "D. Ng", "J2", "gauge gauge w1 w1 w1 w1 w1 w2"),
    ("9", "1234567890", "Too many digits", None, "J2", "spin"),
    ("10", "٢٠١٤", "Other digits", None, "J2", "spin"),
    (None, "2012", "No id", "A. Ito", "J1", "field"),
    (None, None, None, None, None, None),
]

EDGE_CASE_PAPER_LINES = [
    '1,2001,Replaced,"A. Ito,B. Rao",J1,"field, \\"quoted\\" gauge \\\\ \\x"',
    "1,2002,Replaced again,,,",
    "2,1999,Short",
    '11,2003,"","C. Wu",J2,spin field,extra,"more, fields"',
    '11,2003,"","C. Wu",J2,spin field',
    '12, 2004 ,"Cut off, inside a quote',
    '13,2005,Inner "quotes" stay,back\\slash \\" too, "spaced" ,gauge field',
    "14,n/a,No year,D. Ng,J2,spin",
    ",2006,No id,D. Ng,J2,spin",
    '"",2006,Quoted empty id',
    "#15,2007,No comment,D. Ng,J2,gauge",
    " 16,2008,Padded id,D. Ng,J2,gauge spin ",
    ",,,,,",
    "",
    " \t ",
]


def make_edge_case_tables() -> dict[str, list[tuple]]:
    """Build rows for every table, with nulls, duplicates, unknown IDs, near-valid values and a heavily skewed pair."""
    rng = random.Random(7)

    def sample_pairs(ids: list[str], count: int) -> list[tuple[str, str]]:
        return [(rng.choice(ids), rng.choice(ids)) for _ in range(count)]

    table_ids = [*sorted({paper[0] for paper in EDGE_CASE_PAPERS} - {None}), "unknown"]
    raw_ids = ["1", "2", "11", "12", "13", "14", "#15", "042", "unknown"]
    chain_edges = [(f"c{n}", f"c{n + 1}") for n in range(12)]
    bad_lines = [
        "",
        " ",
        "1",
        "1 ",
        "1 2 ",
        " 1 2",
        "1  2",
        "1  1",
        "1\t2",
        "1\t\t2",
        "\t1",
        "1\t",
        "#1 2 1",
        "1 2 1.0",
    ]
    bad_lines += [
        "1 2 +1 more",
        "1 2 0001",
        "1 2 2147483648",
        "1 2 -2147483648",
        "1 2 1\t",
        "1 2 ١",
        "1 2 -",
    ]
    return {
        "papers": EDGE_CASE_PAPERS,
        "train_pairs": [
            (*pair, rng.choice([0, 0, 1, 1, 1, 2, -1]))
            for pair in sample_pairs(table_ids, 150)
        ]
        + [("042", "1", 1)] * 2500,
        "test_pairs": sample_pairs(table_ids, 60)
        + [("4", "1")] * 1500
        + [("nowhere", "1")],
        "citation_edges": sample_pairs(table_ids, 30)
        + chain_edges
        + [("x", "y"), ("x", "y"), ("alone", "alone")],
        "paper_lines": make_timestamped_lines(EDGE_CASE_PAPER_LINES * 2),
        "train_lines": make_timestamped_lines(
            [f"{a} {b} {rng.choice('0112')}" for a, b in sample_pairs(raw_ids, 90)]
            + bad_lines
        ),
        "test_lines": make_timestamped_lines(
            [f"{a} {b}" for a, b in sample_pairs(raw_ids, 40)] + bad_lines
        ),
        "citation_lines": make_timestamped_lines(
            [f"{a}\t{b}" for a, b in sample_pairs(raw_ids, 40)] + bad_lines
        ),
        "model_scores": _awkward_scores(rng, table_ids),
        "stop_words": [(word,) for word in STOP_WORDS],
    }


def make_timestamp(hours: float) -> datetime:
    return datetime(2025, 3, 1, tzinfo=timezone.utc) + timedelta(hours=hours)


def make_timestamped_lines(lines: list[str]) -> list[tuple]:
    """Assign sequential line IDs and out-of-order ``sent_at`` timestamps with frequent ties."""
    return [
        (line_id, make_timestamp(line_id * 7 % 5 * 9), line)
        for line_id, line in enumerate(lines)
    ]


def arrow_table(name: str, rows: list[tuple]) -> pa.Table:
    return pa.Table.from_pylist(
        [dict(zip(COLUMNS[name], row)) for row in rows], pa.schema(COLUMNS[name])
    )


def write_tables(data_dir: Path, tables: dict[str, list[tuple]]) -> str:
    """Write each table as a directory of two Parquet part files. Tables missing from ``tables`` are written empty."""
    for name in COLUMNS:
        (data_dir / f"{name}.parquet").mkdir(parents=True)
        for part in range(2):
            rows = tables.get(name, [])[part::2]
            pq.write_table(
                arrow_table(name, rows),
                data_dir / f"{name}.parquet" / f"part-{part}.parquet",
            )
    return str(data_dir)


def _awkward_scores(rng: random.Random, ids: list[str]) -> list[tuple]:
    scores_by_run = {
        "tied_scores": [
            (0.9, 1),
            (0.8, 1),
            (0.8, 0),
            (0.6, 1),
            (0.4, 0),
            (0.3, 1),
            (0.2, 0),
            (0.1, 0),
        ],
        "tied_f1": [(0.9, 1), (0.7, 0), (0.5, 0), (0.3, 1)],
        "no_positives": [(0.9, 0), (0.1, 0)],
        "no_negatives": [(0.9, 1), (0.1, 1)],
        "never_says_yes": [(0.2, 1), (0.1, 0), (0.3, 0)],
        "perfect": [(0.9, 1), (0.1, 0)],
        "Perfect": [(1.0, 1), (0.0, 0), (-0.0, 0)],
        "nothing_valid": [
            (math.nan, 1),
            (None, 0),
            (1.5, 1),
            (-0.1, 0),
            (0.5, None),
            (0.5, 2),
            (0.5, math.nan),
        ],
        "spread": [
            (score, int(rng.random() < score))
            for score in (rng.random() for _ in range(900))
        ],
        "crowded": [
            (rng.choice([0.0, 5e-324, 1e-200, 1 - 1e-16, 1.0]), rng.randrange(2))
            for _ in range(200)
        ],
    }
    rows = [
        (
            run_name,
            rng.choice(ids),
            rng.choice(ids),
            label,
            [0.0, score],
            float((score or 0) > 0.5),
            make_timestamp(i % 60),
        )
        for run_name, scores in scores_by_run.items()
        for i, (score, label) in enumerate(scores)
    ]
    malformed = [(None, 1.0), ([], None), ([0.3], 0.5), ([0.1, 0.2, 0.7], math.nan)]
    return (
        rows
        + rows[-50:]
        + [
            ("malformed", "1", "2", 1.0, *fields, make_timestamp(-500_000))
            for fields in malformed
        ]
    )
