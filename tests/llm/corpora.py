"""Small corpora for tests. All texts are synthetic."""

import random
import re

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from pairscore.sources.scratch import materialize

SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "One  two",
    "one two ",
    "a b c",
    "no break   ÉTÉ été \U0001d4d0\U0001d4d0 nul\x00byte\x00 nul\x00byte",
    "x" * 70_000,
    "\n\nline\n \nline\nline \n",
]

# Internal and output column names of the operators, used to test name collisions with input columns.
CONFLICTING_COLUMNS = (
    "row count size start length score kept fingerprint copies digest prefix group_id spans passages block row_key"
    " secrets n_words name draw band run ids place features label shard host address day pattern blocked _slice _key"
).split()


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_words(rng: random.Random, count: int, vocabulary: int = 5000) -> list[str]:
    """Generate random words of two to five syllables, interspersed with stop words."""

    def make_word(word_id: int) -> str:
        return "".join(
            "bcdfgklmnp"[int(digit)] + "aeiou"[word_id % 5]
            for digit in f"{word_id:02d}"
        )

    stop_words = ("the", "of", "and", "in")
    return [
        (
            rng.choice(stop_words)
            if rng.random() < 0.2
            else make_word(rng.randrange(vocabulary))
        )
        for _ in range(count)
    ]


def apply_random_edits(
    rng: random.Random, text: list[str], num_edits: int
) -> list[str]:
    """Return a copy of ``text`` with random word substitutions, deletions and insertions."""
    text = list(text)
    for _ in range(num_edits):
        pos = rng.randrange(len(text))
        text[pos : pos + rng.randrange(2)] = generate_words(rng, rng.randrange(2))
    return text


def make_documents(
    spark: SparkSession, texts: dict | list[tuple], partitions: int = 3
) -> DataFrame:
    """Build a DataFrame from (doc_id, text) pairs. A third of the IDs share a source, and some have a null source."""
    pairs = texts.items() if isinstance(texts, dict) else texts
    sources = ["big", "é", "Z", "big", None, "a"]
    rows = [
        (doc_id, text, None, sources[(doc_id or 0) % 6], len(text or ""))
        for doc_id, text in pairs
    ]
    table = pa.Table.from_pylist([dict(zip(SCHEMA.names, row)) for row in rows], SCHEMA)
    return materialize(
        spark.createDataFrame(table).repartition(partitions), "test-documents"
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.selectExpr(
        "*", *(f"map('extra', 1) AS `{name}`" for name in CONFLICTING_COLUMNS)
    )


def with_edge_case_ids(texts: dict) -> list[tuple]:
    """Return the documents plus duplicate rows, empty and null texts for an existing ID, and a row with a null ID."""
    rows = list(texts.items())
    longest_id = max(texts, key=lambda doc_id: len(texts[doc_id] or ""))
    return [
        *rows,
        *rows[:5],
        (longest_id, ""),
        (longest_id, None),
        (None, texts[longest_id]),
    ]
