"""The Parquet tables of a citation graph, read with explicit schemas."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

PAPER_COLUMNS = ("id", "year", "title", "authors", "journal", "abstract")
PAIR_KEY = ("src_id", "dst_id")

PAPER_SCHEMA = ", ".join(f"{name} string" for name in PAPER_COLUMNS)
PAIR_SCHEMA = "src_id string, dst_id string"
LINE_SCHEMA = "line_id bigint, sent_at timestamp, line string"

SCHEMAS = {
    "papers": PAPER_SCHEMA,
    "train_pairs": f"{PAIR_SCHEMA}, label int",
    "test_pairs": PAIR_SCHEMA,
    "citation_edges": PAIR_SCHEMA,
    "paper_lines": LINE_SCHEMA,
    "train_lines": LINE_SCHEMA,
    "test_lines": LINE_SCHEMA,
    "citation_lines": LINE_SCHEMA,
    "model_scores": (
        f"run_name string, {PAIR_SCHEMA}, label double, probability array<double>, prediction double,"
        " scored_at timestamp"
    ),
    "stop_words": "word string",
}

# Stop words are sent to every task, so oversized stop word tables are rejected.
MAX_STOP_WORDS = 100_000


@dataclass(frozen=True)
class Tables:
    """Reader for tables stored in ``folder`` as ``<name>.parquet``, each a single file or a directory of files."""

    spark: SparkSession
    folder: str

    def read(self, name: str) -> DataFrame:
        """Read the table as a batch DataFrame."""
        return self.spark.read.schema(SCHEMAS[name]).parquet(
            f"{self.folder}/{name}.parquet"
        )

    def read_texts(self, name: str) -> DataFrame:
        """Read a table whose rows are expensive to process, repartitioning small scans to use all cores."""
        return repartition_small_scan(self.read(name))

    def stream(self, name: str, max_bytes_per_batch: int = 256 << 30) -> DataFrame:
        """Read the table as a file stream, so that a backlog is processed in size-limited micro-batches."""
        reader = self.spark.readStream.schema(SCHEMAS[name]).option(
            "maxBytesPerTrigger", max_bytes_per_batch
        )
        return reader.parquet(f"{self.folder}/{{{name}.parquet}}")

    def stop_words(self) -> tuple[str, ...]:
        """Return the stop words used in text preprocessing."""
        return collect_words(self.read("stop_words"))


def collect_words(df: DataFrame) -> tuple[str, ...]:
    """Collect the non-empty words of a single-column DataFrame into a sorted tuple."""
    words = df.limit(MAX_STOP_WORDS + 1).toArrow().column(0).to_pylist()
    if len(words) > MAX_STOP_WORDS:
        raise ValueError(
            f"A list of stop words may have at most {MAX_STOP_WORDS} rows."
        )
    return tuple(sorted(filter(None, words)))


def repartition_small_scan(df: DataFrame) -> DataFrame:
    """Repartition a scan of a few small files to the default parallelism. Return larger scans unchanged."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() <= parallelism and len(df.inputFiles()) < parallelism:
        return df.repartition(parallelism)
    return df
