"""Data preparation shared by all jobs: papers and examples are written once and reused by every learner."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from pairscore.concurrency import run_concurrently
from pairscore.operators.features import (
    assemble_features,
    build_train_test_examples,
    profile_papers,
)
from pairscore.operators.sampling import SAMPLE_SEED, sample_rows
from pairscore.operators.text import (
    BUCKETS,
    TextWeights,
    clean_papers,
    with_term_frequencies,
    english_stop_words,
)
from pairscore.sources.lines import (
    CANDIDATE_PAIRS,
    LABELED_PAIRS,
    TRUTH_EDGES,
    read_pairs,
    read_papers,
)
from pairscore.sources.scratch import (
    REPEATED_VECTOR_WRITE_OPTIONS,
    Scratch,
    write_table,
)


class DeliveryFiles(NamedTuple):
    """Paths to the four headerless text inputs. Each may be a file, a directory or a glob."""

    papers: str
    train: str
    test: str
    truth: str


@dataclass(frozen=True)
class InputOptions:
    """Options for parsing the input files and building examples.

    ``stop_words`` defaults to Spark's English list, and ``buckets`` is the TF-IDF vector size.
    Papers are sampled before the TF-IDF weights are fitted. A pair needs both its papers, so a
    ``sample_fraction`` of 0.1 keeps about 1% of the pairs. With ``strict``, a malformed pair line
    fails the job. ``escape`` is the character that escapes quotes in quoted fields of the paper file.
    """

    stop_words: Sequence[str] | None = None
    buckets: int = BUCKETS
    sample_fraction: float = 1.0
    sample_seed: int = SAMPLE_SEED
    strict: bool = False
    escape: str = "\\"


class Examples(NamedTuple):
    """Materialized examples (ids, label, pair features, full vector) and the TF-IDF weights used to build them."""

    both: DataFrame
    weights: TextWeights

    @property
    def train(self) -> DataFrame:
        """The training split."""
        return self.both.filter("example_set = 'train'").drop("example_set")

    @property
    def test(self) -> DataFrame:
        """The test split."""
        return self.both.filter("example_set = 'test'").drop("example_set")


def store_prepared_papers(
    papers: DataFrame, stop_words: Sequence[str], output_dir: str
) -> DataFrame:
    """Fit TF-IDF weights, then write them and the prepared papers to ``weights`` and ``papers`` in ``output_dir``."""
    spark = papers.sparkSession
    weights = TextWeights.fit(papers, stop_words)
    write_papers = partial(
        write_table, weights.transform(papers), f"{output_dir}/papers"
    )
    return run_concurrently(
        spark, [write_papers, partial(weights.save, spark, f"{output_dir}/weights")]
    )[0]


def store_profiles(
    papers: DataFrame,
    stop_words: Sequence[str],
    path: str,
    buckets: int = BUCKETS,
    keep: Sequence[str] = (),
) -> tuple[TextWeights, DataFrame]:
    """Write paper profiles with ``tf`` and the ``keep`` columns; return the fitted TF-IDF weights and the new table.

    The fit and both pair endpoints need the tokens. A cache would be several times as large as the table,
    and joins that read from a cache cannot reuse a shuffle.
    """
    profiles = profile_papers(
        with_term_frequencies(clean_papers(papers, stop_words), buckets),
        keep=["tf", *keep],
    )
    stored_profiles = write_table(profiles, path, compression="zstd")
    return TextWeights.fit_counted(stored_profiles, stop_words), stored_profiles


@contextmanager
def weighed_profiles(
    papers: DataFrame,
    stop_words: Sequence[str],
    buckets: int = BUCKETS,
    keep: Sequence[str] = (),
) -> Iterator[tuple[TextWeights, DataFrame]]:
    """Yield the result of ``store_profiles`` with ``tf_idf`` in place of ``tf``. The table is deleted on exit."""
    with Scratch(papers.sparkSession, "profiles") as scratch:
        weights, profiles = store_profiles(
            papers, stop_words, scratch.new_path(), buckets, keep
        )
        yield weights, weights.weigh(profiles)


def store_examples(
    papers: DataFrame,
    pairs: DataFrame,
    stop_words: Sequence[str],
    path: str,
    buckets: int = BUCKETS,
) -> Examples:
    """Assemble features for the pairs from ``build_train_test_examples`` and write them to a new table.

    The joins read the pairs twice, so they are materialized first to avoid parsing and labeling them twice.
    Both splits share the same files, because partitioning the table would make Spark sort and spill all the vectors.
    """
    with Scratch(papers.sparkSession, "profiles") as scratch:
        weights, profiles = store_profiles(
            papers, stop_words, scratch.new_path(), buckets
        )
        examples = assemble_features(
            scratch.materialize(pairs, compression="zstd"), profiles, weights
        )
        return Examples(
            write_table(examples, path, **REPEATED_VECTOR_WRITE_OPTIONS), weights
        )


def examples_from_files(
    spark: SparkSession,
    files: DeliveryFiles,
    output_dir: str,
    options: InputOptions = InputOptions(),
) -> Examples:
    """Build the ``examples`` table in ``output_dir`` from the input files. Malformed lines go to ``quarantine/*``."""
    papers = read_papers(spark, files.papers, options.escape)
    if options.sample_fraction != 1:
        papers = sample_rows(papers, options.sample_fraction, options.sample_seed)
    readers = [
        partial(
            read_pairs,
            spark,
            getattr(files, name),
            line_format,
            f"{output_dir}/quarantine/{name}",
            options.strict,
        )
        for name, line_format in (
            ("train", LABELED_PAIRS),
            ("test", CANDIDATE_PAIRS),
            ("truth", TRUTH_EDGES),
        )
    ]
    pairs = build_train_test_examples(*run_concurrently(spark, readers))
    stop_words = (
        english_stop_words() if options.stop_words is None else options.stop_words
    )
    return store_examples(
        papers, pairs, stop_words, f"{output_dir}/examples", options.buckets
    )
