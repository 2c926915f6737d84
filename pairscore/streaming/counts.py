"""Small stateful streaming aggregations whose output tables are overwritten after every micro-batch.

State holds one row per bucket, or per run and day, so no watermark is needed and late rows are always counted.
Spark keeps one state store per shuffle partition; to limit their number, read the stream in a dedicated session.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pairscore.functions.measures import ACCURACY_EXPR
from pairscore.operators.reports import confusion_matrix, labeled_decisions
from pairscore.operators.text import (
    BUCKETS,
    TextWeights,
    clean_papers,
    with_term_frequencies,
    document_frequencies,
)
from pairscore.sources.versioned import VersionedTable
from pairscore.streaming import sinks

_SECONDS_PER_DAY = 86_400


class CurrentWeights:
    """Streaming job that maintains the IDF weights of all papers received so far, stored in ``folder``."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        stop_words: Sequence[str],
        buckets: int = BUCKETS,
    ):
        self._folder = folder
        self._stop_words = stop_words
        self._buckets = buckets
        self._table = VersionedTable(spark, f"{folder}/weights")

    def start(self, papers: DataFrame, every: str | None = None) -> StreamingQuery:
        """Consume a stream of papers from the last checkpoint. Earlier papers are not reprocessed."""

        def write_batch(batch_df: DataFrame, _: int) -> None:
            weights = TextWeights.from_frequencies(
                batch_df, self._stop_words, self._buckets
            )
            self._table.replace(weights.table(batch_df.sparkSession).coalesce(1))

        frequencies = document_frequencies(
            with_term_frequencies(clean_papers(papers, self._stop_words), self._buckets)
        )
        return sinks.start(
            frequencies, write_batch, self._folder, every, output_mode="complete"
        )

    def read(self) -> DataFrame:
        """Return the latest weights with the schema of ``TextWeights.table``."""
        return self._table.read()

    def weights(self) -> TextWeights:
        """Return the latest weights as a ``TextWeights`` instance for transforming papers."""
        return TextWeights.from_table(self.read(), self._stop_words)


class DailyConfusion:
    """Streaming job that maintains the confusion matrix and accuracy per run and UTC day, stored in ``folder``."""

    def __init__(self, spark: SparkSession, folder: str):
        self._folder = folder
        self._table = VersionedTable(spark, f"{folder}/daily")

    def start(self, scores: DataFrame, every: str | None = None) -> StreamingQuery:
        """Consume a stream of scored pairs from the last checkpoint."""
        # Derive the date from epoch seconds, since a cast to date would use the session time zone.
        utc_date = F.date_from_unix_date(
            F.floor(F.unix_seconds("scored_at") / _SECONDS_PER_DAY).cast("int")
        )
        counts = confusion_matrix(
            labeled_decisions(scores).withColumn("score_day", utc_date),
            ["run_name", "score_day"],
        )

        def write_batch(batch_df: DataFrame, _: int) -> None:
            self._table.replace(batch_df.selectExpr("*", ACCURACY_EXPR))

        return sinks.start(
            counts, write_batch, self._folder, every, output_mode="complete"
        )

    def read(self) -> DataFrame:
        """Return one row per ``run_name`` and ``score_day``."""
        return self._table.read()
