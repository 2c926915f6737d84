"""Tables updated incrementally from streams of delivered lines.

Arbitrarily late records are accepted, so no watermark could evict the state of a streaming aggregation
over papers or pairs. These jobs are therefore stateless. Each micro-batch is aggregated independently and
appended to a table that merges its increments, so the cost of a batch is roughly proportional to its size.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pairscore.operators.merges import latest_versions
from pairscore.sources.lines import (
    CANDIDATE_PAIRS,
    TRUTH_EDGES,
    parse_identified_papers,
)
from pairscore.sources.tables import PAIR_KEY, PAPER_COLUMNS
from pairscore.sources.versioned import VersionedTable
from pairscore.streaming import sinks


class LatestPapers:
    """Streaming job that upserts delivered papers into ``folder``. Lines without an id go to ``quarantine``."""

    def __init__(self, spark: SparkSession, folder: str):
        self._folder = folder
        self._papers = VersionedTable(spark, f"{folder}/papers", fold=latest_versions)
        self.quarantine = VersionedTable(spark, f"{folder}/quarantine")

    def start(self, paper_lines: DataFrame, every: str | None = None) -> StreamingQuery:
        """Consume a stream of paper lines from the last checkpoint."""

        def write_batch(batch_df: DataFrame, batch_id: int) -> None:
            papers, rejected = parse_identified_papers(batch_df)
            self.quarantine.append(rejected, batch_id)
            self._papers.append(
                papers.withColumn("versions", F.lit(1).cast("long")), batch_id
            )

        return sinks.start(
            paper_lines.select("line_id", "sent_at", "line"),
            write_batch,
            self._folder,
            every,
        )

    def read(self) -> DataFrame:
        """Return the latest record per id, with its ``sent_at`` timestamp and the number of ``versions`` received."""
        return self._papers.read().select(*PAPER_COLUMNS, "sent_at", "versions")


class CandidateLabels:
    """Streaming job that maintains candidate pair labels in ``folder``. Malformed lines go to ``quarantine``."""

    def __init__(self, spark: SparkSession, folder: str):
        self._folder = folder
        self._sightings = VersionedTable(
            spark, f"{folder}/labels", fold=_earliest_event_times
        )
        self.quarantine = VersionedTable(spark, f"{folder}/quarantine")

    def start(
        self,
        candidate_lines: DataFrame,
        citation_lines: DataFrame,
        every: str | None = None,
    ) -> StreamingQuery:
        """Consume both streams from the last checkpoint. A citation may arrive before or after its candidate."""

        def write_batch(batch_df: DataFrame, batch_id: int) -> None:
            candidates = CANDIDATE_PAIRS.parse(
                batch_df.filter(F.col("stream") == "candidates")
            )
            citations = TRUTH_EDGES.parse(
                batch_df.filter(F.col("stream") == "citations")
            )
            self.quarantine.append(
                candidates.rejected.unionByName(citations.rejected), batch_id
            )
            candidate_events = candidates.rows.select(
                *PAIR_KEY, F.col("sent_at").alias("asked_at")
            )
            citation_events = citations.rows.select(
                *PAIR_KEY, F.col("sent_at").alias("confirmed_at")
            )
            self._sightings.append(
                candidate_events.unionByName(citation_events, allowMissingColumns=True),
                batch_id,
            )

        combined_lines = candidate_lines.withColumn(
            "stream", F.lit("candidates")
        ).unionByName(citation_lines.withColumn("stream", F.lit("citations")))
        return sinks.start(combined_lines, write_batch, self._folder, every)

    def read(self) -> DataFrame:
        """Return each distinct candidate with its ``label`` and earliest ``asked_at`` and ``confirmed_at``."""
        candidates = self._sightings.read().filter(F.col("asked_at").isNotNull())
        label = F.col("confirmed_at").isNotNull().cast("int")
        return candidates.select(
            *PAIR_KEY, label.alias("label"), "asked_at", "confirmed_at"
        )


def _earliest_event_times(events: DataFrame) -> DataFrame:
    return events.groupBy(*PAIR_KEY).agg(
        *(F.min(name).alias(name) for name in ("asked_at", "confirmed_at"))
    )
