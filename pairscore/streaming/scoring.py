"""Streaming inference for candidate pairs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from pairscore.operators.pairs import papers_named_by
from pairscore.plans.scoring import Scorer
from pairscore.sources.scratch import materialize
from pairscore.sources.versioned import VersionedTable
from pairscore.streaming import sinks


class CandidateScores:
    """Streaming job that appends scored candidates to a table in ``folder``."""

    def __init__(self, spark: SparkSession, folder: str):
        self._folder = folder
        self._table = VersionedTable(spark, f"{folder}/scores")

    def start(
        self,
        candidates: DataFrame,
        papers: DataFrame,
        scorer: Scorer,
        every: str | None = None,
    ) -> StreamingQuery:
        """Consume a stream of pairs from the last checkpoint, scoring them against the static ``papers``.

        Paper profiles are materialized once, before the first micro-batch. Each micro-batch uses the batch
        scorer rather than a stream-static join, so only the profiles it references are shuffled and skewed
        keys (highly cited papers) are distributed across many tasks.
        """
        profiles = materialize(scorer.profiles(papers), "profiles", compression="zstd")
        return self.start_profiled(candidates, profiles, scorer, every)

    def start_profiled(
        self,
        candidates: DataFrame,
        profiles: DataFrame,
        scorer: Scorer,
        every: str | None = None,
    ) -> StreamingQuery:
        """Like ``start``, but use already materialized ``profiles``, such as those the scorer was fitted on."""

        def write_batch(batch_df: DataFrame, batch_id: int) -> None:
            self._table.append(
                scorer.score_profiled(batch_df, papers_named_by(batch_df, profiles)),
                batch_id,
            )

        return sinks.start(candidates, write_batch, self._folder, every)

    def read(self) -> DataFrame:
        """Return every pair scored so far, with its ``score`` and ``prediction``."""
        return self._table.read()
