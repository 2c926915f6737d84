"""Helpers for measuring shuffle and output bytes, and synthetic graphs to use as input."""

import random
import string
import uuid
from collections import Counter
from contextlib import contextmanager

from pairscore.sources.tables import PAPER_SCHEMA, SCHEMAS


@contextmanager
def bytes_moved(spark):
    """Yield a counter that is populated on exit with the bytes ``shuffled`` and ``written`` by the block's jobs."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    metrics = Counter()
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        yield metrics
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    status_store = sc._jsc.sc().statusStore()
    for stage in {
        stage
        for job in tracker.getJobIdsForGroup(job_group)
        for stage in tracker.getJobInfo(job).stageIds
    }:
        attempt = status_store.lastStageAttempt(stage)
        metrics.update(
            shuffled=attempt.shuffleWriteBytes(), written=attempt.outputBytes()
        )


def make_synthetic_graph(spark, papers=1_000, words=100):
    """Return DataFrames of papers with random abstracts and of labeled pairs, with one citation per paper."""
    rng = random.Random(5)
    vocabulary = [
        "".join(rng.choices(string.ascii_lowercase, k=rng.randint(3, 10)))
        for _ in range(5_000)
    ]
    rows = [
        (
            str(n),
            "2020",
            "a b",
            "C. Wu",
            "J",
            " ".join(rng.choices(vocabulary, k=words)),
        )
        for n in range(papers)
    ]
    pairs = [(str(n), str((7 * n + 1) % papers), n % 2) for n in range(papers)]
    return spark.createDataFrame(rows, PAPER_SCHEMA), spark.createDataFrame(
        pairs, SCHEMAS["train_pairs"]
    )
