"""Tests for streaming jobs with incremental, out-of-order input and restarts between increments."""

import random
from functools import partial
from threading import Barrier

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from pairscore.concurrency import run_concurrently
from pairscore.queries import streams_sql
from pairscore.sources.tables import Tables
from pairscore.streaming import sinks
from pairscore.streaming.counts import CurrentWeights, DailyConfusion
from pairscore.streaming.deliveries import CandidateLabels, LatestPapers
from tests import graphs
from tests.comparing import assert_same_table, run_sql

NUM_INCREMENTS = 3


def assert_stream_across_restarts(
    spark, tmp_path, stream_names, make_job, get_inputs, sql, shown=lambda df: df
):
    """Restart the job for each input increment and compare its output with the reference SQL.

    One restart follows a simulated crash after the micro-batch has been written.
    """
    rows = graphs.make_edge_case_tables()
    data_dir = graphs.write_tables(
        tmp_path / "tables",
        {name: rows[name] for name in rows if name not in stream_names},
    )
    streams = get_inputs(Tables(spark, data_dir))
    output_path = str(tmp_path / "output")
    for name in stream_names:
        rows[name] = random.Random(1).sample(rows[name], len(rows[name]))

    for increment in range(NUM_INCREMENTS):
        for name in stream_names:
            new_rows = graphs.arrow_table(name, rows[name][increment::NUM_INCREMENTS])
            pq.write_table(
                new_rows, f"{data_dir}/{name}.parquet/instalment-{increment}.parquet"
            )
        if increment == 1:
            with pytest.MonkeyPatch.context() as patch, pytest.raises(
                StreamingQueryException, match="stopped"
            ):
                patch.setattr(sinks, "start", crash_after_write(sinks.start))
                make_job(spark, output_path).start(*streams).awaitTermination()
        job = make_job(spark, output_path)
        job.start(*streams).awaitTermination()
        assert_same_table(shown(job.read()), run_sql(sql, data_dir))
    return job


def crash_after_write(start):
    def patched_start(stream, write_batch, *args, **kwargs):
        def write_then_fail(batch, batch_id):
            write_batch(batch, batch_id)
            raise OSError("stopped")

        return start(stream, write_then_fail, *args, **kwargs)

    return patched_start


def test_latest_papers(spark, tmp_path):
    def get_inputs(tables):
        return [tables.stream("paper_lines")]

    job = assert_stream_across_restarts(
        spark,
        tmp_path,
        ["paper_lines"],
        LatestPapers,
        get_inputs,
        streams_sql.STREAM_UPSERT_PAPERS_SQL,
    )
    lines_without_id = [
        line
        for line in graphs.EDGE_CASE_PAPER_LINES * 2
        if line.startswith((",", '""'))
    ]
    assert sorted(row.line for row in job.quarantine.read().collect()) == sorted(
        lines_without_id
    )


def test_candidate_labels(spark, tmp_path):
    stream_names = ["test_lines", "citation_lines"]

    def get_inputs(tables):
        return [tables.stream(name) for name in stream_names]

    job = assert_stream_across_restarts(
        spark,
        tmp_path,
        stream_names,
        CandidateLabels,
        get_inputs,
        streams_sql.STREAM_LABEL_CANDIDATES_SQL,
    )
    quarantined = [(row.stream, row.line) for row in job.quarantine.read().collect()]
    assert len(quarantined) == len(set(quarantined))
    assert {("candidates", "1\t2"), ("citations", "1 2 1.0")} <= set(quarantined)


def test_current_weights(spark, tmp_path):
    job = assert_stream_across_restarts(
        spark,
        tmp_path,
        ["papers"],
        lambda session, output_path: CurrentWeights(
            session, output_path, graphs.STOP_WORDS
        ),
        lambda tables: [tables.stream("papers")],
        streams_sql.STREAM_DOCUMENT_FREQUENCIES_SQL,
        shown=lambda weights: weights.filter("df > 0"),
    )
    assert job.weights().paper_rows == len(graphs.EDGE_CASE_PAPERS)


def test_daily_confusion(spark, tmp_path):
    def get_inputs(tables):
        return [tables.stream("model_scores")]

    assert_stream_across_restarts(
        spark,
        tmp_path,
        ["model_scores"],
        DailyConfusion,
        get_inputs,
        streams_sql.STREAM_DAILY_CONFUSION_SQL,
    )


def test_concurrent_stream_starts_do_not_modify_session_config(
    spark, tmp_path, small_graph, monkeypatch
):
    session = spark.newSession()
    conf_key = "spark.sql.shuffle.partitions"
    session.conf.set(conf_key, "9")
    start = sinks.start
    barrier = Barrier(2, timeout=60)
    observed_values = []

    def spy_start(*args, **kwargs):
        barrier.wait()
        observed_values.append(session.conf.get(conf_key))
        return start(*args, **kwargs)

    def run_stream(name):
        scores = Tables(session, small_graph).stream("model_scores")
        DailyConfusion(session, str(tmp_path / name)).start(scores).awaitTermination()

    monkeypatch.setattr(sinks, "start", spy_start)
    run_concurrently(session, [partial(run_stream, name) for name in ("one", "other")])
    assert [*observed_values, session.conf.get(conf_key)] == ["9"] * 3


def test_running_stream_processes_backlog_in_multiple_batches(
    spark, tmp_path, awkward_graph
):
    job = LatestPapers(spark, str(tmp_path))
    query = job.start(
        Tables(spark, awkward_graph).stream("paper_lines", max_bytes_per_batch=1),
        every="1 second",
    )
    try:
        query.processAllAvailable()
        assert query.isActive and query.lastProgress.batchId >= 1
    finally:
        query.stop()
    assert_same_table(
        job.read(), run_sql(streams_sql.STREAM_UPSERT_PAPERS_SQL, awkward_graph)
    )
