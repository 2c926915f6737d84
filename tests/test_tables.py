"""Tests for versioned tables, scratch tables and the merges that rely on them."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F
from pairscore.sources import tables
from pairscore.sources.folders import Folder
from pairscore.sources.scratch import Scratch, materialize, new_scratch_path
from pairscore.sources.tables import Tables
from tests.comparing import assert_rows


def total(df):
    return df.agg(F.sum("id").alias("id"))


def fail_before_commit(monkeypatch, table_name):
    """Inject a failure after the table's files are written but before they are committed."""
    original_touch = Folder.touch

    def failing_touch(folder, name):
        if folder.path.endswith(f"/{table_name}"):
            raise OSError("stopped")
        original_touch(folder, name)

    monkeypatch.setattr(Folder, "touch", failing_touch)


def test_scratch_tables_are_deleted_on_context_exit(spark):
    scratch_root = Path(new_scratch_path(spark, "probe").removeprefix("file:")).parent
    with Scratch(spark, "test") as scratch:
        intermediate = scratch.materialize(spark.range(5))
        result = materialize(total(intermediate), "test")
        table_dir = Path(intermediate.inputFiles()[0].removeprefix("file://")).parent
        assert table_dir.is_relative_to(scratch_root) and table_dir.exists()
    assert not table_dir.parent.exists()
    assert_rows(result, [(10,)])


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    configured_session = SimpleNamespace(
        sparkContext=context, conf={"spark.checkpoint.dir": "hdfs:///shared/"}
    )
    assert new_scratch_path(configured_session, "work").startswith(
        "hdfs:///shared/work-"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_path(SimpleNamespace(sparkContext=context, conf={}), "work")


def test_oversized_stop_words_table_is_rejected(spark, small_graph, monkeypatch):
    monkeypatch.setattr(tables, "MAX_STOP_WORDS", 100)
    with pytest.raises(ValueError, match="at most 100"):
        Tables(spark, small_graph).stop_words()
