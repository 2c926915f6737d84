from pathlib import Path

import pyarrow.parquet as pq
import pytest

from pairscore.llm import documents


@pytest.fixture
def as_if_large(without_broadcasts, monkeypatch):
    """Force every join onto the code path for tables that are too large to broadcast."""
    monkeypatch.setattr(documents, "MAX_BROADCAST_NUMBERS", -1)


@pytest.fixture(scope="session")
def sample_folder(medium_graph):
    return medium_graph


@pytest.fixture(scope="session")
def sample_rows(sample_folder):
    """Return a function that reads a sample table as a list of dictionaries."""
    return lambda table_name: pq.read_table(
        Path(sample_folder) / f"{table_name}.parquet"
    ).to_pylist()


@pytest.fixture(scope="session")
def sample_texts(sample_rows):
    return {row["doc_id"]: row["text"] for row in sample_rows("documents")}
