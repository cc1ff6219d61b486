import pytest

from starlens.llm import exchange, families, verification
from tests.llm.support import DOCS, make_edge_case_documents, with_conflicting_columns


@pytest.fixture(scope="session")
def odd_docs(frame):
    """Edge-case documents in several partitions, with extra columns to test name conflicts."""
    return with_conflicting_columns(
        frame(DOCS, make_edge_case_documents())
    ).repartition(3)


@pytest.fixture(scope="session")
def no_docs(frame):
    """An empty DataFrame with the document schema."""
    return frame(DOCS, [])


@pytest.fixture
def data_folder(tmp_path):
    """Write DataFrames as Parquet tables in a temporary directory and return its path."""

    def write_tables(**tables) -> str:
        for name, df in tables.items():
            df.write.parquet(str(tmp_path / f"{name}.parquet"))
        return str(tmp_path)

    return write_tables


@pytest.fixture
def as_if_crowded(monkeypatch):
    """Force the skew-handling code paths: treat keys as hot and split families into many tiles."""
    monkeypatch.setattr(exchange, "SAMPLE_FRACTION", 1.0)
    monkeypatch.setattr(exchange, "HOT_SHARD_SHARE", 0.001)
    monkeypatch.setattr(families, "SHARD_RECORDS", 2000)
    monkeypatch.setattr(verification, "BLOCK_SETS", 16)
