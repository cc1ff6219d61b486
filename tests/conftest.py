import os
from pathlib import Path

import pytest

from starlens.operators import frames, history, joins
from starlens.session import build_session
from tests.odd_tables import make_edge_case_tables
from tests.support import write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    scratch_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "4g",
            "spark.checkpoint.dir": str(scratch_dir / "checkpoints"),
            "spark.sql.warehouse.dir": str(scratch_dir / "warehouse"),
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def frame(spark):
    """Build a DataFrame from a DDL schema and rows, treating scalars as single-column rows."""

    def create_df(schema, records):
        return frames.create_literal_df(
            spark, [r if isinstance(r, tuple) else (r,) for r in records], schema
        )

    return create_df


@pytest.fixture(scope="session")
def sample_data() -> str:
    """Path to the smallest realistic dataset."""
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.001"))


@pytest.fixture(scope="session")
def medium_data() -> str:
    """Path to a realistic dataset large enough to evaluate estimates and models."""
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def odd_data(tmp_path_factory) -> str:
    """Path to small edge-case tables with extreme, duplicate and malformed values."""
    return write_tables(tmp_path_factory.mktemp("odd"), **make_edge_case_tables())


@pytest.fixture
def odd_copy(tmp_path) -> str:
    """Path to a per-test copy of the edge-case tables, for jobs that overwrite their input."""
    return write_tables(tmp_path / "tables", **make_edge_case_tables())


@pytest.fixture(scope="session")
def empty_data(tmp_path_factory) -> str:
    """Path to a dataset of empty tables."""
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def as_if_large(monkeypatch):
    """Force the large-input code paths: disable broadcasts and treat any duplicate key as hot."""
    monkeypatch.setattr(frames, "SMALL_TABLE_BYTES", -1)
    monkeypatch.setattr(joins, "SAMPLE_FRACTION", 1.0)
    monkeypatch.setattr(joins, "LOOKUP_PIECE_ROWS", 4)
    monkeypatch.setattr(joins, "MERGE_PIECE_ROWS", 4)
    monkeypatch.setattr(history, "MAX_WINDOW_ROWS", 4)


@pytest.fixture(params=["small", "large"])
def either_size(request):
    """Parametrize a test over the small-input and large-input code paths."""
    if request.param == "large":
        request.getfixturevalue("as_if_large")
