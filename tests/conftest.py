"""Fixtures. ``TEST_DATA_DIR`` names the folder that holds the sample tables sf0.001, sf0.01 and sf0.1."""

import os
from pathlib import Path

import duckdb
import pyarrow.parquet as pq
import pytest

from rowmend.session import build_session
from rowmend.sources.tables import SCHEMAS, table_uri
from tests.odd_rows import EDGE_CASE_ROWS
from tests.support import make_arrow_table, session_settings


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session(
        "rowmend tests", "local[*]", {**settings, "spark.driver.memory": "3g"}
    )
    session.sparkContext.setLogLevel("OFF")
    if session.conf.get("spark.checkpoint.dir", None) is None:
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("shared")))
    yield session
    session.stop()


@pytest.fixture
def no_broadcasts(spark):
    """Disable automatic broadcast joins to simulate large tables."""
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield


@pytest.fixture(scope="session")
def sample_dir():
    """Return the directory of unmodified sample tables."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(spark, sample_dir, tmp_path_factory):
    """Return a directory of the sample tables, each with an extra file of edge-case rows."""
    data_dir = tmp_path_factory.mktemp("odd-tables")
    for table, schema in SCHEMAS.items():
        table_dir = Path(table_uri(data_dir, table))
        table_dir.mkdir()
        sample = pq.read_table(table_uri(sample_dir, table))
        pq.write_table(sample, table_dir / "sample.parquet")
        pq.write_table(
            make_arrow_table(EDGE_CASE_ROWS[table], schema), table_dir / "odd.parquet"
        )
    return str(data_dir)


@pytest.fixture(scope="session")
def odd_sql(odd_dir):
    """Yield a function that runs DuckDB SQL over the tables in ``odd_dir`` and returns an Arrow table."""
    with duckdb.connect() as connection:
        for table in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {table} AS FROM read_parquet('{table_uri(odd_dir, table)}/*.parquet')"
            )
        yield lambda statement: connection.sql(statement).to_arrow_table()


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory):
    """Return a directory with an empty Parquet file for each table."""
    data_dir = tmp_path_factory.mktemp("empty-tables")
    for table, schema in SCHEMAS.items():
        pq.write_table(make_arrow_table([], schema), table_uri(data_dir, table))
    return str(data_dir)
