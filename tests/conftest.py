import os
import tempfile

import pytest

from bedflow.session import build_session

TEST_DATA_DIR = os.environ["TEST_DATA_DIR"]
TABLES = ["registro_ocupacao", "status_envio", "localidade", "hospital"]


def sf_dir(sf: str) -> str:
    return os.path.join(TEST_DATA_DIR, f"sf{sf}")


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", shuffle_partitions=4)
    session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="bedflow-test-"))
    yield session
    session.stop()


def duck_connection(base_dir: str):
    import duckdb

    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{base_dir}/{t}.parquet')")
    return con


def duck_tables(frames: dict):
    """A DuckDB connection with pandas frames registered as the four tables."""
    import duckdb

    con = duckdb.connect()
    for name, pdf in frames.items():
        con.register(f"_{name}", pdf)
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM _{name}")
    return con
