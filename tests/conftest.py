import os

import pytest

from callweave.session import build_session

TABLES = ["call_lines", "home_locations", "district_lines", "mobility_lines",
          "edge_exports", "migration_labels"]


@pytest.fixture(scope="session")
def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session("local[*]", shuffle_partitions=8, driver_memory="16g",
                            checkpoint_dir=str(tmp_path_factory.mktemp("checkpoints")))
    yield session


@pytest.fixture(scope="session")
def duck():
    import duckdb

    def connect(base: str):
        con = duckdb.connect()
        for t in TABLES:
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{base}/{t}.parquet')")
        return con
    return connect
