from __future__ import annotations

import datetime as dt
import os
import tempfile

import duckdb
import pytest

from staylens.session import build_session
from staylens.sources.warehouse import SCHEMAS


def data_dir(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "staylens-tests",
        master="local[4]",
        shuffle_partitions=8,
        extra={"spark.driver.memory": "4g"},
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="staylens-tests-"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001() -> str:
    return data_dir("sf0.01")


@pytest.fixture(scope="session")
def odd() -> str:
    return data_dir("odd")


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="staylens-test-")


def duck(root: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with every stored table registered under its name."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in SCHEMAS:
        path = os.path.join(root, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def normalise(value, places: int = 6):
    if isinstance(value, dt.datetime) and value.tzinfo is not None:
        return value.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(value, float):
        if value != value:
            return "nan"
        return round(value, places)
    if isinstance(value, (list, tuple)):
        return tuple(normalise(v, places) for v in value)
    if hasattr(value, "as_integer_ratio") and not isinstance(value, int):
        return round(float(value), places)
    return value


def rows_of(records, ordered: bool = False):
    out = [tuple(normalise(v) for v in r) for r in records]
    return out if ordered else sorted(out, key=lambda r: tuple((v is None, str(v)) for v in r))


def assert_same(spark_df, duck_rows, ordered: bool = False):
    got = rows_of([tuple(r) for r in spark_df.collect()], ordered)
    want = rows_of(duck_rows, ordered)
    assert len(got) == len(want), (len(got), len(want))
    for g, w in zip(got, want):
        assert g == w, (g, w)
