import math
import os
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession

TABLES = ["trajectories", "road_links", "position_messages", "stats_revisions", "replica_stats_log", "events"]


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def sf_dir(name: str) -> str:
    return os.path.join(data_root(), name)


@pytest.fixture(scope="session")
def spark():
    builder = (
        SparkSession.builder.master("local[4]")
        .appName("roadpulse-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.driver.memory", "4g")
    )
    session = builder.getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None) and not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="roadpulse-test-"))
    yield session
    session.stop()


@pytest.fixture
def scratch():
    return tempfile.mkdtemp(prefix="roadpulse-test-")


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return v + 0.0
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    return v


def _key(row):
    return tuple((x is None, x if not isinstance(x, tuple) else str(x)) if x is not None else (True, 0) for x in row)


def rows_of_spark(df):
    return [tuple(_norm(x) for x in r) for r in df.collect()]


def rows_of_sql(folder, sql):
    return [tuple(_norm(x) for x in r) for r in duck(folder).execute(sql).fetchall()]


def sort_rows(rows):
    return sorted(rows, key=lambda r: tuple((x is None, str(type(x)), x if x is not None else 0) if not isinstance(x, tuple) else (False, "nan", 0) for x in r))


def _cmp(a, b, tol=1e-9):
    """-1, 0 or 1, treating floats within tolerance as equal; None sorts first, NaN last among numbers."""
    if a is None or b is None:
        return 0 if a is b else (-1 if a is None else 1)
    if isinstance(a, tuple) or isinstance(b, tuple):
        return 0 if (isinstance(a, tuple) and isinstance(b, tuple)) else (1 if isinstance(a, tuple) else -1)
    if isinstance(a, float) or isinstance(b, float):
        if abs(a - b) <= tol * max(1.0, abs(a), abs(b)):
            return 0
    return (a > b) - (a < b)


def check_order(rows, order):
    """``order`` lists (column index, descending, nulls_last) of the sort; ties within tolerance pass."""
    for prev, cur in zip(rows, rows[1:]):
        for idx, desc, nulls_last in order:
            a, b = prev[idx], cur[idx]
            if (a is None) != (b is None):
                # Nulls first puts a null before a value; nulls last puts it after, either direction.
                assert (b is None) == nulls_last, (prev, cur)
                break
            c = _cmp(a, b)
            if c == 0 and a != b:
                break  # equal within rounding: either order is right
            if c == 0:
                continue
            assert (c > 0) if desc else (c < 0), (prev, cur)
            break


def assert_same_rows(df, folder, sql, ordered=False, order=None):
    got = rows_of_spark(df)
    want = rows_of_sql(folder, sql)
    assert len(got) == len(want), (len(got), len(want))
    if order is not None:
        check_order(got, order)
    if ordered and order is None:
        pairs = zip(got, want)
    else:
        pairs = zip(sort_rows(got), sort_rows(want))
    for g, w in pairs:
        assert len(g) == len(w)
        for a, b in zip(g, w):
            if isinstance(a, float) and isinstance(b, float):
                assert a == pytest.approx(b, rel=1e-9, abs=1e-9), (g, w)
            else:
                assert a == b, (g, w)
