import os
import tempfile

import duckdb
import pandas as pd
import pytest
from pyspark.sql import SparkSession


def _data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.exit("set TEST_DATA_DIR to the folder holding sf0.001, sf0.01 and sf0.1", returncode=2)
    return root


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[8]")
        .appName("linkscope-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="linkscope-test-ckpt-"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf_small() -> str:
    return os.path.join(_data_root(), "sf0.001")


@pytest.fixture(scope="session")
def sf_mid() -> str:
    return os.path.join(_data_root(), "sf0.01")


@pytest.fixture(scope="session")
def odd_dir() -> str:
    path = os.path.join(os.path.dirname(_data_root().rstrip("/")), "odd")
    if not os.path.isdir(path):
        path = os.path.join(_data_root(), "odd")
    if not os.path.isdir(path):
        pytest.skip("no odd tables next to the scale-factor folders")
    return path


def duck(data_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for name in ("links", "snapshots", "index_pages", "legacy_pages"):
        path = os.path.join(data_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return pd.DataFrame(cur.fetchall(), columns=names, dtype=object)


def _value(v):
    import datetime
    import decimal
    if v is None or v is pd.NaT or (isinstance(v, float) and v != v):
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, decimal.Decimal):
        v = float(v)
    if isinstance(v, float):
        v = round(v, 9)
        return int(v) if v.is_integer() else v
    if isinstance(v, (datetime.datetime, datetime.date)):
        return v.isoformat()
    if isinstance(v, (bytearray, memoryview)):
        return bytes(v)
    return v


def _normal(df: pd.DataFrame) -> pd.DataFrame:
    out = df.copy()
    for c in out.columns:
        s = out[c]
        out[c] = s.map(_value)
    return out


def assert_same_rows(spark_df, expected: pd.DataFrame) -> None:
    """Compare a Spark result with reference rows as multisets, column names included."""
    got = pd.DataFrame([tuple(r) for r in spark_df.collect()], columns=spark_df.columns, dtype=object)
    assert list(got.columns) == list(expected.columns), (list(got.columns), list(expected.columns))
    g = _normal(got)
    e = _normal(expected)
    key = lambda df: sorted(map(lambda r: tuple(repr(x) for x in r), df.itertuples(index=False)))
    gk, ek = key(g), key(e)
    assert len(gk) == len(ek), f"row counts differ: {len(gk)} vs {len(ek)}"
    diff = [(a, b) for a, b in zip(gk, ek) if a != b]
    assert not diff, f"{len(diff)} rows differ, first: {diff[:3]}"
