import decimal
import math
import os
import tempfile

import duckdb
import pytest

from tillroll.session import local_session


def data_dir(scale: str = "sf0.01") -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def spark():
    session = local_session(cores=8, shuffle_partitions=8)
    if not session.conf.get("spark.checkpoint.dir", None) and session.sparkContext.getCheckpointDir() is None:
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="tillroll-test-"))
    yield session


@pytest.fixture(scope="session")
def sf001():
    return data_dir("sf0.01")


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="tillroll-t-")


def duck(base_dir: str, sql: str):
    """Run ``sql`` in DuckDB over the Parquet tables of ``base_dir`` registered as views."""
    con = duckdb.connect()
    for f in os.listdir(base_dir):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{os.path.join(base_dir, f)}')")
    con.execute("SET TimeZone='UTC'")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, [tuple(r) for r in cur.fetchall()]


def _norm(v):
    if v is None:
        return (0, "")
    if isinstance(v, (float, decimal.Decimal)):
        v = float(v)
        if math.isnan(v):
            return (1, "nan")
        return (2, repr(round(v, 6)))
    if hasattr(v, "isoformat"):
        return (3, v.isoformat())
    if isinstance(v, (list, tuple)):
        return (4, tuple(_norm(x) for x in v))
    return (5, str(v))


def rows_of_pandas(pdf):
    import pandas as pd

    out = []
    for rec in pdf.itertuples(index=False):
        row = []
        for v in rec:
            if v is pd.NaT:
                v = None
            elif isinstance(v, pd.Timestamp):
                v = v.to_pydatetime()
            elif hasattr(v, "tolist") and not isinstance(v, (str, bytes)):
                v = v.tolist()
            elif v is not None and not isinstance(v, (str, list)) and pd.isna(v) and not isinstance(v, float):
                v = None
            row.append(v)
        out.append(tuple(row))
    return out


def canonical(rows):
    return sorted(tuple(_norm(v) for v in r) for r in rows)


def assert_same_rows(spark_df, duck_result):
    got = [tuple(r) for r in spark_df.collect()]
    cols, want = duck_result
    assert list(spark_df.columns) == list(cols), (spark_df.columns, cols)
    assert len(got) == len(want), (len(got), len(want))
    cg, cw = canonical(got), canonical(want)
    if cg != cw:
        diff = [(a, b) for a, b in zip(cg, cw) if a != b][:3]
        raise AssertionError(f"rows differ, first: {diff}")
