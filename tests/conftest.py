import os
import tempfile

import duckdb
import pandas as pd
import pytest

from eventlens.session import build_session

RAW_TABLES = (
    "behavior_log",
    "weblog_lines",
    "ad_click_log",
    "app_marketing",
    "login_log",
    "order_log",
    "receipt_log",
    "feed_records",
)


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def scale_dir(name: str) -> str:
    return os.path.join(data_root(), name)


@pytest.fixture(scope="session")
def spark():
    session = build_session("eventlens-tests", master="local[4]", shuffle_partitions=8)
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir() and not session.conf.get(
        "spark.checkpoint.dir", None
    ):
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="eventlens-tests-"))
    yield session
    session.stop()


def duck(data_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in RAW_TABLES:
        path = os.path.join(data_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _normalise(frame: pd.DataFrame) -> pd.DataFrame:
    out = frame.copy()
    for col in out.columns:
        series = out[col]
        if pd.api.types.is_datetime64_any_dtype(series):
            if getattr(series.dt, "tz", None) is not None:
                series = series.dt.tz_convert("UTC").dt.tz_localize(None)
            out[col] = series.astype("datetime64[us]").astype("string")
        elif series.dtype == object:
            out[col] = series.map(lambda v: None if v is None or v is pd.NA else str(v))
        elif pd.api.types.is_float_dtype(series):
            out[col] = series.map(
                lambda v: None if pd.isna(v) else (str(int(v)) if float(v).is_integer() else f"{v:.6f}")
            )
    out = out.astype(object).where(out.notna(), None)
    return out


def assert_same_rows(actual: pd.DataFrame, expected: pd.DataFrame) -> None:
    assert list(actual.columns) == list(expected.columns)
    a = _normalise(actual)
    e = _normalise(expected)
    key = list(a.columns)
    a = a.astype(str).sort_values(key).reset_index(drop=True)
    e = e.astype(str).sort_values(key).reset_index(drop=True)
    assert len(a) == len(e), f"{len(a)} rows, expected {len(e)}"
    pd.testing.assert_frame_equal(a, e, check_dtype=False)


def spark_rows(df) -> pd.DataFrame:
    return df.toPandas()
