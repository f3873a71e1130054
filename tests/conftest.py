import decimal
import os

import duckdb
import pandas as pd
import pytest

from tessera.session import build_session
from tessera.sources.tables import INPUT_TABLES


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", shuffle_partitions=8,
                            conf={"spark.driver.memory": "4g"})
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


def duck_for(input_dir: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for name in [*INPUT_TABLES, "listener_locations"]:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM '{input_dir}/{name}.parquet'")
    return con


def normalise(df: pd.DataFrame) -> pd.DataFrame:
    df = df.copy()
    for c in df.columns:
        col = df[c]
        if col.dtype == object and col.map(lambda v: isinstance(v, decimal.Decimal)).any():
            df[c] = col.map(lambda v: None if v is None else float(v))
        elif str(col.dtype).startswith("datetime64"):
            df[c] = pd.to_datetime(col).dt.tz_localize(None).astype("datetime64[us]")
        if pd.api.types.is_numeric_dtype(df[c]) and not pd.api.types.is_bool_dtype(df[c]):
            df[c] = df[c].astype("Float64")
    return df


def as_sorted_text(df: pd.DataFrame) -> pd.DataFrame:
    out = normalise(df).astype(str)
    return out.sort_values(list(out.columns)).reset_index(drop=True)


def assert_same_rows(got: pd.DataFrame, expected: pd.DataFrame, float_cols=()):
    assert list(got.columns) == list(expected.columns)
    assert len(got) == len(expected)
    if float_cols:
        g, e = normalise(got), normalise(expected)
        keys = [c for c in got.columns if c not in float_cols]
        g = g.sort_values(keys).reset_index(drop=True)
        e = e.sort_values(keys).reset_index(drop=True)
        for c in got.columns:
            if c in float_cols:
                assert ((g[c] - e[c]).abs().fillna(0) < 1e-9).all(), c
            else:
                assert g[c].astype(str).tolist() == e[c].astype(str).tolist(), c
        return
    pd.testing.assert_frame_equal(as_sorted_text(got), as_sorted_text(expected))
