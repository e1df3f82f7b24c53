import datetime
import os

import duckdb
import numpy as np
import pandas as pd


def duck(tables_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for f in os.listdir(tables_dir):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM '{tables_dir}/{f}'")
    return con.execute(sql).df()


def _norm(v):
    if isinstance(v, (list, tuple, np.ndarray)):
        return str([_norm(x) for x in v])
    if isinstance(v, dict):
        return str({k: _norm(x) for k, x in v.items()})
    if hasattr(v, "asDict"):
        return str({k: _norm(x) for k, x in v.asDict().items()})
    if isinstance(v, pd.Timestamp):
        v = v.tz_convert("UTC").tz_localize(None) if v.tzinfo else v
        return str(v.date()) if v == v.normalize() else str(v)
    if isinstance(v, datetime.date):
        return str(v)
    return v


def assert_frames_match(got: pd.DataFrame, want: pd.DataFrame, keys, tol=1e-6):
    assert list(got.columns) == list(want.columns)
    assert len(got) == len(want), (len(got), len(want))
    got, want = got.copy(), want.copy()
    for c in got.columns:
        if got[c].dtype.kind not in "fiub":
            got[c] = got[c].map(_norm)
        if want[c].dtype.kind not in "fiub":
            want[c] = want[c].map(_norm)
    got = got.sort_values(keys).reset_index(drop=True)
    want = want.sort_values(keys).reset_index(drop=True)
    for c in got.columns:
        x, y = got[c], want[c]
        if x.dtype.kind == "f" or y.dtype.kind == "f":
            x, y = x.astype(float), y.astype(float)
            same = np.isclose(x, y, rtol=tol, atol=tol) | (x.isna() & y.isna())
        else:
            same = (x.astype(str) == y.astype(str)).to_numpy()
        assert bool(np.all(same)), (c, got[~same].head(3), want[~same].head(3))
