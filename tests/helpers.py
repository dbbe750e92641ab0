import duckdb
import numpy as np
import pandas as pd

from lendlake.sources.tables import ALL_SOURCES

SOURCES = ALL_SOURCES


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for name in SOURCES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{data_dir}/{name}.parquet')")
    return con


def to_pandas(df) -> pd.DataFrame:
    return pd.DataFrame([r.asDict() for r in df.collect()], columns=df.columns)


def assert_same(left: pd.DataFrame, right: pd.DataFrame, key: list[str], rtol: float = 1e-9):
    assert list(left.columns) == list(right.columns), (list(left.columns), list(right.columns))
    assert len(left) == len(right), (len(left), len(right))
    lo = left.sort_values(key).reset_index(drop=True)
    ro = right.sort_values(key).reset_index(drop=True)
    for c in lo.columns:
        a, b = lo[c], ro[c]
        if pd.api.types.is_numeric_dtype(a) or pd.api.types.is_numeric_dtype(b):
            a = pd.to_numeric(a, errors="coerce").astype(float).to_numpy()
            b = pd.to_numeric(b, errors="coerce").astype(float).to_numpy()
            ok = np.isclose(a, b, rtol=rtol, atol=1e-12, equal_nan=True)
            assert ok.all(), (c, a[~ok][:5], b[~ok][:5])
        else:
            assert [None if pd.isna(x) else x for x in a] == [None if pd.isna(x) else x for x in b], c
