"""Row-multiset comparison of a Spark DataFrame with a DuckDB query.

Values are normalised so that equal results compare equal across the two
engines: decimals by value, floats to 10 significant digits, timestamps as
naive UTC, arrays and structs as tuples.
"""

from __future__ import annotations

import datetime as dt
import glob
import os
from collections import Counter
from decimal import Decimal

import duckdb


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in sorted(glob.glob(os.path.join(folder, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, float):
        return float(f"{v:.10g}")
    if isinstance(v, Decimal):
        return v.normalize() if v == v else v
    if isinstance(v, int):
        return Decimal(v).normalize()
    if isinstance(v, dt.datetime):
        if v.tzinfo is None:
            v = dt.datetime.fromtimestamp(v.timestamp(), tz=dt.timezone.utc)
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, dict):
        return tuple(norm(x) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    return v


def spark_rows(df) -> Counter:
    return Counter(tuple(norm(x) for x in row) for row in df.collect())


def duck_rows(con, sql: str) -> Counter:
    return Counter(tuple(norm(x) for x in row) for row in con.execute(sql).fetchall())


def assert_same(df, con, sql: str, columns_too: bool = True) -> None:
    rel = con.execute(sql)
    duck_cols = [d[0] for d in rel.description]
    got = Counter(tuple(norm(x) for x in row) for row in df.collect())
    want = Counter(tuple(norm(x) for x in row) for row in rel.fetchall())
    if columns_too:
        assert df.columns == duck_cols, (df.columns, duck_cols)
    missing, extra = want - got, got - want
    assert not missing and not extra, (
        f"{sum(missing.values())} rows missing, {sum(extra.values())} extra; "
        f"missing e.g. {list(missing)[:3]}; extra e.g. {list(extra)[:3]}"
    )
