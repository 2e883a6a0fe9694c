"""Comparison of Spark results with DuckDB statements over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import math
import os

import duckdb


def data_dir(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duckdb_rows(folder: str, sql: str) -> list[tuple]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(folder, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchall()


def _json_canon(text: str):
    """Parsed-JSON form of a JSON object/array text (key order, spacing and
    number spelling ignored); None when the text is not JSON."""
    import json

    try:
        parsed = json.loads(text, parse_float=decimal.Decimal, parse_int=decimal.Decimal)
    except ValueError:
        return None

    def canon(x):
        if isinstance(x, dict):
            return "{" + ",".join(f"{json.dumps(k)}:{canon(x[k])}" for k in sorted(x)) + "}"
        if isinstance(x, list):
            return "[" + ",".join(canon(i) for i in x) + "]"
        if isinstance(x, decimal.Decimal):
            return format(x.normalize(), "f")
        return json.dumps(x)

    return "json:" + canon(parsed)


def _norm(v):
    if v is None:
        return None
    if isinstance(v, str) and v[:1] in "{[":
        c = _json_canon(v)
        return v if c is None else c
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 9)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 9) if v == v.to_integral_value() or True else v
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def normalise(rows) -> list[tuple]:
    out = [tuple(_norm(x) for x in r) for r in rows]
    return sorted(out, key=lambda r: tuple((x is None, str(type(x)), str(x)) for x in r))


def spark_rows(df) -> list[tuple]:
    return [tuple(r) for r in df.collect()]


def assert_same(spark_df, folder: str, sql: str) -> None:
    got = normalise(spark_rows(spark_df))
    want = normalise(duckdb_rows(folder, sql))
    if got != want:
        gs, ws = set(got), set(want)
        raise AssertionError(
            f"{len(got)} rows vs {len(want)} expected; "
            f"only in result: {sorted(gs - ws, key=str)[:5]}; "
            f"only expected: {sorted(ws - gs, key=str)[:5]}")
