"""Compare a Spark result with SQL run by DuckDB over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import os
from collections import Counter
from importlib import resources

import duckdb


def sql_text(name: str) -> str:
    """The SQL beside a query's code: in the ``sql`` folder of its package."""
    for package in ("duesbook.plans", "duesbook.streaming"):
        path = resources.files(package).joinpath("sql", f"{name}.sql")
        if path.is_file():
            return path.read_text()
    raise FileNotFoundError(name)


def duck_rows(root: str, sql: str, tables: list[str] | None = None):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for path in glob.glob(os.path.join(root, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        if tables is None or name in tables:
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def norm(v):
    if isinstance(v, decimal.Decimal):
        return str(v.quantize(decimal.Decimal("0.01"))) if v == v.quantize(decimal.Decimal("0.01")) else str(v)
    if isinstance(v, float):
        return round(v, 9)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, bool):
        return v
    return v


def as_bag(rows):
    return Counter(tuple(norm(v) for v in r) for r in rows)


def assert_same(spark_df, root: str, sql: str):
    cols, expected = duck_rows(root, sql)
    got = spark_df.collect()
    assert list(spark_df.columns) == cols, (spark_df.columns, cols)
    eb, gb = as_bag(expected), as_bag(got)
    missing = eb - gb
    extra = gb - eb
    assert not missing and not extra, (
        f"{len(missing)} expected rows missing, {len(extra)} unexpected; "
        f"e.g. missing {list(missing)[:3]} extra {list(extra)[:3]}")
