"""Run a library job and its reference SQL (in DuckDB) over the same folder and compare."""

import datetime as dt
import decimal
import math
from collections import Counter

import duckdb

TABLES = ("car_listings", "listing_sightings", "listing_ads", "postal_areas")


def _norm(v):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, 9)
    if isinstance(v, decimal.Decimal):
        return str(v.quantize(decimal.Decimal("0.01")))
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    return v


def sql_rows(data_dir, sql):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    cur = con.execute(sql)
    return [d[0] for d in cur.description], [tuple(_norm(v) for v in r) for r in cur.fetchall()]


def assert_same(df, data_dir, sql):
    cols, want = sql_rows(data_dir, sql)
    got = [tuple(_norm(v) for v in r) for r in df.collect()]
    assert list(df.columns) == cols
    cg, cw = Counter(got), Counter(want)
    assert cg == cw, (list((cg - cw).elements())[:3], list((cw - cg).elements())[:3])
