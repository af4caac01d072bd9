"""Run DuckDB SQL over a data folder and compare results as multisets."""

import datetime
import math

import duckdb

TABLES = ("area_wide", "collision_wide", "area_loaded", "collision_loaded", "raw_zone", "csv_lines", "dataset_specs")


def duck(root: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    cur = con.execute(sql)
    return [d[0] for d in cur.description], cur.fetchall()


def _norm(v):
    if isinstance(v, bool):
        return ("bool", v)
    if isinstance(v, float):
        return ("nan",) if math.isnan(v) else ("num", round(v, 9))
    if isinstance(v, int):
        return ("num", float(v))
    if isinstance(v, datetime.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
        return ("ts", v.isoformat())
    return ("null",) if v is None else ("str", str(v))


def counts(rows):
    out = {}
    for r in rows:
        k = tuple(_norm(v) for v in r)
        out[k] = out.get(k, 0) + 1
    return out
