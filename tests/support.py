"""Helpers shared by the tests: table folders, a DuckDB oracle, result comparison."""

from __future__ import annotations

import math
import os
from pathlib import Path

import duckdb

TABLES = ["click_log", "feed_records", "text_lines", "behaviors", "behavior_rules", "tag_stream",
          "person_feed", "pv_table"]
SQL_DIR = Path(__file__).resolve().parent.parent / "clickweave" / "jobs"


def data_dir(sf: str = "sf0.01") -> str:
    """A folder of test tables under ``$TEST_DATA_DIR``."""
    return os.path.join(os.environ["TEST_DATA_DIR"], sf)


def reference_sql(name: str) -> str | None:
    p = SQL_DIR / f"{name}.sql"
    return p.read_text() if p.exists() else None


def duck_rows(sql: str, folder: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        p = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(p):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, list):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def normalise(rows) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=_key)


def compare(df, sql: str, folder: str) -> tuple[bool, str]:
    """Compare a Spark result with the DuckDB result of ``sql`` as multisets
    of rows over the Spark result's columns."""
    cols, expected = duck_rows(sql, folder)
    got = df.select(*cols).collect()
    g, e = normalise(got), normalise(expected)
    if g == e:
        return True, f"{len(g)} rows"
    gs, es = set(g), set(e)
    extra, missing = [r for r in g if r not in es][:5], [r for r in e if r not in gs][:5]
    return False, f"got {len(g)} expected {len(e)}; extra {extra}; missing {missing}"
