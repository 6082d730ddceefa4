"""Compare a Spark job's rows with the rows of a DuckDB reference query."""

from __future__ import annotations

import math
import os

import duckdb

INPUT_TABLES = ("site_surveys", "map_tiles", "map_cells", "districts", "scenarios")


def data_dir(sf: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], sf)


def duck_rows(sql: str, directory: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in INPUT_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{directory}/{t}.parquet')")
    res = con.execute(sql)
    cols = [d[0] for d in res.description]
    return cols, res.fetchall()


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    if isinstance(v, list):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def same_value(a, b, rel=1e-9, abs_=1e-9) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(same_value(x, y, rel, abs_) for x, y in zip(a, b))
    if isinstance(a, float) or isinstance(b, float):
        try:
            return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
        except (TypeError, ValueError):
            return False
    return a == b


def compare(spark_df, sql: str, directory: str, key: list[str] | None = None, rel=1e-9) -> list[str]:
    """Problems found between the two results (empty when they agree)."""
    cols, drows = duck_rows(sql, directory)
    problems = []
    if [c.lower() for c in cols] != [c.lower() for c in spark_df.columns]:
        problems.append(f"columns differ: spark {spark_df.columns} duckdb {cols}")
        return problems
    srows = [tuple(_norm(v) for v in r) for r in spark_df.collect()]
    drows = [tuple(_norm(v) for v in r) for r in drows]
    if len(srows) != len(drows):
        problems.append(f"row counts differ: spark {len(srows)} duckdb {len(drows)}")
    idx = [cols.index(k) for k in key] if key else list(range(len(cols)))

    def keyf(r):
        return _key(tuple(r[i] for i in idx))

    srows.sort(key=keyf)
    drows.sort(key=keyf)
    for a, b in zip(srows, drows):
        if not all(same_value(x, y, rel) for x, y in zip(a, b)):
            problems.append(f"row differs:\n  spark  {a}\n  duckdb {b}")
            if len(problems) > 5:
                break
    return problems
