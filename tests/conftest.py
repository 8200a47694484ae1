"""Shared fixtures: a local Spark session, the test tables and a DuckDB oracle."""

from __future__ import annotations

import datetime as dt
import math
import os
import tempfile
import time

import pytest

os.environ["TZ"] = "UTC"
time.tzset()

TABLES = (
    "post_listing", "comment_listing", "post_archive", "forum_posts", "forum_comments",
    "post_scores", "comment_scores", "communities", "stop_words", "lexicon",
)


def data_dir(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def spark():
    from pyspark.sql import SparkSession

    session = (
        SparkSession.builder.master("local[8]")
        .appName("threadlens-tests")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        folder = session.conf.get("spark.checkpoint.dir", None) or tempfile.mkdtemp(prefix="threadlens-test-")
        session.sparkContext.setCheckpointDir(folder)
    yield session


def duck(folder: str):
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("ts", v.isoformat())
    if isinstance(v, dt.date):
        return ("date", v.isoformat())
    if isinstance(v, bool):
        return ("bool", v)
    if isinstance(v, int):
        return ("num", float(v))
    if isinstance(v, float):
        return ("num", v)
    if hasattr(v, "asDict"):
        return _norm(v.asDict())
    if isinstance(v, (list, tuple)):
        return ("list", tuple(_norm(x) for x in v))
    if isinstance(v, dict):
        return ("dict", tuple(sorted((k, _norm(x)) for k, x in v.items())))
    return ("v", v)


def _sort_key(row):
    out = []
    for tag, val in row:
        if tag == "num":
            out.append((0, round(val, 6) if val == val else 0.0, ""))
        elif val is None:
            out.append((1, 0.0, ""))
        else:
            out.append((2, 0.0, repr(val)))
    return out


def _close(a, b) -> bool:
    if a[0] == "num" and b[0] == "num":
        x, y = a[1], b[1]
        if x is None or y is None:
            return x is y
        if math.isnan(x) or math.isnan(y):
            return math.isnan(x) and math.isnan(y)
        return math.isclose(x, y, rel_tol=1e-6, abs_tol=1e-9)
    if a[0] == "list" and b[0] == "list":
        return len(a[1]) == len(b[1]) and all(_close(x, y) for x, y in zip(a[1], b[1]))
    return a == b


def normalise(rows) -> list:
    out = []
    for r in rows:
        vals = list(r) if not hasattr(r, "asDict") else list(r.asDict().values())
        out.append([_norm(v) if v is not None else ("v", None) for v in vals])
    return sorted(out, key=_sort_key)


def assert_same_rows(spark_rows, oracle_rows) -> None:
    left, right = normalise(spark_rows), normalise(oracle_rows)
    assert len(left) == len(right), f"row counts differ: {len(left)} vs {len(right)}"
    for i, (a, b) in enumerate(zip(left, right)):
        assert len(a) == len(b), f"row {i}: width {len(a)} vs {len(b)}"
        for j, (x, y) in enumerate(zip(a, b)):
            assert _close(x, y), f"row {i} col {j}: {x} != {y}\n spark={a}\n oracle={b}"
