"""Each library query against its DuckDB reference SQL, on the small data
folder and on the folder of odd rows (nulls, repeats, repeated keys)."""

import datetime
import os

import duckdb
import pytest

from ledgerline import queries as q
from ledgerline.operators import cleaning
from ledgerline.sources import landing


def _norm(v):
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, datetime.datetime) and v.tzinfo is not None:
        return v.replace(tzinfo=None)
    if isinstance(v, list):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return tuple((x is None, str(x)) for x in row)


def _close(a, b):
    if len(a) != len(b):
        return False
    for ra, rb in zip(a, b):
        for x, y in zip(ra, rb):
            if isinstance(x, float) and isinstance(y, float):
                if abs(x - y) > 1e-6 * max(1.0, abs(x)):
                    return False
            elif x != y:
                return False
    return True


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_dir):
    return os.path.join(data_dir, request.param)


@pytest.fixture(scope="module")
def duck(folder):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in ("feed_rows", "landing_files", "landing_lines"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def test_preview_rows_are_distinct_clean_rows(spark, folder, duck):
    rows = [tuple(r) for r in q.preview_rows(spark, folder).collect()]
    clean = {tuple(r) for r in duck.execute(cleaning.CLEAN_ROWS_SQL).fetchall()}
    assert len(rows) == min(10, len(clean)) and len(set(rows)) == len(rows)
    assert all(r in clean for r in rows)


def test_sort_rows_total_order(spark, folder, duck):
    got = [tuple(r) for r in q.sort_rows(spark, folder).collect()]
    want = [tuple(r) for r in duck.execute(q.SORTED_CLEAN_ROWS_SQL).fetchall()]
    assert got == want
