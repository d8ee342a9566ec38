"""Every job with reference SQL returns the same multiset of rows as DuckDB running it
over the same tables (floats compared to 6 places, or 4 where sums are reordered)."""

import datetime as dt
import math
import os
from collections import Counter

import pytest

from nightlog.plans import jobs, streams
from nightlog.plans.reference_sql import reference_sql

duckdb = pytest.importorskip("duckdb")

TABLES = ["inst_lines", "subsys_lines", "tel_lines", "observations", "command_rules", "tone_words"]
SQL = reference_sql()


def _norm(v, places):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, places) + 0.0
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, places) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((_norm(k, places), _norm(x, places)) for k, x in v.items()))
    if hasattr(v, "asDict"):
        return tuple(_norm(x, places) for x in v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def _job(name):
    return getattr(jobs, name, None) or getattr(streams, name)


@pytest.mark.parametrize("name", sorted(SQL))
def test_matches_reference_sql(spark, small_dir, name):
    df = _job(name)(spark, small_dir)
    con = duckdb.connect()
    con.sql("SET TimeZone='UTC'")
    for t in TABLES:
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(small_dir, t)}.parquet')")
    rel = con.sql(SQL[name])
    assert df.columns == list(rel.columns)
    ours, theirs = df.collect(), rel.fetchall()
    assert len(ours) == len(theirs)
    places = 4 if name == "command_latency_stats" else 6
    assert Counter(_norm(tuple(r), places) for r in ours) == Counter(_norm(tuple(r), places) for r in theirs)
