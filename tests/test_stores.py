"""Log store and observation store: declared schemas, slice skipping, quarantine, reruns."""

import os
import shutil

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from nightlog.sources import store
from nightlog.sources.tables import SchemaMismatch, read_lines
from tests.tables import at, line, write_lines, write_obs


def _files(root):
    return sorted(os.path.join(d, f) for d, _, fs in os.walk(root) for f in fs if f.endswith(".parquet"))


@pytest.fixture()
def base(tmp_path):
    d = str(tmp_path / "raw")
    os.makedirs(d)
    write_lines(os.path.join(d, "inst_lines.parquet"), [line(1, 1, 0, "a"), line(1, 1, 0, "a"), line(2, 2, 1, " b\t")])
    write_lines(os.path.join(d, "subsys_lines.parquet"), [line(1, 1, 0, None, system="ISS", period="1w")])
    write_lines(os.path.join(d, "tel_lines.parquet"), [])
    return d


def test_ingest_adds_only_missing_slices(spark, base, tmp_path):
    s = str(tmp_path / "store")
    assert store.ingest_log_store(spark, base, s) == 2
    before = {f: os.path.getmtime(f) for f in _files(s)}
    assert store.ingest_log_store(spark, base, s) == 0
    assert {f: os.path.getmtime(f) for f in _files(s)} == before
    rows = store.read_log_store(spark, s).collect()
    assert len(rows) == 4
    assert sorted((r["source_rank"], r["line_id"], r["logtext"]) for r in rows) == [
        (0, 1, "a"), (0, 1, "a"), (0, 2, " b\t"), (1, 1, None)]
    assert {(r["instrument"], r["period"]) for r in rows} == {("MATISSE", "1d"), ("MATISSE", "1w")}


def test_new_slice_is_added_later(spark, base, tmp_path):
    s = str(tmp_path / "store")
    store.ingest_log_store(spark, base, s)
    write_lines(os.path.join(base, "tel_lines.parquet"), [line(7, 3, 0, "t", system="AT1")])
    assert store.ingest_log_store(spark, base, s) == 1
    assert store.read_log_store(spark, s).count() == 5


def test_bad_column_type_fails_clearly(spark, tmp_path):
    d = str(tmp_path)
    pq.write_table(pa.table({"line_id": ["x"], "trace_id": [1], "instrument": ["M"], "period": ["1d"]}),
                   os.path.join(d, "inst_lines.parquet"))
    with pytest.raises(SchemaMismatch, match="line_id"):
        read_lines(spark, d, "inst_lines")


def test_missing_optional_column_is_null(spark, tmp_path):
    d = str(tmp_path)
    pq.write_table(pa.table({"line_id": [1], "trace_id": [1], "instrument": ["M"], "period": ["1d"], "keywname": [None]}),
                   os.path.join(d, "inst_lines.parquet"))
    r = read_lines(spark, d, "inst_lines").first()
    assert r["logtext"] is None and r["keywname"] is None and r["source_rank"] == 0


def test_observation_store_quarantine_and_rerun(spark, tmp_path):
    d = str(tmp_path / "raw")
    os.makedirs(d)
    rows = [
        {"trace_id": 1, "instrument": "M", "period": "1d", "START": at(0), "ERROR": True, "TPL_ID": "tpl "},
        {"trace_id": 2, "instrument": "M", "period": "1d", "START": at(0), "ERROR": False},
        {"trace_id": 2, "instrument": "M", "period": "1d", "START": at(1), "ERROR": False},
        {"trace_id": None, "instrument": "M", "period": "1d", "START": at(0), "ERROR": False},
    ]
    write_obs(os.path.join(d, "observations.parquet"), rows)
    s, q = str(tmp_path / "obs"), str(tmp_path / "quarantine")
    assert store.ingest_observations(spark, d, s, q) == 1
    assert store.ingest_observations(spark, d, s, q) == 1
    got = store.read_observation_store(spark, s).collect()
    assert [(r["trace_id"], r["is_error"], r["tpl_id"]) for r in got] == [(1, True, "tpl ")]
    bad = spark.read.parquet(q).collect()
    assert sorted(r["reason"] for r in bad) == ["null_key", "repeated_key", "repeated_key"]
    assert len({(r["trace_id"], r["START"]) for r in bad}) == 3


def test_many_missing_slices_use_the_semi_join(spark, base, tmp_path, monkeypatch):
    monkeypatch.setattr(store, "FILTER_SLICES", 0)
    s = str(tmp_path / "store")
    assert store.ingest_log_store(spark, base, s) == 2
    assert store.ingest_log_store(spark, base, s) == 0
    rows = store.read_log_store(spark, s).collect()
    assert sorted((r["source_rank"], r["line_id"], r["logtext"]) for r in rows) == [
        (0, 1, "a"), (0, 1, "a"), (0, 2, " b\t"), (1, 1, None)]


def test_rerun_with_a_name_that_folders_escape(spark, tmp_path):
    d, s = str(tmp_path), str(tmp_path / "store")
    write_lines(os.path.join(d, "inst_lines.parquet"), [line(1, 1, 0, "a", instrument="UT1:X")])
    assert store.ingest_log_store(spark, d, s, ["inst_lines"]) == 1
    assert store.ingest_log_store(spark, d, s, ["inst_lines"]) == 0
    assert [(r["instrument"], r["line_id"]) for r in store.read_log_store(spark, s).collect()] == [("UT1:X", 1)]


def test_a_load_goes_on_after_one_that_was_cut_off(spark, tmp_path):
    d, s, q = (str(tmp_path / name) for name in ("raw", "obs", "quarantine"))
    os.makedirs(d)
    rows = [{"trace_id": 1, "instrument": "M", "period": "1d", "START": at(0), "ERROR": True}]
    write_obs(os.path.join(d, "observations.parquet"), rows)
    os.makedirs(os.path.join(s, "version=1", "_temporary", "0"))  # cut off before any file was moved
    assert store.read_observation_store(spark, s) is None
    assert store.ingest_observations(spark, d, s, q) == 2
    cut = os.path.join(s, "version=3")
    os.makedirs(cut)  # cut off while files were moved
    for name in _files(os.path.join(s, "version=2")):
        shutil.copy(name, cut)
        with open(os.path.join(cut, "part-rest.parquet"), "wb") as half:
            half.write(b"PAR1")
    assert store.ingest_observations(spark, d, s, q) == 2
    write_obs(os.path.join(d, "observations.parquet"), [*rows, {**rows[0], "trace_id": 2}])
    assert store.ingest_observations(spark, d, s, q) == 4
    assert sorted(r["trace_id"] for r in store.read_observation_store(spark, s).collect()) == [1, 2]
