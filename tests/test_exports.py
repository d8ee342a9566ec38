"""Export files in the published layout, written with pandas; the rows are made up for the test."""

import time

import pandas as pd
import pytest

from nightlog.sources.exports import read_export_lines, read_export_observations, with_outcome
from tests.tables import at, line

TIMES = [at(0.000001), at(90)]


def log_file(folder, name, rows, unit):
    rows = pd.DataFrame(rows).drop(columns=["instrument", "period"]).rename(columns={"logged_at": "@timestamp"})
    rows["@timestamp"] = rows["@timestamp"].astype(f"datetime64[{unit}]")
    rows.to_parquet(folder / name, index=False)


def meta_file(folder, name, errors, index):
    rows = pd.DataFrame({"START": pd.to_datetime(TIMES[:1] * len(errors)).astype("datetime64[ns]"), "ERROR": errors})
    rows.index = index or rows.index
    rows.to_parquet(folder / name)


@pytest.fixture()
def folder(tmp_path):
    log_file(tmp_path, "MATISSE-1d-traces.parket", [line(1, 0.000001, 7, " a "), line(1, 0.000001, 7, " a "), line(2, 90, 8, None)], "ns")
    log_file(tmp_path, "MATISSE-1d-traces-SUBSYSTEMS.parket", [line(1, 90, 9, "b")], "us")
    log_file(tmp_path, "UT1%3AX-1w-traces-TELESCOPES.parket", [line(5, None, 1, "c")], "us")
    meta_file(tmp_path, "MATISSE-1d-meta.parket", [True, False], [7, 8])
    meta_file(tmp_path, "UT1%3AX-1w-meta.parket", [False, True], None)
    return str(tmp_path)


def test_lines_keep_repeats_and_take_dataset_from_the_name(spark, folder):
    rows = read_export_lines(spark, folder).select("instrument", "period", "source_rank", "line_id", "ts", "logtext").collect()
    assert sorted(map(tuple, rows), key=str) == sorted([
        ("MATISSE", "1d", 0, 1, TIMES[0], " a "), ("MATISSE", "1d", 0, 1, TIMES[0], " a "),
        ("MATISSE", "1d", 0, 2, TIMES[1], None), ("MATISSE", "1d", 1, 1, TIMES[1], "b"),
        ("UT1:X", "1w", 2, 5, None, "c")], key=str)


def test_trace_id_is_the_stored_index_or_the_place_in_the_file(spark, folder):
    rows = read_export_observations(spark, folder)
    assert {(r.instrument, r.trace_id, r.ERROR) for r in rows.collect()} == {
        ("MATISSE", 7, True), ("MATISSE", 8, False), ("UT1:X", 0, False), ("UT1:X", 1, True)}
    assert {r.START for r in rows.collect()} == {TIMES[0]}


def test_outcome_of_each_line(spark, folder):
    rows = with_outcome(read_export_lines(spark, folder), read_export_observations(spark, folder)).collect()
    assert sorted({(r.instrument, r.trace_id, r.has_meta, r.is_error) for r in rows}, key=str) == sorted([
        ("MATISSE", 7, True, True), ("MATISSE", 8, True, False), ("MATISSE", 9, False, None), ("UT1:X", 1, True, True)], key=str)


def test_long_part_names_do_not_slow_rows_down(spark, tmp_path):
    (tmp_path / "MATISSE-1w-traces.parket").mkdir()
    log_file(tmp_path / "MATISSE-1w-traces.parket", "a-" * 110 + ".parquet", [line(i, i, i, "x") for i in range(50_000)], "us")
    rows = read_export_lines(spark, str(tmp_path)).groupBy("instrument", "period")
    began = time.monotonic()
    assert [tuple(r) for r in rows.count().collect()] == [("MATISSE", "1w", 50_000)]
    assert time.monotonic() - began < 15


def test_folder_without_files(spark, tmp_path):
    assert read_export_lines(spark, str(tmp_path)).count() == 0
    assert read_export_observations(spark, str(tmp_path)).count() == 0


def test_whole_numbers_stored_as_floating_point(spark, tmp_path):
    """pandas turns a column of whole numbers into floating point as soon as one is missing."""
    rows = [line(2**52 + 1, 1, 7, "a", procid=2**40 + 1), line(2, 2, None, None, procid=None)]
    log_file(tmp_path, "MATISSE-1d-traces.parket", rows, "ns")
    log_file(tmp_path, "MATISSE-1w-traces.parket", [line(3, 3, 8, "c", procid=5)], "us")
    assert str(pd.read_parquet(tmp_path / "MATISSE-1d-traces.parket")["procid"].dtype) == "float64"
    found = read_export_lines(spark, str(tmp_path)).select("line_id", "procid", "trace_id", "ts", "logtext").collect()
    assert sorted(map(tuple, found)) == [
        (2, None, None, at(2), None), (3, 5, 8, at(3), "c"), (2**52 + 1, 2**40 + 1, 7, at(1), "a")]


def test_flags_and_seconds_with_missing_values(spark, tmp_path):
    made = pd.DataFrame({"START": pd.to_datetime(TIMES), "END": pd.to_datetime([None, TIMES[1]]), "ERROR": [1.0, 0.0],
                         "TIMEOUT": [None, 1.0], "Aborted": pd.array([True, None], "boolean"), "SECONDS": [3, 4], "TEL": [None, None]})
    made.to_parquet(tmp_path / "MATISSE-1d-meta.parket")
    meta_file(tmp_path, "MATISSE-1w-meta.parket", [True], None)
    found = {(r.period, r.trace_id): r for r in read_export_observations(spark, str(tmp_path)).collect()}
    first, second = found["1d", 0], found["1d", 1]
    assert (first.ERROR, first.TIMEOUT, first.Aborted, first.SECONDS, first.END, first.TEL) == (True, None, True, 3.0, None, None)
    assert (second.ERROR, second.TIMEOUT, second.Aborted, second.END) == (False, True, None, TIMES[1])
    assert found["1w", 0].ERROR is True and len(found) == 3


def test_a_fraction_where_whole_numbers_belong_is_an_error(spark, tmp_path):
    log_file(tmp_path, "MATISSE-1d-traces.parket", [line(1, 1, 7, "a", procid=1.5)], "us")
    with pytest.raises(Exception, match="procid.*1.5"):
        read_export_lines(spark, str(tmp_path)).collect()
