"""Expected rows of the simple jobs, worked out by hand from what each job promises.

The log is made up for the test. It has a copy of a line, equal times, missing times, systems and
texts, one trace id in two datasets, a trace without an observation and one without lines.
"""

import datetime as dt

import pytest

from nightlog.plans import jobs
from tests.tables import T0, at, line, write_lines, write_obs

M, G = "MATISSE", "GRAVITY"
TABLES = {
    "inst_lines": [
        line(10, 5, 1, "Open 12"), line(10, 5, 1, "Open 12"), line(11, 5, 1, "Open 3"), line(4, None, 1, None),
        line(12, 90, 1, "Timeout 7", logtype="ERR"), line(2, 201, 2, "Open 12"), line(1, 1, 1, "Open 5", period="1w")],
    "subsys_lines": [line(10, 5, 1, "Open 12", system="ISS", logtype="ERR"), line(11, 6, 1, "x", system=None)],
    "tel_lines": [
        line(3, 60, 1, "no reply", system="AT1", logtype="ERR", period="1w"),
        line(4, 2, 9, " ", system="AT1", logtype="WARNING", period="1w"), line(5, 4, 9, None, system="AT1", period="1w")],
}
OBSERVATIONS = [
    dict(instrument=M, period="1d", trace_id=1, START=at(0), END=at(100), ERROR=True, TIMEOUT=True, Aborted=False, TPL_ID="acq ", SECONDS=100.0, TEL="AT1"),
    dict(instrument=M, period="1d", trace_id=2, START=at(200), ERROR=False, Aborted=True, TPL_ID="acq"),
    dict(instrument=M, period="1d", trace_id=3, START=at(300), END=at(360), TIMEOUT=False, Aborted=False, SECONDS=60.0),
    dict(instrument=M, period="1w", trace_id=1, START=at(0), END=at(50), ERROR=True, TIMEOUT=False, TPL_ID="acq ", SECONDS=50.0),
    dict(instrument=G, period="1d", trace_id=1, START=at(0), ERROR=False, TPL_ID="acq", SECONDS=10.0),
]
DAY = T0.date()

EXPECTED = {
    "error_observations": [
        (M, "1d", 1, at(0), at(100), True, False, "acq ", "AT1"), (M, "1w", 1, at(0), at(50), False, None, "acq ", None)],
    "outcome_counts": [
        (M, "1d", "ERROR", True, 1), (M, "1d", "ERROR", False, 1), (M, "1d", "Aborted", True, 1), (M, "1d", "Aborted", False, 2),
        (M, "1d", "TIMEOUT", True, 1), (M, "1d", "TIMEOUT", False, 1), (M, "1w", "ERROR", True, 1), (M, "1w", "TIMEOUT", False, 1),
        (G, "1d", "ERROR", False, 1)],
    "error_count": [(M, "1d", 1, 3), (M, "1w", 1, 1), (G, "1d", 0, 1)],
    "event_profile": [
        (M, "1d", "event", 8, 6, " LOG MATISSE   Open 12", 3), (M, "1d", "tokenized", 8, 5, " LOG MATISSE   Open ", 4),
        (M, "1w", "event", 4, 4, " ERR AT1   no reply", 1), (M, "1w", "tokenized", 4, 4, " ERR AT   no reply", 1)],
    "vocabulary_reduction": [(M, "1d", 6, 5), (M, "1w", 4, 4)],
    "first_error_trace": [
        (M, "1d", 1, 5, 4, (None, "Open 12", "Open 12", "Open 3", "Timeout 7")), (M, "1w", 1, 1, 1, ("Open 5",))],
    "process_inventory": [
        (0, M, "host", "proc", 1, 7, 3, at(1), at(201)), (1, "ISS", "host", "proc", 1, 1, 1, at(5), at(5)),
        (1, None, "host", "proc", 1, 1, 1, at(6), at(6)), (2, "AT1", "host", "proc", 1, 3, 2, at(2), at(60))],
    "template_outcomes": [
        (M, "acq ", 2, 2, 0, 0, 75.0, 1.0), (M, "acq", 1, 0, 1, 0, None, 0.0), (M, None, 1, 0, 0, 1, 60.0, 0.0), (G, "acq", 1, 0, 0, 1, 10.0, 0.0)],
    "dataset_summary": [(M, "1d", 3, 1, 1, 1, 6, 2, 0, 2), (M, "1w", 1, 1, 0, 0, 1, 0, 3, 2), (G, "1d", 1, 0, 0, 0, 0, 0, 0, 0)],
    "system_error_rates": [(M, DAY, 6, 1, 0, 1 / 6), ("ISS", DAY, 1, 1, 0, 1.0), ("AT1", DAY, 3, 1, 1, 1 / 3)],
    "timeout_crosscheck": [(M, "1d", True, True, 1), (M, "1d", False, False, 1), (M, "1w", False, False, 1)],
    "trace_time_bounds_check": [
        (M, "1d", 1, at(5), at(90), 5.0, 10.0), (M, "1d", 2, at(201), at(201), 1.0, None), (M, "1w", 1, at(1), at(60), 1.0, -10.0)],
    "duplicate_line_report": [(0, 10, 2)],
    "first_error_line": [(M, "1d", 1, at(5), 1, 10, "ISS", "Open 12", 0.0), (M, "1w", 1, at(60), 2, 3, "AT1", "no reply", 59.0)],
    "message_templates": [
        (M, "1d", "Open ", 5, 2), (M, "1d", "Timeout ", 1, 1), (M, "1d", "x", 1, 1), (M, "1w", "Open ", 1, 1), (M, "1w", "no reply", 1, 1), (M, "1w", " ", 1, 1)],
    "log_quality_report": [(0, M, "1d", 6, 1, 1, 1, 0), (0, M, "1w", 1, 0, 0, 0, 0), (1, M, "1d", 2, 0, 0, 0, 0), (2, M, "1w", 3, 0, 0, 1, 0)],
    "quarantine_bad_lines": [(0, 4, M, "1d", 1, "null_ts"), (1, 11, M, "1d", 1, "null_system"), (2, 5, M, "1w", 9, "null_text")],
}


@pytest.fixture(scope="module")
def base(tmp_path_factory):
    folder = tmp_path_factory.mktemp("log")
    for name, rows in TABLES.items():
        write_lines(str(folder / f"{name}.parquet"), rows)
    write_obs(str(folder / "observations.parquet"), OBSERVATIONS)
    return str(folder)


def plain(rows):
    kept = lambda v: v.replace(tzinfo=None) if isinstance(v, dt.datetime) else tuple(v) if isinstance(v, list) else v
    return sorted((tuple(map(kept, r)) for r in rows), key=repr)


@pytest.mark.parametrize("name", EXPECTED)
def test_rows(spark, base, name):
    assert plain(getattr(jobs, name)(spark, base).collect()) == plain(EXPECTED[name])


def test_first_and_last_lines_of_each_trace(spark, base):
    places = lambda rows: sorted((r.period, r.trace_id, r.rn, r.source_rank, r.line_id) for r in rows.collect())
    others = [("1d", 2, 1, 0, 2), ("1w", 1, 1, 0, 1), ("1w", 1, 2, 2, 3), ("1w", 9, 1, 2, 4), ("1w", 9, 2, 2, 5)]
    assert places(jobs.head_rows(spark, base, 2)) == [("1d", 1, 1, 0, 10), ("1d", 1, 2, 0, 10), *others]
    # the line without a time comes last
    assert places(jobs.tail_rows(spark, base, 2)) == [("1d", 1, 1, 0, 12), ("1d", 1, 2, 0, 4), *others]


def test_chosen_traces(spark, base):
    found = jobs.select_traces(spark, base, [(M, "1d", 2), (M, "1w", 1), (M, "1w", 1), ("matisse", "1d", 1)])
    assert plain(found.select("title", "source_rank", "line_id", "logtext").collect()) == plain([
        ("MATISSE-1d#2", 0, 2, "Open 12"), ("MATISSE-1w#1", 0, 1, "Open 5"), ("MATISSE-1w#1", 2, 3, "no reply")])
