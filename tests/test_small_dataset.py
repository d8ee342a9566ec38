"""Hand-derived expectations on one small MATISSE 1d dataset written as raw tables.

The rows are made up for the test. Row names: i = instrument, s = subsystem,
t = telescope table, followed by the row's line_id.
"""

import os

import pytest

from nightlog.plans import jobs
from tests.tables import line, write_lines, write_obs, write_rules, at

INST = [
    line(0, 5, 1, "Send command 'SETUP' to ISS"),
    line(1, 1, 0, "Exposure 12 started"),
    line(2, 3, 0, "Exposure 13 started"),
    line(3, 2, 0, "Exposure 12 started"),
    line(4, 8, 1, "Timeout after 30 s"),
    line(5, 9, 1, "Timeout after 30 s"),
]
SUBS = [line(0, 5, 1, "Received command: SETUP", system="ISS"), line(1, 7, 1, None, system="ISS")]
TELS = [line(0, 4, 0, "Received command: PRESET", system="AT1"), line(1, 10, 2, "PRESET command done.", system="AT1")]
OBS = [
    {"trace_id": 0, "instrument": "MATISSE", "period": "1d", "START": at(0), "ERROR": False, "TIMEOUT": False, "Aborted": False},
    {"trace_id": 1, "instrument": "MATISSE", "period": "1d", "START": at(0), "ERROR": True, "TIMEOUT": True, "Aborted": False},
    {"trace_id": 2, "instrument": "MATISSE", "period": "1d", "START": at(0), "ERROR": False, "TIMEOUT": False, "Aborted": True},
]
NAMES = {("i", r["line_id"]): r for r in INST}


@pytest.fixture(scope="module")
def base(tmp_path_factory):
    d = str(tmp_path_factory.mktemp("small"))
    write_lines(os.path.join(d, "inst_lines.parquet"), INST)
    write_lines(os.path.join(d, "subsys_lines.parquet"), SUBS)
    write_lines(os.path.join(d, "tel_lines.parquet"), TELS)
    write_obs(os.path.join(d, "observations.parquet"), OBS)
    write_rules(os.path.join(d, "command_rules.parquet"), [(1, 10, "Send command '?([A-Z]+)'? to ([A-Za-z]+)", 0, False, 1, 2, 0)])
    return d


def names(rows):
    return [("i", "s", "t")[r["source_rank"]] + str(r["line_id"]) for r in rows]


def test_timeline_order_and_positions(spark, base):
    rows = jobs.build_timeline(spark, base).orderBy("position").collect()
    assert names(rows) == ["i1", "i3", "i2", "t0", "i0", "s0", "s1", "i4", "i5", "t1"]
    assert [r["position"] for r in rows] == list(range(10))


def test_trace_viewer_keeps_dataset_positions(spark, base):
    rows = jobs.trace_viewer(spark, base, "MATISSE", "1d", 1).orderBy("position").collect()
    assert [r["position"] for r in rows] == [4, 5, 6, 7, 8]
    assert [r["has_timeout"] for r in rows] == [False, False, False, True, True]
    assert jobs.trace_viewer(spark, base, "MATISSE", "1d", 99).count() == 0


def test_search_is_case_sensitive(spark, base):
    assert sorted(names(jobs.search_logs(spark, base, "command").collect())) == ["i0", "s0", "t0", "t1"]
    assert jobs.search_logs(spark, base, "timeout").count() == 0


def test_trace_ordinal_follows_file_order(spark, base):
    got = {r["trace_id"]: r["trace_ordinal"] for r in jobs.trace_ordinal(spark, base).collect()}
    assert got == {1: 0, 0: 1}


def test_trace_logs_in_file_order(spark, base):
    got = {r["trace_id"]: r["trace_logs"] for r in jobs.trace_logs(spark, base).collect()}
    assert got[0] == ["Exposure 12 started", "Exposure 13 started", "Exposure 12 started"]


def test_trace_sizes(spark, base):
    got = {r["trace_id"]: (r["n_total"], r["n_distinct"]) for r in jobs.trace_sizes(spark, base).collect()}
    assert got == {0: (3, 2), 1: (3, 2)}


def test_labels_join_by_key(spark, base):
    got = {r["trace_id"]: r["is_error"] for r in jobs.label_traces(spark, base).collect()}
    assert got == {0: False, 1: True}
    assert [r["trace_id"] for r in jobs.error_traces(spark, base).collect()] == [1]


def test_failed_trace_messages(spark, base):
    got = {r["logtext"]: r["n"] for r in jobs.failed_trace_messages(spark, base).collect()}
    assert got == {"Send command 'SETUP' to ISS": 1, "Timeout after 30 s": 2}


def test_command_discovery(spark, base):
    got = {(r["trace_id"], r["command"]) for r in jobs.command_discovery(spark, base).collect()}
    assert got == {(0, "PRESET"), (1, "SETUP")}


def test_reconcile_errors(spark, base):
    r = jobs.reconcile_errors(spark, base).first()
    assert (r["n_failed_obs"], r["n_failed_traces"], r["n_obs_without_lines"], r["n_traces_without_obs"]) == (1, 1, 1, 0)


def test_trace_outcome(spark, base):
    got = {r["trace_id"]: r["outcome"] for r in jobs.trace_outcome(spark, base).collect()}
    assert got == {0: "STOP", 1: "ERROR", 2: "ABORT"}


def test_flag_timeout_never_null(spark, base):
    rows = jobs.flag_timeout(spark, base).collect()
    flags = {n: r["has_timeout"] for n, r in zip(names(rows), rows)}
    assert flags["s1"] is False and flags["i4"] and flags["i5"]
    assert sum(flags.values()) == 2


def test_message_bag_map_sums_to_lines(spark, base):
    r = jobs.message_bag_map(spark, base).first()
    assert sum(r["bag"].values()) + r["n_null"] == 3


def test_same_trace_id_in_two_datasets(spark, tmp_path):
    d = str(tmp_path)
    rows = INST + [line(9, 1, 0, "other", instrument="GRAVITY", system="GRAVITY")]
    write_lines(os.path.join(d, "inst_lines.parquet"), rows)
    got = sorted(tuple(r) for r in jobs.distinct_traces(spark, d).collect())
    assert got == [("GRAVITY", "1d", 0), ("MATISSE", "1d", 0), ("MATISSE", "1d", 1)]
