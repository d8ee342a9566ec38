"""Streaming jobs: stop after some input, restart from the checkpoint, compare with batch.

Log lines are made up for the test; later files hold late lines (small times) and
copies of records that arrived earlier.
"""

import glob
import os

import pytest
from pyspark.sql import functions as F

from nightlog.operators import commands
from nightlog.schema import SOURCE_RANK
from nightlog.sources.tables import as_line_frame, conform
from nightlog.schema import LINE_SCHEMA
from nightlog.streaming import jobs as sj
from tests.tables import line, write_lines

RULES = [
    {"rule_id": 1, "priority": 1, "pattern": r"Send command ([A-Z]+) to ([A-Z]+)", "phase": 0, "failed": False,
     "command_group": 1, "peer_group": 2, "params_group": 0},
    {"rule_id": 2, "priority": 2, "pattern": r"Received command: ([A-Z]+)", "phase": 1, "failed": False,
     "command_group": 1, "peer_group": 0, "params_group": 0},
    {"rule_id": 3, "priority": 3, "pattern": r"^([A-Z]+) command done\.", "phase": 2, "failed": False,
     "command_group": 1, "peer_group": 0, "params_group": 0},
]

BATCH_1 = {
    "inst_lines": [line(1, 0, 0, "Send command SETUP to ISS"), line(2, 700, 0, "Exposure 1 started"),
                   line(3, 1300, 0, "ERR timeout", logtype="ERR")],
    "subsys_lines": [line(1, 1, 0, "Received command: SETUP", system="ISS")],
    "tel_lines": [],
}
BATCH_2 = {
    "inst_lines": [line(1, 0, 0, "Send command SETUP to ISS"), line(4, 2, 0, "later written, earlier time"),
                   line(5, None, 0, None)],
    "subsys_lines": [line(2, 2, 0, "SETUP command done.", system="ISS"), line(1, 1, 0, "Received command: SETUP", system="ISS")],
    "tel_lines": [line(1, 1, 1, "Timeout", system="AT1", logtype="ERR")],
}


def _write(folder, batch, n):
    for table, rows in batch.items():
        os.makedirs(os.path.join(folder, table), exist_ok=True)
        write_lines(os.path.join(folder, table, f"part-{n}.parquet"), rows)


@pytest.fixture()
def inputs(tmp_path):
    folder = str(tmp_path / "in")
    _write(folder, BATCH_1, 0)
    return folder, {SOURCE_RANK[t]: os.path.join(folder, t) for t in SOURCE_RANK}


def _batch_lines(spark, folder):
    frames = []
    for table, rank in SOURCE_RANK.items():
        raw = spark.read.schema(LINE_SCHEMA).parquet(os.path.join(folder, table))
        frames.append(as_line_frame(conform(raw, LINE_SCHEMA, table), rank))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def _rows(df, cols=None):
    return sorted((tuple(r) for r in (df.select(*cols) if cols else df).collect()), key=repr)


def _run_in_two_parts(start, folder):
    start().awaitTermination()
    _write(folder, BATCH_2, 1)
    start().awaitTermination()
    start().awaitTermination()


def test_ingest_restart(spark, inputs, tmp_path):
    folder, src = inputs
    store, ckpt = str(tmp_path / "store"), str(tmp_path / "ckpt")
    _run_in_two_parts(lambda: sj.run_ingest(spark, src, store, ckpt, max_files=1), folder)
    like = _batch_lines(spark, folder).select(*sj.INGEST_COLUMNS)
    got = sj.read_ingested(spark, store, like)
    assert _rows(got) == _rows(like)


def test_dedup_restart(spark, inputs, tmp_path):
    folder, src = inputs
    out, ckpt = str(tmp_path / "out"), str(tmp_path / "ckpt")
    _run_in_two_parts(lambda: sj.run_dedup(spark, src, out, ckpt, max_files=1), folder)
    got = spark.read.parquet(out).select(*sj.DEDUP_COLUMNS)
    want = _batch_lines(spark, folder).select(*sj.DEDUP_COLUMNS).distinct()
    assert _rows(got) == _rows(want)
    assert got.count() == 8


def test_error_windows_restart(spark, inputs, tmp_path):
    folder, src = inputs
    table, ckpt = str(tmp_path / "t"), str(tmp_path / "ckpt")
    _run_in_two_parts(lambda: sj.run_error_windows(spark, src, table, ckpt, max_files=1), folder)
    got = sj.read_error_windows(spark, table)
    lines = _batch_lines(spark, folder).where(F.col("ts").isNotNull() & F.col("system").isNotNull())
    want = lines.groupBy("instrument", "system", F.window("ts", "10 minutes").start.alias("window_start")).agg(
        F.count(F.lit(1)).alias("n_lines"), F.count_if(F.col("logtype") == "ERR").alias("n_err"))
    assert _rows(got) == _rows(want, got.columns)


def test_trace_status_restart(spark, inputs, tmp_path):
    folder, src = inputs
    table, ckpt = str(tmp_path / "t"), str(tmp_path / "ckpt")
    _run_in_two_parts(lambda: sj.run_trace_status(spark, src, table, ckpt, max_files=1), folder)
    got = {r["trace_id"]: r for r in sj.read_trace_status(spark, table).collect()}
    assert got[0]["n_lines"] == 7 and got[0]["n_err"] == 1 and got[0]["has_timeout"]
    assert got[0]["last_logtext"] == "ERR timeout"
    assert got[1]["n_lines"] == 1 and got[1]["has_timeout"]


def test_command_exchanges_restart(spark, inputs, tmp_path):
    folder, src = inputs
    root, ckpt = str(tmp_path / "t"), str(tmp_path / "ckpt")
    _run_in_two_parts(lambda: sj.run_command_exchanges(spark, src, RULES, root, ckpt, max_files=1), folder)
    got = sj.read_command_exchanges(spark, root)
    want = commands.command_exchanges(commands.command_messages(_batch_lines(spark, folder), RULES))
    assert _rows(got) == _rows(want, got.columns)
    r = got.first()
    assert (r["sender"], r["receiver"], r["status"]) == ("MATISSE", "ISS", "ok")


def test_command_exchanges_in_small_batches(spark, tmp_path):
    """A first batch without commands, then other periods alone, then late and repeated lines,
    with a restart before each."""
    folder, root, ckpt = (str(tmp_path / name) for name in ("in", "t", "ckpt"))
    src = {SOURCE_RANK[t]: os.path.join(folder, t) for t in SOURCE_RANK}
    send, reply = "Send command SETUP to ISS", "SETUP command done."
    batches = [[line(1, 0, 0, "Exposure 1 started")],
               [line(2, 10, 0, send, period="1w")],
               [line(3, 20, 0, send)],
               [line(4, 12, 0, reply, system="ISS", period="1w"), line(2, 10, 0, send, period="1w"),
                line(5, 23, 0, reply, system="ISS")]]
    for n, rows in enumerate(batches):
        _write(folder, {"inst_lines": rows, "subsys_lines": [], "tel_lines": []}, n)
        sj.run_command_exchanges(spark, src, RULES, root, ckpt, max_files=1).awaitTermination()
    got = sj.read_command_exchanges(spark, root).select("period", "sender", "receiver", "duration_s", "status")
    assert _rows(got) == [("1d", "MATISSE", None, 3.0, "ok"), ("1w", "MATISSE", None, 2.0, "ok")]


def test_exchanges_read_only_stored_messages_of_touched_traces(spark, tmp_path):
    folder, root, ckpt = (str(tmp_path / name) for name in ("in", "t", "ckpt"))
    src = {SOURCE_RANK[t]: os.path.join(folder, t) for t in SOURCE_RANK}
    recent = 40 * sj.TRACES_TOGETHER
    batches = [[line(1, 0, 0, "Send command SETUP to ISS"), line(2, 0, recent, "Send command SETUP to ISS")],
               [line(3, 9, recent, "SETUP command done.", system="ISS")]]
    for n, rows in enumerate(batches):
        _write(folder, {"inst_lines": rows, "subsys_lines": [], "tel_lines": []}, n)
        sj.run_command_exchanges(spark, src, RULES, root, ckpt, max_files=1).awaitTermination()
        old = glob.glob(f"{root}/messages/*/instrument=*/period=*/traces=0/*.parquet")
        assert len(old) == 1
        with open(old[0], "wb") as file:  # reading it again would fail
            file.write(b"not parquet")
    found = {r.trace_id: r.status for r in sj.read_command_exchanges(spark, root).collect()}
    assert found == {0: "no_reply", recent: "ok"}


def _exact_windows(spark, folder):
    lines = _batch_lines(spark, folder).where(F.col("ts").isNotNull() & F.col("system").isNotNull())
    return lines.groupBy("instrument", "system", F.window("ts", "10 minutes").start.alias("window_start")).agg(
        F.count(F.lit(1)).alias("n_lines"), F.count_if(F.col("logtype") == "ERR").alias("n_err"))


def test_messages_of_neighbouring_traces_are_stored_in_one_file(spark, inputs, tmp_path):
    """However many tasks read a batch: three tables name commands here, so three tasks do."""
    folder, src = inputs
    _write(folder, {"tel_lines": [line(7, 3, 1, "Received command: SETUP", system="AT1")]}, 1)
    root = str(tmp_path / "ex")
    sj.run_command_exchanges(spark, src, RULES, root, str(tmp_path / "c")).awaitTermination()
    assert len(glob.glob(f"{root}/messages/*/*/*/*/*.parquet")) == 1
    assert {r.trace_id: r.status for r in sj.read_command_exchanges(spark, root).collect()} == {0: "no_reply", 1: "no_reply"}


def test_updatable_tables_read_the_same_through_snapshots(spark, inputs, tmp_path):
    folder, src = inputs
    win, status, ex = str(tmp_path / "w"), str(tmp_path / "s"), str(tmp_path / "e")
    _run_in_two_parts(lambda: sj.run_error_windows(spark, src, win, str(tmp_path / "c1"), max_files=1,
                                                   snapshot_every=1), folder)
    _run_in_two_parts(lambda: sj.run_trace_status(spark, src, status, str(tmp_path / "c2"), max_files=1,
                                                  snapshot_every=1), folder)
    _run_in_two_parts(lambda: sj.run_command_exchanges(spark, src, RULES, ex, str(tmp_path / "c3"), max_files=1,
                                                       snapshot_every=1), folder)
    for table in (win, status, ex + "/exchanges"):
        assert os.path.isdir(table + ".snapshots")
    got = sj.read_error_windows(spark, win)
    assert _rows(got) == _rows(_exact_windows(spark, folder), got.columns)
    rows = {r["trace_id"]: r for r in sj.read_trace_status(spark, status).collect()}
    assert rows[0]["n_lines"] == 7 and rows[1]["n_lines"] == 1
    got = sj.read_command_exchanges(spark, ex)
    want = commands.command_exchanges(commands.command_messages(_batch_lines(spark, folder), RULES))
    assert _rows(got) == _rows(want, got.columns)


def test_snapshot_without_success_marker_is_ignored(spark, tmp_path):
    table = str(tmp_path / "t")
    rows = spark.createDataFrame([(1, "a")], "k int, v string")
    sj._write_epoch(rows, table, 0)
    sj._write_epoch(spark.createDataFrame([(1, "b")], "k int, v string"), table, 1)
    # a snapshot whose write did not finish: no _SUCCESS marker
    broken = tmp_path / "t.snapshots" / "upto=000000000001"
    broken.mkdir(parents=True)
    (broken / "part-0.parquet").write_bytes(b"not parquet")
    assert sj._latest_snapshot(spark, table) is None
    (r,) = sj._latest_per_key(spark, table, ["k"], ["k", "v"]).collect()
    assert r["v"] == "b"
