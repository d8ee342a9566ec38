"""Command-flow steps on hand-written message sequences (the texts are made up for the test)."""

import os

import pytest
from pyspark.sql import functions as F

from nightlog.operators import commands
from nightlog.plans import jobs
from nightlog.sources.tables import read_all_lines, read_rules
from tests.tables import line, write_lines, write_obs, write_rules

RULES = [
    (1, 10, r"Send command '?([A-Z][A-Z0-9_]*)'? to ([A-Za-z0-9_]+)(?:, params: (.*))?", 0, False, 1, 2, 3),
    (2, 20, r"Forward command ([A-Z][A-Z0-9_]*) to ([A-Za-z0-9_]+)", 0, False, 1, 2, 0),
    (3, 30, r"Received command: ([A-Z][A-Z0-9_]*)(?: from ([A-Za-z0-9_]+))?", 1, False, 1, 2, 0),
    (4, 40, r"ERR_CMD_FAILED : failed to run ([A-Z][A-Z0-9_]*)", 2, True, 1, 0, 0),
    (5, 50, r"^([A-Z][A-Z0-9_]*) command done\.", 2, False, 1, 0, 0),
]


@pytest.fixture(scope="module")
def base(tmp_path_factory):
    d = str(tmp_path_factory.mktemp("cmd"))
    inst = [
        line(1, 0.0, 0, "Send command SETUP to ISS, params: -id 1", system="MATISSE"),
        line(2, 1.0, 0, "Received command: SETUP", system="ISS"),
        line(3, 1.5, 0, "Forward command SETUP to AT3", system="ISS"),
        line(4, 2.0, 0, "Received command: SETUP from ISS", system="AT3"),
        line(5, 3.0, 0, "SETUP command done.", system="AT3"),
        # a second exchange of the same command after a long pause, with no send
        line(6, 500.0, 0, "Received command: SETUP", system="DL"),
        line(7, 501.0, 0, "ERR_CMD_FAILED : failed to run SETUP", system="DL"),
        # a send whose receipt is missing: receiver comes from the peer
        line(8, 10.0, 0, "Send command 'PRESET' to iss", system="MATISSE"),
        line(8, 10.0, 0, "Send command 'PRESET' to iss", system="MATISSE"),
    ]
    write_lines(os.path.join(d, "inst_lines.parquet"), inst)
    write_lines(os.path.join(d, "subsys_lines.parquet"), [])
    write_lines(os.path.join(d, "tel_lines.parquet"), [])
    write_obs(os.path.join(d, "observations.parquet"), [])
    write_rules(os.path.join(d, "command_rules.parquet"), RULES)
    return d


def test_messages_first_rule_and_captures(spark, base):
    rows = {r["line_id"]: r for r in jobs.command_messages(spark, base).collect()}
    assert rows[1]["params"] == "-id 1" and rows[1]["peer"] == "ISS" and rows[1]["rule_id"] == 1
    assert rows[8]["params"] is None and rows[8]["peer"] == "iss"
    assert rows[2]["peer"] is None and rows[4]["peer"] == "ISS"
    assert rows[7]["failed"] and rows[7]["phase"] == 2


def test_exchanges_split_on_phase_and_gap(spark, base):
    ex = {(r["command"], r["exchange_no"]): r for r in jobs.fill_command_gaps(spark, base).collect()}
    # SETUP: send/receive, forward/receive/reply, then the late receive/failed reply
    assert sorted(k for k in ex if k[0] == "SETUP") == [("SETUP", 1), ("SETUP", 2), ("SETUP", 3)]
    first, second, third = ex[("SETUP", 1)], ex[("SETUP", 2)], ex[("SETUP", 3)]
    assert (first["sender"], first["receiver"], first["status"]) == ("MATISSE", "ISS", "no_reply")
    assert (second["sender"], second["receiver"], second["status"]) == ("ISS", "AT3", "ok")
    assert second["duration_s"] == pytest.approx(1.5)
    assert (third["sender"], third["sender_rule"], third["status"]) == ("ISS", "earlier_sender", "failed")
    assert third["duration_s"] == pytest.approx(1.0)
    preset = ex[("PRESET", 1)]
    assert (preset["receiver"], preset["receiver_rule"]) == ("iss", "peer")


def test_repeated_record_counts_once(spark, base):
    n = sum(1 for r in jobs.command_exchanges(spark, base).collect() if r["command"] == "PRESET")
    assert n == 1


def test_routes_and_closure(spark, base):
    routes = {(r["command"], r["route_no"]): r for r in jobs.command_routes(spark, base).collect()}
    r1 = routes[("SETUP", 1)]
    assert r1["path"] == ["MATISSE", "ISS", "AT3"] and r1["hops"] == 2 and r1["initiator"] == "MATISSE"
    closure = {(r["from_system"], r["to_system"]): r["hops"] for r in jobs.command_route_closure(spark, base).collect()}
    assert closure[("MATISSE", "ISS")] == 1 and closure[("MATISSE", "AT3")] == 2
    assert closure[("ISS", "DL")] == 1 and closure[("MATISSE", "DL")] == 2
    assert ("MATISSE", "iss") in closure


def test_sequence_has_one_request_per_exchange(spark, base):
    arrows = jobs.command_sequence(spark, base).orderBy("arrow_no").collect()
    n_ex = jobs.command_exchanges(spark, base).count()
    assert sum(a["kind"] == "request" for a in arrows) == n_ex
    assert [a["arrow_no"] for a in arrows] == list(range(1, len(arrows) + 1))
    failed = [a for a in arrows if a["failed"]]
    assert len(failed) == 1 and failed[0]["kind"] == "reply"


def test_rules_are_loaded_in_priority_order(spark, base):
    rules = commands.load_rules(read_rules(spark, base))
    assert [r["priority"] for r in rules] == sorted(r["priority"] for r in rules)
    msgs = commands.command_messages(read_all_lines(spark, base), rules)
    assert msgs.count() == 9


def test_trace_command_summary_counts_and_slowest(spark, base):
    (row,) = jobs.trace_command_summary(spark, base).collect()
    # SETUP: three exchanges (no reply, ok after 1.5 s, failed after 1 s); PRESET: one without reply
    assert (row["n_exchanges"], row["n_commands"], row["n_failed"], row["n_no_reply"]) == (4, 2, 1, 2)
    assert row["max_duration_s"] == pytest.approx(1.5) and row["slowest_command"] == "SETUP"


def test_trace_command_summary_ties_and_missing_durations(spark):
    f = spark.createDataFrame(
        [
            ("I", "p", 1, "ZED", 1, 2.0, "ok"),
            ("I", "p", 1, "ALPHA", 1, 2.0, "ok"),
            ("I", "p", 1, "ALPHA", 2, None, "no_reply"),
            ("I", "p", 2, "ONLY", 1, None, "no_reply"),
        ],
        "instrument string, period string, trace_id long, command string, exchange_no int, "
        "duration_s double, status string",
    )
    rows = {r["trace_id"]: r for r in commands.trace_command_summary(f).collect()}
    assert rows[1]["slowest_command"] == "ALPHA" and rows[1]["max_duration_s"] == 2.0
    assert rows[2]["slowest_command"] is None and rows[2]["max_duration_s"] is None
    assert rows[2]["n_no_reply"] == 1


def test_assumption_audit_shares_sum_to_one(spark, base):
    rows = jobs.command_assumption_audit(spark, base).collect()
    assert sum(r["n_exchanges"] for r in rows) == 4
    assert sum(r["share"] for r in rows) == pytest.approx(1.0)
    by_rule = {(r["sender_rule"], r["receiver_rule"]): r["n_exchanges"] for r in rows}
    # the late SETUP exchange has no send: its sender is the earlier exchange's
    assert by_rule[("earlier_sender", "logged")] == 1


def test_graph_edges_count_each_sender_receiver_pair(spark, base):
    edges = {(r["sender"], r["receiver"]): r for r in jobs.command_graph_edges(spark, base).collect()}
    assert set(edges) == {("MATISSE", "ISS"), ("ISS", "AT3"), ("ISS", "DL"), ("MATISSE", "iss")}
    assert edges[("ISS", "AT3")]["max_reply_s"] == pytest.approx(1.5)
    assert edges[("ISS", "DL")]["n_failed"] == 1 and edges[("MATISSE", "iss")]["n_no_reply"] == 1
    assert sum(r["n_exchanges"] for r in edges.values()) == 4


def test_command_outcomes_join_traces_to_observation_errors(spark):
    filled = spark.createDataFrame(
        [
            ("I", "p", 1, "SETUP", 1, "failed"),
            ("I", "p", 1, "SETUP", 2, "ok"),
            ("I", "p", 2, "SETUP", 1, "ok"),
            ("I", "p", 3, "SETUP", 1, "failed"),  # trace 3 has no observation
            ("I", "p", 2, "PRESET", 1, "no_reply"),
        ],
        "instrument string, period string, trace_id long, command string, exchange_no int, status string",
    )
    obs = spark.createDataFrame(
        [("I", "p", 1, True), ("I", "p", 1, True), ("I", "p", 2, False)],  # trace 1 listed twice (a copy)
        "instrument string, period string, trace_id long, ERROR boolean",
    )
    rows = {r["command"]: r for r in commands.command_outcomes(filled, obs).collect()}
    setup = rows["SETUP"]
    assert (setup["n_traces"], setup["n_error_traces"], setup["n_failed_traces"], setup["n_failed_error_traces"]) == (
        3, 1, 2, 1)
    assert setup["error_share"] == pytest.approx(0.5)
    assert rows["PRESET"]["n_error_traces"] == 0 and rows["PRESET"]["error_share"] == 0.0


def test_empty_captures_and_an_empty_rule_table(spark):
    rule = {"rule_id": 1, "priority": 1, "pattern": r"Send (\w+)(?: to (\w+))?, params: (.*)", "phase": 0, "failed": False,
            "command_group": 1, "peer_group": 2, "params_group": 3}
    lines = spark.createDataFrame(
        [(0, 1, "M", "1d", 1, "S", "Send SETUP, params: "), (0, 2, "M", "1d", 1, "S", "Send SETUP to ISS, params: x")],
        "source_rank int, line_id bigint, instrument string, period string, trace_id bigint, system string, logtext string"
    ).withColumn("ts", F.lit(None).cast("timestamp_ntz"))
    got = {r["line_id"]: (r["command"], r["peer"], r["params"]) for r in commands.command_messages(lines, [rule]).collect()}
    assert got == {1: ("SETUP", None, ""), 2: ("SETUP", "ISS", "x")}
    none = commands.command_messages(lines, [])
    assert none.count() == 0 and dict(none.dtypes) == dict(commands.command_messages(lines, [rule]).dtypes)
    assert commands.command_exchanges(none).count() == 0
