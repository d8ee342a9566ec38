"""Inferring missing command messages; the traffic is made up for the test."""

import random

import pytest

from nightlog.operators import missing
from tests.tables import at

SCHEMA = ("source_rank int, line_id bigint, instrument string, period string, trace_id bigint, ts timestamp_ntz, system string, "
          "rule_id bigint, phase int, command string, peer string, params string, failed boolean")


def frame(spark, rows):
    """rows: (trace, seconds, system, phase, command, peer)"""
    return spark.createDataFrame([(0, i, "MATISSE", "1d", t, at(s), system, 1, phase, command, peer, None, False)
                                  for i, (t, s, system, phase, command, peer) in enumerate(rows)], SCHEMA)


def exchange(trace, start, target, command="SETUP", caller="MATISSE"):
    return [(trace, start, caller, 0, command, target), (trace, start + 1, target, 1, command, None), (trace, start + 5, target, 2, command, None)]


def test_each_gap_is_filled_from_what_was_learned(spark):
    rows = [m for k in range(6) for m in exchange(1, 100 * k, "ISS")]
    passed = exchange(1, 700, "ISS") + exchange(1, 701.5, "AT1", caller="ISS")
    gaps = {
        2: [exchange(2, 0, "iss")[0]],  # only a send, in another spelling
        3: exchange(3, 0, "ISS")[1:2],  # only a receipt
        4: exchange(4, 0, "ISS")[2:],  # only a reply
        5: [exchange(5, 0, "ISS")[0], exchange(5, 0, "ISS")[2]],
        6: [m for m in exchange(6, 0, "ISS") + exchange(6, 1.5, "AT1", caller="ISS") if m[2:4] != ("ISS", 0)],  # passed on without a trace
        7: [*exchange(7, 0, "ISS")[:2], (7, 30, "MATISSE", 2, "SETUP", None)],  # the caller notes that no reply came
        8: [(8, 0, None, 0, "SETUP", "ISS"), (8, None, "ISS", 0, "SETUP", "ISS"), (8, 0, "ISS", 1, None, None)],  # nothing usable
    }
    found = missing.infer_missing(frame(spark, rows + passed + [m for g in gaps.values() for m in g])).collect()
    assert sorted((r.trace_id, r.phase, r.system, r.ts) for r in found) == [
        (2, 1, "iss", at(1)), (2, 2, "iss", at(5)), (3, 0, "MATISSE", at(0)), (3, 2, "ISS", at(5)),
        (4, 0, "MATISSE", at(0)), (4, 1, "ISS", at(1)), (5, 1, "ISS", at(1)), (6, 0, "ISS", at(1.5))]


@pytest.mark.parametrize("hot_rows", [None, 10])
def test_hidden_messages_are_recovered(spark, hot_rows):
    rng = random.Random(7)
    rows = [m for t in range(3) for k in range(60)
            for m in exchange(t, 200 * k + rng.randint(0, 90), rng.choice(["ISS", "DL", "AT1"]), rng.choice(["SETUP", "START"]))]
    messages = frame(spark, rows)
    chosen = messages.line_id.isin(rng.sample(range(len(rows)), 60))
    score = missing.recovered(messages.where(chosen), missing.infer_missing(messages.where(~chosen), hot_rows)).collect()
    assert {r.phase for r in score} == {0, 1, 2} and sum(r.n_hidden for r in score) == 60
    assert sum(r.n_recovered for r in score) >= 52


def test_pairs_are_one_to_one(spark):
    hidden = frame(spark, [(1, s, "ISS", 1, "SETUP", None) for s in (0, 10, 200)])
    inferred = frame(spark, [(1, s, system, 1, "SETUP", None) for s, system in ((50, "iss"), (139, "ISS"), (140, "DL"), (141, "ISS"))])
    assert [tuple(r)[:3] for r in missing.recovered(hidden, inferred).collect()] == [(1, 3, 2)]


def test_without_messages(spark):
    assert missing.infer_missing(frame(spark, [])).count() == 0
