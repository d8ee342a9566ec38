"""The call tree against a plain search through all earlier messages; the traffic is made up."""

import random

import pytest

from nightlog.operators import calls
from tests.tables import at

SCHEMA = ("source_rank int, line_id bigint, instrument string, period string, trace_id bigint, ts timestamp_ntz, system string, "
          "rule_id bigint, phase int, command string, peer string, params string, failed boolean")
SYSTEMS = ["ISS", "iss", "DL", "AT1", "OPL"]


def plain_tree(rows):
    """rows: (source, line, trace, seconds, system, phase, command, peer, failed), each record once."""
    rows = sorted((r for r in set(rows) if None not in (r[3], r[4], r[6])), key=lambda r: (r[3], r[0], r[1]))
    place = {r[:2]: i for i, r in enumerate(rows)}
    same = lambda a, b: a is not None and b is not None and a.lower() == b.lower()
    found = []
    for i, r in enumerate(rows):
        if r[5] != 1:
            continue
        later = next((x for x in rows[i + 1:] if x[2] == r[2] and x[6] == r[6] and x[5] > 0 and same(x[4], r[4])), None)
        end = later if later and later[5] == 2 else None
        caller = r[7]
        if caller is None:
            sent = next((x for x in rows[:i][::-1] if x[2] == r[2] and x[6] == r[6] and x[5] == 0 and same(x[7], r[4])), None)
            caller = sent[4] if sent and r[3] - sent[3] <= 60 else None
        parent = next((c for c in found[::-1] if c["row"][2] == r[2] and same(c["row"][4], caller)
                       and (place[c["end"][:2]] > i if c["end"] else r[3] - c["row"][3] <= 60)), None)
        found.append({"row": r, "end": end, "caller": caller, "parent": parent,
                      "depth": parent["depth"] + 1 if parent else 0, "initiator": parent["initiator"] if parent else caller})
    return {c["row"][:2]: (c["caller"], at(c["end"][3]) if c["end"] else None, c["end"][8] if c["end"] else None,
                           c["parent"]["row"][:2] if c["parent"] else (None, None), c["depth"], c["initiator"]) for c in found}


@pytest.mark.parametrize("hot_rows, stretch", [(None, 3600), (3, 40)])
def test_equals_plain_search(spark, monkeypatch, hot_rows, stretch):
    monkeypatch.setattr(calls, "STRETCH_S", stretch)
    rng = random.Random(11)
    rows = [(rng.randint(0, 2), i, rng.randint(0, 2), rng.choice([None] + list(range(400)) * 4), rng.choice(SYSTEMS * 8 + [None]),
             rng.randint(0, 2), rng.choice(["SETUP", "START", None, "STOP", "SETUP"]), rng.choice([*SYSTEMS, None, None]), rng.random() < 0.3)
            for i in range(700)]
    rows += rows[:50]
    frame = spark.createDataFrame([(s, i, "M", "1d", t, at(sec), sys, 1, ph, cmd, peer, None, bad)
                                   for s, i, t, sec, sys, ph, cmd, peer, bad in rows], SCHEMA)
    found = calls.call_tree(frame, hot_rows).collect()
    want = plain_tree(rows)
    assert len(found) == len(want) and max(r.depth for r in found) > 3
    for r in found:
        assert (r.caller, r.ended_ts, r.failed, (r.parent_source_rank, r.parent_line_id), r.depth, r.initiator) == want[r.source_rank, r.line_id]


def test_without_messages(spark):
    assert calls.call_tree(spark.createDataFrame([], SCHEMA)).count() == 0
