"""Error rates, order of events and new messages against plain Python; the logs are made up."""

import datetime as dt
import itertools
import math
import random
from collections import defaultdict

import numpy as np
import pytest

from nightlog.operators import changes, failures
from nightlog.plans import jobs
from tests.tables import at, line, write_lines, write_obs

NIGHT = 86400


def test_best_cuts_equal_brute_force():
    rng = random.Random(1)

    def price(n, e):
        return sum(-k * math.log(k / n) for k in (e, n - e) if k) + 4

    for _ in range(150):
        size = rng.randint(1, 7)
        n = [rng.randint(1, 12) for _ in range(size)]
        e = [rng.randint(0, k) for k in n]
        options = []
        for inner in itertools.chain.from_iterable(itertools.combinations(range(1, size), k) for k in range(size)):
            starts = [0, *inner]
            total = sum(price(sum(n[a:b]), sum(e[a:b])) for a, b in zip(starts, [*starts[1:], size]))
            options.append((round(total, 9), len(starts), starts))
        assert changes.best_cuts(np.array(n), np.array(e), 4.0) == min(options)[2]


def save(folder, lines, obs=()):
    write_lines(str(folder / "inst_lines.parquet"), lines)
    for name in ("subsys_lines", "tel_lines"):
        write_lines(str(folder / f"{name}.parquet"), [])
    write_obs(str(folder / "observations.parquet"), list(obs))
    return str(folder)


def test_planted_change_of_the_error_rate(spark, tmp_path):
    rows = []
    for t in range(240):  # ISS fails in one trace of ten for 20 nights, then in half of them; DL always in a tenth
        night = t // 6
        for system, bad in (("ISS", t % 10 == 0 if night < 20 else t % 2 == 0), ("DL", t % 10 == 0)):
            rows += [line(len(rows), night * NIGHT + 43200 + t % 6, t, "x", system=system, logtype="ERR" if bad else "LOG")] * 2
    rows += [line(9000, None, 1, "x", logtype="ERR"), line(9001, 5, 1, "x", system=None)]
    found = sorted(map(tuple, jobs.error_rate_changes(spark, save(tmp_path, rows)).collect()))
    day = lambda k: dt.date(2024, 1, 1) + dt.timedelta(days=k)
    assert found == [("MATISSE", "1d", "DL", 1, day(0), day(39), 240, 24, 0.1),
                     ("MATISSE", "1d", "ISS", 1, day(0), day(19), 120, 12, 0.1), ("MATISSE", "1d", "ISS", 2, day(20), day(39), 120, 60, 0.5)]


@pytest.mark.parametrize("hot_rows", [None, 3])
def test_messages_new_in_a_failure(spark, tmp_path, hot_rows):
    rng = random.Random(4)
    obs = [{"instrument": "MATISSE", "period": "1d", "trace_id": t, "START": at(rng.randint(0, 30) * 40000), "ERROR": rng.random() < 0.4,
            "Aborted": rng.choice([None, False, False, True]), "TPL_ID": rng.choice(["a", "a ", None])} for t in range(60)]
    for o in obs:
        o["Aborted"] = o["Aborted"] if not o["ERROR"] else False
    rows = [line(i, rng.choice([None, i]), rng.randint(0, 61), rng.choice(["m1", "m2", "n", "o 7", "p", "q", "r", None]),
                 logtype=rng.choice(["ERR", "LOG", None])) for i in range(400)]
    base = save(tmp_path, rows + rows[:99], obs)
    found = failures.new_in_failure(jobs.read_all_lines(spark, base), jobs.read_observations(spark, base), hot_rows).collect()
    logged = defaultdict(list)
    for r in rows:
        if r["logtext"] is not None:
            logged[r["trace_id"], "".join(c for c in r["logtext"] if not c.isdigit())].append(r)
    want = {}
    for f in (o for o in obs if o["ERROR"]):
        runs = [o["trace_id"] for o in obs if not o["ERROR"] and not o["Aborted"] and o["TPL_ID"] == f["TPL_ID"] is not None and o["START"] < f["START"]]
        for (t, message), mine in logged.items():
            if runs and t == f["trace_id"] and not any((r, message) in logged for r in runs):
                want[t, message] = (len(mine), min((x["logged_at"] for x in mine if x["logged_at"]), default=None), any(x["logtype"] == "ERR" for x in mine), len(runs))
    assert want and {(r.trace_id, r.message): (r.n, r.first_ts, r.is_err, r.n_runs) for r in found} == want


def test_odd_rows_in_the_search_for_new_messages(spark, tmp_path):
    """Made-up rows: missing keys and texts, an observation that comes twice, and one record with two texts."""
    run = {"instrument": "MATISSE", "period": "1d", "TPL_ID": "a", "ERROR": False, "Aborted": None}
    obs = [run | {"trace_id": 1, "START": at(0)}, *[run | {"trace_id": 2, "START": at(9), "ERROR": True}] * 2, run | {"trace_id": None, "START": at(1)}]
    rows = [line(1, 1, 1, "old 1"), line(2, 10, 2, "old 2"), line(3, 11, None, "lost"), line(4, 11, 2, None), line(5, None, 2, "", logtype="ERR"),
            line(6, 12, 2, "one"), line(6, 12, 2, "two"), line(7, 13, 2, "7"), line(8, 13, 3, "unobserved"), line(9, 12, 2, "x", period=None)]
    found = {r.message: tuple(r) for r in jobs.new_in_failure(spark, save(tmp_path, rows, obs)).collect()}
    assert found.pop("") == ("MATISSE", "1d", 2, "", 2, rows[7]["logged_at"], True, 2)
    (text, row), = found.items()  # of the record with two texts
    assert text in ("one", "two") and row == ("MATISSE", "1d", 2, text, 1, rows[5]["logged_at"], False, 2)


def test_lines_are_shuffled_once_to_meet_their_observations(spark, tmp_path, monkeypatch):
    plans, frame = [], type(spark.range(1))
    kept = frame.checkpoint
    monkeypatch.setattr(frame, "checkpoint", lambda df, *a: plans.append(df._jdf.queryExecution().executedPlan().toString()) or kept(df, *a))
    old = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        jobs.new_in_failure(spark, save(tmp_path, [line(1, 1, 1, "x")]))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", old)
    plan, = (p for p in plans if "line_id" in p)
    assert plan.count("Exchange hashpartitioning") == 3  # lines, observations, and what is counted per message
