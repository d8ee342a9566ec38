"""Hand-derived results of night reports, time profiles, precursors, similar failures and early
warnings. The rows are made up for the test; second 0 is midnight."""

import datetime as dt
import random

import pytest

from nightlog.operators import failures
from nightlog.operators.failures import error_precursors, similar_failures
from nightlog.operators.nights import night_report
from nightlog.operators.profile import time_profile
from nightlog.plans import jobs
from nightlog.sources.tables import read_all_lines, read_observations
from tests.tables import at, line, write_lines, write_obs


def tables(folder, lines=(), obs=()):
    write_lines(str(folder / "inst_lines.parquet"), list(lines))
    write_lines(str(folder / "subsys_lines.parquet"), [])
    write_lines(str(folder / "tel_lines.parquet"), [])
    write_obs(str(folder / "observations.parquet"), [{"instrument": "MATISSE", "period": "1d"} | o for o in obs])
    return str(folder)


@pytest.mark.parametrize("hot_rows", [None, 1])
def test_night_counts_overlaps_once(spark, tmp_path, hot_rows):
    hour = 3600
    spans = [(0, 4, False), (1, 2, True), (3, 5, True), (8, 9, False), (9, 9, True), (6, None, False), (13, 14, False)]
    base = tables(tmp_path, obs=[
        {"trace_id": i, "START": at(a * hour), "END": b and at(b * hour), "ERROR": e} for i, (a, b, e) in enumerate(spans)])
    rows = {r.night: r for r in night_report(read_observations(spark, base), hot_rows).collect()}
    first, second = rows[dt.date(2023, 12, 31)], rows[dt.date(2024, 1, 1)]
    assert tuple(first)[3:] == (6, 3, 6.0 * hour, 3.0 * hour, 3.0 * hour)
    assert tuple(second)[3:] == (1, 0, 1.0 * hour, 0.0, 0.0)


def test_quartiles_lie_between_values(spark, tmp_path):
    rows = [line(i, s, 1, "x") for i, s in enumerate([0, 100, 100, 1000, None, 0.000003])]
    rows.append(line(9, None, 1, "x", period="1w"))
    got = {r.period: r for r in time_profile(read_all_lines(spark, tables(tmp_path, rows))).collect()}
    assert tuple(got["1d"])[2:] == (5, at(240), at(0), at(0.000003), at(100), at(100), at(1000))
    assert tuple(got["1w"])[2:] == (0,) + (None,) * 6


def test_precursors_reach_over_the_border_of_a_stretch(spark, tmp_path):
    rows = [line(1, 59, 1, "near 1"), line(2, 0, 1, "far 2"), line(3, 61, 1, "broken", logtype="ERR"),
            line(4, 61, 1, "same time"), line(5, 1, 1, "near 3"), line(5, 1, 1, "near 3"), line(6, 59, 2, "near 9"),
            line(7, None, 1, "near 4")]
    got = {r.event.split("   ")[1].strip(): tuple(r)[2:] for r in error_precursors(read_all_lines(spark, tables(tmp_path, rows))).collect()}
    assert got["near"] == (3, 2, 1, pytest.approx(2 / 3), pytest.approx(2 / 3 / (2 / 5)))
    assert got["far"][:3] == (1, 0, 0) and got["same time"][:3] == (1, 0, 0)
    assert len(got) == 3


@pytest.mark.parametrize("hot_rows", [None, 1])
def test_similar_failures_are_earlier_and_ties_go_to_the_latest(spark, tmp_path, hot_rows):
    texts = {1: "ab", 2: "ab", 3: "ab", 4: "abc", 5: "", 6: "cd", 7: "ab"}
    start = {1: 0, 2: 10, 3: 10, 4: 20, 5: 30, 6: 5, 7: 40}
    rows = [line(10 * t + i, 1, t, f"{m} {i}", logtype="ERR") for t, ms in texts.items() for i, m in enumerate(ms * 2)]
    obs = [{"trace_id": t, "START": at(s), "ERROR": True} for t, s in start.items()]
    obs.append({"trace_id": 8, "START": at(39), "ERROR": False})
    base = tables(tmp_path, rows, obs)
    got = {r.trace_id: tuple(r)[3:] for r in similar_failures(
        read_all_lines(spark, base), read_observations(spark, base), hot_rows).collect()}
    assert got == {1: (2, None, 0, 0.0), 2: (2, 1, 2, 1.0), 3: (2, 1, 2, 1.0), 4: (3, 2, 2, pytest.approx(2 / 3)),
                   5: (0, None, 0, 0.0), 6: (2, None, 0, 0.0), 7: (2, 2, 2, 1.0)}


def test_empty_tables(spark, tmp_path):
    base = tables(tmp_path)
    for job in (jobs.night_report, jobs.time_profile, jobs.error_precursors, jobs.similar_failures):
        assert job(spark, base).count() == 0


def test_similar_failures_in_several_blocks_equal_a_search_through_all_pairs(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(failures, "SETS_TOGETHER", 7)
    monkeypatch.setattr(failures, "MESSAGES_TOGETHER", 3)
    rng = random.Random(4)
    sets = {t: set(rng.sample("abcdefgh", rng.randint(0, 5))) for t in range(60)}
    start = {t: rng.randint(0, 40) for t in sets}
    rows = [line(10 * t + i, 1, t, m, logtype="ERR") for t, ms in sets.items() for i, m in enumerate(sorted(ms))]
    base = tables(tmp_path, rows, [{"trace_id": t, "START": at(s), "ERROR": True} for t, s in start.items()])
    want = {}
    for t, mine in sets.items():
        earlier = [(len(mine & sets[o]) / len(mine | sets[o]), start[o], -o) for o in sets if start[o] < start[t] and mine & sets[o]]
        best = max(earlier, default=None)
        want[t] = (len(mine), -best[2], len(mine & sets[-best[2]]), pytest.approx(best[0])) if best else (len(mine), None, 0, 0.0)
    got = similar_failures(read_all_lines(spark, base), read_observations(spark, base)).collect()
    assert {r.trace_id: tuple(r)[3:] for r in got} == want
