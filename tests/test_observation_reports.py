"""Survival and telescope conflicts against plain Python; the observations are made up."""

import random

import pytest

from nightlog.operators import observations
from tests.tables import at, write_obs


def frame(spark, folder, rows):
    write_obs(str(folder / "observations.parquet"), rows)
    return spark.read.parquet(str(folder / "observations.parquet"))


def test_survival_by_hand(spark, tmp_path):
    rows = [(10, True), (10, True), (10, False), (20, False), (30, True), (40, False), (None, True), (float("nan"), True), (-1, True)]
    made = [{"instrument": "M", "period": "1d", "trace_id": i, "TPL_ID": None, "SECONDS": s, "ERROR": e} for i, (s, e) in enumerate(rows)]
    made += [{"instrument": "M", "period": "1d", "trace_id": 50, "TPL_ID": "a", "SECONDS": 5.0, "ERROR": True},
             {"instrument": "M", "period": "1d", "trace_id": 51, "TPL_ID": "a ", "SECONDS": 5.0, "ERROR": False}]
    found = {(r.tpl_id, r.seconds): r for r in observations.time_to_failure(frame(spark, tmp_path, made)).collect()}
    assert {k: (r.n_at_risk, r.n_failed) for k, r in found.items()} == {(None, 10.0): (6, 2), (None, 30.0): (2, 1), ("a", 5.0): (1, 1)}
    assert [found[k].survival for k in ((None, 10.0), (None, 30.0), ("a", 5.0))] == pytest.approx([4 / 6, 4 / 6 / 2, 0.0])


@pytest.mark.parametrize("hot_rows", [None, 5])
def test_survival_of_many_runs(spark, tmp_path, hot_rows):
    rng = random.Random(2)
    runs = [(rng.choice("ab"), rng.choice([0.5, 1.0]) * rng.randint(0, 40), rng.random() < 0.3) for _ in range(300)]
    made = [{"instrument": "M", "period": "1d", "trace_id": i, "TPL_ID": t, "SECONDS": s, "ERROR": e} for i, (t, s, e) in enumerate(runs)]
    found = {(r.tpl_id, r.seconds): (r.n_at_risk, r.n_failed, r.survival)
             for r in observations.time_to_failure(frame(spark, tmp_path, made), hot_rows).collect()}
    count = 0
    for name in "ab":
        share = 1.0
        for s in sorted({s for t, s, e in runs if t == name and e}):
            risk, failed = sum(t == name and x >= s for t, x, _ in runs), sum(t == name and x == s and e for t, x, e in runs)
            share *= 1 - failed / risk
            assert found[name, s] == (risk, failed, pytest.approx(share))
            count += 1
    assert len(found) == count


def plain_conflicts(rows):
    out = {}
    for key in {(r["period"], r["TEL"]) for r in rows}:
        mine = [r for r in rows if (r["period"], r["TEL"]) == key]
        times = sorted({r[k] for r in mine for k in ("START", "END")})
        busy = [(a, b, sum(r["START"] <= a < r["END"] for r in mine)) for a, b in zip(times, times[1:])]
        stretch = None
        for a, b, n in [*busy, (None, None, 0)]:
            if n >= 2:
                stretch = (stretch[0], b, max(stretch[2], n)) if stretch else (a, b, n)
            elif stretch:
                who = sorted((r["START"], r["instrument"], r["trace_id"]) for r in mine if r["START"] < stretch[1] and r["END"] > stretch[0])
                out[*key, stretch[0]] = (stretch[1], [w[1:] for w in who], stretch[2])
                stretch = None
    return out


@pytest.mark.parametrize("hot_rows", [None, 5])
def test_conflicts_equal_plain_search(spark, tmp_path, monkeypatch, hot_rows):
    monkeypatch.setattr(observations, "_DAY", 50_000_000)
    rng = random.Random(3)
    rows = []
    for i in range(160):
        start = rng.randint(0, 900)
        rows.append({"instrument": rng.choice("MGP"), "period": rng.choice(["1d", "1w"]), "trace_id": i, "START": at(start),
                     "END": at(start + rng.randint(1, 15)), "TEL": rng.choice(["UT1", "AT1 "])})
    rows.append({**rows[0], "trace_id": 900, "START": at(100), "END": at(800)})  # one very long observation
    odd = [{**rows[0], "trace_id": 901, "END": None}, {**rows[0], "trace_id": 902, "TEL": None}, {**rows[0], "trace_id": 903, "END": rows[0]["START"]}]
    found = observations.telescope_conflicts(frame(spark, tmp_path, rows + odd), hot_rows).collect()
    assert {(r.period, r.tel, r.from_ts): (r.to_ts, [tuple(o) for o in r.observations], r.most_at_once) for r in found} == plain_conflicts(rows)
