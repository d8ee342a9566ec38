"""When a system's error rate changed."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nightlog.schema import KEY

SERIES = ["instrument", "period", "system"]


def best_cuts(n: np.ndarray, e: np.ndarray, penalty: float) -> list[int]:
    """Where to cut a series of ``e`` bad ones among ``n`` so that the stretches are most likely,
    each costing ``penalty``: the first place of every stretch.

    The best cut of the first j places goes on from the best cut of some first i < j. Ties go to
    fewer stretches, then to earlier cuts.
    """
    total, bad = (np.concatenate([[0], np.cumsum(x)]).astype(float) for x in (n, e))
    cost, cuts = np.zeros(len(total)), [()]

    def part(k: np.ndarray, of: np.ndarray) -> np.ndarray:
        return -k * np.log(np.where(k > 0, k / of, 1.0))

    for j in range(1, len(total)):
        size, wrong = total[j] - total[:j], bad[j] - bad[:j]
        sums = cost[:j] + part(wrong, size) + part(size - wrong, size) + penalty
        cost[j] = sums.min()
        # sums that differ by rounding alone are ties
        tied = np.flatnonzero(sums <= cost[j] + 1e-9 * max(1.0, abs(cost[j])))
        cuts.append(min(((*cuts[i], int(i)) for i in tied), key=lambda c: (len(c), c)))
    return list(cuts[-1])


def error_rate_changes(lines: DataFrame, penalty: float = 10.0) -> DataFrame:
    """Stretches of nights in which a system went wrong equally often.

    A trace counts once per system, in the night (noon to noon) of its first line there, and is
    bad if the system logged an error in it. Lines without a system or time are left out. Of the
    logs only a count per system and night goes on, so one system's whole history, one row per
    night, is cut in one piece. A higher ``penalty`` finds fewer changes.
    """
    per_trace = lines.where(F.col("system").isNotNull() & F.col("ts").isNotNull()).groupBy(*KEY, "system").agg(
        F.min("ts").alias("ts"), F.max(F.coalesce(F.col("logtype") == "ERR", F.lit(False))).alias("bad"))
    nights = per_trace.groupBy(*SERIES, (F.col("ts") - F.expr("INTERVAL 12 HOURS")).cast("date").alias("night")).agg(
        F.count(F.lit(1)).alias("n"), F.count_if("bad").alias("e"))

    def cut(history: pd.DataFrame) -> pd.DataFrame:
        history = history.sort_values("night")
        starts = best_cuts(history["n"].to_numpy(), history["e"].to_numpy(), penalty)
        stretch = np.searchsorted(starts, np.arange(len(history)), "right")
        out = history.assign(stretch_no=stretch.astype(np.int32)).groupby([*SERIES, "stretch_no"], as_index=False).agg(
            first_night=("night", "first"), last_night=("night", "last"), n_traces=("n", "sum"), n_error=("e", "sum"))
        return out.assign(error_rate=out["n_error"] / out["n_traces"])

    return nights.groupBy(*SERIES).applyInPandas(
        cut, "instrument string, period string, system string, stretch_no int, first_night date, last_night date, "
             "n_traces bigint, n_error bigint, error_rate double")
