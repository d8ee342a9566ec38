"""What an instrument did with each night: time observed, time lost to failures, idle gaps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nightlog.functions.time import micros
from nightlog.operators.scans import Scan, run_split

NIGHT = ["instrument", "period", "night"]
_HOUR = 3_600_000_000


def night_report(obs: DataFrame, hot_rows: int | None = None) -> DataFrame:
    """Per dataset and night (noon to noon, named by its first date): observations, failures,
    seconds covered by any observation and by failed ones, and the longest gap between them.

    An observation belongs to the night of its START, and one without a START to none. With
    END missing or not after START it is counted, but covers no time. In order of START, an
    observation adds the part of its time that lies after the latest END so far.
    """
    start, end = micros("START"), micros("END")
    rows = obs.where(F.col("START").isNotNull()).select(
        "instrument", "period", (F.col("START") - F.expr("INTERVAL 12 HOURS")).cast("date").alias("night"),
        F.coalesce("ERROR", F.lit(False)).alias("failed"), start.alias("start"), F.when(end > start, end).alias("end"))
    rows = rows.withColumn("failed_end", F.when(F.col("failed"), F.col("end")))

    def covered(df: DataFrame, hot: bool) -> DataFrame:
        scan = Scan(NIGHT, [F.col("start")], F.col("start"), F.floor(F.col("start") / _HOUR) if hot else None)
        df = scan.max_before(scan.with_chunk(df), "end", "before")
        return scan.max_before(df, "failed_end", "failed_before")

    def added(before: str):
        return F.greatest(F.col("end") - F.greatest("start", before), F.lit(0))

    seconds = lambda total: F.coalesce(total, F.lit(0)) / F.lit(1_000_000.0)
    gap = F.when(F.col("end").isNotNull(), F.greatest(F.col("start") - F.col("before"), F.lit(0)))
    return run_split(rows, NIGHT, covered, hot_rows).groupBy(*NIGHT).agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if("failed").alias("n_error"),
        seconds(F.sum(added("before"))).alias("observed_s"),
        seconds(F.sum(F.when(F.col("failed"), added("failed_before")))).alias("lost_s"),
        seconds(F.max(gap)).alias("longest_gap_s"))
