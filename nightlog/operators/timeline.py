"""Merged timelines, single-trace views, search and per-trace head and tail."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from nightlog.functions.text import mentions_timeout
from nightlog.functions.time import epoch_seconds
from nightlog.schema import DATASET, KEY, timeline_order, timeline_order_desc

TIMELINE_COLUMNS = [
    "instrument",
    "period",
    "position",
    "ts",
    "source_rank",
    "line_id",
    "trace_id",
    "system",
    "logtype",
    "procname",
    "procid",
    "keywname",
    "keywvalue",
    "logtext",
]

# Up to this many chosen traces are matched by a filter that reaches the Parquet
# scan; longer lists are matched by a semi-join with the list itself.
_FILTER_CHOICES = 64


# A dataset's timeline is numbered in stretches of this many seconds; lines without a time
# come last, in blocks of this many record numbers.
_STRETCH_SECONDS = 10
_BLOCK_LINES = 1 << 20
_STRETCH = ["_untimed", "_major", "_minor"]


def _with_stretch(lines: DataFrame) -> DataFrame:
    """Add the columns that name a line's stretch; stretches sort like the timeline."""
    timed = F.col("ts").isNotNull()
    return lines.withColumns({
        "_untimed": ~timed,
        "_major": F.when(timed, F.floor(epoch_seconds("ts") / _STRETCH_SECONDS)).otherwise(F.col("source_rank")),
        "_minor": F.when(timed, F.lit(0)).otherwise(F.floor(F.col("line_id") / _BLOCK_LINES)),
    })


def dataset_positions(lines: DataFrame, wanted: Column | None = None) -> DataFrame:
    """Add ``position``: each line's place, from 0, in the timeline of its dataset.

    Lines are counted per stretch of time, from narrow columns. Running totals of these counts
    say where each stretch begins, so lines are shuffled once, by stretch, and sorted inside
    it. With ``wanted``, only the lines that meet it are returned, and only their stretches
    are sorted. A line that names no dataset has no position.
    """
    place = [*DATASET, *_STRETCH]
    lines = _with_stretch(lines)
    begins = Window.partitionBy(*DATASET).orderBy(*_STRETCH)
    starts = lines.groupBy(*place).agg(F.count(F.lit(1)).alias("_n")).select(
        *place, (F.sum("_n").over(begins) - F.col("_n")).alias("_before"))
    if wanted is not None:
        starts = starts.join(lines.where(wanted).select(*place).distinct(), place, "left_semi")
    number = F.row_number().over(Window.partitionBy(*place).orderBy(*timeline_order()))
    if wanted is None:  # numbered first, lines are already sorted for the join
        rows = lines.withColumn("_number", number).join(starts, place, "left")
    else:
        rows = lines.join(starts, place).withColumn("_number", number)
    rows = rows.withColumn("position", F.col("_before") + F.col("_number") - 1)
    return (rows if wanted is None else rows.where(wanted)).drop(*_STRETCH, "_before", "_number")


def build_timeline(lines: DataFrame) -> DataFrame:
    """Number the stacked lines of each dataset 0..N-1 in timeline order."""
    return dataset_positions(lines).select(*TIMELINE_COLUMNS)


def flag_timeout(lines: DataFrame) -> DataFrame:
    """Add ``has_timeout``: the text mentions a timeout in any case (false for null text)."""
    return lines.withColumn("has_timeout", mentions_timeout("logtext"))


def trace_viewer(lines: DataFrame, instrument: str, period: str, trace_id: int) -> DataFrame:
    """One trace's lines with their positions in the whole dataset's timeline.

    Only the stretches of time in which the trace has lines are sorted, and the displayed
    columns ride along as one struct that is null outside the trace.
    """
    dataset = lines.where((F.col("instrument") == instrument) & (F.col("period") == period))
    chosen = F.col("trace_id") == trace_id
    shown = F.when(chosen, F.struct("system", "procid", "logtext")).alias("_shown")
    keys = dataset.select("ts", "source_rank", "line_id", "trace_id", *DATASET, shown)
    rows = dataset_positions(keys, chosen).select("position", "ts", "_shown.*")
    return flag_timeout(rows).select("position", "ts", "system", "procid", "logtext", "has_timeout")


def search_logs(lines: DataFrame, pattern: str = "command", regex: bool = False) -> DataFrame:
    """Lines whose text contains ``pattern`` (literal, case-sensitive; Java regex when
    ``regex``). Null text never matches. A literal search reaches the Parquet scan."""
    cond = F.col("logtext").rlike(pattern) if regex else F.col("logtext").contains(pattern)
    # A null condition already drops the row; wrapping it in coalesce would stop the
    # filter from reaching the scan.
    return lines.where(cond)


def select_traces(lines: DataFrame, choices: list[tuple[str, str, int]]) -> DataFrame:
    """Lines of the chosen traces, each row titled ``{instrument}-{period}#{trace_id}``.

    A choice listed twice gives its rows once; unknown choices give nothing.
    """
    unique = list(dict.fromkeys((str(i), str(p), int(t)) for i, p, t in choices))
    if not unique:
        return lines.limit(0).withColumn("title", F.lit(None).cast("string"))
    if len(unique) <= _FILTER_CHOICES:
        cond = reduce(
            lambda a, b: a | b,
            [
                (F.col("instrument") == i) & (F.col("period") == p) & (F.col("trace_id") == t)
                for i, p, t in unique
            ],
        )
        chosen = lines.where(cond)
    else:
        spark = lines.sparkSession
        picks = spark.createDataFrame(unique, "instrument string, period string, trace_id bigint")
        chosen = lines.join(picks, KEY, "left_semi")
    title = F.format_string("%s-%s#%d", "instrument", "period", "trace_id")
    return chosen.withColumn("title", title)


def head_rows(lines: DataFrame, n: int = 5) -> DataFrame:
    """The first ``n`` lines of every trace's merged timeline, numbered ``rn`` from 1.

    ``row_number() <= n`` is planned as a partial group limit before the shuffle, so
    a large trace sends at most ``n`` rows per input partition.
    """
    w = Window.partitionBy(*KEY).orderBy(*timeline_order())
    return lines.withColumn("rn", F.row_number().over(w)).where(F.col("rn") <= n)


def tail_rows(lines: DataFrame, n: int = 30) -> DataFrame:
    """The last ``n`` lines of every trace's timeline, numbered 1..k in ascending order."""
    back = Window.partitionBy(*KEY).orderBy(*timeline_order_desc())
    last = lines.withColumn("_back", F.row_number().over(back)).where(F.col("_back") <= n)
    size = Window.partitionBy(*KEY)
    return last.withColumn("rn", (F.max("_back").over(size) - F.col("_back") + 1).cast("int")).drop("_back")
