"""Inferring the command messages that the logs lack.

A complete exchange is a send, a receipt and a reply. The job learns from the messages at hand
which systems run commands, who usually calls them and how long each step takes. It then pairs
the messages of each system's calls; a step without a message is a missing one, whose writer and
time follow from what was learned.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nightlog.functions.time import epoch_seconds, from_micros, micros
from nightlog.operators.commands import EXCHANGE_GAP_S, GROUP, MESSAGE_CHUNK_S, distinct_command_messages
from nightlog.operators.scans import Scan, run_split
from nightlog.schema import KEY, RECORD
from nightlog.session import checkpoint_root

#: A system that got a command at most so long ago may be the one that passed it on.
FORWARD_S = 1.0
#: An inferred message recovers a hidden one if their times differ by at most so much.
TOLERANCE_S = 60
_SECOND = 1_000_000

MISSING_COLUMNS = [*KEY, "command", "phase", "system", "ts"]


def _calls(messages: DataFrame, hot_rows: int | None) -> DataFrame:
    """One row per call: its system (``runner``), the time of each step (``t0``, ``t1``, ``t2``), and
    what is known about its caller."""
    m = messages.select(*GROUP, *RECORD, "phase", "system", "peer", micros("ts").alias("t"), epoch_seconds("ts").alias("s"))
    runners = m.where("phase = 1").select("instrument", F.lower("system").alias("own"), F.lit(True).alias("runs")).distinct()
    m = m.withColumn("own", F.lower("system")).join(runners, ["instrument", "own"], "left")
    # a reply by a system that never runs commands is a caller's note that no reply came
    runner = F.when(F.col("phase") == 0, F.lower("peer")).when((F.col("phase") == 1) | F.col("runs"), F.col("own"))
    m = m.withColumn("runner", runner).select(
        "*", F.when(F.col("phase") < 2, F.col("runner")).alias("asked"), F.when(F.col("phase") == 1, F.struct("t", "system")).alias("got"))

    def build(df: DataFrame, hot: bool) -> DataFrame:
        order, key = [F.col("t"), *map(F.col, RECORD)], F.struct("t", *RECORD)
        chunk = F.floor(F.col("s") / MESSAGE_CHUNK_S) if hot else None
        all_systems, one = Scan(GROUP, order, key, chunk), Scan([*GROUP, "runner"], order, key, chunk)
        df = all_systems.last_before(all_systems.with_chunk(df), "asked", "_asked")
        df = all_systems.last_before(df, "got", "before").withColumn("runner", F.coalesce("runner", "_asked"))
        df = one.previous(df.where(F.col("runner").isNotNull()), ["phase", "t"])
        opens = F.col("_prev_phase").isNull() | (F.col("phase") <= F.col("_prev_phase")) | (F.col("t") - F.col("_prev_t") > EXCHANGE_GAP_S * _SECOND)
        return one.running_sum(df.withColumn("_opens", opens.cast("int")), "_opens", "no")

    step = lambda phase, c: F.max(F.when(F.col("phase") == phase, F.col(c)))
    return run_split(m, GROUP, build, hot_rows).groupBy(*GROUP, "runner", "no").agg(
        step(0, "t").alias("t0"), step(1, "t").alias("t1"), step(2, "t").alias("t2"), step(0, "system").alias("sender"),
        F.max(F.when(F.col("own") == F.col("runner"), F.col("system"))).alias("name"), step(0, "peer").alias("peer"),
        step(1, "peer").alias("named"), step(1, "before").alias("before"))


def infer_missing(messages: DataFrame, hot_rows: int | None = None) -> DataFrame:
    """The messages that calls in ``messages`` lack, with the system that would have logged them and
    their likely time.

    Takes messages as :func:`nightlog.operators.commands.command_messages` gives them; those
    without a command, time or system are ignored. The caller of a call without a send is the
    peer that its receipt names, else a system that got the same command just before and is known
    to pass commands on to this one, else the system that usually calls it. A call of which
    nothing was logged cannot be inferred.
    """
    checkpoint_root(messages.sparkSession)
    known = distinct_command_messages(messages).where(F.col("ts").isNotNull() & F.col("system").isNotNull())
    calls = _calls(known, hot_rows).checkpoint()
    sends = calls.where(F.col("sender").isNotNull()).groupBy("instrument", "runner", "sender").agg(F.count(F.lit(1)).alias("n"))
    usual = sends.groupBy("instrument", "runner").agg(F.max_by("sender", F.struct("n", "sender")).alias("usual"))
    passes_on = sends.select("instrument", "runner", F.lower("sender").alias("_via"), F.lit(True).alias("passes_on")).distinct()
    middle = lambda later, earlier: F.percentile_approx(F.col(later) - F.col(earlier), 0.5)
    delays = calls.groupBy("instrument", "command").agg(middle("t1", "t0").alias("d01"), middle("t2", "t1").alias("d12"), middle("t2", "t0").alias("d02"))
    start = F.coalesce("t1", "t2")
    via = F.when((start - F.col("before.t") <= FORWARD_S * _SECOND) & (F.lower("before.system") != F.col("runner")), F.lower("before.system"))
    open_calls = calls.where(F.col("t0").isNull() | F.col("t1").isNull() | F.col("t2").isNull()).withColumn("_via", via)
    told = open_calls.join(usual, ["instrument", "runner"], "left").join(delays, ["instrument", "command"], "left").join(
        passes_on, ["instrument", "runner", "_via"], "left")

    def lacking(phase: int, system: Column, *times: Column) -> Column:
        lacks = F.col(f"t{phase}").isNull() & system.isNotNull()
        return F.when(lacks, F.struct(F.lit(phase).alias("phase"), system.alias("system"), F.coalesce(*times).alias("t")))

    def after(step: str, delay: str, sign: int = 1) -> Column:
        return F.col(step) + sign * F.coalesce(delay, F.lit(0))

    runner = F.coalesce("name", "peer")
    caller = F.coalesce("named", F.when(F.col("passes_on"), F.col("before.system")), "usual")
    found = F.array_compact(F.array(
        lacking(0, caller, after("t1", "d01", -1), after("t2", "d02", -1)),
        lacking(1, runner, after("t0", "d01"), after("t2", "d12", -1)),
        lacking(2, runner, after("t1", "d12"), after("t0", "d02"))))
    return told.select(*GROUP, F.inline(found)).select(*KEY, "command", "phase", "system", from_micros("t").alias("ts"))


def _pair_off(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows come by group and time. The oldest of those that wait for a partner gets the next one."""
    group, waiting = None, deque()
    for batch in batches:
        phases = []
        for key, t, hidden in zip(*(batch.column(k).to_pylist() for k in range(3)), strict=True):
            if key != group:
                group, waiting = key, deque()
            while waiting and t - waiting[0][0] > TOLERANCE_S * _SECOND:
                waiting.popleft()
            if waiting and waiting[0][1] != hidden:
                waiting.popleft()
                phases.append(key["phase"])
            else:
                waiting.append((t, hidden))
        yield pa.RecordBatch.from_arrays([pa.array(phases, pa.int32())], names=["phase"])


def recovered(hidden: DataFrame, inferred: DataFrame) -> DataFrame:
    """Per phase, how many of the ``hidden`` messages the ``inferred`` ones give back: same trace,
    command and system, at most a minute apart, each used once."""
    key = F.struct(*GROUP, "phase", F.lower("system").alias("system")).alias("key")
    both = hidden.select(key, micros("ts").alias("t"), F.lit(True).alias("hidden")).unionByName(
        inferred.select(key, micros("ts").alias("t"), F.lit(False).alias("hidden")))
    pairs = both.repartition("key").sortWithinPartitions("key", "t").mapInArrow(_pair_off, "phase int")
    return hidden.groupBy("phase").agg(F.count(F.lit(1)).alias("n_hidden")).join(
        pairs.groupBy("phase").agg(F.count(F.lit(1)).alias("n_recovered")), "phase", "left").select(
        "phase", "n_hidden", F.coalesce("n_recovered", F.lit(0)).alias("n_recovered"),
        (F.coalesce("n_recovered", F.lit(0)) / F.col("n_hidden")).alias("share"))
