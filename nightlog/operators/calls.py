"""Which command was called inside which.

A receipt starts a call: its system runs the command until it replies. While it runs, the
system may send further commands, whose receipts name it as their caller. The parent of a call
is therefore the latest call of its caller that still runs. Calls and the questions about them
meet in one sweep through the time of each system.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nightlog.functions.time import epoch_seconds, micros, seconds_between
from nightlog.operators.commands import GROUP, MESSAGE_CHUNK_S, distinct_command_messages
from nightlog.operators.scans import Scan, run_split
from nightlog.schema import KEY, RECORD
from nightlog.session import checkpoint_root

#: A send counts for a receipt, and a call without a reply runs, for at most so long.
CALL_GAP_S = 60
#: The sweep through a system's time is cut into stretches of this length.
STRETCH_S = 3600

CALL_COLUMNS = ["source_rank", "line_id", *KEY, "command", "system", "caller", "started_ts", "ended_ts", "failed",
                "parent_source_rank", "parent_line_id", "depth", "initiator"]


def calls(messages: DataFrame, hot_rows: int | None = None) -> DataFrame:
    """One row per receipt, with its caller and its reply (``_end``, as time and record).

    Messages meet by the system that carries out the command: the peer of a send, the writer of
    a receipt or reply.
    """
    m = distinct_command_messages(messages).where(F.col("ts").isNotNull() & F.col("system").isNotNull())
    place = [micros("ts").alias("at"), "source_rank", "line_id"]
    runs = F.struct(*place, "ts", "phase", "failed")
    m = m.withColumn("_runner", F.lower(F.when(F.col("phase") == 0, F.col("peer")).otherwise(F.col("system")))).select(
        "*", F.when(F.col("phase") == 0, F.struct("ts", "system")).alias("_send"), F.when(F.col("phase") > 0, runs).alias("_run"))

    def build(df: DataFrame, hot: bool) -> DataFrame:
        keys = [*GROUP, "_runner"]
        chunk = F.floor(epoch_seconds("ts") / MESSAGE_CHUNK_S)
        forth = Scan(keys, [F.col("ts"), *map(F.col, RECORD)], F.struct("ts", *RECORD), chunk if hot else None)
        df = forth.last_before(forth.with_chunk(df), "_send", "_sent")
        back = Scan(keys, [F.desc("ts"), *map(F.desc, RECORD)], F.struct(-micros("ts"), *[-F.col(c) for c in RECORD]), -chunk if hot else None)
        df = back.last_before(back.with_chunk(df), "_run", "_next")
        return df.where(F.col("phase") == 1)

    near = seconds_between(F.col("_sent.ts"), F.col("ts")) <= CALL_GAP_S
    end = F.when(F.col("_next.phase") == 2, F.col("_next"))
    return run_split(m, [*GROUP, "_runner"], build, hot_rows).select(
        *RECORD, *KEY, "command", "system", F.coalesce("peer", F.when(near, F.col("_sent.system"))).alias("caller"),
        F.col("ts").alias("started_ts"), end["ts"].alias("ended_ts"), end["failed"].alias("failed"),
        F.when(end.isNotNull(), F.struct(end["at"].alias("at"), end["source_rank"].alias("source_rank"), end["line_id"].alias("line_id"))).alias("_end"))


def _sweep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows come by system and stretch, in order of time. The calls that may still run lie on a
    stack: one that is over stays over, so looking for the latest running one removes the others."""
    group, running = None, []
    for batch in batches:
        found = []
        for key, place, asks, end in zip(*(batch.column(k).to_pylist() for k in range(4)), strict=True):
            if key != group:
                group, running = key, []
            now = tuple(place.values())
            if not asks:
                running.append((now, tuple(end.values()) if end else None))
                continue
            while running:
                begun, over = running[-1]
                if over > now if over else now[0] - begun[0] <= CALL_GAP_S * 1_000_000:
                    found.append((*now[1:], *begun[1:]))
                    break
                running.pop()
        columns = list(zip(*found)) or [[]] * 4
        yield pa.RecordBatch.from_arrays(
            [pa.array(c, t) for c, t in zip(columns, (pa.int32(), pa.int64()) * 2)],
            names=["source_rank", "line_id", "parent_source_rank", "parent_line_id"])


def parents(found: DataFrame) -> DataFrame:
    """The parent of each of the :func:`calls` that has one.

    A call stands in every stretch of time in which it runs, so that a trace with very many
    messages is swept by many tasks; a call of several hours has a few copies.
    """
    begun = micros("started_ts")
    place = F.struct(begun.alias("at"), *RECORD)
    stretch = lambda time: F.floor(time / (STRETCH_S * 1_000_000))
    last = F.coalesce(F.col("_end.at"), begun + CALL_GAP_S * 1_000_000)

    def rows(who: Column, stretches: Column, asks: bool) -> DataFrame:
        return found.where(who.isNotNull()).select(
            *KEY, F.lower(who).alias("who"), F.explode(stretches).alias("stretch"), place.alias("place"), F.lit(asks).alias("asks"),
            (F.lit(None).cast("struct<at:bigint,source_rank:int,line_id:bigint>") if asks else F.col("_end")).alias("end"))

    keys = [*KEY, "who", "stretch"]
    both = rows(F.col("system"), F.sequence(stretch(begun), F.greatest(stretch(begun), stretch(last))), False).unionByName(
        rows(F.col("caller"), F.array(stretch(begun)), True))
    # a question comes before the call of the same receipt, which cannot be its own parent
    swept = both.repartition(*keys).sortWithinPartitions(*keys, "place", F.desc("asks"))
    return swept.select(F.struct(*keys).alias("key"), "place", "asks", "end").mapInArrow(
        _sweep, "source_rank int, line_id bigint, parent_source_rank int, parent_line_id bigint")


def call_tree(messages: DataFrame, hot_rows: int | None = None) -> DataFrame:
    """Calls with their parent, their depth below the topmost call and who started that one.

    Takes the output of :func:`nightlog.operators.commands.command_messages`; messages without a
    command, time or system are ignored. Every step follows the links twice as far as the one
    before, so a chain of n calls needs about log2(n) joins.
    """
    checkpoint_root(messages.sparkSession)
    found = calls(messages, hot_rows).checkpoint()
    tree = found.join(parents(found), RECORD, "left").checkpoint()
    up = F.when(F.col("parent_line_id").isNotNull(), F.struct(F.col("parent_source_rank").alias("r"), F.col("parent_line_id").alias("l")))
    steps = tree.select(F.struct(F.col("source_rank").alias("r"), F.col("line_id").alias("l")).alias("me"), up.alias("up"),
                        up.isNotNull().cast("int").alias("depth"), F.col("caller").alias("initiator"))
    while not steps.where(F.col("up").isNotNull()).isEmpty():
        above = steps.select(F.col("me").alias("up"), F.col("up").alias("_up"), F.col("depth").alias("_depth"), F.col("initiator").alias("_initiator"))
        higher = steps.where(F.col("up").isNotNull()).join(above, "up").select(
            "me", F.col("_up").alias("up"), (F.col("depth") + F.col("_depth")).alias("depth"), F.col("_initiator").alias("initiator"))
        steps = steps.where(F.col("up").isNull()).unionByName(higher).checkpoint()
    tops = steps.select(F.col("me.r").alias("source_rank"), F.col("me.l").alias("line_id"), "depth", "initiator")
    return tree.join(tops, RECORD).select(*CALL_COLUMNS)
