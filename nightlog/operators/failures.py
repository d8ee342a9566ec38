"""Learning from earlier failures: events that herald errors, and failures that look alike."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from nightlog.functions.text import event_text, strip_digits
from nightlog.functions.time import micros
from nightlog.operators.scans import Scan, run_split
from nightlog.schema import DATASET, KEY, RECORD
from nightlog.session import checkpoint_root

#: So many sets of messages are compared with as many others at once.
SETS_TOGETHER = 2000
#: Messages that are counted at once when sets are compared.
MESSAGES_TOGETHER = 4096
#: The lines of a trace meet its observation in so many parts, so that a long trace is not one task's work.
TRACE_PARTS = 16


def error_precursors(lines: DataFrame, seconds: int = 60) -> DataFrame:
    """Per instrument and digit-free event: its lines, how many had an error line of the same
    trace at most ``seconds`` later, in how many traces, their share, and that share relative
    to all events of the instrument.

    A trace is cut into stretches of ``seconds``. An error can only follow events of its own
    stretch or the one before, so it is sent to both, and no task needs a whole trace.
    """
    width = seconds * 1_000_000
    is_error = F.coalesce(F.col("logtype") == "ERR", F.lit(False))
    rows = lines.where(F.col("ts").isNotNull()).select(
        *KEY, *RECORD, micros("ts").alias("t"), is_error.alias("error"),
        F.when(~is_error, strip_digits(event_text())).alias("event"))
    stretch = F.floor(F.col("t") / width)
    rows = rows.withColumn("stretch", F.explode(
        F.when(F.col("error"), F.array(stretch, stretch - 1)).otherwise(F.array(stretch))))
    place = [*KEY, "stretch"]
    later = Window.partitionBy(*place).orderBy(-F.col("t")).rangeBetween(Window.unboundedPreceding, -1)
    rows = rows.repartition(*place).dropDuplicates([*place, *RECORD]).withColumn(
        "next_error", F.min(F.when(F.col("error"), F.col("t"))).over(later))
    herald = F.coalesce(F.col("next_error") - F.col("t") <= width, F.lit(False))
    per_trace = rows.where(~F.col("error")).groupBy(*KEY, "event").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(herald).alias("n_before_error"))
    checkpoint_root(lines.sparkSession)
    events = per_trace.groupBy("instrument", "event").agg(
        F.sum("n").alias("n"), F.sum("n_before_error").alias("n_before_error"),
        F.count_if(F.col("n_before_error") > 0).alias("n_traces")).checkpoint()
    usual = events.groupBy("instrument").agg((F.sum("n_before_error") / F.sum("n")).alias("usual"))
    share = F.col("n_before_error") / F.col("n")
    return events.join(usual, "instrument").select(
        "instrument", "event", "n", "n_before_error", "n_traces", share.alias("share"),
        F.when(F.col("usual") > 0, share / F.col("usual")).alias("lift"))


def _most_similar(sets: DataFrame) -> DataFrame:
    """``id``, ``other``, ``n_shared``, ``similarity``: for each set of ``messages`` (numbers) those
    of its dataset that are most similar among those with an earlier ``first``.

    The sets of a dataset are dealt into blocks, and each block is compared with each. Only the
    best of a block leave its task, not the pairs."""

    def closest(block: pd.DataFrame) -> pd.DataFrame:
        """For each set that ``asks``, the most similar of the others that began earlier."""
        mine, others = block[block["asks"]], block[~block["asks"]]
        n_mine, n_others = (side["messages"].str.len().to_numpy(np.int64) for side in (mine, others))
        shared = np.zeros((len(mine), len(others)), np.float32)
        if len(mine) and len(others):
            _, words = np.unique(np.concatenate([*mine["messages"], *others["messages"]]), return_inverse=True)
            rows = np.repeat(np.arange(len(mine) + len(others)), np.concatenate([n_mine, n_others]))
            for low in range(0, words.max() + 1, MESSAGES_TOGETHER):
                here = (words >= low) & (words < low + MESSAGES_TOGETHER)
                has = np.zeros((len(mine) + len(others), min(MESSAGES_TOGETHER, words.max() + 1 - low)), np.float32)
                has[rows[here], words[here] - low] = 1
                shared += has[:len(mine)] @ has[len(mine):].T
        shared[others["first"].to_numpy()[None, :] >= mine["first"].to_numpy()[:, None]] = 0
        similarity = shared / (n_mine[:, None] + n_others[None, :] - shared.astype(np.float64))
        a, b = np.nonzero((shared > 0) & (similarity == similarity.max(axis=1, initial=0, keepdims=True)))
        return pd.DataFrame({"id": mine["id"].to_numpy()[a], "other": others["id"].to_numpy()[b],
                             "n_shared": shared[a, b].astype(np.int64), "similarity": similarity[a, b]})

    blocks = sets.groupBy(*DATASET).agg(F.ceil(F.count(F.lit(1)) / SETS_TOGETHER).alias("blocks"))
    dealt = sets.join(blocks, DATASET).withColumn("block", F.pmod(F.xxhash64("id"), "blocks")).withColumn(
        "facing", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("blocks") - 1)))
    side = lambda asks, a, b: dealt.select(
        *DATASET, F.col(a).alias("a"), F.col(b).alias("b"), F.lit(asks).alias("asks"), "id", "first", "messages")
    pairs = side(True, "block", "facing").unionByName(side(False, "facing", "block")).groupBy(*DATASET, "a", "b").applyInPandas(
        closest, "id bigint, other bigint, n_shared bigint, similarity double").checkpoint()
    return pairs.join(pairs.groupBy("id").agg(F.max("similarity").alias("similarity")), ["id", "similarity"])


def similar_failures(lines: DataFrame, obs: DataFrame, hot_rows: int | None = None) -> DataFrame:
    """For each failed observation the earlier one of its dataset whose error messages, without
    digits, overlap most (shared messages over all messages of both); ties go to the latest
    START, then the smallest trace id.

    Failures with the same messages form a class, named by two hashes of the set. Nothing is more
    similar to a failure than an earlier member of its class, so only the first members look for
    other classes. A failure then needs the latest earlier member of the classes chosen for it.
    """
    checkpoint_root(lines.sparkSession)
    failed = obs.where("ERROR").select(*KEY, micros("START").alias("start")).dropDuplicates(KEY)
    messages = lines.where((F.col("logtype") == "ERR") & F.col("logtext").isNotNull()).select(
        *KEY, strip_digits("logtext").alias("message")).join(failed, KEY, "left_semi").distinct().checkpoint()
    sets = messages.groupBy(*KEY).agg(F.count(F.lit(1)).alias("n_messages"), F.struct(
        F.bit_xor(F.xxhash64("message")), F.bit_xor(F.xxhash64(F.lit(1), "message"))).alias("class"))
    failed = failed.join(sets, KEY, "left").withColumn("n_messages", F.coalesce("n_messages", F.lit(0))).checkpoint()

    classes = failed.where("class is not null").groupBy(*DATASET, "class").agg(
        F.min("trace_id").alias("trace_id"), F.min("start").alias("first")).withColumn("id", F.monotonically_increasing_id()).checkpoint()
    numbers = messages.select("message").distinct().withColumn("number", F.monotonically_increasing_id()).checkpoint()
    pairs = _most_similar(messages.join(classes, KEY).join(numbers, "message").groupBy(*DATASET, "id", "first").agg(
        F.collect_list("number").alias("messages")))

    failed = failed.join(classes.select(*DATASET, "class", "first", "id"), [*DATASET, "class"], "left").checkpoint()
    again = failed.where("start > first").select(
        *KEY, "start", F.col("id").alias("other"), F.col("n_messages").alias("n_shared"), F.lit(1.0).alias("similarity"))
    choices = again.unionByName(failed.where("start = first").join(pairs, "id").select(*again.columns))

    member = F.struct("start", (-F.col("trace_id")).alias("order"))
    asked = choices.select(*DATASET, F.col("other").alias("id"), "start", "trace_id", "n_shared", "similarity",
                           F.lit(None).cast("struct<start:bigint,order:bigint>").alias("member"))
    members = failed.where("id is not null").select(
        *DATASET, "id", "start", "trace_id", F.lit(None).cast("bigint").alias("n_shared"),
        F.lit(None).cast("double").alias("similarity"), member.alias("member"))

    def latest(df: DataFrame, hot: bool) -> DataFrame:
        # Questions come before members of the same START, so they find strictly earlier ones.
        kind, order = F.col("member").isNotNull(), -F.col("trace_id")
        scan = Scan([*DATASET, "id"], [F.col("start"), kind, order], F.struct(F.col("start"), kind, order),
                    F.floor(F.col("start") / 86_400_000_000) if hot else None)
        return scan.last_before(scan.with_chunk(df), "member", "found")

    found = run_split(asked.unionByName(members), [*DATASET, "id"], latest, hot_rows).where("member is null")
    best = found.groupBy(*KEY).agg(F.max(F.struct("found", "n_shared", "similarity")).alias("best"))
    return failed.join(best, KEY, "left").select(
        *KEY, "n_messages", (-F.col("best.found.order")).alias("similar_trace_id"),
        F.coalesce("best.n_shared", F.lit(0)).alias("n_shared"), F.coalesce("best.similarity", F.lit(0.0)).alias("similarity"))


def new_in_failure(lines: DataFrame, obs: DataFrame, hot_rows: int | None = None) -> DataFrame:
    """Messages (without digits) of failed observations that no earlier successful run of the same
    template had logged.

    For each template and message, the earliest successful run that logged it decides: the
    message is new in every failure that did not start later. Failures without an earlier
    successful run, and observations without a template, are left out.

    Lines are shuffled once, to drop copies and to meet their observations. From then on, the
    successful runs of a template are one group, and only failed observations keep their texts.
    """
    checkpoint_root(lines.sparkSession)
    runs = [*DATASET, "TPL_ID"]
    timed = obs.where(F.col("START").isNotNull() & F.col("TPL_ID").isNotNull()).dropDuplicates(KEY).select(
        *KEY, "TPL_ID", micros("START").alias("start"), F.coalesce("ERROR", F.lit(False)).alias("failed"),
        (~F.coalesce("ERROR", F.lit(True)) & ~F.coalesce("Aborted", F.lit(False))).alias("good"))
    starts = timed.groupBy(*runs, "start").agg(F.count_if("good").alias("n"))

    def build(df: DataFrame, hot: bool) -> DataFrame:
        scan = Scan(runs, [F.col("start")], F.struct("start"), F.floor(F.col("start") / 86_400_000_000) if hot else None)
        return scan.running_sum(scan.with_chunk(df), "n", "upto")

    before = run_split(starts, runs, build, hot_rows).select(*runs, "start", (F.col("upto") - F.col("n")).alias("n_runs"))
    wanted = timed.where(F.col("failed") | F.col("good")).join(before, [*runs, "start"]).where(F.col("good") | (F.col("n_runs") > 0)).checkpoint()
    # copies of a record come together, in one of the parts of their trace; each part meets its observation
    place = [*KEY, "part"]
    parts = F.explode(F.sequence(F.lit(0), F.lit(TRACE_PARTS - 1)))
    asked = wanted.withColumn("part", parts).hint("merge")  # repeated so often, it is too large to broadcast
    logged = lines.where(F.col("logtext").isNotNull()).select(
        *KEY, F.pmod(F.hash(*RECORD), F.lit(TRACE_PARTS)).alias("part"), *RECORD, "ts",
        F.coalesce(F.col("logtype") == "ERR", F.lit(False)).alias("is_err"), strip_digits("logtext").alias("message"))
    logged = logged.repartition(*place).groupBy(*place, *RECORD).agg(
        *[F.first(c).alias(c) for c in ("ts", "is_err", "message")]).join(asked, place)
    # Two hashes name a message. Successful runs are counted together, without trace and text.
    message = [*runs, "hash_1", "hash_2"]
    counted = logged.select(
        *runs, *[F.xxhash64(F.lit(k), "message").alias(f"hash_{k}") for k in (1, 2)], "start", "n_runs", "ts", "is_err",
        *[F.when(F.col("failed"), F.col(c)).alias(c) for c in ("trace_id", "message")]).groupBy(*message, "trace_id", "message").agg(
        F.min("start").alias("start"), F.max("n_runs").alias("n_runs"), F.count(F.lit(1)).alias("n"),
        F.min("ts").alias("first_ts"), F.max("is_err").alias("is_err")).checkpoint()
    first = counted.where("trace_id is null").select(*message, F.col("start").alias("first_start"))
    return counted.where("trace_id is not null").join(first, message, "left").where(
        F.col("first_start").isNull() | (F.col("first_start") >= F.col("start"))).select(
        *KEY, "message", "n", "first_ts", "is_err", "n_runs")
