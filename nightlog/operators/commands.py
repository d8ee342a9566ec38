"""Command flow: parse command messages, pair them into exchanges, fill gaps, and derive
routes, sequence-diagram arrows, reachability and latency statistics.

The grammar is data: an ordered table of regular expressions (``command_rules``).
It is a small configuration table, so it is read once on the driver (its size is
checked) and turned into literal expressions; every pattern is then compiled once
per task and evaluated inside generated code.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from nightlog.functions.time import epoch_seconds, seconds_between
from nightlog.operators.ordering import dense_positions
from nightlog.operators.partitioning import with_spread_columns
from nightlog.operators.scans import Scan, find_hot, run_split
from nightlog.schema import DATASET, KEY, RECORD

EXCHANGE_GAP_S = 60.0
ROUTE_GAP_S = 60.0

GROUP = [*KEY, "command"]
# Chunk sizes for splitting a hot (trace, command) group: seconds of log time for
# messages, and blocks of exchange numbers for exchanges.
MESSAGE_CHUNK_S = 10
EXCHANGE_CHUNK = 4096

MESSAGE_COLUMNS = [
    "source_rank", "line_id", "instrument", "period", "trace_id", "ts", "system",
    "rule_id", "phase", "command", "peer", "params", "failed",
]
EXCHANGE_COLUMNS = [
    *GROUP, "exchange_no", "sender", "receiver", "sent_ts", "received_ts", "replied_ts",
    "duration_s", "status",
]
FILLED_COLUMNS = [
    *GROUP, "exchange_no", "sender", "receiver", "sender_rule", "receiver_rule", "sent_ts",
    "received_ts", "replied_ts", "duration_s", "status",
]


def load_rules(rules: DataFrame) -> list[dict]:
    """The rules in priority order, as plain values."""
    return [r.asDict() for r in sorted(rules.collect(), key=lambda r: r["priority"])]


def _group(text: Column, pattern: str, idx: int) -> Column:
    """Text captured by group ``idx`` of the first match; null for group 0 or a group that
    took no part. Spark gives an empty text for both an empty capture and none: only after
    an empty capture does a reference to the group match at the same place."""
    if not idx:
        return F.lit(None).cast("string")
    got = F.regexp_extract(text, pattern, idx)
    again = F.regexp_instr(text, F.lit(f"(?>{pattern})\\{idx}"))
    return F.when((got != "") | (again == F.regexp_instr(text, F.lit(pattern))), got)


def command_messages(lines: DataFrame, rules: DataFrame | list[dict]) -> DataFrame:
    """Lines matched by the first rule (lowest priority) whose pattern occurs in the text,
    with the rule's phase, failure flag and captured command, peer and parameters.
    Lines that no rule matches are dropped."""
    rule_list = rules if isinstance(rules, list) else load_rules(rules)
    text = F.col("logtext")
    if not rule_list:
        kinds = {"rule_id": "bigint", "phase": "int", "command": "string", "peer": "string", "params": "string",
                 "failed": "boolean"}
        return lines.where(F.lit(False)).select(*[
            F.lit(None).cast(kinds[c]).alias(c) if c in kinds else F.col(c) for c in MESSAGE_COLUMNS])
    pick = F.coalesce(*[F.when(text.rlike(r["pattern"]), F.lit(i)) for i, r in enumerate(rule_list)])
    tagged = with_spread_columns(lines.where(text.isNotNull()), _rule=pick).where(F.col("_rule").isNotNull())

    def by_rule(make) -> Column:
        expr = None
        for i, r in enumerate(rule_list):
            expr = (F.when if expr is None else expr.when)(F.col("_rule") == i, make(r))
        return expr

    return tagged.select(
        "source_rank", "line_id", *KEY, "ts", "system",
        by_rule(lambda r: F.lit(r["rule_id"]).cast("bigint")).alias("rule_id"),
        by_rule(lambda r: F.lit(r["phase"]).cast("int")).alias("phase"),
        by_rule(lambda r: _group(text, r["pattern"], r["command_group"])).alias("command"),
        by_rule(lambda r: _group(text, r["pattern"], r["peer_group"])).alias("peer"),
        by_rule(lambda r: _group(text, r["pattern"], r["params_group"])).alias("params"),
        by_rule(lambda r: F.lit(bool(r["failed"]))).alias("failed"),
    )


def _message_order() -> list[Column]:
    return [F.col("ts").asc_nulls_last(), F.col("source_rank"), F.col("line_id")]


def message_scan(hot: bool) -> Scan:
    """Timeline order inside (trace, command); hot groups are cut into 10 s chunks
    (messages without a time form the last chunk)."""
    key = F.struct(F.col("ts").isNull().alias("n"), F.col("ts"), F.col("source_rank"), F.col("line_id"))
    chunk = F.coalesce(F.floor(epoch_seconds("ts") / MESSAGE_CHUNK_S), F.lit(1 << 62)) if hot else None
    return Scan(GROUP, _message_order(), key, chunk)


def exchange_scan(hot: bool) -> Scan:
    chunk = F.floor(F.col("exchange_no") / EXCHANGE_CHUNK) if hot else None
    return Scan(GROUP, [F.col("exchange_no")], F.struct("exchange_no"), chunk)


def distinct_command_messages(messages: DataFrame) -> DataFrame:
    """Messages that name a command, each record once."""
    return messages.where(F.col("command").isNotNull()).dropDuplicates(RECORD)


def number_exchanges(messages: DataFrame, hot_rows: int | None = None, hot: list[tuple] | None = None,
                     distinct: bool = False) -> DataFrame:
    """Messages (records counted once) with the ``exchange_no`` they belong to.

    Within (trace, command) in timeline order, a message opens a new exchange when it
    is the first, its phase does not advance, a time is missing, or it comes more than
    60 s after the previous message. Hot groups are counted with their copies, so that
    records are made distinct only once.
    """
    m = messages if distinct else distinct_command_messages(messages)
    if hot is None:
        hot = find_hot(messages.where(F.col("command").isNotNull()), GROUP, hot_rows)

    def build(df: DataFrame, is_hot: bool) -> DataFrame:
        scan = message_scan(is_hot)
        df = scan.previous(scan.with_chunk(df), ["phase", "ts"])
        opens = (
            F.col("_prev_phase").isNull()
            | (F.col("phase") <= F.col("_prev_phase"))
            | F.col("ts").isNull()
            | F.col("_prev_ts").isNull()
            | (seconds_between(F.col("_prev_ts"), F.col("ts")) > EXCHANGE_GAP_S)
        )
        df = scan.running_sum(df.withColumn("_opens", opens.cast("int")), "_opens", "_no")
        return df.select(*m.columns, F.col("_no").cast("int").alias("exchange_no"))

    return run_split(m, GROUP, build, hot_rows, hot)


def exchanges_with_peer(messages: DataFrame, hot_rows: int | None = None, hot: list[tuple] | None = None,
                        distinct: bool = False) -> DataFrame:
    """Exchanges plus ``send_peer``, the peer captured on the exchange's send.

    For ordinary groups the aggregation reuses the window's partitioning, so the
    step costs the record de-duplication shuffle and one more; hot groups are
    numbered chunk by chunk (see :mod:`nightlog.operators.scans`).
    """
    m = number_exchanges(messages, hot_rows, hot, distinct)

    def at(phase: int, col: str) -> Column:
        return F.max(F.when(F.col("phase") == phase, F.col(col)))

    g = m.groupBy(*GROUP, "exchange_no").agg(
        at(0, "system").alias("sender"),
        at(1, "system").alias("receiver"),
        at(0, "ts").alias("sent_ts"),
        at(1, "ts").alias("received_ts"),
        at(2, "ts").alias("replied_ts"),
        at(0, "peer").alias("send_peer"),
        F.max((F.col("phase") == 0).cast("int")).alias("_has_send"),
        F.max((F.col("phase") == 2).cast("int")).alias("_has_reply"),
        F.max(F.when(F.col("phase") == 2, F.col("failed").cast("int"))).alias("_reply_failed"),
    )
    start = F.when(F.col("_has_send") == 1, F.col("sent_ts")).otherwise(F.col("received_ts"))
    status = (
        F.when(F.col("_reply_failed") == 1, F.lit("failed"))
        .when(F.col("_has_reply") == 1, F.lit("ok"))
        .otherwise(F.lit("no_reply"))
    )
    return g.select(
        *GROUP, "exchange_no", "sender", "receiver", "sent_ts", "received_ts", "replied_ts",
        seconds_between(start, F.col("replied_ts")).alias("duration_s"),
        status.alias("status"),
        "send_peer",
    )


def command_exchanges(messages: DataFrame) -> DataFrame:
    return exchanges_with_peer(messages).select(*EXCHANGE_COLUMNS)


def fill_command_gaps(exchanges: DataFrame, hot_rows: int | None = None, hot: list[tuple] | None = None) -> DataFrame:
    """Fill a missing receiver from the send's peer, and a missing sender from the latest
    earlier exchange of the command in the trace, else the trace's instrument; the
    ``*_rule`` columns record which assumption was used. Takes the output of
    :func:`exchanges_with_peer`."""

    def build(df: DataFrame, is_hot: bool) -> DataFrame:
        scan = exchange_scan(is_hot)
        return scan.last_before(scan.with_chunk(df), "sender", "_prev_sender")

    e = run_split(exchanges, GROUP, build, hot_rows, hot)
    logged_s = F.col("sender").isNotNull()
    logged_r = F.col("receiver").isNotNull()
    return e.select(
        *GROUP,
        "exchange_no",
        F.coalesce("sender", "_prev_sender", "instrument").alias("sender"),
        F.coalesce("receiver", "send_peer").alias("receiver"),
        F.when(logged_s, "logged").when(F.col("_prev_sender").isNotNull(), "earlier_sender")
        .otherwise("instrument").alias("sender_rule"),
        F.when(logged_r, "logged").when(F.col("send_peer").isNotNull(), "peer")
        .otherwise("unknown").alias("receiver_rule"),
        "sent_ts", "received_ts", "replied_ts", "duration_s", "status",
    )


def command_routes(filled: DataFrame, hot_rows: int | None = None, hot: list[tuple] | None = None) -> DataFrame:
    """Chain consecutive exchanges of a command into routes while each sender is the
    previous receiver and the starts are at most 60 s apart."""

    def build(df: DataFrame, is_hot: bool) -> DataFrame:
        scan = exchange_scan(is_hot)
        df = scan.with_chunk(df).withColumn("_start", F.coalesce("sent_ts", "received_ts"))
        df = scan.previous(df, ["receiver", "_start"])
        gap = F.abs(seconds_between(F.col("_prev__start"), F.col("_start")))
        continues = F.coalesce(
            (F.col("sender") == F.col("_prev_receiver")) & F.col("_start").isNotNull()
            & F.col("_prev__start").isNotNull() & (gap <= ROUTE_GAP_S),
            F.lit(False),
        )
        df = scan.running_sum(df.withColumn("_new", (~continues).cast("int")), "_new", "_route")
        return df.select(*filled.columns, F.col("_route").cast("int").alias("route_no"))

    e = run_split(filled, GROUP, build, hot_rows, hot)
    hops = F.array_sort(F.collect_list(F.struct(F.col("exchange_no").alias("o"), F.col("receiver").alias("r"))))
    g = e.groupBy(*GROUP, "route_no").agg(
        F.min_by("sender", "exchange_no").alias("initiator"),
        F.transform(hops, lambda x: x["r"]).alias("_receivers"),
        F.count(F.lit(1)).cast("int").alias("hops"),
        F.bool_or(F.col("status") == "failed").alias("failed"),
    )
    return g.select(
        *GROUP, "route_no", "initiator",
        F.concat(F.array(F.col("initiator")), F.col("_receivers")).alias("path"),
        "hops", "failed",
    )


class CommandFlow:
    """The command-flow chain over one set of messages: parsed and de-duplicated once
    (checkpointed to the shared folder, which also cuts the lineage), with the hot
    (trace, command) groups found once. A group that is not hot among the messages
    cannot be hot among its exchanges, so the same list serves every step."""

    def __init__(self, messages: DataFrame, hot_rows: int | None = None):
        from nightlog.session import checkpoint_root

        checkpoint_root(messages.sparkSession)
        self.distinct = distinct_command_messages(messages).checkpoint(eager=True)
        self.hot = find_hot(self.distinct, GROUP, hot_rows)

    def exchanges_with_peer(self) -> DataFrame:
        return exchanges_with_peer(self.distinct, hot=self.hot, distinct=True)

    def exchanges(self) -> DataFrame:
        return self.exchanges_with_peer().select(*EXCHANGE_COLUMNS)

    def filled(self) -> DataFrame:
        return fill_command_gaps(self.exchanges_with_peer(), hot=self.hot)

    def routes(self) -> DataFrame:
        return command_routes(self.filled(), hot=self.hot)


def command_sequence(filled: DataFrame) -> DataFrame:
    """Sequence-diagram arrows: a request per exchange and a reply where one was logged,
    numbered per trace by time, command, exchange and kind."""
    request = F.struct(
        F.coalesce("sent_ts", "received_ts").alias("ts"),
        F.lit("request").alias("kind"),
        F.lit(0).alias("kind_rank"),
        F.col("sender").alias("from_system"),
        F.col("receiver").alias("to_system"),
        F.lit(False).alias("failed"),
    )
    reply = F.when(
        F.col("replied_ts").isNotNull(),
        F.struct(
            F.col("replied_ts").alias("ts"),
            F.lit("reply").alias("kind"),
            F.lit(1).alias("kind_rank"),
            F.col("receiver").alias("from_system"),
            F.col("sender").alias("to_system"),
            (F.col("status") == "failed").alias("failed"),
        ),
    )
    arrows = filled.select(*GROUP, "exchange_no", F.explode(F.array_compact(F.array(request, reply))).alias("a"))
    arrows = arrows.select(*GROUP, "exchange_no", "a.*")
    order = [F.col("ts").asc_nulls_last(), F.col("command"), F.col("exchange_no"), F.col("kind_rank")]
    numbered = dense_positions(arrows, KEY, order, name="_pos")
    return numbered.select(
        *KEY, (F.col("_pos") + 1).cast("int").alias("arrow_no"), "ts", "kind", "from_system",
        "to_system", "command", "failed",
    )


def command_route_closure(filled: DataFrame, work_dir: str | None = None, max_hops: int | None = None) -> DataFrame:
    """Every (from, to) pair of systems connected by a chain of exchanges, per dataset,
    with the fewest hops. Breadth-first: each round extends the newest pairs by one
    edge and keeps only pairs not seen before, until no pair is new.

    The graph has one node per system name, so it is small. Each round's new pairs
    are written to ``<work_dir>/hops=N``; reading the folder back gives all pairs
    found so far and keeps every round's plan short.
    """
    from nightlog.session import new_run_dir

    spark = filled.sparkSession
    work_dir = work_dir or new_run_dir(spark, "route_closure")
    pair = [*DATASET, "from_system", "to_system"]
    edges = (
        filled.where(F.col("sender").isNotNull() & F.col("receiver").isNotNull()
                     & (F.col("sender") != F.col("receiver")))
        .select(*DATASET, F.col("sender").alias("from_system"), F.col("receiver").alias("to_system"))
        .distinct()
    )
    edges.write.parquet(f"{work_dir}/edges")
    edges = spark.read.parquet(f"{work_dir}/edges")
    edges.write.parquet(f"{work_dir}/pairs/hops=1")
    hops = 1
    while max_hops is None or hops < max_hops:
        known = spark.read.parquet(f"{work_dir}/pairs")
        frontier = known.where(F.col("hops") == hops).drop("hops")
        step = (
            frontier.alias("f")
            .join(
                edges.alias("e"),
                (F.col("f.instrument") == F.col("e.instrument"))
                & (F.col("f.period") == F.col("e.period"))
                & (F.col("f.to_system") == F.col("e.from_system")),
            )
            .select("f.instrument", "f.period", F.col("f.from_system"), F.col("e.to_system"))
            .distinct()
        )
        new = step.join(known.drop("hops"), pair, "left_anti")
        hops += 1
        new.write.parquet(f"{work_dir}/pairs/hops={hops}")
        if spark.read.parquet(f"{work_dir}/pairs/hops={hops}").isEmpty():
            break
    out = spark.read.parquet(f"{work_dir}/pairs")
    return out.select(*pair, F.col("hops").cast("int").alias("hops"))


MEDIAN_ACCURACY = 10_000


def exact_lower_median(df: DataFrame, group_cols: list[str], col: str, accuracy: int = MEDIAN_ACCURACY) -> DataFrame:
    """Per group, the smallest value of ``col`` with at least half of the non-null values at
    or below it, computed exactly without gathering a whole group.

    ``percentile_approx`` at 0.5 -/+ 2/accuracy brackets the answer (its rank error is
    at most n/accuracy). The values inside the bracket are counted per distinct value
    (with map-side partial counts, so a value repeated in many rows is one entry), and
    only those (value, count) pairs, at most about 4n/accuracy of them, are gathered
    per group. The answer is the first of them, in value order, at which the values
    below the bracket plus the running count reach half of the group.
    """
    d = df.where(F.col(col).isNotNull())
    lo_q, hi_q = max(0.0, 0.5 - 2.0 / accuracy), min(1.0, 0.5 + 2.0 / accuracy)
    bounds = d.groupBy(*group_cols).agg(
        F.count(F.lit(1)).alias("_n"), F.percentile_approx(col, [lo_q, hi_q], accuracy).alias("_b")
    )
    renamed = [f"_k{i}" for i in range(len(group_cols))]
    bounds = bounds.select(*[F.col(c).alias(r) for c, r in zip(group_cols, renamed)], "_n", "_b")
    j = d.join(bounds, [F.col(c).eqNullSafe(F.col(r)) for c, r in zip(group_cols, renamed)], "inner")
    v, lo, hi = F.col(col), F.col("_b")[0], F.col("_b")[1]
    # One row per distinct value inside the bracket, plus one (null value) for the rest.
    per_value = j.groupBy(*group_cols, F.when((v >= lo) & (v <= hi), v).alias("_v")).agg(
        F.first("_n").alias("_n"), F.count(F.lit(1)).alias("_c"), F.count_if(v < lo).alias("_below")
    )
    sel = per_value.groupBy(*group_cols).agg(
        F.first("_n").alias("_n"),
        F.sum("_below").alias("_below"),
        F.sort_array(F.collect_list(F.when(F.col("_v").isNotNull(), F.struct("_v", "_c")))).alias("_in"),
    )
    target = F.ceil(F.col("_n") / 2) - F.col("_below")
    start = F.struct(F.lit(0).cast("bigint").alias("c"), F.lit(None).cast(df.schema[col].dataType).alias("m"))

    def step(acc: Column, x: Column) -> Column:
        seen = acc["c"] + x["_c"]
        return F.struct(seen.alias("c"), F.when(acc["m"].isNull() & (seen >= target), x["_v"]).otherwise(acc["m"]).alias("m"))

    return sel.select(*group_cols, F.aggregate("_in", start, step)["m"].alias("median"))


def command_latency_stats(filled: DataFrame) -> DataFrame:
    """Exchanges, failures, missing replies and reply latency per instrument, command and
    receiver (periods together). The median is the smallest duration with at least
    half of the durations at or below it."""
    group = ["instrument", "command", "receiver"]
    stats = filled.groupBy(*group).agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("status") == "failed").alias("n_failed"),
        F.count_if(F.col("status") == "no_reply").alias("n_no_reply"),
        F.avg("duration_s").alias("mean_s"),
    )
    med = exact_lower_median(filled, group, "duration_s")
    cond = [stats[c].eqNullSafe(med[c]) for c in group]
    return stats.join(med, cond, "left").select(*[stats[c] for c in group], "n", "n_failed", "n_no_reply", "mean_s",
                                                F.col("median").alias("median_s"))


def command_assumption_audit(filled: DataFrame) -> DataFrame:
    """How much of each dataset's command graph is inferred: filled exchanges per
    (sender_rule, receiver_rule), with their share of the dataset's exchanges.

    One partial aggregation over the exchanges; the per-dataset total is a window
    over the few rule pairs of each dataset, not over the exchanges."""
    counts = filled.groupBy(*DATASET, "sender_rule", "receiver_rule").agg(F.count(F.lit(1)).alias("n_exchanges"))
    total = F.sum("n_exchanges").over(Window.partitionBy(*DATASET))
    return counts.select(
        *DATASET, "sender_rule", "receiver_rule", "n_exchanges",
        (F.col("n_exchanges") / total).alias("share"),
    )


def trace_command_summary(filled: DataFrame) -> DataFrame:
    """One triage row per trace with command traffic: exchanges, distinct commands,
    failed and unanswered exchanges, and the slowest reply with its command (ties go
    to the smaller command name, then the earlier exchange). A trace whose exchanges
    have no duration gets null for both.

    A grouped aggregation with map-side partial results, so a very large trace is
    reduced in every task that holds part of it before the shuffle."""
    slowest_first = F.when(
        F.col("duration_s").isNotNull(),
        F.struct((-F.col("duration_s")).alias("d"), F.col("command"), F.col("exchange_no")),
    )
    g = filled.groupBy(*KEY).agg(
        F.count(F.lit(1)).alias("n_exchanges"),
        F.count_distinct("command").alias("n_commands"),
        F.count_if(F.col("status") == "failed").alias("n_failed"),
        F.count_if(F.col("status") == "no_reply").alias("n_no_reply"),
        F.max("duration_s").alias("max_duration_s"),
        F.min_by("command", slowest_first).alias("slowest_command"),
    )
    return g.select(*KEY, "n_exchanges", "n_commands", "n_failed", "n_no_reply", "max_duration_s", "slowest_command")


def command_graph_edges(filled: DataFrame) -> DataFrame:
    """The edges of each dataset's command graph: per (sender, receiver), the filled
    exchanges, distinct commands, failed and unanswered exchanges and the slowest reply.
    An unknown receiver is kept as a null end.

    A grouped aggregation with map-side partial results; the output has one row per
    pair of systems that exchanged commands."""
    return filled.groupBy(*DATASET, "sender", "receiver").agg(
        F.count(F.lit(1)).alias("n_exchanges"),
        F.count_distinct("command").alias("n_commands"),
        F.count_if(F.col("status") == "failed").alias("n_failed"),
        F.count_if(F.col("status") == "no_reply").alias("n_no_reply"),
        F.max("duration_s").alias("max_reply_s"),
    )


def command_outcomes(filled: DataFrame, obs: DataFrame) -> DataFrame:
    """Per instrument and command: the traces that exchanged it, how many of their
    observations ended in error, how many had a failed exchange of it, how many both,
    and the error share among the traces whose outcome is known.

    Exchanges are first reduced to one row per (trace, command) with map-side partial
    aggregation; the observations (copies of a key are identical, so one per key is
    kept) are joined on the trace key, and the counts are a second partial
    aggregation."""
    per_trace = filled.groupBy(*KEY, "command").agg(F.bool_or(F.col("status") == "failed").alias("_failed"))
    outcome = obs.select(*KEY, F.col("ERROR").alias("_error")).dropDuplicates(KEY)
    j = per_trace.join(outcome, KEY, "left")
    known = F.count_if(F.col("_error").isNotNull())
    g = j.groupBy("instrument", "command").agg(
        F.count(F.lit(1)).alias("n_traces"),
        F.count_if(F.col("_error")).alias("n_error_traces"),
        F.count_if(F.col("_failed")).alias("n_failed_traces"),
        F.count_if(F.col("_failed") & F.col("_error")).alias("n_failed_error_traces"),
        known.alias("_known"),
    )
    share = F.when(F.col("_known") > 0, F.col("n_error_traces") / F.col("_known"))
    return g.select(
        "instrument", "command", "n_traces", "n_error_traces", "n_failed_traces", "n_failed_error_traces",
        share.alias("error_share"),
    )
